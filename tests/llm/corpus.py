"""Small synthetic text corpora for tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.compare import dataset_path

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "\x00 \x00\x00 nul",
    "no\u00a0break\u2003space\u3000 \x1c here\u0085 ",
    "Ärger ÄRGER ärger 日本語のテキスト 🙂🙂 e\u0301 ▁ ▁▁x",
    "  leading and trailing  \r\n\r\n",
    "a" * 5000,
    "la " * 2000,
]


def random_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate random words. With the default vocabulary, different seeds share no passage."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "etaoinshrd")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with randomly chosen words replaced by new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = "x" + random_text(rng.getrandbits(32), 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with at most three partitions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def load_shared_texts(name: str = "sf0.01") -> dict[int, str]:
    """Load a shared dataset's texts, keyed by document ID."""
    table = pq.read_table(f"{dataset_path(name)}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names uppercased, plus one named with a space and a dot."""
    return df.withColumns(
        {name.upper(): lit("extra") for name in (*names, "odd name.x")}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    return {row[key]: row for row in df.collect()}


def binary(texts: Iterable[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

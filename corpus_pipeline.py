"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage consumes the full output of the previous stage. All stages except the last return only
the ``documents`` columns. The first stage filters out null and empty texts; the other stages treat
both as empty strings. The second stage removes duplicate rows but retains rows with a null id.
A null language or source is treated as a separate group. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from skysift.llm.jaccard_join import drop_near_duplicates
from skysift.llm.mixing import sample_mixture, with_tokens_and_topic
from skysift.llm.personal_data import find_personal_data, redact
from skysift.llm.piece_encoding import PIECE_MODEL, encode_pieces
from skysift.llm.quality_rules import evaluate_quality
from skysift.llm.vocabularies import vocabulary_path
from skysift.sources.dataset import read_table
from skysift.storage.scratch import materialize
from skysift.storage.workspace import workspace

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return evaluate_quality(docs).filter("kept").select(DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 80% on 5-word shingles)."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, percent=80
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` for the redacted texts."""
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    return (
        redact(find_personal_data(docs))
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, upweighting underrepresented sources, languages and topics."""
    return (
        sample_mixture(with_tokens_and_topic(docs))
        .filter("sampled")
        .select(DOCUMENT_COLUMNS)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, including BOS and EOS, and decode them back to text.

    ``starts`` and ``ends`` are UTF-8 byte offsets into this stage's input, i.e. the redacted text.
    """
    encoded = encode_pieces(docs, vocabulary_path(PIECE_MODEL), decode=True)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", "lang", "source", n_tokens, "ids", "starts", "ends", "decoded"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus") as ws:
        for name, stage in upstream_stages:
            docs = ws.store(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)

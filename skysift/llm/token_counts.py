"""Exact token counts, computed by Arrow UDFs that return only lengths.

Each task reads texts in batches of similar byte size and splits them at guaranteed token
boundaries. The parts are deduplicated and passed to the library's batch encoder, again balanced by
byte size, and their token counts are summed per text. This avoids building one large encoding for a
long text.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skysift.llm.arrays import prefix_sums
from skysift.llm.columns import with_text_columns
from skysift.llm.piece_codec import PieceCodec
from skysift.llm.texts import WHITESPACE, Texts, balanced_slices
from skysift.llm.vocabularies import vocabulary_path
from skysift.sources.dataset import read_table

BYTE_PAIR_MODEL = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

_BATCH_BYTES = 8 * 2**20
_ENCODER_BYTES = 2**16
# The last UTF-8 byte of every whitespace character. U+3000 (ideographic space) is the highest one.
_WHITESPACE_LAST_BYTES = bytes(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` using a ``.json`` tokenizer or a SentencePiece ``.model``.

    No BOS, EOS or other special tokens are added, and truncation and padding are disabled. Special
    token strings inside a text get the library's default handling. A text is split only where that
    cannot change its tokenization, and is otherwise encoded whole.

    Both counts are 0 for null or empty text. Rows are processed independently, without a shuffle.
    """
    path = Path(tokenizer_path)
    counters_by_suffix = {
        ".json": _JsonTokenCounter,
        ".model": _SentencePieceTokenCounter,
    }
    if path.suffix not in counters_by_suffix:
        raise ValueError(f"expected a .json or .model file, got {path.name}")
    counter_cls = counters_by_suffix[path.suffix]
    model_bytes = path.read_bytes()

    def count(batches: Iterator[pa.Array]) -> Iterator[dict]:
        counter = None
        for texts in batches:
            counter = counter or counter_cls(model_bytes)
            yield {"n_bytes": pc.binary_length(texts), "n_tokens": counter.count(texts)}

    return with_text_columns(
        docs, "n_bytes long, n_tokens long", count, counter_cls.batch_bytes
    )


class _JsonTokenCounter:
    batch_bytes = _BATCH_BYTES

    def __init__(self, model_bytes: bytes):
        # Default to single-threaded tokenization, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _starts_tokens_at_spaces(json.loads(model_bytes))

    def count(self, strings: pa.Array) -> np.ndarray:
        texts = Texts.of(strings)
        parts, bounds = texts.cut(_word_ends(texts) if self._can_cut else texts.bounds)
        distinct_parts, codes = parts.distinct()
        token_counts = np.zeros(len(distinct_parts), np.int64)
        for batch in balanced_slices(
            pc.binary_length(distinct_parts).to_numpy(), _ENCODER_BYTES
        ):
            batch_strings = distinct_parts[batch].cast(pa.large_string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch_strings, add_special_tokens=False
            )
            token_counts[batch] = list(map(len, encodings))
        return np.diff(prefix_sums(token_counts[codes])[bounds])


class _SentencePieceTokenCounter:
    batch_bytes = _BATCH_BYTES // 8

    def __init__(self, model_bytes: bytes):
        self._codec = PieceCodec(model_bytes)

    def count(self, strings: pa.Array) -> np.ndarray:
        return np.diff(self._codec.encode(strings).bounds)


def _starts_tokens_at_spaces(config: dict) -> bool:
    """Return whether whitespace after non-whitespace is always a context-independent token boundary.

    This holds for the ByteLevel pre-tokenizer's regex, unless an earlier step rewrites the text.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", ())
        )
    )


def _word_ends(texts: Texts) -> np.ndarray:
    """Return the offsets of ASCII whitespace whose previous byte cannot end a whitespace character."""
    return (
        np.flatnonzero(
            texts.among(WHITESPACE)[1:] & ~texts.among(_WHITESPACE_LAST_BYTES)[:-1]
        )
        + 1
    )


def run_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 512-token context."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, vocabulary_path(BYTE_PAIR_MODEL, tokenizer_dir)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )

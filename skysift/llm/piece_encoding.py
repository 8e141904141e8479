"""SentencePiece encoding and decoding, with piece offsets into the original text.

Ids match those of the sentencepiece library. Rows are processed independently with no shuffle, so
duplicate rows and null ids need no special handling. Memory use scales only with the longest text.
"""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, sha2, size

from skysift.llm.arrays import prefix_sums
from skysift.llm.columns import with_computed_columns, with_text_columns
from skysift.llm.piece_codec import PieceCodec
from skysift.llm.texts import lists, packed
from skysift.llm.vocabularies import vocabulary_path
from skysift.sources.dataset import read_table

PIECE_MODEL = "piece_bpe_32k.model"

_ENCODED_SCHEMA = (
    "ids array<int>, starts array<int>, ends array<int>, packed_ids binary"
)


def encode_pieces(
    docs: DataFrame, model_path: str | Path, decode: bool = False
) -> DataFrame:
    """Add each text's token ``ids``, including BOS and EOS, and their ``starts`` and ``ends``.

    Spans are half-open UTF-8 byte offsets into the text before normalisation. If one character
    produces several pieces, the last piece gets its span and the others get empty spans.
    ``packed_ids`` holds the ids as little-endian 32-bit integers, the format training jobs read.
    If ``decode`` is set, the ids are also decoded into a ``decoded`` column in the same pass.

    A null or empty text produces only the BOS and EOS ids.
    """
    model = Path(model_path).read_bytes()

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        codec = None
        for texts in batches:
            codec = codec or PieceCodec(model)
            pieces = codec.enclose(
                codec.encode(texts), pc.binary_length(texts).to_numpy()
            )
            yield {
                "ids": lists(pieces.ids, pieces.bounds),
                "starts": lists(pieces.starts, pieces.bounds),
                "ends": lists(pieces.ends, pieces.bounds),
                "packed_ids": packed(pieces.ids.astype("<u4"), pieces.bounds),
                "decoded": codec.decode(pieces.ids, pieces.bounds) if decode else None,
            }

    return with_text_columns(
        docs,
        f"{_ENCODED_SCHEMA}, decoded string" if decode else _ENCODED_SCHEMA,
        encode_batches,
    )


def decode_pieces(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null ids are skipped; null lists count as empty."""
    model = Path(model_path).read_bytes()

    def decode_batches(batches: Iterator[pa.ListArray]) -> Iterator[dict]:
        codec = None
        for ids in batches:
            codec = codec or PieceCodec(model)
            bounds = prefix_sums(pc.list_value_length(ids).fill_null(0).to_numpy())
            yield {"decoded": codec.decode(ids.flatten().to_numpy(), bounds)}

    return with_computed_columns(
        df, array_compact("ids").cast("array<int>"), "decoded string", decode_batches
    )


def run_piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(
        docs, vocabulary_path(PIECE_MODEL, tokenizer_dir), decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )

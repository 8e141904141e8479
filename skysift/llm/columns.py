"""Helpers for adding columns to document DataFrames while preserving their other columns."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skysift.llm.texts import balanced_slices
from skysift.session import get_parallelism

# Takes a task's Arrow batches and yields one mapping of output column names to values per batch.
BatchFunction = Callable[[Iterator[pa.Array]], Iterator[Mapping[str, Any]]]

# Target batch size in bytes of text. A larger text gets its own batch.
BATCH_BYTES = 2**20


def text_bytes() -> Column:
    """Return the ``text`` column as valid UTF-8 bytes, treating null as empty."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).cast("binary")


def estimate_num_blocks(docs: DataFrame, block_bytes: int) -> int:
    """Estimate how many blocks of ``block_bytes`` the texts need, with at least one per core."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(get_parallelism(docs.sparkSession), total_bytes // block_bytes + 1)


def with_computed_columns(
    df: DataFrame, input_col: Column, schema: str, batch_fn: BatchFunction
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF. Only ``input_col`` is sent to Python."""
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in batch_fn(batches):
            values = [pa.array(columns[field.name], field.type) for field in fields]
            yield pa.StructArray.from_arrays(values, fields=fields)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    nondeterministic_udf = evaluate.asNondeterministic()
    struct_col = temp_column_name()
    return _unpack_struct(
        df.withColumn(struct_col, nondeterministic_udf(input_col)),
        struct_col,
        output_schema.names,
    )


def with_text_columns(
    docs: DataFrame,
    schema: str,
    batch_fn: BatchFunction,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add columns computed from ``text`` in batches balanced by byte size."""

    def split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in balanced_slices(
                pc.binary_length(texts).to_numpy(), batch_bytes
            ):
                yield texts[batch_slice]

    return with_computed_columns(
        docs, text_bytes(), schema, lambda batches: batch_fn(split_batches(batches))
    )


def null_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left join ``lookup_df`` to ``df``, adding its non-key columns.

    ``keys`` maps each key column of ``lookup_df`` to an expression on ``df``. Null keys match each
    other, and unmatched rows get nulls.
    """
    join_key = temp_column_name()
    struct_col = temp_column_name()
    value_cols = [name for name in lookup_df.columns if name not in keys]
    left = df.withColumn(
        join_key, struct(*[expr.alias(name) for name, expr in keys.items()])
    )
    right = lookup_df.select(
        struct(*keys).alias(join_key), struct(*value_cols).alias(struct_col)
    )
    return _unpack_struct(
        left.join(right, join_key, "left").drop(join_key), struct_col, value_cols
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().int}"


def _unpack_struct(df: DataFrame, struct_col: str, field_names: list[str]) -> DataFrame:
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )

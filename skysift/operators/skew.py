"""Data skew handling for groups that are too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from skysift.operators.joins import null_safe_join, broadcast_if_small
from skysift.storage.scratch import cached, materialize
from skysift.storage.workspace import workspace

# Maximum rows of one group to process in a single task: well under a second of work, and at most a
# few tens of megabytes.
MAX_GROUP_ROWS = 250_000

SLICE_COL = "_slice"


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform_small: Callable[[DataFrame], DataFrame],
    transform_large: Callable[[DataFrame, int], DataFrame],
    limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply one of two equivalent transforms to each group, depending on its size.

    ``transform_small`` receives groups of at most ``limit`` rows and may process each in one task.
    ``transform_large`` receives the rest, with the largest group's size, and must keep them
    distributed. ``df`` is scanned more than once, so it should be backed by files.
    """
    with cached(
        df.groupBy(*keys).count().filter(col("count") > limit)
    ) as large_group_sizes:
        max_group_size = large_group_sizes.agg(F.max("count")).first()[0]
        if max_group_size is None:
            return transform_small(df)
        small_df, large_df = split_groups(df, large_group_sizes.select(*keys))
    return transform_small(small_df).unionByName(
        transform_large(large_df, max_group_size)
    )


def split_groups(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, matched) rows by whether their key appears in ``keys_df``."""
    keys = keys_df.columns
    keys_df = broadcast_if_small(keys_df, "listed-groups")
    return null_safe_join(df, keys_df, keys, "left_anti"), null_safe_join(
        df, keys_df, keys, "left_semi"
    )


def with_range_slices(
    df: DataFrame,
    sort_cols: Sequence[str],
    num_slices: int,
    output_col: str = SLICE_COL,
) -> DataFrame:
    """Range-partition the rows into evenly sized slices and add the slice ID as a column.

    IDs increase with ``sort_cols``, which must be unique per row. The result is materialized
    because the partition boundaries come from sampling and could change on recomputation.
    """
    partitioned = df.repartitionByRange(num_slices, *sort_cols)
    return materialize(
        partitioned.withColumn(output_col, spark_partition_id()), "slices"
    )


def iterate_until_done(
    initial_state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Iterate on one row of state per group, for groups too large to iterate on in one task.

    ``step`` takes the unfinished groups' state and returns their next state, with a ``done`` flag.
    """
    with workspace(initial_state.sparkSession, "iteration") as scratch:
        state = scratch.store(step(scratch.store(initial_state, "start")), "state")
        while not state.filter("NOT done").isEmpty():
            next_state = step(state.filter("NOT done"))
            state = scratch.store(next_state.unionByName(state.filter("done")), "state")
        return materialize(state, "refined")

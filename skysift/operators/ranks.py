"""Exact quantiles and ranks within groups of any size."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    raise_error,
    row_number,
    when,
)

from skysift.operators.joins import null_safe_join, broadcast_if_small
from skysift.operators.skew import (
    MAX_GROUP_ROWS,
    SLICE_COL,
    transform_by_group_size,
    with_range_slices,
)
from skysift.storage.scratch import materialize


class Quantile(NamedTuple):
    """The smallest value whose cumulative percentage is >= ``percent``, or > it if ``upper``."""

    percent: int
    upper: bool = False

    def rank(self, group_size: Column) -> Column:
        """Return the quantile's 1-based position among ``group_size`` ascending values."""
        scaled = group_size.cast("long") * self.percent + (100 if self.upper else 99)
        return call_function("div", scaled, lit(100))


# The two middle values of a group. They are the same value if its size is odd.
LOWER_MEDIAN = Quantile(50)
UPPER_MEDIAN = Quantile(50, upper=True)


def with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
    limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a column per named quantile, computed over each group's non-null values."""

    def transform_small_groups(small_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(*keys).orderBy(asc_nulls_last(value_col))
        full_frame = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        helper_cols = {
            "_place": row_number().over(window_spec),
            "_size": count(value_col).over(full_frame),
        }
        values_at_rank = {
            name: when(col("_place") == quantile.rank(col("_size")), col(value_col))
            for name, quantile in quantiles.items()
        }
        quantile_cols = {
            name: F.max(expr).over(full_frame) for name, expr in values_at_rank.items()
        }
        return (
            small_df.withColumns(helper_cols)
            .withColumns(quantile_cols)
            .drop(*helper_cols)
        )

    def transform_large_groups(large_df: DataFrame, max_group_size: int) -> DataFrame:
        # Spark does not split a skewed join that directly follows another on the same keys.
        large_df = materialize(large_df, "large-groups")
        return null_safe_join(
            large_df,
            compute_bracketed_quantiles(
                large_df, keys, value_col, quantiles, max_group_size
            ),
            keys,
        )

    return transform_by_group_size(
        df, keys, transform_small_groups, transform_large_groups, limit
    )


def compute_bracketed_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
    max_group_size: int,
) -> DataFrame:
    """Compute exact quantiles in two aggregations, without moving a whole group to one task.

    A sketch with a known rank error brackets each quantile. Rows are then counted per distinct
    value inside a bracket, and in a single bucket on either side of it. The sketch and the counts
    both have O(sqrt(n)) entries, where n is ``max_group_size``, the largest group's row count.
    """
    accuracy = max(100, 4 * math.isqrt(max_group_size))
    margin = 4 / accuracy
    bracket_percentiles = [
        min(1.0, max(0.0, quantile.percent / 100 + sign * margin))
        for quantile in quantiles.values()
        for sign in (-1, 1)
    ]
    values = df.select(*keys, value_col).filter(col(value_col).isNotNull())
    brackets = values.groupBy(*keys).agg(
        count("*").alias("_size"),
        percentile_approx(value_col, bracket_percentiles, accuracy).alias("_ends"),
    )
    value = col(value_col)
    bounds = [col("_ends")[i] for i in range(len(bracket_percentiles))]
    in_bracket = lit(False)
    for low, high in zip(bounds[::2], bounds[1::2]):
        in_bracket |= value.between(low, high)
    bucket = sum((value >= low).cast("int") for low in bounds[::2])
    bucket += sum((value > high).cast("int") for high in bounds[1::2])
    counts = (
        null_safe_join(values, broadcast_if_small(brackets, "brackets"), keys)
        .groupBy(
            *keys,
            "_size",
            bucket.alias("_zone"),
            when(in_bracket, value).alias(value_col),
        )
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_zone", value_col)
    )

    def extract_quantile(quantile: Quantile) -> Column:
        rank = quantile.rank(col("_size"))
        contains_rank = (col("_reached") >= rank) & (
            col("_reached") - col("count") < rank
        )
        bracket_error = raise_error(
            f"a quantile of {value_col} lies outside its bracket"
        )
        return coalesce(F.max(when(contains_rank, value)), bracket_error)

    grouped = counts.withColumn("_reached", cumulative_count).groupBy(*keys)
    quantile_cols = [
        extract_quantile(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return broadcast_if_small(grouped.agg(*quantile_cols), "quantiles")


def with_mean_ranks(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``<column>_rank``: each non-null value's rank in its group. Ties get their mean rank."""

    def rank_small_groups(small_df: DataFrame) -> DataFrame:
        for name in columns:
            window_spec = Window.partitionBy(*keys).orderBy(asc_nulls_last(name))
            rank = (F.rank().over(window_spec) + count("*").over(window_spec)) / 2
            small_df = small_df.withColumn(
                f"{name}_rank", when(col(name).isNotNull(), rank)
            )
        return small_df

    def rank_large_groups(large_df: DataFrame, _max_group_size: int) -> DataFrame:
        ranked = large_df
        for name in columns:
            counts = value_counts(large_df.filter(col(name).isNotNull()), keys, name)
            ranks = counts.selectExpr(
                *keys, name, f"below + (count + 1) / 2 AS {name}_rank"
            )
            ranked = null_safe_join(ranked, ranks, (*keys, name))
        return ranked

    return transform_by_group_size(
        df, keys, rank_small_groups, rank_large_groups, limit
    )


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each value's ``count`` and the number of non-null values ``below`` it, per group.

    ``below`` is the value's offset within its range partition (slice) plus the sizes of the
    preceding slices, so no task has to sort a whole group.
    """
    num_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = with_range_slices(
        df.groupBy(*keys, value_col).count(), (*keys, value_col), num_slices
    )
    non_null_count = when(col(value_col).isNotNull(), col("count")).otherwise(0)
    slice_sizes = counts.groupBy(*keys, SLICE_COL).agg(
        F.sum(non_null_count).alias("_size")
    )
    slice_offset = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy(SLICE_COL)
    ) - col("_size")
    local_offset = (
        F.sum(non_null_count).over(
            Window.partitionBy(SLICE_COL, *keys).orderBy(value_col)
        )
        - non_null_count
    )
    return null_safe_join(
        counts, slice_sizes.withColumn("_lower", slice_offset), (*keys, SLICE_COL)
    ).select(*keys, value_col, "count", (col("_lower") + local_offset).alias("below"))

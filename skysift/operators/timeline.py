"""Order-dependent time series operators that avoid sorting a whole flight in one task.

A window partitioned by flight alone would send a week-long flight to a single task. These
operators partition each series into time slices and process the slices independently. A slice
gets its context from other slices either as replicated nearby rows, or as one seed row derived
from a one-row summary of each earlier slice. Results do not depend on the slice boundaries.

Times are non-null epoch milliseconds.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    desc,
    explode,
    lag,
    last,
    lit,
    max_by,
    sequence,
    when,
)

from skysift.functions.numeric import ColumnOrName
from skysift.functions.time import MINUTE_MS, saturating_subtract
from skysift.operators.skew import SLICE_COL

SLICE_MS = MINUTE_MS

SEED_COL = "_seed"

WindowColumnsBuilder = Callable[[WindowSpec], Mapping[str, Column]]


def time_slice_id(time_ms: Column) -> Column:
    """Return the ID of the slice that contains ``time_ms``."""
    return call_function("div", time_ms, lit(SLICE_MS))


def slice_window_spec(keys: Sequence[str]) -> WindowSpec:
    """Return a window spec partitioned by slice ID and ``keys``."""
    # Slice ID first: Spark sorts fastest on a leading numeric key, and flight IDs share a prefix.
    return Window.partitionBy(SLICE_COL, *keys)


def earlier(window_spec: WindowSpec) -> WindowSpec:
    """Restrict the window frame to all rows before the current one."""
    return window_spec.rowsBetween(Window.unboundedPreceding, -1)


def last_non_null_before(value: ColumnOrName, window_spec: WindowSpec) -> Column:
    """Return the last non-null value before the current row."""
    return last(value, ignorenulls=True).over(earlier(window_spec))


def add_seed_rows(df: DataFrame, seeds: DataFrame) -> DataFrame:
    """Union ``df`` with its seed rows, flagged in ``SEED_COL``. Missing columns become null."""
    return df.unionByName(
        seeds.withColumn(SEED_COL, lit(True)), allowMissingColumns=True
    )


def drop_seed_rows(df: DataFrame) -> DataFrame:
    """Remove the seed rows and drop the slice ID and seed flag columns."""
    return df.filter(col(SEED_COL).isNull()).drop(SLICE_COL, SEED_COL)


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    builders: WindowColumnsBuilder | Sequence[WindowColumnsBuilder],
    back_ms: int = 0,
    ahead_ms: int = 0,
) -> DataFrame:
    """Add window-function columns with a time-bounded lookback and lookahead.

    Each builder receives a time-ordered window spec that includes every row within the bounds.
    Rows outside the bounds may or may not be present, so any that ``lag`` or ``lead`` returns must
    be ignored. Builders are applied in order, and each can use the columns of earlier ones.
    """
    time_ms = col(time_col)
    target_slices = sequence(
        time_slice_id(saturating_subtract(time_ms, ahead_ms)),
        time_slice_id(saturating_subtract(time_ms, -back_ms)),
    )
    # Order by the offset from the slice start so that range frame bounds cannot overflow.
    window_spec = slice_window_spec(keys).orderBy("_offset")
    sliced = (
        df.withColumn(SLICE_COL, explode(target_slices))
        # After a join on the keys, Spark would reuse that partitioning: a whole series per task.
        .repartition(SLICE_COL, *keys).withColumn(
            "_offset", time_ms - col(SLICE_COL) * SLICE_MS
        )
    )
    for builder in [builders] if callable(builders) else builders:
        sliced = sliced.withColumns(dict(builder(window_spec)))
    return sliced.filter(col(SLICE_COL) == time_slice_id(time_ms)).drop(
        SLICE_COL, "_offset"
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the latest non-null ``value`` from the preceding rows, with unbounded lookback."""
    df = df.withColumns({SLICE_COL: time_slice_id(col(time_col)), output_col: value})
    has_value = col(output_col).isNotNull()
    seeds = (
        df.groupBy(SLICE_COL, *keys)
        .agg(max_by(output_col, when(has_value, col(time_col))).alias(output_col))
        .withColumn(
            output_col,
            last_non_null_before(
                output_col, Window.partitionBy(*keys).orderBy(SLICE_COL)
            ),
        )
        .filter(has_value)
    )
    window_spec = slice_window_spec(keys).orderBy(desc(SEED_COL), time_col)
    return drop_seed_rows(
        add_seed_rows(df, seeds).withColumn(
            output_col, last_non_null_before(output_col, window_spec)
        )
    )


def merge_adjacent_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
    having: Column | None = None,
) -> DataFrame:
    """Merge non-overlapping intervals ``[start_ms, end_ms]`` wherever one starts at another's end.

    ``agg_funcs`` maps the other columns to aggregate functions that can be reapplied to partial
    results, such as ``sum`` or ``max``. ``having`` filters the fully merged intervals.
    """
    having = lit(True) if having is None else having

    def merge_within_slices(df: DataFrame) -> DataFrame:
        window_spec = slice_window_spec(keys).orderBy("start_ms")
        is_adjacent = col("start_ms").eqNullSafe(lag("end_ms").over(window_spec))
        return (
            df.withColumn("_chain", count_if(~is_adjacent).over(window_spec))
            .groupBy(*keys, SLICE_COL, "_chain")
            .agg(
                F.min("start_ms").alias("start_ms"),
                F.max("end_ms").alias("end_ms"),
                *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
            )
        )

    merged = merge_within_slices(
        intervals.withColumn(SLICE_COL, time_slice_id(col("start_ms")))
    )
    # Only a slice's first and last intervals can span slices. Merge those under a null slice ID.
    is_interior = (col("_chain") > 1) & (time_slice_id(col("end_ms")) == col(SLICE_COL))
    regrouped = merged.filter(having | ~is_interior).withColumn(
        SLICE_COL, when(is_interior, col(SLICE_COL))
    )
    return merge_within_slices(regrouped).filter(having).drop(SLICE_COL, "_chain")

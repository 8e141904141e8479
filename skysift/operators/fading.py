"""Compute an exponential moving average (EMA) over a full series using independent time slices.

The EMA is a linear recurrence. Each slice is first averaged without any prior history. One summary
row per slice is then enough to derive the exact EMA at each slice's end, which seeds the next slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    exp,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    zeroifnull,
)

from skysift.functions.time import floor_epoch_ms
from skysift.operators.skew import SLICE_COL
from skysift.operators.timeline import (
    earlier,
    slice_window_spec,
    add_seed_rows,
    drop_seed_rows,
)

# After this many time constants, an exponential weight underflows to 0 in double precision.
_UNDERFLOW_EXPONENT = 746
# Slice length in time constants, short enough to keep weights within a slice far from underflow.
_SLICE_LENGTH = 60


def with_exponential_average(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, decay_ms: int
) -> DataFrame:
    """Add ``average``, the EMA over each series' full history, and its lag, ``average_before``.

    The EMA starts at the first value. Each later row weights the previous average by
    ``exp(-elapsed / decay_ms)`` and gives the remaining weight to its own value.
    Timestamps must be epoch milliseconds and unique within a series, and values must be finite.
    """
    smoother = _ExponentialSmoother(keys, time_col, value_col, decay_ms)
    sliced = df.withColumn(
        SLICE_COL, floor_epoch_ms(time_col, _SLICE_LENGTH * decay_ms)
    )
    averaged = smoother.within_slices(add_seed_rows(sliced, smoother.seeds(sliced)))
    prev_average = lag("average").over(slice_window_spec(keys).orderBy(time_col))
    return drop_seed_rows(averaged.withColumn("average_before", prev_average))


@dataclass(frozen=True)
class _ExponentialSmoother:
    keys: Sequence[str]
    time: str
    value: str
    fade_ms: int

    def kept(self, elapsed: Column) -> Column:
        """Return the decay factor after ``elapsed`` milliseconds, or 0 if ``elapsed`` is null."""
        return zeroifnull(exp(-elapsed / self.fade_ms))

    def within_slices(self, sliced: DataFrame) -> DataFrame:
        """Add ``average``, computed independently within each slice."""
        timestamp = col(self.time)
        window_spec = slice_window_spec(self.keys).orderBy(self.time)
        contribution = (
            1 - self.kept(timestamp - lag(timestamp).over(window_spec))
        ) * col(self.value)
        # The recurrence unrolls to a running sum once every term is decayed to the slice's end.
        decay_to_end = self.kept(
            col(SLICE_COL) + _SLICE_LENGTH * self.fade_ms - timestamp
        )
        prior_sum = try_divide(
            F.sum(contribution * decay_to_end).over(earlier(window_spec)), decay_to_end
        )
        return sliced.withColumn("average", contribution + zeroifnull(prior_sum))

    def seeds(self, sliced: DataFrame) -> DataFrame:
        """Return a seed row per slice with the timestamp and exact EMA of the last preceding row."""
        timestamp = col(self.time)
        window_spec = Window.partitionBy(*self.keys).orderBy(self.time)
        slices = self.within_slices(sliced).groupBy(*self.keys, SLICE_COL)
        summaries = slices.agg(
            F.max(timestamp).alias(self.time),
            min_by(self.value, timestamp).alias("first"),
            max_by("average", timestamp).alias("average"),
        )
        # An unseeded slice uses its first value in place of all prior history. After subtracting
        # that term, the exact EMA is the decayed sum of the contributions of all slices so far.
        contribution = col("average") - self.kept(
            timestamp - lag(timestamp).over(window_spec)
        ) * col("first")
        term = struct(timestamp.alias("time"), contribution.alias("own"))
        terms = collect_list(term).over(
            window_spec.rangeBetween(-_UNDERFLOW_EXPONENT * self.fade_ms, 0)
        )
        average = aggregate(
            "parts",
            lit(0.0),
            lambda acc, x: acc + x["own"] * self.kept(timestamp - x["time"]),
        )
        seed_rows = summaries.withColumns(
            {"parts": terms, SLICE_COL: lead(SLICE_COL).over(window_spec)}
        )
        return seed_rows.select(
            *self.keys, timestamp, SLICE_COL, average.alias(self.value)
        )

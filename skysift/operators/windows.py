"""Tumbling event-time window aggregation for batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis, unix_millis, when, window

from skysift.config import RULES, Rules
from skysift.functions.time import (
    format_duration,
    event_time,
    floor_epoch_ms,
    is_valid_epoch_ms,
)
from skysift.operators.samples import filter_non_null_time

# In streaming, the window struct column that propagates the watermark to downstream aggregations.
STREAM_WINDOW_COL = "_window"


def window_start(rules: Rules = RULES) -> Column:
    """Return the start of the half-open, epoch-aligned window that contains a sample."""
    return event_time(floor_epoch_ms("timestamp", rules.window_ms)).alias(
        "window_start"
    )


def aggregate_by_window(
    samples: DataFrame, *aggregates: Column, rules: Rules = RULES
) -> DataFrame:
    """Compute the given aggregates per ``flight_id, window_start, window_end``.

    Samples with a null timestamp are dropped, duplicates are counted, and null flight IDs form
    their own group. The window is part of the shuffle key, so long flights do not cause skew.
    Windows outside the valid timestamp range have null bounds.
    Streaming input must have a watermark on ``ts`` and cannot contain such windows.
    """
    if samples.isStreaming:
        window_key = window("ts", format_duration(rules.window_ms))
        start = col(STREAM_WINDOW_COL)["start"]
        end = col(STREAM_WINDOW_COL)["end"]
    else:
        # A plain number is a cheaper hash key than Spark's window struct.
        samples = filter_non_null_time(samples)
        window_key = floor_epoch_ms("timestamp", rules.window_ms)
        start_ms = when(is_valid_epoch_ms(STREAM_WINDOW_COL), col(STREAM_WINDOW_COL))
        start = timestamp_millis(start_ms)
        end = timestamp_millis(start_ms + rules.window_ms)
    grouped = samples.groupBy("flight_id", window_key.alias(STREAM_WINDOW_COL)).agg(
        *aggregates
    )
    other_cols = grouped.columns[2:] + (
        [STREAM_WINDOW_COL] if samples.isStreaming else []
    )
    return grouped.select(
        "flight_id", start.alias("window_start"), end.alias("window_end"), *other_cols
    )


def window_ms() -> Column:
    """Return the window start in epoch milliseconds, for time arithmetic."""
    return unix_millis("window_start").alias("window_ms")


def exact_window_ms(rules: Rules = RULES) -> Column:
    """Return a ``window_ms`` aggregate for ``aggregate_by_window``, valid even with null bounds."""
    return floor_epoch_ms(F.min("timestamp"), rules.window_ms).alias("window_ms")


def filter_bounded_windows(windows: DataFrame) -> DataFrame:
    """Keep windows with non-null bounds, for results keyed by a timestamp."""
    return windows.filter("window_start IS NOT NULL")


def ensure_window_ms(windows: DataFrame) -> DataFrame:
    """Add ``window_ms`` if it is missing, in which case windows with null bounds are dropped."""
    if "window_ms" in windows.columns:
        return windows
    return filter_bounded_windows(windows).withColumn("window_ms", window_ms())

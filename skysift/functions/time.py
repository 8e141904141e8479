"""Exact time arithmetic on epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_millis,
    try_subtract,
    unix_millis,
    when,
)

from skysift.functions.numeric import ColumnOrName, column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Spark stores timestamps as 64-bit microseconds, which overflow slightly above this value.
MAX_EPOCH_MS = 9 * 10**15

_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


def is_valid_epoch_ms(epoch_ms: ColumnOrName) -> Column:
    """Return whether the value fits in a timestamp, so one corrupt value need not fail the job."""
    return column(epoch_ms).between(-MAX_EPOCH_MS, MAX_EPOCH_MS)


def event_time(epoch_ms: ColumnOrName = "timestamp") -> Column:
    """Convert aircraft-reported epoch milliseconds to a timestamp, or null if invalid."""
    return when(is_valid_epoch_ms(epoch_ms), timestamp_millis(epoch_ms))


def saturating_subtract(epoch_ms: ColumnOrName, other_ms: Column | int) -> Column:
    """Subtract and clamp to the 64-bit range, since corrupt timestamps can cause overflow."""
    value, other = column(epoch_ms), lit(other_ms)
    overflow_bound = when(value > other, _LONG_MAX).when(value < other, _LONG_MIN)
    return coalesce(try_subtract(value, other), overflow_bound)


def floor_epoch_ms(epoch_ms: ColumnOrName, interval_ms: int) -> Column:
    """Round epoch milliseconds down to the start of their epoch-aligned interval."""
    return saturating_subtract(epoch_ms, pmod(epoch_ms, lit(interval_ms)))


def interval_index(epoch_ms: ColumnOrName, interval_ms: int) -> Column:
    """Return the epoch-aligned interval index, ``floor(epoch_ms / interval_ms)``."""
    floor_correction = (column(epoch_ms) % interval_ms < 0).cast("int")
    return call_function("div", column(epoch_ms), lit(interval_ms)) - floor_correction


def floor_timestamp(timestamp: ColumnOrName, interval_ms: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    return timestamp_millis(floor_epoch_ms(unix_millis(timestamp), interval_ms))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (floor_epoch_ms(unix_millis(timestamp), DAY_MS) / DAY_MS).cast("int")
    )


def arrival_delay_ms() -> Column:
    """Return ingestion time minus event time, which can be negative due to clock skew."""
    return saturating_subtract(unix_millis("ingest_ts"), col("timestamp"))


def format_duration(milliseconds: int) -> str:
    """Format milliseconds as a duration string for windows and watermarks."""
    return f"{milliseconds} milliseconds"

"""Filtering and deduplication of samples before analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.functions.numeric import finite
from skysift.functions.time import is_valid_epoch_ms


def filter_non_null_time(samples: DataFrame) -> DataFrame:
    """Keep samples with a non-null timestamp, even if it is out of range."""
    return samples.filter("timestamp IS NOT NULL")


def filter_valid_time(samples: DataFrame) -> DataFrame:
    """Keep samples within the valid timestamp range, for results keyed by a timestamp."""
    return samples.filter(is_valid_epoch_ms("timestamp"))


def filter_valid_flight_time(samples: DataFrame) -> DataFrame:
    """Keep samples with a non-null flight ID and timestamp."""
    return filter_non_null_time(samples).filter("flight_id IS NOT NULL")


def filter_complete_keys(samples: DataFrame) -> DataFrame:
    """Keep samples with a complete deduplication key: flight ID, timestamp and sequence number."""
    return samples.filter(
        "flight_id IS NOT NULL AND timestamp IS NOT NULL AND seq IS NOT NULL"
    )


def aggregate_signal_points(samples: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Return one row per flight and millisecond, with each channel's maximum finite value or null.

    This bounds the number of rows in a time range, regardless of how many duplicates there are.
    """
    max_values = [F.max(finite(channel)).alias(channel) for channel in channels]
    return (
        filter_valid_flight_time(samples)
        .groupBy("flight_id", "timestamp")
        .agg(*max_values)
    )

"""Data profiling statistics per flight and sensor channel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    get,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from skysift.functions.numeric import finite
from skysift.operators.joins import null_safe_join
from skysift.operators.ranks import LOWER_MEDIAN, compute_bracketed_quantiles
from skysift.operators.skew import MAX_GROUP_ROWS, transform_by_group_size
from skysift.schema import FLIGHT_KEY, READINGS
from skysift.sources.dataset import read_telemetry

_CHANNEL_KEY = ("flight_id", "channel")


def sensor_profile(
    samples: DataFrame, channels: Sequence[str] = READINGS, limit: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Count null and non-finite readings and summarize the finite ones, per flight and channel.

    A single aggregation computes everything except the median, which is exact and uses the lower
    middle value for an even count. It is computed by sorting for flights with up to ``limit``
    samples, and by counting ranks for larger flights.
    """
    stats = samples.groupBy("flight_id").agg(*map(_channel_stats, channels))
    stats = stats.unpivot("flight_id", list(channels), "channel", "statistics")
    medians = transform_by_group_size(
        samples.select("flight_id", *(finite(name).alias(name) for name in channels)),
        FLIGHT_KEY,
        lambda small_groups: _medians_by_sorting(small_groups, channels),
        lambda large_groups, size: _medians_by_rank(large_groups, channels, size),
        limit,
    )
    return null_safe_join(stats, medians, _CHANNEL_KEY).select(
        *_CHANNEL_KEY, "statistics.extent.*", "median_value", "statistics.std_value"
    )


def _channel_stats(channel: str) -> Column:
    finite_value = finite(channel)
    min_value = F.min(finite_value)
    max_value = F.max(finite_value)
    counts_and_range = struct(
        count("*").alias("samples"),
        (count("*") - count(channel)).alias("null_count"),
        (count(channel) - count(finite_value)).alias("nonfinite_count"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    )
    stddev = when(min_value == max_value, 0.0).otherwise(stddev_pop(finite_value))
    return struct(counts_and_range.alias("extent"), stddev.alias("std_value")).alias(
        channel
    )


def _medians_by_sorting(readings: DataFrame, channels: Sequence[str]) -> DataFrame:
    median = get(
        sort_array("values"), LOWER_MEDIAN.rank(F.size("values")).cast("int") - 1
    )
    return (
        readings.groupBy("flight_id")
        .agg(*(collect_list(name).alias(name) for name in channels))
        .unpivot("flight_id", list(channels), "channel", "values")
        .select(*_CHANNEL_KEY, median.alias("median_value"))
    )


def _medians_by_rank(
    readings: DataFrame, channels: Sequence[str], size: int
) -> DataFrame:
    values = readings.unpivot("flight_id", list(channels), "channel", "value")
    return compute_bracketed_quantiles(
        values, _CHANNEL_KEY, "value", {"median_value": LOWER_MEDIAN}, size
    )


def run_sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts, non-finite counts and summary statistics per flight and channel."""
    return sensor_profile(read_telemetry(spark, data_dir))

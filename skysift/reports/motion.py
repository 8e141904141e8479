"""Signal processing on the aircraft's motion: resampling, vibration and control response."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    timestamp_millis,
    try_add,
    when,
)

from skysift.functions.numeric import DECIMALS, finite, heading, is_finite, turn
from skysift.functions.time import SECOND_MS, floor_epoch_ms
from skysift.operators.lags import compute_lagged_correlations
from skysift.operators.samples import (
    filter_valid_time,
    aggregate_signal_points,
    filter_valid_flight_time,
)
from skysift.operators.timeline import with_bounded_window_columns
from skysift.schema import ATTITUDE, COMMANDS, FLIGHT_KEY, GYROSCOPE
from skysift.sources.dataset import read_telemetry


def resample_attitude(
    samples: DataFrame, step_ms: int = 10, max_gap_ms: int = 100
) -> DataFrame:
    """Resample each flight's attitude to a regular grid, interpolating gaps up to ``max_gap_ms``.

    Yaw is interpolated along the shortest arc. Samples with the same timestamp are deduplicated
    by keeping the smallest (roll, pitch, yaw).
    """
    for axis in ATTITUDE:
        samples = samples.filter(is_finite(axis))
    points = filter_valid_flight_time(samples).groupBy("timestamp", "flight_id")
    points = points.agg(F.min(struct(*ATTITUDE)).alias("own"))

    def build_lead_columns(window_spec: WindowSpec) -> dict[str, Column]:
        gap = lead("timestamp").over(window_spec) - col("timestamp")
        return {
            "next": lead("own").over(window_spec),
            "gap": when(gap <= max_gap_ms, gap),
        }

    # Each point yields the grid times from itself up to, but not including, the next point.
    timestamp = col("timestamp")
    grid_start = try_add(timestamp, pmod(-(timestamp % step_ms), lit(step_ms)))
    grid_end = timestamp + coalesce(col("gap") - 1, lit(0))
    grid = when(grid_start <= grid_end, sequence(grid_start, grid_end, lit(step_ms)))
    is_interpolated = col("grid_ms") > timestamp

    def interpolate(axis: str) -> Column:
        start_angle = col("own")[axis]
        delta = col("next")[axis] - start_angle
        fraction = (col("grid_ms") - timestamp) / col("gap")
        if axis == "yaw":
            interpolated_angle = heading(start_angle + turn(delta) * fraction)
        else:
            interpolated_angle = start_angle + delta * fraction
        return (
            when(is_interpolated, interpolated_angle).otherwise(start_angle).alias(axis)
        )

    return (
        with_bounded_window_columns(
            points, FLIGHT_KEY, "timestamp", build_lead_columns, ahead_ms=max_gap_ms
        )
        .withColumn("grid_ms", explode(grid))
        .select(
            "flight_id",
            "grid_ms",
            *map(interpolate, ATTITUDE),
            is_interpolated.alias("interpolated")
        )
    )


def compute_vibration_spectrum(
    samples: DataFrame, low_hz: int = 5, high_hz: int = 45, min_points: int = 90
) -> DataFrame:
    """Find the dominant frequency of vertical acceleration in each second of flight.

    Seconds with fewer than ``min_points`` points or a constant signal are skipped. Timestamps are
    whole milliseconds, so a second's unevenly spaced points fit a 1000-slot grid exactly, and one
    FFT of that grid gives the amplitude at every integer frequency.
    """

    @arrow_udf("peak_hz int, peak_amplitude double")
    def find_spectral_peak(offsets: pa.Array, values: pa.Array) -> pa.Array:
        sizes = offsets.value_lengths().to_numpy()
        row_idx = np.repeat(np.arange(sizes.size), sizes)
        readings = values.flatten().to_numpy()
        grid = np.zeros((sizes.size, SECOND_MS))
        centred = readings - (np.bincount(row_idx, readings) / sizes)[row_idx]
        grid[row_idx, offsets.flatten().to_numpy()] = centred
        amplitudes = (
            2 * np.abs(np.fft.rfft(grid)[:, low_hz : high_hz + 1]) / sizes[:, None]
        )
        peak_idx = amplitudes.round(DECIMALS).argmax(axis=1)
        peaks = [
            (peak_idx + low_hz).astype(np.int32),
            amplitudes[np.arange(sizes.size), peak_idx],
        ]
        return pa.StructArray.from_arrays(peaks, ["peak_hz", "peak_amplitude"])

    second_start = timestamp_millis(floor_epoch_ms("timestamp", SECOND_MS)).alias(
        "second_start"
    )
    point = struct(pmod("timestamp", lit(SECOND_MS)).alias("offset"), "az")
    return (
        aggregate_signal_points(
            filter_valid_time(samples).filter(is_finite("az")), ["az"]
        )
        .groupBy(second_start, "flight_id")
        .agg(count("*").alias("points"), collect_list(point).alias("signal"))
        .filter(col("points") >= min_points)
        .filter(array_min("signal.az") < array_max("signal.az"))
        .withColumn("peak", find_spectral_peak("signal.offset", "signal.az"))
        .select("flight_id", "second_start", "points", "peak.*")
    )


def compute_command_response_lag(
    samples: DataFrame, bin_ms: int = 20, max_lag_ms: int = 300, min_pairs: int = 30
) -> DataFrame:
    """Find the lag that best correlates command and angular rate, per flight and axis."""
    bins = (
        filter_valid_flight_time(samples)
        .groupBy("flight_id", floor_epoch_ms("timestamp", bin_ms).alias("bin_ms"))
        .agg(*(avg(finite(channel)).alias(channel) for channel in COMMANDS + GYROSCOPE))
    )
    channels_by_axis = dict(zip(ATTITUDE, zip(COMMANDS, GYROSCOPE)))
    ranking_key = struct(F.round("corr", DECIMALS), -col("lag_ms"))
    return (
        compute_lagged_correlations(bins, "bin_ms", channels_by_axis, 0, max_lag_ms)
        .filter((col("pairs") >= min_pairs) & col("corr").isNotNull())
        .groupBy("flight_id", col("pair").alias("axis"))
        .agg(max_by(struct("lag_ms", "pairs", "corr"), ranking_key).alias("best"))
        .select("flight_id", "axis", "best.*")
    )


def run_resample_attitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each flight's attitude to 100 Hz."""
    return resample_attitude(read_telemetry(spark, data_dir))


def run_vibration_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dominant vibration frequency in each second of flight."""
    return compute_vibration_spectrum(read_telemetry(spark, data_dir))


def run_command_response_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the response lag to control commands per flight and axis."""
    return compute_command_response_lag(read_telemetry(spark, data_dir))

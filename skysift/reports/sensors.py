"""Reports on individual sensor faults that the quality score misses or misclassifies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from skysift.config import RULES, Rules
from skysift.functions.numeric import is_finite, magnitude, turn
from skysift.functions.time import SECOND_MS
from skysift.operators.features import exceeds_jitter_limit
from skysift.operators.joins import null_safe_join, broadcast_if_small
from skysift.operators.quality import is_too_noisy
from skysift.operators.ranks import LOWER_MEDIAN, UPPER_MEDIAN, with_quantiles
from skysift.operators.samples import filter_valid_time, aggregate_signal_points
from skysift.operators.timeline import (
    merge_adjacent_intervals,
    last_non_null_before,
    with_bounded_window_columns,
)
from skysift.operators.windows import aggregate_by_window, window_start
from skysift.schema import (
    ACCELEROMETER,
    FLIGHT_KEY,
    GYROSCOPE,
    MAGNETOMETER,
    WINDOW_KEY,
)
from skysift.sources.dataset import read_telemetry
from skysift.storage.scratch import materialize


def detect_stuck_sensors(
    samples: DataFrame,
    channels: Sequence[str] = ACCELEROMETER + GYROSCOPE + MAGNETOMETER,
    min_points: int = 20,
    max_step_ms: int = SECOND_MS,
) -> DataFrame:
    """Find intervals of constant sensor readings, which the noise check treats as clean data.

    Missing readings do not end an interval, but more than ``max_step_ms`` without a reading does.
    """

    def build_repeat_columns(window_spec: WindowSpec) -> dict[str, Column]:
        def detect_repeat(channel: str) -> Column:
            value = col(channel)
            timestamp = col("timestamp")
            prev_ms = last_non_null_before(
                when(value.isNotNull(), timestamp), window_spec
            )
            is_repeat = (value == last_non_null_before(value, window_spec)) & (
                timestamp - prev_ms <= max_step_ms
            )
            return when(
                is_repeat, struct(prev_ms.alias("start_ms"), value.alias("stuck_value"))
            )

        return {channel: detect_repeat(channel) for channel in channels}

    # Keep only pairs of consecutive equal readings. Healthy sensors produce few of these.
    points = aggregate_signal_points(samples, channels)
    repeats = (
        with_bounded_window_columns(
            points, FLIGHT_KEY, "timestamp", build_repeat_columns, back_ms=max_step_ms
        )
        .unpivot(["flight_id", "timestamp"], list(channels), "channel", "link")
        .filter("link IS NOT NULL")
        .selectExpr(
            "flight_id", "channel", "link.*", "timestamp AS end_ms", "1L AS steps"
        )
    )
    aggs = {"steps": F.sum, "stuck_value": F.max}
    has_min_points = col("steps") >= min_points - 1
    return merge_adjacent_intervals(
        repeats, ("flight_id", "channel"), aggs, has_min_points
    ).selectExpr(
        "flight_id",
        "channel",
        "start_ms AS first_ms",
        "end_ms AS last_ms",
        "steps + 1 AS points",
        "stuck_value",
    )


def despike_gyro(
    samples: DataFrame,
    rules: Rules = RULES,
    radius_ms: int = 50,
    spike_threshold: float = 500.0,
) -> DataFrame:
    """Compute gyro noise per window, before and after a median filter replaces isolated spikes.

    A window is ``rescued`` if it fails the noise check before filtering and passes afterwards.
    """

    def collect_neighbours(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "around": collect_list("gx").over(
                window_spec.rangeBetween(-radius_ms, radius_ms)
            )
        }

    points = aggregate_signal_points(samples.filter(is_finite("gx")), ["gx"])
    points = with_bounded_window_columns(
        points, FLIGHT_KEY, "timestamp", collect_neighbours, radius_ms, radius_ms
    )
    median = expr(
        "(around[int((size(around) - 1) / 2)] + around[int(size(around) / 2)]) / 2"
    )
    points = points.withColumn("around", sort_array("around")).withColumn(
        "median", median
    )
    is_spike = F.abs(col("gx") - col("median")) > spike_threshold
    despiked_gx = when(is_spike, col("median")).otherwise(col("gx"))
    return (
        aggregate_by_window(
            points,
            count("*").alias("points"),
            count_if(is_spike).alias("glitches"),
            stddev_pop("gx").alias("gx_std_raw"),
            stddev_pop(despiked_gx).alias("gx_std_clean"),
            rules=rules,
        )
        .withColumn(
            "rescued",
            is_too_noisy("gx_std_raw", rules) & ~is_too_noisy("gx_std_clean", rules),
        )
        .drop("window_end")
    )


def heading_jitter(samples: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Compute yaw jitter per window, with and without correcting for angle wraparound.

    The corrected jitter uses each yaw's shortest signed angle from the window's minimum. A
    ``false_alarm`` is an anomaly that was raised only because the heading crossed north.
    """
    yaw = col("yaw")
    min_yaw = F.min("yaw")
    max_yaw = F.max("yaw")
    headings = (
        filter_valid_time(samples)
        .filter(is_finite(yaw))
        .select("flight_id", window_start(rules), yaw)
    )
    # One pass is enough if no value is 180 degrees or more above the minimum, or if exactly the
    # values west of north are.
    is_west = yaw >= 180
    crosses_north = (
        (F.max(when(~is_west, yaw)) - min_yaw < 180)
        & (F.min(when(is_west, yaw)) - min_yaw >= 180)
        & (max_yaw - min_yaw < 540)
    )
    unwrapped_std = when(max_yaw - min_yaw < 180, stddev_pop(yaw)).when(
        crosses_north, stddev_pop(when(is_west, yaw - 360).otherwise(yaw))
    )
    windows = headings.groupBy(*WINDOW_KEY).agg(
        stddev_pop(yaw).alias("yaw_jitter"),
        unwrapped_std.alias("heading_jitter"),
        min_yaw.alias("low"),
    )
    windows = materialize(windows, "headings")
    resolved = windows.filter("heading_jitter IS NOT NULL").drop("low")
    unresolved = windows.filter("heading_jitter IS NULL")
    if not unresolved.isEmpty():
        resolved = resolved.unionByName(
            null_safe_join(
                headings,
                broadcast_if_small(unresolved, "spinning"),
                WINDOW_KEY,
                "inner",
            )
            .groupBy(*WINDOW_KEY, "yaw_jitter")
            .agg(stddev_pop(turn(yaw - col("low"))).alias("heading_jitter"))
        )
    is_false_alarm = exceeds_jitter_limit("yaw_jitter", rules) & ~exceeds_jitter_limit(
        "heading_jitter", rules
    )
    return resolved.withColumn("false_alarm", is_false_alarm)


def compute_magnetometer_disturbance(
    samples: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Compute field strength's mean absolute deviation from the flight median, at high and low EMI.

    The strength of the earth's field does not depend on attitude, so any change is disturbance.
    """
    for channel in (*MAGNETOMETER, "emi_noise"):
        samples = samples.filter(is_finite(channel))
    field_strengths = samples.filter("flight_id IS NOT NULL").select(
        "flight_id",
        magnitude(*MAGNETOMETER).alias("strength"),
        (col("emi_noise") > rules.spike_level).alias("high"),
    )
    median_quantiles = {"lower": LOWER_MEDIAN, "upper": UPPER_MEDIAN}
    median = (col("lower") + col("upper")) / 2
    abs_deviation = F.abs(col("strength") - median)
    return (
        with_quantiles(field_strengths, FLIGHT_KEY, "strength", median_quantiles)
        .groupBy("flight_id")
        .agg(
            count("*").alias("samples"),
            F.max(median).alias("field_median"),
            count_if("high").alias("high_samples"),
            avg(when(col("high"), abs_deviation)).alias("stray_high"),
            avg(when(~col("high"), abs_deviation)).alias("stray_low"),
        )
    )


def run_stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the intervals in which an inertial or magnetic sensor was stuck at one value."""
    return detect_stuck_sensors(read_telemetry(spark, data_dir))


def run_despike_gyro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gyro noise per window, before and after spike removal."""
    return despike_gyro(read_telemetry(spark, data_dir))


def run_heading_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wraparound-corrected yaw jitter per window and flag false-positive anomalies."""
    return heading_jitter(read_telemetry(spark, data_dir))


def run_magnetometer_disturbance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of EMI on each flight's magnetometer."""
    return compute_magnetometer_disturbance(read_telemetry(spark, data_dir))

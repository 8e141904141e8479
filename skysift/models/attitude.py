"""Estimate the aircraft's attitude independently from its raw sensors.

This is a complementary smoother. Gravity gives roll and pitch, and the magnetic field gives the
heading; both are noisy but do not drift. The integrated gyro rates are smooth but drift. The gyro
therefore tracks short-term motion, and a centred moving average corrects its offset:

    fused = gyro + moving average of (measured - gyro)

Interference distorts the magnetometer and accelerometer readings but does not affect the gyro.
During a spike, the correction is interpolated from the spike-free data on either side.

The aircraft's reported angles are not inputs to the estimate. They are used only for comparison.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    cos,
    greatest,
    lag,
    last,
    lit,
    max_by,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from skysift.config import RULES, Rules
from skysift.functions.numeric import finite, heading, is_true, turn
from skysift.functions.time import SECOND_MS, floor_epoch_ms
from skysift.operators.joins import broadcast_if_small
from skysift.operators.samples import filter_valid_time, filter_valid_flight_time
from skysift.operators.timeline import with_bounded_window_columns
from skysift.operators.windows import aggregate_by_window
from skysift.schema import ACCELEROMETER, ATTITUDE, FLIGHT_KEY, GYROSCOPE, MAGNETOMETER
from skysift.sources.dataset import read_telemetry
from skysift.storage.scratch import materialize

# The smoother runs at 50 Hz, the lowest telemetry rate of any aircraft.
STEP_MS = 20
# The gyro is not integrated across gaps longer than this.
MAX_STEP_MS = 100
# Gyro readings above this rate, in degrees per second, are treated as glitches.
MAX_RATE = 1000.0

# Ridge term that keeps the gyro scale factor near 1 for flights with little rotation.
_GYRO_RIDGE = 1.0

# Angles in radians: tilt from gravity, then heading from the tilt-compensated magnetic field.
_TILT_EXPRS = {
    "roll_measured": "atan2(ay, az)",
    "pitch_measured": "atan2(-ax, hypot(ay, az))",
}
_HEADING_EXPR = """atan2(
    mz * sin(roll_measured) - my * cos(roll_measured),
    mx * cos(pitch_measured)
        + (my * sin(roll_measured) + mz * cos(roll_measured)) * sin(pitch_measured))"""

# The gyro measures body-frame rates; these expressions convert them to Euler angle rates.
_TURN_RATE_EXPR = "(gy * sin(roll_measured) + gz * cos(roll_measured))"
_EULER_RATE_EXPRS = {
    "roll": f"gx + {_TURN_RATE_EXPR} * tan(pitch_measured)",
    "pitch": "gy * cos(roll_measured) - gz * sin(roll_measured)",
    "yaw": f"try_divide({_TURN_RATE_EXPR}, cos(pitch_measured))",
}


def fuse_attitude(
    samples: DataFrame,
    rules: Rules = RULES,
    radius_ms: int = 200,
    bridge_ms: int = 2500,
    tilt_limit: float = 2.0,
    heading_limit: float = 10.0,
) -> DataFrame:
    """Return each window's final fused angles and the reported angles' deviation from the estimate.

    A fused angle is null only where its sensor readings are missing. For each angle, ``drift`` is
    the mean difference in degrees, ``error`` is the RMS difference, and ``offset`` is the flight's
    mean drift outside spikes. ``drifting`` flags a drift above its limit, and ``under_emi`` flags
    such a drift during a spike. The heading offset is subtracted before checking the limit, since
    declination and the airframe's iron bias any compass away from true north.
    """
    is_calm = ~is_true(col("emi") > rules.spike_level)
    steps = materialize(
        _compute_angle_deltas(_steps(samples).withColumn("calm", is_calm), bridge_ms),
        "steps",
    )
    scales = broadcast_if_small(
        _fit_gyro_scales(steps.filter("calm AND was_calm")), "gyro-scales"
    )
    fused = _with_fused_angles(
        steps.join(scales, "flight_id", "left"), radius_ms, bridge_ms
    )

    agg_exprs = [expr for axis in ATTITUDE for expr in _window_aggregates(axis)]
    windows = aggregate_by_window(
        fused, *agg_exprs, F.max("emi").alias("emi"), rules=rules
    )
    windows = materialize(windows.drop("window_end"), "attitude-windows")
    offsets = [
        _circular_mean(col(f"{axis}_drift")).alias(f"{axis}_offset")
        for axis in ATTITUDE
    ]
    offsets = broadcast_if_small(
        windows.filter(is_calm).groupBy("flight_id").agg(*offsets), "attitude-offsets"
    )

    has_tilt_drift = greatest(F.abs("roll_drift"), F.abs("pitch_drift")) > tilt_limit
    has_heading_drift = (
        F.abs(turn(col("yaw_drift") - zeroifnull("yaw_offset"))) > heading_limit
    )
    is_drifting = is_true(has_tilt_drift | has_heading_drift)
    flags = {"drifting": is_drifting, "under_emi": is_drifting & ~is_calm}
    flagged = windows.join(offsets, "flight_id", "left").withColumns(flags)
    return flagged.withColumnRenamed("emi", "emi_max")


def _circular_mean(degrees: Column, frame: WindowSpec | None = None) -> Column:
    means = avg(sin(radians(degrees))), avg(cos(radians(degrees)))
    return F.degrees(atan2(*(mean.over(frame) if frame else mean for mean in means)))


def _steps(samples: DataFrame) -> DataFrame:
    """Resample readings to fixed time steps and derive the measured angles and Euler rates."""
    steps = (
        filter_valid_flight_time(filter_valid_time(samples))
        .groupBy("flight_id", floor_epoch_ms("timestamp", STEP_MS).alias("timestamp"))
        .agg(
            *(avg(finite(name)).alias(name) for name in ACCELEROMETER + MAGNETOMETER),
            *(
                avg(when(F.abs(name) < MAX_RATE, col(name))).alias(name)
                for name in GYROSCOPE
            ),
            *(_circular_mean(finite(axis)).alias(axis) for axis in ATTITUDE),
            F.max(finite("emi_noise")).alias("emi"),
        )
        .withColumns({name: F.expr(formula) for name, formula in _TILT_EXPRS.items()})
        .withColumn("yaw_measured", F.expr(_HEADING_EXPR))
    )
    rates = {axis: F.expr(formula) for axis, formula in _EULER_RATE_EXPRS.items()}
    return steps.select(
        "flight_id",
        "timestamp",
        "emi",
        *ATTITUDE,
        *(F.degrees(f"{axis}_measured").alias(f"{axis}_measured") for axis in ATTITUDE),
        *(
            when(F.abs(r) < MAX_RATE, r).alias(f"{axis}_rate")
            for axis, r in rates.items()
        ),
    )


def _compute_angle_deltas(steps: DataFrame, bridge_ms: int) -> DataFrame:
    """Add each angle's measured (``change``) and gyro (``by_gyro``) delta from the previous step."""

    def build_delta_columns(window_spec: WindowSpec) -> dict[str, Column]:
        elapsed = col("timestamp") - lag("timestamp").over(window_spec)
        columns = {"was_calm": lag("calm").over(window_spec)}
        for axis in ATTITUDE:
            angle = col(f"{axis}_measured")
            rate = col(f"{axis}_rate")
            prev_rate = lag(rate).over(window_spec)
            gyro_delta = (
                coalesce((rate + prev_rate) / 2, rate, prev_rate) * elapsed / SECOND_MS
            )
            measured_delta = turn(angle - lag(angle).over(window_spec))
            columns[f"{axis}_by_gyro"] = when(elapsed <= MAX_STEP_MS, gyro_delta)
            columns[f"{axis}_change"] = when(elapsed <= bridge_ms, measured_delta)
        return columns

    deltas = with_bounded_window_columns(
        steps, FLIGHT_KEY, "timestamp", build_delta_columns, back_ms=bridge_ms
    )
    return deltas.drop(*(f"{axis}_rate" for axis in ATTITUDE))


def _fit_gyro_scales(calm_steps: DataFrame) -> DataFrame:
    """Fit a least-squares scale factor from gyro deltas to measured deltas per flight and angle.

    The factor is near 0 if the gyro reports only noise, so the estimate relies on the other sensors.
    """
    scales = []
    for axis in ATTITUDE:
        measured_delta = col(f"{axis}_change")
        gyro_delta = when(measured_delta.isNotNull(), col(f"{axis}_by_gyro"))
        sum_xy, sum_xx = (
            F.sum(gyro_delta * delta) + _GYRO_RIDGE
            for delta in (measured_delta, gyro_delta)
        )
        scales.append((sum_xy / sum_xx).alias(f"{axis}_scale"))
    return calm_steps.groupBy("flight_id").agg(*scales)


def _with_fused_angles(steps: DataFrame, radius_ms: int, bridge_ms: int) -> DataFrame:
    """Add each angle's ``fused`` value: the integrated gyro plus the nearest anchors' correction."""
    timestamp = col("timestamp")

    def integrate_gyro(axis: str, window_spec: WindowSpec) -> dict[str, Column]:
        gyro_delta = col(f"{axis}_by_gyro") * coalesce(f"{axis}_scale", lit(1.0))
        return {
            "gyro": F.sum(coalesce(gyro_delta, f"{axis}_change", lit(0.0))).over(
                window_spec
            )
        }

    def estimate_corrections(axis: str, window_spec: WindowSpec) -> dict[str, Column]:
        residual = col(f"{axis}_measured") - col(f"{axis}_gyro")
        calm_residual = when(col("calm"), residual)
        frame = window_spec.rangeBetween(-radius_ms, radius_ms)
        anchor = struct(
            timestamp.alias("time"), _circular_mean(calm_residual, frame).alias("level")
        )
        return {
            "anchor": when(calm_residual.isNotNull(), anchor),
            "rough": _circular_mean(residual, frame),
        }

    def find_anchors(axis: str, window_spec: WindowSpec) -> dict[str, Column]:
        nearest = last(f"{axis}_anchor", ignorenulls=True)
        return {
            "before": nearest.over(window_spec),
            "after": nearest.over(window_spec.orderBy(timestamp.desc())),
        }

    def apply_per_axis(stage: Callable, window_spec: WindowSpec) -> dict[str, Column]:
        return {
            f"{a}_{name}": value
            for a in ATTITUDE
            for name, value in stage(a, window_spec).items()
        }

    def fuse_angle(axis: str) -> Column:
        correction = _interpolate(
            col(f"{axis}_before"), col(f"{axis}_after"), timestamp, bridge_ms
        )
        return col(f"{axis}_gyro") + coalesce(correction, f"{axis}_rough")

    stages = [
        partial(apply_per_axis, stage)
        for stage in (integrate_gyro, estimate_corrections, find_anchors)
    ]
    context_ms = bridge_ms + radius_ms
    anchored = with_bounded_window_columns(
        steps, FLIGHT_KEY, "timestamp", stages, context_ms, context_ms
    )
    return anchored.withColumns(
        {f"{axis}_fused": fuse_angle(axis) for axis in ATTITUDE}
    )


def _interpolate(
    prev_anchor: Column, next_anchor: Column, timestamp: Column, bridge_ms: int
) -> Column:
    """Interpolate linearly between two anchors, or use the only one within ``bridge_ms``."""
    prev_gap = timestamp - prev_anchor["time"]
    next_gap = next_anchor["time"] - timestamp
    start = when(prev_gap <= bridge_ms, prev_anchor["level"])
    end = when(next_gap <= bridge_ms, next_anchor["level"])
    return coalesce(
        start + turn(end - start) * try_divide(prev_gap, prev_gap + next_gap),
        start,
        end,
    )


def _window_aggregates(axis: str) -> list[Column]:
    fused = (heading if axis == "yaw" else turn)(col(f"{axis}_fused"))
    drift = turn(col(axis) - col(f"{axis}_fused"))
    return [
        max_by(fused, when(fused.isNotNull(), col("timestamp"))).alias(f"fused_{axis}"),
        avg(drift).alias(f"{axis}_drift"),
        sqrt(avg(drift * drift)).alias(f"{axis}_error"),
    ]


def run_fuse_attitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate attitude for each window in a dataset and flag drift in the reported attitude."""
    return fuse_attitude(read_telemetry(spark, data_dir))

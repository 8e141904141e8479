"""Data quality metrics, scores and rule checks for each window of sensor data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    stddev_pop,
    when,
    window,
)

from skysift.config import RULES, Rules
from skysift.functions.numeric import ColumnOrName, column
from skysift.functions.time import format_duration
from skysift.operators.windows import aggregate_by_window
from skysift.schema import ACCELEROMETER, GYROSCOPE
from skysift.sources.dataset import read_telemetry

RULES_VIEW = "qc_rules"

# Relative error that summation order can introduce in a standard deviation.
_ROUNDING_TOLERANCE = 1e-13


def any_missing(channels: Sequence[str]) -> Column:
    """Return whether any of the given channels is null."""
    return expr(" OR ".join(f"{channel} IS NULL" for channel in channels))


def is_too_noisy(stddev: ColumnOrName, rules: Rules = RULES) -> Column:
    """Return whether a gyro's standard deviation is at or above the noise cap.

    NaN yields true; null yields null. The tolerance is needed because a standard deviation equal
    to the cap can round to just below it, depending on row order.
    """
    return column(stddev) >= rules.gyro_noise_cap * (1 - _ROUNDING_TOLERANCE)


def with_quality_score(windows: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Add three 0/1 flags and their weighted sum, from ``count``, ``gx_std`` and ``emi_max``.

    Only explicit failures lose points: a null metric passes, while NaN fails.
    """
    checks = {
        "qc_missing_ok": (col("count") < rules.min_samples, rules.completeness_points),
        "qc_noise_ok": (is_too_noisy("gx_std", rules), rules.noise_points),
        "qc_emi_ok": (col("emi_max") >= rules.emi_cap, rules.emi_points),
    }
    flags = {name: when(failed, 0).otherwise(1) for name, (failed, _) in checks.items()}
    score = sum(flags[name] * points for name, (_, points) in checks.items())
    return windows.withColumns({**flags, "qc_score": score})


def compute_sensor_stats(
    samples: DataFrame, rules: Rules = RULES, *more: Column
) -> DataFrame:
    """Compute per-window row count, IMU standard deviations, EMI statistics and maximum RSSI."""
    return aggregate_by_window(
        samples,
        count("*").alias("count"),
        *(stddev_pop(axis).alias(f"{axis}_std") for axis in ACCELEROMETER + GYROSCOPE),
        F.max("emi_noise").alias("emi_max"),
        avg("emi_noise").alias("emi_avg"),
        F.max("rssi").alias("rssi_max"),
        *more,
        rules=rules,
    )


def score_windows(samples: DataFrame, rules: Rules = RULES, *more: Column) -> DataFrame:
    """Build the ``qc_windowed`` table: window statistics, ``more`` aggregates, flags and score."""
    return with_quality_score(compute_sensor_stats(samples, rules, *more), rules)


def summarize_quality(scored_windows: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Build the ``qc_flight_summary`` table: unweighted means of windows per flight and period.

    Windows are bucketed by end time, so the last window of a period counts in the next period.
    """
    period = window("window_end", format_duration(rules.summary_ms)).alias("period")
    aggregates = {
        "windows": count("*"),
        "qc_avg": avg("qc_score"),
        "emi_peak": F.max("emi_max"),
        "ax_std_avg": avg("ax_std"),
        "gx_std_avg": avg("gx_std"),
    }
    return (
        scored_windows.groupBy("flight_id", period)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .selectExpr(
            "period.start AS win_start",
            "period.end AS win_end",
            "flight_id",
            *aggregates,
        )
    )


def compute_rule_metrics(samples: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Compute the per-window metrics used by the four data quality rules."""
    return aggregate_by_window(
        samples,
        count("*").alias("sample_count"),
        count_if(any_missing(ACCELEROMETER)).alias("imu_nulls"),
        count_if(any_missing(GYROSCOPE)).alias("gyro_nulls"),
        stddev_pop("gx").alias("gx_std"),
        F.max("emi_noise").alias("emi_max"),
        rules=rules,
    )


def check_rules(metrics: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Add a pass/fail column per rule. Unlike in the score, a null metric yields null."""
    return metrics.withColumns(
        {
            "ok_min_samples": col("sample_count") >= rules.min_samples,
            "ok_no_nulls": col("imu_nulls") + col("gyro_nulls") == 0,
            "ok_noise": ~is_too_noisy("gx_std", rules),
            "ok_emi": col("emi_max") < rules.emi_cap,
        }
    )


def run_scored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every window of a dataset in one batch, including all late-arriving samples."""
    return score_windows(read_telemetry(spark, data_dir))


def run_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-minute quality summaries of a dataset in one batch."""
    return summarize_quality(run_scored_windows(spark, data_dir))


def run_quality_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a dataset's windows and register their metrics as the temp view ``qc_rules``."""
    compute_rule_metrics(read_telemetry(spark, data_dir)).createOrReplaceTempView(
        RULES_VIEW
    )
    return check_rules(spark.table(RULES_VIEW))

"""Per-window aircraft stability features and their correlation with interference (EMI)."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop

from skysift.config import RULES, Rules
from skysift.functions.correlation import pair_moments, pearson
from skysift.functions.numeric import ColumnOrName, column, fraction_true
from skysift.operators.windows import aggregate_by_window
from skysift.schema import ATTITUDE, COMMANDS
from skysift.sources.dataset import read_telemetry

# Relative error that summation order can introduce in the standard deviation of angles up to 360.
_ROUNDING_TOLERANCE = 1e-12


def exceeds_jitter_limit(jitter: ColumnOrName, rules: Rules = RULES) -> Column:
    """Return whether an angle's jitter exceeds the limit. NaN yields true; null yields null.

    The tolerance is needed because a standard deviation equal to the limit can round to just
    above it, depending on row order.
    """
    return column(jitter) > rules.anomaly_jitter * (1 + _ROUNDING_TOLERANCE)


def jitter_column_name(channel: str) -> str:
    """Return the jitter feature column name for an attitude or command channel."""
    return f"{channel.removeprefix('cmd_')}_jitter"


def window_features(
    samples: DataFrame, rules: Rules = RULES, *more: Column
) -> DataFrame:
    """Build the ``features`` table: per-window jitter, EMI, ``more`` aggregates and two flags.

    Jitter is the non-circular population standard deviation, so a heading that crosses north
    produces high jitter. A flag is null if it cannot be evaluated because of missing readings.
    """
    metrics = aggregate_by_window(
        samples,
        *(
            stddev_pop(channel).alias(jitter_column_name(channel))
            for channel in ATTITUDE + COMMANDS
        ),
        F.max("emi_noise").alias("emi_max"),
        avg("emi_noise").alias("emi_avg"),
        *more,
        rules=rules,
    )
    jitter_exceeded = [
        exceeds_jitter_limit(jitter_column_name(axis), rules) for axis in ATTITUDE
    ]
    return metrics.withColumns(
        {
            "perf_anomaly": reduce(operator.or_, jitter_exceeded),
            "emi_spike": col("emi_max") > rules.spike_level,
        }
    )


def attitude_moments() -> list[Column]:
    """Return moment aggregates of mean EMI against each angle's jitter, aliased by angle."""
    return [
        pair_moments("emi_avg", jitter_column_name(axis)).alias(axis)
        for axis in ATTITUDE
    ]


def attitude_correlations() -> list[Column]:
    """Return the ``corr_emi_<angle>`` columns, computed from the ``attitude_moments`` columns."""
    return [pearson(axis).alias(f"corr_emi_{axis}") for axis in ATTITUDE]


def compute_emi_correlation(features: DataFrame) -> DataFrame:
    """Compute each flight's EMI-jitter correlations and fraction of windows with both flags set.

    ``p_anomaly_and_emi`` is a fraction of all the flight's windows, not a conditional probability.
    """
    joint_rate = fraction_true(col("emi_spike") & col("perf_anomaly")).alias(
        "p_anomaly_and_emi"
    )
    flight_stats = features.groupBy("flight_id").agg(*attitude_moments(), joint_rate)
    return flight_stats.select(
        "flight_id", *attitude_correlations(), "p_anomaly_and_emi"
    )


def run_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features of every window of a dataset in one batch."""
    return window_features(read_telemetry(spark, data_dir))

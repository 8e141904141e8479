"""Cluster windows into operating states and score anomalies without fixed thresholds."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    covar_pop,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
)

from skysift.config import RULES, Rules
from skysift.functions.numeric import TOLERANCE, is_finite
from skysift.models.fitting import with_clusters
from skysift.operators.features import exceeds_jitter_limit
from skysift.operators.quality import is_too_noisy
from skysift.operators.windows import aggregate_by_window
from skysift.schema import WINDOW_KEY
from skysift.sources.dataset import read_telemetry
from skysift.storage.lake import Lake
from skysift.storage.scratch import materialize

MODEL = "flight_states"
FEATURES = ("emi", "roll_spread", "pitch_spread", "gx_spread")

# A correlation matrix with an eigenvalue below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def behaviour_windows(samples: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return windows whose four features are finite, flagged ``normal`` if within the thresholds.

    Standard deviations are transformed with ln(1 + s) because they are heavily right-skewed.
    """
    roll_std, pitch_std, gyro_std = map(stddev_pop, ("roll", "pitch", "gx"))
    feature_exprs = (
        avg("emi_noise"),
        log1p(roll_std),
        log1p(pitch_std),
        log1p(gyro_std),
    )
    is_normal = (
        (count("*") >= rules.min_samples)
        & (F.max("emi_noise") < rules.emi_cap)
        & ~is_too_noisy(gyro_std, rules)
        & ~exceeds_jitter_limit(greatest(roll_std, pitch_std), rules)
    )
    feature_cols = [expr.alias(name) for name, expr in zip(FEATURES, feature_exprs)]
    windows = aggregate_by_window(
        samples, is_normal.alias("normal"), *feature_cols, rules=rules
    )
    for name in FEATURES:
        windows = windows.filter(is_finite(name))
    return windows.drop("window_end")


def flight_states(windows: DataFrame, lake: Lake, num_states: int = 4) -> DataFrame:
    """Cluster behaviour windows into states, numbered in ascending order of interference.

    The scaler and cluster centres are saved to the lake for labelling new windows.
    """
    clustered = with_clusters(windows, FEATURES, num_states, lake, MODEL)
    return clustered.select(*WINDOW_KEY, F.col("cluster").alias("state"))


def score_window_anomalies(windows: DataFrame) -> DataFrame:
    """Return each window's Mahalanobis ``distance`` from the normal windows of all flights.

    All distances are null if the covariance matrix of the normal windows is singular.
    """
    num_features = len(FEATURES)
    pairs = combinations_with_replacement(FEATURES, 2)
    moments = array(*map(avg, FEATURES)), array(*(covar_pop(a, b) for a, b in pairs))
    mean, upper_triangle = windows.filter("normal").agg(*moments).first()
    covariance = np.zeros((num_features, num_features))
    covariance[np.triu_indices(num_features)] = [
        value or 0.0 for value in upper_triangle
    ]
    distance = _mahalanobis(mean, covariance + np.triu(covariance, 1).T)
    return windows.select(*WINDOW_KEY, "normal", distance.alias("distance"))


def _mahalanobis(mean: list[float], covariance: np.ndarray) -> Column:
    stddev = np.sqrt(covariance.diagonal())
    if (
        not np.isfinite(covariance).all()
        or stddev.min() <= TOLERANCE
        or np.linalg.eigvalsh(covariance / np.outer(stddev, stddev)).min()
        < _SINGULARITY_TOLERANCE
    ):
        return lit(None).cast("double")
    centred_cols = [F.col(name) - centre for name, centre in zip(FEATURES, mean)]
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    whitened_cols = [
        sum(weight * col for weight, col in zip(row, centred_cols)) for row in whitening
    ]
    return sqrt(sum(col * col for col in whitened_cols))


def _materialize_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        behaviour_windows(read_telemetry(spark, data_dir)), "behaviour-windows"
    )


def run_flight_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each window in a dataset an operating state, ordered from low to high interference."""
    return flight_states(
        _materialize_windows(spark, data_dir), Lake.scratch(spark, MODEL)
    )


def run_unusual_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window in a dataset by its distance from the fleet's normal behaviour."""
    return score_window_anomalies(_materialize_windows(spark, data_dir))

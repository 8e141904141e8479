"""Estimate the sensitivity of each flight's roll jitter to interference using Huber regression.

The loss is quadratic for small residuals and linear for large ones, so gusts and glitches do not
dominate the fit. It is minimised by iteratively reweighted least squares (IRLS), which never
increases the loss.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    lit,
    pandas_udf,
    regr_intercept,
    regr_slope,
    sort_array,
    struct,
    when,
)

from skysift.functions.numeric import is_finite
from skysift.operators.features import run_window_features
from skysift.operators.joins import null_safe_join
from skysift.operators.skew import (
    MAX_GROUP_ROWS,
    transform_by_group_size,
    iterate_until_done,
)
from skysift.schema import FLIGHT_KEY
from skysift.storage.scratch import materialize

# The residual, in degrees, at which the loss switches from quadratic to linear.
HUBER_DELTA = 0.5

# A fit requires at least MIN_WINDOWS windows and an interference range above MIN_EMI_RANGE.
MIN_WINDOWS = 20
MIN_EMI_RANGE = 0.01

# Iteration stops when the relative decrease in loss is at or below this tolerance.
_CONVERGENCE_TOLERANCE = 1e-9

_FIT_COLUMNS = ("intercept", "slope", "loss")


def robust_emi_slope(features: DataFrame, limit: int = MAX_GROUP_ROWS) -> DataFrame:
    """Return the ``intercept`` and ``slope`` that minimise each flight's mean Huber ``loss``.

    Flights with up to ``limit`` windows are fitted within a single task; longer ones use one
    distributed aggregation per iteration. Both paths start from the least-squares fit and use the
    same updates and convergence criterion.
    """
    points = features.where(is_finite("emi_avg") & is_finite("roll_jitter"))
    points = points.selectExpr("flight_id", "emi_avg AS x", "roll_jitter AS y")

    def fit_long_flights(df: DataFrame, _size: int) -> DataFrame:
        return _fit_distributed(materialize(df, "long-flights"))

    def fit_short_flights(df: DataFrame) -> DataFrame:
        return _with_huber_fit(
            _filter_fittable_flights(_collect_points_by_flight(df))
        ).select("flight_id", "windows", *_FIT_COLUMNS)

    points = materialize(points, "jitter-points")
    return transform_by_group_size(
        points, FLIGHT_KEY, fit_short_flights, fit_long_flights, limit
    )


def _collect_points_by_flight(points: DataFrame) -> DataFrame:
    return points.groupBy("flight_id").agg(
        count("*").alias("windows"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        sort_array(collect_list(struct("x", "y"))).alias("points"),
    )


def _filter_fittable_flights(flights: DataFrame) -> DataFrame:
    has_sufficient_range = col("high") - col("low") > MIN_EMI_RANGE
    return flights.where((col("windows") >= MIN_WINDOWS) & has_sufficient_range)


def _fit_huber(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    weights, prev_loss = np.ones_like(x), math.inf
    while True:
        mean_x = weights @ x / weights.sum()
        mean_y = weights @ y / weights.sum()
        weighted_dx = weights * (x - mean_x)
        slope = weighted_dx @ (y - mean_y) / (weighted_dx @ (x - mean_x) or 1.0)
        intercept = mean_y - slope * mean_x
        residual = np.abs(y - intercept - slope * x)
        loss = np.where(
            residual <= HUBER_DELTA,
            residual * residual / 2,
            HUBER_DELTA * (residual - HUBER_DELTA / 2),
        ).mean()
        if not prev_loss - loss > _CONVERGENCE_TOLERANCE * loss:
            return intercept, slope, loss
        weights = HUBER_DELTA / np.maximum(residual, HUBER_DELTA)
        prev_loss = loss


def _with_huber_fit(groups: DataFrame) -> DataFrame:
    @pandas_udf("intercept double, slope double, loss double")
    def fit_huber_udf(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_fit_huber, xs, ys), columns=_FIT_COLUMNS)

    return groups.withColumn("line", fit_huber_udf("points.x", "points.y")).select(
        "*", "line.*"
    )


def _fit_distributed(points: DataFrame) -> DataFrame:
    initial_state = points.groupBy("flight_id").agg(
        count("*").alias("windows"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        regr_intercept("y", "x").alias("next_intercept"),
        regr_slope("y", "x").alias("next_slope"),
        lit(math.inf).alias("loss"),
    )
    x, y = col("x"), col("y")
    residual = F.abs(y - col("next_intercept") - col("next_slope") * x)
    loss = avg(
        when(residual <= HUBER_DELTA, residual * residual / 2).otherwise(
            HUBER_DELTA * (residual - HUBER_DELTA / 2)
        )
    )
    weight = HUBER_DELTA / greatest(residual, lit(HUBER_DELTA))
    mean_x, mean_y, mean_xx, mean_xy = (
        F.sum(weight * term) / F.sum(weight) for term in (x, y, x * x, x * y)
    )
    slope = (mean_xy - mean_x * mean_y) / (mean_xx - mean_x * mean_x)

    def run_iteration(state: DataFrame) -> DataFrame:
        return (
            null_safe_join(points, state, FLIGHT_KEY, "inner")
            .groupBy("flight_id")
            .agg(
                count("*").alias("windows"),
                F.max("next_intercept").alias("intercept"),
                F.max("next_slope").alias("slope"),
                loss.alias("loss"),
                (mean_y - slope * mean_x).alias("next_intercept"),
                slope.alias("next_slope"),
                (F.max(state["loss"]) <= loss * (1 + _CONVERGENCE_TOLERANCE)).alias(
                    "done"
                ),
            )
        )

    return iterate_until_done(
        _filter_fittable_flights(initial_state), run_iteration
    ).select("flight_id", "windows", *_FIT_COLUMNS)


def run_robust_emi_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust regression of roll jitter on interference for each flight in a dataset."""
    return robust_emi_slope(run_window_features(spark, data_dir))

"""Estimate each flight's gyro noise floor by sigma clipping.

Windows with noise more than ``CLIP_SIGMAS`` standard deviations above the mean are dropped
iteratively until convergence. The remaining windows give a baseline for comparison with the fixed
noise cap.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    pandas_udf,
    stddev_pop,
)

from skysift.config import RULES, Rules
from skysift.functions.numeric import TOLERANCE, is_finite
from skysift.operators.joins import null_safe_join
from skysift.operators.skew import (
    MAX_GROUP_ROWS,
    transform_by_group_size,
    iterate_until_done,
)
from skysift.operators.windows import aggregate_by_window
from skysift.schema import FLIGHT_KEY
from skysift.sources.dataset import read_telemetry
from skysift.storage.scratch import materialize

CLIP_SIGMAS = 3

_RESULT_COLUMNS = ("windows", "kept", "rounds", "noise_floor", "noise_spread")


def gyro_noise_floor(
    samples: DataFrame,
    rules: Rules = RULES,
    min_readings: int = 5,
    limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return initial and ``kept`` window counts, ``rounds``, and final mean and stddev per flight.

    A flight with up to ``limit`` windows is clipped within a single task. Longer flights are
    clipped together, with one distributed aggregation per iteration.
    """
    windows = aggregate_by_window(
        samples.where(is_finite("gx")),
        count("*").alias("readings"),
        stddev_pop("gx").alias("noise"),
        rules=rules,
    )
    windows = windows.where(col("readings") >= min_readings).select(
        "flight_id", "noise"
    )
    windows = materialize(windows, "gyro-noise")
    return transform_by_group_size(
        windows, FLIGHT_KEY, _sigma_clip_in_tasks, _sigma_clip_distributed, limit
    )


def _clip_threshold(mean: float | Column, stddev: float | Column) -> float | Column:
    return mean + CLIP_SIGMAS * stddev + TOLERANCE


def _sigma_clip(noise: np.ndarray) -> tuple:
    inliers, iterations = np.sort(noise), 0
    while inliers[-1] > (threshold := _clip_threshold(inliers.mean(), inliers.std())):
        inliers = inliers[inliers <= threshold]
        iterations = iterations + 1
    return noise.size, inliers.size, iterations, inliers.mean(), inliers.std()


def _sigma_clip_in_tasks(windows: DataFrame) -> DataFrame:
    @pandas_udf(
        "windows long, kept long, rounds int, noise_floor double, noise_spread double"
    )
    def sigma_clip_udf(noise_arrays: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_sigma_clip, noise_arrays), columns=_RESULT_COLUMNS)

    flights = windows.groupBy("flight_id").agg(collect_list("noise").alias("noise"))
    return flights.withColumn("result", sigma_clip_udf("noise")).select(
        "flight_id", "result.*"
    )


def _sigma_clip_distributed(windows: DataFrame, _size: int) -> DataFrame:
    windows = materialize(windows, "long-flights")

    def run_iteration(state: DataFrame) -> DataFrame:
        threshold = _clip_threshold(avg("noise"), stddev_pop("noise"))
        return (
            null_safe_join(windows, state, FLIGHT_KEY, "inner")
            .where("noise <= ceiling")
            .groupBy("flight_id")
            .agg(
                F.max("windows").alias("windows"),
                count("*").alias("kept"),
                (F.max("rounds") + 1).alias("rounds"),
                avg("noise").alias("noise_floor"),
                stddev_pop("noise").alias("noise_spread"),
                threshold.alias("ceiling"),
                (F.max("noise") <= threshold).alias("done"),
            )
        )

    initial_state = windows.groupBy("flight_id").agg(
        count("*").alias("windows"),
        lit(-1).alias("rounds"),
        lit(math.inf).alias("ceiling"),
    )
    return iterate_until_done(initial_state, run_iteration).select(
        "flight_id", *_RESULT_COLUMNS
    )


def run_gyro_noise_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gyro noise of each flight in a dataset, excluding outlier windows."""
    return gyro_noise_floor(read_telemetry(spark, data_dir))

"""Edge-case tests for jitter, flags and correlations."""

import math

import numpy as np
import pytest
from pyspark.sql import Window

from skysift.functions.correlation import pair_moments, pearson, pooled_moments, slope
from skysift.operators.features import compute_emi_correlation, window_features
from skysift.reports.interference import compute_anomaly_given_emi
from tests.samples import T0, make_telemetry_df, values, window


@pytest.mark.parametrize(
    ("readings", "anomaly", "spike"),
    [
        pytest.param({}, False, False, id="calm"),
        pytest.param(
            {"roll": [-2.5, 2.5], "emi_noise": 0.8}, False, False, id="at the limits"
        ),
        pytest.param(
            {"pitch": [-2.6, 2.6], "emi_noise": 0.81}, True, True, id="above them"
        ),
        pytest.param(
            {"cmd_ail": [-9.0, 9.0]}, False, False, id="commands raise nothing"
        ),
        pytest.param({"yaw": [359.0, 1.0]}, True, False, id="yaw is not unwrapped"),
        pytest.param({"yaw": None, "emi_noise": None}, None, None, id="undecided"),
        pytest.param(
            {"yaw": None, "roll": [0.0, 9.0]}, True, False, id="one axis decides"
        ),
        pytest.param({"roll": math.nan, "emi_noise": math.nan}, True, True, id="NaN"),
    ],
)
def test_anomaly_and_spike_flags(spark, readings, anomaly, spike):
    features_df = window_features(make_telemetry_df(spark, window(rows=2, **readings)))
    assert values(features_df, "perf_anomaly", "emi_spike") == [(anomaly, spike)]


def test_jitter_is_zero_for_one_reading_and_null_for_no_readings(spark):
    samples = window(rows=2, roll=[7.0, None], pitch=None, yaw=[359.0, 1.0])
    features_df = window_features(make_telemetry_df(spark, samples))
    assert values(features_df, "roll_jitter", "pitch_jitter", "yaw_jitter") == [
        (0.0, None, 179.0)
    ]


def test_joint_probability_differs_from_conditional_probability(spark):
    cases = [(0.9, 9.0), (0.9, 0.0), (0.1, 9.0), (0.1, 0.0), (None, None)]
    samples = [
        row
        for index, (emi, roll) in enumerate(cases)
        for row in window(T0 + 100 * index, emi_noise=emi, roll=[0.0, roll])
    ]
    features_df = window_features(make_telemetry_df(spark, samples))
    assert values(compute_emi_correlation(features_df), "p_anomaly_and_emi") == [
        (1 / 5,)
    ]
    rates = values(
        compute_anomaly_given_emi(features_df),
        "p_anomaly_given_emi",
        "p_anomaly_without_emi",
    )
    assert rates == [(1 / 2, 1 / 3)]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        pytest.param([(0.0, 1.0), (1.0, 3.0), (2.0, 5.0)], 1.0, id="a line"),
        pytest.param(
            [(0.0, 1.0), (1.0, 0.0), (9.0, None), (None, 9.0)], -1.0, id="half pairs"
        ),
        pytest.param([(0.0, 1.0)], None, id="one pair"),
        pytest.param(
            [(0.3, 1.0), (0.1 + 0.2, 2.0)], None, id="constant but for rounding"
        ),
        pytest.param([(math.nan, 1.0)], math.nan, id="NaN"),
    ],
)
def test_pearson(spark, pairs, expected):
    pairs_df = spark.createDataFrame(pairs, "x double, y double")
    actual = pairs_df.agg(pearson(pair_moments("x", "y"))).first()[0]
    assert actual == pytest.approx(expected, nan_ok=True)


def test_pooled_moments_match_cumulative_statistics(spark):
    rng = np.random.default_rng(3)
    day = np.repeat(np.arange(4), [5, 1, 30, 8])
    # A large common offset would cause catastrophic cancellation with naive sums of squares.
    x = 1e6 + rng.normal(size=day.size) / 100
    y = 3 * x + rng.normal(size=day.size) / 50
    pairs_df = spark.createDataFrame(
        zip(day.tolist(), x.tolist(), y.tolist()), ["day", "x", "y"]
    )
    daily_df = pairs_df.groupBy("day").agg(pair_moments("x", "y").alias("moments"))
    pooled_df = daily_df.withColumn(
        "moments", pooled_moments("moments", Window.orderBy("day"))
    )
    for end_day, r, actual_slope in pooled_df.select(
        "day", pearson("moments"), slope("moments")
    ).collect():
        covariance = np.cov(x[day <= end_day], y[day <= end_day])
        assert r == pytest.approx(
            covariance[0, 1] / np.sqrt(covariance.diagonal().prod())
        )
        assert actual_slope == pytest.approx(covariance[0, 1] / covariance[0, 0])

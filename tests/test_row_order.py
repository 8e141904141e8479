"""Test that jitter equal to the threshold never exceeds it, regardless of row order."""

import random

from pyspark.sql.functions import count_if

from skysift.models.instability import instability_examples
from skysift.models.states import behaviour_windows
from skysift.operators.features import window_features
from skysift.reports.sensors import heading_jitter
from tests.samples import T0, make_telemetry_df, sample, values


def make_shuffled_windows(spark, angle_pairs):
    """Build windows of 10 or 20 randomly ordered readings, split evenly between a pair of angles."""
    rng, samples = random.Random(1), []
    for start in range(T0, T0 + 60_000, 100):
        angles = list(rng.choice(angle_pairs)) * rng.choice([5, 10])
        rng.shuffle(angles)
        samples += [
            sample(start + i, roll=angle, pitch=angle, yaw=angle)
            for i, angle in enumerate(angles)
        ]
    return make_telemetry_df(spark, samples)


def test_jitter_at_threshold_is_not_flagged(spark):
    samples_df = make_shuffled_windows(
        spark, [(180.0, 185.0), (90.0, 95.0), (10.0, 15.0), (354.0, 359.0)]
    )
    assert values(window_features(samples_df).agg(count_if("perf_anomaly"))) == [(0,)]
    assert values(instability_examples(samples_df).agg(count_if("label"))) == [(0,)]
    assert values(behaviour_windows(samples_df).agg(count_if("normal"))) == [(600,)]


def test_heading_wraparound_with_jitter_at_threshold_is_a_false_alarm(spark):
    samples_df = make_shuffled_windows(spark, [(358.0, 3.0), (355.5, 0.5)])
    assert values(heading_jitter(samples_df).agg(count_if("false_alarm"))) == [(600,)]


def test_jitter_just_above_threshold_is_flagged(spark):
    samples_df = make_shuffled_windows(spark, [(180.0, 185.000001)])
    assert values(window_features(samples_df).agg(count_if("perf_anomaly"))) == [(600,)]

"""Test edge cases of quality scores, rule checks and summaries."""

import math
import random

import pytest

from skysift.config import Rules
from skysift.functions.time import HOUR_MS
from skysift.operators.quality import (
    check_rules,
    compute_rule_metrics,
    score_windows,
    summarize_quality,
)
from tests.samples import T0, make_telemetry_df, sample, values, window

NO_READINGS = dict.fromkeys(["ax", "gx", "emi_noise"])


@pytest.mark.parametrize(
    ("samples", "score"),
    [
        pytest.param(window(), 100, id="clean"),
        pytest.param(window(rows=9), 60, id="one row short"),
        pytest.param(
            window(rows=9) + window(rows=1), 100, id="a repeat counts as a row"
        ),
        pytest.param(window(rows=2, gx=[-80.0, 80.0]), 30, id="noise at the cap fails"),
        pytest.param(window(gx=[-79.9, 79.9]), 100, id="noise below the cap"),
        pytest.param(
            window(gy=[-900.0, 900.0]), 100, id="only gx is checked for noise"
        ),
        pytest.param(
            window(emi_noise=[0.0, 0.8]), 70, id="interference at the cap fails"
        ),
        pytest.param(window(**NO_READINGS), 100, id="no readings pass"),
        pytest.param(
            window(gx=[0.0, math.nan], emi_noise=[math.nan, 0.0]), 40, id="NaN fails"
        ),
        pytest.param(
            window(rows=2, gx=[0.0, 500.0], emi_noise=1.0), 0, id="everything fails"
        ),
    ],
)
def test_score(spark, samples, score):
    assert values(score_windows(make_telemetry_df(spark, samples)), "qc_score") == [
        (score,)
    ]


def test_noise_at_threshold_fails_in_any_row_order(spark):
    permutations = [
        random.Random(seed).sample([-80.0, 80.0] * 5, 10) for seed in range(200)
    ]
    samples = [
        row
        for index, gx in enumerate(permutations)
        for row in window(T0 + 100 * index, gx=gx)
    ]
    assert (
        values(score_windows(make_telemetry_df(spark, samples)), "qc_noise_ok")
        == [(0,)] * 200
    )


def test_custom_rules_change_windows_and_scores(spark):
    rules = Rules(
        window_ms=50, min_samples=5, emi_cap=0.5, emi_points=20, completeness_points=50
    )
    scored_df = score_windows(
        make_telemetry_df(spark, window(emi_noise=[0.0] * 9 + [0.6])), rules
    )
    assert values(scored_df, "window_start", "window_end", "qc_score") == [
        (0, 50, 100),
        (50, 100, 80),
    ]


@pytest.mark.parametrize(
    "setting", [{"window_ms": 0}, {"summary_ms": -1}, {"lateness_ms": -1}]
)
def test_invalid_rules_are_rejected(setting):
    with pytest.raises(ValueError):
        Rules(**setting)


def test_windows_are_half_open_and_aligned_to_the_epoch(spark):
    scored_df = score_windows(
        make_telemetry_df(spark, map(sample, [-1, 0, 99, 100, 4100, None]))
    )
    counts = [
        (start + T0, count)
        for start, count in values(scored_df, "window_start", "count")
    ]
    assert counts == [(-100, 1), (0, 2), (100, 1), (4100, 1)]


def test_out_of_range_timestamp_gives_null_window_bounds(spark):
    scored_df = score_windows(
        make_telemetry_df(spark, map(sample, [T0, 2**63 - 1, -(2**63)]))
    )
    assert values(scored_df, "window_start", "count") == [(None, 1), (None, 1), (0, 1)]


def test_samples_are_grouped_by_exact_flight_id(spark):
    flight_ids = [None, "", "A", "A ", "a"]
    scored_df = score_windows(
        make_telemetry_df(
            spark, [sample(T0, flight_id=flight_id) for flight_id in flight_ids * 2]
        )
    )
    assert values(scored_df, "flight_id", "count") == [
        (flight_id, 2) for flight_id in flight_ids
    ]


def test_noise_and_emi_checks_are_null_without_readings(spark):
    checks_df = check_rules(
        compute_rule_metrics(
            make_telemetry_df(spark, window() + window(T0 + 100, **NO_READINGS))
        )
    )
    results = values(
        checks_df, "window_start", "ok_min_samples", "ok_no_nulls", "ok_noise", "ok_emi"
    )
    assert results == [(0, True, True, True, True), (100, True, False, None, None)]


def test_row_with_two_null_axes_is_counted_once(spark):
    samples = [
        sample(T0, ax=None, ay=None),
        sample(T0 + 1, gz=None),
        sample(T0 + 2, mx=None),
    ]
    assert values(
        compute_rule_metrics(make_telemetry_df(spark, samples)),
        "imu_nulls",
        "gyro_nulls",
    ) == [(1, 1)]


def test_last_window_of_period_is_summarised_in_next_period(spark):
    samples = [
        sample(T0 + HOUR_MS - 150),
        sample(T0 + HOUR_MS - 50),
        *window(T0 + HOUR_MS),
    ]
    summary_df = summarize_quality(score_windows(make_telemetry_df(spark, samples)))
    assert values(summary_df, "win_start", "windows", "qc_avg") == [
        (HOUR_MS - 600_000, 1, 60.0),
        (HOUR_MS, 2, 80.0),
    ]

"""Test time-sliced operators against plain Python references computed over the full series."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from skysift.operators.fading import with_exponential_average
from skysift.operators.lags import compute_lagged_correlations
from skysift.operators.timeline import (
    SLICE_MS,
    merge_adjacent_intervals,
    with_bounded_window_columns,
    with_previous_value,
)
from tests.samples import nulls_first, values

KEY = ["flight_id"]


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Return two series that cross the epoch and many time slices, with steps of 1 ms to 1 hour."""
    rng = random.Random(5)
    steps_ms = [1, 100, 900, 20_000, SLICE_MS, 3_600_000]
    weights = [2, 10, 10, 4, 1, 0.2]
    return [
        (flight, time, rng.random())
        for flight in (None, "A")
        for time in accumulate(
            rng.choices(steps_ms, weights, k=400), initial=-3 * SLICE_MS
        )
    ]


@pytest.fixture
def series(spark, points):
    return spark.createDataFrame(points, "flight_id string, time long, value double")


@pytest.mark.parametrize(("back", "ahead"), [(1000, 0), (0, 20_000), (150_000, 61_000)])
def test_bounded_window_includes_all_rows_in_range(series, points, back, ahead):
    def count_in_range(window_spec):
        return {"near": F.count("*").over(window_spec.rangeBetween(-back, ahead))}

    expected = [
        (
            flight,
            time,
            sum(f == flight and -back <= t - time <= ahead for f, t, _ in points),
        )
        for flight, time, _ in points
    ]
    result = with_bounded_window_columns(
        series, KEY, "time", count_in_range, back, ahead
    )
    assert values(result, "flight_id", "time", "near") == expected


def test_previous_value_forward_fills_sparse_values_across_any_gap(series, points):
    latest_by_flight, expected = {}, []
    for flight, time, value in points:
        expected.append((flight, time, latest_by_flight.get(flight)))
        if value > 0.97:
            latest_by_flight[flight] = value
    sparse_value = when(col("value") > 0.97, col("value"))
    result = with_previous_value(series, KEY, "time", sparse_value, "rare")
    assert values(result, "flight_id", "time", "rare") == expected


@pytest.mark.parametrize("shortest", [1, 12])
def test_adjacent_intervals_merge_across_time_slices(spark, points, shortest):
    intervals = [
        (flight, start, end, 1)
        for (flight, start, value), (next_flight, end, _) in zip(points, points[1:])
        if flight == next_flight and value < 0.93
    ]
    merged = []
    for flight, start, end, count in intervals:
        if merged and (merged[-1][0], merged[-1][2]) == (flight, start):
            _, start, _, count = merged.pop()
            count += 1
        merged.append((flight, start, end, count))

    df = spark.createDataFrame(
        intervals, "flight_id string, start_ms long, end_ms long, n long"
    )
    result = merge_adjacent_intervals(df, KEY, {"n": F.sum}, col("n") >= shortest)
    assert values(result) == sorted(
        (row for row in merged if row[3] >= shortest), key=nulls_first
    )


@pytest.mark.parametrize("fade_ms", [20, 1000, 400_000])
def test_exponential_average_matches_recurrence(series, points, fade_ms):
    state = {}
    expected_before = []
    expected_after = []
    for flight, time, value in points:
        prev_time, prev_average = state.get(flight, (-math.inf, None))
        decay = math.exp((prev_time - time) / fade_ms)
        state[flight] = time, decay * (prev_average or 0.0) + (1 - decay) * value
        expected_before.append(prev_average)
        expected_after.append(state[flight][1])

    result = with_exponential_average(series, KEY, "time", "value", fade_ms)
    result = values(result, "flight_id", "time", "average_before", "average")
    assert [row[2] for row in result] == pytest.approx(expected_before, abs=1e-12)
    assert [row[3] for row in result] == pytest.approx(expected_after, abs=1e-12)


def test_correlation_peaks_at_true_lag_across_slice_boundary_and_gap(spark):
    rng = random.Random(2)
    signal = {
        time: rng.random() for time in range(SLICE_MS - 2000, SLICE_MS + 2000, 100)
    }
    rows = [
        ("A", t, signal[t], signal.get(t - 300)) for t in signal if t != SLICE_MS + 900
    ]
    df = spark.createDataFrame(
        rows, "flight_id string, time long, cause double, echo double"
    )
    correlations_df = compute_lagged_correlations(
        df, "time", {"pair": ("cause", "echo")}, -200, 500
    )
    assert values(correlations_df, "lag_ms") == [
        (lag,) for lag in range(-200, 501, 100)
    ]
    assert values(correlations_df, "corr", "lag_ms", "pairs")[-1] == (
        pytest.approx(1.0),
        300,
        35,
    )

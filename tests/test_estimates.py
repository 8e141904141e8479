"""Tests that sketches and sampling match exact results within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, rand, timestamp_millis

from skysift.functions.time import DAY_MS
from skysift.operators.features import run_window_features
from skysift.plain_sql import load_sql
from skysift.reports import estimates
from tests.compare import assert_same_rows, run_sql
from tests.samples import T0, make_telemetry_df, sample, values

METRICS = {"emi_max": "emi_max", "gx_std": "gx_std"} | {
    f"{axis}_jitter": f"{axis}_std" for axis in ("roll", "pitch", "yaw")
}
FLAGS = ["emi_spike", "perf_anomaly"]


def rank_error(population: pd.Series, estimate: float, percentile: int) -> float:
    """Return the distance from the estimate's nearest rank to the target rank.

    The estimate must be a value in ``population``.
    """
    ranks = 1 + np.flatnonzero(
        np.isclose(np.sort(population), estimate, rtol=1e-9, atol=1e-12)
    )
    return np.abs(ranks - len(population) * percentile / 100).min()


def test_window_quantiles_are_within_rank_error(spark, large_or_odd):
    windows_pdf = run_sql(load_sql("window_metrics"), large_or_odd).to_pandas()
    actual = values(estimates.run_window_quantiles(spark, large_or_odd))
    assert [row[:2] for row in actual] == [
        (m, p) for m in sorted(METRICS) for p in (50, 90, 95, 99)
    ]
    for metric, percentile, size, estimate in actual:
        population = windows_pdf[METRICS[metric]].loc[np.isfinite]
        assert size == len(population)
        assert rank_error(population, estimate, percentile) <= 0.001 * size + 1


def test_arrival_delays_are_within_rank_error(spark, large_or_odd):
    delays = run_sql(
        f"""SELECT epoch_ms(ingest_ts) // 3600000 * 3600000 - {T0} AS hour,
                   epoch_ms(ingest_ts) - timestamp AS delay
            FROM telemetry WHERE timestamp IS NOT NULL""",
        large_or_odd,
    )
    actual = values(estimates.run_arrival_delay(spark, large_or_odd))
    for row, (hour, delay) in zip(
        actual, delays.to_pandas().groupby("hour")["delay"], strict=True
    ):
        assert row[:3] == (hour, len(delay), (delay > 2000).sum())
        for percentile, estimate in zip((50, 95, 99), row[3:], strict=True):
            assert rank_error(delay, estimate, percentile) <= 0.002 * len(delay) + 1


def test_high_volume_hour_is_within_rank_error(spark):
    size = 300_000
    hour_df = spark.range(size).select(
        (T0 - col("id") * 7919 % size).alias("timestamp"),
        timestamp_millis(lit(T0)).alias("ingest_ts"),
    )
    (actual,) = values(
        estimates.estimate_arrival_delay(hour_df), "p50_ms", "p95_ms", "p99_ms"
    )
    assert actual == pytest.approx(
        (0.5 * size, 0.95 * size, 0.99 * size), abs=0.002 * size
    )


def test_distinct_traffic_is_within_five_percent(spark, large_or_odd):
    keys_pdf = run_sql(
        """SELECT epoch_ms(ingest_ts) // 86400000 AS day, flight_id, timestamp, seq FROM telemetry
           WHERE flight_id IS NOT NULL AND timestamp IS NOT NULL AND seq IS NOT NULL""",
        large_or_odd,
    ).to_pandas()

    def count_distinct(pdf: pd.DataFrame) -> tuple[int, int]:
        return pdf["flight_id"].nunique(), len(
            pdf.drop(columns="day").drop_duplicates()
        )

    actual = values(estimates.run_distinct_traffic(spark, large_or_odd))
    for row, (day, day_pdf) in zip(actual, keys_pdf.groupby("day"), strict=True):
        assert row[1] == len(day_pdf)
        exact_counts = count_distinct(day_pdf) + count_distinct(
            keys_pdf[keys_pdf["day"] <= day]
        )
        assert row[2:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_cumulative_traffic_deduplicates_samples_across_days(spark):
    rows = [sample(T0, 1, ""), sample(T0, 1, "", DAY_MS), sample(T0, 2, "", DAY_MS)] * 2
    traffic_df = estimates.estimate_cumulative_traffic(
        estimates.daily_traffic(make_telemetry_df(spark, rows))
    )
    assert [row[1:] for row in values(traffic_df)] == [(2, 1, 1, 1, 1), (4, 1, 2, 1, 2)]


def test_scatter_sample_is_unbiased_subset_of_windows(spark, large_or_odd):
    features_df = run_window_features(spark, large_or_odd)
    sampled_df = estimates.run_scatter_sample(spark, large_or_odd)
    assert_same_rows(
        sampled_df, estimates.sample_windows_by_flags(features_df.orderBy(rand(1)))
    )

    windows_pdf = features_df.fillna(False, FLAGS).toPandas()
    windows_pdf = windows_pdf[
        (windows_pdf["emi_avg"] + windows_pdf["roll_jitter"]).abs() < math.inf
    ]
    groups = zip(
        windows_pdf.groupby(FLAGS), sampled_df.toPandas().groupby(FLAGS), strict=True
    )
    for (_, group), (_, sampled) in groups:
        assert sorted(sampled["pick_no"]) == list(range(1, min(200, len(group)) + 1))
        assert set(sampled["group_windows"]) == {len(group)}
        assert len(
            sampled.drop(columns="pick_no").drop_duplicates().merge(group)
        ) == len(sampled)
        low_emi, sampled_low_emi = (
            (pdf["emi_avg"] <= group["emi_avg"].median()) for pdf in (group, sampled)
        )
        assert sampled_low_emi.mean() == pytest.approx(low_emi.mean(), abs=0.15)

"""Tests for gold streams and live monitors: late data, restarts and batch replay."""

import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skysift.config import Rules
from skysift.functions.time import DAY_MS, MINUTE_MS
from skysift.operators.quality import score_windows
from skysift.plain_sql import load_sql
from skysift.reports.lateness import compute_lateness_tradeoff
from skysift.sources.dataset import read_telemetry
from skysift.storage.lake import QC_SUMMARY, QC_WINDOWED, Lake
from skysift.streaming import audit, backlog, job, monitors, replay
from skysift.streaming.alerts import QUALITY_ALERTS, Hysteresis, start_quality_alerts
from skysift.streaming.gold import start_qc_summary, start_qc_windows
from skysift.streaming.job import CATCH_UP, DRAIN, Pace
from skysift.streaming.status import FLIGHT_STATUS, start_flight_status
from tests.brute_force import reference_alerts
from tests.compare import assert_same_rows, run_sql
from tests.samples import T0, make_telemetry_df, sample, values, window


def delete_last_commit(lake: Lake, query_name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(lake.checkpoint(query_name), "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_window_accepts_late_rows_until_closed_and_is_appended_once(lake, inbox):
    def run_stream(offsets: dict[str, list[int]], pace: Pace = CATCH_UP) -> list[tuple]:
        inbox.deliver(
            sample(T0 + ms, 0, flight) for flight in offsets for ms in offsets[flight]
        )
        pace.wait(start_qc_windows(inbox.stream(), lake, pace))
        return values(lake.live(QC_WINDOWED).read(), "window_start", "count")

    closed_windows = [(0, 3), (1000, 1)]
    assert run_stream({"A": [0, 10, 1000]}) == []
    assert run_stream({"A": [20, 5000]}) == closed_windows
    delete_last_commit(lake, QC_WINDOWED)
    assert run_stream({"A": [30, 4000], "B": [40]}) == closed_windows
    assert run_stream({}, Pace(complete_until_ms=T0 + 4100)) == [
        *closed_windows,
        (4000, 1),
    ]
    assert run_stream({"A": [5001]}, DRAIN) == [*closed_windows, (4000, 1), (5000, 2)]


@pytest.mark.parametrize(
    ("max_lead_ms", "scored"), [(math.inf, "fast"), (MINUTE_MS, "on time")]
)
def test_fast_clock_makes_other_flights_late_unless_max_lead_is_set(
    lake, inbox, max_lead_ms, scored
):
    rows = [
        sample(T0 + DAY_MS, 0, "fast", delay_ms=-DAY_MS),
        sample(T0 + 5, 0, "on time"),
    ]
    for row, pace in zip(rows, (CATCH_UP, DRAIN)):
        inbox.deliver([row])
        pace.wait(
            start_qc_windows(inbox.stream(), lake, pace, Rules(max_lead_ms=max_lead_ms))
        )
    assert values(lake.live(QC_WINDOWED).read(), "flight_id") == [(scored,)]


def test_lateness_report_predicts_dropped_row_count(spark, odd_dataset):
    dropped = audit.run_late_rows(spark, odd_dataset).agg(F.sum("dropped"))
    predicted = compute_lateness_tradeoff(
        read_telemetry(spark, odd_dataset), [2000], batch_ms=DAY_MS
    )
    assert values(predicted, "dropped") == values(dropped) != [(0,)]


def test_pace_rejects_trigger_interval_with_complete_until_ms():
    with pytest.raises(ValueError):
        Pace(every="1 second", complete_until_ms=T0)


def test_summary_is_emitted_fifteen_minutes_after_period_end(
    spark, lake, inbox, database
):
    # The last sample of each batch only advances the watermark to close the previous window.
    for minutes, expected in (([1, 2, 24, 24.5], []), ([25, 26], [(0, 2)])):
        inbox.deliver(sample(T0 + int(minute * MINUTE_MS)) for minute in minutes)
        CATCH_UP.wait(start_qc_windows(inbox.stream(), lake))
        CATCH_UP.wait(start_qc_summary(lake, database=database))
        assert (
            values(spark.table(f"{database}.{QC_SUMMARY}"), "win_start", "windows")
            == expected
        )


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (monitors.start_distinct_samples, monitors.DISTINCT_SAMPLES),
        (monitors.start_rolling_quality, monitors.ROLLING_QUALITY),
        (monitors.start_link_sessions, monitors.LINK_SESSIONS),
        (monitors.start_spike_anomaly_pairs, monitors.SPIKE_ANOMALY_PAIRS),
    ],
)
def test_monitors_resume_from_cluster_state_store(
    spark, odd_dataset, monkeypatch, start, table
):
    monkeypatch.setattr(job, "is_local", lambda _: False)
    lake = replay.replay_telemetry(spark, odd_dataset, min_deliveries=2).play(start)
    assert_same_rows(lake.live(table).read(), run_sql(load_sql(table), odd_dataset))
    assert list(Path(lake.checkpoint(table).removeprefix("file:")).rglob("*.changelog"))


def test_replay_batch_count_scales_with_table_size(spark, odd_dataset, monkeypatch):
    row_count = read_telemetry(spark, odd_dataset).count()
    rows_per_core = row_count / 2.5 / spark.sparkContext.defaultParallelism
    monkeypatch.setattr(backlog, "STEP_ROWS_PER_CORE", rows_per_core)
    telemetry_replay = replay.replay_telemetry(spark, odd_dataset)
    assert len(telemetry_replay.staged) == 3
    scored_df = telemetry_replay.play(start_qc_windows).live(QC_WINDOWED).read()
    assert_same_rows(scored_df, run_sql(load_sql("scored_windows"), odd_dataset))


def test_samples_are_deduplicated_across_restart(lake, inbox):
    same_timestamp_rows = [sample(T0 + 100, seq) for seq in range(-300, 300)]
    for pace in (CATCH_UP, DRAIN):
        inbox.deliver(window(rows=9) + same_timestamp_rows)
        pace.wait(monitors.start_distinct_samples(inbox.stream(), lake, pace))
    counts_df = lake.live(monitors.DISTINCT_SAMPLES).read()
    assert values(counts_df) == [("A", 0, 9, 0), ("A", 100, 600, 1)]


def test_gap_equal_to_timeout_does_not_end_session(lake, inbox):
    first_batch = [sample(T0), sample(T0 + 4000, flight_id="B")]
    for rows, pace in (
        (first_batch, CATCH_UP),
        ([sample(T0 + 2000), sample(T0 + 4001)], DRAIN),
    ):
        inbox.deliver(rows)
        pace.wait(monitors.start_link_sessions(inbox.stream(), lake, pace))
    sessions_df = lake.live(monitors.LINK_SESSIONS).read().filter("flight_id = 'A'")
    assert values(sessions_df, "first_ms", "samples") == [(T0, 2), (T0 + 4001, 1)]


def test_status_keeps_latest_values_after_late_sample_and_is_idempotent(lake, inbox):
    for row in (
        sample(T0 + 5, 5, rssi=-60.0),
        sample(T0, 1, rssi=-90.0, emi_noise=0.9),
    ):
        inbox.deliver([row])
        CATCH_UP.wait(start_flight_status(inbox.stream(), lake))
        delete_last_commit(lake, FLIGHT_STATUS)
    CATCH_UP.wait(start_flight_status(inbox.stream(), lake))
    assert values(lake.table(FLIGHT_STATUS).read()) == [
        ("A", 2, T0, T0 + 5, 5, -60.0, 0.9)
    ]


@pytest.mark.parametrize(
    "hysteresis", [Hysteresis(), Hysteresis(1, 1), Hysteresis(7, 2)], ids=str
)
def test_alert_state_persists_across_time_slices_gaps_and_replays(
    spark, lake, hysteresis
):
    rng = random.Random(6)
    time_ms = T0
    poor = {}
    windows = []
    for flight in rng.choices([None, "A", "seldom heard"], [10, 10, 1], k=900):
        time_ms += rng.choices([100, 20_000, MINUTE_MS, DAY_MS], [90, 6, 3, 1])[0]
        poor[flight] = poor.get(flight, False) ^ (rng.random() < 0.2)
        windows.append((time_ms, flight, poor[flight]))

    scores_table = lake.live(QC_WINDOWED)
    batch_bounds = [0, 400, 403, 410, 900]
    for batch_id, (lo, hi) in enumerate(zip(batch_bounds, batch_bounds[1:])):
        bursts = (
            window(start, 10 - is_poor, flight)
            for start, flight, is_poor in windows[lo:hi]
        )
        scored = score_windows(
            make_telemetry_df(spark, (row for burst in bursts for row in burst))
        )
        scores_table.declare(scored.schema)
        scores_table.append_batch(scored, batch_id)
        CATCH_UP.wait(start_quality_alerts(lake, hysteresis=hysteresis))
        if batch_id == 1:
            delete_last_commit(lake, QUALITY_ALERTS)
    alerts = values(
        lake.live(QUALITY_ALERTS).read(), "flight_id", "window_start", "transition"
    )
    assert len(alerts) > 20 and alerts == reference_alerts(windows, hysteresis)

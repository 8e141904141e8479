"""Test how reruns and failures affect the tables written by batch jobs."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skysift.functions.time import DAY_MS
from skysift.operators.features import compute_emi_correlation, window_features
from skysift.operators.quality import score_windows
from skysift.plans import backfill, correlations, quarantine
from skysift.plans.dedupe import dedupe_samples
from skysift.plans.export import export_history
from skysift.session import session_settings
from skysift.sources.dataset import read_telemetry
from skysift.storage.scratch import write_and_read
from tests.compare import assert_same_rows
from tests.samples import T0, make_telemetry_df, sample, values, window


@pytest.mark.parametrize("listed_days", [1, 64])
def test_backfill_reads_only_affected_days(
    spark, tmp_path, monkeypatch, capsys, listed_days
):
    monkeypatch.setattr(backfill, "_LISTED_DAYS", listed_days)
    timestamps = [5, T0, T0 + DAY_MS, T0 + 2 * DAY_MS]
    samples_df = write_and_read(
        make_telemetry_df(spark, map(sample, timestamps)), str(tmp_path / "samples")
    )
    filtered_df = backfill.filter_samples_in_windows(
        score_windows(make_telemetry_df(spark, map(sample, timestamps[::3]))),
        samples_df,
    )
    assert values(filtered_df, "timestamp") == [(5,), (T0 + 2 * DAY_MS,)]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        filtered_df.explain()
    assert f"GreaterThanOrEqual(timestamp,{T0 + 2 * DAY_MS})" in capsys.readouterr().out


def test_log_merge_fills_gaps_without_overwriting_and_is_idempotent(spark, lake):
    table = lake.table("samples")
    backfill.write_received_samples(
        table, make_telemetry_df(spark, [sample(1, ax=None, ay=1.0), sample(2)])
    )
    logged_df = make_telemetry_df(
        spark, [sample(1, ax=5.0, ay=5.0), sample(3, ax=1.0), sample(3, ax=2.0)]
    )
    for _ in range(2):
        backfill.merge_logged_samples(table, logged_df)
        assert values(table.read(), "timestamp", "ax", "ay", "origin") == [
            (1, 5.0, 1.0, "both"),
            (2, 0.0, 0.0, "stream"),
            (3, 2.0, 0.0, "file"),
        ]


def test_incremental_correlation_refresh_matches_full_recompute(
    spark, lake, odd_dataset
):
    features_df = window_features(read_telemetry(spark, odd_dataset))
    moments_df = correlations.daily_moments(features_df)
    # Each refresh's input includes the days already processed; the last has no new data.
    for end_date in ("2025-03-03", "2025-03-09", "2025-03-09"):
        correlations.refresh_correlations(
            moments_df.filter(col("refresh_day") <= end_date), lake
        )
    current_df = lake.table(correlations.CURRENT_TABLE).read()
    expected_df = compute_emi_correlation(features_df).drop("p_anomaly_and_emi")
    assert_same_rows(current_df.select(*expected_df.columns), expected_df)
    assert current_df.agg(F.sum("windows")).first()[0] == features_df.count()
    assert lake.table(correlations.HISTORY_TABLE).read().count() == moments_df.count()


def test_deduplication_keeps_earliest_record_intact(spark):
    duplicates = [
        sample(T0, ax=None, ay=1.0),
        sample(T0, ax=float("nan"), ay=2.0),
        sample(T0, ax=float("nan"), ay=2.0, delay_ms=5),
        sample(T0, ax=-1.0, ay=3.0, delay_ms=5),
    ]
    deduped_df = dedupe_samples(
        make_telemetry_df(spark, [*duplicates, sample(T0 + 1), sample(T0, seq=None)])
    )
    assert values(deduped_df, "ingest_ts", "ay", "copies", "versions") == [
        (0, 2, 4, 3),
        (1, 0, 1, 1),
    ]
    assert values(dedupe_samples(deduped_df), "copies") == [(1,), (1,)]


def test_quarantine_replay_moves_each_recovered_message_once(spark, lake):
    # Synthetic payloads: one valid, one from older firmware and one that is not text.
    valid_payload = json.dumps({"flight_id": "", "timestamp": 1, "seq": 1}).encode()
    legacy_payload = json.dumps(
        {"drone_id": "D", "timestamp": 2, "seq": 2, "ax": "0.5"}
    ).encode()
    rows = [
        (0, offset, value)
        for offset, value in enumerate([valid_payload, legacy_payload, b"\xff\x00"])
    ]
    messages_df = spark.createDataFrame(
        rows, "partition_no long, offset_no long, value binary"
    )
    quarantine.validate_messages(messages_df, lake)
    statuses = values(quarantine.read_message_statuses(lake), "offset_no", "status")
    assert statuses == [(0, "valid"), (1, "missing_flight_id"), (2, "malformed")]

    for _ in range(2):
        quarantine.replay_quarantine(lake)
        valid_df = lake.table(quarantine.VALID_SAMPLES).read()
        assert values(valid_df, "flight_id", "ax") == [("", None), ("D", 0.5)]
        assert values(lake.table(quarantine.QUARANTINE).read(), "value") == [
            (b"\xff\x00",)
        ]


def test_reexporting_a_day_leaves_other_partitions_untouched(spark, tmp_path):
    def export(samples):
        return export_history(
            score_windows(make_telemetry_df(spark, samples)), str(tmp_path)
        )

    def get_first_day_mtimes() -> dict[Path, float]:
        return {
            path: path.stat().st_mtime
            for path in tmp_path.glob("event_day=2025-03-03/*")
        }

    export(window(T0 + DAY_MS - 100, rows=20))
    mtimes_before = get_first_day_mtimes()
    history_df = export(window(T0 + DAY_MS, rows=3))
    assert values(history_df, "second_start", "samples") == [
        (DAY_MS - 1000, 10),
        (DAY_MS, 3),
    ]
    assert mtimes_before and get_first_day_mtimes() == mtimes_before

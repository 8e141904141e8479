"""Tests for backlog catch-up, compaction and repair of streaming gold tables."""

from pathlib import Path

import pytest

from skysift.functions.time import DAY_MS
from skysift.operators.features import window_features
from skysift.operators.quality import score_windows
from skysift.plans.catch_up import catch_up
from skysift.storage.lake import FEATURES, QC_WINDOWED, SILVER
from skysift.streaming import backlog, gold
from skysift.streaming.job import DRAIN
from tests.compare import assert_same_rows
from tests.samples import T0, make_telemetry_df, sample, values, window


@pytest.fixture
def three_days(spark, lake):
    """Seed silver with a three-day backlog of 50 windows per day, latest day first."""
    rows = [row for day in (2, 1, 0) for row in window(T0 + day * DAY_MS, rows=500)]
    samples_df = make_telemetry_df(spark, rows)
    lake.live(SILVER).declare(samples_df.schema)
    lake.live(SILVER).append_batch(samples_df, 0)
    return samples_df


def data_file_mtimes(folder: str) -> dict[Path, float]:
    return {path: path.stat().st_mtime for path in Path(folder).rglob("*.parquet")}


def test_state_size_is_bounded_by_one_backlog_step(
    spark, lake, database, three_days, monkeypatch
):
    monkeypatch.setattr(
        backlog, "STEP_ROWS_PER_CORE", 501 / spark.sparkContext.defaultParallelism
    )
    queries = gold.stream_gold(lake, DRAIN, database=database)
    batches = [batch for query in queries for batch in query.recentProgress]
    state_operators = [
        operator for batch in batches for operator in batch.stateOperators
    ]
    assert 50 <= max(operator.numRowsTotal for operator in state_operators) <= 50 + 21
    assert_same_rows(lake.live(QC_WINDOWED).read(), score_windows(three_days))
    assert not data_file_mtimes(lake.checkpoint(backlog.GOLD_STEPS))


def test_catch_up_resumes_after_mid_step_failure(lake, three_days, monkeypatch):
    def raise_os_error(*_):
        raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(gold, "start_features", raise_os_error)
        catch_up(lake, pace=DRAIN)
    progress = values(
        catch_up(lake, pace=DRAIN), "backlog", "feature_windows", "open_windows"
    )
    assert progress == [(0, 71, 0), (500, 50, 21)]
    assert_same_rows(lake.live(QC_WINDOWED).read(), score_windows(three_days))
    assert_same_rows(lake.live(FEATURES).read(), window_features(three_days))

"""Tests for bronze and silver ingestion: restarts, micro-batch boundaries and schema changes."""

import random
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import StreamingQueryException

from skysift.functions.time import DAY_MS
from skysift.operators.timeline import SLICE_MS
from skysift.schema import SAMPLE_KEY
from skysift.storage.lake import SILVER
from skysift.storage.tables import VersionedTable
from skysift.streaming.job import CATCH_UP, DRAIN, Pace
from skysift.streaming.silver import start_silver
from tests.brute_force import reference_gaps
from tests.samples import T0, sample, values, window


def test_gaps_are_independent_of_batch_boundaries(lake, inbox):
    rng = random.Random(8)
    rows = [
        sample(
            start + rng.randrange(0, 6000, 50),
            rng.choice([None, *range(30)]),
            rng.choice([None, "A", f"from {start}"]),
            delay_ms=rng.choice([0, 700, 2000]),
        )
        for start in (T0 + SLICE_MS - 3000, T0 + DAY_MS - 500)
        for _ in range(150)
    ]
    rows.sort(key=lambda row: row["ingest_ts"])
    rows[40:40] = [sample(None, 1), sample(None, 2, None)]
    for start in range(0, len(rows), 55):
        inbox.deliver(rows[start : start + 55])
        CATCH_UP.wait(start_silver(inbox.stream(), lake))
    assert lake.live(SILVER).read().count() < len(rows)
    DRAIN.wait(start_silver(inbox.stream(), lake, DRAIN))
    assert values(lake.live(SILVER).read(), *SAMPLE_KEY, "seq_gap") == reference_gaps(
        rows
    )


def test_clock_skew_does_not_affect_gaps_of_other_flights(lake, inbox):
    def make_future_sample(offset: int, seq: int) -> dict:
        return sample(T0 + DAY_MS + offset, seq, "fast", delay_ms=-DAY_MS)

    first_batch = [
        sample(T0, 1),
        sample(T0 + 20, 3),
        make_future_sample(-5000, 1),
        make_future_sample(0, 2),
        make_future_sample(20, 4),
    ]
    second_batch = [sample(T0 + 10, 2), make_future_sample(10, 3)]
    inbox.deliver(first_batch)
    CATCH_UP.wait(start_silver(inbox.stream(), lake))
    assert values(lake.live(SILVER).read(), "flight_id", "seq") == [("fast", 1)]
    inbox.deliver(second_batch)
    DRAIN.wait(start_silver(inbox.stream(), lake, DRAIN))
    assert values(lake.live(SILVER).read(), *SAMPLE_KEY, "seq_gap") == reference_gaps(
        first_batch + second_batch
    )


def test_late_rows_are_kept_with_null_gap_and_do_not_affect_other_rows(lake, inbox):
    pace = Pace(complete_until_ms=T0 + DAY_MS)
    for seq_by_offset in (
        {10: 10, 30: 30},
        {-DAY_MS: 1, -DAY_MS + 1: 2, 20: 20, 25: 25, 30: 30, 40: 33},
    ):
        inbox.deliver(sample(T0 + offset, seq) for offset, seq in seq_by_offset.items())
        pace.wait(start_silver(inbox.stream(), lake, pace))
    gaps = values(lake.live(SILVER).read(), "seq", "seq_gap")
    assert gaps == [
        *((seq, None) for seq in (1, 2, 10, 20, 25)),
        (30, 0),
        (30, 20),
        (33, 3),
    ]


@pytest.mark.parametrize("step", ["upsert", "replace"])
def test_silver_recovers_from_mid_batch_failure(lake, inbox, monkeypatch, step):
    rows = window(rows=900)
    inbox.deliver(rows[:300])
    CATCH_UP.wait(start_silver(inbox.stream(), lake))
    inbox.deliver(rows[300:600])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            VersionedTable, step, MagicMock(side_effect=OSError("made to fail"))
        )
        CATCH_UP.wait(start_silver(inbox.stream(), lake))
    inbox.deliver(rows[600:])
    DRAIN.wait(start_silver(inbox.stream(), lake, DRAIN))
    assert values(lake.live(SILVER).read(), *SAMPLE_KEY, "seq_gap") == reference_gaps(
        rows
    )

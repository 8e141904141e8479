"""Test that jobs needing no timestamp conversion include rows with out-of-range clock values."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skysift.models import noise_floor
from skysift.plans import dashboard
from skysift.reports import (
    estimates,
    fleet,
    interference,
    link,
    motion,
    scores,
    sensors,
)
from skysift.streaming import status
from tests.samples import T0, sample, telemetry_table, values, window

T0_NS = T0 * 10**6


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, odd_dataset) -> str:
    """Write valid samples, a copy with out-of-range clocks, and two samples at the int64 limits."""
    signals = {
        name: [0.0, 9.0, 1.0, 7.0, 2.0, 8.5, 0.5] for name in ("roll", "gx", "cmd_ail")
    }
    valid = window(rows=300, flight_id="right", emi_noise=[0.1, 0.9, 0.3], **signals)
    shifted = [
        row | {"flight_id": "huge", "timestamp": row["timestamp"] + T0_NS}
        for row in valid
    ]
    corrupt = [
        sample(timestamp, flight_id="garbled") for timestamp in (-(2**63), 2**63 - 1)
    ]
    dataset_dir = tmp_path_factory.mktemp("clocks")
    pq.write_table(
        telemetry_table(valid + shifted + corrupt), dataset_dir / "telemetry.parquet"
    )
    for name in ("flight_log.parquet", "emi_calibrations.parquet"):
        (dataset_dir / name).symlink_to(Path(odd_dataset, name))
    return str(dataset_dir)


def named(job: Callable) -> str:
    return job.__name__


@pytest.mark.parametrize(
    "job",
    [
        dashboard.run_flight_summary,
        fleet.run_calibrated_emi,
        interference.run_anomaly_given_emi,
        interference.run_lagged_emi_correlation,
        motion.run_command_response_lag,
        motion.run_resample_attitude,
        noise_floor.run_gyro_noise_floor,
        scores.run_dropout_aware_quality,
        scores.run_quality_rates,
        sensors.run_stuck_sensors,
        status.run_flight_status,
    ],
    ids=named,
)
def test_out_of_range_clock_affects_only_time_columns(spark, data_dir, job):
    result = (
        job(spark, data_dir).drop("first_ms", "last_ms", "grid_ms").toPandas().round(6)
    )
    valid_rows, shifted_rows = (
        sorted(
            map(
                str,
                result[result.flight_id == name]
                .drop(columns="flight_id")
                .values.tolist(),
            )
        )
        for name in ("right", "huge")
    )
    assert valid_rows and shifted_rows == valid_rows


def test_clock_reports_count_every_sample(spark, data_dir):
    clocks = values(
        link.run_clock_offsets(spark, data_dir), "flight_id", "samples", "clock"
    )
    assert clocks == [
        ("garbled", 2, "ahead"),
        ("huge", 300, "ahead"),
        ("right", 300, "ok"),
    ]
    assert values(
        estimates.run_arrival_delay(spark, data_dir).agg(F.sum("samples"))
    ) == [(602,)]

"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql.functions import lag

from skysift.models import attitude, background
from skysift.operators import features, joins, quality
from skysift.operators.timeline import with_bounded_window_columns
from skysift.plans.dedupe import dedupe_samples
from skysift.reports import (
    estimates,
    fleet,
    incidents,
    interference,
    link,
    motion,
    scores,
    sensors,
)
from skysift.reports.profile import run_sensor_profile
from skysift.session import session_settings
from skysift.sources.dataset import read_telemetry, read_topic


@pytest.fixture
def plan(spark, odd_dataset, capsys, monkeypatch):
    """Return a function that captures a job's physical plan, with broadcast joins off by default."""

    def explain_job(job, broadcast_bytes: int = 0) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
        with session_settings(spark, settings):
            job(spark, odd_dataset).explain()
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "job",
    [
        quality.run_scored_windows,
        quality.run_quality_rule_checks,
        features.run_window_features,
    ],
)
def test_window_jobs_shuffle_once_after_partial_aggregation(plan, job):
    plan_nodes = re.findall(r"\b(\w*Aggregate|Exchange)\b", plan(job))
    assert plan_nodes == ["HashAggregate", "Exchange", "HashAggregate"]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (scores.run_worst_flights, {"gx", "emi_noise"}),
        (interference.run_lagged_emi_correlation, {"roll", "emi_noise"}),
        (motion.run_vibration_spectrum, {"az"}),
    ],
)
def test_report_scan_prunes_unused_columns(plan, job, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan(job))
    assert set(re.findall(r"(\w+):", schema)) == {"flight_id", "timestamp", *columns}


def test_small_lookup_tables_are_broadcast(plan):
    join_nodes = re.findall(
        r"\w+Join", plan(fleet.run_calibrated_emi, joins.BROADCAST_BYTES)
    )
    assert join_nodes == ["BroadcastHashJoin"] * 3


def test_window_is_partitioned_by_slice_after_join_on_flight_id(plan):
    def job(spark, data_dir):
        samples_df = read_telemetry(spark, data_dir)
        joined_df = samples_df.join(
            samples_df.groupBy("flight_id").count(), "flight_id"
        )
        return with_bounded_window_columns(
            joined_df, ["flight_id"], "timestamp", lambda w: {"n": lag("gx").over(w)}
        )

    window_subplan = plan(job).rpartition("Window [")[2]
    assert re.search(r"Exchange hashpartitioning\((\w+)", window_subplan)[1] == "_slice"


def test_deduplication_uses_one_scan_and_no_join(plan):
    physical_plan = plan(
        lambda spark, data_dir: dedupe_samples(read_telemetry(spark, data_dir))
    )
    assert physical_plan.count("FileScan") == 1 and "Join" not in physical_plan


def test_topic_filter_is_pushed_down(plan):
    assert "EqualTo(topic,flight-telemetry)" in plan(read_topic)


@pytest.mark.parametrize(
    "job", [interference.run_worst_windows, estimates.run_scatter_sample]
)
def test_partial_group_limit_is_applied_before_shuffle(plan, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan(job))


@pytest.mark.parametrize(
    "job",
    [
        attitude.run_fuse_attitude,
        background.run_smooth_emi,
        fleet.run_calibrated_emi,
        fleet.run_fleet_comparison,
        incidents.run_anomaly_attribution,
        incidents.run_emi_episodes,
        link.run_loss_by_signal,
        link.run_packet_loss,
        motion.run_command_response_lag,
        run_sensor_profile,
        sensors.run_heading_jitter,
    ],
)
def test_plan_has_no_python_udf_cartesian_join_broadcast_or_single_partition(plan, job):
    assert not re.search(
        r"Python|InPandas|InArrow|Cartesian|Broadcast|SinglePartition", plan(job)
    )


@pytest.mark.parametrize(
    "job",
    [
        interference.run_lagged_emi_correlation,
        motion.run_resample_attitude,
        scores.run_dropout_aware_quality,
        sensors.run_despike_gyro,
        sensors.run_stuck_sensors,
    ],
)
def test_window_functions_are_partitioned_by_time_slice(plan, job):
    partition_keys = re.findall(r"windowspecdefinition\((\w+)", plan(job))
    assert set(partition_keys) == {"_slice"}

"""Tests that jobs which number, sample or carry over rows tolerate repeated shuffle file loss."""

import threading
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession
from skysift.plain_sql import load_sql
from skysift.streaming.alerts import run_quality_alerts
from skysift.streaming.silver import run_stream_silver
from tests.compare import assert_same_rows, run_sql
from tests.samples import values


def check_with_shuffle_loss(spark: SparkSession, check: Callable[[], None]) -> None:
    """Run ``check`` while dropping existing shuffle output whenever a new stage starts.

    A fast stage can finish before the drop, so the check repeats until a stage has been retried.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()
    seen_stage_ids = set()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.001):
            if (
                new_stage_ids := set(status_tracker.getActiveStageIds())
                - seen_stage_ids
            ):
                seen_stage_ids.update(new_stage_ids)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        for _ in range(20):
            check()
            if any(
                info and info.currentAttemptId
                for info in map(status_tracker.getStageInfo, [*seen_stage_ids])
            ):
                return
        pytest.fail("no stage was ever retried")
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    ("job", "statement"),
    [(run_stream_silver, "silver_gaps"), (run_quality_alerts, "quality_alerts")],
)
def test_streaming_jobs_match_sql_after_shuffle_loss(
    spark, odd_dataset, job, statement
):
    expected = run_sql(load_sql(statement), odd_dataset)
    check_with_shuffle_loss(
        spark, lambda: assert_same_rows(job(spark, odd_dataset), expected)
    )

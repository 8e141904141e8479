"""Reconciliation of streaming output against its input."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_date, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from skysift.config import RULES, Rules
from skysift.functions.time import utc_day
from skysift.operators.joins import null_safe_join
from skysift.operators.samples import filter_valid_time
from skysift.operators.windows import aggregate_by_window
from skysift.schema import WINDOW_KEY
from skysift.session import run_concurrently
from skysift.sources.dataset import read_telemetry
from skysift.storage.lake import FEATURES, QC_SUMMARY, QC_WINDOWED, SILVER, Lake
from skysift.streaming.gold import stream_gold
from skysift.streaming.job import CATCH_UP, Pace, StreamJob
from skysift.streaming.replay import build_replay, replay_telemetry
from skysift.streaming.silver import start_silver

WINDOW_COUNTS = "window_counts"


def start_window_counts(
    samples: DataFrame, lake: Lake, pace: Pace = CATCH_UP, rules: Rules = RULES
) -> StreamingQuery:
    """Count rows per window using the same watermark as the gold streams."""
    job = StreamJob(lake, WINDOW_COUNTS, pace)
    watermarked = job.on_event_time(samples, rules)
    return job.append_windows(
        aggregate_by_window(watermarked, count("*").alias("count"), rules=rules), rules
    )


def count_late_rows(
    samples: DataFrame, stream_counts: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return per-window counts of the samples a stream kept (its ``count``) and dropped as late.

    The watermark is global, so one clock running ahead can make every other flight's data late.
    """
    totals = aggregate_by_window(
        filter_valid_time(samples), count("*").alias("total"), rules=rules
    )
    kept_count = coalesce("count", lit(0))
    return null_safe_join(
        totals, stream_counts.select(*WINDOW_KEY, "count"), WINDOW_KEY
    ).select(
        *WINDOW_KEY,
        kept_count.alias("kept"),
        (col("total") - kept_count).alias("dropped")
    )


def count_rows_per_layer(lake: Lake) -> DataFrame:
    """Count rows per flight in the live silver and gold tables.

    With no data loss or duplicates, both window tables agree, and ``windowed_samples`` equals
    ``silver_rows`` minus the rows without a timestamp and those in open windows.
    """
    count_exprs = {
        SILVER: ["1L AS silver_rows"],
        QC_WINDOWED: ["1L AS qc_windows", "count AS windowed_samples"],
        FEATURES: ["1L AS feature_windows"],
        QC_SUMMARY: ["1L AS summary_rows"],
    }
    layers = [
        lake.live(name).read().selectExpr("flight_id", *count_exprs[name])
        for name in count_exprs
    ]
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), layers)
    count_columns = (
        "silver_rows",
        "qc_windows",
        "feature_windows",
        "windowed_samples",
        "summary_rows",
    )
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in count_columns]
    return rows.groupBy("flight_id").agg(*sum_exprs)


def run_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset by ingestion date and count the late rows dropped by the watermark."""
    samples = read_telemetry(spark, data_dir).select(
        "flight_id", "timestamp", "ingest_ts"
    )
    lake = build_replay(samples, unix_date(utc_day("ingest_ts"))).play(
        start_window_counts
    )
    return count_late_rows(samples, lake.live(WINDOW_COUNTS).read())


def run_restart_drill(
    spark: SparkSession, data_dir: str, num_restarts: int = 2
) -> DataFrame:
    """Stream a dataset into silver and gold, restarting with windows open, and return row counts.

    Every stream resumes from its checkpoint, so the counts match those of an uninterrupted run. As
    in production, gold reads silver while silver's next batch is being written.
    """
    replay = replay_telemetry(spark, data_dir, num_restarts + 1)
    lake = Lake.scratch(spark, "restarts")

    def stream_silver(pace: Pace) -> None:
        # The replay is ordered by event time, so the recorded ingestion time does not apply.
        pace.wait(start_silver(replay.stream().drop("ingest_ts"), lake, pace))

    gold_jobs = []
    for pace in replay.deliveries():
        run_concurrently(spark, partial(stream_silver, pace), *gold_jobs)
        gold_jobs = [partial(stream_gold, lake, pace)]
    run_concurrently(spark, *gold_jobs)
    return count_rows_per_layer(lake)

"""Compact and repair the gold tables concurrently with streaming writes and view reads."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    greatest,
    lit,
    unix_date,
    unix_millis,
    when,
    zeroifnull,
)

from skysift.config import DATABASE, RULES, Rules
from skysift.functions.time import floor_epoch_ms, utc_day
from skysift.operators.features import window_features
from skysift.operators.joins import null_safe_join
from skysift.operators.quality import score_windows
from skysift.operators.samples import filter_valid_time, filter_non_null_time
from skysift.plans.backfill import repair_windows, filter_samples_in_windows
from skysift.plans.dashboard import publish_dashboard
from skysift.plans.lakehouse import compact_live_tables
from skysift.schema import FLIGHT_KEY, WINDOW_KEY
from skysift.sources.dataset import read_telemetry
from skysift.storage.catalog import qualified, refresh_registered_table
from skysift.storage.lake import (
    FEATURES,
    GOLD_TABLES,
    QC_SUMMARY,
    QC_WINDOWED,
    SILVER,
    Lake,
)
from skysift.storage.scratch import materialize
from skysift.streaming.audit import count_late_rows
from skysift.streaming.gold import start_qc_summary, start_qc_windows, stream_windows
from skysift.streaming.job import CATCH_UP, DRAIN
from skysift.streaming.replay import build_replay

# Event times at which a one-off run compacts the tables.
COMPACT_AT = ("2025-03-06T00:00:00Z", "2025-03-08T00:00:00Z")


def repair_live_gold(
    lake: Lake, rules: Rules = RULES, since_ms: int | None = None
) -> None:
    """Backfill the live feature and score tables with late samples that the gold streams dropped.

    A closed window is recomputed if its sample count is lower than its row count in silver. The
    streams may keep running. Existing summaries and alerts are not updated.
    """
    scores = lake.live(QC_WINDOWED).read()
    samples = lake.live(SILVER).read()
    closed_until_ms = scores.agg(F.max(unix_millis("window_end"))).first()[0]
    samples = samples.filter(col("timestamp") < closed_until_ms)
    if since_ms is not None:
        samples = samples.filter(
            col("timestamp") >= since_ms - since_ms % rules.window_ms
        )
    samples = filter_samples_in_windows(
        count_late_rows(samples, scores, rules).filter("dropped > 0"), samples, rules
    )
    if samples.isEmpty():
        return
    # Upsert scores last, because a rerun uses their counts to tell whether the repair is complete.
    for name, aggregate_fn in (
        (FEATURES, window_features),
        (QC_WINDOWED, score_windows),
    ):
        lake.live(name).upsert(aggregate_fn(samples, rules), WINDOW_KEY)
        refresh_registered_table(lake.live(name), name)


def read_dashboard_counts(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Return each flight's window count, mean score and counts from the other views and summary."""
    aggregations = {
        "qc_trends": count("*").alias("trend_hours"),
        "emi_vs_jitter": count("*").alias("jitter_windows"),
        QC_SUMMARY: F.sum("windows").alias("summary_windows"),
    }
    flights = spark.table(qualified(database, "flight_summary")).drop("emi_peak")
    for name, agg_expr in aggregations.items():
        table_df = spark.table(qualified(database, name))
        flights = null_safe_join(
            flights, table_df.groupBy("flight_id").agg(agg_expr), FLIGHT_KEY
        )
    return flights


def run_compact_live_gold(
    spark: SparkSession, data_dir: str, compact_at: Sequence[str] = COMPACT_AT
) -> DataFrame:
    """Stream a dataset into gold, compacting between batches and reading the views after each.

    Summaries lag behind their windows, so they are reported only for the final batch.
    """
    cutoff_flags = [
        col("timestamp") >= unix_millis(lit(ts).cast("timestamp")) for ts in compact_at
    ]
    batch_expr = sum((flag.cast("int") for flag in cutoff_flags), lit(1))
    replay = build_replay(
        filter_non_null_time(read_telemetry(spark, data_dir)), batch_expr
    )
    lake = Lake.scratch(spark, "live-gold")
    last_batch = len(compact_at) + 1
    reports = []
    for batch in range(1, last_batch + 1):
        pace = DRAIN if batch == last_batch else CATCH_UP
        replay.deliver(batch)
        stream_windows(replay.stream(), lake, pace, database=DATABASE)
        pace.wait(start_qc_summary(lake, pace))
        if batch == 1:
            publish_dashboard({name: lake.live(name) for name in GOLD_TABLES}, lake)
        if batch < last_batch:
            compact_live_tables(lake)
        dashboard_counts = read_dashboard_counts(spark).select(
            lit(batch).alias("delivery"), "*"
        )
        reports.append(materialize(dashboard_counts, "dashboard"))
    final_summary_windows = when(col("delivery") == last_batch, col("summary_windows"))
    return reduce(DataFrame.union, reports).withColumn(
        "summary_windows", final_summary_windows
    )


def run_repair_live_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and score a dataset by ingest day, comparing the view before and after each repair."""
    replay = build_replay(
        read_telemetry(spark, data_dir), unix_date(utc_day("ingest_ts"))
    )
    lake = Lake.scratch(spark, "live-gold")
    view = qualified(DATABASE, "flight_summary")
    scores = lake.live(QC_WINDOWED)
    max_event_ms = None
    reports = []
    window_close_ms = (
        floor_epoch_ms("timestamp", RULES.window_ms)
        + RULES.window_ms
        + RULES.lateness_ms
    )
    for day, pace in zip(sorted(replay.staged) or [None], replay.deliveries()):
        pace.wait(start_qc_windows(replay.stream(), lake, pace, database=DATABASE))
        if not reports:
            publish_dashboard({QC_WINDOWED: scores}, lake)
        before = after = materialize(spark.table(view), "dashboard")
        batch_df = filter_valid_time(replay.arrived(day))
        if max_event_ms is not None:
            repair_windows(
                scores,
                replay.arrived(),
                batch_df.filter(window_close_ms <= max_event_ms),
            )
            after = materialize(spark.table(view), "dashboard")
        max_event_ms = batch_df.agg(
            greatest(F.max("timestamp"), lit(max_event_ms))
        ).first()[0]
        reports.append(_compare_before_after(day, before, after))
    return reduce(DataFrame.union, reports)


def _compare_before_after(
    day: int | None, before: DataFrame, after: DataFrame
) -> DataFrame:
    before = before.selectExpr(
        "flight_id", "windows AS windows_before", "qc_avg AS qc_avg_before"
    )
    return null_safe_join(after, before, FLIGHT_KEY).select(
        date_from_unix_date(lit(day)).alias("ingest_day"),
        "flight_id",
        zeroifnull("windows_before").alias("windows_before"),
        "qc_avg_before",
        "windows",
        "qc_avg",
        "emi_peak",
    )

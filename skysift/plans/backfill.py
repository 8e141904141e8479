"""Backfills of stored tables with late-arriving data, writing only the rows that change."""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from skysift.config import RULES, Rules
from skysift.functions.time import event_time, utc_day
from skysift.operators.joins import null_safe_join, broadcast_if_small
from skysift.operators.quality import score_windows
from skysift.operators.samples import filter_valid_time, filter_complete_keys
from skysift.operators.windows import window_ms, window_start
from skysift.plans.rebuild import store_scores
from skysift.schema import READINGS, SAMPLE_FIELDS, SAMPLE_KEY, WINDOW_KEY
from skysift.sources.csv_logs import decode_csv_files
from skysift.sources.dataset import read_feed, read_telemetry, read_topic
from skysift.sources.json_messages import decode_messages
from skysift.storage.catalog import refresh_registered_table
from skysift.storage.lake import QC_WINDOWED, Lake
from skysift.storage.tables import Table, VersionedTable

# Maximum number of per-day ranges in a scan filter. At this limit, all earlier data is read too.
_LISTED_DAYS = 64


def is_late_arrival(rules: Rules = RULES) -> Column:
    """Return whether a sample was ingested more than the allowed lateness after its event time."""
    return col("ingest_ts") > event_time() + timedelta(milliseconds=rules.lateness_ms)


def repair_windows(
    scores_table: Table,
    samples: DataFrame,
    late_samples: DataFrame,
    rules: Rules = RULES,
) -> int:
    """Rescore and upsert the windows that contain late samples. Return the table version.

    ``samples`` must include ``late_samples``. Windows are recomputed from all their rows rather
    than updated incrementally, so the repair is idempotent. Views reflect the result immediately.
    """
    affected_windows = (
        filter_valid_time(late_samples)
        .select("flight_id", window_start(rules))
        .distinct()
    )
    version = scores_table.upsert(
        score_windows(
            filter_samples_in_windows(affected_windows, samples, rules), rules
        ),
        WINDOW_KEY,
    )
    refresh_registered_table(scores_table, QC_WINDOWED)
    return version


def filter_samples_in_windows(
    windows: DataFrame, samples: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Keep the samples in the given windows, pruning the scan with per-day time ranges."""
    windows = broadcast_if_small(windows.select(*WINDOW_KEY), "touched-windows")
    daily_bounds = windows.groupBy(utc_day("window_start")).agg(
        F.min(window_ms()).alias("first"),
        (F.max(window_ms()) + rules.window_ms - 1).alias("last"),
    )
    time_ranges = (
        daily_bounds.select("first", "last")
        .orderBy(desc("first"))
        .limit(_LISTED_DAYS)
        .collect()
    )
    predicates = [col("timestamp").between(*time_range) for time_range in time_ranges]
    if len(time_ranges) == _LISTED_DAYS:
        predicates.append(col("timestamp") < time_ranges[-1].first)
    candidates = samples.filter(reduce(operator.or_, predicates, lit(False)))
    windowed = candidates.withColumn("window_start", window_start(rules))
    return null_safe_join(windowed, windows, WINDOW_KEY, "left_semi").drop(
        "window_start"
    )


def compare_scores(after: DataFrame, before: DataFrame) -> DataFrame:
    """Return each window's score before and after a repair, labelled inserted, updated or kept."""
    previous_scores = before.selectExpr(
        *WINDOW_KEY, "count AS count_before", "qc_score AS score_before"
    )
    action = (
        when(col("count_before").isNull(), "inserted")
        .when(col("count_before") != col("count"), "updated")
        .otherwise("kept")
    )
    return null_safe_join(after, previous_scores, WINDOW_KEY).select(
        *WINDOW_KEY, "count", "qc_score", "score_before", action.alias("action")
    )


def merge_duplicates(samples: DataFrame) -> DataFrame:
    """Deduplicate by sample key, taking each reading's maximum. Drops rows with incomplete keys."""
    max_values = [F.max(name).alias(name) for name in READINGS]
    return (
        filter_complete_keys(samples)
        .groupBy(*SAMPLE_KEY)
        .agg(*max_values)
        .select(*SAMPLE_FIELDS)
    )


def write_received_samples(table: VersionedTable, received_samples: DataFrame) -> None:
    """Overwrite the table with the deduplicated samples from the radio stream."""
    table.replace(
        merge_duplicates(received_samples).withColumn("origin", lit("stream"))
    )


def merge_logged_samples(table: VersionedTable, logged_samples: DataFrame) -> None:
    """Upsert samples from on-board log files: insert new rows and fill nulls in existing ones.

    Stored non-null readings take precedence, so the merge is idempotent.
    """
    coalesce_exprs = [
        f"coalesce(stored.{name}, logged.{name}) AS {name}" for name in READINGS
    ]
    origin_expr = "IF(stored.origin IN ('stream', 'both'), 'both', 'file') AS origin"
    merged = (
        merge_duplicates(logged_samples)
        .alias("logged")
        .join(table.read().alias("stored"), list(SAMPLE_KEY), "left")
        .selectExpr(*SAMPLE_KEY, *coalesce_exprs, origin_expr)
    )
    table.upsert(merged, SAMPLE_KEY)


def run_backfill_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scores of a dataset's on-time samples, then backfill them with its late samples."""
    samples = read_telemetry(spark, data_dir)
    is_late = is_late_arrival()
    scores_table = store_scores(
        samples.filter(~is_late), Lake.scratch(spark, "backfill")
    )
    repair_version = repair_windows(scores_table, samples, samples.filter(is_late))
    return compare_scores(scores_table.read(), scores_table.read(before=repair_version))


def run_backfill_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a dataset's broker samples, then backfill them from its uploaded CSV logs."""
    table = Lake.scratch(spark, "backfill").table("samples")
    write_received_samples(table, decode_messages(read_topic(spark, data_dir), "value"))
    merge_logged_samples(
        table, decode_csv_files(read_feed(spark, data_dir, "landing_csv"))
    )
    return table.read()

"""Incremental refresh of per-flight correlations, without rescanning old windows.

Each flight's row stores the moments its correlations are computed from, and a refresh merges them
with the moments of the new days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lead, lit, unix_date, when

from skysift.functions.correlation import pooled_moments
from skysift.functions.time import utc_day
from skysift.operators.features import (
    attitude_correlations,
    attitude_moments,
    run_window_features,
)
from skysift.operators.joins import null_safe_join
from skysift.schema import ATTITUDE, FLIGHT_KEY
from skysift.storage.lake import Lake
from skysift.storage.scratch import materialize

CURRENT_TABLE = "correlations"
HISTORY_TABLE = "correlation_history"
HISTORY_KEY = ("flight_id", "refresh_day")


def daily_moments(features: DataFrame) -> DataFrame:
    """Aggregate window counts and moments per flight and UTC day, as input to a refresh."""
    grouped = features.groupBy(
        "flight_id", utc_day("window_start").alias("refresh_day")
    )
    return grouped.agg(count("*").alias("windows"), *attitude_moments())


def refresh_correlations(daily_stats: DataFrame, lake: Lake) -> None:
    """Update the correlation tables with the ``daily_moments`` of one or more complete days.

    Only flights with new days are upserted, and each new day adds a row to their history. Days
    already covered by a flight's stored row are skipped, so the refresh is idempotent.
    """
    current_table = lake.table(CURRENT_TABLE)
    partial_stats = daily_stats.withColumn("is_new", lit(True))
    if current_table.exists():
        stored_stats = null_safe_join(
            current_table.read(),
            daily_stats.select(*FLIGHT_KEY),
            FLIGHT_KEY,
            "left_semi",
        )
        partial_stats = partial_stats.unionByName(
            stored_stats.select(*daily_stats.columns, lit(False).alias("is_new"))
        )

    states = materialize(_compute_cumulative_state(partial_stats), "correlation-states")
    output_cols = (*HISTORY_KEY, "windows", *attitude_correlations())
    # Write history first: if the job stops between the two writes, the next refresh redoes both.
    lake.table(HISTORY_TABLE).upsert(states.select(*output_cols), HISTORY_KEY)
    current_table.upsert(
        states.filter("is_latest").select(*output_cols, *ATTITUDE), FLIGHT_KEY
    )


def _compute_cumulative_state(partial_stats: DataFrame) -> DataFrame:
    # A flight has one row per day and axis here, so a window over the whole flight is small.
    series_window = Window.partitionBy("flight_id", "axis")
    cumulative_window = series_window.orderBy("refresh_day")
    cumulative_cols = {
        "windows": F.sum("windows").over(cumulative_window),
        "moments": pooled_moments("moments", cumulative_window),
        "is_latest": lead("refresh_day").over(cumulative_window).isNull(),
    }
    return (
        partial_stats.unpivot(
            [*HISTORY_KEY, "windows", "is_new"], list(ATTITUDE), "axis", "moments"
        )
        .withColumn(
            "covered",
            F.max(when(~col("is_new"), col("refresh_day"))).over(series_window),
        )
        .filter("NOT is_new OR covered IS NULL OR refresh_day > covered")
        .withColumns(cumulative_cols)
        .filter("is_new")
        .groupBy(*HISTORY_KEY, "windows", "is_latest")
        .pivot("axis", list(ATTITUDE))
        .agg(first("moments"))
    )


def run_refresh_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's earlier days, refresh with its last day, and return the history table."""
    lake = Lake.scratch(spark, CURRENT_TABLE)
    daily_stats = materialize(
        daily_moments(run_window_features(spark, data_dir)), "daily-moments"
    )
    last_day = lit(daily_stats.agg(F.max(unix_date("refresh_day"))).first()[0])
    refresh_correlations(daily_stats.filter(unix_date("refresh_day") < last_day), lake)
    refresh_correlations(daily_stats.filter(unix_date("refresh_day") == last_day), lake)
    return lake.table(HISTORY_TABLE).read()

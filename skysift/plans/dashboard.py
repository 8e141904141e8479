"""Registration of the gold tables and their three dashboard views in the SQL catalog."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from skysift.config import DATABASE
from skysift.functions.time import HOUR_MS
from skysift.operators.joins import null_safe_join
from skysift.plans.rebuild import store_features, store_scores, store_summary
from skysift.schema import FLIGHT_KEY
from skysift.session import run_concurrently
from skysift.sources.dataset import read_telemetry
from skysift.storage.catalog import qualified, register_tables
from skysift.storage.lake import FEATURES, GOLD_TABLES, QC_WINDOWED, Lake
from skysift.storage.tables import Table

# View name -> (gold table, SQL template). Hour buckets are UTC regardless of session time zone.
VIEWS = {
    "flight_summary": (
        QC_WINDOWED,
        """
        SELECT flight_id, count(*) AS windows, avg(qc_score) AS qc_avg, max(emi_max) AS emi_peak
        FROM {table} GROUP BY ALL
        """,
    ),
    "qc_trends": (
        QC_WINDOWED,
        """
        SELECT flight_id,
               timestamp_millis(start_ms - pmod(start_ms, {hour_ms})) AS hour_bucket,
               avg(qc_score) AS qc_avg_hour
        FROM (SELECT flight_id, unix_millis(window_start) AS start_ms, qc_score FROM {table})
        GROUP BY ALL
        """,
    ),
    "emi_vs_jitter": (
        FEATURES,
        """
        SELECT window_start, flight_id, emi_avg, roll_jitter, pitch_jitter, yaw_jitter
        FROM {table}
        """,
    ),
}


def publish_dashboard(
    tables: Mapping[str, Table], lake: Lake, database: str = DATABASE
) -> None:
    """Register the given gold tables, and create or replace the views that read them."""
    register_tables(tables, lake, database)
    for view_name, (table_name, template) in VIEWS.items():
        if table_name in tables:
            query = template.format(
                table=qualified(database, table_name), hour_ms=HOUR_MS
            )
            lake.spark.sql(
                f"CREATE OR REPLACE VIEW {qualified(database, view_name)} AS {query}"
            )


def count_registered_rows(
    spark: SparkSession,
    table_names: Sequence[str] = GOLD_TABLES,
    database: str = DATABASE,
) -> DataFrame:
    """Count the rows per registered table and flight, reading through the catalog."""
    table_dfs = [
        spark.table(qualified(database, name)).select(
            lit(name).alias("table_name"), "flight_id"
        )
        for name in table_names
    ]
    grouped = reduce(DataFrame.union, table_dfs).groupBy("table_name", "flight_id")
    return grouped.agg(count("*").alias("row_count"))


def build_flight_overview(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Join the three views into one row per flight: quality, hours flown and peak roll jitter."""
    hours_by_flight = spark.table(qualified(database, "qc_trends")).groupBy("flight_id")
    windows_by_flight = spark.table(qualified(database, "emi_vs_jitter")).groupBy(
        "flight_id"
    )
    overview = spark.table(qualified(database, "flight_summary"))
    overview = null_safe_join(
        overview, hours_by_flight.agg(count("*").alias("trend_hours")), FLIGHT_KEY
    )
    jitter_peaks = windows_by_flight.agg(F.max("roll_jitter").alias("roll_jitter_peak"))
    return null_safe_join(overview, jitter_peaks, FLIGHT_KEY)


def _publish_and_read_view(
    spark: SparkSession, data_dir: str, view_name: str
) -> DataFrame:
    lake, (table_name, _) = Lake.scratch(spark, view_name), VIEWS[view_name]
    store_table = store_scores if table_name == QC_WINDOWED else store_features
    publish_dashboard(
        {table_name: store_table(read_telemetry(spark, data_dir), lake)}, lake
    )
    return spark.table(qualified(DATABASE, view_name))


def run_flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of each flight's window count, mean score and peak EMI."""
    return _publish_and_read_view(spark, data_dir, "flight_summary")


def run_qc_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of each flight's hourly mean score, bucketed by window start."""
    return _publish_and_read_view(spark, data_dir, "qc_trends")


def run_emi_vs_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of each window's mean EMI and attitude jitter."""
    return _publish_and_read_view(spark, data_dir, "emi_vs_jitter")


def run_register_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and register a dataset's gold tables, then count their rows through the catalog."""
    lake = Lake.scratch(spark, "gold")
    samples = read_telemetry(spark, data_dir)
    run_concurrently(
        spark,
        lambda: store_scores(samples, lake),
        lambda: store_features(samples, lake),
    )
    store_summary(lake)
    register_tables({name: lake.table(name) for name in GOLD_TABLES}, lake)
    return count_registered_rows(spark)

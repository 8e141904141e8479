"""Export per-second aggregates, partitioned by day, for long-term analysis in a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from skysift.functions.time import SECOND_MS, floor_timestamp, utc_day
from skysift.operators.quality import run_scored_windows
from skysift.operators.windows import filter_bounded_windows
from skysift.storage.scratch import new_scratch_path


def roll_up_to_seconds(scored_windows: DataFrame) -> DataFrame:
    """Aggregate scored windows per flight and second, adding an ``event_day`` column."""
    return (
        filter_bounded_windows(scored_windows)
        .groupBy(
            "flight_id",
            floor_timestamp("window_start", SECOND_MS).alias("second_start"),
        )
        .agg(
            count("*").alias("windows"),
            F.sum("count").alias("samples"),
            avg("qc_score").alias("qc_avg"),
            F.min("qc_score").alias("qc_min"),
            F.max("emi_max").alias("emi_peak"),
        )
        .select(utc_day("second_start").alias("event_day"), "*")
    )


def export_history(scored_windows: DataFrame, path: str) -> DataFrame:
    """Export complete days of scored windows and return the full exported dataset.

    Dynamic partition overwrite replaces only the days present in the input. The rebalance hint
    writes a small partition as a single file and splits a large one across several.
    """
    history = roll_up_to_seconds(scored_windows)
    writer = history.hint("rebalance", "event_day").write.partitionBy("event_day")
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    return (
        scored_windows.sparkSession.read.schema(history.schema)
        .parquet(path)
        .select(*history.columns)
    )


def run_export_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history of a whole dataset and read it back."""
    return export_history(
        run_scored_windows(spark, data_dir), new_scratch_path(spark, "history")
    )

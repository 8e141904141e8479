"""Deduplicate telemetry into one row per sample key, with duplicate and version counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from skysift.operators.samples import filter_complete_keys
from skysift.schema import READINGS, SAMPLE_FIELDS, SAMPLE_KEY
from skysift.sources.dataset import read_telemetry
from skysift.storage.lake import Lake

CLEAN_SAMPLES = "clean_samples"


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """Keep the first ingested row per sample key, counting ``copies`` and distinct ``versions``.

    Ties on ``ingest_ts`` are broken by the readings, nulls last, so the result does not depend on
    row order. Both steps use partial aggregation before the shuffle, so a heavily duplicated key
    does not cause skew.
    """
    versions = (
        filter_complete_keys(samples)
        .groupBy(*SAMPLE_FIELDS)
        .agg(F.min("ingest_ts").alias("ingest_ts"), count("*").alias("copies"))
    )
    tiebreakers = ", ".join(f"{name} IS NULL AS no_{name}, {name}" for name in READINGS)
    return (
        versions.groupBy("timestamp", "seq", "flight_id")
        .agg(
            F.min(expr(f"struct(ingest_ts, {tiebreakers})")).alias("kept"),
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
        )
        .select(*SAMPLE_KEY, "kept.*", "copies", "versions")
        .select(*SAMPLE_FIELDS, "ingest_ts", "copies", "versions")
    )


def run_dedupe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dataset's deduplicated sample table and read it back."""
    table = Lake.scratch(spark, CLEAN_SAMPLES).table(CLEAN_SAMPLES)
    table.replace(dedupe_samples(read_telemetry(spark, data_dir)))
    return table.read()

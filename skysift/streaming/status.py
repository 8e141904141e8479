"""Maintain a current-status table with one row per flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from skysift.operators.samples import filter_valid_flight_time
from skysift.schema import FLIGHT_KEY, RADIO, SAMPLE_KEY
from skysift.sources.dataset import read_telemetry
from skysift.storage.lake import Lake
from skysift.streaming.job import CATCH_UP, Pace, StreamJob
from skysift.streaming.replay import build_range_replay

FLIGHT_STATUS = "flight_status"


def flight_status(samples: DataFrame) -> DataFrame:
    """Return each flight's sample count, time range, latest sequence number and RSSI, and peak EMI.

    Latest is by event time, so a late sample is counted but never overwrites a newer status.
    """
    return (
        filter_valid_flight_time(samples)
        .groupBy("flight_id")
        .agg(
            count("*").alias("samples"),
            F.min("timestamp").alias("first_ms"),
            F.max(struct("timestamp", "seq", "rssi")).alias("latest"),
            F.max("emi_noise").alias("emi_peak"),
        )
        .selectExpr(
            "flight_id",
            "samples",
            "first_ms",
            "latest.timestamp AS last_ms",
            "latest.seq AS last_seq",
            "latest.rssi AS last_rssi",
            "emi_peak",
        )
    )


def start_flight_status(
    samples: DataFrame, lake: Lake, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Upsert the flights updated by each micro-batch into the ``flight_status`` table.

    Totals are kept in streaming state and each batch ID is committed only once, so a replayed
    batch is not counted twice.
    """
    table = lake.table(FLIGHT_STATUS)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if batch_id >= table.next_version():
            table.upsert(updates_df, FLIGHT_KEY, batch_id)
        else:
            # Already committed to the table, but Spark saves state only if the batch is evaluated.
            updates_df.write.format("noop").mode("append").save()

    return StreamJob(lake, FLIGHT_STATUS, pace).each_batch(
        flight_status(samples), upsert_batch, "update"
    )


def run_flight_status(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Replay a dataset in ingestion order and return the status table."""
    samples = read_telemetry(spark, data_dir).select(*SAMPLE_KEY, *RADIO, "ingest_ts")
    replay = build_range_replay(samples, unix_micros("ingest_ts"), deliveries)
    return replay.play(start_flight_status).table(FLIGHT_STATUS).read()

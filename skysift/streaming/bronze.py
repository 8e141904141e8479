"""Bronze ingestion: every source message becomes one typed row, even if it is malformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from skysift.functions.time import event_time
from skysift.schema import AIR_DATA, SAMPLE_KEY
from skysift.session import get_parallelism, fallback_settings
from skysift.sources.dataset import read_table, table_path
from skysift.sources.feeds import BROKER, HUB, Source, read_source
from skysift.storage.lake import BRONZE, Lake
from skysift.streaming.job import CATCH_UP, Pace, StreamJob

# Cutover time at which ingestion was restarted to add altitude and airspeed.
AIR_DATA_FROM = "2025-03-08T00:00:00Z"


def with_bronze_timestamps(samples: DataFrame) -> DataFrame:
    """Add ingestion time and event time columns to decoded samples."""
    return samples.withColumns(
        {"ingest_ts": current_timestamp(), "event_ts": event_time()}
    )


def stream_bronze(source: Source, lake: Lake, pace: Pace = CATCH_UP) -> StreamingQuery:
    """Append the source's new messages or files to bronze, blocking as configured by ``pace``."""
    spark = lake.spark
    # With a backlog of small files, Spark would launch one task per file just to get its size,
    # and then write one small bronze file for every 32 input files.
    small_file_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }
    with fallback_settings(
        spark, {} if source.kind in (BROKER, HUB) else small_file_settings
    ):
        samples = with_bronze_timestamps(read_source(spark, source))
        return pace.wait(StreamJob(lake, BRONZE, pace).append(samples))


def load_bronze(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest all source data into a new bronze table and return it without ``ingest_ts``."""
    lake = Lake.scratch(spark, BRONZE)
    stream_bronze(source, lake)
    return lake.live(BRONZE).read().drop("ingest_ts")


def run_broker_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the telemetry topic from a dataset's recorded broker messages."""
    return load_bronze(spark, Source(BROKER, table_path(data_dir, "broker_messages")))


def run_hub_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a dataset's recorded hub events."""
    return load_bronze(spark, Source(HUB, table_path(data_dir, "hub_messages")))


def run_widened_bronze(
    spark: SparkSession, data_dir: str, air_data_from: str = AIR_DATA_FROM
) -> DataFrame:
    """Ingest a dataset's hub events, restarting partway to add altitude and airspeed columns.

    Both runs share the same checkpoint and table. Earlier rows have nulls in the new columns.
    """
    events = read_table(spark, data_dir, "hub_messages")
    lake = Lake.scratch(spark, BRONZE)
    before_cutover = col("enqueued_ts") < lit(air_data_from).cast("timestamp")
    source_path = f"{lake.root}/hub"
    for condition, extra_readings in (
        (before_cutover, ()),
        (~before_cutover, AIR_DATA),
    ):
        events.filter(condition).write.mode("append").parquet(source_path)
        source = Source(
            HUB, source_path, extra_readings=extra_readings, keep_position=True
        )
        stream_bronze(source, lake)
    bronze = lake.live(BRONZE).read()
    return bronze.select(
        "partition_no", "sequence_no", *SAMPLE_KEY, "emi_noise", *AIR_DATA
    )

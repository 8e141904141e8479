"""Readers for a dataset directory, which stores each table as a ``<name>.parquet`` file or folder.

Every ``run_*(spark, data_dir)`` function in this package runs one job on such a directory.
The README describes the tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import TimestampType

from skysift.config import TELEMETRY_TOPIC
from skysift.schema import build_sample_schema
from skysift.session import get_parallelism
from skysift.storage.files import HadoopFiles

# Below this Parquet size per core, a feed may have too few row groups to keep every core busy.
_FEW_ROW_GROUPS_BYTES = 32 * 2**20
# Minimum compressed input size that justifies a separate parsing task.
_PARSING_TASK_BYTES = 128 * 2**10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a dataset."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot of the named table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read decoded, unvalidated samples with their ingest timestamps."""
    schema = build_sample_schema().add("ingest_ts", TimestampType())
    return spark.read.schema(schema).parquet(table_path(data_dir, "telemetry"))


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw messages or files, repartitioning it for parsing if needed."""
    return repartition_for_parsing(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def read_topic(
    spark: SparkSession, data_dir: str, topic: str = TELEMETRY_TOPIC
) -> DataFrame:
    """Read the recorded broker messages for one topic."""
    return read_feed(spark, data_dir, "broker_messages").filter(col("topic") == topic)


def repartition_for_parsing(feed: DataFrame, path: str) -> DataFrame:
    """Repartition a small feed across cores. Feeds with enough input splits are not shuffled.

    Parsing is far more expensive than reading, and Spark cannot split a Parquet row group.
    """
    size = HadoopFiles(feed.sparkSession).size(path)
    parallelism = get_parallelism(feed.sparkSession)
    num_partitions = min(parallelism, size // _PARSING_TASK_BYTES)
    return (
        feed.repartition(num_partitions)
        if num_partitions > 1 and size < parallelism * _FEW_ROW_GROUPS_BYTES
        else feed
    )

"""Replay stored samples through streaming queries, to backfill history or test other rules.

A query keeps every window of a batch in state until the next batch closes it. The table is
therefore split into bounded, time-ordered chunks (deliveries), and the query resumes from its
checkpoint for each. No rows are added, modified or dropped.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skysift.sources.dataset import read_telemetry
from skysift.storage.files import HadoopFiles
from skysift.storage.lake import Lake
from skysift.storage.scratch import new_scratch_path
from skysift.streaming.backlog import range_bucket_id
from skysift.streaming.job import CATCH_UP, DRAIN, Pace

StreamStarter = Callable[[DataFrame, Lake, Pace], StreamingQuery]


@dataclass(frozen=True)
class Replay:
    """A file source directory and the staged deliveries to move into it one at a time."""

    spark: SparkSession
    schema: StructType
    inbox: str
    staged: Mapping[int, str]

    def stream(self) -> DataFrame:
        """Read the source directory as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def arrived(self, delivery_id: int | None = None) -> DataFrame:
        """Read one completed delivery, or all completed deliveries if no ID is given."""
        path = self.inbox if delivery_id is None else f"{self.inbox}/{delivery_id}"
        return self.spark.read.schema(self.schema).parquet(
            path, recursiveFileLookup=True
        )

    def deliver(self, delivery_id: int) -> None:
        """Move a delivery's staged files, if any, into the source directory."""
        if delivery_id in self.staged:
            HadoopFiles(self.spark).rename(
                self.staged[delivery_id], f"{self.inbox}/{delivery_id}"
            )

    def deliveries(self) -> Iterator[Pace]:
        """Publish each delivery in order and yield the ``Pace`` to process it with."""
        for index, delivery_id in enumerate(sorted(self.staged)):
            if index:
                yield CATCH_UP
            self.deliver(delivery_id)
        yield DRAIN

    def play(self, start_query: StreamStarter) -> Lake:
        """Run a streaming query over all deliveries and return the scratch lake it wrote to."""
        lake = Lake.scratch(self.spark, "replay")
        for pace in self.deliveries():
            pace.wait(start_query(self.stream(), lake, pace))
        return lake


def build_replay(df: DataFrame, delivery_id: Column) -> Replay:
    """Build a replay with one delivery per non-null integer ``delivery_id``, in ascending order."""
    spark = df.sparkSession
    fs = HadoopFiles(spark)
    root = new_scratch_path(spark, "deliveries")
    fs.make_folder(f"{root}/inbox")
    df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
        f"{root}/staged"
    )
    staged = {
        int(path.rpartition("=")[2]): path for path in fs.glob(f"{root}/staged/*=*")
    }
    if not staged:
        # Write an empty file so that the queries still run once and create their tables.
        df.write.mode("append").parquet(f"{root}/inbox")
    return Replay(spark, df.schema, f"{root}/inbox", staged)


def build_range_replay(df: DataFrame, sort_key: Column, min_deliveries: int) -> Replay:
    """Build a replay of similar-sized deliveries by ranges of a numeric sort key, nulls first."""
    return build_replay(df, range_bucket_id(df, sort_key, min_deliveries))


def replay_telemetry(
    spark: SparkSession, data_dir: str, min_deliveries: int = 2
) -> Replay:
    """Build a replay of a dataset's samples in event-time order."""
    return build_range_replay(
        read_telemetry(spark, data_dir), col("timestamp"), min_deliveries
    )


def replay_and_read_table(
    spark: SparkSession, data_dir: str, start_query: StreamStarter, table_name: str
) -> DataFrame:
    """Replay all of a dataset's samples through a streaming query and return its output table."""
    return replay_telemetry(spark, data_dir).play(start_query).live(table_name).read()

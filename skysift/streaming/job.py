"""Shared trigger, watermark, checkpoint and sink handling for streaming queries."""

import math
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, timestamp_millis, unix_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skysift.config import Rules
from skysift.functions.time import (
    DAY_MS,
    MAX_EPOCH_MS,
    arrival_delay_ms,
    format_duration,
    event_time,
)
from skysift.operators.windows import STREAM_WINDOW_COL
from skysift.session import get_parallelism, fallback_settings, is_local
from skysift.storage.catalog import register_tables, stream_target_table
from skysift.storage.files import HadoopFiles
from skysift.storage.lake import Lake
from skysift.storage.tables import BATCH_COL, VersionedTable

TICK_COL = "_tick_ms"

# Spark's watermark starts at the epoch and would drop rows with earlier timestamps. Event times are
# therefore shifted forward inside a stream by about this offset, roughly 3,800 years.
_HEADROOM_MS = 12 * 10**13

# Default spark.sql settings for streaming queries. Values set on the session take precedence.
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_SETTINGS = {"streaming.sessionWindow.merge.sessions.in.local.partition": "true"}
_CLUSTER_SETTINGS = {
    # Catching up on a backlog can create more window state than fits in executor heap memory.
    "streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOCAL_SETTINGS = {
    # On a local disk the default manager spawns a process for every file rename.
    "streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # The local file system already stores a checksum for every file.
    "streaming.checkpoint.fileChecksum.enabled": "false",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and input completeness settings for one run of a streaming query.

    Attributes:
        every: Processing-time trigger interval, such as ``"1 second"``. If unset, the query
            processes the available input and stops; the next run resumes from the checkpoint.
        complete_until_ms: Declares that all samples with an earlier event time have arrived.
            Windows close only when later samples advance the watermark, so once every flight has
            ended, the last windows stay open until a run sets this. It takes effect after the
            run's first micro-batch, so that run must not rate-limit its source.
    """

    every: str | None = None
    complete_until_ms: int | None = None

    def __post_init__(self) -> None:
        if self.every and self.complete_until_ms is not None:
            raise ValueError(
                "a stream that keeps running cannot be told its input is complete"
            )

    def wait(self, query: StreamingQuery) -> StreamingQuery:
        """Wait for the query to terminate, unless it uses a processing-time trigger."""
        if not self.every:
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return query


CATCH_UP = Pace()

# Marks the end of input and closes every window. Any subsequent samples would be late.
DRAIN = Pace(complete_until_ms=MAX_EPOCH_MS + DAY_MS)


@dataclass(frozen=True)
class StreamJob:
    """One run of the streaming query that writes the named table."""

    lake: Lake
    name: str
    pace: Pace = CATCH_UP

    @property
    def checkpoint(self) -> str:
        return self.lake.checkpoint(self.name)

    def carried(self, name: str) -> VersionedTable:
        """Return a table in the checkpoint directory that stores state between micro-batches.

        It is versioned by batch ID, so a replayed batch reads the same state as its first attempt.
        """
        return VersionedTable(self.lake.spark, f"{self.checkpoint}/{name}")

    def ticks(self, lateness_ms: int) -> DataFrame:
        """Return a stream of ticks that advance the watermark to ``pace.complete_until_ms``."""
        fs = HadoopFiles(self.lake.spark)
        ticks_dir = f"{self.checkpoint}/ticks"
        fs.make_folder(ticks_dir)
        if self.pace.complete_until_ms is not None:
            tick_ms = self.pace.complete_until_ms + lateness_ms
            fs.write_text(f"{ticks_dir}/{uuid.uuid4().hex}", str(tick_ms))
        return self.lake.spark.readStream.text(ticks_dir).selectExpr(
            f"bigint(value) AS {TICK_COL}"
        )

    def watermark(
        self, rows: DataFrame, time_col: str, lateness_ms: int, rules: Rules
    ) -> DataFrame:
        """Add a watermark on ``time_col`` that is advanced by both data rows and ticks.

        The column is shifted by a whole number of windows; ``append_windows`` reverses the shift.
        """
        offset_ms = _shift_ms(rules)
        rows = rows.withColumn(
            time_col, timestamp_millis(unix_millis(time_col) + offset_ms)
        )
        ticks = self.ticks(lateness_ms).withColumn(TICK_COL, col(TICK_COL) + offset_ms)
        ticks = ticks.withColumn(time_col, timestamp_millis(TICK_COL))
        combined = rows.unionByName(ticks, allowMissingColumns=True)
        # This predicate references the event time, so Spark does not push it below the watermark.
        is_tick = unix_millis(time_col).eqNullSafe(col(TICK_COL))
        return (
            combined.withWatermark(time_col, format_duration(lateness_ms))
            .filter(~is_tick)
            .drop(TICK_COL)
        )

    def on_event_time(self, samples: DataFrame, rules: Rules) -> DataFrame:
        """Keep samples with a plausible event time and add it as the watermarked ``ts`` column."""
        if rules.max_lead_ms < math.inf:
            samples = samples.filter(arrival_delay_ms() >= -rules.max_lead_ms)
        samples = samples.withColumn("ts", event_time())
        return self.watermark(samples, "ts", rules.lateness_ms, rules)

    def append(self, rows: DataFrame, database: str | None = None) -> StreamingQuery:
        """Start appending rows to the live table with exactly-once semantics.

        If ``database`` is set, the table is registered there and this session sees each new batch.
        """
        table = self.lake.live(self.name)
        table.declare(rows.schema)
        if database:
            register_tables({self.name: table}, self.lake, database)
        # In a stream, current_timestamp() is the batch's planning time and is stable on replay.
        writer = rows.withColumn(
            BATCH_COL, unix_millis(current_timestamp())
        ).writeStream
        writer = (
            writer.format("parquet").partitionBy(BATCH_COL).option("path", table.path)
        )
        return self._start(writer, database)

    def append_windows(
        self, rows: DataFrame, rules: Rules, database: str | None = None
    ) -> StreamingQuery:
        """Undo the time shift and append. All timestamps must derive from the watermark column."""
        time_cols = [name for name, dtype in rows.dtypes if dtype == "timestamp"]
        restored = {
            c: timestamp_millis(unix_millis(c) - _shift_ms(rules)) for c in time_cols
        }
        return self.append(rows.drop(STREAM_WINDOW_COL).withColumns(restored), database)

    def each_batch(
        self,
        rows: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``write_batch`` must be idempotent for each batch."""
        return self._start(rows.writeStream.foreachBatch(write_batch).outputMode(mode))

    def _start(
        self, writer: DataStreamWriter, database: str | None = None
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)
        writer = writer.queryName(f"{self.name} in {self.lake.root}")
        with _START_LOCK, fallback_settings(
            self.lake.spark, _stream_settings(self.lake.spark)
        ):
            if database:
                return writer.toTable(stream_target_table(database, self.name))
            return writer.start()


def _shift_ms(rules: Rules) -> int:
    return _HEADROOM_MS - _HEADROOM_MS % math.lcm(rules.window_ms, rules.summary_ms)


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    local = is_local(spark)
    settings = _SETTINGS | (_LOCAL_SETTINGS if local else _CLUSTER_SETTINGS)
    # The state partition count cannot change once checkpointed, so leave a cluster room to scale.
    settings["shuffle.partitions"] = str(
        get_parallelism(spark) if local else max(200, 2 * get_parallelism(spark))
    )
    return {f"spark.sql.{name}": value for name, value in settings.items()}

"""Feed silver data to the gold streams in bounded chunks (steps), ordered by event time.

A windowed stream holds state for every window in a micro-batch. Silver is in arrival order, so a
simple rate limit would bound that state only by making rows late. Instead, a stateless stream
partitions new silver rows into steps by event time, which are delivered to gold one at a time.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from skysift.functions.time import interval_index
from skysift.operators.samples import filter_non_null_time
from skysift.session import get_parallelism
from skysift.storage.files import FolderAllocator
from skysift.storage.lake import SILVER, Lake
from skysift.streaming.job import Pace, StreamJob

GOLD_STEPS = "gold_steps"

# Target number of samples per cluster core in each step.
STEP_ROWS_PER_CORE = 4_000_000


class Step(NamedTuple):
    """A step's event-time index within its batch, and its staging directory."""

    number: int
    folder: str


def range_bucket_id(rows: DataFrame, order_col: Column, at_least: int = 1) -> Column:
    """Return a bucket ID that splits rows into bounded ranges of a numeric column, nulls first."""
    target_buckets = rows.count() / (
        STEP_ROWS_PER_CORE * get_parallelism(rows.sparkSession)
    )
    num_buckets = max(at_least, math.ceil(target_buckets))
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    bounds = quantiles and rows.agg(percentile_approx(order_col, quantiles)).first()[0]
    return (
        size(F.filter(lit(bounds), lambda bound: order_col > bound))
        if bounds
        else lit(0)
    )


class Backlog:
    """A file-based queue of steps between a lake's silver table and its gold streams.

    Steps span ``step_ms``, or by default are sized to the cluster's capacity. A step's directory
    moves from ``staged`` to the stream source ``inbox``, so a restart resumes at the next step.
    """

    def __init__(self, lake: Lake, step_ms: int | None = None):
        self.lake = lake
        self._step_ms = step_ms
        self._files = FolderAllocator(lake.spark)
        self._staged = f"{lake.checkpoint(GOLD_STEPS)}/staged"
        self._inbox = f"{lake.checkpoint(GOLD_STEPS)}/inbox"
        self._own_batches: list[str] = []
        self._files.make_folder(self._inbox)

    def follow_silver(
        self, pace: Pace, after_batch: Callable[[], None] = lambda: None
    ) -> StreamingQuery:
        """Start staging new silver rows as steps, calling ``after_batch`` after each batch."""

        def stage_batch(batch: DataFrame, batch_id: int) -> None:
            if not self._files.glob(f"{self._staged}/{batch_id:010d}-*/_SUCCESS"):
                self._stage(batch, batch_id)
            after_batch()

        samples = self.lake.live(SILVER).tail()
        return StreamJob(self.lake, GOLD_STEPS, pace).each_batch(samples, stage_batch)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the samples in delivered steps."""
        reader = self.lake.spark.readStream.schema(self.lake.live(SILVER).schema())
        return reader.parquet(self._inbox, recursiveFileLookup=True)

    def waiting(self) -> list[Step]:
        """Return the pending steps, ordered by batch and step number."""
        steps = []
        for step_dir in self._files.glob(f"{self._staged}/*/step=*"):
            batch_dir, _, step_number = step_dir.rpartition("/step=")
            if self._files.exists(f"{batch_dir}/_SUCCESS"):
                steps.append((batch_dir, Step(int(step_number), step_dir)))
        return [step for _, step in sorted(steps)]

    def was_interrupted(self) -> bool:
        """Return whether a previous run may have delivered a step without fully processing it."""
        return bool(self._files.glob(f"{self._inbox}/*"))

    @contextmanager
    def delivering(self, step: Step) -> Iterator[None]:
        """Move a step to the inbox. The gold streams must process it before the block exits."""
        delivered_dir = self._files.new(f"{self._inbox}/step")
        self._files.rename(step.folder, delivered_dir)
        yield
        if step.folder.rpartition("/")[0] in self._own_batches:
            self._files.release(delivered_dir)

    def _stage(self, batch: DataFrame, batch_id: int) -> None:
        if not self.waiting():
            while self._own_batches:
                self._files.release(self._own_batches.pop())
        if self._step_ms:
            step_number = interval_index("timestamp", self._step_ms)
        else:
            step_number = range_bucket_id(batch, col("timestamp"))
        batch_dir = self._files.new(f"{self._staged}/{batch_id:010d}")
        writer = (
            filter_non_null_time(batch)
            .withColumn("step", step_number)
            .write.partitionBy("step")
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            batch_dir
        )
        self._own_batches.append(batch_dir)

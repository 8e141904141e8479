"""Storage and cleanup of intermediate tables for multi-step jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skysift.session import SKEW_SETTINGS, session_settings
from skysift.storage.files import FolderAllocator
from skysift.storage.scratch import new_scratch_path, write_and_read

# Each step's result is written to shared storage, so its shuffle files are safe to clean up.
_STEP_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class Workspace:
    """A directory in shared storage that holds one table per completed step."""

    def __init__(self, path: str):
        self._folder = path
        self._steps = 0

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize the DataFrame and read it back, truncating its lineage.

        Spark knows the size of a stored table, so a join can broadcast it if it is small or else
        split skewed partitions, which it cannot do directly on an unmaterialized aggregation.
        """
        self._steps += 1
        return write_and_read(rows, f"{self._folder}/{self._steps}-{label}")


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Use ``materialize`` to retain the result."""
    allocator = FolderAllocator(spark)
    path = allocator.new(new_scratch_path(spark, label))
    try:
        with session_settings(spark, _STEP_SETTINGS):
            yield Workspace(path)
    finally:
        allocator.release(path)

"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skysift.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCRATCH_DIR_NAME = "skysift-scratch"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the cluster's shared storage."""
    return f"{_get_shared_folder(spark).rstrip('/')}/{_SCRATCH_DIR_NAME}/{label}-{uuid.uuid4().hex[:12]}"


def is_scratch(path: str) -> bool:
    """Return whether the path is in a scratch directory from this session or an earlier one."""
    return f"/{_SCRATCH_DIR_NAME}/" in path


def _get_shared_folder(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skysift-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage like ``checkpoint()``, but still allows downstream column pruning.
    """
    return write_and_read(rows, new_scratch_path(rows.sparkSession, label))


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

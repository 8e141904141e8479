"""Null-safe and broadcast join helpers for joining large tables to per-group data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from skysift.session import SKEW_SETTINGS
from skysift.storage.files import HadoopFiles
from skysift.storage.scratch import new_scratch_path, write_and_read

# Broadcast threshold, measured as Parquet size on disk.
BROADCAST_BYTES = 10 * 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join treating null keys as equal, as ``groupBy`` does. Keeps the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it fits ``BROADCAST_BYTES``.

    Broadcasting avoids shuffling the larger side, regardless of skew. Above the threshold, both
    sides are shuffled and adaptive query execution splits the skewed partitions. Any unset skew
    settings are applied to the session and left in place, because the join is evaluated lazily.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, label)
    materialized = write_and_read(rows, scratch_path)
    if HadoopFiles(spark).size(scratch_path) <= BROADCAST_BYTES:
        return broadcast(materialized)
    for name, value in SKEW_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return materialized

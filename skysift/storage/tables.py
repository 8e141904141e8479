"""Two Parquet table layouts with atomic commits, so readers never see a partial write.

Each table supports one writer at a time and any number of readers.
"""

import json
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from skysift.operators.joins import null_safe_join
from skysift.storage.files import HadoopFiles, FolderAllocator

# Maximum number of change sets to merge on read. Beyond this, a new full snapshot is written.
MAX_PENDING_CHANGES = 16

# Partition column of a live table: a monotonically increasing batch ID.
BATCH_COL = "_batch"
# Version column that orders the change sets.
VERSION_COL = "_version"


class LiveTable:
    """An append-only streaming table, with separate directories for compaction and repairs.

    Appended files are never modified, because downstream streams would read rewritten files as new
    rows. Compaction copies all batches up to a given ID into ``compacted_path``, after which
    readers skip those batches. Rows in ``repairs_path`` override rows with the same key.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.keys = tuple(keys)
        self.compacted_path = f"{path}.compacted"
        self.repairs_path = f"{path}.repairs"
        self._files = HadoopFiles(spark)

    def exists(self) -> bool:
        return bool(self._schema_files())

    def declare(self, schema: StructType) -> None:
        """Record the writer's schema, so readers can start before there is any data.

        Columns can be added later. Existing files are not rewritten and return null for them.
        """
        columns = {field.name: field.dataType.simpleString() for field in schema}
        schema_files = self._schema_files()
        stored_columns = (
            json.loads(self._files.read_text(schema_files[-1])) if schema_files else {}
        )
        incompatible = [
            name for name, dtype in stored_columns.items() if columns.get(name) != dtype
        ]
        if incompatible:
            raise ValueError(
                f"{self.path} has columns that the writer drops or retypes: {incompatible}"
            )
        if columns != stored_columns:
            self._files.make_folder(self.compacted_path)
            self._files.make_folder(self.repairs_path)
            self._files.write_text(
                f"{self.path}/_schema-{len(schema_files):04d}", json.dumps(columns)
            )

    def read(self) -> DataFrame:
        """Read all committed batches, with repairs applied."""
        compacted_dirs = self._runs(self.compacted_path)
        rows = self.appended_after(_last_run_end(compacted_dirs))
        if compacted_dirs:
            rows = (
                self.spark.read.schema(self.schema())
                .parquet(*compacted_dirs)
                .union(rows)
            )
        if repair_dirs := self._runs(self.repairs_path):
            changes = self.spark.read.schema(
                f"{self.schema()}, {VERSION_COL} long"
            ).parquet(*repair_dirs)
            rows = _apply_changes(
                rows, _get_latest_changes(changes, self.keys), self.keys
            )
        return rows

    def appended_after(self, batch_id: int) -> DataFrame:
        """Return the rows appended after the given batch."""
        appended = self.spark.read.schema(f"{self.schema()}, {BATCH_COL} long").parquet(
            self.path
        )
        return appended.filter(col(BATCH_COL) > batch_id).drop(BATCH_COL)

    def last_batch(self) -> int:
        """Return the ID of the latest batch that has files, or -1 if there is none."""
        return (
            max(_get_file_batch_ids(self.appended_after(-1)), default=-1)
            if self.exists()
            else -1
        )

    def tail(self) -> DataFrame:
        """Return a streaming DataFrame of existing and future appends, excluding repairs.

        Each of the writer's batches is read in full. Rows within a batch are unordered, so rate
        limiting here would cause some of them to arrive late.
        """
        reader = self.spark.readStream.schema(self.schema())
        return reader.parquet(self.path, recursiveFileLookup=True)

    def append_batch(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently append a ``foreachBatch`` micro-batch and return the stored rows."""
        target = f"{self.path}/{BATCH_COL}={batch_id}"
        if not self._files.exists(target):
            self._add_folder(rows, target)
        return rows.sparkSession.read.schema(rows.schema).parquet(target)

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> int:
        """Upsert rows that the stream will no longer write, and return the repair version."""
        if tuple(keys) != self.keys:
            raise ValueError(f"{self.path} is not keyed by {list(keys)}")
        version = _last_run_end(self._runs(self.repairs_path)) + 1
        self._add_folder(
            _with_version(changes, version), f"{self.repairs_path}/run-{version:019d}"
        )
        return version

    def uncompacted(self) -> "Uncompacted":
        """Return the rows and file statistics of committed batches not yet compacted."""
        last_compacted_id = _last_run_end(self._runs(self.compacted_path))
        rows = self.appended_after(last_compacted_id)
        file_batch_ids = [
            batch_id
            for batch_id in _get_file_batch_ids(rows)
            if batch_id > last_compacted_id
        ]
        size_bytes = sum(
            self._files.size(f"{self.path}/{BATCH_COL}={batch_id}")
            for batch_id in set(file_batch_ids)
        )
        return Uncompacted(
            rows, len(file_batch_ids), size_bytes, max(file_batch_ids, default=None)
        )

    def add_compacted(self, rows: DataFrame, last_batch_id: int) -> None:
        """Write rows that supersede the uncompacted batches through ``last_batch_id``."""
        compacted = rows.withColumn(BATCH_COL, lit(last_batch_id).cast("long"))
        self._add_folder(compacted, f"{self.compacted_path}/run-{last_batch_id:019d}")

    def compacted_files(self) -> int:
        return len(self._files.glob(f"{self.compacted_path}/run-*/*.parquet"))

    def _runs(self, parent_dir: str) -> list[str]:
        return self._files.glob(f"{parent_dir}/run-*")

    def _add_folder(self, rows: DataFrame, target: str) -> None:
        """Write to a hidden staging directory, then rename it to commit the rows atomically."""
        staging_dir = f"{self.path}/_unfinished-{uuid.uuid4().hex}"
        rows.write.parquet(staging_dir)
        self._files.rename(staging_dir, target)

    def _schema_files(self) -> list[str]:
        return self._files.glob(f"{self.path}/_schema-*")

    def schema(self) -> str:
        """Return the declared schema as a DDL string."""
        schema_files = self._schema_files()
        if not schema_files:
            raise FileNotFoundError(f"no stream has written to {self.path}")
        columns = json.loads(self._files.read_text(schema_files[-1]))
        return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


class Uncompacted(NamedTuple):
    """A live table's uncompacted rows, with their file count, size in bytes and last batch ID."""

    rows: DataFrame
    files: int
    size: int
    last_batch: int | None


class _Version(NamedTuple):
    number: int
    whole: bool
    folder: str


class VersionedTable:
    """A table that supports overwrites and upserts, stored as numbered version directories.

    Each directory holds a full snapshot or a change set, and is committed once Spark writes its
    ``_SUCCESS`` marker. A failed write therefore leaves the table unchanged. Writes at or below
    the latest version are skipped, which makes micro-batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FolderAllocator(spark)
        self._schemas: dict[str, StructType] = {}

    def exists(self, before: int | None = None) -> bool:
        return bool(self._versions(before))

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns used for upserts."""
        return tuple(json.loads(self._files.read_text(f"{self.path}/_keys")))

    def folders(self) -> list[str]:
        """Return the directories of the latest snapshot and its subsequent change sets."""
        return [version.folder for version in self._current()]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the table as it was before the given version."""
        snapshot, *change_sets = self._current(before)
        if not change_sets:
            return self._scan(snapshot)
        changes = self._scan(*change_sets)
        keys = self.keys
        return _apply_changes(
            self._scan(snapshot),
            _get_latest_changes(changes, keys) if change_sets[1:] else changes,
            keys,
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> int:
        """Overwrite the table with the given rows and return the version."""
        version = self.next_version() if version is None else version
        if version >= self.next_version():
            self._write(rows, version, whole=True)
        return version

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], version: int | None = None
    ) -> int:
        """Upsert rows by key, writing them as a change set, and return the version."""
        self._declare_keys(list(keys))
        if not self.exists():
            return self.replace(changes, version)
        version = self.next_version() if version is None else version
        if version >= self.next_version():
            self._write(_with_version(changes, version), version, whole=False)
            self._merge_changes()
        return version

    def next_version(self) -> int:
        """Return the lowest version that can still be written."""
        versions = self._versions()
        return versions[-1].number + 1 if versions else 0

    def _merge_changes(self) -> None:
        _, *pending = self._current()
        if len(pending) > MAX_PENDING_CHANGES:
            # Sort by key so that key lookups can skip data using Parquet statistics.
            merged = self.read().sortWithinPartitions(*self.keys)
            self._write(merged, pending[-1].number, whole=True)

    def _declare_keys(self, keys: list[str]) -> None:
        keys_path = f"{self.path}/_keys"
        if not self._files.exists(keys_path):
            self._files.write_text(keys_path, json.dumps(keys))
        elif self.keys != tuple(keys):
            raise ValueError(f"{self.path} is not keyed by {keys}")

    def _write(self, rows: DataFrame, version: int, whole: bool) -> None:
        versions = self._versions()
        version_dir = self._files.new(
            f"{self.path}/v{version:010d}-{'whole' if whole else 'changes'}"
        )
        # zstd makes samples 20% smaller than Spark's default codec. The session can override it.
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(version_dir, compression=codec)
        self._schemas[version_dir] = rows.schema
        if whole:
            # Retain the previous snapshot and its changes for active readers and batch replays.
            min_retained_version = max(
                (v.number for v in versions if v.whole), default=0
            )
            for old_version in versions:
                if old_version.number < min_retained_version:
                    self._files.release(old_version.folder)
                    self._schemas.pop(old_version.folder, None)

    def _scan(self, *versions: _Version) -> DataFrame:
        cached_schema = self._schemas.get(versions[-1].folder)
        reader = (
            self.spark.read.schema(cached_schema) if cached_schema else self.spark.read
        )
        return reader.parquet(*(version.folder for version in versions))

    def _versions(self, before: int | None = None) -> list[_Version]:
        versions = []
        for marker in self._files.glob(f"{self.path}/v*/_SUCCESS"):
            version_dir = marker.rpartition("/")[0]
            number, kind, _ = version_dir.rpartition("/v")[2].split("-")
            versions.append(_Version(int(number), kind == "whole", version_dir))
        return [
            version for version in versions if before is None or version.number < before
        ]

    def _current(self, before: int | None = None) -> list[_Version]:
        """Return the latest snapshot and its subsequent change sets."""
        versions = self._versions(before)
        if not versions:
            raise FileNotFoundError(f"no job has written to {self.path}")
        return versions[max(i for i, version in enumerate(versions) if version.whole) :]


Table = LiveTable | VersionedTable


def _get_file_batch_ids(appended: DataFrame) -> list[int]:
    """Return the batch ID of each file in the scan's file listing, ignoring any filters."""
    return [
        int(re.findall(rf"{BATCH_COL}=(\d+)", path)[-1])
        for path in appended.inputFiles()
    ]


def _last_run_end(run_dirs: list[str]) -> int:
    return int(run_dirs[-1].rpartition("-")[2]) if run_dirs else -1


def _with_version(changes: DataFrame, version: int) -> DataFrame:
    return changes.withColumn(VERSION_COL, lit(version).cast("long"))


def _get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy(desc(VERSION_COL))
    ranked = changes.withColumn("_age", row_number().over(window_spec))
    return ranked.filter("_age = 1").drop("_age")


def _apply_changes(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    unchanged_rows = null_safe_join(rows, changes.select(*keys), keys, "left_anti")
    return unchanged_rows.unionByName(changes.drop(VERSION_COL))

"""Test tables, compaction and the catalog, including failed and repeated writes."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from skysift.session import session_settings
from skysift.storage import scratch
from skysift.storage.catalog import qualified, register_tables
from skysift.storage.files import HadoopFiles, FolderAllocator
from skysift.storage.lake import Lake
from skysift.storage.tables import MAX_PENDING_CHANGES
from tests.compare import assert_same_rows
from tests.samples import sample, values


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int").coalesce(1)


def with_failing_task(df):
    """Append a partition whose task fails, possibly after other tasks have written their output."""
    return df.union(df.coalesce(1).filter(raise_error("made to fail").isNull()))


def quarter_table_bytes(table) -> int:
    return HadoopFiles(table.spark).size(table.folders()[0]) // 4 + 1


def test_replace_overwrites_existing_rows(spark, lake):
    table = lake.table("t")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, ("a", 1)))
    version = table.replace(pairs(spark, ("b", 2)))
    assert values(lake.table("t").read()) == [("b", 2)]
    assert values(table.read(before=version)) == [("a", 1)]


def test_upsert_keeps_latest_row_per_key_including_null_keys(spark, lake):
    table = lake.table("t")
    table.upsert(pairs(spark, ("a", 1), ("b", 1), (None, 1)), ["key"])
    table.upsert(pairs(spark, ("b", 2), (None, 2)), ["key"])
    table.upsert(pairs(spark, ("b", 3), ("c", 3)), ["key"])
    expected = [(None, 2), ("a", 1), ("b", 3), ("c", 3)]
    assert values(lake.table("t").read()) == expected
    assert len(table.folders()) == 3
    with pytest.raises(ValueError, match="not keyed by"):
        table.upsert(pairs(spark), ["value"])


def test_pending_changes_are_compacted(spark, lake):
    table = lake.table("t")
    num_writes = MAX_PENDING_CHANGES + 3
    for value in range(num_writes):
        table.upsert(spark.sql(f"SELECT {value % 2} AS key, {value} AS value"), ["key"])
    assert values(table.read(), "value") == [(num_writes - 2,), (num_writes - 1,)]
    assert len({Path(file_path).parent for file_path in table.read().inputFiles()}) == 2


def test_write_to_existing_version_is_skipped(spark, lake):
    table = lake.table("t")
    table.replace(pairs(spark, ("a", 1)), version=4)
    table.replace(pairs(spark, ("a", 2)), version=4)
    table.upsert(pairs(spark, ("a", 3)), ["key"], version=4)
    assert values(table.read()) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.table("t")
    updates_df = pairs(spark, ("a", 2))
    table.replace(pairs(spark, ("a", 1)))
    for write in (table.replace, lambda df: table.upsert(df, ["key"])):
        with pytest.raises(SparkRuntimeException):
            write(with_failing_task(updates_df))
        assert values(lake.table("t").read()) == [("a", 1)]
    table.upsert(updates_df, ["key"])
    assert values(table.read()) == [("a", 2)]


def test_writer_deletes_only_its_own_old_versions(spark, lake):
    lake.table("t").replace(pairs(spark, ("earlier run", 0)))
    table = lake.table("t")
    for value in range(1, 5):
        table.replace(pairs(spark, ("this run", value)))
    assert values(spark.read.parquet(f"{table.path}/v*"), "value") == [(0,), (3,), (4,)]


def test_release_does_not_delete_unallocated_folder(spark, tmp_path):
    allocator = FolderAllocator(spark)
    allocator.release(allocator.absolute(str(tmp_path)))
    assert tmp_path.exists()


def test_append_batch_is_atomic_and_idempotent(spark, lake):
    table = lake.live("t")
    batch_df = pairs(spark, ("a", 1))
    table.declare(batch_df.schema)
    with pytest.raises(SparkRuntimeException):
        table.append_batch(with_failing_task(batch_df), 0)
    assert values(table.read()) == []
    for batch_id in (0, 0, 1):
        table.append_batch(batch_df, batch_id)
    assert values(table.read()) == [("a", 1), ("a", 1)]


def test_live_table_schema_evolution_allows_only_added_columns(spark, lake):
    table = lake.live("t")
    base_df = pairs(spark, ("a", 1))
    extended_df = base_df.withColumn("extra", lit(2.0))
    for batch_id, batch_df in enumerate((base_df, extended_df)):
        table.declare(batch_df.schema)
        table.append_batch(batch_df, batch_id)
    assert values(table.read()) == [("a", 1, None), ("a", 1, 2.0)]
    for incompatible_df in (base_df, extended_df.withColumn("value", lit("text"))):
        with pytest.raises(ValueError, match="drops or retypes"):
            table.declare(incompatible_df.schema)


def test_reregistering_points_to_latest_version_without_copying_data(
    spark, tmp_path, database
):
    lake = Lake(spark, str(tmp_path / "pilot's lake"))
    table = lake.table("t")
    for value in (1, 2):
        table.replace(pairs(spark, ("a", value)))
        for _ in range(2):
            register_tables({"t": table}, lake, database)
            registered_df = spark.table(qualified(database, "t"))
            assert values(registered_df) == [("a", value)]
            assert registered_df.inputFiles() == table.read().inputFiles()


def test_registering_exposes_upserts_and_new_columns_without_writing(
    spark, lake, database
):
    table = lake.table("t")
    for value in (1, 2, 3):
        table.upsert(pairs(spark, (None, value), (str(value), value)), ["key"])
    paths_before = sorted(Path(table.path).rglob("*"))
    register_tables({"t": table}, lake, database)
    assert values(spark.table(qualified(database, "t"))) == values(table.read())
    assert sorted(Path(table.path).rglob("*")) == paths_before

    table.replace(table.read().withColumn("extra", lit(1)))
    register_tables({"t": table}, lake, database)
    assert_same_rows(spark.table(qualified(database, "t")), table.read())


def test_catalog_name_is_reassigned_only_if_owned_by_scratch_lake(
    spark, lake, database
):
    def write_and_register(owner: Lake, name: str, value: int) -> None:
        owner.table(name).replace(pairs(spark, ("a", value)))
        register_tables({name: owner.table(name)}, owner, database)

    write_and_register(Lake.scratch(spark, "trial"), "t", 1)
    write_and_register(lake, "t", 2)
    pairs(spark, ("a", 2)).write.saveAsTable(qualified(database, "foreign"))
    for owner, name in ((Lake.scratch(spark, "trial"), "t"), (lake, "foreign")):
        with pytest.raises(ValueError, match="stands for other data"):
            write_and_register(owner, name, 3)
        assert values(spark.table(qualified(database, name))) == [("a", 2)]


def test_scratch_data_is_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(scratch.SHARED_FOLDER_SETTING, None)
    materialized_df = scratch.materialize(spark.range(3).coalesce(1), "numbers")
    expected_folder = shared_folder or spark.sparkContext.getCheckpointDir()
    assert expected_folder.split(":")[-1] in materialized_df.inputFiles()[0]


def test_scratch_path_requires_shared_folder_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch.new_scratch_path(spark, "numbers")


def test_session_settings_are_restored_on_exit(spark):
    conf_keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile")
    with session_settings(spark, dict.fromkeys(conf_keys, "3")):
        assert [spark.conf.get(key) for key in conf_keys] == ["3", "3"]
    assert [spark.conf.get(key, None) for key in conf_keys] == ["8", None]

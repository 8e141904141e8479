"""Register stored tables in the Spark catalog so they can be queried by name in SQL.

A table stored in a single directory is registered as an external table; one that spans several is
registered as a view. Each entry records its source path in a table property to identify its owner.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from skysift.config import DATABASE
from skysift.storage.files import HadoopFiles
from skysift.storage.lake import Lake
from skysift.storage.scratch import is_scratch
from skysift.storage.tables import (
    BATCH_COL,
    VERSION_COL,
    LiveTable,
    Table,
    VersionedTable,
)

_SOURCE_PROPERTY = "skysift.table"


def qualified(*parts: str) -> str:
    """Return a backtick-quoted multipart identifier that is safe to use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def stream_target_table(database: str, name: str) -> str:
    """Return the name of the external table that a registered live table's stream appends to."""
    return qualified(database, f"{name}_appended")


def register_tables(
    tables: Mapping[str, Table], lake: Lake, database: str = DATABASE
) -> None:
    """Register each table using its existing directories and schema. No data is written.

    Idempotent. An existing entry that points to this lake or to a scratch directory is repointed
    to the given table. Any other entry with the same name is left unchanged and raises ValueError.
    """
    spark, files = lake.spark, HadoopFiles(lake.spark)
    root = files.absolute(lake.root)
    db_location = _sql_literal(f"{root}/database")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {qualified(database)} LOCATION {db_location}"
    )
    for name, table in tables.items():
        source = _get_source_path(spark, qualified(database, name))
        if source is not None and not (
            source.startswith(f"{root}/") or is_scratch(source)
        ):
            raise _name_conflict_error(qualified(database, name))
        _register(table, database, name, known=source == files.absolute(table.path))


def refresh_registered_table(table: Table, name: str) -> None:
    """Refresh the table's entry with this name in every database, after a repair or compaction."""
    path = HadoopFiles(table.spark).absolute(table.path)
    for database in table.spark.catalog.listDatabases():
        if _get_source_path(table.spark, qualified(database.name, name)) == path:
            _register(table, database.name, name, known=True)


def _register(table: Table, database: str, name: str, known: bool) -> None:
    if isinstance(table, VersionedTable):
        _register_versioned_table(table, qualified(database, name))
    elif known:
        table.spark.catalog.refreshTable(stream_target_table(database, name))
        table.spark.catalog.refreshTable(qualified(database, name))
    else:
        _register_live_table(table, database, name)


def _register_versioned_table(table: VersionedTable, identifier: str) -> None:
    base_dir, *change_dirs = table.folders()
    if not change_dirs:
        _create_table(table, identifier, table.read().schema.toDDL(), base_dir)
        return
    base_sql, *change_queries = (
        f"SELECT * FROM {qualified('parquet', path)}"
        for path in (base_dir, *change_dirs)
    )
    _create_view(
        table,
        identifier,
        _build_upsert_sql(base_sql, " UNION ALL ".join(change_queries), table.keys),
    )


def _register_live_table(table: LiveTable, database: str, name: str) -> None:
    appended = stream_target_table(database, name)
    compacted = qualified(database, f"{name}_compacted")
    repairs = qualified(database, f"{name}_repairs")
    ddl = table.schema()
    options = "OPTIONS (recursiveFileLookup true)"
    _create_table(
        table, appended, ddl, table.path, f"PARTITIONED BY ({BATCH_COL} long)"
    )
    _create_table(
        table, compacted, f"{ddl}, {BATCH_COL} long", table.compacted_path, options
    )
    query = f"""
        SELECT * EXCEPT ({BATCH_COL}) FROM {compacted}
        UNION ALL
        SELECT * EXCEPT ({BATCH_COL}) FROM {appended}
        WHERE {BATCH_COL} > (SELECT nvl(max({BATCH_COL}), -1) FROM {compacted})
    """
    if table.keys:
        _create_table(
            table, repairs, f"{ddl}, {VERSION_COL} long", table.repairs_path, options
        )
        query = _build_upsert_sql(query, f"SELECT * FROM {repairs}", table.keys)
    _create_view(table, qualified(database, name), query)


def _build_upsert_sql(base_sql: str, changes_sql: str, keys: Sequence[str]) -> str:
    keys = list(map(qualified, keys))
    join_condition = " AND ".join(f"stored.{key} <=> changed.{key}" for key in keys)
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {VERSION_COL} DESC)"
    return f"""
        SELECT * FROM ({base_sql}) stored ANTI JOIN ({changes_sql}) changed ON {join_condition}
        UNION ALL
        SELECT * EXCEPT ({VERSION_COL}, _age) FROM (SELECT *, {row_number_sql} AS _age FROM ({changes_sql}))
        WHERE _age = 1
    """


def _create_table(
    table: Table, identifier: str, ddl: str, location: str, clauses: str = ""
) -> None:
    _drop_entry(table.spark, identifier)
    table.spark.sql(
        f"CREATE TABLE {identifier} ({ddl}) USING parquet {clauses}"
        f" LOCATION {_sql_literal(location)} {_tblproperties_clause(table)}"
    )


def _create_view(table: Table, identifier: str, query: str) -> None:
    _drop_entry(table.spark, identifier)
    table.spark.sql(
        f"CREATE VIEW {identifier} {_tblproperties_clause(table)} AS {query}"
    )


def _drop_entry(spark: SparkSession, identifier: str) -> None:
    """Drop an external table or view registered by this module. No data is deleted."""
    source = _get_source_path(spark, identifier)
    if source == "":
        raise _name_conflict_error(identifier)
    if source:
        is_view = spark.catalog.getTable(identifier).tableType == "VIEW"
        spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {identifier}")


def _get_source_path(spark: SparkSession, identifier: str) -> str | None:
    """Return the entry's source path: empty if registered elsewhere, None if it does not exist."""
    if not spark.catalog.tableExists(identifier):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect()).get(
        _SOURCE_PROPERTY, ""
    )


def _tblproperties_clause(table: Table) -> str:
    path = HadoopFiles(table.spark).absolute(table.path)
    return f"TBLPROPERTIES ({_sql_literal(_SOURCE_PROPERTY)} = {_sql_literal(path)})"


def _name_conflict_error(identifier: str) -> ValueError:
    return ValueError(
        f"{identifier} stands for other data: drop it, or use another database"
    )


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

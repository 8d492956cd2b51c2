"""Publish warehouse tables as SQL views whose names are stable across loads.

Each metastore view reads the warehouse's files directly. Publishing only changes metadata and
updates one view at a time, so every view exposes a consistent snapshot even if publishing
fails.
"""

import json
from collections.abc import Callable
from functools import wraps
from zlib import crc32

from pyspark.sql.types import StructType

from shelfcast.errors import ConfigurationError
from shelfcast.sources.catalog import (
    FACT_TABLE,
    VIEWS,
    create_views,
    literal,
    qualified,
)
from shelfcast.sources.stored_table import (
    TOMBSTONE_COLUMN,
    WRITE_COLUMN,
    StoredTable,
    TableState,
)
from shelfcast.sources.warehouse import Warehouse


def register_views(warehouse: Warehouse) -> None:
    """Register temporary views of the current warehouse snapshot without modifying the warehouse."""
    warehouse.sales.require()
    for table in warehouse.analyst_tables():
        (table.read() if table.version() else table.empty()).createOrReplaceTempView(
            table.name
        )
    for name, query in VIEWS.items():
        warehouse.spark.sql(query.format(fact=FACT_TABLE)).createOrReplaceTempView(name)


def publish_warehouse(warehouse: Warehouse, database: str) -> None:
    """Publish the warehouse's `analyst_tables` as views in `database`. Later jobs refresh them."""
    spark = warehouse.spark
    commit_log = warehouse.publication(database)
    location = literal(f"{warehouse.root}/catalog/{database}")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {qualified(database)} LOCATION {location}"
    )
    table_states = [
        (table, table.create().state()) for table in warehouse.analyst_tables()
    ]

    # Both the old and new snapshots' folders are in use until every view has been updated.
    version, old_folders = commit_log.latest()
    new_folders = {table.name: table.folders(state) for table, state in table_states}
    all_folders = {
        name: [*old_folders.get(name, []), *folders]
        for name, folders in new_folders.items()
    }
    commit_log.add(all_folders, after=version)
    for table, state in table_states:
        _switch_view(table, state, database)
    create_views(spark, database)
    commit_log.add(new_folders, after=version + 1)


def refresh_publications(warehouse: Warehouse) -> None:
    """Republish the warehouse to each previously published database visible to this session."""
    for database in warehouse.published_databases():
        if warehouse.spark.catalog.databaseExists(qualified(database)):
            publish_warehouse(warehouse, database)


def republishing(job: Callable[..., None]) -> Callable[..., None]:
    """Decorate a job to run `refresh_publications` afterwards. Its first argument is a warehouse."""

    @wraps(job)
    def wrapper(warehouse: Warehouse, *args: object, **kwargs: object) -> None:
        job(warehouse, *args, **kwargs)
        refresh_publications(warehouse)

    return wrapper


def _switch_view(table: StoredTable, state: TableState, database: str) -> None:
    spark = table.spark
    view_name = qualified(database, table.name)
    comment = f"{table.path}, version {state.version}"
    existing = (
        spark.catalog.getTable(view_name)
        if spark.catalog.tableExists(view_name)
        else None
    )
    if existing and existing.tableType != "VIEW":
        raise ConfigurationError(
            f"{view_name} is a table with rows of its own. Use another database."
        )
    if existing and existing.description == comment:
        return
    query = _current_rows(table, state, _register_files(table, state, database))
    spark.sql(f"{'ALTER' if existing else 'CREATE'} VIEW {view_name} AS {query}")
    spark.sql(
        f"ALTER VIEW {view_name} SET TBLPROPERTIES ('comment' = {literal(comment)})"
    )


def _register_files(table: StoredTable, state: TableState, database: str) -> str:
    """Register an external table partitioned by write. Each path and schema gets its own table."""
    fingerprint = crc32(json.dumps([table.path, state.schema]).encode())
    table_name = qualified(database, f"files_of_{table.name}_{fingerprint:08x}")
    schema = (
        StructType.fromJson(state.schema)
        .add(TOMBSTONE_COLUMN, "boolean")
        .add(WRITE_COLUMN, "string")
    )
    columns_ddl = ", ".join(
        f"{qualified(c.name)} {c.dataType.simpleString()}" for c in schema
    )
    table.spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet
        PARTITIONED BY ({", ".join([WRITE_COLUMN, *table.partition_by])})
        LOCATION {literal(table.data_path)}
        """)
    if state.writes:
        table.spark.catalog.recoverPartitions(table_name)
    return table_name


def _current_rows(table: StoredTable, state: TableState, external_table: str) -> str:
    """Build the SQL equivalent of `StoredTable.read`, as required for a permanent view."""

    def build_subquery(write_ids: list[str]) -> str:
        in_list = ", ".join(map(literal, write_ids)) or "NULL"
        return f"(SELECT * FROM {external_table} WHERE {WRITE_COLUMN} IN ({in_list}))"

    columns = ", ".join(map(qualified, StructType.fromJson(state.schema).names))
    if not state.corrections:
        return f"SELECT {columns} FROM {build_subquery(state.writes)}"
    keys = ", ".join(table.keys)
    corrections_sql = build_subquery(state.corrections)
    return f"""
        SELECT {columns} FROM {build_subquery(state.writes)} LEFT ANTI JOIN {corrections_sql} USING ({keys})
        UNION ALL
        SELECT {columns}
        FROM (SELECT *, max({WRITE_COLUMN}) OVER (PARTITION BY {keys}) AS newest FROM {corrections_sql})
        WHERE {WRITE_COLUMN} = newest AND {TOMBSTONE_COLUMN} IS NULL
    """

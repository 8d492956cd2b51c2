"""Helpers for building test tables, comparing results and simulating job failures."""

import math
import os
import time
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.scaling.frames import create_small_df
from shelfcast.schemas import INPUT_TABLES, SALE_FIELDS
from shelfcast.sources.files import CommitLog

HEADER = ",".join(SALE_FIELDS)
RECEIVED_AT = datetime(2025, 3, 2, 1, 0)


def make_sale(
    number, day="2024-01-01", *, units=1, revenue="1.00", stock=100, **labels
):
    """Build a `branch_sales` row."""
    dimensions = {
        "branch": "B1",
        "city": "Ashby",
        "product": "P1",
        "category": "Pantry",
        **labels,
    }
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return (number, *dimensions.values(), units, Decimal(revenue), stock, day, None)


def make_feed_record(feed_id, sale_id, **overrides):
    """Build a `branch_feed` row from valid defaults, with `overrides` applied."""
    defaults = ("B1", "Ashby", "P1", "Pantry", "2", "5.00", "40", "2025-03-01")
    return (
        feed_id,
        sale_id,
        *{**dict(zip(SALE_FIELDS, defaults)), **overrides}.values(),
        RECEIVED_AT,
    )


def make_upload(file_id, *lines, end="\n"):
    """Build a `branch_files` row containing the CSV header followed by `lines`."""
    return (file_id, f"B1/{file_id}.csv", RECEIVED_AT, end.join([HEADER, *lines]))


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from `rows` using the input table's schema."""
    return create_small_df(spark, rows, INPUT_TABLES[table_name])


def write_part(data_dir, table_name, rows):
    """Atomically add a Parquet part file to a table, with a later mtime than the previous part."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    part_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / ".draft"
    pq.write_table(arrow_table, temp_path)
    os.utime(temp_path, (time.time() + part_index,) * 2)
    temp_path.rename(table_dir / f"part-{part_index}.parquet")


def write_tables(data_dir, rows_by_table):
    """Write each table's rows under `data_dir` and return the directory path."""
    for table_name, rows in rows_by_table.items():
        write_part(data_dir, table_name, rows)
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run DuckDB SQL against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{pattern}')"
                )
        return pa.table(connection.sql(statement))


def values(df, *columns):
    """Collect rows in order as tuples, or as scalars if exactly one column is requested."""
    rows = [tuple(row[name] for name in columns or df.columns) for row in df.collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert two DataFrames or Arrow tables match in columns, types and rows, in any row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def get_physical_plan(df):
    """Return the physical plan as a string, raising the metadata limit to avoid truncation."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, options):
    """Override Spark session configuration for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_after_commit(number):
    """Raise `Stopped` immediately after the `number`th commit, counted across all tables."""
    original_add = CommitLog.add
    commit_counter = count(1)

    def add_then_stop(commit_log, entry, *, after):
        original_add(commit_log, entry, after=after)
        if next(commit_counter) == number:
            raise Stopped("stopped for the test")

    with patch.object(CommitLog, "add", add_then_stop):
        yield


def _sorted_rows(table):
    def sort_key(row):
        floats = [round(value, 6) for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted

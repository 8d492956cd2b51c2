"""Predefined queries over a data directory. Each is a function of `(spark, data_dir)`.

Queries that wrap a job run it in a scratch warehouse and return the stored output.
Where a result can be expressed in SQL, the `<NAME>_SQL` constant next to the query holds a simple
DuckDB reference implementation, and the tests compare the two.
"""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries import (
    audits,
    charts,
    comparisons,
    dashboard,
    features,
    ingest,
    jobs,
    merges,
    models,
    reports,
    sketches,
    stock,
    streams,
    summaries,
)

_MODULES = (
    ingest,
    jobs,
    merges,
    audits,
    reports,
    summaries,
    comparisons,
    charts,
    dashboard,
    stock,
    sketches,
    features,
    models,
    streams,
)


class Query(NamedTuple):
    """A query function and its reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def get_named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

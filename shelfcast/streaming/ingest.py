"""Stream sales into the fact table by running the incremental batch jobs on each micro-batch.

Those jobs deduplicate against the warehouse, so duplicates are detected no matter how far apart
they arrive, without an unbounded state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.plans import ingest
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import runner


def merge_feed(
    warehouse: Warehouse, records: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Upsert sales as feed records arrive. An older record never overwrites a newer one."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest.merge_feed(warehouse, batch_df)

    return runner.start(warehouse, "merge_feed", records, process_batch, every)


def append_uploads(
    warehouse: Warehouse, files: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Load each incoming CSV upload exactly once and record it in `upload_ledger`."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest.append_uploads(warehouse, batch_df)

    return runner.start(warehouse, "append_uploads", files, process_batch, every)


def append_till_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    branches: DataFrame,
    products: DataFrame,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Price incoming till lines using the static lookup tables and append each exactly once."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest.append_till_lines(warehouse, batch_df, branches, products)

    return runner.start(warehouse, "append_till_lines", lines, process_batch, every)

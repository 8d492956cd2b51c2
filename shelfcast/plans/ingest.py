"""Jobs that ingest sales into the warehouse. Each is safe to rerun after any interruption.

The `load_*` jobs overwrite a table and its quarantine table. The `merge_*` and `append_*` jobs are
incremental and idempotent, and can run in any order.

The feed supplies its own ids. Appended uploads and till lines are keyed by `file_id` or `line_id`,
and get surrogate ids starting at `FIRST_FREE_ID`. If a feed id collides with one of those, the feed
sale keeps the id and the existing sale gets a new one, so no source ever overwrites another.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import fields
from shelfcast.functions.dates import month_start
from shelfcast.operators import audits, feed, tills, uploads
from shelfcast.scaling.frames import cached, union_by_name
from shelfcast.scaling.ordered_groups import OrderedGroups
from shelfcast.scaling.scratch import materialize
from shelfcast.schemas import ITEM_KEYS
from shelfcast.sources.publishing import republishing
from shelfcast.sources.warehouse import Warehouse

FIRST_FREE_ID = 10**15

_SMALLEST_CUT_MONTH = 100_000


@republishing
def load_sales(warehouse: Warehouse, sales: DataFrame) -> None:
    """Replace the fact table with typed rows that already have ids, preserving their `created_at`.

    A null in `id` or any of the eight fields fails the load and leaves the fact table unchanged.
    """
    _replace_fact(
        warehouse, feed.require_non_null_fields(sales), _build_month_split_keys(sales)
    )


@republishing
def load_feed(warehouse: Warehouse, records: DataFrame) -> None:
    """Replace the fact table with the latest valid record for each sale and write a load report.

    Invalid records go to `rejected_feed`, and the totals to the `load_summary` report.
    """
    warehouse.sales.create()
    with cached(feed.validate_records(records)) as validated:
        warehouse.rejected_feed.replace(feed.get_rejected_records(validated))
        salt_keys = _build_month_split_keys(
            validated.filter("valid").select(*fields.cast_fields())
        )
        _replace_fact(
            warehouse, _with_created_at(feed.conform_sales(validated)), salt_keys
        )
    warehouse.report("load_summary").replace(
        audits.load_summary(warehouse.sales.read())
    )


@republishing
def merge_feed(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert new and corrected sales, writing only those rows and rewriting no existing files.

    Records that are not newer than the stored row are ignored.
    """
    fact_table = warehouse.sales
    version = warehouse.sales.version()
    with (
        cached(feed.validate_records(records)) as validated,
        cached(feed.get_rejected_records(validated)) as rejected,
        cached(feed.conform_sales(validated)) as incoming,
    ):
        warehouse.rejected_feed.append_unseen(rejected, "feed_id")
        changes = feed.FeedChanges.between(
            fact_table.matching(incoming.select("id")), incoming, version + 1
        )

    inserts = changes.added
    if not changes.displaced.isEmpty():
        inserts = union_by_name(
            [inserts, _assign_new_ids(warehouse, changes.displaced, "id")]
        )
    _record_touched_items(warehouse, changes.touched)
    fact_table.change(added=inserts, upserted=changes.replacing, based_on=version)


@republishing
def load_uploads(warehouse: Warehouse, files: DataFrame) -> None:
    """Replace `uploaded_sales` with the valid lines of all `files` and quarantine invalid lines."""
    with cached(uploads.checked_lines(files)) as lines:
        warehouse.rejected_uploads.replace(
            uploads.rejected_lines(lines).hint("rebalance")
        )
        warehouse.uploaded_sales.replace(uploads.uploaded_sales(lines))


@republishing
def append_uploads(warehouse: Warehouse, files: DataFrame) -> None:
    """Append the valid lines of the `files` not yet in `upload_ledger`, assigning sale ids.

    The ledger is written last. Fact rows include their `file_id`, so if a run is interrupted after
    the fact table write, a retry detects the loaded file and only adds its missing ledger entry.
    """
    new_files = warehouse.upload_ledger.unseen(files, "file_id")
    with cached(uploads.checked_lines(new_files)) as lines:
        warehouse.rejected_uploads.append_unseen(
            uploads.rejected_lines(lines), "file_id"
        )

        version = warehouse.sales.version()
        new_sales = warehouse.sales.unseen(uploads.uploaded_sales(lines), "file_id")
        sales_with_ids = uploads.with_sale_ids(
            new_sales, new_files, after=_get_max_id(warehouse)
        )
        _append_to_fact(warehouse, sales_with_ids, version)

        ledger_entries = uploads.upload_ledger(new_files, lines)
        warehouse.upload_ledger.append(
            ledger_entries.withColumn("loaded_at", F.localtimestamp())
        )


@republishing
def load_till_lines(
    warehouse: Warehouse, lines: DataFrame, branches: DataFrame, products: DataFrame
) -> None:
    """Replace the fact table with priced till `lines`, using `line_id` as the sale id.

    Invalid lines are quarantined.
    """
    with cached(tills.validate_lines(lines, branches, products)) as validated:
        warehouse.rejected_till_lines.replace(
            tills.rejected_lines(validated).hint("rebalance")
        )
        sales = tills.extract_till_sales(validated).withColumn("id", F.col("line_id"))
        _replace_fact(
            warehouse, _with_created_at(sales), _build_month_split_keys(sales)
        )


@republishing
def append_till_lines(
    warehouse: Warehouse, lines: DataFrame, branches: DataFrame, products: DataFrame
) -> None:
    """Append till `lines` that are not yet stored to the fact table, quarantining invalid ones."""
    with cached(tills.validate_lines(lines, branches, products)) as validated:
        warehouse.rejected_till_lines.append_unseen(
            tills.rejected_lines(validated), "line_id"
        )
        version = warehouse.sales.version()
        new_sales = warehouse.sales.unseen(
            tills.extract_till_sales(validated), "line_id"
        )
        _append_to_fact(
            warehouse, _assign_new_ids(warehouse, new_sales, "line_id"), version
        )


def _build_month_split_keys(sales: DataFrame) -> list[Column]:
    """Build a salt key to split skewed months that exceed one core's share of `sales`, if any.

    Spark splits a month only if adaptive splitting is on and it exceeds the advisory partition size.
    """
    month = month_start("sale_date")
    num_cores = sales.sparkSession.sparkContext.defaultParallelism
    rows_per_month = dict(sales.groupBy(F.unix_date(month)).count().dropna().collect())
    target_rows = max(sum(rows_per_month.values()) / num_cores, _SMALLEST_CUT_MONTH)
    salt_exprs = [
        F.when(
            F.unix_date(month) == first_day,
            F.pmod(F.xxhash64("id"), ceil(row_count / target_rows)),
        )
        for first_day, row_count in rows_per_month.items()
        if row_count > target_rows
    ]
    return [F.coalesce(*salt_exprs)] if salt_exprs else []


def _replace_fact(
    warehouse: Warehouse, sales: DataFrame, salt_keys: list[Column]
) -> None:
    """Replace the fact table, first clearing the upload ledger because appended uploads are dropped.

    If the replace then fails, the existing fact rows still prevent those files from loading twice.
    """
    ledger = warehouse.upload_ledger
    fact_table = warehouse.sales
    if ledger.version():
        ledger.replace(ledger.empty())
    fact_table.replace(
        sales.withColumn("first_version", F.lit(fact_table.version() + 1)), *salt_keys
    )


def _append_to_fact(warehouse: Warehouse, sales: DataFrame, base_version: int) -> None:
    _record_touched_items(warehouse, sales)
    inserts = _with_created_at(sales).withColumn(
        "first_version", F.lit(base_version + 1)
    )
    warehouse.sales.change(added=inserts, based_on=base_version)


def _record_touched_items(warehouse: Warehouse, sales: DataFrame) -> None:
    """Record the affected item keys and dates for the next incremental refresh.

    Must run before the fact table changes, after which an updated sale's previous keys are lost.
    """
    warehouse.touched_items.append(sales.select(*ITEM_KEYS, "sale_date").distinct())


def _get_max_id(warehouse: Warehouse) -> int:
    return warehouse.sales.highest("id", at_least=FIRST_FREE_ID - 1)


def _assign_new_ids(warehouse: Warehouse, sales: DataFrame, order: str) -> DataFrame:
    numbered_sales = OrderedGroups(materialize(sales), [], [order]).with_row_number(
        "number"
    )
    return numbered_sales.withColumn("id", F.col("number") + _get_max_id(warehouse))


def _with_created_at(sales: DataFrame) -> DataFrame:
    return sales.withColumn("created_at", F.localtimestamp())

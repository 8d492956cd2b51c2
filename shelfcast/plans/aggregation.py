"""Jobs that keep the stored inventory, weekly and monthly summaries in sync with the fact table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError
from shelfcast.functions.dates import month_start, week_start
from shelfcast.operators import summaries
from shelfcast.operators.totals import compute_daily_totals
from shelfcast.scaling.frames import cached
from shelfcast.scaling.joins import fits_broadcast, prefilter_by_keys
from shelfcast.scaling.scratch import materialize
from shelfcast.schemas import BRANCH_MONTH_KEYS, ITEM_KEYS
from shelfcast.session import run_concurrently
from shelfcast.sources.publishing import republishing
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.warehouse import Warehouse


@republishing
def refresh_summaries(warehouse: Warehouse, sales: DataFrame) -> None:
    """Rebuild the three summaries in two scans of `sales` and write the ranking reports.

    The reports are `branch_ranking`, `category_ranking` and `risk_counts`.
    """
    for table in (warehouse.inventory, warehouse.weekly, warehouse.monthly):
        table.create()
    daily_totals = materialize(compute_daily_totals(sales))
    tasks = [
        partial(refresh_inventory, warehouse, sales),
        partial(refresh_weekly, warehouse, daily_totals),
        partial(refresh_monthly, warehouse, daily_totals),
    ]
    run_concurrently(warehouse.spark, tasks)
    warehouse.replace_reports(
        branch_ranking=summaries.branch_ranking(warehouse.weekly.read()),
        category_ranking=summaries.category_ranking(daily_totals),
        risk_counts=summaries.risk_counts(warehouse.inventory.read()),
    )


def refresh_inventory(warehouse: Warehouse, sales: DataFrame) -> None:
    """Replace the stored inventory summary."""
    warehouse.inventory.replace(_build_inventory_rows(sales))


def refresh_weekly(warehouse: Warehouse, sales: DataFrame) -> None:
    """Replace the stored weekly summary."""
    warehouse.weekly.replace(_build_weekly_rows(sales))


def refresh_monthly(warehouse: Warehouse, sales: DataFrame) -> None:
    """Replace the stored monthly summary."""
    warehouse.monthly.replace(_build_monthly_rows(sales))


@republishing
def refresh_touched(warehouse: Warehouse) -> None:
    """Incrementally refresh each stored summary with the merges and appends since the last run.

    Only affected items, branch-weeks and branch-months are recomputed, and the last two read only
    the relevant months of the fact table. Groups with no remaining sales are deleted.
    `touched_items` is cleared last, so the next run recovers from an interrupted one.
    """
    refresh_specs = [
        (warehouse.inventory, ITEM_KEYS, _build_inventory_rows, False),
        (warehouse.weekly, ("branch_id", "week_start"), _build_weekly_rows, True),
        (warehouse.monthly, BRANCH_MONTH_KEYS, _build_monthly_rows, True),
    ]
    active_specs = [spec for spec in refresh_specs if spec[0].version()]
    if not active_specs:
        raise MissingInputError(
            f"There is no summary in {warehouse.root}. Build them first."
        )
    touched_items = warehouse.touched_items.create().read()
    sales = warehouse.sales.read()
    monday = week_start("sale_date")
    week_bounds = touched_items.select(
        F.explode(F.array(monday, F.date_add(monday, 6))).alias("day")
    )
    affected_months = week_bounds.select(
        F.collect_set(F.unix_date(month_start("day")))
    ).first()[0]
    if not affected_months:
        return

    def refresh_table(
        table: StoredTable, keys: Sequence[str], summarise: Callable, prune_months: bool
    ) -> None:
        source_sales = (
            sales.filter(F.unix_date("sale_month").isin(affected_months))
            if prune_months
            else sales
        )
        with cached(
            _with_periods(touched_items).select(*keys).distinct()
        ) as stale_keys:
            recomputed = _summarise_scopes(
                _with_periods(source_sales), stale_keys, summarise
            )
            table.change(upserted=recomputed, removed=table.matching(stale_keys))

    run_concurrently(
        warehouse.spark, [partial(refresh_table, *spec) for spec in active_specs]
    )
    warehouse.touched_items.replace(touched_items.limit(0))


def _summarise_scopes(
    sales: DataFrame, scope_keys: DataFrame, summarise: Callable
) -> DataFrame:
    """Compute the summary rows for `scope_keys`.

    Sales are aggregated before any shuffle, regardless of the number of keys.
    """
    if fits_broadcast(scope_keys):
        return summarise(
            sales.join(F.broadcast(scope_keys), scope_keys.columns, "left_semi")
        )
    return summarise(prefilter_by_keys(sales, scope_keys)).join(
        scope_keys, scope_keys.columns, "left_semi"
    )


def _with_periods(sales: DataFrame) -> DataFrame:
    sale_date = F.col("sale_date")
    periods = {
        "week_start": week_start(sale_date),
        "year": F.year(sale_date),
        "month": F.month(sale_date),
    }
    return sales.withColumns(periods)


def _build_inventory_rows(sales: DataFrame) -> DataFrame:
    return summaries.inventory_summary(sales).withColumn(
        "last_updated", F.localtimestamp()
    )


def _build_weekly_rows(sales: DataFrame) -> DataFrame:
    return summaries.weekly_aggregates(sales).withColumn(
        "computed_at", F.localtimestamp()
    )


def _build_monthly_rows(sales: DataFrame) -> DataFrame:
    return summaries.monthly_aggregates(sales).withColumn(
        "computed_at", F.localtimestamp()
    )

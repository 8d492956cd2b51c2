"""Streaming jobs that maintain aggregates. Late rows update the day, week or item they belong to."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators import summaries, tills
from shelfcast.operators.totals import (
    compute_daily_totals,
    units_and_revenue_aggregates,
)
from shelfcast.scaling.frames import cached
from shelfcast.schemas import BRANCH_MONTH_KEYS, ITEM_KEYS
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import runner

WINDOW_DAYS = 7


def keep_inventory_summary(
    warehouse: Warehouse, sales: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain each item's `stock_spans` as streaming state and upsert changed item summaries."""
    spans_table = warehouse.stock_spans

    def process_batch(updates_df: DataFrame, _: int) -> None:
        with cached(updates_df):
            spans_table.change(upserted=updates_df)
            positions_df = summaries.compute_positions_from_spans(
                spans_table.matching(updates_df.select(*ITEM_KEYS)), ITEM_KEYS
            )
            inventory_df = positions_df.withColumn("last_updated", F.localtimestamp())
            warehouse.inventory.change(upserted=inventory_df)

    spans_df = summaries.stock_spans(sales, ITEM_KEYS)
    return runner.start(warehouse, "inventory_summary", spans_df, process_batch, every)


def keep_weekly_aggregates(
    warehouse: Warehouse, sales: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Run the weekly summary as a stateful aggregation and upsert the weeks that change."""

    def process_batch(updates_df: DataFrame, _: int) -> None:
        warehouse.weekly.change(
            upserted=updates_df.withColumn("computed_at", F.localtimestamp())
        )

    weekly_df = summaries.weekly_aggregates(sales)
    return runner.start(warehouse, "weekly_aggregates", weekly_df, process_batch, every)


def keep_monthly_aggregates(
    warehouse: Warehouse, sales: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain daily totals as streaming state and upsert every affected branch-month.

    Each branch-month is fully recomputed from daily totals, since a late return can move the peak.
    """
    daily_table = warehouse.daily_sales

    def process_batch(updates_df: DataFrame, _: int) -> None:
        daily_df = updates_df.withColumns(
            {"year": F.year("sale_date"), "month": F.month("sale_date")}
        )
        with cached(daily_df):
            daily_table.change(upserted=daily_df)
            affected_df = daily_table.matching(
                daily_df.select(*BRANCH_MONTH_KEYS).distinct()
            )
            monthly_df = summaries.monthly_aggregates(affected_df)
            warehouse.monthly.change(
                upserted=monthly_df.withColumn("computed_at", F.localtimestamp())
            )

    return runner.start(
        warehouse,
        "monthly_aggregates",
        compute_daily_totals(sales),
        process_batch,
        every,
    )


def keep_sales_windows(
    warehouse: Warehouse, sales: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain per-branch rolling totals over the seven calendar days ending on each `last_day`.

    Each micro-batch is pre-aggregated by day, then each day is exploded into its seven windows. A
    sliding `window` over the stream would duplicate every sale seven times.
    """

    def add_daily_average(totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn(
            "avg_daily_units", F.col("total_units") / WINDOW_DAYS
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows_df = (
            compute_daily_totals(batch_df, ["branch_id"])
            .withColumn("ahead", F.explode(F.lit(list(range(WINDOW_DAYS)))))
            .groupBy("branch_id", F.date_add("sale_date", "ahead").alias("last_day"))
            .agg(
                F.sum("transactions").alias("transactions"),
                *units_and_revenue_aggregates()
            )
        )
        _increment_idempotently(
            warehouse.sales_windows, windows_df, batch_id, add_daily_average
        )

    return runner.start(warehouse, "sales_windows", sales, process_batch, every)


def keep_daily_till_units(
    warehouse: Warehouse, lines: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Aggregate till lines by branch and sale date, and record late ones in `late_till_lines`.

    Lines are deduplicated against `counted_till_lines`. That table is written last, so a replayed
    micro-batch identifies the same new lines as the first attempt.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counted_table = warehouse.counted_till_lines
        with cached(
            counted_table.unseen(tills.get_countable_lines(batch_df), "line_id")
        ) as new_lines_df:
            daily_df = tills.daily_till_units(new_lines_df)
            _increment_idempotently(warehouse.daily_till_units, daily_df, batch_id)
            warehouse.late_till_lines.append_unseen(
                new_lines_df.filter(tills.is_late()), "line_id"
            )
            counted_table.append(new_lines_df)

    return runner.start(warehouse, "daily_till_units", lines, process_batch, every)


def _increment_idempotently(
    table: StoredTable,
    increments_df: DataFrame,
    batch_id: int,
    post_process: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Add `increments_df` to the stored totals unless this micro-batch is already committed."""
    if table.has_batch(batch_id):
        return
    with cached(increments_df):
        stored_df = table.matching(increments_df.select(*table.keys))
        sum_exprs = [
            F.sum(name).alias(name) for name in increments_df.drop(*table.keys).columns
        ]
        combined_df = stored_df.select(increments_df.columns).unionByName(increments_df)
        table.change(
            upserted=post_process(combined_df.groupBy(*table.keys).agg(*sum_exprs)),
            batch_id=batch_id,
        )

"""Inventory, weekly and monthly summaries, and the rankings derived from them.

Means are rounded with `round_half_even`. The weekly and monthly summaries and `category_ranking`
also accept the output of `compute_daily_totals` in place of the fact table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import week_start
from shelfcast.functions.risk import DAYS_OF_COVER_THRESHOLDS, LOW_RISK, stock_out_risk
from shelfcast.functions.rounding import round_half_even
from shelfcast.operators.totals import (
    compute_daily_totals,
    last_stock,
    money_sum,
    transaction_count,
    units_and_revenue_aggregates,
)
from shelfcast.schemas import (
    BRANCH_MONTH_KEYS,
    BRANCH_WEEK_KEYS,
    ITEM_KEYS,
    MONEY_TOTAL_TYPE,
)

# Bar length of the top category in the category ranking.
FULL_BAR = 30

_WORDS_PER_SPAN = 4


def compute_stock_positions(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute totals, sales velocity, latest stock and stock-out risk per `keys`.

    Velocity is units sold per selling day. The latest stock comes from the last row ordered by date
    and then id, so a late-arriving row for an earlier date does not change it.
    """
    return compute_positions_from_spans(stock_spans(sales, keys), keys)


def stock_spans(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate totals, selling days and latest stock per `keys` and 256-day bucket (`span`).

    `sales` may be a stream. Selling days are counted with a bitmap. Unlike a set, it supports hash
    aggregation and fixed-size streaming state; unlike `count_distinct`, it avoids shuffling a row
    per date.
    """
    epoch_day = F.unix_date("sale_date")
    day_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(epoch_day, 64)
    )
    word_index = F.floor(epoch_day / 64)
    word_masks = [
        F.when(F.pmod(word_index, _WORDS_PER_SPAN) == i, day_mask)
        for i in range(_WORDS_PER_SPAN)
    ]
    selling_days = sum(F.zeroifnull(F.bit_count(F.bit_or(mask))) for mask in word_masks)
    spans = sales.groupBy(*keys, F.floor(word_index / _WORDS_PER_SPAN).alias("span"))
    return spans.agg(*_stock_aggregates(selling_days, last_stock()))


def compute_positions_from_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up `stock_spans` output into stock positions. Requires all spans for each key."""
    latest_stock = F.max_by("current_stock", "sale_date")
    totals = spans.groupBy(*keys).agg(
        *_stock_aggregates(F.sum("selling_days"), latest_stock)
    )
    velocity = round_half_even(F.col("units_sold") / F.col("selling_days"), 2)
    return totals.select(
        *keys,
        F.col("units_sold").alias("total_units_sold"),
        F.col("revenue").alias("total_revenue"),
        velocity.alias("avg_daily_units"),
        "current_stock",
        F.col("sale_date").alias("last_sale_date"),
        stock_out_risk(F.col("current_stock"), velocity).alias("stock_out_risk"),
    )


def inventory_summary(sales: DataFrame) -> DataFrame:
    """Return the stock position and stock-out risk of every item."""
    return compute_stock_positions(sales, ITEM_KEYS).drop("last_sale_date")


def weekly_aggregates(sales: DataFrame) -> DataFrame:
    """Aggregate sales by week, branch, city and category. `sales` may be a stream.

    `year` is the calendar year and `week_number` the ISO week, so a week spanning New Year produces
    two rows, and only `week_start` distinguishes the first week of a year from its last days.
    """
    return _compute_weekly_totals(
        sales, _with_week(sales).groupBy(*BRANCH_WEEK_KEYS, "category")
    )


def weekly_all_categories(sales: DataFrame) -> DataFrame:
    """Return `weekly_aggregates` plus a null-category subtotal per branch, city and week."""
    daily_totals = _with_week(compute_daily_totals(sales))
    keys = [*BRANCH_WEEK_KEYS, "category"]
    return _compute_weekly_totals(
        daily_totals, daily_totals.groupingSets([keys, list(BRANCH_WEEK_KEYS)], *keys)
    )


def monthly_aggregates(sales: DataFrame) -> DataFrame:
    """Aggregate sales by month, branch, city and category, adding the branch's peak revenue day.

    The peak day is computed across all the branch's cities and categories, with ties broken by
    earliest date, and is repeated on every row of the branch-month.
    """
    return (
        _with_peak_day(compute_daily_totals(sales))
        .groupBy("branch_id", "city", "year", "month", "category")
        .agg(
            F.date_format(F.min("sale_date").cast("timestamp_ntz"), "MMMM").alias(
                "month_name"
            ),
            *units_and_revenue_aggregates(),
            _mean_stock(F.sum("transactions")),
            round_half_even(F.sum("units_sold") / F.count("*"), 2).alias(
                "avg_daily_units"
            ),
            F.min("peak_day").alias("peak_day"),
            F.min("peak_revenue").alias("peak_revenue"),
        )
    )


def find_monthly_peak_days(sales: DataFrame) -> DataFrame:
    """Find the peak revenue day per branch and month, breaking ties by earliest date."""
    daily_revenue = sales.groupBy("branch_id", "sale_date").agg(
        F.sum("revenue").alias("revenue")
    )
    peak_days = _with_peak_day(daily_revenue).filter(
        F.col("sale_date") == F.col("peak_day")
    )
    return peak_days.select(*BRANCH_MONTH_KEYS, "peak_day", "peak_revenue")


def branch_ranking(weekly: DataFrame) -> DataFrame:
    """Rank branches by revenue from the weekly summary. `weeks` counts distinct week numbers."""
    revenue_window = Window.orderBy(F.desc("total_revenue"), "branch_id", "city")
    return (
        weekly.filter(F.col("category").isNotNull())
        .groupBy("branch_id", "city")
        .agg(
            money_sum("total_revenue").alias("total_revenue"),
            F.sum("total_units").alias("total_units"),
            F.count_distinct("week_number").alias("weeks"),
        )
        .withColumn("rank", F.row_number().over(revenue_window))
        .orderBy("rank")
    )


def category_ranking(sales: DataFrame) -> DataFrame:
    """Rank categories by revenue, with bar lengths scaled relative to the top category."""
    max_revenue = F.nullif(F.max("revenue").over(Window.partitionBy()), F.lit(0))
    return (
        sales.groupBy("category")
        .agg(money_sum("revenue").alias("revenue"), F.sum("units_sold").alias("units"))
        .withColumn(
            "bar_len", F.call_function("div", F.col("revenue") * FULL_BAR, max_revenue)
        )
        .orderBy(F.desc("revenue"), "category")
    )


def risk_counts(inventory: DataFrame) -> DataFrame:
    """Count the items in each of the three risk classes, returning 0 for empty classes."""
    risk_classes = [*DAYS_OF_COVER_THRESHOLDS, LOW_RISK]
    counts = [
        F.count_if(F.col("stock_out_risk") == label).alias(label)
        for label in risk_classes
    ]
    return inventory.select(*counts).unpivot(
        [], risk_classes, "stock_out_risk", "products"
    )


def _stock_aggregates(selling_days: Column, current_stock: Column) -> list[Column]:
    return [
        F.sum("units_sold").alias("units_sold"),
        money_sum("revenue").alias("revenue"),
        F.max("sale_date").alias("sale_date"),
        selling_days.alias("selling_days"),
        current_stock.alias("current_stock"),
    ]


def _with_week(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {"year": F.year("sale_date"), "week_start": week_start("sale_date")}
    )


def _compute_weekly_totals(sales: DataFrame, grouped: GroupedData) -> DataFrame:
    count = transaction_count(sales)
    totals = grouped.agg(
        *units_and_revenue_aggregates(),
        _mean_stock(count),
        count.alias("transaction_count"),
    )
    return totals.select(
        "year",
        F.weekofyear("week_start").alias("week_number"),
        "week_start",
        F.date_add("week_start", 6).alias("week_end"),
        *totals.drop("year", "week_start").columns,
    )


def _mean_stock(count: Column) -> Column:
    return round_half_even(F.sum("stock_remaining") / count, 1).alias("avg_stock")


def _with_peak_day(daily_totals: DataFrame) -> DataFrame:
    """Add the peak day and its revenue for each branch-month.

    Both windows and any subsequent monthly aggregation share one shuffle of the daily rows.
    """
    month_window = Window.partitionBy(*BRANCH_MONTH_KEYS)
    day_window = month_window.orderBy("sale_date").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    sort_key = F.struct(-F.col("day_revenue"), "sale_date")
    return (
        daily_totals.withColumns(
            {"year": F.year("sale_date"), "month": F.month("sale_date")}
        )
        .withColumn(
            "day_revenue", F.sum("revenue").over(day_window).cast(MONEY_TOTAL_TYPE)
        )
        .withColumn("peak_day", F.min_by("sale_date", sort_key).over(month_window))
        .withColumn("peak_revenue", F.max("day_revenue").over(month_window))
    )

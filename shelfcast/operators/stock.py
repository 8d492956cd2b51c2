"""Inventory control: reorder proposals, donor branches and stock-out history.

Stock is a shelf count snapshot recorded on each sale, not a running balance, so a series' stock at
any point in time comes from its latest row as of that time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_start
from shelfcast.functions.risk import (
    LOW_RISK,
    STOCK_LEVEL_THRESHOLDS,
    is_out_of_stock,
    stock_level,
)
from shelfcast.functions.rounding import clip_at_zero
from shelfcast.operators.summaries import compute_stock_positions
from shelfcast.operators.totals import last_stock, latest_sale_date
from shelfcast.scaling.joins import look_up
from shelfcast.scaling.ordered_groups import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from shelfcast.schemas import MONEY_TOTAL_TYPE, SERIES_KEYS, SERIES_ORDER


def reorder_proposals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Propose an order up to `stock_max` for each series with less than a week of cover."""
    at_risk = compute_stock_positions(sales, SERIES_KEYS).filter(
        F.col("stock_out_risk") != LOW_RISK
    )
    return (
        look_up(
            at_risk,
            products.select("product_id", "stock_max", "unit_price"),
            "product_id",
        )
        .withColumn("order_units", F.col("stock_max") - clip_at_zero("current_stock"))
        .filter(F.col("order_units") > 0)
        .select(
            *SERIES_KEYS,
            "current_stock",
            "last_sale_date",
            "avg_daily_units",
            "stock_out_risk",
            "order_units",
            (F.col("order_units") * F.col("unit_price"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("order_value"),
        )
    )


def cross_branch_cover(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Find the donor branch with the most stock for each HIGH-risk series.

    Donors are branches in the same region at LOW risk for the product. A window over one row per
    branch picks a donor per product and region, which avoids joining at-risk branches to donors.
    """
    regions = branches.select("branch_id", "region")
    positions = look_up(
        compute_stock_positions(sales, SERIES_KEYS), regions, "branch_id"
    )
    is_donor = (F.col("stock_out_risk") == LOW_RISK) & F.col("region").isNotNull()
    stock = F.col("current_stock")
    region_window = Window.partitionBy("product_id", "region")
    donor_sort_key = F.when(is_donor, F.struct(-stock, "branch_id"))
    return (
        positions.select(
            *SERIES_KEYS,
            stock,
            "stock_out_risk",
            F.count_if(is_donor).over(region_window).alias("donors"),
            F.min_by("branch_id", donor_sort_key)
            .over(region_window)
            .alias("donor_branch_id"),
            F.max(F.when(is_donor, stock)).over(region_window).alias("donor_stock"),
        )
        .filter(F.col("stock_out_risk") == "HIGH")
        .drop("stock_out_risk")
    )


def stockout_episodes(sales: DataFrame) -> DataFrame:
    """Find each run of consecutive out-of-stock rows in a series, with its restock date.

    Uses gaps-and-islands grouping: a run and its restock row share a count of prior in-stock rows.
    """
    is_stockout = F.col("out")
    flagged_sales = sales.select(
        *SERIES_KEYS, *SERIES_ORDER, _is_stockout().alias("out")
    )
    return (
        OrderedGroups(flagged_sales, SERIES_KEYS, SERIES_ORDER)
        .with_earlier(
            stocked_before=running_sum((~is_stockout).cast("int")),
            previous=running_max(F.struct(*SERIES_ORDER, is_stockout)),
        )
        .filter(is_stockout | F.col("previous.out"))
        .groupBy(*SERIES_KEYS, "stocked_before")
        .agg(
            F.min(F.struct(*SERIES_ORDER)).alias("first"),
            F.count_if(is_stockout).alias("row_count"),
            F.max(F.when(~is_stockout, F.col("sale_date"))).alias("restocked_date"),
        )
        .select(
            F.col("first.id").alias("first_id"),
            *SERIES_KEYS,
            F.col("first.sale_date").alias("start_date"),
            "row_count",
            "restocked_date",
            F.datediff("restocked_date", "first.sale_date").alias("days_out"),
        )
    )


def stock_level_trend(sales: DataFrame) -> DataFrame:
    """Compute row counts by stock level and the stock-out rate per branch and month."""
    level = stock_level(F.col("stock_remaining"))
    level_counts = [
        F.count_if(level == name).alias(f"{name.lower()}_rows")
        for name in (*STOCK_LEVEL_THRESHOLDS, LOW_RISK)
    ]
    branch_window = Window.partitionBy("branch_id").orderBy("month_start")
    return (
        sales.groupBy("branch_id", month_start("sale_date").alias("month_start"))
        .agg(
            *level_counts,
            (F.count_if(_is_stockout()) / F.count("*")).alias("stockout_rate"),
        )
        .withColumn("prev_stockout_rate", F.lag("stockout_rate").over(branch_window))
    )


def alert_hit_rate(sales: DataFrame, *, within_days: int = 7) -> DataFrame:
    """Compute how often a stock-out follows an in-stock row, per category and stock level.

    The lookahead is `within_days`. Rows too recent to have a full lookahead period are excluded.
    """
    stock_history = sales.select(
        *SERIES_KEYS, *SERIES_ORDER, "category", "stock_remaining"
    )
    descending_order = [-F.unix_date("sale_date"), F.bitwise_not("id")]
    is_hit = F.datediff("next_stockout", "sale_date") <= within_days
    return (
        OrderedGroups(stock_history, SERIES_KEYS, descending_order)
        .with_earlier(
            next_stockout=running_min(F.when(_is_stockout(), F.col("sale_date")))
        )
        .filter(
            ~_is_stockout()
            & (F.datediff(latest_sale_date(sales), "sale_date") >= within_days)
        )
        .groupBy("category", stock_level(F.col("stock_remaining")).alias("risk_level"))
        .agg(F.count("*").alias("judged_rows"), F.count_if(is_hit).alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("judged_rows"))
    )


def month_end_stock(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each branch's month-end stock and its value at list price from the last known counts.

    Forward-filling each series through all later months would multiply the row count. Instead, each
    series emits a delta for the months in which it has rows, followed by a running sum per branch.
    """
    deltas = _compute_monthly_stock_changes(sales, products)
    metric_cols = deltas.drop("branch_id", "month").columns
    branch_window = Window.partitionBy("branch_id").orderBy("month")
    balances = deltas.withColumns(
        {
            **{
                col_name: F.sum(col_name).over(branch_window)
                for col_name in metric_cols
            },
            "next_change": F.lead("month").over(branch_window),
        }
    ).withColumn(
        "holds_until", F.coalesce(F.date_sub("next_change", 1), latest_sale_date(sales))
    )
    months_to_fill = F.months_between(month_start("holds_until"), "month").cast("int")
    return balances.withColumn(
        "later", F.explode(F.sequence(F.lit(0), months_to_fill))
    ).select(
        "branch_id",
        F.last_day(F.add_months("month", F.col("later"))).alias("month_end"),
        "products_tracked",
        "products_out",
        "stock_units",
        F.col("stock_value").cast(MONEY_TOTAL_TYPE),
    )


def _compute_monthly_stock_changes(sales: DataFrame, products: DataFrame) -> DataFrame:
    stock = F.col("stock")
    prev_stock = F.col("stock_before")
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("month")
    closing_stock = (
        sales.groupBy(*SERIES_KEYS, month_start("sale_date").alias("month"))
        .agg(clip_at_zero(last_stock()).alias("stock"))
        .withColumn("stock_before", F.lag(stock).over(series_window))
    )
    delta = stock - F.zeroifnull(prev_stock)
    priced_stock = look_up(
        closing_stock, products.select("product_id", "unit_price"), "product_id"
    )
    return priced_stock.groupBy("branch_id", "month").agg(
        F.count_if(prev_stock.isNull()).alias("products_tracked"),
        (F.count_if(stock == 0) - F.count_if(prev_stock == 0)).alias("products_out"),
        F.sum(delta).alias("stock_units"),
        F.sum(delta * F.zeroifnull("unit_price")).alias("stock_value"),
    )


def _is_stockout() -> Column:
    return is_out_of_stock(F.col("stock_remaining"))

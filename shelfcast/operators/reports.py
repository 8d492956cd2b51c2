"""The seven standard reports and two analyst views over the sales fact table.

All rows are included, even duplicates and returns, and labels are compared exactly. Ratios are
rounded exactly, half away from zero. Windows run after aggregation, over a few rows per branch and
date. All reports except `top_products` and `low_stock` also accept `compute_daily_totals` output
in place of the fact table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_week, zero_pad
from shelfcast.functions.risk import STOCK_LEVEL_THRESHOLDS, stock_level
from shelfcast.functions.rounding import percentage, rounded_ratio
from shelfcast.operators.totals import (
    latest_sale_date,
    money_sum,
    transaction_count,
    units_and_revenue_aggregates,
)
from shelfcast.schemas import ITEM_KEYS

# Display label for each stock level in the low-stock report.
LEVEL_BADGES = {
    "CRITICAL": "🔴 CRITICAL",
    "HIGH": "🟠 HIGH",
    "MEDIUM": "🟡 MEDIUM",
    "LOW": "🟢 LOW",
}


def weekly_revenue_by_branch(sales: DataFrame) -> DataFrame:
    """Return branch totals per `calendar_week`. `avg_daily_revenue` is revenue per transaction."""
    weekly_totals = _aggregate_branch_periods(
        sales, year=F.year("sale_date"), week=calendar_week("sale_date")
    )
    return weekly_totals.select(
        zero_pad("year", 4).alias("year"),
        zero_pad("week", 2).alias("week_number"),
        "branch_id",
        "city",
        "transactions",
        "total_units",
        "total_revenue",
        rounded_ratio(F.col("total_revenue"), F.col("transactions"), 2).alias(
            "avg_daily_revenue"
        ),
    ).orderBy("year", "week_number", F.desc("total_revenue"), "branch_id")


def top_products(sales: DataFrame, *, limit: int = 10) -> DataFrame:
    """Return the chain's top products by units. `avg_daily_units` is units per transaction."""
    return (
        sales.groupBy("product_id", "category")
        .agg(
            F.sum("units_sold").alias("total_units_sold"),
            money_sum("revenue").alias("total_revenue"),
            F.count_distinct("branch_id").alias("branches_sold_in"),
            rounded_ratio(F.sum("units_sold"), F.count("*"), 2).alias(
                "avg_daily_units"
            ),
        )
        .orderBy(F.desc("total_units_sold"), "product_id", "category")
        .limit(limit)
    )


def low_stock(
    sales: DataFrame, *, under: int = STOCK_LEVEL_THRESHOLDS["HIGH"], limit: int = 50
) -> DataFrame:
    """Return the sales with the lowest remaining stock across all dates.

    `days_of_stock_left` is the remaining stock divided by that sale's units.
    """
    stock = F.col("stock_remaining")
    badges = F.map_from_arrays(
        F.lit(list(LEVEL_BADGES)), F.lit(list(LEVEL_BADGES.values()))
    )
    return (
        sales.filter(stock < under)
        .orderBy(stock, "id")
        .limit(limit)
        .select(
            *ITEM_KEYS,
            stock,
            "sale_date",
            badges[stock_level(stock)].alias("risk_level"),
            rounded_ratio(stock, F.col("units_sold"), 1).alias("days_of_stock_left"),
        )
    )


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Return each branch's monthly totals and revenue change from its previous month with sales."""
    monthly_totals = _aggregate_branch_periods(
        sales, year=F.year("sale_date"), month=F.month("sale_date")
    )
    branch_window = Window.partitionBy("branch_id").orderBy("year", "month")
    revenue = F.col("total_revenue")
    prev_revenue = F.col("prev_month_revenue")
    return (
        monthly_totals.withColumn(
            "prev_month_revenue", F.lag(revenue).over(branch_window)
        )
        .select(
            "branch_id",
            "city",
            zero_pad("year", 4).alias("year"),
            zero_pad("month", 2).alias("month"),
            "total_units",
            revenue,
            prev_revenue,
            percentage(revenue - prev_revenue, prev_revenue, 2).alias(
                "pct_change_vs_prev_month"
            ),
        )
        .orderBy("branch_id", "year", "month")
    )


def branch_category_share(sales: DataFrame) -> DataFrame:
    """Compute each category's percentage of its branch's total revenue across all cities."""
    revenue = F.col("total_revenue")
    return (
        sales.groupBy("branch_id", "city", "category")
        .agg(*units_and_revenue_aggregates())
        .withColumn(
            "branch_revenue", F.sum(revenue).over(Window.partitionBy("branch_id"))
        )
        .withColumn(
            "revenue_pct_of_branch", percentage(revenue, F.col("branch_revenue"), 2)
        )
        .drop("branch_revenue")
        .orderBy("branch_id", revenue.desc(), "city", "category")
    )


def branch_leaderboard(sales: DataFrame) -> DataFrame:
    """Rank branches by all-time revenue. Ties share a rank and leave a gap."""
    num_transactions = transaction_count(sales)
    return (
        sales.groupBy("branch_id", "city")
        .agg(
            num_transactions.alias("total_transactions"),
            F.sum("units_sold").alias("total_units_sold"),
            money_sum("revenue").alias("total_revenue"),
            rounded_ratio(F.sum("revenue"), num_transactions, 2).alias(
                "avg_transaction_revenue"
            ),
            rounded_ratio(F.sum("units_sold"), num_transactions, 2).alias(
                "avg_units_per_transaction"
            ),
            rounded_ratio(F.sum("stock_remaining"), num_transactions, 1).alias(
                "avg_stock_remaining"
            ),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        )
        .withColumn(
            "revenue_rank", F.rank().over(Window.orderBy(F.desc("total_revenue")))
        )
        .orderBy("revenue_rank", "branch_id", "city")
    )


def sales_velocity(sales: DataFrame) -> DataFrame:
    """Return each branch's daily totals with their seven-row rolling averages.

    The frame is row-based: days without sales are not filled in, and early rows use a partial frame.
    """
    branch_window = Window.partitionBy("branch_id").orderBy("sale_date", "city")
    rolling_window = branch_window.rowsBetween(-6, Window.currentRow)
    daily_totals = sales.groupBy("branch_id", "city", "sale_date").agg(
        F.sum("units_sold").alias("daily_units"),
        money_sum("revenue").alias("daily_revenue"),
    )
    rolling_aggregates = {
        "rows": F.count("*").over(rolling_window),
        "units": F.sum("daily_units").over(rolling_window),
        "revenue": F.sum("daily_revenue").over(rolling_window),
    }
    return (
        daily_totals.withColumns(rolling_aggregates)
        .select(
            *daily_totals.columns,
            rounded_ratio(F.col("units"), F.col("rows"), 2).alias(
                "rolling_7day_avg_units"
            ),
            rounded_ratio(F.col("revenue"), F.col("rows"), 2).alias(
                "rolling_7day_avg_revenue"
            ),
        )
        .orderBy("branch_id", "sale_date", "city")
    )


def sales_summary(sales: DataFrame) -> DataFrame:
    """Return every sale with its `calendar_week`, month and year as zero-padded strings."""
    return sales.select(
        *ITEM_KEYS,
        "sale_date",
        "units_sold",
        "revenue",
        "stock_remaining",
        zero_pad(calendar_week("sale_date"), 2).alias("week_number"),
        zero_pad(F.month("sale_date"), 2).alias("month_number"),
        zero_pad(F.year("sale_date"), 4).alias("year"),
    )


def build_stock_alerts(sales: DataFrame) -> DataFrame:
    """Return all sales on the latest date with their stock level, regardless of remaining stock.

    On the stored fact table, only the latest month partition is scanned for the date and its rows.
    """
    if "sale_month" in sales.columns:
        sales = sales.filter(
            F.col("sale_month") == sales.select(F.max("sale_month")).scalar()
        )
    latest_sales = sales.filter(F.col("sale_date") == latest_sale_date(sales))
    return with_stock_level(
        latest_sales.select(*ITEM_KEYS, "stock_remaining", "sale_date")
    )


def with_stock_level(sales: DataFrame) -> DataFrame:
    """Add `risk_level` based on each sale's `stock_remaining`."""
    return sales.withColumn("risk_level", stock_level(F.col("stock_remaining")))


def _aggregate_branch_periods(sales: DataFrame, **period_cols: Column) -> DataFrame:
    """Aggregate sales by branch and period, labelling each group with the city that sorts first."""
    # min() on a string needs a sort-based aggregate, so pre-aggregate by city to reduce its input.
    city_totals = (
        sales.withColumns(period_cols)
        .groupBy("branch_id", "city", *period_cols)
        .agg(
            transaction_count(sales).alias("transactions"),
            F.sum("units_sold").alias("units_sold"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return city_totals.groupBy("branch_id", *period_cols).agg(
        F.min("city").alias("city"),
        F.sum("transactions").alias("transactions"),
        *units_and_revenue_aggregates(),
    )

"""Queries for the inventory, weekly and monthly summaries and the rankings derived from them."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import summaries
from shelfcast.queries import sql_parts
from shelfcast.queries.sql_parts import TOTALS, WEEK_START, round_half_even_sql
from shelfcast.schemas import ITEM_KEYS
from shelfcast.sources.inputs import read_sales


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals, sales velocity, latest stock and stock-out risk for each item."""
    return summaries.inventory_summary(read_sales(spark, data_dir))


INVENTORY_SUMMARY_SQL = f"""
    SELECT * EXCLUDE (last_sale_date)
    FROM ({sql_parts.stock_positions_sql("branch_id, city, product_id, category")})
"""


def latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock level for each item."""
    return inventory_summary(spark, data_dir).select(*ITEM_KEYS, "current_stock")


LATEST_STOCK_SQL = f"""
    SELECT branch_id, city, product_id, category, current_stock FROM ({INVENTORY_SUMMARY_SQL})
"""


def stock_out_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's stock-out risk level, based on days of cover."""
    return inventory_summary(spark, data_dir).select(*ITEM_KEYS, "stock_out_risk")


STOCK_OUT_RISK_SQL = f"""
    SELECT branch_id, city, product_id, category, stock_out_risk FROM ({INVENTORY_SUMMARY_SQL})
"""


def risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items at high, medium and low stock-out risk."""
    return summaries.risk_counts(inventory_summary(spark, data_dir))


RISK_COUNTS_SQL = f"""
    SELECT stock_out_risk, count(product_id) AS products
    FROM (VALUES ('HIGH'), ('MEDIUM'), ('LOW')) classes(stock_out_risk)
    LEFT JOIN ({INVENTORY_SUMMARY_SQL}) USING (stock_out_risk)
    GROUP BY 1
"""


def weekly_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by week, branch and category."""
    return summaries.weekly_aggregates(read_sales(spark, data_dir))


def _weekly_sql(category: str) -> str:
    return f"""
        SELECT year(sale_date)::INT AS year, weekofyear(sale_date)::INT AS week_number,
               {WEEK_START} AS week_start, {WEEK_START} + 6 AS week_end, branch_id, city,
               {category} AS category, {TOTALS},
               {round_half_even_sql("sum(stock_remaining)", "count(*)", 1)} AS avg_stock,
               count(*) AS transaction_count
        FROM branch_sales GROUP BY 1, 2, 3, 4, 5, 6, 7
    """


WEEKLY_AGGREGATES_SQL = _weekly_sql("category")


def weekly_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly summary with an all-category subtotal for each branch and week."""
    return summaries.weekly_all_categories(read_sales(spark, data_dir))


WEEKLY_ALL_CATEGORIES_SQL = (
    f"{WEEKLY_AGGREGATES_SQL} UNION ALL {_weekly_sql('NULL::VARCHAR')}"
)


def monthly_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, branch and category, including the branch's peak day."""
    return summaries.monthly_aggregates(read_sales(spark, data_dir))


MONTHLY_AGGREGATES_SQL = sql_parts.monthly_aggregates("branch_sales")


def monthly_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak sales day for each branch and month."""
    return summaries.find_monthly_peak_days(read_sales(spark, data_dir))


MONTHLY_PEAK_DAY_SQL = sql_parts.peak_days_sql("branch_sales")


def branch_rank_from_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by revenue using the weekly summary."""
    return summaries.branch_ranking(weekly_aggregates(spark, data_dir))


BRANCH_RANK_FROM_WEEKLY_SQL = """
    SELECT branch_id, city, sum(revenue)::DECIMAL(28,2) AS total_revenue,
           sum(units_sold)::BIGINT AS total_units, count(DISTINCT weekofyear(sale_date)) AS weeks,
           (row_number() OVER (ORDER BY sum(revenue) DESC, branch_id, city))::INT AS rank
    FROM branch_sales GROUP BY 1, 2
"""


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue, scaling each relative to the top category."""
    return summaries.category_ranking(read_sales(spark, data_dir))


CATEGORY_RANKING_SQL = """
    SELECT *,
           ((3000 * revenue)::HUGEINT // nullif((100 * max(revenue) OVER ())::HUGEINT, 0))::BIGINT
               AS bar_len
    FROM (
        SELECT category, sum(revenue)::DECIMAL(28,2) AS revenue, sum(units_sold)::BIGINT AS units
        FROM branch_sales GROUP BY 1
    )
"""

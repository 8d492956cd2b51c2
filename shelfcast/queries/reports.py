"""Queries for the seven standard reports and the two views."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import reports
from shelfcast.queries.sql_parts import STOCK_LEVEL, TOTALS, round_half_away_sql
from shelfcast.sources.inputs import read_sales


def weekly_revenue_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, units and revenue by branch, year and week number."""
    return reports.weekly_revenue_by_branch(read_sales(spark, data_dir))


WEEKLY_REVENUE_BY_BRANCH_SQL = f"""
    SELECT strftime(sale_date, '%Y') AS year, strftime(sale_date, '%W') AS week_number, branch_id,
           min(city) AS city, count(*) AS transactions, {TOTALS},
           {round_half_away_sql("sum(revenue)", "count(*)", 2)} AS avg_daily_revenue
    FROM branch_sales GROUP BY 1, 2, 3
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold across all branches."""
    return reports.top_products(read_sales(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
    SELECT product_id, category, sum(units_sold)::BIGINT AS total_units_sold,
           sum(revenue)::DECIMAL(28,2) AS total_revenue,
           count(DISTINCT branch_id) AS branches_sold_in,
           {round_half_away_sql("sum(units_sold)", "count(*)", 2)} AS avg_daily_units
    FROM branch_sales GROUP BY product_id, category
    ORDER BY total_units_sold DESC, product_id, category LIMIT 10
"""


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 50 low-stock sales records with the least stock remaining."""
    return reports.low_stock(read_sales(spark, data_dir))


LOW_STOCK_SQL = f"""
    SELECT branch_id, city, product_id, category, stock_remaining, sale_date,
           CASE WHEN stock_remaining < 10 THEN '🔴 CRITICAL' ELSE '🟠 HIGH' END AS risk_level,
           {round_half_away_sql("stock_remaining", "units_sold", 1)} AS days_of_stock_left
    FROM branch_sales WHERE stock_remaining < 25 ORDER BY stock_remaining, id LIMIT 50
"""


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals and month-over-month revenue growth per branch."""
    return reports.monthly_growth(read_sales(spark, data_dir))


MONTHLY_GROWTH_SQL = f"""
    WITH months AS (
        SELECT branch_id, min(city) AS city, strftime(sale_date, '%Y') AS year,
               strftime(sale_date, '%m') AS month, {TOTALS}
        FROM branch_sales GROUP BY 1, 3, 4
    ), paired AS (
        SELECT later.*, earlier.total_revenue AS prev_month_revenue
        FROM months later ASOF LEFT JOIN months earlier
          ON later.branch_id = earlier.branch_id
         AND later.year || later.month > earlier.year || earlier.month
    )
    SELECT *, {round_half_away_sql("100 * (total_revenue - prev_month_revenue)", "prev_month_revenue", 2)}
              AS pct_change_vs_prev_month
    FROM paired
"""


def branch_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of revenue per branch."""
    return reports.branch_category_share(read_sales(spark, data_dir))


BRANCH_CATEGORY_SHARE_SQL = f"""
    SELECT branch_id, city, category, {TOTALS},
           {round_half_away_sql("100 * sum(revenue)", "min(whole)", 2)} AS revenue_pct_of_branch
    FROM branch_sales
    JOIN (SELECT branch_id, sum(revenue) AS whole FROM branch_sales GROUP BY 1) USING (branch_id)
    GROUP BY 1, 2, 3
"""


def branch_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by all-time revenue, including averages and first and last sale dates."""
    return reports.branch_leaderboard(read_sales(spark, data_dir))


BRANCH_LEADERBOARD_SQL = f"""
    WITH board AS (
        SELECT branch_id, city, count(*) AS total_transactions,
               sum(units_sold)::BIGINT AS total_units_sold,
               sum(revenue)::DECIMAL(28,2) AS total_revenue,
               {round_half_away_sql("sum(revenue)", "count(*)", 2)} AS avg_transaction_revenue,
               {round_half_away_sql("sum(units_sold)", "count(*)", 2)} AS avg_units_per_transaction,
               {round_half_away_sql("sum(stock_remaining)", "count(*)", 1)} AS avg_stock_remaining,
               min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
        FROM branch_sales GROUP BY 1, 2
    )
    SELECT *, (SELECT 1 + count(*) FROM board WHERE total_revenue > own.total_revenue)::INT
              AS revenue_rank
    FROM board own
"""


def sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales and rolling averages per branch to show changes in sales velocity."""
    return reports.sales_velocity(read_sales(spark, data_dir))


SALES_VELOCITY_SQL = f"""
    SELECT *,
           {round_half_away_sql("sum(daily_units) OVER w", "count(*) OVER w", 2)} AS rolling_7day_avg_units,
           {round_half_away_sql("sum(daily_revenue) OVER w", "count(*) OVER w", 2)}
               AS rolling_7day_avg_revenue
    FROM (
        SELECT branch_id, city, sale_date, sum(units_sold)::BIGINT AS daily_units,
               sum(revenue)::DECIMAL(28,2) AS daily_revenue
        FROM branch_sales GROUP BY ALL
    )
    WINDOW w AS (PARTITION BY branch_id ORDER BY sale_date, city ROWS 6 PRECEDING)
"""


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales with week, month and year as string columns."""
    return reports.sales_summary(read_sales(spark, data_dir))


SALES_SUMMARY_SQL = """
    SELECT branch_id, city, product_id, category, sale_date, units_sold, revenue, stock_remaining,
           strftime(sale_date, '%W') AS week_number, strftime(sale_date, '%m') AS month_number,
           strftime(sale_date, '%Y') AS year
    FROM branch_sales
"""


def stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales from the latest sale date with their stock risk level."""
    return reports.build_stock_alerts(read_sales(spark, data_dir))


STOCK_ALERTS_SQL = f"""
    SELECT branch_id, city, product_id, category, stock_remaining, sale_date,
           {STOCK_LEVEL} AS risk_level
    FROM branch_sales QUALIFY sale_date = max(sale_date) OVER ()
"""


def stock_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock risk level after each sale."""
    return reports.with_stock_level(
        read_sales(spark, data_dir).select("id", "stock_remaining")
    )


STOCK_RISK_LEVEL_SQL = (
    f"SELECT id, stock_remaining, {STOCK_LEVEL} AS risk_level FROM branch_sales"
)

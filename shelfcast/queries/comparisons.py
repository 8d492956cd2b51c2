"""Queries that compare sales across regions, years, products and recent days, and against plan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import comparisons, planning
from shelfcast.queries.sql_parts import MONTH_START, TOTALS, round_half_away_sql
from shelfcast.sources.inputs import read_sales, read_table

_PLANNING_TABLES = ("branches", "products", "season_factors")


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sales to branch, state, region and chain level."""
    branches = read_table(spark, data_dir, "branches")
    return comparisons.region_rollup(read_sales(spark, data_dir), branches)


REGION_ROLLUP_SQL = f"""
    SELECT month_start,
           CASE WHEN branch_id IS NOT NULL THEN 'branch' WHEN state IS NOT NULL THEN 'state'
                WHEN region IS NOT NULL THEN 'region' ELSE 'chain' END AS level,
           region, state, branch_id, count(*) AS transactions, {TOTALS},
           count(DISTINCT product_id) AS products_sold
    FROM (
        SELECT {MONTH_START} AS month_start, coalesce(b.region, 'Unknown') AS region,
               coalesce(b.state, 'Unknown') AS state, branch_id, product_id, units_sold, revenue
        FROM branch_sales LEFT JOIN branches b USING (branch_id)
    )
    GROUP BY month_start, ROLLUP (region, state, branch_id)
"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue per branch and category with the same month a year earlier."""
    return comparisons.year_over_year(read_sales(spark, data_dir))


YEAR_OVER_YEAR_SQL = f"""
    WITH months AS (
        SELECT branch_id, category, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
               {TOTALS}
        FROM branch_sales GROUP BY ALL
    )
    SELECT a.*, b.total_revenue AS prev_year_revenue,
           {round_half_away_sql("100 * (a.total_revenue - b.total_revenue)", "b.total_revenue", 2)}
               AS pct_change
    FROM months a LEFT JOIN months b
      ON a.branch_id = b.branch_id AND a.category = b.category AND a.month = b.month
     AND a.year = b.year + 1
"""


def branch_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units per branch and month, with their chain-wide rank."""
    return comparisons.branch_top_products(read_sales(spark, data_dir))


BRANCH_TOP_PRODUCTS_SQL = f"""
    WITH sold AS (
        SELECT branch_id, {MONTH_START} AS month_start, product_id, {TOTALS}
        FROM branch_sales GROUP BY ALL
    ), overall AS (
        SELECT month_start, product_id, row_number() OVER (
                   PARTITION BY month_start ORDER BY sum(total_units) DESC, product_id
               ) AS chain_rank
        FROM sold GROUP BY 1, 2
    )
    SELECT sold.*, (row_number() OVER (
               PARTITION BY branch_id, month_start ORDER BY total_units DESC, product_id
           ))::INT AS branch_rank, chain_rank
    FROM sold JOIN overall USING (month_start, product_id) QUALIFY branch_rank <= 10
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes to prioritise stock control."""
    return comparisons.product_abc_classes(read_sales(spark, data_dir))


PRODUCT_ABC_CLASSES_SQL = """
    WITH earners AS (
        SELECT product_id, sum(revenue)::DECIMAL(28,2) AS total_revenue
        FROM branch_sales GROUP BY 1 HAVING sum(revenue) > 0
    ), ranked AS (
        SELECT *, row_number() OVER w AS revenue_rank, sum(total_revenue) OVER w AS so_far,
               sum(total_revenue) OVER () AS whole
        FROM earners WINDOW w AS (ORDER BY total_revenue DESC, product_id)
    )
    SELECT product_id, total_revenue, revenue_rank,
           so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
           CASE WHEN so_far - total_revenue < 0.80 * whole THEN 'A'
                WHEN so_far - total_revenue < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked
"""


def unusual_branch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a branch's unit sales are outliers against its trailing baseline."""
    return comparisons.find_anomalous_branch_days(read_sales(spark, data_dir))


UNUSUAL_BRANCH_DAYS_SQL = """
    SELECT *, CASE WHEN daily_units > baseline_units THEN 'up' ELSE 'down' END AS direction
    FROM (
        SELECT *, avg(daily_units) OVER w AS baseline_units,
               stddev_samp(daily_units) OVER w AS baseline_std
        FROM (
            SELECT branch_id, sale_date, sum(units_sold)::BIGINT AS daily_units
            FROM branch_sales GROUP BY ALL
        )
        WINDOW w AS (
            PARTITION BY branch_id ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        )
        QUALIFY count(*) OVER w = 7
    )
    WHERE abs(daily_units - baseline_units) > 3 * baseline_std * (1 + 1e-12)
"""


def expected_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2025, 3, 24),
    end: date = date(2025, 4, 6),
) -> DataFrame:
    """Return planned units per date, branch and product for the given date range."""
    planning_tables = [read_table(spark, data_dir, name) for name in _PLANNING_TABLES]
    return planning.expected_demand(*planning_tables, start, end)


_EXPECTATION = """
    avg_units::DOUBLE * base_revenue_multiplier * coalesce(factor, 1)
    * CASE WHEN isodow(sale_date) > 5 THEN 1.2 ELSE 1 END
"""
EXPECTED_DEMAND_SQL = f"""
    SELECT sale_date, branch_id, product_id, {_EXPECTATION} AS expected_units
    FROM (SELECT DATE '2025-03-24' + n::INT AS sale_date FROM range(14) offsets(n)) period
    LEFT JOIN season_factors ON month_number = month(sale_date), branches, products
"""


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and planned units per branch, category and month."""
    planning_tables = [read_table(spark, data_dir, name) for name in _PLANNING_TABLES]
    return planning.plan_vs_actual(read_sales(spark, data_dir), *planning_tables)


PLAN_VS_ACTUAL_SQL = f"""
    SELECT *, actual_units / nullif(expected_units, 0) AS attainment
    FROM (
        SELECT branch_id, category, {MONTH_START} AS month_start, count(expected) AS planned_rows,
               count(*) - count(expected) AS unplanned_rows,
               coalesce(sum(units_sold) FILTER (expected IS NOT NULL), 0)::BIGINT AS actual_units,
               coalesce(sum(expected), 0) AS expected_units
        FROM (
            SELECT s.*, {_EXPECTATION} AS expected
            FROM branch_sales s
            LEFT JOIN branches USING (branch_id) LEFT JOIN products USING (product_id)
            LEFT JOIN season_factors ON month_number = month(sale_date)
        )
        GROUP BY ALL
    )
"""

"""Data quality checks on the sales fact table."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import audits
from shelfcast.queries.sql_parts import SALE_COLUMNS, MONTH_START
from shelfcast.sources.inputs import read_sales, read_table


def ingest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's total record count, units and revenue."""
    return audits.compute_ingest_totals(load_summary(spark, data_dir))


INGEST_TOTALS_SQL = """
    SELECT count(*) AS total_records, coalesce(sum(units_sold), 0)::BIGINT AS total_units,
           coalesce(sum(revenue), 0)::DECIMAL(28,2) AS total_revenue
    FROM branch_sales
"""


def branch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, units, revenue and average stock per branch."""
    return audits.get_branch_summary(load_summary(spark, data_dir))


BRANCH_SUMMARY_SQL = """
    SELECT branch_id, city, count(*) AS records, sum(units_sold)::BIGINT AS units_sold,
           sum(revenue)::DECIMAL(28,2) AS revenue, avg(stock_remaining) AS avg_stock
    FROM branch_sales GROUP BY 1, 2
"""


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, units and revenue per category."""
    return audits.get_category_summary(load_summary(spark, data_dir))


CATEGORY_SUMMARY_SQL = """
    SELECT category, count(*) AS records, sum(units_sold)::BIGINT AS units,
           sum(revenue)::DECIMAL(28,2) AS revenue
    FROM branch_sales GROUP BY 1
"""


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-load summary, with totals overall, per branch and per category."""
    return audits.load_summary(read_sales(spark, data_dir))


LOAD_SUMMARY_SQL = f"""
    SELECT 'branch' AS level, branch_id, city, NULL::VARCHAR AS category, records, units_sold,
           revenue, avg_stock
    FROM ({BRANCH_SUMMARY_SQL})
    UNION ALL SELECT 'category', NULL, NULL, *, NULL FROM ({CATEGORY_SUMMARY_SQL})
    UNION ALL SELECT 'total', NULL, NULL, NULL, *, NULL FROM ({INGEST_TOTALS_SQL})
"""


def dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales that do not match the branch or product dimension table."""
    dimensions = [
        read_table(spark, data_dir, name) for name in ("branches", "products")
    ]
    return audits.dimension_audit(read_sales(spark, data_dir), *dimensions)


DIMENSION_AUDIT_SQL = """
    SELECT issue, entity_id, found_value, listed_value, count(*) AS row_count,
           min(sale_date) AS first_date, max(sale_date) AS last_date
    FROM (
        SELECT if(b.branch_id IS NULL, 'unknown_branch', 'city_differs') AS issue,
               s.branch_id AS entity_id, s.city AS found_value, b.city AS listed_value, sale_date
        FROM branch_sales s LEFT JOIN branches b ON s.branch_id = b.branch_id
        UNION ALL
        SELECT if(p.product_id IS NULL, 'unknown_product', 'category_differs'),
               s.product_id, s.category, p.category, sale_date
        FROM branch_sales s LEFT JOIN products p ON s.product_id = p.product_id
    )
    WHERE found_value IS DISTINCT FROM listed_value GROUP BY ALL
"""


def double_loaded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected duplicate sales and the amount by which they would overstate revenue."""
    return audits.double_loaded_sales(read_sales(spark, data_dir))


DOUBLE_LOADED_SALES_SQL = f"""
    SELECT min(id) AS first_id, max(id) AS last_id, {SALE_COLUMNS}, count(*) AS copies,
           (sum(revenue) - revenue)::DECIMAL(28,2) AS surplus_revenue
    FROM branch_sales GROUP BY {SALE_COLUMNS} HAVING count(*) > 1
"""


def missing_branch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each branch's sales, to help identify missing feeds."""
    return audits.missing_branch_days(read_sales(spark, data_dir))


MISSING_BRANCH_DAYS_SQL = """
    WITH spans AS (
        SELECT branch_id, min(sale_date) AS opened, max(max(sale_date)) OVER () AS latest
        FROM branch_sales GROUP BY 1
    ), expected AS (
        SELECT branch_id, latest, opened + unnest(range(latest - opened + 1))::INT AS sale_date
        FROM spans
    ), missing AS (
        SELECT *, sale_date IN (SELECT sale_date FROM branch_sales) AS chain_open,
               sale_date - (row_number() OVER (PARTITION BY branch_id ORDER BY sale_date))::INT
                   AS run
        FROM expected ANTI JOIN branch_sales USING (branch_id, sale_date)
    )
    SELECT branch_id, min(sale_date) AS gap_start, max(sale_date) AS gap_end,
           count(*)::INT AS missing_days, count_if(chain_open)::INT AS chain_open_days,
           bool_or(sale_date = latest) AS ongoing
    FROM missing GROUP BY branch_id, run
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each branch's late-arriving sales and the revenue a next-day report misses."""
    return audits.late_arrivals(read_sales(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
    SELECT branch_id, {MONTH_START} AS month_start, count(*) AS records,
           count(*) - count(delay) AS undated_rows, count(*) FILTER (delay > 1) AS late_rows,
           coalesce(sum(revenue) FILTER (delay > 1), 0)::DECIMAL(28,2) AS late_revenue,
           max(delay)::INT AS max_delay_days
    FROM (SELECT *, created_at::DATE - sale_date AS delay FROM branch_sales) GROUP BY 1, 2
"""


def price_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that a branch sold at more than 5% above or below list price."""
    products = read_table(spark, data_dir, "products")
    return audits.price_band_audit(read_sales(spark, data_dir), products)


PRICE_BAND_AUDIT_SQL = """
    SELECT branch_id, product_id, count(*) AS checked_rows, count(*) FILTER (below) AS below_rows,
           count(*) FILTER (above) AS above_rows,
           (sum(revenue - listed) FILTER (below OR above))::DECIMAL(28,2) AS revenue_gap
    FROM (
        SELECT branch_id, product_id, revenue, units_sold * unit_price::DECIMAL(30,2) AS listed,
               revenue < 0.95 * listed - 0.005 AS below, revenue > 1.05 * listed + 0.005 AS above
        FROM branch_sales JOIN products USING (product_id)
        WHERE units_sold > 0 AND unit_price IS NOT NULL
    )
    GROUP BY 1, 2 HAVING bool_or(below OR above)
"""

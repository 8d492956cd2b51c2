"""Queries for the dashboard's filters, KPIs and charts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import dashboard
from shelfcast.plans import aggregation
from shelfcast.queries.sql_parts import SALE_COLUMNS, WEEK_START
from shelfcast.queries.summaries import INVENTORY_SUMMARY_SQL
from shelfcast.schemas import SALE_FIELDS
from shelfcast.sources.inputs import read_sales, read_table
from shelfcast.sources.warehouse import Warehouse


def filter_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2024, 9, 16),
    end: date = date(2025, 1, 15),
    city: str = dashboard.ALL,
    category: str = "Pantry",
) -> DataFrame:
    """Filter sales by date range, city and category."""
    sales = read_sales(spark, data_dir)
    filtered_sales = dashboard.filter_sales(
        sales, start, end, city=city, category=category
    )
    return filtered_sales.select("id", *SALE_FIELDS)


FILTER_SALES_SQL = f"""
    SELECT id, {SALE_COLUMNS} FROM branch_sales
    WHERE sale_date BETWEEN DATE '2024-09-16' AND DATE '2025-01-15' AND category = 'Pantry'
"""


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available filter values: cities, categories and date bounds."""
    return dashboard.filter_domains(read_sales(spark, data_dir))


FILTER_DOMAINS_SQL = """
    SELECT 'city' AS dimension, city AS value FROM branch_sales
    UNION SELECT 'category', category FROM branch_sales
    UNION SELECT 'min_date', min(sale_date)::VARCHAR FROM branch_sales HAVING count(*) > 0
    UNION SELECT 'max_date', max(sale_date)::VARCHAR FROM branch_sales HAVING count(*) > 0
"""


def sales_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date.min,
    end: date = date.max,
    city: str = dashboard.ALL,
    category: str = dashboard.ALL,
) -> DataFrame:
    """Return revenue, units and average stock for the filtered sales (all sales by default)."""
    sales = filter_sales(
        spark, data_dir, start=start, end=end, city=city, category=category
    )
    return dashboard.sales_kpis(sales)


_KPIS = """
    coalesce(sum(revenue), 0)::DECIMAL(28,2) AS total_revenue,
    coalesce(sum(units_sold), 0)::BIGINT AS total_units, avg(stock_remaining) AS avg_stock
"""
SALES_KPIS_SQL = f"SELECT {_KPIS} FROM branch_sales"


def high_risk_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items at high stock-out risk in the stored inventory summary."""
    return dashboard.count_high_risk_items(
        _build_stored_inventory(read_sales(spark, data_dir))
    )


HIGH_RISK_COUNT_SQL = f"""
    SELECT count(*) AS high_risk_count FROM ({INVENTORY_SUMMARY_SQL}) WHERE stock_out_risk = 'HIGH'
"""


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four dashboard KPIs for each saved filter."""
    sales = read_sales(spark, data_dir)
    filters = read_table(spark, data_dir, "dashboard_filters")
    return dashboard.dashboard_kpis(sales, filters, _build_stored_inventory(sales))


SELECTS = """
    s.sale_date BETWEEN f.start_date AND f.end_date AND f.city IN ('All', s.city)
    AND f.category IN ('All', s.category)
"""
DASHBOARD_KPIS_SQL = f"""
    SELECT filter_id, {_KPIS}, ({HIGH_RISK_COUNT_SQL}) AS high_risk_count
    FROM dashboard_filters f LEFT JOIN branch_sales s ON {SELECTS} GROUP BY 1
"""


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend, category and forecast chart data for each saved filter."""
    filters = read_table(spark, data_dir, "dashboard_filters")
    return dashboard.dashboard_charts(read_sales(spark, data_dir), filters)


DASHBOARD_CHARTS_SQL = f"""
    WITH chosen AS (
        SELECT filter_id, s.* FROM dashboard_filters f JOIN branch_sales s ON {SELECTS}
    )
    SELECT filter_id, 'trend' AS chart, {WEEK_START} AS day, city AS label,
           sum(revenue)::DECIMAL(28,2) AS revenue, NULL::BIGINT AS actual_units,
           NULL::BIGINT AS forecast_units
    FROM chosen GROUP BY 1, 3, 4
    UNION ALL
    SELECT filter_id, 'category', NULL, category, sum(revenue)::DECIMAL(28,2), NULL, NULL
    FROM chosen GROUP BY 1, 4
    UNION ALL
    SELECT filter_id, 'forecast', sale_date, NULL, NULL, units,
           round_even(greatest(avg(units) OVER w, 0), 0)::BIGINT
    FROM (SELECT filter_id, sale_date, sum(units_sold)::BIGINT AS units FROM chosen GROUP BY ALL)
    WINDOW w AS (PARTITION BY filter_id ORDER BY sale_date ROWS 6 PRECEDING)
"""


def _build_stored_inventory(sales: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(sales.sparkSession)
    aggregation.refresh_inventory(warehouse, sales)
    return warehouse.inventory.read()

"""Streaming jobs. Each processes its input table as a stream and returns the stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans.ingest import load_sales
from shelfcast.plans.training import save_demand_models
from shelfcast.queries.ingest import (
    CONFORM_SALES_SQL,
    LOAD_TILL_LINES_SQL,
    UPLOAD_LINES,
)
from shelfcast.queries.sql_parts import (
    SALE_COLUMNS,
    STOCK_LEVEL,
    TOTALS,
    monthly_aggregates,
)
from shelfcast.queries.summaries import INVENTORY_SUMMARY_SQL, WEEKLY_AGGREGATES_SQL
from shelfcast.schemas import SALE_FIELDS
from shelfcast.sources.inputs import count_files, read_sales, read_table, stream_table
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import ingest, scoring, series, summaries


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV uploads as they arrive and return the ledger of per-file load statistics."""
    warehouse = Warehouse.scratch(spark)
    files = stream_table(spark, data_dir, "branch_files")
    ingest.append_uploads(warehouse, files).awaitTermination()
    return warehouse.upload_ledger.read().drop("file_name", "loaded_at")


STREAM_LOAD_FILES_SQL = f"""
    SELECT file_id, count(*) FILTER (valid) AS loaded_lines,
           count(*) FILTER (NOT valid) AS rejected_lines,
           coalesce(sum(units_sold) FILTER (valid), 0)::BIGINT AS total_units,
           coalesce(sum(revenue) FILTER (valid), 0)::DECIMAL(28,2) AS total_revenue
    FROM branch_files LEFT JOIN ({UPLOAD_LINES}) USING (file_id) GROUP BY 1
"""


def stream_upsert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streaming feed into a stored copy of the fact table."""
    warehouse = Warehouse.scratch(spark)
    feed = stream_table(spark, data_dir, "branch_feed")
    load_sales(warehouse, read_sales(spark, data_dir))
    ingest.merge_feed(warehouse, feed).awaitTermination()
    return warehouse.sales.read().select("id", *SALE_FIELDS, "last_feed_id")


STREAM_UPSERT_FEED_SQL = f"""
    WITH newest AS ({CONFORM_SALES_SQL})
    SELECT * FROM newest
    UNION ALL SELECT id, {SALE_COLUMNS}, NULL FROM branch_sales ANTI JOIN newest USING (id)
"""


def stream_price_till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and price streaming till lines, and return the stored sales keyed by line ID."""
    warehouse = Warehouse.scratch(spark)
    lines = stream_table(spark, data_dir, "till_lines")
    dimension_tables = [
        read_table(spark, data_dir, name) for name in ("branches", "products")
    ]
    ingest.append_till_lines(warehouse, lines, *dimension_tables).awaitTermination()
    return warehouse.sales.read().select(F.col("line_id").alias("id"), *SALE_FIELDS)


STREAM_PRICE_TILL_LINES_SQL = LOAD_TILL_LINES_SQL


def stream_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate till lines by branch and day, counting those over 24 hours late separately."""
    warehouse = Warehouse.scratch(spark)
    lines = stream_table(spark, data_dir, "till_lines")
    summaries.keep_daily_till_units(warehouse, lines).awaitTermination()
    return warehouse.daily_till_units.read()


STREAM_DAILY_UNITS_SQL = """
    SELECT branch_id, sold_at::DATE AS sale_date, count(*) FILTER (NOT late) AS line_count,
           coalesce(sum(units_sold) FILTER (NOT late), 0)::BIGINT AS total_units,
           count(*) FILTER (late) AS late_lines
    FROM (SELECT DISTINCT *, received_at > sold_at + INTERVAL 24 HOUR AS late FROM till_lines)
    WHERE branch_id IS NOT NULL AND units_sold IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY 1, 2
"""


def stream_sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain seven-day sliding window totals per branch."""
    warehouse = Warehouse.scratch(spark)
    sales = stream_table(spark, data_dir, "branch_sales")
    summaries.keep_sales_windows(warehouse, sales).awaitTermination()
    return warehouse.sales_windows.read()


STREAM_SALES_VELOCITY_SQL = f"""
    SELECT branch_id, last_day, count(*) AS transactions, {TOTALS},
           sum(units_sold)::DOUBLE / 7 AS avg_daily_units
    FROM (SELECT *, sale_date + unnest(range(7))::INT AS last_day FROM branch_sales) GROUP BY 1, 2
"""


def stream_weekly_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the weekly summary, updating past weeks when late data arrives."""
    warehouse = Warehouse.scratch(spark)
    sales = stream_table(spark, data_dir, "branch_sales")
    summaries.keep_weekly_aggregates(warehouse, sales).awaitTermination()
    return warehouse.weekly.read().drop("computed_at")


STREAM_WEEKLY_AGGREGATES_SQL = WEEKLY_AGGREGATES_SQL


def stream_monthly_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly summary and peak days, updating past months when late data arrives."""
    warehouse = Warehouse.scratch(spark)
    sales = stream_table(spark, data_dir, "branch_sales")
    summaries.keep_monthly_aggregates(warehouse, sales).awaitTermination()
    return warehouse.monthly.read().drop("computed_at")


STREAM_MONTHLY_AGGREGATES_SQL = monthly_aggregates("branch_sales")


def stream_inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each item's sales velocity, current stock and stockout risk."""
    warehouse = Warehouse.scratch(spark)
    sales = stream_table(spark, data_dir, "branch_sales")
    summaries.keep_inventory_summary(warehouse, sales).awaitTermination()
    return warehouse.inventory.read().drop("last_updated")


STREAM_INVENTORY_SUMMARY_SQL = INVENTORY_SUMMARY_SQL


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a product's stock risk at a branch changes to HIGH or CRITICAL.

    Input files are processed in up to four micro-batches and do not need to be in `id` order.
    """
    warehouse = Warehouse.scratch(spark)
    file_count = count_files(spark, data_dir, "branch_sales")
    sales = stream_table(
        spark, data_dir, "branch_sales", files_per_batch=file_count // 4 + 1
    )
    series.raise_stock_alerts(warehouse, sales).awaitTermination()
    return warehouse.alert_log.read()


STREAM_STOCK_ALERTS_SQL = f"""
    SELECT *, lag(risk_level) OVER (PARTITION BY branch_id, product_id ORDER BY id)
              AS previous_level
    FROM (
        SELECT id, branch_id, product_id, sale_date, stock_remaining, {STOCK_LEVEL} AS risk_level
        FROM branch_sales
        QUALIFY sale_date = max(sale_date) OVER (PARTITION BY branch_id, product_id ORDER BY id)
    )
    QUALIFY risk_level IN ('CRITICAL', 'HIGH') AND risk_level IS DISTINCT FROM previous_level
"""


def stream_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain lag and rolling features for the next sale in each branch-product series."""
    warehouse = Warehouse.scratch(spark)
    sales = stream_table(spark, data_dir, "branch_sales")
    series.keep_series_features(warehouse, sales).awaitTermination()
    return series.get_scorable_series(warehouse)


STREAM_SERIES_FEATURES_SQL = """
    SELECT branch_id, product_id, len(units) AS row_count, last_sale_date,
           units[7] AS lag_7_units, units[14] AS lag_14_units,
           list_avg(units[1:7]) AS rolling_7_mean, list_avg(units[1:14]) AS rolling_14_mean,
           list_stddev_samp(units[1:7]) AS rolling_7_std
    FROM (
        SELECT branch_id, product_id, max(sale_date) AS last_sale_date,
               list(units_sold ORDER BY sale_date DESC, id DESC) AS units
        FROM branch_sales GROUP BY 1, 2 HAVING count(*) >= 14
    )
"""


def stream_score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score what-if scenarios as they arrive, using the saved models."""
    warehouse = Warehouse.scratch(spark)
    scenarios = stream_table(spark, data_dir, "scenarios")
    save_demand_models(warehouse, read_sales(spark, data_dir), keep_test_rows=False)
    scoring.answer_scenarios(warehouse, scenarios).awaitTermination()
    return warehouse.scenario_answers.read()

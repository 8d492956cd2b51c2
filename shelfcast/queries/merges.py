"""Incremental summary refreshes and dashboard queries that run after a feed upsert."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans import aggregation, dashboard, ingest
from shelfcast.queries import sql_parts
from shelfcast.queries.dashboard import (
    DASHBOARD_CHARTS_SQL,
    DASHBOARD_KPIS_SQL,
    SELECTS,
)
from shelfcast.queries.ingest import CONFORM_SALES_SQL, UPSERT_FEED_SQL
from shelfcast.queries.sql_parts import SALE_COLUMNS, WEEK_START
from shelfcast.queries.summaries import INVENTORY_SUMMARY_SQL, WEEKLY_AGGREGATES_SQL
from shelfcast.scaling.frames import union_by_name
from shelfcast.sources.inputs import read_sales, read_table
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.warehouse import Warehouse

_SUMMARY_COLUMNS = """
    table_name branch_id city category product_id year month week_start total_units total_revenue
    transaction_count avg_stock avg_daily_units current_stock stock_out_risk peak_day peak_revenue
    recomputed
""".split()

after_merge_sql = partial(sql_parts.with_fact, UPSERT_FEED_SQL)


def _refreshed_sql(summary_sql: str, scope: str) -> str:
    return f"""
        SELECT * REPLACE (recomputed IS NOT NULL AS recomputed)
        FROM ({after_merge_sql(summary_sql)}) LEFT JOIN (
            WITH winners AS ({CONFORM_SALES_SQL}), touched AS (
                SELECT {SALE_COLUMNS} FROM winners
                UNION ALL SELECT {SALE_COLUMNS} FROM branch_sales SEMI JOIN winners USING (id)
            )
            SELECT DISTINCT {scope}, true AS recomputed
            FROM (
                SELECT *, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
                       {WEEK_START} AS week_start
                FROM touched
            )
        ) USING ({scope})
    """


def refresh_monthly_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed, then recompute only the affected branch-months of the monthly summary."""
    warehouse = _create_warehouse_with_fact(spark, data_dir)
    aggregation.refresh_monthly(warehouse, warehouse.sales.read())
    return _merge_and_refresh(warehouse, data_dir, warehouse.monthly).drop("table_name")


REFRESH_MONTHLY_AFTER_UPSERT_SQL = _refreshed_sql(
    sql_parts.monthly_aggregates("branch_sales"), "branch_id, year, month"
)


def refresh_inventory_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed, then recompute only the affected items of the inventory summary."""
    warehouse = _create_warehouse_with_fact(spark, data_dir)
    aggregation.refresh_inventory(warehouse, warehouse.sales.read())
    return _merge_and_refresh(warehouse, data_dir, warehouse.inventory).drop(
        "table_name"
    )


REFRESH_INVENTORY_AFTER_UPSERT_SQL = _refreshed_sql(
    INVENTORY_SUMMARY_SQL, "branch_id, city, product_id, category"
)


def refresh_summaries_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed once, refresh all three summary tables, and return their union."""
    warehouse = _create_warehouse_with_fact(spark, data_dir)
    aggregation.refresh_summaries(warehouse, warehouse.sales.read())
    summaries = (warehouse.inventory, warehouse.weekly, warehouse.monthly)
    summary_rows = _merge_and_refresh(warehouse, data_dir, *summaries)
    total_units = F.coalesce("total_units", "total_units_sold")
    return summary_rows.withColumn("total_units", total_units).select(*_SUMMARY_COLUMNS)


REFRESH_SUMMARIES_AFTER_UPSERT_SQL = f"""
    SELECT {", ".join(_SUMMARY_COLUMNS)} FROM (
        SELECT 'inventory_summary' AS table_name, total_units_sold AS total_units, *
        FROM ({REFRESH_INVENTORY_AFTER_UPSERT_SQL})
        UNION ALL BY NAME
        SELECT 'weekly_aggregates' AS table_name, *
        FROM ({_refreshed_sql(WEEKLY_AGGREGATES_SQL, "branch_id, week_start")})
        UNION ALL BY NAME
        SELECT 'monthly_aggregates' AS table_name, * FROM ({REFRESH_MONTHLY_AFTER_UPSERT_SQL})
    )
"""


def dashboard_from_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the fact table and return KPIs and chart data for each saved filter."""
    warehouse = _create_warehouse_with_fact(spark, data_dir)
    ingest.merge_feed(warehouse, read_table(spark, data_dir, "branch_feed"))
    aggregation.refresh_inventory(warehouse, warehouse.sales.read())
    return dashboard.build_pages(
        warehouse, read_table(spark, data_dir, "dashboard_filters")
    )


DASHBOARD_FROM_WAREHOUSE_SQL = after_merge_sql(f"""
    SELECT filter_id, 'kpi' AS panel, NULL::DATE AS day, NULL::VARCHAR AS label,
           (SELECT count(*) FROM branch_sales s WHERE {SELECTS}) AS sales_rows,
           total_revenue AS revenue, total_units AS units, avg_stock, high_risk_count,
           NULL::BIGINT AS forecast_units
    FROM ({DASHBOARD_KPIS_SQL}) JOIN dashboard_filters f USING (filter_id)
    UNION ALL
    SELECT filter_id, chart, day, label, NULL, revenue, actual_units, NULL, NULL, forecast_units
    FROM ({DASHBOARD_CHARTS_SQL})
    """)


def _create_warehouse_with_fact(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    ingest.load_sales(warehouse, read_sales(spark, data_dir))
    return warehouse


def _merge_and_refresh(
    warehouse: Warehouse, data_dir: str, *summaries: StoredTable
) -> DataFrame:
    """Upsert the feed, run an incremental refresh, and return the union of `summaries`.

    Rows with a new audit timestamp are flagged as `recomputed`.
    """
    snapshots = [table.read() for table in summaries]
    ingest.merge_feed(warehouse, read_table(warehouse.spark, data_dir, "branch_feed"))
    aggregation.refresh_touched(warehouse)

    def flag_recomputed_rows(table: StoredTable, snapshot: DataFrame) -> DataFrame:
        audit_column = snapshot.columns[-1]
        is_recomputed = ~F.col(audit_column).eqNullSafe(
            snapshot.select(F.max(audit_column)).scalar()
        )
        metadata_columns = {
            "recomputed": is_recomputed,
            "table_name": F.lit(table.name),
        }
        return table.read().withColumns(metadata_columns).drop(audit_column)

    return union_by_name(map(flag_recomputed_rows, summaries, snapshots))

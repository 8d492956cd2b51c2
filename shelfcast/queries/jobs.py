"""Multi-table write jobs. Each returns control totals read back from storage."""

from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import tills
from shelfcast.operators.totals import money_sum
from shelfcast.plans import aggregation, ingest, reporting, stages
from shelfcast.queries import charts, reports, summaries
from shelfcast.queries.ingest import FEED_REJECTS_SQL, LOAD_TILL_LINES_SQL, UPLOAD_LINES
from shelfcast.queries.merges import after_merge_sql
from shelfcast.queries.streams import STREAM_STOCK_ALERTS_SQL
from shelfcast.scaling.frames import union_by_name
from shelfcast.scaling.scratch import new_scratch_path, materialize
from shelfcast.schemas import MONEY_TOTAL_TYPE
from shelfcast.session import run_concurrently
from shelfcast.sources import catalog
from shelfcast.sources.inputs import read_sales, read_table, stream_table
from shelfcast.sources.publishing import publish_warehouse
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.series import raise_stock_alerts

# The column summed to produce each standard report's control total.
_REPORT_CONTROLS = {
    "weekly_revenue_by_branch": "total_revenue",
    "top_products": "total_revenue",
    "low_stock": "stock_remaining",
    "monthly_growth": "total_revenue",
    "branch_category_share": "total_revenue",
    "branch_leaderboard": "total_revenue",
    "sales_velocity": "daily_revenue",
}


def create_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the analyst catalog, load the fact table, and return row counts per table and view.

    Catalog creation runs again after the load to exercise its idempotency.
    """
    sales = read_sales(spark, data_dir)
    database = f"shelfcast_{uuid4().hex}"
    location = new_scratch_path(spark)
    catalog.create_catalog(spark, database, location)
    try:
        catalog.insert_sales(sales, database)
        catalog.create_catalog(spark, database, location)
        return materialize(catalog.get_row_counts(spark, database))
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


CREATE_CATALOG_SQL = f"""
    SELECT 'branch_sales' AS object_name, 'table' AS object_type, count(*) AS row_count
    FROM branch_sales
    UNION ALL SELECT 'sales_summary', 'view', count(*) FROM ({reports.SALES_SUMMARY_SQL})
    UNION ALL SELECT 'stock_alert_view', 'view', count(*) FROM ({reports.STOCK_ALERTS_SQL})
    UNION ALL
    SELECT unnest(['inventory_summary', 'weekly_aggregates', 'monthly_aggregates']), 'table', 0
"""


def refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three summary tables and return control totals per table and branch."""
    warehouse = Warehouse.scratch(spark)
    aggregation.refresh_summaries(warehouse, read_sales(spark, data_dir))
    summary_rows = union_by_name(
        table.read()
        .withColumnRenamed("total_units_sold", "total_units")
        .select(
            F.lit(table.name).alias("table_name"),
            "branch_id",
            "total_units",
            "total_revenue",
        )
        for table in (warehouse.inventory, warehouse.weekly, warehouse.monthly)
    )
    return summary_rows.groupBy("table_name", "branch_id").agg(
        F.count("*").alias("row_count"),
        F.sum("total_units").alias("total_units"),
        money_sum("total_revenue").alias("total_revenue"),
    )


REFRESH_SUMMARIES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, branch_id, count(*) AS row_count,
           sum({units_column})::BIGINT AS total_units, sum(total_revenue)::DECIMAL(28,2) AS total_revenue
    FROM ({summary_sql}) GROUP BY branch_id
    """
    for name, units_column, summary_sql in (
        ("inventory_summary", "total_units_sold", summaries.INVENTORY_SUMMARY_SQL),
        ("weekly_aggregates", "total_units", summaries.WEEKLY_AGGREGATES_SQL),
        ("monthly_aggregates", "total_units", summaries.MONTHLY_AGGREGATES_SQL),
    )
)


def publish_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven standard reports and return their control totals."""
    warehouse = Warehouse.scratch(spark)
    reporting.publish_reports(warehouse, read_sales(spark, data_dir))
    return union_by_name(
        _compute_control_total(name, warehouse.report(name).read(), F.col(column))
        for name, column in _REPORT_CONTROLS.items()
    )


def _control_total_sql(name: str, column: str, report_sql: str, rows: str = "*") -> str:
    return f"""
        SELECT '{name}' AS report, count({rows}) AS row_count,
               coalesce(sum({column}), 0)::DECIMAL(28,2) AS control_total
        FROM ({report_sql})
    """


PUBLISH_SQL_REPORTS_SQL = " UNION ALL ".join(
    _control_total_sql(name, column, getattr(reports, f"{name.upper()}_SQL"))
    for name, column in _REPORT_CONTROLS.items()
)


def open_warehouse_to_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a warehouse, load more data, and return control totals read through the catalog."""
    warehouse = Warehouse.scratch(spark)
    database = f"shelfcast_{uuid4().hex}"
    read_input = partial(read_table, spark, data_dir)

    def write_fact_and_reports() -> None:
        ingest.load_sales(warehouse, read_input("branch_sales"))
        reporting.publish_reports(warehouse, warehouse.sales.read())

    def write_quarantine_tables() -> None:
        ingest.load_uploads(warehouse, read_input("branch_files"))
        lines = tills.validate_lines(
            *map(read_input, ("till_lines", "branches", "products"))
        )
        warehouse.rejected_till_lines.replace(tills.rejected_lines(lines))

    def write_alerts() -> None:
        sales = stream_table(spark, data_dir, "branch_sales")
        raise_stock_alerts(warehouse, sales).awaitTermination()

    run_concurrently(
        spark, [write_alerts, write_fact_and_reports, write_quarantine_tables]
    )
    try:
        publish_warehouse(warehouse, database)
        ingest.merge_feed(warehouse, read_input("branch_feed"))
        reporting.publish_reports(warehouse, warehouse.sales.read())
        control_columns = {
            "branch_sales": "revenue",
            **_REPORT_CONTROLS,
            **dict.fromkeys(_SIDE_TABLES),
        }
        totals = union_by_name(
            _compute_control_total(
                name, spark.table(f"{database}.{name}"), column and F.col(column)
            )
            for name, column in control_columns.items()
        )
        return materialize(totals.withColumnRenamed("report", "object_name"))
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


_SIDE_TABLES = {
    "rejected_feed": FEED_REJECTS_SQL,
    "rejected_uploads": f"FROM ({UPLOAD_LINES}) WHERE NOT valid",
    "rejected_till_lines": f"""
        SELECT line_id FROM till_lines EXCEPT SELECT id FROM ({LOAD_TILL_LINES_SQL})
    """,
    "alert_log": STREAM_STOCK_ALERTS_SQL,
}
OPEN_WAREHOUSE_TO_SQL_SQL = " UNION ALL ".join(
    [
        *(f"""
            SELECT '{name}' AS object_name, count(*) AS row_count,
                   NULL::DECIMAL(28,2) AS control_total
            FROM ({table_sql})
            """ for name, table_sql in _SIDE_TABLES.items()),
        after_merge_sql(
            _control_total_sql("branch_sales", "revenue", "FROM branch_sales")
        ),
        after_merge_sql(PUBLISH_SQL_REPORTS_SQL),
    ]
)


def export_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six chart tables as CSV and return their control totals."""
    warehouse = Warehouse.scratch(spark)
    reporting.export_chart_tables(warehouse, read_sales(spark, data_dir))
    exports = {name: warehouse.export(name).read() for name in reporting.CHART_TABLES}
    pivot_columns = [
        F.col(catalog.qualified(name))
        for name in exports["city_category_pivot"].columns[1:]
    ]
    control_columns = {
        "weekly_revenue_trend": F.col("total_revenue"),
        "peak_week": F.col("total_revenue"),
        "category_share": F.col("revenue"),
        "city_category_pivot": _row_sum(pivot_columns),
        "forecast_band": F.col("actual_units"),
        "forecast_accuracy": None,
    }
    return union_by_name(
        _compute_control_total(name, df, control_columns[name])
        for name, df in exports.items()
    )


EXPORT_REPORT_TABLES_SQL = " UNION ALL ".join(
    [
        _control_total_sql(
            "weekly_revenue_trend", "total_revenue", charts.WEEKLY_REVENUE_TREND_SQL
        ),
        _control_total_sql("peak_week", "total_revenue", charts.PEAK_WEEK_SQL),
        _control_total_sql("category_share", "revenue", charts.CATEGORY_SHARE_SQL),
        _control_total_sql(
            "city_category_pivot", "revenue", "FROM branch_sales", rows="DISTINCT city"
        ),
        _control_total_sql("forecast_band", "actual_units", charts.FORECAST_BAND_SQL),
        "SELECT 'forecast_accuracy', 1, NULL",
    ]
)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly stages, restarting after the second, and return row counts per output."""
    warehouse = Warehouse.scratch(spark)
    stages.run_stages(warehouse, data_dir, stages.STAGES[:2])
    reopened_warehouse = Warehouse(spark, warehouse.root)
    stages.run_stages(reopened_warehouse, data_dir)
    return union_by_name(
        table.read().select(
            F.lit(table.name).alias("output_name"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
        )
        for stage, tables in stages.stage_outputs(reopened_warehouse).items()
        for table in tables
    )


def _compute_control_total(
    name: str, report: DataFrame, amount: Column | None
) -> DataFrame:
    total = F.lit(None) if amount is None else F.zeroifnull(F.sum(amount))
    return report.select(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        total.cast(MONEY_TOTAL_TYPE).alias("control_total"),
    )


def _row_sum(amounts: list[Column]) -> Column:
    amount_array = F.array(*amounts).cast(f"array<{MONEY_TOTAL_TYPE}>")
    return F.aggregate(
        amount_array,
        F.lit(0).cast(MONEY_TOTAL_TYPE),
        lambda acc, x: (acc + x).cast(MONEY_TOTAL_TYPE),
    )

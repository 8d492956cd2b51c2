"""Dashboard queries: sales filters, KPIs and chart data.

A filter consists of an inclusive date range, a city and a category. City and category must match
exactly, and "All" disables the corresponding predicate.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal, month_start
from shelfcast.operators import charts
from shelfcast.operators.totals import compute_daily_totals, transaction_count
from shelfcast.scaling.frames import union_by_name
from shelfcast.scaling.scratch import materialize
from shelfcast.schemas import MONEY_TOTAL_TYPE

ALL = "All"


def filter_sales(
    sales: DataFrame, start: date, end: date, *, city: str = ALL, category: str = ALL
) -> DataFrame:
    """Return the sales matching a filter, pruning month partitions on the stored fact table."""
    start_date = date_literal(start)
    end_date = date_literal(end)
    filtered = sales.filter(F.col("sale_date").between(start_date, end_date))
    if "sale_month" in sales.columns:
        filtered = filtered.filter(
            F.col("sale_month").between(month_start(start_date), end_date)
        )
    for name, value in (("city", city), ("category", category)):
        if value != ALL:
            filtered = filtered.filter(F.col(name) == value)
    return filtered


def filter_domains(sales: DataFrame) -> DataFrame:
    """Return the filter options in one scan: distinct cities and categories, and min/max dates."""
    dimension = F.col("dimension")
    value = F.col("value")
    label = F.when(dimension.isin("city", "category"), value)
    return (
        sales.groupBy("city", "category")
        .agg(
            F.min("sale_date").cast("string").alias("min_date"),
            F.max("sale_date").cast("string").alias("max_date"),
        )
        .unpivot([], ["city", "category", "min_date", "max_date"], "dimension", "value")
        .groupBy(dimension, label.alias("label"))
        .agg(
            F.when(dimension == "max_date", F.max(value))
            .otherwise(F.min(value))
            .alias("value")
        )
        .drop("label")
        .orderBy("dimension", "value")
    )


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Compute total revenue, total units and mean stock. Empty input yields 0, 0 and null."""
    return sales.select(*_kpi_aggregates(sales))


def count_high_risk_items(inventory: DataFrame) -> DataFrame:
    """Count the items in the inventory summary with HIGH stock-out risk."""
    return inventory.select(
        F.count_if(F.col("stock_out_risk") == "HIGH").alias("high_risk_count")
    )


def dashboard_kpis(
    sales: DataFrame, filters: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute `sales_kpis` for each saved filter, with the chain-wide `high_risk_count`."""
    return _build_kpi_panels(
        _join_filters_to_daily_totals(sales, filters), filters, inventory
    ).drop("sales_rows")


def dashboard_charts(sales: DataFrame, filters: DataFrame) -> DataFrame:
    """Build trend, category and forecast chart data for each saved filter, in long format."""
    return _build_chart_panels(
        materialize(_join_filters_to_daily_totals(sales, filters))
    )


def build_dashboard_pages(
    sales: DataFrame, filters: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Build a 'kpi' panel and one panel per chart for each saved filter, in a single scan.

    Columns that a panel does not use are null. A filter with no matches has only its 'kpi' row.
    """
    filtered_totals = materialize(_join_filters_to_daily_totals(sales, filters))
    kpis = _build_kpi_panels(filtered_totals, filters, inventory).withColumn(
        "panel", F.lit("kpi")
    )
    kpis = kpis.withColumnsRenamed({"total_revenue": "revenue", "total_units": "units"})
    chart_panels = _build_chart_panels(filtered_totals).withColumnsRenamed(
        {"chart": "panel", "actual_units": "units"}
    )
    metrics = (
        "sales_rows",
        "revenue",
        "units",
        "avg_stock",
        "high_risk_count",
        "forecast_units",
    )
    return union_by_name([kpis, chart_panels]).select(
        "filter_id", "panel", "day", "label", *metrics
    )


def _build_kpi_panels(
    filtered_totals: DataFrame, filters: DataFrame, inventory: DataFrame
) -> DataFrame:
    # Add a null row per filter so that filters with no matches still appear in the result.
    padded = union_by_name([filtered_totals, filters.select("filter_id")])
    sales_rows = F.zeroifnull(transaction_count(padded)).alias("sales_rows")
    kpis = padded.groupBy("filter_id").agg(sales_rows, *_kpi_aggregates(padded))
    return kpis.withColumn("high_risk_count", count_high_risk_items(inventory).scalar())


def _build_chart_panels(filtered_totals: DataFrame) -> DataFrame:
    keys = ["filter_id"]
    panels = {
        "trend": charts.compute_weekly_city_revenue(filtered_totals, keys).toDF(
            *keys, "day", "label", "revenue"
        ),
        "category": charts.compute_category_revenue(
            filtered_totals, keys
        ).withColumnRenamed("category", "label"),
        "forecast": charts.compute_rolling_forecast(
            filtered_totals, keys
        ).withColumnRenamed("sale_date", "day"),
    }
    return union_by_name(
        chart.withColumn("chart", F.lit(name)) for name, chart in panels.items()
    ).select(
        "filter_id",
        "chart",
        "day",
        "label",
        "revenue",
        "actual_units",
        "forecast_units",
    )


def _kpi_aggregates(sales: DataFrame) -> list[Column]:
    return [
        F.zeroifnull(F.sum("revenue")).cast(MONEY_TOTAL_TYPE).alias("total_revenue"),
        F.zeroifnull(F.sum("units_sold")).alias("total_units"),
        F.try_divide(F.sum("stock_remaining"), transaction_count(sales)).alias(
            "avg_stock"
        ),
    ]


def _join_filters_to_daily_totals(sales: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each filter to its matching totals by date, city and category.

    The fact table is scanned once regardless of the number of filters. The city and category join
    keys are each exploded into the actual value and "All", which allows an equi-join.
    """
    daily_totals = compute_daily_totals(sales, ["city", "category"])
    join_condition = F.col("sale_date").between(F.col("start_date"), F.col("end_date"))
    for name in ("city", "category"):
        totals_key = f"offered_{name}"
        filter_key = f"wanted_{name}"
        daily_totals = daily_totals.withColumn(
            totals_key, F.explode(F.array_distinct(F.array(name, F.lit(ALL))))
        )
        filters = filters.withColumnRenamed(name, filter_key)
        join_condition &= F.col(totals_key) == F.col(filter_key)
    return daily_totals.join(filters, join_condition)

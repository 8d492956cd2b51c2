"""Jobs that store reports for analysts and export chart tables for a reporting tool."""

from functools import partial

from pyspark.sql import DataFrame

from shelfcast.operators import charts, reports
from shelfcast.operators.totals import compute_daily_totals
from shelfcast.scaling.scratch import materialize
from shelfcast.session import run_concurrently
from shelfcast.sources.publishing import republishing
from shelfcast.sources.warehouse import Warehouse

# Maps each chart table name to the function that builds it from the daily totals.
CHART_TABLES = {
    "weekly_revenue_trend": charts.weekly_revenue_trend,
    "peak_week": charts.peak_week,
    "category_share": charts.category_share,
    "city_category_pivot": charts.city_category_matrix,
    "forecast_band": charts.forecast_band,
    "forecast_accuracy": charts.forecast_accuracy,
}


@republishing
def publish_reports(warehouse: Warehouse, sales: DataFrame) -> None:
    """Write the seven standard reports from the same snapshot of `sales`.

    Five share a single scan; the two product-level reports read the fact table directly.
    """
    daily_totals = materialize(compute_daily_totals(sales))
    warehouse.replace_reports(
        weekly_revenue_by_branch=reports.weekly_revenue_by_branch(daily_totals),
        top_products=reports.top_products(sales),
        low_stock=reports.low_stock(sales),
        monthly_growth=reports.monthly_growth(daily_totals),
        branch_category_share=reports.branch_category_share(daily_totals),
        branch_leaderboard=reports.branch_leaderboard(daily_totals),
        sales_velocity=reports.sales_velocity(daily_totals),
    )


def export_chart_tables(
    warehouse: Warehouse, sales: DataFrame, file_format: str = "csv"
) -> None:
    """Export each of the `CHART_TABLES` to `exports/NAME`, using a single scan of `sales`."""
    daily_totals = materialize(compute_daily_totals(sales, ["city", "category"]))

    def export_table(name: str) -> None:
        warehouse.export(name).replace(CHART_TABLES[name](daily_totals), file_format)

    run_concurrently(
        warehouse.spark, [partial(export_table, name) for name in CHART_TABLES]
    )

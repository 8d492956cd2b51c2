"""Read-only dashboard queries over the stored fact table."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators import dashboard
from shelfcast.scaling.frames import create_small_df
from shelfcast.schemas import DASHBOARD_FILTERS, SALE_FIELDS
from shelfcast.sources.warehouse import Warehouse


class Selection(NamedTuple):
    """A filter on an inclusive date range, city and category. The defaults match all sales."""

    start: date = date.min
    end: date = date.max
    city: str = dashboard.ALL
    category: str = dashboard.ALL


def build_pages(warehouse: Warehouse, filters: DataFrame) -> DataFrame:
    """Build dashboard pages for saved filters, pruning months outside their overall date range."""
    sales = warehouse.sales.read()
    inventory = warehouse.inventory.read()
    start, end = filters.select(F.min("start_date"), F.max("end_date")).first()
    sales_in_range = dashboard.filter_sales(sales, start or date.max, end or date.min)
    return dashboard.build_dashboard_pages(sales_in_range, filters, inventory)


def build_page(warehouse: Warehouse, page_filter: Selection = Selection()) -> DataFrame:
    """Build the KPIs and the three charts for a single filter."""
    filters = create_small_df(warehouse.spark, [(0, *page_filter)], DASHBOARD_FILTERS)
    return build_pages(warehouse, filters).drop("filter_id")


def read_filtered_sales(
    warehouse: Warehouse, page_filter: Selection = Selection()
) -> DataFrame:
    """Read the sales that match a dashboard filter."""
    filtered_sales = dashboard.filter_sales(
        warehouse.sales.read(), **page_filter._asdict()
    )
    return filtered_sales.select("id", *SALE_FIELDS)

"""Shared aggregations over the sales fact table."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.schemas import DAILY_DIMENSIONS, MONEY_TOTAL_TYPE


def compute_daily_totals(
    sales: DataFrame, dimensions: Sequence[str] = DAILY_DIMENSIONS
) -> DataFrame:
    """Aggregate sales by date and `dimensions`, with the sale count as `transactions`.

    The result does not grow with product count or sales volume, and keeps the fact table's column
    names. Where documented, operators accept it in place of the fact table, so a job can build many
    reports from a single scan.
    """
    return sales.groupBy(*dimensions, "sale_date").agg(
        transaction_count(sales).alias("transactions"),
        F.sum("units_sold").alias("units_sold"),
        money_sum("revenue").alias("revenue"),
        F.sum("stock_remaining").alias("stock_remaining"),
    )


def transaction_count(sales: DataFrame) -> Column:
    """Return a transaction count aggregate for fact rows or `compute_daily_totals` output."""
    return F.sum("transactions") if "transactions" in sales.columns else F.count("*")


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of `amount`, cast to the common type for monetary totals."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def units_and_revenue_aggregates() -> list[Column]:
    """Return the `total_units` and `total_revenue` aggregates for sales rows."""
    return [
        F.sum("units_sold").alias("total_units"),
        money_sum("revenue").alias("total_revenue"),
    ]


def last_stock() -> Column:
    """Return an aggregate that selects the stock from the latest row by date, then id."""
    return last_sale_value("stock_remaining")


def last_sale_value(col_name: str) -> Column:
    """Return an aggregate that selects `col_name` from the latest row by date, then id.

    Date and id are packed into one decimal, because a struct would force sort-based aggregation.
    """
    sort_key = F.unix_date("sale_date") * F.lit(Decimal(2**64)) + F.col("id")
    return F.max_by(col_name, sort_key)


def latest_sale_date(sales: DataFrame) -> Column:
    """Return the table's latest sale date as a scalar subquery, usable in any row expression."""
    return sales.select(F.max("sale_date")).scalar()

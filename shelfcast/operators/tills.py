"""Enrich, price and validate till (point-of-sale) lines, which arrive without city or price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.scaling.joins import look_up
from shelfcast.schemas import SALE_FIELDS

_REQUIRED_PRICING_COLUMNS = (
    "unit_price",
    "units_sold",
    "price_factor",
    "opening_stock",
    "sold_at",
)

# A line that reaches the collector more than this many hours after the sale is late.
LATE_AFTER_HOURS = 24


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines. Redeliveries are exact copies and are combined before the shuffle."""
    return lines.distinct()


def enrich_lines(
    lines: DataFrame, branches: DataFrame, products: DataFrame
) -> DataFrame:
    """Add `city`, `category` and `unit_price` from the dimension tables, null for unmatched ids."""
    with_city = look_up(lines, branches.select("branch_id", "city"), "branch_id")
    enriched = look_up(
        with_city, products.select("product_id", "category", "unit_price"), "product_id"
    )
    return enriched.select(*lines.columns, "city", "category", "unit_price")


def price_lines(lines: DataFrame) -> DataFrame:
    """Add `revenue`, `stock_remaining` and `sale_date` to the output of `enrich_lines`.

    Revenue is computed exactly and then rounded half-even to cents. Stock is clipped at 0.
    A value is null if an input is missing or if it overflows the fact table's column type.
    """
    revenue = F.col("units_sold") * F.col("unit_price") * F.col("price_factor")
    stock_remaining = F.try_subtract("opening_stock", "units_sold")
    return lines.withColumns(
        {
            "revenue": F.bround(revenue, 2).try_cast(SALE_FIELDS["revenue"]),
            "stock_remaining": F.when(stock_remaining < 0, 0).otherwise(
                stock_remaining
            ),
            "sale_date": F.col("sold_at").cast("date"),
        }
    )


def validate_lines(
    lines: DataFrame, branches: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate, enrich and price lines, adding a rejection `reason` that is null if valid."""
    reason = F.when(F.col("city").isNull(), "unknown_branch")
    reason = reason.when(F.col("category").isNull(), "unknown_product")
    for col_name in _REQUIRED_PRICING_COLUMNS:
        reason = reason.when(F.col(col_name).isNull(), f"missing_{col_name}")
    for col_name in ("revenue", "stock_remaining"):
        reason = reason.when(F.col(col_name).isNull(), f"{col_name}_out_of_range")
    priced_lines = price_lines(
        enrich_lines(deduplicate_lines(lines), branches, products)
    )
    return priced_lines.withColumn("reason", reason)


def extract_till_sales(lines: DataFrame) -> DataFrame:
    """Return the valid rows from `validate_lines` as sales, with `line_id` but no sale id yet."""
    return lines.filter(F.col("reason").isNull()).select("line_id", *SALE_FIELDS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rows from `validate_lines` that have a rejection reason."""
    return lines.filter(F.col("reason").isNotNull())


def get_countable_lines(lines: DataFrame) -> DataFrame:
    """Return deduplicated lines with non-null `branch_id`, `units_sold` and `sold_at`."""
    return deduplicate_lines(
        lines.dropna(subset=["branch_id", "units_sold", "sold_at"])
    )


def is_late() -> Column:
    """Return a predicate for late-arriving lines. It does not depend on processing time."""
    delay = F.col("received_at") - F.col("sold_at")
    return delay > F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS))


def daily_till_units(lines: DataFrame) -> DataFrame:
    """Count on-time lines, on-time units and late lines per branch and sale date.

    Expects the output of `get_countable_lines`.
    """
    return lines.groupBy(
        "branch_id", F.col("sold_at").cast("date").alias("sale_date")
    ).agg(
        F.count_if(~is_late()).alias("line_count"),
        F.sum(F.when(is_late(), 0).otherwise(F.col("units_sold"))).alias("total_units"),
        F.count_if(is_late()).alias("late_lines"),
    )

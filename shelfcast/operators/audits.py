"""Read-only data quality checks on the sales fact table."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_start
from shelfcast.operators.totals import latest_sale_date, money_sum
from shelfcast.scaling.joins import look_up
from shelfcast.scaling.scratch import materialize
from shelfcast.scaling.tasks import aggregate_small_groups
from shelfcast.schemas import MONEY_TOTAL_TYPE, SALE_FIELDS, SERIES_KEYS

# Allowed relative deviation from list price, plus a half-cent allowance for rounding.
PRICE_TOLERANCE = Decimal("0.05")
HALF_CENT = Decimal("0.005")


def load_summary(sales: DataFrame) -> DataFrame:
    """Aggregate records, units and revenue at 'total', 'branch' and 'category' level in one scan."""
    group_cols = ["branch_id", "city", "category"]
    subtotals_df = sales.groupBy(*group_cols).agg(
        F.count("*").alias("records"),
        *[
            F.sum(name).alias(name)
            for name in ("units_sold", "revenue", "stock_remaining")
        ],
    )
    # Grouping sets return no rows for empty input. A zero-record placeholder keeps the total row.
    placeholder_df = sales.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("records")
    )
    is_branch_level = F.grouping("branch_id") == 0
    is_category_level = F.grouping("category") == 0
    level = (
        F.when(is_branch_level, "branch")
        .when(is_category_level, "category")
        .otherwise("total")
    )
    mean_stock = F.try_divide(F.sum("stock_remaining"), F.sum("records"))
    return (
        subtotals_df.unionByName(placeholder_df, allowMissingColumns=True)
        .fillna(0)
        .groupingSets([[], ["branch_id", "city"], ["category"]], *group_cols)
        .agg(
            level.alias("level"),
            F.sum("records").alias("records"),
            F.sum("units_sold").alias("units_sold"),
            money_sum("revenue").alias("revenue"),
            F.when(is_branch_level, mean_stock).alias("avg_stock"),
        )
        .select("level", *group_cols, "records", "units_sold", "revenue", "avg_stock")
        .filter((F.col("records") > 0) | (F.col("level") == "total"))
    )


def compute_ingest_totals(summary: DataFrame) -> DataFrame:
    """Return the grand totals from a `load_summary` result."""
    total_df = summary.filter(F.col("level") == "total").select(
        "records", "units_sold", "revenue"
    )
    return total_df.toDF("total_records", "total_units", "total_revenue")


def get_branch_summary(summary: DataFrame) -> DataFrame:
    """Return the branch rows of a `load_summary` result, sorted by revenue descending."""
    return (
        summary.filter(F.col("level") == "branch")
        .drop("level", "category")
        .orderBy(F.desc("revenue"), "branch_id", "city")
    )


def get_category_summary(summary: DataFrame) -> DataFrame:
    """Return the category rows of a `load_summary` result, sorted by revenue descending."""
    return (
        summary.filter(F.col("level") == "category")
        .select("category", "records", F.col("units_sold").alias("units"), "revenue")
        .orderBy(F.desc("revenue"), "category")
    )


def dimension_audit(
    sales: DataFrame, branches: DataFrame, products: DataFrame
) -> DataFrame:
    """Report branches and products missing from the dimension tables, and city or category mismatches."""
    branch_issues_df = _find_dimension_mismatches(sales, branches, "branch", "city")
    return branch_issues_df.unionByName(
        _find_dimension_mismatches(sales, products, "product", "category")
    )


def double_loaded_sales(sales: DataFrame) -> DataFrame:
    """Return groups of rows duplicated on all eight sale fields, with the excess revenue they add."""
    surplus_revenue = F.col("revenue") * (F.col("copies") - 1)
    return (
        aggregate_small_groups(
            sales,
            list(SALE_FIELDS),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select("first_id", "last_id", *SALE_FIELDS, "copies")
        .withColumn("surplus_revenue", surplus_revenue.cast(MONEY_TOTAL_TYPE))
    )


def missing_branch_days(sales: DataFrame) -> DataFrame:
    """Find date gaps for each branch, between its first sale and the latest date in the table.

    `chain_open_days` counts the days in the gap on which another branch reported, which
    distinguishes a feed outage from a holiday. `ongoing` flags a gap that reaches the latest date.
    """
    branch_days_df = materialize(sales.select("branch_id", "sale_date").distinct())
    open_days_left = F.row_number().over(Window.orderBy(F.desc("sale_date")))
    calendar_df = (
        branch_days_df.select("sale_date")
        .distinct()
        .withColumn("open_days_left", open_days_left)
    )
    branch_window = Window.partitionBy("branch_id").orderBy("sale_date")
    intervals_df = look_up(branch_days_df, calendar_df, "sale_date").withColumns(
        {
            "next_date": F.lead("sale_date").over(branch_window),
            "next_days_left": F.lead("open_days_left", default=0).over(branch_window),
        }
    )
    gap_end = F.coalesce(F.date_sub("next_date", 1), latest_sale_date(branch_days_df))
    return (
        intervals_df.withColumn("gap_end", gap_end)
        .filter(F.col("gap_end") > F.col("sale_date"))
        .select(
            "branch_id",
            F.date_add("sale_date", 1).alias("gap_start"),
            "gap_end",
            F.datediff("gap_end", "sale_date").alias("missing_days"),
            (F.col("open_days_left") - F.col("next_days_left") - 1).alias(
                "chain_open_days"
            ),
            F.col("next_date").isNull().alias("ongoing"),
        )
    )


def late_arrivals(sales: DataFrame, *, allowed_days: int = 1) -> DataFrame:
    """Summarise rows and revenue loaded more than `allowed_days` after the sale, by branch and month."""
    delay_days = F.datediff(F.col("created_at").cast("date"), "sale_date")
    is_late = delay_days > allowed_days
    return sales.groupBy(
        "branch_id", month_start("sale_date").alias("month_start")
    ).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("created_at").isNull()).alias("undated_rows"),
        F.count_if(is_late).alias("late_rows"),
        money_sum(F.when(is_late, F.col("revenue")).otherwise(0)).alias("late_revenue"),
        F.max(delay_days).alias("max_delay_days"),
    )


def price_band_audit(
    sales: DataFrame, products: DataFrame, *, tolerance: Decimal = PRICE_TOLERANCE
) -> DataFrame:
    """Report sales that deviate from list price by more than `tolerance`, by branch and product.

    The comparison uses exact decimal arithmetic.
    """
    positive_sales_df = sales.filter(F.col("units_sold") > 0).select(
        *SERIES_KEYS, "units_sold", "revenue"
    )
    expected_revenue = F.col("units_sold") * F.col("unit_price")
    deviation = F.col("revenue") - expected_revenue
    max_deviation = expected_revenue * tolerance + HALF_CENT
    is_below = F.col("below")
    is_above = F.col("above")
    return (
        look_up(
            positive_sales_df, products.select("product_id", "unit_price"), "product_id"
        )
        .filter(F.col("unit_price").isNotNull())
        .withColumns(
            {
                "gap": deviation,
                "below": deviation < -max_deviation,
                "above": deviation > max_deviation,
            }
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("checked_rows"),
            F.count_if(is_below).alias("below_rows"),
            F.count_if(is_above).alias("above_rows"),
            money_sum(F.when(is_below | is_above, F.col("gap"))).alias("revenue_gap"),
        )
        .filter(F.col("below_rows") + F.col("above_rows") > 0)
    )


def _find_dimension_mismatches(
    sales: DataFrame, dimension: DataFrame, entity: str, attribute: str
) -> DataFrame:
    """Find unknown keys and attribute mismatches, aggregating before the join to avoid skew."""
    join_key = F.col(f"{entity}_id").alias("entity_id")
    expected_value = F.col("listed_value")
    observed_df = sales.groupBy(join_key, F.col(attribute).alias("found_value")).agg(
        F.count("*").alias("row_count"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    issue = F.when(expected_value.isNull(), f"unknown_{entity}").otherwise(
        f"{attribute}_differs"
    )
    return (
        observed_df.join(
            dimension.select(join_key, F.col(attribute).alias("listed_value")),
            "entity_id",
            "left",
        )
        .filter(~expected_value.eqNullSafe(F.col("found_value")))
        .withColumn("issue", issue)
        .select(
            "issue",
            "entity_id",
            "found_value",
            expected_value,
            "row_count",
            "first_date",
            "last_date",
        )
    )

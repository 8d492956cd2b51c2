"""Demand planning and plan-versus-actual comparison.

Expected units per sale are the product's `avg_units` multiplied by the branch multiplier, the
month's season factor (1 if missing) and the weekend factor.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import is_weekend, month_start
from shelfcast.scaling.joins import fits_broadcast, look_up

# Demand on Saturday and Sunday, relative to other days.
WEEKEND_FACTOR = Decimal("1.20")


def expected_demand(
    branches: DataFrame,
    products: DataFrame,
    season_factors: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Compute expected units per branch, product and date from `start` to `end` inclusive.

    Products are repartitioned first, then expanded by date and joined to the daily branch factors,
    so the full plan is never shuffled.
    """
    num_partitions = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    branch_days = _with_demand_factor(
        _expand_date_range(
            branches.select("branch_id", "base_revenue_multiplier"), start, end
        )
        .withColumn("month_start", month_start("sale_date"))
        .withColumn("weekend", is_weekend("sale_date")),
        season_factors,
    ).select("sale_date", "branch_id", F.col("demand_factor").cast("double"))
    catalogue = products.select("product_id", "avg_units").repartition(
        num_partitions, "product_id"
    )
    product_days = _expand_date_range(catalogue, start, end)
    if fits_broadcast(branch_days):
        plan = product_days.join(F.broadcast(branch_days), "sale_date")
    else:
        # Too few dates to balance a shuffle: salt by product and replicate branch rows per salt.
        salted = product_days.withColumn(
            "slice", F.pmod(F.hash("product_id"), F.lit(num_partitions))
        )
        replicated = branch_days.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
        )
        plan = salted.join(replicated, ["sale_date", "slice"])
    expected_units = F.col("avg_units") * F.col("demand_factor")
    return plan.select(
        "sale_date", "branch_id", "product_id", expected_units.alias("expected_units")
    )


def plan_vs_actual(
    sales: DataFrame,
    branches: DataFrame,
    products: DataFrame,
    season_factors: DataFrame,
) -> DataFrame:
    """Compute plan attainment (actual / expected units) per branch, category and month.

    Sales whose branch or product has no planning value are counted as unplanned and excluded from
    both sums. Only the product lookup runs per sale; the other factors are applied to subtotals.
    """
    keys = ["branch_id", "category", "month_start"]
    has_avg_units = F.col("avg_units").isNotNull()
    subtotals = (
        look_up(sales, products.select("product_id", "avg_units"), "product_id")
        .withColumns(
            {
                "month_start": month_start("sale_date"),
                "weekend": is_weekend("sale_date"),
            }
        )
        .groupBy(*keys, "weekend")
        .agg(
            F.count("*").alias("all_rows"),
            F.count_if(has_avg_units).alias("rows"),
            F.sum(F.when(has_avg_units, F.col("units_sold"))).alias("units"),
            F.sum("avg_units").alias("usual_units"),
        )
    )
    multipliers = branches.select("branch_id", "base_revenue_multiplier")
    is_planned = F.col("demand_factor").isNotNull()
    planned_rows = F.sum(F.when(is_planned, F.col("rows")).otherwise(0))
    expected_units = F.sum(F.col("usual_units") * F.col("demand_factor"))
    return (
        _with_demand_factor(
            look_up(subtotals, multipliers, "branch_id"), season_factors
        )
        .groupBy(*keys)
        .agg(
            planned_rows.alias("planned_rows"),
            (F.sum("all_rows") - planned_rows).alias("unplanned_rows"),
            F.zeroifnull(F.sum(F.when(is_planned, F.col("units")))).alias(
                "actual_units"
            ),
            F.zeroifnull(expected_units).cast("double").alias("expected_units"),
        )
        .withColumn("attainment", F.try_divide("actual_units", "expected_units"))
    )


def _expand_date_range(df: DataFrame, start: date, end: date) -> DataFrame:
    offsets = F.sequence(F.lit(0), F.lit((end - start).days))
    exploded = df.withColumn("offset", F.explode(offsets)).filter(F.lit(start <= end))
    return exploded.withColumn("sale_date", F.date_add(F.lit(start), "offset")).drop(
        "offset"
    )


def _with_demand_factor(df: DataFrame, season_factors: DataFrame) -> DataFrame:
    """Add the exact `demand_factor` from `base_revenue_multiplier`, `month_start` and `weekend`."""
    with_month = df.withColumn("month_number", F.month("month_start").cast("bigint"))
    factor = (
        F.col("base_revenue_multiplier")
        * F.coalesce("factor", F.lit(Decimal(1)))
        * F.when(F.col("weekend"), WEEKEND_FACTOR).otherwise(Decimal(1))
    )
    return look_up(with_month, season_factors, "month_number").withColumn(
        "demand_factor", factor
    )

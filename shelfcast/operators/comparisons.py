"""Sales comparisons across regions, years, products and trailing windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_start
from shelfcast.functions.rounding import percentage
from shelfcast.operators.totals import money_sum, units_and_revenue_aggregates
from shelfcast.scaling.joins import look_up
from shelfcast.scaling.ordered_groups import OrderedGroups, running_sum
from shelfcast.scaling.scratch import materialize

UNKNOWN_LOCATION = "Unknown"

# Exclusive upper bound per class on the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def region_rollup(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Roll up monthly totals and exact distinct products by branch, state, region and chain."""
    keys = ["month_start", "region", "state", "branch_id"]
    levels = ["branch", "state", "region", "chain"]
    level_index = F.bit_count(F.grouping_id())
    product_counts = F.array(*[F.sum(f"{level}_products") for level in levels])
    totals = (
        _aggregate_branch_months(sales, branches)
        .groupingSets([keys[:depth] for depth in range(1, len(keys) + 1)], *keys)
        .agg(
            F.get(F.lit(levels), level_index).alias("level"),
            F.sum("transactions").alias("transactions"),
            *units_and_revenue_aggregates(),
            F.get(product_counts, level_index).alias("products_sold"),
        )
    )
    return totals.select(
        "month_start", "level", *totals.drop("month_start", "level").columns
    )


def year_over_year(sales: DataFrame) -> DataFrame:
    """Return monthly totals per branch and category with the year-over-year revenue change."""
    yoy_window = Window.partitionBy("branch_id", "category", "month").orderBy("year")
    revenue = F.col("total_revenue")
    prev_revenue = F.col("prev_year_revenue")
    return (
        sales.withColumns({"year": F.year("sale_date"), "month": F.month("sale_date")})
        .groupBy("branch_id", "category", "year", "month")
        .agg(*units_and_revenue_aggregates())
        .withColumn(
            "prev_year_revenue", F.max(revenue).over(yoy_window.rangeBetween(-1, -1))
        )
        .withColumn("pct_change", percentage(revenue - prev_revenue, prev_revenue, 2))
    )


def branch_top_products(sales: DataFrame, *, limit: int = 10) -> DataFrame:
    """Return the top products by units per branch and month, with their chain-wide rank."""
    sales = sales.withColumn("month_start", month_start("sale_date"))
    rank_order = [-F.col("total_units"), F.col("product_id")]
    branch_window = Window.partitionBy("branch_id", "month_start").orderBy(*rank_order)
    # Spark applies a row_number limit both before and after the window's shuffle.
    top_products = (
        sales.groupBy("branch_id", "month_start", "product_id")
        .agg(*units_and_revenue_aggregates())
        .withColumn("branch_rank", F.row_number().over(branch_window))
        .filter(F.col("branch_rank") <= limit)
    )
    chain_totals = sales.groupBy("month_start", "product_id").agg(
        F.sum("units_sold").alias("total_units")
    )
    monthly_groups = OrderedGroups(
        materialize(chain_totals), ["month_start"], rank_order
    )
    ranks = monthly_groups.with_row_number("chain_rank").drop("total_units")
    return top_products.join(ranks, ["month_start", "product_id"]).select(
        *top_products.columns, "chain_rank"
    )


def product_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    revenue = F.col("total_revenue")
    preceding_revenue = F.col("revenue_ahead")
    products = sales.groupBy("product_id").agg(
        money_sum("revenue").alias("total_revenue")
    )
    products_with_revenue = materialize(products.filter(revenue > 0))
    ranked = OrderedGroups(
        products_with_revenue, [], [-revenue, "product_id"]
    ).with_earlier(
        products_ahead=running_sum(F.lit(1)), revenue_ahead=running_sum(revenue)
    )
    total = products_with_revenue.select(F.sum(revenue)).scalar()
    return ranked.select(
        "product_id",
        revenue,
        (F.col("products_ahead") + 1).alias("revenue_rank"),
        ((preceding_revenue + revenue).cast("double") / total.cast("double")).alias(
            "cumulative_share"
        ),
        F.when(preceding_revenue * 100 < total * ABC_THRESHOLDS["A"], "A")
        .when(preceding_revenue * 100 < total * ABC_THRESHOLDS["B"], "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def find_anomalous_branch_days(
    sales: DataFrame, *, days: int = 7, z_threshold: int = 3
) -> DataFrame:
    """Return branch-days whose units have an absolute z-score above `z_threshold`.

    The baseline is the branch's previous `days` dates with sales; days with less history are
    skipped. The comparison is squared and rearranged to avoid division, which keeps it exact.
    """
    baseline_window = (
        Window.partitionBy("branch_id").orderBy("sale_date").rowsBetween(-days, -1)
    )
    units = F.col("daily_units").cast("decimal(19,0)")
    total = F.col("total")
    sum_squares = F.col("squares")
    scaled_deviation = units * days - total
    scaled_variance = sum_squares * days - total * total
    return (
        sales.groupBy("branch_id", "sale_date")
        .agg(F.sum("units_sold").alias("daily_units"))
        .select(
            "*",
            F.count("*").over(baseline_window).alias("known_days"),
            F.sum(units).over(baseline_window).alias("total"),
            F.sum(units * units).over(baseline_window).alias("squares"),
        )
        .filter(F.col("known_days") == days)
        .filter(
            scaled_deviation * scaled_deviation * (days - 1)
            > scaled_variance * (z_threshold**2 * days)
        )
        .select(
            "branch_id",
            "sale_date",
            "daily_units",
            (total.cast("double") / days).alias("baseline_units"),
            F.sqrt(scaled_variance.cast("double") / (days * (days - 1))).alias(
                "baseline_std"
            ),
            F.when(scaled_deviation > 0, "up").otherwise("down").alias("direction"),
        )
    )


def _aggregate_branch_months(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Aggregate sales by branch and month, with additive product counts for each rollup level.

    Each product is counted once per state, region and chain, at its first branch in window order.
    This needs one window over branch-level rows instead of a distinct count for every level.
    """
    sums = [
        F.sum(name).alias(name) for name in ("transactions", "units_sold", "revenue")
    ]
    product_totals = (
        sales.withColumns(
            {"month_start": month_start("sale_date"), "transactions": F.lit(1)}
        )
        .groupBy("month_start", "branch_id", "product_id")
        .agg(*sums)
    )
    product_window = Window.partitionBy("product_id", "month_start").orderBy(
        "region", "state"
    )
    same_region = F.col("before.region").eqNullSafe(F.col("region"))
    same_state = same_region & (F.col("before.state") == F.col("state"))
    return (
        look_up(
            product_totals, branches.select("branch_id", "region", "state"), "branch_id"
        )
        .fillna(UNKNOWN_LOCATION, ["region", "state"])
        .withColumn("before", F.lag(F.struct("region", "state")).over(product_window))
        .groupBy("month_start", "region", "state", "branch_id")
        .agg(
            *sums,
            F.count("*").alias("branch_products"),
            F.count_if(~same_state).alias("state_products"),
            F.count_if(~same_region).alias("region_products"),
            F.count_if(F.col("before").isNull()).alias("chain_products"),
        )
    )

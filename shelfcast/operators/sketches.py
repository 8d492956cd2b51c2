"""Approximate aggregations for when shuffling every product or amount is too expensive.

Each runs in a single pass. A task emits one fixed-size sketch per group, regardless of group size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_start
from shelfcast.schemas import SALE_FIELDS

REVENUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_products_sold(sales: DataFrame, *, precision: int = 14) -> DataFrame:
    """Estimate distinct products sold per branch and month. A null in either key marks a subtotal.

    The HyperLogLog sketches have 2^`precision` registers; 14 gives a standard error under 1%.
    Subtotals merge the branch-month sketches without rescanning the sales.
    """
    # Hash the id first, because the sketch would skip an empty string.
    product_hash = F.xxhash64("product_id")
    return (
        sales.filter(F.col("units_sold") > 0)
        .groupBy("branch_id", month_start("sale_date").alias("month_start"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(product_hash, precision).alias("sketch"),
        )
        .cube("branch_id", "month_start")
        .agg(
            F.sum("rows").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_products"),
        )
    )


def approx_revenue_quantiles(
    sales: DataFrame, *, sketch_size: int = 16_384
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale revenue per category and month.

    The KLL sketches store integer cents, so each result is an actual amount from the group with no
    loss of precision. At the default `sketch_size`, the rank error is at most about 0.02% of the
    rows.
    """
    sketch = F.kll_sketch_agg_bigint(
        (F.col("revenue") * 100).cast("bigint"), sketch_size
    )
    cents = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(REVENUE_QUANTILES.values()))
    )
    quantile_cols = [
        (cents[index].cast("decimal(18,0)") / 100)
        .cast(SALE_FIELDS["revenue"])
        .alias(name)
        for index, name in enumerate(REVENUE_QUANTILES)
    ]
    monthly_groups = sales.groupBy(
        "category", month_start("sale_date").alias("month_start")
    )
    return monthly_groups.agg(F.count("*").alias("transactions"), *quantile_cols)


def approx_best_sellers(sales: DataFrame, *, min_share: float = 0.002) -> DataFrame:
    """Find all products with at least `min_share` of a month's transactions.

    False positives are possible, but none are below half of `min_share`. A frequent-items sketch
    that tracks n products has a count error under 3.5/n of the rows. It is sized to keep that error
    within 1/8 of `min_share`, and results are filtered at 3/4 of `min_share`.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(3.5 * 8 / min_share)
    frequent_items = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        sales.groupBy(month_start("sale_date").alias("month_start"))
        .agg(frequent_items.alias("frequent"), F.count("*").alias("month_rows"))
        .select(
            "month_start",
            F.inline("frequent").alias("product_id", "approx_transactions"),
            "month_rows",
        )
        .filter(
            F.col("approx_transactions") >= F.col("month_rows") * (0.75 * min_share)
        )
    )

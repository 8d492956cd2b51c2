"""Sketch-based queries. Results are approximate with bounded error, so there is no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import sketches
from shelfcast.sources.inputs import read_sales


def approx_products_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold per branch, per month and overall."""
    return sketches.approx_products_sold(read_sales(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction revenue quantiles per category and month."""
    return sketches.approx_revenue_quantiles(read_sales(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.2% of a month's transactions."""
    return sketches.approx_best_sellers(read_sales(spark, data_dir))

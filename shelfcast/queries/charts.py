"""Queries for the trend, category and forecast charts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ConfigurationError
from shelfcast.operators import charts
from shelfcast.queries.sql_parts import WEEK_START, round_half_away_sql
from shelfcast.scaling.scratch import materialize
from shelfcast.sources.inputs import read_sales
from shelfcast.sources.warehouse import Warehouse


def weekly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per week and city."""
    return charts.weekly_revenue_trend(read_sales(spark, data_dir))


WEEKLY_REVENUE_TREND_SQL = f"""
    SELECT {WEEK_START} AS week_start, city, sum(revenue)::DECIMAL(28,2) AS total_revenue
    FROM branch_sales GROUP BY ALL
"""


def peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (week, city) pair with the highest revenue."""
    return charts.peak_week(read_sales(spark, data_dir))


PEAK_WEEK_SQL = (
    f"{WEEKLY_REVENUE_TREND_SQL} ORDER BY total_revenue DESC, week_start, city LIMIT 1"
)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of total revenue."""
    return charts.category_share(read_sales(spark, data_dir))


CATEGORY_SHARE_SQL = f"""
    SELECT *, {round_half_away_sql("100 * revenue", "total_revenue", 1)} AS share_pct
    FROM (
        SELECT category, sum(revenue)::DECIMAL(28,2) AS revenue,
               (SELECT sum(revenue) FROM branch_sales)::DECIMAL(28,2) AS total_revenue
        FROM branch_sales GROUP BY 1
    )
"""


def city_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by city and category in long format, and write the wide pivot if possible."""
    totals = materialize(
        charts.compute_category_revenue(read_sales(spark, data_dir), by=["city"])
    )
    pivot_report = Warehouse.scratch(spark).report("city_category_pivot")
    try:
        pivot_report.replace(charts.city_category_matrix(totals))
    except ConfigurationError as error:
        logging.getLogger(__name__).warning("The wide matrix is not stored. %s", error)
    return charts.compute_city_category_cells(totals)


CITY_CATEGORY_PIVOT_SQL = """
    WITH grid AS (
        SELECT * FROM (SELECT DISTINCT city FROM branch_sales), (
            SELECT category, row_number() OVER (ORDER BY sum(revenue) DESC, category) AS place
            FROM branch_sales GROUP BY 1
        )
    )
    SELECT city, category, place::INT AS column_position,
           coalesce(sum(revenue), 0)::DECIMAL(28,2) AS revenue
    FROM grid LEFT JOIN branch_sales USING (city, category) GROUP BY 1, 2, 3
"""


def daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units sold per day across all branches."""
    return charts.compute_daily_units(read_sales(spark, data_dir))


DAILY_UNITS_SQL = """
    SELECT sale_date, sum(units_sold)::BIGINT AS actual_units FROM branch_sales GROUP BY 1
"""


def rolling_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total daily units with a moving-average forecast."""
    return charts.compute_rolling_forecast(read_sales(spark, data_dir))


ROLLING_FORECAST_SQL = f"""
    SELECT *, round_even(greatest(avg(actual_units) OVER w, 0), 0)::BIGINT AS forecast_units
    FROM ({DAILY_UNITS_SQL}) WINDOW w AS (ORDER BY sale_date ROWS 6 PRECEDING)
"""


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total daily units with their moving average and a rolling standard deviation band."""
    return charts.forecast_band(read_sales(spark, data_dir))


FORECAST_BAND_SQL = f"""
    SELECT sale_date, actual_units, forecast_units,
           greatest(forecast_units - spread, 0) AS ci_lower, forecast_units + spread AS ci_upper,
           (isodow(sale_date) > 5)::INT AS is_weekend
    FROM (
        SELECT *, 0.6 * coalesce(stddev_samp(actual_units) OVER w, 0) AS spread
        FROM ({ROLLING_FORECAST_SQL}) WINDOW w AS (ORDER BY sale_date ROWS 6 PRECEDING)
    )
"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the R-squared of the moving-average forecast against total daily units."""
    return charts.forecast_accuracy(read_sales(spark, data_dir))


FORECAST_ACCURACY_SQL = f"""
    SELECT CASE WHEN n < 2 THEN NULL WHEN sst > 0 THEN 1 - sse / sst ELSE (sse = 0)::INT END AS r2,
           100 * r2 AS accuracy_pct
    FROM (
        SELECT count(*) AS n, sum(pow(actual_units - forecast_units, 2)) AS sse,
               count(*) * var_pop(actual_units) AS sst
        FROM ({ROLLING_FORECAST_SQL})
    )
"""

"""Aggregations for the trend, category and forecast charts.

Operators that take `sales` also accept the output of `compute_daily_totals`. Those that take `by`
produce separate chart data for each group of those columns. Window functions run on aggregates with
one row per category or date, never on raw sales.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.functions.dates import is_weekend, week_start
from shelfcast.functions.rounding import clip_at_zero, percentage, round_to_units
from shelfcast.functions.statistics import r_squared
from shelfcast.operators.totals import money_sum
from shelfcast.schemas import MONEY_TOTAL_TYPE

BASELINE_DAYS = 7

# Half-width of the band around the baseline, in standard deviations.
BAND_DEVIATIONS = 0.6


def compute_weekly_city_revenue(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum revenue by week and city. Weeks are not split at year boundaries."""
    grouped = sales.groupBy(*by, week_start("sale_date").alias("week_start"), "city")
    return grouped.agg(money_sum("revenue").alias("total_revenue"))


def weekly_revenue_trend(sales: DataFrame) -> DataFrame:
    """Return weekly revenue per city, sorted by city and week for plotting."""
    return compute_weekly_city_revenue(sales).orderBy("city", "week_start")


def peak_week(sales: DataFrame) -> DataFrame:
    """Return the city and week with the highest revenue, breaking ties by earliest week, then city."""
    weekly_df = compute_weekly_city_revenue(sales)
    return weekly_df.orderBy(F.desc("total_revenue"), "week_start", "city").limit(1)


def compute_category_revenue(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum revenue by category."""
    return sales.groupBy(*by, "category").agg(money_sum("revenue").alias("revenue"))


def category_share(sales: DataFrame) -> DataFrame:
    """Return each category's percentage of total revenue, largest first."""
    return (
        compute_category_revenue(sales)
        .withColumn(
            "total_revenue",
            F.sum("revenue").over(Window.partitionBy()).cast(MONEY_TOTAL_TYPE),
        )
        .withColumn(
            "share_pct", percentage(F.col("revenue"), F.col("total_revenue"), 1)
        )
        .orderBy(F.desc("revenue"), "category")
    )


def city_category_matrix(sales: DataFrame) -> DataFrame:
    """Pivot revenue to one row per city and one column per category, filling empty cells with 0.

    Columns are ordered by revenue descending. Column names are case-insensitive in Spark and most
    reporting tools, so name collisions are resolved by appending the position, as in "PANTRY (9)".
    Each column's metadata holds the original `category`.
    `sales` is scanned twice, so pass checkpointed totals for a large fact table.
    """
    categories = _list_categories_by_revenue(sales)
    if not categories:
        return sales.select("city").distinct()
    positions = list(range(1, len(categories) + 1))
    pivoted_df = (
        sales.withColumn(
            "position", F.array_position(F.lit(categories), F.col("category"))
        )
        .groupBy("city")
        .pivot("position", positions)
        .sum("revenue")
    )
    revenue_cols = [
        F.zeroifnull(str(position))
        .cast(MONEY_TOTAL_TYPE)
        .alias(name, metadata={"category": category})
        for position, name, category in zip(
            positions, _build_pivot_column_names(categories), categories
        )
    ]
    return pivoted_df.select("city", *revenue_cols).orderBy("city")


def compute_city_category_cells(sales: DataFrame) -> DataFrame:
    """Return `city_category_matrix` in long format, which supports any number of categories.

    `column_position` ranks the categories by revenue. As with the matrix, `sales` is scanned
    multiple times.
    """
    position = F.row_number().over(Window.orderBy(F.desc("revenue"), "category"))
    categories_df = compute_category_revenue(sales).select(
        "category", position.alias("column_position")
    )
    positions = F.explode(F.sequence(F.lit(1), F.lit(categories_df.count()))).alias(
        "column_position"
    )
    cities_df = sales.select("city").distinct()
    grid_df = cities_df.select("city", positions).join(categories_df, "column_position")
    cells_df = grid_df.join(
        compute_category_revenue(sales, ["city"]), ["city", "category"], "left"
    )
    return cells_df.withColumn(
        "revenue", F.zeroifnull("revenue").cast(MONEY_TOTAL_TYPE)
    )


def compute_daily_units(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum units sold as `actual_units` for each date that has sales."""
    return sales.groupBy(*by, "sale_date").agg(
        F.sum("units_sold").alias("actual_units")
    )


def compute_rolling_forecast(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return daily units with a rolling mean baseline over the last seven dates that have sales.

    The window includes the current date. The baseline smooths the series and is not a model
    prediction.
    """
    baseline = F.avg("actual_units").over(_baseline_window(by))
    return compute_daily_units(sales, by).withColumn(
        "forecast_units", round_to_units(baseline)
    )


def forecast_band(sales: DataFrame) -> DataFrame:
    """Return the rolling forecast with a band showing recent variability (not a confidence interval)."""
    rolling_stddev = F.stddev_samp("actual_units").over(_baseline_window())
    half_width = BAND_DEVIATIONS * F.zeroifnull("deviation")
    forecast = F.col("forecast_units")
    return (
        compute_rolling_forecast(sales)
        .withColumn("deviation", rolling_stddev)
        .select(
            "sale_date",
            "actual_units",
            forecast,
            clip_at_zero(forecast - half_width).alias("ci_lower"),
            (forecast + half_width).alias("ci_upper"),
            is_weekend("sale_date").cast("int").alias("is_weekend"),
        )
    )


def forecast_accuracy(sales: DataFrame) -> DataFrame:
    """Return the rolling forecast's R-squared against daily units, as a ratio and a percentage."""
    r2 = r_squared(F.col("actual_units"), F.col("forecast_units"))
    return compute_rolling_forecast(sales).select(
        r2.alias("r2"), (r2 * 100).alias("accuracy_pct")
    )


def _baseline_window(by: Sequence[str] = ()) -> WindowSpec:
    date_window = Window.partitionBy(*by).orderBy("sale_date")
    return date_window.rowsBetween(1 - BASELINE_DAYS, Window.currentRow)


def _list_categories_by_revenue(sales: DataFrame) -> list[str]:
    max_pivot_values = int(sales.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = (
        compute_category_revenue(sales)
        .orderBy(F.desc("revenue"), "category")
        .take(max_pivot_values + 1)
    )
    if len(rows) > max_pivot_values:
        raise ConfigurationError(
            f"Raise spark.sql.pivotMaxValues to pivot over {max_pivot_values} categories."
        )
    return [row.category for row in rows]


def _build_pivot_column_names(categories: list[str]) -> list[str]:
    names, used_names = [], {"city", ""}
    for position, name in enumerate(categories, start=1):
        while name.upper().casefold() in used_names:
            name = f"{name} ({position})"
        used_names.add(name.upper().casefold())
        names.append(name)
    return names

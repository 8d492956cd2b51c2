"""Recursive multi-step daily forecasts for every series, using the linear model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.risk import DAYS_OF_COVER_THRESHOLDS, LOW_RISK
from shelfcast.functions.rounding import clip_at_zero
from shelfcast.models.demand import TrainingData, fit_linear
from shelfcast.operators import features
from shelfcast.operators.features import HISTORY_ROWS
from shelfcast.schemas import SERIES_KEYS


def demand_outlook(sales: DataFrame, *, days: int = 7) -> DataFrame:
    """Return `current_stock` and the `forecasts` array after `as_of` per series with full history.

    Assumes one sale per day after the latest sale date, and appends each forecast to the history
    for the next. The recursion folds over a short array per row, so a longer horizon adds no
    shuffle.
    """
    data = TrainingData.derive(sales, include_current=False)
    model = fit_linear(data.rows)

    def append_forecast(units: Column, day_offset: Column) -> Column:
        calendar = features.build_calendar_features(F.date_add("as_of", day_offset))
        predicted = model.prediction(
            **calendar, **features.build_next_sale_features(units)
        )
        return F.array_append(units, clip_at_zero(predicted))

    latest_sale = F.element_at("recent", -1)
    series = (
        features.get_recent_sales(sales, "units_sold", "category", "stock_remaining")
        .filter(F.size("recent") == HISTORY_ROWS)
        .select(
            *SERIES_KEYS,
            latest_sale["category"].alias("category"),
            latest_sale["stock_remaining"].alias("current_stock"),
            F.col("recent.units_sold").cast("array<double>").alias("units"),
            F.lit(sales.select(F.max("sale_date")).first()[0]).alias("as_of"),
        )
    )
    extended = F.aggregate(F.sequence(F.lit(1), F.lit(days)), "units", append_forecast)
    return features.with_encoded_labels(series, data.codes).select(
        *SERIES_KEYS,
        "as_of",
        "current_stock",
        F.slice(extended, -days, days).alias("forecasts"),
    )


def daily_forecasts(outlook: DataFrame) -> DataFrame:
    """Explode a `demand_outlook` into one row per series and day."""
    exploded = outlook.select(
        "*", F.posexplode("forecasts").alias("index", "forecast_units")
    )
    forecast_date = F.date_add("as_of", F.col("index") + 1).alias("forecast_date")
    return exploded.select(*SERIES_KEYS, forecast_date, "forecast_units")


def forecast_stock_risk(outlook: DataFrame) -> DataFrame:
    """Return the stockout date and risk class for each series in a `demand_outlook`.

    The stockout date is the first day on which cumulative demand exceeds the current stock.
    """

    def cumulative_demand(index: Column) -> Column:
        return F.aggregate(
            F.slice("forecasts", 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )

    stock = F.col("current_stock")
    stockout_day = F.col("first_short_day")
    stockout_flags = F.transform(
        "forecasts", lambda _, index: cumulative_demand(index) > stock
    )
    return outlook.withColumn(
        "first_short_day", F.array_position(stockout_flags, True).cast("int")
    ).select(
        *SERIES_KEYS,
        "current_stock",
        cumulative_demand(F.size("forecasts") - 1).alias("week_units"),
        F.when(stockout_day > 0, F.date_add("as_of", stockout_day)).alias(
            "stockout_date"
        ),
        F.when(stockout_day == 0, LOW_RISK)
        .when(stockout_day <= DAYS_OF_COVER_THRESHOLDS["HIGH"], "HIGH")
        .otherwise("MEDIUM")
        .alias("stock_out_risk"),
    )

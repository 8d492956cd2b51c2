"""Stock risk classification: four levels by stock on hand, and three classes by days of cover."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive upper bound on stock on hand for each risk level. All other values are LOW.
STOCK_LEVEL_THRESHOLDS = {"CRITICAL": 10, "HIGH": 25, "MEDIUM": 50}

# Exclusive upper bound on days of cover for each risk class. All other values are LOW.
DAYS_OF_COVER_THRESHOLDS = {"HIGH": 3, "MEDIUM": 7}

LOW_RISK = "LOW"

# Lower bound on units sold per day, which keeps days of cover finite.
MIN_SALES_VELOCITY = 0.1


def stock_level(stock: Column) -> Column:
    """Classify risk as CRITICAL, HIGH, MEDIUM or LOW by stock on hand."""
    return _classify_risk(stock, STOCK_LEVEL_THRESHOLDS)


def stock_out_risk(stock: Column, daily_units: Column) -> Column:
    """Classify stockout risk as HIGH, MEDIUM or LOW by days of cover (`stock` / `daily_units`)."""
    return _classify_risk(
        stock / F.greatest(daily_units, F.lit(MIN_SALES_VELOCITY)),
        DAYS_OF_COVER_THRESHOLDS,
    )


def is_out_of_stock(stock: Column) -> Column:
    """Return whether an item is out of stock. Negative counts are also treated as out of stock."""
    return stock <= 0


def _classify_risk(value: Column, thresholds: dict[str, int]) -> Column:
    risk = F.when(value.isNull(), None)
    for label, threshold in thresholds.items():
        risk = risk.when(value < threshold, label)
    return risk.otherwise(LOW_RISK)

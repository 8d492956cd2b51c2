"""Estimate demand planning factors from history: units = product x branch x month x day type.

Uses iterative proportional fitting over the totals per product, branch, month and day type.
Product and branch factors stay in DataFrames, so either can have any cardinality. Only the sums for
the 24 combinations of month and day type are collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import NotConvergedError
from shelfcast.functions.dates import is_weekend
from shelfcast.scaling.frames import create_small_df, union_by_name
from shelfcast.scaling.joins import look_up
from shelfcast.scaling.scratch import materialize

_MONTHS = [f"{month:02d}" for month in range(1, 13)]
_DAY_TYPES = ["weekday", "weekend"]
_CALENDAR_SWEEPS = 20
_SCHEMA = """
    kind string, level string, factor double, row_count bigint, actual_units bigint,
    fitted_units double
"""


def fit_demand_factors(
    sales: DataFrame, *, tolerance: float = 0.0005, max_passes: int = 1000
) -> DataFrame:
    """Fit factors until every level's fitted units are within `tolerance` of its actual units.

    Only sales with positive units are used. Factors are normalised so that 'weekday' is 1, branches
    and months each average 1, and product factors are expressed in units sold.
    """
    month = F.month("sale_date") - 1
    day = is_weekend("sale_date").cast("int")
    cells = materialize(
        sales.filter(F.col("units_sold") > 0)
        .groupBy("product_id", "branch_id", month.alias("month"), day.alias("day"))
        .agg(F.count("*").alias("rows"), F.sum("units_sold").alias("units"))
    )
    if cells.isEmpty():
        return create_small_df(sales.sparkSession, [], _SCHEMA)

    weighted = cells.withColumn("branch_factor", F.lit(1.0))
    month_factors = np.ones(len(_MONTHS))
    day_factors = np.ones(len(_DAY_TYPES))
    for _ in range(max_passes):
        calendar_factor = _lookup_by_index(
            month_factors.tolist(), "month"
        ) * _lookup_by_index(day_factors.tolist(), "day")
        products = materialize(_solve_products(weighted, calendar_factor))
        periods = materialize(_solve_branches(weighted, products, calendar_factor))
        actual, fitted, exposure, branch_error = _aggregate_calendar(
            periods, calendar_factor
        )
        if branch_error.max() <= tolerance and all(
            np.allclose(fitted.sum(axis), actual.sum(axis), tolerance, atol=0)
            for axis in (0, 1)
        ):
            return _build_factor_table(
                products,
                periods,
                month_factors * actual.any(1),
                day_factors * actual.any(0),
            )
        for _ in range(_CALENDAR_SWEEPS):
            month_factors = _safe_divide(actual.sum(axis=1), exposure @ day_factors)
            day_factors = _safe_divide(actual.sum(axis=0), month_factors @ exposure)
        branches = periods.groupBy("branch_id").agg(
            F.first("next_factor").alias("branch_factor")
        )
        weighted = look_up(cells, branches, "branch_id")
    raise NotConvergedError(
        f"The demand factors did not settle in {max_passes} passes."
    )


def _lookup_by_index(values: list, index_col: str) -> Column:
    return F.lit(values)[F.col(index_col)]


def _totals(fitted: Column) -> list[Column]:
    return [
        F.sum("rows").alias("rows"),
        F.sum("units").alias("units"),
        fitted.alias("fitted"),
    ]


def _solve_products(cells: DataFrame, calendar_factor: Column) -> DataFrame:
    """Solve for the factor that makes each product's fitted units equal its actual units."""
    exposure = F.sum(F.col("rows") * F.col("branch_factor") * calendar_factor)
    factor = F.sum("units") / exposure
    totals = _totals(factor * exposure)
    return cells.groupBy("product_id").agg(factor.alias("product_factor"), *totals)


def _solve_branches(
    cells: DataFrame, products: DataFrame, calendar_factor: Column
) -> DataFrame:
    """Aggregate by branch, month and day type, and add the updated branch factor as `next_factor`."""
    joined = look_up(
        cells, products.select("product_id", "product_factor"), "product_id"
    )
    fitted = F.sum(
        F.col("rows")
        * F.col("product_factor")
        * F.col("branch_factor")
        * calendar_factor
    )
    periods = joined.groupBy("branch_id", "branch_factor", "month", "day").agg(
        *_totals(fitted)
    )
    branch_window = Window.partitionBy("branch_id")
    correction = F.sum("units").over(branch_window) / F.sum("fitted").over(
        branch_window
    )
    return periods.withColumn("next_factor", F.col("branch_factor") * correction)


def _aggregate_calendar(periods: DataFrame, calendar_factor: Column) -> np.ndarray:
    """Collect actual units, fitted units, exposure and maximum branch error by month and day type.

    Exposure is the fitted units under the updated branch factors, excluding the calendar factor.
    """
    correction = F.col("next_factor") / F.col("branch_factor")
    totals = periods.groupBy("month", "day").agg(
        F.sum("units"),
        F.sum("fitted"),
        F.sum(F.col("fitted") * correction / calendar_factor),
        F.max(F.abs(1 / correction - 1)),
    )
    matrices = np.zeros((4, len(_MONTHS), len(_DAY_TYPES)))
    for month, day, *metrics in totals.collect():
        matrices[:, month, day] = metrics
    return matrices


def _safe_divide(actual: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    return np.divide(actual, exposure, out=np.zeros_like(actual), where=actual > 0)


def _build_factor_table(
    products: DataFrame,
    periods: DataFrame,
    month_factors: np.ndarray,
    day_factors: np.ndarray,
) -> DataFrame:
    """Build a row per level with its normalised factor. Pass 0 for months or days with no sales."""
    branches = periods.select("branch_id", "branch_factor").distinct()
    branch_scale = branches.select(F.avg("branch_factor")).first()[0]
    month_scale = float(month_factors[month_factors > 0].mean())
    day_scale = float(day_factors[day_factors > 0][0])
    product_scale = 1 / (branch_scale * month_scale * day_scale)

    def aggregate_levels(
        df: DataFrame, kind: str, level: Column, factor: Column
    ) -> DataFrame:
        grouped = df.groupBy(F.lit(kind).alias("kind"), level.alias("level"))
        return grouped.agg(F.first(factor).alias("factor"), *_totals(F.sum("fitted")))

    month_factor = _lookup_by_index((month_factors / month_scale).tolist(), "month")
    day_factor = _lookup_by_index((day_factors / day_scale).tolist(), "day")
    factor_dfs = [
        aggregate_levels(
            products,
            "product",
            F.col("product_id"),
            F.col("product_factor") / product_scale,
        ),
        aggregate_levels(
            periods, "branch", F.col("branch_id"), F.col("branch_factor") / branch_scale
        ),
        aggregate_levels(
            periods, "month", _lookup_by_index(_MONTHS, "month"), month_factor
        ),
        aggregate_levels(
            periods, "day", _lookup_by_index(_DAY_TYPES, "day"), day_factor
        ),
    ]
    renames = {"rows": "row_count", "units": "actual_units", "fitted": "fitted_units"}
    return union_by_name(factor_dfs).withColumnsRenamed(renames)

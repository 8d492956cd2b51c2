"""Per-product models of demand level, trend and seasonality."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import is_weekend
from shelfcast.operators.features import SEED
from shelfcast.scaling.joins import look_up
from shelfcast.scaling.scratch import materialize

# Fitted values closer to zero than this are floating-point noise.
EPSILON = 1e-9

_SHARE_COLUMNS = [f"share_{month}" for month in range(1, 13)]


def product_demand_models(sales: DataFrame, *, min_days: int = 14) -> DataFrame:
    """Fit units = base + trend x days since the first sale + weekend lift, for every product.

    A product needs positive sales on at least `min_days` dates, including both weekdays and weekend
    days. Sales on the same date have identical features, so least squares is solved in closed form
    from daily aggregates. This limits even a best seller to one row per calendar day.
    """
    row_count = F.col("rows")
    trend = F.col("trend")
    lift = F.col("lift")
    residual = (
        F.col("units_offset")
        - trend * F.col("age_offset")
        - lift * F.col("weekend_offset")
    )
    intercept = (
        F.col("units_mean") - trend * F.col("age_mean") - lift * F.col("weekend_mean")
    )
    mse = F.sum(row_count * (F.col("variance") + residual * residual)) / F.sum(
        row_count
    )
    return (
        _with_slopes(_daily_product_stats(sales))
        .groupBy("product_id")
        .agg(
            F.sum(row_count).alias("row_count"),
            _zero_if_negligible(F.any_value(intercept)).alias("base_units"),
            _zero_if_negligible(F.any_value(trend)).alias("daily_trend"),
            _zero_if_negligible(F.any_value(lift)).alias("weekend_lift"),
            _zero_if_negligible(F.sqrt(mse)).alias("rmse"),
            ((F.count("*") >= min_days) & (F.min("weekend") < F.max("weekend"))).alias(
                "is_fit"
            ),
        )
        .filter("is_fit")
        .drop("is_fit")
    )


def product_season_clusters(
    sales: DataFrame, *, clusters: int = 6, min_rows: int = 14, seed: int = SEED
) -> DataFrame:
    """Cluster products with k-means on their share of units per calendar month, across all years.

    A product needs at least `min_rows` positive sales. `distance` is the Euclidean distance to the
    unweighted mean of its cluster.
    """
    profiles_df = materialize(_season_profiles(sales, min_rows))
    if profiles_df.isEmpty():
        clustered_df = profiles_df.withColumn("cluster", F.lit(0))
    else:
        features_df = VectorAssembler(
            inputCols=_SHARE_COLUMNS, outputCol="features"
        ).transform(profiles_df)
        k_means = KMeans(
            k=clusters, seed=seed, maxIter=200, tol=1e-6, predictionCol="cluster"
        )
        clustered_df = k_means.fit(features_df).transform(features_df)
    centroids_df = clustered_df.groupBy("cluster").agg(
        *[F.avg(c).alias(f"mean_{c}") for c in _SHARE_COLUMNS]
    )
    distance = F.sqrt(
        sum(F.pow(F.col(c) - F.col(f"mean_{c}"), 2) for c in _SHARE_COLUMNS)
    )
    return look_up(clustered_df, materialize(centroids_df), "cluster").select(
        "product_id", "total_units", "peak_month", "cluster", distance.alias("distance")
    )


def _daily_product_stats(sales: DataFrame) -> DataFrame:
    first_sale_date = F.min("sale_date").over(Window.partitionBy("product_id"))
    return (
        sales.filter(F.col("units_sold") > 0)
        .groupBy("product_id", "sale_date")
        .agg(
            F.count("*").alias("rows"),
            F.avg("units_sold").alias("units"),
            F.var_pop("units_sold").alias("variance"),
        )
        .withColumn("age", F.datediff("sale_date", first_sale_date))
        .withColumn("weekend", is_weekend("sale_date").cast("int"))
    )


def _with_slopes(daily_stats: DataFrame) -> DataFrame:
    """Mean-centre each product's daily stats and solve for `trend` and `lift` by Cramer's rule."""

    def weighted_sum(value: Column | int) -> Column:
        return F.sum(F.col("rows") * value).over(Window.partitionBy("product_id"))

    names = ("age", "weekend", "units")
    means = {
        f"{name}_mean": weighted_sum(F.col(name)) / weighted_sum(1) for name in names
    }
    offsets = {f"{name}_offset": F.col(name) - F.col(f"{name}_mean") for name in names}
    age, weekend, units = map(F.col, offsets)
    cross_products = {
        "age_age": weighted_sum(age * age),
        "age_weekend": weighted_sum(age * weekend),
        "weekend_weekend": weighted_sum(weekend * weekend),
        "age_units": weighted_sum(age * units),
        "weekend_units": weighted_sum(weekend * units),
    }
    aa, aw, ww, au, wu = map(F.col, cross_products)
    slopes = {
        "trend": F.try_divide(ww * au - aw * wu, aa * ww - aw * aw),
        "lift": F.try_divide(aa * wu - aw * au, aa * ww - aw * aw),
    }
    return (
        daily_stats.withColumns(means)
        .withColumns(offsets)
        .withColumns(cross_products)
        .withColumns(slopes)
    )


def _season_profiles(sales: DataFrame, min_rows: int) -> DataFrame:
    month, units = F.col("month"), F.col("units_sold")
    monthly_units = [
        F.sum(F.when(month == month_number, units).otherwise(0))
        for month_number in range(1, 13)
    ]
    return (
        sales.filter(units > 0)
        .withColumn("month", F.month("sale_date"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("rows"),
            F.sum(units).alias("total_units"),
            F.array(*monthly_units).alias("monthly"),
        )
        .filter(F.col("rows") >= min_rows)
        .select(
            "product_id",
            "total_units",
            F.array_position("monthly", F.array_max("monthly"))
            .cast("int")
            .alias("peak_month"),
            *[
                (F.get("monthly", i) / F.col("total_units")).alias(c)
                for i, c in enumerate(_SHARE_COLUMNS)
            ],
        )
        .sortWithinPartitions("product_id")
    )


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)

"""Feature engineering queries for the demand models."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import features
from shelfcast.queries.sql_parts import SERIES_WINDOW
from shelfcast.sources.inputs import read_sales


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five calendar features for each sale."""
    sales_with_calendar = features.with_calendar_features(read_sales(spark, data_dir))
    return sales_with_calendar.select("id", *features.CALENDAR_FEATURES)


_CALENDAR = """
    (isodow(sale_date) - 1)::INT AS day_of_week, month(sale_date)::INT AS month,
    day(sale_date)::INT AS day_of_month, weekofyear(sale_date)::INT AS week_number,
    (isodow(sale_date) > 5)::INT AS is_weekend
"""
CALENDAR_FEATURES_SQL = f"SELECT id, {_CALENDAR} FROM branch_sales"


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer label encodings for branches and categories."""
    return features.build_label_codes(read_sales(spark, data_dir))


LABEL_ENCODE_SQL = """
    SELECT 'branch_id' AS column_name, branch_id AS label,
           (dense_rank() OVER (ORDER BY branch_id) - 1)::INT AS code
    FROM branch_sales
    UNION
    SELECT 'category', category, (dense_rank() OVER (ORDER BY category) - 1)::INT FROM branch_sales
"""


def _history_sql(offset: int) -> str:
    window_7 = (
        f"{SERIES_WINDOW} ROWS BETWEEN {offset + 6} PRECEDING AND {offset} PRECEDING"
    )
    window_14 = (
        f"{SERIES_WINDOW} ROWS BETWEEN {offset + 13} PRECEDING AND {offset} PRECEDING"
    )
    return f"""
        SELECT id, {_CALENDAR},
               (dense_rank() OVER (ORDER BY branch_id) - 1)::INT AS branch_encoded,
               (dense_rank() OVER (ORDER BY category) - 1)::INT AS category_encoded,
               lag(units_sold, 7) OVER ({SERIES_WINDOW}) AS lag_7_units,
               lag(units_sold, 14) OVER ({SERIES_WINDOW}) AS lag_14_units,
               avg(units_sold) OVER ({window_7}) AS rolling_7_mean,
               avg(units_sold) OVER ({window_14}) AS rolling_14_mean,
               coalesce(stddev_samp(units_sold) OVER ({window_7}), 0) AS rolling_7_std, units_sold
        FROM branch_sales
    """


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold lagged by 7 and 14 rows within each sale's series."""
    history = features.with_history_features(read_sales(spark, data_dir))
    return history.select("id", "lag_7_units", "lag_14_units")


LAG_FEATURES_SQL = f"SELECT id, lag_7_units, lag_14_units FROM ({_history_sql(0)})"


def rolling_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7-row and 14-row rolling means of units sold within each sale's series."""
    history = features.with_history_features(read_sales(spark, data_dir))
    return history.select("id", "rolling_7_mean", "rolling_14_mean")


ROLLING_MEAN_FEATURES_SQL = (
    f"SELECT id, rolling_7_mean, rolling_14_mean FROM ({_history_sql(0)})"
)


def rolling_std_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7-row rolling standard deviation of units sold within each sale's series."""
    return features.with_history_features(read_sales(spark, data_dir)).select(
        "id", "rolling_7_std"
    )


ROLLING_STD_FEATURE_SQL = f"SELECT id, rolling_7_std FROM ({_history_sql(0)})"


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 12 features and the target for each sale that has enough history."""
    return features.feature_matrix(read_sales(spark, data_dir))


FEATURE_MATRIX_SQL = (
    f"{_history_sql(0)} QUALIFY row_number() OVER ({SERIES_WINDOW}) > 14"
)


def past_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature matrix using only earlier sales as history, to avoid target leakage."""
    return features.feature_matrix(read_sales(spark, data_dir), include_current=False)


PAST_ONLY_FEATURES_SQL = (
    f"{_history_sql(1)} QUALIFY row_number() OVER ({SERIES_WINDOW}) > 14"
)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each model row to the training or test set in an 80/20 split."""
    return features.train_test_split(read_sales(spark, data_dir))


TRAIN_TEST_SPLIT_SQL = f"""
    SELECT id, if(('0x' || left(md5('42:' || id), 8))::BIGINT % 100 < 20, 'test', 'train') AS split
    FROM branch_sales QUALIFY row_number() OVER ({SERIES_WINDOW}) > 14
"""

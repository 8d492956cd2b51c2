"""Demand model features: five calendar, two label-encoded and five history features.

Lags and rolling windows count rows within a series, not days: days without sales are not filled
in, and a day can have several rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import is_weekend
from shelfcast.functions.statistics import row_mean, row_stddev
from shelfcast.scaling.joins import look_up
from shelfcast.scaling.ordered_groups import OrderedGroups
from shelfcast.scaling.scratch import materialize
from shelfcast.schemas import SERIES_KEYS, SERIES_ORDER

# The model inputs in feature vector order, and the target.
CALENDAR_FEATURES = (
    "day_of_week",
    "month",
    "day_of_month",
    "week_number",
    "is_weekend",
)
LABEL_FEATURES = {"branch_id": "branch_encoded", "category": "category_encoded"}
HISTORY_FEATURES = (
    "lag_7_units",
    "lag_14_units",
    "rolling_7_mean",
    "rolling_14_mean",
    "rolling_7_std",
)
FEATURES = (*CALENDAR_FEATURES, *LABEL_FEATURES.values(), *HISTORY_FEATURES)
TARGET = "units_sold"

# Number of preceding rows required for all history features to be defined.
HISTORY_ROWS = 14

SEED = 42
TEST_PERCENT = 20


def with_calendar_features(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Add the calendar features derived from `date_col`."""
    return df.withColumns(build_calendar_features(F.col(date_col)))


def build_calendar_features(date_col: Column) -> dict[str, Column]:
    """Return calendar feature expressions by name. Monday is 0, and weeks are ISO weeks."""
    return {
        "day_of_week": F.weekday(date_col),
        "month": F.month(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "week_number": F.weekofyear(date_col),
        "is_weekend": is_weekend(date_col).cast("int"),
    }


def build_label_codes(sales: DataFrame) -> DataFrame:
    """Assign zero-based codes to branches and to categories, each in code point order.

    Uses a lookup table because `StringIndexer` sorts by UTF-16 code unit and marks its output as
    categorical, whereas the models treat the codes as numeric.
    """
    label_window = Window.partitionBy("column_name").orderBy("label")
    return (
        sales.select(*LABEL_FEATURES)
        .distinct()
        .unpivot([], list(LABEL_FEATURES), "column_name", "label")
        .distinct()
        .withColumn("code", F.row_number().over(label_window) - 1)
    )


def with_encoded_labels(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add label-encoded features using `build_label_codes` output. Unseen labels map to null."""
    for name, feature in LABEL_FEATURES.items():
        column_codes = codes.filter(F.col("column_name") == name).select(
            "label", "code"
        )
        df = look_up(df.drop(feature), column_codes.toDF(name, feature), name)
    return df


def with_history_features(
    sales: DataFrame, *extra_cols: str, include_current: bool = True
) -> DataFrame:
    """Return each sale's id, labels, date, units and `extra_cols` with its history features.

    Lags are null at the start of a series. By default the rolling features include the current row
    and leak the target, which is fine for descriptive analysis but inflates model scores. Use
    `include_current=False` for forecasting.
    """
    df = sales.select("id", *SERIES_KEYS, "category", "sale_date", TARGET, *extra_cols)
    lagged, lags = OrderedGroups(df, SERIES_KEYS, SERIES_ORDER).with_lags(
        TARGET, HISTORY_ROWS
    )
    history_features = build_history_features(
        lags, F.col(TARGET) if include_current else None
    )
    return lagged.withColumns(history_features).select(*df.columns, *history_features)


def build_model_rows(
    sales: DataFrame, *extra_cols: str, include_current: bool = True
) -> DataFrame:
    """Apply `with_history_features` and drop the 14 warm-up rows at the start of each series."""
    df = with_history_features(sales, *extra_cols, include_current=include_current)
    return df.filter(F.col("lag_14_units").isNotNull())


def with_all_features(
    df: DataFrame, codes: DataFrame, date_col: str = "sale_date"
) -> DataFrame:
    """Add label-encoded and calendar features to rows with labels, a date and history features."""
    return with_calendar_features(with_encoded_labels(df, codes), date_col)


def feature_matrix(sales: DataFrame, *, include_current: bool = True) -> DataFrame:
    """Return the id, all twelve features and the target for each row of `build_model_rows`."""
    df = build_model_rows(sales, include_current=include_current)
    return with_all_features(df, materialize(build_label_codes(sales))).select(
        "id", *FEATURES, TARGET
    )


def split_bucket(seed: int = SEED) -> Column:
    """Hash `seed` and the row's id into a deterministic bucket from 0 to 99."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def is_held_out(test_from: date | None = None) -> Column:
    """Flag test rows: those on or after `test_from` if given, otherwise a stable ~20% of ids."""
    return (
        F.col("sale_date") >= test_from if test_from else split_bucket() < TEST_PERCENT
    )


def train_test_split(sales: DataFrame, *, test_from: date | None = None) -> DataFrame:
    """Assign each row of `build_model_rows` to the 'train' or 'test' split."""
    split = F.when(is_held_out(test_from), "test").otherwise("train")
    return build_model_rows(sales).select("id", split.alias("split"))


def get_recent_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """Collect up to 14 latest rows per series into `recent`: date, id and `columns`, oldest first.

    Spark applies the limit per task before the shuffle, so a long series is never shuffled in full.
    """
    recency_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        *map(F.desc, SERIES_ORDER)
    )
    return (
        sales.withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= HISTORY_ROWS)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct(*SERIES_ORDER, *columns))).alias(
                "recent"
            )
        )
    )


def build_next_sale_features(units: Column) -> dict[str, Column]:
    """Build the next sale's history features from an array of past `units`, oldest first."""
    lag_offsets = range(1, HISTORY_ROWS + 1)
    return build_history_features(
        [F.try_element_at(units, F.lit(-offset)) for offset in lag_offsets]
    )


def build_history_features(
    lags: list[Column], current: Column | None = None
) -> dict[str, Column]:
    """Return history feature expressions by name, given lags 1 to 14 of units (null if missing).

    The rolling features use the available rows, starting with `current` if it is given.
    Training, forecasting and streaming all share this definition.
    """
    recent_units = lags if current is None else [current, *lags]
    return {
        "lag_7_units": lags[6],
        "lag_14_units": lags[13],
        "rolling_7_mean": row_mean(recent_units[:7]),
        "rolling_14_mean": row_mean(recent_units[:14]),
        "rolling_7_std": F.coalesce(row_stddev(recent_units[:7]), F.lit(0.0)),
    }

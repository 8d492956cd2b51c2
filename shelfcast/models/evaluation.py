"""Evaluate the demand models on held-out sales, in monthly backtests, and per category."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import NotEnoughDataError
from shelfcast.functions.dates import month_start, week_start
from shelfcast.functions.rounding import clip_at_zero
from shelfcast.functions.statistics import r_squared, rmse
from shelfcast.models.demand import (
    FOREST,
    LINEAR,
    PREDICTION_COLUMNS,
    STANDARD_FOREST,
    DemandModels,
    ForestSettings,
    TrainingData,
    fit_forest,
    fit_linear,
)
from shelfcast.operators import features
from shelfcast.operators.features import TARGET, TEST_PERCENT
from shelfcast.scaling.frames import create_small_df
from shelfcast.scaling.joins import look_up
from shelfcast.scaling.ordered_groups import OrderedGroups
from shelfcast.scaling.scratch import materialize
from shelfcast.session import run_concurrently

CALIBRATION_PERCENT = 20

# Each fit materializes its own training set, so lower concurrency uses less cluster disk.
CONCURRENT_FITS = 3


def actual_vs_predicted(models: DemandModels, rows: DataFrame) -> DataFrame:
    """Return each row's id and `actual` units with every model's prediction."""
    scored = models.predict(rows)
    prediction_cols = [
        name for name in PREDICTION_COLUMNS.values() if name in scored.columns
    ]
    return scored.select("id", F.col(TARGET).alias("actual"), *prediction_cols)


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Compute R-squared and RMSE for each model in `actual_vs_predicted`, in a single pass."""
    actual = F.col("actual")
    metrics = [
        F.struct(
            F.lit(name).alias("model"),
            F.count("*").alias("test_rows"),
            r_squared(actual, F.col(column)).alias("r2"),
            rmse(actual, F.col(column)).alias("rmse"),
        )
        for name, column in PREDICTION_COLUMNS.items()
        if column in predictions.columns
    ]
    return predictions.select(F.array(*metrics).alias("scores")).select(
        F.inline("scores")
    )


def model_comparison(metrics: DataFrame) -> DataFrame:
    """Add R-squared as a percentage to `regression_metrics` and flag the best model.

    Ties go to the linear model.
    """
    rank_window = Window.orderBy(F.desc("r2"), F.col("model") != LINEAR)
    return metrics.withColumns(
        {
            "accuracy_pct": F.col("r2") * 100,
            "is_best": F.row_number().over(rank_window) == 1,
        }
    )


def baseline_metrics(sales: DataFrame) -> DataFrame:
    """Compute R-squared and RMSE of the seven-row rolling mean baseline per branch and category."""
    actual = F.col(TARGET)
    predicted = clip_at_zero("rolling_7_mean")
    return (
        features.build_model_rows(sales)
        .groupBy("branch_id", "category")
        .agg(
            F.count("*").alias("scored_rows"),
            r_squared(actual, predicted).alias("r2"),
            rmse(actual, predicted).alias("rmse"),
        )
    )


def compare_predictions(
    before: DemandModels, after: DemandModels, rows: DataFrame
) -> DataFrame:
    """Return two model versions' predictions side by side, each using its own label encoding."""
    versions = {"before": before, "after": after}
    encoded_cols = features.LABEL_FEATURES.values()
    # Run all joins first, since Spark eliminates the sort in `predict` if a join follows it.
    for suffix, models in versions.items():
        label_renames = {name: f"{name}_{suffix}" for name in encoded_cols}
        rows = features.with_encoded_labels(rows, models.codes).withColumnsRenamed(
            label_renames
        )
    for suffix, models in versions.items():
        model_input = rows.withColumnsRenamed(
            {f"{name}_{suffix}": name for name in encoded_cols}
        )
        renames = {
            name: name.replace("predicted", suffix)
            for name in PREDICTION_COLUMNS.values()
        }
        rows = (
            models.predict(model_input).withColumnsRenamed(renames).drop(*encoded_cols)
        )
    return rows.select("id", "lr_before", "lr_after", "rf_before", "rf_after")


def weekly_errors(models: DemandModels, rows: DataFrame) -> DataFrame:
    """Compute actual units, predicted units and both models' RMSE per week and category.

    `rows` comes from `build_model_rows`. Labels are encoded with the training codes. Rows with
    unseen labels are counted but excluded from the metrics.
    """
    has_codes = (
        F.col("branch_encoded").isNotNull() & F.col("category_encoded").isNotNull()
    )
    encoded = features.with_all_features(rows, models.codes).withColumn(
        "is_known", has_codes
    )
    # Score unseen labels as code 0 to keep this to a single pass.
    scored = models.predict(encoded.fillna(0, list(features.LABEL_FEATURES.values())))
    is_known = F.col("is_known")
    unit_cols = (TARGET, *PREDICTION_COLUMNS.values())
    actual, lr_predicted, rf_predicted = (
        F.when(is_known, F.col(name)) for name in unit_cols
    )
    return scored.groupBy(week_start("sale_date").alias("week_start"), "category").agg(
        F.count_if(is_known).alias("scored_rows"),
        F.count_if(~is_known).alias("unscored_rows"),
        F.sum(actual).alias("actual_units"),
        F.sum(lr_predicted).alias("lr_units"),
        F.sum(rf_predicted).alias("rf_units"),
        rmse(actual, lr_predicted).alias("lr_rmse"),
        rmse(actual, rf_predicted).alias("rf_rmse"),
    )


def backtest_models(
    sales: DataFrame,
    *,
    months: int = 3,
    forest: ForestSettings = STANDARD_FOREST,
    concurrent_fits: int = CONCURRENT_FITS,
) -> DataFrame:
    """Run an expanding-window backtest and return the RMSE for each of the last `months` months.

    Features use earlier sales only. A month with no earlier data is skipped.
    """
    data = TrainingData.derive(sales, include_current=False).checkpointed()
    month = month_start("sale_date").alias("month_start")
    actual = F.col(TARGET)
    latest = (
        data.rows.select(month)
        .distinct()
        .orderBy(F.desc("month_start"))
        .take(months + 1)
    )

    def evaluate_fold(test_month: date) -> tuple:
        train = data.rows.filter(month < test_month)
        models = DemandModels.fit(train, data.codes, forest)
        metrics = models.predict(data.rows.filter(month == test_month)).select(
            F.count("*"),
            rmse(actual, clip_at_zero("rolling_7_mean")),
            *[rmse(actual, F.col(column)) for column in PREDICTION_COLUMNS.values()],
        )
        return test_month, models.linear.train_rows, *metrics.first()

    folds = [partial(evaluate_fold, row.month_start) for row in reversed(latest[:-1])]
    results = run_concurrently(sales.sparkSession, folds, at_once=concurrent_fits)
    schema = """
        month_start date, train_rows bigint, test_rows bigint, baseline_rmse double,
        lr_rmse double, rf_rmse double
    """
    return create_small_df(sales.sparkSession, results, schema)


def tune_forest(
    sales: DataFrame,
    *,
    depths: Sequence[int] = (4, 7, 10),
    validation_days: int = 28,
    forest: ForestSettings = STANDARD_FOREST,
    concurrent_fits: int = CONCURRENT_FITS,
) -> tuple[DataFrame, DemandModels]:
    """Evaluate each depth on the last `validation_days`, and return the trials and the best forest.

    Features use earlier sales only. Ties go to the smaller depth. `mean_rmse` is the baseline error
    of always predicting the training mean.
    """
    data = TrainingData.derive(sales, include_current=False).checkpointed()
    last_day = sales.select(F.max("sale_date")).first()[0]
    is_validation = F.datediff(F.lit(last_day), "sale_date") < validation_days
    train = data.rows.filter(~is_validation)
    validation = data.rows.filter(is_validation)
    actual = F.col(TARGET)
    predicted = F.col(PREDICTION_COLUMNS[FOREST])
    train_rows, mean = train.select(F.count("*"), F.avg(actual)).first()
    validation_rows, mean_rmse = validation.select(
        F.count("*"), rmse(actual, F.lit(mean))
    ).first()
    if not validation_rows:
        raise NotEnoughDataError(
            f"No rows to validate on in the last {validation_days} days."
        )

    def run_trial(depth: int) -> tuple[float, int, DemandModels]:
        settings = replace(forest, max_depth=depth)
        models = DemandModels(
            data.codes, forest=fit_forest(train, settings), settings=settings
        )
        return (
            models.predict(validation).select(rmse(actual, predicted)).first()[0],
            depth,
            models,
        )

    trial_tasks = [partial(run_trial, depth) for depth in depths]
    results = run_concurrently(sales.sparkSession, trial_tasks, at_once=concurrent_fits)
    _, best_depth, best_models = min(results, key=lambda result: result[:2])
    trials = [
        (depth, train_rows, validation_rows, mean_rmse, trial_rmse, depth == best_depth)
        for trial_rmse, depth, _ in results
    ]
    schema = """
        max_depth int, train_rows bigint, validation_rows bigint, mean_rmse double, rmse double,
        is_best boolean
    """
    return create_small_df(sales.sparkSession, trials, schema), best_models


def forecast_error_bands(sales: DataFrame, *, percent: int = 95) -> DataFrame:
    """Compute the linear model's `percent`% prediction interval and its coverage per category.

    Uses split conformal prediction: the model is fitted, the interval calibrated and its coverage
    measured on three disjoint sets of sales.
    """
    data = TrainingData.derive(sales, include_current=False).checkpointed()
    is_eval = features.split_bucket() < TEST_PERCENT + CALIBRATION_PERCENT
    models = DemandModels(data.codes, linear=fit_linear(data.rows.filter(~is_eval)))
    error = F.abs(F.col(TARGET) - F.col(PREDICTION_COLUMNS[LINEAR])).alias("error")
    is_test = F.col("held_out").alias("is_test")
    errors = materialize(
        models.predict(data.rows.filter(is_eval)).select(
            "id", "category", error, is_test
        )
    )
    bands = materialize(_error_bands(errors.filter(~F.col("is_test")), percent))
    coverage = (
        look_up(errors.filter("is_test"), bands, "category")
        .groupBy("category")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg((F.col("error") <= F.col("half_width")).cast("int")).alias(
                "coverage"
            ),
        )
    )
    return (
        bands.join(coverage, "category", "left")
        .fillna(0, ["test_rows"])
        .select("category", "calibration_rows", "test_rows", "half_width", "coverage")
    )


def _error_bands(errors: DataFrame, percent: int) -> DataFrame:
    """Compute each category's exact error percentile without shuffling it into one partition."""
    ranked = OrderedGroups(errors, ["category"], ["error", "id"]).with_row_number(
        "rank"
    )
    counts = materialize(
        errors.groupBy("category").agg(F.count("*").alias("calibration_rows"))
    )
    target_rank = F.ceil(
        F.col("calibration_rows").cast("decimal(19,0)") * percent / 100
    )
    return (
        look_up(ranked, counts, "category")
        .filter(F.col("rank") == target_rank)
        .select("category", "calibration_rows", F.col("error").alias("half_width"))
    )

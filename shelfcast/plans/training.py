"""Jobs to train, save and run inference with the demand models."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError
from shelfcast.models import demand, evaluation, scenarios
from shelfcast.models.demand import (
    STANDARD_FOREST,
    DemandModels,
    ForestSettings,
    TrainingData,
)
from shelfcast.operators import features
from shelfcast.sources.publishing import republishing
from shelfcast.sources.warehouse import Warehouse


def save_demand_models(
    warehouse: Warehouse,
    sales: DataFrame,
    forest: ForestSettings = STANDARD_FOREST,
    *,
    keep_test_rows: bool = True,
) -> tuple[DemandModels, TrainingData]:
    """Fit both models on the training set and overwrite the saved models.

    If `keep_test_rows` is false, only the data needed for fitting is checkpointed and returned.
    """
    version = warehouse.sales.version()
    data = TrainingData.derive(sales)
    data = (data if keep_test_rows else data.for_fitting()).checkpointed()
    models = replace(
        DemandModels.fit(data.train, data.codes, forest), sales_version=version
    )
    models.save(warehouse.demand_models_path)
    return models, data


@republishing
def train_demand_models(
    warehouse: Warehouse, sales: DataFrame, forest: ForestSettings = STANDARD_FOREST
) -> None:
    """Run `save_demand_models`, then evaluate the models on the test set.

    Writes the `feature_importance`, `actual_vs_predicted` and `model_comparison` reports.
    """
    models, data = save_demand_models(warehouse, sales, forest)
    warehouse.replace_reports(
        feature_importance=demand.feature_importance(warehouse.spark, models.forest),
        actual_vs_predicted=evaluation.actual_vs_predicted(models, data.test),
    )
    metrics = evaluation.regression_metrics(
        warehouse.report("actual_vs_predicted").read()
    )
    train_rows = F.lit(models.linear.train_rows).cast("bigint").alias("train_rows")
    summary = metrics.select("model", train_rows, "test_rows", "r2", "rmse")
    warehouse.report("model_comparison").replace(evaluation.model_comparison(summary))


@republishing
def monitor_demand_models(warehouse: Warehouse) -> None:
    """Score sales loaded since the saved models were trained, to show when retraining is due.

    Writes their `weekly_errors` to the `model_monitoring` report. Older sales are used only to
    compute history features.
    """
    models = DemandModels.load(warehouse.spark, warehouse.demand_models_path)
    if not (models.linear and models.forest):
        raise MissingInputError(
            f"{warehouse.demand_models_path} lacks one of the two models."
        )
    model_rows = features.build_model_rows(warehouse.sales.read(), "first_version")
    new_rows = model_rows.filter(F.col("first_version") > models.sales_version)
    warehouse.report("model_monitoring").replace(
        evaluation.weekly_errors(models, new_rows)
    )


@republishing
def tune_forest(
    warehouse: Warehouse,
    sales: DataFrame,
    forest: ForestSettings = STANDARD_FOREST,
    *,
    concurrent_fits: int = evaluation.CONCURRENT_FITS,
) -> None:
    """Tune the random forest's depth, save the best model and write the `forest_trials` report."""
    trials, best = evaluation.tune_forest(
        sales, forest=forest, concurrent_fits=concurrent_fits
    )
    best.save(warehouse.tuned_forest_path)
    warehouse.report("forest_trials").replace(trials.coalesce(1))


def score_scenarios(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Score the what-if scenarios in `requests` with the warehouse's saved models."""
    models = DemandModels.load(warehouse.spark, warehouse.demand_models_path)
    return scenarios.score_scenarios(models, requests)

"""Demand model training, evaluation and scoring. Each query trains its models from scratch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_start
from shelfcast.models import demand, evaluation, factors, forecast, products
from shelfcast.models.demand import DemandModels, TrainingData
from shelfcast.operators.totals import latest_sale_date
from shelfcast.plans import ingest, training
from shelfcast.queries.features import FEATURE_MATRIX_SQL
from shelfcast.sources.inputs import read_sales, read_table
from shelfcast.sources.warehouse import Warehouse


def train_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models, then compare them on the test set."""
    warehouse = Warehouse.scratch(spark)
    training.train_demand_models(warehouse, read_sales(spark, data_dir))
    return warehouse.report("model_comparison").read()


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear regression model and return its coefficients."""
    data = TrainingData.derive(read_sales(spark, data_dir))
    return demand.fit_linear(data.train).terms(spark)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest and return its predictions on the test set."""
    data = TrainingData.derive(read_sales(spark, data_dir)).checkpointed()
    models = DemandModels(data.codes, forest=demand.fit_forest(data.train))
    return evaluation.actual_vs_predicted(models, data.test)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest and return its feature importances."""
    data = TrainingData.derive(read_sales(spark, data_dir)).checkpointed()
    return demand.feature_importance(spark, demand.fit_forest(data.train))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual units sold and both models' predictions for each test row."""
    data = TrainingData.derive(read_sales(spark, data_dir)).checkpointed()
    return evaluation.actual_vs_predicted(
        DemandModels.fit(data.train, data.codes), data.test
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared and RMSE for both models on the test set."""
    return evaluation.regression_metrics(actual_vs_predicted(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models on the test set without saving either."""
    return evaluation.model_comparison(regression_metrics(spark, data_dir))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions for the latest month before and after a model save/load round trip."""
    warehouse = Warehouse.scratch(spark)
    sales = read_sales(spark, data_dir)
    fitted_models, data = training.save_demand_models(warehouse, sales)
    loaded_models = DemandModels.load(spark, warehouse.demand_models_path)
    latest_month_rows = data.rows.filter(
        F.col("sale_date") >= month_start(latest_sale_date(sales))
    )
    return evaluation.compare_predictions(
        fitted_models, loaded_models, latest_month_rows
    )


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict units for each what-if scenario using saved and reloaded models."""
    warehouse = Warehouse.scratch(spark)
    scenarios = read_table(spark, data_dir, "scenarios")
    training.save_demand_models(
        warehouse, read_sales(spark, data_dir), keep_test_rows=False
    )
    return training.score_scenarios(warehouse, scenarios)


def monitor_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved models' errors per week and category on feed sales added after training."""
    warehouse = Warehouse.scratch(spark)
    sales = read_sales(spark, data_dir)
    ingest.load_sales(warehouse, sales)
    training.save_demand_models(warehouse, sales, keep_test_rows=False)
    ingest.merge_feed(warehouse, read_table(spark, data_dir, "branch_feed"))
    training.monitor_demand_models(warehouse)
    return warehouse.report("model_monitoring").read()


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seven-row rolling mean baseline per branch and category."""
    return evaluation.baseline_metrics(read_sales(spark, data_dir))


BASELINE_METRICS_SQL = f"""
    SELECT branch_id, category, n AS scored_rows,
           CASE WHEN n < 2 THEN NULL WHEN sst > 0 THEN 1 - sse / sst ELSE (sse = 0)::INT END AS r2,
           sqrt(sse / n) AS rmse
    FROM (
        SELECT branch_id, category, count(*) AS n, count(*) * var_pop(f.units_sold) AS sst,
               sum(pow(f.units_sold - greatest(rolling_7_mean, 0), 2)) AS sse
        FROM ({FEATURE_MATRIX_SQL}) f JOIN branch_sales USING (id) GROUP BY 1, 2
    )
"""


def backtest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both models and the baseline out of sample on each of the last three months."""
    return evaluation.backtest_models(read_sales(spark, data_dir))


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three random forest depths on the last four weeks and save the best model."""
    warehouse = Warehouse.scratch(spark)
    training.tune_forest(warehouse, read_sales(spark, data_dir))
    return warehouse.report("forest_trials").read()


def forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the linear model's 95% prediction interval per category and measure coverage."""
    return evaluation.forecast_error_bands(read_sales(spark, data_dir))


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per branch and product for the next seven days."""
    return forecast.daily_forecasts(
        forecast.demand_outlook(read_sales(spark, data_dir))
    )


def forecast_stock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the stockout day within the next week for each branch and product."""
    return forecast.forecast_stock_risk(
        forecast.demand_outlook(read_sales(spark, data_dir))
    )


def fit_demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the product, branch, month and weekend planning factors from sales history."""
    return factors.fit_demand_factors(read_sales(spark, data_dir))


def product_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the demand level, daily trend and weekend lift for each product."""
    return products.product_demand_models(read_sales(spark, data_dir))


def product_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into six clusters by monthly sales seasonality."""
    return products.product_season_clusters(read_sales(spark, data_dir))

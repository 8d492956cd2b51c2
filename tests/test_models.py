"""Test the demand models against NumPy and Python reference implementations and on held-out sales."""

import statistics
from datetime import date, timedelta
from itertools import accumulate
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError, NotEnoughDataError
from shelfcast.models import demand, evaluation, forecast
from shelfcast.models.demand import (
    FOREST,
    LINEAR,
    DemandModels,
    ForestSettings,
    TrainingData,
)
from shelfcast.models.linear import LinearModel
from shelfcast.operators import features
from shelfcast.operators.features import FEATURES
from shelfcast.plans import ingest, training
from shelfcast.queries import models as queries
from shelfcast.queries.features import (
    FEATURE_MATRIX_SQL,
    LABEL_ENCODE_SQL,
    PAST_ONLY_FEATURES_SQL,
)
from shelfcast.scaling.frames import create_small_df
from shelfcast.sources.inputs import read_sales, read_table, stream_table
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.scoring import answer_scenarios
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_feed_record,
    run_sql,
    make_sale,
    stop_after_commit,
    values,
    write_part,
)

# For tests of the pipeline around the forest. Accuracy is tested with the default settings.
SMALL_FOREST = ForestSettings(trees=8, max_depth=5)


def load_training_data(data_dir, feature_sql):
    sql = f"""
        SELECT f.*, category, sale_date, ('0x' || left(md5('42:' || id), 8))::BIGINT % 100 AS bucket
        FROM ({feature_sql}) f JOIN branch_sales USING (id) ORDER BY id
    """
    return run_sql(data_dir, sql).to_pandas()


def build_design_matrix(pdf):
    return np.column_stack([np.ones(len(pdf)), pdf[list(FEATURES)].to_numpy(float)])


def fit_least_squares(pdf):
    return np.linalg.lstsq(build_design_matrix(pdf), pdf.units_sold.to_numpy(float))[0]


def predicted(weights, pdf):
    return np.maximum(build_design_matrix(pdf) @ weights, 0)


def rmse(actual, prediction):
    return np.sqrt(np.mean((actual - prediction) ** 2))


def build_feature_vector(day, label_codes, branch, category, *history_features):
    calendar_features = (
        day.weekday(),
        day.month,
        day.day,
        day.isocalendar().week,
        day.weekday() > 4,
    )
    return [
        1,
        *calendar_features,
        label_codes["branch_id", branch],
        label_codes["category", category],
        *history_features,
    ]


def load_label_codes(data_dir):
    rows = run_sql(data_dir, LABEL_ENCODE_SQL).to_pylist()
    return {(row["column_name"], row["label"]): row["code"] for row in rows}


@pytest.fixture(scope="module")
def trained(spark, awkward_dir, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("trained"))
    sales_df = read_sales(spark, awkward_dir)
    return warehouse, *training.save_demand_models(warehouse, sales_df, SMALL_FOREST)


def test_history_features_use_row_based_windows(spark):
    rows = [
        make_sale(n, date(2024, 1, 1) + timedelta(2 * n), units=n) for n in range(1, 17)
    ]
    sales_df = make_input_df(spark, "branch_sales", rows)
    expected_std = pytest.approx(2.160247)
    with_current_df = features.build_model_rows(sales_df).orderBy("id")
    past_only_df = features.build_model_rows(sales_df, include_current=False).orderBy(
        "id"
    )
    feature_cols = features.HISTORY_FEATURES
    assert values(with_current_df, *feature_cols) == [
        (8, 1, 12.0, 8.5, expected_std),
        (9, 2, 13.0, 9.5, expected_std),
    ]
    assert values(past_only_df, *feature_cols) == [
        (8, 1, 11.0, 7.5, expected_std),
        (9, 2, 12.0, 8.5, expected_std),
    ]


def test_train_test_split_by_cutoff_date(spark):
    sales_df = make_input_df(
        spark, "branch_sales", [make_sale(n, date(2024, 1, n)) for n in range(1, 18)]
    )
    split_df = features.train_test_split(sales_df, test_from=date(2024, 1, 16))
    assert sorted(values(split_df)) == [(15, "train"), (16, "test"), (17, "test")]


def test_linear_coefficients_match_numpy(spark, data_dir):
    train_pdf = load_training_data(data_dir, FEATURE_MATRIX_SQL).query("bucket >= 20")
    assert values(queries.linear_regression(spark, data_dir)) == [
        (term, pytest.approx(weight, rel=1e-8), len(train_pdf))
        for term, weight in zip(["intercept", *FEATURES], fit_least_squares(train_pdf))
    ]


def test_linear_fit_is_numerically_stable_with_extreme_outlier(
    spark, sample_dir, tmp_path
):
    units_expr = "if(id = 200, 999999999, units_sold)"
    outlier_sql = f"SELECT * REPLACE ({units_expr} AS units_sold) FROM branch_sales"
    rows = [tuple(row.values()) for row in run_sql(sample_dir, outlier_sql).to_pylist()]
    write_part(tmp_path, "branch_sales", rows)
    train_df = TrainingData.derive(read_sales(spark, tmp_path)).checkpointed().train
    weights = values(demand.fit_linear(train_df).terms(spark), "coefficient")
    train_pdf = train_df.toArrow().to_pandas()
    assert train_pdf.lag_7_units.max() > 10**8 or train_pdf.rolling_7_mean.max() > 10**8
    assert weights == pytest.approx(fit_least_squares(train_pdf), rel=1e-5, abs=1e-6)


@pytest.mark.parametrize("count", [1, 2, 50])
def test_linear_fit_matches_least_squares_with_collinear_and_constant_features(
    spark, count
):
    a, b, noise = np.random.default_rng(0).normal(size=(3, count))
    feature_matrix = np.column_stack(
        [a, b, 2 * a - b, np.full(count, 0.1), np.zeros(count)]
    )
    target = 3 * a + b + noise
    schema = ", ".join(f"{name} double" for name in "abcdey")
    df = create_small_df(spark, np.column_stack([feature_matrix, target]), schema)
    fitted_df = df.select(
        LinearModel.fit(df, "abcde", "y").prediction().alias("fitted")
    )
    design_matrix = np.column_stack([np.ones(count), feature_matrix])
    assert values(fitted_df, "fitted") == pytest.approx(
        design_matrix @ np.linalg.lstsq(design_matrix, target)[0]
    )


@pytest.mark.parametrize("fit", [demand.fit_linear, demand.fit_forest])
def test_fit_raises_when_series_are_too_short(spark, fit):
    data = TrainingData.derive(
        make_input_df(spark, "branch_sales", [make_sale(n) for n in range(14)])
    )
    with pytest.raises(NotEnoughDataError):
        fit(data.rows)


def test_training_reports_correct_holdout_metrics(sample_sales, sample_dir, warehouse):
    training.train_demand_models(warehouse, sample_sales)
    features_pdf = load_training_data(sample_dir, FEATURE_MATRIX_SQL)
    train_pdf = features_pdf.query("bucket >= 20")
    test_pdf = features_pdf.query("bucket < 20")

    scored_pdf = (
        warehouse.report("actual_vs_predicted")
        .read()
        .orderBy("id")
        .toArrow()
        .to_pandas()
    )
    assert (
        scored_pdf[["id", "actual"]].values.tolist()
        == test_pdf[["id", "units_sold"]].values.tolist()
    )
    assert list(scored_pdf.lr_predicted) == pytest.approx(
        predicted(fit_least_squares(train_pdf), test_pdf)
    )
    assert scored_pdf.rf_predicted.between(0, train_pdf.units_sold.max()).all()

    lr_metrics, rf_metrics = (
        warehouse.report("model_comparison").read().orderBy("model").collect()
    )
    for metrics, prediction in (
        (lr_metrics, scored_pdf.lr_predicted),
        (rf_metrics, scored_pdf.rf_predicted),
    ):
        expected_rmse = rmse(scored_pdf.actual, prediction)
        r2 = 1 - expected_rmse**2 / scored_pdf.actual.var(ddof=0)
        assert metrics[1:6] == pytest.approx(
            (len(train_pdf), len(test_pdf), r2, expected_rmse, 100 * r2)
        )
    assert lr_metrics.r2 > 0.5 and rf_metrics.r2 > lr_metrics.r2 - 0.15
    assert (lr_metrics.is_best, rf_metrics.is_best) == (
        lr_metrics.r2 >= rf_metrics.r2,
        lr_metrics.r2 < rf_metrics.r2,
    )

    importances = dict(values(warehouse.report("feature_importance").read()))
    assert set(importances) == set(FEATURES) and min(importances.values()) >= 0
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["rolling_7_mean"] + importances["rolling_14_mean"] > 0.5

    saved_forest = DemandModels.load(
        warehouse.spark, warehouse.demand_models_path
    ).forest
    assert (
        saved_forest.getNumTrees,
        saved_forest.getMaxDepth(),
        saved_forest.getSeed(),
    ) == (100, 10, 42)


def test_model_comparison_prefers_linear_model_on_tie(spark):
    metrics_df = create_small_df(
        spark, [(FOREST, 0.5), (LINEAR, 0.5)], "model string, r2 double"
    )
    assert values(
        evaluation.model_comparison(metrics_df).where("is_best"), "model"
    ) == [LINEAR]


def test_save_load_round_trip_preserves_predictions(spark, trained):
    warehouse, fitted_models, data = trained
    loaded_models = DemandModels.load(spark, warehouse.demand_models_path)
    comparison = evaluation.compare_predictions(
        fitted_models, loaded_models, data.rows
    ).toArrow()
    assert comparison.num_rows == data.rows.count()
    assert (comparison["lr_before"], comparison["rf_before"]) == (
        comparison["lr_after"],
        comparison["rf_after"],
    )


def test_save_overwrites_existing_models(spark, trained, tmp_path):
    _, fitted_models, _ = trained
    new_model = LinearModel(1.5, dict.fromkeys(FEATURES, 0.0), 3)
    for linear_model in (fitted_models.linear, new_model):
        DemandModels(fitted_models.codes, linear_model).save(str(tmp_path))
    assert DemandModels.load(spark, str(tmp_path)).linear == new_model


def test_forest_is_independent_of_input_order(trained):
    _, fitted_models, data = trained
    shuffled_df = data.train.repartition(5).sortWithinPartitions(F.desc("id"))
    refitted_forest = demand.fit_forest(shuffled_df, SMALL_FOREST)
    assert refitted_forest.featureImportances == fitted_models.forest.featureImportances


def test_forest_is_independent_of_cluster_size(spark, trained):
    noise_cols = {
        name: F.hash("id", F.lit(name)) % 5 for name in (*FEATURES, "units_sold")
    }
    df = spark.range(40_000).withColumns(noise_cols)
    forest_dumps = []
    for cores in (2, 4):
        with patch.object(SparkContext, "defaultParallelism", cores):
            forest = demand.fit_forest(df.repartition(cores), SMALL_FOREST)
        forest_dumps.append(forest.toDebugString.partition("\n")[2])
    assert forest_dumps[0] == forest_dumps[1]
    assert (
        DemandModels.load(spark, trained[0].demand_models_path).settings == SMALL_FOREST
    )


def test_monitoring_scores_only_post_training_sales_and_reuses_label_codes(
    spark, warehouse
):
    def date_at(offset):
        return date(2024, 1, 1) + timedelta(offset)

    sales_df = make_input_df(
        spark, "branch_sales", [make_sale(n, date_at(n), units=4) for n in range(28)]
    )
    ingest.load_sales(warehouse, sales_df)
    with pytest.raises(MissingInputError, match="Train them first"):
        training.monitor_demand_models(warehouse)
    training.save_demand_models(warehouse, sales_df, SMALL_FOREST)
    feed_values = [
        (27, "Pantry", "4"),
        (28, "Pantry", "7"),
        (29, "Pantry", "1"),
        (30, "A new one", "4"),
    ]
    records = [
        make_feed_record(n, n, sale_date=str(date_at(n)), category=c, units_sold=u)
        for n, c, u in feed_values
    ]
    ingest.merge_feed(warehouse, make_input_df(spark, "branch_feed", records))
    training.monitor_demand_models(warehouse)
    unscored, scored = sorted(values(warehouse.report("model_monitoring").read()))
    assert unscored == (date_at(28), "A new one", 0, 1, *[None] * 5)
    assert scored[2:] == pytest.approx((2, 0, 8, 8, 8, 3, 3))


def test_scenarios_are_validated_before_scoring(spark, awkward_dir, trained):
    results = training.score_scenarios(
        trained[0], read_table(spark, awkward_dir, "scenarios")
    )
    results = results.orderBy("scenario_id").collect()
    assert [result.status for result in results] == ["scored"] * 4 + [
        "unknown_label"
    ] * 2 + ["invalid"] * 13
    assert {result[2:] for result in results[4:]} == {(None, None)}
    assert results[0][1:] == results[1][1:]

    train_pdf = load_training_data(awkward_dir, FEATURE_MATRIX_SQL).query(
        "bucket >= 20"
    )
    label_codes = load_label_codes(awkward_dir)
    for result, scenario in zip(results[:4], awkward.tables()["scenarios"]):
        _, branch, category, day, *history_features = scenario
        lr_prediction = fit_least_squares(train_pdf) @ build_feature_vector(
            day, label_codes, branch, category, *history_features
        )
        assert result.lr_units == max(round(lr_prediction), 0)
        assert 0 <= result.rf_units <= train_pdf.units_sold.max()


def test_streaming_scores_scenarios_exactly_once_and_matches_batch(
    spark, awkward_dir, trained, tmp_path
):
    warehouse = trained[0]
    scenarios = awkward.tables()["scenarios"]

    def run_stream():
        stream_df = stream_table(spark, tmp_path, "scenarios", files_per_batch=1)
        answer_scenarios(warehouse, stream_df).awaitTermination()

    for part in (scenarios[1::2], scenarios[::2]):
        write_part(tmp_path, "scenarios", part)
    with stop_after_commit(1), pytest.raises(Exception, match="Stopped"):
        run_stream()
    run_stream()
    batch_df = training.score_scenarios(
        warehouse, read_table(spark, awkward_dir, "scenarios")
    )
    assert_same_rows(warehouse.scenario_answers.read(), batch_df)


def test_scoring_raises_without_trained_models(spark, awkward_dir, warehouse):
    with pytest.raises(MissingInputError, match="Train them first"):
        training.score_scenarios(warehouse, read_table(spark, awkward_dir, "scenarios"))


def test_forecasts_and_stockout_days_match_python_reference(spark, data_dir):
    weights = fit_least_squares(load_training_data(data_dir, PAST_ONLY_FEATURES_SQL))
    label_codes = load_label_codes(data_dir)
    sales_pdf = run_sql(
        data_dir, "FROM branch_sales ORDER BY sale_date, id"
    ).to_pandas()
    forecast_days = [
        sales_pdf.sale_date.max() + timedelta(offset) for offset in range(1, 8)
    ]
    expected_forecasts, expected_risks = {}, {}
    for key, series_pdf in sales_pdf.groupby(["branch_id", "product_id"]):
        units, latest_sale = series_pdf.units_sold.tolist(), series_pdf.iloc[-1]
        if len(units) < 14:
            continue
        for day in forecast_days:
            rolling_means = statistics.fmean(units[-7:]), statistics.fmean(units[-14:])
            history_features = (
                units[-7],
                units[-14],
                *rolling_means,
                np.std(units[-7:], ddof=1),
            )
            units.append(
                max(
                    weights
                    @ build_feature_vector(
                        day,
                        label_codes,
                        key[0],
                        latest_sale.category,
                        *history_features,
                    ),
                    0,
                )
            )
            expected_forecasts[*key, day] = units[-1]
        cumulative_demand = zip(forecast_days, accumulate(units[-7:]))
        stockout_days = [
            day
            for day, total in cumulative_demand
            if total > latest_sale.stock_remaining
        ]
        risk = (
            "LOW"
            if not stockout_days
            else "HIGH" if stockout_days[0] in forecast_days[:3] else "MEDIUM"
        )
        total_demand = pytest.approx(sum(units[-7:]))
        expected_risks[key] = (
            latest_sale.stock_remaining,
            total_demand,
            min(stockout_days, default=None),
            risk,
        )

    outlook = forecast.demand_outlook(read_sales(spark, data_dir))
    actual_forecasts = {
        row[:3]: row[3] for row in values(forecast.daily_forecasts(outlook))
    }
    assert actual_forecasts == pytest.approx(expected_forecasts)
    assert {
        row[:2]: row[2:] for row in values(forecast.forecast_stock_risk(outlook))
    } == expected_risks


def test_error_bands_match_exact_percentiles_per_category(spark, data_dir, as_if_huge):
    features_pdf = load_training_data(data_dir, PAST_ONLY_FEATURES_SQL)
    weights = fit_least_squares(features_pdf.query("bucket >= 40"))
    features_pdf["error"] = abs(
        features_pdf.units_sold - predicted(weights, features_pdf)
    )
    expected = {}
    for category, category_pdf in features_pdf.groupby("category"):
        calibration_errors, test_errors = (
            sorted(category_pdf.query("20 <= bucket < 40").error),
            category_pdf.query("bucket < 20").error,
        )
        if calibration_errors:
            width = next(
                e
                for n, e in enumerate(calibration_errors, start=1)
                if 100 * n >= 95 * len(calibration_errors)
            )
            coverage = (
                pytest.approx((test_errors <= width).mean())
                if len(test_errors)
                else None
            )
            expected[category] = (
                len(calibration_errors),
                len(test_errors),
                pytest.approx(width),
                coverage,
            )
    actual = values(queries.forecast_error_bands(spark, data_dir))
    assert {row[0]: row[1:] for row in actual} == expected


def test_backtests_train_only_on_earlier_months(sample_sales, sample_dir):
    features_pdf = load_training_data(sample_dir, PAST_ONLY_FEATURES_SQL)
    months = features_pdf.sale_date.map(lambda day: day.replace(day=1))
    results = evaluation.backtest_models(sample_sales, forest=SMALL_FOREST).collect()
    assert [result.month_start for result in results] == sorted(set(months))[-3:]
    for result in results:
        train_pdf = features_pdf[months < result.month_start]
        test_pdf = features_pdf[months == result.month_start]
        baseline_rmse = rmse(test_pdf.units_sold, test_pdf.rolling_7_mean.clip(lower=0))
        lr_rmse = rmse(
            test_pdf.units_sold, predicted(fit_least_squares(train_pdf), test_pdf)
        )
        assert result[1:5] == pytest.approx(
            (len(train_pdf), len(test_pdf), baseline_rmse, lr_rmse), rel=1e-8
        )
        assert result.rf_rmse <= 1.4 * baseline_rmse


def test_backtest_skips_month_without_prior_training_data(spark):
    rows = [
        make_sale(n, date(2024, 1, 1) + timedelta(n), units=n % 5) for n in range(40)
    ]
    results_df = evaluation.backtest_models(
        make_input_df(spark, "branch_sales", rows), forest=SMALL_FOREST
    )
    assert values(results_df, "month_start", "train_rows", "test_rows") == [
        (date(2024, 2, 1), 17, 9)
    ]


def test_tuning_saves_depth_with_lowest_rmse(
    spark, sample_sales, sample_dir, warehouse
):
    training.tune_forest(warehouse, sample_sales, SMALL_FOREST)
    features_pdf = load_training_data(sample_dir, PAST_ONLY_FEATURES_SQL)
    cutoff_date = sample_sales.select(F.max("sale_date")).first()[0] - timedelta(27)
    train_pdf = features_pdf[features_pdf.sale_date < cutoff_date]
    validation_pdf = features_pdf[features_pdf.sale_date >= cutoff_date]
    baseline_rmse = rmse(validation_pdf.units_sold, train_pdf.units_sold.mean())
    trials = warehouse.report("forest_trials").read().orderBy("rmse").collect()
    assert sorted(trial.max_depth for trial in trials) == [4, 7, 10]
    assert [trial.is_best for trial in trials] == [True, False, False]
    for trial in trials:
        assert trial[1:4] == pytest.approx(
            (len(train_pdf), len(validation_pdf), baseline_rmse)
        )
        assert trial.rmse < 0.9 * baseline_rmse
    saved_models = DemandModels.load(spark, warehouse.tuned_forest_path)
    assert saved_models.forest.getMaxDepth() == trials[0].max_depth
    assert_same_rows(saved_models.codes, run_sql(sample_dir, LABEL_ENCODE_SQL))

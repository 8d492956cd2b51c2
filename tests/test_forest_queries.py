"""Test the built-in queries that fit the default random forest, on predictable synthetic sales."""

from datetime import date, timedelta
from unittest.mock import patch

import pytest

from shelfcast.models import demand
from shelfcast.queries import models, streams
from shelfcast.sources.inputs import read_sales
from shelfcast.streaming import scoring
from tests.support import assert_same_rows, make_sale, values, write_tables

DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(121)]
BASE_UNITS = {"B1": 10, "b1 ": 50}
WEEKEND_LIFT = 6


def get_daily_units(branch, day):
    return BASE_UNITS[branch] + WEEKEND_LIFT * (day.weekday() > 4)


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    """Write two regular January-April series, plus edge-case series too short to train on."""
    records = [
        (branch, day, get_daily_units(branch, day))
        for branch in BASE_UNITS
        for day in DAYS
    ]
    records += [("", DAYS[3], -4)] * 14 + [
        ("bulk", DAYS[-1], 10**6),
        ("bulk", DAYS[-1], 0),
    ]
    sales = [
        make_sale(-n, day, branch=branch, units=units)
        for n, (branch, day, units) in enumerate(records)
    ]
    requests = [
        (1, "B1", "Pantry", date(2024, 5, 1), 10, 10, 11.7, 11.7, 2.93),
        (2, "b1 ", "Pantry", date(2024, 5, 4), 56, 56, 51.7, 51.7, 2.93),
        (3, "b1", "Pantry", date(2024, 5, 4), 56, 56, 51.7, 51.7, 2.93),
        (4, "B1", "Pantry", None, 10, 10, 11.7, 11.7, 2.93),
    ]
    tables = {"branch_sales": sales, "scenarios": requests}
    return spark, write_tables(tmp_path_factory.mktemp("pattern"), tables)


def test_both_models_predict_held_out_sales(chain):
    predictions = models.actual_vs_predicted(*chain).collect()
    assert 25 < len(predictions) < 60
    for row in predictions:
        assert (row.lr_predicted, row.rf_predicted) == pytest.approx((row.actual,) * 2)


def test_random_forest_predicts_held_out_sales(chain):
    actual, predicted = zip(
        *values(models.random_forest(*chain), "actual", "rf_predicted")
    )
    assert predicted == pytest.approx(actual)


@pytest.mark.parametrize("query", [models.train_demand_models, models.model_comparison])
def test_exact_fits_report_perfect_metrics_and_one_best_model(chain, query):
    results = query(*chain).collect()
    assert [(row.r2, row.rmse) for row in results] == [
        pytest.approx((1, 0), abs=1e-6)
    ] * 2
    assert sum(row.is_best for row in results) == 1


def test_uninformative_features_have_zero_importance(chain):
    importances = dict(values(models.feature_importance(*chain)))
    assert list(importances.values()) == sorted(importances.values())
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["category_encoded"] == importances["day_of_month"] == 0


def test_model_roundtrip_preserves_latest_month_predictions(chain):
    predictions = models.model_roundtrip(*chain).collect()
    assert len(predictions) == 30 * len(BASE_UNITS)
    assert all(
        (row.lr_before, row.rf_before) == (row.lr_after, row.rf_after)
        for row in predictions
    )


def test_batch_and_streaming_scoring_predict_expected_units(chain):
    batch_df = models.score_scenarios(*chain)
    assert values(batch_df.orderBy("scenario_id")) == [
        (1, "scored", 10, 10),
        (2, "scored", 56, 56),
        (3, "unknown_label", None, None),
        (4, "invalid", None, None),
    ]
    assert_same_rows(streams.stream_score_scenarios(*chain), batch_df)


def test_both_models_beat_moving_average_in_backtest(chain):
    monthly_metrics = models.backtest_models(*chain).collect()
    assert [row[1:3] for row in monthly_metrics] == [(34, 58), (92, 62), (154, 60)]
    assert all(
        max(row.lr_rmse, row.rf_rmse) < row.baseline_rmse / 2 for row in monthly_metrics
    )


def test_tuning_breaks_ties_by_smallest_depth(chain):
    trials = values(
        models.tune_forest(*chain), "max_depth", "validation_rows", "rmse", "is_best"
    )
    assert sorted(trials) == [
        (4, 56, 0.0, True),
        (7, 56, 0.0, False),
        (10, 56, 0.0, False),
    ]


def test_scenario_scoring_materializes_only_required_training_data(chain):
    with patch.object(
        demand, "stored_compactly", wraps=demand.stored_compactly
    ) as store_spy:
        models.score_scenarios(*chain)
    stored_df = store_spy.call_args.args[0]
    assert "branch_id" not in stored_df.columns
    train_df = demand.TrainingData.derive(read_sales(*chain)).train
    assert_same_rows(stored_df, train_df.select(stored_df.columns))


def test_single_request_file_is_scored_with_default_parallelism(chain):
    partition_counts = []
    original_score = scoring.score_scenarios

    def record_partition_count(fitted_models, requests):
        partition_counts.append(requests.rdd.getNumPartitions())
        return original_score(fitted_models, requests)

    with patch.object(scoring, "score_scenarios", record_partition_count):
        assert streams.stream_score_scenarios(*chain).count() == 4
    assert partition_counts == [chain[0].sparkContext.defaultParallelism]

"""Test the random forest trainer against a recursive reference and check its resource usage."""

from dataclasses import replace
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.models import demand, evaluation, forest
from shelfcast.models.demand import DemandModels, ForestSettings, TrainingData
from shelfcast.models.linear import LinearModel
from shelfcast.operators.features import (
    FEATURES,
    TARGET,
    build_label_codes,
    with_encoded_labels,
)
from shelfcast.scaling.scratch import get_shared_folder
from tests.support import get_physical_plan, values

SETTINGS = ForestSettings(trees=3, max_depth=4, partitions=3)


@pytest.fixture(scope="module")
def rows(spark):
    feature_columns = {
        name: F.hash("id", F.lit(name)) % (3 + 4 * n) for n, name in enumerate(FEATURES)
    }
    units = F.expr("200 + rolling_7_mean + abs(month * day_of_month) + hash(id) % 20")
    return spark.range(3000).withColumns(feature_columns).withColumn(TARGET, units)


@pytest.fixture(scope="module")
def fitted(rows):
    return demand.fit_forest(rows, SETTINGS)


def reference_tree_predictions(features, target, weights, bin_edges, depth, gains):
    """Return per-row predictions, adding each split's error reduction to `gains[feature]`."""

    def squared_error(mask):
        mean = np.average(target[mask], weights=weights[mask])
        return weights[mask] @ (target[mask] - mean) ** 2

    splits = [
        (n, features[:, n] <= edge)
        for n, edges in enumerate(bin_edges)
        for edge in edges
        if depth
    ]
    splits = [
        (n, left) for n, left in splits if weights[left].any() and weights[~left].any()
    ]
    predictions = np.full(len(target), np.average(target, weights=weights))
    if splits:
        feature, left = min(
            splits, key=lambda split: squared_error(split[1]) + squared_error(~split[1])
        )
        gains[feature] += (
            squared_error(left | ~left) - squared_error(left) - squared_error(~left)
        )
        for mask in (left, ~left):
            child_data = features[mask], target[mask], weights[mask]
            predictions[mask] = reference_tree_predictions(
                *child_data, bin_edges, depth - 1, gains
            )
    return predictions


def test_predictions_and_importances_match_brute_force_reference(rows, fitted):
    pandas_df = (
        rows.withColumn("hash", F.xxhash64("id", F.lit(42))).toArrow().to_pandas()
    )
    features = pandas_df[list(FEATURES)].to_numpy(float)
    target = pandas_df[TARGET].to_numpy(float)
    bin_edges = list(map(forest._compute_bin_edges, features.T))
    gains = np.zeros((3, 12))
    tree_predictions = []
    for tree_id, multiplier in enumerate(
        np.random.default_rng(42).integers(2**64, size=3, dtype="u8")
    ):
        weights = forest._WEIGHTS[
            pandas_df["hash"].to_numpy().view("u8") * (multiplier | 1) >> 48
        ]
        assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.1)
        tree_predictions.append(
            reference_tree_predictions(
                features, target, weights.astype(float), bin_edges, 4, gains[tree_id]
            )
        )

    scored_df = DemandModels(rows, forest=fitted).predict(rows).orderBy("id")
    assert values(scored_df, "rf_predicted") == pytest.approx(
        np.mean(tree_predictions, axis=0), rel=1e-12
    )
    importances = (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0)
    assert fitted.featureImportances.toArray() == pytest.approx(importances)


def test_forest_is_independent_of_partition_count(rows, fitted):
    repartitioned_model = demand.fit_forest(rows, replace(SETTINGS, partitions=19))
    assert (
        repartitioned_model.toDebugString.partition("\n")[2]
        == fitted.toDebugString.partition("\n")[2]
    )


def test_bin_edges_are_midpoints_and_give_equal_frequency_bins():
    assert (
        list(forest._compute_bin_edges(np.array([1.0, 1, 2, 6])))
        == [1.5, 4] + [np.inf] * 30
    )
    assert list(forest._compute_bin_edges(np.arange(320.0))) == [
        *np.arange(9.5, 310, 10),
        np.inf,
    ]


def test_training_checkpoint_is_compact_and_lossless(spark):
    feature_columns = {
        name: (F.hash("id", F.lit(name)) % 50).cast("double") for name in FEATURES
    }
    df = spark.range(50_000, numPartitions=2).withColumns(feature_columns)
    scratch_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_paths = set(scratch_dir.rglob("*"))
    checkpointed_df = TrainingData(df, df.limit(0)).checkpointed().rows
    assert (
        0
        < sum(
            path.stat().st_size for path in set(scratch_dir.rglob("*")) - existing_paths
        )
        < 30 * 50_000
    )
    assert checkpointed_df.count() == 50_000 and checkpointed_df.exceptAll(df).isEmpty()


def test_task_count_scales_with_training_rows(rows):
    with (
        patch.object(forest, "_TASK_ROWS", 100),
        patch.object(
            forest, "materialize", wraps=forest.materialize
        ) as materialize_spy,
    ):
        demand.fit_forest(rows, replace(SETTINGS, max_depth=1))
    assert materialize_spy.call_args_list[0].args[0].rdd.getNumPartitions() >= 30


def make_random_blocks(num_rows, num_features):
    """Return random bins, targets and hashes for `num_rows` rows, plus their encoded blocks."""
    rng = np.random.default_rng(1)
    bins = rng.integers(32, size=(num_features, num_rows))
    targets = rng.integers(-3, 99, size=num_rows)
    hashes = rng.integers(2**64, size=num_rows, dtype="u8")
    columns = [*bins.astype(float), targets.astype(float), hashes]
    batches = pa.table(
        columns, names=list(map(str, range(num_features + 2)))
    ).to_batches(10_000)
    bin_edges = np.tile(np.arange(32) + 0.5, (num_features, 1))
    return bins, targets, hashes, list(forest._bin_batches(bin_edges, batches))


@pytest.mark.parametrize("count", [300, 60_000])
def test_trees_with_identical_splits_share_row_selection_but_not_weights(count):
    bins, targets, hashes, blocks = make_random_blocks(count, 3)
    thresholds = [9, 9, 4, 9]
    multipliers = hashes[:4] | 1
    children = [(1, 1, 0, 0, 0, 0), (1, 2, 0, 0, 0, 0)]
    trees = [
        np.array([(0, 3, 1, 2, threshold, 1), *children], forest.NODE)
        for threshold in thresholds
    ]
    with (
        patch.object(forest, "_histograms", wraps=forest._histograms) as histograms_spy,
        patch.object(
            forest, "_filled_cells", wraps=forest._filled_cells
        ) as filled_cells_spy,
    ):
        list(
            forest._build_histograms(
                SimpleNamespace(value=dict(enumerate(trees))), multipliers, 3, blocks
            )
        )
    assert (histograms_spy.call_count, filled_cells_spy.call_count) == (2, 4)
    for (tree_id, totals), _ in filled_cells_spy.call_args_list:
        weights = forest._WEIGHTS[hashes * multipliers[tree_id] >> 48] * (
            bins[2] <= thresholds[tree_id]
        )
        for histogram, feature_bins in zip(totals[:, 0], bins, strict=True):
            assert list(histogram.real) == list(np.bincount(feature_bins, weights, 32))
            assert list(histogram.imag) == list(
                np.bincount(feature_bins, weights * targets, 32)
            )


def test_block_and_histogram_encoding_is_compact_and_lossless():
    bins, targets, hashes, blocks = make_random_blocks(60_000, 12)
    assert sum(block.nbytes for block in blocks) < 19 * 60_000
    decoded = forest._decode_blocks(12, blocks)
    for name, expected in {"bins": bins.T, "target": targets, "hash": hashes}.items():
        assert np.array_equal(decoded[name], expected)
    assert (
        len(forest._filled_cells(0, 1 + bins[0] + 1j * targets)["totals"][0])
        < 4 * 60_000
    )
    for numbers in ([], [0.1, -1e300, 5e-324]):
        assert (
            list(
                forest._decompress_array(
                    forest._compress_array(np.array(numbers)), "f8"
                )
            )
            == numbers
        )


def test_scoring_sorts_by_top_feature_without_shuffle(rows, fitted):
    scored_df = DemandModels(rows, forest=fitted).predict(rows.coalesce(1))
    top_feature_values = values(
        scored_df, FEATURES[fitted.featureImportances.toArray().argmax()]
    )
    assert top_feature_values == sorted(
        top_feature_values
    ) and "Exchange" not in get_physical_plan(scored_df)
    expected_df = fitted.transform(demand._assemble_features(rows))
    assert dict(values(scored_df, "id", "rf_predicted")) == dict(
        values(expected_df, "id", "prediction")
    )


def test_linear_and_forest_models_fit_concurrently(rows):
    start_barrier = Barrier(2, timeout=30)

    def fake_fit(*args):
        start_barrier.wait()
        return args[1:]

    with (
        patch.object(demand, "fit_linear", fake_fit),
        patch.object(demand, "fit_forest", fake_fit),
    ):
        models = DemandModels.fit(rows, rows, SETTINGS)
    assert (models.linear, models.forest, models.settings) == (
        (),
        (SETTINGS,),
        SETTINGS,
    )


@pytest.fixture(scope="module")
def labelled(rows):
    branch = F.concat(F.lit("B"), F.col("id") % 3)
    day = F.lit("2024-01-01").cast("date")
    return rows.withColumns(
        {"branch_id": branch, "category": F.lit("Toys"), "sale_date": day}
    )


def make_branch_code_models(sales, forest_model):
    return DemandModels(
        build_label_codes(sales),
        LinearModel(0.0, {"branch_encoded": 1.0}, 1),
        forest_model,
    )


def test_comparison_joins_both_label_encodings_before_scoring(labelled, fitted):
    extra_branch_df = labelled.union(labelled.withColumn("branch_id", F.lit("A")))
    models_before, models_after = (
        make_branch_code_models(sales, fitted) for sales in (labelled, extra_branch_df)
    )
    comparison_df = evaluation.compare_predictions(
        models_before, models_after, labelled
    )
    assert "UDF" not in get_physical_plan(comparison_df).partition("Join")[2]
    for suffix, models in (("before", models_before), ("after", models_after)):
        expected_df = models.predict(with_encoded_labels(labelled, models.codes))
        expected = sorted(values(expected_df, "id", "lr_predicted", "rf_predicted"))
        assert (
            sorted(values(comparison_df, "id", f"lr_{suffix}", f"rf_{suffix}"))
            == expected
        )


def test_weekly_errors_skip_materialization_and_count_unknown_labels_as_unscored(
    labelled, fitted
):
    models = make_branch_code_models(labelled.where("branch_id != 'B2'"), fitted)
    sales = labelled.union(
        labelled.where("id < 5").withColumn("category", F.lit("New"))
    )
    with patch.object(evaluation, "materialize", side_effect=AssertionError):
        new_row, toys_row = (
            evaluation.weekly_errors(models, sales).orderBy("category").collect()
        )
    assert new_row[2:] == (0, 5, None, None, None, None, None)
    assert toys_row[2:6] == (
        2000,
        1000,
        sum(values(labelled.where("id % 3 < 2"), TARGET)),
        1000.0,
    )


def test_label_codes_deduplicate_before_unpivot(labelled):
    codes = build_label_codes(labelled)
    assert "HashAggregate" in get_physical_plan(codes).partition("Expand")[2]
    assert dict(values(codes, "label", "code")) == {
        "B0": 0,
        "B1": 1,
        "B2": 2,
        "Toys": 0,
    }

"""Test text statistics against a Python reference and the isolation forest on held-out data."""

from collections import Counter

import numpy as np

from shelfcast.llm import quality, queries
from shelfcast.llm.isolation_forest import IsolationForest
from shelfcast.llm.tables import read_corpus_table
from tests.llm.corpus import blank_split, documents, collect_sorted_by_id, prose, table
from tests.support import assert_same_rows, get_physical_plan, values


def plain_statistics(text):
    words = blank_split(text)
    lines = [line for line in (text or "").split("\n") if blank_split(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_match_python_reference(spark, corpus_dir, corpus_texts):
    rows = collect_sorted_by_id(queries.document_quality(spark, corpus_dir))
    assert [row[1:7] for row in rows] == list(map(plain_statistics, corpus_texts))
    assert not any(row.kept and row.base_failed for row in rows)


def test_word_count_and_repetition_thresholds_are_inclusive(spark):
    repeated_prefix = "a b c d e a b c d e "
    texts = [
        prose(0, 9),
        prose(0, 10),
        repeated_prefix + prose(0, 40),
        repeated_prefix + prose(0, 39),
    ]
    rows = collect_sorted_by_id(
        quality.compute_text_statistics(documents(spark, texts))
    )
    assert [row.base_failed for row in rows] == [True, False, False, True]


def test_filtering_on_statistics_does_not_reevaluate_udf(spark, corpus_dir):
    stats_df = quality.compute_text_statistics(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    assert (
        get_physical_plan(stats_df.filter("NOT base_failed")).count("ArrowEvalPython")
        <= 1
    )


def test_predicts_held_out_labels(spark, large_sample_dir):
    docs, labels = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    evaluated_df = quality.evaluate_quality(
        docs, labels.filter("doc_id % 2 = 0")
    ).filter("NOT base_failed")
    held_out_df = evaluated_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    confusion_matrix = Counter(values(held_out_df, "quality", "kept"))
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_labels_calibrate_threshold(spark):
    outlier_texts = [prose(n).replace(" ", " | ") for n in range(10)]
    docs = documents(spark, [*map(prose, range(100)), *outlier_texts])
    positive_labels = [(n, 1, 0) for n in range(100)]

    def count_kept(labels):
        return (
            quality.evaluate_quality(docs, table(spark, "labels", labels))
            .filter("kept")
            .count()
        )

    assert count_kept(positive_labels + [(n, 0, 0) for n in range(100, 105)]) == 100
    assert count_kept(positive_labels + [(n, 1, 0) for n in range(100, 105)]) == 110
    assert count_kept([]) >= 100


def test_filter_matches_evaluation_regardless_of_partitioning(spark, corpus_dir):
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(
        quality.compute_text_statistics(docs.repartition(5)), labels
    )
    filtered_df = quality.filter_by_quality(docs, model)
    accepted_df = quality.evaluate_quality(docs, labels).filter("kept")
    assert_same_rows(filtered_df, docs.join(accepted_df, "doc_id", "left_semi"))
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_anomaly_scores_increase_with_distance_even_for_constant_feature():
    points = np.column_stack([np.random.default_rng(0).normal(size=500), np.zeros(500)])
    forest = IsolationForest.grow(
        points, trees=50, sample_size=128, resolution=0.05, seed=0
    )
    for query_points in (
        [[0, 0], [3, 0], [9, 0], [90, 0]],
        [[0, 0], [0, 0.01], [0, 1]],
    ):
        scores = forest.scores(np.array(query_points, float))
        assert np.all(np.diff(scores) > 0) and scores[0] < 0.5 < 0.7 < scores[-1]

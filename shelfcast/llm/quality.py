"""Quality filtering with two heuristic rules and an isolation forest over text statistics.

The rules reject texts with fewer than 10 words or with over 20% of their words in repeated 5-grams.
The forest is trained on the statistics of good documents and assigns each text an anomaly score.
The rejection threshold is then calibrated on labelled documents.

Null or empty texts have no words and fail the rules. Labels with a null id or quality are ignored,
and documents with conflicting labels are treated as bad. Rows are deduplicated before fitting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import to_struct_array, distinct, mix64, segment_sums
from shelfcast.llm.isolation_forest import IsolationForest
from shelfcast.llm.tables import sample_by_id
from shelfcast.llm.texts import (
    NON_WHITESPACE,
    TextArray,
    Tokens,
    byte_mask,
    apply_text_udf,
)
from shelfcast.scaling.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
UNCALIBRATED_THRESHOLD = 0.7

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_letterless_words",
    "n_commonest_word",
)

_WORD_CHARACTERS = byte_mask(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOLS = byte_mask(rb"[#*$%&|<>]")
_LETTERS = byte_mask(rb"[A-Za-z\xC0-\xFF]")
_CAPITALS = byte_mask(rb"[A-Z]")
_NON_NEWLINE_BYTES = byte_mask(rb"[^\n]")

# The features are ratios, so differences of a few hundredths are not significant.
_RESOLUTION = 0.05
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for the quality model.

    The forest is trained on a hash-based sample of at most `trees * rows_per_tree` documents.
    `rejection_cost` is the cost of rejecting a good document relative to keeping a bad one, and is
    used to calibrate the threshold.
    """

    trees: int = 100
    rows_per_tree: int = 256
    rejection_cost: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score at or above which a text is rejected."""

    forest: IsolationForest
    threshold: float


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the `STATISTICS` of `text`, and a `base_failed` flag for the two rules.

    The result is checkpointed. Otherwise Spark would push filters on a statistic below the
    projection and evaluate the UDF twice per text, using two Python workers per task.
    """
    return_type = ", ".join(
        [*(f"{name} long" for name in STATISTICS), "base_failed boolean"]
    )
    stats_df = docs.select(
        "doc_id", apply_text_udf(_compute_batch_statistics, return_type).alias("of")
    )
    return materialize(stats_df.select("doc_id", "of.*"))


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a model on `compute_text_statistics` output and `labels` (`doc_id`, `quality` 0 or 1).

    The forest is trained on good documents that pass the rules, and the threshold is calibrated on
    all labelled documents that pass. If fewer than two good documents pass, the forest is trained
    on all passing documents and the threshold falls back to `UNCALIBRATED_THRESHOLD`.
    """
    passing_df = stats_df.filter(~F.col("base_failed")).distinct()
    doc_labels_df = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    labelled_df = materialize(passing_df.join(doc_labels_df, "doc_id"))
    forest = _fit_forest(labelled_df.filter("good"), settings)
    if forest.sample_size < 2:
        return QualityModel(
            _fit_forest(materialize(passing_df), settings), UNCALIBRATED_THRESHOLD
        )
    return QualityModel(
        forest, _calibrate_threshold(forest, labelled_df, settings.rejection_cost)
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the text statistics of `docs` with an `anomaly_score` and a `kept` flag.

    Returns one row per input row, including duplicates, regardless of text length. Extra columns
    are ignored. Null or empty texts and scores equal to the threshold are rejected. Empty input
    produces empty output.
    """
    stats_df = compute_text_statistics(docs)
    model = fit_quality_model(stats_df, labels, settings)
    scored_df = stats_df.withColumn("anomaly_score", _anomaly_score(model.forest))
    is_inlier = F.col("anomaly_score") < model.threshold
    return scored_df.withColumn("kept", ~F.col("base_failed") & is_inlier)


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows of `docs` that pass the rules and model, unchanged and without a shuffle."""

    def passes_quality(strings: pa.Array) -> pa.Array:
        statistics = _compute_batch_statistics(strings)
        failed = statistics.field("base_failed").to_numpy(zero_copy_only=False)
        return pa.array(
            ~failed
            & (model.forest.scores(_ratio_features(statistics)) < model.threshold)
        )

    return docs.filter(apply_text_udf(passes_quality, "boolean"))


def _compute_batch_statistics(strings: pa.Array) -> pa.StructArray:
    texts = TextArray.of(strings)
    words = texts.tokens(texts.mapped(NON_WHITESPACE))
    lines = texts.tokens(texts.mapped(_NON_NEWLINE_BYTES))
    is_nonblank = (TextArray.of(lines.vocabulary).count(NON_WHITESPACE) > 0)[
        lines.codes
    ]
    has_no_letters = (TextArray.of(words.vocabulary).count(_LETTERS) == 0)[words.codes]
    n_words = words.counts()
    n_lines = segment_sums(is_nonblank, lines.offsets)
    n_repeat_words = _count_repeated_words(words)
    distinct_line_keys = distinct(lines.keys_in_text()[is_nonblank])
    word_keys, word_counts = np.unique(words.keys_in_text(), return_counts=True)
    max_word_frequency = np.zeros(len(strings), np.int64)
    np.maximum.at(max_word_frequency, word_keys >> 32, word_counts)
    return to_struct_array(
        n_words=n_words,
        word_chars=texts.count(_WORD_CHARACTERS),
        n_symbols=texts.count(_SYMBOLS),
        n_dup_lines=n_lines
        - np.bincount(distinct_line_keys >> 32, minlength=len(strings)),
        n_repeat_words=n_repeat_words,
        n_lines=n_lines,
        n_letters=texts.count(_LETTERS),
        n_capitals=texts.count(_CAPITALS),
        n_letterless_words=segment_sums(has_no_letters, words.offsets),
        n_commonest_word=max_word_frequency,
        base_failed=(n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    )


def _count_repeated_words(words: Tokens) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    hashes = mix64(words.keys_in_text().astype(np.uint64))
    window_hashes = words.window_hashes(hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate((duplicate_indices, duplicate_indices + 1))]
    ]
    covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return segment_sums(covered, words.offsets)


def _ratio_features(statistics: pa.StructArray) -> np.ndarray:
    """Build the feature matrix, smoothing denominators so short texts aren't outliers by chance."""
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    smoothed_words = counts["n_words"] + 10
    smoothed_chars = counts["word_chars"] + 50
    return np.column_stack(
        (
            np.log(smoothed_chars / smoothed_words),
            counts["n_symbols"] / smoothed_words,
            (counts["word_chars"] - counts["n_letters"]) / smoothed_chars,
            counts["n_capitals"] / smoothed_chars,
            counts["n_letterless_words"] / smoothed_words,
            counts["n_commonest_word"] / smoothed_words,
            counts["n_repeat_words"] / smoothed_words,
            counts["n_dup_lines"] / (counts["n_lines"] + 5),
        )
    )


def _fit_forest(stats_df: DataFrame, settings: QualitySettings) -> IsolationForest:
    max_rows = settings.trees * settings.rows_per_tree
    sample = sample_by_id(stats_df, max_rows, settings.seed).toArrow()
    return IsolationForest.grow(
        _ratio_features(
            to_struct_array(**{name: sample[name].to_numpy() for name in STATISTICS})
        ),
        trees=settings.trees,
        sample_size=settings.rows_per_tree,
        resolution=_RESOLUTION,
        seed=settings.seed,
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_ratio_features(statistics)))

    return F.arrow_udf(score, "double")(F.struct(*STATISTICS))


def _calibrate_threshold(
    forest: IsolationForest, labelled_df: DataFrame, rejection_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost, taking the median of ties."""
    score_bin = F.floor(_anomaly_score(forest) * _SCORE_BINS).alias("bin")
    bin_counts_df = labelled_df.select("good", score_bin).groupBy("good", "bin").count()
    bad_counts, good_counts = histogram = np.zeros((2, _SCORE_BINS + 1))
    for is_good, bin_index, n_docs in bin_counts_df.collect():
        histogram[int(is_good), bin_index] = n_docs
    cost = np.cumsum(bad_counts) + rejection_cost * (
        good_counts.sum() - np.cumsum(good_counts)
    )
    best_bins = np.flatnonzero(cost == cost.min())
    return float(best_bins[len(best_bins) // 2] + 1) / _SCORE_BINS

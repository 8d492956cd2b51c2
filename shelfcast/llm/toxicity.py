"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms toxic texts, but rarely labels non-toxic ones. Given the class prior, the
negative-class risk can be estimated as the risk on all texts minus the positive-class contribution.
A flexible model can drive that estimate below zero by overfitting, so training uses the
non-negative risk estimator of Kiryo et al. (2017), and takes a corrective step when the estimate is
more negative than sampling error explains.

The model is logistic over binary term features: a text's words and their prefixes, which act as
stems shared by inflected forms. Text is the only input. A null or empty text gets the same score as
a text that contains none of the model's terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    to_list_array,
    distinct,
    lengths_to_offsets,
    offsets_to_parent_indices,
    segment_sums,
)
from shelfcast.llm.tables import sample_by_id
from shelfcast.llm.texts import ALPHANUMERIC, tokenize_lowercase, apply_text_udf
from shelfcast.scaling.scratch import materialize

_STEM_LENGTHS = (4, 5, 6)

# G-test critical values at p = 0.05 and p = 0.001. A term must reach the first to be selected, and
# the further it falls below the second, the more its weight is penalised.
_SOME_EVIDENCE, _STRONG_EVIDENCE = 3.84, 10.83

_LEARNING_RATE = 0.1
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for training the toxicity model.

    Training samples at most `max_positives` and `max_unlabelled` documents by hash, and selects the
    `max_terms` terms most significantly overrepresented in the positives. `sparsity` is the L1
    penalty, in units of one positive example's loss. Each step masks a `dropout` fraction of a
    text's terms to prevent co-adaptation.
    """

    max_positives: int = 5_000
    max_unlabelled: int = 20_000
    max_terms: int = 1_000
    sparsity: float = 0.1
    dropout: float = 0.5
    steps: int = 600


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose log odds are `bias` plus the `weights` of the `terms` in a text."""

    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float


def estimate_toxicity_prior(labels: DataFrame) -> float:
    """Return the fraction of labelled documents that are `toxic`, or 0 if none are labelled."""
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).dropna()
    return doc_labels.select(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on `docs`, using those with a `doc_id` in `confirmed` as positive examples.

    `prior` is the fraction of toxic texts in all of `docs`. Rows with a null id are dropped, and
    ids are deduplicated. With no positive examples, the model scores every text as `prior`.
    """
    ids = materialize(docs.select("doc_id").dropna().distinct())
    toxic_ids = ids.join(confirmed.select("doc_id"), "doc_id", "left_semi")
    positives = sample_by_id(toxic_ids, settings.max_positives).withColumn(
        "positive", F.lit(True)
    )
    unlabelled = sample_by_id(ids, settings.max_unlabelled).withColumn(
        "positive", F.lit(False)
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(positives.union(unlabelled)), "doc_id"
    )
    sample = materialize(
        sample.groupBy("doc_id", "positive").agg(F.max("text").alias("text"))
    )
    clipped_prior = np.clip(prior, 1e-9, 1 - 1e-9)
    bias = float(np.log(clipped_prior / (1 - clipped_prior)))
    g_stat_by_term = _select_terms(sample, prior, settings.max_terms)
    terms = tuple(g_stat_by_term)
    g_stats = np.array(list(g_stat_by_term.values()))
    if not terms:
        return ToxicityModel((), np.zeros(0), bias)

    term_ids = apply_text_udf(
        lambda texts: to_list_array(*_match_terms(texts, terms)), "array<int>"
    )
    by_term_set = sample.select("positive", term_ids.alias("terms")).groupBy("terms")
    label_counts = by_term_set.agg(
        F.count_if("positive"), F.count_if(~F.col("positive"))
    )
    examples = sorted(label_counts.collect())
    return ToxicityModel(
        terms, *_minimise_risk(examples, g_stats, prior, bias, settings)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each `doc_id` with the toxicity `score` of its `text`, from 0 to 1.

    Every row is scored, including duplicates and texts of any length. Other columns are ignored.
    Null text is treated as empty, null ids are preserved, and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        term_ids, offsets = _match_terms(texts, model.terms)
        return pa.array(
            _logistic(model.bias + segment_sums(model.weights[term_ids], offsets))
        )

    return docs.select("doc_id", apply_text_udf(score_batch, "double").alias("score"))


def _select_terms(sample: DataFrame, prior: float, limit: int) -> dict[str, float]:
    """Return the G statistics of significant terms that at least double the odds of toxicity.

    Texts are deduplicated first, or every word of a repeated text would appear significant.
    """
    texts = sample.select("positive", "text").distinct()
    sizes = dict(texts.groupBy("positive").count().collect())
    if len(sizes) < 2:
        return {}

    def log_likelihood(hits: Column, trials: int) -> Column:
        return sum(F.zeroifnull(n * F.log(n / trials)) for n in (hits, trials - hits))

    term = F.explode(apply_text_udf(_distinct_terms, "array<string>")).alias("term")
    n_positive = F.count_if("positive")
    n_unlabelled = F.count_if(~F.col("positive"))
    alt_ll = log_likelihood(n_positive, sizes[True]) + log_likelihood(
        n_unlabelled, sizes[False]
    )
    g_stat = 2 * (
        alt_ll - log_likelihood(n_positive + n_unlabelled, sum(sizes.values()))
    )
    doubles_odds = (1 + prior) * n_positive / sizes[True] >= 2 * n_unlabelled / sizes[
        False
    ]
    by_term = texts.select("positive", term).groupBy("term")
    term_stats = by_term.agg(F.when(doubles_odds, g_stat).alias("evidence"))
    significant_terms = term_stats.filter(F.col("evidence") >= _SOME_EVIDENCE)
    return dict(
        significant_terms.orderBy(F.desc("evidence"), "term").limit(limit).collect()
    )


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, a row of word and stem ids per token, and each token's text index."""
    tokens = tokenize_lowercase(texts, ALPHANUMERIC)
    words = tokens.vocabulary.cast(pa.string())
    stems = [pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS]
    encoded = pa.concat_arrays([words, *stems]).dictionary_encode()
    term_ids = encoded.indices.to_numpy().reshape(len(stems) + 1, len(words)).T
    return (
        encoded.dictionary,
        term_ids[tokens.codes],
        offsets_to_parent_indices(tokens.offsets),
    )


def _distinct_terms(texts: pa.Array) -> pa.Array:
    vocabulary, term_ids, text_indices = _extract_terms(texts)
    distinct_ids, offsets = _group_terms_by_text(term_ids, text_indices, len(texts))
    return to_list_array(vocabulary.take(distinct_ids), offsets)


def _match_terms(
    texts: pa.Array, terms: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `terms` found in each text, and the per-text offsets."""
    vocabulary, term_ids, text_indices = _extract_terms(texts)
    positions = (
        pc.index_in(vocabulary, pa.array(terms, pa.string())).fill_null(-1).to_numpy()
    )
    return _group_terms_by_text(positions[term_ids], text_indices, len(texts))


def _group_terms_by_text(
    term_ids: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    keys = distinct((text_indices[:, None] << 32 | term_ids)[term_ids >= 0])
    return keys.astype(np.int32), lengths_to_offsets(
        np.bincount(keys >> 32, minlength=n_texts)
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise_risk(
    examples: list[Row],
    g_stats: np.ndarray,
    prior: float,
    bias: float,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias under the sigmoid loss.

    Each example holds a list of term ids and its counts of positive and unlabelled texts.
    """
    id_lists, positive_counts, unlabelled_counts = zip(*examples)
    n_terms = len(g_stats)
    penalty_factors = 1 + (_STRONG_EVIDENCE / g_stats) ** 2
    term_ids = np.concatenate(id_lists).astype(int)
    offsets = lengths_to_offsets(list(map(len, id_lists)))
    n_positive = sum(positive_counts)
    row_ids = offsets_to_parent_indices(offsets)
    pos_weights = prior * np.array(positive_counts) / n_positive
    neg_weights = np.array(unlabelled_counts) / sum(unlabelled_counts) - pos_weights
    penalty = settings.sparsity * prior / n_positive
    sampling_error = prior / np.sqrt(n_positive)

    params = np.append(np.zeros(n_terms), bias)
    rng = np.random.default_rng(0)
    avg_grad, avg_sq_grad = np.zeros((2, n_terms + 1))
    for step in range(1, settings.steps + 1):
        keep_mask = rng.random(len(term_ids)) >= settings.dropout
        score = _logistic(
            params[-1] + segment_sums(params[term_ids] * keep_mask, offsets)
        )
        is_overfit = neg_weights @ score < -sampling_error
        d_logits = (
            (-neg_weights if is_overfit else neg_weights - pos_weights)
            * score
            * (1 - score)
        )
        grad = np.append(
            np.bincount(term_ids, d_logits[row_ids] * keep_mask, n_terms),
            d_logits.sum(),
        )
        # Warm up the L1 penalty. At the start it would dominate the saturated sigmoid's gradient.
        penalty_grad = np.append(penalty_factors, np.sign(params[-1] - bias))
        grad += penalty * penalty_grad * step / settings.steps
        avg_grad += (1 - _MOMENTUM) * (grad - avg_grad)
        avg_sq_grad += (1 - _SCALE_MEMORY) * (grad**2 - avg_sq_grad)
        params -= (
            _LEARNING_RATE
            * avg_grad
            / np.sqrt(avg_sq_grad / (1 - _SCALE_MEMORY**step) + 1e-18)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])

"""Test the Bloom filter language model against an exact-count reference model."""

from collections import Counter
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.bloom import build_filter, estimate_counts
from shelfcast.llm.language_model import score_texts, train_language_model
from tests.llm.corpus import ascii_lower, blank_split, documents, collect_sorted_by_id
from tests.support import assert_same_rows, settings

END_TOKEN = ("end",)


def tokens_of(text):
    return [*blank_split(ascii_lower(text)), END_TOKEN]


def test_scores_match_exact_counts(spark, corpus_dir, corpus_texts):
    tokenized_texts = list(map(tokens_of, corpus_texts))
    held_out = [crc32(str(n).encode()) % 7 == 2 for n in range(len(tokenized_texts))]
    train_texts = [
        tokens
        for tokens, is_held_out in zip(tokenized_texts, held_out)
        if not is_held_out
    ]
    unigram_counts = Counter(token for tokens in train_texts for token in tokens)
    bigram_counts = Counter(
        bigram for tokens in train_texts for bigram in zip([END_TOKEN, *tokens], tokens)
    )
    total = unigram_counts.total()

    def unigram_prob(word):
        return (unigram_counts[word] + 1) / (total + len(unigram_counts) + 1)

    def interpolated_prob(prev_word, word):
        weight = 0.6 / (unigram_counts[prev_word] + 100)
        return weight * bigram_counts[prev_word, word] + (
            1 - weight * unigram_counts[prev_word]
        ) * unigram_prob(word)

    rows = collect_sorted_by_id(queries.language_model_scores(spark, corpus_dir))
    for row, tokens, is_held_out in zip(rows, tokenized_texts, held_out, strict=True):
        assert row[1:5] == (
            is_held_out,
            len(tokens),
            sum(token in unigram_counts for token in tokens),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(log10(unigram_prob(token)) for token in tokens)
        )
        exact_score = sum(
            map(log10, map(interpolated_prob, [END_TOKEN, *tokens], tokens))
        )
        assert row.score == pytest.approx(exact_score, abs=0.1 * len(tokens))
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = np.minimum(rng.zipf(1.5, len(keys)), 10**15)
    bitmap = build_filter(keys, counts)
    ratios = estimate_counts(bitmap, keys) / counts
    assert ratios.min() > 0.8 and np.mean(ratios > 1.26) < 0.015
    assert np.mean(estimate_counts(bitmap, absent_keys) > 0) < 0.015


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_with_and_without_broadcast(spark, corpus_texts, order):
    docs = documents(spark, corpus_texts)
    model = train_language_model(
        docs.filter("doc_id > 50"), order=order, text_bytes_per_shard=2**16
    )
    assert model.shards.count() > 5
    assert_same_rows(
        score_texts(docs, model, broadcast_bytes=-1), score_texts(docs, model)
    )


def test_scores_are_unchanged_with_multiple_shards_per_task(spark, corpus_texts):
    docs = documents(spark, corpus_texts)
    expected_df = score_texts(
        docs, train_language_model(docs, text_bytes_per_shard=2**16)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        model = train_language_model(docs, text_bytes_per_shard=2**16, max_tasks=2)
        assert model.shards.rdd.getNumPartitions() == 2 and model.shards_per_task > 2
        assert_same_rows(score_texts(docs, model), expected_df)
        assert_same_rows(score_texts(docs, model, broadcast_bytes=-1), expected_df)


@pytest.mark.parametrize("max_tasks", [1, 100])
def test_empty_shards_match_no_tokens(spark, max_tasks):
    docs = documents(spark, ["a" * 20, "b c d e f g h"])
    train_df = docs.filter("doc_id = 0")
    model = train_language_model(train_df, text_bytes_per_shard=1, max_tasks=max_tasks)
    assert [row.n_known for row in collect_sorted_by_id(score_texts(docs, model))] == [
        2,
        1,
    ]
    assert_same_rows(
        score_texts(docs, model, broadcast_bytes=-1), score_texts(docs, model)
    )


def test_training_word_order_scores_higher_than_shuffled(spark):
    words = [f"w{i}" for i in range(30)]
    model = train_language_model(documents(spark, [" ".join(words)] * 50), order=3)
    texts = [" ".join(words), " ".join(Random(0).sample(words, 30))]
    ordered, shuffled = collect_sorted_by_id(
        score_texts(documents(spark, texts), model)
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < ordered.score < 0

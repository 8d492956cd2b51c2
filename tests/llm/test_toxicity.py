"""Test positive-unlabelled (PU) toxicity learning. "Zounds" and "egad" are placeholder insults."""

from collections import Counter
from zlib import crc32

import pytest

from shelfcast.llm import queries
from shelfcast.llm.toxicity import (
    ToxicitySettings,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    documents,
    collect_sorted_by_id,
    prose,
    read_stored_rows,
    table,
    write_corpus,
)


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 3 == 1


def test_classifies_held_out_documents(spark, large_sample_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, large_sample_dir).collect()
    }
    for doc_id, row in rows_by_id.items():
        assert row.held_out == is_held_out(doc_id)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    confusion_matrix = Counter(
        (toxic, rows_by_id[doc_id].predicted)
        for doc_id, quality, toxic in read_stored_rows(large_sample_dir, "labels")
        if is_held_out(doc_id) and quality
    )
    assert (
        confusion_matrix[1, 0] < 0.1 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] < 0.1 * confusion_matrix[1, 1]
    )


def test_held_out_labels_do_not_affect_scores(
    spark, corpus_dir, corpus_texts, tmp_path
):
    labels = [
        (doc_id, quality, toxic ^ is_held_out(doc_id))
        for doc_id, quality, toxic in read_stored_rows(corpus_dir, "labels")
    ]
    flipped_dir = write_corpus(
        tmp_path, documents=list(enumerate(corpus_texts))[::-1], labels=labels
    )
    scores = [
        collect_sorted_by_id(queries.toxicity_scores(spark, data_dir))
        for data_dir in (corpus_dir, flipped_dir)
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize("settings", [ToxicitySettings(), ToxicitySettings(25, 300)])
def test_detects_unlabelled_toxic_documents(spark, settings):
    insults = [" Zounds", " egad!", "", "", ""]
    docs = documents(spark, [prose(n) + insults[n % 5] for n in range(500)])
    positive_labels = table(
        spark, "labels", [(n, 1, 1) for n in range(150) if insults[n % 5]]
    )
    scores = collect_sorted_by_id(
        score_toxicity(docs, train_toxicity_model(docs, positive_labels, 0.4, settings))
    )
    assert [row.score >= 0.7 for row in scores] == [
        bool(insults[n % 5]) for n in range(500)
    ]


@pytest.mark.parametrize("prior", [0.0, 0.2, 1.0])
def test_scores_default_to_prior_without_labels(spark, prior):
    docs = documents(spark, ["a", None])
    model = train_toxicity_model(docs, table(spark, "labels", []), prior)
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert scores == pytest.approx([prior] * 2, abs=1e-6)

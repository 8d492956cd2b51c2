"""Test that document operators return one row per input row for any IDs, texts or extra columns."""

import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from shelfcast.llm.bpe import encode_documents
from shelfcast.llm.decontamination import measure_contamination
from shelfcast.llm.language_model import score_texts, train_language_model
from shelfcast.llm.minhash import SimilaritySettings
from shelfcast.llm.near_duplicates import find_near_duplicates
from shelfcast.llm.pii import find_personal_data
from shelfcast.llm.positional_index import PositionalIndex
from shelfcast.llm.quality import evaluate_quality
from shelfcast.llm.queries import default_vocabulary
from shelfcast.llm.secret_scan import find_secrets
from shelfcast.llm.toxicity import (
    score_toxicity,
    estimate_toxicity_prior,
    train_toxicity_model,
)
from shelfcast.scaling.scratch import new_scratch_path
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table

LABELS = [
    (1, 1, 1),
    (1, 0, 0),
    (20, 1, 1),
    (20, 1, 1),
    (21, 1, None),
    (None, 0, 1),
    (3, None, 0),
]
BENCHMARK_ITEMS = [(1, None), (2, ""), (None, "one"), (3, prose(1)), (3, prose(1))]


def quality(docs):
    return evaluate_quality(docs, table(docs.sparkSession, "labels", LABELS))


def toxicity(docs):
    labels_df = table(docs.sparkSession, "labels", LABELS)
    model = train_toxicity_model(
        docs, labels_df.filter("toxic = 1"), estimate_toxicity_prior(labels_df)
    )
    return score_toxicity(docs, model)


def tokens(docs):
    return encode_documents(docs, default_vocabulary(), round_trip=True)


def overlap(docs):
    index = PositionalIndex.build(docs, new_scratch_path(docs.sparkSession))
    return measure_contamination(
        index, table(docs.sparkSession, "benchmark", BENCHMARK_ITEMS)
    )


def likelihood(docs):
    return score_texts(docs, train_language_model(docs))


OPERATORS = [
    find_personal_data,
    find_secrets,
    quality,
    toxicity,
    tokens,
    overlap,
    likelihood,
    find_near_duplicates,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_nulls_duplicates_long_texts_and_invalid_utf8(spark, operator):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, prose(1))] * 3,
        (21, prose(2)),
        (21, prose(3)),
    ]
    rows += [(None, prose(4)), (None, None), (22, prose(5, 200_000)), (23, "")]
    invalid_utf8 = F.when(
        F.col("doc_id") == 23, F.unhex(F.lit("61FF20C3")).cast("string")
    )
    docs = table(spark, "documents", rows).withColumn(
        "text", F.coalesce(invalid_utf8, "text")
    )
    actual = operator(docs).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(None not in row for row in actual if row.doc_id is not None)
    by_id = {row.doc_id: row[1:] for row in actual}
    assert all(row[1:] == by_id[20] for row in actual if row.doc_id == 20)
    if operator is not find_near_duplicates:
        assert by_id[0] == by_id[1]


@pytest.mark.parametrize("operator", OPERATORS)
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_all_null_text(spark, operator, rows):
    assert len(operator(table(spark, "documents", rows)).collect()) == len(rows)


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys, pyarrow; sys.modules['shelfcast'] = None; "
        "print(len(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b c d e f']))[0]))"
    )
    pickled_func = cloudpickle.dumps(SimilaritySettings().shingle_sets)
    command = [sys.executable, "-c", script]
    assert (
        subprocess.check_output(command, input=pickled_func, cwd=tmp_path).strip()
        == b"2"
    )

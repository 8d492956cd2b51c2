"""Test the corpus pipeline end to end. The email address and low-quality texts are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm.bpe import decode_documents
from shelfcast.llm.queries import default_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, write_corpus
from tests.support import values

CLEAN_TEXTS = {doc_id: prose(doc_id, 80) for doc_id in range(40)}
QUESTION = prose(99, 15)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    dirty_texts = {
        40: prose(40).replace(" ", "### "),
        41: prose(41).replace(" ", "$$$ "),
        42: CLEAN_TEXTS[3],
        43: CLEAN_TEXTS[4] + " Again.",
        44: f"{prose(44)} {QUESTION}",
        45: f"{prose(45)} Ask jo@example.com now.",
        46: None,
    }
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[*CLEAN_TEXTS.items(), *dirty_texts.items(), (5, CLEAN_TEXTS[5])],
        labels=[*((doc_id, 1, 0) for doc_id in range(30)), (40, 0, 0)],
        benchmark=[(1, QUESTION)],
    )


def test_only_clean_and_redacted_documents_are_encoded(spark, planted_dir):
    decoded_df = decode_documents(
        corpus_pipeline.run(spark, planted_dir), default_vocabulary()
    )
    assert sorted(values(decoded_df)) == [
        *CLEAN_TEXTS.items(),
        (45, f"{prose(45)} Ask [EMAIL] now."),
    ]


def test_main_prints_row_count_and_output_dir_per_stage(
    spark, planted_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "start_session", lambda: spark)
    corpus_pipeline.main([planted_dir, str(tmp_path)])
    stdout = capsys.readouterr().out
    stage_names, row_counts, output_dirs = zip(
        *(line.split("\t") for line in stdout.splitlines())
    )
    assert stage_names == tuple(dict(corpus_pipeline.STAGES))
    assert row_counts == ("45", "42", "41", "41", "41")
    assert spark.read.parquet(output_dirs[-1]).columns == [
        "doc_id",
        "token_ids",
        "n_tokens",
    ]

    corpus_pipeline.main([planted_dir, str(tmp_path)])
    assert capsys.readouterr().out == stdout


@pytest.mark.parametrize(
    ("number", "remaining"), [(0, 4), (1, 11), (2, 12), (3, 12), (4, 12)]
)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, planted_dir, number, remaining
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, CLEAN_TEXTS[0])] * 2,
        (None, CLEAN_TEXTS[1]),
        (21, prose(2, 30_000)),
    ]
    docs = table(spark, "documents", rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    _, stage = corpus_pipeline.STAGES[number]
    for input_df, expected_count in ((docs, remaining), (docs.limit(0), 0)):
        result_df = stage(spark, input_df, planted_dir)
        assert len(result_df.collect()) == expected_count
        assert result_df.dtypes == docs.dtypes or stage is corpus_pipeline.encode

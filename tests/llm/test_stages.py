"""Test that a job resumes after its last completed stage unless its input has changed."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.llm.stages import run_stages
from tests.llm.corpus import write_corpus
from tests.support import values


def shout(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def double(spark, docs, data_dir):
    return docs.withColumn("text", F.repeat("text", 2))


def fail(spark, docs, data_dir):
    return docs.filter(F.assert_true(F.col("doc_id") < 0, "stopped").isNull())


@pytest.fixture
def run(spark, tmp_path):
    write_corpus(tmp_path, documents=[(1, "a")])

    def run_and_collect(**stages):
        results = run_stages(
            spark, list(stages.items()), str(tmp_path), str(tmp_path / "out")
        )
        return values(results.popitem()[1].read())

    return run_and_collect


def test_reruns_only_stage_that_failed_during_write(run):
    with pytest.raises(PySparkException, match="stopped"):
        run(first=shout, second=fail)
    assert run(first=fail, second=double) == [(1, "AA")]
    assert run(first=fail, second=fail) == [(1, "AA")]


def test_input_change_invalidates_saved_results(run, tmp_path):
    assert run(first=shout) == [(1, "A")]
    write_corpus(tmp_path, documents=[(1, "other")])
    assert run(first=shout) == [(1, "OTHER")]


def test_stage_reruns_when_upstream_stages_change(run):
    assert run(first=shout, second=double) == [(1, "AA")]
    assert run(second=double) == [(1, "aa")]

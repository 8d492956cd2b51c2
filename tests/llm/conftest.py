"""Corpus fixtures that combine the sample documents with edge-case texts."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, read_stored_rows, write_corpus


@pytest.fixture(scope="session")
def corpus_texts(sample_dir):
    """Return the texts in `corpus_dir`, ordered by their zero-based document IDs."""
    return [
        text for _, text in sorted(read_stored_rows(sample_dir, "documents"))
    ] + EDGE_CASE_TEXTS * 2


@pytest.fixture(scope="session")
def corpus_dir(spark, sample_dir, corpus_texts, tmp_path_factory):
    other_tables = {
        name: read_stored_rows(sample_dir, name)
        for name in ("labels", "benchmark", "pages")
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        output_dir, documents=list(enumerate(corpus_texts)), **other_tables
    )

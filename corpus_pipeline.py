"""Pipeline from raw documents to tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All
stages but the last preserve every input column and return an empty DataFrame for empty input.

Usage: `spark-submit corpus_pipeline.py CORPUS OUTPUT`.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.bpe import encode_documents
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.pii import redact_personal_data
from shelfcast.llm.positional_index import PositionalIndex
from shelfcast.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    compute_text_statistics,
)
from shelfcast.llm.queries import default_vocabulary
from shelfcast.llm.stages import run_stages
from shelfcast.llm.tables import read_corpus_table
from shelfcast.scaling.scratch import new_scratch_path
from shelfcast.session import start_session

INPUTS = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality rules or random forest, including null and empty texts.

    Filtering depends only on the text, so duplicate rows and rows with a null id may be kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    return filter_by_quality(
        docs, fit_quality_model(compute_text_statistics(docs), labels)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (80% similarity over five-word shingles).

    Rows with the same id and text are reduced to one. Rows with no words or a null id are never
    treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Each row is checked independently, even if its id is null. Null and empty texts are kept.
    """
    index = PositionalIndex.build(docs, new_scratch_path(spark))
    return drop_contaminated(docs, index, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`, preserving all rows and nulls."""
    updated_cols = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return redact_personal_data(docs).withColumns(updated_cols)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` per row. Null or empty text yields no tokens."""
    return encode_documents(docs, default_vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table, writing each result to the shared scratch directory."""
    *_, tokens = run_stages(
        spark, STAGES, sf_dir, new_scratch_path(spark), inputs=INPUTS
    ).values()
    return tokens.read()


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a corpus into training tokens, and list each stage's rows and Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help=f"folder of {', '.join(INPUTS)}, each as NAME.parquet"
    )
    parser.add_argument(
        "output", help="folder for the results; stages finished there are skipped"
    )
    options = parser.parse_args(arguments)
    # Fail fast if the tokenizer is missing, rather than in the last stage.
    default_vocabulary()
    results = run_stages(
        start_session(), STAGES, options.corpus, options.output, inputs=INPUTS
    )
    for name, result in results.items():
        print(name, result.read().count(), *result.folders(), sep="\t")


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    main()

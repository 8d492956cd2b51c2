"""Predefined corpus queries. Each takes `(spark, data_dir)` and processes a full table.

Large outputs, such as token ids, are reported as SHA-256 digests so that runs can be compared row
by row. Call the underlying operators to get the full outputs.
"""

import os
from collections.abc import Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.llm import pii_patterns, secret_scan
from shelfcast.llm.bpe import Vocabulary, encode_documents
from shelfcast.llm.decontamination import measure_contamination
from shelfcast.llm.language_model import score_texts, train_language_model
from shelfcast.llm.minhash import SimilaritySettings
from shelfcast.llm.near_duplicates import find_near_duplicates
from shelfcast.llm.pii import find_personal_data
from shelfcast.llm.positional_index import PositionalIndex
from shelfcast.llm.quality import evaluate_quality
from shelfcast.llm.tables import read_corpus_table
from shelfcast.llm.toxicity import (
    score_toxicity,
    estimate_toxicity_prior,
    train_toxicity_model,
)
from shelfcast.llm.url_filter import apply_url_rules
from shelfcast.scaling.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7

# Crawl policy as (host, path, verdict) tuples.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex matches."""
    spans_df = find_personal_data(_read_documents(spark, data_dir))
    return _span_report(spans_df, pii_patterns.PATTERN_KINDS)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the regex matches."""
    spans_df = secret_scan.find_secrets(_read_documents(spark, data_dir))
    return _span_report(spans_df, secret_scan.PATTERN_KINDS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules and the model."""
    labels = read_corpus_table(spark, data_dir, "labels")
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = evaluate_quality(_read_documents(spark, data_dir), labels)
    return quality_df.select(
        "doc_id", *stat_columns, "base_failed", "kept", "anomaly_score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the texts and labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    positives_df = labels.filter(F.col("toxic") == 1)
    model = train_toxicity_model(
        docs.filter(~held_out), positives_df, estimate_toxicity_prior(labels)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded_df = encode_documents(
        _read_documents(spark, data_dir), default_vocabulary(), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        _digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    index = PositionalIndex.build(
        _read_documents(spark, data_dir), new_scratch_path(spark)
    )
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = rf"""
    regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""
BENCHMARK_OVERLAP_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
    phrases AS (
        SELECT item_id::VARCHAR AS item, unnest([
            array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)
        ]) AS phrase
        FROM items WHERE n > 0
    ), windows AS (
        SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS start, unnest([
            array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)
        ]) AS phrase
        FROM docs, (SELECT DISTINCT n FROM items WHERE n > 0)
    ), hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS found
        FROM (
            SELECT doc_id, item, unnest(range(start, start + n)) AS place
            FROM windows JOIN phrases USING (phrase)
        )
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(len(found), 0) AS n_items,
           sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
           found IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out a seventh of them from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under `URL_RULES`. Pages that match no rule are allowed."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_structs))
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules_df)


URL_VERDICTS_SQL = f"""
    WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
    places AS (
        SELECT row_number() OVER () AS place, page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         '{ascii_uppercase}', '{ascii_lowercase}') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, rule_host || rule_path AS rule,
           coalesce(verdict, 'allow') AS verdict
    FROM places
    LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rule) DESC) = 1
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% similarity over four-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilaritySettings(shingle_words=4)
    )


def default_vocabulary() -> Vocabulary:
    """Load `TOKENIZER_FILE` from the directory in the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, *, of: int) -> Column:
    """Check whether `doc_id` hashes (CRC-32) to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)


def _span_report(spans_df: DataFrame, pattern_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        _digest(format_spans(filter_spans(*pattern_kinds))).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )

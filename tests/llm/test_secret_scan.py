"""Test pattern- and randomness-based secret detection. All keys and passwords are synthetic."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.randomness import ENCODINGS, run_randomness_tests, normal_cdf
from shelfcast.llm.secret_scan import PATTERN_KINDS, RANDOM_KIND, find_secrets
from tests.llm.corpus import digest, documents, collect_sorted_by_id
from tests.support import get_physical_plan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
WORDS = "get set read write user account manager factory request response handler buffer".split()


def reference_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts):
    rows = collect_sorted_by_id(find_secrets(documents(spark, texts)))
    return [list(map(tuple, row.spans)) for row in rows]


def keys(encoding, length, count):
    rng = Random(length)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def test_pattern_spans_match_python_reference(spark):
    fragments = [
        "Token",
        "API_key",
        "passwd",
        " ",
        "=",
        ":",
        '"',
        "AKIA",
        "A1B2C3",
        "0a1b2c3d4e5f6789",
    ]
    fragments += ["\U0001f34e", "\n", "token=token = abcdefghij", "toKen=abcdefghij"]
    rng = Random(0)
    texts = [
        "".join(rng.choices(fragments, k=count)) for count in [*range(300), 30_000]
    ]
    for text, spans in zip(texts, collect_spans(spark, texts)):
        assert [span for span in spans if span[0] != RANDOM_KIND] == reference_spans(
            text
        )


def test_query_returns_pattern_span_counts_and_digest(spark, corpus_dir, corpus_texts):
    for row, text in zip(
        collect_sorted_by_id(queries.secrets(spark, corpus_dir)), corpus_texts
    ):
        spans = reference_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        assert list(row[1:]) == [*counts, digest(serialized_spans), serialized_spans]


def test_statistics_are_standard_normal_for_random_keys_in_every_encoding(spark):
    texts = [key for encoding in ENCODINGS for key in keys(encoding, 400, 200)]
    stats_df = (
        documents(spark, texts)
        .select(run_randomness_tests(F.col("text")).alias("of"))
        .select("of.*")
    )
    rows = stats_df.collect()
    assert Counter(row.encoding for row in rows) == dict.fromkeys(ENCODINGS, 200)
    for encoding in ENCODINGS:
        z_scores = np.array([row[1:] for row in rows if row.encoding == encoding])
        assert z_scores.mean(axis=0) == pytest.approx([0] * 3, abs=0.25)
        assert z_scores.std(axis=0) == pytest.approx([1] * 3, abs=0.2)


def test_normal_cdf_matches_erf_formula(spark):
    for z, actual in (
        spark.range(-8, 9).select("id", normal_cdf(F.col("id") / 2)).collect()
    ):
        assert actual == pytest.approx(
            (1 + math.erf(z / 2 / math.sqrt(2))) / 2, abs=2e-4
        )


def test_detects_bare_keys_and_ignores_long_identifiers(spark):
    rng = Random(1)
    secrets = [
        key
        for encoding in ("upper_hex", "base32", "base64")
        for key in keys(encoding, 40, 100)
    ]
    non_secrets = ["".join(map(str.title, rng.choices(WORDS, k=6))) for _ in range(200)]
    non_secrets += ["/".join(rng.choices(WORDS, k=6)) + "2" for _ in range(97)]
    non_secrets += [
        "aB3" * 14,
        ENCODINGS["base62"],
        "Donaudampfschifffahrtsgesellschaft",
    ]
    spans_per_doc = collect_spans(
        spark, [f"é {token} x" for token in secrets + non_secrets]
    )
    assert sum(spans == [(RANDOM_KIND, 2, 42)] for spans in spans_per_doc[:300]) >= 295
    assert not any(spans_per_doc[300:])


def test_only_long_keys_remain_significant_among_many_candidates(spark):
    short_keys = keys("base62", 21, 30)
    long_keys = keys("base62", 96, 30)
    noise = " readUserAccountManagerFactory" * 500
    baseline_spans, noisy_spans = (
        collect_spans(spark, [key + suffix for key in short_keys + long_keys])
        for suffix in ("", noise)
    )
    assert sum(map(len, baseline_spans[:30])) > 20 and not any(noisy_spans[:30])
    assert noisy_spans[30:] == baseline_spans[30:] == [[(RANDOM_KIND, 0, 96)]] * 30


def test_pattern_match_is_not_also_reported_as_random(spark):
    [key] = keys("hex", 40, 1)
    assert collect_spans(spark, [f"token = {key}"]) == [
        [("assign", 0, 48), ("hex", 8, 48)]
    ]


def test_scan_avoids_python_udfs_and_shuffles(spark, corpus_dir):
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(queries.secrets(spark, corpus_dir))
    )

"""Test regex- and CRF-based PII detection. All names, numbers and addresses are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.pii import default_tagger, find_personal_data, redact_personal_data
from shelfcast.llm.pii_examples import generate_examples
from shelfcast.llm.pii_graph import NUM_CHAIN_KINDS
from shelfcast.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from shelfcast.llm.skip_chain import Crf, Graph
from tests.llm.corpus import digest, documents, collect_sorted_by_id


def reference_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate):
        doubled = (
            str(d * (1 + pos % 2))
            for pos, d in enumerate(reversed(extract_digits(candidate)))
        )
        return sum(map(int, "".join(doubled))) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def redact_texts(spark, texts, tagger=None):
    return [
        row.text
        for row in collect_sorted_by_id(
            redact_personal_data(documents(spark, texts), tagger)
        )
    ]


def test_linear_time_patterns_match_reference_on_random_text():
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "é",
        "(",
        ")",
    ]
    parts += ["4111 1111 1111 1111", "+1 555 010 0199"]
    rng, kinds = Random(0), set()
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert find_pattern_spans(text) == reference_spans(text), text
        kinds.update(span.kind for span in find_pattern_spans(text))
    assert kinds == set(PATTERN_KINDS)


def test_long_digit_runs_do_not_cause_catastrophic_backtracking():
    assert find_pattern_spans("7" * 500_000 + " @ . +") == []


def test_query_reports_spans_only_for_documents_with_pattern_matches(
    spark, corpus_dir, corpus_texts
):
    for row, text in zip(
        collect_sorted_by_id(queries.personal_data(spark, corpus_dir)), corpus_texts
    ):
        spans = reference_spans(text) if re.search("[0-9@]", text or "") else []
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        assert list(row[1:6]) == [*counts, digest(serialized_spans)]
        assert row.spans.startswith(serialized_spans) and bool(row.spans) == bool(spans)


def test_span_offsets_are_in_code_points(spark):
    [row] = find_personal_data(
        documents(spark, ["\U0001f34e é 10.0.0.1, Dr Ödön"])
    ).collect()
    assert [tuple(span) for span in row.spans] == [("ip", 4, 12), ("name", 17, 21)]


def test_skip_edges_propagate_labels_to_mentions_without_context_cues(spark):
    text = f"We told Quill about Lisbon. {'so it goes on ' * 5000}\nDear Ada Quill, thank you."
    [redacted] = redact_texts(spark, [text])
    assert (
        redacted.startswith("We told [NAME] about Lisbon.")
        and "Dear [NAME], thank" in redacted
    )

    tagger = default_tagger()
    chain_only_weights = tagger.edge_weights.copy()
    chain_only_weights[NUM_CHAIN_KINDS:] = 0
    [redacted] = redact_texts(
        spark, [text], Crf(tagger.node_weights, chain_only_weights)
    )
    assert redacted.startswith("We told Quill about Lisbon.")


def test_redacts_pii_and_preserves_other_text(spark):
    expected = {
        "Write to ada.quill@example.com or ask Quill.": "Write to [EMAIL] or ask [NAME].",
        "Write to us or ask Quill.": "Write to us or ask Quill.",
        "Phone: 555-010-4477. Or use 555-010-4477.": "Phone: [NUMBER]. Or use [NUMBER].",
        "username: zork_77\nand zork_77 left": "username: [HANDLE]\nand [HANDLE] left",
        "the.7@example.org has the key. The end": "[EMAIL] has the key. The end",
        "pay +378282246310005 now": "pay [PHONE] now",
        "The user manual sold 4000 in 1999.": "The user manual sold 4000 in 1999.",
        "order XK42B7 and zork_77 now": "order XK42B7 and zork_77 now",
        "Call me at (555) 010 3344.": "Call me at [NUMBER].",
        "We said hello. Nobody came.": "We said hello. Nobody came.",
        "": "",
        None: None,
    }
    assert redact_texts(spark, expected) == list(expected.values())


def test_detects_spans_in_unseen_examples(spark):
    examples = generate_examples(300, seed=1)
    rows = collect_sorted_by_id(
        find_personal_data(documents(spark, [text for text, _ in examples]))
    )
    actual = {(row.doc_id, s.kind, s.end) for row in rows for s in row.spans}
    actual = {span for span in actual if span[1] not in PATTERN_KINDS}
    expected = {
        (doc_id, span.kind, span.end)
        for doc_id, (text, spans) in enumerate(examples)
        for span in spans
        if not any(
            pattern_span.start < span.end <= pattern_span.end
            for pattern_span in find_pattern_spans(text)
        )
    }
    assert len(actual & expected) > 0.9 * max(len(actual), len(expected))


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([[], []], 1e-9), ([[0, 1], [3, 4]], 0.02)]
)
def test_crf_marginals_match_brute_force_enumeration(skips, tolerance):
    rng = np.random.default_rng(0)
    edges = [np.array([[0, 1, 2, 3], [1, 2, 3, 4]]), np.array(skips, int)]
    crf = Crf(rng.normal(size=(3, 5)), rng.normal(size=(2, 3, 3)) / 2)
    exact = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        edge_score = sum(
            w[labels[a], labels[b]].sum() for w, (a, b) in zip(crf.edge_weights, edges)
        )
        exact[labels, range(5)] += np.exp(
            crf.node_weights[labels, range(5)].sum() + edge_score
        )
    actual = crf.marginals(Graph(np.arange(5)[None], edges))
    assert actual == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)

"""PII detection and redaction using regexes and a skip-chain conditional random field (CRF).

Regexes detect fixed-format PII. The CRF adds personal names, usernames and numbers that can only be
identified from context. Its skip edges propagate a label from a mention with such context, as in
"Dear Ada Quill" or "ada.quill@example.com", to every other mention in the same text.

Each text is processed in full by a single task, with no shuffle. A null or empty text has no spans.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.pii_examples import Example, generate_examples
from shelfcast.llm.pii_graph import (
    NUM_CHAIN_KINDS,
    N_FEATURES,
    MentionGraph,
    character_byte_offsets,
)
from shelfcast.llm.pii_patterns import Span
from shelfcast.llm.skip_chain import Crf
from shelfcast.llm.texts import TextArray, apply_text_udf

TAGGED_KINDS = ("name", "number", "handle")

_LABELS = (None, *TAGGED_KINDS)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def train_tagger(examples: Sequence[Example], *, epochs: int = 60) -> Crf:
    """Fit the CRF on texts annotated with spans of the `TAGGED_KINDS`."""
    strings = pa.array([text for text, _ in examples], pa.string())
    texts = TextArray.of(strings)
    mentions = MentionGraph.of(strings)
    labels = np.zeros(len(mentions.starts), np.int64)
    for text_index, (_, spans) in enumerate(examples):
        byte_offsets = character_byte_offsets(texts, text_index)
        for kind, start, end in spans:
            start_node, end_node = np.searchsorted(
                mentions.starts, byte_offsets[[start, end]]
            )
            labels[start_node:end_node] = _LABELS.index(kind)
    dimensions = {"n_features": N_FEATURES, "n_labels": len(_LABELS)}
    return Crf.fit(mentions.graph, labels, epochs=epochs, **dimensions)


@cache
def default_tagger() -> Crf:
    """Return a tagger trained on the output of `generate_examples`. Training takes at most a few seconds."""
    return train_tagger(generate_examples())


def find_personal_data(docs: DataFrame, tagger: Crf | None = None) -> DataFrame:
    """Return `doc_id` and the PII `spans` in `text`, as structs of `kind`, `start` and `end`.

    Offsets are zero-based code point indices, with an exclusive end. Spans are sorted by kind
    (`PATTERN_KINDS` before `TAGGED_KINDS`), then by start. The tagger never modifies or removes a
    span found by a regex.

    Returns one row per input row, including duplicates, regardless of text length. Other columns
    are ignored. A null or empty text has no spans, null ids are preserved, and empty input
    produces empty output.
    """
    tagger = tagger or default_tagger()
    spans = apply_text_udf(
        lambda strings: pa.array(_detect_spans(strings, tagger), _SPANS_TYPE),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_personal_data(docs: DataFrame, tagger: Crf | None = None) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the kind of the first. Other columns are unchanged, and a
    null text stays null.
    """
    tagger = tagger or default_tagger()

    def redact(strings: pa.Array) -> pa.Array:
        detections = zip(strings, _detect_spans(strings, tagger))
        redacted = [
            _redact_text(text.as_py(), spans) if spans else None
            for text, spans in detections
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", F.coalesce(apply_text_udf(redact, "string"), "text"))


def _detect_spans(strings: pa.Array, tagger: Crf) -> list[list[Span]]:
    texts = TextArray.of(strings)
    mentions = MentionGraph.of(strings)
    labels = tagger.marginals(mentions.graph).argmax(axis=0) * ~mentions.covered

    left, right = np.concatenate(mentions.graph.edges[:NUM_CHAIN_KINDS], axis=1)
    is_start = labels > 0
    is_end = labels > 0
    same_label = labels[left] == labels[right]
    is_start[right[same_label]] = is_end[left[same_label]] = False
    kinds = labels[is_start]
    text_indices = mentions.owners[is_start]
    # Include the opening parenthesis when a span starts with a parenthesized area code.
    adjacent_bytes = texts.data.take(
        [mentions.starts[is_start] - 1, mentions.ends[is_start]], mode="clip"
    )
    in_parens = (adjacent_bytes.T == list(b"()")).all(axis=1) & ~is_end[is_start]
    byte_spans = np.column_stack(
        (mentions.starts[is_start] - in_parens, mentions.ends[is_end])
    )

    spans = mentions.patterns
    for text_index in np.unique(text_indices).tolist():
        span_slice = slice(*np.searchsorted(text_indices, (text_index, text_index + 1)))
        char_spans = np.searchsorted(
            character_byte_offsets(texts, text_index), byte_spans[span_slice]
        )
        tagged = sorted(zip(kinds[span_slice].tolist(), char_spans.tolist()))
        spans[text_index] += [Span(_LABELS[label], *bounds) for label, bounds in tagged]
    return spans


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

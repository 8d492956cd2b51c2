"""Graph construction and feature extraction for the skip-chain CRF that tags PII.

Nodes are candidate PII tokens: those containing an uppercase letter or digit, those in the local
part of an email address, and those that follow an `@` or a username cue anywhere in the text. All
other tokens are treated as non-PII and only provide context.

Chain edges connect adjacent nodes. Skip edges connect a word's mentions within a text, regardless of
case or distance, to the mention with the strongest context, if any has a cue or a pattern match. A
text therefore has fewer skip edges than tokens, and evidence reaches every mention within two hops.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from itertools import accumulate
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import offsets_to_parent_indices, run_start_mask, segment_sums
from shelfcast.llm.pii_patterns import Span, find_pattern_spans
from shelfcast.llm.skip_chain import Graph
from shelfcast.llm.texts import UTF8_START_BYTES, TextArray, Tokens, byte_mask

# Cue words that precede PII in English, German, French and Spanish, plus filler words that may
# appear between a cue and the value.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau madame monsieur mme señor señora sra",
    "greeting": "dear hello hi hallo liebe lieber bonjour cher chère hola estimado estimada",
    "closing": "regards sincerely signed grüße cordialement atentamente saludos",
    "person": "name surname author patient contact nom appelle heiße nombre llamo",
    "number": "phone tel mobile fax call telefon téléphone teléfono ssn passport account konto",
    "handle": "username login user handle benutzername identifiant usuario",
    "filler": "is ist est me at number nummer numéro número",
}

# Separators between tokens. A gap is classified by the first pattern that matches it in full.
_GAP_PATTERNS = {
    "space": r" ",
    "joiner": r"[-'’./]",
    "bracket": r"\) ?| \(",
    "full_stop": r"[.!?]+ +",
    "comma": r", +",
    "colon": r"""["'.]? ?[:=#] ?["'(]?""",
    "at_sign": r"(?:.*[\s(])?@",
    "new_line": r"(?:.*\n)?[ \t]*+",
    "other": r".*",
}
_FULL_STOP, _AT_SIGN, _NEW_LINE = map(
    list(_GAP_PATTERNS).index, ("full_stop", "at_sign", "new_line")
)
# One chain edge type for each of the first three gap types, which can occur inside a span.
NUM_CHAIN_KINDS = 3

_SMALL, _CAPITAL, _DIGIT, _UNDERSCORE = range(1, 5)
_UNICODE_CATEGORY_CLASSES = {
    **dict.fromkeys(("Ll", "Lm", "Lo", "Mn", "Mc"), _SMALL),
    **{"Lu": _CAPITAL, "Lt": _CAPITAL, "Nd": _DIGIT, "Pc": _UNDERSCORE},
}
_SHAPES = range(8)
_LOWER, _INITIAL, _CAPITALISED, _UPPER, _SHORT_NUMBER, _NUMBER, _LONG_NUMBER, _MIXED = (
    _SHAPES
)
_SPAN_CONTEXTS = _FREE, _IN_MAILBOX, _IN_NUMBER, _IN_OTHER = range(4)

_ATTRIBUTE_CARDINALITIES = {
    "shape": len(_SHAPES),
    "before": len(_GAP_PATTERNS),
    "after": len(_GAP_PATTERNS),
    "cue": len(CUES) + 1,
    "earlier_cue": len(CUES) + 1,
    "place": len(_SPAN_CONTEXTS),
    "also_lower": 2,
}
_FEATURE_TEMPLATES = (
    ("shape",),
    ("before",),
    ("cue", "before"),
    ("shape", "before"),
    ("shape", "after"),
    ("shape", "cue"),
    ("shape", "earlier_cue", "before"),
    ("shape", "place"),
    ("shape", "also_lower"),
)
_TEMPLATE_SIZES = [
    [_ATTRIBUTE_CARDINALITIES[name] for name in template]
    for template in _FEATURE_TEMPLATES
]
*_FIRST_FEATURES, N_FEATURES = accumulate(map(prod, _TEMPLATE_SIZES), initial=0)

_PATTERN_PREFILTER_BYTES = byte_mask(rb"[0-9@]")


@dataclass(frozen=True)
class MentionGraph:
    """The CRF graph for a batch of texts, with the `find_pattern_spans` result for each text.

    The per-node arrays hold the text index, the start and end byte offsets within the batch, and
    whether a pattern match covers the node.
    """

    graph: Graph
    patterns: list[list[Span]]
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    covered: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> MentionGraph:
        """Build the graph from an array of non-null strings."""
        texts = TextArray.of(strings)
        classes = texts.classes(_character_classes)
        tokens = texts.tokens(classes > 0)
        patterns, span_context = _match_patterns(strings, texts, tokens)
        gap_before, gap_after = _classify_gaps(
            texts, texts.tokens(classes == 0), tokens
        )

        lowered = pc.utf8_lower(tokens.vocabulary.cast(pa.string())).dictionary_encode()
        word_ids = lowered.indices.to_numpy()[tokens.codes]
        text_indices = offsets_to_parent_indices(tokens.offsets)
        keys = text_indices << 32 | word_ids
        token_cue = _cue_classes(lowered.dictionary)[word_ids]
        shape = _word_shapes(tokens.vocabulary)[tokens.codes]
        cue = _preceding_cue(token_cue, tokens)
        # Reset cues at sentence boundaries, unless the cue may be an abbreviation such as "Dr." or "Tel.".
        cue *= (gap_before != _FULL_STOP) | np.isin(
            cue, (_cue_class("title"), _cue_class("number"))
        )
        earlier_cue = _lag_tokens(cue * (shape != _LOWER), tokens) * (
            gap_before < NUM_CHAIN_KINDS
        )

        maybe_handle = (gap_before == _AT_SIGN) | (cue == _cue_class("handle"))
        is_candidate = (
            (shape != _LOWER)
            | (span_context == _IN_MAILBOX)
            | np.isin(keys, keys[maybe_handle])
        )
        nodes = np.flatnonzero(
            is_candidate & (token_cue == 0) & (span_context != _IN_OTHER)
        )
        lower_keys = np.sort(
            np.append(
                keys[(shape == _LOWER) & ~maybe_handle & (span_context == _FREE)], 2**62
            )
        )
        attrs = {
            "shape": shape[nodes],
            "before": gap_before[nodes],
            "after": gap_after[nodes],
            "cue": cue[nodes],
            "earlier_cue": earlier_cue[nodes],
            "place": span_context[nodes],
            "also_lower": lower_keys[np.searchsorted(lower_keys, keys[nodes])]
            == keys[nodes],
        }
        edges = _chain_edges(nodes, text_indices[nodes], attrs) + _skip_edges(
            keys[nodes], attrs
        )
        graph = Graph(_encode_features(attrs), edges)
        covered = attrs["place"] != _FREE
        starts = tokens.starts[nodes]
        ends = tokens.ends[nodes]
        return cls(graph, patterns, text_indices[nodes], starts, ends, covered)


def character_byte_offsets(texts: TextArray, text_index: int) -> np.ndarray:
    """Return the byte offset in `texts` of each code point of one text, followed by its end offset."""
    start, end = texts.offsets[text_index : text_index + 2]
    return np.append(
        start + np.flatnonzero(UTF8_START_BYTES[texts.data[start:end]]), end
    )


def _character_classes(characters: list[str]) -> list[int]:
    return [
        _UNICODE_CATEGORY_CLASSES.get(unicodedata.category(character), 0)
        for character in characters
    ]


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    words = TextArray.of(vocabulary)
    classes = words.classes(_character_classes)
    size = np.diff(words.offsets)
    n_lower, n_upper, n_digit = (
        segment_sums(classes == c, words.offsets) for c in (_SMALL, _CAPITAL, _DIGIT)
    )
    shapes = {
        _LOWER: n_lower == size,
        _INITIAL: (n_upper == size) & (words.count(UTF8_START_BYTES) == 1),
        _UPPER: n_upper == size,
        _CAPITALISED: (n_lower + n_upper == size)
        & (classes[words.offsets[:-1]] == _CAPITAL),
        _SHORT_NUMBER: (n_digit == size) & (size <= 2),
        _NUMBER: (n_digit == size) & (size <= 5),
        _LONG_NUMBER: n_digit == size,
    }
    return np.select(list(shapes.values()), list(shapes), _MIXED).astype(np.uint8)


def _match_patterns(
    strings: pa.Array, texts: TextArray, tokens: Tokens
) -> tuple[list[list[Span]], np.ndarray]:
    """Return each text's pattern spans and the type of span that each token starts in."""
    patterns = [[] for _ in range(len(strings))]
    span_context = np.zeros(len(tokens.codes), np.uint8)
    for text_index in np.flatnonzero(texts.count(_PATTERN_PREFILTER_BYTES)).tolist():
        text = strings[text_index].as_py()
        byte_offsets = character_byte_offsets(texts, text_index)
        patterns[text_index] = find_pattern_spans(text)
        for kind, start, end in patterns[text_index]:
            local_part_end = text.index("@", start) if kind == "email" else start
            first, split, last = np.searchsorted(
                tokens.starts, byte_offsets[[start, local_part_end, end]]
            )
            span_context[first:split] = _IN_MAILBOX
            span_context[split:last] = (
                _IN_NUMBER if kind in ("card", "phone") else _IN_OTHER
            )
    return patterns, span_context


def _classify_gaps(
    texts: TextArray, gaps: Tokens, tokens: Tokens
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gap type before and after each token. Text boundaries count as newlines."""
    pattern = re.compile(
        "|".join(f"(?P<{name}>{gap})" for name, gap in _GAP_PATTERNS.items()), re.DOTALL
    )
    names = (
        pattern.fullmatch(gap.decode()).lastgroup for gap in gaps.vocabulary.to_pylist()
    )
    kinds = np.array([list(_GAP_PATTERNS).index(name) for name in names], np.uint8)[
        gaps.codes
    ]
    kind_by_end, kind_by_start = np.full((2, len(texts.data) + 1), _NEW_LINE, np.uint8)
    kind_by_end[gaps.ends], kind_by_start[gaps.starts] = kinds, kinds
    kind_by_end[texts.offsets] = kind_by_start[texts.offsets] = _NEW_LINE
    return kind_by_end[tokens.starts], kind_by_start[tokens.ends]


def _cue_class(name: str) -> int:
    return list(CUES).index(name) + 1


def _cue_classes(words: pa.Array) -> np.ndarray:
    classes = {
        word: _cue_class(name)
        for name, cue_words in CUES.items()
        for word in cue_words.split()
    }
    indices = pc.index_in(words, pa.array(list(classes))).fill_null(-1).to_numpy()
    return np.array([*classes.values(), 0], np.uint8)[indices]


def _lag_tokens(values: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Return the previous token's value for each token, or 0 at the start of a text."""
    shifted = np.concatenate((np.zeros(1, values.dtype), values))
    shifted[tokens.offsets] = 0
    return shifted[:-1]


def _preceding_cue(token_cue: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Return the class of the cue preceding each token, skipping up to two filler words."""
    cue = previous = _lag_tokens(token_cue, tokens)
    for _ in range(2):
        cue = np.where(
            previous == _cue_class("filler"), _lag_tokens(cue, tokens), previous
        )
    return cue * (cue != _cue_class("filler"))


def _encode_features(attrs: dict[str, np.ndarray]) -> np.ndarray:
    return np.array(
        [
            offset + np.ravel_multi_index([attrs[name] for name in template], sizes)
            for template, sizes, offset in zip(
                _FEATURE_TEMPLATES, _TEMPLATE_SIZES, _FIRST_FEATURES
            )
        ]
    )


def _chain_edges(
    nodes: np.ndarray, text_indices: np.ndarray, attrs: dict[str, np.ndarray]
) -> list[np.ndarray]:
    left = np.flatnonzero((np.diff(nodes) == 1) & (np.diff(text_indices) == 0))
    edges = np.array((left, left + 1))
    return [edges[:, attrs["after"][left] == kind] for kind in range(NUM_CHAIN_KINDS)]


def _context_strength(attrs: dict[str, np.ndarray]) -> np.ndarray:
    """Score how strongly each node's local context indicates PII, where 0 means no evidence."""
    has_cue = (attrs["before"] == _AT_SIGN) | (attrs["cue"] > 0)
    return 4 * has_cue + 2 * (attrs["place"] != _FREE) + (attrs["earlier_cue"] > 0)


def _skip_edges(keys: np.ndarray, attrs: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Build three types of skip edge: between numbers, identical words, and words that differ in case."""
    shape = attrs["shape"]
    strength = _context_strength(attrs)
    eligible = np.flatnonzero((shape != _INITIAL) & (shape != _SHORT_NUMBER))
    mentions = eligible[np.lexsort((-strength[eligible], keys[eligible]))]
    is_best = run_start_mask(keys[mentions])
    edges = np.array((mentions[is_best][np.cumsum(is_best) - 1], mentions))[:, ~is_best]
    edges = edges[:, strength[edges[0]] > 0]
    same_shape = shape[edges[0]] == shape[edges[1]]
    is_number = np.isin(shape[edges[0]], (_NUMBER, _LONG_NUMBER))
    return [
        edges[:, is_number],
        edges[:, same_shape & ~is_number],
        edges[:, ~same_shape],
    ]

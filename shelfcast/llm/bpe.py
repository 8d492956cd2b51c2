"""Byte-level BPE encoding and decoding, for vocabularies in the tokenizers library's JSON format.

Each task concatenates the distinct words of a corpus chunk into one flat symbol array. Each pass
merges the lowest-ranked pair in every word, found by binary search over the sorted pair keys, and
removes fully merged words from the array. No shuffle is required.

A word needs one pass per distinct merge, so it is first split between any two bytes that no merge
rule joins. This does not change the tokens and keeps a megabyte-long word from stalling its task.

Null or empty text yields no tokens, and text is never truncated or padded. Special token strings
that appear in a text are encoded as those special tokens.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.llm.arrays import (
    to_list_array,
    to_struct_array,
    bounded_slices,
    lookup_sorted,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from shelfcast.llm.texts import CHUNK_BYTES, UTF8_START_BYTES, TextArray, apply_text_udf

# English contraction suffixes that are split into separate words, and Unicode whitespace.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_WHITE_SPACE = re.compile(
    "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables stored as arrays, whose size depends only on the tokenizer file.

    `pair_keys` is sorted and packs the two ids of each merge into one integer. `merged_ids` is
    indexed by rank. `joinable` marks the byte pairs that occur at the boundary of a merge.
    `spellings` maps each token id to its bytes, with a final empty entry for unknown ids.
    """

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    joinable: np.ndarray
    spellings: TextArray
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a tokenizer file. Raises `ConfigurationError` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ConfigurationError(
                f"{path} does not describe a plain byte-level BPE tokenizer."
            )
        vocab = config["model"]["vocab"]
        byte_to_char = _bytes_to_unicode()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        char_to_byte = {character: byte for byte, character in enumerate(byte_to_char)}
        token_bytes = [b""] * (max([*vocab.values(), *special_ids.values()]) + 2)
        for token, token_id in {**vocab, **special_ids}.items():
            is_special = token in special_ids
            token_bytes[token_id] = (
                token.encode() if is_special else bytes(map(char_to_byte.get, token))
            )
        joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            joinable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
        return cls(
            byte_ids=np.array(
                [vocab[character] for character in byte_to_char], np.int32
            ),
            pair_keys=np.sort(keys),
            pair_ranks=np.argsort(keys).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            joinable=joinable,
            spellings=TextArray.of(pa.array(token_bytes)),
            special_ids=special_ids,
        )

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Encode each string as a list of token ids."""
        texts = TextArray.of(strings)
        split_points = self._cuts(texts)
        words = TextArray(texts.data, split_points).to_arrow().dictionary_encode()
        ids, offsets = self._merged(
            *self._symbols(words.dictionary), len(words.dictionary)
        )
        word_ids = words.indices.to_numpy()
        lengths = np.diff(offsets)[word_ids]
        text_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(split_points, texts.offsets)
        ]
        return to_list_array(
            ids[concat_ranges(offsets[word_ids], lengths)], text_offsets
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        unknown_id = len(self.spellings.offsets) - 2
        ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        lengths = np.diff(self.spellings.offsets)[ids]
        data = self.spellings.data[concat_ranges(self.spellings.offsets[ids], lengths)]
        offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(_list_lengths(token_ids))
        ]
        byte_strings = TextArray(data, offsets).to_arrow().to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def _cuts(self, texts: TextArray) -> np.ndarray:
        """Return the start offset of each special token or word segment, plus the end offset."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_regex = re.compile(
            "|".join([*map(re.escape, longest_first), "(?!)"]).encode()
        )
        content, special_spans = texts.data.tobytes(), []
        if any(token.encode() in content for token in self.special_ids):
            for start, end in pairwise(texts.offsets.tolist()):
                special_spans += [
                    match.span()
                    for match in special_regex.finditer(content, start, end)
                ]
        boundaries = np.union1d(texts.offsets, np.array(special_spans, np.int64))
        is_split_point = _word_start_mask(TextArray(texts.data, boundaries))
        is_split_point[1:-1] |= ~self.joinable[texts.data[:-1], texts.data[1:]]
        for start, end in special_spans:
            is_split_point[start + 1 : end] = False
        return np.flatnonzero(is_split_point)

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the unmerged symbols and their word indices. A special token is one symbol."""
        word_bytes = TextArray.of(words)
        symbols = self.byte_ids[word_bytes.data]
        keep_mask = np.ones(len(word_bytes.data), bool)
        special_word_ids = pc.index_in(
            pa.array(list(self.special_ids), words.type), words
        ).to_pylist()
        for word_id, token_id in zip(special_word_ids, self.special_ids.values()):
            if word_id is not None:
                start, end = word_bytes.offsets[word_id : word_id + 2]
                symbols[start], keep_mask[start + 1 : end] = token_id, False
        return (
            symbols[keep_mask],
            offsets_to_parent_indices(word_bytes.offsets).astype(np.int32)[keep_mask],
        )

    def _merged(
        self, symbols: np.ndarray, word_ids: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain, and return the flat token ids and per-word offsets."""
        finished = [(symbols[:0], word_ids[:0])]
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(run_start_mask(word_ids))
            lengths = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))

            left = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[left] = self.merged_ids[ranks[left]]
            ranks[left], is_active[left + 1] = -1, False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]

            merged_indices = np.flatnonzero(ranks < 0)
            stale_indices = np.concatenate(
                (merged_indices, merged_indices[merged_indices > 0] - 1)
            )
            ranks[stale_indices] = self._ranks(symbols, word_ids, stale_indices)
        ids, parent_indices = map(np.concatenate, zip(*finished))
        lengths = np.bincount(parent_indices, minlength=n_words)
        return ids[np.argsort(parent_indices, kind="stable")], lengths_to_offsets(
            lengths
        )

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each symbol at `left` and the next symbol in the same word."""
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = symbols[left].astype(np.int64) << 32 | symbols[right]
        ranks = lookup_sorted(self.pair_keys, self.pair_ranks, keys, _NO_MERGE)
        return np.where(
            (left < right) & (word_ids[left] == word_ids[right]), ranks, _NO_MERGE
        )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize the `text` column and return `doc_id`, `token_ids` and `n_tokens`.

    `round_trip` adds a `decoded` column by decoding the token ids in the same task.

    Returns one row per input row, including duplicates, regardless of text length. Other columns
    are ignored. Null or empty text yields no tokens, null ids are preserved, and empty input
    produces empty output.
    """

    def encode(strings: pa.Array) -> pa.Array:
        ids = vocabulary.encode(strings)
        extra_fields = {"decoded": vocabulary.decode(ids)} if round_trip else {}
        return to_struct_array(
            token_ids=ids, n_tokens=_list_lengths(ids), **extra_fields
        )

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded string" if round_trip else ""
    )
    return docs.select("doc_id", apply_text_udf(encode, schema).alias("of")).select(
        "doc_id", "of.*"
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, including special tokens, and return `doc_id` and `text`.

    A null list decodes to an empty string. Null and unknown token ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        chunks = bounded_slices(_list_lengths(ids), CHUNK_BYTES // 4)
        return pa.concat_arrays([vocabulary.decode(ids[chunk]) for chunk in chunks])

    decode_udf = F.arrow_udf(decode, "string")
    return encoded_df.select("doc_id", decode_udf("token_ids").alias("text"))


def _character_classes(characters: list[str]) -> np.ndarray:
    strings = pa.array(characters, pa.string())
    is_whitespace = [
        _WHITE_SPACE.match(character) is not None for character in characters
    ]
    conditions = np.array(
        (pc.utf8_is_alpha(strings), pc.utf8_is_numeric(strings), is_whitespace), bool
    )
    return np.select(conditions, (_LETTER, _NUMBER, _BLANK), _OTHER)


def _word_start_mask(texts: TextArray) -> np.ndarray:
    """Return a per-byte mask of byte-level pre-tokenizer word starts, plus an entry for the end.

    A word is a contraction or a run of letters, numbers, whitespace or other characters. The last
    whitespace character before a word is split from its run, and joins that word if it is a space.
    """
    data = texts.data
    classes = texts.classes(_character_classes)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    last_whitespace = np.flatnonzero(
        (classes == _BLANK) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    for _ in range(2):
        last_whitespace -= ~UTF8_START_BYTES[data[last_whitespace]]
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset in range(1, len(contraction)):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == contraction[offset]]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start


def _drop_overlapping_pairs(left: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (as in "aaaa"), starting with the leftmost."""
    indices = np.arange(len(left))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(left - indices), indices, 0)
    )
    return left[(indices - run_starts) % 2 == 0]


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(model.get, model_options))
        and not any(
            any(map(token.get, token_options)) for token in config["added_tokens"]
        )
    )

"""A positional inverted index with phrase and proximity search.

The index is partitioned by document. Each row of its Parquet table is a segment: a few megabytes of
complete documents, their terms, and each term's positions. Building the index therefore needs no
shuffle, and the postings of even the most frequent term are spread across all segments.

A search finds each phrase's rarest term in a segment, subtracts its offset within the phrase from
its postings, and intersects the result with the other terms' posting lists, rarest first.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    to_list_array,
    bounded_slices,
    distinct,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from shelfcast.llm.tables import materialize
from shelfcast.llm.texts import (
    ALPHANUMERIC,
    tokenize_lowercase,
    iter_chunks,
    sanitize_text,
)
from shelfcast.scaling.frames import union_by_name

SEGMENT_BYTES = 4 * 2**20
QUERY_BLOCK_BYTES = 4 * 2**20

_SEGMENT_SCHEMA = (
    "doc_id array<long>, text_hash array<long>, n_words array<long>, "
    "terms array<string>, frequencies array<int>, positions array<int>"
)
_MATCH_SCHEMA = "doc_id long, text_hash long, item_id string, start long, end long"

# Rows are megabytes in size, so Parquet must check the row group size after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
_CANDIDATE_BATCH_SIZE = 2**20
_POSITION_MASK = 2**32 - 1


def text_hash() -> Column:
    """Hash `text` to distinguish rows with a duplicate or null `doc_id`."""
    return F.xxhash64("text")


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index stored at `path`. Once built, it can be reused for any number of test sets."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, *, segment_bytes: int = SEGMENT_BYTES
    ) -> PositionalIndex:
        """Index every word of `docs` (`doc_id`, `text`) and write to `path`, which must not exist yet."""

        def build_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_build_segment, iter_chunks(batches, segment_bytes))

        texts = docs.select(
            F.col("doc_id").cast("long"),
            text_hash().alias("text_hash"),
            sanitize_text().alias("text"),
        )
        texts.mapInArrow(build_segments, _SEGMENT_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return `doc_id`, `text_hash` and `n_words` for every indexed row."""
        return self._segments().select(
            F.inline(F.arrays_zip("doc_id", "text_hash", "n_words"))
        )

    def search(
        self,
        items: DataFrame,
        *,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find occurrences of any `window` consecutive words from `items` (`item_id`, `text`).

        A shorter item is searched as a single phrase, and an item with no words matches nothing.
        Phrase words must appear in order, with at most `slop` other words between them in total.

        Each result row has `doc_id`, `text_hash`, `item_id` as a string, and the word offsets
        `start` (inclusive) and `end` (exclusive). Overlapping or adjacent matches for an item are
        merged. Items are broadcast in blocks of about `block_bytes`, with one index scan per block.
        """
        items = items.select(
            F.col("item_id").cast("string"), sanitize_text().alias("text")
        ).distinct()
        total_bytes = items.select(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        num_blocks = (total_bytes or 0) // block_bytes + 1
        block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        return union_by_name(
            self._search(items.filter(block == n), window, slop)
            for n in range(num_blocks)
        )

    def _segments(self) -> DataFrame:
        return self.spark.read.schema(_SEGMENT_SCHEMA).parquet(self.path)

    def _search(self, items: DataFrame, window: int, slop: int) -> DataFrame:
        broadcast_items = self.spark.sparkContext.broadcast(items.toArrow())

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            phrases = _Phrases.of(broadcast_items.value, window)
            for batch in batches:
                for row in range(len(batch)):
                    segment = {
                        name: batch[name][row].values for name in batch.column_names
                    }
                    yield _search_segment(segment, phrases, slop)

        matches = materialize(
            self._segments().mapInArrow(search_partition, _MATCH_SCHEMA)
        )
        broadcast_items.unpersist()
        return matches


def _build_segment(piece: pa.RecordBatch) -> pa.RecordBatch:
    words = tokenize_lowercase(piece["text"], ALPHANUMERIC)
    postings = np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
    columns = {
        "doc_id": piece["doc_id"],
        "text_hash": piece["text_hash"],
        "n_words": words.counts(),
        "terms": words.vocabulary.cast(pa.string()),
        "frequencies": np.bincount(words.codes).astype(np.int32),
        "positions": (postings & _POSITION_MASK).astype(np.int32),
    }
    return pa.record_batch(
        {name: to_list_array(array, [0, len(array)]) for name, array in columns.items()}
    )


@dataclass(frozen=True)
class _Phrases:
    """Sliding-window phrases from query items. Each row of `terms` is padded by repeating its last term."""

    item_ids: pa.Array
    vocabulary: pa.Array
    items: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Phrases:
        words = tokenize_lowercase(items["text"].combine_chunks(), ALPHANUMERIC)
        item_indices = offsets_to_parent_indices(words.offsets)
        lengths = np.minimum(words.counts(), window)[item_indices]
        starts = np.flatnonzero(words.remaining() >= lengths)
        positions = starts[:, None] + np.minimum(
            np.arange(window), lengths[starts, None] - 1
        )
        item_ids = items["item_id"].combine_chunks()
        vocabulary = words.vocabulary.cast(pa.string())
        return cls(
            item_ids,
            vocabulary,
            item_indices[starts],
            lengths[starts],
            words.codes[positions],
        )


class _Postings:
    """A segment's posting lists. Positions are word offsets into its concatenated documents."""

    def __init__(self, segment: dict[str, pa.Array]) -> None:
        self.frequencies = segment["frequencies"].to_numpy()
        self.offsets = lengths_to_offsets(self.frequencies)
        self.positions = segment["positions"].to_numpy()
        self.keys = np.append(
            offsets_to_parent_indices(self.offsets) << 32 | self.positions, 2**62
        )

    def next_of(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a sentinel past all documents."""
        base_keys = terms.astype(np.int64) << 32
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base_keys + positions)] - base_keys,
            2**31,
        )

    def intersect(
        self, terms: np.ndarray, lengths: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index in `terms`, the start and the earliest end of each phrase match."""
        rarest_first = np.argsort(self.frequencies[terms], axis=1)
        rarest_first = np.minimum(rarest_first, lengths[:, None] - 1)
        rarest = terms[np.arange(len(terms)), rarest_first[:, 0]]
        phrase = np.repeat(np.arange(len(terms)), self.frequencies[rarest])
        rarest_positions = self.positions[
            concat_ranges(self.offsets[rarest], self.frequencies[rarest])
        ]
        starts = (rarest_positions - rarest_first[phrase, 0])[:, None] - np.arange(
            slop + 1
        )
        candidates = distinct((phrase[:, None] << 32 | starts)[starts >= 0])
        phrase = candidates >> 32
        start = candidates & _POSITION_MASK

        for offsets in rarest_first.T[1:]:
            expected_pos = start + offsets[phrase]
            within_slop = (
                self.next_of(terms[phrase, offsets[phrase]], expected_pos)
                <= expected_pos + slop
            )
            phrase = phrase[within_slop]
            start = start[within_slop]
        if not slop:
            return phrase, start, start + lengths[phrase]

        end = start + 1
        for offset in range(1, terms.shape[1]):
            next_end = self.next_of(terms[phrase, offset], end) + 1
            end = np.where(offset < lengths[phrase], next_end, end)
        is_match = self.next_of(terms[phrase, 0], start) == start
        is_match &= end - start <= lengths[phrase] + slop
        return phrase[is_match], start[is_match], end[is_match]


def _search_segment(
    segment: dict[str, pa.Array], phrases: _Phrases, slop: int
) -> pa.RecordBatch:
    postings = _Postings(segment)
    doc_starts = lengths_to_offsets(segment["n_words"].to_numpy())
    segment_term_ids = (
        pc.index_in(phrases.vocabulary, segment["terms"]).fill_null(-1).to_numpy()
    )
    terms = segment_term_ids[phrases.terms]
    all_present = (terms >= 0).all(axis=1)
    terms = terms[all_present]
    lengths = phrases.lengths[all_present]
    items = phrases.items[all_present]

    # Offset spans by item and document so that merging never combines different items or documents.
    spans = [np.empty((2, 0), np.int64)]
    candidate_counts = postings.frequencies[terms].min(axis=1) * (slop + 1)
    for batch_slice in bounded_slices(candidate_counts, _CANDIDATE_BATCH_SIZE):
        phrase, start, end = postings.intersect(
            terms[batch_slice], lengths[batch_slice], slop
        )
        doc = np.searchsorted(doc_starts, start, side="right") - 1
        encoded_spans = (
            np.array((start, end)) + (items[batch_slice][phrase] << 32) + doc
        )
        spans.append(_merged(encoded_spans[:, end <= doc_starts[doc + 1]]))
    encoded_spans = _merged(np.concatenate(spans, axis=1))

    padded_doc_starts = doc_starts + np.arange(len(doc_starts))
    start, end = encoded_spans & _POSITION_MASK
    doc = np.searchsorted(padded_doc_starts, start, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": segment["doc_id"].take(doc),
            "text_hash": segment["text_hash"].take(doc),
            "item_id": phrases.item_ids.take(encoded_spans[0] >> 32),
            "start": start - padded_doc_starts[doc],
            "end": end - padded_doc_starts[doc],
        }
    )


def _merged(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals in a (2, n) array of starts and ends."""
    starts, ends = np.sort(spans, axis=1)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return np.array((starts[is_start], ends[np.roll(is_start, -1)]))

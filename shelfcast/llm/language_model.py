"""An n-gram language model with counts stored in a log-frequency Bloom filter.

Tokens are whitespace-separated words, with A to Z lowercased, followed by an end token, so a null
or empty text has one token. Every n-gram of every training text is counted, keyed by a 64-bit hash.
Unigram counts are exact, and higher-order n-grams are stored in the filter.

The unigram model uses add-one smoothing, `(c + 1) / (N + V + 1)`. Each higher order is interpolated
with the one below, with a weight that increases with the count of its context.

The model is a table of bounded-size shards, whose number grows with the corpus. A task processes a
range of shards, holding one in memory at a time. If the model is small enough, it is broadcast and
scoring needs no shuffle. Otherwise the distinct keys of each block of texts are shuffled to their
shards. Both strategies produce the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    GOLDEN_RATIO,
    distinct,
    lookup_sorted,
    mix64,
    run_start_mask,
    segment_sums,
)
from shelfcast.llm.bloom import build_filter, estimate_counts
from shelfcast.llm.texts import (
    TextArray,
    tokenize_lowercase,
    iter_chunks,
    sanitize_text,
)
from shelfcast.scaling.frames import union_by_name
from shelfcast.scaling.scratch import materialize

TEXT_BYTES_PER_SHARD = 8 * 2**20
BROADCAST_THRESHOLD_BYTES = 192 * 2**20
MAX_TASKS = 50_000

_SHARD_SCHEMA = "shard long, n_tokens long, n_types long, words binary, counts binary, bitmap binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_BLOCK_BYTES = 2 * 2**20

# Hashes of the start marker and end token. A key's lowest bit is set for higher-order n-grams.
_START, _END = np.uint64(1), np.uint64(2)
_NGRAM_FLAG = np.uint64(1)

# A context's weight approaches the maximum as its count grows, reaching half at _HALF_WEIGHT_COUNT.
_MAX_INTERPOLATION_WEIGHT = 0.6
_HALF_WEIGHT_COUNT = 100.0


@dataclass(frozen=True)
class ModelStats:
    """Model metadata needed for scoring, in addition to the n-gram counts."""

    order: int
    n_shards: int
    n_texts: int
    n_tokens: int
    n_types: int


@dataclass(frozen=True)
class LanguageModel:
    """The sorted shard table, with `shards_per_task` shards per partition, and its statistics."""

    shards: DataFrame
    shards_per_task: int
    n_bytes: int
    totals: ModelStats


def train_language_model(
    docs: DataFrame,
    *,
    order: int = 2,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
    max_tasks: int = MAX_TASKS,
) -> LanguageModel:
    """Count the n-grams of up to `order` tokens in the `text` of all rows, including duplicates.

    Counts are pre-aggregated per block of texts before the shuffle, so even the most frequent word
    sends its shard only one entry per block. `max_tasks` caps the number of shuffle partitions and
    does not affect the counts.
    """
    texts = docs.select(sanitize_text().alias("text"))
    n_texts, text_bytes = texts.select(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    n_shards = text_bytes * max(order - 1, 1) // text_bytes_per_shard + 1
    shards_per_task = ceil(n_shards / max_tasks)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _BLOCK_BYTES):
            keys, counts = np.unique(
                _NGrams.of(chunk["text"], order).keys, return_counts=True
            )
            yield _serialize_by_shard(
                n_shards, keys=keys, counts=counts.astype(np.uint32)
            )

    partial_counts = texts.mapInArrow(
        count_ngrams, "shard long, keys binary, counts binary"
    )
    sorted_counts = _partition_by_shard(
        partial_counts, n_shards, shards_per_task
    ).sortWithinPartitions("shard")
    shards = materialize(
        sorted_counts.mapInArrow(partial(_map_shards, _build_shard), _SHARD_SCHEMA)
    )
    shard_bytes = (
        F.octet_length("words") + F.octet_length("counts") + F.octet_length("bitmap")
    )
    agg_exprs = (
        F.zeroifnull(F.sum(column)) for column in (shard_bytes, "n_tokens", "n_types")
    )
    n_bytes, n_tokens, n_types = shards.select(*agg_exprs).first()
    stats = ModelStats(order, n_shards, n_texts, n_tokens, n_types)
    return LanguageModel(shards, shards_per_task, n_bytes, stats)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Score each `text`, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `n_known` counts the tokens seen in training. `score` is the text's log10 probability under the
    full model, and `base_score` under the unigram model. Both are 0 if the training set was empty.

    Every row is scored, including duplicates and texts of any length. Other columns are ignored.
    A null or empty text has only the end token, null ids stay null, and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    if model.n_bytes > broadcast_bytes:
        return _score_by_shuffle(texts, model)
    stats = model.totals
    shards = model.shards.select("shard", "words", "counts", "bitmap").toLocalIterator()
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        tuple(_ShardCounts.of(shards))
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_counts = partial(
            _ShardCounts(*broadcast_shards.value).look_up, stats.n_shards
        )
        return (
            _score_batch(chunk, stats, lookup_counts) for chunk in iter_chunks(batches)
        )

    return texts.mapInArrow(score_partition, _SCORE_SCHEMA)


def _score_by_shuffle(texts: DataFrame, model: LanguageModel) -> DataFrame:
    stats = model.totals

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _BLOCK_BYTES):
            rows = pa.ListArray.from_arrays([0, len(chunk)], chunk.to_struct_array())
            yield pa.record_batch({"rows": rows})

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, rows in zip(batch["block"], batch["rows"]):
                keys = distinct(
                    _NGrams.of(rows.values.field("text"), stats.order).keys.ravel()
                )
                shard_keys = _serialize_by_shard(stats.n_shards, keys=keys)
                yield shard_keys.append_column(
                    "block", pa.repeat(block_id, len(shard_keys))
                )

    def lookup_shard_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = _ShardCounts.of([])
        for batch in batches:
            if batch["block"].null_count:
                shard_data = batch[:1].select(["shard", "words", "counts", "bitmap"])
                shard = _ShardCounts.of(row.values() for row in shard_data.to_pylist())
                batch = batch[1:]
            requested_keys = TextArray.of(batch["keys"])
            counts = shard.look_up(stats.n_shards, requested_keys.data.view(np.uint64))
            serialized = _to_binary_array(counts, requested_keys.offsets // 8)
            yield batch.select(["block", "shard"]).append_column("counts", serialized)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        batch = pa.RecordBatch.from_struct_array(block["rows"][0].values)
        counts = _from_binary_array(
            responses.sort_by("shard")["counts"].combine_chunks(), np.float64
        )
        return pa.Table.from_batches([_score_batch(batch, stats, lambda keys: counts)])

    blocks = texts.mapInArrow(
        pack_blocks, "rows array<struct<doc_id: long, text: string>>"
    )
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    requests = blocks.mapInArrow(build_requests, "shard long, keys binary, block long")
    # A shard's data row has a null block, so it sorts first and is loaded before its requests.
    responses = (
        _partition_by_shard(
            union_by_name([requests, model.shards]),
            stats.n_shards,
            model.shards_per_task,
        )
        .select("shard", "block", "keys", "words", "counts", "bitmap")
        .sortWithinPartitions("shard", "block")
        .mapInArrow(
            partial(_map_shards, lookup_shard_counts),
            "block long, shard long, counts binary",
        )
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(score_block, _SCORE_SCHEMA)


def _partition_by_shard(
    df: DataFrame, n_shards: int, shards_per_task: int
) -> DataFrame:
    """Repartition `df` so that each partition holds `shards_per_task` consecutive shards."""
    return df.repartitionById(
        ceil(n_shards / shards_per_task), (F.col("shard") / shards_per_task).cast("int")
    )


def _map_shards(
    handle: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream each shard's rows through `handle`. `batches` must be sorted by shard."""

    def split_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(run_start_mask(batch["shard"].to_numpy())).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    for _, shard_batches in groupby(
        split_by_shard(), lambda batch: batch["shard"][0].as_py()
    ):
        yield from handle(shard_batches)


@dataclass(frozen=True)
class _NGrams:
    """Hashed n-grams, where `keys[n]` holds the key of the `(n + 1)`-gram ending at each token."""

    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> _NGrams:
        words = tokenize_lowercase(texts)
        tokens = np.insert(words.hashes(), words.offsets[1:], _END)
        offsets = words.offsets + np.arange(len(words.offsets))
        keys = [tokens & ~_NGRAM_FLAG]
        for _ in range(1, order):
            contexts = np.roll(keys[-1], 1)
            contexts[offsets[:-1]] = _START + np.uint64(2 * len(keys))
            keys.append(mix64(contexts * GOLDEN_RATIO + tokens) | _NGRAM_FLAG)
        return cls(np.array(keys), offsets)


def _score_batch(
    batch: pa.RecordBatch,
    stats: ModelStats,
    lookup_counts: Callable[[np.ndarray], np.ndarray],
) -> pa.RecordBatch:
    """Score a batch of texts. `lookup_counts` returns the counts of its sorted, distinct keys."""
    ngrams = _NGrams.of(batch["text"], stats.order)
    keys, inverse = np.unique(ngrams.keys, return_inverse=True)
    word_counts, *higher_order_counts = lookup_counts(keys)[inverse]
    unigram_prob = (word_counts + 1) / (stats.n_tokens + stats.n_types + 1)
    prob, clipped_counts = unigram_prob, word_counts
    for counts in higher_order_counts:
        context_counts = np.roll(clipped_counts, 1)
        context_counts[ngrams.offsets[:-1]] = stats.n_texts
        # An n-gram cannot be more frequent than its prefix or suffix, so clipping to their counts
        # corrects many of the Bloom filter's overestimates.
        clipped_counts = np.minimum(counts, np.minimum(context_counts, clipped_counts))
        weight = (
            _MAX_INTERPOLATION_WEIGHT
            * context_counts
            / (context_counts + _HALF_WEIGHT_COUNT)
        )
        prob = (
            weight * clipped_counts / np.maximum(context_counts, 1)
            + (1 - weight) * prob
        )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(ngrams.offsets),
            "n_known": segment_sums(word_counts > 0, ngrams.offsets),
            "base_score": segment_sums(np.log10(unigram_prob), ngrams.offsets),
            "score": segment_sums(np.log10(prob), ngrams.offsets),
        }
    )


def _shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign keys to shards by equal-width ranges, so sorted keys are also sorted by shard."""
    return ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).view(
        np.int64
    )


def _serialize_by_shard(n_shards: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Serialize the sorted `keys` and any parallel arrays into one row of bytes per shard."""
    shard_ids = _shard_ids(columns["keys"], n_shards)
    offsets = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(shard_ids))
    serialized = {
        name: _to_binary_array(values, offsets) for name, values in columns.items()
    }
    return pa.record_batch({"shard": shard_ids[offsets[:-1]], **serialized})


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return (
        TextArray(values.view(np.uint8), offsets * values.itemsize)
        .to_arrow()
        .cast(pa.binary())
    )


def _from_binary_array(serialized: pa.Array, dtype: type) -> np.ndarray:
    return TextArray.of(serialized).data.view(dtype)


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial `(keys, counts)` pairs into sorted, distinct keys and their total counts."""
    keys, counts = map(np.concatenate, zip(*partials))
    sort_idx = np.argsort(keys)
    keys = keys[sort_idx]
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.add.reduceat(counts[sort_idx], run_starts)


def _build_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partials = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    n_unmerged = 0
    for batch in batches:
        if n_unmerged > len(partials[0][0]):
            partials = [_merge_counts(partials)]
            n_unmerged = 0
        partials.append(
            (
                _from_binary_array(batch["keys"], np.uint64),
                _from_binary_array(batch["counts"], np.uint32),
            )
        )
        n_unmerged += len(partials[-1][0])
    keys, counts = _merge_counts(partials)
    if not len(keys):
        return
    is_word = keys & _NGRAM_FLAG == 0
    shard = {
        "shard": batch["shard"][0].as_py(),
        "n_tokens": int(counts[is_word].sum()),
        "n_types": int(is_word.sum()),
        "words": keys[is_word].tobytes(),
        "counts": counts[is_word].astype(np.min_scalar_type(counts.max())).tobytes(),
        "bitmap": build_filter(keys[~is_word], counts[~is_word]).tobytes(),
    }
    yield pa.RecordBatch.from_pylist([shard])


class _ShardCounts(NamedTuple):
    """The concatenated data of a set of shards. Shards with no keys are omitted."""

    shards: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    bitmaps: np.ndarray
    bitmap_offsets: np.ndarray

    @classmethod
    def of(cls, rows: Iterable[Iterable]) -> _ShardCounts:
        """Build from `(shard, words, counts, bitmap)` rows, which must be sorted by shard id."""
        shard_ids = []
        counts = [np.empty(0, np.uint8)]
        offsets = [0]
        words, bitmaps = bytearray(), bytearray()
        for shard_id, shard_words, shard_counts, bitmap in rows:
            if shard_words:
                itemsize = 8 * len(shard_counts) // len(shard_words)
                counts.append(np.frombuffer(shard_counts, f"u{itemsize}"))
            words += shard_words
            bitmaps += bitmap
            shard_ids.append(shard_id)
            offsets.append(len(bitmaps))
        words = np.frombuffer(words, np.uint64)
        bitmaps = np.frombuffer(bitmaps, np.uint8)
        return cls(
            np.array(shard_ids, int),
            words,
            np.concatenate(counts),
            bitmaps,
            np.array(offsets),
        )

    def look_up(self, n_shards: int, keys: np.ndarray) -> np.ndarray:
        """Return exact counts for words and Bloom filter estimates for higher-order n-grams."""
        counts = np.zeros(len(keys))
        is_word = keys & _NGRAM_FLAG == 0
        counts[is_word] = lookup_sorted(self.words, self.counts, keys[is_word], 0)
        shard_idx = lookup_sorted(
            self.shards, np.arange(len(self.shards)), _shard_ids(keys, n_shards), -1
        )
        probe_mask = ~is_word & (shard_idx >= 0)
        bitmap_bounds = self.bitmap_offsets[shard_idx[probe_mask] + [[0], [1]]]
        counts[probe_mask] = estimate_counts(
            self.bitmaps, keys[probe_mask], bitmap_bounds
        )
        return counts

"""Compute shingle sets, MinHash bands and odd sketches for a batch of texts.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a short bitmap for each MinHash
sample. Samples shared by two texts cancel in the XOR of their bitmaps, so the Hamming distance
estimates how many differ. The estimate is most precise when few differ, as with near-duplicates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from shelfcast.llm.arrays import (
    to_list_array,
    to_struct_array,
    distinct,
    mix64,
    lengths_to_offsets,
    run_start_mask,
)
from shelfcast.llm.texts import tokenize_lowercase

SIGNATURE_SCHEMA = "n_shingles long, digest binary, bands array<long>, sketch binary"

_SHINGLE_BATCH_SIZE = 1024
_COLUMN_BATCH_SIZE = 8192
_TEXT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and candidate search parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. A pair is a candidate if it matches in one of `bands` bands of
    `band_rows` samples, and the Hamming distance between its sketches is at most `slack` standard
    deviations above that expected at the threshold. The sketch size, `sketch_bits`, must be a
    multiple of 64. With the defaults, the false negative rate is about 3 in a million for pairs at
    exactly 80% similarity, and about 2 in a billion at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6
    sketch_bits: int = 512
    slack: float = 5.0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-empty text with fewer than `shingle_words` words is treated as a single shingle.
        """
        words = tokenize_lowercase(texts)
        shingle_hashes = words.window_hashes(words.hashes(), self.shingle_words)
        return [
            distinct(
                shingle_hashes[
                    start : min(max(end - self.shingle_words, start) + 1, end)
                ]
            )
            for start, end in pairwise(words.offsets.tolist())
        ]

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return a `SIGNATURE_SCHEMA` struct per text. Equal shingle sets have equal digests."""
        sets = self.shingle_sets(texts)
        starts = range(0, max(len(sets), 1), _TEXT_BATCH_SIZE)
        return pa.concat_arrays(
            [self._signed(sets[i : i + _TEXT_BATCH_SIZE]) for i in starts]
        )

    def odd_bits(self, n_std: float) -> float:
        """Return the mean Hamming distance at the threshold, plus `n_std` standard deviations."""
        n_samples = self.bands * self.band_rows
        n_bits = self.sketch_bits
        threshold = self.percent / 100
        n_flips = 2 * n_samples * (1 - threshold)
        parity_bias = math.exp(-2 * n_flips / n_bits)
        sampling_var = parity_bias**2 * 4 * n_samples * threshold * (1 - threshold)
        collision_var = n_bits / 4 * (1 - parity_bias**2) - n_flips * parity_bias**2
        return n_bits / 2 * (1 - parity_bias) + n_std * math.sqrt(
            sampling_var + collision_var
        )

    def plausible(self, distances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of candidate pairs, based on their `hamming_distances` and set sizes."""
        size_mask = 100 * sizes[:, None] >= self.percent * sizes
        return (distances <= self.odd_bits(self.slack)) & size_mask & size_mask.T

    def confirmed(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of near-duplicate pairs, based on their exact Jaccard similarity."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        overlap = _intersection_sizes(sets)
        return (overlap > 0) & (
            100 * overlap >= self.percent * (sizes[:, None] + sizes - overlap)
        )

    def _signed(self, sets: list[np.ndarray]) -> pa.StructArray:
        samples = self._samples(sets)
        bands = (
            samples.reshape(len(sets), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
        bit_idx = (samples % np.uint64(self.sketch_bits)).astype(np.int64)
        bit_idx += np.arange(len(sets))[:, None] * self.sketch_bits
        parity = (
            np.bincount(bit_idx.ravel(), minlength=len(sets) * self.sketch_bits) & 1
        )
        sketches = np.packbits(parity.reshape(len(sets), self.sketch_bits), axis=1)
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxh3_128_digest, sets), pa.binary()),
            bands=to_list_array(bands.ravel(), np.arange(len(sets) + 1) * self.bands),
            sketch=pa.array(map(bytes, sketches), pa.binary()),
        )

    def _samples(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a hash of the permutation id and MinHash value for each set and permutation."""
        permutation_ids = np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64)
        multipliers = mix64(permutation_ids).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full((len(sets), len(permutation_ids)), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, sets):
            odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(row, permuted.min(axis=0), out=row)
        return mix64(permutation_ids << np.uint64(32) | min_hashes)


def hamming_distances(sketches: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between rows of 64-bit words."""
    return np.bitwise_count(sketches[:, None] ^ sketches).sum(axis=2, dtype=np.int32)


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal is not meaningful."""
    members = np.concatenate(sets)
    sort_idx = np.argsort(members)
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        sort_idx
    ]
    is_first = run_start_mask(members[sort_idx])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_ids = set_ids[is_shared]
    columns = lengths_to_offsets(is_first[is_shared])[1:] - 1
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    batch_starts = np.flatnonzero(
        run_start_mask(columns // _COLUMN_BATCH_SIZE)
    ).tolist()
    for start, end in pairwise([*batch_starts, len(columns)]):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap

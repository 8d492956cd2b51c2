"""A log-frequency Bloom filter (Talbot and Osborne, 2007) for compact approximate counts.

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level up
to that one. A lookup probes successive levels until the first miss. Levels are therefore never
underestimated, and are overestimated in about 1% of lookups.
"""

from collections.abc import Iterator

import numpy as np

from shelfcast.llm.arrays import mix64

_LEVEL_GROWTH_FACTOR = 1.5
_BITS_PER_INSERTION = 10
_NUM_HASHES = 5

# Level n covers counts in [_LEVEL_STARTS[n], _LEVEL_STARTS[n + 1]) and decodes to their midpoint.
_LEVEL_STARTS = np.unique(
    np.append(0, np.ceil(_LEVEL_GROWTH_FACTOR ** np.arange(106)).astype(np.int64))
)
_LEVEL_MIDPOINTS = (_LEVEL_STARTS[:-1] + _LEVEL_STARTS[1:] - 1) / 2


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a bit-packed filter sized for the distinct 64-bit `keys` and their `counts`."""
    levels = np.searchsorted(_LEVEL_STARTS, counts, side="right") - 1
    bits = np.zeros(8 * (int(levels.sum()) * _BITS_PER_INSERTION // 8 + 8), bool)
    for level in range(1, levels.max(initial=0) + 1):
        for positions in _bit_positions(keys, level, len(bits)):
            bits[positions] = True
        keys = keys[levels > level]
        levels = levels[levels > level]
    return np.packbits(bits, bitorder="little")


def estimate_counts(
    bitmaps: np.ndarray, keys: np.ndarray, byte_ranges: np.ndarray | None = None
) -> np.ndarray:
    """Estimate the counts of `keys`, returning 0 for keys not found in the filter.

    For concatenated filters, the two rows of `byte_ranges` hold the start and end offsets of each
    key's filter.
    """
    if byte_ranges is None:
        byte_ranges = np.broadcast_to([[0], [len(bitmaps)]], (2, len(keys)))
    levels = np.zeros(len(keys), np.int64)
    candidates = np.arange(len(keys))
    for level in range(1, len(_LEVEL_MIDPOINTS)):
        is_hit, (start, end) = (
            np.ones(len(candidates), np.uint8),
            byte_ranges[:, candidates],
        )
        for positions in _bit_positions(keys[candidates], level, 8 * (end - start)):
            is_hit &= bitmaps[start + (positions >> 3)] >> (positions & 7).astype(
                np.uint8
            )
        candidates = candidates[is_hit.view(bool)]
        if not len(candidates):
            break
        levels[candidates] = level
    return _LEVEL_MIDPOINTS[levels]


def _bit_positions(
    keys: np.ndarray, level: int, n_bits: np.ndarray | int
) -> Iterator[np.ndarray]:
    """Yield bit positions for `keys` at one level by double hashing. Requires `n_bits` < 2**32."""
    hashes = mix64(keys + np.uint64(level))
    n_bits = np.asarray(n_bits, np.uint64)
    probe = hashes.astype(np.uint32)
    step = (hashes >> np.uint64(32)).astype(np.uint32)
    for _ in range(_NUM_HASHES):
        yield (probe * n_bits >> np.uint64(32)).view(np.int64)
        probe = probe + step

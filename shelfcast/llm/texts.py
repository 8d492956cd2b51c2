"""Vectorized text processing within a task, in chunks of bounded size.

A chunk stores whole texts as one flat array of UTF-8 bytes, so per-byte and per-word operations run
in NumPy and Arrow. Task memory scales with the chunk size or the longest text, whichever is larger.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfcast.llm.arrays import (
    GOLDEN_RATIO,
    bounded_slices,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    segment_sums,
)

CHUNK_BYTES = 2**20


def byte_mask(pattern: bytes) -> np.ndarray:
    """Return a 256-entry boolean mask of the byte values matching the character class `pattern`."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NON_WHITESPACE = byte_mask(rb"[^\x20\x09-\x0D]")
# Word characters in lowercased text: lowercase ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
UTF8_START_BYTES = byte_mask(rb"[^\x80-\xBF]")


def sanitize_text(column_name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to the sanitized `text` column as an Arrow UDF, one chunk at a time."""

    def process_chunks(texts: pa.Array) -> pa.Array:
        slices = bounded_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
        return pa.concat_arrays([func(texts[chunk_slice]) for chunk_slice in slices])

    return F.arrow_udf(process_chunks, return_type)(sanitize_text())


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into chunks with about `chunk_bytes` of `text`, which must not be null."""
    for batch in batches:
        for chunk_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[chunk_slice]


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts.

    Text `i` has the tokens in `offsets[i]:offsets[i + 1]`. Token `n` is `vocabulary[codes[n]]` and
    spans the bytes `starts[n]:ends[n]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts()) - np.arange(len(self.codes))

    def keys_in_text(self) -> np.ndarray:
        """Return a composite key per token: text index in the upper 32 bits, token code below."""
        return offsets_to_parent_indices(self.offsets) << 32 | self.codes

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across chunks."""
        hashes = map(xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False))
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))[self.codes]

    def window_hashes(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Combine `hashes` over the window of `width` tokens starting at each token.

        Windows are truncated at text boundaries.
        """
        remaining, combined = self.remaining(), hashes
        for _ in range(1, width):
            shifted = np.where(remaining > 1, np.roll(combined, -1), np.uint64(0))
            combined = hashes + shifted * GOLDEN_RATIO
        return mix64(combined)


@dataclass(frozen=True)
class TextArray:
    """A batch of UTF-8 texts in a flat buffer. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextArray:
        """Create a `TextArray` from an Arrow string or binary array with no nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def mapped(self, lookup: np.ndarray) -> np.ndarray:
        """Map each byte through a lookup table of 256 booleans or bytes."""
        return np.frombuffer(
            bytearray(self.data).translate(lookup.tobytes()), lookup.dtype
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that match a `byte_mask`."""
        return segment_sums(self.mapped(mask), self.offsets)

    def classes(self, classify: Callable[[list[str]], Sequence[int]]) -> np.ndarray:
        """Return each byte's character class (0-255). `classify` takes a batch of characters."""
        classes = self.mapped(np.array(classify(list(map(chr, range(256)))), np.uint8))
        non_ascii_indices = np.flatnonzero(self.data >= 0x80)
        non_ascii_bytes = self.data[non_ascii_indices]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        unique_code_points, inverse = np.unique(code_points, return_inverse=True)
        char_classes = np.array(
            classify(list(map(chr, unique_code_points.tolist()))), np.uint8
        )
        classes[non_ascii_indices] = char_classes[inverse][
            np.cumsum(UTF8_START_BYTES[non_ascii_bytes]) - 1
        ]
        return classes

    def tokens(self, in_token: np.ndarray) -> Tokens:
        """Tokenize each text into maximal runs of bytes where `in_token` is true."""
        continues_token = np.zeros(len(in_token) + 1, bool)
        continues_token[1:-1] = in_token[:-1] & in_token[1:]
        continues_token[self.offsets] = False
        starts = np.flatnonzero(in_token & ~continues_token[:-1])
        ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1
        encoded = (
            TextArray(self.data[in_token], lengths_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        offsets = np.searchsorted(starts, self.offsets)
        return Tokens(
            encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, ends
        )


def tokenize_lowercase(strings: pa.Array, mask: np.ndarray = NON_WHITESPACE) -> Tokens:
    """Lowercase ASCII letters in `strings`, then tokenize into runs of bytes matching `mask`."""
    texts = TextArray.of(pc.ascii_lower(strings))
    return texts.tokens(texts.mapped(mask))

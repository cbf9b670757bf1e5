"""Vectorized 64-bit hashing of words and word shingles over batches of texts."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of this size to keep temporary arrays small, regardless of batch size.
_SLICE_BYTES = 512 * 1024

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Hashes(NamedTuple):
    """A ragged array of hashes, where text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of hashes per text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def where(self, mask: np.ndarray) -> "Hashes":
        """Filter the hashes with a boolean mask."""
        indices = np.flatnonzero(mask)
        return Hashes(self.values[indices], np.searchsorted(indices, self.bounds))

    def sorted(self) -> "Hashes":
        """Return a copy with each text's hashes sorted in ascending order."""
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        return Hashes(values, self.bounds)

    def changes(self) -> np.ndarray:
        """Return a mask of hashes that are first in their text or differ from the previous hash."""
        changed = np.ones(len(self.values) + 1, bool)
        changed[1:-1] = self.values[1:] != self.values[:-1]
        changed[self.bounds] = True
        return changed[:-1]

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow array with one list of signed integers per text."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into one or more slices of about ``_SLICE_BYTES``, keeping texts whole."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8, with a space before each text and one at the end.

    Returns the bytes and the offsets of these separators.
    """
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return b" ".join([b"", *encoded, b""]), offsets


def hash_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each non-empty span of ``data``, reading it in eight-byte blocks."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    block_counts = (stops - starts + 7) >> 3
    first_block_indices = np.cumsum(block_counts) - block_counts
    offsets = np.repeat(starts - 8 * first_block_indices, block_counts) + 8 * np.arange(
        block_counts.sum()
    )
    remaining_bytes = np.repeat(stops, block_counts) - offsets
    blocks = uint64_view[offsets] << (8 * np.maximum(8 - remaining_bytes, 0)).view(
        np.uint64
    )
    return np.add.reduceat(
        _mix_bits(_mix_bits(blocks) + remaining_bytes.view(np.uint64)),
        first_block_indices,
    )


def extend_hashes(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one word."""
    return sequence_hashes * _GOLDEN + word_hashes


def hash_words(texts: pa.Array) -> Hashes:
    """Split texts on ASCII whitespace and hash the words in order, lowercasing ASCII letters."""
    data, offsets = concat_utf8(texts)
    word_mask = np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts, stops = boundaries[0::2], boundaries[1::2]
    return Hashes(
        hash_spans(data.lower(), starts, stops), np.searchsorted(starts, offsets)
    )


def build_shingle_sets(word_hashes: Hashes, shingle_size: int) -> Hashes:
    """Return each text's sorted, distinct shingle hashes.

    A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
    """
    total_words = len(word_hashes.values)
    word_counts = word_hashes.sizes()
    remaining_words = np.repeat(word_hashes.bounds[1:], word_counts) - np.arange(
        total_words
    )
    padded = np.concatenate([word_hashes.values, np.zeros(shingle_size, np.uint64)])
    hashes = word_hashes.values
    for offset in range(1, shingle_size):
        hashes = np.where(
            remaining_words > offset,
            extend_hashes(hashes, padded[offset : offset + total_words]),
            hashes,
        )
    is_complete = remaining_words >= np.repeat(
        np.minimum(word_counts, shingle_size), word_counts
    )
    shingles = Hashes(_mix_bits(hashes), word_hashes.bounds).where(is_complete).sorted()
    return shingles.where(shingles.changes())


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))

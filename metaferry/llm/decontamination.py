"""Find exact and approximate matches of benchmark items in documents.

An item that allows k word edits is split into k + 1 pieces. Each edit affects at most one piece,
so every occurrence contains at least one piece unchanged. Documents are scanned for the pieces,
and the region around each hit is verified with Myers' edit distance. There are no false negatives
within the edit budget, and the documents are never shuffled.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from metaferry.llm import words
from metaferry.llm.edit_distance import find_best_match
from metaferry.llm.frames import coalesce_text
from metaferry.runtime import materialize, union_all

# Approximate text size of each broadcast block of items. Each block costs one corpus scan.
BLOCK_BYTES = 16 * 1024 * 1024

# Kana and Han ideographs. These scripts have no spaces, so each character is treated as a word.
_UNSPACED_FIRST, _UNSPACED_LAST = 0x3040, 0x9FFF

# Number of leading bits of a piece's hash used to prefilter candidates before the exact lookup.
_FILTER_BITS = 24

_MATCHES_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(["item_id", "item_words", "distance", "start", "end"], pa.int64())
    )
)


@dataclass(frozen=True)
class MatchTolerance:
    """Limits on how much a matching passage may differ from a benchmark item.

    Up to ``percent`` of the item's words may be inserted, deleted or substituted, provided that
    each piece still has at least ``piece_words`` words. Items with fewer than ``min_words`` words
    are skipped because they match by chance.
    """

    percent: int = 20
    piece_words: int = 3
    min_words: int = 5

    def budget(self, n_words: int) -> int:
        """Return the maximum number of edits allowed for an item of ``n_words`` words."""
        return max(
            0, min(n_words * self.percent // 100, n_words // self.piece_words - 1)
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return one row per document row and matching ``benchmark`` item (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``item_words``, the minimum word edit ``distance``, and the
    ``start`` and ``end`` code point offsets of the first passage at that distance. Words are runs
    of letters and digits; case, punctuation and spacing are ignored. Null and empty texts never
    match, null ids are preserved, items are deduplicated, and other columns are ignored.
    """
    return union_all(
        finalize(docs.select("doc_id", inline(matches)))
        for matches, finalize in _iter_block_searches(benchmark, tolerance)
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    for matches, finalize in _iter_block_searches(benchmark, tolerance):
        docs = finalize(docs.where(size(matches) == 0))
    return docs


def _iter_block_searches(
    benchmark: DataFrame, tolerance: MatchTolerance
) -> Iterator[tuple[Column, Callable[[DataFrame], DataFrame]]]:
    """Yield, per block of items, a match expression over ``text`` and a finalizer for its result.

    Only one block is broadcast at a time, so all results except the last must be materialized.
    """
    items_df = materialize(
        benchmark.select("item_id", coalesce_text("text").alias("text")).distinct()
    )
    total_bytes = items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    last_block_id = total_bytes // BLOCK_BYTES
    item_block_id = pmod(xxhash64("item_id", "text"), lit(last_block_id + 1))
    for block_id in range(last_block_id + 1):
        block = items_df.sparkSession.sparkContext.broadcast(
            items_df.where(item_block_id == block_id).toArrow()
        )
        yield _find_block_matches(block, tolerance), (
            materialize if block_id < last_block_id else lambda df: df
        )
        if block_id < last_block_id:
            block.destroy()


def _find_block_matches(block: Broadcast, tolerance: MatchTolerance) -> Column:
    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _PieceIndex(block.value, tolerance)
        for texts in batches:
            slice_results = (
                index.search(texts[batch_slice].to_pylist())
                for batch_slice in words.iter_batch_slices(texts)
            )
            yield pa.array(
                [matches for result in slice_results for matches in result],
                _MATCHES_TYPE,
            )

    return search(coalesce_text("text"))


class _TokenizedBatch(NamedTuple):
    """Word hashes for a batch of texts, with each word's start and end offsets in its own text."""

    hashes: words.Hashes
    starts: np.ndarray
    ends: np.ndarray


def _build_case_folding_table() -> np.ndarray:
    """Map each 16-bit code point to lowercase if it is a letter, mark or digit, otherwise to 0."""
    characters = map(chr, range(0x10000))
    folded = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in characters
    ]
    return np.array(folded, np.uint16)


def _tokenize(texts: list[str], folding_table: np.ndarray) -> _TokenizedBatch:
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.int32
    )
    folded = folding_table.take(code_points, mode="clip")
    is_word_char = folded > 0
    is_spaced_script = is_word_char & (
        (folded < _UNSPACED_FIRST) | (folded > _UNSPACED_LAST)
    )
    is_boundary = ~(is_spaced_script[1:] & is_spaced_script[:-1])
    starts, ends = (
        np.flatnonzero(mask & is_boundary) + 1
        for mask in (is_word_char[1:], is_word_char[:-1])
    )
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    hashes = words.Hashes(
        words.hash_spans(folded.tobytes(), 2 * starts, 2 * ends),
        np.searchsorted(starts, text_offsets),
    )
    base_offsets = np.repeat(text_offsets[:-1], hashes.sizes())
    return _TokenizedBatch(hashes, starts - base_offsets, ends - base_offsets)


class _PieceIndex:
    """An inverted index from piece hash to item and word offset, for one block of items."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        self._tolerance = tolerance
        self._folding = _build_case_folding_table()
        self._ids = items["item_id"].to_pylist()
        self._items: list[np.ndarray] = []
        for batch_slice in words.iter_batch_slices(items["text"]):
            hashes = _tokenize(
                items["text"][batch_slice].to_pylist(), self._folding
            ).hashes
            self._items += [
                hashes.values[start:stop]
                for start, stop in pairwise(hashes.bounds.tolist())
            ]
        self._places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._known = np.zeros(1 << _FILTER_BITS, bool)
        postings_by_length = self._pieces()
        self._lengths = set(postings_by_length)
        for length, postings in postings_by_length.items():
            pieces = np.array(
                [
                    self._items[item_idx][offset : offset + length]
                    for item_idx, offset in postings
                ]
            )
            keys = pieces[:, 0]
            for column in pieces.T[1:]:
                keys = words.extend_hashes(keys, column)
            self._known[_get_filter_slots(keys)] = True
            for key, posting in zip(keys.tolist(), postings):
                self._places[key].append(posting)

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return the best match of each item found in each text, following ``_MATCHES_TYPE``."""
        hashes, starts, ends = _tokenize(texts, self._folding)
        matches = [[] for _ in texts]
        for (doc_idx, item_idx), candidate_starts in self._hits(hashes).items():
            pattern = self._items[item_idx].tolist()
            budget = self._tolerance.budget(len(pattern))
            verified_matches = []
            for low, high in _merge_candidate_windows(
                candidate_starts, len(pattern), budget
            ):
                low = max(low, hashes.bounds[doc_idx])
                high = min(high, hashes.bounds[doc_idx + 1])
                if match := find_best_match(
                    pattern, hashes.values[low:high].tolist(), budget
                ):
                    verified_matches.append(
                        (match.distance, low + match.start, low + match.stop - 1)
                    )
            if verified_matches:
                distance, first_word, last_word = min(verified_matches)
                span = starts[first_word], ends[last_word]
                matches[doc_idx].append(
                    (self._ids[item_idx], len(pattern), distance, *span)
                )
        return matches

    def _pieces(self) -> dict[int, list[tuple[int, int]]]:
        """Return the item index and word offset of each piece, grouped by piece length."""
        postings_by_length = defaultdict(list)
        for item_idx, n_words in enumerate(map(len, self._items)):
            if n_words >= max(1, self._tolerance.min_words):
                n_pieces = self._tolerance.budget(n_words) + 1
                for start, stop in pairwise(
                    n_words * i // n_pieces for i in range(n_pieces + 1)
                ):
                    postings_by_length[stop - start].append((item_idx, start))
        return postings_by_length

    def _hits(self, hashes: words.Hashes) -> dict[tuple[int, int], set[int]]:
        """Return the candidate start word indices implied by piece hits, by document and item."""
        candidate_starts = defaultdict(set)
        ngram_hashes = hashes.values
        for length in range(1, max(self._lengths, default=0) + 1):
            if length in self._lengths:
                filter_hits = np.flatnonzero(
                    self._known.take(_get_filter_slots(ngram_hashes))
                )
                doc_indices = np.searchsorted(hashes.bounds, filter_hits, "right") - 1
                for word_idx, doc_idx, key in zip(
                    filter_hits.tolist(),
                    doc_indices.tolist(),
                    ngram_hashes[filter_hits].tolist(),
                ):
                    for item_idx, offset in self._places.get(key, ()):
                        candidate_starts[doc_idx, item_idx].add(word_idx - offset)
            ngram_hashes = words.extend_hashes(
                ngram_hashes[:-1], hashes.values[length:]
            )
        return candidate_starts


def _get_filter_slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _merge_candidate_windows(
    candidate_starts: set[int], n_words: int, budget: int
) -> list[list[int]]:
    """Return the word ranges that may contain the item, merged so no word is verified twice."""
    merged: list[list[int]] = []
    for start in sorted(candidate_starts):
        low = start - budget
        high = start + n_words + budget
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged

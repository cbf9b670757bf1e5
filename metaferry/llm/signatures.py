"""Token-combination prefix signatures. Any two similar sets are guaranteed to share at least one.

Implements the k-wise prefix filter of Wang et al., "Local Similarity Search for Unstructured Text"
(2016). Shingles follow one global order, by ascending frequency. Each shingle is assigned a class
by frequency and a group within that class by hash. A rare shingle is a signature by itself.
Frequent shingles form signatures only as pairs or triples within a group, which are far more
selective.

Two sets with no common signature can share at most k - 1 shingles of a k-wise group, so every
additional shingle in that group must be missing from the other set. The prefix is extended until
the maximum possible overlap falls below what the similarity threshold requires.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from operator import xor

# Document frequencies above which shingles are combined into pairs and triples, respectively.
FREQUENCY_CLASS_LIMITS = (32, 1024)


def compute_prefix_signatures(
    shared_shingles: Sequence[tuple[int, int]],
    set_size: int,
    threshold_pct: int,
    class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
) -> dict[int, int]:
    """Map each of a set's prefix signatures to its overlap upper bound (``reach`` in the index).

    ``shared_shingles`` lists ``(frequency, shingle)`` in ascending order for the shingles that
    also occur in another set; ``set_size`` counts all shingles. The bound is the maximum overlap
    with any set that shares this signature but no earlier one.
    """
    min_overlap = _min_overlap(set_size, threshold_pct)
    # Both sets in a pair must group their shingles identically, so both use the smaller set's size.
    bit_lengths = range(min_overlap.bit_length(), set_size.bit_length() + 1)
    signatures: dict[int, int] = {}
    for num_groups in {
        _groups_per_class(bit_length, threshold_pct, len(class_limits) + 1)
        for bit_length in bit_lengths
    }:
        for signature, max_overlap in _iter_signatures(
            shared_shingles,
            min_overlap,
            class_limits if num_groups else (),
            num_groups or 1,
        ):
            signatures[signature] = max(max_overlap, signatures.get(signature, 0))
    return signatures


def _iter_signatures(
    shared_shingles: Sequence[tuple[int, int]],
    min_overlap: int,
    class_limits: Sequence[int],
    num_groups: int,
) -> Iterator[tuple[int, int]]:
    max_overlap = len(shared_shingles)
    seen_by_group = defaultdict(list)
    for frequency, shingle in shared_shingles:
        if max_overlap < min_overlap:
            return
        num_extra_shingles = bisect_left(class_limits, frequency)
        group_shingles = (
            seen_by_group[num_extra_shingles, shingle % num_groups]
            if num_extra_shingles
            else []
        )
        for extra_shingles in combinations(group_shingles, num_extra_shingles):
            yield reduce(xor, extra_shingles, shingle), max_overlap
        if len(group_shingles) >= num_extra_shingles:
            max_overlap -= 1
        group_shingles.append(shingle)


def _groups_per_class(bit_length: int, threshold_pct: int, num_classes: int) -> int:
    """Return the group count for sets whose size has ``bit_length`` bits.

    One group per shingle that a set may be missing keeps the number of combinations linear in the
    set size. However, the required overlap must exceed what all groups combined can share without
    a common signature. Returns 0 if the sets are too small to use combinations.
    """
    set_size = 1 << (bit_length - 1)
    min_overlap = _min_overlap(set_size, threshold_pct)
    undetected_overlap = max(1, sum(range(num_classes)))
    return min(max(1, set_size - min_overlap), (min_overlap - 1) // undetected_overlap)


def _min_overlap(set_size: int, threshold_pct: int) -> int:
    return -(-set_size * threshold_pct // 100)

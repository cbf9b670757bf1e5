"""Approximate matching of token sequences using Myers' bit-parallel algorithm (1999)."""

from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A span ``text[start:stop]`` and its Levenshtein ``distance`` from the pattern."""

    distance: int
    start: int
    stop: int


def find_best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_distance: int
) -> Match | None:
    """Return the span of ``text`` closest to ``pattern``, or None if beyond ``max_distance``.

    Ties are broken by earliest end, then by shortest length.
    """
    distance, stop = _find_best_match_end(pattern, text)
    if distance > max_distance:
        return None
    _, length = _find_best_match_end(pattern[::-1], reversed(text[:stop]))
    return Match(distance, stop - length, stop)


def _find_best_match_end(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance of any span of ``text``, and where the first such span ends.

    Each column of the distance matrix is encoded as two bit vectors, marking the rows with a
    vertical delta of +1 and of -1. Python's arbitrary-precision integers allow any pattern length.
    """
    token_masks: dict[Hashable, int] = {}
    for row, token in enumerate(pattern):
        token_masks[token] = token_masks.get(token, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = (full_mask + 1) >> 1
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    best_stop = 0
    for stop, token in enumerate(text, 1):
        match_mask = token_masks.get(token, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | (full_mask ^ (diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            if distance < min_distance:
                min_distance, best_stop = distance, stop
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero
    return min_distance, best_stop

"""Apply span replacements to text."""

from collections.abc import Iterable
from typing import NamedTuple


class Edit(NamedTuple):
    """A replacement of code points ``start`` to ``end`` of the original text with ``text``."""

    start: int
    end: int
    text: str


def resolve_overlaps(edits: Iterable[Edit], text_length: int) -> list[Edit]:
    """Sort edits by start, end and text, and clip them to ``text_length``.

    An overlapping edit is trimmed to exclude the range that an earlier edit already replaces.
    """
    clipped, prev_end = [], 0
    for edit in sorted(edits):
        start = min(max(edit.start, prev_end), text_length)
        prev_end = min(max(edit.end, start), text_length)
        clipped.append(Edit(start, prev_end, edit.text))
    return clipped


def apply_edits_to_span(text: str, start: int, end: int, edits: Iterable[Edit]) -> str:
    """Return ``text[start:end]`` after applying sorted, non-overlapping edits within that span."""
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.text]
        start = edit.end
    return "".join([*parts, text[start:end]])


def apply_text_edits(text: str, edits: Iterable[Edit]) -> str:
    """Apply edits to the entire text, resolving any overlaps first."""
    return apply_edits_to_span(text, 0, len(text), resolve_overlaps(edits, len(text)))

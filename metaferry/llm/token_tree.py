"""A segment tree that incrementally updates token counts as a text is edited.

A byte-level BPE tokenizer first splits a text into pre-tokens and never merges across them. Each
leaf covers a chunk of whole pre-tokens, so the leaf counts sum to the text's token count. Each
node stores its subtree's code point and token totals, in heap order with the root at index 1.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import zip_longest

from metaferry.llm.edits import Edit, resolve_overlaps, apply_edits_to_span

# Positions that are pre-token boundaries regardless of the wider context: before the first space
# or newline after a word, and before a comma or full stop after a letter or digit.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \n]|(?<=[^\W_])[,.，。]")


@dataclass
class _LeafRange:
    """Leaves ``first`` to ``last``, covering code points ``start`` to ``end``, and their edits."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]


@dataclass
class TokenTree:
    """Code point and token counts for one text.

    ``count`` returns the token count of a leaf, which covers about ``leaf_chars`` code points.
    """

    count: Callable[[str], int]
    leaf_chars: int
    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(
        cls, text: str, count_tokens: Callable[[str], int], leaf_chars: int
    ) -> "TokenTree":
        """Build a tree by tokenizing the full text."""
        chunks = _split_into_chunks(text, leaf_chars)
        return cls(
            count_tokens,
            leaf_chars,
            _build_sum_tree(map(len, chunks)),
            _build_sum_tree(map(count_tokens, chunks)),
        )

    def apply(self, text: str, edits: Iterable[Edit]) -> tuple[str, int]:
        """Update the counts; return the edited text and the number of code points retokenized."""
        parts, cursor, updates = [], 0, {}
        for region in self._regions(resolve_overlaps(edits, len(text))):
            edited_text = apply_edits_to_span(
                text, region.start, region.end, region.edits
            )
            parts += [text[cursor : region.start], edited_text]
            cursor = region.end
            updates.update(self._refill(region, edited_text))
        if any(len(leaves) > 1 for leaves in updates.values()):
            self._regrow(updates)
        else:
            for node, (leaf,) in updates.items():
                self._update(node, *leaf)
        return "".join([*parts, text[cursor:]]), sum(map(len, parts[1::2]))

    def _regions(self, edits: list[Edit]) -> list[_LeafRange]:
        """Return the leaf ranges affected by the edits, with one code point of context per side.

        The code points on both sides of a boundary are unchanged, so it stays a safe split point.
        """
        regions: list[_LeafRange] = []
        for edit in edits:
            first_leaf, start = self._leaf_at(edit.start - 1)
            last_leaf, last_start = self._leaf_at(edit.end)
            if not regions or first_leaf > regions[-1].last:
                regions.append(_LeafRange(first_leaf, last_leaf, start, start, []))
            regions[-1].last, regions[-1].end = (
                last_leaf,
                last_start + self.chars[last_leaf],
            )
            regions[-1].edits.append(edit)
        return regions

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at a position, clamped to the text."""
        position = max(0, min(position, self.chars[1] - 1))
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _refill(
        self, region: _LeafRange, text: str
    ) -> dict[int, list[tuple[int, int]]]:
        """Rechunk a region into new leaves by node. Leaves may grow to twice their usual size."""
        nodes = range(region.first, region.last + 1)
        chars_per_node = -(-len(text) // len(nodes))
        chunk_size = (
            max(1, chars_per_node)
            if chars_per_node <= 2 * self.leaf_chars
            else self.leaf_chars
        )
        leaves = [
            (len(chunk), self.count(chunk))
            for chunk in _split_into_chunks(text, chunk_size)
        ]
        assignments = zip_longest(nodes, leaves[: len(nodes)], fillvalue=(0, 0))
        leaves_by_node = {node: [leaf] for node, leaf in assignments}
        leaves_by_node[region.last] += leaves[len(nodes) :]
        return leaves_by_node

    def _update(self, node: int, char_count: int, token_count: int) -> None:
        char_delta = char_count - self.chars[node]
        token_delta = token_count - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _regrow(self, updates: dict[int, list[tuple[int, int]]]) -> None:
        """Rebuild the tree to fit additional leaves, reusing the counts of unchanged ones."""
        nodes = range(len(self.chars) // 2, len(self.chars))
        leaf_groups = (
            updates.get(node, [(self.chars[node], self.tokens[node])]) for node in nodes
        )
        leaves = [leaf for group in leaf_groups for leaf in group if leaf[0]]
        self.chars, self.tokens = (_build_sum_tree(counts) for counts in zip(*leaves))


def _split_into_chunks(text: str, chunk_size: int) -> list[str]:
    """Split text into chunks ending at the first safe boundary after ``chunk_size`` code points."""
    chunks, start = [], 0
    while start < len(text):
        boundary = _SAFE_SPLIT_PATTERN.search(text, start + chunk_size)
        end = boundary.start() if boundary else len(text)
        chunks.append(text[start:end])
        start = end
    return chunks


def _build_sum_tree(values: Iterable[int]) -> list[int]:
    leaves = list(values)
    width = 1 << max(0, len(leaves) - 1).bit_length()
    tree = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree

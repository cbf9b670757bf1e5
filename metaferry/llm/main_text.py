"""Extract the main text of web pages using tag-path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios" (2013): an article's blocks share a few
root-to-leaf tag paths that have high text and punctuation counts per block.

1. Aggregate: sum text length, link length and punctuation per path, excluding paths through
   elements marked as boilerplate.
2. Fuse: take the geometric mean of the per-block and per-container ratios, which distinguishes a
   single article from many comments. Penalize a path for links in or next to it and for its
   distance from the headline.
3. Smooth: propagate the best path's score to other paths, weighted by how close they branch off,
   and give all paths in a branch that branch's highest score. This retains headings, lists and
   tables between paragraphs.
4. Threshold: keep the blocks of every path that reaches a given fraction of the best score.

Paths are scored per page, so there is no shuffle and no site can become a hot key.
"""

import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from metaferry.llm.frames import coalesce_text
from metaferry.llm.furniture import is_article_heading, remove_boilerplate
from metaferry.llm.html_blocks import (
    Block,
    Element,
    parse_blocks,
    compute_subtree_totals,
)

_PUNCTUATION = ".,;:!?。，、！？"

# Non-semantic container tags, and tags that appear almost exclusively in articles.
_GENERIC_TAGS = ("div", "section")
_SUPPORTING_CONTENT_TAGS = ("blockquote", "figcaption", "pre", "td", "th")

# Paths above this link density are treated as navigation.
_MAX_LINK_DENSITY = 0.6

# Score multiplier per tree level between a path and the headline, capped at two levels.
_HEADLINE_DECAY = 0.3

# Fraction of the best score added to a side branch within the article.
_BRANCH_SCORE_WEIGHT = 0.5

# Baseline subtracted from paths far from the best path. It is roughly the score of one paragraph,
# which even a site notice would reach.
_STRAY_SCORE = 30


def extract_main_text(pages: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Add ``text``, the main text of the full page in ``html``, and its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines. Null, empty and boilerplate-only pages produce an empty string. Rows
    are processed independently, so IDs and duplicate rows do not affect the result.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_text_from_html(page.as_py(), threshold) for page in html_batch),
            pa.string(),
        )

    extracted_df = pages.withColumn("text", extract(coalesce_text("html")))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_text_from_html(html: str, threshold: float = 0.8) -> str:
    """Return the text of blocks whose path scores at least ``threshold`` times the best score."""
    page = _Page(html)
    scores = page.fused_scores()
    if not scores:
        return ""
    content_paths = {
        path for path, score in page.smoothed(scores).items() if score >= threshold
    }
    return "\n".join(
        block.text
        for block in page.blocks
        if page.path_of[block.element] in content_paths
    )


class _Page:
    """A parsed page with its non-boilerplate blocks grouped by tag-path ID."""

    def __init__(self, html: str):
        self.elements, all_blocks = parse_blocks(html)
        self.blocks = remove_boilerplate(self.elements, all_blocks)
        self._sizes = self._counts([block.element for block in self.blocks])
        self._whole_page = self._above([block.element for block in all_blocks])
        self.path_of = self._number_paths()
        self._by_path: dict[int, list[Block]] = defaultdict(list)
        for block in self.blocks:
            self._by_path[self.path_of[block.element]].append(block)
        titles = [block for block in self.blocks if block.element.tag == "h1"]
        longest_title = max(
            titles, key=lambda title: len(title.text) - title.link_chars, default=None
        )
        self._headline = longest_title.element if longest_title else self.elements[0]
        self._headline_box = self._container([self._headline])

    def fused_scores(self) -> dict[int, float]:
        """Score each non-navigation path. Linked article headings do not count as navigation."""
        container_of = {self.elements[0]: self.elements[0]}
        for element in self.elements[1:]:
            container_of[element] = (
                element if self._sizes[element] > 1 else container_of[element.parent]
            )
        block_tags = defaultdict(list)
        for block in self.blocks:
            block_tags[container_of[block.element]].append(block.element.tag)
        signatures = {
            container: (container.parent, container.tag, *tags)
            for container, tags in block_tags.items()
        }
        signature_counts = Counter(signatures.values())
        n_similar = {
            container: signature_counts[signature]
            for container, signature in signatures.items()
        }
        weights, scores = self._box_weights(), {}
        for path, blocks in self._by_path.items():
            text = "".join(block.text for block in blocks)
            is_link_dense = sum(
                block.link_chars for block in blocks
            ) > _MAX_LINK_DENSITY * len(text)
            if not is_link_dense or is_article_heading(blocks[0].element):
                containers = [container_of[block.element] for block in blocks]
                totals = len(text), 1 + sum(map(text.count, _PUNCTUATION))
                counts = len(blocks), max(
                    len(set(containers)), n_similar[containers[0]] ** 2
                )
                ratios = [total / count for total in totals for count in counts]
                scores[path] = weights[containers[0]] * math.prod(ratios) ** (
                    1 / len(ratios)
                )
        return scores

    def smoothed(self, scores: dict[int, float]) -> dict[int, float]:
        """Return each path's smoothed score relative to the best path's fused score."""
        best_path = max(
            scores,
            key=lambda path: (path != self.path_of[self._headline], scores[path]),
        )
        leaves = [block.element for block in self._by_path[best_path]]
        main_container = self._container(leaves)
        branch_of = self._branches(leaves[0])
        branch_scores = Counter()
        for path, score in scores.items():
            branch = branch_of[self._by_path[path][0].element] or path
            branch_scores[branch] = max(branch_scores[branch], score)
        containers = {main_container, self._headline_box}.intersection(
            self._above(leaves)
        )
        container_distances = [
            self._levels_from(container)
            for container in containers.difference(self._whole_page)
        ]
        main_distances = self._levels_from(main_container)

        def compute_relative_score(leaf: Element) -> float:
            is_content = (
                main_container.tag == "article"
                or leaf.tag in _SUPPORTING_CONTENT_TAGS
                or not branch_of[leaf]
            )
            if leaf is self._headline or (main_distances[leaf] == 0 and is_content):
                return 1.0
            branch_score = branch_scores[branch_of[leaf] or self.path_of[leaf]]
            if any(distances[leaf] == 0 for distances in container_distances):
                return (
                    _BRANCH_SCORE_WEIGHT if branch_of[leaf] else 1.0
                ) + branch_score / scores[best_path]
            return (branch_score - _STRAY_SCORE) / scores[best_path]

        return {
            path: max(compute_relative_score(b.element) for b in self._by_path[path])
            for path in scores
        }

    def _box_weights(self) -> dict[Element, float]:
        """Weight each element containing text by link density and distance from the headline."""
        chars, link_chars = Counter(), Counter()
        for block in self.blocks:
            chars[block.element] += 1 + len(block.text)
            link_chars[block.element] += block.link_chars
        chars, link_chars = (
            compute_subtree_totals(self.elements, counts)
            for counts in (chars, link_chars)
        )
        distances = self._levels_from(self._headline_box)
        return {
            container: (1 - link_chars[container] / n_chars) ** 4
            * _HEADLINE_DECAY ** min(2, distances[container])
            for container, n_chars in chars.items()
        }

    def _number_paths(self) -> dict[Element, int]:
        """Assign each element a tag-path ID. A path segment is a tag and its classes.

        A container with multiple blocks and no class is identified by position instead.
        Otherwise, all layout columns on a page would share one path.
        """
        path_ids: dict[tuple, int] = {}
        path_of = {self.elements[0]: -1}
        for element in self.elements[1:]:
            is_container = (
                element.tag in ("div", "td", "ul", "ol") and self._sizes[element] > 1
            )
            label = element.attributes.get("class") or (
                element.order if is_container else None
            )
            path_key = (path_of[element.parent], element.tag, label)
            path_of[element] = path_ids.setdefault(path_key, len(path_ids))
        return path_of

    def _branches(self, leaf: Element) -> dict[Element, Element | None]:
        """Map each element to the generic container where it leaves ``leaf``'s path, if any."""
        ancestor_paths = {self.path_of[element] for element in self._above([leaf])}
        branch_of = {self.elements[0]: None}
        for element in self.elements[1:]:
            starts_branch = (
                element.tag in _GENERIC_TAGS
                and self.path_of[element] not in ancestor_paths
            )
            branch_of[element] = branch_of[element.parent] or (
                element if starts_branch else None
            )
        return branch_of

    def _container(self, elements: list[Element]) -> Element:
        """Return the article enclosing ``elements``, or their nearest multi-block container."""
        ancestors = self._above(elements)
        containers = [e for e in ancestors if e.tag == "article"]
        containers += [
            e
            for e in ancestors
            if self._sizes[e] > 1 and e.tag not in ("ul", "ol", "li", "p")
        ]
        return containers[0] if containers else self.elements[0]

    def _levels_from(self, container: Element) -> dict[Element, int]:
        """Map each element to how many levels above ``container`` it branches off (0 if inside)."""
        levels = {
            element: level for level, element in enumerate(self._above([container]))
        }
        for element in self.elements[1:]:
            levels.setdefault(element, levels[element.parent])
        return levels

    def _above(self, elements: list[Element]) -> list[Element]:
        """Return the common ancestors of ``elements`` (inclusive), deepest first."""
        subtree_counts = self._counts(elements)
        return [
            element
            for element in reversed(self.elements)
            if subtree_counts[element] == len(elements)
        ]

    def _counts(self, elements: list[Element]) -> Counter:
        return compute_subtree_totals(self.elements, Counter(elements))

"""Detect and remove the boilerplate around an article based on its HTML markup."""

import re
from collections import Counter
from functools import lru_cache

from metaferry.llm.html_blocks import Block, Element, compute_subtree_totals

_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Tags, and keywords in a class, id or role, that mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = (
    "ad advert advertisement advertising alert banner breadcrumb comment complementary consent "
    "contentinfo cookie copyright dialog disclaimer discussion foot footer gdpr header masthead "
    "menu modal nav navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond share side social sponsor sponsored subscribe teaser toolbar topbar "
    "widget"
).split()

# Keywords also match in the plural and with a position prefix or container suffix (commentlist).
_POSITION_PREFIXES = "left main page right site sub top user".split()
_CONTAINER_SUFFIXES = (
    "area bar block box list panel section slot unit wrap wrapper".split()
)
_BOILERPLATE_KEYWORD_PATTERN = re.compile(
    f"(?:{'|'.join(_POSITION_PREFIXES)})?({'|'.join(_BOILERPLATE_KEYWORDS)})s?(?:{'|'.join(_CONTAINER_SUFFIXES)})?"
)

# Tags and keywords that mark the article itself.
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# An article with at least this much text of its own is not just a wrapper for nested articles.
_MIN_ARTICLE_CHARS = 200

# Ignore classes such as has-sidebar or tag-cookies, which don't describe the element's own role.
_IGNORED_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without|category|tag)[-_]\S*"
)
_CAMEL_CASE_PATTERN = re.compile("(?<=[a-z])(?=[A-Z])")
_WORD_PATTERN = re.compile("[a-z]+")


def remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks inside boilerplate elements or entirely within inline boilerplate elements.

    Boilerplate markers on page wrappers are ignored. A wrapper contains most of the text and the
    headline or, if no text would remain otherwise, most of the text and other marked elements.
    Comments and elements such as ``aside`` are not wrappers if there is an article outside them.
    """
    blocks = [
        block
        for block in blocks
        if not all(map(_find_boilerplate_keywords, block.inline_classes))
    ]
    direct_chars = Counter()
    for block in blocks:
        direct_chars[block.element] += len(block.text) - block.link_chars
    subtree_chars = compute_subtree_totals(elements, direct_chars.copy())
    landmark_counts = compute_subtree_totals(
        elements, Counter(e for e in elements if e.tag in ("h1", "main"))
    )
    marked = {element for element in elements if _get_boilerplate_markers(element)}
    marked.update(
        reply
        for reply in _find_nested_articles(elements, direct_chars)
        if not landmark_counts[reply]
    )
    wrapper_candidates = [
        element
        for element in marked
        if 2 * subtree_chars[element] > subtree_chars[elements[0]]
    ]
    if wrapper_candidates and any(
        direct_chars[element] for element in _classify_elements(marked, elements)[1]
    ):
        wrapper_candidates = [
            element
            for element in wrapper_candidates
            if not _is_definite_boilerplate(element)
        ]
    content_blocks = _filter_content_blocks(
        marked - {e for e in wrapper_candidates if landmark_counts[e]}, elements, blocks
    )
    if any(block.link_chars < len(block.text) for block in content_blocks):
        return content_blocks
    marked_counts = compute_subtree_totals(elements, Counter(marked))
    return _filter_content_blocks(
        marked - {e for e in wrapper_candidates if marked_counts[e] > 1},
        elements,
        blocks,
    )


def is_article_heading(element: Element) -> bool:
    """Return whether the element is a heading directly under an article or the article's header."""
    if element.tag not in _HEADING_TAGS:
        return False
    container = element.parent
    return _is_article(
        container.parent
        if _get_boilerplate_markers(container) == {"header"}
        else container
    )


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> tuple[str, ...]:
    return tuple(
        _WORD_PATTERN.findall(
            _IGNORED_CLASS_PATTERN.sub("", _CAMEL_CASE_PATTERN.sub("-", names).lower())
        )
    )


@lru_cache(maxsize=4096)
def _find_boilerplate_keywords(names: str) -> frozenset[str]:
    return frozenset(
        match[1]
        for match in map(_BOILERPLATE_KEYWORD_PATTERN.fullmatch, _tokenize_names(names))
        if match
    )


def _get_element_names(element: Element) -> str:
    """Return the element's class, id and role values as one space-separated string.

    Heading ids are skipped because they are anchors generated from the text, such as related-work.
    """
    keys = (
        ("class", "role") if element.tag in _HEADING_TAGS else ("class", "id", "role")
    )
    return " ".join(value for key, value in element.attributes.items() if key in keys)


def _get_boilerplate_markers(element: Element) -> frozenset[str]:
    if element.tag in ("html", "body", "main"):
        return frozenset()
    markers = _find_boilerplate_keywords(_get_element_names(element)) | (
        {element.tag} & _BOILERPLATE_TAGS
    )
    return markers - {"header"} if element.tag in _HEADING_TAGS else markers


def _is_definite_boilerplate(element: Element) -> bool:
    is_comment = "comment" in _get_boilerplate_markers(element) and not _is_article(
        element
    )
    return is_comment or element.tag in _BOILERPLATE_TAGS - {"form"}


def _is_article(element: Element, *extra_keywords: str) -> bool:
    return not _ARTICLE_KEYWORDS.union(extra_keywords).isdisjoint(
        [element.tag, *_tokenize_names(_get_element_names(element))]
    )


def _find_nested_articles(
    elements: list[Element], direct_chars: Counter
) -> list[Element]:
    """Find articles nested in another article, which is how the HTML standard marks comments."""
    nearest_article = {elements[0]: None}
    article_chars = Counter()
    for element in elements[1:]:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
        article_chars[nearest_article[element]] += direct_chars[element]
    article_pairs = (
        (e, nearest_article[e.parent]) for e in elements if e.tag == "article"
    )
    return [
        inner
        for inner, outer in article_pairs
        if outer and article_chars[outer] >= _MIN_ARTICLE_CHARS
    ]


def _classify_elements(
    marked: set[Element], elements: list[Element]
) -> tuple[set[Element], set[Element]]:
    """Return the boilerplate elements, and the other elements in an article or the main content.

    Headings in an article's own headers are not treated as boilerplate.
    """
    boilerplate = set()
    article_elements = set()
    article_headers = set()
    for element in elements[1:]:
        parent = element.parent
        if parent in boilerplate or element in marked:
            is_header = element not in marked or _get_boilerplate_markers(element) == {
                "header"
            }
            if is_header and (parent in article_elements or parent in article_headers):
                article_headers.add(element)
            if element not in article_headers or element.tag not in _HEADING_TAGS:
                boilerplate.add(element)
        elif parent in article_elements or _is_article(element, "main"):
            article_elements.add(element)
    return boilerplate, article_elements


def _filter_content_blocks(
    marked: set[Element], elements: list[Element], blocks: list[Block]
) -> list[Block]:
    boilerplate, _ = _classify_elements(marked, elements)
    return [block for block in blocks if block.element not in boilerplate]

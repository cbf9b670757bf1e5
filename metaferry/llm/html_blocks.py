"""Parse HTML into blocks of visible text, each associated with its containing element.

Parsing is a single linear-time pass, even for unclosed, misnested or truncated markup.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark "
    "nobr q ruby s samp select small span strike strong sub sup svg time tt u var wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas dialog object select svg template video".split()
)

# Open elements that each start tag implicitly closes. Any block-level tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# A trailing slash on an unquoted attribute value is part of the value, not a self-closing marker.
_SELF_CLOSING_PATTERN = re.compile(r"""(?<![^\s"'])/\Z""")

# Numeric character references too long to be a code point, which can make html.unescape raise.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with lowercase tag and attribute names. ``order`` is its preorder index."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    order: int
    is_hidden: bool = False


class Block(NamedTuple):
    """Text between block-level tags, with the number of code points inside links.

    ``inline_classes`` holds each text fragment's outermost inline class, or "" for plain text.
    """

    text: str
    link_chars: int
    element: Element
    inline_classes: tuple[str, ...]


def parse_blocks(page: str) -> tuple[list[Element], list[Block]]:
    """Return the block-level elements (parents first) and the text blocks in document order."""
    builder = _BlockBuilder()
    for text, is_end_tag, tag, attributes in _tokenize_html(page):
        builder.add_text(text)
        if is_end_tag:
            builder.close(tag)
        elif tag:
            builder.open(tag, attributes)
    builder.end_block()
    return builder.elements, builder.blocks


def compute_subtree_totals(elements: list[Element], counts: Counter) -> Counter:
    """Add descendant counts to each element's count, updating ``counts`` in place."""
    for element in reversed(elements[1:]):
        if element in counts:
            counts[element.parent] += counts[element]
    return counts


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each text fragment with the next tag (empty for comments and raw-text elements)."""
    position = 0
    while markup := _MARKUP_PATTERN.search(page, position):
        text = page[position : markup.start()]
        position = markup.end()
        slash, tag, attributes = markup.groups(default="")
        tag = tag.lower()
        if tag in _RAW_TEXT_END_PATTERNS:
            if not slash and not _SELF_CLOSING_PATTERN.search(attributes):
                position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
            slash = tag = ""
        yield text, bool(slash), tag, attributes
    yield page[position:], False, "", ""


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    hidden_by_style = "style" in attributes and bool(
        _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
    return tag in _INVISIBLE_TAGS or "hidden" in attributes or hidden_by_style


class _BlockBuilder:
    """Track open elements to build blocks. Inline tags only affect links, visibility and class."""

    def __init__(self):
        self.elements = [Element("", {}, None, 0)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._link_owner: Element | None = None
        self._inline_tag = self._inline_class = ""
        self._classes: set[str] = set()

    def add_text(self, text: str) -> None:
        if text and not self._current.is_hidden:
            self._parts.append(html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text)))
            visible_text = self._parts[-1].strip()
            if self._link_owner:
                self._link_chars += len(visible_text)
            if visible_text:
                self._classes.add(self._inline_class)

    def open(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if tag not in _INLINE_TAGS and tag != "br":
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
        is_hidden = self._current.is_hidden or _is_hidden(tag, attributes)
        if tag in _INLINE_TAGS and not is_hidden:
            if tag == "a" and "href" in attributes:
                self._link_owner = self._current
            if "class" in attributes and tag not in _VOID_TAGS and not self._inline_tag:
                self._inline_tag, self._inline_class = tag, attributes["class"]
            return
        if not is_hidden:
            self.end_block()
        if tag not in _VOID_TAGS and not (is_hidden and raw_attributes.endswith("/")):
            self._current = Element(
                tag, attributes, self._current, len(self.elements), is_hidden
            )
            self.elements.append(self._current)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_owner = None
        if tag == self._inline_tag:
            self._inline_tag = self._inline_class = ""
        if tag in ("br", "p") and not self._current.is_hidden:
            self.end_block()
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._pop()

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(
                Block(text, link_chars, self._shown(), tuple(self._classes))
            )
        self._parts, self._link_chars, self._classes = [], 0, set()
        self._inline_tag = self._inline_class = ""

    def _shown(self) -> Element:
        element = self._current
        while element.is_hidden:
            element = element.parent
        return element

    def _pop(self) -> None:
        if not self._current.is_hidden:
            self.end_block()
        if self._current is self._link_owner:
            self._link_owner = None
        self._open_tags[self._current.tag] -= 1
        self._current = self._current.parent

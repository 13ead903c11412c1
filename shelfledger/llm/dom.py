"""Lenient HTML parser that returns element and text nodes in document order.

The standard library's parser builds no tree, raises on some declarations and takes quadratic time
on others. This parser handles any string in one pass without recursion, at any nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

TEXT_TAG = "#text"

# Groups of HTML element names.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        """address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr
        li menu ol p pre summary table tbody td tfoot th thead tr ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# These elements are represented by the root node.
_IMPLIED_TAGS = frozenset("html head body".split())
# Optional end tags: maps each start tag to the elements it implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*+>?
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class Node:
    """An element node, or a text node with its HTML entities decoded."""

    tag: str
    # Indices of the parent and the nearest enclosing block element (itself, if it is a block).
    parent: int
    block: int
    # The raw attribute string of an element, or the text of a text node.
    content: str = ""
    # Text nodes with the same line number have no block boundary or line break between them.
    line: int = 0
    # Number of text characters and descendant elements in the node's subtree.
    chars: int = 0
    tags: int = 0
    # Whether the node is or contains an ``h1`` or ``main`` element.
    holds_headline: bool = False

    @property
    def is_link(self) -> bool:
        return self.tag == "a" and "href" in self.content.lower()

    def attributes(self) -> dict[str, str]:
        matches = _ATTRIBUTE_PATTERN.findall(self.content)
        return {name.lower(): value.strip("\"'") for name, value in matches}


def parse(html: str) -> list[Node]:
    """Parse HTML into a list of nodes, starting with the body. Parents precede their children.

    Comments, declarations, scripts, styles and the title are skipped.
    """
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups("")
        tag = tag.lower()
        if not tag or tag in _IMPLIED_TAGS:
            continue
        if tag in BLOCK_TAGS or tag == "br":
            builder.line += 1
        if is_end_tag:
            builder.close(tag)
        elif tag not in _RAW_TEXT_TAGS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
    builder.add_text(html[position:])
    _aggregate_subtree_stats(builder.nodes)
    return builder.nodes


def _aggregate_subtree_stats(nodes: list[Node]) -> None:
    for node in nodes[:0:-1]:
        parent = nodes[node.parent]
        if node.tag == TEXT_TAG:
            node.chars = len(node.content.strip())
        node.holds_headline |= node.tag in ("h1", "main")
        parent.holds_headline |= node.holds_headline
        parent.chars += node.chars
        parent.tags += node.tags + (node.tag != TEXT_TAG)


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", parent=0, block=0)]
        self.line = 0
        self._current = 0
        self._open_tags: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if text:
            block = self.nodes[self._current].block
            self.nodes.append(
                Node(TEXT_TAG, self._current, block, _decode_entities(text), self.line)
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            for tag_to_close in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.nodes[self.nodes[self._current].block].tag == tag_to_close:
                    self.close(tag_to_close)
        elif tag == "a":
            self.close("a")
        index = len(self.nodes)
        block = index if tag in BLOCK_TAGS else self.nodes[self._current].block
        self.nodes.append(Node(tag, self._current, block, attributes))
        is_self_closing = (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag != "a"
            and tag not in BLOCK_TAGS
        )
        if not is_self_closing:
            self._current = index
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its open descendants. Ignore unmatched end tags."""
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            node = self.nodes[self._current]
            self._open_tags[node.tag] -= 1
            self._current = node.parent


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric entities: int() rejects thousands of digits, and eight already exceed Unicode.
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))

"""Detect boilerplate around an article from its markup and DOM structure."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import takewhile

from shelfledger.llm.dom import HEADING_TAGS, TEXT_TAG, Node

# Tags, ARIA roles, and class or ID keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object select svg
    template video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe""".split()
)
_MARKER_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-social" describe content or context, not purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_POST_TAGS = ("article", "div", "li")
_MAX_BYLINE_LENGTH = 40
_MIN_ARTICLE_LENGTH = 150


def find_boilerplate(nodes: list[Node]) -> set[int]:
    """Return the node indices of subtrees marked as boilerplate by tag, role, class or style.

    Markers are ignored on a wrapper that contains the headline and most of the page's text.
    Headings in an article's own header are also exempt.
    """
    boilerplate = set()
    in_article = set()
    in_article_header = set()
    for index, node in enumerate(nodes):
        parent_is_boilerplate = node.parent in boilerplate
        markers = set() if node.tag == TEXT_TAG else _get_boilerplate_markers(node)
        if node.holds_headline and 2 * node.chars > nodes[0].chars:
            markers = set()
        if node.parent in in_article or node.tag in ("article", "main"):
            in_article.add(index)
        opens_header = markers and index in in_article and not parent_is_boilerplate
        if markers <= {"header"} and (opens_header or node.parent in in_article_header):
            in_article_header.add(index)
        if (parent_is_boilerplate or markers) and not (
            index in in_article_header and node.tag in HEADING_TAGS
        ):
            boilerplate.add(index)
    return boilerplate


def find_posts(nodes: list[Node]) -> set[int]:
    """Find unmarked user comments and teasers: sibling containers that start with a short byline.

    Only containers that follow the headline and some body text are considered.
    """
    line_lengths: Counter[int] = Counter()
    for node in nodes:
        if node.tag == TEXT_TAG:
            line_lengths[node.line] += node.chars

    sibling_groups: defaultdict[tuple[int, str], dict[int, bool]] = defaultdict(dict)
    pending_containers, article_length = [], None
    for index, node in enumerate(nodes):
        if node.tag == "h1":
            article_length = 0
        elif (
            node.tag in _POST_TAGS
            and node.chars
            and (article_length or 0) > _MIN_ARTICLE_LENGTH
        ):
            pending_containers.append(index)
        elif node.tag == TEXT_TAG and node.chars and article_length is not None:
            line_length = line_lengths[node.line]
            is_byline = (
                line_length <= _MAX_BYLINE_LENGTH
                and nodes[node.block].tag not in HEADING_TAGS
            )
            for container in pending_containers:
                is_post = is_byline and nodes[container].chars > line_length
                sibling_groups[nodes[container].parent, nodes[container].tag][
                    container
                ] = is_post
            pending_containers = []
            article_length = article_length + node.chars * (
                line_length > _MAX_BYLINE_LENGTH
            )
    posts = set()
    for (_, tag), containers in sibling_groups.items():
        # A comment thread may follow sibling article sections, but not within the same list.
        thread = list(takewhile(containers.get, reversed(containers)))
        if len(thread) > 1 and (tag != "li" or len(thread) == len(containers)):
            posts.update(thread)
    return posts


def _get_boilerplate_markers(node: Node) -> set[str]:
    """Return the boilerplate markers found in an element's tag and attributes."""
    markers = {node.tag} & _BOILERPLATE_TAGS
    if _MARKER_ATTRIBUTE_PATTERN.search(node.content):
        attrs = node.attributes()
        identifiers = _MODIFIER_CLASS_PATTERN.sub(
            "", f"{attrs.get('class', '')} {attrs.get('id', '')}"
        )
        # Skip headings, whose IDs are usually generated from their text.
        if node.tag not in HEADING_TAGS:
            markers |= {
                word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(identifiers)
            } & _BOILERPLATE_KEYWORDS
        markers |= {attrs.get("role", "").lower()} & _BOILERPLATE_ROLES
        is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        if is_hidden or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
            markers.add("hidden")
    return markers

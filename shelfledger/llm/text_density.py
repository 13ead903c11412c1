"""Extract a page's main content using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). A node's
density is its characters per tag, scaled down by its link ratio. The node with the largest sum of
child densities locates the main container. The lowest density on the path from there to the body
is the threshold that other paragraph containers must reach to be included, regardless of size.

Boilerplate and comment threads count as link text, and boilerplate is never returned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import groupby

from shelfledger.llm.dom import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT_TAG,
    Node,
    parse,
)
from shelfledger.llm.furniture import find_boilerplate, find_posts

_BOX_TAGS = CONTAINER_TAGS | {"td"}
# A list or container whose fraction of link text exceeds this is treated as a menu.
_MENU_LINK_SHARE = 0.7
_MENU_TAGS = CONTAINER_TAGS | {"ul", "ol", "dl", "table"}


@dataclass(slots=True)
class SubtreeStats:
    """Link counts and text density statistics for a node's subtree."""

    link_chars: int = 0
    link_tags: int = 0
    # The portion of ``link_chars`` that comes from boilerplate or comments.
    aside_chars: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    # Index of the node with the largest density sum in the subtree; ties go to the first.
    peak: int = 0


def extract_main_content(html: str) -> str:
    """Return the main content as one text block per line, with whitespace normalized."""
    nodes = parse(html.removeprefix("\N{BYTE ORDER MARK}"))
    boilerplate = find_boilerplate(nodes)
    posts = find_posts(nodes)
    stats = compute_subtree_stats(nodes, boilerplate, posts)
    content, extra_content = _find_content_roots(nodes, stats)
    for index, node in enumerate(nodes):
        if node.parent in content and not _is_menu(node, stats[index]):
            content.add(index)
        elif (
            node.parent in extra_content
            and index not in posts
            and not _is_menu(node, stats[index])
        ):
            extra_content.add(index)
    content |= extra_content

    text_nodes = [
        nodes[index]
        for index in sorted(content - boilerplate)
        if nodes[index].tag == TEXT_TAG
    ]
    lines = (
        "".join(n.content for n in line)
        for _, line in groupby(text_nodes, lambda n: n.line)
    )
    return "\n".join(block for line in lines if (block := " ".join(line.split())))


def compute_subtree_stats(
    nodes: list[Node], boilerplate: set[int], posts: set[int]
) -> list[SubtreeStats]:
    """Compute the link counts, density and density sum of every node."""
    stats = [SubtreeStats(peak=index) for index in range(len(nodes))]
    in_link, in_post = set(), set(posts)
    for index, (node, node_stats) in enumerate(zip(nodes, stats, strict=True)):
        if node.parent in in_post:
            in_post.add(index)
        if node.parent in in_link or node.is_link:
            in_link.add(index)
        if node.tag == TEXT_TAG:
            node_stats.aside_chars = node.chars * (
                index in boilerplate or index in in_post
            )
            node_stats.link_chars = (
                node.chars if index in in_link else node_stats.aside_chars
            )

    bottom_up = [(n, s, stats[n.parent]) for n, s in zip(nodes, stats, strict=True)][
        :0:-1
    ]
    for node, node_stats, parent_stats in bottom_up:
        parent_stats.link_chars += node_stats.link_chars
        parent_stats.link_tags += node_stats.link_tags + node.is_link
        parent_stats.aside_chars += node_stats.aside_chars

    page_link_ratio = stats[0].link_chars / max(nodes[0].chars, 1)
    stats[0].density = composite_density(nodes[0], stats[0], page_link_ratio)
    for node, node_stats, parent_stats in bottom_up:
        node_stats.density = composite_density(node, node_stats, page_link_ratio)
        parent_stats.density_sum += node_stats.density

    for _, node_stats, parent_stats in bottom_up:
        delta = (
            stats[node_stats.peak].density_sum - stats[parent_stats.peak].density_sum
        )
        if delta > 0 or delta == 0 and node_stats.peak < parent_stats.peak:
            parent_stats.peak = node_stats.peak
    return stats


def composite_density(
    node: Node, node_stats: SubtreeStats, page_link_ratio: float
) -> float:
    """Compute the paper's density formula, treating zero counts as 1. Link-only text scores 0."""
    chars = node.chars
    plain_chars = node.chars - node_stats.link_chars
    if not plain_chars:
        return 0.0
    tags = node.tags or 1
    link_chars = node_stats.link_chars or 1
    link_tags = node_stats.link_tags or 1
    base = math.log(chars / plain_chars * link_chars + page_link_ratio * chars + math.e)
    return chars / tags * math.log(1 + chars / link_chars * tags / link_tags, base)


def _find_content_roots(
    nodes: list[Node], stats: list[SubtreeStats]
) -> tuple[set[int], set[int]]:
    """Return the main container with its continuations, and extra containers selected by density.

    Both sets are empty for a page with only links and boilerplate.
    """
    if not stats[stats[0].peak].density_sum:
        return set(), set()
    path = [_find_main_container(nodes, stats)]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    threshold = min(stats[index].density for index in path)
    # If the main container is inside an <article>, use the whole article instead.
    path = path[
        next((i for i, index in enumerate(path) if nodes[index].tag == "article"), 0) :
    ]

    scope = next((index for index in path if nodes[index].tag == "main"), 0)
    child_on_path = dict(zip(path[1 : path.index(scope) + 1], path, strict=False))
    containers = _find_paragraph_containers(nodes, stats)
    main_roots = {path[0]}
    extra_roots = set()
    dense_nodes = set(child_on_path)
    for index in range(scope + 1, len(nodes)):
        node, node_stats = nodes[index], stats[index]
        if node.parent not in dense_nodes or index in dense_nodes or index == path[0]:
            continue
        if node.parent in child_on_path and _is_content_continuation(
            node, nodes[child_on_path[node.parent]]
        ):
            if not _is_menu(node, node_stats):
                main_roots.add(index)
        elif node_stats.density >= threshold:
            dense_nodes.add(index)
            extra_roots |= {index, node_stats.peak} & containers
    return main_roots, extra_roots


def _find_paragraph_containers(
    nodes: list[Node], stats: list[SubtreeStats]
) -> set[int]:
    """Return the non-menu containers that have body text and are more than a single plain line.

    Headings, links, boilerplate and posts do not count as body text.
    """
    with_text, with_blocks = set(), set()
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        is_plain = node.tag == TEXT_TAG and node.chars > stats[index].link_chars
        if index in with_text or is_plain and nodes[node.block].tag not in HEADING_TAGS:
            with_text.add(node.parent)
        if node.tag in BLOCK_TAGS or node.tag == "br":
            with_blocks.add(node.parent)
    return {
        index
        for index in with_text
        if nodes[index].tag in _BOX_TAGS
        and (index in with_blocks or nodes[index].tags > 1)
        and not _is_menu(nodes[index], stats[index])
    }


def _find_main_container(nodes: list[Node], stats: list[SubtreeStats]) -> int:
    """Return the nearest container at or above the node with the largest density sum.

    If it only wraps another container with the headline and most of its text, return the inner one.
    """

    def count_plain_chars(index: int) -> int:
        return nodes[index].chars - stats[index].link_chars

    container = stats[0].peak
    while nodes[container].tag not in _BOX_TAGS:
        container = nodes[container].parent
    for index in range(container + 1, len(nodes)):
        node = nodes[index]
        is_headline_container = (
            node.parent == container and node.holds_headline and node.tag in _BOX_TAGS
        )
        if is_headline_container and 2 * count_plain_chars(index) > count_plain_chars(
            container
        ):
            container = index
    return container


def _is_content_continuation(node: Node, content: Node) -> bool:
    """Check whether the content's sibling is another section, its headline or a standalone block."""
    if node.tag in CONTAINER_TAGS:
        css_class = node.attributes().get("class")
        same_tag_and_class = (
            node.tag == content.tag and css_class == content.attributes().get("class")
        )
        if node.tag == "article":
            return same_tag_and_class and (
                bool(css_class) or not content.holds_headline
            )
        return same_tag_and_class and (
            node.tag == "section" or bool(css_class) and not content.holds_headline
        )
    is_standalone = (
        node.tag in BLOCK_TAGS
        and node.tag not in ("td", "th", "tr")
        and node.parent != 0
    )
    return (is_standalone or node.tag == "h1") and not content.holds_headline


def _is_menu(node: Node, node_stats: SubtreeStats) -> bool:
    link_chars = node_stats.link_chars - node_stats.aside_chars
    total_chars = node.chars - node_stats.aside_chars
    return (
        node.tag in _MENU_TAGS
        and link_chars > _MENU_LINK_SHARE * total_chars
        and not node.holds_headline
    )

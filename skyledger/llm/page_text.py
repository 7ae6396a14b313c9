"""Main content extraction by composite text density, following Sun, Song and Liao (SIGIR 2011).

A node's density is its characters per tag, penalized by its link ratio. The container with the
highest sum of child densities holds the article. The minimum density on the path from that
container to the body is the threshold for including any additional content.
"""

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.dom import INLINE_TAGS, TEXT, HIDDEN_TAGS, Node, parse
from skyledger.llm.tasks import apply_text_udf, sanitize_text

# Elements that can contain a whole article, and those that can contain a menu.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_CONTAINER_AND_LIST_TAGS = _CONTAINER_TAGS | {"dl", "ol", "table", "ul"}

# Tags, roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|category|tag)-\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Notices and legal text also pass the density threshold, so a block that isn't a sibling of the
# best container must also reach this fraction of the highest density sum.
_PART_SHARE = 0.3


@dataclass(slots=True)
class _NodeStats:
    chars: int = 0
    link_chars: int = 0
    furniture_chars: int = 0
    tags: int = 0
    links: int = 0
    has_headline: bool = False
    is_furniture: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    best: int | None = None


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with the extracted main `text`, overwriting any existing `text`.

    HTML entities are decoded, whitespace is collapsed, and blocks are joined by a single space.
    Null, empty and textless pages yield an empty string. Malformed markup is repaired as in a
    browser, with no limit on page length or nesting depth. Does not trigger a shuffle.
    """
    text = apply_text_udf(_extract_text_batch, "string", sanitize_text("html"))
    return pages.withColumn("text", text).drop("html")


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    nodes = parse(html)
    stats = _compute_subtree_stats(nodes)
    _compute_densities(nodes, stats)
    threshold = min(stats[idx].density for idx in _path_to_body(nodes, stats[0].best))
    roots = _select_content_roots(nodes, stats, threshold)
    return " ".join(
        " ".join(_read(nodes, stats, root, threshold) for root in roots).split()
    )


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist()), pa.string())


def _compute_subtree_stats(nodes: list[Node]) -> list[_NodeStats]:
    """Count characters, tags and links per subtree, treating all boilerplate text as link text."""
    stats = [_NodeStats() for _ in nodes]
    for idx in range(len(nodes) - 1, 0, -1):
        node, node_stats = nodes[idx], stats[idx]
        parent_stats = stats[node.parent]
        if node.tag == TEXT:
            node_stats.chars = len(node.text.strip())
            parent_stats.chars += node_stats.chars
            continue
        if _is_hidden(node):
            stats[idx] = _NodeStats(is_furniture=True)
            continue
        node_stats.has_headline |= node.tag in ("h1", "main")
        node_stats.is_furniture = _is_boilerplate(nodes, idx, node_stats.has_headline)
        if node_stats.is_furniture or node.tag == "a" and "href" in node.attributes:
            node_stats.link_chars = node_stats.chars
            node_stats.links = node_stats.tags + 1
        parent_stats.chars += node_stats.chars
        parent_stats.link_chars += node_stats.link_chars
        parent_stats.furniture_chars += (
            node_stats.chars if node_stats.is_furniture else node_stats.furniture_chars
        )
        parent_stats.tags += node_stats.tags + 1
        parent_stats.links += node_stats.links
        parent_stats.has_headline |= (
            node_stats.has_headline and not node_stats.is_furniture
        )
    return stats


def _is_hidden(node: Node) -> bool:
    style = node.attributes.get("style")
    hidden = "hidden" in node.attributes or bool(
        style and _HIDDEN_STYLE_PATTERN.search(style)
    )
    return hidden or node.tag in HIDDEN_TAGS


def _is_boilerplate(nodes: list[Node], idx: int, has_headline: bool) -> bool:
    """Return whether a node's tag, class, id or role marks it as boilerplate.

    An article's own header counts as content, as does a form or `sidebar-layout` that wraps it.
    """
    node = nodes[idx]
    markers = {node.tag} & _BOILERPLATE_TAGS
    if node.attributes:
        attr_values = " ".join(
            node.attributes.get(attr) or "" for attr in ("class", "id", "role")
        )
        tokens = _NAME_TOKEN_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", attr_values)
        )
        markers |= _BOILERPLATE_KEYWORDS.intersection(map(str.lower, tokens))
    if not (markers and has_headline):
        return bool(markers)
    if markers & {"banner", "header", "masthead"}:
        return nodes[node.parent].tag not in ("article", "main")
    return node.tag in _BOILERPLATE_TAGS and node.tag != "form"


def _compute_densities(nodes: list[Node], stats: list[_NodeStats]) -> None:
    """Set each node's density, sum of child densities and best container in its subtree."""
    page_link_ratio = max(stats[0].link_chars, 1) / max(stats[0].chars, 1)

    def update_best(target: _NodeStats, candidate: int) -> None:
        best_sum = -1.0 if target.best is None else stats[target.best].density_sum
        if stats[candidate].density_sum >= best_sum:
            target.best = candidate

    for idx in range(len(nodes) - 1, -1, -1):
        node, node_stats = nodes[idx], stats[idx]
        node_stats.density = _composite_density(node_stats, page_link_ratio)
        if node.tag in _CONTAINER_TAGS:
            update_best(node_stats, idx)
        if idx and not node_stats.is_furniture:
            stats[node.parent].density_sum += node_stats.density
            if node_stats.best is not None:
                update_best(stats[node.parent], node_stats.best)


def _composite_density(node_stats: _NodeStats, page_link_ratio: float) -> float:
    non_link_chars = node_stats.chars - node_stats.link_chars
    if not non_link_chars:
        return 0.0
    tags = max(node_stats.tags, 1)
    link_penalty = (
        node_stats.chars / non_link_chars * node_stats.link_chars
        + page_link_ratio * node_stats.chars
    )
    inverse_link_ratio = (
        node_stats.chars
        / max(node_stats.link_chars, 1)
        * tags
        / max(node_stats.links, 1)
    )
    return (
        node_stats.chars
        / tags
        * math.log(inverse_link_ratio)
        / math.log(math.log(link_penalty + math.e))
    )


def _path_to_body(nodes: list[Node], idx: int) -> list[int]:
    path = [idx]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


def _select_content_roots(
    nodes: list[Node], stats: list[_NodeStats], threshold: float
) -> list[int]:
    """Return content roots in page order, expanding the best container to its `article`, if any."""
    best = stats[0].best
    path = _path_to_body(nodes, best)
    articles = [idx for idx in path if nodes[idx].tag == "article"]
    selected = (
        {articles[0]}
        if articles
        else {best, *_select_sibling_blocks(nodes, stats, path, threshold)}
    )
    min_density_sum = _PART_SHARE * stats[best].density_sum
    idx = 0
    while idx < len(nodes):
        node_stats = stats[idx]
        if (
            node_stats.is_furniture
            or node_stats.density < threshold
            or node_stats.best is None
        ):
            idx = nodes[idx].end
            continue
        if stats[node_stats.best].density_sum >= min_density_sum:
            selected.add(node_stats.best)
        idx += 1
    roots: list[int] = []
    for idx in sorted(selected):
        if not roots or idx >= nodes[roots[-1]].end:
            roots.append(idx)
    return roots


def _select_sibling_blocks(
    nodes: list[Node], stats: list[_NodeStats], path: list[int], threshold: float
) -> list[int]:
    """Return sibling blocks of a container or its wrappers that meet `threshold`, of any length."""
    container_chars = stats[path[0]].chars
    parents = {
        nodes[idx].parent for idx in path[:-1] if stats[idx].chars == container_chars
    }
    return [
        idx
        for idx, (node, node_stats) in enumerate(zip(nodes, stats))
        if idx
        and node.parent in parents
        and node.tag != TEXT
        and node.tag not in INLINE_TAGS
        if node_stats.density >= threshold
        and not node_stats.is_furniture
        and not _is_mostly_links(node_stats)
    ]


def _read(
    nodes: list[Node], stats: list[_NodeStats], root: int, threshold: float
) -> str:
    """Return the text under `root`, skipping boilerplate and low-density, link-heavy lists."""
    parts, block_ends = [], set()
    idx = root + 1
    while idx < nodes[root].end:
        node, node_stats = nodes[idx], stats[idx]
        if idx in block_ends:
            parts.append(" ")
        if node.tag == TEXT:
            parts.append(node.text)
        elif node.tag not in INLINE_TAGS and node.tag not in HIDDEN_TAGS:
            parts.append(" ")
            block_ends.add(node.end)
        is_menu = (
            node.tag in _CONTAINER_AND_LIST_TAGS
            and node_stats.density <= threshold
            and _is_mostly_links(node_stats)
        )
        idx = node.end if node_stats.is_furniture or is_menu else idx + 1
    return "".join(parts)


def _is_mostly_links(node_stats: _NodeStats) -> bool:
    """Return whether link text exceeds non-link text.

    Boilerplate is excluded so that a paragraph is kept even next to a much longer ad.
    """
    return (
        node_stats.link_chars - node_stats.furniture_chars
        > node_stats.chars - node_stats.link_chars
    )

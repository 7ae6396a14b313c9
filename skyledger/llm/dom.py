"""Lenient, browser-style HTML parsing into a flat list of nodes in document order."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT = "#text"

# HTML elements grouped by how they are parsed and rendered.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
HIDDEN_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)

# Start tag -> (open elements it implicitly closes, elements that limit the search scope).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Python's int() rejects strings with thousands of digits. Valid code points have at most seven.
_ZERO_PADDED_CHARREF_PATTERN = re.compile(r"&#0+(?=[0-9])")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{8,};?")
_TRUNCATED_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")


@dataclass(slots=True)
class Node:
    """An element or text node. Its descendants follow it in the list, up to `end` (exclusive)."""

    tag: str
    parent: int
    end: int
    attributes: dict[str, str | None] | None = None
    text: str = ""


def parse(html: str) -> list[Node]:
    """Parse HTML into a list of nodes. The first is always the body, even if the tag is missing."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERSIZED_CHARREF_PATTERN.sub(
            "\ufffd", _ZERO_PADDED_CHARREF_PATTERN.sub("&#", html)
        )
    )
    if not _TRUNCATED_MARKUP_PATTERN.match(builder.rawdata):
        builder.close()
    builder.end_from(0)
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", 0, 1)]
        self.path = [0]
        self.open: defaultdict[str, list[int]] = defaultdict(list, body=[0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])
        if self.open["p"] and not (
            tag in INLINE_TAGS or tag in HIDDEN_TAGS or tag in VOID_TAGS
        ):
            self._end_nearest(("p",), HIDDEN_TAGS)
        node_idx = len(self.nodes)
        self.nodes.append(Node(tag, self.path[-1], node_idx + 1, dict(attrs)))
        if tag not in VOID_TAGS:
            self.path.append(node_idx)
            self.open[tag].append(node_idx)

    def handle_endtag(self, tag: str) -> None:
        if tag != "body" and self.open[tag]:
            self.end_from(self.open[tag][-1])
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        self.nodes.append(Node(TEXT, self.path[-1], len(self.nodes) + 1, text=data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_from(self, node_idx: int) -> None:
        """Close the element at `node_idx` and all of its open descendants."""
        while self.path and self.path[-1] >= node_idx:
            node = self.nodes[self.path.pop()]
            node.end = len(self.nodes)
            self.open[node.tag].pop()

    def _end_nearest(self, tags: Iterable[str], scope_tags: Iterable[str]) -> None:
        if (nearest := self._innermost(tags)) > self._innermost(scope_tags):
            self.end_from(nearest)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max((self.open[tag][-1] for tag in tags if self.open[tag]), default=0)

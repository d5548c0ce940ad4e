"""A lenient HTML parser that builds an element tree, inserting implied tags where needed."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from itertools import pairwise
from typing import NamedTuple

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | set("blockquote dl figure hr listing p pre table xmp".split())
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer "
    "form header hgroup legend li main nav search section summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
_TABLE_PART_TAGS = CELL_TAGS | _ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_FOREIGN_TAGS = frozenset({"math", "svg"})
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FORMATTING_SCOPE_TAGS = _SCOPE_TAGS - {"button", "table"}

# Start tag -> (open tags it implicitly closes, boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "li": ({"li"}, LIST_TAGS),
    "optgroup": ({"optgroup"}, {"select"}),
    "option": ({"option"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
}

# Unterminated markup matches to the end of the input, so no text is ever scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*)
        (?P<attributes>(?: [^>=]+ | =\s*"[^"]*"? | =\s*'[^']*'? | = )*) (?:>|\Z)
      | !-- (?: -?> | .*? (?:--!?>|\Z) )
      | [!?/] [^>]* >?
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(\d{9,})")


class Element(NamedTuple):
    """A tree node whose children are elements and text strings."""

    tag: str
    attributes: dict[str, str]
    children: list


def parse(html: str) -> Element:
    """Parse HTML into an element tree, tolerating any malformed input."""
    stack, pos = _OpenElementStack(), 0
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    while match := _MARKUP_PATTERN.search(html, pos):
        stack.add_text(_unescape_entities(html[pos : match.start()]))
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if match["closing"]:
            stack.end(tag)
        elif tag:
            stack.start(tag, match["attributes"])
            if tag in ("listing", "pre", "textarea") and html.startswith("\n", pos):
                pos += 1
            if tag in _RAW_TEXT_END_PATTERNS and stack.path[-1].tag == tag:
                start = pos
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
                raw_text = html[start:pos]
                stack.add_text(
                    _unescape_entities(raw_text) if tag == "textarea" else raw_text
                )
    stack.add_text(_unescape_entities(html[pos:]))
    return stack.path[0]


def _unescape_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands.
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _tag_categories(tag: str) -> list[str]:
    return [tag, *["block"] * (tag in BLOCK_TAGS), *["scope"] * (tag in _SCOPE_TAGS)]


def _formatting_key(element: Element) -> tuple:
    return element.tag, "hidden" in element.attributes, element.attributes.get("style")


class _OpenElementStack:
    """The stack of open elements from the root to the current one, with depths by tag category.

    ``formatting`` lists the active formatting elements (those still awaiting an end tag) per scope,
    such as a table cell. If they were closed implicitly, they are reopened for the next content.
    """

    def __init__(self) -> None:
        self.path = [Element("html", {}, [])]
        self.depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self.depth_by_id: dict[int, int] = {}
        self.formatting: list[list[Element]] = [[]]

    def add_text(self, text: str) -> None:
        if text:
            self._reopen_formatting()
            self.path[-1].children.append(text)

    def start(self, tag: str, attributes: str = "") -> None:
        # Elements that belong in <head> are already invisible, so <head> itself needs no node.
        if tag in ("head", "html") or (
            tag in _TABLE_PART_TAGS and not self._nearest(["table"])
        ):
            return
        if tag in _TABLE_PART_TAGS:
            self._make_room_in_table(tag)
        elif tag in BLOCK_TAGS:
            self._close(["p"], ["scope"])
        else:
            if tag == "a":
                self._end_formatting(tag)
            self._reopen_formatting()
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, boundaries = _IMPLIED_END_TAGS[tag]
            self._close(tags_to_close, [*boundaries, "scope"])
        if tag in HEADING_TAGS and self.path[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS, [])

        attribute_matches = reversed(_ATTRIBUTE_PATTERN.findall(attributes))
        element = Element(
            tag,
            {name.lower(): "".join(value) for name, *value in attribute_matches},
            [],
        )
        is_self_closing = attributes.endswith("/") and (
            tag in _FOREIGN_TAGS or self._nearest(_FOREIGN_TAGS)
        )
        if tag in _VOID_TAGS or is_self_closing:
            self.path[-1].children.append(element)
            return
        self._open(element)
        if tag in _FORMATTING_TAGS:
            # As in browsers, at most three equivalent formatting elements are ever reopened.
            active = self.formatting[-1]
            matches = [
                i
                for i, entry in enumerate(active)
                if _formatting_key(entry) == _formatting_key(element)
            ]
            if len(matches) == 3:
                del active[matches[0]]
            active.append(element)

    def end(self, tag: str) -> None:
        if tag == "br" or (
            tag == "p" and self._nearest(["p"]) <= self._nearest(["scope"])
        ):
            self.start(tag)
        if tag == "template":
            self._close([tag], [])
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close([tag], ["table", "template"])
        elif tag in HEADING_TAGS:
            self._close(HEADING_TAGS, ["scope"])
        elif tag == "li":
            self._close([tag], [*LIST_TAGS, "scope"])
        elif tag in _FORMATTING_TAGS:
            self._end_formatting(tag)
        elif tag not in BLOCK_TAGS and tag not in _SCOPE_TAGS:
            self._close([tag], ["block", "scope"])
        elif tag != "body":
            self._close([tag], ["scope"])

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element. Open blocks inside it are reparented and stay open."""
        active = self.formatting[-1]
        matches = [i for i, entry in enumerate(active) if entry.tag == tag]
        if not matches:
            self._close([tag], ["block", "scope"])
            return
        formatting_element = active[matches[-1]]
        depth = self.depth_by_id.get(id(formatting_element), len(self.path))
        if depth < self._nearest(["scope"]):
            return
        del active[matches[-1]]
        subpath = self.path[depth : self._nearest(["block"]) + 1]
        self._cut_back(depth)
        for parent, element in pairwise(subpath):
            if element.tag in BLOCK_TAGS:
                parent.children.pop()
                self._open(
                    element._replace(
                        children=[
                            formatting_element._replace(children=element.children)
                        ]
                    )
                )
            for i, entry in enumerate(active):
                if entry is element:
                    active[i] = self._open(element._replace(children=[]))

    def _reopen_formatting(self) -> None:
        active = self.formatting[-1]
        first_closed = len(active)
        while first_closed and id(active[first_closed - 1]) not in self.depth_by_id:
            first_closed -= 1
        for i in range(first_closed, len(active)):
            active[i] = self._open(active[i]._replace(children=[]))

    def _open(self, element: Element) -> Element:
        self.path[-1].children.append(element)
        for category in _tag_categories(element.tag):
            self.depths[category].append(len(self.path))
        self.depth_by_id[id(element)] = len(self.path)
        self.path.append(element)
        if element.tag in _FORMATTING_SCOPE_TAGS:
            self.formatting.append([])
        return element

    def _make_room_in_table(self, tag: str) -> None:
        parent_tags = ["table", "template"]
        if tag == "tr" or tag in CELL_TAGS:
            parent_tags += _ROW_GROUP_TAGS
        if tag in CELL_TAGS:
            parent_tags.append("tr")
        self._cut_back(self._nearest(parent_tags) + 1)
        if tag in CELL_TAGS and self.path[-1].tag != "tr":
            self.start("tr")

    def _nearest(self, categories: Iterable[str]) -> int:
        return max([0, *(self.depths[category][-1] for category in categories)])

    def _close(self, categories: Iterable[str], boundaries: Iterable[str]) -> None:
        depth = self._nearest(categories)
        if depth and depth >= self._nearest(boundaries):
            self._cut_back(depth)

    def _cut_back(self, depth: int) -> None:
        while len(self.path) > depth:
            element = self.path.pop()
            del self.depth_by_id[id(element)]
            for category in _tag_categories(element.tag):
                self.depths[category].pop()
            if element.tag in _FORMATTING_SCOPE_TAGS:
                self.formatting.pop()

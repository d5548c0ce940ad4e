"""Extract all visible text from web pages, laid out as a text browser would render it."""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.llm.frames import make_text_udf
from shopweave.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    Element,
    parse,
)
from shopweave.llm.words import decode_texts

# Elements whose contents a browser does not render, and those in which it preserves whitespace.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())

# The HTML standard clamps colspan to this value.
_MAX_CELL_SPAN = 1000
_COLUMN_GAP = 2

_STYLE_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space|text-align)\s*:\s*([a-z-]+)"
)
_MULTI_SPACE_PATTERN = re.compile("  +")


class LayoutLimits(NamedTuple):
    """Optional limits that prevent excessive padding on pathological pages. No text is dropped.

    List indentation is capped at ``max_indent`` spaces. Cells are no longer aligned after a cell
    wider than ``max_column_width``, or beyond ``max_columns``.
    """

    max_indent: int = sys.maxsize
    max_column_width: int = sys.maxsize
    max_columns: int = sys.maxsize


def extract_text(
    pages: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    layout: LayoutLimits = LayoutLimits(),
) -> DataFrame:
    """Add a column with the visible text of each row's full page.

    Blocks start new lines, and paragraphs, headings, lists and tables are separated by a blank line.
    List items are prefixed with ``*`` or their number and indented by depth, table cells are aligned
    in columns, and preformatted text keeps its whitespace. Navigation and footers are visible, so
    they are kept. The head, scripts, comments, closed ``details`` and anything hidden by the
    ``hidden`` attribute or an inline style are omitted. Style sheets are not applied.

    Null input gives null, and a page with no visible text gives an empty string. Malformed or deeply
    nested markup never raises an error. Rows are processed independently, so duplicate rows are
    kept, and empty input gives empty output.
    """
    render_udf = make_text_udf(partial(_render_pages, layout=layout), pa.string())
    return pages.withColumn(output_col, render_udf(F.col(html_col)))


def render(html: str, layout: LayoutLimits = LayoutLimits()) -> str:
    """Return the visible text of a single page."""
    buffer = _TextBuffer(layout)
    stack: list[tuple[Element | str, _RenderContext] | Callable] = [
        (parse(html), _RenderContext(buffer))
    ]
    while stack:
        step = stack.pop()
        if callable(step):
            step()
            continue
        node, context = step
        if not isinstance(node, str):
            stack += reversed(_enter_element(node, context))
        elif context.visible:
            context.canvas.write(node, context.preformatted)
    return "\n".join(buffer.finish())


def _render_pages(pages: pa.Array, layout: LayoutLimits) -> pa.Array:
    null_mask = pages.is_null().to_numpy(zero_copy_only=False)
    return pa.array(
        [render(page, layout) for page in decode_texts(pages)],
        pa.string(),
        mask=null_mask,
    )


class _TextBuffer:
    """Accumulates the rendered lines of a page or a single table cell."""

    def __init__(self, layout: LayoutLimits) -> None:
        self.layout = layout
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.indent = 0
        self.markers = ""
        self.wants_blank_line = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._append(line)
                self.break_line()
        else:
            text = _MULTI_SPACE_PATTERN.sub(
                " ", text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
            )
            if not self.parts or self.parts[-1].endswith(" "):
                text = text.lstrip(" ")
        self._append(text)

    def break_line(self) -> None:
        self.lines.append("".join(self.parts).replace("\xa0", " ").rstrip(" "))
        self.parts = []

    def start_block(self, spaced: bool, indent: int = 0, marker: str = "") -> None:
        if self.parts:
            self.break_line()
        if marker:
            self.markers = self._margin()[: self.layout.max_indent] + marker
        self.wants_blank_line |= spaced
        self.indent += indent

    def end_block(self, spaced: bool, indent: int = 0) -> None:
        self.start_block(spaced, -indent)
        self.markers = self.markers[: self.indent]

    def finish(self) -> list[str]:
        self.break_line()
        non_empty_indices = [index for index, line in enumerate(self.lines) if line]
        return (
            self.lines[non_empty_indices[0] : non_empty_indices[-1] + 1]
            if non_empty_indices
            else []
        )

    def _margin(self) -> str:
        return self.markers.ljust(min(self.indent, self.layout.max_indent))

    def _append(self, text: str) -> None:
        if not text:
            return
        if not self.parts:
            if self.wants_blank_line and self.lines and self.lines[-1]:
                self.lines.append("")
            self.parts.append(self._margin())
            self.markers, self.wants_blank_line = "", False
        self.parts.append(text)


class _Cell(NamedTuple):
    canvas: _TextBuffer
    columns: int
    rows: int
    align: str


class _RenderContext(NamedTuple):
    """Inherited render state. ``numbering`` holds the list's next number, or None for bullets."""

    canvas: _TextBuffer
    visible: bool = True
    preformatted: bool = False
    numbering: list[int | None] | None = None
    table: list[list[_Cell]] | None = None


def _enter_element(element: Element, context: _RenderContext) -> list:
    """Open an element, and return the steps that render its children and close it."""
    tag, attributes, children = element
    style = (
        dict(_STYLE_PATTERN.findall(attributes["style"].lower()))
        if "style" in attributes
        else {}
    )
    is_closed = tag in ("details", "dialog") and "open" not in attributes
    is_hidden = "hidden" in attributes or (is_closed and tag == "dialog")
    default_display = "block" if tag in BLOCK_TAGS or tag == "option" else "inline"
    display = style.get("display", "none" if is_hidden else default_display)
    if tag in _HIDDEN_TAGS or display == "none":
        return []
    if is_closed and tag == "details":
        children = [
            child for child in children if getattr(child, "tag", "") == "summary"
        ][:1]
    if style.get("visibility") in ("collapse", "hidden", "visible"):
        context = context._replace(visible=style["visibility"] == "visible")
    if tag in _PREFORMATTED_TAGS or "white-space" in style:
        context = context._replace(
            preformatted=style.get("white-space", "pre").startswith("pre")
        )

    canvas, exit_callbacks = context.canvas, []
    if tag == "br":
        canvas.break_line()
    elif tag == "tr":
        context.table.append([])
    elif tag in CELL_TAGS:
        align = style.get("text-align") or attributes.get("align", "").lower()
        spans = (
            max(_parse_int_attribute(attributes, name, 1), 1)
            for name in ("colspan", "rowspan")
        )
        context = context._replace(canvas=_TextBuffer(canvas.layout), numbering=None)
        context.table[-1].append(_Cell(context.canvas, *spans, align))
    elif tag == "table" or not display.startswith(("inline", "contents")):
        spaced = tag in PARAGRAPH_TAGS and not (tag in LIST_TAGS and context.numbering)
        marker = (
            _next_list_marker(attributes, context.numbering)
            if tag == "li" and context.visible
            else ""
        )
        indent = 2 if tag in ("blockquote", "dd") else len(marker)
        canvas.start_block(spaced, indent, marker)
        exit_callbacks.append(partial(canvas.end_block, spaced, indent))
    if tag in LIST_TAGS:
        start_number = (
            _parse_int_attribute(attributes, "start", 1) if tag == "ol" else None
        )
        context = context._replace(numbering=[start_number])
    elif tag == "table":
        context = context._replace(table=[])
        exit_callbacks.insert(0, partial(_render_table, canvas, context.table))
    return [*((child, context) for child in children), *exit_callbacks]


def _parse_int_attribute(attributes: dict[str, str], name: str, default: int) -> int:
    match = re.match(r"\s*-?[0-9]{1,9}", attributes.get(name, ""))
    return int(match[0].lstrip()) if match else default


def _next_list_marker(
    attributes: dict[str, str], numbering: list[int | None] | None
) -> str:
    if not numbering or numbering[0] is None:
        return "* "
    number = _parse_int_attribute(attributes, "value", numbering[0])
    numbering[0] = number + 1
    return f"{number}. "


def _display_width(text: str) -> int:
    """Return the number of columns a text occupies in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(char) else 1 + (east_asian_width(char) in "FW") for char in text
    )


def _layout_cells(
    table: list[list[_Cell]], max_columns: int
) -> Iterator[list[tuple[int, int, str, list[str]]]]:
    """Yield each row's non-empty cells as (start column, end column, alignment, lines)."""
    next_free_row: dict[int, int] = defaultdict(int)
    for row_index, cells in enumerate(table):
        row, end_col = [], 0
        for cell in cells:
            start_col = end_col
            while next_free_row[start_col] > row_index:
                start_col += 1
            end_col = min(start_col + min(cell.columns, _MAX_CELL_SPAN), max_columns)
            next_free_row.update(
                dict.fromkeys(range(start_col, end_col), row_index + cell.rows)
            )
            if lines := cell.canvas.finish():
                row.append((start_col, end_col, cell.align, lines))
        yield row


def _render_table(canvas: _TextBuffer, table: list[list[_Cell]]) -> None:
    canvas.start_block(spaced=False)
    canvas.write(
        "\n".join(_format_table_lines(table, canvas.layout)), preformatted=True
    )


def _format_table_lines(
    table: list[list[_Cell]], layout: LayoutLimits
) -> Iterator[str]:
    rows = list(_layout_cells(table, layout.max_columns))
    col_offsets = [0]
    span_widths = {
        (end_col, start_col, max(map(_display_width, lines)))
        for row in rows
        for start_col, end_col, _, lines in row
    }
    for end_col, start_col, width in sorted(span_widths):
        col_offsets += col_offsets[-1:] * (end_col + 1 - len(col_offsets))
        if start_col < end_col:
            padded_width = min(width, layout.max_column_width) + _COLUMN_GAP
            col_offsets[end_col] = max(
                col_offsets[end_col], col_offsets[start_col] + padded_width
            )

    for row in rows:
        height = max((len(lines) for *_, lines in row), default=0)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for start_col, end_col, align, lines in row:
            for line_index, line in enumerate(lines):
                free_width = max(
                    col_offsets[end_col]
                    - col_offsets[start_col]
                    - _COLUMN_GAP
                    - _display_width(line),
                    0,
                )
                text_offset = col_offsets[start_col] + {
                    "right": free_width,
                    "center": free_width // 2,
                }.get(align, 0)
                padding = max(
                    text_offset - line_widths[line_index],
                    _COLUMN_GAP if line_widths[line_index] else 0,
                )
                line_parts[line_index] += [" " * padding, line]
                line_widths[line_index] += padding + _display_width(line)
        yield from map("".join, line_parts)

"""Render the visible text of an HTML page like a text browser: blocks, lists and aligned tables."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starmart.functions.columns import ColumnOrName
from starmart.llm.batches import iter_texts
from starmart.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse_html,
)
from starmart.llm.text import sanitize_text

# These limits stop padding from inflating the output. They cap whitespace and never truncate text.
MAX_COLUMN_WIDTH = 80
MAX_PADDING = 240
MAX_TABLE_DEPTH = 8

_COLUMN_GAP = 2
_BULLETS = "*+o-"
_MARGIN_TAGS = HEADINGS | {"p", "pre", "blockquote", "table", "dl", "figure", "hr"}
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "optgroup"}
_BLOCK_DISPLAYS = {"block", "flex", "grid", "list-item", "table", "table-row"}
_PREFORMATTED = {"pre", "listing", "xmp", "textarea"}
_INDENTS = {"blockquote": "    ", "dd": "    "}
_WHITE_SPACE = re.compile(r"[ \t\n\f]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_visible_text(html: ColumnOrName) -> Column:
    """Extract all visible text from a page, including navigation and footers, preserving layout.

    Block elements start new lines, and paragraphs, headings, lists and tables are surrounded by
    blank lines. List items get bullets or numbers and are indented by depth. Table cells are padded
    into columns, respecting spans and alignment. Whitespace is collapsed except in preformatted
    text. Scripts, styles, comments, the title and anything hidden by an attribute or inline style
    are excluded; stylesheets are not applied.

    Null or empty input returns an empty string, and malformed markup is parsed on a best-effort
    basis. Each row is rendered independently, with no length or depth limit and no shuffle.
    """

    @arrow_udf("string")
    def render_pages(pages: pa.Array) -> pa.Array:
        return pa.array([render_html(page) for page in iter_texts(pages)], pa.string())

    return render_pages(sanitize_text(html))


def render_html(html: str) -> str:
    """Render a single HTML page as formatted plain text."""
    canvas = _Canvas()
    # Each generator yields generators for its children, so deep nesting cannot overflow the call stack.
    stack = [_render_element(parse_html(html), _Context(canvas))]
    while stack:
        if child_renderer := next(stack[-1], None):
            stack.append(child_renderer)
        else:
            stack.pop()
    return "\n".join(canvas.finish())


class _Canvas:
    """Line buffer that tracks the margins and indentation of open block elements."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._line: list[str] = []
        self._indents = [0]
        self._markers = ""
        self._blank_lines = 0
        self._wants_space = False

    def words(self, text: str) -> None:
        """Append text, collapsing whitespace."""
        if "  " in text or not text.isprintable():
            text = _WHITE_SPACE.sub(" ", text)
        self._wants_space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._wants_space = text.endswith(" ")

    def verbatim(self, text: str) -> None:
        """Append text, preserving spaces and line breaks."""
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.line_break()
            if line:
                self._write(line)

    def line_break(self) -> None:
        """End the current line, even if it is empty."""
        if self._line or self._lines:
            self._lines.append("".join(self._line).rstrip(" "))
        self._line = []

    def margin(self, blank_lines: int) -> None:
        """End the current line if it has text. Adjacent margins collapse to the largest."""
        if self._line:
            self.line_break()
        self._blank_lines = max(self._blank_lines, blank_lines)

    def indent(self, marker: str) -> None:
        """Prefix the next line with ``marker`` and indent subsequent lines by its width."""
        self._markers = (
            self._markers.ljust(self._indents[-1])[: self._indents[-1]] + marker
        )
        self._indents.append(min(len(self._markers), MAX_PADDING))

    def outdent(self) -> None:
        """Undo the last ``indent``."""
        self._indents.pop()
        self._markers = self._markers[: self._indents[-1]]

    def finish(self) -> list[str]:
        """Return the rendered lines without leading or trailing blank lines."""
        self.margin(0)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _write(self, text: str) -> None:
        if not self._line:
            if self._blank_lines and self._lines and self._lines[-1]:
                self._lines.append("")
            self._line.append(self._markers.ljust(self._indents[-1]))
            self._markers, self._blank_lines = "", 0
        elif self._wants_space:
            self._line.append(" ")
        self._line.append(text)
        self._wants_space = False


@dataclass
class _List:
    depth: int = 0
    is_ordered: bool = False
    next_number: int = 1

    def marker(self, item: Element) -> str:
        if not self.is_ordered:
            return f"{_BULLETS[max(0, self.depth - 1) % len(_BULLETS)]} "
        number = _parse_int_attribute(item, "value", self.next_number)
        self.next_number = number + 1
        return f"{number}. "


@dataclass(frozen=True)
class _Context:
    """Rendering state that an element inherits from its ancestors."""

    canvas: _Canvas
    is_preformatted: bool = False
    grids: int = 0
    items: _List | None = None


class _Cell(NamedTuple):
    first: int
    stop: int
    lines: list[str]
    align: str


def _render_element(element: Element, context: _Context) -> Iterator[Iterator]:
    tag = element.tag
    traits = element.traits
    canvas = context.canvas
    if tag == "br":
        canvas.line_break()
        return
    is_block = (
        traits["display"] in _BLOCK_DISPLAYS
        if "display" in traits
        else tag in _LINE_BREAK_TAGS
    )
    is_block |= tag == "table"
    margin = int(tag in _MARGIN_TAGS or (tag in LISTS and not context.items))
    if tag in _PREFORMATTED or "white-space" in traits:
        context = replace(
            context, is_preformatted=traits.get("white-space", "pre")[:3] == "pre"
        )
    if tag in LISTS:
        depth = context.items.depth + 1 if context.items else 1
        context = replace(
            context,
            items=_List(depth, tag == "ol", _parse_int_attribute(element, "start", 1)),
        )

    marker = None
    if is_block:
        canvas.margin(margin)
        marker = (
            (context.items or _List()).marker(element)
            if tag == "li"
            else _INDENTS.get(tag)
        )
    if marker:
        canvas.indent(marker)
    if tag == "table" and context.grids < MAX_TABLE_DEPTH:
        yield from _render_table(element, context)
    else:
        yield from _render_children(element.children, context)
    if is_block:
        canvas.margin(margin)
    if marker:
        canvas.outdent()


def _render_children(
    children: list[Element | str], context: _Context
) -> Iterator[Iterator]:
    write = context.canvas.verbatim if context.is_preformatted else context.canvas.words
    for child in children:
        if isinstance(child, str):
            write(child)
        else:
            yield _render_element(child, context)


def _render_table(table: Element, context: _Context) -> Iterator[Iterator]:
    """Render each cell separately. The caption and any content outside a cell go above the grid."""
    non_cell_content: list[Element | str] = []

    def select_children(
        parent: Element, tags: frozenset[str] | set[str]
    ) -> Iterator[Element]:
        for child in parent.children:
            if not isinstance(child, str) and child.tag in tags:
                yield child
            else:
                non_cell_content.append(child)

    grid: list[list[_Cell]] = []
    row_groups = select_children(table, ROW_GROUPS)
    for group in sorted(
        row_groups, key=lambda group: (group.tag != "thead", group.tag == "tfoot")
    ):
        span_ends: dict[int, tuple[int, int]] = {}
        for row_index, row in enumerate(select_children(group, {"tr"})):
            grid.append([])
            column = 0
            for cell in select_children(row, CELLS):
                while column in span_ends and span_ends[column][1] > row_index:
                    column = span_ends[column][0]
                cell_canvas = _Canvas()
                yield _render_element(
                    cell,
                    _Context(cell_canvas, context.is_preformatted, context.grids + 1),
                )
                end_column = column + max(1, _parse_int_attribute(cell, "colspan", 1))
                if column < MAX_PADDING:
                    span_ends[column] = end_column, row_index + _parse_int_attribute(
                        cell, "rowspan", 1
                    )
                align = (
                    cell.traits.get("text-align")
                    or cell.traits.get("align", "left").lower()
                )
                grid[-1].append(_Cell(column, end_column, cell_canvas.finish(), align))
                column = end_column
    yield from _render_children(non_cell_content, context)
    context.canvas.margin(0)
    context.canvas.verbatim("\n".join(_grid_lines(grid)))


def _grid_lines(grid: list[list[_Cell]]) -> Iterator[str]:
    offsets = _column_offsets([cell for row in grid for cell in row if cell.lines])
    for row in grid:
        lines: dict[int, list[str]] = defaultdict(list)
        line_ends: dict[int, int] = defaultdict(lambda: -_COLUMN_GAP)
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                left = offsets[cell.first]
                width = _display_width(text)
                padding = max(0, offsets[cell.stop] - _COLUMN_GAP - left - width)
                left += {"right": padding, "center": padding // 2}.get(cell.align, 0)
                left = max(left, line_ends[line_index] + _COLUMN_GAP)
                lines[line_index] += (
                    " " * min(left - max(0, line_ends[line_index]), MAX_PADDING),
                    text,
                )
                line_ends[line_index] = left + width
        yield from map("".join, lines.values())


def _column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Compute the smallest start offset for each column that fits the cells ending before it."""
    cells_by_end = defaultdict(list)
    for cell in cells:
        cells_by_end[cell.stop].append(cell)
    offsets = {0: 0}
    for previous, column in pairwise(
        sorted({0, *cells_by_end, *(cell.first for cell in cells)})
    ):
        required_offsets = (
            offsets[cell.first]
            + min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            + _COLUMN_GAP
            for cell in cells_by_end[column]
        )
        offsets[column] = max([offsets[previous], *required_offsets])
    return offsets


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(c) else 2 if east_asian_width(c) in "WF" else 1 for c in text
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.traits.get(attribute, ""))
    return int(match[1]) if match else default

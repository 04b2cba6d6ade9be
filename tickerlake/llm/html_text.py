"""Render the visible content of web pages as plain text, with block spacing, list markers and aligned tables."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tickerlake.llm.frames import make_text_udf, sanitize_text
from tickerlake.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    build_tree,
)

COLUMN_GAP = 2
# Longer lines overflow their column instead of widening it, and larger spans are clamped; no text is lost.
MAX_COLUMN_WIDTH = 80
MAX_SPAN = 100

# Browser defaults: tags that get a margin, start a new line or preserve whitespace.
_MARGIN_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"p", "blockquote", "dl", "figure", "hr", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "option", "textarea"}
_PREFORMATTED_TAGS = {"pre", "listing", "xmp", "textarea"}
_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract all visible text from `html` into a `text` column, replacing any existing column of that name.

    Paragraphs, headings, lists and tables are separated by a blank line, and other blocks by a line break. List items
    get a bullet or number and a hanging indent, and table cells are padded into columns. Scripts, styles, the title,
    comments and content hidden by an attribute, an inline style or an embedded style sheet are dropped; external
    style sheets are not fetched. Menus and footers are visible, so they are kept.

    Null or empty HTML produces an empty string, and malformed markup is repaired much as a browser would. Each row is
    rendered independently, regardless of length or duplicates, and no other column is read. Empty input returns no
    rows.
    """
    render_udf = make_text_udf(
        lambda block: pa.array(map(render, block.to_pylist()), pa.string()), "string"
    )
    return pages.withColumn("text", render_udf(sanitize_text("html")))


def render(page: str) -> str:
    return "\n".join(
        _render_lines(
            build_tree(
                page.replace("\r\n", "\n").removeprefix("\N{BYTE ORDER MARK}")
            ).children
        )
    )


def _render_lines(
    nodes: Iterable[Element | str],
    preserve_whitespace: bool = False,
    in_item: bool = False,
) -> list[str]:
    flow = _TextFlow(in_item)
    flow.add(nodes, preserve_whitespace)
    flow.end_line()
    return flow.lines


class _TextFlow:
    """A buffer of rendered lines. Adjacent margins collapse into one blank line."""

    def __init__(self, in_item: bool) -> None:
        self.lines: list[str] = []
        self._line: list[str] = []
        self._blank_lines = 0
        self._in_item = in_item
        self._item_number: int | None = None

    def add(self, nodes: Iterable[Element | str], preserve_whitespace: bool) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._add_text(node, preserve_whitespace)
            elif node.tag == "br":
                self._break_line()
            else:
                has_pre_style = node.properties.get("white-space", "").startswith("pre")
                is_preformatted = (
                    preserve_whitespace
                    or has_pre_style
                    or node.tag in _PREFORMATTED_TAGS
                )
                display = node.properties.get(
                    "display", "block" if node.tag in _LINE_BREAK_TAGS else "inline"
                )
                if display.startswith("inline") and node.tag != "table":
                    self.add(node.children, is_preformatted)
                else:
                    self._add_block(node, is_preformatted)

    def end_line(self, margin: int = 0) -> None:
        if line := "".join(self._line).rstrip():
            self._put([line.replace("\xa0", " ")])
        self._line.clear()
        self._blank_lines = max(self._blank_lines, margin)

    def _add_text(self, text: str, preserve_whitespace: bool) -> None:
        if preserve_whitespace:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self._break_line()
        else:
            if "  " in text or not text.isprintable():
                text = _WHITE_SPACE.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def _break_line(self) -> None:
        self._blank_lines += not "".join(self._line).strip()
        self.end_line()

    def _add_block(self, block: Element, preserve_whitespace: bool) -> None:
        margin = int(
            block.tag in _MARGIN_TAGS and not (self._in_item and block.tag in LIST_TAGS)
        )
        self.end_line(margin)
        if block.tag == "table":
            self._put(_render_table(block))
        elif block.tag == "li":
            self._put(
                _apply_hanging_indent(
                    self._marker(block),
                    _render_lines(block.children, preserve_whitespace, in_item=True),
                )
            )
        elif block.tag in ("blockquote", "dd"):
            self._put(
                _apply_hanging_indent(
                    "  ", _render_lines(block.children, preserve_whitespace)
                )
            )
        elif block.tag in LIST_TAGS:
            outer_number, self._item_number = self._item_number, (
                _get_int_attribute(block, "start", 1) if block.tag == "ol" else None
            )
            self.add(block.children, preserve_whitespace)
            self._item_number = outer_number
        else:
            self.add(block.children, preserve_whitespace)
        self.end_line(margin)

    def _marker(self, item: Element) -> str:
        if self._item_number is None:
            return "* "
        number = _get_int_attribute(item, "value", self._item_number)
        self._item_number = number + 1
        return f"{number}. "

    def _put(self, lines: list[str]) -> None:
        if lines:
            self.lines += [""] * (self._blank_lines if self.lines else 0) + lines
            self._blank_lines = 0


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    return [
        line and (" " * len(marker) if line_index else marker) + line
        for line_index, line in enumerate(lines)
    ]


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    digits = re.match(r"\s*-?[0-9]{1,9}", element.properties.get(name, ""))
    return int(digits[0]) if digits else default


class _Cell(NamedTuple):
    column: int
    end_column: int
    lines: list[str]
    alignment: str


def _render_table(table: Element) -> list[str]:
    """Render the caption and any other content outside the cells, followed by the rows."""
    non_cell_nodes: list[Element | str] = []
    rows = list(_layout_cells(_iter_table_rows(table, non_cell_nodes)))
    widths: dict[int, int] = defaultdict(int)
    for cell in sorted(
        (cell for row in rows for cell in row),
        key=lambda cell: cell.end_column - cell.column,
    ):
        required_width = (
            min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        )
        available_width = sum(
            widths[column] for column in range(cell.column, cell.end_column)
        )
        widths[cell.end_column - 1] += max(0, required_width - available_width)
    column_offsets = [
        0,
        *accumulate(widths[column] for column in range(max(widths, default=0) + 1)),
    ]
    return _render_lines(non_cell_nodes) + [
        line for row in rows for line in _render_row(row, column_offsets)
    ]


def _iter_table_rows(
    parent: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[Element]]:
    cells = []
    for child in parent.children:
        tag = "" if isinstance(child, str) else child.tag
        if tag in ROW_GROUP_TAGS or tag == "tr":
            yield from _iter_table_rows(child, non_cell_nodes)
        else:
            (cells if tag in CELL_TAGS else non_cell_nodes).append(child)
    if cells or parent.tag == "tr":
        yield cells


def _layout_cells(rows: Iterable[list[Element]]) -> Iterator[list[_Cell]]:
    """Yield each row's non-empty cells with their column positions, skipping columns occupied by earlier rowspans."""
    occupied_until: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        positioned_cells, column = [], 0
        for cell in row:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            colspan, rowspan = (
                min(max(_get_int_attribute(cell, name, 1), 1), MAX_SPAN)
                for name in ("colspan", "rowspan")
            )
            occupied_until |= dict.fromkeys(
                range(column, column + colspan), row_index + rowspan
            )
            if lines := _render_lines(cell.children):
                alignment = cell.properties.get(
                    "text-align", cell.properties.get("align", "left")
                )
                positioned_cells.append(
                    _Cell(column, column + colspan, lines, alignment)
                )
            column += colspan
        yield positioned_cells


def _render_row(row: list[_Cell], column_offsets: list[int]) -> list[str]:
    line_parts: dict[int, list[str]] = defaultdict(list)
    line_widths: dict[int, int] = defaultdict(int)
    for cell in row:
        for line_index, line in enumerate(cell.lines):
            free_width = max(
                0,
                column_offsets[cell.end_column]
                - column_offsets[cell.column]
                - COLUMN_GAP
                - _display_width(line),
            )
            start = column_offsets[cell.column] + {
                "right": free_width,
                "center": free_width // 2,
            }.get(cell.alignment, 0)
            padding = min(
                max(
                    start - line_widths[line_index],
                    COLUMN_GAP if line_widths[line_index] else 0,
                ),
                4 * MAX_COLUMN_WIDTH,
            )
            line_parts[line_index].append(" " * padding + line)
            line_widths[line_index] += padding + _display_width(line)
    return ["".join(parts).rstrip() for parts in line_parts.values()]


def _display_width(line: str) -> int:
    """Return the width of a line in monospace columns."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )

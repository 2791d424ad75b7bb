"""Render web pages as plain text that keeps their layout: block spacing, lists, and aligned table cells."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ampatlas.llm.html_tree import BLOCKS, CELLS, HEADINGS, Element, parse_visible_tree

# Cap padding at these widths so that it cannot dominate the output. Cell content is never truncated.
MAX_COLUMN_WIDTH = 80
MAX_ALIGNED_WIDTH = 400

_MAX_SPANNED_COLUMNS = 64
_COLUMN_GAP = 2
_LISTS = frozenset(("dir", "menu", "ol", "ul"))
_PREFORMATTED = frozenset(("listing", "pre", "textarea", "xmp"))
_BLANK_LINE_TAGS = (
    HEADINGS | _PREFORMATTED | {"blockquote", "dl", "figure", "hr", "p", "table"}
)
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"option", "textarea", "tr"}
_BLOCK_DISPLAYS = frozenset(
    ("block", "flex", "flow-root", "grid", "list-item", "table", "table-row")
)
_INDENTS = {"blockquote": "  ", "dd": "  "}
_COLLAPSIBLE = re.compile(r"[\t\n\f ]{2,}|[\t\n\f]")


class _Cell(NamedTuple):
    column: int
    span: int
    align: str
    lines: list[str]


def _display_width(line: str) -> int:
    """Return the number of columns that a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in line
    )


def _int_attribute(element: Element, name: str, default: int | None) -> int | None:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.properties.get(name, ""))
    return int(match[1]) if match else default


def _align_table(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, padding cells to align the columns."""
    cells = sorted((cell for row in rows for cell in row), key=lambda cell: cell.span)
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for column, span, _, lines in cells:
        if lines:
            required_width = (
                min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + _COLUMN_GAP
            )
            widths[column + span - 1] += max(
                required_width - sum(widths[column : column + span]), 0
            )
    offsets = [
        min(offset, MAX_ALIGNED_WIDTH) for offset in accumulate(widths, initial=0)
    ]
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        parts, line_widths = [[] for _ in range(height)], [0] * height
        for column, span, align, lines in row:
            for line_index, line in enumerate(lines):
                extra_width = max(
                    offsets[column + span]
                    - offsets[column]
                    - _COLUMN_GAP
                    - _display_width(line),
                    0,
                )
                start = offsets[column] + {
                    "right": extra_width,
                    "center": extra_width // 2,
                }.get(align, 0)
                padding = max(
                    start - line_widths[line_index],
                    _COLUMN_GAP if line_widths[line_index] else 0,
                )
                parts[line_index] += [" " * padding, line]
                line_widths[line_index] += padding + _display_width(line)
        yield from ("".join(line).rstrip(" ") for line in parts)


class _TextBuffer:
    """Accumulates the rendered lines of a page or a single table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self._run: list[str] = []
        self._indent = self._lead = ""
        self._blank_due = False
        self._numbers: Iterator[int] | None = None

    def _put(self, line: str) -> None:
        if self._blank_due and self.lines and self.lines[-1]:
            self.lines.append("")
        if line or self.lines:
            self.lines.append((self._lead + line).rstrip(" "))
        self._lead, self._blank_due = self._indent, False

    def _end_line(self, even_if_empty: bool = False) -> None:
        """Flush the buffered text as a line, collapsing whitespace. Spaces to preserve are encoded as NUL."""
        if self._run or even_if_empty:
            line = "".join(self._run)
            if "  " in line or "\n" in line or "\t" in line or "\f" in line:
                line = _COLLAPSIBLE.sub(" ", line)
            line, self._run = (
                line.strip(" ").replace("\0", " ").replace("\xa0", " ").rstrip(" "),
                [],
            )
            if line or even_if_empty:
                self._put(line)

    def _draw_content(self, element: Element, preserve_whitespace: bool) -> None:
        for child_index, child in enumerate(element.children):
            if not isinstance(child, str):
                self._draw(child, preserve_whitespace)
            elif preserve_whitespace:
                text = (
                    child.removeprefix("\n")
                    if child_index == 0 and element.tag in _PREFORMATTED
                    else child
                )
                for line_index, line in enumerate(
                    text.expandtabs().replace(" ", "\0").split("\n")
                ):
                    if line_index:
                        self._end_line(even_if_empty=True)
                    self._run.append(line)
            else:
                self._run.append(child)

    def _marker(self, item: Element) -> str:
        if self._numbers is None:
            return "* "
        if (value := _int_attribute(item, "value", None)) is not None:
            self._numbers = count(value)
        return f"{next(self._numbers)}. "

    def _draw(self, element: Element, preserve_whitespace: bool) -> None:
        tag, properties = element.tag, element.properties
        preserve_whitespace = preserve_whitespace or tag in _PREFORMATTED
        is_block = tag in _LINE_BREAK_TAGS
        if "white-space" in properties:
            preserve_whitespace = properties["white-space"].startswith("pre")
        if "display" in properties and tag != "table":
            is_block = (
                properties["display"] in _BLOCK_DISPLAYS
                or is_block
                and "inline" not in properties["display"]
            )
        if tag == "br":
            self._end_line(even_if_empty=True)
        elif is_block:
            self._draw_block(element, preserve_whitespace)
        else:
            self._draw_content(element, preserve_whitespace)

    def _draw_block(self, element: Element, preserve_whitespace: bool) -> None:
        tag, outer_indent = element.tag, self._indent
        needs_blank_line = tag in _BLANK_LINE_TAGS or (
            tag in _LISTS and not outer_indent
        )
        self._end_line()
        self._blank_due |= needs_blank_line
        marker = self._marker(element) if tag == "li" else _INDENTS.get(tag, "")
        self._lead, self._indent, outer_counter = (
            self._lead + marker,
            outer_indent + " " * len(marker),
            self._numbers,
        )
        if tag in _LISTS:
            self._numbers = (
                count(_int_attribute(element, "start", 1)) if tag == "ol" else None
            )
        if tag == "table":
            self._draw_table(element, preserve_whitespace)
        else:
            self._draw_content(element, preserve_whitespace)
        self._end_line()
        if tag in _LISTS:
            self._numbers = outer_counter
        self._lead, self._indent = self._lead[: len(outer_indent)], outer_indent
        self._blank_due |= needs_blank_line

    def _table_parts(
        self, element: Element, tags: frozenset[str], preserve_whitespace: bool
    ) -> Iterator[Element]:
        """Yield a table's rows or a row's cells. Captions and content outside cells are rendered above the table."""
        for child in element.children:
            if isinstance(child, str):
                self._run.append(child)
            elif child.tag in tags:
                yield child
            elif child.tag in BLOCKS or child.tag == "br":
                self._draw(child, preserve_whitespace)
            else:
                yield from self._table_parts(child, tags, preserve_whitespace)

    def _draw_table(self, table: Element, preserve_whitespace: bool) -> None:
        rows, rowspan_ends = [], {}
        for row_index, row in enumerate(
            self._table_parts(table, frozenset(("tr",)), preserve_whitespace)
        ):
            cells, column = [], 0
            for cell in self._table_parts(row, CELLS, preserve_whitespace):
                while rowspan_ends.get(column, 0) > row_index:
                    column += 1
                span = min(
                    max(_int_attribute(cell, "colspan", 1), 1), _MAX_SPANNED_COLUMNS
                )
                for spanned_column in range(
                    column, min(column + span, _MAX_SPANNED_COLUMNS)
                ):
                    rowspan_ends[spanned_column] = row_index + _int_attribute(
                        cell, "rowspan", 1
                    )
                align = cell.properties.get("text-align") or cell.properties.get(
                    "align", "left"
                )
                cells.append(
                    _Cell(
                        column,
                        span,
                        align,
                        _TextBuffer().render(cell, preserve_whitespace),
                    )
                )
                column += span
            rows.append(cells)
        self._end_line()
        for line in _align_table(rows):
            self._put(line)

    def render(self, element: Element, preserve_whitespace: bool = False) -> list[str]:
        self._draw_content(element, preserve_whitespace)
        self._end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def render_html(html: str) -> str:
    """Render the visible content of a page as plain text.

    Blocks start a new line, and paragraphs, headings, lists and tables are separated by a blank line. List items get
    `*` or their number and a hanging indent. Whitespace is collapsed except in preformatted text.
    """
    return "\n".join(_TextBuffer().render(parse_visible_tree(html)))


def _render_batch(pages: pa.Array) -> pa.Array:
    encoded = (page.as_py() for page in pages.cast(pa.large_binary()))
    texts = (
        None if page is None else render_html(page.decode(errors="replace")).encode()
        for page in encoded
    )
    return pa.array(texts, pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column by applying `render_html` to each row's full `html`. Requires no shuffle.

    Replaces any existing `text` column; other columns and duplicate rows are preserved. Null HTML produces null, and a
    page with no visible content produces an empty string. Malformed, long and deeply nested markup is accepted. Empty
    input returns no rows.
    """
    return pages.withColumn("text", arrow_udf(_render_batch, "string")("html"))

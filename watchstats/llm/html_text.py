"""Render web pages as plain text that keeps their layout: block spacing, lists and aligned tables.

All visible text is kept, navigation and footers included. Deciding what is boilerplate is left to later steps.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import count, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from watchstats.llm.documents import chunked_arrow_udf
from watchstats.llm.html_styles import Styles
from watchstats.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)
from watchstats.llm.texts import Texts

# Elements that browsers render with a vertical margin, and elements that preserve whitespace.
_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p plaintext pre table xmp".split())
)
_PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)
_VISIBLE_INPUT_TYPES = frozenset(
    "button email number reset search submit tel text url".split()
)
_INDENTS = {"blockquote": "  ", "dd": "  "}

_WHITESPACE_TO_SPACE = str.maketrans("\t\n\f\r", "    ")
_MULTI_SPACE_PATTERN = re.compile("  +")
_COLUMN_GAP = 2
# Cap the padding so that one oversized cell or row cannot inflate the whole table. Text is never truncated.
_MAX_COLUMN_WIDTH = 80
_MAX_ALIGNED_COLUMNS = 64

# A rendering generator. It yields nested generators that must be exhausted before it resumes.
type _Steps = Iterator[_Steps]
type _Lines = list[str | _IndentedBlock]


def extract_text(pages_df: DataFrame, html: str = "html") -> DataFrame:
    """Add a `text` column with the visible text of column `html`. Null, empty and fully hidden pages yield ""."""
    return pages_df.withColumn("text", chunked_arrow_udf(_render_pages, "string")(html))


def render_html(html: str) -> str:
    """Return the visible text of a single page."""
    root, stylesheets = parse_html(html.removeprefix("\ufeff"))
    builder = _LineBuilder()
    # Use an explicit stack because page nesting can exceed Python's recursion limit.
    stack = [
        _Renderer(Styles(stylesheets)).add_all(root.children, builder, _RenderContext())
    ]
    while stack:
        if nested_steps := next(stack[-1], None):
            stack.append(nested_steps)
        else:
            stack.pop()
    return "\n".join(_flatten_lines(builder.finish()))


class _RenderContext(NamedTuple):
    """State inherited from parent elements. `markers` yields the bullets or numbers of the innermost list."""

    visible: bool = True
    preformatted: bool = False
    markers: Iterator[str] | None = None


class _TableCell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _IndentedBlock(NamedTuple):
    """Lines with a hanging indent after a marker. Indentation is applied once at the end, not per nesting level."""

    marker: str
    lines: _Lines


class _LineBuilder:
    """Accumulates output lines, collapsing consecutive whitespace and the margins of adjacent blocks."""

    def __init__(self) -> None:
        self._lines: _Lines = []
        self._parts: list[str] = []
        self._margin = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *full_lines, text = text.split("\n")
            for line in full_lines:
                self._parts.append(line)
                self.break_line()
        else:
            if not text.isprintable():
                text = text.translate(_WHITESPACE_TO_SPACE)
            if "  " in text:
                text = _MULTI_SPACE_PATTERN.sub(" ", text)
            if not self._parts or self._parts[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._parts.append(text)

    def break_line(self) -> None:
        self.add_lines(["".join(self._parts).replace("\xa0", " ").rstrip(" ")])
        self._parts = []

    def end_block(self, has_margin: bool = False) -> None:
        if self._parts:
            self.break_line()
        self._margin |= has_margin

    def add_lines(self, lines: _Lines) -> None:
        if lines:
            if self._margin and self._lines and self._lines[-1] and lines[0]:
                self._lines.append("")
            self._lines += lines
            self._margin = False

    def finish(self) -> _Lines:
        """Flush pending text and return the lines, without leading or trailing empty lines."""
        self.end_block()
        non_empty_indices = [i for i, line in enumerate(self._lines) if line]
        return (
            self._lines[non_empty_indices[0] : non_empty_indices[-1] + 1]
            if non_empty_indices
            else []
        )


class _Renderer:
    def __init__(self, styles: Styles) -> None:
        self._styles = styles

    def add_all(
        self, nodes: list[Element | str], builder: _LineBuilder, context: _RenderContext
    ) -> _Steps:
        for node in nodes:
            if not isinstance(node, str):
                yield from self._add(node, builder, context)
            elif context.visible:
                builder.write(node, context.preformatted)

    def _add(
        self, element: Element, builder: _LineBuilder, parent_context: _RenderContext
    ) -> _Steps:
        tag = element.tag
        display, context = self._resolve(element, parent_context)
        if display == "none":
            return
        if tag == "br":
            builder.break_line()
        elif tag == "input":
            if (
                element.attributes.get("type") or "text"
            ).lower() in _VISIBLE_INPUT_TYPES:
                yield self.add_all(
                    [f" {element.attributes.get('value') or ''} "], builder, context
                )
        elif (
            display in _BLOCK_DISPLAYS
            or (tag in BLOCK_TAGS or tag == "option")
            and not display.startswith("inline")
        ):
            has_margin = tag in _MARGIN_TAGS and not (
                tag in LIST_TAGS and parent_context.markers
            )
            builder.end_block(has_margin)
            yield from self._add_block(element, builder, context)
            builder.end_block(has_margin)
        else:
            yield self.add_all(element.children, builder, context)

    def _add_block(
        self, element: Element, builder: _LineBuilder, context: _RenderContext
    ) -> _Steps:
        if element.tag == "table":
            yield self._add_table(element, builder, context)
        elif element.tag == "li":
            yield self._add_indented(
                element,
                next(context.markers) if context.markers else "* ",
                builder,
                context,
            )
        elif element.tag in _INDENTS:
            yield self._add_indented(element, _INDENTS[element.tag], builder, context)
        elif element.tag in LIST_TAGS:
            yield self.add_all(
                element.children,
                builder,
                context._replace(markers=_list_markers(element)),
            )
        else:
            yield self.add_all(element.children, builder, context)

    def _add_indented(
        self,
        element: Element,
        marker: str,
        builder: _LineBuilder,
        context: _RenderContext,
    ) -> _Steps:
        block_builder = _LineBuilder()
        yield self.add_all(element.children, block_builder, context)
        if lines := block_builder.finish():
            builder.add_lines([_IndentedBlock(marker, lines)])

    def _resolve(
        self, element: Element, context: _RenderContext
    ) -> tuple[str, _RenderContext]:
        """Return the element's `display` value and the render context for its children."""
        style = self._styles.of(element)
        if "visibility" in style and style["visibility"] != "inherit":
            context = context._replace(
                visible=style["visibility"] not in ("hidden", "collapse")
            )
        if "white-space" in style or element.tag in _PREFORMATTED_TAGS:
            context = context._replace(
                preformatted=style.get("white-space", "pre").startswith("pre")
            )
        return style.get("display", ""), context

    def _add_table(
        self, table: Element, builder: _LineBuilder, context: _RenderContext
    ) -> _Steps:
        """Render a table. As in browsers, the caption and any other content outside the cells precede the rows."""
        rows, rowspan_ends = [], {}
        for row, row_context, is_row in self._parts_of(table, {"tr"}, context):
            if not is_row:
                yield self.add_all([row], builder, row_context)
                continue
            cells, column = [], 0
            for cell, cell_context, is_cell in self._parts_of(
                row, CELL_TAGS, row_context
            ):
                if not is_cell:
                    yield self.add_all([cell], builder, cell_context)
                    continue
                while rowspan_ends.get(column, 0) > len(rows):
                    column += 1
                colspan = min(
                    max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_ALIGNED_COLUMNS
                )
                spanned_columns = range(
                    column, min(column + colspan, _MAX_ALIGNED_COLUMNS)
                )
                rowspan_ends |= dict.fromkeys(
                    spanned_columns, len(rows) + _get_int_attribute(cell, "rowspan", 1)
                )
                cell_builder = _LineBuilder()
                yield self.add_all(
                    cell.children, cell_builder, cell_context._replace(markers=None)
                )
                cells.append(
                    _TableCell(column, colspan, _flatten_lines(cell_builder.finish()))
                )
                column += colspan
            rows.append(cells)
        builder.end_block()
        builder.add_lines(_align_table_rows(rows))

    def _parts_of(
        self, parent: Element, tags: set[str], context: _RenderContext
    ) -> Iterator[tuple[Element | str, _RenderContext, bool]]:
        """Yield the nodes under `parent` in order, each with its context and whether it is a displayed row or cell."""
        stack = [(node, context) for node in reversed(parent.children)]
        while stack:
            node, parent_context = stack.pop()
            if isinstance(node, str) or not node.holds_table_parts:
                yield node, parent_context, False
                continue
            display, context = self._resolve(node, parent_context)
            if display == "none":
                continue
            if node.tag in tags:
                yield node, context, True
            else:
                stack += [(child, context) for child in reversed(node.children)]


def _list_markers(list_element: Element) -> Iterator[str]:
    if list_element.tag != "ol":
        return repeat("* ")
    if "reversed" in list_element.attributes:
        num_items = sum(
            not isinstance(child, str) and child.tag == "li"
            for child in list_element.children
        )
        return map(
            "{}. ".format,
            count(_get_int_attribute(list_element, "start", num_items), -1),
        )
    return map("{}. ".format, count(_get_int_attribute(list_element, "start", 1)))


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*-?[0-9]{1,9}", element.attributes.get(name) or "", re.ASCII)
    return int(match[0]) if match else default


def _flatten_lines(lines: _Lines) -> list[str]:
    flat_lines = []
    markers = ""
    stack = [(iter(lines), 0)]
    while stack:
        remaining_lines, indent = stack[-1]
        for line in remaining_lines:
            if not isinstance(line, str):
                markers += line.marker
                stack.append((iter(line.lines), indent + len(line.marker)))
                break
            flat_lines.append(markers.rjust(indent) + line if indent and line else line)
            markers = ""
        else:
            stack.pop()
    return flat_lines


def _align_table_rows(rows: list[list[_TableCell]]) -> list[str]:
    """Format table rows as lines, padded so that all cells in a column start at the same offset."""
    column_starts = [0] * (_MAX_ALIGNED_COLUMNS + 1)
    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.column + cell.span
    ):
        end = cell.column + cell.span
        if end < len(column_starts) and cell.lines:
            min_start = (
                column_starts[cell.column]
                + min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
                + _COLUMN_GAP
            )
            column_starts[end:] = [max(column_starts[end], min_start)] * (
                len(column_starts) - end
            )
    lines = []
    for row in rows:
        if len(row) == 1 and not row[0].column:
            lines += row[0].lines
            continue
        height = max((len(cell.lines) for cell in row), default=0)
        parts, widths = [[] for _ in range(height)], [0] * height
        for cell in row:
            for i, text in enumerate(cell.lines):
                start = column_starts[min(cell.column, _MAX_ALIGNED_COLUMNS)]
                padding = max(start - widths[i], _COLUMN_GAP if widths[i] else 0)
                parts[i] += [" " * padding, text]
                widths[i] += padding + _display_width(text)
        lines += ["".join(line).rstrip(" ") for line in parts]
    return lines


def _display_width(text: str) -> int:
    """Return the number of columns that `text` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _render_pages(pages: pa.Array) -> list[str]:
    return [render_html(html) for html in Texts.of(pages).decoded()]

"""Plain text rendering of an HTML element tree."""

import re
from collections import defaultdict
from collections.abc import Generator, Iterator
from dataclasses import dataclass
from typing import Any

from starforge.llm.html.lines import Lines, text_width
from starforge.llm.html.tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
)

# Block tags by layout: surrounded by blank lines, whitespace-preserving, and indented.
_SPACED_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_LINE_BREAKING_TAGS = BLOCK_TAGS | _PREFORMATTED_TAGS | {"caption", "option"}
_BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "grid", "list-item", "table", "table-row"}
)

_COLUMN_GAP = 2
# Columns are padded up to this width. A wider cell is not truncated; it shifts later cells right.
_MAX_COLUMN_WIDTH = 120
_MAX_COLUMN_SPAN = 1000
_MULTIPLE_SPACES_PATTERN = re.compile("  +")

# A trampolined generator: it yields sub-steps instead of recursing and is sent their results.
type _Step[Result] = Generator[_Step[Any], Any, Result]


def render(body: Element) -> str:
    """Render an element tree as text, without leading or trailing blank lines."""
    lines = _run(_lines(body.children))
    return "\n".join(lines.take(len(lines)))


def _run[Result](step: _Step[Result]) -> Result:
    """Run nested steps on an explicit stack so deep trees cannot hit the recursion limit."""
    stack, result = [step], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as exc:
            stack.pop()
            result = exc.value
    return result


class _TextFlow:
    """Accumulates rendered lines and buffers inline text for the next line."""

    def __init__(self, in_list: bool):
        self.lines = Lines()
        self._inline: list[str] = []
        self._in_list = in_list
        self._preformatted = self._gap = False
        self._number: int | None = None

    def add(self, nodes: list[Element | str]) -> _Step[None]:
        for node in nodes:
            if isinstance(node, str):
                self._inline.append(node)
            elif node.tag == "br":
                self._break_line()
            elif _is_block(node):
                yield self._add_block(node)
            else:
                yield self.add(node.children)

    def end_line(self) -> bool:
        """Flush the buffered inline text and return whether anything was written."""
        if not self._inline:
            return False
        text, self._inline = "".join(self._inline), []
        if self._preformatted:
            text = text.strip("\n")
        else:
            text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
            text = _MULTIPLE_SPACES_PATTERN.sub(" ", text).strip(" ")
        if text:
            self._close_gap()
            self.lines.extend(text.replace("\xa0", " ").split("\n"))
        return bool(text)

    def _break_line(self) -> None:
        if self._preformatted:
            self._inline.append("\n")
        elif not self.end_line():
            self._gap = True

    def _add_block(self, block: Element) -> _Step[None]:
        tag = block.tag
        needs_gap = tag in _SPACED_TAGS and not (self._in_list and tag in LIST_TAGS)
        self.end_line()
        self._gap |= needs_gap
        if tag == "table":
            self._extend((yield _render_table(block)))
        elif tag == "li":
            yield self._add_item(block)
        elif tag in _INDENTED_TAGS:
            self._extend((yield _lines(block.children)).hang("  "))
        else:
            saved_state = self._preformatted, self._number
            if tag in _PREFORMATTED_TAGS or block.style.get("white-space") in (
                "pre",
                "pre-wrap",
            ):
                self._preformatted = True
            if tag in LIST_TAGS:
                self._number = (
                    _parse_int_attribute(block, "start", 1) if tag == "ol" else None
                )
            yield self.add(block.children)
            self.end_line()
            self._preformatted = saved_state[0]
            self._number = saved_state[1] if tag in LIST_TAGS else self._number
        self._gap |= needs_gap

    def _add_item(self, item: Element) -> _Step[None]:
        marker = "* "
        if self._number is not None:
            number = _parse_int_attribute(item, "value", self._number)
            marker, self._number = f"{number}. ", number + 1
        self._extend((yield _lines(item.children, in_list=True)).hang(marker))

    def _extend(self, lines: Lines) -> None:
        if lines:
            self._close_gap()
            self.lines = self.lines.followed_by(lines)

    def _close_gap(self) -> None:
        if self._gap and self.lines:
            self.lines.extend([""])
        self._gap = False


@dataclass(frozen=True)
class _Cell:
    first: int
    stop: int
    lines: Lines
    align: str


def _lines(nodes: list[Element | str], in_list: bool = False) -> _Step[Lines]:
    flow = _TextFlow(in_list)
    yield flow.add(nodes)
    flow.end_line()
    return flow.lines


def _is_block(element: Element) -> bool:
    display = element.style.get("display")
    if display is None or element.tag == "table":
        return element.tag in _LINE_BREAKING_TAGS
    return display in _BLOCK_DISPLAYS or (
        display != "inline" and element.tag in _LINE_BREAKING_TAGS
    )


def _render_table(table: Element) -> _Step[Lines]:
    """Render the caption and any other non-cell content, then the rows with aligned columns."""
    non_cell_nodes: list[Element | str] = []
    rows = yield _grid(list(_iter_table_rows(table, non_cell_nodes)))
    offsets = _compute_column_offsets([cell for row in rows for cell in row])
    lines = yield _lines(non_cell_nodes)
    for row in filter(None, rows):
        *other_cells, tallest = sorted(row, key=lambda cell: len(cell.lines))
        # Indent the tallest cell's extra lines in bulk, unless they need aligning or trimming.
        height = len(other_cells[-1].lines) if other_cells else 0
        if tallest.align in ("right", "center") or tallest.lines.has_trailing_space:
            height = len(tallest.lines)
        line_parts, line_ends = defaultdict(list), defaultdict(lambda: -_COLUMN_GAP)
        for cell in row:
            cell_width = offsets[cell.stop] - offsets[cell.first] - _COLUMN_GAP
            for i, text in enumerate(cell.lines.take(height)):
                width = text_width(text)
                padding = max(cell_width - width, 0)
                left_padding = {"right": padding, "center": padding // 2}.get(
                    cell.align, 0
                )
                start = max(
                    offsets[cell.first] + left_padding, line_ends[i] + _COLUMN_GAP
                )
                line_parts[i] += [" " * (start - max(line_ends[i], 0)), text]
                line_ends[i] = start + width
        lines.extend("".join(line).rstrip() for line in line_parts.values())
        if tallest.lines:
            lines = lines.followed_by(tallest.lines.hang(" " * offsets[tallest.first]))
    return lines


def _iter_table_rows(
    parent: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[Element]]:
    """Yield the cells of each row under `parent`, appending other content to `non_cell_nodes`."""
    cells = []
    for node in parent.children:
        tag = None if isinstance(node, str) else node.tag
        if tag == "tr" or tag in ROW_GROUP_TAGS:
            yield from _iter_table_rows(node, non_cell_nodes)
        else:
            (cells if tag in CELL_TAGS else non_cell_nodes).append(node)
    if parent.tag == "tr":
        yield cells


def _grid(rows: list[list[Element]]) -> _Step[list[list[_Cell]]]:
    """Assign each cell a column range, skipping columns occupied by a rowspan from above."""
    grid, spans = [], {}
    for row_index, elements in enumerate(rows):
        grid.append([])
        column = 0
        for element in elements:
            while spans.get(column, (0, 0))[0] > row_index:
                column = spans[column][1]
            stop = column + min(
                max(_parse_int_attribute(element, "colspan", 1), 1), _MAX_COLUMN_SPAN
            )
            spans[column] = (
                row_index + (_parse_int_attribute(element, "rowspan", 1) or len(rows)),
                stop,
            )
            align = (
                element.style.get("text-align")
                or element.attributes.get("align", "").lower()
            )
            grid[-1].append(
                _Cell(column, stop, (yield _lines(element.children)), align)
            )
            column = stop
    return grid


def _compute_column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Map each column boundary to the smallest offset that fits the cells ending there."""
    cells_by_stop = defaultdict(list)
    for cell in cells:
        cells_by_stop[cell.stop].append(cell)
    offsets, position = {}, 0
    for boundary in sorted({cell.first for cell in cells}.union(cells_by_stop)):
        for cell in cells_by_stop[boundary]:
            if width := min(cell.lines.width(), _MAX_COLUMN_WIDTH):
                position = max(position, offsets[cell.first] + width + _COLUMN_GAP)
        offsets[boundary] = position
    return offsets


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default

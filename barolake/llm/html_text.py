"""Extract the visible text of web pages, laid out as a text browser would render it.

All visible content is kept, including menus and footers. The output excludes the head, scripts,
templates, closed dialogs, and content hidden by the ``hidden`` attribute or by ``display`` or
``visibility``, set either inline or in a style sheet rule for a single tag, class or id.

Whitespace is collapsed except in ``pre``. Blocks start a new line, and paragraphs, headings, lists
and tables are separated by a blank line. List items get a bullet, number or letter and a hanging
indent. Table cells are padded into columns, accounting for spans, alignment and wide characters.

Pages are not truncated, and malformed markup never raises. A null or empty page produces an empty
string. Rows are processed independently, so duplicates are preserved and no other column is read.
"""

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.llm import arrays
from barolake.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse_html,
)
from barolake.llm.words import decode_strings

INDENT = "  "
COLUMN_GAP = "  "
# Padding stops at this line width, so that one huge cell does not inflate every row.
MAX_PADDED_WIDTH = 240
MAX_COLUMN_SPAN = 64

# Defaults from a browser's user-agent style sheet.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc head iframe metadata noembed noframes noscript rp script "
    "style template title video".split()
)
_PREFORMATTED_TAGS = frozenset(("pre", "textarea", "xmp"))
_BLANK_LINE_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAKS_BY_TAG = dict.fromkeys(
    BLOCK_TAGS | TABLE_PART_TAGS | {"option"}, 1
) | dict.fromkeys(_BLANK_LINE_TAGS, 2)

_SPACES = re.compile("  +")
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_CSS_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*:\s*([\w-]+)"
)
_PAD_BY_ALIGNMENT = {"right": str.rjust, "center": str.center}


def visible_text(html: Column) -> Column:
    """Return a column with the rendered text of each HTML page."""

    def render_batch(pages: pa.Array) -> pa.Array:
        chunks = (
            map(render, decode_strings(chunk)) for _, chunk in arrays.iter_chunks(pages)
        )
        return pa.concat_arrays([pa.array(texts, pa.string()) for texts in chunks])

    return F.arrow_udf(render_batch, "string")(html)


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with rendered ``text``, overwriting any existing ``text`` column."""
    return pages.withColumn("text", visible_text(F.col("html"))).drop("html")


def render(html: str) -> str:
    """Render one HTML page as plain text."""
    body, stylesheets = parse_html(html)
    box = _TextBox()
    _Renderer(stylesheets).children(body, box, _Style())
    return "\n".join(line.rstrip() for line in box.finish()).strip("\n")


class _Style(NamedTuple):
    """Style properties inherited by an element's children."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _TextBox:
    """Line buffer that defers line breaks until more text follows, so adjacent margins collapse."""

    def __init__(self):
        self.lines = []
        self.line = []
        self.breaks = 0
        self.space = False

    def flow(self, text: str) -> None:
        text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        if stripped := text.strip(" "):
            self.space |= text[0] == " "
            self._put(_SPACES.sub(" ", stripped) if "  " in stripped else stripped)
        self.space |= text.endswith(" ")

    def place(self, lines: list[str]) -> None:
        for index, line in enumerate(lines):
            if index:
                self.new_line()
            if line:
                self._put(line)

    def margin(self, breaks: int) -> None:
        self.breaks = max(self.breaks, breaks)

    def new_line(self) -> None:
        self._make_breaks()
        self.lines.append("".join(self.line))
        self.line = []

    def finish(self) -> list[str]:
        return [*self.lines, "".join(self.line)] if self.line else self.lines

    def _put(self, text: str) -> None:
        self._make_breaks()
        self.line.append(
            (" " if self.space and self.line else "") + text.replace("\xa0", " ")
        )
        self.space = False

    def _make_breaks(self) -> None:
        breaks, self.breaks = self.breaks, 0
        if breaks and self.line:
            self.new_line()
        if breaks > 1 and self.lines and self.lines[-1]:
            self.lines.append("")


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    alignment: str | None


class _Renderer:
    def __init__(self, stylesheets: list[str]):
        self.rules = {}
        for selector, declarations in (
            rule for sheet in stylesheets for rule in _parse_css_rules(sheet)
        ):
            self.rules.setdefault(selector, {}).update(declarations)

    def children(self, parent: Element, box: _TextBox, style: _Style) -> None:
        """Render the children of ``parent`` into ``box``."""
        step = -1 if parent.tag == "ol" and "reversed" in parent.attributes else 1
        ordinal = (
            _get_int_attribute(
                parent, "start", 1 if step > 0 else self._count_items(parent)
            )
            - step
        )
        for child in parent.children:
            if isinstance(child, str):
                if style.visible and style.preformatted:
                    box.place(child.split("\n"))
                elif style.visible:
                    box.flow(child)
            elif (css := self._css(child)) is not None:
                if child.tag == "li":
                    ordinal = _get_int_attribute(child, "value", ordinal + step)
                marker = (
                    f"{_format_list_marker(parent, ordinal)}. "
                    if parent.tag == "ol"
                    else "* "
                )
                self._element(
                    child, css, box, _inherit_style(style, child, css), marker
                )

    def _count_items(self, parent: Element) -> int:
        elements = (child for child in parent.children if not isinstance(child, str))
        return sum(
            child.tag == "li" and self._css(child) is not None for child in elements
        )

    def _element(
        self, element: Element, css: dict, box: _TextBox, style: _Style, marker: str
    ) -> None:
        tag, display = element.tag, css.get("display", "")
        breaks = (
            0
            if display.startswith("inline")
            else _LINE_BREAKS_BY_TAG.get(tag, display == "block")
        )
        if tag in LIST_TAGS:
            breaks = min(breaks, 2 - style.in_list)
            style = style._replace(in_list=True)
        box.margin(breaks)
        if tag == "br":
            box.new_line()
        elif tag == "table":
            rows = list(self._rows(element, box, style))
            box.margin(1)
            box.place(_format_table(rows))
        elif breaks and tag in ("li", "dd", "blockquote"):
            inner_box = _TextBox()
            prefix = marker if tag == "li" else INDENT
            self.children(element, inner_box, style)
            lines = inner_box.finish()
            box.place(
                [
                    (" " * len(prefix) if i else prefix) + line
                    for i, line in enumerate(lines)
                ]
            )
        else:
            self.children(element, box, style)
        box.margin(breaks)

    def _css(self, element: Element) -> dict[str, str] | None:
        """Return the element's CSS declarations, or None if it is not displayed."""
        tag, attributes = element.tag, element.attributes
        is_closed_dialog = tag == "dialog" and "open" not in attributes
        if tag in _HIDDEN_TAGS or "hidden" in attributes or is_closed_dialog:
            return None
        css = {}
        if self.rules:
            class_selectors = [
                f".{name}" for name in attributes.get("class", "").split()
            ]
            id_selector = f"#{attributes.get('id', '')}"
            for selector in (
                tag,
                *class_selectors,
                *(tag + name for name in class_selectors),
                id_selector,
            ):
                css.update(self.rules.get(selector, ()))
        if "style" in attributes:
            css.update(_CSS_DECLARATION.findall(attributes["style"].lower()))
        return None if css.get("display") == "none" else css

    def _parts(
        self, parent: Element, tags, box: _TextBox, style: _Style
    ) -> Iterator[tuple]:
        """Yield the displayed rows or cells under ``parent``; render other content above the table."""
        for child in parent.children:
            if isinstance(child, str) or not (
                child.tag in tags or _is_wrapper(child, tags)
            ):
                self.children(Element("div", children=[child]), box, style)
            elif (css := self._css(child)) is None:
                continue
            elif child.tag in tags:
                yield child, css, _inherit_style(style, child, css)
            else:
                yield from self._parts(
                    child, tags, box, _inherit_style(style, child, css)
                )

    def _rows(
        self, table: Element, box: _TextBox, style: _Style
    ) -> Iterator[list[_Cell]]:
        next_free_row = {}
        for row_index, (row, _, row_style) in enumerate(
            self._parts(table, {"tr"}, box, style)
        ):
            cells, column = [], 0
            for cell, css, cell_style in self._parts(row, CELL_TAGS, box, row_style):
                while (
                    column < MAX_PADDED_WIDTH
                    and next_free_row.get(column, 0) > row_index
                ):
                    column += 1
                span = min(
                    max(_get_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
                )
                cell_box = _TextBox()
                self.children(cell, cell_box, cell_style)
                alignment = (
                    css.get("text-align") or cell.attributes.get("align", "").lower()
                )
                cells.append(_Cell(column, span, cell_box.finish(), alignment))
                for spanned_column in range(column, column + span):
                    next_free_row[spanned_column] = row_index + _get_int_attribute(
                        cell, "rowspan", 1
                    )
                column += span
            yield cells


def _format_table(rows: list[list[_Cell]]) -> list[str]:
    """Format a table as lines of text. Each column starts after the widest preceding cell."""
    cells_by_end = {}
    for cell in (cell for row in rows for cell in row):
        cells_by_end.setdefault(cell.column + cell.span, []).append(cell)
    starts = [0]
    for column in range(1, max(cells_by_end, default=0) + 1):
        cells = [cell for cell in cells_by_end.get(column, ()) if cell.lines]
        ends = [
            starts[c.column] + max(map(_display_width, c.lines)) + len(COLUMN_GAP)
            for c in cells
        ]
        starts.append(min(max([starts[-1], *ends]), MAX_PADDED_WIDTH))

    lines = []
    for row in rows:
        row_lines = [""] * max((len(cell.lines) for cell in row), default=0)
        for column, span, cell_lines, alignment in row:
            width = starts[column + span] - starts[column] - len(COLUMN_GAP)
            for index, text in enumerate(cell_lines):
                padded = _pad_text(text, width, alignment)
                row_lines[index] = (
                    _pad_text(row_lines[index], starts[column]) + padded + COLUMN_GAP
                )
        lines += [line.rstrip() for line in row_lines]
    return lines


def _pad_text(text: str, width: int, alignment: str | None = None) -> str:
    return _PAD_BY_ALIGNMENT.get(alignment, str.ljust)(
        text, width + len(text) - _display_width(text)
    )


def _display_width(text: str) -> int:
    """Return the width in columns: two per wide East Asian character, zero per combining mark."""
    if text.isascii() or len(text) > MAX_PADDED_WIDTH:
        return len(text)
    spacing_chars = (
        c for c in text if unicodedata.category(c) not in ("Mn", "Me", "Cf")
    )
    return sum(
        2 if unicodedata.east_asian_width(c) in ("W", "F") else 1 for c in spacing_chars
    )


def _format_list_marker(ordered_list: Element, ordinal: int) -> str:
    """Format an item's ordinal, as letters (a, ..., z, aa, ...) if the list's ``type`` is alphabetic."""
    list_type = ordered_list.attributes.get("type")
    letters = ""
    while list_type in ("a", "A") and ordinal > 0:
        ordinal, letter_index = divmod(ordinal - 1, 26)
        letters = chr(ord(list_type) + letter_index) + letters
    return letters or str(ordinal)


def _is_wrapper(element: Element, tags) -> bool:
    children = (child for child in element.children if not isinstance(child, str))
    return element.tag != "table" and any(child.tag in tags for child in children)


def _inherit_style(style: _Style, element: Element, css: dict[str, str]) -> _Style:
    if "visibility" in css:
        style = style._replace(visible=css["visibility"] not in ("hidden", "collapse"))
    if "white-space" in css or element.tag in _PREFORMATTED_TAGS:
        style = style._replace(
            preformatted=css.get("white-space", "pre").startswith("pre")
        )
    return style


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    value = element.attributes.get(name, "").strip()
    return int(value) if value.isdecimal() and len(value) < 10 else default


def _parse_css_rules(stylesheet: str) -> Iterator[tuple[str, list[tuple[str, str]]]]:
    """Yield each selector with its declarations, skipping nested rules (e.g. in ``@media print``)."""
    depth = 0
    for rule in _CSS_COMMENT.sub("", stylesheet).split("}"):
        *selectors, body = rule.split("{")
        if (
            depth == 0
            and len(selectors) == 1
            and (declarations := _CSS_DECLARATION.findall(body.lower()))
        ):
            for selector in selectors[0].rpartition(";")[2].split(","):
                yield selector.strip(), declarations
        depth = max(depth + len(selectors) - 1, 0)

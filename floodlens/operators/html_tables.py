"""The first table of an HTML page as column names and rows of text.

One pass over the page's tags, without a document tree, notes for every open table its
rows and cells; so neither unclosed tags nor deep nesting matter. The rules:

* the table is the first, in page order, that is not styled ``display:none`` and holds
  text and cells; a table inside a cell also adds its text to that cell;
* ``<style>``, ``<script>`` and hidden elements have no text;
* the header is the ``<thead>`` rows, else the leading rows of only ``<th>`` cells;
  ``<tfoot>`` rows come last, and rows without cells don't count;
* a cell's text is copied into every position that its spans cover;
* a page that breaks these rules, or the parser, has status ``error`` and stops no other.

Names depend on the whole header and are made here. Missing-value words, labels and
types are left to Spark expressions on the cells.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

_TEXTS = pa.list_(pa.string())
EXTRACTED_TABLE = pa.struct(
    {
        "status": pa.string(),
        "error": pa.string(),
        "n_rows": pa.int32(),
        "n_cols": pa.int32(),
        "names": _TEXTS,
        "level_names": _TEXTS,
        # Rows that only spans fill come as one entry, with the index of the first and their number.
        "rows": pa.list_(pa.struct({"first": pa.int32(), "cells": _TEXTS, "copies": pa.int32()})),
    }
)
EXTRACTED_COLUMNS = (
    "path string, stem string, t struct<status: string, error: string, n_rows: int, n_cols: int, names: array<string>, "
    "level_names: array<string>, rows: array<struct<first: int, cells: array<string>, copies: int>>>"
)
# Tables are passed on after so many pages, or so many characters of HTML if that comes first.
PAGES_AT_ONCE = 16
TEXT_AT_ONCE = 500_000

# A page whose rows hold more positions than this, rows that only repeat not counted, is an error.
MOST_POSITIONS = 4_000_000
MOST_ROWS = (1 << 31) - 1
# Header rows that spans may add below the header's own.
MOST_LEVELS = 1000

_SPACE_RUN = re.compile(r"[\r\n]+|\s{2,}")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SECTIONS = ("thead", "tbody", "tfoot")
# Elements that a hidden paragraph left open ends at.
_BLOCKS = frozenset("p div ul ol dl table h1 h2 h3 h4 h5 h6 hr pre form section article blockquote".split())


@dataclass
class _Cell:
    is_header: bool
    columns: int
    rows: int
    parts: list[str] = field(default_factory=list)

    def text(self) -> str:
        return _SPACE_RUN.sub(" ", "".join(self.parts).strip())


@dataclass
class _Table:
    hidden: bool
    has_text: bool = False
    section: str = ""
    rows: list[tuple[str, list[_Cell]]] = field(default_factory=list)  # (section, cells)
    cell: _Cell | None = None
    silent: str = ""  # the row, cell or section that is hidden, if any
    muted: list[str] = field(default_factory=list)  # open elements of a hidden one inside the cell

    def leave_cell(self) -> None:
        self.cell, self.muted = None, []


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "display:none" in "".join((attributes.get("style") or "").lower().split())


def _span(value: str | None) -> int:
    """Leading digits of a span attribute; anything else, and zero, covers one position."""
    digits = re.match(r"\s*\+?0*([0-9]+)", value or "")
    # Beyond ten digits, any span is too large alike.
    return max(1, int(digits[1][:11])) if digits else 1


class TolerantParser(HTMLParser):
    """A parser that takes unknown ``<![...]>`` sections for comments, as browsers do."""

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)


class _TableReader(TolerantParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self.open: list[_Table] = []

    def handle_starttag(self, tag, attrs) -> None:
        attributes = dict(attrs)
        hidden = _is_hidden(attributes)
        if self.open and tag in ("td", "th", "tr", *_SECTIONS):
            self._structure(self.open[-1], tag, attributes, hidden)
            around = self.open[:-1]
        else:
            around = self.open
        for table in around:
            if table.muted and table.muted[0] == "p" and tag in _BLOCKS:
                table.muted = []
            if tag == "br":
                self._add(table, "\n")
            elif tag not in _VOID and (table.muted or hidden or tag in ("style", "script")):
                table.muted.append(tag)
        if tag == "table":
            self.tables.append(_Table(hidden))
            self.open.append(self.tables[-1])

    def _structure(self, table: _Table, tag: str, attributes: dict, hidden: bool) -> None:
        table.leave_cell()
        level = {"td": 2, "th": 2, "tr": 1}
        if table.silent and level.get(tag, 0) <= level.get(table.silent, 0):
            table.silent = ""
        if hidden and not table.silent:
            table.silent = tag
        if tag in _SECTIONS:
            table.section = tag
        elif tag == "tr":
            table.rows.append((table.section, []))
        elif not table.silent:
            if not table.rows:
                table.rows.append((table.section, []))
            table.cell = _Cell(tag == "th", _span(attributes.get("colspan")), _span(attributes.get("rowspan")))
            table.rows[-1][1].append(table.cell)

    def handle_endtag(self, tag) -> None:
        if tag == "table":
            if self.open:
                self.open.pop()
        elif self.open and tag in ("td", "th", "tr", *_SECTIONS):
            self.open[-1].leave_cell()
            if tag in _SECTIONS:
                self.open[-1].section = ""
            return
        for table in self.open:
            if tag in table.muted:
                at = len(table.muted) - 1 - table.muted[::-1].index(tag)
                del table.muted[at:]

    def handle_data(self, data) -> None:
        for table in self.open:
            table.has_text = table.has_text or not data.isspace()
            self._add(table, data)

    @staticmethod
    def _add(table: _Table, text: str) -> None:
        if table.cell and not table.muted:
            table.cell.parts.append(text)


def lay_out(rows: list[list[_Cell]]) -> list[tuple[list[str | None], int]]:
    """Rows as (texts by position, copies).

    Cells take the free positions of their row from the left, and all that their spans
    cover. Spans that reach below the last row add rows there, which come in runs.
    """
    grid: list[tuple[list[str | None], int]] = []
    spans: dict[int, list[tuple[str, int]]] = {}  # by column: texts and the row they end before, oldest first
    total = 0

    def covered(r: int) -> dict[int, str]:
        for column in [column for column, held in spans.items() if min(end for _, end in held) <= r]:
            spans[column] = [(text, end) for text, end in spans[column] if end > r]
            if not spans[column]:
                del spans[column]
        return {column: held[0][0] for column, held in spans.items()}

    def add(row: dict[int, str], copies: int) -> None:
        nonlocal total
        width = max(row, default=-1) + 1
        total += width
        if total > MOST_POSITIONS:
            raise ValueError(f"its spans cover more than {MOST_POSITIONS} positions")
        grid.append(([row.get(c) for c in range(width)], copies))

    for r, cells in enumerate(rows):
        row, column = covered(r), 0
        for cell in cells:
            while column in row:
                column += 1
            if column + cell.columns > MOST_POSITIONS:
                raise ValueError(f"its spans cover more than {MOST_POSITIONS} positions")
            text = cell.text()
            for c in range(column, column + cell.columns):
                row.setdefault(c, text)
                if cell.rows > 1:
                    spans.setdefault(c, []).append((text, r + cell.rows))
            column += cell.columns
        add(row, 1)
    r = len(rows)
    while row := covered(r):
        end = min(end for held in spans.values() for _, end in held)
        add(row, end - r)
        r = end
    if r > MOST_ROWS:
        raise ValueError(f"its spans cover more than {MOST_ROWS} rows")
    return grid


def column_names(header: list[list[str | None]], width: int, name_levels: bool = False) -> list[str]:
    """One name a column: levels joined by ``_``, repeats numbered.

    Blank names go by position. With ``name_levels``, so does each blank level of a header of several rows.
    """
    if not header:
        return [str(i) for i in range(width)]
    names: dict[str, None] = {}
    for i in range(width):
        levels = [row[i] if i < len(row) else None for row in header]
        if name_levels and len(header) > 1:
            levels = [text or f"Unnamed: {i}_level_{level}" for level, text in enumerate(levels)]
        name = plain = "_".join(text for text in levels if text) or f"Unnamed: {i}"
        number = 0
        while name in names:
            number += 1
            name = f"{plain}.{number}"
        names[name] = None
    return list(names)


def _result(status: str, error: str | None = None, **found) -> dict:
    return {**dict.fromkeys(part.name for part in EXTRACTED_TABLE), "status": status, "error": error, **found}


def _first_table(html: str) -> dict:
    reader = _TableReader()
    reader.feed(html)
    reader.close()
    for table in reader.tables:
        rows = [(section, cells) for section, cells in table.rows if cells]
        if table.hidden or not table.has_text or not rows:
            continue
        head = [cells for section, cells in rows if section == "thead"]
        body = [cells for section, cells in rows if section not in ("thead", "tfoot")]
        if not head:
            first = next((i for i, cells in enumerate(body) if not all(cell.is_header for cell in cells)), len(body))
            head, body = body[:first], body[first:]
        levels = lay_out(head)
        if sum(copies for _, copies in levels) > max(len(head), MOST_LEVELS):
            raise ValueError("its header's spans reach too far below it")
        header = [row for row, copies in levels for _ in range(copies)]
        grid = lay_out(body) + lay_out([cells for section, cells in rows if section == "tfoot"])
        limit = max(map(len, header), default=0)
        width = max([limit, *(len(row) for row, _ in grid)])
        if header and width > limit:
            return _result("error", f"a body row has more cells than the header's {limit}")
        firsts = [0, *accumulate(copies for _, copies in grid)]
        n_rows = firsts.pop()
        if n_rows > MOST_ROWS or width * len(grid) > MOST_POSITIONS:
            raise ValueError("it is too large")
        return _result(
            "ok", n_rows=n_rows, n_cols=width, names=column_names(header, width), level_names=column_names(header, width, True),
            rows=[
                {"first": first, "cells": row + [None] * (width - len(row)), "copies": copies}
                for first, (row, copies) in zip(firsts, grid)
            ],
        )
    return _result("no_table")


def extract_first_table(html: str | None) -> dict:
    """Status (``ok``, ``no_table`` or ``error``), size, names and body rows of a page's first table."""
    if html is None:
        return _result("error", "page has no content")
    try:
        return _first_table(html)
    except Exception as problem:  # whatever is wrong with one page must not stop the others
        return _result("error", f"page cannot be parsed: {problem or type(problem).__name__}")


def page_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of path, stem and html with the first tables in place of the html, a few pages at a time.

    Tables take many times the memory of their html, so they are passed on before the next pages are
    read: after ``PAGES_AT_ONCE`` pages, and sooner if these are long.
    """
    for batch in batches:
        path, stem, html = batch.columns
        tables, length = [], 0
        for end, page in enumerate(html, 1):
            text = page.as_py()
            tables.append(extract_first_table(text))
            length += len(text or "")
            if len(tables) == PAGES_AT_ONCE or length >= TEXT_AT_ONCE or end == batch.num_rows:
                start = end - len(tables)
                found = [path[start:end], stem[start:end], pa.array(tables, EXTRACTED_TABLE)]
                tables, length = [], 0
                yield pa.RecordBatch.from_arrays(found, names=["path", "stem", "t"])


def extract_tables(pages: DataFrame) -> DataFrame:
    """The first table of each of ``pages`` (path, stem, html) as the struct ``t``, with path and stem."""
    return pages.select("path", "stem", "html").mapInArrow(page_tables, EXTRACTED_COLUMNS)

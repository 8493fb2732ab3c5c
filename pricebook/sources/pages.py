"""Constituents tables out of fetched HTML pages.

Parsing HTML is the one step Spark's built-in functions cannot express, so it
runs as ``mapInPandas``: each task parses its own pages with the standard
library's ``html.parser`` and emits one row per table row. Pages are small
(a few KB each) and independent, so the work spreads over tasks with no
shuffle, and a page that fails to parse is reported without stopping the
others.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The region whose constituents table is found by its class instead of its id.
CLASS_TABLE_REGION = "Latin_Amerika"
CLASS_TABLE_VALUE = "wikitable sortable"
CONSTITUENTS_ID = "constituents"

PARSED_SCHEMA = "page_id long, region string, row_no int, cells map<string,string>, headers array<string>, problem string"

NO_TABLE = "no constituents table"
PARSE_ERROR = "unparseable page"


class _TableParser(HTMLParser):
    """Collects the rows of the first table matching a predicate, cell spans filled in."""

    def __init__(self, by_class: bool):
        super().__init__(convert_charrefs=True)
        self.by_class = by_class
        self.depth = 0  # current <table> nesting depth
        self.target_depth = None  # depth of the chosen table while inside it
        self.found = False
        self.done = False
        self.rows: list[list[tuple[str, int, int]]] = []
        self.row: list[tuple[str, int, int]] | None = None
        self.cell: list[str] | None = None
        self.span = (1, 1)
        self.invisible = False  # inside a style or script element

    def _matches(self, attrs: dict) -> bool:
        if self.by_class:
            return attrs.get("class") == CLASS_TABLE_VALUE
        return attrs.get("id") == CONSTITUENTS_ID

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        self.invisible = tag in ("style", "script")
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        if tag == "table":
            self.depth += 1
            if not self.found and self._matches(attrs):
                self.found = True
                self.target_depth = self.depth
            return
        if self.target_depth is None or self.depth != self.target_depth:
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = []
            self.span = (_span(attrs.get("rowspan")), _span(attrs.get("colspan")))

    def handle_endtag(self, tag):
        if self.done:
            return
        self.invisible = False
        if tag == "table":
            if self.target_depth is not None and self.depth == self.target_depth:
                self._close_row()
                self.done = True
                self.target_depth = None
            self.depth -= 1
            return
        if self.target_depth is None or self.depth != self.target_depth:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.cell is not None and self.target_depth is not None and not self.invisible:
            self.cell.append(data)

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append(("".join(self.cell).strip(), self.span[0], self.span[1]))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None


def _span(value) -> int:
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return max(n, 1)


def _grid(rows: list[list[tuple[str, int, int]]]) -> list[list[str | None]]:
    """Lay rows out on a grid: a cell with rowspan or colspan fills every position it covers."""
    carried: dict[int, tuple[int, str]] = {}  # column -> (rows still to fill, text), from rows above
    grid = []
    for row in rows:
        out: dict[int, str] = {}
        below: dict[int, tuple[int, str]] = {}

        def fill_from_above(c: int) -> None:
            left, text = carried[c]
            out[c] = text
            if left > 1:
                below[c] = (left - 1, text)

        col = 0
        for text, rowspan, colspan in row:
            while col in carried:
                fill_from_above(col)
                col += 1
            for k in range(colspan):
                out[col + k] = text
                if rowspan > 1:
                    below[col + k] = (rowspan - 1, text)
            col += colspan
        for c in sorted(carried):
            if c not in out:
                fill_from_above(c)
        carried = below
        width = max(out) + 1 if out else 0
        grid.append([out.get(i) for i in range(width)])
    return grid


def parse_constituents(html: str, region: str) -> tuple[list[str], list[dict[str, str]]] | None:
    """Headers of the page's constituents table and its rows as header -> cell text, or None without the table."""
    parser = _TableParser(by_class=(region == CLASS_TABLE_REGION))
    parser.feed(html or "")
    parser.close()
    if not parser.found:
        return None
    grid = _grid(parser.rows)
    if not grid:
        return [], []
    headers = grid[0]
    out = []
    for row in grid[1:]:
        cells: dict[str, str] = {}
        for i, header in enumerate(headers):
            if header is None or i >= len(row) or row[i] is None or header in cells:
                continue
            cells[header] = row[i]
        out.append(cells)
    return list(dict.fromkeys(h for h in headers if h is not None)), out


def _parse_batches(batches):
    for pdf in batches:
        out = []
        for page_id, region, html in zip(pdf["page_id"], pdf["region"], pdf["html"]):
            try:
                table = parse_constituents(html, region)
                problem = None if table is not None else NO_TABLE
            except Exception as exc:  # a malformed page is reported, the others go on
                table, problem = None, f"{PARSE_ERROR}: {type(exc).__name__}"
            headers, rows = table or ([], [])
            out.append((page_id, region, None, None, headers, problem))
            out += [(page_id, region, i, cells, headers, None) for i, cells in enumerate(rows, start=1)]
        yield pd.DataFrame(out, columns=["page_id", "region", "row_no", "cells", "headers", "problem"], dtype=object)


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per page, with its headers or a ``problem``, and one per constituents row (those have a row_no)."""
    return pages.select("page_id", "region", "html").mapInPandas(_parse_batches, PARSED_SCHEMA)


def extract_constituents(parsed: DataFrame) -> DataFrame:
    """Rows of the constituents tables: page_id, region, row_no, cells, and the table's headers."""
    return parsed.where(F.col("row_no").isNotNull()).select("page_id", "region", "row_no", "cells", "headers")


def page_problems(parsed: DataFrame) -> DataFrame:
    """Pages whose constituents table could not be extracted, with the reason."""
    return parsed.where(F.col("problem").isNotNull()).select("page_id", "region", "problem")

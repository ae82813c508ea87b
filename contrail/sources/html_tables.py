"""HTML tables as grids of cell texts."""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRIDS = T.ArrayType(T.ArrayType(T.ArrayType(T.StringType())))
Cell = tuple[str, int, int]


def _span(attributes: dict[str, str | None], name: str) -> int:
    """A cell's span; anything but a whole number above 0 counts as 1."""
    text = (attributes.get(name) or "").strip()
    return max(int(text), 1) if text.isascii() and text.isdigit() and len(text) < 6 else 1


class _Tables(HTMLParser):
    """Collects the rows of every table in page order, each cell as text with its column and row span.

    End tags of cells and rows may be missing. A table inside a cell is a table of its own.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[Cell]]] = []
        self.open: list[tuple[list[list[Cell]], list]] = []  # tables around this place, with the parts of their open cell

    def _close_cell(self) -> None:
        if self.open and self.open[-1][1]:
            rows, cell = self.open[-1]
            columns, down, *parts = cell
            rows[-1].append((" ".join("".join(parts).split()), columns, down))
            cell.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "table":
            self.tables.append([])
            self.open.append((self.tables[-1], []))
        elif not self.open:
            return
        elif tag == "tr":
            self._close_cell()
            self.open[-1][0].append([])
        elif tag in ("td", "th"):
            self._close_cell()
            rows, cell = self.open[-1]
            if not rows:
                rows.append([])
            cell += [_span(dict(attrs), "colspan"), _span(dict(attrs), "rowspan")]
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag in ("td", "th", "tr", "table"):
            self._close_cell()
        if tag == "table" and self.open:
            self.open.pop()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            self.open[-1][1].append(data)


def _grid(rows: list[list[Cell]]) -> list[list[str | None]]:
    """Every cell at the first free position of its row, its text repeated over all that it spans."""
    grid: list[dict[int, str]] = [{} for _ in rows]
    for i, row in enumerate(rows):
        at = 0
        for text, columns, down in row:
            while at in grid[i]:
                at += 1
            for below in grid[i:i + down]:
                for column in range(at, at + columns):
                    below.setdefault(column, text)
    return [[row.get(c) for c in range(max(row, default=-1) + 1)] for row in grid]


def tables_of_page(html: str | None) -> list[list[list[str | None]]]:
    """The grids of all tables of a page; positions that no cell covers are None."""
    page = _Tables()
    page.feed(html or "")
    page.close()
    while page.open:
        page.handle_endtag("table")
    return [_grid(rows) for rows in page.tables]


def html_tables(html: Column) -> Column:
    """The grids of every page as ``array<array<array<string>>>``; pages are parsed a batch at a time."""
    kind = pa.list_(pa.list_(pa.list_(pa.string())))

    @F.arrow_udf(GRIDS)
    def parsed(pages: pa.Array) -> pa.Array:
        return pa.array([tables_of_page(p.as_py()) for p in pages], kind)

    return parsed(html)

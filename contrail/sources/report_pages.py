"""Hourly airport report pages: HTML tables to report rows, page quarantine and table scoring.

Every page is parsed inside its own row, in Arrow batches, into grids of cell texts; all that
follows are array functions, so the work grows with the pages and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import normalize_code, strip_edges
from contrail.schemas import REPORT_HEADINGS, REPORT_INT_COLUMNS
from contrail.sources.html_tables import html_tables

# Phrases that mark an error page, checked in this order on lower-cased text with runs of
# white space collapsed to one space.
ERROR_PHRASES = ("session expired", "invalid query", "no records found")


def report_column_name(heading: str) -> str:
    """Output column of a report heading: spaces to underscores, '% On-Time' to 'Pct_OnTime'."""
    return heading.replace("% On-Time", "Pct_OnTime").replace(" ", "_")


def parse_tables(pages: DataFrame) -> DataFrame:
    """Add ``tables``: per table, its rows as arrays of cell texts (``array<array<array<string>>>``).

    Cells that span columns or rows stand at every position that they cover.
    """
    return pages.withColumn("tables", html_tables(F.col("html")))


def table_cells(pages: DataFrame) -> DataFrame:
    """One row per page, table and grid position that a cell covers, counted from 1."""
    tables = parse_tables(pages).select("page_id", F.posexplode("tables").alias("table", "rows"))
    rows = tables.select("page_id", "table", F.posexplode("rows").alias("row", "cells"))
    cells = rows.select("page_id", "table", "row", F.posexplode("cells").alias("column", "cell_text")).where("cell_text is not null")
    return cells.select("page_id", *[(F.col(c) + 1).alias(f"{c}_index") for c in ("table", "row", "column")], "cell_text")


def _heading_row_index(rows: Column) -> Column:
    """1-based index of the first row holding all 16 report headings, 0 when none."""
    headings = F.array(*[F.lit(h) for h in REPORT_HEADINGS])
    has_all = F.transform(rows, lambda r: F.size(F.array_except(headings, r)) == 0)
    return F.coalesce(F.array_position(has_all, True), F.lit(0)).cast("int")


def page_text(html: Column) -> Column:
    return F.regexp_replace(F.lower(html), r"\s+", " ")


def page_error(pages: DataFrame) -> Column:
    """Why a page yields no report rows, or NULL for a usable page (needs ``parse_tables``)."""
    text = page_text(F.col("html"))
    has_table = F.exists("tables", lambda t: _heading_row_index(t) > 0)
    expr = F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
    expr = expr.when(F.col("html").isNull() | (strip_edges("html") == ""), F.lit("empty page"))
    for phrase in ERROR_PHRASES:
        expr = expr.when(text.contains(phrase), F.lit(phrase))
    return expr.when(~has_table, F.lit("no report table"))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Pages with parsed tables and an ``error`` column (NULL when usable)."""
    parsed = parse_tables(pages)
    return parsed.withColumn("error", page_error(parsed)).withColumn("airport", normalize_code("airport"))


def report_rows(classified: DataFrame) -> DataFrame:
    """One row per data row of each usable page's report table, footer excluded, typed.

    The first table holding the 16 headings is the report table; cells are mapped to
    headings by their position in the heading row, thousands separators are removed and
    text that is not a number becomes NULL.
    """
    usable = classified.where(F.col("error").isNull())
    header_idx = F.transform("tables", _heading_row_index)
    chosen = F.array_position(F.transform(header_idx, lambda i: i > 0), True)
    with_table = usable.select(
        "page_id", "airport", "report_date",
        F.when(chosen > 0, F.try_element_at("tables", chosen.cast("int"))).alias("__rows"),
        F.when(chosen > 0, F.try_element_at(header_idx, chosen.cast("int"))).alias("__h"))
    rows = with_table.where(F.col("__h") > 0).select(
        "page_id", "airport", "report_date", F.try_element_at("__rows", F.col("__h")).alias("__header"),
        F.posexplode(F.col("__rows")).alias("__pos", "__cells"), "__h")
    data = rows.where((F.col("__pos") + 1 > F.col("__h")) & (F.size("__cells") > 0))
    values = {}
    for heading in REPORT_HEADINGS:
        idx = F.array_position(F.col("__header"), F.lit(heading)).cast("int")
        raw = F.when(idx > 0, F.try_element_at(F.col("__cells"), idx))
        values[heading] = raw
    data = data.where(~F.coalesce(F.trim(values["Hour"]) == "Total :", F.lit(False)))
    out = []
    for heading in REPORT_HEADINGS:
        name = report_column_name(heading)
        text = F.regexp_replace(values[heading], ",", "")
        typed = text.try_cast("int") if name in REPORT_INT_COLUMNS else F.when(
            text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), text.try_cast("double"))
        out.append(typed.alias(name))
    return data.select("page_id", "airport", "report_date", *out)


def failure_ledger(classified: DataFrame) -> DataFrame:
    """Pages that yield no report rows, with the reason."""
    return classified.where(F.col("error").isNotNull()).select("page_id", "airport", "report_date", "error")


def table_scores(pages: DataFrame) -> DataFrame:
    """Every table of every page with the number of report headings that its best row holds.

    All rows are looked at. The table with most headings ranks first, the earlier one on a
    tie, and is selected if it has all of them, so the selected table is the one that
    ``report_rows`` reads.
    """
    headings = F.array(*map(F.lit, REPORT_HEADINGS))
    tables = parse_tables(pages).select("page_id", normalize_code("airport").alias("airport"), "report_date",
                                        F.posexplode("tables").alias("__i", "__rows"))
    held = F.transform("__rows", lambda r: F.size(F.array_intersect(headings, r)))
    scored = tables.withColumn("__held", held).withColumn("score", F.coalesce(F.array_max("__held"), F.lit(0)))
    best_first = Window.partitionBy("page_id").orderBy(F.col("score").desc(), "__i")
    heading_row = F.when(F.col("score") > 0, F.array_position("__held", F.col("score"))).otherwise(0)
    return scored.withColumn("rank", F.row_number().over(best_first)).select(
        "page_id", "airport", "report_date", (F.col("__i") + 1).alias("table_index"),
        (F.size("__rows") - heading_row).cast("int").alias("body_rows"),
        F.coalesce(F.array_max(F.transform("__rows", F.size)), F.lit(0)).alias("columns"), "score", "rank",
        ((F.col("rank") == 1) & (F.col("score") == len(REPORT_HEADINGS))).alias("selected"))


def report_calendar(airport_years: DataFrame) -> DataFrame:
    """Every day of each (airport, year), both ends included: the pages that should exist."""
    start = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    end = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    return airport_years.select("airport", F.explode(F.sequence(start, end)).alias("report_date"))

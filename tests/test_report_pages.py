import datetime as dt
import re
import tempfile

import pytest
from contrail.schemas import REPORT_HEADINGS
from contrail.sources import report_pages as R

D = dt.date(2022, 3, 1)
FETCHED = dt.datetime(2025, 2, 1, 9, 0)


def report_page(rows, nav=False, total="1,234"):
    """A made-up report page in the layout of the stored pages."""
    head = "".join(f"<td class=\"table_header\">{h.replace(' ', '<br>')}</td>" for h in REPORT_HEADINGS)
    body = "".join("<tr>" + "".join(f"<td align=right>{c}</td>" for c in r) + "</tr>" for r in rows)
    footer = "<tr>" + "".join(f"<td><b>{c}</b></td>" for c in ["Total :", total] + ["9"] * 14) + "</tr>"
    nav_table = "<table class=\"nav\"><tr><td>Home</td><td>Help</td></tr></table>" if nav else ""
    return (f"<html><body>{nav_table}<table><thead><tr><td colspan=17><h1>Hourly</h1></td></tr><tr>{head}</tr></thead>"
            f"{body}{footer}</table></body></html>")


def pages(spark, items):
    return spark.createDataFrame([(i, a, D, FETCHED, s, h) for i, (a, s, h) in enumerate(items)],
                                 "page_id long, airport string, report_date date, fetched_at timestamp_ntz, "
                                 "http_status int, html string")


def hour_row(h, deps="1,050"):
    return [str(h), deps, "3"] + ["2", "3"] + ["97.13", "n/a", "95.98"] + ["1.5"] * 8


def test_rows_are_typed_footer_dropped_and_navigation_skipped(spark):
    df = pages(spark, [(" gcd", 200, report_page([hour_row(0), hour_row(5, "7")], nav=True))])
    classified = R.classify_pages(df)
    rows = R.report_rows(classified).orderBy("Hour").collect()
    assert [r["Hour"] for r in rows] == [0, 5]
    assert rows[0]["airport"] == "GCD" and rows[0]["Scheduled_Departures"] == 1050 and rows[1]["Scheduled_Departures"] == 7
    assert rows[0]["Pct_OnTime_Gate_Departures"] == 97.13 and rows[0]["Pct_OnTime_Airport_Departures"] is None
    assert rows[0]["Average_Gate_Arrival_Delay"] == 1.5
    assert R.failure_ledger(classified).count() == 0


def test_failures_are_reasoned_in_order(spark):
    df = pages(spark, [
        ("A", 503, None),
        ("A", 200, "   "),
        ("A", 200, "<html><h2>Session\n   Expired</h2> invalid query</html>"),
        ("A", 200, "<html>No records   found</html>"),
        ("A", 200, "<html><table><tr><td>Hour</td></tr></table></html>"),
        ("A", 200, report_page([hour_row(1)])),
    ])
    ledger = {r["page_id"]: r["error"] for r in R.failure_ledger(R.classify_pages(df)).collect()}
    assert ledger == {0: "http status 503", 1: "empty page", 2: "session expired", 3: "no records found",
                      4: "no report table"}


def test_table_scores_rank_the_report_table_first(spark):
    rows = [hour_row(h) for h in range(12)]
    df = pages(spark, [("A", 200, report_page(rows, nav=True))])
    scores = {r["table_index"]: r for r in R.table_scores(df).collect()}
    assert scores[2]["selected"] and scores[2]["rank"] == 1 and scores[2]["score"] == 16
    assert not scores[1]["selected"] and scores[1]["score"] < 16


def test_headings_below_other_rows_are_found(spark):
    notes = "".join(f"<tr><td>note {i}</td></tr>" for i in range(9))
    html = report_page([hour_row(h) for h in range(3)]).replace("<table", "<TABLE", 1)
    html = re.sub(r"(<TABLE[^>]*>)", lambda m: m[1] + notes, html, count=1)
    df = pages(spark, [("A", 200, html)])
    assert [r["selected"] for r in R.table_scores(df).collect()].count(True) == 1
    assert R.report_rows(R.classify_pages(df)).count() == 3


def test_calendar_covers_each_day_of_the_year(spark):
    years = spark.createDataFrame([("A", 2024), ("B", 2023)], "airport string, year int")
    counts = {r["airport"]: r["count"] for r in R.report_calendar(years).groupBy("airport").count().collect()}
    assert counts == {"A": 366, "B": 365}


def test_spanning_cells_and_entities_fill_a_grid(spark):
    html = ("<TABLE><tr><th rowspan=2 colspan='2'>A &amp;<BR/>B<td>c<!-- x -->&nbsp;&#37; <tr><td ROWSPAN=9>d<table><tr><td>in</td></tr></table>"
            "<tr></tr><tr><td>e</td><td colspan=0> f <b>g</b></td></table><table></table>")
    rows = R.table_cells(pages(spark, [("A", 200, html), ("A", 503, None)])).collect()
    found = {(r["table_index"], r["row_index"], r["column_index"]): r["cell_text"] for r in rows}
    assert found == {(1, 1, 1): "A & B", (1, 1, 2): "A & B", (1, 1, 3): "c %", (1, 2, 1): "A & B", (1, 2, 2): "A & B", (1, 2, 3): "d",
                     (1, 3, 3): "d", (1, 4, 1): "e", (1, 4, 2): "f g", (1, 4, 3): "d", (2, 1, 1): "in"}


def test_a_spanning_cell_leaves_the_other_columns_right(spark):
    first, second = (["<td>" + c + "</td>" for c in hour_row(h, d)] for h, d in ((7, "11"), (8, "12")))
    first[2] = "<td rowspan=2>3</td>"
    del second[2]
    html = report_page([hour_row(6)]).replace("<tr><td><b>Total", f"<tr>{''.join(first)}</tr><tr>{''.join(second)}</tr><tr><td><b>Total")
    rows = {r["Hour"]: r for r in R.report_rows(R.classify_pages(pages(spark, [("A", 200, html)]))).collect()}
    assert set(rows) == {6, 7, 8} and [rows[8][c] for c in rows[8].__fields__[4:]] == [12] + [rows[6][c] for c in rows[6].__fields__[5:]]

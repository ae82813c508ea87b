"""Helpers for comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("flight_records", "airport_hours", "weather_obs", "stations", "study_runs", "report_pages")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(cols: list[str], rows, order: list[str]) -> Counter:
    idx = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def compare(spark_df, root: str, sql: str) -> tuple[bool, str]:
    """Multiset equality of rows over the Spark result's columns, doubles rounded to 6 places."""
    cols = spark_df.columns
    left = normalized(cols, [tuple(r) for r in spark_df.collect()], cols)
    dcols, drows = duckdb_rows(root, sql)
    missing = [c for c in cols if c not in dcols]
    if missing:
        return False, f"reference lacks columns {missing}"
    right = normalized(dcols, drows, cols)
    if left == right:
        return True, f"{sum(left.values())} rows"
    only_l = list((left - right).items())[:3]
    only_r = list((right - left).items())[:3]
    return False, f"spark {sum(left.values())} vs reference {sum(right.values())}; spark only {only_l}; reference only {only_r}"

"""Reports whose result is not one fixed table, checked against brute force or stated bounds."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

from pyspark.sql import functions as F

from contrail.plans import audits, delays, reports
from contrail.plans.merge import Sources


def test_sample_is_exact_size_distinct_and_independent_of_partitioning(spark, sf001):
    sample = delays.departure_sample(spark, sf001, n=500)
    view = Sources.read(spark, sf001).analysis()
    sizes = {(r["airport"], r["dataset_year"]): r["count"] for r in view.groupBy("airport", "dataset_year").count().collect()}
    got = defaultdict(set)
    for r in sample.collect():
        got[(r["airport"], r["dataset_year"])].add(r["source_seq"])
    assert {k: len(v) for k, v in got.items()} == {k: min(500, n) for k, n in sizes.items()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {(r["airport"], r["dataset_year"], r["source_seq"]) for r in delays.departure_sample(spark, sf001, n=500).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert again == {(a, y, s) for (a, y), v in got.items() for s in v}


def test_approximate_quantiles_are_values_within_rank_tolerance(spark, sf001):
    view = Sources.read(spark, sf001).analysis().where(F.col("DepDelayMinutes").isNotNull())
    values = defaultdict(list)
    for r in view.select("airport", "dataset_year", "DepDelayMinutes").collect():
        values[(r[0], r[1])].append(r[2])
    for r in delays.approx_delay_quantiles(spark, sf001).collect():
        xs = sorted(values[(r["airport"], r["dataset_year"])])
        n = len(xs)
        assert r["n"] == n and r["value"] in xs
        ranks = [i + 1 for i, x in enumerate(xs) if x == r["value"]]
        target = math.ceil(r["p"] * n)
        assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approximate_distinct_counts_within_five_percent(spark, sf001):
    merged = Sources.read(spark, sf001).merged()
    exact = {}
    for c in delays.DISTINCT_COLUMNS:
        for r in merged.groupBy("airport", "dataset_year").agg(F.count_distinct(c).alias("n")).collect():
            exact[(r["airport"], r["dataset_year"], c)] = r["n"]
    for r in delays.approx_distinct_counts(spark, sf001).collect():
        true = exact[(r["airport"], r["dataset_year"], r["column_name"])]
        assert abs(r["approx_distinct"] - true) <= 0.05 * true


def test_correlation_matrix_is_symmetric_with_unit_diagonal(spark, sf001):
    rows = delays.weather_correlation_matrix(spark, sf001).collect()
    cells = {(r["airport"], r["dataset_year"], r["column_a"], r["column_b"]): r["correlation"] for r in rows}
    groups = {(a, y) for a, y, _, _ in cells}
    assert len(rows) == 256 * len(groups)
    for (a, y, x, z), v in cells.items():
        assert v == cells[(a, y, z, x)]
        if x == z and v is not None:
            assert v == 1.0


def test_report_coverage_lists_every_day_without_a_usable_page(spark, sf0001):
    coverage = reports.report_page_coverage(spark, sf0001)
    pages = reports.report_page_failures(spark, sf0001)
    usable = reports.extract_report_pages(spark, sf0001).select("airport", "report_date").distinct()
    years = usable.select(F.year("report_date")).distinct().count()
    airports = usable.select("airport").distinct().count()
    assert coverage.count() + usable.count() == 365 * years * airports or years == 0
    failed = {(r["airport"], r["report_date"]) for r in coverage.where("status = 'failed'").collect()}
    assert failed <= {(r["airport"], r["report_date"]) for r in pages.collect()}


def test_mixed_columns_equal_a_direct_count(spark, sf0001):
    forms = (("integer", r"[+-]?[0-9]+"), ("float", r"[+-]?[0-9]*\.[0-9]+"), ("text", r"(?s).*"))
    counts = Counter()
    for row in Sources.read(spark, sf0001).weather_obs.collect():
        for name, value in row.asDict().items():
            if name != "source_seq" and isinstance(value, str) and value.strip():
                counts[name, next(k for k, form in forms if re.fullmatch(form, value.strip()))] += 1
    classes = Counter(name for name, _ in counts)
    expected = {k: n for k, n in counts.items() if classes[k[0]] > 1}
    assert {(r["column_name"], r["value_class"]): r["value_count"] for r in audits.mixed_type_columns(spark, sf0001).collect()} == expected != {}


def test_backfill_takes_the_usable_page_fetched_last(spark, sf001):
    pages = {r["page_id"]: r["fetched_at"] for r in Sources.read(spark, sf001).report_pages.select("page_id", "fetched_at").collect()}
    rows = reports.extract_report_pages(spark, sf001).collect()
    best = {}
    for r in rows:
        day = (r["airport"].strip().upper(), r["report_date"])
        best[day] = max(best.get(day, (pages[r["page_id"]], r["page_id"])), (pages[r["page_id"]], r["page_id"]))
    wanted = Counter((r["page_id"], r["Hour"], datetime.combine(r["report_date"], time()) + timedelta(hours=r["Hour"]), r["Scheduled_Departures"], r["Average_Taxi_Out_Time"])
                     for r in rows if r["Hour"] is not None and best[r["airport"].strip().upper(), r["report_date"]][1] == r["page_id"])
    found = Counter((r["page_id"], r["Hour"], r["DATE"], r["Scheduled_Departures"], r["Average_Taxi_Out_Time"]) for r in reports.backfill_airport_hours(spark, sf001).collect())
    assert found == wanted and found

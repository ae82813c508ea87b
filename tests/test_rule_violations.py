"""Rows that break data-quality rules against the counts of the audits."""

from contrail.operators.relational import number_in_order
from contrail.plans import audits
from contrail.schemas import BY


def test_listed_rows_equal_the_counts_of_the_audits(spark, sf0001):
    rows = audits.rule_violation_rows(spark, sf0001).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["source_seq"]):
        found.setdefault((r["airport"], r["dataset_year"], r["rule"]), []).append(r["occurrence"])
    assert all(numbers == list(range(1, len(numbers) + 1)) for numbers in found.values())
    expected = {}
    for audit in (audits.range_check, audits.weather_range_check):
        expected |= {(*(r[k] for k in BY), r["rule"]): r["violations"] for r in audit(spark, sf0001).collect()}
    for audit in (audits.calendar_check, audits.delay_label_check):
        expected |= {(r["airport"], r["dataset_year"], c): r[c] for r in audit(spark, sf0001).collect() for c in r.__fields__[2:]}
    for r in audits.clock_check(spark, sf0001).collect():
        expected |= {(r["airport"], r["dataset_year"], f"{r['clock_column']} {c}"): r[c] for c in ("missing", "non_whole", "invalid")}
    assert {k: len(v) for k, v in found.items()} == {k: n for k, n in expected.items() if n}


def test_numbers_go_on_from_range_to_range(spark):
    df = spark.createDataFrame([("AB"[i % 3 > 0], i * 7 % 50) for i in range(50)], "k string, v long")
    rows = number_in_order(df, ["k"], "v", "n", range_width=8).orderBy("k", "v").collect()
    assert [r["n"] for r in rows] == [*range(1, 18), *range(1, 34)]


def test_numbered_rows_are_computed_once(spark):
    rows = number_in_order(spark.range(20).selectExpr("'a' k", "id v"), ["k"], "v", "n")
    assert "Range (" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert [r["n"] for r in rows.orderBy("v").collect()] == list(range(1, 21))

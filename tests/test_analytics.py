import math

import numpy as np

from contrail.operators import analytics as A
from contrail.operators import quality as Q

BY = ["airport", "dataset_year"]


def frame(spark, values, name="v"):
    return spark.createDataFrame([("A", 2024, float(v) if v is not None else None) for v in values],
                                 f"airport string, dataset_year int, {name} double")


def test_quantile_bins_merge_repeated_edges_and_keep_ties_together(spark):
    df = frame(spark, [1, 1, 1, 2, 3])
    edges = A.quantile_edges(df, "v", q=4)
    assert edges.first()["edges"] == [1.0, 2.0, 3.0]
    binned = A.assign_quantile_bins(df, "v", edges).groupBy("bin", "lower", "upper").count().orderBy("bin").collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in binned] == [(1, 1.0, 2.0, 4), (2, 2.0, 3.0, 1)]


def test_histogram_closes_last_bin_and_handles_constant_groups(spark):
    df = frame(spark, [0, 1, 2, 3, 4, 10, None])
    hist = A.equal_width_histogram(df, "v", 5, BY).orderBy("bin").collect()
    assert [r["count"] for r in hist] == [2, 2, 1, 0, 1]
    assert hist[-1]["upper"] == 10.0 and hist[0]["lower"] == 0.0
    const = A.equal_width_histogram(frame(spark, [3, 3]), "v", 4, BY).orderBy("bin").collect()
    assert [r["count"] for r in const] == [0, 0, 2, 0] and const[0]["lower"] == 2.5 and const[-1]["upper"] == 3.5


def test_exact_quantiles_interpolate_linearly(spark):
    row = A.exact_quantiles(frame(spark, [1, 2, 3, 10]), "v", [0.5, 0.25]).first()
    assert row["q0"] == 2.5 and row["q1"] == np.percentile([1, 2, 3, 10], 25)


def test_pairwise_correlation_matches_numpy_on_complete_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=60)
    y = 0.5 * x + rng.normal(size=60)
    rows = [("A", 2024, float(a) if i % 7 else None, float(b), 4.0) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "airport string, dataset_year int, x double, y double, c double")
    out = {(r["column_a"], r["column_b"]): r for r in A.pairwise_correlation(df, ["x", "y", "c"]).collect()}
    keep = [i for i in range(60) if i % 7]
    expected = np.corrcoef(x[keep], y[keep])[0, 1]
    assert math.isclose(out[("x", "y")]["correlation"], expected, rel_tol=1e-9)
    assert out[("y", "x")]["correlation"] == out[("x", "y")]["correlation"]
    assert out[("x", "y")]["pair_rows"] == len(keep)
    assert out[("x", "x")]["correlation"] == 1.0
    assert out[("c", "x")]["correlation"] is None and len(out) == 9


def test_box_stats_whiskers_are_data_points_inside_the_fences(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    df = frame(spark, values)
    row = A.box_stats(df, BY, "v").first()
    q1, q3 = np.percentile(values, [25, 75])
    assert (row["q1"], row["q3"]) == (q1, q3)
    assert row["whisker_low"] == 1.0 and row["whisker_high"] == 8.0 and row["n"] == 9


def test_describe_numeric_nulls_for_empty_groups(spark):
    long = spark.createDataFrame([("A", 2024, "m", None), ("A", 2024, "k", 2.0)],
                                 "airport string, dataset_year int, measure string, value double")
    rows = {r["measure"]: r for r in A.describe_numeric(long, [*BY, "measure"], "value", [0.5], ["p50"]).collect()}
    assert rows["m"]["n"] == 0 and rows["m"]["mean"] is None and rows["m"]["p50"] is None
    assert rows["k"]["std"] is None and rows["k"]["p50"] == 2.0


def test_duplicate_counts_surplus_and_shared_keys(spark):
    rows = [("A", 2024, 1, "x", None)] * 3 + [("A", 2024, 1, "y", None)]
    df = spark.createDataFrame(rows, "airport string, dataset_year int, k int, v string, n string")
    row = Q.duplicate_counts(df, ["k", "v", "n"], ["k", "n"]).first()
    assert (row["rows"], row["surplus_rows"], row["key_shared_rows"]) == (4, 2, 4)
    listed = Q.repeated_key_rows(df, ["k", "n"]).collect()
    assert len(listed) == 4 and {r["key_rows"] for r in listed} == {4}


def test_top_k_breaks_ties_by_value(spark):
    df = spark.createDataFrame([("A", 2024, c) for c in "bbaaccd"], "airport string, dataset_year int, c string")
    top = A.top_k_by_count(df, "c", 2).orderBy("volume_rank").collect()
    assert [(r["c"], r["flights"]) for r in top] == [("a", 2), ("b", 2)]


def test_complete_categories_fills_absent_categories(spark):
    rates = spark.createDataFrame([("A", 2024, "Mon", 5.0)], "airport string, dataset_year int, d string, r double")
    out = A.complete_categories(rates, rates, "d", ["Mon", "Tue"], "o").orderBy("o").collect()
    assert [(r["d"], r["o"], r["r"]) for r in out] == [("Mon", 1, 5.0), ("Tue", 2, None)]


def test_schema_check_reports_sorted_differences(spark):
    df = spark.createDataFrame([("A", 2024, 1, 2)], "airport string, dataset_year int, b int, z int")
    row = Q.schema_check(df, ["a", "b"]).first()
    assert row["missing_columns"] == ["a"] and row["unexpected_columns"] == ["z"] and row["column_count"] == 2


def test_relational_helpers(spark):
    from contrail.operators import relational as Rel

    rows = [("A", 2024, i, "XY"[i % 2], float(i % 3 == 0)) for i in range(30)]
    flights = spark.createDataFrame(rows, "airport string, dataset_year int, source_seq long, c string, t double")
    sample = Rel.reproducible_sample(flights, 7, ["source_seq"], spread=4)
    assert sample.count() == 7 and sample.select("source_seq").distinct().count() == 7
    assert sorted(r[0] for r in sample.select("source_seq").collect()) == sorted(
        r[0] for r in Rel.reproducible_sample(flights.repartition(5), 7, ["source_seq"], spread=4).select("source_seq").collect())
    assert Rel.reproducible_sample(flights, 100, ["source_seq"]).count() == 30


def test_values_on_an_edge_open_the_next_bin(spark):
    df = spark.createDataFrame([("A", 2023, float(v)) for v in range(15)], "airport string, dataset_year int, v double")
    rows = A.equal_width_histogram(df, "v", 50, ["airport", "dataset_year"]).collect()
    for r in rows:
        inside = [v for v in range(15) if r["lower"] <= v < r["upper"] or v == 14 and r["bin"] == 50]
        assert r["count"] == len(inside)


def test_bins_without_values_are_listed(spark):
    df = spark.createDataFrame([("A", 2023, v) for v in (0.0, 0.0, 10.0, 10.0)] + [("B", 2023, 5.0)], "airport string, dataset_year int, v double")
    bins = {(r["airport"], r["bin"]): (r["lower"], r["upper"]) for r in A.quantile_bins(A.quantile_edges(df, "v")).collect()}
    edges = {r["airport"]: r["edges"] for r in A.quantile_edges(df, "v").collect()}
    assert {k: v for k, v in bins.items() if k[0] == "A"} == {("A", i + 1): e for i, e in enumerate(zip(edges["A"], edges["A"][1:]))}
    assert bins["B", 1] == (5.0, 5.0)


def test_quantiles_reduce_rows_to_counts_of_values_first(spark):
    plan = A.exact_quantiles(frame(spark, [1, 2, 2, 10]), "v", [0.5])._jdf.queryExecution().sparkPlan().toString()
    first = [line for line in plan.splitlines() if "Aggregate" in line][-1]
    assert "HashAggregate" in first and "ObjectHashAggregate" not in first and "percentile" not in first

import datetime as dt
import random

from pyspark.sql import functions as F

from contrail.operators.timeseries import (daily_counts, interpolate_linear, join_asof_backward, missing_hours,
                                           order_violations, rolling_mean)

T0 = dt.datetime(2024, 1, 5, 10, 0)


def test_interpolation_by_position_with_nearest_value_at_the_ends(spark):
    values = [None, 10.0, None, None, 16.0, None]
    df = spark.createDataFrame([("A", 2024, i, v) for i, v in enumerate(values)] + [("B", 2024, 9, None)],
                               "airport string, dataset_year int, seq long, v double")
    out = interpolate_linear(df, ["v"], ["seq"], ["airport", "dataset_year"]).orderBy("airport", "seq").collect()
    assert [r["v"] for r in out] == [10.0, 10.0, 12.0, 14.0, 16.0, 16.0, None]


def _asof(spark, left_rows, right_rows):
    left = spark.createDataFrame(left_rows, "airport string, dataset_year int, id long, DATE timestamp_ntz")
    right = spark.createDataFrame(right_rows, "airport string, dataset_year int, seq long, W timestamp_ntz, val string")
    out = join_asof_backward(left, right, "DATE", "W", ["airport", "dataset_year"], "seq", ["W", "val"],
                             tolerance_minutes=90)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Sort " not in plan
    return {r["id"]: (r["W"], r["val"]) for r in out.collect()}


def test_asof_backward_exact_and_tolerance_edges(spark):
    right = [("A", 2024, 1, T0, "r")]
    left = [("A", 2024, i, T0 + dt.timedelta(minutes=m)) for i, m in enumerate((-1, 0, 90, 91))]
    got = _asof(spark, left, right)
    assert got == {0: (None, None), 1: (T0, "r"), 2: (T0, "r"), 3: (None, None)}


def test_asof_ties_take_the_last_in_source_order_and_cross_midnight(spark):
    late = dt.datetime(2024, 1, 5, 23, 30)
    right = [("A", 2024, 1, T0, "first"), ("A", 2024, 2, T0, "second"), ("A", 2024, 3, late, "late"),
             ("B", 2024, 4, T0, "other airport")]
    left = [("A", 2024, 0, T0 + dt.timedelta(minutes=5)), ("A", 2024, 1, dt.datetime(2024, 1, 6, 0, 30)),
            ("A", 2023, 2, T0)]
    got = _asof(spark, left, right)
    assert got == {0: (T0, "second"), 1: (late, "late"), 2: (None, None)}


def test_asof_finds_the_report_in_force_by_the_join_alone(spark):
    left = spark.createDataFrame([("A", i, T0 + dt.timedelta(seconds=i)) for i in range(3000)], "airport string, id long, DATE timestamp_ntz")
    right = spark.createDataFrame([("A", i, T0 + dt.timedelta(seconds=i // 2 * 4)) for i in range(1000)], "airport string, seq long, W timestamp_ntz")
    out = join_asof_backward(left, right, "DATE", "W", ["airport"], "seq", ["seq"], tolerance_minutes=10.5)
    # A search through an array would show as a function called for each of its entries.
    assert "lambdafunction" not in out._jdf.queryExecution().optimizedPlan().toString()
    last = 499 * 4
    expected = {i: min(i // 4, 499) * 2 + 1 if i <= last + 630 else None for i in range(3000)}
    assert {r["id"]: r["seq"] for r in out.collect()} == expected


def test_asof_matches_brute_force_on_random_series(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 9, 20, 0)
    right, left = [], []
    for seq in range(300):
        right.append((rng.choice("AB"), 2024, seq, base + dt.timedelta(minutes=rng.randrange(0, 3000, 15)), f"w{seq}"))
    for i in range(400):
        left.append((rng.choice("AB"), 2024, i, base + dt.timedelta(minutes=rng.randrange(-100, 3100))))
    got = _asof(spark, left, right)
    for airport, year, i, ts in left:
        cands = [r for r in right if r[0] == airport and r[3] <= ts and (ts - r[3]) <= dt.timedelta(minutes=90)]
        best = max(cands, key=lambda r: (r[3], r[2])) if cands else None
        assert got[i] == ((best[3], best[4]) if best else (None, None))


def test_missing_hours_and_daily_spine(spark):
    hours = [dt.datetime(2024, 1, 1, h) for h in (0, 1, 4, 5)]
    df = spark.createDataFrame([("A", 2024, h) for h in hours], "airport string, dataset_year int, DATE timestamp_ntz")
    gaps = sorted(r["missing_hour"] for r in missing_hours(df, "DATE", ["airport", "dataset_year"]).collect())
    assert gaps == [dt.datetime(2024, 1, 1, 2), dt.datetime(2024, 1, 1, 3)]
    days = [dt.datetime(2024, 1, 1, 8)] * 2 + [dt.datetime(2024, 1, 3, 9)] * 4
    flights = spark.createDataFrame([("A", 2024, d) for d in days], "airport string, dataset_year int, DATE timestamp_ntz")
    daily = rolling_mean(daily_counts(flights, "DATE", ["airport", "dataset_year"]), "flights", 7, ["day"],
                         ["airport", "dataset_year"], "avg7").orderBy("day").collect()
    assert [(r["flights"], r["avg7"]) for r in daily] == [(2, 2.0), (0, 1.0), (4, 2.0)]


def test_order_check_is_exact_across_buckets(spark):
    keys = [1, 2, 2, 1, 5, 4, 6, 7, 3, 8]
    df = spark.createDataFrame([("A", 2024, i, k) for i, k in enumerate(keys)], "airport string, dataset_year int, seq long, k int")
    for width in (1, 2, 3, 100):
        row = order_violations(df, [F.col("k")], "seq", ["airport", "dataset_year"], null_fails=True,
                               bucket_width=width).first()
        assert (row["in_order"], row["out_of_order_rows"]) == (False, 3)
    nulls = spark.createDataFrame([("A", 2024, 0, 1), ("A", 2024, 1, None)], "airport string, dataset_year int, seq long, k int")
    assert order_violations(nulls, [F.col("k")], "seq", ["airport", "dataset_year"], null_fails=True).first()["in_order"] is False
    assert order_violations(nulls, [F.col("k")], "seq", ["airport", "dataset_year"], null_fails=False).first()["in_order"] is True


def test_interpolation_is_the_same_for_every_range_width(spark):
    rng = random.Random(11)
    rows = []
    for airport in "AB":
        for i in range(120):
            rows.append((airport, 2024, i * 3 + (airport == "B"), rng.choice([None, None, float(rng.randrange(50))]),
                         None if airport == "B" else rng.choice([None, 1.0, 2.0])))
    rows.append(("C", 2024, 999, None, None))
    df = spark.createDataFrame(rows, "airport string, dataset_year int, seq long, v double, w double")

    def filled(width):
        out = interpolate_linear(df, ["v", "w"], ["seq"], ["airport", "dataset_year"], bucket_width=width)
        return sorted((r["airport"], r["seq"], r["v"], r["w"]) for r in out.collect())

    reference = filled(1 << 30)
    for width in (1, 2, 7, 50):
        got = filled(width)
        assert [(a, s) for a, s, _, _ in got] == [(a, s) for a, s, _, _ in reference]
        for (_, _, v1, w1), (_, _, v2, w2) in zip(got, reference):
            assert (v1 is None and v2 is None) or abs(v1 - v2) < 1e-9
            assert (w1 is None and w2 is None) or abs(w1 - w2) < 1e-9
    by_key = {(a, s): (v, w) for a, s, v, w in reference}
    series = [r for r in rows if r[0] == "A"]
    known = [(i, r[3]) for i, r in enumerate(series) if r[3] is not None]
    for i, r in enumerate(series):
        prev = [k for k in known if k[0] <= i]
        nxt = [k for k in known if k[0] >= i]
        if r[3] is not None:
            expected = r[3]
        elif not prev:
            expected = nxt[0][1]
        elif not nxt:
            expected = prev[-1][1]
        else:
            (p, pv), (n, nv) = prev[-1], nxt[0]
            expected = pv + (nv - pv) * (i - p) / (n - p)
        assert abs(by_key[("A", r[2])][0] - expected) < 1e-9
    assert by_key[("B", 1)][1] is None and by_key[("C", 999)] == (None, None)


def test_gaps_cross_midnight_exactly_once(spark):
    from contrail.operators.timeseries import consecutive_gaps

    stamps = [dt.datetime(2024, 1, 1, 22, 0), dt.datetime(2024, 1, 1, 23, 30), dt.datetime(2024, 1, 1, 23, 30),
              dt.datetime(2024, 1, 2, 0, 15), dt.datetime(2024, 1, 4, 1, 0), None]
    df = spark.createDataFrame([("A", 2024, t) for t in stamps], "airport string, dataset_year int, DATE timestamp_ntz")
    gaps = sorted(r["gap_minutes"] for r in consecutive_gaps(df, "DATE", ["airport", "dataset_year"]).collect())
    assert gaps == [45.0, 90.0, 2925.0]


def test_forward_fill_is_the_same_for_every_range_width(spark):
    from contrail.operators.timeseries import forward_fill

    values = [None, 3.0, None, None, 5.0, None, None, None, 1.0, None]
    df = spark.createDataFrame([("A", 2024, i * 2, v) for i, v in enumerate(values)],
                               "airport string, dataset_year int, seq long, v double")
    for width in (1, 3, 1000):
        out = forward_fill(df, ["v"], ["seq"], ["airport", "dataset_year"], bucket_width=width).orderBy("seq").collect()
        assert [r["v"] for r in out] == [None, 3.0, 3.0, 3.0, 5.0, 5.0, 5.0, 5.0, 1.0, 1.0]

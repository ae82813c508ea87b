import datetime as dt

from pyspark.sql import functions as F

from contrail.functions import expressions as X


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_hhmm_clock_rolls_2400_to_next_midnight_and_adds_overflow_minutes(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 31), c) for c in (5, 1435, 2400, 1260, None)], "d date, c int")
    got = [r[0] for r in df.select(X.hhmm_to_timestamp("d", "c")).collect()]
    assert got == [dt.datetime(2024, 12, 31, 0, 5), dt.datetime(2024, 12, 31, 14, 35), dt.datetime(2025, 1, 1, 0, 0),
                   dt.datetime(2024, 12, 31, 13, 0), None]


def test_whole_number_text_becomes_int(spark):
    got = one_column(spark, ["0530", "930.5", " 2400 ", "12a", None, "-1"], "c string", X.coerce_whole("c"))
    assert got == [530, None, 2400, None, None, -1]


def test_numeric_coercion_rejects_suffixes_and_exponents(spark):
    got = one_column(spark, ["0.02s", "VRB", "10.00V", "1e5", "inf", " 7 ", ".5", "3.", None], "c string",
                     X.coerce_numeric("c"))
    assert got == [None, None, None, None, None, 7.0, 0.5, 3.0, None]


def test_trace_precipitation(spark):
    got = one_column(spark, ["T", "0.00T", "0.12", "0.02s"], "c string", X.trace_precipitation("c"))
    assert got == [0.001, 0.001, 0.12, None]


def test_weather_flags_whole_words_and_freezing_anywhere(spark):
    df = spark.createDataFrame([("-ra br",), ("TSRA",), ("FZFG",), (None,)], "w string")
    flags = X.weather_flag_columns("w")
    rows = df.select(*[flags[f].alias(f) for f in X.WEATHER_FLAGS]).collect()
    as_sets = [{f for f in X.WEATHER_FLAGS if r[f] == 1} for r in rows]
    assert as_sets == [{"Rain", "Mist"}, set(), {"FreezingPrecip"}, set()]


def test_previous_hour_and_age_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 30), dt.datetime(2024, 3, 10, 1, 0, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    row = df.select(X.previous_hour("a").alias("p"), X.age_minutes("a", "b").alias("m")).first()
    assert row["p"] == dt.datetime(2024, 3, 10, 1, 0)
    assert row["m"] == 90.5


def test_time_of_day_and_visibility_bands(spark):
    got = one_column(spark, [4, 5, 11, 12, 20, 21, None], "h int", X.time_of_day("h"))
    assert got == ["Overnight", "Morning", "Morning", "Afternoon", "Evening", "Late night", None]
    got = one_column(spark, [1.99, 2.0, 5.0, 8.0, None], "v double", X.visibility_category("v"))
    assert got == ["Very low (<2)", "Low (2–5)", "Moderate (5–8)", "Good (8+)", None]


def test_labels_and_condition_count(spark):
    got = one_column(spark, [0.0, 1.0, 2.0, None], "t double", X.label_values("t"))
    assert got == ["On time", "Delayed 15+ min", None, None]
    df = spark.createDataFrame([tuple([None] * 8)], ", ".join(f"{f} int" for f in X.WEATHER_FLAGS))
    assert df.select(X.weather_condition_count()).first()[0] == 0


def test_precipitation_flag_and_dry_fill(spark):
    df = spark.createDataFrame([(0.2, 1), (None, 1), (None, 0)], "amount double, rain int")
    row = df.select(X.precip_occurred("amount", "rain", F.lit(0), F.lit(0)).alias("occ"), "amount")
    got = row.select("occ", X.fill_dry_precipitation("amount", "occ")).collect()
    assert [tuple(r) for r in got] == [(1, 0.2), (1, None), (0, 0.0)]

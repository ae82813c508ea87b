"""Hand-worked cases for weather cleaning and the departure merge, on rows built here."""

import datetime as dt
import math

from contrail.plans.merge import merge_departures
from contrail.plans.preparation import clean_weather
from contrail.schemas import PROCESSED_FLIGHT_COLUMNS, WEATHER_FIELDS

BY_SCHEMA = "source_seq long, airport string, dataset_year int, DATE string, " + ", ".join(f"{f} string" for f in WEATHER_FIELDS)


def weather_rows(spark, readings):
    rows = []
    for i, r in enumerate(readings):
        values = {f: None for f in WEATHER_FIELDS}
        values.update(r)
        rows.append((i, "AAA", 2024, r.get("DATE", f"2024-01-05T{i:02d}:00:00"), *[values[f] for f in WEATHER_FIELDS]))
    return spark.createDataFrame(rows, BY_SCHEMA)


def test_wind_vector_from_direction_and_across_variable_direction(spark):
    df = weather_rows(spark, [
        {"HourlyWindSpeed": "10", "HourlyWindDirection": "350"},
        {"HourlyWindSpeed": "10", "HourlyWindDirection": "VRB"},
        {"HourlyWindSpeed": "10", "HourlyWindDirection": "10"},
        {"HourlyWindSpeed": "10", "HourlyWindDirection": "90"},
    ])
    out = clean_weather(df).orderBy("source_seq").collect()
    assert abs(out[1]["WindX"]) < 1e-9 and math.isclose(out[1]["WindY"], -10.0)
    assert math.isclose(out[3]["WindX"], -10.0) and abs(out[3]["WindY"]) < 1e-9
    for r in out:
        assert math.isclose(math.hypot(r["WindX"], r["WindY"]), r["HourlyWindSpeed"])


def test_precipitation_is_zeroed_only_when_dry_then_interpolated(spark):
    df = weather_rows(spark, [
        {"HourlyPrecipitation": "0.2", "HourlyPresentWeatherType": "RA"},
        {"HourlyPresentWeatherType": "RA"},
        {"HourlyDryBulbTemperature": "50"},
    ])
    out = clean_weather(df).orderBy("source_seq").collect()
    assert [r["HourlyPrecipitation"] for r in out] == [0.2, 0.1, 0.0]
    assert [r["PrecipOccurred"] for r in out] == [1, 1, 0]
    assert [r["Rain"] for r in out] == [1, 1, 0]


def test_forward_fill_never_uses_later_observations(spark):
    df = weather_rows(spark, [{"HourlyDryBulbTemperature": None}, {"HourlyDryBulbTemperature": "10"},
                              {"HourlyDryBulbTemperature": None}, {"HourlyDryBulbTemperature": "16"}])
    linear = [r["HourlyDryBulbTemperature"] for r in clean_weather(df).orderBy("source_seq").collect()]
    forward = [r["HourlyDryBulbTemperature"] for r in clean_weather(df, fill="forward").orderBy("source_seq").collect()]
    assert linear == [10.0, 10.0, 13.0, 16.0]
    assert forward == [None, 10.0, 10.0, 16.0]


def test_forward_fill_follows_time_across_days_and_skips_rows_without_one(spark):
    times = ["2024-01-03T01:00:00", "2024-01-01T23:00:00", "not a time", "2024-01-01T22:00:00"]
    df = weather_rows(spark, [{"HourlyWindSpeed": v, "DATE": t} for v, t in zip((None, "7", None, None), times)])
    rows = clean_weather(df, fill="forward").orderBy("source_seq").collect()
    assert [r["HourlyWindSpeed"] for r in rows] == [7.0, 7.0, None, None]
    assert rows[2]["DATE"] is None


def flights(spark, departures):
    cols = ["source_seq", "airport", "dataset_year", *PROCESSED_FLIGHT_COLUMNS, "DATE"]
    rows = []
    for i, ts in enumerate(departures):
        values = {c: None for c in cols}
        values.update({"source_seq": i, "airport": "AAA", "dataset_year": 2024, "Origin": "AAA", "Dest": "BBB",
                       "DATE": ts})
        rows.append(tuple(values[c] for c in cols))
    schema = ", ".join(f"{c} {'timestamp_ntz' if c == 'DATE' else 'long' if c == 'source_seq' else 'int' if c == 'dataset_year' else 'string'}"
                       for c in cols)
    return spark.createDataFrame(rows, schema)


def hours(spark, stamps):
    rows = [(100 + i, "AAA", 2024, "AAA", ts.date(), ts.hour, ts, 5, 6, 1.0, 2.0, 3.0, 4.0) for i, ts in enumerate(stamps)]
    return spark.createDataFrame(rows, "source_seq long, airport string, dataset_year int, stored_airport string, "
                                       "report_date date, Hour int, DATE timestamp_ntz, Scheduled_Departures int, "
                                       "Scheduled_Arrivals int, Average_Taxi_Out_Time double, Average_Taxi_Out_Delay double, "
                                       "Average_Airborne_Delay double, Average_Taxi_In_Delay double")


def test_previous_hour_match_and_no_fallback_to_earlier_hours(spark):
    day = dt.date(2024, 1, 5)
    at = lambda h, m=0: dt.datetime(day.year, day.month, day.day, h, m)
    f = flights(spark, [at(14, 35), at(14, 0), at(3, 10)])
    h = hours(spark, [at(13), at(1), at(4)])
    weather = clean_weather(weather_rows(spark, [{"HourlyDryBulbTemperature": str(40 + i)} for i in range(4)]))
    out = {r["source_seq"]: r for r in merge_departures(f, h, weather).collect()}
    assert len(out) == 3
    assert (out[0]["ASPM_DATE"], out[0]["ASPM_AGE_MINUTES"]) == (at(13), 95.0)
    assert (out[1]["ASPM_DATE"], out[1]["ASPM_AGE_MINUTES"]) == (at(13), 60.0)
    assert out[2]["ASPM_DATE"] is None and out[2]["ASPM_LOOKUP_DATE"] == at(2)
    assert out[2]["NOAA_DATE"] == at(3) and out[2]["NOAA_AGE_MINUTES"] == 10.0
    assert out[2]["HourlyDryBulbTemperature"] == 43.0
    assert out[0]["NOAA_DATE"] is None


def test_weather_range_violations_count_missing_humidity(spark):
    from contrail.plans.audits import weather_range_violations

    rows = [("A", 2023, -0.1, 10.0, None, 100.0), ("A", 2023, None, -1.0, 3.0, 101.0), ("A", 2023, 0.0, None, 0.0, None), ("B", 2023, 0.0, 1.0, 2.0, 0.0)]
    weather = spark.createDataFrame(rows, "airport string, dataset_year int, HourlyPrecipitation double, HourlyVisibility double, "
                                          "HourlyWindSpeed double, HourlyRelativeHumidity double")
    found = {(r["airport"], r["rule"]): r["violations"] for r in weather_range_violations(weather).collect()}
    rules = ["HourlyPrecipitation < 0", "HourlyVisibility < 0", "HourlyWindSpeed < 0", "HourlyRelativeHumidity not 0-100"]
    assert found == {**dict(zip([("A", r) for r in rules], (1, 1, 0, 2))), **{("B", r): 0 for r in rules}}

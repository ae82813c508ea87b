import os
import tempfile

import pytest
from pyspark.sql import functions as F

from contrail.plans import stages
from contrail.schemas import BY
from contrail.sources.tables import load_merged


@pytest.fixture(scope="module")
def built(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    return out, stages.build_stages(spark, sf0001, out)


def test_a_refresh_of_one_airport_year_accounts_for_its_rows_and_leaves_the_others(spark, sf0001, built):
    out, paths = built
    root = tempfile.mkdtemp(prefix="run-")
    for name in ("flight_records", "airport_hours", "weather_obs", "stations"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    runs = spark.read.parquet(os.path.join(sf0001, "study_runs.parquet")).where("upper(trim(airport)) = 'GCD' and dataset_year = 2024")
    runs.write.parquet(os.path.join(root, "study_runs.parquet"))

    def files():
        return {(folder, name) for folder, _, names in os.walk(paths["merged_departures"]) for name in names if name.endswith(".parquet")}

    before = files()
    rows = {r["stage"]: r for r in stages.refresh_study_data(spark, root, out).collect()}
    assert {(r["airport"], r["dataset_year"]) for r in rows.values()} == {("GCD", 2024)}
    touched = {folder for folder, _ in before ^ files()}
    assert {os.path.dirname(folder) for folder in touched} == {os.path.join(paths["merged_departures"], "airport=GCD", "dataset_year=2024")}
    expected = {"flights": stages.clean_flights, "airport_hours": stages.clean_airport_hours, "weather": stages.clean_weather,
                "merged": stages.merge_departures_query}
    assert {k: r["rows_out"] for k, r in rows.items()} == {k: query(spark, root).count() for k, query in expected.items()}


def test_corrected_tables_leave_no_old_row(spark, sf0001):
    """Rows without a clock are set aside; once corrected, none may be counted again."""
    out, root = (tempfile.mkdtemp(prefix="run-") for _ in range(2))
    for name in ("airport_hours", "weather_obs", "stations", "study_runs"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    flights = spark.read.parquet(os.path.join(sf0001, "flight_records.parquet"))

    def refreshed(folder, clock):
        flights.withColumn("CRSDepTime", clock).write.mode("overwrite").parquet(os.path.join(root, "flight_records.parquet"))
        return sorted(map(tuple, stages.refresh_study_data(spark, root, folder).collect()))

    first = refreshed(out, F.when(F.col("source_seq") % 40 != 0, F.coalesce("CRSDepTime", F.lit("0600"))))
    again = refreshed(out, F.coalesce("CRSDepTime", F.lit("0600")))
    assert sum(r[5] for r in first if r[2] == "flights") > 0 == sum(r[5] for r in again if r[2] == "flights")
    assert again == sorted(map(tuple, stages.refresh_study_data(spark, root, tempfile.mkdtemp(prefix="run-")).collect()))
    assert load_merged(spark, f"{out}/flights_quarantine").count() == 0


def test_repeated_hours_and_untimed_weather_keep_an_airport_year_out_of_the_merge(spark):
    keys = "airport string, dataset_year int, DATE string"
    hours = spark.createDataFrame([("AAA", 2024, "1"), ("AAA", 2024, "1"), ("BBB", 2024, "1"), ("BBB", 2024, "2"), ("CCC", 2024, "1")], keys)
    weather = spark.createDataFrame([("AAA", 2024, "1"), ("BBB", 2024, "1"), ("BBB", 2024, "1"), ("CCC", 2024, None)], keys)
    unfit = stages.unfit_for_merge(hours, weather).select(*BY, "reason").collect()
    assert sorted(map(tuple, unfit)) == [("AAA", 2024, "repeated airport hour"), ("CCC", 2024, "weather without a time")]


def test_a_csv_drop_is_cleaned_in_file_order_with_its_text_intact(spark):
    root = tempfile.mkdtemp(prefix="run-")
    schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "flight_records.parquet")).schema
    names = [f.name for f in schema.fields if f.name not in ("source_seq", "source_file")]

    def line(**cells):
        return ",".join(cells.get(n, "") for n in names) + "\n"

    def flight(number, tail):
        return line(Year="2024.0", Origin="AAA", Dest="BBB", FlightDate="2024-01-02", CRSDepTime="0530", Tail_Number=tail,
                    Flight_Number_Reporting_Airline=number)

    # Invented flights; part 10 comes after part 9, and a mark may stand before the header.
    for name, text in {"m/part9.csv": flight("1", '" a, ""b""\nc "') + flight("2", '""'), "n/part10.csv": flight("3.0", "NA") + line(Year="2024", Origin="AAA", Dest="BBB")}.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path))
        with open(path, "w", encoding="utf-8") as file:
            file.write(("\ufeff" if "9" in name else "") + ",".join(names) + "\n" + text)
    runs = spark.createDataFrame([("AAA", 2024)], "airport string, dataset_year int")
    out = os.path.join(root, "out")
    assert stages.clean_monthly_drop(spark, root, runs, schema, out).count() == 3
    rows = load_merged(spark, f"{out}/flights_cleaned").orderBy("source_seq").collect()
    assert [(r["Flight_Number_Reporting_Airline"], r["Tail_Number"], r["Year"]) for r in rows] == [
        (1, ' a, "b"\nc ', 2024), (2, None, 2024), (3, "NA", 2024)]
    assert [r["reason"] for r in load_merged(spark, f"{out}/flights_quarantine").collect()] == ["missing FlightDate"]

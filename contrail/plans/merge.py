"""Departure merge and the analysis view.

Each departure gets the airport report of the previous whole hour (an equi-join) and the
latest weather report at or before scheduled departure within 90 minutes (a backward
as-of join). Both lookups stay inside the departure's airport-year, as the per-file study
design requires, so the first hour of a year finds no airport report.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import expressions as X
from contrail.operators.timeseries import join_asof_backward
from contrail.plans.preparation import (clean_airport_hours, clean_flights, clean_weather, extract_study_flights,
                                        process_airport_hours, process_flights, process_weather)
from contrail.schemas import (AIRPORT_HOUR_MEASURES, ASPM_COLUMNS, BY, CLEAN_WEATHER_COLUMNS, NOAA_COLUMNS,
                              PROCESSED_FLIGHT_COLUMNS)
from contrail.sources.tables import read_table

# Weather older than this at departure does not count as a match.
NOAA_TOLERANCE_MINUTES = 90.0


class Sources:
    """The raw tables of one data folder, each read on first use (so a report that needs
    two tables lists and opens only those two)."""

    TABLES = ("flight_records", "airport_hours", "weather_obs", "stations", "study_runs", "report_pages")

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def read(cls, spark, root: str | Sources) -> Sources:
        """The sources of a folder; sources given in its place are used as they are."""
        return root if isinstance(root, Sources) else cls(spark, root)

    def with_tables(self, **tables: DataFrame) -> Sources:
        """The same sources with some tables replaced."""
        other = Sources(self.spark, self.root)
        other.__dict__.update({**self.__dict__, **tables})
        return other

    @cached_property
    def flight_records(self) -> DataFrame:
        return read_table(self.spark, self.root, "flight_records")

    @cached_property
    def airport_hours(self) -> DataFrame:
        return read_table(self.spark, self.root, "airport_hours")

    @cached_property
    def weather_obs(self) -> DataFrame:
        return read_table(self.spark, self.root, "weather_obs")

    @cached_property
    def stations(self) -> DataFrame:
        return read_table(self.spark, self.root, "stations")

    @cached_property
    def study_runs(self) -> DataFrame:
        return read_table(self.spark, self.root, "study_runs")

    @cached_property
    def report_pages(self) -> DataFrame:
        return read_table(self.spark, self.root, "report_pages")

    def extract(self) -> DataFrame:
        return extract_study_flights(self.flight_records, self.study_runs)

    def processed_flights(self) -> DataFrame:
        return process_flights(self.extract())

    def cleaned_flights(self) -> DataFrame:
        return clean_flights(self.processed_flights()).rows

    def processed_hours(self) -> DataFrame:
        return process_airport_hours(self.airport_hours, self.study_runs)

    def cleaned_hours(self) -> DataFrame:
        return clean_airport_hours(self.processed_hours()).rows

    def processed_weather(self) -> DataFrame:
        return process_weather(self.weather_obs, self.stations, self.study_runs)

    def cleaned_weather(self) -> DataFrame:
        return clean_weather(self.processed_weather())

    def forward_filled_weather(self) -> DataFrame:
        return clean_weather(self.processed_weather(), fill="forward")

    def merge(self) -> DataFrame:
        return merge_departures(self.cleaned_flights(), self.cleaned_hours(), self.cleaned_weather())

    def merged(self) -> DataFrame:
        """The merged departures that reports read: computed here, or stored ones where a subclass or caller has them."""
        return self.merge()

    def analysis(self) -> DataFrame:
        return analysis_view(self.merged())


class StoredSources(Sources):
    """Sources whose stages were written before, so that reports on them compute nothing again.

    ``stages`` holds the rows of extract, processed_flights, cleaned_flights,
    processed_hours, cleaned_hours, processed_weather and cleaned_weather, as far as needed.
    """

    def __init__(self, spark, root: str, stages: dict[str, DataFrame]):
        super().__init__(spark, root)
        for name, rows in stages.items():
            setattr(self, name, lambda rows=rows: rows)


def select_departures(flights: DataFrame) -> DataFrame:
    """Flights leaving the airport of their extract."""
    return flights.where(F.col("Origin") == F.col("airport"))


def unique_airport_hours(hours: DataFrame) -> DataFrame:
    """Airport hours renamed for the merge, failing the job if an airport-hour repeats.

    The check is part of the plan (a grouped count feeding ``raise_error``), so it costs
    no separate pass over the data.
    """
    renamed = hours.select(
        *BY,
        F.col("airport").alias("ASPM_Airport"),
        F.col("report_date").alias("ASPM_ReportDate"),
        F.col("Hour").alias("ASPM_Hour"),
        *[F.col(m).alias(f"ASPM_{m}") for m in AIRPORT_HOUR_MEASURES],
        F.col("DATE").alias("ASPM_DATE"),
    )
    counted = renamed.groupBy(*BY, "ASPM_DATE").agg(
        F.count("*").alias("__n"), F.first(F.struct(*[c for c in renamed.columns if c not in (*BY, "ASPM_DATE")])).alias("__row"))
    guarded = counted.where(F.when(F.col("__n") > 1, F.raise_error(
        F.concat(F.lit("airport hours repeat for "), F.col("airport"), F.lit(" at "), F.col("ASPM_DATE").cast("string"))))
        .otherwise(F.lit(True)))
    return guarded.select(*BY, "__row.*", "ASPM_DATE")


def merge_departures(flights: DataFrame, hours: DataFrame, weather: DataFrame,
                     tolerance_minutes: float = NOAA_TOLERANCE_MINUTES) -> DataFrame:
    """One row per departure with the previous-hour airport report and the latest weather.

    Columns: the cleaned flight columns, ``ASPM_LOOKUP_DATE``, the ten ``ASPM_`` columns,
    ``ASPM_AGE_MINUTES``, the 18 weather columns with ``DATE`` as ``NOAA_DATE``, and
    ``NOAA_AGE_MINUTES``. Unmatched lookups leave NULLs; the departure row always stays.
    Both lookups go by airport-year and hour, so departures are dealt out once for the two.
    """
    flight_cols = ["source_seq", *BY, *PROCESSED_FLIGHT_COLUMNS, "DATE"]
    departures = select_departures(flights).select(*flight_cols).withColumn("ASPM_LOOKUP_DATE", X.previous_hour("DATE"))
    aspm = unique_airport_hours(hours)
    with_hours = departures.join(
        aspm.withColumnRenamed("airport", "__a").withColumnRenamed("dataset_year", "__y").hint("shuffle_hash"),
        (departures["airport"] == F.col("__a")) & (departures["dataset_year"] == F.col("__y"))
        & (departures["ASPM_LOOKUP_DATE"] == F.col("ASPM_DATE")),
        "left",
    ).drop("__a", "__y").withColumn("ASPM_AGE_MINUTES", X.age_minutes("DATE", "ASPM_DATE"))

    noaa = weather.select(*BY, "source_seq", F.col("DATE").alias("NOAA_DATE"), *CLEAN_WEATHER_COLUMNS[1:])
    joined = join_asof_backward(with_hours, noaa, left_ts="DATE", right_ts="NOAA_DATE", by=BY, right_order="source_seq",
                                payload=list(NOAA_COLUMNS), tolerance_minutes=tolerance_minutes, left_previous_hour="ASPM_LOOKUP_DATE")
    joined = joined.withColumn("NOAA_AGE_MINUTES", X.age_minutes("DATE", "NOAA_DATE"))
    return joined.select(*flight_cols, "ASPM_LOOKUP_DATE", *ASPM_COLUMNS, "ASPM_AGE_MINUTES", *NOAA_COLUMNS,
                         "NOAA_AGE_MINUTES")


def analysis_view(merged: DataFrame) -> DataFrame:
    """Merged departures plus the eleven derived analysis columns (calendar parts, bands,
    total scheduled traffic, weather-condition count, adverse weather and target labels)."""
    hour = F.hour("DATE")
    count = X.weather_condition_count()
    return merged.withColumns({
        "ScheduledDepartureHour": hour,
        "ScheduledDepartureMonth": F.month("DATE"),
        "MonthName": F.date_format("DATE", "MMM"),
        "DayName": X.day_name("DATE"),
        "TimeOfDay": X.time_of_day(hour),
        "ASPM_Total_Scheduled_Traffic": (F.col("ASPM_Scheduled_Departures") + F.col("ASPM_Scheduled_Arrivals")).cast("int"),
        "WeatherConditionCount": count,
        "AdverseWeather": (count > 0).cast("int"),
        "VisibilityCategory": X.visibility_category("HourlyVisibility"),
        "DepDel15_Label": X.label_values("DepDel15"),
        "ArrDel15_Label": X.label_values("ArrDel15"),
    })

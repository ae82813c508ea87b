"""Source preparation: cut study extracts out of the national files, reduce them to the
processed columns, then type and time-stamp them (the cleaned stages).

Every function maps DataFrames to DataFrames for all study airport-years at once; the
``(airport, dataset_year)`` columns replace one file per airport and year. Nothing here
shuffles except the station and study lookups, which the planner broadcasts when their
measured size allows, and the weather interpolation, which is a window per station-year.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import expressions as X
from contrail.operators.timeseries import forward_fill, interpolate_linear
from contrail.schemas import (AIRPORT_HOUR_MEASURES, BY, CLEAN_WEATHER_COLUMNS, CLOCK_COLUMNS,
                              PROCESSED_AIRPORT_HOUR_COLUMNS, PROCESSED_FLIGHT_COLUMNS,
                              REQUIRED_FLIGHT_COLUMNS, WEATHER_FIELDS, WEATHER_FLAGS)
from contrail.sources.tables import study_airport_years


@dataclass
class Cleaned:
    """Rows that passed a cleaning step and the rows set aside, with a reason."""

    rows: DataFrame
    quarantine: DataFrame


# ---------------------------------------------------------------- flights

def require_columns(df: DataFrame, required=REQUIRED_FLIGHT_COLUMNS) -> None:
    """Fail before any row is read when a required column is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise KeyError(f"flight records lack required columns: {missing}")


def extract_study_flights(flights: DataFrame, study_runs: DataFrame) -> DataFrame:
    """One row per (flight row, study airport-year it touches).

    A row belongs to (a, y) when ``Year = y`` and ``Origin = a`` or ``Dest = a`` by exact
    text, so a flight between two study airports lands in both extracts. All study
    airport-years are tagged in one scan: the row's distinct endpoint codes are exploded
    and equi-joined to the study list on (code, year).
    """
    require_columns(flights)
    study = study_airport_years(study_runs)
    other = [c for c in flights.columns if c != "source_seq"]
    tagged = flights.where(F.col("Year").isNotNull()).withColumn(
        "__code", F.explode(F.array_distinct(F.array(F.col("Origin"), F.col("Dest")))))
    joined = tagged.join(study, (tagged["__code"] == study["airport"]) & (tagged["Year"] == study["dataset_year"]), "inner")
    return joined.select("source_seq", study["airport"], study["dataset_year"], *[tagged[c] for c in other])


def disruption_counts(extract: DataFrame) -> DataFrame:
    """Cancelled and diverted totals per airport-year, before those flights are removed."""
    return extract.groupBy(*BY).agg(
        F.coalesce(F.sum("Cancelled"), F.lit(0)).cast("long").alias("cancelled"),
        F.coalesce(F.sum("Diverted"), F.lit(0)).cast("long").alias("diverted"),
    )


def keep_completed_flights(df: DataFrame) -> DataFrame:
    """Drop rows flagged cancelled or diverted; a NULL flag never removes a row."""
    return df.where(~F.col("Cancelled").eqNullSafe(1) & ~F.col("Diverted").eqNullSafe(1))


def process_flights(extract: DataFrame) -> DataFrame:
    """Completed flights reduced to the keys and the 27 processed columns, values unchanged."""
    return keep_completed_flights(extract).select("source_seq", *BY, *PROCESSED_FLIGHT_COLUMNS)


def _flight_quarantine_reason() -> Column:
    date = X.parse_date("FlightDate")
    clock = X.coerce_whole("CRSDepTime")
    return (F.when(F.col("FlightDate").isNull(), F.lit("missing FlightDate"))
            .when(date.isNull(), F.lit("unparseable FlightDate"))
            .when(F.col("CRSDepTime").isNull(), F.lit("missing CRSDepTime"))
            .when(clock.isNull(), F.lit("non-whole CRSDepTime")))


def clean_flights(processed: DataFrame) -> Cleaned:
    """Typed flights with a naive scheduled departure time ``DATE``.

    ``FlightDate`` becomes a date and the four clocks become ints when whole. ``DATE`` is
    the flight date plus ``CRSDepTime div 100`` hours and ``mod 100`` minutes (2400 is the
    next midnight). Rows whose ``DATE`` cannot be formed go to the quarantine with a reason.
    """
    typed = processed.withColumns({
        "__reason": _flight_quarantine_reason(),
        "FlightDate": X.parse_date("FlightDate"),
        **{c: X.coerce_whole(c) for c in CLOCK_COLUMNS},
    }).withColumn("DATE", X.hhmm_to_timestamp("FlightDate", "CRSDepTime"))
    rows = typed.where(F.col("__reason").isNull()).drop("__reason")
    quarantine = typed.where(F.col("__reason").isNotNull()).select("source_seq", *BY, F.col("__reason").alias("reason"))
    return Cleaned(rows, quarantine)


# ---------------------------------------------------------------- airport hours

def process_airport_hours(hours: DataFrame, study_runs: DataFrame) -> DataFrame:
    """Airport-hour rows of study airport-years with the hour and six measures kept.

    ``airport`` is the normalised code and ``stored_airport`` the text as stored; rows are
    never removed or merged beyond the study filter.
    """
    study = study_airport_years(study_runs)
    keyed = hours.select(
        "source_seq", X.normalize_code("airport").alias("airport"), F.year("report_date").alias("dataset_year"),
        F.col("airport").alias("stored_airport"), "report_date", "Hour", *AIRPORT_HOUR_MEASURES)
    return keyed.join(study, list(BY), "left_semi").select(*PROCESSED_AIRPORT_HOUR_COLUMNS)


def clean_airport_hours(processed: DataFrame, convention: str = "0-23") -> Cleaned:
    """Processed hours with the naive hour timestamp ``DATE``; NULL hours are quarantined."""
    rows = processed.where(F.col("Hour").isNotNull()).withColumn(
        "DATE", X.date_hour_to_timestamp("report_date", "Hour", convention))
    rows = rows.select(*PROCESSED_AIRPORT_HOUR_COLUMNS[:6], "DATE", *AIRPORT_HOUR_MEASURES)
    quarantine = processed.where(F.col("Hour").isNull()).select("source_seq", *BY, F.lit("missing Hour").alias("reason"))
    return Cleaned(rows, quarantine)


# ---------------------------------------------------------------- weather

def attach_stations(weather: DataFrame, stations: DataFrame, study_runs: DataFrame) -> DataFrame:
    """Weather rows of known stations with their airport and the year of ``DATE``, study years only."""
    station_airports = stations.select(F.col("station_id"), X.normalize_code("airport").alias("airport"))
    study = study_airport_years(study_runs)
    joined = weather.join(station_airports, weather["STATION"] == station_airports["station_id"], "inner")
    joined = joined.withColumn("dataset_year", F.substring("DATE", 1, 4).try_cast("int"))
    return joined.join(study, list(BY), "left_semi")


def is_empty_text(c: str) -> Column:
    return F.col(c).isNull() | (X.strip_edges(F.col(c)) == "")


def empty_observation(fields=WEATHER_FIELDS) -> Column:
    """True when every hourly field is NULL or empty text."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & is_empty_text(f)
    return cond


def process_weather(weather: DataFrame, stations: DataFrame, study_runs: DataFrame) -> DataFrame:
    """Station observations attached to airports, the eight hourly fields kept as text,
    empty observations (daily summaries among them) dropped."""
    attached = attach_stations(weather, stations, study_runs)
    return attached.where(~empty_observation()).select("source_seq", *BY, "DATE", *WEATHER_FIELDS)


def empty_observation_count(weather: DataFrame, stations: DataFrame, study_runs: DataFrame) -> DataFrame:
    """Rows and empty rows per airport-year and trimmed report type."""
    attached = attach_stations(weather, stations, study_runs)
    return attached.groupBy(*BY, F.trim("REPORT_TYPE").alias("report_type")).agg(
        F.count("*").alias("rows"), F.count_if(empty_observation()).alias("empty_rows"))


INTERPOLATED = ("HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyPrecipitation",
                "HourlyRelativeHumidity", "HourlyVisibility", "HourlyWindSpeed", "__dir_x", "__dir_y")


def clean_weather(processed: DataFrame, order: str = "source_seq", fill: str = "linear") -> DataFrame:
    """Decode, flag, impute and vectorise processed weather into the 18 cleaned columns.

    Steps, in an order that matters: trace tokens and numbers are decoded; present-weather
    text becomes eight flags; ``PrecipOccurred`` is computed from the raw amount; a missing
    amount is zeroed only when dry; then the five measures, the amount and the two unit
    wind-direction components are filled linearly by row position (``order``) within each
    airport-year; finally the components are rescaled to the filled speed.

    ``fill='linear'`` uses the next known observation too, as the analysis expects.
    ``fill='forward'`` carries the last known value in order of ``DATE``, which never looks
    ahead; a row without a valid time keeps its own readings and fills no other.
    """
    flags = X.weather_flag_columns("HourlyPresentWeatherType")
    direction = F.radians(X.coerce_numeric("HourlyWindDirection"))
    decoded = processed.select(
        "source_seq", *BY, X.parse_timestamp("DATE").alias("DATE"),
        X.coerce_numeric("HourlyDewPointTemperature").alias("HourlyDewPointTemperature"),
        X.coerce_numeric("HourlyDryBulbTemperature").alias("HourlyDryBulbTemperature"),
        X.trace_precipitation("HourlyPrecipitation").alias("HourlyPrecipitation"),
        X.coerce_numeric("HourlyRelativeHumidity").alias("HourlyRelativeHumidity"),
        X.coerce_numeric("HourlyVisibility").alias("HourlyVisibility"),
        X.coerce_numeric("HourlyWindSpeed").alias("HourlyWindSpeed"),
        *[flags[f].alias(f) for f in WEATHER_FLAGS],
        (-F.sin(direction)).alias("__dir_x"),
        (-F.cos(direction)).alias("__dir_y"),
    )
    decoded = decoded.withColumn("PrecipOccurred", X.precip_occurred("HourlyPrecipitation", "Rain", "Snow", "Drizzle"))
    decoded = decoded.withColumn("HourlyPrecipitation", X.fill_dry_precipitation("HourlyPrecipitation", "PrecipOccurred"))
    if fill == "linear":
        filled = interpolate_linear(decoded, INTERPOLATED, [order], BY)
    else:
        alone = F.when(F.col("DATE").isNull(), F.col(order)).otherwise(-1)
        filled = forward_fill(decoded.withColumn("__alone", alone), INTERPOLATED, ["DATE", order], [*BY, "__alone"],
                              bucket=F.coalesce(F.to_date("DATE"), F.make_date(F.lit(1), F.lit(1), F.lit(1))))
    length = F.hypot(F.col("__dir_x"), F.col("__dir_y"))
    unit_ok = length >= F.lit(1e-12)
    filled = filled.withColumns({
        "WindX": F.when(unit_ok, F.col("HourlyWindSpeed") * F.col("__dir_x") / length),
        "WindY": F.when(unit_ok, F.col("HourlyWindSpeed") * F.col("__dir_y") / length),
    })
    return filled.select("source_seq", *BY, *CLEAN_WEATHER_COLUMNS)

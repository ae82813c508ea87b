"""Features of a departure: its time, season and route, and the congestion and weather of the three hours before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import expressions as X
from contrail.plans.merge import Sources, select_departures
from contrail.schemas import BY
from contrail.session import reuse
from contrail.sources.sinks import write_stage
from contrail.sources.tables import study_airport_years

HOURS_BACK = 3
SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def season(time: Column) -> Column:
    """Three months each, from December on."""
    return F.get(F.array(*map(F.lit, SEASONS)), F.floor(F.pmod(F.month(time), F.lit(12)) / 3).cast("int"))


def hour_number(time: Column) -> Column:
    """Whole hours since 1970, the same in every session time zone."""
    return F.unix_date(F.to_date(time)) * 24 + F.hour(time)


def congestion_before(hours: DataFrame) -> DataFrame:
    """Mean traffic and taxi-out delay of the three clock hours before each hour of an airport.

    Every report is handed on to the three hours after it, so departures find their means by
    an equal key.
    """
    after = F.explode(F.sequence(hour_number(F.col("DATE")) + 1, hour_number(F.col("DATE")) + HOURS_BACK))
    return hours.where("DATE is not null").select(*BY, "Scheduled_Departures", "Scheduled_Arrivals", "Average_Taxi_Out_Delay", after.alias("hour")).groupBy(*BY, "hour").agg(
        F.avg(F.col("Scheduled_Departures") + F.col("Scheduled_Arrivals")).alias("traffic_3h"), F.avg("Average_Taxi_Out_Delay").alias("taxi_out_delay_3h"))


def weather_before(times: DataFrame, weather: DataFrame) -> DataFrame:
    """Lowest visibility, highest wind and adverse weather in the 180 minutes up to each distinct time of an airport.

    ``times`` holds airport, dataset_year and DATE. Reports of the same moment are drawn
    together first, and both sides meet by the hour, so a key holds at most an hour's
    moments however many flights or repeated reports there are.
    """
    reported = F.col("DATE").alias("reported")
    moments = weather.where("DATE is not null").groupBy(*BY, reported).agg(
        F.min("HourlyVisibility").alias("visibility"), F.max("HourlyWindSpeed").alias("wind"), F.max((X.weather_condition_count() > 0).cast("int")).alias("adverse"))
    first = hour_number(F.col("reported"))
    near = moments.withColumn("hour", F.explode(F.sequence(first, first + HOURS_BACK)))
    wanted = times.where("DATE is not null").select(*BY, "DATE").distinct().withColumn("hour", hour_number(F.col("DATE")))
    known = wanted.join(near, [*BY, "hour"]).where((F.col("reported") <= F.col("DATE")) & (F.timestamp_add("HOUR", F.lit(HOURS_BACK), F.col("reported")) >= F.col("DATE")))
    return known.groupBy(*BY, "DATE").agg(F.min("visibility").alias("lowest_visibility_3h"), F.max("wind").alias("highest_wind_speed_3h"),
                                          F.max("adverse").alias("adverse_weather_3h"))


def features_of(flights: DataFrame, hours: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per departure; ``weather`` must be filled forward only, so that nothing later than the departure enters."""
    departures = select_departures(flights).select(
        "source_seq", *BY, "DATE", X.time_of_day(F.hour("DATE")).alias("TimeOfDay"), season(F.col("DATE")).alias("Season"),
        F.concat("Origin", F.lit("-"), "Dest").alias("Route"), "Distance", hour_number(F.col("DATE")).alias("hour"))
    return departures.join(congestion_before(hours), [*BY, "hour"], "left").join(weather_before(departures, weather), [*BY, "DATE"], "left").select(
        "source_seq", *BY, "TimeOfDay", "Season", "Route", "Distance", "traffic_3h", "taxi_out_delay_3h",
        "lowest_visibility_3h", "highest_wind_speed_3h", "adverse_weather_3h")


def flight_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Features of every departure; also written per airport and year if ``out`` is given."""
    src = Sources.read(spark, root)
    rows = features_of(src.cleaned_flights(), src.cleaned_hours(), src.forward_filled_weather())
    if out:
        rows = reuse(rows)
        write_stage(rows, f"{out.rstrip('/')}/flight_features", covers=study_airport_years(src.study_runs))
    return rows

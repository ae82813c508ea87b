"""Stage outputs as queries, and the job that writes every stage.

The query functions return one stage's rows for all study airport-years. ``build_stages``
runs the whole preparation for a data folder and writes each stage, its quarantine and
its audit reports under an output folder, partitioned by airport and year; rerunning it
replaces only the airport-years it produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.relational import union_by_name
from contrail.plans import audits
from contrail.plans.merge import Sources, StoredSources, analysis_view, merge_departures
from contrail.plans.preparation import (clean_airport_hours as clean_hour_rows, clean_flights as clean_flight_rows, clean_weather as
                                        clean_weather_rows, disruption_counts, empty_observation_count,
                                        extract_study_flights as extract_rows, process_airport_hours as
                                        process_hour_rows, process_flights as process_flight_rows,
                                        process_weather as process_weather_rows)
from contrail.schemas import BY
from contrail.session import reuse, temporary_folder
from contrail.sources.sinks import read_stage, write_stage
from contrail.sources.tables import scan_monthly_csv, study_airport_years


def extract_study_flights(spark: SparkSession, root: str) -> DataFrame:
    """Study airport-year extracts cut from the national monthly flight files."""
    src = Sources.read(spark, root)
    return extract_rows(src.flight_records, src.study_runs)


def process_flights(spark: SparkSession, root: str) -> DataFrame:
    """Extracts reduced to the 27 processed columns, cancelled and diverted flights removed."""
    return process_flight_rows(extract_study_flights(spark, root))


def clean_flights(spark: SparkSession, root: str) -> DataFrame:
    """Typed processed flights with the scheduled departure time ``DATE``."""
    return clean_flight_rows(process_flights(spark, root)).rows


def process_airport_hours(spark: SparkSession, root: str) -> DataFrame:
    """Airport-hour rows of study airport-years with the hour and six measures."""
    src = Sources.read(spark, root)
    return process_hour_rows(src.airport_hours, src.study_runs)


def clean_airport_hours(spark: SparkSession, root: str) -> DataFrame:
    """Processed airport hours with the hour timestamp ``DATE`` (0-23 convention)."""
    return Sources.read(spark, root).cleaned_hours()


def process_weather(spark: SparkSession, root: str) -> DataFrame:
    """Station observations attached to airports, empty observations removed."""
    src = Sources.read(spark, root)
    return process_weather_rows(src.weather_obs, src.stations, src.study_runs)


def clean_weather(spark: SparkSession, root: str) -> DataFrame:
    """The 18 cleaned weather columns per observation."""
    return Sources.read(spark, root).cleaned_weather()


def forward_filled_weather(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned weather whose gaps hold earlier readings only, as known at a departure."""
    return Sources.read(spark, root).forward_filled_weather()


def merge_departures_query(spark: SparkSession, root: str) -> DataFrame:
    """One row per departure with its previous-hour airport report and latest weather."""
    return Sources.read(spark, root).merged()


def analysis_view_query(spark: SparkSession, root: str) -> DataFrame:
    """Merged departures with the eleven derived analysis columns."""
    return Sources.read(spark, root).analysis()


def extract_row_counts(extract: DataFrame) -> DataFrame:
    """Rows kept per airport-year, the extract step's report."""
    return extract.groupBy(*BY).agg(F.count("*").alias("rows"))


def unfit_for_merge(hours: DataFrame, weather: DataFrame) -> DataFrame:
    """Airport-years that can't be merged, with the reason: repeated airport-hours or weather without a time."""
    repeated = hours.groupBy(*BY, "DATE").count().where("count > 1").select(*BY, F.lit("repeated airport hour").alias("reason"))
    untimed = weather.where(F.col("DATE").isNull()).select(*BY, F.lit("weather without a time").alias("reason"))
    return repeated.unionByName(untimed).groupBy(*BY).agg(F.min("reason").alias("reason"))


def build_stages(spark: SparkSession, root: str, out: str, format: str = "parquet") -> dict[str, str]:
    """Write every stage of the preparation and merge for the tables in ``root`` under ``out``.

    Stages: extract, processed and cleaned flights, airport hours and weather, the
    quarantines, merged departures and the analysis view. Reports: extract row counts,
    disruption totals, columns with no value, empty observations, the audits of each
    source, merge keys and merge audit. Later steps read the written stages back, so
    nothing upstream is recomputed. An airport-year whose keys are unfit for the merge is
    left out of it and listed with the reason in ``reports/unfit_for_merge``; the others go
    on. Returns the folder of each output.
    """
    return {name: f"{out.rstrip('/')}/{name}" for name in _written_stages(spark, root, out, format)}


def _written_stages(spark: SparkSession, root: str, out: str, format: str = "parquet") -> dict[str, DataFrame]:
    """Write all stages and return their rows for the airport-years of this run."""
    src = Sources.read(spark, root)
    base = out.rstrip("/")
    outputs: dict[str, DataFrame] = {}
    scope = study_airport_years(src.study_runs)

    def sink(name: str, df: DataFrame, by=BY, in_place: bool = False) -> DataFrame:
        """Write one output; the airport-years of this run are read back from Parquet outputs,
        so later stages neither recompute the lineage nor touch what earlier runs wrote.
        A stage that maps the rows of the one before leaves them in place."""
        path = f"{base}/{name}"
        write_stage(df, path, format=format, by=by, covers=scope, in_place=in_place and format == "parquet", sort_within=[c for c in ("DATE", "source_seq") if c in df.columns])
        if format == "parquet":
            df = read_stage(spark, path)
            df = df.join(scope, list(BY), "left_semi") if by else df
        outputs[name] = df
        return df

    extract = sink("flights_extract", extract_rows(src.flight_records, src.study_runs))
    sink("reports/extract_rows", extract_row_counts(extract))
    sink("reports/disruptions", disruption_counts(extract))
    sink("reports/null_only_columns", audits.null_only_columns(spark, src), by=())
    processed = sink("flights_processed", process_flight_rows(extract), in_place=True)
    flights = clean_flight_rows(processed)
    flight_rows = sink("flights_cleaned", flights.rows, in_place=True)
    sink("flights_quarantine", flights.quarantine)
    hours_processed = sink("airport_hours_processed", process_hour_rows(src.airport_hours, src.study_runs))
    hours = clean_hour_rows(hours_processed)
    hour_rows = sink("airport_hours_cleaned", hours.rows)
    sink("airport_hours_quarantine", hours.quarantine)
    weather_processed = sink("weather_processed", process_weather_rows(src.weather_obs, src.stations, src.study_runs))
    sink("reports/empty_observations", empty_observation_count(src.weather_obs, src.stations, src.study_runs))
    weather = sink("weather_cleaned", clean_weather_rows(weather_processed))

    stored = StoredSources(spark, root, {
        "extract": extract, "processed_flights": processed, "cleaned_flights": flight_rows, "processed_hours": hours_processed,
        "cleaned_hours": hour_rows, "processed_weather": weather_processed, "cleaned_weather": weather})
    for audit in (*audits.FLIGHT_AUDITS, *audits.HOUR_AUDITS, *audits.WEATHER_AUDITS, *audits.SHARED_AUDITS):
        sink(f"reports/{audit.__name__}", audit(spark, stored))

    sink("reports/merge_keys", audits.merge_key_check(spark, stored))
    unfit = reuse(unfit_for_merge(hour_rows, weather))
    sink("reports/unfit_for_merge", unfit)
    fit_flights, fit_hours, fit_weather = (rows.join(unfit, list(BY), "left_anti") for rows in (flight_rows, hour_rows, weather))
    merged = sink("merged_departures", merge_departures(fit_flights, fit_hours, fit_weather))
    sink("analysis_view", analysis_view(merged), in_place=True)
    sink("reports/merge_audit", audits.merge_audit_report(fit_flights, merged))
    return outputs


def refresh_study_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the whole preparation and account for every row of each airport-year and stage.

    Per stage, the rows that came in, were removed on purpose, were set aside with a reason
    and went out. Without ``out`` the stages go to a temporary folder beside the checkpoints.
    """
    src = Sources.read(spark, root)
    written = _written_stages(spark, root, out or temporary_folder(spark, "stages"))
    scope = study_airport_years(src.study_runs)

    def counts(name: str, stage: str, column: str, rows: str = "1", where: str = "true") -> DataFrame:
        return written[name].where(where).groupBy(*BY).agg(F.expr(f"sum({rows})").cast("long").alias("n")).select(*BY, F.lit(stage).alias("stage"), F.lit(column).alias("part"), "n")

    departures = counts("flights_cleaned", "merged", "rows_in", where="Origin = airport")
    parts = [
        counts("flights_extract", "flights", "rows_in"),
        counts("flights_extract", "flights", "removed", where="Cancelled <=> 1 or Diverted <=> 1"),
        counts("flights_quarantine", "flights", "quarantined"),
        counts("airport_hours_processed", "airport_hours", "rows_in"),
        counts("airport_hours_quarantine", "airport_hours", "quarantined"),
        counts("reports/empty_observations", "weather", "rows_in", rows="rows"),
        counts("reports/empty_observations", "weather", "removed", rows="empty_rows"),
        departures,
        departures.join(written["reports/unfit_for_merge"], list(BY), "left_semi").withColumn("part", F.lit("quarantined")),
    ]
    names = ["rows_in", "removed", "quarantined"]
    wide = union_by_name(*parts).groupBy(*BY, "stage").pivot("part", names).agg(F.sum("n"))
    stages = F.array(*map(F.lit, ("flights", "airport_hours", "weather", "merged")))
    full = scope.select(*BY, F.explode(stages).alias("stage")).join(wide, [*BY, "stage"], "left").fillna(0, names)
    return full.select(*BY, "stage", *names, (F.col("rows_in") - F.col("removed") - F.col("quarantined")).alias("rows_out"))


def clean_monthly_drop(spark: SparkSession, folder: str, study_runs: DataFrame, schema: T.StructType, out: str | None = None) -> DataFrame:
    """Cleaned study flights of a drop of monthly CSV files, without a position column.

    The files' headers are checked before anything is written. ``schema`` types the columns.
    Cleaned flights and the rows set aside are written per airport-year under ``out``.
    """
    records = scan_monthly_csv(spark, folder, schema=schema)
    cleaned = clean_flight_rows(reuse(process_flight_rows(extract_rows(records, study_runs))))
    if out:
        write_stage(cleaned.rows, f"{out.rstrip('/')}/flights_cleaned")
        write_stage(cleaned.quarantine, f"{out.rstrip('/')}/flights_quarantine")
    return cleaned.rows.drop("source_seq")

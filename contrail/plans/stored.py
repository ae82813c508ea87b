"""The merged departures as a stored table that is kept up to date airport-year by airport-year.

Every stored airport-year carries a mark of the input rows that it was built from. An update
compares the marks, merges only the airport-years whose rows changed, and replaces those
completely. Reports read the stored table as long as the input files are the ones it was last
compared with.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.functions.expressions import normalize_code
from contrail.plans.merge import Sources
from contrail.plans.preparation import attach_stations
from contrail.schemas import BY
from contrail.session import temporary_folder
from contrail.sources.sinks import note_inputs, partition_folder, read_ledger, read_stage, write_stage
from contrail.sources.tables import study_airport_years

INPUTS = ("flight_records", "airport_hours", "weather_obs", "stations", "study_runs")


def input_marks(src: Sources) -> DataFrame:
    """(airport, dataset_year, mark) of every study airport-year: number and summed hash of the rows of each source.

    Flights count under their own year and exact origin, cancelled ones included; airport
    hours and weather as the preparation assigns them.
    """
    study = study_airport_years(src.study_runs)
    flights = src.flight_records.withColumns({"airport": F.col("Origin"), "dataset_year": F.col("Year").cast("int")})
    hours = src.airport_hours.withColumns({"stored_airport": F.col("airport"), "airport": normalize_code("airport"), "dataset_year": F.year("report_date")})
    weather = attach_stations(src.weather_obs, src.stations, src.study_runs)

    def summed(name: str, rows: DataFrame) -> DataFrame:
        digest = F.xxhash64(*[f"`{c}`" for c in rows.columns]).cast("decimal(38,0)")
        counts = rows.select(*BY, digest.alias("digest")).join(study, list(BY), "left_semi").groupBy(*BY).agg(F.count("*").alias("n"), F.sum("digest").alias("digest"))
        return counts.select(*BY, F.concat_ws(" ", F.lit(name), "n", "digest").alias("mark"))

    marks = reduce(DataFrame.unionByName, [summed("flights", flights), summed("hours", hours), summed("weather", weather)])
    joined = marks.groupBy(*BY).agg(F.array_join(F.array_sort(F.collect_list("mark")), ", ").alias("mark"))
    return study.join(joined, list(BY), "left").select(*BY, F.coalesce("mark", F.lit("")).alias("mark"))


def update_merged(src: Sources, path: str) -> DataFrame:
    """Bring the merged departures stored at ``path`` in line with ``src`` and report per study airport-year.

    rows_before and rows_after count its stored rows, ``rebuilt`` tells whether it was merged
    again. Repeating an update rebuilds nothing; one that breaks off leaves the old table.
    """
    spark = src.spark
    ledger = read_ledger(spark, path)
    stored = ledger["parts"] if ledger else {}
    # One short row per airport-year of the study reaches the driver.
    marks = {(r["airport"], r["dataset_year"]): r["mark"] for r in input_marks(src).collect()}
    folders = {key: partition_folder(spark, BY, key) for key in marks}
    changed = [key for key, mark in marks.items() if stored.get(folders[key], {"mark": None})["mark"] != mark]
    before = read_stage(spark, path) if ledger else None
    if changed or not ledger:
        # The list came from the driver and is short, so flights are filtered by it where they are read.
        scope = F.broadcast(spark.createDataFrame(changed, "airport string, dataset_year int"))
        write_stage(src.with_tables(study_runs=scope).merge(), path, sort_within=("DATE", "source_seq"), covers=scope,
                    marks={folders[key]: marks[key] for key in changed})
    rows = {"rows_before": before, "rows_after": read_stage(spark, path)}
    report = spark.createDataFrame([(*key, key in set(changed)) for key in marks], "airport string, dataset_year int, rebuilt boolean")
    for name, table in rows.items():
        if table is None:
            report = report.withColumn(name, F.lit(0).cast("long"))
        else:
            report = report.join(table.groupBy(*BY).agg(F.count("*").alias(name)), list(BY), "left").fillna(0, [name])
    return report.select(*BY, *rows, "rebuilt")


def files_mark(spark: SparkSession, root: str) -> str:
    """A mark of the files below the source tables by path, size and time of change; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([f"{root.rstrip('/')}/{t}.parquet" for t in INPUTS])
    mark = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return str(files.select("path", "length", "modificationTime").agg(F.count("*"), mark).head())


def stored_sources(spark: SparkSession, root: str, path: str) -> Sources:
    """The sources of a folder for reports, with the merged departures read from the stored table at ``path``.

    If the input files have changed since the table was last compared with them, it is updated first.
    """
    src, mark = Sources(spark, root), files_mark(spark, root)
    ledger = read_ledger(spark, path)
    if ledger is None or ledger.get("inputs") != mark:
        update_merged(src, path)
        note_inputs(spark, path, mark)
    src.merged = lambda: read_stage(spark, path).join(study_airport_years(src.study_runs), list(BY), "left_semi")
    return src


# (application, folder) -> mark of the source files, and folder and schema of the merged departures that the session keeps for its reports.
_SESSION_TABLES: dict[tuple[str, str], tuple[str, str, StructType]] = {}


def report_sources(spark: SparkSession, root: str | Sources) -> Sources:
    """The sources of a folder for reports; the departures are merged once a session and read after that.

    They are merged again when a source file has changed. The copy lies in the shared folder
    and is deleted when the application ends. Sources given in place of a folder are used as they are.
    """
    if isinstance(root, Sources):
        return root
    key, src, mark = (spark.sparkContext.applicationId, root), Sources(spark, root), files_mark(spark, root)
    if key not in _SESSION_TABLES or _SESSION_TABLES[key][0] != mark:
        # Reports read all airport-years, so the rows stay where the merge left them.
        merged, path = src.merge(), temporary_folder(spark, "merged")
        merged.write.mode("overwrite").parquet(path)
        _SESSION_TABLES[key] = (mark, path, merged.schema)
    _, path, schema = _SESSION_TABLES[key]
    src.merged = lambda: spark.read.schema(schema).parquet(path)
    return src

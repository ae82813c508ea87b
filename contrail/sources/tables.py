"""Readers for the stored source tables, raw CSV drops and merged stage outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.expressions import normalize_code
from contrail.operators.relational import distinct_keys
from contrail.schemas import BY
from contrail.sources.sinks import partition_folder, read_ledger, read_stage

# Text that pandas-style CSV readers treat as missing.
NA_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A", "-NaN", "-nan", "<NA>")
# Monthly files, plain or compressed. Their fields may hold line breaks, so one task reads a file either way.
CSV_FILES = "*.{csv,csv.gz}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table ``{root}/{name}.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def na_to_null(c: str) -> Column:
    col = F.col(f"`{c}`")
    return F.when(~col.isin(*NA_TOKENS), col)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """Headered CSV read as text, NA tokens to NULL, then typed with ``try_cast``.

    Reading as text first keeps a bad cell from failing the scan under ANSI mode; typing
    afterwards turns it into NULL, which the numeric audits then count.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    fields = [f for f in schema.fields if columns is None or f.name in columns]
    return raw.select(*[typed(na_to_null(f.name) if f.name in raw.columns else F.lit(None), f).alias(f.name) for f in fields])


def typed(text: Column, field: T.StructField) -> Column:
    """Text as the field's type, null where it doesn't fit; whole numbers may be written like ``1435.0``."""
    if isinstance(field.dataType, T.IntegralType):
        number = text.try_cast("double")
        text = F.coalesce(text.try_cast(field.dataType), F.when(number == F.floor(number), number).try_cast(field.dataType))
    return text.try_cast(field.dataType)


def csv_headers(spark: SparkSession, root: str) -> DataFrame:
    """The header line of every CSV one folder below ``root``, one row per file.

    Top-level files are not part of a monthly drop and are ignored. Only the first split of
    each file is read, and within it the line with the lowest position is the header; a
    byte-order mark is stripped. Used to reject a drop whose files disagree.
    """
    lines = (spark.read.text(f"{root.rstrip('/')}/*/{CSV_FILES}")
             .where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_path").alias("file_path"), F.col("value"),
                     F.monotonically_increasing_id().alias("__line")))
    first = lines.groupBy("file_path").agg(F.min_by("value", "__line").alias("header"))
    return first.select("file_path", F.regexp_replace("header", "^﻿", "").alias("header"))


def natural_order(name: Column) -> Column:
    """Text that sorts names with their digit runs (up to 20 digits) as numbers."""
    padded = F.regexp_replace(name, r"([0-9]+)", "0" * 20 + "$1")
    return F.regexp_replace(padded, r"[0-9]*([0-9]{20})(?![0-9])", "$1")


def scan_monthly_csv(spark: SparkSession, root: str, required: Sequence[str] = ("Year", "Origin", "Dest"),
                     schema: T.StructType | None = None) -> DataFrame:
    """Union every CSV in the subdirectories of ``root`` after checking their headers agree.

    Fails when there are no files, when a required column is absent, or when any file's
    header differs from the others. ``source_seq`` rises with the files by name, digit runs
    taken as numbers, and with the lines of each; ``source_file`` is the file a row came
    from unless the files have such a column. Fields may hold quotes (doubled), commas and
    line breaks. Without ``schema`` all columns are text and the usual tokens for missing
    values null; with it, columns get its types and text is kept but for empty text.
    """
    headers = csv_headers(spark, root).select("*", F.regexp_extract("file_path", "([^/]*)$", 1).alias("name"))
    files = headers.orderBy(natural_order(F.col("name")), natural_order(F.col("file_path"))).collect()
    if not files:
        raise FileNotFoundError(f"no CSV files below {root}")
    if len({f["header"] for f in files}) != 1:
        raise ValueError(f"CSV files below {root} do not share one header")
    names = [h.strip().strip('"') for h in files[0]["header"].split(",")]
    missing = [c for c in required if c not in names]
    if missing:
        raise KeyError(f"monthly files lack required columns: {missing}")
    text = T.StructType([T.StructField(c, T.StringType()) for c in names])
    raw = (spark.read.schema(text).options(header=True, multiLine=True, escape='"', enforceSchema=True).csv(f"{root.rstrip('/')}/*/{CSV_FILES}")
           .select("*", F.col("_metadata.file_path").alias("__path"), F.monotonically_increasing_id().alias("__line")))
    # A file of fields with line breaks is read by one task, so the id's lower 33 bits rise with its lines.
    ranks = spark.createDataFrame([(f["file_path"], i) for i, f in enumerate(files)], "__path string, __rank long")
    seq = F.shiftleft("__rank", 33) + F.col("__line").bitwiseAND((1 << 33) - 1)
    if schema is None:
        values = [na_to_null(c).alias(c) for c in names]
    else:
        fields = [f for f in schema.fields if f.name != "source_seq"]
        values = [typed(F.nullif(F.col(f.name), F.lit("")) if f.name in names else F.lit(None), f).alias(f.name) for f in fields]
        names = [f.name for f in fields]
    source = [] if "source_file" in names else [F.col("__path").alias("source_file")]
    return raw.join(ranks, "__path").select(seq.alias("source_seq"), *values, *source)


def load_merged(spark: SparkSession, path: str, airport: str | None = None, year: int | None = None,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of a stage table, such as the merged departures, of all or one airport and year.

    Filters on the partition columns prune whole folders; ``columns`` prunes the Parquet read.
    An airport or year that the table doesn't have is an error, not an empty result.
    """
    df = read_stage(spark, path)
    wanted = {"airport": airport and airport.strip().upper(), "dataset_year": year and int(year)}
    for name, value in wanted.items():
        if value is not None:
            df = df.where(F.col(name) == value)
    if any(v is not None for v in wanted.values()):
        escaped = [partition_folder(spark, [n], [v]) for n, v in wanted.items() if v is not None]
        if not any(set(escaped) <= set(part.split("/")) for part in read_ledger(spark, path)["parts"]):
            raise KeyError(f"{path} holds no {', '.join(escaped)}")
    return df.select(*dict.fromkeys(["airport", "dataset_year", *columns])) if columns is not None else df


def study_airport_years(study_runs: DataFrame) -> DataFrame:
    """Distinct (airport, dataset_year) a study covers, codes normalised."""
    return distinct_keys(study_runs.select(normalize_code("airport").alias("airport"), F.col("dataset_year").cast("int").alias("dataset_year")), BY)

"""Jobs over fetched daily airport report pages: hourly rows, the failure ledger, calendar
coverage and table scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.functions.expressions import normalize_code
from contrail.plans.audits import HOUR_AUDITS
from contrail.plans.merge import StoredSources
from contrail.plans.preparation import clean_airport_hours
from contrail.schemas import AIRPORT_HOUR_MEASURES, BY
from contrail.session import reuse, temporary_folder
from contrail.sources import report_pages as R
from contrail.sources.sinks import read_stage, write_stage
from contrail.sources.tables import read_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_pages")


def extract_report_pages(spark: SparkSession, root: str) -> DataFrame:
    """Hourly report rows of every usable page, one per reported hour (footer excluded)."""
    return R.report_rows(R.classify_pages(_pages(spark, root)))


def report_page_failures(spark: SparkSession, root: str) -> DataFrame:
    """Pages that yield no report rows, with the first reason that applies."""
    return R.failure_ledger(R.classify_pages(_pages(spark, root)))


def report_page_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Airport-days of each fetched year without a usable page: 'failed' when pages exist
    for the day but none is usable, else 'missing'."""
    return days_without_page(R.classify_pages(_pages(spark, root)))


def days_without_page(classified: DataFrame) -> DataFrame:
    pages = classified.select("airport", "report_date", "error")
    per_day = pages.groupBy("airport", "report_date").agg(F.bool_or(F.col("error").isNull()).alias("__usable"))
    years = pages.select("airport", F.year("report_date").alias("year")).distinct()
    calendar = R.report_calendar(years)
    out = calendar.join(per_day, ["airport", "report_date"], "left").where(~F.coalesce(F.col("__usable"), F.lit(False)))
    status = F.when(F.col("__usable").isNotNull(), F.lit("failed")).otherwise(F.lit("missing"))
    return out.select("airport", "report_date", status.alias("status"))


def report_table_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every HTML table of every page scored and ranked as a report-table candidate."""
    return R.table_scores(_pages(spark, root))


def report_page_tables(spark: SparkSession, root: str) -> DataFrame:
    """The cells of every HTML table of the stored pages, by their position in the table's grid."""
    return R.table_cells(_pages(spark, root))


class TooManyFailedPages(RuntimeError):
    """More pages failed than a run allows; nothing that it wrote counts."""


def write_report_rows(spark: SparkSession, root: str, out: str, max_failed: int | None = None) -> dict[str, str]:
    """Write extracted report rows per airport and year, and the failure ledger beside them.

    Failed pages are counted while the ledger is written. With more than ``max_failed`` the
    run stops there: the ledger stays to be looked at, the rows of earlier runs stay current.
    Without a limit failed pages are listed and the rest goes on.
    """
    classified = R.classify_pages(_pages(spark, root))
    base = out.rstrip("/")
    seen = Observation("pages")
    ledger = R.failure_ledger(classified.observe(seen, F.count("error").alias("failed"))).withColumn("year", F.year("report_date"))
    scope = _pages(spark, root).select(normalize_code("airport").alias("airport"), F.year("report_date").alias("year"))
    write_stage(ledger, f"{base}/report_failures", by=("airport", "year"), covers=scope)
    if max_failed is not None and seen.get["failed"] > max_failed:
        raise TooManyFailedPages(f"{seen.get['failed']} pages failed, {max_failed} may: see {base}/report_failures")
    write_stage(R.report_rows(classified).withColumn("year", F.year("report_date")), f"{base}/report_rows", by=("airport", "year"), covers=scope)
    return {"report_rows": f"{base}/report_rows", "report_failures": f"{base}/report_failures"}


def strict_page_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hour rows of each airport and year up to its first failed page, with where and why each run stopped.

    Pages follow each other by date, time of fetching and id. What lies behind a failed page
    is left for a later run. The hour rows and one failure per stopped run are written under
    ``out``, by default to a temporary folder beside the checkpoints.
    """
    base = (out or temporary_folder(spark, "backfill")).rstrip("/")
    pages = reuse(R.classify_pages(_pages(spark, root)).drop("html").withColumns({
        "dataset_year": F.year("report_date"), "turn": F.struct("report_date", "fetched_at", "page_id")}))
    stops = pages.where("error is not null").groupBy(*BY).agg(F.min(F.struct("turn", "error")).alias("stop"))
    ahead = pages.join(stops, list(BY), "left").withColumn("read", F.coalesce(F.col("turn") < F.col("stop.turn"), F.lit(True)))
    scope = pages.select(*BY)
    write_stage(R.report_rows(ahead.where("read")).withColumn("dataset_year", F.year("report_date")), f"{base}/report_rows", covers=scope)
    stopped = stops.select(*BY, F.col("stop.turn.page_id").alias("page_id"), F.col("stop.turn.report_date").alias("stopped_at"), F.col("stop.error").alias("error"))
    write_stage(stopped, f"{base}/stopped_runs", covers=scope)
    runs = ahead.groupBy(*BY).agg(F.count("*").alias("pages"), F.count_if("read").alias("pages_read"))
    hours = read_stage(spark, f"{base}/report_rows").join(scope.distinct(), list(BY), "left_semi").groupBy(*BY).agg(F.count("*").alias("hour_rows"))
    return (runs.join(hours, list(BY), "left").join(stopped, list(BY), "left")
            .select(*BY, "pages", "pages_read", F.coalesce("hour_rows", F.lit(0)).cast("long").alias("hour_rows"), "stopped_at", "error"))


def backfill_airport_hours(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleaned airport hours of the fetched pages, one page per airport and day.

    A day fetched again counts once: the usable page fetched last holds, on equal times that
    of the highest id. With ``out``, the cleaned hours, the rows without an hour, the failed
    pages, the days without a page and the airport-hour audits are written there.
    """
    classified = reuse(R.classify_pages(_pages(spark, root)).drop("html"))
    latest = (classified.where("error is null").groupBy("airport", "report_date")
              .agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id")))
    rows = reuse(R.report_rows(classified.join(latest, "page_id", "left_semi")).select(
        F.col("page_id").alias("source_seq"), "airport", F.year("report_date").alias("dataset_year"), F.col("airport").alias("stored_airport"),
        "report_date", "Hour", *AIRPORT_HOUR_MEASURES))
    cleaned = clean_airport_hours(rows)
    if out:
        base = out.rstrip("/")
        write_stage(cleaned.rows, f"{base}/airport_hours_cleaned")
        write_stage(cleaned.quarantine, f"{base}/airport_hours_quarantine")
        write_stage(R.failure_ledger(classified), f"{base}/report_failures", by=("airport",))
        write_stage(days_without_page(classified), f"{base}/report_coverage", by=("airport",))
        stored = StoredSources(spark, root, {"processed_hours": rows, "cleaned_hours": cleaned.rows})
        for audit in HOUR_AUDITS:
            write_stage(audit(spark, stored), f"{base}/{audit.__name__}")
    return cleaned.rows.select(F.col("source_seq").alias("page_id"), *BY, "report_date", "Hour", "DATE", *AIRPORT_HOUR_MEASURES)

"""Incremental extraction as files arrive: monthly flight files and fetched report pages.

Both jobs are Structured Streaming file sources feeding ``foreachBatch``. Each micro-batch
is written to a folder named by its batch id with overwrite, so a batch replayed after a
failure replaces its own earlier attempt instead of appending twice; the checkpoint
folder records which files each batch took, so a restart resumes after the last committed
batch and no file is read twice. Readers take the union of the batch folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.plans.preparation import extract_study_flights
from contrail.schemas import REQUIRED_FLIGHT_COLUMNS
from contrail.sources import report_pages as R


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id:012d}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All committed batches of an incremental sink as one table (the batch id is a column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def run_file_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
                    handle: Callable[[DataFrame, int], None], files_per_batch: int = 1,
                    available_now: bool = True, file_format: str = "parquet"):
    """Stream the files arriving in ``source`` through ``handle(batch, batch_id)``.

    Files are taken oldest first, ``files_per_batch`` at a time. With ``available_now`` the
    query processes what has arrived and stops; otherwise it keeps running.
    """
    stream = (spark.readStream.schema(schema).format(file_format)
              .option("maxFilesPerTrigger", files_per_batch).option("latestFirst", False).load(source))
    stream = stream.withColumn("__file", F.col("_metadata.file_path"))
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def flight_file_columns(spark: SparkSession, files: Sequence[str], file_format: str = "parquet") -> dict[str, list[str]]:
    """Columns each file carries, read from the file footer or header only.

    ``files`` are named as Spark's file metadata names them, with special characters escaped.
    """
    return {f: spark.read.format(file_format).option("header", True).load(unquote(f)).columns for f in files}


def stream_flight_extracts(spark: SparkSession, source: str, study_runs: DataFrame, sink: str, rejected: str,
                           checkpoint: str, schema: T.StructType, available_now: bool = True,
                           file_format: str = "parquet", files_per_batch: int = 100):
    """Cut study airport-year extracts from monthly flight files as they arrive.

    Up to ``files_per_batch`` files that wait are extracted side by side.

    Every new file's columns are checked first: a file lacking ``Year``, ``Origin`` or
    ``Dest`` is recorded under ``rejected`` and contributes no rows. The rows of accepted
    files are extracted exactly as the batch extract does and appended once per batch.
    """
    study = study_runs.select("airport", "dataset_year").cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = [r["__file"] for r in batch.select("__file").distinct().collect()]
        columns = flight_file_columns(spark, files, file_format)
        bad = sorted(f for f, cols in columns.items() if any(c not in cols for c in REQUIRED_FLIGHT_COLUMNS))
        if bad:
            spark.createDataFrame([(f, batch_id) for f in bad], "file string, batch_id long").write.mode(
                "overwrite").parquet(f"{rejected.rstrip('/')}/batch={batch_id:012d}")
        good = batch.where(~F.col("__file").isin(bad)) if bad else batch
        _write_batch(extract_study_flights(good.drop("__file"), study), sink, batch_id)

    return run_file_stream(spark, source, schema, checkpoint, handle, files_per_batch=files_per_batch,
                           available_now=available_now, file_format=file_format)


def stream_report_pages(spark: SparkSession, source: str, sink: str, ledger: str, checkpoint: str,
                        schema: T.StructType, files_per_batch: int = 1, available_now: bool = True):
    """Extract hourly report rows from fetched pages as they arrive; failed pages go to the ledger.

    Each batch is classified once and both outputs are written under the same batch id,
    so a replayed batch rewrites both and no page's rows or ledger entry appear twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = R.classify_pages(batch.drop("__file")).cache()
        _write_batch(R.report_rows(classified), sink, batch_id)
        _write_batch(R.failure_ledger(classified), ledger, batch_id)
        classified.unpersist()

    return run_file_stream(spark, source, schema, checkpoint, handle, files_per_batch=files_per_batch,
                           available_now=available_now)

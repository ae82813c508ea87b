import os
import tempfile

from pyspark.sql import functions as F

from contrail.plans.preparation import extract_study_flights
from contrail.streaming import incremental as S

SCHEMA = "source_seq long, source_file string, Year int, Origin string, Dest string, FlightDate string"


def test_flight_stream_resumes_without_loss_or_repeats_and_rejects_bad_files(spark):
    work = tempfile.mkdtemp(prefix="run-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    study = spark.createDataFrame([("AAA", 2024), ("BBB", 2024)], "airport string, dataset_year int")
    files = {
        "m1": [(1, "m1", 2024, "AAA", "BBB", "2024-01-01"), (2, "m1", 2024, "CCC", "DDD", "2024-01-02"),
               (3, "m1", 2023, "AAA", "CCC", "2023-12-31")],
        "m2": [(4, "m2", 2024, "BBB", "CCC", "2024-02-01"), (5, "m2", 2024, " aaa", "CCC", "2024-02-02"),
               (6, "m2", 2024, "BBB", "CCC", "2024-02-01")],
        "m3": [(7, "m3", 2024, "AAA", "CCC", "2024-03-01")],
    }
    frames = {k: spark.createDataFrame(v, SCHEMA) for k, v in files.items()}
    frames["m3"] = frames["m3"].drop("Dest")

    def arrive(name):
        frames[name].coalesce(1).write.parquet(os.path.join(inbox, name))

    schema = spark.createDataFrame([], SCHEMA).schema
    sink, rejected, ckpt = (os.path.join(work, n) for n in ("sink", "rejected", "ckpt"))
    source = os.path.join(inbox, "*")
    arrive("m1")
    S.stream_flight_extracts(spark, source, study, sink, rejected, ckpt, schema)
    S.stream_flight_extracts(spark, source, study, sink, rejected, ckpt, schema)
    arrive("m2")
    arrive("m3")
    S.stream_flight_extracts(spark, source, study, sink, rejected, ckpt, schema)
    got = sorted((r["source_seq"], r["airport"]) for r in S.read_batches(spark, sink).collect())
    accepted = frames["m1"].unionByName(frames["m2"])
    expected = sorted((r["source_seq"], r["airport"]) for r in extract_study_flights(accepted, study).collect())
    assert got == expected == [(1, "AAA"), (1, "BBB"), (4, "BBB"), (6, "BBB")]
    bad = [r["file"] for r in S.read_batches(spark, rejected).collect()]
    assert len(bad) == 1 and "m3" in bad[0]
    assert S.read_batches(spark, sink).where(F.col("source_seq") == 7).count() == 0


def test_waiting_files_are_extracted_side_by_side_whatever_their_names(spark):
    work = tempfile.mkdtemp(prefix="run-")
    study = spark.createDataFrame([("AAA", 2024)], "airport string, dataset_year int")
    rows = spark.createDataFrame([(i, f"{i}/m 1", 2024, "AAA", "BBB", "2024-01-01") for i in range(3)], SCHEMA)
    rows.withColumn("month", F.col("source_file")).write.partitionBy("month").parquet(f"{work}/inbox")
    S.stream_flight_extracts(spark, f"{work}/inbox/month=*", study, f"{work}/sink", f"{work}/rejected", f"{work}/ckpt", rows.schema)
    found = S.read_batches(spark, f"{work}/sink").select("batch", "source_seq").collect()
    assert sorted(r["source_seq"] for r in found) == [0, 1, 2] and len({r["batch"] for r in found}) == 1

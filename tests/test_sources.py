import gzip
import os
import tempfile

import pytest
from pyspark.sql import types as T
from contrail.sources.tables import scan_csv, scan_monthly_csv

HEADER = "Year,Origin,Dest,CRSDepTime\n"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_monthly_csv_drop_unions_subfolders_strips_bom_and_ignores_top_level(spark):
    root = tempfile.mkdtemp(prefix="run-")
    write(os.path.join(root, "2024_01", "a.csv"), "﻿" + HEADER + "2024,AAA,BBB,0530\n2024,CCC,AAA,NA\n")
    write(os.path.join(root, "2024_02", "b.csv"), HEADER + "2024,BBB,AAA,2400\n")
    write(os.path.join(root, "stray.csv"), HEADER + "1999,ZZZ,ZZZ,0000\n")
    df = scan_monthly_csv(spark, root)
    rows = sorted((r["Year"], r["Origin"], r["CRSDepTime"], os.path.basename(r["source_file"])) for r in df.collect())
    assert rows == [("2024", "AAA", "0530", "a.csv"), ("2024", "BBB", "2400", "b.csv"), ("2024", "CCC", None, "a.csv")]


def test_monthly_csv_drop_rejects_mismatched_or_incomplete_headers(spark):
    root = tempfile.mkdtemp(prefix="run-")
    write(os.path.join(root, "m1", "a.csv"), HEADER + "2024,AAA,BBB,0530\n")
    write(os.path.join(root, "m2", "b.csv"), "Year,Dest,Origin,CRSDepTime\n2024,AAA,BBB,0530\n")
    with pytest.raises(ValueError):
        scan_monthly_csv(spark, root)
    other = tempfile.mkdtemp(prefix="run-")
    write(os.path.join(other, "m1", "a.csv"), "Year,Origin\n2024,AAA\n")
    with pytest.raises(KeyError):
        scan_monthly_csv(spark, other)


def test_typed_csv_scan_turns_bad_cells_into_nulls(spark):
    root = tempfile.mkdtemp(prefix="run-")
    write(os.path.join(root, "x.csv"), "a,b\n1,2.5\nbad,NaN\n")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DoubleType()),
                           T.StructField("c", T.StringType())])
    rows = [tuple(r) for r in scan_csv(spark, os.path.join(root, "x.csv"), schema).collect()]
    assert sorted(rows, key=str) == sorted([(1, 2.5, None), (None, None, None)], key=str)


def test_monthly_files_may_be_compressed(spark):
    root = tempfile.mkdtemp(prefix="run-")
    write(os.path.join(root, "m1", "a.csv"), HEADER + "2024,AAA,BBB,0530\n")
    os.makedirs(os.path.join(root, "m2"))
    with gzip.open(os.path.join(root, "m2", "b.csv.gz"), "wt", encoding="utf-8") as fh:
        fh.write(HEADER + "2024,BBB,AAA,2400\n")
    assert [r["Origin"] for r in scan_monthly_csv(spark, root).orderBy("source_seq").collect()] == ["AAA", "BBB"]

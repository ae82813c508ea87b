"""Held-out accuracy and odd rows of the language classifier."""

import os

from pyspark.sql import functions as F

from contrail.llm import language


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    judged = language.document_languages(spark, root).where("held_out").join(known, "doc_id")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).head()[0] > 0.95


def test_odd_rows(spark):
    texts = ["the cat and the hat", "le chat et le chapeau"] * 5 + [None, "", "12 34 !!", "é" * 100_000]
    docs = spark.createDataFrame([(i, t, ["en", "fr"][i % 2] if i < 10 else None, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, score int")
    rows = {r["doc_id"]: r for r in language.identify(docs, F.col("doc_id") >= 8).collect()}
    assert [rows[i]["lang_pred"] for i in (8, 9, 10, 11, 12)] == ["en", "fr", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in rows.values()) and len(rows) == len(texts)
    nothing = language.identify(docs.where("lang is null"), F.lit(False)).collect()
    assert {r["lang_pred"] for r in nothing} == {"und"}
    assert language.identify(docs.limit(0), F.lit(False)).count() == 0

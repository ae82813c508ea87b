"""Secrets in texts: known forms, and strings that a character model finds more random than worded."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import bound

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z0-9_-]{5,}+"

TRAINING_ROWS = 2000
# Mean log-likelihood ratio of a pair of characters from which a string counts as random.
MARGIN = 0.5
# Matches of a text are summed and compared in blocks of so many.
BLOCK = 128


def _blocks(values: Column) -> Column:
    """The array cut into arrays of ``BLOCK`` entries; the last may be empty."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int")), lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)))


def located(text: Column, pattern: str, kind: str) -> Column:
    """(start, kind, end, value) of every match, in code points, from the lengths of matches and of what lies between.

    Lengths are summed by block first and within each block then, so no long array grows
    entry by entry, however many matches a text has.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)")

    def begins(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, m: total + m["gap"] + F.length(m["value"])))
        return F.aggregate(lengths, F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("begins")), lambda acc, length: F.struct(
            (acc["at"] + length).alias("at"), F.concat(acc["begins"], F.array(acc["at"])).alias("begins")), lambda acc: acc["begins"])

    def spans(block: Column, begin: Column) -> Column:
        return F.aggregate(block, F.struct(begin.alias("at"), empty.alias("spans")), lambda acc, m: F.struct(
            (acc["at"] + m["gap"] + F.length(m["value"])).alias("at"),
            F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + m["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                (acc["at"] + m["gap"] + F.length(m["value"])).alias("end"), m["value"].alias("value")))).alias("spans")), lambda acc: acc["spans"])

    def placed(matches: Column) -> Column:
        pairs = F.zip_with(matches, F.slice(F.split(text, pattern), 1, F.size(matches)),
                           lambda value, before: F.struct(value.alias("value"), F.length(before).alias("gap")))
        return bound(pairs, lambda all_pairs: bound(_blocks(all_pairs), lambda blocks: F.flatten(F.zip_with(blocks, begins(blocks), spans))))

    return bound(found, lambda matches: F.when(F.size(matches) > 0, placed(matches)).otherwise(empty))


def outside(strings: Column, base: Column) -> Column:
    """The strings that overlap no span of ``base``; both are in order of start.

    Each block of strings is compared only with the spans that reach into its stretch of the text.
    """
    def apart(block: Column) -> Column:
        first, last = F.get(block, F.lit(0))["start"], F.get(block, F.size(block) - 1)["end"]
        near = bound(F.struct(first.alias("first"), last.alias("last")), lambda s: F.filter(base, lambda b: (b["start"] < s["last"]) & (s["first"] < b["end"])))
        return bound(near, lambda spans: F.filter(block, lambda s: ~F.exists(spans, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))

    return F.flatten(F.transform(_blocks(strings), apart))


def _pairs(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: F.substring(value, i, F.lit(2)))


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> list[float]:
    """Log-likelihood ratio, random to ordinary, for every pair of characters in the order of ``CHARACTERS``.

    Two Markov models are counted on labelled strings: the words and identifiers of about
    ``rows`` texts, drawn by hash, are the ordinary ones, and digests of the same texts
    written as base64 and hexadecimal are the random ones. Without texts all ratios are 0.
    """
    total = docs.count()
    digest = F.sha2(F.col("text").cast("binary"), 256)
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.lit(1_000_003.0 * rows / max(total, 1))).where("text is not null")
    labelled = drawn.select(F.inline(F.concat(
        F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda v: F.struct(F.lit(False).alias("random"), v.alias("value"))),
        F.transform(F.array(F.base64(F.unhex(digest)), F.base64(F.unhex(F.sha2(digest.cast("binary"), 256))), digest),
                    lambda v: F.struct(F.lit(True).alias("random"), v.alias("value"))))))
    counts = {(r["random"], r["pair"]): r["count"] for r in labelled.select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
              .groupBy("random", "pair").count().collect()}
    table = []
    for a in CHARACTERS:
        rows_of = {kind: [counts.get((kind, a + b), 0) + 0.5 for b in CHARACTERS] for kind in (True, False)}
        table += [math.log(r / sum(rows_of[True])) - math.log(o / sum(rows_of[False])) for r, o in zip(rows_of[True], rows_of[False])]
    return table


def randomness(value: Column, table: list[float]) -> Column:
    """Mean log-likelihood ratio over the pairs of neighbouring characters."""
    ratios = F.split(F.lit(",".join(f"{x:.3f}" for x in table)), ",").cast("array<double>")
    known = F.lit(CHARACTERS)

    def ratio(pair: Column) -> Column:
        first, second = (F.call_function("instr", known, F.substring(pair, k, 1)) - 1 for k in (1, 2))
        return F.get(ratios, first * len(CHARACTERS) + second)

    return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + ratio(pair)) / (F.length(value) - 1)


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Counts, a digest of the known forms and all spans: one row per row of ``docs``.

    Spans are ordered by start. Strings without a letter, such as numbers and rulers, are not
    judged for randomness. A random string within a known form isn't listed again. A
    null or empty text has no spans; repeated rows are judged alike. Only doc_id and text
    are read.
    """
    table = train(docs.select("text"), rows)
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(located(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6)
    strings = F.filter(located(text, STRING, "random"), lambda s: s["value"].rlike("[A-Za-z]"))
    found = docs.select("doc_id", F.array_sort(F.concat(assigned, located(text, ACCESS, "access"), located(text, HEX, "hex"))).alias("base"), strings.alias("strings"))
    base = F.col("base")
    added = F.filter(outside(F.col("strings"), base), lambda s: randomness(s["value"], table) > MARGIN)
    counts = [F.size(F.filter(base, _is(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
                        _joined(F.array_sort(F.concat(base, added))).alias("spans"))


def _is(kind: int):
    return lambda span: span["kind"] == kind


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(spark.read.parquet(f"{root}/documents.parquet"))

"""Quality rules applied as a short-circuit cascade, cheapest rejection first."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import GAP, bound, words_of
from contrail.session import reuse

SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 3
SAMPLE_ROWS = 1000


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the text.

    Windows are compared by 64-bit hash. Sorting them brings equal ones together, so the
    cost is n log n for a text of any length.
    """
    starts = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    windows = F.transform(starts, lambda word, i: F.struct(
        F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)]).alias("hash"), i.alias("at")))

    def covered(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda w, i: F.coalesce(
            (w["hash"] == F.get(ordered, i - 1)["hash"]) | (w["hash"] == F.get(ordered, i + 1)["hash"]),
            w["hash"] == F.get(ordered, i - 1)["hash"], w["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False)))
        return F.aggregate(
            F.array_sort(F.transform(repeated, lambda w: w["at"])),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("total")),
            lambda acc, at: F.struct(at.alias("last"), (acc["total"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("total")),
            lambda acc: acc["total"])

    return bound(F.sort_array(windows), covered)


def duplicate_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, GAP, "")) > 0)
    return bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


# What the rules measure: name -> expression over the text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words).cast("long"),
    "word_chars": lambda text, words: F.length(F.regexp_replace(text, GAP, "")).cast("long"),
    "n_symbols": lambda text, words: F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long"),
    "n_dup_lines": lambda text, words: duplicate_lines(text),
    "n_repeat_words": lambda text, words: repeated_window_words(words),
}


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text; ``rejects`` gets a function from a measure's name to its column."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


TOO_SHORT = Rule("too_short", lambda m: m("n_words") < 50)
REPETITIVE = Rule("repetitive", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words"))
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda m: 10 * m("n_symbols") > 3 * m("n_words")),
    Rule("repeated_lines", lambda m: 10 * m("n_dup_lines") > m("n_words")),
    Rule("word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 20 * m("n_words"))),
)


def _measured(text: Column, words: Column) -> Callable[[str], Column]:
    return lambda name: MEASURES[name](text, words)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second, best first, as measured on a sample of the texts.

    Each rule runs alone over about ``sample_rows`` sampled texts, once to compile and once
    for the clock. The order decides only how soon a text is rejected, never whether.
    """
    total = docs.count()
    if not total:
        return list(rules)
    text = F.coalesce(F.col(text_col), F.lit(""))
    sample = reuse(docs.sample(min(1.0, sample_rows / total), seed=7).select(text.alias("text"), words_of(text).alias("words")))
    measure = _measured(F.col("text"), F.col("words"))

    def worth(rule: Rule) -> float:
        job = sample.agg(F.count_if(rule.rejects(measure)).alias("n"))
        job.head()
        began = time.perf_counter()
        rejected = job.head()["n"]
        return rejected / max(time.perf_counter() - began, 1e-6)

    return sorted(rules, key=worth, reverse=True)


def rejection(rules: list[Rule], measure: Callable[[str], Column]) -> Column:
    """The name of the first rule that rejects, null if none does; later rules aren't evaluated."""
    first, *rest = rules
    verdict = F.when(first.rejects(measure), first.name)
    for rule in rest:
        verdict = verdict.when(rule.rejects(measure), rule.name)
    return verdict


def filter_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The rows whose text no rule rejects, with their columns as they were.

    Null and empty texts have no words and are rejected as too short; repeated rows are
    judged alike; an empty table stays empty. Columns other than the text are never read,
    so their names don't matter.
    """
    ordered = order_rules(docs, rules, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.where(bound(words_of(text), lambda words: rejection(ordered, _measured(text, words))).isNull())


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every measure of every document and the verdict: one row per row of ``docs``.

    A null or empty text has zero everywhere and fails.
    """
    ordered = order_rules(docs, rules)
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = (docs.select("doc_id", text.alias("text"), words_of(text).alias("words"))
                .select("doc_id", *[f(F.col("text"), F.col("words")).alias(name) for name, f in MEASURES.items()]))
    base = TOO_SHORT.rejects(F.col) | REPETITIVE.rejects(F.col)
    return measured.select("*", base.alias("base_failed"), (~base & rejection(ordered, F.col).isNull()).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    return quality_report(spark.read.parquet(f"{root}/documents.parquet"))

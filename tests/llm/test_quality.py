"""Quality measures against a plain restatement, on made-up texts with odd rows."""

import re
from collections import Counter

from contrail.llm import quality

WORD = r"[^\x20\x09-\x0D]+"
TEXTS = [None, "", " \n\t ", "one", "a b c a b c", "x " * 300, "line one\nline one\n\n\nline two\nline one",
         "Ünï 𝒳 word joined #*$%&|<> end\x0bnext\r\n", " ".join(f"w{i % 40}" for i in range(400)),
         " ".join(f"word{i}" for i in range(120)), " ".join(f"word{i}" for i in range(120)),
         "\n".join(f"row {i} of a table that goes on" for i in range(3000))]


def expected(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, words string")


def test_measures_equal_a_direct_count(spark):
    rows = {r["doc_id"]: r for r in quality.quality_report(documents(spark, TEXTS)).collect()}
    assert {i: tuple(r)[1:6] for i, r in rows.items()} == {i: expected(t) for i, t in enumerate(TEXTS)}
    for r in rows.values():
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_filter_keeps_clean_rows_whole_whatever_the_rule_order(spark):
    docs = documents(spark, TEXTS)
    kept = quality.filter_quality(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [9, 10]
    backwards = quality.filter_quality(docs, tuple(reversed(quality.RULES)))
    assert sorted(r["doc_id"] for r in backwards.collect()) == [9, 10]


def test_empty_table_gives_an_empty_result(spark):
    docs = documents(spark, TEXTS).limit(0)
    assert quality.filter_quality(docs).count() == 0
    assert quality.quality_report(docs).count() == 0


def test_cascade_has_no_python_in_its_plan(spark):
    plan = quality.filter_quality(documents(spark, TEXTS))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan

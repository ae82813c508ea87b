"""Benchmark passages found whole, slightly changed and not at all; all texts are made up."""

import random
import re
from collections import Counter

import pytest

from contrail.llm import contamination

WORDS = [f"{a}{b}" for a in ("ba", "co", "di", "fu", "ge", "hi") for b in ("l", "mer", "nis", "por", "rat", "sun", "tov", "wex")]


def test_copies_and_near_copies_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(11)
    items = {i: [rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(rng.randint(14, 60))] for i in range(60)}
    filler = lambda n: [rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n)]
    docs, expected = [], set()
    for i, words in items.items():
        changed = words[:-1] + ["changed"] if i % 2 else words
        docs.append((i, " ".join(filler(rng.randrange(80)) + changed + filler(rng.randrange(80))).upper()))
        expected.add((i, i))
        docs.append((100 + i, " ".join(filler(200) + words[:len(words) // 3])))
    docs += [(900, None), (901, ""), (902, "short"), (None, " ".join(items[3]))]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(3, " ".join(items[3])), (70, None), (71, "two words"), (None, "")],
                                  "item_id long, text string")
    found = contamination.find_passages(frame, bench)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected | {(None, 3)}
    kept = contamination.drop_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {100 + i for i in items} | {900, 901, 902}
    assert contamination.find_passages(frame.union(frame), bench).count() == 2 * found.count()
    assert contamination.find_passages(frame, bench.limit(0)).count() == 0
    assert contamination.find_passages(frame.limit(0), bench).count() == 0


def test_clean_texts_stay_beside_a_contaminated_one_with_the_same_id(spark):
    item = " ".join(f"item{i}" for i in range(20))
    docs = spark.createDataFrame([(i, t) for i in (None, 5) for t in (f"{item} {i}", f"a clean text {i}")], "doc_id long, text string")
    kept = contamination.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {(None, "a clean text None"), (5, "a clean text 5")}


def test_near_copies_at_the_least_similarity_are_found_but_for_one_in_hundreds(spark):
    rng = random.Random(3)
    items = [[f"w{rng.randrange(10**6)}" for _ in range(49)] for _ in range(400)]
    docs = spark.createDataFrame([(i, " ".join([*w[:24], "changed", *w[25:]])) for i, w in enumerate(items)], "doc_id long, text string")
    found = contamination.find_passages(docs, spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).collect()
    assert all(r["doc_id"] == r["item_id"] for r in found) and len(found) >= 399


def plain_passages(text, item, weighted):
    """Every window compared, then the best ones that don't overlap."""
    words, wanted = (re.findall(r"[^\W_]+", t.lower()) for t in (text, item))
    runs = lambda w: [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    found = []
    for start in range(len(words) - len(wanted) + 1):
        a, b = Counter(runs(words[start:start + len(wanted)])), Counter(runs(wanted))
        if not weighted:
            a, b = Counter(set(a)), Counter(set(b))
        similarity = (a & b).total() / (a | b).total()
        if similarity >= 0.8:
            found.append((-similarity, start))
    kept = []
    for similarity, start in sorted(found):
        if all(abs(start - other) >= len(wanted) for _, other in kept):
            kept.append((similarity, start))
    return {(start, round(-similarity, 9)) for similarity, start in kept}


@pytest.mark.parametrize("compare", [contamination.weighted_similarity, contamination.distinct_similarity])
def test_passages_equal_a_comparison_of_all_windows(spark, compare):
    rng = random.Random(4)
    word = lambda: rng.choice(WORDS) + str(rng.randrange(30))
    items = {i: [word() for _ in range(rng.randint(20, 100))] for i in range(50)}
    items[50] = (items[0][:8] * 9)[:60]  # a repetitive item
    docs = {}
    for i, words in items.items():
        half, at = len(words) // 2, rng.randrange(len(words))
        forms = [words, words[half:] + words[:half], words[:at] + ["inserted"] + words[at:], words[:at] + words[at + 1:] + [word()], words[1:] + words[:1]]
        parts = [w for form in forms for w in [word() for _ in range(rng.randrange(30))] + form]
        docs[i] = ", ".join(parts).title() + "!"
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    got = {}
    for r in contamination.find_passages(frame, bench, compare=compare).collect():
        got.setdefault((r["doc_id"], r["item_id"]), set()).add((r["start"], round(r["similarity"], 9)))
    expected = {(d, i): p for d, t in docs.items() for i, w in items.items() if (d == i or d in (0, 50) and i in (0, 50))
                and (p := plain_passages(t, " ".join(w), compare is contamination.weighted_similarity))}
    assert len(expected) >= 51 and sum(got.get(k) == p for k, p in expected.items()) >= 0.99 * len(expected)
    assert set(got) <= set(expected)

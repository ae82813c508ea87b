"""Removal of repeated passages against brute force, on made-up texts."""

import hashlib
import random

import pytest

from contrail.llm import repeated_passages


def expected(docs):
    seen, out = set(), {}
    for i, text in sorted(docs.items()):
        words = (text or "").encode().split()
        gone = set()
        for s in range(len(words) - 19):
            passage = tuple(words[s:s + 20])
            if passage in seen:
                gone |= set(range(s, s + 20))
            seen.add(passage)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def made_up_documents():
    rng = random.Random(4)
    words = lambda n: [rng.choice("the of and a in to is".split()) if rng.random() < 0.5 else f"w{rng.randrange(500)}" for _ in range(n)]
    shared = [words(n) for n in (19, 20, 21, 60, 300)]
    docs = {i: " ".join(sum([words(rng.randrange(60)) + (rng.choice(shared) if rng.random() < 0.7 else []) for _ in range(3)], [])) for i in range(120)}
    docs |= {200: None, 201: "", 202: "x " * 500, 203: "x y z " * 100, 204: docs[3], 205: docs[3], 206: " \n".join(shared[4]), 207: "é\x85ü " * 30}
    return docs


@pytest.mark.parametrize("tree_suffixes", [200_000, 40])
def test_removal_equals_brute_force(spark, tree_suffixes):
    docs = made_up_documents()
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, id int")
    rows = repeated_passages.remove_repeats(frame, tree_suffixes).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected(docs)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(30)))
    frame = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in repeated_passages.remove_repeats(frame).collect()) == [0, 30, 30]
    assert repeated_passages.remove_repeats(frame.limit(0)).count() == 0


@pytest.mark.parametrize("tree_suffixes", [200_000, 5])
def test_equal_rows_keep_their_words(spark, tree_suffixes):
    text = " ".join(map(str, range(30)))
    frame = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r["n_removed"] for r in repeated_passages.remove_repeats(frame, tree_suffixes).collect()] == [0, 0]


@pytest.mark.parametrize("tree_suffixes", [200_000, 5])
@pytest.mark.parametrize("doc_id", [None, 7])
def test_different_texts_that_share_an_id_are_documents_of_their_own(spark, doc_id, tree_suffixes):
    shared, own = [" ".join(f"{c}{i}" for i in range(25)) for c in "ab"]
    frame = spark.createDataFrame([(doc_id, shared), (doc_id, f"{own} {shared}")], "doc_id long, text string")
    found = {r["n_words"]: r for r in repeated_passages.remove_repeats(frame, tree_suffixes).collect()}
    assert sorted(r["n_removed"] for r in found.values()) == [0, 25]
    kept = own if found[50]["n_removed"] else ""
    assert hashlib.sha256(kept.encode()).hexdigest() in {r["kept_sha256"] for r in found.values()}

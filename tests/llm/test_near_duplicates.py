"""Fingerprints, tree search and components against brute force."""

import random
import re

import numpy as np
import xxhash

from contrail.llm import graph
from contrail.llm import near_duplicates as nd


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_of_odd_texts():
    for text in (None, "", " \n", "One", "One two", "Ärger ÄRGER é\x85x", "a b c a b c a b c", "w x y " * 4000):
        assert nd.fingerprint(text) == plain_fingerprint(text)


def test_links_over_many_shards_connect_the_same_groups_as_all_pairs(spark):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(1500)]
    near = [s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for s in seeds[:600]]
    dense = [seeds[0] ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)]
    values = np.array(sorted({*seeds, *near, *dense}), np.uint64)
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 3)
    expected = nd.components(len(values), a, b)
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = nd.link_fingerprints(frame, shard_rows=200).collect()
    assert len(links) < 8 * len(values)
    at = {int(v): i for i, v in enumerate(values.view(np.int64))}
    found = nd.components(len(values), np.array([at[r["node"]] for r in links]), np.array([at[r["other"]] for r in links]))
    assert (found == expected).all()


def test_components_of_paths_hubs_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 202), (202, 200)] + [(7, 7)]
    found = graph.connected_components(spark.createDataFrame(links, "node long, other long")).collect()
    assert {r["node"]: r["root"] for r in found} == {**{i: 0 for i in range(1, 41)}, **{k: 100 for k in range(101, 160)}, 201: 200, 202: 200}


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "the same words in a row", "x"), (3, "The same words in a ROW", "y"), (3, "The same words in a ROW", "y"),
            (8, None, None), (9, "", "z"), (None, "quite another text altogether here", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [3, 8, None]
    assert nd.drop_near_duplicates(docs.limit(0)).count() == 0


def test_groups_without_an_id_or_with_a_shared_one_keep_a_row_each(spark):
    texts = [" ".join(f"{c}{i}" for i in range(30)) for c in "abcd"]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[3])]
    kept = nd.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])], key=str)

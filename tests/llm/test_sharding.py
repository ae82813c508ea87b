"""Even, gapless shards that keep equal texts together."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from contrail.llm import sharding


def shards_of(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.shard_documents(docs).collect()
    counts = Counter(r["shard"] for r in rows)
    slots = defaultdict(set)
    for r in rows:
        slots[r["shard"]].add(r["slot"])
    assert len(rows) == len(texts) and {r["doc_id"] for r in rows} == set(range(len(texts)))
    if texts:
        assert max(counts[k] for k in range(8)) - min(counts[k] for k in range(8)) <= 1
    assert all(s == set(range(counts[k])) for k, s in slots.items())
    return {r["doc_id"]: r["shard"] for r in rows}


def test_small_groups_stay_whole(spark):
    texts = [f"text {i}" for i in range(300)] + [f"group {i % 20}" for i in range(100)]
    shard = shards_of(spark, texts)
    assert all(len({shard[i] for i in range(300 + g, 400, 20)}) == 1 for g in range(20))


def test_a_group_larger_than_a_shard_is_spread_over_few(spark):
    shard = shards_of(spark, ["hot"] * 400 + [f"text {i}" for i in range(800)])
    assert len({shard[i] for i in range(400)}) <= 5


def test_pairs_stay_whole_where_every_text_occurs_twice(spark):
    shard = shards_of(spark, [f"text {i % 1000}" for i in range(2000)])
    assert sum(shard[i] != shard[i + 1000] for i in range(1000)) <= 8


@pytest.mark.parametrize("sizes", [[2, 3, 5], [10, 20, 30], range(2, 401, 2)])
def test_full_shards_split_hardly_any_group(spark, sizes):
    """Nearly every row has copies, so that shards are full of groups; one group a shard may be left over."""
    texts = [f"text {i}" for i, size in zip(range(20_000), cycle(sizes)) for _ in range(size)][:20_000]
    shard = shards_of(spark, texts)
    homes = defaultdict(set)
    for i, text in enumerate(texts):
        homes[text].add(shard[i])
    assert sum(len(h) > 1 for h in homes.values()) <= 8


def test_groups_are_placed_in_buckets_where_there_are_many(spark):
    cells = spark.createDataFrame([(g, p, 2, p) for g in range(400) for p in range(2)], "group long, piece int, rows long, shard int")
    rows = sharding.settle(cells, [850, 850], units=16).collect()
    homes = defaultdict(set)
    for r in rows:
        homes[r["group"]].add(r["shard"])
    assert len(rows) == 800 and all(len(h) == 1 for h in homes.values())
    assert max(Counter(r["shard"] for r in rows).values()) * 2 <= 850


def test_odd_tables(spark):
    shards_of(spark, [None, "", None, "x"])
    shards_of(spark, ["all the same"] * 50)
    shards_of(spark, [])

"""Near-duplicate documents: SimHash fingerprints linked through vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from contrail.llm.graph import connected_components
from contrail.session import reuse

SHINGLE = 3
DISTANCE = 3
SEED = 42
SHARD_ROWS = 50_000
# Trees are fitted on this many fingerprints, or on so many for each shard if that is more.
SAMPLE_ROWS = 8192
SAMPLE_ROWS_PER_SHARD = 32
LEAF = 256
# A pair within the distance differs by half of it at most in one half of the bits.
HALVES = (0xFFFFFFFF00000000, 0x00000000FFFFFFFF)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a whole text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = [0, *ends[:len(words) - shingle].tolist()]
    ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    hashes = np.array([xxh64_intdigest(line[b:e], SEED) for b, e in zip(begins, ends)], ">u8").view(np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i:i + 4096], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 4096))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""
    @F.arrow_udf(T.LongType())
    def found(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return found(text)


@dataclass
class Node:
    """A vantage point with the distance that parts the near side from the far side; a leaf is a shard's number."""

    point: np.uint64
    cut: int
    near: Node | int
    far: Node | int


def _apart(values: np.ndarray, point: np.uint64, mask: int) -> np.ndarray:
    return np.bitwise_count((values ^ point) & np.uint64(mask)).astype(np.int16)


def _split(values: np.ndarray, mask: int) -> tuple[np.uint64, int] | None:
    """The one of a few vantage points whose median distance parts the values most evenly."""
    best = None
    for point in values[np.linspace(0, len(values) - 1, 5).astype(int)]:
        apart = _apart(values, point, mask)
        cut = int(np.median(apart))
        cut -= bool((apart <= cut).all())
        share = abs((apart <= cut).mean() - 0.5)
        if share < 0.5 and (best is None or share < best[0]):
            best = share, point, cut
    return best and best[1:]


def grow(sample: np.ndarray, mask: int, depth: int, shard: int = 0) -> Node | int:
    """A tree of ``depth`` levels at most over the bits of ``mask``."""
    found = _split(sample, mask) if depth and len(sample) > 1 else None
    if not found:
        return shard
    point, cut = found
    near = _apart(sample, point, mask) <= cut
    return Node(point, cut, grow(sample[near], mask, depth - 1, 2 * shard + 1), grow(sample[~near], mask, depth - 1, 2 * shard + 2))


def route(tree: Node | int, values: np.ndarray, mask: int, radius: int, home: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, values, whether the shard is their home): every shard that the radius around a value can reach."""
    home = np.ones(len(values), bool) if home is None else home
    if not len(values):
        return
    if isinstance(tree, int):
        yield tree, values, home
        return
    apart = _apart(values, tree.point, mask)
    near, far = apart <= tree.cut + radius, apart > tree.cut - radius
    yield from route(tree.near, values[near], mask, radius, (home & (apart <= tree.cut))[near])
    yield from route(tree.far, values[far], mask, radius, (home & (apart > tree.cut))[far])


def components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node of the component of each of ``n`` nodes under the links a-b."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]
    return root


def _links(values: np.ndarray, rows: np.ndarray, own: np.ndarray, mask: int, distance: int, radius: int) -> Iterator[np.ndarray]:
    """Stars that connect what lies within ``distance``: pairs of one of ``own`` and one of ``rows``."""
    found = _split(values[own], mask) if len(own) > LEAF else None
    if found:
        point, cut = found
        far, home = _apart(values[rows], point, mask), _apart(values[own], point, mask)
        yield from _links(values, rows[far <= cut + radius], own[home <= cut], mask, distance, radius)
        yield from _links(values, rows[far > cut - radius], own[home > cut], mask, distance, radius)
        return
    for i in range(0, len(own), LEAF):
        part = own[i:i + LEAF]
        a, b = np.nonzero(np.bitwise_count(values[part][:, None] ^ values[rows][None, :]) <= distance)
        a, b = part[a], rows[b]
        nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
        root = components(len(nodes), ends[:len(a)], ends[len(a):])
        yield np.stack([nodes, nodes[root]])[:, root != np.arange(len(nodes))]


def link_fingerprints(distinct: DataFrame, distance: int = DISTANCE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (node, other) that connect all fingerprints within ``distance`` bits, directly or through others.

    ``distinct`` has one row per fingerprint (column fingerprint). Each half of the bits has
    a vantage-point tree, deep enough for shards of about ``shard_rows`` and fitted on a sample
    that grows with their number (a thousandth of the fingerprints in a large table). A fingerprint goes to its home shard and, as a visitor, to each shard
    that the search radius reaches, so no pair is missed. Within a shard the tree is
    continued, and stars are returned in place of all pairs.
    """
    total = distinct.count()
    depth = max(0, int(np.ceil(np.log2(max(total, 1) / shard_rows))))
    wanted = max(SAMPLE_ROWS, SAMPLE_ROWS_PER_SHARD * 2 ** depth) if depth else 0
    drawn = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(2 ** 31)) < F.lit(2.0 ** 31 * wanted / max(total, 1)))
    sample = np.sort(drawn.toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)) if depth else np.empty(0, np.uint64)
    trees = [grow(sample, mask, depth) for mask in HALVES]
    radius = distance // len(HALVES)

    def routed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for half, tree in enumerate(trees):
                for shard, some, home in route(tree, values, HALVES[half], radius):
                    yield pd.DataFrame({"half": half, "shard": shard, "fingerprint": some.view(np.int64), "home": home})

    def linked(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        values = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
        rows = np.arange(len(values))
        stars = [*_links(values, rows, rows[frame["home"].to_numpy(bool)], HALVES[key[0]], distance, radius)]
        a, b = np.concatenate(stars, axis=1) if stars else (rows[:0], rows[:0])
        root = components(len(values), a, b)
        return pd.DataFrame({"node": values.view(np.int64), "other": values[root].view(np.int64)})[root != rows]

    return (distinct.select("fingerprint").mapInPandas(routed, "half int, shard long, fingerprint long, home boolean")
            .groupBy("half", "shard").applyInPandas(linked, "node long, other long"))


def _rooted(prints: DataFrame, first: Column, distance: int) -> DataFrame:
    """Every fingerprint with its least ``first`` and the root of its component."""
    distinct = reuse(prints.groupBy("fingerprint").agg(F.min(first).alias("first")))
    roots = connected_components(link_fingerprints(distinct, distance))
    return distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint and component_id, one row per row of ``docs``.

    component_id is the least doc_id that chains of fingerprints within ``distance`` bits
    reach. Texts without words, null ones included, have fingerprint 0 and are linked like
    any other; a null doc_id never names a component unless it has no other. Copies meet in
    one fingerprint before anything is compared. Only doc_id and text are read.
    """
    prints = reuse(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")))
    rooted = _rooted(prints, F.col("doc_id"), distance)
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row of each near-duplicate group: that of the least doc_id, with its columns as they were.

    Rows are told apart by doc_id and text, so groups whose texts share a doc_id, or have
    none, keep a row each. A row without a doc_id stays only if its group has no other.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("kept_id"), F.xxhash64("text").alias("kept_hash"))
    prints = docs.select(row.alias("row"), fingerprints(F.col("text"), shingle).alias("fingerprint"))
    kept = _rooted(prints, F.col("row"), distance).groupBy("root").agg(F.min("first").alias("row")).select("row.*")
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

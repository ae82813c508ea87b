"""Benchmark passages in documents: SimHash windows of an item's size, indexed by Hamming blocks, then verified."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import bound
from contrail.session import reuse

SHINGLE = 5
SIMILARITY = 0.8
# At similarity 0.8 one pair of fingerprints in 40 differs by more than 15 bits, and one in 3,000 by more than 20.
RADIUS = 20
# Benchmarks with fewer shingles than this (some 40 MB) are sent to every executor.
BROADCAST_SHINGLES = 1_000_000


def shingle_hashes(words: Column) -> Column:
    """One 64-bit hash for each run of five words."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (SHINGLE - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, SHINGLE)]))


def simhash(hashes: Column) -> Column:
    """64 bits, each set if more than half of the hashes have it."""
    def bit(k: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, k).cast("int"))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda acc, k: acc.bitwiseOR(bit(k)))


def blocks(fingerprint: Column, radius: int = RADIUS) -> Column:
    """``radius`` + 1 blocks of bits: fingerprints within the radius share one of them at least."""
    width = 64 // (radius + 1)
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, i * width)
                              .bitwiseAND(F.lit((1 << width) - 1 if i < radius else -1)).alias("bits")) for i in range(radius + 1)])


def distinct_similarity(a: Column, b: Column) -> Column:
    """Shared shingles over all shingles, each counted once."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared shingles over all shingles, each as often as it occurs."""
    def times(hashes: Column, h: Column) -> Column:
        return F.size(F.filter(hashes, lambda x: x == h))

    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    all_once = (F.size(F.array_distinct(a)) == F.size(a)) & (F.size(F.array_distinct(b)) == F.size(b))
    return F.when(all_once, distinct_similarity(a, b)).otherwise(shared / (F.size(a) + F.size(b) - shared))


def letters_and_digits(text: Column) -> Column:
    """The words of a text in small letters: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{Nd}]+"), "")


def _possible_starts(places: Column, least: Column, size: Column, n_words: Column) -> Column:
    """Starts of the windows of ``n_words`` that hold ``least`` or more of the sorted places."""
    last = n_words - SHINGLE

    def around(i: Column) -> Column:
        first, end = F.get(places, i), F.get(places, i + least - 1)
        return F.when(end - first <= last, F.sequence(F.greatest(F.lit(0), end - last), F.least(first, size - n_words))).otherwise(F.array().cast("array<int>"))

    runs = F.when((F.size(places) >= least) & (size >= n_words), F.sequence(F.lit(0), F.size(places) - least))
    return F.array_distinct(F.flatten(F.transform(runs, around)))


def _apart(passages: Column) -> Column:
    """Passages taken in order, without those that overlap an earlier one."""
    none = F.filter(passages, lambda p: F.lit(False))
    return F.aggregate(passages, none, lambda kept, p: F.when(
        F.exists(kept, lambda k: F.abs(k["start"] - p["start"]) < p["n_words"]), kept).otherwise(F.concat(kept, F.array(p))))


def find_passages(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS,
                  compare: Callable[[Column, Column], Column] = weighted_similarity) -> DataFrame:
    """doc_id, item_id, start, n_words, distance and similarity of every passage that repeats an item.

    A window has as many words as the item. Similarity needs at least its share of the item's
    distinct shingles in the window, so windows with fewer shingles of the benchmark are left
    out; all others are fingerprinted, wherever the item's parts stand in them. Per document
    and item the most similar window counts, the first on a tie, then the best of those that
    don't overlap it, and so on. Case and punctuation are ignored. Items of fewer than five words
    match nothing, nor do null or empty texts; repeated rows count each; other columns are not read.
    """
    known = reuse(items.select("item_id", letters_and_digits(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE).distinct()
                  .select("item_id", F.size("words").alias("n_words"), shingle_hashes(F.col("words")).alias("item"))
                  .withColumn("item_print", simhash(F.col("item"))))
    least = known.groupBy("n_words").agg(F.ceil(F.lit(similarity) * F.min(F.size(F.array_distinct("item"))) - 1e-9).cast("int").alias("least"))
    runs = reuse(known.select("n_words", F.explode("item").alias("hash")).distinct().join(least, "n_words").groupBy("hash")
                 .agg(F.collect_list(F.struct("n_words", "least")).alias("lengths")))
    key = F.xxhash64("text").alias("key")
    texts = docs.select("doc_id", key, letters_and_digits(F.col("text")).alias("words"))
    shingles = texts.select("doc_id", "key", F.size("words").alias("size"), F.posexplode(shingle_hashes(F.col("words"))).alias("pos", "hash"))
    hits = (shingles.join(F.broadcast(runs) if runs.count() <= BROADCAST_SHINGLES else runs, "hash")
            .select("doc_id", "key", "size", "pos", F.inline("lengths")))
    starts = (hits.groupBy("doc_id", "key", "size", "n_words", "least").agg(F.array_sort(F.collect_set("pos")).alias("places"))
              .select("doc_id", "key", "n_words", _possible_starts(F.col("places"), F.col("least"), F.col("size"), F.col("n_words")).alias("starts"))
              .where(F.size("starts") > 0).groupBy("doc_id", "key").agg(F.collect_list(F.struct("n_words", "starts")).alias("lengths")))
    starts = reuse(starts).withColumnsRenamed({"doc_id": "id", "key": "text_key"})

    def cut(hashes: Column) -> Column:
        return F.flatten(F.transform("lengths", lambda n: F.transform(n["starts"], lambda s: F.struct(
            s.alias("start"), n["n_words"].alias("n_words"), F.slice(hashes, s + 1, n["n_words"] - (SHINGLE - 1)).alias("window")))))

    windows = (docs.select("doc_id", key, "text").join(starts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key")))
               .select("doc_id", "key", F.inline(bound(letters_and_digits(F.col("text")), lambda words: bound(shingle_hashes(words), cut)))).dropDuplicates(["doc_id", "key", "start", "n_words"]))
    printed = reuse(windows.withColumn("print", simhash(F.col("window"))))
    indexed = printed.select("*", F.inline(blocks(F.col("print"), radius)))
    # A pair may share many blocks; the lowest one stands for it.
    differing = F.col("print").bitwiseXOR(F.col("item_print"))
    first = F.array_position(F.transform(blocks(differing, radius), lambda b: b["bits"] == 0), True) == F.col("block") + 1
    near = (indexed.join(known.select("*", F.inline(blocks(F.col("item_print"), radius))), ["n_words", "block", "bits"])
            .withColumn("distance", F.bit_count(differing)).where((F.col("distance") <= radius) & first)
            .withColumn("similarity", compare(F.col("window"), F.col("item"))).where(F.col("similarity") >= similarity))
    ranked = F.array_sort(F.collect_set(F.struct((-F.col("similarity")).alias("rank"), "start", "n_words", "distance", "similarity")))
    found = near.groupBy("doc_id", "key", "item_id").agg(ranked.alias("passages")).select(
        F.col("doc_id").alias("id"), F.col("key").alias("text_key"), "item_id", F.inline(_apart(F.col("passages"))))
    return (docs.select("doc_id", key).join(reuse(found), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key")))
            .select("doc_id", "item_id", "start", "n_words", "distance", "similarity"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, with their columns as they were.

    Each text is judged by itself, under its hash, as documents may share a doc_id or have none.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = reuse(find_passages(texts, items).select(F.col("doc_id").alias("found_hash")).distinct())
    return docs.join(found, F.xxhash64(docs["text"]) == found["found_hash"], "left_anti")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of every document that repeat a benchmark item, shingles weighted by how often they occur."""
    return find_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))


def distinct_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """The same with every distinct shingle counted once."""
    return find_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"), compare=distinct_similarity)

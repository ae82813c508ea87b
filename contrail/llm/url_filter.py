"""URL rules looked up in cascades of Bloom filters that are exact over all keys of the corpus."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from contrail.session import reuse

BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")
BITS_PER_KEY = 10
HASHES = 5


def _bits(key: Column, level: int, size: int) -> Column:
    return F.array(*[F.pmod(F.xxhash64(F.concat(F.lit(f"{level}.{k} "), key)), F.lit(size)) for k in range(HASHES)])


class Cascade:
    """Bloom filters that in turn hold the listed keys and the other keys that the last one let through.

    The first filter that lacks a key decides: an even one says that it isn't listed, an odd
    one that it is. The filters take about ten bits per listed key, and the later ones
    shrink fast.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> Cascade:
        """From the listed keys and all keys that will be asked for (column key each)."""
        inside = listed.select("key").distinct()
        outside = universe.select("key").distinct().join(inside, "key", "left_anti")
        inside, outside, levels = reuse(inside), reuse(outside), []
        while count := inside.count():
            level, size = len(levels), -(-BITS_PER_KEY * count // 64) * 64
            words = (inside.select(F.explode(_bits(F.col("key"), level, size)).alias("bit"))
                     .groupBy(F.shiftright("bit", 6).alias("word"))
                     .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas())
            held = np.zeros(size // 64, np.int64)
            held[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
            levels.append(held.view(np.uint64))
            inside, outside = reuse(outside.where(cls([levels[-1]]).holds(F.col("key"), level))), inside
        return cls(levels)

    def _first_without(self, key: str, begin: int) -> int:
        for level, words in enumerate(self.levels, begin):
            for k in range(HASHES):
                value = xxh64_intdigest(f"{level}.{k} {key}".encode(), 42)
                bit = (value - (value >> 63 << 64)) % (64 * len(words))
                if not int(words[bit >> 6]) >> (bit & 63) & 1:
                    return level - begin
        return len(self.levels)

    def holds(self, key: Column, begin: int = 0) -> Column:
        """Whether each key is listed; ``begin`` is the number of the first level."""
        @F.arrow_udf(T.BooleanType())
        def held(keys: pa.Array) -> pa.Array:
            return pa.array([self._first_without(k, begin) % 2 == 1 for k in keys.to_pylist()], pa.bool_())

        return held(key)

    def longest(self, keys: Column) -> Column:
        """The longest listed key of each array, null if none is listed."""
        @F.arrow_udf(T.StringType())
        def found(lists: pa.Array) -> pa.Array:
            return pa.array([next((k for k in sorted(keys, key=lambda k: (-len(k), k)) if self._first_without(k, 0) % 2), None)
                             for keys in lists.to_pylist()], pa.string())

        return found(keys)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for a null url or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract(F.coalesce(url, F.lit("")), parts, k) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def keys_of(host: Column, path: Column, lengths: list[int]) -> Column:
    """What a rule would have to be to fit: the host or a parent domain, and a start of the path."""
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.array_compact(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]))
    return F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))


def judge_urls(pages: DataFrame, blocked: tuple[str, ...] = BLOCKED, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """page_id, host, path, rule and verdict, one row per row of ``pages``.

    Rules are written as host and path. One fits its host and all subdomains where the path
    starts with the rule's; the longest wins, and a url without a rule is allowed. The
    filters are built for all keys that the pages have, so the verdicts are exact, and the
    pages are judged without a join. Only page_id and url are read.
    """
    spark = pages.sparkSession
    lengths = sorted({len(rule) - rule.index("/") for rule in (*blocked, *allowed)})
    host, path = host_and_path(F.col("url"))
    keyed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("keys", keys_of(F.col("host"), F.col("path"), lengths))
    universe = reuse(keyed.select(F.explode("keys").alias("key")).distinct())
    block, allow = (Cascade.build(spark.createDataFrame([(r,) for r in rules], "key string"), universe) for rules in (blocked, allowed))
    found = keyed.select("page_id", "host", "path", block.longest(F.col("keys")).alias("blocks"), allow.longest(F.col("keys")).alias("allows"))
    blocks = F.length("blocks") > F.coalesce(F.length("allows"), F.lit(0))
    return found.select("page_id", "host", "path", F.when(blocks, F.col("blocks")).otherwise(F.col("allows")).alias("rule"),
                        F.when(blocks, "block").otherwise("allow").alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the url rules on every page."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))

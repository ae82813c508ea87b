"""Samples and set operations over any keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.schemas import BY
from contrail.session import reuse


def reproducible_sample(df: DataFrame, n: int, key: Sequence[str], by: Sequence[str] = BY, seed: int = 42,
                        spread: int = 1024) -> DataFrame:
    """Exactly ``min(n, rows)`` rows per group, chosen by a seeded hash of ``key``.

    The choice does not depend on partitioning. Two rounds of per-group limits (within
    ``spread`` hash slices, then per group) keep a hot group from reaching one task whole.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    order = [F.col("__h"), *[F.col(k) for k in key]]
    ranked = df.withColumn("__h", h).withColumn("__slice", F.pmod(F.col("__h"), F.lit(spread)))
    first = ranked.withColumn("__r", F.row_number().over(Window.partitionBy(*by, "__slice").orderBy(*order)))
    first = first.where(F.col("__r") <= n)
    final = first.withColumn("__r", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return final.where(F.col("__r") <= n).drop("__h", "__slice", "__r")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union-all aligned by column name; columns absent from a part become NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key combinations without NULLs."""
    return df.select(*keys).dropna().distinct()


def number_in_order(df: DataFrame, by: Sequence[str], order: str, name: str, range_width: int = 1 << 20) -> DataFrame:
    """Number the rows of each group from 1 by the whole number ``order``.

    Groups are cut into ranges of it and numbered within each; a small table of counts tells
    how many rows stand before a range, so that a large group spreads over many tasks. Both
    read the rows, which are therefore computed once and stored.
    """
    ranged = reuse(df).withColumn("__range", F.floor(F.col(order) / range_width))
    before = F.sum("count").over(Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = ranged.groupBy(*by, "__range").count().select(*by, "__range", F.coalesce(before, F.lit(0)).alias("__before"))
    own = F.row_number().over(Window.partitionBy(*by, "__range").orderBy(order))
    return ranged.join(offsets, [*by, "__range"]).withColumn(name, (own + F.col("__before")).cast("long")).drop("__range", "__before")

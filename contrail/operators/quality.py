"""Data-quality aggregates. Each one reports per group and leaves the data unchanged.

The pattern throughout is one wide aggregate pass (``count_if`` per rule or column),
then an ``inline`` of a literal array of structs that turns the wide row into one output
row per rule or column. That keeps every audit to a single scan with partial
aggregation, however many rules it checks.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.schemas import BY


def _safe(name: str) -> str:
    return "__" + "".join(ch if ch.isalnum() else "_" for ch in name) + f"_{zlib.crc32(name.encode()):08x}"


def long_counts(df: DataFrame, measures: Mapping[str, Mapping[str, Column]], label: str,
                by: Sequence[str] = BY) -> DataFrame:
    """One row per group and entry of ``measures``.

    ``measures`` maps an entry label (a rule, a column, a field) to its named aggregate
    columns; each entry becomes one output row with those names as columns.
    """
    aggs = []
    structs = []
    for entry, cols in measures.items():
        fields = [F.lit(entry).alias(label)]
        for name, agg in cols.items():
            alias = _safe(f"{entry}|{name}")
            aggs.append(agg.alias(alias))
            fields.append(F.col(alias).alias(name))
        structs.append(F.struct(*fields))
    wide = df.groupBy(*by).agg(*aggs)
    return wide.select(*by, F.inline(F.array(*structs)))


def missing_profile(df: DataFrame, columns: Sequence[str], by: Sequence[str] = BY) -> DataFrame:
    """Missing count and percent of rows per column, zero counts included."""
    aggs = [F.count("*").alias("__rows")] + [F.count_if(F.col(f"`{c}`").isNull()).alias(_safe(c)) for c in columns]
    wide = df.groupBy(*by).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(_safe(c)).cast("long").alias("missing_count"),
                              (100.0 * F.col(_safe(c)) / F.col("__rows")).alias("missing_percent")) for c in columns])
    return wide.select(*by, F.inline(rows))


def surplus_copies(df: DataFrame, columns: Sequence[str], by: Sequence[str] = BY) -> DataFrame:
    """``rows`` and ``surplus_rows`` per group: rows beyond the first of those equal in all ``columns``, NULLs equal.

    Rows are told apart by a hash first, and only those whose hash repeats are compared
    whole, so a row without a copy never travels. ``df`` is read twice.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*[F.col(f"`{c}`") for c in columns]))
    counts = hashed.groupBy(*by, "__hash").agg(F.count("*").alias("__n"))
    repeated = counts.where("__n > 1").select(*by, "__hash")
    whole = (hashed.join(repeated, [*by, "__hash"], "left_semi").groupBy(*by, *[F.col(f"`{c}`") for c in columns if c not in by])
             .agg((F.count("*") - 1).alias("__more")).groupBy(*by).agg(F.sum("__more").alias("surplus_rows")))
    return counts.groupBy(*by).agg(F.sum("__n").alias("rows")).join(whole, list(by), "left").fillna(0, ["surplus_rows"])


def _rows_with_shared_hash(df: DataFrame, key: Sequence[str], by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The number of rows (``__n``) per group and hash of ``key``, and the rows whose hash repeats: all that can share a key."""
    hashed = df.withColumn("__hash", F.xxhash64(*[F.col(f"`{c}`") for c in key]))
    hashes = hashed.groupBy(*by, "__hash").agg(F.count("*").alias("__n"))
    repeated = hashes.where("__n > 1").select(*by, "__hash")
    return hashes, hashed.join(repeated, [*by, "__hash"], "left_semi").select(*[f"`{c}`" for c in df.columns])


def duplicate_counts(df: DataFrame, columns: Sequence[str], key: Sequence[str], by: Sequence[str] = BY) -> DataFrame:
    """Rows, surplus whole-row copies over ``columns`` and rows whose ``key`` is shared, NULLs equal.

    ``key`` is part of ``columns``, so copies share a key: only rows whose key may repeat are compared.
    """
    hashes, shared = _rows_with_shared_hash(df, key, by)
    # Copies are combined first, and the few groups left tell how many rows share a key.
    wholes = shared.groupBy(*[F.col(f"`{c}`") for c in dict.fromkeys([*by, *columns])]).agg(F.count("*").alias("__n"))
    keys = wholes.groupBy(*by, *[F.col(f"`{c}`") for c in key if c not in by]).agg(F.sum("__n").alias("__n"), F.sum(F.col("__n") - 1).alias("__more"))
    repeats = keys.groupBy(*by).agg(F.sum("__more").alias("surplus_rows"), F.sum(F.when(F.col("__n") > 1, F.col("__n")).otherwise(0)).alias("key_shared_rows"))
    return (hashes.groupBy(*by).agg(F.sum("__n").alias("rows")).dropna(subset=list(by)).join(repeats, list(by), "left").fillna(0, ["surplus_rows", "key_shared_rows"])
            .select(*by, *[F.col(c).cast("long") for c in ("rows", "surplus_rows", "key_shared_rows")]))


def repeated_key_rows(df: DataFrame, key: Sequence[str], by: Sequence[str] = BY, name: str = "key_rows") -> DataFrame:
    """Every row whose key occurs more than once, with the size of its key group.

    Only rows whose key may repeat by its hash are grouped. Key groups are counted by a grouped
    aggregate and joined back, so no single window partition ever holds more than one key's rows.
    """
    cols = [*by, *key]
    df = _rows_with_shared_hash(df, key, by)[1]
    counts = (df.groupBy(*cols).agg(F.count("*").alias(name)).where(F.col(name) > 1)
              .select(*[F.col(c).alias(f"__k_{i}") for i, c in enumerate(cols)], name))
    cond = [F.col(c).eqNullSafe(F.col(f"__k_{i}")) for i, c in enumerate(cols)]
    joined = df.join(counts, cond, "inner")
    return joined.select(*df.columns, name)


def schema_check(df: DataFrame, expected: Sequence[str], ignored: Sequence[str] = ("source_seq", *BY),
                 by: Sequence[str] = BY) -> DataFrame:
    """Row count per group and the column differences against ``expected`` (names exact)."""
    present = [c for c in df.columns if c not in ignored]
    missing = sorted(set(expected) - set(present))
    unexpected = sorted(set(present) - set(expected))

    def arr(values):
        return F.array(*[F.lit(v) for v in values]).cast("array<string>")

    return df.groupBy(*by).agg(F.count("*").alias("row_count")).select(
        *by, "row_count", F.lit(len(present)).cast("int").alias("column_count"),
        arr(missing).alias("missing_columns"), arr(unexpected).alias("unexpected_columns"))

"""Grouped statistics: delay rates, exact quantiles, quantile bins, histograms, box
statistics, descriptive summaries and pairwise correlations.

All are partial-then-final aggregates keyed by ``by``. Exact quantiles use Spark's
``percentile`` aggregate, which interpolates linearly at ``h = (n - 1) * p``, mostly over one
count per distinct value (counts merge across tasks, so a hot group is combined map-side
rather than gathered). Scalars derived per group (edges, bounds) are
written first, so the planner knows their size: joined back on the group key, they are
sent to the rows, and the rows of a hot group stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schemas import BY, TARGETS
from contrail.session import reuse


def delay_pcts(targets: Sequence[str] = TARGETS) -> list[Column]:
    names = {"DepDel15": "dep_delay_pct", "ArrDel15": "arr_delay_pct"}
    return [(F.avg(F.col(t).cast("double")) * 100).alias(names.get(t, f"{t}_pct")) for t in targets]


def delay_rate_by(df: DataFrame, dims: Sequence[str | Column], by: Sequence[str] = BY, with_count: bool = False,
                  targets: Sequence[str] = TARGETS) -> DataFrame:
    """Percent delayed for each target per ``by`` and ``dims``; NULL dimension values excluded."""
    dim_cols = [F.col(d) if isinstance(d, str) else d for d in dims]
    filtered = df
    for d in dim_cols:
        filtered = filtered.where(d.isNotNull())
    aggs = ([F.count("*").alias("flights")] if with_count else []) + delay_pcts(targets)
    return filtered.groupBy(*by, *dim_cols).agg(*aggs)


def complete_categories(rates: DataFrame, groups: DataFrame, column: str, order: Sequence[str], order_name: str,
                        by: Sequence[str] = BY) -> DataFrame:
    """Every category of a fixed order for every group, with NULL rates where absent.

    The category list is a literal array exploded per group, so no join of the group list
    with a category table is needed.
    """
    cats = F.array(*[F.struct(F.lit(c).alias(column), F.lit(i).alias(order_name)) for i, c in enumerate(order, start=1)])
    spine = groups.select(*by).distinct().select(*by, F.inline(cats))
    return spine.join(rates, [*by, column], "left")


def percentiles(df: DataFrame, column: str, probs: Sequence[float], by: Sequence[str], name: str) -> DataFrame:
    """The exact percentiles of the non-NULL values of ``column`` per group, as one array.

    Rows are first reduced to the number of rows per distinct value, an aggregate that needs
    no sort however many groups there are.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(*by, F.col(column).cast("double").alias("__value")).agg(F.count("*").alias("__rows"))
    return counts.groupBy(*by).agg(F.percentile("__value", F.array(*[F.lit(float(p)) for p in probs]), F.col("__rows")).alias(name))


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], by: Sequence[str] = BY,
                    prefix: str = "q") -> DataFrame:
    """Linearly interpolated quantiles of the non-NULL values of ``column`` per group."""
    return percentiles(df, column, probs, by, "__q").select(
        *by, *[F.col("__q")[i].alias(f"{prefix}{i}") for i in range(len(probs))])


def trim_upper_tail(df: DataFrame, column: str, q: float, lower: float | None = None, by: Sequence[str] = BY,
                    bound_name: str = "upper_bound") -> DataFrame:
    """Rows whose value lies at or below the group's exact ``q`` quantile (and at or above
    ``lower``); NULLs and the upper tail are dropped, not capped."""
    bound = reuse(exact_quantiles(df, column, [q], by).withColumnRenamed("q0", bound_name))
    kept = df.join(bound, list(by), "inner").where(F.col(column) <= F.col(bound_name))
    if lower is not None:
        kept = kept.where(F.col(column) >= F.lit(lower))
    return kept


def equal_width_histogram(values: DataFrame, value: str, bins: int, by: Sequence[str],
                          range_by: Sequence[str] | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the kept minimum to maximum of each group.

    Bins are ``[lower, upper)`` with the last closed; a constant group spans ``a - 0.5`` to
    ``a + 0.5``. ``range_by`` (a prefix of ``by``) shares one range across sub-groups.
    Every bin 1..``bins`` of every group is returned, empty bins as 0.
    """
    range_keys = list(range_by if range_by is not None else by)
    clean = values.where(F.col(value).isNotNull())
    ranges = clean.groupBy(*range_keys).agg(F.min(value).alias("__a"), F.max(value).alias("__b"))
    ranges = ranges.select(
        *range_keys,
        F.when(F.col("__a") == F.col("__b"), F.col("__a") - 0.5).otherwise(F.col("__a")).alias("__lo"),
        F.when(F.col("__a") == F.col("__b"), F.col("__b") + 0.5).otherwise(F.col("__b")).alias("__hi"),
    )
    ranges = reuse(ranges)
    width = (F.col("__hi") - F.col("__lo")) / bins
    near = F.greatest(F.least(F.floor((F.col(value) - F.col("__lo")) / width).cast("int") + 1, F.lit(bins)), F.lit(1))

    def edge(k: Column) -> Column:
        return F.col("__lo") + k * (F.col("__hi") - F.col("__lo")) / bins

    # The quotient can round past an edge, so the value is compared with the edges that are returned.
    idx = (near + F.when((near < bins) & (F.col(value) >= edge(near)), 1).when((near > 1) & (F.col(value) < edge(near - 1)), -1).otherwise(0))
    counts = (clean.join(ranges, range_keys, "inner").withColumn("bin", idx)
              .groupBy(*by, "bin").agg(F.count("*").alias("count")))
    groups = clean.select(*by).distinct().join(ranges, range_keys, "inner")
    spine = groups.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    spine = spine.withColumns({
        "lower": F.col("__lo") + (F.col("bin") - 1) * (F.col("__hi") - F.col("__lo")) / bins,
        "upper": F.when(F.col("bin") == bins, F.col("__hi")).otherwise(
            F.col("__lo") + F.col("bin") * (F.col("__hi") - F.col("__lo")) / bins),
    })
    return (spine.join(counts, [*by, "bin"], "left")
            .select(*by, "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def quantile_edges(df: DataFrame, column: str, q: int = 5, by: Sequence[str] = BY, decimals: int = 9) -> DataFrame:
    """Exact quantile edges at ``0, 1/q, .., 1``, rounded and with repeated edges merged."""
    probs = [round(i / q, 12) for i in range(q + 1)]
    return percentiles(df, column, probs, by, "__e").select(
        *by, F.array_distinct(F.transform("__e", lambda e: F.round(e, decimals))).alias("edges"))


def quantile_bins(edges: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Every bin between the edges with its lower and upper one; a single edge is a bin of its own."""
    last = F.greatest(F.size("edges") - 1, F.lit(1))
    return edges.select(*by, "edges", F.explode(F.sequence(F.lit(1), last)).alias("bin")).select(
        *by, "bin", F.element_at("edges", F.col("bin")).alias("lower"),
        F.element_at("edges", F.least(F.col("bin") + 1, F.size("edges"))).alias("upper"))


def assign_quantile_bins(df: DataFrame, column: str, edges: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Bin number, lower and upper edge of each non-NULL value.

    Bin ``k`` holds ``edge[k-1] < v <= edge[k]``; the first bin also holds the minimum, so
    equal values always share a bin. The bin number is the count of inner edges below the
    value, computed from the group's small edge array without a range join.
    """
    values = df.where(F.col(column).isNotNull()).join(edges, list(by), "inner")
    n_edges = F.size("edges")
    inner = F.slice("edges", 2, F.greatest(n_edges - 2, F.lit(0)))
    below = F.size(F.filter(inner, lambda e: e < F.col(column).cast("double")))
    single = n_edges == 1
    bin_no = F.when(single, F.lit(1)).otherwise(below + 1)
    return values.withColumns({
        "bin": bin_no.cast("int"),
        "lower": F.when(single, F.element_at("edges", 1)).otherwise(F.element_at("edges", bin_no)),
        "upper": F.when(single, F.element_at("edges", 1)).otherwise(F.element_at("edges", bin_no + 1)),
    }).drop("edges")


def describe_numeric(long_df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min, exact percentiles and max per ``keys``.

    ``long_df`` holds one value per row (a melted table); all statistics are NULL when a
    group has no non-NULL value, and the deviation is NULL below two values.
    """
    v = F.col(value).cast("double")
    pct = F.percentile(v, F.array(*[F.lit(float(p)) for p in probs]))
    agg = long_df.groupBy(*keys).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"),
        F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"),
        F.min(v).alias("min"), pct.alias("__p"), F.max(v).alias("max"))
    return agg.select(*keys, "n", "mean", "std", "min", *[F.col("__p")[i].alias(n) for i, n in enumerate(names)], "max")


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var_name: str, value_name: str) -> DataFrame:
    """Wide to long, one row per id row and value column; NULL values are kept."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in values]).unpivot(
        list(ids), list(values), var_name, value_name)


def _pair_sums(values: np.ndarray) -> np.ndarray:
    """For every pair of columns, over the rows where both are known: rows, and sums of x, y, x², y² and xy."""
    known = (~np.isnan(values)).astype(float)
    x = np.nan_to_num(values)
    return np.stack([known.T @ known, x.T @ known, known.T @ x, (x * x).T @ known, known.T @ (x * x), x.T @ x], axis=-1)


PAIR_SUMS = ("pair_rows", "sx", "sy", "sxx", "syy", "sxy")


def pairwise_correlation(df: DataFrame, columns: Sequence[str], by: Sequence[str] = BY) -> DataFrame:
    """Pearson correlation for every ordered pair of ``columns``, over rows where both are non-NULL.

    Values are first centred on their group mean (one small aggregate, joined back by
    group), which keeps the sums below free of cancellation. Each task then multiplies whole
    batches of rows as matrices, with missing values masked out, and hands on one row of
    sums per group and pair, whatever the number of rows. The result is NULL when fewer than
    two rows have both values or either side is constant there; NaN counts as missing.
    """
    width, keys = len(columns), list(by)
    means = reuse(df.groupBy(*by).agg(*[F.avg(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(f"__m{i}") for i, c in enumerate(columns)]))
    centred = df.select(*by, *[F.col(c).cast("double").alias(f"__c{i}") for i, c in enumerate(columns)]).join(
        means, keys, "inner").select(*by, *[(F.col(f"__c{i}") - F.col(f"__m{i}")).alias(f"__v{i}") for i in range(width)])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        kinds = None
        for batch in batches:
            kinds = [batch.schema.field(k).type for k in keys]
            groups = pa.StructArray.from_arrays(batch.columns[:len(keys)], names=keys).to_pylist()
            codes = {g: i for i, g in enumerate(dict.fromkeys(tuple(g.values()) for g in groups))}
            code = np.fromiter((codes[tuple(g.values())] for g in groups), np.int64, len(groups))
            values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[len(keys):]])
            for group, i in codes.items():
                sums[group] = sums.get(group, 0) + _pair_sums(values[code == i])
        for group, found in sums.items():
            flat, place = found.reshape(-1, len(PAIR_SUMS)), np.arange(width * width)
            yield pa.record_batch({**{k: pa.array([v] * len(flat), t) for k, v, t in zip(keys, group, kinds)}, "a": pa.array(place // width, pa.int32()),
                                   "b": pa.array(place % width, pa.int32()), **{n: pa.array(flat[:, i]) for i, n in enumerate(PAIR_SUMS)}})

    schema = T.StructType([*(df.schema[k] for k in keys), *(T.StructField(n, T.IntegerType()) for n in ("a", "b")), *(T.StructField(n, T.DoubleType()) for n in PAIR_SUMS)])
    stats = centred.mapInArrow(summed, schema).groupBy(*by, "a", "b").agg(*[F.sum(n).alias(n) for n in PAIR_SUMS])
    n = F.col("pair_rows")
    cov = F.col("sxy") - F.try_divide(F.col("sx") * F.col("sy"), n)
    var_x, var_y = (F.col(f"s{v}{v}") - F.try_divide(F.col(f"s{v}") * F.col(f"s{v}"), n) for v in "xy")
    varies = (n >= 2) & (var_x > F.col("sxx") * 1e-12) & (var_y > F.col("syy") * 1e-12) & (var_x > 0) & (var_y > 0)
    ratio = F.when(F.col("a") == F.col("b"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(cov, F.sqrt(var_x * var_y)))))
    names = F.array(*map(F.lit, columns))
    return stats.select(*by, F.get(names, F.col("a")).alias("column_a"), F.get(names, F.col("b")).alias("column_b"),
                        n.cast("long").alias("pair_rows"), F.when(varies, ratio).alias("correlation"))


def box_stats(long_df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Quartiles and whiskers (furthest values within 1.5 IQR of the box) per ``keys``."""
    v = F.col(value).cast("double")
    q = long_df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("n"), F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("__q"))
    q = reuse(q).select(*keys, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
    joined = long_df.where(v.isNotNull()).join(q.select(*keys, "q1", "q3"), list(keys), "inner")
    iqr = F.col("q3") - F.col("q1")
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("q1") - 1.5 * iqr, v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("q3") + 1.5 * iqr, v)).alias("whisker_high"))
    return q.join(whiskers, list(keys), "inner")


def top_k_by_count(df: DataFrame, column: str, k: int, by: Sequence[str] = BY, rank_name: str = "volume_rank") -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``column`` per group, ties by value ascending.

    Counting is a partial aggregate; the rank filter runs as a per-group limit over the
    already-small count table.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(*by, column).agg(F.count("*").alias("flights"))
    w = Window.partitionBy(*by).orderBy(F.col("flights").desc(), F.col(column).asc())
    return counts.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)

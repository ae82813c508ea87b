"""Time-series operators: positional interpolation, the backward as-of join, the previous-hour
join, gap listing and order checks.

All of them are windows or joins partitioned by the series key (airport and year, plus a
day or hour where a series is long), so no step ever gathers a whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import age_minutes, midnight, previous_hour


def interpolate_linear(df: DataFrame, columns: Sequence[str], order: Sequence[str], by: Sequence[str],
                       bucket_width: int = 1 << 20) -> DataFrame:
    """Fill NULLs of ``columns`` linearly by row position within each ``by`` series.

    Position, not elapsed time, weights the neighbours. Leading and trailing gaps take the
    nearest known value, there is no gap limit, and an all-NULL series stays NULL. Known
    values are left exactly as they are.

    ``order`` is one numeric column (the source position). The series is cut into ranges
    of it, ``bucket_width`` wide, so that no window holds a whole series: within a range,
    two running frames (ascending and descending, each ending at the current row) carry the
    nearest known (position, value) pair from either side; a small per-range table holds
    each range's row count and its first and last known pairs, and running frames over
    that table carry known pairs across ranges and turn in-range row numbers into series
    positions. A hot series therefore spreads over many tasks and the result is exact.
    """
    (order_col,) = order
    rn, bucket = "__rn", "__bucket"
    keyed = df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(bucket_width)))
    keyed = keyed.withColumn(rn, F.row_number().over(Window.partitionBy(*by, bucket).orderBy(order_col)))

    def known(c):
        return F.when(F.col(c).isNotNull(), F.struct(F.col(rn).alias("p"), F.col(c).cast("double").alias("v")))

    summary = keyed.groupBy(*by, bucket).agg(
        F.count("*").alias("__n"),
        *[F.min(known(c)).alias(f"__first_{c}") for c in columns],
        *[F.max(known(c)).alias(f"__last_{c}") for c in columns])
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*by).orderBy(F.col(bucket).desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))

    def shifted(c, which):
        return F.when(F.col(f"__{which}_{c}").isNotNull(), F.struct(
            (F.col(f"__{which}_{c}.p") + F.col("__offset")).alias("p"), F.col(f"__{which}_{c}.v").alias("v")))

    summary = summary.withColumns({
        **{f"__gfirst_{c}": shifted(c, "first") for c in columns},
        **{f"__glast_{c}": shifted(c, "last") for c in columns}})
    summary = summary.select(
        *by, bucket, "__offset",
        *[F.last(f"__glast_{c}", ignorenulls=True).over(before).alias(f"__carry_prev_{c}") for c in columns],
        *[F.last(f"__gfirst_{c}", ignorenulls=True).over(after).alias(f"__carry_next_{c}") for c in columns])

    up = Window.partitionBy(*by, bucket).orderBy(F.col(rn).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*by, bucket).orderBy(F.col(rn).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = keyed.withColumns({f"__prev_{c}": F.last(known(c), ignorenulls=True).over(up) for c in columns})
    keyed = keyed.withColumns({f"__next_{c}": F.last(known(c), ignorenulls=True).over(down) for c in columns})
    joined = keyed.join(summary, [*by, bucket], "inner")
    pos = F.col(rn) + F.col("__offset")

    def local(c, which):
        return F.when(F.col(f"__{which}_{c}").isNotNull(), F.struct(
            (F.col(f"__{which}_{c}.p") + F.col("__offset")).alias("p"), F.col(f"__{which}_{c}.v").alias("v")))

    filled = {}
    for c in columns:
        prev = F.coalesce(local(c, "prev"), F.col(f"__carry_prev_{c}"))
        nxt = F.coalesce(local(c, "next"), F.col(f"__carry_next_{c}"))
        between = prev["v"] + (nxt["v"] - prev["v"]) * (pos - prev["p"]) / (nxt["p"] - prev["p"])
        filled[c] = F.coalesce(
            F.col(c).cast("double"),
            F.when(prev.isNull(), nxt["v"]).when(nxt.isNull(), prev["v"]).otherwise(between),
        )
    helpers = [rn, bucket, "__offset"] + [f"__{w}_{c}" for c in columns for w in ("prev", "next", "carry_prev", "carry_next")]
    return joined.withColumns(filled).drop(*helpers)


def forward_fill(df: DataFrame, columns: Sequence[str], order: Sequence[str], by: Sequence[str],
                 bucket: Column | None = None, bucket_width: int = 1 << 20) -> DataFrame:
    """Carry the last known value forward in ``order``; no later observation is used.

    Like ``interpolate_linear`` the series is cut into ranges, so no window holds a whole
    one: a running frame per range, and the last known value of earlier ranges from a small
    per-range table. ``bucket`` names the range of a row and must rise with ``order``; by
    default it is a range of ``bucket_width`` of the first order column, which is then a number.
    """
    bucket_col, at = "__bucket", F.struct(*order)
    keyed = df.withColumn(bucket_col, F.floor(F.col(order[0]) / F.lit(bucket_width)) if bucket is None else bucket)
    last_in = keyed.groupBy(*by, bucket_col).agg(*[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), at)).alias(f"__last_{c}") for c in columns])
    before = Window.partitionBy(*by).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in.select(*by, bucket_col, *[F.last(f"__last_{c}", ignorenulls=True).over(before).alias(f"__carry_{c}")
                                                for c in columns])
    w = Window.partitionBy(*by, bucket_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = keyed.withColumns({f"__own_{c}": F.last(F.col(c), ignorenulls=True).over(w) for c in columns})
    filled = filled.join(carried, [*by, bucket_col], "inner")
    filled = filled.withColumns({c: F.coalesce(F.col(f"__own_{c}"), F.col(f"__carry_{c}")) for c in columns})
    return filled.drop(bucket_col, *[f"__own_{c}" for c in columns], *[f"__carry_{c}" for c in columns])


def join_asof_backward(left: DataFrame, right: DataFrame, left_ts: str, right_ts: str, by: Sequence[str],
                       right_order: str, payload: Sequence[str], tolerance_minutes: float = 90.0,
                       left_previous_hour: str | None = None) -> DataFrame:
    """Attach to each left row the latest right row at or before it, within a tolerance.

    Exact matches and an age of exactly the tolerance qualify. On equal right timestamps
    the highest ``right_order`` wins. One output row per left row; right fields come from a
    single right row, never mixed.

    The right side becomes one row per report and hour that its ``[ts, ts + tolerance]`` span
    touches, with the time at which the next report of that hour takes over. Left rows find the
    only row in force through a hash join by series and hour, so they are neither sorted nor
    gathered, however long or hot a series is. An hour is named by the one before it:
    ``left_previous_hour`` is a left column that holds ``previous_hour(left_ts)``, and left rows
    that a join by this column has dealt out already stay where they are.
    """
    keys, hour, since, until, expiry = [f"__k_{k}" for k in by], "__hour", "__since", "__until", "__expiry"
    reach = F.timestamp_add("MINUTE", F.lit(int(tolerance_minutes) + 1), F.col(right_ts))
    hours = F.sequence(previous_hour(right_ts), previous_hour(reach), F.expr("INTERVAL 1 HOUR"))
    entry = F.struct(F.col(right_ts).alias(since), F.col(right_order).alias("__order"), *[F.col(c).alias(f"__p_{c}") for c in payload])
    series = (right.where(F.col(right_ts).isNotNull())
              .select(*[F.col(k).alias(key) for k, key in zip(by, keys)], entry.alias("entry"), F.explode(hours).alias(hour))
              .groupBy(*keys, hour).agg(F.sort_array(F.collect_list("entry")).alias("entries")))
    following = F.slice(F.col(f"entries.{since}"), 2, F.size("entries")).alias("following")
    # Of reports with the same time only the last one is ever in force.
    spans = (series.select(*keys, hour, F.explode(F.arrays_zip("entries", following)))
             .select(*keys, hour, "col.entries.*", F.col("col.following").alias(until))
             .where(F.col(until).isNull() | (F.col(since) < F.col(until)))
             .withColumn(expiry, F.col(since) + F.make_dt_interval(secs=F.lit(tolerance_minutes * 60))))
    same = [F.col(k) == F.col(key) for k, key in zip(by, keys)]
    wanted = F.col(left_previous_hour) if left_previous_hour else previous_hour(left_ts)
    time = F.col(left_ts)
    in_force = (time >= F.col(since)) & (F.col(until).isNull() | (time < F.col(until))) & (time <= F.col(expiry))
    joined = left.join(spans.hint("shuffle_hash"), [*same, wanted == F.col(hour), in_force], "left")
    return joined.select(*[f"`{c}`" for c in left.columns], *[F.col(f"__p_{c}").alias(c) for c in payload])


def missing_hours(df: DataFrame, ts: str, by: Sequence[str]) -> DataFrame:
    """Every whole hour between a series' first and last timestamp that has no row."""
    bounds = df.where(F.col(ts).isNotNull()).groupBy(*by).agg(F.min(ts).alias("__lo"), F.max(ts).alias("__hi"))
    spine = bounds.select(*by, F.explode(F.sequence("__lo", "__hi", F.expr("INTERVAL 1 HOUR"))).alias("missing_hour"))
    seen = df.where(F.col(ts).isNotNull()).select(*by, F.col(ts).alias("missing_hour")).distinct()
    return spine.join(seen, [*by, "missing_hour"], "left_anti")


def daily_counts(df: DataFrame, ts: str, by: Sequence[str]) -> DataFrame:
    """Rows per calendar day from the first to the last day of each series, empty days as 0."""
    dated = df.where(F.col(ts).isNotNull()).select(*by, F.to_date(ts).alias("day"))
    counts = dated.groupBy(*by, "day").agg(F.count("*").alias("flights"))
    spine = (dated.groupBy(*by).agg(F.min("day").alias("__lo"), F.max("day").alias("__hi"))
             .select(*by, F.explode(F.sequence("__lo", "__hi")).alias("day")))
    return (spine.join(counts, [*by, "day"], "left")
            .withColumn("flights", F.coalesce(F.col("flights"), F.lit(0)).cast("long")))


def rolling_mean(df: DataFrame, column: str, rows: int, order: Sequence[str], by: Sequence[str], name: str) -> DataFrame:
    """Trailing mean over the current and ``rows - 1`` preceding rows (fewer at the start)."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumn(name, F.avg(column).over(w))


def consecutive_gaps(df: DataFrame, ts: str, by: Sequence[str]) -> DataFrame:
    """Minutes between consecutive distinct timestamps of each series.

    Gaps inside a calendar day come from a window per (series, day); the gap that crosses
    into a day comes from a small per-day table of first and last timestamps, so no window
    holds a whole series.
    """
    distinct = df.where(F.col(ts).isNotNull()).select(*by, F.col(ts)).distinct().withColumn("__day", F.to_date(ts))
    w = Window.partitionBy(*by, "__day").orderBy(ts)
    inside = (distinct.withColumn("__next", F.lead(ts).over(w)).where(F.col("__next").isNotNull())
              .select(*by, age_minutes(F.col("__next"), F.col(ts)).alias("gap_minutes")))
    days = distinct.groupBy(*by, "__day").agg(F.min(ts).alias("__first"), F.max(ts).alias("__last"))
    crossing = (days.withColumn("__prev_last", F.lag("__last").over(Window.partitionBy(*by).orderBy("__day")))
                .where(F.col("__prev_last").isNotNull())
                .select(*by, age_minutes(F.col("__first"), F.col("__prev_last")).alias("gap_minutes")))
    return inside.unionByName(crossing)


def order_violations(df: DataFrame, keys: Sequence[Column], order: str, by: Sequence[str],
                     null_fails: bool, bucket_width: int = 1 << 20) -> DataFrame:
    """Per series: whether rows taken in ``order`` are non-decreasing by ``keys``.

    Keys compare as a struct with NULLs last; ``out_of_order_rows`` counts rows whose key is
    below the previous row's. ``null_fails`` makes any NULL key fail the whole series, as a
    time-only order check does.

    The series is cut into ranges of ``order`` (``bucket_width`` wide): each range is checked
    by a window of its own, and the pairs that straddle two ranges are checked on a small
    per-range table of first and last keys. A hot series therefore spreads over many tasks
    while the result stays exact.
    """
    nulls_last = F.struct(*[F.struct(k.isNull().alias("n"), k.alias("v")).alias(f"k{i}") for i, k in enumerate(keys)])
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | k.isNull()
    rows = df.select(*by, F.col(order).alias("__o"), nulls_last.alias("__k"), any_null.alias("__null"))
    rows = rows.withColumn("__b", F.floor(F.col("__o") / F.lit(bucket_width)))
    within = rows.withColumn("__prev", F.lag("__k").over(Window.partitionBy(*by, "__b").orderBy("__o")))
    inside = within.groupBy(*by).agg(
        F.count_if(F.col("__prev").isNotNull() & (F.col("__k") < F.col("__prev"))).alias("__inner"),
        F.max(F.col("__null").cast("int")).alias("__any_null"))
    edges = rows.groupBy(*by, "__b").agg(F.min_by("__k", "__o").alias("__first"), F.max_by("__k", "__o").alias("__last"))
    crossing = (edges.withColumn("__prev_last", F.lag("__last").over(Window.partitionBy(*by).orderBy("__b")))
                .groupBy(*by).agg(F.count_if(F.col("__prev_last").isNotNull()
                                             & (F.col("__first") < F.col("__prev_last"))).alias("__edge")))
    agg = inside.join(crossing, list(by), "left")
    bad = (F.col("__inner") + F.coalesce(F.col("__edge"), F.lit(0))).cast("long")
    in_order = bad == 0
    if null_fails:
        in_order = in_order & (F.col("__any_null") == 0)
    return agg.select(*by, in_order.alias("in_order"), bad.alias("out_of_order_rows"))


__all__ = [
    "interpolate_linear", "forward_fill", "join_asof_backward", "missing_hours",
    "daily_counts", "rolling_mean", "consecutive_gaps", "order_violations", "midnight",
]

"""Even shards that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from contrail.session import reuse

SHARDS = 8
# A group moves in pieces, so that one larger than a shard can fill several.
PIECES = 32
BUCKETS = 1024
BUCKET_ROWS = 50_000
# Groups, or buckets of them, that are placed in one step.
UNITS = 8192


def _order(*columns: str) -> Column:
    return F.xxhash64(*columns)


def numbered(rows: DataFrame, by: list[str], order: list[str], total: int) -> DataFrame:
    """A gapless ``number`` from 0 within each value of ``by``, counted in buckets that grow in number with the table."""
    bucketed = rows.withColumn("bucket", F.pmod(_order(*order), F.lit(1 + total // BUCKET_ROWS)))
    sizes = bucketed.groupBy(*by, "bucket").count()
    before = F.sum("count").over(W.partitionBy(*by).orderBy("bucket").rowsBetween(W.unboundedPreceding, -1))
    offsets = sizes.select(*by, "bucket", F.coalesce(before, F.lit(0)).alias("offset"))
    own = F.row_number().over(W.partitionBy(*by, "bucket").orderBy(*order))
    return bucketed.join(offsets, [*by, "bucket"]).withColumn("number", F.col("offset") + own - 1).drop("bucket", "offset")


def admit(wanted: list[tuple[int, int, int, int]], room: dict[int, int]) -> list[tuple[int, int, int]]:
    """The moves (shard, to, bucket) that leave no shard over its room, out of wishes with their number of rows.

    Arrivals may take the place of what leaves the shard in the same round.
    """
    moves, refused = defaultdict(list), []
    for shard, to, bucket, rows in wanted:
        moves[shard, to].append((rows, bucket))
        room[shard] += rows
        room[to] -= rows
    while over := [(room[to], -room[shard], shard, to) for (shard, to), some in moves.items() if some and room[to] < 0]:
        *_, shard, to = min(over)
        rows, bucket = moves[shard, to].pop()
        room[shard] -= rows
        room[to] += rows
        refused.append((rows, bucket, shard, to))
    for rows, bucket, shard, to in refused:
        if rows <= room[to]:
            moves[shard, to].append((rows, bucket))
            room[shard] += rows
            room[to] -= rows
    return [(shard, to, bucket) for (shard, to), some in moves.items() for _, bucket in some]


def propagate(cells: DataFrame, quota: list[int]) -> DataFrame:
    """Moves the pieces of each group (columns group, piece, rows, shard) to the shard that holds most of it.

    A round lets as many rows into a shard as leave it or find room under its ``quota``; the
    moves are admitted by bucket, so only a small table of sums is decided on in one place.
    Ties fall anew in each round, so that groups split over the same full shards can swap.
    A shard that no wanted piece fits into is closed, and what it holds of a split group may
    leave for the next best one. It ends when no wish is left.
    """
    spark = cells.sparkSession
    cells, closed = reuse(cells), set()
    for turn in count():
        load = {r["shard"]: r["load"] for r in cells.groupBy("shard").agg(F.sum("rows").alias("load")).collect()}
        room = {k: most - load.get(k, 0) for k, most in enumerate(quota)}
        weight = F.struct(F.sum("rows").alias("rows"), F.xxhash64("group", "shard", F.lit(turn)).alias("tie"))
        held = cells.groupBy("group", "shard").agg(weight.alias("weight"))
        is_open = F.col("shard").isin([k for k in room if k not in closed])
        best = held.groupBy("group").agg(F.max(F.when(is_open, F.struct("weight", "shard"))).alias("best"), F.sum("weight.rows").alias("all"))
        leaves = (F.col("best.weight") > F.col("weight")) | (~is_open & (F.col("all") <= min(quota)))
        wishes = reuse(cells.join(held, ["group", "shard"]).join(best, "group").where(leaves & (F.col("best.shard") != F.col("shard")))
                       .select("group", "piece", "rows", "shard", F.col("best.shard").alias("to"),
                               F.pmod(_order("group", "piece"), F.lit(BUCKETS)).alias("bucket")))
        wanted = sorted(map(tuple, wishes.groupBy("shard", "to", "bucket").agg(F.sum("rows").alias("rows")).collect()))
        if not wanted:
            return cells
        admitted = admit(wanted, room)
        closed |= {to for _, to, *_ in wanted} - {to for _, to, _ in admitted}
        if admitted:
            moves = wishes.join(spark.createDataFrame(admitted, "shard int, to int, bucket long"), ["shard", "to", "bucket"]).select("group", "piece", "to")
            cells = reuse(cells.join(moves, ["group", "piece"], "left")
                          .select("group", "piece", "rows", F.coalesce("to", "shard").alias("shard")))


def place(units: list[tuple[int, int]], room: dict[int, int]) -> list[tuple[int, int]]:
    """(unit, shard) for units (id, rows), largest first, each into the shard with most room; what doesn't fit is left out."""
    placed = []
    for unit, rows in sorted(units, key=lambda u: (-u[1], u[0])):
        shard = max(room, key=lambda k: (room[k], -k))
        if rows <= room[shard]:
            room[shard] -= rows
            placed.append((unit, shard))
    return placed


def settle(cells: DataFrame, quota: list[int], units: int = UNITS) -> DataFrame:
    """Brings groups that are still split together, whole, in the room that all other groups leave.

    While there are more such groups than ``units``, they are placed a bucket at a time, so that
    only that many sums are decided on in one place; the few of buckets that don't fit come
    again in the next round, in the end one by one.
    """
    spark = cells.sparkSession
    spread = cells.groupBy("group").agg(F.sum("rows").alias("rows"), F.min("shard").alias("low"), F.max("shard").alias("high"))
    split = reuse(spread.where("low < high").where(F.col("rows") <= max(quota)).select("group", "rows"))
    load = {r["shard"]: r["load"] for r in cells.join(split, "group", "left_anti").groupBy("shard").agg(F.sum("rows").alias("load")).collect()}
    room, homes, turn = {k: most - load.get(k, 0) for k, most in enumerate(quota)}, [], 0
    while left := split.count():
        unit = F.col("group") if left <= units else F.pmod(F.xxhash64("group", F.lit(turn)), F.lit(units))
        split = split.withColumn("unit", unit)
        placed = place([tuple(r) for r in split.groupBy("unit").agg(F.sum("rows")).collect()], room)
        if placed:
            chosen = spark.createDataFrame(placed, "unit long, home int")
            homes.append(reuse(split.join(chosen, "unit").select("group", "home")))
            split = reuse(split.join(chosen, "unit", "left_anti").select("group", "rows"))
        turn += 1
        if left <= units or not placed:
            break
    for home in homes:
        cells = cells.join(home, "group", "left").select("group", "piece", "rows", F.coalesce("home", "shard").alias("shard"))
    return reuse(cells)


def _pick(number: Column, bounds: list[int], values: list[int]) -> Column:
    """The value of the range between two bounds that a number lies in."""
    return F.element_at(F.array(*map(F.lit, values)), F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b <= number)))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot, one row per row of ``docs``.

    Shards differ by one row at most. Equal texts are linked and end in one shard unless
    they are too many for it; rows without a link fill what room is left. Null and empty
    texts are equal texts of size 1. Only doc_id and text are read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = reuse(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                             F.xxhash64(text).alias("group")).withColumn("piece", F.pmod(_order("doc_id", "size"), F.lit(PIECES))))
    total = rows.count()
    linked = rows.groupBy("group", "piece").agg(F.count("*").alias("rows"))
    groups = linked.groupBy("group").agg(F.sum("rows").alias("all")).where(F.col("all") > 1).select("group")
    start = F.pmod(F.col("piece"), F.lit(shards)).cast("int").alias("shard")
    quota = [total // shards + (k < total % shards) for k in range(shards)]
    cells = settle(propagate(linked.join(groups, "group").select("group", "piece", "rows", start), quota), quota)

    order = ["group", "doc_id", "size"]
    placed = rows.join(cells.select("group", "piece", "shard"), ["group", "piece"], "left").drop("piece")
    together = reuse(numbered(placed.where("shard is not null"), ["shard"], order, total))
    fits = F.col("number") < F.element_at(F.array(*map(F.lit, quota)), F.col("shard") + 1)
    load = {r["shard"]: r["count"] for r in together.where(fits).groupBy("shard").count().collect()}
    used = [load.get(k, 0) for k in range(shards)]
    begins = [0, *accumulate(q - u for q, u in zip(quota, used))][:shards]
    rest = placed.where("shard is null").drop("shard").unionByName(together.where(~fits).drop("shard", "number"))
    filling = numbered(rest.withColumn("all", F.lit(0)), ["all"], order, total).withColumn("shard", _pick(F.col("number"), begins, list(range(shards))))
    at = F.col("shard") + 1
    slot = F.col("number") - F.element_at(F.array(*map(F.lit, begins)), at) + F.element_at(F.array(*map(F.lit, used)), at)
    columns = ["doc_id", "size", "text_crc32", "shard"]
    return (together.where(fits).select(*columns, F.col("number").cast("long").alias("slot"))
            .unionByName(filling.select(*columns, slot.cast("long").alias("slot"))))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document; the shards' row counts are as equal as can be."""
    found = shard_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
                        F.lit(None).cast(T.IntegerType()).alias("grown_shard"))

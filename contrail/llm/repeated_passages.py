"""Word passages that occurred before, found in suffix trees over groups of suffixes that fit in memory."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh32_intdigest, xxh64_intdigest

from contrail.llm.batches import pieces
from contrail.session import reuse

LENGTH = 20
# Every passage of LENGTH words holds 16 runs of KEY words; the one with the least hash names its group.
KEY = 5
SPAN = LENGTH - KEY + 1
TREE_SUFFIXES = 200_000
FIRST_ID = -(1 << 63)
# What tells documents apart: different texts may share an id.
DOCUMENT = ["id", "text_hash"]

RUNS = T.ArrayType(T.StructType([T.StructField("key", T.LongType()), T.StructField("begin", T.IntegerType()), T.StructField("count", T.IntegerType())]))
SEGMENTS = T.ArrayType(T.StructType([T.StructField("key", T.LongType()), T.StructField("large", T.BooleanType()),
                                     T.StructField("begin", T.IntegerType()), T.StructField("words", T.BinaryType())]))
DIGEST = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType())])


def _power_sum(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` codes."""
    total = np.zeros(max(0, len(codes) - length + 1), np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k:len(total) + k]
    total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def _least_in_span(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least of each ``SPAN`` neighbours and its place, the first one if several are equal.

    The span doubles with each step, up to the last one, which may overlap.
    """
    least, place, span = grams, np.arange(len(grams)), 1
    while span < SPAN:
        step = min(span, SPAN - span)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        span += step
    return least, place


def _runs(texts: pa.Array) -> pa.Array:
    """For each text, the stretches of passages that have their least run of words in the same place."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = split.flatten().dictionary_encode()
    codes = np.array([xxh64_intdigest(w) for w in words.dictionary.to_numpy(zero_copy_only=False)], np.uint64)[words.indices.to_numpy(zero_copy_only=False)]
    bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
    least, place = _least_in_span(_power_sum(codes, KEY))
    n = len(least)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    whole = owner[:n] == owner[LENGTH - 1:LENGTH - 1 + n]
    starts = np.flatnonzero(whole)
    first = np.ones(len(starts), bool)
    first[1:] = (np.diff(starts) > 1) | (np.diff(place[starts]) != 0) | (np.diff(owner[starts]) != 0)
    begins = starts[first]
    counts = np.diff(np.append(np.flatnonzero(first), len(starts)))
    fields = [pa.array(least[begins].view(np.int64)), pa.array((begins - bounds[owner[begins]]).astype(np.int32)), pa.array(counts.astype(np.int32))]
    offsets = np.searchsorted(owner[begins], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["key", "begin", "count"]))


@F.arrow_udf(RUNS)
def runs_of(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("key", pa.int64()), ("begin", pa.int32()), ("count", pa.int32())]))
    return pa.concat_arrays([pa.array([], kind), *(_runs(part).cast(kind) for part in pieces(texts))])


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


@F.arrow_udf(SEGMENTS)
def segments_of(texts: pa.Array, picks: pa.Array) -> pa.Array:
    """The hashed words that the suffixes of each picked stretch begin with."""
    bounds = picks.offsets.to_numpy() - picks.offsets[0].as_py()
    key, large, begin, count = picks.flatten().flatten()
    begins = begin.to_numpy()
    ends = begins + count.to_numpy() + LENGTH - 1
    found = []
    for text, first, last in zip(texts, bounds, bounds[1:]):
        words = _words(text.as_py())
        needed = np.zeros(len(words) + 1, np.int64)
        np.add.at(needed, begins[first:last], 1)
        np.add.at(needed, ends[first:last], -1)
        at = np.flatnonzero(np.cumsum(needed[:-1]))
        codes = np.zeros(len(words), np.uint32)
        codes[at] = [xxh32_intdigest(words[i]) for i in at.tolist()]
        found += [codes[b:e].tobytes() for b, e in zip(begins[first:last].tolist(), ends[first:last].tolist())]
    rows = pa.StructArray.from_arrays([key, large, begin, pa.array(found, pa.binary())], ["key", "large", "begin", "words"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)


def repeats_in_tree(frame: pd.DataFrame) -> pd.DataFrame:
    """Which suffixes of a group begin with a passage that an earlier one begins with.

    The suffix tree is kept as the sorted suffixes with the number of words that neighbours
    share: neighbours that share ``LENGTH`` words lie below one deep node. Each row of the
    result has a bit for every suffix of a stretch.
    """
    frame = frame.sort_values([*DOCUMENT, "begin"], ignore_index=True)
    words = [np.frombuffer(w, np.uint32) for w in frame["words"]]
    counts = np.array([len(w) - LENGTH + 1 for w in words])
    begins = np.cumsum([0, *map(len, words)])[:-1]
    row = np.repeat(np.arange(len(words)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.concatenate(words)[(begins[row] + offset)[:, None] + np.arange(LENGTH)]
    order = np.argsort(suffixes.view(f"V{4 * LENGTH}").ravel(), kind="stable")
    shared = np.logical_and.accumulate(suffixes[order[1:]] == suffixes[order[:-1]], axis=1).sum(axis=1)
    later = order[1:][shared >= LENGTH]
    bits = np.zeros(len(words), np.int64)
    np.bitwise_or.at(bits, row[later], np.int64(1) << offset[later])
    return frame[[*DOCUMENT, "begin"]].assign(bits=bits)[bits != 0]


@F.arrow_udf(T.ArrayType(T.LongType()))
def passage_hashes(words: pa.Array) -> pa.Array:
    return pa.array([_power_sum(np.frombuffer(w.as_py(), np.uint32).astype(np.uint64), LENGTH).view(np.int64) for w in words], pa.list_(pa.int64()))


def _repeats_of_large_groups(segments: DataFrame) -> DataFrame:
    """The same bits for groups too large for a tree: their prefix is lengthened to the whole passage."""
    passages = segments.select(*DOCUMENT, "begin", F.posexplode(passage_hashes("words")).alias("offset", "passage"))
    place = F.struct(*DOCUMENT, (F.col("begin") + F.col("offset")).alias("start"))
    earliest = passages.groupBy("passage").agg(F.min(place).alias("earliest"))
    return (passages.join(earliest, "passage").where(place != F.col("earliest"))
            .groupBy(*DOCUMENT, "begin").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("offset"))).alias("bits")))


@F.arrow_udf(DIGEST)
def kept_words(texts: pa.Array, marks: pa.Array) -> pa.Array:
    """Number of words, number removed and a digest of what is kept."""
    sizes = pc.fill_null(pc.list_value_length(marks), 0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    begins, bits = (field.to_numpy() for field in marks.flatten().flatten())
    out = []
    for text, first, last in zip(texts, bounds, bounds[1:]):
        words = kept = _words(text.as_py())
        if first < last:
            stretch, offset = np.nonzero(bits[first:last, None] >> np.arange(SPAN) & 1)
            starts = begins[first:last][stretch] + offset
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + LENGTH, -1)
            kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept_sha256": sha256(b" ".join(kept)).hexdigest()})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))


def find_repeats(docs: DataFrame, tree_suffixes: int = TREE_SUFFIXES) -> DataFrame:
    """id, text_hash and marks: for each text with repeated passages, where they start (columns id, text_hash, text).

    A suffix's group is a short run of words within its first ``LENGTH`` ones, chosen so
    that neighbouring suffixes and all copies of a passage agree on it; thus the text of
    neighbours travels once. Groups that occur once have no repeats and go no further.
    The others are gathered in trees of bounded size, but for those with more than
    ``tree_suffixes`` suffixes, which are told apart by their whole first ``LENGTH`` words.
    Rows with the same id and text are one document, whose suffixes enter a group once.
    """
    runs = reuse(docs.select(*DOCUMENT, F.inline(runs_of("text"))))
    groups = runs.groupBy("key").agg(F.count("*").alias("n"), F.sum("count").alias("suffixes")).where("n > 1")
    picked = runs.join(groups.select("key", (F.col("suffixes") > tree_suffixes).alias("large")), "key")
    picks = picked.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("key", "large", "begin", "count")).alias("picks"))
    segments = reuse(docs.dropDuplicates(DOCUMENT).join(picks, DOCUMENT).select(*DOCUMENT, F.inline(segments_of("text", "picks"))))
    small = segments.where("not large")
    total = small.agg(F.sum(F.octet_length("words") / 4 - (LENGTH - 1))).head()[0] or 0
    trees = small.groupBy(F.pmod("key", F.lit(int(total // tree_suffixes) + 1)).alias("tree"))
    marks = trees.applyInPandas(repeats_in_tree, "id long, text_hash long, begin int, bits long").unionByName(_repeats_of_large_groups(segments.where("large")))
    return marks.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("begin", "bits")).alias("marks"))


def remove_repeats(docs: DataFrame, tree_suffixes: int = TREE_SUFFIXES) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256, one row per row of ``docs``.

    A word is removed if it lies in a passage of ``LENGTH`` words that starts earlier too, in
    a document with a smaller id or before in the same one. Shorter, empty and null texts
    lose nothing. Rows with the same doc_id and text count as one document and lose the
    same words. Different texts with the same doc_id are documents of their own, in the
    order of their hashes; those without a doc_id come first. Only doc_id and text are read.
    """
    known = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("id"), F.xxhash64("text").alias("text_hash"))
    marks = find_repeats(known.select(*DOCUMENT, "text"), tree_suffixes)
    return known.join(marks, DOCUMENT, "left").select("doc_id", kept_words("text", "marks").alias("found")).select("doc_id", "found.*")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that occurred before."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))

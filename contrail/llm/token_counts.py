"""Token counts of whole texts, with huge texts encoded in overlapping chunks by many tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.vocabulary import BYTE_VOCABULARY, ByteVocabulary, byte_vocabulary, read_vocabulary
from contrail.session import reuse

CHUNK = 32_768
OVERLAP = 1_024
WIDEN = 8
# No rule of the vocabulary looks further than this: the longest special token, plus a contraction.
REACH = 16
# Places where a word ends whatever comes before it: behind letters, behind digits, and
# between signs and white space or digits. (Signs may join the letters behind them.)
WORD_END = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\s\p{L}\p{N}])(?=[\s\p{N}])")

CUTS = T.ArrayType(T.IntegerType())
ENCODED = T.StructType([T.StructField("n", T.LongType()), *(T.StructField(f, CUTS) for f in ("head_at", "head_before", "tail_at", "tail_before"))])


def stable_boundaries(shared: str) -> np.ndarray:
    """Byte offsets in a stretch shared by two chunks at which both must end a word.

    Places within reach of either end are left out: a special token or a word might be cut
    there in one of the chunks.
    """
    at = np.array([m.start() for m in WORD_END.finditer(shared)], np.int64)
    at = at[(at >= REACH) & (at <= len(shared) - REACH)]
    codes = np.frombuffer(shared.encode("utf-32-le"), np.uint32)
    width = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
    return np.concatenate([[0], np.cumsum(width)])[at]


def _cuts(ends: np.ndarray, shared: str, begin: int) -> tuple[list[int], list[int]]:
    """The stable boundaries at which a token ends, and the number of tokens before each."""
    at = stable_boundaries(shared)
    token = np.searchsorted(ends, at + begin)
    hit = ends[np.minimum(token, len(ends) - 1)] == at + begin
    return at[hit].tolist(), (token[hit] + 1).tolist()


def encode_chunk(vocabulary: ByteVocabulary, text: str, overlap: int) -> dict:
    """Tokens of a chunk, and where it can be joined to its neighbours."""
    ends = np.cumsum(vocabulary.sizes[vocabulary.encode(text)])
    head, tail = _cuts(ends, text[:overlap], 0), _cuts(ends, text[-overlap:], ends[-1] - len(text[-overlap:].encode()))
    return dict(zip(ENCODED.names, (len(ends), *head, *tail)))


def _chunks(text: Column, chunk: int, overlap: int) -> Column:
    """Stretches of ``chunk`` characters, each sharing ``overlap`` with the next."""
    @F.arrow_udf(T.ArrayType(T.StringType()))
    def cut(texts: pa.Array) -> pa.Array:
        step = chunk - overlap
        return pa.array([[t[i:i + chunk] for i in range(0, max(len(t) - overlap, 1), step)] for t in texts.to_pylist()], pa.list_(pa.string()))

    return cut(text)


def _spliced_counts(texts: DataFrame, definition: bytes, chunk: int, overlap: int) -> DataFrame:
    """(key, n_tokens) per distinct text; null where two chunks share no stable boundary.

    Chunks are dealt out one by one, so that the tasks share the work of a huge text, and
    copies of a text are encoded once.
    """
    @F.arrow_udf(ENCODED)
    def encoded(chunks: pa.Array) -> pa.Array:
        vocabulary = byte_vocabulary(definition, True)
        kind = pa.struct([("n", pa.int64()), *((f, pa.list_(pa.int32())) for f in ENCODED.names[1:])])
        return pa.array([encode_chunk(vocabulary, c.as_py(), overlap) for c in chunks], kind)

    cut = texts.select("key", F.posexplode(_chunks(F.col("text"), chunk, overlap)).alias("place", "chunk"))
    found = cut.groupBy("key", "place").agg(F.first("chunk").alias("chunk")).select("key", "place", encoded("chunk").alias("e"))
    in_order = Window.partitionBy("key").orderBy("place")
    pairs = found.select("key", "e", F.lead("e").over(in_order).alias("next"))
    at = F.array_min(F.array_intersect("e.tail_at", "next.head_at"))

    def before(cuts: str, counts: str) -> Column:
        return F.get(F.col(counts), F.array_position(F.col(cuts), at).cast("int") - 1)

    # The tokens up to the shared boundary come from this chunk, those behind it from the next.
    own = F.when(F.col("next").isNull(), F.col("e.n")).otherwise(before("e.tail_at", "e.tail_before") - before("next.head_at", "next.head_before"))
    return pairs.select("key", own.alias("own")).groupBy("key").agg(F.when(F.count("own") == F.count("*"), F.sum("own")).alias("n_tokens"))


def _long_counts(texts: DataFrame, definition: bytes, chunk: int, overlap: int) -> DataFrame:
    """(key, n_tokens) of every distinct text, with chunks and overlaps widened until all texts fit together."""
    counted = []
    while True:
        found = reuse(_spliced_counts(texts, definition, chunk, overlap))
        counted.append(found.where("n_tokens is not null"))
        failed = found.where("n_tokens is null")
        if failed.isEmpty():
            break
        texts = texts.join(failed, "key", "left_semi")
        chunk, overlap = WIDEN * chunk, WIDEN * overlap
    every = counted[0]
    for more in counted[1:]:
        every = every.unionByName(more)
    return every


def count_tokens(docs: DataFrame, definition: bytes, limit: int = 512, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens, and whether they exceed ``limit``.

    Texts of up to ``chunk`` characters are encoded whole. Longer ones are cut into chunks
    that overlap; neighbours are joined at a boundary that both must have, and where there
    is none (one endless word, say) chunk and overlap grow until there is or one chunk holds
    the text. Null and empty texts have no tokens, repeated rows count each, an empty table
    stays empty, and other columns are not read. ``definition`` is a ``tokenizers`` file.
    """
    if chunk < 4 * overlap or overlap < 4 * REACH:
        raise ValueError(f"chunks must hold 4 overlaps, and overlaps {4 * REACH} characters")

    @F.arrow_udf(T.LongType())
    def whole(texts: pa.Array) -> pa.Array:
        vocabulary = byte_vocabulary(definition, True)
        return pa.array([len(vocabulary.encode(t.as_py())) for t in texts], pa.int64())

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > chunk
    size = F.octet_length("text").cast("long").alias("n_bytes")
    short = texts.where(~is_long).select("doc_id", size, whole("text").alias("n_tokens"))
    key = F.sha2(F.col("text").cast("binary"), 256).alias("key")
    counts = _long_counts(texts.where(is_long).select(key, "text"), definition, chunk, overlap)
    long = texts.where(is_long).select("doc_id", size, key).join(counts, "key").select("doc_id", "n_bytes", "n_tokens")
    return short.unionByName(long).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 512 tokens."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), read_vocabulary(BYTE_VOCABULARY))

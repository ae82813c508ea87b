"""Byte-pair encoding through a table of distinct words, and decoding through a table of pieces."""

from __future__ import annotations

import os
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from contrail.llm.batches import pieces

TABLE_WORDS = 800_000
GROUP = 200
VOCABULARY = "word_bpe_49k.json"


def _load(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTable:
    """The ids of every distinct word seen; it starts anew beyond ``limit`` words.

    New words are encoded many at a time with a special token behind each, which no merge
    crosses, so that one array of ids holds them all.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = TABLE_WORDS):
        self.tokenizer, self.limit = tokenizer, limit
        self.mark_id, self.mark = next((i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special)
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.sizes, self.ids = np.empty(0, np.int64), np.empty(0, np.int32)

    def _add(self, words: list[str]) -> None:
        marked = [w for w in words if self.mark in w]
        plain = [w for w in words if self.mark not in w] if marked else words
        groups = (plain[i:i + GROUP] for i in range(0, len(plain), GROUP))
        encoded = self.tokenizer.encode_batch_fast([self.mark.join([*g, ""]) for g in groups], add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.int32), *(np.array(e.ids, np.int32) for e in encoded)])
        ends = np.flatnonzero(ids == self.mark_id)
        alone = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in marked]
        self.rows.update(zip(chain(plain, marked), range(len(self.rows), len(self.rows) + len(words))))
        self.sizes = np.concatenate([self.sizes, np.diff(ends, prepend=-1) - 1, np.array([len(a) for a in alone], np.int64)])
        self.ids = np.concatenate([self.ids, ids[ids != self.mark_id], np.array([*chain(*alone)], np.int32)])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text: its words' ids in the order of the words."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.rows) > self.limit:
            self._clear()
        self._add([w for w in distinct if w not in self.rows])
        row = np.fromiter(map(self.rows.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy(zero_copy_only=False)]
        begins, taken = (np.cumsum(self.sizes) - self.sizes)[row], self.sizes[row]
        ends = np.concatenate([[0], np.cumsum(taken)])
        ids = self.ids[np.repeat(begins - ends[:-1], taken) + np.arange(ends[-1])]
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        return pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), pa.array(ids, pa.int32()))


@cache
def _word_table(definition: str) -> WordTable:
    """One table for all tasks that a Python worker runs."""
    return WordTable(_load(definition))


@cache
def _piece_table(definition: str) -> pa.Array:
    tokenizer = _load(definition)
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())


def _join_by_id(table: pa.Array, ids: pa.ListArray) -> pa.Array:
    """Each list of ids as one string: the table's strings for them with a blank between."""
    bounds = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), table.take(ids.flatten())), " ")


def encode(text: Column, definition: str) -> Column:
    """The ids of each text as an array; none for a null or empty text.

    White space separates words for this kind of tokenizer and leaves no id, so the ids of
    a text are those of its words put together. Each task splits its texts, encodes every
    distinct word once and takes the ids back by position. ``definition`` is the content
    of a ``tokenizers`` file.
    """
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(_word_table(definition).encode, pieces(texts))])

    return ids(text)


def decode(ids: Column, definition: str) -> Column:
    """The text that the ids stand for: their pieces, looked up by id, with a blank between."""
    @F.arrow_udf(T.StringType())
    def texts(batch: pa.Array) -> pa.Array:
        table = _piece_table(definition)
        return pa.concat_arrays([pa.array([], pa.string()), *(_join_by_id(table, batch.slice(i, GROUP)) for i in range(0, len(batch), GROUP))])

    return texts(ids)


def digests(text: Column, definition: str) -> Column:
    """n_tokens, and SHA-256 of the ids and of the decoded text, for each text.

    The same as ``encode`` and ``decode``, without handing the ids to Spark in between.
    """
    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    @F.arrow_udf(T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
                               T.StructField("decoded_sha256", T.StringType())]))
    def digested(texts: pa.Array) -> pa.Array:
        table = _piece_table(definition)
        numbers = pa.array(map(str, range(len(table))), pa.string())
        out = [pa.array([], kind)]
        for part in pieces(texts):
            ids = _word_table(definition).encode(part)
            hashes = [pa.array([sha256(s.as_buffer()).hexdigest() for s in _join_by_id(t, ids)], pa.string()) for t in (numbers, table)]
            out.append(pa.StructArray.from_arrays([pc.list_value_length(ids).cast(pa.int64()), *hashes], fields=list(kind)))
        return pa.concat_arrays(out)

    return digested(text)


def read_definition(path: str | None = None) -> str:
    """A tokenizer file; without a path the 49k word vocabulary in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, ids, and the text that the ids decode to.

    Repeated rows are encoded alike and an empty table stays empty; other columns are not read.
    """
    encoded = docs.select("doc_id", encode(F.col("text"), definition).alias("ids"))
    return encoded.select("doc_id", "ids", decode(F.col("ids"), definition).alias("decoded"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", digests(F.col("text"), read_definition()).alias("found")).select("doc_id", "found.*")

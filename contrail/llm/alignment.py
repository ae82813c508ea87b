"""Alignment of two tokenizers: which tokens of one stand for the same bytes as which of the other.

Texts are cut before white space that follows a word and begins with a blank or a new line. Both tokenizers end a token there
whatever surrounds it, so a text's alignment is that of its words put together, and each
worker aligns a distinct word once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import pieces
from contrail.llm.pair_index import PairIndex
from contrail.llm.vocabulary import BYTE_VOCABULARY, byte_vocabulary, read_vocabulary
from contrail.session import reuse

PIECE_VOCABULARY = "piece_bpe_32k.model"
BLOCK_BYTES = 8_000_000
# Words encoded at a time; longer strings leave the processor's caches.
WORDS = 200
# Pairs whose counts a task holds at a time: 20 bytes each.
TABLE_PAIRS = 8_000_000
# Words whose alignment a worker keeps: some 300 bytes each.
TABLE_WORDS = 600_000
BLANK = "▁"
# White space of Unicode, as the vocabularies' own patterns take it.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACES = frozenset(re.findall(f"[{SPACE}]", "".join(map(chr, range(0x3001)))))


class PieceVocabulary:
    """A ``sentencepiece`` model with the number of bytes of every piece."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        texts = [self.model.id_to_piece(i).replace(BLANK, " ") for i in range(self.model.get_piece_size())]
        plain = [t for i, t in enumerate(texts) if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        if any(re.search(r"[!-~][\x20\n]|[A-Za-z][\x00-@\[-`{-\x7F]", t) for t in plain):
            raise ValueError("pieces that go on behind a word's end can't be aligned word by word")
        self.pieces = [bytes([int(t[3:5], 16)]) if self.model.is_byte(i) else t.encode() for i, t in enumerate(texts)]
        self.sizes = np.array([len(p) for p in self.pieces], np.int64)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text that begins with a blank, which the model itself puts before every text."""
        return np.array(self.model.encode(text[1:], num_threads=1), np.int64)


@cache
def _piece_vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of every range, one range after the other."""
    return np.repeat(begins - _starts(sizes)[:-1], sizes) + np.arange(sizes.sum())


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; by sorting, which takes half the time of numpy's own way here."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]]


def _counted(group: np.ndarray, ids: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, id) in order, with how often each occurs."""
    keys, times = np.unique(group * base + ids, return_counts=True)
    return keys // base, keys % base, times


@dataclass
class Alignment:
    """Words with their tokens: per word its numbers and digest text, and its links as ranges of ``pairs``."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array
    link_starts: np.ndarray
    pairs: np.ndarray
    times: np.ndarray
    lost: np.ndarray

    def take(self, rows: np.ndarray) -> Alignment:
        """The alignment of some of the words."""
        links = np.diff(self.link_starts)[rows]
        held = _ranges(self.link_starts[rows], links)
        return Alignment(self.n_a[rows], self.n_b[rows], self.n_groups[rows], self.groups.take(pa.array(rows)), _starts(links),
                         self.pairs[held], self.times[held], self.lost[rows])

    def followed_by(self, more: Alignment) -> Alignment:
        joined = {f: np.concatenate([getattr(self, f), getattr(more, f)]) for f in ("n_a", "n_b", "n_groups", "pairs", "times", "lost")}
        return Alignment(groups=pa.concat_arrays([self.groups, more.groups]),
                         link_starts=np.concatenate([self.link_starts, more.link_starts[1:] + self.link_starts[-1]]), **joined)


def _listed(ids: np.ndarray, starts: np.ndarray, mark: str) -> pa.Array:
    texts = pa.array(ids).cast(pa.string()) if isinstance(ids, np.ndarray) else ids
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), texts.cast(pa.large_string())), pa.scalar(mark, pa.large_string()))


def align_words(words: list[str], first: bytes, second: bytes) -> Alignment:
    """Align distinct words.

    Words that begin with a blank or new line and end visibly are encoded many at a time, as
    both tokenizers end a token between them, the others alone. A word whose bytes a tokenizer doesn't give back is
    ``lost``, as is every text with it.
    """
    a, b = byte_vocabulary(first, False), _piece_vocabulary(second)
    alone = [w[0] not in " \n" or w[-1] in SPACES for w in words]
    lost = np.array([BLANK in w for w in words], bool)

    def tokens(text: str) -> tuple[np.ndarray, np.ndarray]:
        # The letter in front keeps the blank that the second tokenizer adds apart.
        of_b = b.encode(" a" + text)[1:]
        return np.array(a.encode(text), np.int64), of_b

    plain = [w for w, gone, own in zip(words, lost, alone) if not gone and not own]
    ids = [tokens("".join(plain[i:i + WORDS])) for i in range(0, len(plain), WORDS)]
    if sum(b.sizes[i].sum() for _, i in ids) != len("".join(plain).encode()):
        ids = []  # some word is changed: find it
        for i, w in enumerate(words):
            if not lost[i] and not alone[i]:
                one = tokens(w)
                lost[i] = b"".join(b.pieces[j] for j in one[1]) != w.encode()
                ids += [] if lost[i] else [one]
    order = [i for i in range(len(words)) if not lost[i] and not alone[i]]
    for i in np.flatnonzero(np.array(alone, bool) & ~lost):
        one = tokens(words[i])
        lost[i] = b"".join(b.pieces[j] for j in one[1]) != words[i].encode()
        if not lost[i]:
            order.append(i)
            ids.append(one)
    ids_a, ids_b = (np.concatenate([np.empty(0, np.int64), *part]) for part in zip(*ids)) if ids else (np.empty(0, np.int64),) * 2

    ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
    near = np.searchsorted(ends_b, ends_a)
    closes_a, closes_b = np.append(ends_b, 0)[near] == ends_a, np.zeros(len(ends_b), bool)
    closes_b[near[closes_a]] = True
    shared = ends_a[closes_a]
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    word_ends = np.cumsum([len(words[i].encode()) for i in order]).astype(np.int64)
    word_of_group = np.searchsorted(word_ends, shared)

    # Links of a group: every distinct id of one side with every one of the other.
    ga, ia, ta = _counted(group_a, ids_a, len(a.sizes))
    gb, ib, tb = _counted(group_b, ids_b, len(b.sizes))
    starts_b = np.searchsorted(gb, np.arange(len(shared) + 1))
    partners = np.diff(starts_b)[ga]
    other = _ranges(starts_b[ga], partners)
    keys = np.repeat(ia, partners) * len(b.sizes) + ib[other]
    times = np.repeat(ta, partners) * tb[other]
    word_of_link = np.repeat(word_of_group[ga], partners)

    sides = [_listed(i, np.searchsorted(g, np.arange(len(shared) + 1)), ",") for i, g in ((ids_a, group_a), (ids_b, group_b))]
    both = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
    groups = _listed(both, np.searchsorted(word_of_group, np.arange(len(order) + 1)), ";")

    place = np.full(len(words), len(order), np.int64)
    place[order] = np.arange(len(order))
    n_a, n_b, n_groups, n_links = (np.append(np.bincount(w, minlength=len(order)), 0)[place] for w in (
        word_of_group[group_a], word_of_group[group_b], word_of_group, word_of_link))
    begins = np.append(np.searchsorted(word_of_link, np.arange(len(order))), 0)[place]
    taken = _ranges(begins, n_links)
    texts = pa.concat_arrays([groups, pa.array([""], pa.large_string())]).take(pa.array(place))
    return Alignment(n_a, n_b, n_groups, texts, _starts(n_links), keys[taken], times[taken], lost)


class WordTable:
    """The alignment of the words seen so far; it starts anew beyond ``limit`` words."""

    def __init__(self, first: bytes, second: bytes, limit: int = TABLE_WORDS):
        self.vocabularies, self.limit = (first, second), limit
        self.rows: dict[str, int] = {}
        self.aligned = align_words([], first, second)

    def align(self, words: list[str]) -> Alignment:
        if len(self.rows) > self.limit:
            self.rows, self.aligned = {}, align_words([], *self.vocabularies)
        new = [w for w in words if w not in self.rows]
        self.aligned = self.aligned.followed_by(align_words(new, *self.vocabularies))
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        return self.aligned.take(np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words)))


@cache
def _word_table(first: bytes, second: bytes) -> WordTable:
    """One table for all tasks that a Python worker runs."""
    return WordTable(first, second)


@dataclass
class Block:
    """A block of texts as positions in the alignment of its distinct words."""

    words: np.ndarray
    starts: np.ndarray
    aligned: Alignment

    def totals(self, of_word: np.ndarray) -> np.ndarray:
        """Per text, the sum of a number that each word has."""
        return np.diff(_starts(of_word[self.words])[self.starts])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each text with a blank before it, and where the words of each text start."""
    padded = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    _, offsets, data = padded.buffers()
    ends = np.frombuffer(offsets, np.int32, len(padded) + 1)
    letters = np.frombuffer(data, np.uint8, ends[-1]) if data else np.empty(0, np.uint8)
    visible, blank = (letters > 32) & (letters < 127), (letters == 32) | (letters == 10)
    letter = ((letters | 32) >= 97) & ((letters | 32) <= 122)
    cuts = np.flatnonzero(letter[:-1] & ~letter[1:] & (letters[1:] < 128) | visible[:-1] & blank[1:]).astype(np.int32) + 1
    bounds = _distinct(np.concatenate([ends, cuts]))
    words = pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), data])
    return words, np.searchsorted(bounds, ends)


def align_texts(texts: pa.Array, first: bytes, second: bytes) -> Block:
    """Align texts (none null), each with a blank before it; texts that a tokenizer changes get no words."""
    found, starts = split_words(texts)
    coded = found.dictionary_encode()
    aligned = _word_table(first, second).align(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
    words = coded.indices.to_numpy().astype(np.int64)
    lost = np.diff(_starts(aligned.lost[words])[starts]) > 0
    kept = ~np.repeat(lost, np.diff(starts))
    return Block(words[kept], _starts(np.where(lost, 0, np.diff(starts))), aligned)


def pairs_of_block(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs of a block, and the number of its texts with each."""
    aligned, base = block.aligned, len(block.aligned.n_a) or 1
    text = np.repeat(np.arange(len(block.starts) - 1), np.diff(block.starts))
    own = _distinct(text * base + block.words)
    text, word = own // base, own % base
    sizes = np.diff(aligned.link_starts)[word]
    pairs, place = np.unique(aligned.pairs, return_inverse=True)
    held = np.repeat(text, sizes) * (len(pairs) or 1) + place[_ranges(aligned.link_starts[word], sizes)]
    return pairs, np.bincount(_distinct(held) % (len(pairs) or 1), minlength=len(pairs))


def _pair_table(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """Per block of texts, its distinct pairs and how many texts hold each."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch.column(0), BLOCK_BYTES):
                pairs, texts = pairs_of_block(align_texts(part, first, second))
                yield pa.record_batch({"pairs": pa.array([pairs], pa.list_(pa.int64())), "texts": pa.array([texts], pa.list_(pa.int64()))})

    return reuse(docs.select("text").mapInArrow(counted, "pairs array<bigint>, texts array<bigint>"))


@dataclass
class PairCounts:
    """Counts of pairs by their place in a minimal perfect hash, and the highest count of every first id."""

    index: PairIndex
    counts: np.ndarray
    best: np.ndarray
    base: int

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair, and whether it is the highest of its first id; 0 for pairs that aren't here."""
        slot = self.index.slots(pairs)
        counts = np.where(slot >= 0, np.append(self.counts, 0)[slot], 0)
        return counts, (slot >= 0) & (counts == self.best[pairs // self.base])


def count_pairs(table: DataFrame, keys: np.ndarray, n_first: int, base: int) -> PairCounts:
    """How many texts hold each pair of ``keys``.

    Every task adds its blocks to one dense vector with a place per pair; the vectors are
    summed in a tree over the executors, and one reaches the driver.
    """
    index = PairIndex(keys)
    shared = table.sparkSession.sparkContext.broadcast(index)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            slot = shared.value.slots(batch.column("pairs").flatten().to_numpy())
            np.add.at(total, slot[slot >= 0], batch.column("texts").flatten().to_numpy()[slot >= 0])
        yield pa.record_batch({"total": [total.tobytes()]})

    vectors = table.mapInArrow(dense, "total binary").rdd.map(lambda row: np.frombuffer(row.total, np.int64))
    counts = vectors.treeReduce(np.add) if len(keys) else np.empty(0, np.int64)
    best = np.zeros(n_first, np.int64)
    np.maximum.at(best, index.keys // base, counts)
    return PairCounts(index, counts, best, base)


NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _looked_up(docs: DataFrame, first: bytes, second: bytes, counts: PairCounts) -> DataFrame:
    """Align every text again and sum up what ``counts`` has for its links."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    kind = T.StructType([*(T.StructField(n, T.LongType()) for n in NUMBERS), T.StructField("groups_sha256", T.StringType())])

    def found(part: pa.Array) -> pa.Array:
        block = align_texts(part, first, second)
        aligned = block.aligned
        count, best = shared.value.look_up(aligned.pairs)
        sums = [np.diff(_starts(n)[aligned.link_starts]) for n in (aligned.times, aligned.times * best, aligned.times * count)]
        totals = [block.totals(n) for n in (aligned.n_a, aligned.n_b, aligned.n_groups, *sums)]
        digests = []
        for i, (begin, end) in enumerate(zip(block.starts, block.starts[1:])):
            words = aligned.groups.take(pa.array(block.words[begin:end]))
            text = _listed(words, np.array([0, len(words)]), ";")
            digests.append(sha256(text[0].as_buffer()).hexdigest() if begin < end else "")
        return pa.StructArray.from_arrays([*map(pa.array, totals), pa.array(digests, pa.string())], names=kind.names)

    @F.arrow_udf(kind)
    def aligned(texts: pa.Array) -> pa.Array:
        none = pa.array([], pa.struct([*((n, pa.int64()) for n in NUMBERS), ("groups_sha256", pa.string())]))
        return pa.concat_arrays([none, *map(found, pieces(texts, BLOCK_BYTES))])

    return docs.select("doc_id", "text", aligned("text").alias("found"))


def align_tokenizers(docs: DataFrame, first: bytes, second: bytes, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """One row per row of ``docs`` with the alignment of its text under both tokenizers.

    Tokens form groups between places where both tokenizers end a token; each token of a
    group is linked to all of the other side. ``n_best`` counts the links whose pair occurs
    in as many texts as any pair of its first id, ``count_sum`` adds up the pairs' counts.
    Null and empty texts, and those that a tokenizer doesn't give back unchanged, have no
    tokens; repeated rows count each; an empty table stays empty; only doc_id and text are read.

    A task holds the counts of some ``table_pairs`` pairs. If the corpus has more, first ids
    are dealt into parts that are counted and looked up one after the other.
    """
    n_first, base = len(byte_vocabulary(first, False).sizes), len(_piece_vocabulary(second).sizes)
    table = _pair_table(docs, first, second)
    pairs = reuse(table.select(F.explode("pairs").alias("pair")).distinct())
    parts = -(-pairs.count() // table_pairs) or 1
    results = []
    for part in range(parts):
        mine = pairs.where(F.expr(f"pair div {base} % {parts}") == part)
        counts = count_pairs(table, mine.toPandas()["pair"].to_numpy(np.int64), n_first, base)
        results.append(_looked_up(docs, first, second, counts).withColumn("part", F.lit(part)))
    if parts == 1:
        return results[0].select("doc_id", "found.*")
    # Rows with equal id and text have equal results, so their number divides every sum.
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    rows = F.count_if(F.col("part") == 0)
    sums = [F.first(f"found.{n}").alias(n) for n in (*NUMBERS[:4], "groups_sha256")] + [(F.sum(f"found.{n}") / rows).cast("long").alias(n) for n in NUMBERS[4:]]
    joined = every.groupBy("doc_id", F.sha2(F.col("text").cast("binary"), 256)).agg(*sums, rows.alias("rows"))
    return joined.select("doc_id", *NUMBERS, "groups_sha256", F.explode(F.sequence(F.lit(1), "rows"))).drop("col")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the byte and the piece vocabulary cut every document, and which of their tokens correspond."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return align_tokenizers(docs, read_vocabulary(BYTE_VOCABULARY), read_vocabulary(PIECE_VOCABULARY))

"""Language identification by the nearest of several character n-gram centroids per language."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import pieces

BUCKETS = 4096
TRAINING_ROWS = 4000
CENTROIDS = 4
# A few hundred kilobytes keep the counting arrays inside the processor's caches.
PIECE_BYTES = 250_000
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed counts of the letter bigrams and trigrams of whole texts, and their numbers of letters.

    Anything but letters counts as a word boundary.
    """
    lowered = [t.lower() + "  " for t in texts]
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), sizes)
    counts = np.zeros(len(texts) * BUCKETS)
    pair = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
    triple = pair[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
    for grams, with_letter in ((pair, letter[:-1] | letter[1:]), (triple, letter[:-2] | letter[1:-1] | letter[2:])):
        grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        bucket = owner[:len(grams)] * BUCKETS + (grams >> np.uint32(20))
        counts += np.bincount(bucket[with_letter], minlength=len(counts))
    return counts.reshape(-1, BUCKETS).astype(np.float32), np.bincount(owner[letter], minlength=len(texts))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@F.arrow_udf(T.BinaryType())
def counts_of(texts: pa.Array) -> pa.Array:
    rows = [row.tobytes() for part in pieces(texts, PIECE_BYTES) for row in ngram_counts(part.to_pylist())[0]]
    return pa.array(rows, pa.binary())


class Centroids:
    """Several unit centroids per language in TF-IDF space, each with the reach of its members."""

    def __init__(self, counts: np.ndarray, langs: np.ndarray, per_language: int = CENTROIDS):
        self.idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
        rows = self.weigh(counts)
        centres, names, reach = [], [], []
        for lang in sorted(set(langs)):
            own = rows[langs == lang]
            centre = own[np.linspace(0, len(own) - 1, min(per_language, len(own))).astype(int)]
            for _ in range(10):
                nearest = (own @ centre.T).argmax(axis=1)
                centre = _unit(np.stack([own[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centre)]))
            close = own @ centre.T
            nearest = close.argmax(axis=1)
            for k, c in enumerate(centre):
                if (nearest == k).any():
                    centres.append(c)
                    names.append(lang)
                    reach.append(np.quantile(close[nearest == k, k], 0.01) / 2)
        self.centres, self.names, self.reach = np.stack(centres).astype(np.float32), names, np.array(reach)

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf).astype(np.float32)

    def nearest(self, counts: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether the text lies beyond the centroid's reach."""
        close = self.weigh(counts) @ self.centres.T
        best = close.argmax(axis=1)
        score = np.clip(close[np.arange(len(best)), best], 0, 1)
        return [self.names[k] for k in best], score, score < self.reach[best]


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Centroids | None:
    """Centroids from about ``rows`` of the labelled texts (columns doc_id, text, lang), as many of each language.

    The sample is drawn by a hash of the row, so it doesn't depend on how the table is laid
    out. None if no row has both a text and a language.
    """
    known = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, rows / len(sizes) / n)])
    draw = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1_000_003)) / 1_000_003
    sample = known.where(draw < F.element_at(share, F.col("lang"))).select("lang", counts_of("text").alias("counts")).toPandas()
    if sample.empty:
        sample = known.select("lang", counts_of("text").alias("counts")).limit(rows).toPandas()
    return Centroids(np.stack([np.frombuffer(c, np.float32) for c in sample["counts"]]), sample["lang"].to_numpy())


def predict(text: Column, model: Centroids | None) -> Column:
    """lang, score and rejected for each whole text; ``und`` with score 0 for texts without letters.

    ``rejected`` marks texts farther from every centroid than nearly all texts that it was
    made from; they still carry the nearest language.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def predicted(texts: pa.Array) -> pa.Array:
        out = []
        for part in pieces(texts, PIECE_BYTES):
            counts, letters = ngram_counts(part.to_pylist())
            found = model.nearest(counts) if model else ([UNDETERMINED] * len(part), letters * 0.0, letters == 0)
            out += [{"lang": lang, "score": float(score), "rejected": bool(far)} if n else {"lang": UNDETERMINED, "score": 0.0, "rejected": True}
                    for lang, score, far, n in zip(*found, letters)]
        return pa.array(out, kind)

    return predicted(text)


def identify(docs: DataFrame, held_out: Column) -> DataFrame:
    """Language of every row of ``docs``, learned from the labelled rows that aren't ``held_out``.

    Null languages are never learned from; repeated rows are judged alike; an empty table
    stays empty; without any labelled row every language is ``und``.
    """
    model = fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    judged = docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return identify(docs, F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))

"""From raw documents to token ids: filter, deduplicate, decontaminate, mask and encode.

Each stage takes (spark, docs, root) and returns a frame, which is written as Parquet and read
again as the next stage's documents. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import contamination, near_duplicates, personal_data, quality, tokens
from contrail.session import reuse


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.filter_quality(docs)


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, that of the least doc_id."""
    return near_duplicates.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def personal_data_masking(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The same documents with personal data masked; n_chars counts the masked text."""
    return personal_data.mask_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    definition = tokens.read_definition()
    encoded = docs.select("doc_id", "lang", "source", tokens.encode(F.col("text"), definition).alias("ids"))
    return encoded.select("*", F.size("ids").cast("long").alias("n_tokens"), tokens.decode(F.col("ids"), definition).alias("decoded"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_documents),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data_masking),
    ("token encoding", token_encoding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the documents of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = reuse(stage(spark, docs, root))
    return docs

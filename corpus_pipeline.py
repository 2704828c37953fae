"""Preparing a corpus for training, from raw documents to tokens.

Each stage reads what the one before it has kept, as a stored table, so a run can be resumed after
any stage and a lost executor never costs more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import bpe, decontaminate, pii, quality, simhash
from chatlens.llm.corpus import staged


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.accepted(docs, quality.learned(spark, docs, sf_dir))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that carry passages of the benchmark."""
    return decontaminate.decontaminated(docs, decontaminate.benchmark_of(spark, sf_dir))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts, and counts their characters again."""
    clean = pii.redacted(docs, pii.learned_contexts(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the byte at which each token begins."""
    return bpe.encode(docs, bpe.read_ranks()).select(
        "doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", "starts")


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", distinct),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; returns the tokens."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Turning raw documents into training data, stage by stage.

Each stage takes (spark, docs, base) and works on all that the one before it kept. Its result is written as Parquet and
read again as the next stage's documents. The last stage returns tokens; the others return rows of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm import exact, leaks, near, quality, queries, sentencepiece, tokencount
from crashlens.llm.common import free_name, read, stored


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that the quality classifier scores below one half."""
    score = free_name(docs, "score")
    return quality.score(docs, queries.quality_model(spark, base), score).where(f"`{score}` >= 0.5").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return exact.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return near.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return leaks.drop_leaks(docs, read(spark, base, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return sentencepiece.encode(docs, tokencount.default_tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    docs = read(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"pipeline/{name.replace(' ', '-')}")
    return docs

"""The corpus jobs with production settings: each takes (spark, base) and covers its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import exact, leaks, near, passages, perplexity, quality, sentencepiece, suffixes, tokencount, urls
from crashlens.llm.common import read


def sentencepiece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    return sentencepiece.encode(read(spark, base, "documents"), tokencount.default_tokenizer("piece_bpe_32k.model"))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    return tokencount.count_tokens(read(spark, base, "documents"), tokencount.default_tokenizer("word_bpe_49k.json"))


def held_out(doc_id: str = "doc_id"):
    """One row in three, told by its id, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def quality_model(spark: SparkSession, base: str) -> dict:
    labels = read(spark, base, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("good"))
    return quality.fit(read(spark, base, "documents"), labels)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    docs = read(spark, base, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(spark, base))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    return exact.exact_copies(read(spark, base, "documents"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    labels = read(spark, base, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return urls.judge_urls(read(spark, base, "pages").select("page_id", "url"), labels)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    out = passages.drop_repeated_passages(read(spark, base, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    out = suffixes.drop_repeated_bytes(read(spark, base, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    return near.near_copies(read(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    return leaks.benchmark_leaks(read(spark, base, "documents"), read(spark, base, "benchmark"))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    return perplexity.quality_rules(read(spark, base, "documents"))

"""The whole pipeline on made-up documents, of which each stage drops known ones."""

from __future__ import annotations

import random

import corpus_pipeline

_rng = random.Random(3)
VOCABULARY = ["".join(_rng.choices("abcdefghijklmnop", k=_rng.randint(2, 9))) for _ in range(600)]


def _prose(n: int = 80) -> str:
    return " ".join(_rng.choices(VOCABULARY, k=n)) + "."


def _advert() -> str:
    """Made up to look like text of poor quality."""
    return " ".join(_rng.choices(["WIN", "CASH", "$$$", "!!!", "99%", "NOW", "FREE", ">>>"], k=40))


def test_each_stage_drops_what_it_should(spark, scratch):
    copied, edited, item = _prose(), _prose(), _prose(40)
    rows = [(i, _prose() if i % 2 else _advert()) for i in range(300)]
    planted = [
        (1001, copied), (1002, copied), (1003, edited), (1004, edited + " end"), (1005, f"{_prose()} {item} {_prose()}"),
        (1006, _advert()), (1007, _prose())]
    spark.createDataFrame(rows + planted, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left, dropped = {i for i, _ in planted}, []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "pipeline-test")
        now = {r["doc_id"] for r in docs.where("doc_id > 1000").select("doc_id").collect()}
        dropped.append(left - now)
        left = now
    assert dropped == [{1006}, {1001}, {1004}, {1005}, set()]
    assert docs.where("doc_id < 1000 and doc_id % 2 = 1").count() == 150

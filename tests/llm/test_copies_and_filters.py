"""Exact and near copies, benchmark leaks, quality scores and URL verdicts on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashlens.llm import exact, leaks, near, quality, queries, urls

SCHEMA = "doc_id long, text string, digest string, possible int, band long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "d", 1, 2) for i, t in rows], SCHEMA)


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]


def test_exact_copies(spark):
    docs = _docs(spark, [(1, "Ab É"), (3, "aB É"), (2, "ab é"), (4, None), (5, ""), (6, "z"), (7, "q"), (7, "q"), (None, "z")])
    rows = exact.exact_copies(docs, bits=1 << 15).collect()
    got = sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows), key=str)
    assert got == sorted([
        (1, 3, 2, False), (3, 3, 2, True), (2, 2, 1, True), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 2, True),
        (None, 6, 2, False), (7, 7, 2, True), (7, 7, 2, False)], key=str)
    kept = exact.drop_exact_copies(docs, bits=1 << 15)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 5, 6, 7]
    assert exact.exact_copies(docs.limit(0)).count() == exact.drop_exact_copies(docs.limit(0)).count() == 0


def test_near_copies(spark):
    base, other = _words(1, 300), _words(2, 300)
    close = [*base[:150], "changed", *base[151:]]
    rows = [(1, " ".join(base)), (2, " ".join(close)), (3, " ".join(other)), (4, " ".join(base).upper()), (5, None), (6, "hi"), (7, "Hi!")]
    docs = _docs(spark, rows)
    got = {r["doc_id"]: (r["class_id"], r["class_size"], r["kept"]) for r in near.near_copies(docs).collect()}
    assert got == {1: (1, 3, True), 2: (1, 3, False), 4: (1, 3, False), 3: (3, 1, True), 5: (5, 1, True), 6: (6, 2, True), 7: (6, 2, False)}
    assert near.near_copies(docs.limit(0)).count() == 0


def test_bands_and_shingles_do_not_depend_on_how_texts_are_cut(monkeypatch):
    """Nor does the pick of a text change if all its shingles draw, not only those that can win."""
    texts = ["", "one two", "x " * 300] + [" ".join(_words(i, 5 + 7 * i)) for i in range(30)]
    weights = np.random.default_rng(1).uniform(1, 9, near.SLOTS).astype(np.float32)
    shingles, bands = near.shingles(texts), near.bands(texts, weights)
    monkeypatch.setattr(near, "SLICE", 200)
    assert all((a == b).all() for a, b in zip(near.shingles(texts), shingles))
    monkeypatch.setattr(near, "_LEAST", near._LEAST - 1000)
    assert [x.tolist() for x in near.bands(texts, weights)] == [x.tolist() for x in bands]


def test_large_batches_are_taken_in_parts(spark, monkeypatch):
    """So a worker never holds all texts of a batch as Python strings."""
    docs = spark.createDataFrame([], "text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, function, schema: function)
    model = {"words": np.zeros((quality.WORDS + quality.SHAPES, 2), np.float32), "b1": np.zeros(2), "w2": np.zeros(2), "b2": np.zeros(1)}
    sign = near._sign(docs, spark.sparkContext.broadcast(np.ones(near.SLOTS, np.float32)))
    texts = [f"text {i}" for i in range(2100)]
    for function in (sign, quality.score(docs, model, "score")):
        parts = list(function(iter([pa.record_batch({"text": texts})])))
        assert sum(x.num_rows for x in parts) == 2100 and max(x.num_rows for x in parts) <= 500


@pytest.mark.parametrize("band_texts", [near.BAND_TEXTS, 7])
def test_near_copies_in_a_family_of_edits(spark, monkeypatch, band_texts):
    """Texts edited from one base to different degrees, some of them twice, against a comparison of all pairs.

    Whether a band is compared at once or in parts makes no difference.
    """
    monkeypatch.setattr(near, "BAND_TEXTS", band_texts)
    rng = random.Random(5)
    base, texts = _words(7, 200), []
    for i in range(60):
        words = list(base)
        for at in rng.sample(range(200), i % 20):
            words[at] = "".join(rng.choices("xyz", k=8))
        texts.append(" ".join(words))
        if i % 6 == 5:
            texts.append(texts[-1] + " end")
    docs = _docs(spark, list(enumerate(texts)))
    weights, n = near.rarity(docs), len(texts)
    left, right = zip(*[(i, j) for i in range(n) for j in range(i)])
    alike = near.similarities([texts[i] for i in left], [texts[j] for j in right], weights) >= 0.8
    smallest = list(range(n))
    for i, j in [(i, j) for i, j, same in zip(left, right, alike) if same]:
        low, high = sorted((smallest[i], smallest[j]))
        smallest = [low if x == high else x for x in smallest]
    assert 5 < len(set(smallest)) < n - 5
    assert {r["doc_id"]: r["class_id"] for r in near.near_copies(docs).collect()} == dict(enumerate(smallest))


def test_near_copies_in_a_large_family(spark):
    """Half of all texts differ from one text in one word: 0.90 by plain five-word shingles, however many they are."""
    base = _words(8, 100)
    family = [" ".join(base)] + [" ".join([*base[:5 + i % 90], f"edit{i}", *base[6 + i % 90:]]) for i in range(1499)]
    docs = _docs(spark, list(enumerate(family + [" ".join(_words(100 + i, 100)) for i in range(1500)])))
    got = near.near_copies(docs).where("doc_id < 1500").groupBy("class_id").count().collect()
    assert [tuple(r) for r in got] == [(0, 1500)]


def test_rows_without_an_id_go_by_their_own_text(spark):
    base, other = " ".join(_words(1, 60)), " ".join(_words(2, 60))
    docs = _docs(spark, [(None, base), (3, base + " end"), (None, other), (5, None), (5, base), (6, "")])
    left = sorted([tuple(r)[:2] for r in near.drop_near_copies(docs).collect()], key=str)
    assert left == sorted([(3, base + " end"), (None, other), (5, None)], key=str)


def test_benchmark_leaks(spark):
    item, noise = _words(3, 40), _words(4, 200)
    edited = [*item[:39], "changed"]
    docs = _docs(spark, [
        (1, " ".join([*noise, *item, *noise])), (2, " ".join([*noise[:50], *edited])), (3, " ".join(noise)),
        (4, " ".join(item[:15])), (5, None), (6, "")])
    items = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): round(r["similarity"], 2) for r in leaks.benchmark_leaks(docs, items).collect()}
    assert got == {(1, 9): 1.0, (2, 9): round(35 / 37, 2)}
    assert sorted(r["doc_id"] for r in leaks.drop_leaks(docs, items).collect()) == [3, 4, 5, 6]
    assert leaks.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_leaks_just_above_the_threshold(spark):
    """Items with words inserted between two matching halves, and items whose last words are replaced, by one word or several."""
    noise, texts, items = _words(4, 30), [], []
    for n, ends, inserted in ((200, 8, 16), (59, 1, 2)):
        item = _words(n, n)
        middle = [*item[ends:n // 2], *_words(9, inserted), *item[n // 2:n - ends]]
        items.append(item)
        texts.append([*noise, *_words(10, ends), *middle, *_words(11, ends), *noise])
    for i in range(400):
        item = _words(1000 + i, 32 + i % 28)
        changed = (len(item) - 4) // 9  # (n - 4 - changed) / (n - 4 + changed) is 0.8 or a little more
        items.append(item)
        texts.append([*noise, *item[:-changed], *(["same"] * changed if i % 2 else _words(5000 + i, changed)), *noise])
    docs = _docs(spark, [(i, " ".join(x)) for i, x in enumerate(texts)])
    rows = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in leaks.benchmark_leaks(docs, rows).collect()}
    assert got == {(i, i) for i in range(len(items))}


def test_quality_scores_hold_out(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    scores = queries.quality_scores(spark, base)
    labels = spark.read.parquet(f"{base}/labels.parquet").where("quality is not null")
    right = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.97


def test_url_verdicts(spark):
    pages = [
        (1, "http://Example.COM/en/x?q"), (2, "https://www.example.com/en/"), (3, "https://a.net/es/1#t"), (4, "https://a.net/de"),
        (5, None), (6, "no scheme"), (7, "http://badexample.com/en/"), (8, "http://x.org"), (9, "http://x.org/bad/new")]
    # Made up: every labelled page under /bad/ is marked bad.
    known = [(100 + i, f"http://x.org/{'bad' if i % 2 else 'fine'}/{i}") for i in range(40)]
    table = spark.createDataFrame(pages + known, "page_id long, url string")
    labels = spark.createDataFrame([(i, "bad" in u) for i, u in known] + [(5, None)], "page_id long, bad boolean")
    got = {r["page_id"]: tuple(r)[1:] for r in urls.judge_urls(table, labels, min_support=0.1).collect()}
    assert {i: got[i] for i in range(1, 10)} == {
        1: ("example.com", "/en/x", "example.com/en/", "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("a.net", "/es/1", "net/es/", "block"), 4: ("a.net", "/de", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("badexample.com", "/en/", "com/", "allow"), 8: ("x.org", "", None, "allow"),
        9: ("x.org", "/bad/new", None, "block")}
    assert urls.judge_urls(table.limit(0), labels.limit(0)).count() == 0

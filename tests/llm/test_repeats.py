"""Removing repeats, against a plain search over every window."""

from __future__ import annotations

import re
from collections import Counter

from crashlens.llm import passages, suffixes

ROWS = list(enumerate([
    "a " * 100, "b a a a " * 40, "x y " * 100 + "z", "x y " * 60 + "q", "a " * 36, "a" * 201, "a" * 200, "", None,
    " ".join(map(str, range(80))), " ".join(map(str, range(40, 120))), "é" * 99 + "ab", "é" * 100, "same text\tx " * 9,
    "same text\tx " * 9, "short"]))


def _search(sequence, size):
    """Which places a repeated window covers, and the windows seen."""
    count = Counter(tuple(s[k:k + size]) for s in sequence for k in range(len(s) - size + 1))
    for s in sequence:
        gone = [False] * len(s)
        for k in range(len(s) - size + 1):
            if count[tuple(s[k:k + size])] > 1:
                gone[k:k + size] = [True] * size
        yield gone


def test_repeated_passages_match_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, 0, "k") for i, t in ROWS], "doc_id long, text string, chunk int, id string")
    got = {r["doc_id"]: tuple(r)[1:] for r in passages.drop_repeated_passages(docs, chunk_bytes=300).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in ROWS]
    for i, (own, gone) in enumerate(zip(words, _search(words, 35))):
        assert got[i] == (len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g)), ROWS[i]


def test_repeated_bytes_match_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, 0, b"k") for i, t in ROWS], "doc_id long, text string, bucket int, data binary")
    got = {r["doc_id"]: tuple(r)[1:] for r in suffixes.drop_repeated_bytes(docs, chunk_bytes=300).collect()}
    texts = [(t or "").encode() for _, t in ROWS]
    for i, (own, gone) in enumerate(zip(texts, _search(texts, 200))):
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        assert got[i] == (len(own), sum(gone), spans, bytes(b for b, g in zip(own, gone) if not g)), ROWS[i]


def test_texts_made_to_collide_are_told_apart(spark):
    """Made up: two words of 2,048 letters whose sums of powers are equal modulo 2**64, whatever the base."""
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    texts = [" ".join([*map(str, range(34)), w]) for w in (word, other)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["n_removed"] for r in passages.drop_repeated_passages(docs).collect()} == {0}


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "w " * 50), (None, "w " * 50), (None, None)], "doc_id long, text string")
    for operator in (passages.drop_repeated_passages, suffixes.drop_repeated_bytes):
        assert operator(docs.limit(0)).count() == 0
        assert operator(docs).count() == 3

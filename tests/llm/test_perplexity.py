"""Plain counts against regular expressions, the smoothed model as a distribution, and outliers of a language."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from crashlens.llm import perplexity

WORD = r"[^\x20\x09-\x0D]+"
ODD = ["", "a", "é b\n\n é b \nx\n é b", "a b c a b c d", "# $|<> *\t%&\n#", "x " * 70, "w\r\nw\r\nw", "ü ö\x0bß " * 3, "a b\na b\na b c"]


def _plain(text: str) -> tuple:
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_base_counts_match_plain_ones():
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab \n#é", k=rng.randint(0, 80))) for _ in range(300)]
    got = perplexity.base_counts([x.encode() for x in texts])
    assert list(zip(*[got[c].tolist() for c in perplexity.COUNTS])) == [_plain(x) for x in texts]


def test_strings_count_once_a_text_however_texts_are_cut(spark, monkeypatch):
    """Cutting texts into small slices, and adding counts up often, changes neither these counts nor the plain ones."""
    rng = random.Random(3)
    texts = ["", "abc", "aaaaaaaa"] + ["".join(rng.choices("abé", k=rng.randint(0, 60))) for _ in range(200)]
    raw = [x.encode() for x in texts]
    whole = perplexity.base_counts(raw)
    monkeypatch.setattr(perplexity, "SLICE", 100)
    monkeypatch.setattr(perplexity, "PENDING", 50)
    parts = perplexity.base_counts(raw)
    assert all(parts[c].tolist() == whole[c].tolist() for c in perplexity.COUNTS)
    counts = perplexity._text_counts(spark.createDataFrame([(x,) for x in texts], "text string")).collect()
    expected = Counter(g for x in raw for g in {x[i:i + 4] for i in range(len(x) - 3)})
    assert {r["gram"].to_bytes(4, "big"): r["texts"] for r in counts} == expected


def test_chances_after_a_context_add_up_to_one(spark):
    """Over all that can follow, seen strings and what shorter ones give the rest."""
    rows = [(97 << 8 | b, n) for b, n in ((98, 5), (99, 1), (100, 2), (101, 3), (102, 4))] + [(98 << 8 | b, 1) for b in range(256)]
    rows += [(97 << 8 | b, 0) for b in range(256) if not 98 <= b <= 102]
    chances = perplexity.smoothed(spark.createDataFrame(rows, "gram long, n long"), 2)
    sums = [r["s"] for r in chances.groupBy(F.shiftright("gram", 8)).agg(F.sum("chance").alias("s")).collect()]
    assert len(sums) == 2 and all(abs(s - 1) < 1e-9 for s in sums)


def test_texts_unlike_their_language_are_rejected(spark):
    """Made up: texts of a few syllables in two languages, one of random signs, and rows that hold nothing."""
    rng = random.Random(2)
    say = lambda parts, n=90: " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))
    rows = [(i, say(["ta", "ro", "mi", "nek"] if i % 2 else ["und", "sch", "ein"]), "ab"[i % 2]) for i in range(120)]
    rows += [(500, say([chr(c) for c in range(33, 126)]), "a"), (501, None, None), (None, "", "a"), (502, "ta ro " * 60, "b")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n_words int, id string")
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in perplexity.quality_rules(docs, chunk_bytes=2000).collect()}
    assert len(got) == len(rows)
    assert [got[i] for i in (500, 501, None, 502)] == [(False, False), (True, False), (True, False), (True, False)]
    assert sum(got[i] == (False, True) for i in range(120)) >= 118
    assert perplexity.quality_rules(docs.limit(0)).count() == 0

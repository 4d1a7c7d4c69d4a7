"""The conversation trie against one built from plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from crashlens.llm import trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int, path string"


def _plain(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or [])
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = lambda q: sum(len(p) == len(q) + 1 and p[:-1] == q for p in members)
        rows.append((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children(path), sum(not children(p) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [1, 7, 40, 10_000])
def test_trie_matches_plain_dictionaries(spark, shard_turns):
    """Made-up turns: a very common conversation, shared openings, turnless and null ones, and ids that sort apart as text."""
    rng = random.Random(shard_turns)
    rows = [(i, [("user", "hi"), ("assistant", "héllo")]) for i in range(95, 130)]
    for i in range(200, 260):
        rows.append((i, [(rng.choice(["user", None]), rng.choice(["hi", "a", "b\n", None])) for _ in range(rng.randint(0, 5))]))
    rows += [(7, None), (8, []), (9, [("", "")]), (300, [("user", "hi")] * 40), (301, [("userh", "i")])]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    assert sorted([tuple(r) for r in trie.prefix_trie(table, shard_turns).collect()], key=str) == _plain(rows)


def test_empty_table_and_null_ids(spark):
    table = spark.createDataFrame([(None, [("user", "hi")], 1, "x")], SCHEMA)
    assert trie.prefix_trie(table).count() == 0


def test_findclose_matches_a_stack():
    rng = random.Random(1)
    bits, depth = [1], 1
    while depth or len(bits) < 20_000:
        bits.append(int(depth == 0 or (len(bits) < 20_000 and rng.random() < 0.6)))
        depth += 2 * bits[-1] - 1
    stack, close = [], {}
    for i, bit in enumerate(bits):
        if bit:
            stack.append(i)
        else:
            close[stack.pop()] = i
    opens = np.array(sorted(close))
    assert trie.Parentheses(np.array(bits, np.uint8)).findclose(opens).tolist() == [close[i] for i in opens.tolist()]

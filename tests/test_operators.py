"""Operators checked against brute-force versions on small rows the tests build."""

from __future__ import annotations

import datetime
import itertools
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.operators.cleaning import clean, cleaned_columns
from crashlens.operators.components import min_label_components
from crashlens.operators.pairs import Side, pair_counts
from crashlens.operators.ranking import keep_top_values, rank_slice, top_k, top_per_group, top_values

PAIR_SCHEMA = "k bigint, a string"


def test_pair_counts_equal_literal_join(spark):
    rng = random.Random(3)
    left = [(rng.choice([1, 2, 3, None]), rng.choice(["x", "y"])) for _ in range(40)]
    right = [(rng.choice([1, 2, 4]), rng.choice(["p", "q", "r"])) for _ in range(30)]
    lf = spark.createDataFrame(left, PAIR_SCHEMA)
    rf = spark.createDataFrame(right, "k bigint, b string")
    got = {(r["a"], r["b"]): r["count"] for r in
           pair_counts([Side(lf, ["a"]), Side(rf, ["b"])], key="k", by=["a", "b"]).collect()}
    expected: dict = {}
    for (k1, a), (k2, b) in itertools.product(left, right):
        if k1 is not None and k1 == k2:
            expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected


def test_pair_counts_with_weights_and_condition(spark):
    lf = spark.createDataFrame([(1, 2, 5), (1, 0, 1), (2, 1, 3)], "k bigint, d bigint, w bigint")
    rf = spark.createDataFrame([(1, 0), (1, 1), (2, 0)], "k bigint, e bigint")
    out = pair_counts([Side(lf, ["d"], weight="w"), Side(rf, ["e"])], key="k",
                      where=(F.col("d") + F.col("e")) > 0).collect()
    # crash 1: d=2 (w5) pairs with e=0 and e=1 -> 10; d=0 (w1) with e=1 -> 1; crash 2: d=1 (w3) with e=0 -> 3
    assert out[0]["count"] == 14


def test_pair_counts_empty_is_zero(spark):
    empty = spark.createDataFrame([], PAIR_SCHEMA)
    assert pair_counts([Side(empty), Side(empty)], key="k").collect()[0]["count"] == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", "e", "f"]), st.integers(0, 4)), max_size=25))
def test_top_k_and_rank_slice_match_sorted_python(spark, rows):
    df = spark.createDataFrame(rows or [], "label string, n bigint")
    counts = df.groupBy("label").agg(F.sum("n").alias("total"))
    ordered = sorted(((r["label"], r["total"]) for r in counts.collect()), key=lambda t: (-t[1], t[0]))
    assert [tuple(r) for r in top_k(counts, "total", 3, "label").collect()] == ordered[:3]
    assert [tuple(r) for r in rank_slice(counts, "total", 3, 5, "label").collect()] == ordered[2:5]


def test_top_per_group_keeps_exactly_n_on_ties(spark):
    rows = [("g", "b", 2), ("g", "a", 2), ("g", "c", 2), ("h", "z", 1)]
    df = spark.createDataFrame(rows, "g string, x string, n bigint")
    got = sorted(tuple(r) for r in top_per_group(df, "g", "n", "x", n=2, position="place").collect())
    assert got == [("g", "a", 2, 1), ("g", "b", 2, 2), ("h", "z", 1, 1)]


def test_cleaning_is_idempotent_and_keeps_repeats(spark):
    df = spark.createDataFrame(
        [(None, None, None), (1, None, "x"), (1, None, "x"), (None, 2.5, None)], "a bigint, b double, c string"
    )
    once = clean(df)
    assert sorted(tuple(r) for r in once.collect()) == [(0, 2.5, ""), (1, 0.0, "x"), (1, 0.0, "x")]
    assert sorted(tuple(r) for r in clean(once).collect()) == sorted(tuple(r) for r in once.collect())


def test_pruned_cleaning_reads_only_selected_columns(spark, sf001):
    units = spark.read.parquet(f"{sf001}/units.parquet")
    plan = cleaned_columns(units, ["CRASH_ID", "VEH_HNR_FL"], filled_row_can_match=False)._jdf.queryExecution()
    scan = plan.executedPlan().toString()
    assert "ReadSchema: struct<CRASH_ID:bigint,VEH_HNR_FL:string>" in scan


def _union_find_components(edges):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_item: dict = {}
    for node, item in edges:
        by_item.setdefault(item, []).append(node)
    for nodes in by_item.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {node: find(node) for node, _ in edges}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    # A long chain (needs many propagation steps) plus random links.
    edges = [(i, f"v{i}") for i in range(1, 40)] + [(i + 1, f"v{i}") for i in range(1, 40)]
    chain = rng.sample(range(1000, 1400), 400)  # ids in no order along the chain
    edges += [(x, f"c{i}") for i, pair in enumerate(zip(chain, chain[1:])) for x in pair]
    edges += [(rng.randint(100, 160), f"w{rng.randint(0, 30)}") for _ in range(60)]
    df = spark.createDataFrame(edges, "node bigint, item string")
    got = {r["node"]: r["component"] for r in min_label_components(df, "node", "item").collect()}
    assert got == _union_find_components(edges)


def test_top_values_and_keep_top_values(spark):
    df = spark.createDataFrame([(c,) for c in "aaabbbccd" + "x"], "v string")
    top = top_values(df, "v", 2, exclude=["x"])
    assert [tuple(r) for r in top.orderBy("position").collect()] == [("a", 3, 1), ("b", 3, 2)]
    kept = sorted(r[0] for r in keep_top_values(df, "v", top).collect())
    assert kept == ["a", "a", "a", "b", "b", "b"]


def test_fill_values_by_type(spark):
    schema = "flag boolean, value double, label string, day date, at timestamp"
    rows = [(None, None, None, None, None), (None, 2.0, None, None, None)]
    cleaned = clean(spark.createDataFrame(rows, schema)).collect()
    assert len(cleaned) == 1  # the all-null row is dropped, not filled
    row = cleaned[0]
    assert (row["flag"], row["value"], row["label"], row["day"]) == (False, 2.0, "", None)
    assert row["at"] == datetime.datetime.fromtimestamp(0)  # the epoch, returned in local time

"""Extract changes, releases, stores, comparisons and weights on small made-up rows and against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import changes, charges, comparisons, models, release, sketches, store, summaries, typos, weights
from crashlens.schema import struct_of
from crashlens.sources.tables import read_tables

UNITS = "CRASH_ID long, UNIT_NBR long, DEATH_CNT long, VEH_MAKE_ID string"


def test_changes_between_extracts(spark):
    older = spark.createDataFrame([(1, 1, 0, "A"), (1, 1, 0, "A"), (2, 1, 1, None), (3, 1, 0, "C"), (None, 1, 5, "X"), (5, 1, 1, "A"), (5, 2, 0, "B")], UNITS)
    newer = spark.createDataFrame([(1, 1, 0, "A"), (2, 1, 1, "B"), (2, 2, None, "B"), (4, 1, 2, "D"), (5, 2, 0, "B"), (5, 1, 1, "A")], UNITS)
    got = sorted(map(tuple, changes.crash_changes(older, newer).collect()))
    assert got == [(2, "changed", 1, 2, 1, 1), (3, "removed", 1, 0, 0, 0), (4, "added", 0, 1, 0, 2)]
    assert changes.crash_changes(older, older).count() == 0
    assert changes.crash_changes(older.limit(0), newer).select("change").distinct().collect() == [("added",)]


def test_every_released_combination_is_shared(spark, odd):
    persons = spark.read.parquet(f"{odd}/primary_persons.parquet")
    table = release.publishable_persons(persons)
    shared = table.groupBy(*release.TRAITS).count()
    assert shared.agg(F.min("count")).first()[0] >= release.SMALLEST_GROUP
    # Made up: of two ZIP areas with 4 and 6 persons the smaller one is hidden, and then withheld for being four alone.
    rows = [(i, 30 + i % 10, "MALE", "W", "75001" if i < 4 else "80001-1234") for i in range(10)]
    people = spark.createDataFrame(rows, "CRASH_ID long, PRSN_AGE long, PRSN_GNDR_ID string, PRSN_ETHNICITY_ID string, DRVR_ZIP string")
    people = people.select("*", *[F.lit("x").alias(c) for c in release.OUTCOMES])
    assert [r["zip3"] for r in release.publishable_persons(people).collect()] == ["800"] * 6
    assert [r["zip3"] for r in release.publishable_persons(people.unionByName(people.where("CRASH_ID = 0").withColumns(
        {"CRASH_ID": F.lit(99), "DRVR_ZIP": F.lit("12345\n")}))).collect()].count(None) == 5


def test_a_store_deals_out_whole_rows_only_once(spark, odd):
    held = read_tables(spark, odd)
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = store._judged(held["primary_persons"], store.PERSON, True, held["units"].select(*store.VEHICLE).distinct())
        plan = judged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    # One for rows with a key, one for copies of rows without, one for the parents' keys.
    assert plan.count("Exchange hashpartitioning") == 3


def test_a_stored_keyed_store_rejects_nothing(spark, odd, tmp_path):
    counts = store.build_keyed_store(spark, read_tables(spark, odd), str(tmp_path / "a")).collect()
    assert all(r["rows_read"] == sum(r[o] for o in ("repeats", *store.OUTCOMES[1:])) for r in counts)
    held = {name: spark.read.parquet(f"{tmp_path}/a/{name}") for name in store.RULES}
    again = store.build_keyed_store(spark, held, str(tmp_path / "b")).collect()
    assert [r["stored"] for r in again] == [r["rows_read"] for r in again] == [r["stored"] for r in counts]
    assert spark.read.parquet(f"{tmp_path}/a/rejects").count() == sum(r[o] for r in counts for o in ("no_key", "conflicts", "orphans"))


def test_case_files_are_json_documents(spark, odd, tmp_path):
    files = jobs.vehicle_case_files(spark, odd, str(tmp_path))
    assert files.where("size(persons) > 1 and size(persons[0].charges) > 0").count() > 0
    assert files.where("persons is null or endorsements is null or restrictions is null").count() == 0
    lines = spark.read.text(str(tmp_path), recursiveFileLookup=True)
    assert lines.count() == files.count()


def test_misspelt_labels_match_a_comparison_of_all(spark):
    rng = random.Random(1)
    rows = Counter({"TOYOTA": 9000, "TOYOTE": 150, "HONDA": 2500, "HONDO": 50, "FORD": 400, "FO": 3, "NISSAN": 60})
    for base in ("TOYOTA", "HONDA", "FORD", "NISSAN"):
        for _ in range(12):
            label = list(base)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(label))
                label[at:at + rng.randint(0, 1)] = rng.choice(["", "X", "O", "TT"])
            rows["".join(label)] += rng.randint(1, 3)
    units = spark.createDataFrame([(i, m) for i, m in enumerate(x for m, n in rows.items() for x in [m] * n)], "CRASH_ID long, VEH_MAKE_ID string")

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    meant = {}
    labels = [m for m in rows if len(m) >= 4]
    for a in labels:
        near = [(edits(a, b), -rows[b], b) for b in labels if rows[b] >= 50 * rows[a] and edits(a, b) <= 2]
        if near:
            meant[a] = min(near)[2]

    def end(a):
        return end(meant[a]) if a in meant else a

    got = {r["VEH_MAKE_ID"]: (r["rows"], r["likely_make"]) for r in typos.make_typo_clusters(units).collect()}
    assert got == {a: (rows[a], end(a)) for a in meant} and len(got) > 10


def test_sketches_of_two_extracts_combine(spark, odd, sf001):
    one, two = (spark.read.parquet(f"{base}/units.parquet") for base in (odd, sf001))
    both = sketches.crash_sketches(one).unionByName(sketches.crash_sketches(two))
    for labels in ([], ["VEH_LIC_STATE_ID"], ["VEH_MAKE_ID", "VEH_BODY_STYL_ID"]):
        exact = one.unionByName(two).fillna("").groupBy(*labels).agg(F.count_distinct("CRASH_ID").alias("exact")).where("exact > 0")
        rows = exact.join(sketches.distinct_crashes(both, *labels), labels) if labels else exact.crossJoin(sketches.distinct_crashes(both))
        assert rows.where("abs(est_crashes / exact - 1) > 0.05").count() == 0


def test_intervals_match_draws_of_crashes(spark):
    """Made up: crashes with several vehicles of two makes, whose deaths go together within a crash."""
    rng = np.random.default_rng(4)
    rows = []
    for crash in range(1500):
        deadly = rng.random() < 0.15
        for unit in range(rng.integers(1, 5)):
            rows.append((crash, unit, int(deadly and rng.random() < 0.8), "AB"[int(rng.random() < 0.3)]))
    rows += rows[:50]
    units = spark.createDataFrame(rows, UNITS)
    got = {r["VEH_MAKE_ID"]: r for r in comparisons.death_rate_intervals_by_make(units).collect()}
    table = pd.DataFrame(sorted(set(rows)), columns=["crash", "unit", "dead", "make"])
    for make, own in table.groupby("make"):
        sums = own.groupby("crash")["dead"].agg(["size", "sum"]).reindex(range(1500), fill_value=0).to_numpy()
        picks = rng.integers(0, 1500, (6000, 1500))
        rates = np.array([sums[p].sum(0) for p in picks])
        low, high = np.quantile(rates[:, 1] / rates[:, 0], [0.025, 0.975])
        assert (got[make]["vehicles"], got[make]["deaths"]) == (len(own), own["dead"].sum())
        assert abs(got[make]["low"] - low) < 0.1 * (high - low) and abs(got[make]["high"] - high) < 0.1 * (high - low)


def test_weights_stand_for_all_units(spark, odd):
    base = {t: spark.read.parquet(f"{odd}/{t}.parquet").where("CRASH_ID is not null").distinct() for t in ("reviewed_units", "units")}
    rows = weights.reviewed_vehicle_weights(base["reviewed_units"], base["units"]).toPandas()
    assert len(rows) == base["reviewed_units"].count() and (rows["weight"] > 0).all()
    assert abs(rows["weight"].sum() / base["units"].count() - 1) < 0.001
    unique = base["reviewed_units"].groupBy("CRASH_ID", "UNIT_NBR").count().where("count = 1")
    own = base["reviewed_units"].join(unique, ["CRASH_ID", "UNIT_NBR"]).join(
        spark.createDataFrame(rows), ["CRASH_ID", "UNIT_NBR"]).toPandas()
    alike = own.groupby(weights.TRAITS, dropna=False)["weight"]
    assert (alike.max() / alike.min() < 1.0001).all()


def test_fitted_weights_are_products_of_factors():
    cells = pd.DataFrame([(a, b, n) for (a, b), n in zip(itertools.product("xy", "pq"), (5, 1, 2, 8))], columns=["a", "b", "n"])
    targets = {"a": pd.Series({"x": 30, "y": 70}), "b": pd.Series({"p": 60, "q": 40})}
    w = weights.fitted_weights(cells, targets)
    total = w * cells["n"]
    assert np.allclose([total[:2].sum(), total[[0, 2]].sum()], [30, 60], rtol=1e-5)
    assert np.isclose(w[0] * w[3], w[1] * w[2])


def test_score_quality_matches_all_pairs(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), int(rng.random() < 0.3), rng.choice([0.1, 0.2, 0.20001, 0.7, 0.9, 1.0])) for _ in range(300)] + [("c", 0, 0.5)]
    table = spark.createDataFrame(rows, "VEH_BODY_STYL_ID string, died int, score double")
    got = {r["VEH_BODY_STYL_ID"]: r for r in models.score_quality(table).collect()}
    for style in ("a", "b", "ALL"):
        own = [(d, s) for g, d, s in rows if style in (g, "ALL")]
        pairs = [(s > t) + (s == t) / 2 for d, s in own if d for e, t in own if not e]
        assert got[style]["vehicles"] == len(own) and abs(got[style]["auc"] - sum(pairs) / len(pairs)) < 1e-9
    assert got["c"]["auc"] is None and abs(got["c"]["log_loss"] - np.log(2)) < 1e-9


def test_death_risk_of_held_out_vehicles(spark, data_root):
    whole = jobs.fatality_risk_model_metrics(spark, f"{data_root}/sf0.1").where("VEH_BODY_STYL_ID = 'ALL'").first()
    rate = whole["death_rate"]
    guess = -rate * np.log(rate) - (1 - rate) * np.log(1 - rate)
    assert whole["auc"] >= 0.91 and whole["log_loss"] <= 0.7 * guess and abs(whole["mean_score"] - rate) < 0.03


@pytest.mark.parametrize("text,band", [
    ("SPEEDING 74/60", 10), ("SPEED 50/60/40", 20), ("SPEEDING 80 MPH IN 75", 0), ("SPEEDING 174/1600", None), ("speeding 74/60", None),
    ("SPEED 60/74", None), ("SPEED 74 / 60", None), ("74/60 SPEED 99/30", 10), (None, None)])
def test_stated_speeds(spark, text, band):
    rows = spark.createDataFrame([(1, 1, text)], "CRASH_ID long, UNIT_NBR long, CHARGE string")
    units = spark.createDataFrame([], UNITS)
    assert [r["excess_band"] for r in charges.speeding_excess_outcomes(rows, units).collect()] == ([] if band is None else [band])


def test_an_empty_table_has_a_grand_total(spark):
    assert summaries.casualty_rollup_state_make(spark.createDataFrame([], struct_of("units"))).count() == 1

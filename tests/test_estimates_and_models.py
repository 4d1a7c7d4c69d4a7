"""Approximate answers within their allowed error, charge categories, VIN clusters and the models."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import charges, estimates, models
from tests.conftest import duck_over
from tests.test_operators import _union_find_components


def test_approx_distinct_crashes_within_five_percent(spark, sf001):
    exact = dict(duck_over(sf001).execute(
        "SELECT VEH_MAKE_ID, count(DISTINCT CRASH_ID) FROM units WHERE VEH_MAKE_ID IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r[0]: r[1] for r in jobs.approx_distinct_crashes_by_make(spark, sf001).collect()}
    assert set(got) == set(exact)
    for make, n in exact.items():
        assert abs(got[make] - n) <= 0.05 * n


def test_approx_frequent_makes_thresholds(spark, odd):
    rows = duck_over(odd).execute(
        "SELECT VEH_MAKE_ID, count(*), sum(count(*)) OVER () FROM units GROUP BY 1"
    ).fetchall()
    got = {r[0]: r[1] for r in jobs.approx_frequent_makes(spark, odd).collect()}
    for make, n, total in rows:
        if make is None:
            continue
        if n >= 0.01 * total:
            assert make in got and abs(got[make] - n) <= 0.05 * n
        if n < 0.005 * total:
            assert make not in got


def test_approx_age_quantiles_rank_error(spark, sf001):
    con = duck_over(sf001)
    got = jobs.approx_age_quantiles_by_person_type(spark, sf001).collect()
    assert got
    for row in got:
        ages = [a for (a,) in con.execute(
            "SELECT PRSN_AGE FROM primary_persons WHERE PRSN_TYPE_ID = ? AND PRSN_AGE BETWEEN 1 AND 120",
            [row["PRSN_TYPE_ID"]],
        ).fetchall()]
        assert row["persons"] == len(ages)
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            below = sum(a < value for a in ages)
            at_most = sum(a <= value for a in ages)
            target = q * len(ages)
            assert below - 0.01 * len(ages) <= target <= at_most + 0.01 * len(ages)


def test_sampled_casualty_totals_within_fifteen_percent_for_big_makes(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    exact = dict(duck_over(base).execute(
        "SELECT VEH_MAKE_ID, sum(coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0)) FROM units "
        "WHERE VEH_MAKE_ID IS NOT NULL GROUP BY 1 HAVING count(*) >= 20000"
    ).fetchall())
    got = {r[0]: r[2] for r in estimates.sampled_casualty_totals(spark.read.parquet(f"{base}/units.parquet")).collect()}
    assert exact, "no make large enough to check"
    for make, total in exact.items():
        assert abs(got[make] - total) <= 0.15 * total


def test_sample_keeps_about_a_tenth(spark, sf001):
    sampled = sum(r["sampled"] for r in jobs.sampled_casualty_totals(spark, sf001).collect())
    assert 0.08 * 17000 < sampled < 0.12 * 17135


def test_vin_components_match_union_find(spark, odd):
    pairs = duck_over(odd).execute(
        "SELECT DISTINCT CRASH_ID, VIN FROM units WHERE VIN IS NOT NULL AND CRASH_ID IS NOT NULL"
    ).fetchall()
    labels = _union_find_components(pairs)
    sizes: dict = {}
    for c in labels.values():
        sizes[c] = sizes.get(c, 0) + 1
    expected = {(n, c, sizes[c]) for n, c in labels.items() if sizes[c] >= 2}
    assert {tuple(r) for r in jobs.vin_crash_components(spark, odd).collect()} == expected


# Charge texts made up for the test, in the styles officers type.
LABELLED_CHARGES = [
    ("EL PASO CITY ORDINANCE - PARKING", "other"),
    ("COLLISION ON 12/25 - NO HEADLAMPS", "other"),
    ("FTYROW TURNING LEFT", "right_of_way"),
    ("NO CEDIO EL PASO", "right_of_way"),
    ("74/60", "speed"),
    ("SPEEDING 74/60", "speed"),
    ("speeding", "speed"),
    ("ＳＰＥＥＤＩＮＧ", "speed"),
    ("EXCESO DE VELOCIDAD – ZONA ESCOLAR", "speed"),
    ("SPEEEDING - 51 MPH IN 45 ZONE", "speed"),
    ("FAILED TO CONTROL SPEED", "speed"),
    ("DRIVING WHILE INTOXICATED 2ND", "alcohol"),
    ("dwi", "alcohol"),
    ("NO DRIVERS LICENSE", "licence"),
    ("DRIVING WHILE LISENCE INVALID", "licence"),
    ("FAILED TO MAINTAIN FINANCIAL RESPONSIBILITY", "insurance"),
    ("no insurance", "insurance"),
    ("FAIL TO YIELD ROW - TURNING LEFT", "right_of_way"),
    ("DISREGARD STOP SIGN", "right_of_way"),
    ("NO SEAT BELT - DRIVER", "seat_belt"),
    ("POSSESSION OF MARIJUANA <2OZ", "drugs"),
    ("NO CHARGES", "no_charge"),
    ("UNAUTHORIZED USE OF MOTOR VEHICLE", "other"),
]


def test_charge_categories(spark):
    rows = [(i, 1, 1, text) for i, (text, _) in enumerate(LABELLED_CHARGES)] + [(99, 1, 1, None)]
    df = spark.createDataFrame(rows, "CRASH_ID bigint, UNIT_NBR bigint, PRSN_NBR bigint, CHARGE string")
    got = {r["CRASH_ID"]: r["category"] for r in charges.charge_text_categories(df).collect()}
    assert [got[i] for i in range(len(LABELLED_CHARGES))] == [c for _, c in LABELLED_CHARGES]
    assert got[99] is None


def test_category_counts_add_up_to_every_charge(spark, sf001):
    counts = {r["category"]: r["charges"] for r in jobs.charge_category_counts(spark, sf001).collect()}
    per_row = jobs.charge_text_categories(spark, sf001).groupBy("category").count().collect()
    assert counts == {r["category"]: r["count"] for r in per_row}
    assert sum(counts.values()) == spark.read.parquet(f"{sf001}/charges.parquet").count()


def test_charge_categories_cover_every_row(spark, sf001):
    out = jobs.charge_text_categories(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/charges.parquet").count()


@pytest.fixture(scope="module")
def planted(spark):
    """Vehicles and drivers made up for the test, with a planted rule: motorcycles whose rider was ejected die."""
    rng = random.Random(5)
    units, persons = [], []
    for crash in range(1, 3001):
        style = rng.choice(["MOTORCYCLE", "PASSENGER CAR, 4-DOOR", "PICKUP", "SPORT UTILITY VEHICLE"])
        ejected = rng.choice(["YES", "NO", "NO"])
        dies = style == "MOTORCYCLE" and ejected == "YES"
        severity = "KILLED" if dies else rng.choice(["NOT INJURED", "POSSIBLE INJURY"])
        units.append((crash, 1, style, rng.choice(["FORD", "HONDA"]), 1 if dies else 0))
        persons.append((crash, 1, 1, "DRIVER", ejected, severity, rng.randint(18, 80), 1 if dies else 0))
    u = spark.createDataFrame(units, "CRASH_ID bigint, UNIT_NBR bigint, VEH_BODY_STYL_ID string, VEH_MAKE_ID string, "
                                     "DEATH_CNT bigint")
    p = spark.createDataFrame(persons, "CRASH_ID bigint, UNIT_NBR bigint, PRSN_NBR bigint, PRSN_TYPE_ID string, "
                              "PRSN_EJCT_ID string, PRSN_INJRY_SEV_ID string, PRSN_AGE bigint, DEATH_CNT bigint")
    for name in set(models.VEHICLE_CATEGORICAL + ["VEH_MOD_YEAR"]) - set(u.columns):
        u = u.withColumn(name, F.lit(None).cast("bigint" if name == "VEH_MOD_YEAR" else "string"))
    extra = set(models.DRIVER_CATEGORICAL + models.PERSON_CATEGORICAL) - set(p.columns)
    for name in extra:
        p = p.withColumn(name, F.lit(None).cast("string"))
    return u, p


def test_fatality_model_learns_planted_rule(planted):
    u, p = planted
    scored = models.fatality_risk_model(u, p)
    test = scored.where(F.col("split") == "test").withColumn("died", F.col("died").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="death_risk", labelCol="died").evaluate(test)
    assert scored.count() == 3000 and auc > 0.95


def test_injury_model_beats_majority_on_planted_rule(planted):
    u, p = planted
    scored = models.injury_severity_model(p, u, p, u).where("source = 'reviewed' AND CRASH_ID % 5 = 0")
    n = scored.count()
    accuracy = scored.where(F.col("PRSN_INJRY_SEV_ID") == F.col("predicted")).count() / n
    killed = scored.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED")
    assert killed.where(F.col("predicted") == "KILLED").count() == killed.count() > 0
    assert accuracy > 0.5


@pytest.mark.parametrize("size", ["odd", "sf0.1"])
def test_injury_model_predicts_every_person(spark, data_root, size):
    base = os.path.join(data_root, size)
    scored = jobs.injury_severity_model(spark, base).cache()
    keys = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_INJRY_SEV_ID"]
    for source, table in (("reviewed", "reviewed_persons"), ("extract", "primary_persons")):
        wanted = spark.read.parquet(f"{base}/{table}.parquet").where("CRASH_ID IS NOT NULL").distinct().select(keys)
        got = scored.where(F.col("source") == source).select(keys)
        assert got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty()
    assert scored.where(F.col("predicted").isNull() | ~F.col("predicted").isin(models.SEVERITIES)).isEmpty()

    held_out = scored.where(
        (F.col("source") == "reviewed") & (F.col("CRASH_ID") % 5 == 0) & F.col("PRSN_INJRY_SEV_ID").isin(models.SEVERITIES))
    pairs = {(r[0], r[1]): r[2] for r in held_out.groupBy("PRSN_INJRY_SEV_ID", "predicted").count().collect()}
    n = sum(pairs.values())
    if n >= 500:
        right = [pairs.get((c, c), 0) for c in models.SEVERITIES]
        either = [sum(k for pair, k in pairs.items() for x in pair if x == c) for c in models.SEVERITIES]
        accuracy, macro_f1 = sum(right) / n, sum(2 * r / max(e, 1) for r, e in zip(right, either)) / len(right)
        assert accuracy >= 0.55 and macro_f1 >= 0.42

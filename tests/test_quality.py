"""Validation checks on rows built by the test (made up, with deliberately broken values)."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens import schema
from crashlens.plans import quality


def _units(spark, rows):
    names = schema.column_names("units")
    full = [dict(zip(names, [None] * len(names)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], schema.struct_of("units"))


def test_unit_checks_and_repeats(spark):
    good = {"CRASH_ID": 1, "UNIT_NBR": 1, "VIN": "1HGCM82633A004352", "VEH_MOD_YEAR": 2004}
    rows = [
        good, good, good,                                  # three copies: two are repeats
        {"CRASH_ID": None, "UNIT_NBR": None},              # null keys
        {"CRASH_ID": 10000000, "UNIT_NBR": 2, "VEH_MOD_YEAR": 9999, "VIN": "1HGCM82633A00435O"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "DEATH_CNT": -1},
    ]
    checked = quality.validate_units(_units(spark, rows))
    got = sorted(((r["CRASH_ID"], tuple(r["reasons"])) for r in checked.collect()), key=repr)
    assert got == sorted([
        (1, ()), (1, ("repeat",)), (1, ("repeat",)),
        (None, ("null_crash", "null_unit")),
        (10000000, ("placeholder_crash", "bad_year", "bad_vin")),
        (2, ("negative_count",)),
    ], key=repr)
    valid, quarantined = quality.split_valid(checked)
    assert valid.count() == 1 and quarantined.count() == 5
    assert "reasons" not in valid.columns


def test_person_zip_and_age_checks(spark):
    names = schema.column_names("primary_persons")
    base = dict(zip(names, [None] * len(names)), CRASH_ID=1, UNIT_NBR=1, PRSN_NBR=1)
    rows = [
        dict(base, DRVR_ZIP="07030"), dict(base, PRSN_NBR=2, DRVR_ZIP="78521-1234"),
        dict(base, PRSN_NBR=3, DRVR_ZIP="UNKNOWN", PRSN_AGE=0), dict(base, PRSN_NBR=None, PRSN_AGE=121),
    ]
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema.struct_of("primary_persons"))
    got = {r["PRSN_NBR"]: list(r["reasons"]) for r in quality.validate_persons(df).collect()}
    assert got == {1: [], 2: [], 3: ["bad_age", "bad_zip"], None: ["null_unit", "bad_age"]}


def test_label_variants_fold_case_and_spaces(spark):
    units = _units(spark, [{"CRASH_ID": 1, "VEH_MAKE_ID": m} for m in ["FORD", "Ford ", "FORD", "NISSAN"]])
    persons = spark.createDataFrame([], schema.struct_of("primary_persons"))
    got = [(r["column"], r["form"], list(r["variants"]), r["rows"]) for r in
           quality.label_variants(units, persons).where(F.col("column") == "VEH_MAKE_ID").collect()]
    assert got == [("VEH_MAKE_ID", "FORD", ["FORD", "Ford "], 3)]

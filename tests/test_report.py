"""The ten report analyses: hand-worked answers, SQL statements over the sample extracts, and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import report
from tests import micro
from tests.conftest import assert_same_rows, duck_over


@pytest.fixture(scope="module")
def t(spark):
    return micro.tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_micro_answers(t):
    p, u, c, d = t["primary_persons"], t["units"], t["charges"], t["damages"]
    assert rows(report.male_fatality_crashes(p)) == [(1,)]
    assert rows(report.two_wheeler_count(u)) == [(2,)]
    assert rows(report.fatal_no_airbag_makes(p, u)) == [("DODGE", 1), ("FORD", 1), ("HONDA", 1)]
    assert rows(report.licensed_hit_and_run(u, p)) == [(3,)]
    assert rows(report.top_non_female_state(p)) == [("Texas",)]
    assert rows(report.casualty_makes_3_to_5(u)) == [("DODGE", 3, 1, 4), ("NA", 1, 2, 3), ("TOYOTA", 2, 0, 2)]
    assert sorted(rows(report.top_ethnicity_by_body_style(p, u))) == [
        ("MOTORCYCLE", "WHITE", 2),
        ("PASSENGER CAR, 4-DOOR", "WHITE", 2),
        ("Police Motorcycle", "HISPANIC", 2),
        ("SPORT UTILITY VEHICLE", "HISPANIC", 2),
    ]
    assert rows(report.alcohol_crash_zips(p, u)) == [("78521", 2), ("07030", 1), ("UNKNOWN", 1)]
    assert rows(report.insured_high_damage_crashes(d, u)) == [(3,)]
    assert rows(report.speeding_makes(c, p, u)) == [("FORD", 5), ("DODGE", 1)]


QUERIES_WITH_SQL = [
    "male_fatality_crashes",
    "male_fatality_crash_list",
    "two_wheeler_count",
    "two_wheelers_by_style",
    "fatal_no_airbag_makes",
    "licensed_hit_and_run",
    "top_non_female_state",
    "casualty_makes_3_to_5",
    "casualty_make_ranking",
    "top_ethnicity_by_body_style",
    "alcohol_crash_zips",
    "insured_high_damage_crashes",
    "common_colors_and_plate_states",
    "speeding_makes",
    "chart_series",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, base), duck_over(base), getattr(report, name.upper() + "_SQL"))


def test_ranks_3_to_5_match_slice_of_ranking(spark, sf001):
    ranking = jobs.casualty_make_ranking(spark, sf001).where(F.col("position").between(3, 5)).drop("position")
    assert sorted(rows(ranking)) == sorted(rows(jobs.casualty_makes_3_to_5(spark, sf001)))


def test_crash_list_matches_count(spark, sf001):
    n = jobs.male_fatality_crash_list(spark, sf001).count()
    assert rows(jobs.male_fatality_crashes(spark, sf001)) == [(n,)]


def test_empty_inputs_give_zero_or_no_rows(spark, t):
    p = t["primary_persons"].limit(0)
    u = t["units"].limit(0)
    assert rows(report.male_fatality_crashes(p)) == [(0,)]
    assert rows(report.licensed_hit_and_run(u, p)) == [(0,)]
    assert rows(report.top_non_female_state(p)) == []
    assert rows(report.casualty_makes_3_to_5(u)) == []


def test_doubling_units_doubles_pairs_and_keeps_distinct_crashes(spark, t):
    p, u, d = t["primary_persons"], t["units"], t["damages"]
    doubled = u.unionByName(u)
    assert rows(report.licensed_hit_and_run(doubled, p)) == [(6,)]
    assert rows(report.insured_high_damage_crashes(d, doubled)) == [(3,)]


def test_ties_at_cut_off_are_broken_by_label(spark):
    units = spark.createDataFrame(
        [(1, m, 1, 0) for m in ["E", "D", "C", "B", "A", "F"]],
        "CRASH_ID bigint, VEH_MAKE_ID string, TOT_INJRY_CNT bigint, DEATH_CNT bigint",
    )
    assert [r[0] for r in report.casualty_makes_3_to_5(units).collect()] == ["C", "D", "E"]


def test_pair_count_plan_has_no_python_and_no_cartesian(spark, sf001):
    plan = jobs.speeding_makes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

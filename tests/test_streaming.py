"""Streaming jobs over files the tests write (made-up rows), stopped and restarted between arrivals."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens import schema
from crashlens.sources import versioned
from crashlens.streaming import jobs


def _units(spark, rows):
    names = schema.column_names("units")
    full = [dict(zip(names, [None] * len(names)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], schema.struct_of("units"))


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


FIRST = [
    {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "MOTORCYCLE", "VEH_MAKE_ID": "HONDA", "TOT_INJRY_CNT": 2},
    {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "MOTORCYCLE", "VEH_MAKE_ID": "HONDA", "TOT_INJRY_CNT": 2},
    {},
]
SECOND = [
    {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "Police Motorcycle", "VEH_MAKE_ID": "HONDA", "DEATH_CNT": 1},
    {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "MOTORCYCLE", "VEH_MAKE_ID": "HONDA", "TOT_INJRY_CNT": 2},
    {"CRASH_ID": None, "VEH_BODY_STYL_ID": "PICKUP", "VEH_MAKE_ID": "FORD", "TOT_INJRY_CNT": 1},
]


def _run_twice(spark, tmp_path, start):
    landing, sink, checkpoint = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    _land(_units(spark, FIRST), landing)
    start(landing, sink, checkpoint).awaitTermination()
    _land(_units(spark, SECOND), landing)
    start(landing, sink, checkpoint).awaitTermination()
    return sink


def test_clean_ingest_appends_each_row_once_across_a_restart(spark, tmp_path):
    sink = _run_twice(spark, tmp_path, lambda land, sink, ckpt: jobs.ingest_clean_units(spark, land, sink, ckpt))
    got = jobs.read_appended(spark, sink)
    assert got.count() == 5  # six rows arrived, the all-null one is dropped
    assert got.where(F.col("CRASH_ID") == 0).select("VEH_MAKE_ID", "UNIT_NBR").collect()[0] == ("FORD", 0)


def test_dedup_keeps_one_copy_of_rows_arriving_in_different_runs(spark, tmp_path):
    sink = _run_twice(spark, tmp_path, lambda land, sink, ckpt: jobs.dedup_units(spark, land, sink, ckpt))
    assert jobs.read_appended(spark, sink).count() == 4


def test_running_totals_after_a_restart(spark, tmp_path):
    count_sink = _run_twice(spark, tmp_path / "a", lambda land, sink, ckpt: jobs.running_two_wheeler_count(
        spark, land, sink, ckpt))
    assert jobs.current_two_wheeler_count(spark, count_sink).collect()[0][0] == 4
    totals_sink = _run_twice(spark, tmp_path / "b", lambda land, sink, ckpt: jobs.running_casualties_by_make(
        spark, land, sink, ckpt, max_files_per_trigger=1))
    got = {r["VEH_MAKE_ID"]: tuple(r)[1:] for r in jobs.current_casualties_by_make(spark, totals_sink).collect()}
    assert got == {"HONDA": (6, 1, 7), "FORD": (1, 0, 1)}


def test_speed_feed_forwards_only_upper_case_speed(spark, tmp_path):
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    # Charge texts made up for the test.
    rows = [(1, 1, 1, "SPEEDING 74/60", "A123456789"), (1, 1, 1, "speeding", None), (2, 1, 1, None, None),
            (2, 1, 1, "UNSAFE SPEED", None), (2, 1, 1, "UNSAFE SPEED", None)]
    _land(spark.createDataFrame(rows, schema.struct_of("charges")), landing)
    jobs.speeding_charge_feed(spark, landing, sink, ckpt).awaitTermination()
    got = sorted(r["CHARGE"] for r in jobs.read_appended(spark, sink).collect())
    assert got == ["SPEEDING 74/60", "UNSAFE SPEED", "UNSAFE SPEED"]


def test_compaction_keeps_current_values_and_later_updates_win(spark, tmp_path):
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    _land(_units(spark, FIRST), landing)
    jobs.running_casualties_by_make(spark, landing, sink, ckpt).awaitTermination()
    keys, values = ["VEH_MAKE_ID"], ["total_injuries", "total_deaths"]
    base = jobs.compact_updates(spark, sink, keys, values)
    assert base is not None and base.endswith("-base")
    _land(_units(spark, SECOND), landing)
    jobs.running_casualties_by_make(spark, landing, sink, ckpt).awaitTermination()
    live = jobs.live_runs(spark, sink)
    assert live[0] == base and len(live) < len(versioned.committed_runs(spark, sink))
    got = {r["VEH_MAKE_ID"]: tuple(r)[1:] for r in jobs.current_casualties_by_make(spark, sink).collect()}
    assert got == {"HONDA": (6, 1, 7), "FORD": (1, 0, 1)}


def test_hit_and_run_pairs_against_stored_persons(spark, tmp_path):
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    names = schema.column_names("primary_persons")
    licences = [(1, "DRIVER LICENSE"), (1, "COMMERCIAL DRIVER LIC."), (1, "UNLICENSED"), (2, "DRIVER LICENSE")]
    people = [dict(zip(names, [None] * len(names)), CRASH_ID=c, DRVR_LIC_TYPE_ID=t) for c, t in licences]
    persons = spark.createDataFrame([tuple(p[n] for n in names) for p in people], schema.struct_of("primary_persons"))
    _land(_units(spark, [{"CRASH_ID": 1, "VEH_HNR_FL": "Y"}, {"CRASH_ID": 2, "VEH_HNR_FL": "y"}]), landing)
    jobs.running_hit_and_run_pairs(spark, landing, persons, sink, ckpt).awaitTermination()
    _land(_units(spark, [{"CRASH_ID": 1, "VEH_HNR_FL": "Y"}, {"CRASH_ID": 2, "VEH_HNR_FL": "Y"}]), landing)
    jobs.running_hit_and_run_pairs(spark, landing, persons, sink, ckpt).awaitTermination()
    # Crash 1 has two licensed persons and two flagged vehicles; crash 2 one of each ('y' is not a flag).
    assert jobs.current_hit_and_run_pairs(spark, sink).collect()[0][0] == 5


def test_speed_feed_reads_csv_arrivals(spark, tmp_path):
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    # Charge texts made up for the test.
    rows = [(1, 1, 1, "SPEEDING 74/60", "A123456789"), (2, 1, 1, "speeding", None), (3, 1, 1, "UNSAFE SPEED", None)]
    spark.createDataFrame(rows, schema.struct_of("charges")).coalesce(1).write.option("header", True).csv(landing)
    jobs.speeding_charge_feed(spark, landing, sink, ckpt, fmt="csv").awaitTermination()
    got = sorted((r["CRASH_ID"], r["CHARGE"]) for r in jobs.read_appended(spark, sink).collect())
    assert got == [(1, "SPEEDING 74/60"), (3, "UNSAFE SPEED")]

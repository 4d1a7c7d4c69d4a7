"""The whole report run: written CSV results, reruns, staged copies, and independence from partitioning."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import batch, report, upsert
from crashlens.sources import sinks, versioned
from crashlens.sources.sinks import write_csv, write_folder
from crashlens.sources.tables import declared_types, read_csv_inferred, read_csv_typed, read_tables


def _as_text(rows):
    """Rows as written to CSV and read back: values as text, empty text as null."""
    out = []
    for r in rows:
        out.append(tuple(None if v is None or v == "" else str(v) for v in r))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def report_run(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("report"))
    config = batch.ReportConfig(input_base=odd, output_root=root)
    counts = {r["analysis"]: r["rows"] for r in batch.run_report(spark, config).collect()}
    return root, counts


def test_report_writes_every_analysis_as_its_rows(spark, odd, report_run):
    root, counts = report_run
    for name in batch.ANALYSES:
        direct = getattr(jobs, name)(spark, odd)
        written = batch.read_report_result(spark, root, name)
        assert written.columns == direct.columns
        assert _as_text(written.collect()) == _as_text(direct.collect()), name
        assert counts[name] == direct.count()


def test_rerun_replaces_the_earlier_output(spark, odd, report_run):
    root, _ = report_run
    batch.run_report(spark, batch.ReportConfig(input_base=odd, output_root=root)).collect()
    for name in batch.ANALYSES:
        direct = getattr(jobs, name)(spark, odd)
        plain = spark.read.option("header", True).csv(f"{root}/{name}")
        assert plain.columns == direct.columns and _as_text(plain.collect()) == _as_text(direct.collect()), name


def test_a_folder_can_be_replaced_by_rows_read_from_it(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(10).write.parquet(path)
    for expected in (5, 3):
        write_folder(spark.read.parquet(path).where(f"id < {expected}"), path)
        assert spark.read.parquet(path).count() == expected


def test_staged_copies_are_clean(spark, report_run, tmp_path):
    root, _ = report_run
    again = batch.stage_clean_tables(batch.read_staged(spark, f"{root}/_staged"), str(tmp_path))
    for name, staged in again.items():
        assert staged.rows_kept == staged.rows_read and staged.missing_filled == 0, name


def test_nan_counts_as_missing_when_loading_by_manifest(spark, tmp_path):
    """Made-up file: a row with only NaN goes, a NaN beside a value becomes 0, and quoted text may hold a line break."""
    (tmp_path / "people.csv").write_text('CRASH_ID,PRSN_BAC_TEST_RSLT,DRVR_ZIP\n,NaN,\n7,NaN,"0 1\n2"\n7,0.1,NA\n')
    got = batch.load_manifest_tables(spark, str(tmp_path), {"drivers": "people.csv"}, str(tmp_path / "staged")).collect()
    assert [tuple(r) for r in got] == [("drivers", "people.csv", 3, 2, 1)]
    rows = batch.read_staged(spark, str(tmp_path / "staged"), ["drivers"])["drivers"].collect()
    assert sorted(map(tuple, rows)) == [(7, 0.0, "0 1\n2"), (7, 0.1, "NA")]


def test_models_apply_after_tables_were_staged(spark, sf0001, tmp_path):
    batch.load_and_clean_tables(spark, sf0001, str(tmp_path)).collect()
    assert jobs.fatality_risk_model_metrics(spark, sf0001).count() > 0


def test_rows_of_very_frequent_crashes_do_not_pile_up_in_one_task(spark, monkeypatch):
    """Made-up rows: a quarter each belongs to crash 7, to crash 8 and to none."""
    monkeypatch.setattr(upsert, "MANY_ROWS", 1000, raising=False)
    stored = spark.range(0, 40_000, 1, 8).selectExpr("CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN 8 WHEN 2 THEN id END AS CRASH_ID", "id AS v")
    extract = spark.createDataFrame([(8, -1), (10, -1), (None, -1)], "CRASH_ID long, v long")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = upsert.replace_crashes(stored, extract).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    ids = [7, 8, None, None]
    expected = [(i if i % 4 == 2 else ids[i % 4], i) for i in range(40_000) if i % 4 != 1 and i != 10]
    assert sorted((r["CRASH_ID"] or 0, r["v"]) for r in rows) == sorted((c or 0, v) for c, v in [*expected, (8, -1), (10, -1), (None, -1)])
    assert max(Counter(r["task"] for r in rows).values()) < 5000


class _Stopped(Exception):
    pass


@pytest.mark.parametrize("moves", range(0, 12))
def test_a_merge_stopped_after_any_move_can_be_run_again(spark, tmp_path, monkeypatch, moves):
    path = str(tmp_path / "t")
    spark.range(20).selectExpr("id % 10 AS CRASH_ID", "0 AS v").repartition(3).write.parquet(path)
    extract = spark.createDataFrame([(3, 1), (12, 1)], "CRASH_ID long, v int")
    done, move = [], sinks._Folder.move

    def stopping(self, source, target):
        if len(done) == moves:
            raise _Stopped
        done.append(target)
        move(self, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(sinks._Folder, "move", stopping)
        try:
            upsert.upsert_crashes(spark, path, extract)
        except _Stopped:
            pass
    upsert.upsert_crashes(spark, path, extract)
    expected = sorted([(i % 10, 0) for i in range(20) if i % 10 != 3] + [(3, 1), (12, 1)])
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == expected


def test_quoted_commas_survive_the_csv_round_trip(spark, report_run):
    root, _ = report_run
    styles = [r[0] for r in batch.read_report_result(spark, root, "top_ethnicity_by_body_style").collect()]
    assert "PASSENGER CAR, 4-DOOR" in styles


def test_results_do_not_depend_on_partitioning(spark, odd):
    tables = read_tables(spark, odd)
    shuffled = {name: df.repartition(7, F.rand(seed=3)) for name, df in tables.items()}
    for t in (tables, shuffled):
        t["result"] = report.speeding_makes(t["charges"], t["primary_persons"], t["units"])
    assert tables["result"].collect() == shuffled["result"].collect()
    a = report.top_ethnicity_by_body_style(tables["primary_persons"], tables["units"]).collect()
    b = report.top_ethnicity_by_body_style(shuffled["primary_persons"], shuffled["units"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_report_counts_match_direct_results(spark, sf0001, tmp_path):
    counts = jobs.crash_report_batch(spark, sf0001, output_root=str(tmp_path / "r"))
    got = {r["analysis"]: r["rows"] for r in counts.collect()}
    assert got["male_fatality_crashes"] == 1 and got["two_wheeler_count"] == 1
    assert got["fatal_no_airbag_makes"] == jobs.fatal_no_airbag_makes(spark, sf0001).count()
    assert os.path.isdir(tmp_path / "r" / "speeding_makes")


def test_report_from_csv_input_equals_parquet_input(spark, sf0001, tmp_path):
    csv_base = str(tmp_path / "csv")
    for name, df in read_tables(spark, sf0001).items():
        write_csv(df, f"{csv_base}/{'restrict' if name == 'restrictions' else name}.csv")
    config = batch.ReportConfig(csv_base, str(tmp_path / "a"), input_format="csv", files={"restrictions": "restrict.csv"})
    from_csv = batch.run_report(spark, config)
    from_parquet = batch.run_report(spark, batch.ReportConfig(sf0001, str(tmp_path / "b")))
    assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, from_parquet.collect()))
    for name in batch.ANALYSES:
        a = batch.read_report_result(spark, str(tmp_path / "a"), name).collect()
        b = batch.read_report_result(spark, str(tmp_path / "b"), name).collect()
        assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr), name


def test_report_can_reuse_staged_copies(spark, sf0001, tmp_path):
    stage = str(tmp_path / "stage")
    batch.load_and_clean_tables(spark, sf0001, stage)
    before = versioned.committed_runs(spark, f"{stage}/units")
    config = batch.ReportConfig(sf0001, str(tmp_path / "out"), stage_root=stage, reuse_staged=True)
    counts = {r["analysis"]: r["rows"] for r in batch.run_report(spark, config).collect()}
    assert versioned.committed_runs(spark, f"{stage}/units") == before
    assert counts["speeding_makes"] == jobs.speeding_makes(spark, sf0001).count()


def test_csv_read_with_inference_and_with_declared_types(spark, sf0001, tmp_path):
    path = str(tmp_path / "persons.csv")
    write_csv(spark.read.parquet(f"{sf0001}/primary_persons.parquet"), path)
    inferred = read_csv_inferred(spark, path)
    typed = read_csv_typed(spark, path, declared_types("primary_persons"))
    assert inferred.count() == typed.count() == spark.read.parquet(f"{sf0001}/primary_persons.parquet").count()
    assert dict(typed.dtypes)["DRVR_ZIP"] == "string" and dict(typed.dtypes)["CRASH_ID"] == "bigint"
    assert dict(inferred.dtypes)["CRASH_ID"] in ("int", "bigint")


def test_newest_version_wins_for_writes_in_the_same_second(spark, tmp_path):
    root = str(tmp_path / "table")
    for value in range(3):
        versioned.write_version(spark.range(1).selectExpr(f"{value} AS v"), root)
    assert versioned.read_latest(spark, root).collect()[0]["v"] == 2
    runs = versioned.committed_runs(spark, root)
    assert runs == sorted(runs) and len(runs) == 3

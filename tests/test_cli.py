"""The command line, run in the test's Spark session."""

from __future__ import annotations

from crashlens.__main__ import main


def test_show_prints_an_analysis(spark, sf0001, capsys):
    main(["show", "two_wheeler_count", "--input", sf0001])
    assert "two_wheelers_count" in capsys.readouterr().out


def test_report_writes_every_result(spark, sf0001, tmp_path, capsys):
    out = str(tmp_path / "report")
    main(["report", "--input", sf0001, "--output", out])
    printed = capsys.readouterr().out
    assert "speeding_makes" in printed and "male_fatality_crashes" in printed
    assert spark.read.option("header", True).csv(f"{out}/speeding_makes").count() > 0

"""Reading extracts handed over as text files."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from crashlens.sources import tables


@pytest.mark.parametrize("text, whole", [('"a, ""b"" c"', False), ('""', False), ("plain", False), ('"a\nb"', True), ('"a ""\n"" b"', True)])
def test_a_large_csv_file_is_read_in_parts_unless_quotes_span_lines(spark, tmp_path, monkeypatch, text, whole):
    """Made-up file of 20,000 rows."""
    monkeypatch.setattr(tables, "LARGE_FILE", 1000)
    (tmp_path / "people.csv").write_text("CRASH_ID,DRVR_ZIP\n" + "".join(f"{i},{text}\n" for i in range(20_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        got = tables.read_csv_typed(spark, str(tmp_path / "people.csv"), {"CRASH_ID": T.LongType()}, **tables.QUOTED_LINES)
        assert (got.rdd.getNumPartitions() == 1) == whole
        value = text[1:-1].replace('""', '"') if text[0] == '"' else text
        assert sorted(map(tuple, got.collect())) == [(i, value or None) for i in range(20_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)

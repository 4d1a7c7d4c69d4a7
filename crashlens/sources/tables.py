"""Readers for the crash-extract tables.

Tables are addressed by name under one base location (``<base>/<name>.parquet`` by default), which may be a
local folder or any URI Spark can read. Parquet is the normal format: it gives column pruning and filter
pushdown for free. CSV readers exist for extracts handed over as text files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schema


# For files whose quoted text may hold line breaks and doubled quotes. A file that does hold such line breaks is read by one
# task, so large extracts of that kind should come as folders of many files.
QUOTED_LINES = {"multiLine": "true", "escape": '"'}
LARGE_FILE = 128 * 1024 * 1024  # bytes; larger ones are worth a look whether they can be read in parts


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet", file: str | None = None) -> DataFrame:
    """Read one table by name from a base location.

    Parquet keeps its own schema; CSV files are read with the table's declared types (no inference pass).
    """
    path = f"{base.rstrip('/')}/{file}" if file else table_path(base, name, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_csv_typed(spark, path, declared_types(name))
    raise ValueError(f"unsupported table format: {fmt}")


def read_tables(
    spark: SparkSession, base: str, names: Iterable[str] = schema.TABLE_NAMES, fmt: str = "parquet",
    files: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Load every named table under one base location, keyed by its name.

    ``files`` is a manifest: it gives the file names of tables that are not called ``<name>.<fmt>``.
    """
    return {name: read_table(spark, base, name, fmt, (files or {}).get(name)) for name in names}


def read_manifest(spark: SparkSession, base: str, manifest: Mapping[str, str]) -> dict[str, DataFrame]:
    """Load CSV files under the names that ``manifest`` gives them: table name to file name under ``base``.

    A column's type follows from its own name, so tables may have any name.
    """
    types = {name: kind for table in schema.COLUMNS for name, kind in declared_types(table).items()}
    return {name: read_csv_typed(spark, f"{base.rstrip('/')}/{file}", types, **QUOTED_LINES) for name, file in manifest.items()}


def declared_types(table: str) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in schema.struct_of(table).fields}


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of a headered CSV file or folder (reads one line, not the data)."""
    first = spark.read.option("header", False).option("inferSchema", False).csv(path).limit(1).collect()
    if not first:
        return []
    return [str(v) for v in first[0]]


def _must_stay_whole(spark: SparkSession, path: str) -> bool:
    """Whether CSV files can't be cut at any line end, or are too small to gain from it.

    A line may be cut off if every quote in it belongs to a quoted field that the line also closes. Lines of spaces only
    count as rows just where files are read whole.
    """
    if spark.read.format("binaryFile").load(path).where(F.col("length") > LARGE_FILE).select("length").isEmpty():
        return True
    line = F.col("value")
    left = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), '(^|,)"[^"]*"(?=,|$)', "$1")
    unsafe = (line.contains('"') & left.contains('"')) | line.rlike(r"^[\x00-\x20]+$")
    return not spark.read.text(path).where(unsafe).isEmpty()


def read_csv_typed(spark: SparkSession, path: str, declared: Mapping[str, T.DataType], **options) -> DataFrame:
    """Read headered CSV with declared column types and no inference scan.

    The header is read first so that columns bind by name: declared columns get their declared type and any
    unknown extra column is kept as a string. Empty fields come back as null. ZIP codes and similar text stay
    text, so leading zeros survive. Pass ``**QUOTED_LINES`` for files that may have line breaks inside quoted text; large
    files without any are still read in parts.
    """
    if options == QUOTED_LINES and not _must_stay_whole(spark, path):
        options["multiLine"] = "false"
    names = read_csv_header(spark, path)
    fields = [T.StructField(n, declared.get(n, T.StringType()), True) for n in names]
    reader = spark.read.option("header", True).option("enforceSchema", True).option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.schema(T.StructType(fields)).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read headered CSV, inferring column types from the data (one extra scan of the file)."""
    reader = spark.read.option("header", True).option("inferSchema", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)

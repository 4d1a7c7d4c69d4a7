"""Data-quality views of the extract and the validation of person and vehicle rows.

The extract arrives unvalidated: rows are re-sent, keys are missing, labels vary in case and spacing and
some rows point at crashes or vehicles that no other table knows. These jobs measure that dirt and split the
rows into valid and quarantined ones with the reasons they failed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schema
from crashlens.functions.labels import folded, is_blank
from crashlens.operators.components import min_label_components
from crashlens.operators.dedup import keys_present, repeated, row_digest
from crashlens.sources import versioned

CRASH = "CRASH_ID"
VEHICLE = ["CRASH_ID", "UNIT_NBR"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --- repeated rows ------------------------------------------------------------------------------------


def duplicate_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, repeats (rows minus distinct rows) and rows that occur more than once.

    Rows are equal when equal in every column, nulls equal to nulls; the all-null row is a row like others.
    """

    def one(name: str, df: DataFrame) -> DataFrame:
        groups = df.select(row_digest(df).alias("row")).groupBy("row").agg(F.count(F.lit(1)).alias("n"))
        stats = groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count(F.when(F.col("n") > 1, 1)).alias("repeated_groups"),
        )
        return stats.select(
            F.lit(name).alias("table"), "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeats"), "repeated_groups",
        )

    return _union([one(name, df) for name, df in tables.items()])


def _all_columns(table: str) -> str:
    return ", ".join(schema.column_names(table))


DUPLICATE_ROWS_BY_TABLE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
  CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS repeats, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM {t} GROUP BY {_all_columns(t)}) g"""
    for t in schema.TABLE_NAMES
)


# --- keys without a partner ---------------------------------------------------------------------------


def orphan_crash_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Crash ids of the non-vehicle tables that no vehicle row has, with the number of rows naming them."""
    known = tables["units"].where(F.col(CRASH).isNotNull()).select(CRASH).distinct()
    parts = []
    for name, df in tables.items():
        if name == "units":
            continue
        per_crash = df.where(F.col(CRASH).isNotNull()).groupBy(CRASH).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(per_crash.join(known, on=CRASH, how="left_anti").select(F.lit(name).alias("table"), CRASH, "rows"))
    return _union(parts)


ORPHAN_CRASH_IDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", CRASH_ID, count(*) AS rows FROM {t}
WHERE CRASH_ID IS NOT NULL AND CRASH_ID NOT IN (SELECT CRASH_ID FROM units WHERE CRASH_ID IS NOT NULL)
GROUP BY CRASH_ID"""
    for t in schema.TABLE_NAMES if t != "units"
)


def units_without_person(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct vehicles (crash, unit) with no person row of their own, per unit description (null included)."""
    vehicles = units.where(keys_present(VEHICLE)).select(*VEHICLE, "UNIT_DESC_ID").distinct()
    with_person = persons.where(keys_present(VEHICLE)).select(*VEHICLE).distinct()
    lonely = vehicles.join(with_person, on=VEHICLE, how="left_anti")
    return lonely.groupBy("UNIT_DESC_ID").agg(F.count(F.lit(1)).alias("vehicles"))


UNITS_WITHOUT_PERSON_SQL = """
SELECT UNIT_DESC_ID, count(*) AS vehicles FROM (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, UNIT_DESC_ID FROM units u
  WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM primary_persons p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR)) t
GROUP BY UNIT_DESC_ID
"""


def persons_without_vehicle(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct person rows whose (crash, unit) matches no vehicle row, or whose crash or unit is null."""
    vehicles = units.where(keys_present(VEHICLE)).select(*VEHICLE).distinct()
    return persons.join(vehicles, on=VEHICLE, how="left_anti").select(*persons.columns).distinct()


PERSONS_WITHOUT_VEHICLE_SQL = """
SELECT DISTINCT * FROM primary_persons p WHERE NOT EXISTS (
  SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
"""


def repeat_vehicles(units: DataFrame) -> DataFrame:
    """VINs found in two or more distinct crashes, with the crash ids in ascending order."""
    pairs = units.where(F.col("VIN").isNotNull() & F.col(CRASH).isNotNull()).select("VIN", CRASH).distinct()
    per_vin = pairs.groupBy("VIN").agg(
        F.count(F.lit(1)).alias("crashes"), F.array_sort(F.collect_list(CRASH)).alias("crash_ids")
    )
    return per_vin.where(F.col("crashes") >= 2)


REPEAT_VEHICLES_SQL = """
SELECT VIN, count(*) AS crashes, list_sort(list(CRASH_ID)) AS crash_ids
FROM (SELECT DISTINCT VIN, CRASH_ID FROM units WHERE VIN IS NOT NULL AND CRASH_ID IS NOT NULL) t
GROUP BY VIN HAVING count(*) >= 2
"""


# --- nulls, blanks and label variants -----------------------------------------------------------------


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, null cells and blank text cells (empty or only white space)."""
    parts = []
    for name, df in tables.items():
        types = {f.name: f.dataType for f in df.schema.fields}
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}"))
            blank = F.count(F.when(is_blank(c), 1)) if isinstance(types[c], T.StringType) else F.lit(0).cast("bigint")
            aggs.append(blank.alias(f"_b{i}"))
        stats = df.agg(*aggs)
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls"), F.col(f"_b{i}").alias("blanks"))
            for i, c in enumerate(df.columns)
        ])).alias("cell")
        parts.append(stats.select(F.lit(name).alias("table"), F.col("_rows").alias("rows"), cells).select(
            "table", "cell.column", "rows", "cell.nulls", "cell.blanks"
        ))
    return _union(parts)


def _null_profile_sql() -> str:
    parts = []
    for t in schema.TABLE_NAMES:
        for name, kind in schema.COLUMNS[t]:
            blanks = (f"count(*) FILTER (WHERE regexp_replace({name}, '\\s', '', 'g') = '')"
                      if kind == "string" else "CAST(0 AS BIGINT)")
            parts.append(f"""SELECT '{t}' AS "table", '{name}' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE {name} IS NULL) AS nulls, {blanks} AS blanks FROM {t}""")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

# Free-text and identifier columns, which are not code labels.
NOT_CODED = ("VIN", "VEH_MOD_ID", "DRVR_ZIP")


def coded_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in NOT_CODED]


def label_variants(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Labels of one coded column that differ only in case or spacing: per (table, column, folded form) with
    two or more raw spellings, the spellings in ascending order and the rows carrying any of them."""

    def one(name: str, df: DataFrame) -> DataFrame:
        cols = coded_columns(df)
        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in cols
        ])).alias("cell")).select("cell.column", "cell.label").where(F.col("label").isNotNull())
        per_label = cells.groupBy("column", "label").agg(F.count(F.lit(1)).alias("n"))
        per_form = per_label.groupBy("column", folded("label").alias("form")).agg(
            F.count(F.lit(1)).alias("spellings"),
            # Only spellings of one label, so the list stays small.
            F.array_sort(F.collect_list("label")).alias("variants"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        return per_form.where(F.col("spellings") >= 2).select(
            F.lit(name).alias("table"), "column", "form", "variants", "rows"
        )

    return one("units", units).unionByName(one("primary_persons", persons))


def _label_variants_sql() -> str:
    parts = []
    for t in ("units", "primary_persons"):
        for name, kind in schema.COLUMNS[t]:
            if kind == "string" and name not in NOT_CODED:
                parts.append(f"SELECT '{t}' AS t, '{name}' AS c, {name} AS label FROM {t}")
    cells = "\nUNION ALL\n".join(parts)
    return f"""WITH cells AS ({cells}),
per_label AS (SELECT t, c, label, count(*) AS n FROM cells WHERE label IS NOT NULL GROUP BY t, c, label)
SELECT t AS "table", c AS "column", upper(trim(regexp_replace(label, '\\s+', ' ', 'g'))) AS form,
  list_sort(list(label)) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM per_label GROUP BY t, c, form HAVING count(*) >= 2"""


LABEL_VARIANTS_SQL = _label_variants_sql()


# --- validation and quarantine ------------------------------------------------------------------------


def _flag(cond: Column, name: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))


def _negative_count() -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in schema.COUNT_COLUMNS])


def _with_repeat_flag(df: DataFrame) -> DataFrame:
    """Mark every copy of a row but one as a repeat (``_repeat``).

    Equal rows are interchangeable, so they are counted and written out again as often as they came, all but one
    marked. Counting combines the copies before the shuffle.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return repeated(counted, "_copies", "_number").select(*df.columns, (F.col("_number") > 0).alias("_repeat"))


def _with_reasons(df: DataFrame, checks: list[Column]) -> DataFrame:
    checked = _with_repeat_flag(df)
    reasons = F.filter(F.array(*checks, _flag(F.col("_repeat"), "repeat")), lambda x: x.isNotNull())
    return checked.select(*df.columns, reasons.alias("reasons"))


ZIP_PATTERN = r"^[0-9]{5}(-[0-9]{4})?\z"
# Seventeen characters from digits and capital letters, without I, O and Q.
VIN_PATTERN = r"^[0-9A-HJ-NPR-Z]{17}\z"


def validate_persons(persons: DataFrame) -> DataFrame:
    """Every person row unchanged plus ``reasons``: the failed checks, in order (empty when valid)."""
    checks = [
        _flag(F.col(CRASH).isNull(), "null_crash"),
        _flag(F.col("UNIT_NBR").isNull() | F.col("PRSN_NBR").isNull(), "null_unit"),
        _flag(F.col("PRSN_AGE").isNotNull() & ~F.col("PRSN_AGE").between(1, 120), "bad_age"),
        _flag(F.col("DRVR_ZIP").isNotNull() & ~F.col("DRVR_ZIP").rlike(ZIP_PATTERN), "bad_zip"),
        _flag(_negative_count(), "negative_count"),
    ]
    return _with_reasons(persons, checks)


def validate_units(units: DataFrame) -> DataFrame:
    """Every vehicle row unchanged plus ``reasons``: the failed checks, in order (empty when valid)."""
    checks = [
        _flag(F.col(CRASH).isNull(), "null_crash"),
        _flag(F.col("UNIT_NBR").isNull(), "null_unit"),
        _flag(F.col(CRASH) == schema.PLACEHOLDER_CRASH_ID, "placeholder_crash"),
        _flag(F.col("VEH_MOD_YEAR").isNotNull() & ~F.col("VEH_MOD_YEAR").between(1900, 2030), "bad_year"),
        _flag(F.col("VIN").isNotNull() & ~F.col("VIN").rlike(VIN_PATTERN), "bad_vin"),
        _flag(_negative_count(), "negative_count"),
    ]
    return _with_reasons(units, checks)


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid rows (without ``reasons``) and the quarantined rows (with them)."""
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantined = checked.where(F.size("reasons") > 0)
    return valid, quarantined


def write_validated(checked: DataFrame, out: str) -> str:
    """Write checked rows as a new version of the validated table under ``out`` and return its path.

    The version holds two partitions, ``status=clean`` (valid rows; their ``reasons`` are empty) and
    ``status=quarantine`` (failing rows with their reasons), written by one job, so the checks and the repeat
    tagging run once. Readers take one side with :func:`read_validated`, which prunes the other partition.
    """
    status = F.when(F.size("reasons") == 0, "clean").otherwise("quarantine").alias("status")
    return versioned.write_version(checked.select("*", status), out, partition_by=["status"])


def read_validated(checked: DataFrame, path: str, status: str) -> DataFrame:
    """The clean or the quarantined rows (``status`` 'clean' or 'quarantine') of ``checked`` as written to ``path``."""
    known = checked.select("*", F.lit(status).alias("status")).schema  # an empty table leaves no file to tell it
    rows = checked.sparkSession.read.schema(known).parquet(path).where(F.col("status") == status).drop("status")
    return rows.drop("reasons") if status == "clean" else rows


def _validation_sql(table: str, checks: list[tuple[str, str]]) -> str:
    cols = _all_columns(table)
    cases = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in checks)
    return f"""WITH r AS (SELECT *, row_number() OVER (PARTITION BY {cols}) AS copy FROM {table})
SELECT {cols}, list_filter([{cases}, CASE WHEN copy > 1 THEN 'repeat' END], lambda x: x IS NOT NULL) AS reasons FROM r"""


_NEGATIVE = " OR ".join(f"coalesce({c} < 0, false)" for c in schema.COUNT_COLUMNS)

VALIDATE_PERSONS_SQL = _validation_sql("primary_persons", [
    ("null_crash", "CRASH_ID IS NULL"),
    ("null_unit", "UNIT_NBR IS NULL OR PRSN_NBR IS NULL"),
    ("bad_age", "PRSN_AGE IS NOT NULL AND PRSN_AGE NOT BETWEEN 1 AND 120"),
    ("bad_zip", "DRVR_ZIP IS NOT NULL AND NOT regexp_full_match(DRVR_ZIP, '[0-9]{5}(-[0-9]{4})?')"),
    ("negative_count", _NEGATIVE),
])

VALIDATE_UNITS_SQL = _validation_sql("units", [
    ("null_crash", "CRASH_ID IS NULL"),
    ("null_unit", "UNIT_NBR IS NULL"),
    ("placeholder_crash", f"CRASH_ID = {schema.PLACEHOLDER_CRASH_ID}"),
    ("bad_year", "VEH_MOD_YEAR IS NOT NULL AND VEH_MOD_YEAR NOT BETWEEN 1900 AND 2030"),
    ("bad_vin", "VIN IS NOT NULL AND NOT regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}')"),
    ("negative_count", _NEGATIVE),
])


def vin_crash_components(units: DataFrame) -> DataFrame:
    """Clusters of crashes linked by shared VINs, following chains of links.

    Only VINs found in two or more crashes link anything, so the graph keeps just those; every crash left in
    it belongs to a cluster of at least two. Columns: CRASH_ID, component (smallest crash id of the
    cluster) and crashes (the cluster's size).
    """
    pairs = units.where(F.col("VIN").isNotNull() & F.col(CRASH).isNotNull()).select("VIN", CRASH).distinct()
    shared = pairs.groupBy("VIN").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("VIN")
    edges = pairs.join(shared, on="VIN", how="left_semi")
    components = min_label_components(edges, node=CRASH, item="VIN")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("crashes"))
    return components.join(sizes, on="component").select(CRASH, "component", "crashes")

"""The whole report run: load, clean once, stage, analyse and write.

Cleaning needs every column of a row (the all-null test), so a report that cleaned inside each analysis
would read every table in full ten times over. The run instead cleans each table once, stages the cleaned
copy as Parquet and runs all ten analyses on the staged copies, where column pruning and filter pushdown
work again. Staged copies are new versions (:mod:`crashlens.sources.versioned`), and each run reads exactly
those it staged. Results replace what their folders held before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.operators.cleaning import any_present, clean, is_missing
from crashlens.plans import report
from crashlens.plans.sqltext import missing_sql
from crashlens.sources import versioned
from crashlens.sources.sinks import write_csv
from crashlens.sources.tables import read_manifest, read_tables


# Independent write jobs submitted at once: Spark runs them side by side, which fills the slots that each
# job's narrow final stages leave idle.
PARALLEL_JOBS = 4

T = TypeVar("T")


def _run_all(tasks: Iterable[Callable[[], T]], workers: int = PARALLEL_JOBS) -> list[T]:
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(task) for task in tasks]]


@dataclass
class Staged:
    """A cleaned copy of a table: where it lies and what cleaning did to the rows."""

    path: str
    rows_read: int
    rows_kept: int
    missing_filled: int


def _stage(df: DataFrame, root: str, run: str) -> Staged:
    """Write the cleaned copy of ``df`` and count rows and filled cells.

    The figures take a pass of their own. Observing them during the write would leave the session unable to apply models.
    """
    kept = any_present(df, df.columns)
    missing = reduce(lambda a, b: a + b, [is_missing(df, c).cast("bigint") for c in df.columns])
    figures = df.agg(
        F.count(F.lit(1)).alias("rows_read"), F.count(F.when(kept, 1)).alias("rows_kept"),
        F.coalesce(F.sum(F.when(kept, missing)), F.lit(0)).alias("missing_filled")).first()
    return Staged(versioned.write_version(clean(df), root, run=run), **figures.asDict())


def stage_clean_tables(tables: Mapping[str, DataFrame], root: str, run: str | None = None) -> dict[str, Staged]:
    """Write the cleaned copy of every table as a new version under ``<root>/<table>``."""
    run = run or versioned.run_name()
    staged = _run_all([lambda name=name: _stage(tables[name], f"{root}/{name}", run) for name in tables])
    return dict(zip(tables, staged))


def read_staged(spark: SparkSession, root: str, names=schema.TABLE_NAMES) -> dict[str, DataFrame]:
    """The newest staged cleaned copy of each table."""
    return {name: versioned.read_latest(spark, f"{root}/{name}") for name in names}


def staged_together(spark: SparkSession, root: str, names=schema.TABLE_NAMES) -> dict[str, str] | None:
    """The paths of the newest staged copies that one run made of all tables, or None."""
    runs = [{path.rpartition("/")[2] for path in versioned.committed_runs(spark, f"{root}/{name}")} for name in names]
    common = set.intersection(*runs)
    return {name: f"{root}/{name}/{max(common)}" for name in names} if common else None


def load_and_clean_tables(spark: SparkSession, base: str, stage_root: str, fmt: str = "parquet") -> DataFrame:
    """Load the six tables, stage their cleaned copies under ``stage_root`` and return the cleaning figures."""
    staged = stage_clean_tables(read_tables(spark, base, fmt=fmt), stage_root)
    return spark.createDataFrame(
        [(name, s.rows_read, s.rows_kept, s.missing_filled) for name, s in staged.items()],
        "table string, rows_read bigint, rows_kept bigint, nulls_filled bigint")


def load_manifest_tables(spark: SparkSession, base: str, manifest: Mapping[str, str], stage_root: str) -> DataFrame:
    """Load the CSV files that ``manifest`` names and stage their cleaned copies.

    ``manifest`` maps the name under which later jobs find a table to its file under ``base``. The cleaned copies lie
    under ``<stage_root>/<name>``, where :func:`read_staged` finds them. Returns a row per entry: table, file, rows_read,
    rows_kept (those with any value) and missing_filled (cells of kept rows that were null, empty text or NaN).
    """
    staged = stage_clean_tables(read_manifest(spark, base, manifest), stage_root)
    return spark.createDataFrame(
        [(name, manifest[name], s.rows_read, s.rows_kept, s.missing_filled) for name, s in staged.items()],
        "table string, file string, rows_read bigint, rows_kept bigint, missing_filled bigint")


# The ten analyses of the report, by result name, over cleaned tables.
ANALYSES: dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]] = {
    "male_fatality_crashes": lambda t: report.male_fatality_crashes(t["primary_persons"], clean_input=False),
    "two_wheeler_count": lambda t: report.two_wheeler_count(t["units"], clean_input=False),
    "fatal_no_airbag_makes": lambda t: report.fatal_no_airbag_makes(t["primary_persons"], t["units"], clean_input=False),
    "licensed_hit_and_run": lambda t: report.licensed_hit_and_run(t["units"], t["primary_persons"], clean_input=False),
    "top_non_female_state": lambda t: report.top_non_female_state(t["primary_persons"], clean_input=False),
    "casualty_makes_3_to_5": lambda t: report.casualty_makes_3_to_5(t["units"], clean_input=False),
    "top_ethnicity_by_body_style": lambda t: report.top_ethnicity_by_body_style(
        t["primary_persons"], t["units"], clean_input=False),
    "alcohol_crash_zips": lambda t: report.alcohol_crash_zips(t["primary_persons"], t["units"], clean_input=False),
    "insured_high_damage_crashes": lambda t: report.insured_high_damage_crashes(
        t["damages"], t["units"], clean_input=False),
    "speeding_makes": lambda t: report.speeding_makes(
        t["charges"], t["primary_persons"], t["units"], clean_input=False),
}


@dataclass
class ReportConfig:
    """Where a report run reads and writes.

    ``input_base`` holds ``<table>.<input_format>`` for the six tables, or the file that ``files`` names; ``output_root`` gets one folder per
    analysis; ``stage_root`` keeps the cleaned copies (by default ``<output_root>/_staged``). With
    ``reuse_staged`` the newest copies that one run staged of all tables are used as they are (for instance
    after :func:`load_and_clean_tables`), which saves rewriting the whole extract; otherwise the run cleans
    and stages every table itself.
    """

    input_base: str
    output_root: str
    input_format: str = "parquet"
    stage_root: str | None = None
    csv_options: dict[str, str] = field(default_factory=dict)
    reuse_staged: bool = False
    files: dict[str, str] = field(default_factory=dict)


def run_report(spark: SparkSession, config: ReportConfig) -> DataFrame:
    """Run the whole report and return, per analysis, the number of data rows written to its CSV folder.

    Scalar answers are written as one-row tables named by their answer column. The returned counts are read
    back from the written folders.
    """
    run = versioned.run_name()
    stage_root = config.stage_root or f"{config.output_root.rstrip('/')}/_staged"
    paths = staged_together(spark, stage_root) if config.reuse_staged else None
    if paths is None:
        tables = read_tables(spark, config.input_base, fmt=config.input_format, files=config.files)
        paths = {name: s.path for name, s in stage_clean_tables(tables, stage_root, run=run).items()}
    staged = {name: spark.read.parquet(path) for name, path in paths.items()}

    def write(name: str) -> str:
        target = f"{config.output_root.rstrip('/')}/{name}"
        write_csv(ANALYSES[name](staged), target, **config.csv_options)
        return target

    names = list(ANALYSES)
    written = _run_all([lambda name=name: write(name) for name in names])
    counts = [
        spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("analysis"), "rows")
        for name, path in zip(names, written)
    ]
    return reduce(DataFrame.unionByName, counts)


def read_report_result(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """The written result of one analysis, as text columns."""
    return spark.read.option("header", True).csv(f"{output_root.rstrip('/')}/{name}")


def _clean_stats_sql() -> str:
    parts = []
    for t in schema.TABLE_NAMES:
        missing = [missing_sql(name, kind) for name, kind in schema.COLUMNS[t]]
        kept = " OR ".join(f"NOT ({m})" for m in missing)
        nulls = " + ".join(f"CAST({m} AS BIGINT)" for m in missing)
        parts.append(f"""SELECT '{t}' AS "table", count(*) AS rows_read, count(*) FILTER (WHERE {kept}) AS rows_kept,
  CAST(coalesce(sum({nulls}) FILTER (WHERE {kept}), 0) AS BIGINT) AS nulls_filled FROM {t}""")
    return "\nUNION ALL\n".join(parts)


LOAD_AND_CLEAN_TABLES_SQL = _clean_stats_sql()

CRASH_REPORT_BATCH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS analysis, count(*) AS rows FROM ({getattr(report, name.upper() + '_SQL')}) t_{name}"
    for name in ANALYSES
)

"""Structured Streaming jobs over crash-table files arriving in a landing folder.

Files (Parquet by default, or headered CSV with ``fmt="csv"``) may arrive in any order and split in any way;
every job's final result is the same as the batch analysis over all rows. Progress and aggregation state live
in the query's checkpoint location, so a job that is stopped and started again resumes where it left off,
without losing or repeating rows.

Two kinds of output:

* Row streams (cleaned rows, speeding charges, first copies of rows) are appended to a Parquet file sink.
  Its metadata log records which files each micro-batch committed, so readers see every row exactly once.
* Running aggregates run in update mode: each micro-batch emits only the keys it changed, and those rows are
  appended to an update log tagged with the batch id. The current value of a key is its row from the latest
  batch (:func:`latest_values`). A batch that is replayed after a failure writes the same rows again, which
  leaves the latest value unchanged. :func:`compact_updates` folds the log into a base version so that
  readers need not read every batch since the stream began.

The default trigger processes everything that has arrived and stops (``availableNow``), which suits
scheduled runs; pass ``{"processingTime": "1 minute"}`` to keep a job running.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens import schema
from crashlens.functions.predicates import contains_any_case, contains_text
from crashlens.operators.cleaning import clean, cleaned_columns
from crashlens.operators.dedup import row_digest
from crashlens.sources import versioned

AVAILABLE_NOW = {"availableNow": True}
BATCH_COLUMN = "_batch"
_BATCH_DIGITS = 12
_BASE = "base"


def arriving(spark: SparkSession, landing: str, table: str, fmt: str = "parquet",
             max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of ``table`` files landing in ``landing``, read with the table's declared schema."""
    reader = spark.readStream.schema(schema.struct_of(table)).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(landing)


def _append_rows(rows: DataFrame, sink: str, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    return (
        rows.writeStream.queryName(name).format("parquet").outputMode("append")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .trigger(**trigger).start()
    )


def _log_updates(updates: DataFrame, sink: str, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run = f"run=b{batch_id:0{_BATCH_DIGITS}d}-{uuid.uuid4().hex[:8]}"
        versioned.write_version(batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")), sink, run=run)

    return (
        updates.writeStream.queryName(name).outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def read_appended(spark: SparkSession, sink: str) -> DataFrame:
    """Rows committed to a Parquet file sink, each exactly once."""
    return spark.read.parquet(sink)


def _batch_of(run_path: str) -> int:
    name = run_path.rstrip("/").rsplit("/", 1)[-1]
    return int(name[len("run=b"):len("run=b") + _BATCH_DIGITS])


def live_runs(spark: SparkSession, sink: str) -> list[str]:
    """The committed runs a reader needs: the newest compacted base and the batches after it."""
    runs = versioned.committed_runs(spark, sink)
    bases = [r for r in runs if r.endswith(f"-{_BASE}")]
    if not bases:
        return runs
    base = max(bases, key=_batch_of)
    return [base] + [r for r in runs if _batch_of(r) > _batch_of(base)]


def latest_values(spark: SparkSession, sink: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame | None:
    """The current value of every key of an update log: its row from the latest committed batch.

    Returns None while nothing has been committed.
    """
    runs = live_runs(spark, sink)
    if not runs:
        return None
    log = spark.read.parquet(*runs)
    latest = F.max_by(F.struct(*[F.col(v) for v in values], F.col(BATCH_COLUMN)), F.col(BATCH_COLUMN)).alias("_v")
    grouped = log.groupBy(*keys).agg(latest) if keys else log.agg(latest)
    return grouped.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [*values, BATCH_COLUMN]])


def compact_updates(spark: SparkSession, sink: str, keys: Sequence[str], values: Sequence[str]) -> str | None:
    """Fold an update log into a base version holding the current value of every key.

    Readers then start from the newest base and read only the batches committed after it, instead of every
    batch since the stream began. Each key keeps the batch id of its value, so later updates still win.
    Older runs stay where they are. Safe to run while the stream is running.
    """
    current = latest_values(spark, sink, keys, values)
    if current is None:
        return None
    last = current.agg(F.max(BATCH_COLUMN)).first()[0]
    return versioned.write_version(current, sink, run=f"run=b{last:0{_BATCH_DIGITS}d}-{_BASE}")


# --- row streams --------------------------------------------------------------------------------------


def ingest_clean_units(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                       trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
                       fmt: str = "parquet") -> StreamingQuery:
    """Clean arriving vehicle rows (all-null rows dropped, nulls filled) and append them to the cleaned table."""
    rows = clean(arriving(spark, landing, "units", fmt, max_files_per_trigger))
    return _append_rows(rows, sink, checkpoint, trigger, "ingest_clean_units")


def speeding_charge_feed(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                         trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
                         fmt: str = "parquet") -> StreamingQuery:
    """Forward arriving charge rows whose CHARGE contains upper-case SPEED, unchanged."""
    charges = arriving(spark, landing, "charges", fmt, max_files_per_trigger)
    return _append_rows(charges.where(contains_text("CHARGE", "SPEED")), sink, checkpoint, trigger,
                        "speeding_charge_feed")


def dedup_units(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> StreamingQuery:
    """Append the first copy of every distinct vehicle row, however far apart its copies arrive.

    The state store keeps a 32-byte digest of every row seen and grows with their number; on large streams run it
    with the RocksDB state store provider.
    """
    units = arriving(spark, landing, "units", fmt, max_files_per_trigger)
    first = units.withColumn("_row", row_digest(units)).dropDuplicates(["_row"]).drop("_row")
    return _append_rows(first, sink, checkpoint, trigger, "dedup_units")


# --- running aggregates -------------------------------------------------------------------------------


def running_two_wheeler_count(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                              trigger: dict = AVAILABLE_NOW,
                              max_files_per_trigger: int | None = None, fmt: str = "parquet") -> StreamingQuery:
    """A running count of cleaned vehicle rows whose body style mentions a motorcycle."""
    units = arriving(spark, landing, "units", fmt, max_files_per_trigger)
    # A filled row has style '' and never matches, so no all-null test is needed.
    styles = cleaned_columns(units, ["VEH_BODY_STYL_ID"], filled_row_can_match=False)
    count = styles.where(contains_any_case("VEH_BODY_STYL_ID", "MOTORCYCLE")).agg(
        F.count(F.lit(1)).alias("two_wheelers_count")
    )
    return _log_updates(count, sink, checkpoint, trigger, "running_two_wheeler_count")


def running_casualties_by_make(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                               trigger: dict = AVAILABLE_NOW,
                               max_files_per_trigger: int | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Running injury and death totals per cleaned make ('' and 'NA' included)."""
    units = clean(arriving(spark, landing, "units", fmt, max_files_per_trigger))
    totals = units.groupBy("VEH_MAKE_ID").agg(
        F.sum("TOT_INJRY_CNT").alias("total_injuries"), F.sum("DEATH_CNT").alias("total_deaths")
    )
    return _log_updates(totals, sink, checkpoint, trigger, "running_casualties_by_make")


def running_hit_and_run_pairs(spark: SparkSession, landing: str, persons: DataFrame, sink: str, checkpoint: str,
                              trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
                              staged_counts: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Running number of (hit-and-run vehicle, licensed person) pairs of one crash, for vehicle rows arriving
    against the stored person table.

    The stored persons are reduced once, when the job starts, to one licensed-person count per crash and
    staged as a table (a new version under ``staged_counts``, by default next to the sink). Every micro-batch
    joins the arriving vehicle rows with that small table instead of aggregating the persons again, and each
    vehicle row meets at most one row there.
    """
    licensed = (
        cleaned_columns(persons, ["CRASH_ID", "DRVR_LIC_TYPE_ID"], filled_row_can_match=False)
        .where(F.col("DRVR_LIC_TYPE_ID").isin(*schema.VALID_LICENCE_TYPES))
        .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("licensed"))
    )
    staged = versioned.write_version(licensed, staged_counts or f"{sink.rstrip('/')}_licensed_counts")
    units = arriving(spark, landing, "units", fmt, max_files_per_trigger)
    flagged = cleaned_columns(units, ["CRASH_ID", "VEH_HNR_FL"], filled_row_can_match=False).where(
        F.col("VEH_HNR_FL") == "Y"
    )
    pairs = flagged.join(spark.read.parquet(staged), on="CRASH_ID", how="inner").agg(
        F.sum("licensed").alias("count")
    )
    return _log_updates(pairs, sink, checkpoint, trigger, "running_hit_and_run_pairs")


def running_male_deaths(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                        trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
                        fmt: str = "parquet") -> StreamingQuery:
    """Running DEATH_CNT sums per crash over cleaned person rows with gender exactly 'MALE'."""
    persons = arriving(spark, landing, "primary_persons", fmt, max_files_per_trigger)
    males = cleaned_columns(persons, ["CRASH_ID", "PRSN_GNDR_ID", "DEATH_CNT"], filled_row_can_match=False)
    sums = males.where(F.col("PRSN_GNDR_ID") == "MALE").groupBy("CRASH_ID").agg(
        F.sum("DEATH_CNT").alias("male_deaths")
    )
    return _log_updates(sums, sink, checkpoint, trigger, "running_male_deaths")


# --- current results of the running aggregates --------------------------------------------------------


def current_two_wheeler_count(spark: SparkSession, sink: str) -> DataFrame:
    latest = latest_values(spark, sink, [], ["two_wheelers_count"])
    if latest is None:
        return spark.range(1).select(F.lit(0).cast("bigint").alias("two_wheelers_count"))
    return latest.select(F.coalesce("two_wheelers_count", F.lit(0)).cast("bigint").alias("two_wheelers_count"))


def current_casualties_by_make(spark: SparkSession, sink: str) -> DataFrame:
    latest = latest_values(spark, sink, ["VEH_MAKE_ID"], ["total_injuries", "total_deaths"])
    if latest is None:
        return spark.createDataFrame(
            [], "VEH_MAKE_ID string, total_injuries bigint, total_deaths bigint, TOTAL_COUNT bigint"
        )
    return latest.drop(BATCH_COLUMN).withColumn("TOTAL_COUNT", F.col("total_injuries") + F.col("total_deaths"))


def current_hit_and_run_pairs(spark: SparkSession, sink: str) -> DataFrame:
    latest = latest_values(spark, sink, [], ["count"])
    if latest is None:
        return spark.range(1).select(F.lit(0).cast("bigint").alias("count"))
    return latest.select(F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def current_male_fatality_crashes(spark: SparkSession, sink: str, min_deaths: int = 2) -> DataFrame:
    """Crashes whose running male death sum is above ``min_deaths``."""
    latest = latest_values(spark, sink, ["CRASH_ID"], ["male_deaths"])
    if latest is None:
        return spark.createDataFrame([], "CRASH_ID bigint, male_deaths bigint")
    return latest.drop(BATCH_COLUMN).where(F.col("male_deaths") > min_deaths)

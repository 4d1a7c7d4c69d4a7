"""A stored summary that tells how many distinct crashes any mix of vehicle labels has, without rereading the vehicles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources import versioned

LABELS = ["VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_LIC_STATE_ID"]
LOG_SIZE = 14  # at most 16 KB an entry; the estimate's standard error is 0.8%


def crash_sketches(units: DataFrame) -> DataFrame:
    """One HyperLogLog sketch of crash ids per combination of make, body style and plate state; null labels count as ''.

    Sketches of several extracts can be combined: a crash found in several counts once.
    """
    labels = [F.coalesce(c, F.lit("")).alias(c) for c in LABELS]
    known = units.where(F.col("CRASH_ID").isNotNull()).select("CRASH_ID", *labels)
    return known.groupBy(*LABELS).agg(F.hll_sketch_agg("CRASH_ID", LOG_SIZE).alias("crashes"))


def distinct_crashes(sketches: DataFrame, *labels: str) -> DataFrame:
    """Estimated distinct crashes per combination of ``labels``, which may be any of the three, or none for all vehicles."""
    return sketches.groupBy(*labels).agg(F.hll_sketch_estimate(F.hll_union_agg("crashes")).cast("double").alias("est_crashes"))


def distinct_crash_sketches(spark: SparkSession, units: DataFrame, root: str) -> DataFrame:
    """Store the summary as a new version under ``root`` and answer four groupings from it.

    Returns (grouping, label, est_crashes): a row per label of each column, and one for all vehicles named 'ALL'.
    """
    stored = spark.read.parquet(versioned.write_version(crash_sketches(units), root))
    answers = [distinct_crashes(stored, c).select(F.lit(c).alias("grouping"), F.col(c).alias("label"), "est_crashes")
               for c in LABELS]
    every = distinct_crashes(stored).select(
        F.lit("ALL").alias("grouping"), F.lit("").alias("label"), F.coalesce("est_crashes", F.lit(0.0)).alias("est_crashes"))
    return reduce(DataFrame.unionByName, [*answers, every])

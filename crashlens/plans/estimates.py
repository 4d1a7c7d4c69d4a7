"""Approximate answers for quick dashboards over very large extracts.

Each estimate runs in one pass with a bounded amount of memory per group, using Spark's mergeable sketches:
HyperLogLog++ for distinct counts, a frequent-items sketch for heavy hitters and a quantile summary for
percentiles. Partial sketches are built map-side and merged after the shuffle, so hot groups cost no more than
others. The sampling estimate reads a Bernoulli sample of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_distinct_crashes_by_make(units: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-null crash ids per non-null make."""
    return (
        units.where(F.col("VEH_MAKE_ID").isNotNull())
        .groupBy("VEH_MAKE_ID")
        .agg(F.approx_count_distinct("CRASH_ID", rsd).cast("double").alias("est_crashes"))
    )


# Items tracked by the frequent-items sketch; its count error is a few hundred-thousandths of all rows.
FREQUENT_ITEMS_TRACKED = 100_000


def approx_frequent_makes(units: DataFrame, min_share: float = 0.01, tracked: int = FREQUENT_ITEMS_TRACKED) -> DataFrame:
    """Makes holding at least ``min_share`` of all vehicle rows, with estimated row counts.

    One aggregation builds a frequent-items sketch of the makes next to the exact row count. Makes are kept
    when their estimated share reaches three quarters of ``min_share``: the sketch's error is far below a
    quarter of the threshold, so every make at the threshold is returned and none below half of it.
    """
    k = int(1 / (0.75 * min_share)) + 1
    sketch = units.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(VEH_MAKE_ID, {k}, {tracked})").alias("top"),
    )
    items = sketch.select("total", F.explode("top").alias("item")).select(
        F.col("item.item").alias("VEH_MAKE_ID"), F.col("item.count").cast("double").alias("est_units"), "total"
    )
    return items.where(
        F.col("VEH_MAKE_ID").isNotNull() & (F.col("est_units") >= 0.75 * min_share * F.col("total"))
    ).select("VEH_MAKE_ID", "est_units")


QUANTILE_ACCURACY = 10_000


def approx_age_quantiles_by_person_type(persons: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact persons and approximate median and 90th-percentile age per person type, ages 1 to 120."""
    people = persons.where(F.col("PRSN_TYPE_ID").isNotNull() & F.col("PRSN_AGE").between(1, 120))
    return people.groupBy("PRSN_TYPE_ID").agg(
        F.count(F.lit(1)).alias("persons"),
        F.percentile_approx("PRSN_AGE", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "PRSN_TYPE_ID", "persons",
        F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
    )


def sampled_casualty_totals(units: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Injury plus death totals per make estimated from a Bernoulli sample: each row enters the sample
    independently with probability ``fraction`` and the sampled sum is scaled by its inverse."""
    sample = units.sample(withReplacement=False, fraction=fraction, seed=seed)
    casualties = F.coalesce(F.col("TOT_INJRY_CNT"), F.lit(0)) + F.coalesce(F.col("DEATH_CNT"), F.lit(0))
    return (
        sample.where(F.col("VEH_MAKE_ID").isNotNull())
        .groupBy("VEH_MAKE_ID")
        .agg(F.count(F.lit(1)).alias("sampled"), (F.sum(casualties) / fraction).cast("double").alias("est_total"))
    )

"""A person table fit for publication.

Identifiers are dropped, ages and ZIP codes made coarse, and no combination of published traits is shared by fewer than
a given number of persons. Persons with equal published values are counted first. All regrouping then works on these
counts, whose number depends on labels and not on persons, so a trait that a third of all persons share is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.dedup import distinct_rows, repeated
from crashlens.plans.quality import ZIP_PATTERN
from crashlens.sources import versioned

TRAITS = ["age_band", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "zip3"]
OUTCOMES = ["PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_REST_ID"]
SMALLEST_GROUP = 5


def publishable_persons(persons: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """One row per released person: traits shared by at least ``smallest`` released persons, and their outcomes.

    Repeated rows count once; rows without a crash id are ignored. A person in a smaller group loses the ZIP area and
    joins those who had none. Who is still in too small a group is withheld.
    """
    people = distinct_rows(persons, columns=["PRSN_AGE", "DRVR_ZIP", *TRAITS[1:3], *OUTCOMES])
    counted = people.select(
        F.when(F.col("PRSN_AGE").between(1, 120), F.floor(F.col("PRSN_AGE") / 10) * 10).cast("bigint").alias("age_band"),
        "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID",
        F.when(F.col("DRVR_ZIP").rlike(ZIP_PATTERN), F.substring("DRVR_ZIP", 1, 3)).alias("zip3"), *OUTCOMES,
    ).groupBy(*TRAITS, *OUTCOMES).agg(F.count(F.lit(1)).alias("persons"))
    group_size = F.sum("persons").over(Window.partitionBy(*TRAITS))
    coarser = counted.withColumn("size", group_size).withColumn("zip3", F.when(F.col("size") >= smallest, F.col("zip3")))
    released = coarser.withColumn("size", group_size).where(F.col("size") >= smallest)
    return repeated(released, "persons").select(*TRAITS, *OUTCOMES)


def write_public_release(spark: SparkSession, persons: DataFrame, root: str) -> DataFrame:
    """Write the publishable persons as a new version under ``root`` and return the written table."""
    table = publishable_persons(persons)
    return spark.read.schema(table.schema).parquet(versioned.write_version(table, root))


PUBLIC_RELEASE_PERSONS_SQL = r"""
WITH p AS (
  SELECT CASE WHEN PRSN_AGE BETWEEN 1 AND 120 THEN CAST(PRSN_AGE // 10 * 10 AS BIGINT) END AS age_band,
    PRSN_GNDR_ID, PRSN_ETHNICITY_ID,
    CASE WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}(-[0-9]{4})?') THEN left(DRVR_ZIP, 3) END AS zip3,
    PRSN_TYPE_ID, PRSN_INJRY_SEV_ID, PRSN_REST_ID
  FROM (SELECT DISTINCT * FROM primary_persons WHERE CRASH_ID IS NOT NULL) t),
coarser AS (
  SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip3) >= 5
    THEN zip3 END AS zip3) FROM p)
SELECT * FROM coarser QUALIFY count(*) OVER (PARTITION BY age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip3) >= 5
"""

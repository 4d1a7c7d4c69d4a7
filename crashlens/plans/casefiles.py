"""One nested case file per vehicle: its persons with their charges, and the driver's licence entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.dedup import distinct_rows
from crashlens.sources import versioned

VEHICLE = ["CRASH_ID", "UNIT_NBR"]
PERSON = [*VEHICLE, "PRSN_NBR"]


def vehicle_case_files(units: DataFrame, persons: DataFrame, charges: DataFrame, endorsements: DataFrame,
                       restrictions: DataFrame) -> DataFrame:
    """One row per distinct vehicle row with ``persons``, ``endorsements`` and ``restrictions`` as sorted lists.

    Repeated rows count once; rows without a crash id or unit number are ignored. A list without entries is empty. A charge
    belongs to every person of its vehicle who has its person number, and to nobody if it has none.

    The lists are built per vehicle before they meet the vehicles, and persons get their charges as ready lists, so no join
    multiplies rows.
    """
    def labels(df: DataFrame, column: str, name: str) -> DataFrame:
        return df.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull()).groupBy(*VEHICLE).agg(
            F.sort_array(F.collect_set(column)).alias(name))

    filed = distinct_rows(charges, PERSON, F.col("CHARGE").isNotNull(), [*PERSON, "CHARGE"]).groupBy(*PERSON).agg(
        F.sort_array(F.collect_list("CHARGE")).alias("charges"))
    shown = ["PRSN_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID"]
    people = distinct_rows(persons, VEHICLE, columns=[*VEHICLE, *shown]).join(filed, PERSON, "left").withColumn(
        "charges", _or_empty("charges", "array<string>"))
    # Sorting by whole entries puts nulls first; entries that tie in the first three fields have the same charges.
    people = people.groupBy(*VEHICLE).agg(F.sort_array(F.collect_list(F.struct(*shown, "charges"))).alias("persons"))
    vehicles = distinct_rows(units, VEHICLE, columns=[*VEHICLE, "VIN", "VEH_MAKE_ID", "VEH_BODY_STYL_ID"])
    files = (
        vehicles.join(people, VEHICLE, "left")
        .join(labels(endorsements, "DRVR_LIC_ENDORS_ID", "endorsements"), VEHICLE, "left")
        .join(labels(restrictions, "DRVR_LIC_RESTRIC_ID", "restrictions"), VEHICLE, "left"))
    return files.select(*vehicles.columns, *[
        _or_empty(name, files.schema[name].dataType).alias(name) for name in ("persons", "endorsements", "restrictions")])


def _or_empty(name: str, kind):
    return F.coalesce(name, F.array().cast(kind))


def write_case_files(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Write one JSON document per vehicle, a line each, as a new version under ``root``; returns them read back."""
    path = versioned.write_version(files, root, "json", ignoreNullFields="false")
    return spark.read.schema(files.schema).json(path)


VEHICLE_CASE_FILES_SQL = """
WITH u AS (SELECT DISTINCT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL),
p AS (SELECT DISTINCT * FROM primary_persons WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL),
c AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, list(CHARGE ORDER BY CHARGE) AS charges
  FROM (SELECT DISTINCT * FROM charges) t WHERE CHARGE IS NOT NULL GROUP BY ALL),
people AS (
  SELECT p.CRASH_ID, p.UNIT_NBR, list({'PRSN_NBR': p.PRSN_NBR, 'PRSN_TYPE_ID': PRSN_TYPE_ID,
      'PRSN_INJRY_SEV_ID': PRSN_INJRY_SEV_ID, 'charges': coalesce(charges, [])}
    ORDER BY p.PRSN_NBR NULLS FIRST, PRSN_TYPE_ID NULLS FIRST, PRSN_INJRY_SEV_ID NULLS FIRST) AS persons
  FROM p LEFT JOIN c ON p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR
  GROUP BY p.CRASH_ID, p.UNIT_NBR),
e AS (SELECT CRASH_ID, UNIT_NBR, list(DISTINCT DRVR_LIC_ENDORS_ID ORDER BY DRVR_LIC_ENDORS_ID) AS endorsements
  FROM endorsements WHERE DRVR_LIC_ENDORS_ID IS NOT NULL GROUP BY ALL),
r AS (SELECT CRASH_ID, UNIT_NBR, list(DISTINCT DRVR_LIC_RESTRIC_ID ORDER BY DRVR_LIC_RESTRIC_ID) AS restrictions
  FROM restrictions WHERE DRVR_LIC_RESTRIC_ID IS NOT NULL GROUP BY ALL)
SELECT u.CRASH_ID, u.UNIT_NBR, VIN, VEH_MAKE_ID, VEH_BODY_STYL_ID, coalesce(persons, []) AS persons,
  coalesce(endorsements, []) AS endorsements, coalesce(restrictions, []) AS restrictions
FROM u LEFT JOIN people USING (CRASH_ID, UNIT_NBR) LEFT JOIN e USING (CRASH_ID, UNIT_NBR)
  LEFT JOIN r USING (CRASH_ID, UNIT_NBR)
"""

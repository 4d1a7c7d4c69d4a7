"""Analyses that link each person to their own vehicle, and each charge to its own person.

A person belongs to the vehicle rows with the same (CRASH_ID, UNIT_NBR); a charge to the person rows with the
same (CRASH_ID, UNIT_NBR, PRSN_NBR). These are the narrower questions behind the report analyses, which pair a
person with every vehicle of the crash. Here repeated rows count once and rows with a null CRASH_ID or
UNIT_NBR are ignored.

Matches are counted without forming them: both sides are reduced to a multiplicity per key before the join
(:mod:`crashlens.operators.pairs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions.labels import is_blank, trimmed_upper
from crashlens.functions.predicates import any_contains, any_level_above, contains_text
from crashlens.operators.dedup import distinct_rows, keys_present
from crashlens.operators.pairs import Side, pair_counts
from crashlens.operators.ranking import keep_top_values, top_k, top_per_group
from crashlens.plans import report
from crashlens.plans.sqltext import with_clean

VEHICLE = ["CRASH_ID", "UNIT_NBR"]
PERSON = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def fatal_no_airbag_makes_own_driver(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top makes of vehicles whose own driver (type 'DRIVER') died with the airbag not deployed."""
    drivers = distinct_rows(
        persons, VEHICLE,
        (F.col("PRSN_TYPE_ID") == "DRIVER") & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED") & (F.col("DEATH_CNT") > 0),
        columns=VEHICLE,
    )
    vehicles = distinct_rows(
        units, VEHICLE, F.col("VEH_MAKE_ID").isNotNull() & ~F.col("VEH_MAKE_ID").isin(*schema.MAKE_SENTINELS),
        columns=[*VEHICLE, "VEH_MAKE_ID"],
    )
    counts = pair_counts(
        [Side(drivers.select(*VEHICLE)), Side(vehicles.select(*VEHICLE, "VEH_MAKE_ID"), ["VEH_MAKE_ID"])],
        key=VEHICLE, by=["VEH_MAKE_ID"],
    )
    return top_k(counts, "count", k, "VEH_MAKE_ID")


FATAL_NO_AIRBAG_MAKES_OWN_DRIVER_SQL = """
WITH p AS (SELECT DISTINCT * FROM primary_persons WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL),
u AS (SELECT DISTINCT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL)
SELECT u.VEH_MAKE_ID, count(*) AS count FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND p.DEATH_CNT > 0
  AND u.VEH_MAKE_ID IS NOT NULL AND u.VEH_MAKE_ID NOT IN ('', 'NA')
GROUP BY u.VEH_MAKE_ID ORDER BY count(*) DESC, u.VEH_MAKE_ID LIMIT 5
"""


def licensed_hit_and_run_vehicles(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct hit-and-run vehicle rows (flag exactly 'Y') with at least one licensed person of their own."""
    hit_and_run = distinct_rows(units, VEHICLE, F.col("VEH_HNR_FL") == "Y", columns=VEHICLE)
    licensed = persons.where(keys_present(VEHICLE) & F.col("DRVR_LIC_TYPE_ID").isin(*schema.VALID_LICENCE_TYPES))
    matched = hit_and_run.join(licensed.select(*VEHICLE).distinct(), on=VEHICLE, how="left_semi")
    return matched.agg(F.count(F.lit(1)).alias("vehicles"))


LICENSED_HIT_AND_RUN_VEHICLES_SQL = """
SELECT count(*) AS vehicles FROM (SELECT DISTINCT * FROM units
  WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND VEH_HNR_FL = 'Y') u
WHERE EXISTS (SELECT 1 FROM primary_persons p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
"""


def top_state_crashes_without_female(persons: DataFrame) -> DataFrame:
    """The licence state with the most crashes that have no female person (gender compared ignoring case and
    surrounding spaces), with that number of crashes; no row when no crash is female-free."""
    p = persons.where(F.col("CRASH_ID").isNotNull())
    per_crash = p.groupBy("CRASH_ID").agg(
        F.max(F.coalesce(trimmed_upper("PRSN_GNDR_ID") == "FEMALE", F.lit(False))).alias("has_female")
    )
    female_free = per_crash.where(~F.col("has_female")).select("CRASH_ID")
    states = p.where(F.col("DRVR_LIC_STATE_ID").isNotNull()).select("CRASH_ID", "DRVR_LIC_STATE_ID").distinct()
    counts = (
        states.join(female_free, on="CRASH_ID", how="left_semi")
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("crashes"))
    )
    return top_k(counts, "crashes", 1, "DRVR_LIC_STATE_ID").select(
        F.col("DRVR_LIC_STATE_ID").alias("highest_state"), "crashes"
    )


TOP_STATE_CRASHES_WITHOUT_FEMALE_SQL = r"""
WITH p AS (SELECT * FROM primary_persons WHERE CRASH_ID IS NOT NULL),
free AS (SELECT CRASH_ID FROM p GROUP BY CRASH_ID
         HAVING NOT bool_or(coalesce(upper(regexp_replace(PRSN_GNDR_ID, '^\s+|\s+$', '', 'g')) = 'FEMALE', false)))
SELECT DRVR_LIC_STATE_ID AS highest_state, count(DISTINCT p.CRASH_ID) AS crashes
FROM p JOIN free ON p.CRASH_ID = free.CRASH_ID WHERE DRVR_LIC_STATE_ID IS NOT NULL
GROUP BY DRVR_LIC_STATE_ID ORDER BY crashes DESC, DRVR_LIC_STATE_ID LIMIT 1
"""


def top_ethnicity_by_body_style_own_vehicle(persons: DataFrame, units: DataFrame) -> DataFrame:
    """For each valid body style, the ethnicity most common among persons of vehicles of that style."""
    p = distinct_rows(persons, VEHICLE, F.col("PRSN_ETHNICITY_ID").isNotNull(),
                      columns=[*VEHICLE, "PRSN_ETHNICITY_ID"])
    u = distinct_rows(
        units, VEHICLE,
        F.col("VEH_BODY_STYL_ID").isNotNull() & ~F.col("VEH_BODY_STYL_ID").isin(*schema.BODY_STYLE_SENTINELS),
        columns=[*VEHICLE, "VEH_BODY_STYL_ID"],
    )
    counts = pair_counts(
        [Side(p.select(*VEHICLE, "PRSN_ETHNICITY_ID"), ["PRSN_ETHNICITY_ID"]),
         Side(u.select(*VEHICLE, "VEH_BODY_STYL_ID"), ["VEH_BODY_STYL_ID"])],
        key=VEHICLE, by=["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"],
    )
    top = top_per_group(counts, "VEH_BODY_STYL_ID", "count", "PRSN_ETHNICITY_ID")
    return top.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count")


TOP_ETHNICITY_BY_BODY_STYLE_OWN_VEHICLE_SQL = """
WITH p AS (SELECT DISTINCT * FROM primary_persons WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL),
u AS (SELECT DISTINCT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL),
c AS (SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(*) AS n
      FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
      WHERE PRSN_ETHNICITY_ID IS NOT NULL AND VEH_BODY_STYL_ID IS NOT NULL
        AND VEH_BODY_STYL_ID NOT IN ('', 'NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
      GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, n AS count FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC, PRSN_ETHNICITY_ID) AS pos FROM c) t
WHERE pos = 1
"""


def alcohol_crash_zips_distinct_crashes(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top driver ZIPs by distinct crashes where the person's own car or SUV had upper-case ALCOHOL in one of
    three factor columns; null and all-space ZIPs are dropped."""
    cars = units.where(
        keys_present(VEHICLE)
        & F.col("VEH_BODY_STYL_ID").isin(*schema.CAR_BODY_STYLES)
        & any_contains(schema.ALCOHOL_FACTOR_COLUMNS, "ALCOHOL")
    ).select(*VEHICLE).distinct()
    p = persons.where(keys_present(VEHICLE) & F.col("DRVR_ZIP").isNotNull() & ~is_blank("DRVR_ZIP"))
    crashes = (
        p.join(cars, on=VEHICLE, how="left_semi")
        .select("DRVR_ZIP", "CRASH_ID").distinct()
        .groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("crashes"))
    )
    return top_k(crashes, "crashes", k, "DRVR_ZIP")


ALCOHOL_CRASH_ZIPS_DISTINCT_CRASHES_SQL = r"""
SELECT p.DRVR_ZIP, count(DISTINCT p.CRASH_ID) AS crashes
FROM primary_persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_BODY_STYL_ID IN ('PASSENGER CAR, 2-DOOR', 'PASSENGER CAR, 4-DOOR', 'SPORT UTILITY VEHICLE')
  AND (u.CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR u.CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%'
       OR u.CONTRIB_FACTR_P1_ID LIKE '%ALCOHOL%')
  AND p.DRVR_ZIP IS NOT NULL AND regexp_replace(p.DRVR_ZIP, '\s', '', 'g') <> ''
GROUP BY p.DRVR_ZIP ORDER BY crashes DESC, p.DRVR_ZIP LIMIT 5
"""


def speeding_makes_charged_driver(charges: DataFrame, persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top makes by (charge, person, vehicle) matches where the charge contains upper-case SPEED, belongs to a
    licensed person, and that person's own vehicle has a common colour and plate state (the lists of the
    report's speeding analysis). Null makes are excluded."""
    lists = report.common_colors_and_plate_states(units)
    colours = lists.where(F.col("kind") == "color").select(F.col("value").alias("VEH_COLOR_ID"))
    states = lists.where(F.col("kind") == "state").select(F.col("value").alias("VEH_LIC_STATE_ID"))
    c = distinct_rows(charges, PERSON, contains_text("CHARGE", "SPEED"), columns=PERSON)
    p = distinct_rows(persons, PERSON, F.col("DRVR_LIC_TYPE_ID").isin(*schema.VALID_LICENCE_TYPES), columns=PERSON)
    u = distinct_rows(units, VEHICLE, F.col("VEH_MAKE_ID").isNotNull(),
                      columns=[*VEHICLE, "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID"])
    u = keep_top_values(keep_top_values(u, "VEH_COLOR_ID", colours), "VEH_LIC_STATE_ID", states)
    # Charge-person matches, reduced to a multiplicity per vehicle key before meeting the vehicles.
    per_vehicle = pair_counts([Side(c.select(*PERSON)), Side(p.select(*PERSON))], key=PERSON, by=VEHICLE, name="n")
    counts = pair_counts(
        [Side(per_vehicle, weight="n"), Side(u.select(*VEHICLE, "VEH_MAKE_ID"), ["VEH_MAKE_ID"])],
        key=VEHICLE, by=["VEH_MAKE_ID"],
    )
    return top_k(counts, "count", k, "VEH_MAKE_ID")


SPEEDING_MAKES_CHARGED_DRIVER_SQL = with_clean("units") + """,
common_colors AS (SELECT VEH_COLOR_ID AS value FROM clean_units WHERE VEH_COLOR_ID <> 'NA'
                  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID LIMIT 10),
common_states AS (SELECT VEH_LIC_STATE_ID AS value FROM clean_units
                  GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID LIMIT 25),
c AS (SELECT DISTINCT * FROM charges WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL),
p AS (SELECT DISTINCT * FROM primary_persons WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL),
u AS (SELECT DISTINCT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL)
SELECT u.VEH_MAKE_ID, count(*) AS count
FROM c JOIN p ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
  JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE c.CHARGE LIKE '%SPEED%' AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND u.VEH_COLOR_ID IN (SELECT value FROM common_colors)
  AND u.VEH_LIC_STATE_ID IN (SELECT value FROM common_states)
  AND u.VEH_MAKE_ID IS NOT NULL
GROUP BY u.VEH_MAKE_ID ORDER BY count(*) DESC, u.VEH_MAKE_ID LIMIT 5
"""


def insured_high_damage_crashes_by_level(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct crashes with a damaged property of 'NONE' or 'NONE1' (trimmed, any case) and an insured
    vehicle whose damage level, read as a number, is above 4."""
    d = damages.where(
        F.col("CRASH_ID").isNotNull() & trimmed_upper("DAMAGED_PROPERTY").isin(*schema.NO_PROPERTY_DAMAGE)
    ).select("CRASH_ID").distinct()
    u = units.where(
        F.col("CRASH_ID").isNotNull()
        & (F.col("FIN_RESP_TYPE_ID") == schema.INSURANCE_PROOF)
        & any_level_above(["VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"], 4)
    ).select("CRASH_ID").distinct()
    return d.join(u, on="CRASH_ID", how="left_semi").agg(F.count(F.lit(1)).alias("distinct_crash_ids"))


INSURED_HIGH_DAMAGE_CRASHES_BY_LEVEL_SQL = r"""
WITH d AS (SELECT DISTINCT CRASH_ID FROM damages WHERE CRASH_ID IS NOT NULL
           AND upper(regexp_replace(DAMAGED_PROPERTY, '^\s+|\s+$', '', 'g')) IN ('NONE', 'NONE1')),
u AS (SELECT DISTINCT CRASH_ID FROM units WHERE CRASH_ID IS NOT NULL
      AND FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
      AND (CAST(nullif(regexp_extract(VEH_DMAG_SCL_1_ID, '(?i)^DAMAGED ([0-9]+)', 1), '') AS DOUBLE) > 4
        OR CAST(nullif(regexp_extract(VEH_DMAG_SCL_2_ID, '(?i)^DAMAGED ([0-9]+)', 1), '') AS DOUBLE) > 4))
SELECT count(*) AS distinct_crash_ids FROM d WHERE CRASH_ID IN (SELECT CRASH_ID FROM u)
"""

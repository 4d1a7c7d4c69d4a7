"""The ten analyses of the crash report, and the views derived from them.

Every analysis works on cleaned tables (see :mod:`crashlens.operators.cleaning`). By default it cleans its
inputs itself, reading only the columns it needs; pass ``clean_input=False`` when the tables are already
cleaned, as the staged copies of the report run are.

Counts over two or three tables are counts of *joined rows*: each person pairs with every vehicle of the
crash, not only their own, and each charge with every person and vehicle. This is what the report has always
reported, and the own-vehicle variants in :mod:`crashlens.plans.own_vehicle` answer the narrower questions.
The pair counts are computed without forming the pairs (:mod:`crashlens.operators.pairs`).

Rankings break ties by the label in ascending binary order. Each ``*_SQL`` constant states the same result
in SQL over the raw tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions.predicates import above_label, any_contains, contains_any_case, contains_text
from crashlens.operators.cleaning import cleaned_columns
from crashlens.operators.pairs import Side, pair_counts
from crashlens.operators.ranking import keep_top_values, most_frequent, numbered, rank_slice, top_k, top_per_group
from crashlens.plans.sqltext import with_clean

CRASH = "CRASH_ID"


def _prepared(df: DataFrame, columns: Sequence[str], filled_row_can_match: bool, clean_input: bool,
              where: Column | None = None) -> DataFrame:
    """The cleaned ``columns`` of a table, restricted by ``where``.

    ``where`` must reject every row in which one of the columns it reads holds its fill value, and a null
    there makes it null (comparisons with non-empty literals do both). It then gives the same rows on the
    raw columns as on the filled ones, so it is applied before the fill, where Spark pushes it into the scan.
    """
    if clean_input:
        if where is not None:
            df = df.where(where)
        return cleaned_columns(df, columns, filled_row_can_match)
    selected = df.select(*columns)
    return selected if where is None else selected.where(where)


# --- male fatalities ---------------------------------------------------------------------------------


def male_fatality_crash_list(persons: DataFrame, clean_input: bool = True) -> DataFrame:
    """Crashes whose DEATH_CNT, summed over person rows with gender exactly 'MALE', is above 2.

    Columns: CRASH_ID, male_deaths. Repeated person rows count again.
    """
    # A filled row has gender '' and never matches 'MALE'.
    p = _prepared(persons, [CRASH, "PRSN_GNDR_ID", "DEATH_CNT"], False, clean_input,
                  where=F.col("PRSN_GNDR_ID") == "MALE")
    per_crash = (
        p.groupBy(CRASH)
        .agg(F.sum("DEATH_CNT").alias("male_deaths"))
    )
    return per_crash.where(F.col("male_deaths") > 2)


def male_fatality_crashes(persons: DataFrame, clean_input: bool = True) -> DataFrame:
    """Number of crashes in which more than two males died (one row, ``crash_count``)."""
    return male_fatality_crash_list(persons, clean_input).agg(F.count(F.lit(1)).alias("crash_count"))


MALE_FATALITY_CRASH_LIST_SQL = with_clean("primary_persons") + """
SELECT CRASH_ID, sum(DEATH_CNT) AS male_deaths
FROM clean_primary_persons WHERE PRSN_GNDR_ID = 'MALE'
GROUP BY CRASH_ID HAVING sum(DEATH_CNT) > 2
"""

MALE_FATALITY_CRASHES_SQL = with_clean("primary_persons") + """
SELECT count(*) AS crash_count FROM (
  SELECT CRASH_ID FROM clean_primary_persons WHERE PRSN_GNDR_ID = 'MALE'
  GROUP BY CRASH_ID HAVING sum(DEATH_CNT) > 2) t
"""


# --- two-wheelers ------------------------------------------------------------------------------------


def _motorcycle_rows(units: DataFrame, clean_input: bool) -> DataFrame:
    # A filled row has style '' and never mentions a motorcycle.
    return _prepared(units, ["VEH_BODY_STYL_ID"], False, clean_input,
                     where=contains_any_case("VEH_BODY_STYL_ID", "MOTORCYCLE"))


def two_wheeler_count(units: DataFrame, clean_input: bool = True) -> DataFrame:
    """Number of vehicle rows whose body style mentions MOTORCYCLE in any case (one row)."""
    return _motorcycle_rows(units, clean_input).agg(F.count(F.lit(1)).alias("two_wheelers_count"))


def two_wheelers_by_style(units: DataFrame, clean_input: bool = True) -> DataFrame:
    """Vehicle rows per body style among the styles that mention a motorcycle."""
    return _motorcycle_rows(units, clean_input).groupBy("VEH_BODY_STYL_ID").agg(F.count(F.lit(1)).alias("units"))


TWO_WHEELER_COUNT_SQL = with_clean("units") + """
SELECT count(*) AS two_wheelers_count FROM clean_units WHERE lower(VEH_BODY_STYL_ID) LIKE '%motorcycle%'
"""

TWO_WHEELERS_BY_STYLE_SQL = with_clean("units") + """
SELECT VEH_BODY_STYL_ID, count(*) AS units FROM clean_units
WHERE lower(VEH_BODY_STYL_ID) LIKE '%motorcycle%' GROUP BY VEH_BODY_STYL_ID
"""


# --- makes in fatal crashes with an undeployed airbag ------------------------------------------------


def fatal_no_airbag_makes(persons: DataFrame, units: DataFrame, clean_input: bool = True, k: int = 5) -> DataFrame:
    """Top makes by (person, vehicle) pairs of one crash where the person is a driver whose airbag did not
    deploy and person deaths plus vehicle deaths is above 0. The vehicle need not be the person's own, so a
    surviving driver counts when another vehicle of the crash had a death."""
    # Filled rows fail the driver test (persons) and the make test (units).
    p = (
        _prepared(persons, [CRASH, "PRSN_TYPE_ID", "PRSN_AIRBAG_ID", "DEATH_CNT"], False, clean_input,
                  where=(F.col("PRSN_TYPE_ID") == "DRIVER") & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED"))
        .select(CRASH, F.col("DEATH_CNT").alias("person_deaths"))
    )
    u = (
        _prepared(units, [CRASH, "VEH_MAKE_ID", "DEATH_CNT"], False, clean_input,
                  where=~F.col("VEH_MAKE_ID").isin(*schema.MAKE_SENTINELS))
        .select(CRASH, "VEH_MAKE_ID", F.col("DEATH_CNT").alias("unit_deaths"))
    )
    counts = pair_counts(
        [Side(p, ["person_deaths"]), Side(u, ["VEH_MAKE_ID", "unit_deaths"])],
        by=["VEH_MAKE_ID"],
        where=(F.col("person_deaths") + F.col("unit_deaths")) > 0,
    )
    return top_k(counts, "count", k, "VEH_MAKE_ID")


FATAL_NO_AIRBAG_MAKES_SQL = with_clean("primary_persons", "units") + """
SELECT VEH_MAKE_ID, count(*) AS count
FROM clean_primary_persons p JOIN clean_units u ON p.CRASH_ID = u.CRASH_ID
WHERE p.DEATH_CNT + u.DEATH_CNT > 0 AND p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
  AND u.VEH_MAKE_ID NOT IN ('', 'NA')
GROUP BY VEH_MAKE_ID ORDER BY count(*) DESC, VEH_MAKE_ID LIMIT 5
"""


# --- hit-and-run with a licensed person ---------------------------------------------------------------


def licensed_hit_and_run(units: DataFrame, persons: DataFrame, clean_input: bool = True) -> DataFrame:
    """Number of (hit-and-run vehicle, licensed person) pairs sharing a crash; the person may belong to any
    vehicle of the crash. Flag 'Y' exactly; licence 'DRIVER LICENSE' or 'COMMERCIAL DRIVER LIC.'."""
    u = _prepared(units, [CRASH, "VEH_HNR_FL"], False, clean_input, where=F.col("VEH_HNR_FL") == "Y")
    p = _prepared(persons, [CRASH, "DRVR_LIC_TYPE_ID"], False, clean_input,
                  where=F.col("DRVR_LIC_TYPE_ID").isin(*schema.VALID_LICENCE_TYPES))
    return pair_counts([Side(u.select(CRASH)), Side(p.select(CRASH))])


LICENSED_HIT_AND_RUN_SQL = with_clean("units", "primary_persons") + """
SELECT count(*) AS count FROM clean_units u JOIN clean_primary_persons p ON u.CRASH_ID = p.CRASH_ID
WHERE u.VEH_HNR_FL = 'Y' AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
"""


# --- state with the most non-female person rows -------------------------------------------------------


def top_non_female_state(persons: DataFrame, clean_input: bool = True) -> DataFrame:
    """The DRVR_LIC_STATE_ID with the most person rows whose gender is not exactly 'FEMALE' (blank and
    unknown genders count); no row when none qualifies."""
    # A filled row has gender '' and does qualify, so all-null rows must be dropped first.
    p = _prepared(persons, ["PRSN_GNDR_ID", "DRVR_LIC_STATE_ID"], True, clean_input)
    kept = p.where(F.col("PRSN_GNDR_ID") != "FEMALE")
    return most_frequent(kept, "DRVR_LIC_STATE_ID").withColumnRenamed("DRVR_LIC_STATE_ID", "highest_state")


TOP_NON_FEMALE_STATE_SQL = with_clean("primary_persons") + """
SELECT DRVR_LIC_STATE_ID AS highest_state FROM clean_primary_persons WHERE PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID ORDER BY count(*) DESC, DRVR_LIC_STATE_ID LIMIT 1
"""


# --- makes by injuries plus deaths --------------------------------------------------------------------


def casualty_totals_by_make(units: DataFrame, clean_input: bool = True) -> DataFrame:
    """Per make ('' and 'NA' included): total_injuries, total_deaths and their sum TOTAL_COUNT."""
    u = _prepared(units, ["VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT"], True, clean_input)
    totals = u.groupBy("VEH_MAKE_ID").agg(
        F.sum("TOT_INJRY_CNT").alias("total_injuries"), F.sum("DEATH_CNT").alias("total_deaths")
    )
    return totals.withColumn("TOTAL_COUNT", F.col("total_injuries") + F.col("total_deaths"))


def casualty_makes_3_to_5(units: DataFrame, clean_input: bool = True) -> DataFrame:
    """Makes ranked third to fifth by injuries plus deaths over all vehicle rows."""
    return rank_slice(casualty_totals_by_make(units, clean_input), "TOTAL_COUNT", 3, 5, "VEH_MAKE_ID")


def casualty_make_ranking(units: DataFrame, clean_input: bool = True) -> DataFrame:
    """Every make with its casualty totals and its unique position by TOTAL_COUNT (ties by make)."""
    return numbered(casualty_totals_by_make(units, clean_input), "TOTAL_COUNT", "VEH_MAKE_ID")


_CASUALTY_TOTALS = """
SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS total_injuries,
  CAST(sum(DEATH_CNT) AS BIGINT) AS total_deaths,
  CAST(sum(TOT_INJRY_CNT) + sum(DEATH_CNT) AS BIGINT) AS TOTAL_COUNT
FROM clean_units GROUP BY VEH_MAKE_ID
"""

CASUALTY_MAKES_3_TO_5_SQL = with_clean("units") + f"""
SELECT * FROM ({_CASUALTY_TOTALS}) t ORDER BY TOTAL_COUNT DESC, VEH_MAKE_ID LIMIT 3 OFFSET 2
"""

CASUALTY_MAKE_RANKING_SQL = with_clean("units") + f"""
SELECT *, CAST(row_number() OVER (ORDER BY TOTAL_COUNT DESC, VEH_MAKE_ID) AS INTEGER) AS position
FROM ({_CASUALTY_TOTALS}) t
"""


# --- top ethnicity per body style ---------------------------------------------------------------------


def top_ethnicity_by_body_style(persons: DataFrame, units: DataFrame, clean_input: bool = True) -> DataFrame:
    """For each valid body style, the ethnicity with the most (person, vehicle) pairs of one crash, ties by
    the smaller ethnicity. Ethnicity is not filtered, so '' can win."""
    # A filled vehicle row has style '', which is excluded; filled person rows can pair, so they are dropped.
    u = _prepared(units, [CRASH, "VEH_BODY_STYL_ID"], False, clean_input,
                  where=~F.col("VEH_BODY_STYL_ID").isin(*schema.BODY_STYLE_SENTINELS))
    p = _prepared(persons, [CRASH, "PRSN_ETHNICITY_ID"], True, clean_input)
    counts = pair_counts(
        [Side(p, ["PRSN_ETHNICITY_ID"]), Side(u, ["VEH_BODY_STYL_ID"])],
        by=["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"],
    )
    top = top_per_group(counts, "VEH_BODY_STYL_ID", "count", "PRSN_ETHNICITY_ID")
    return top.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count")


TOP_ETHNICITY_BY_BODY_STYLE_SQL = with_clean("primary_persons", "units") + """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, n AS count FROM (
  SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(*) AS n,
    row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count(*) DESC, PRSN_ETHNICITY_ID) AS pos
  FROM clean_primary_persons p JOIN clean_units u ON p.CRASH_ID = u.CRASH_ID
  WHERE VEH_BODY_STYL_ID NOT IN ('', 'NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
  GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID) t
WHERE pos = 1
"""


# --- ZIP codes of alcohol crashes ---------------------------------------------------------------------


def alcohol_crash_zips(persons: DataFrame, units: DataFrame, clean_input: bool = True, k: int = 5) -> DataFrame:
    """Top driver ZIP codes by (person, vehicle) pairs of one crash where the vehicle is a car or SUV with
    upper-case ALCOHOL in one of three factor columns and the ZIP is not ''."""
    u = _prepared(units, [CRASH, "VEH_BODY_STYL_ID", *schema.ALCOHOL_FACTOR_COLUMNS], False, clean_input,
                  where=F.col("VEH_BODY_STYL_ID").isin(*schema.CAR_BODY_STYLES)
                  & any_contains(schema.ALCOHOL_FACTOR_COLUMNS, "ALCOHOL"))
    p = _prepared(persons, [CRASH, "DRVR_ZIP"], False, clean_input, where=F.col("DRVR_ZIP") != "")
    counts = pair_counts([Side(p, ["DRVR_ZIP"]), Side(u.select(CRASH))], by=["DRVR_ZIP"])
    return top_k(counts, "count", k, "DRVR_ZIP")


ALCOHOL_CRASH_ZIPS_SQL = with_clean("primary_persons", "units") + """
SELECT DRVR_ZIP, count(*) AS count FROM clean_primary_persons p JOIN clean_units u ON p.CRASH_ID = u.CRASH_ID
WHERE (CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%'
       OR CONTRIB_FACTR_P1_ID LIKE '%ALCOHOL%')
  AND VEH_BODY_STYL_ID IN ('PASSENGER CAR, 2-DOOR', 'PASSENGER CAR, 4-DOOR', 'SPORT UTILITY VEHICLE')
  AND DRVR_ZIP <> ''
GROUP BY DRVR_ZIP ORDER BY count(*) DESC, DRVR_ZIP LIMIT 5
"""


# --- insured vehicles with high damage in crashes without property damage -----------------------------


def insured_high_damage_crashes(damages: DataFrame, units: DataFrame, clean_input: bool = True) -> DataFrame:
    """Distinct crashes with a damaged-property row 'NONE' or 'NONE1' and an insured vehicle whose damage
    scale sorts above 'DAMAGED 4' as text (sentinels excluded). Crashes without a damages row don't count."""
    d = (
        _prepared(damages, [CRASH, "DAMAGED_PROPERTY"], False, clean_input,
                  where=F.col("DAMAGED_PROPERTY").isin(*schema.NO_PROPERTY_DAMAGE))
        .select(CRASH)
        .distinct()
    )
    scales = ["VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"]
    u = (
        _prepared(units, [CRASH, "FIN_RESP_TYPE_ID", *scales], False, clean_input,
                  where=(F.col("FIN_RESP_TYPE_ID") == schema.INSURANCE_PROOF)
                  & above_label(scales, "DAMAGED 4", schema.DAMAGE_SCALE_SENTINELS))
        .select(CRASH)
        .distinct()
    )
    return d.join(u, on=CRASH, how="left_semi").agg(F.count(F.lit(1)).alias("distinct_crash_ids"))


INSURED_HIGH_DAMAGE_CRASHES_SQL = with_clean("damages", "units") + """
SELECT count(DISTINCT d.CRASH_ID) AS distinct_crash_ids
FROM clean_damages d JOIN clean_units u ON d.CRASH_ID = u.CRASH_ID
WHERE d.DAMAGED_PROPERTY IN ('NONE', 'NONE1') AND u.FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
  AND ((u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
"""


# --- speeding makes -----------------------------------------------------------------------------------

COMMON_COLOR_COUNT = 10
COMMON_STATE_COUNT = 25


def _units_by_colour_and_state(units: DataFrame, clean_input: bool) -> DataFrame:
    """Vehicle rows reduced to a multiplicity per (crash, make, colour, plate state).

    The colour ranking, the state ranking and the speeding count all read this one aggregate, so the table
    is scanned once and the shuffle is reused.
    """
    # Filled rows take part in both rankings ('' is a colour and a state), so all-null rows are dropped.
    u = _prepared(units, [CRASH, "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID"], True, clean_input)
    return u.groupBy(CRASH, "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("n"))


def _colour_state_counts(reduced: DataFrame) -> DataFrame:
    """Vehicle rows per (colour, plate state): a small table both rankings are read from."""
    return reduced.groupBy("VEH_COLOR_ID", "VEH_LIC_STATE_ID").agg(F.sum("n").alias("n"))


def _ranked_values(pairs: DataFrame, column: str, n: int, exclude: Sequence[str]) -> DataFrame:
    # Excluded values are dropped inside the aggregate rather than by a filter, which Catalyst would push
    # down to the scan; that would give each ranking its own scan instead of sharing one.
    keep = ~F.col(column).isin(*exclude) if exclude else F.lit(True)
    counts = pairs.groupBy(column).agg(F.sum(F.when(keep, F.col("n"))).alias("rows")).where(F.col("rows").isNotNull())
    return numbered(top_k(counts, "rows", n, column), "rows", column)


def common_colors_and_plate_states(units: DataFrame, clean_input: bool = True) -> DataFrame:
    """The ten most frequent colours (except 'NA') and the 25 most frequent plate states over all vehicle
    rows, with their row counts and positions; ties by the smaller value."""
    reduced = _units_by_colour_and_state(units, clean_input)
    pairs = _colour_state_counts(reduced)
    colours = _ranked_values(pairs, "VEH_COLOR_ID", COMMON_COLOR_COUNT, ["NA"])
    states = _ranked_values(pairs, "VEH_LIC_STATE_ID", COMMON_STATE_COUNT, [])
    return colours.select(F.lit("color").alias("kind"), F.col("VEH_COLOR_ID").alias("value"), "rows", "position") \
        .unionByName(states.select(F.lit("state").alias("kind"), F.col("VEH_LIC_STATE_ID").alias("value"),
                                   "rows", "position"))


def speeding_makes(charges: DataFrame, persons: DataFrame, units: DataFrame, clean_input: bool = True,
                   k: int = 5) -> DataFrame:
    """Top makes by (charge, person, vehicle) triples of one crash where the charge contains upper-case
    SPEED, the person is licensed and the vehicle has a common colour and plate state. The common lists are
    ranked over all vehicle rows, not over offences; makes are not filtered."""
    reduced = _units_by_colour_and_state(units, clean_input)
    pairs = _colour_state_counts(reduced)
    colours = _ranked_values(pairs, "VEH_COLOR_ID", COMMON_COLOR_COUNT, ["NA"])
    states = _ranked_values(pairs, "VEH_LIC_STATE_ID", COMMON_STATE_COUNT, [])
    u = keep_top_values(keep_top_values(reduced, "VEH_COLOR_ID", colours), "VEH_LIC_STATE_ID", states)
    c = _prepared(charges, [CRASH, "CHARGE"], False, clean_input, where=contains_text("CHARGE", "SPEED"))
    p = _prepared(persons, [CRASH, "DRVR_LIC_TYPE_ID"], False, clean_input,
                  where=F.col("DRVR_LIC_TYPE_ID").isin(*schema.VALID_LICENCE_TYPES))
    counts = pair_counts(
        [Side(c.select(CRASH)), Side(p.select(CRASH)), Side(u, ["VEH_MAKE_ID"], weight="n")],
        by=["VEH_MAKE_ID"],
    )
    return top_k(counts, "count", k, "VEH_MAKE_ID")


_COMMON_LISTS = """
common_colors AS (SELECT VEH_COLOR_ID AS value, count(*) AS rows FROM clean_units WHERE VEH_COLOR_ID <> 'NA'
                  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID LIMIT 10),
common_states AS (SELECT VEH_LIC_STATE_ID AS value, count(*) AS rows FROM clean_units
                  GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID LIMIT 25)
"""

COMMON_COLORS_AND_PLATE_STATES_SQL = with_clean("units") + "," + _COMMON_LISTS + """
SELECT 'color' AS kind, value, rows, CAST(row_number() OVER (ORDER BY rows DESC, value) AS INTEGER) AS position
FROM common_colors
UNION ALL
SELECT 'state' AS kind, value, rows, CAST(row_number() OVER (ORDER BY rows DESC, value) AS INTEGER) AS position
FROM common_states
"""

SPEEDING_MAKES_SQL = with_clean("charges", "primary_persons", "units") + "," + _COMMON_LISTS + """
SELECT u.VEH_MAKE_ID, count(*) AS count
FROM clean_charges c JOIN clean_primary_persons p ON c.CRASH_ID = p.CRASH_ID
  JOIN clean_units u ON c.CRASH_ID = u.CRASH_ID
WHERE c.CHARGE LIKE '%SPEED%' AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND u.VEH_COLOR_ID IN (SELECT value FROM common_colors)
  AND u.VEH_LIC_STATE_ID IN (SELECT value FROM common_states)
GROUP BY u.VEH_MAKE_ID ORDER BY count(*) DESC, u.VEH_MAKE_ID LIMIT 5
"""


# --- the series behind the report's bar charts --------------------------------------------------------


def chart_series(charges: DataFrame, persons: DataFrame, units: DataFrame, clean_input: bool = True) -> DataFrame:
    """The rows behind the five bar charts, in one long table: analysis, x, y and (for the ethnicity chart)
    series. Values are copied, not reformatted."""

    def series(name: str, df: DataFrame, x: str, y: str, s: str | None = None) -> DataFrame:
        return df.select(
            F.lit(name).alias("analysis"),
            F.col(x).cast("string").alias("x"),
            F.col(y).cast("bigint").alias("y"),
            (F.col(s) if s else F.lit(None)).cast("string").alias("series"),
        )

    parts = [
        series("fatal_no_airbag_makes", fatal_no_airbag_makes(persons, units, clean_input), "VEH_MAKE_ID", "count"),
        series("casualty_makes_3_to_5", casualty_makes_3_to_5(units, clean_input), "VEH_MAKE_ID", "TOTAL_COUNT"),
        series("top_ethnicity_by_body_style", top_ethnicity_by_body_style(persons, units, clean_input),
               "VEH_BODY_STYL_ID", "count", "PRSN_ETHNICITY_ID"),
        series("alcohol_crash_zips", alcohol_crash_zips(persons, units, clean_input), "DRVR_ZIP", "count"),
        series("speeding_makes", speeding_makes(charges, persons, units, clean_input), "VEH_MAKE_ID", "count"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


CHART_SERIES_SQL = f"""
SELECT 'fatal_no_airbag_makes' AS analysis, VEH_MAKE_ID AS x, count AS y, CAST(NULL AS VARCHAR) AS series
FROM ({FATAL_NO_AIRBAG_MAKES_SQL}) a
UNION ALL SELECT 'casualty_makes_3_to_5', VEH_MAKE_ID, TOTAL_COUNT, NULL FROM ({CASUALTY_MAKES_3_TO_5_SQL}) b
UNION ALL SELECT 'top_ethnicity_by_body_style', VEH_BODY_STYL_ID, count, PRSN_ETHNICITY_ID
FROM ({TOP_ETHNICITY_BY_BODY_STYLE_SQL}) c
UNION ALL SELECT 'alcohol_crash_zips', DRVR_ZIP, count, NULL FROM ({ALCOHOL_CRASH_ZIPS_SQL}) d
UNION ALL SELECT 'speeding_makes', VEH_MAKE_ID, count, NULL FROM ({SPEEDING_MAKES_SQL}) e
"""

"""Descriptive summaries of the extract: per crash, per label and per group.

Unless a function says otherwise, repeated rows count once and rows with a null CRASH_ID are ignored, and
sums treat null counts as adding nothing (a sum over no values is 0). Aggregations are partial before their
shuffle, so a hot crash or label is combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.functions.labels import trimmed_upper
from crashlens.operators.cleaning import cleaned_columns
from crashlens.operators.dedup import distinct_rows
from crashlens.operators.pairs import Side, pair_counts
from crashlens.operators.ranking import top_k, top_per_group
from crashlens.plans.sqltext import with_clean

CRASH = "CRASH_ID"
VEHICLE = ["CRASH_ID", "UNIT_NBR"]


def _sum0(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))


# --- per crash ----------------------------------------------------------------------------------------


def crash_rollup(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per crash found in any of the four tables: distinct rows in each table, vehicle injuries and
    deaths, and person deaths.

    Each table is aggregated per crash on its own; the partial results are stacked and summed, so the four
    inputs meet in one shuffle without outer joins.
    """
    zero = F.lit(0).cast("bigint")
    measures = ["units", "persons", "charges", "damages", "unit_injuries", "unit_deaths", "person_deaths"]

    def part(df: DataFrame, **values: Column) -> DataFrame:
        return df.groupBy(CRASH).agg(*[values.get(m, zero).alias(m) for m in measures])

    one = F.count(F.lit(1))
    stacked = reduce(
        DataFrame.unionByName,
        [
            part(distinct_rows(units, columns=[CRASH, "TOT_INJRY_CNT", "DEATH_CNT"]),
                 units=one, unit_injuries=_sum0("TOT_INJRY_CNT"), unit_deaths=_sum0("DEATH_CNT")),
            part(distinct_rows(persons, columns=[CRASH, "DEATH_CNT"]), persons=one, person_deaths=_sum0("DEATH_CNT")),
            part(distinct_rows(charges, columns=[CRASH]), charges=one),
            part(distinct_rows(damages, columns=[CRASH]), damages=one),
        ],
    )
    return stacked.groupBy(CRASH).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


CRASH_ROLLUP_SQL = """
WITH u AS (SELECT CRASH_ID, count(*) AS n, coalesce(sum(TOT_INJRY_CNT), 0) AS inj, coalesce(sum(DEATH_CNT), 0) AS d
           FROM (SELECT DISTINCT * FROM units WHERE CRASH_ID IS NOT NULL) t GROUP BY CRASH_ID),
p AS (SELECT CRASH_ID, count(*) AS n, coalesce(sum(DEATH_CNT), 0) AS d
      FROM (SELECT DISTINCT * FROM primary_persons WHERE CRASH_ID IS NOT NULL) t GROUP BY CRASH_ID),
c AS (SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT * FROM charges WHERE CRASH_ID IS NOT NULL) t GROUP BY CRASH_ID),
d AS (SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT * FROM damages WHERE CRASH_ID IS NOT NULL) t GROUP BY CRASH_ID),
k AS (SELECT CRASH_ID FROM u UNION SELECT CRASH_ID FROM p UNION SELECT CRASH_ID FROM c UNION SELECT CRASH_ID FROM d)
SELECT k.CRASH_ID, coalesce(u.n, 0) AS units, coalesce(p.n, 0) AS persons, coalesce(c.n, 0) AS charges,
  coalesce(d.n, 0) AS damages, CAST(coalesce(u.inj, 0) AS BIGINT) AS unit_injuries,
  CAST(coalesce(u.d, 0) AS BIGINT) AS unit_deaths, CAST(coalesce(p.d, 0) AS BIGINT) AS person_deaths
FROM k LEFT JOIN u ON k.CRASH_ID = u.CRASH_ID LEFT JOIN p ON k.CRASH_ID = p.CRASH_ID
  LEFT JOIN c ON k.CRASH_ID = c.CRASH_ID LEFT JOIN d ON k.CRASH_ID = d.CRASH_ID
"""


def _crash_flags(units: DataFrame, persons: DataFrame, ignore_null_unit: bool = False) -> DataFrame:
    """Per crash of either table: whether any row has a death, and whether any has an injury."""
    keys = VEHICLE if ignore_null_unit else [CRASH]

    def flags(df: DataFrame) -> DataFrame:
        return df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).select(
            CRASH,
            F.coalesce(F.col("DEATH_CNT") > 0, F.lit(False)).alias("fatal"),
            F.coalesce(F.col("TOT_INJRY_CNT") > 0, F.lit(False)).alias("injury"),
        )

    both = flags(units).unionByName(flags(persons))
    return both.groupBy(CRASH).agg(F.max("fatal").alias("fatal"), F.max("injury").alias("injury"))


def crash_severity_classes(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes per severity class: 'fatal' (any death), else 'injury' (any injury), else 'property_only'."""
    flags = _crash_flags(units, persons)
    severity = (
        F.when(F.col("fatal"), "fatal").when(F.col("injury"), "injury").otherwise("property_only").alias("severity")
    )
    return flags.select(severity).groupBy("severity").agg(F.count(F.lit(1)).alias("crashes"))


CRASH_SEVERITY_CLASSES_SQL = """
WITH r AS (SELECT CRASH_ID, DEATH_CNT, TOT_INJRY_CNT FROM units WHERE CRASH_ID IS NOT NULL
           UNION ALL SELECT CRASH_ID, DEATH_CNT, TOT_INJRY_CNT FROM primary_persons WHERE CRASH_ID IS NOT NULL),
c AS (SELECT CRASH_ID, bool_or(coalesce(DEATH_CNT > 0, false)) AS fatal,
             bool_or(coalesce(TOT_INJRY_CNT > 0, false)) AS injury FROM r GROUP BY CRASH_ID)
SELECT CASE WHEN fatal THEN 'fatal' WHEN injury THEN 'injury' ELSE 'property_only' END AS severity,
  count(*) AS crashes FROM c GROUP BY 1
"""


def fatal_crashes_by_factor(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each contributing factor (any of five columns, 'NA' excluded), the distinct fatal crashes citing it."""
    fatal = _crash_flags(units, persons).where(F.col("fatal")).select(CRASH)
    stacked = units.where(F.col(CRASH).isNotNull()).select(
        CRASH, F.explode(F.array(*[F.col(c) for c in schema.FACTOR_COLUMNS])).alias("factor")
    )
    cited = stacked.where(F.col("factor").isNotNull() & (F.col("factor") != "NA")).distinct()
    return (
        cited.join(fatal, on=CRASH, how="left_semi")
        .groupBy("factor")
        .agg(F.count(F.lit(1)).alias("fatal_crashes"))
    )


FATAL_CRASHES_BY_FACTOR_SQL = """
WITH r AS (SELECT CRASH_ID, DEATH_CNT FROM units WHERE CRASH_ID IS NOT NULL
           UNION ALL SELECT CRASH_ID, DEATH_CNT FROM primary_persons WHERE CRASH_ID IS NOT NULL),
fatal AS (SELECT DISTINCT CRASH_ID FROM r WHERE DEATH_CNT > 0),
f AS (SELECT CRASH_ID, CONTRIB_FACTR_1_ID AS factor FROM units UNION ALL SELECT CRASH_ID, CONTRIB_FACTR_2_ID FROM units
      UNION ALL SELECT CRASH_ID, CONTRIB_FACTR_3_ID FROM units UNION ALL SELECT CRASH_ID, CONTRIB_FACTR_P1_ID FROM units
      UNION ALL SELECT CRASH_ID, CONTRIB_FACTR_P2_ID FROM units)
SELECT factor, count(DISTINCT CRASH_ID) AS fatal_crashes FROM f
WHERE factor IS NOT NULL AND factor <> 'NA' AND CRASH_ID IN (SELECT CRASH_ID FROM fatal)
GROUP BY factor
"""


def hit_and_run_fatal_crashes(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes with a vehicle flagged exactly 'Y' and a death, with their hit-and-run vehicle count and the
    vehicle and person death totals over distinct rows."""
    u = distinct_rows(units, columns=[CRASH, "VEH_HNR_FL", "DEATH_CNT"]).groupBy(CRASH).agg(
        _count_if(F.col("VEH_HNR_FL") == "Y").alias("hit_and_run_units"),
        _sum0("DEATH_CNT").alias("unit_deaths"),
        F.max(F.coalesce(F.col("DEATH_CNT") > 0, F.lit(False))).alias("unit_fatal"),
    )
    p = distinct_rows(persons, columns=[CRASH, "DEATH_CNT"]).groupBy(CRASH).agg(
        _sum0("DEATH_CNT").alias("person_deaths"),
        F.max(F.coalesce(F.col("DEATH_CNT") > 0, F.lit(False))).alias("person_fatal"),
    )
    joined = u.where(F.col("hit_and_run_units") > 0).join(p, on=CRASH, how="left")
    fatal = F.col("unit_fatal") | F.coalesce(F.col("person_fatal"), F.lit(False))
    return joined.where(fatal).select(
        CRASH, "hit_and_run_units", "unit_deaths",
        F.coalesce(F.col("person_deaths"), F.lit(0)).cast("bigint").alias("person_deaths"),
    )


HIT_AND_RUN_FATAL_CRASHES_SQL = """
WITH u AS (SELECT CRASH_ID, count(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS hr, coalesce(sum(DEATH_CNT), 0) AS d,
                  bool_or(coalesce(DEATH_CNT > 0, false)) AS f
           FROM (SELECT DISTINCT * FROM units WHERE CRASH_ID IS NOT NULL) t GROUP BY CRASH_ID),
p AS (SELECT CRASH_ID, coalesce(sum(DEATH_CNT), 0) AS d, bool_or(coalesce(DEATH_CNT > 0, false)) AS f
      FROM (SELECT DISTINCT * FROM primary_persons WHERE CRASH_ID IS NOT NULL) t GROUP BY CRASH_ID)
SELECT u.CRASH_ID, u.hr AS hit_and_run_units, CAST(u.d AS BIGINT) AS unit_deaths,
  CAST(coalesce(p.d, 0) AS BIGINT) AS person_deaths
FROM u LEFT JOIN p ON u.CRASH_ID = p.CRASH_ID WHERE u.hr > 0 AND (u.f OR coalesce(p.f, false))
"""


def multi_vehicle_crashes(units: DataFrame, min_vehicles: int = 3) -> DataFrame:
    """Crashes with at least ``min_vehicles`` distinct unit numbers, with injury and death totals."""
    per_crash = distinct_rows(units, columns=[CRASH, "UNIT_NBR", "TOT_INJRY_CNT", "DEATH_CNT"]).groupBy(CRASH).agg(
        F.count_distinct("UNIT_NBR").alias("vehicles"),
        _sum0("TOT_INJRY_CNT").alias("injuries"),
        _sum0("DEATH_CNT").alias("deaths"),
    )
    return per_crash.where(F.col("vehicles") >= min_vehicles)


MULTI_VEHICLE_CRASHES_SQL = """
SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS vehicles, CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries,
  CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths
FROM (SELECT DISTINCT * FROM units WHERE CRASH_ID IS NOT NULL) t
GROUP BY CRASH_ID HAVING count(DISTINCT UNIT_NBR) >= 3
"""


# --- per label ----------------------------------------------------------------------------------------


def casualties_by_body_style(units: DataFrame) -> DataFrame:
    """Cleaned vehicle rows per body style ('' included) with injuries, deaths and deaths per 1000 vehicles."""
    u = cleaned_columns(units, ["VEH_BODY_STYL_ID", "TOT_INJRY_CNT", "DEATH_CNT"])
    totals = u.groupBy("VEH_BODY_STYL_ID").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("TOT_INJRY_CNT").alias("total_injuries"),
        F.sum("DEATH_CNT").alias("total_deaths"),
    )
    return totals.withColumn("deaths_per_1000_units", F.col("total_deaths") * 1000.0 / F.col("units"))


CASUALTIES_BY_BODY_STYLE_SQL = with_clean("units") + """
SELECT VEH_BODY_STYL_ID, count(*) AS units, CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS total_injuries,
  CAST(sum(DEATH_CNT) AS BIGINT) AS total_deaths, 1000.0 * sum(DEATH_CNT) / count(*) AS deaths_per_1000_units
FROM clean_units GROUP BY VEH_BODY_STYL_ID
"""


def hit_and_run_share_by_plate_state(units: DataFrame) -> DataFrame:
    """Per plate state: distinct vehicle rows with a hit-and-run flag, those flagged 'Y' in any case, and
    the share (null when no vehicle has a flag)."""
    u = distinct_rows(units, where=F.col("VEH_LIC_STATE_ID").isNotNull(), columns=["VEH_LIC_STATE_ID", "VEH_HNR_FL"])
    per_state = u.groupBy("VEH_LIC_STATE_ID").agg(
        F.count("VEH_HNR_FL").alias("vehicles"),
        _count_if(F.upper("VEH_HNR_FL") == "Y").alias("hit_and_run"),
    )
    return per_state.withColumn("share", _ratio("hit_and_run", "vehicles"))


HIT_AND_RUN_SHARE_BY_PLATE_STATE_SQL = """
SELECT VEH_LIC_STATE_ID, count(VEH_HNR_FL) AS vehicles, count(*) FILTER (WHERE upper(VEH_HNR_FL) = 'Y') AS hit_and_run,
  CASE WHEN count(VEH_HNR_FL) > 0
       THEN CAST(count(*) FILTER (WHERE upper(VEH_HNR_FL) = 'Y') AS DOUBLE) / count(VEH_HNR_FL) END AS share
FROM (SELECT DISTINCT * FROM units WHERE CRASH_ID IS NOT NULL AND VEH_LIC_STATE_ID IS NOT NULL) t
GROUP BY VEH_LIC_STATE_ID
"""


def unlicensed_driver_share_by_state(persons: DataFrame) -> DataFrame:
    """Per licence state: drivers with a licence type, those without a valid licence, and the share."""
    drivers = distinct_rows(
        persons, where=F.col("PRSN_TYPE_ID").isin(*schema.DRIVER_TYPES) & F.col("DRVR_LIC_STATE_ID").isNotNull(),
        columns=["DRVR_LIC_STATE_ID", "DRVR_LIC_TYPE_ID"],
    )
    per_state = drivers.groupBy("DRVR_LIC_STATE_ID").agg(
        F.count("DRVR_LIC_TYPE_ID").alias("drivers"),
        _count_if(~F.col("DRVR_LIC_TYPE_ID").isin(*schema.VALID_LICENCE_TYPES)).alias("unlicensed"),
    )
    return per_state.withColumn("share", _ratio("unlicensed", "drivers"))


UNLICENSED_DRIVER_SHARE_BY_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DRVR_LIC_TYPE_ID) AS drivers,
  count(*) FILTER (WHERE DRVR_LIC_TYPE_ID NOT IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')) AS unlicensed,
  CASE WHEN count(DRVR_LIC_TYPE_ID) > 0 THEN CAST(count(*) FILTER (WHERE DRVR_LIC_TYPE_ID NOT IN
       ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')) AS DOUBLE) / count(DRVR_LIC_TYPE_ID) END AS share
FROM (SELECT DISTINCT * FROM primary_persons WHERE CRASH_ID IS NOT NULL
      AND PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE') AND DRVR_LIC_STATE_ID IS NOT NULL) t
GROUP BY DRVR_LIC_STATE_ID
"""


def damaged_property_frequency(damages: DataFrame) -> DataFrame:
    """Per damaged property (trimmed, upper case; empty left out): distinct crashes and distinct rows."""
    d = distinct_rows(damages, columns=[CRASH, "DAMAGED_PROPERTY"]).select(
        CRASH, trimmed_upper("DAMAGED_PROPERTY").alias("property")
    )
    d = d.where(F.col("property").isNotNull() & (F.col("property") != ""))
    return d.groupBy("property").agg(
        F.count_distinct(CRASH).alias("crashes"), F.count(F.lit(1)).alias("rows")
    )


DAMAGED_PROPERTY_FREQUENCY_SQL = r"""
WITH d AS (SELECT CRASH_ID, upper(regexp_replace(DAMAGED_PROPERTY, '^\s+|\s+$', '', 'g')) AS property
           FROM (SELECT DISTINCT * FROM damages WHERE CRASH_ID IS NOT NULL) t)
SELECT property, count(DISTINCT CRASH_ID) AS crashes, count(*) AS rows FROM d
WHERE property IS NOT NULL AND property <> '' GROUP BY property
"""


def injury_severity_by_gender(persons: DataFrame) -> DataFrame:
    """Distinct person rows per injury severity, pivoted into male, female and other (null gender included)."""
    p = distinct_rows(persons, where=F.col("PRSN_INJRY_SEV_ID").isNotNull(),
                      columns=["PRSN_INJRY_SEV_ID", "PRSN_GNDR_ID"])
    gender = trimmed_upper("PRSN_GNDR_ID")
    group = F.when(gender == "MALE", "male").when(gender == "FEMALE", "female").otherwise("other")
    pivoted = (
        p.select("PRSN_INJRY_SEV_ID", group.alias("gender"))
        .groupBy("PRSN_INJRY_SEV_ID")
        .pivot("gender", ["male", "female", "other"])
        .count()
    )
    return pivoted.select(
        "PRSN_INJRY_SEV_ID", *[F.coalesce(F.col(g), F.lit(0)).cast("bigint").alias(g) for g in ["male", "female", "other"]]
    )


INJURY_SEVERITY_BY_GENDER_SQL = r"""
WITH p AS (SELECT PRSN_INJRY_SEV_ID, upper(regexp_replace(PRSN_GNDR_ID, '^\s+|\s+$', '', 'g')) AS g
           FROM (SELECT DISTINCT * FROM primary_persons WHERE CRASH_ID IS NOT NULL
                 AND PRSN_INJRY_SEV_ID IS NOT NULL) t)
SELECT PRSN_INJRY_SEV_ID, count(*) FILTER (WHERE g = 'MALE') AS male, count(*) FILTER (WHERE g = 'FEMALE') AS female,
  count(*) FILTER (WHERE g IS NULL OR g NOT IN ('MALE', 'FEMALE')) AS other
FROM p GROUP BY PRSN_INJRY_SEV_ID
"""


def casualty_rollup_state_make(units: DataFrame) -> DataFrame:
    """Injury and death totals per (plate state, make), per state and overall.

    ``level`` tells the rows apart ('make', 'state', 'all'), so a null label is never mistaken for a subtotal. The
    overall row is there even if no vehicle is.
    """
    u = distinct_rows(units, columns=["VEH_LIC_STATE_ID", "VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT"])
    totals = [_sum0(c).alias(c) for c in ("units", "injuries", "deaths")]
    makes = u.groupBy("VEH_LIC_STATE_ID", "VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("units"), _sum0("TOT_INJRY_CNT").alias("injuries"), _sum0("DEATH_CNT").alias("deaths"))
    states = makes.groupBy("VEH_LIC_STATE_ID").agg(*totals)
    none = F.lit(None).cast("string")
    levels = [
        makes.withColumn("level", F.lit("make")),
        states.withColumns({"level": F.lit("state"), "VEH_MAKE_ID": none}),
        states.agg(*totals).withColumns({"level": F.lit("all"), "VEH_LIC_STATE_ID": none, "VEH_MAKE_ID": none}),
    ]
    return reduce(DataFrame.unionByName, levels).select(
        "level", "VEH_LIC_STATE_ID", "VEH_MAKE_ID", "units", "injuries", "deaths")


CASUALTY_ROLLUP_STATE_MAKE_SQL = """
SELECT CASE grouping(VEH_LIC_STATE_ID, VEH_MAKE_ID) WHEN 0 THEN 'make' WHEN 1 THEN 'state' ELSE 'all' END AS level,
  VEH_LIC_STATE_ID, VEH_MAKE_ID, count(*) AS units, CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries,
  CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths
FROM (SELECT DISTINCT * FROM units WHERE CRASH_ID IS NOT NULL) t
GROUP BY ROLLUP (VEH_LIC_STATE_ID, VEH_MAKE_ID)
"""


def airbag_outcome_by_make(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per make and airbag outcome: drivers matched to their own vehicle, driver deaths and the death rate."""
    airbag = F.col("PRSN_AIRBAG_ID")
    deployed = airbag.startswith("DEPLOYED")
    drivers = distinct_rows(
        persons, VEHICLE, (F.col("PRSN_TYPE_ID") == "DRIVER") & ((airbag == "NOT DEPLOYED") | deployed),
        columns=[*VEHICLE, "PRSN_AIRBAG_ID", "DEATH_CNT"],
    ).select(*VEHICLE, deployed.alias("deployed"), F.coalesce(F.col("DEATH_CNT") > 0, F.lit(False)).alias("died"))
    vehicles = distinct_rows(units, VEHICLE, F.col("VEH_MAKE_ID").isNotNull(), columns=[*VEHICLE, "VEH_MAKE_ID"])
    counts = pair_counts(
        [Side(drivers, ["deployed", "died"]), Side(vehicles, ["VEH_MAKE_ID"])],
        key=VEHICLE, by=["VEH_MAKE_ID", "deployed", "died"],
    )
    out = counts.groupBy("VEH_MAKE_ID", "deployed").agg(
        F.sum("count").cast("bigint").alias("drivers"),
        _sum0(F.when(F.col("died"), F.col("count"))).alias("deaths"),
    )
    return out.withColumn("death_rate", F.col("deaths").cast("double") / F.col("drivers"))


AIRBAG_OUTCOME_BY_MAKE_SQL = """
WITH p AS (SELECT DISTINCT * FROM primary_persons WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL),
u AS (SELECT DISTINCT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL),
m AS (SELECT u.VEH_MAKE_ID, starts_with(p.PRSN_AIRBAG_ID, 'DEPLOYED') AS deployed, p.DEATH_CNT
      FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
      WHERE p.PRSN_TYPE_ID = 'DRIVER' AND u.VEH_MAKE_ID IS NOT NULL
        AND (p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' OR starts_with(p.PRSN_AIRBAG_ID, 'DEPLOYED')))
SELECT VEH_MAKE_ID, deployed, count(*) AS drivers, count(*) FILTER (WHERE DEATH_CNT > 0) AS deaths,
  CAST(count(*) FILTER (WHERE DEATH_CNT > 0) AS DOUBLE) / count(*) AS death_rate
FROM m GROUP BY VEH_MAKE_ID, deployed
"""


def make_counts_normalized(units: DataFrame) -> DataFrame:
    """Vehicle rows per make once case and surrounding spaces are folded, with the raw spellings folded in."""
    raw = units.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("n"))
    folded = raw.select(trimmed_upper("VEH_MAKE_ID").alias("make"), "VEH_MAKE_ID", "n")
    folded = folded.where(F.col("make").isNotNull() & (F.col("make") != ""))
    return folded.groupBy("make").agg(
        F.sum("n").cast("bigint").alias("units"), F.count(F.lit(1)).alias("spellings")
    )


MAKE_COUNTS_NORMALIZED_SQL = r"""
WITH m AS (SELECT VEH_MAKE_ID, upper(regexp_replace(VEH_MAKE_ID, '^\s+|\s+$', '', 'g')) AS make FROM units)
SELECT make, count(*) AS units, count(DISTINCT VEH_MAKE_ID) AS spellings FROM m
WHERE make IS NOT NULL AND make <> '' GROUP BY make
"""


def top_charges(charges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent charge texts after trimming and upper-casing; ties by text."""
    c = charges.select(trimmed_upper("CHARGE").alias("charge")).where(F.col("charge").isNotNull())
    return top_k(c.groupBy("charge").agg(F.count(F.lit(1)).alias("rows")), "rows", k, "charge")


TOP_CHARGES_SQL = r"""
SELECT charge, count(*) AS rows FROM (
  SELECT upper(regexp_replace(CHARGE, '^\s+|\s+$', '', 'g')) AS charge FROM charges) t
WHERE charge IS NOT NULL GROUP BY charge ORDER BY rows DESC, charge LIMIT 20
"""


def top_makes_per_body_style(units: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most common makes of each body style by distinct vehicle rows, with their place."""
    u = distinct_rows(units, where=F.col("VEH_MAKE_ID").isNotNull() & F.col("VEH_BODY_STYL_ID").isNotNull(),
                      columns=["VEH_BODY_STYL_ID", "VEH_MAKE_ID"])
    counts = u.groupBy("VEH_BODY_STYL_ID", "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("units"))
    top = top_per_group(counts, "VEH_BODY_STYL_ID", "units", "VEH_MAKE_ID", n=n, position="place")
    return top.select("VEH_BODY_STYL_ID", "place", "VEH_MAKE_ID", "units")


TOP_MAKES_PER_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, CAST(place AS INTEGER) AS place, VEH_MAKE_ID, units FROM (
  SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, count(*) AS units,
    row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count(*) DESC, VEH_MAKE_ID) AS place
  FROM (SELECT DISTINCT * FROM units WHERE CRASH_ID IS NOT NULL AND VEH_MAKE_ID IS NOT NULL
        AND VEH_BODY_STYL_ID IS NOT NULL) t
  GROUP BY VEH_BODY_STYL_ID, VEH_MAKE_ID) r
WHERE place <= 3
"""


def licence_profile(endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Endorsement and restriction labels with the number of distinct drivers (crash, unit) carrying them."""

    def kind(df: DataFrame, name: str, column: str) -> DataFrame:
        rows = df.where(F.col(CRASH).isNotNull() & F.col("UNIT_NBR").isNotNull() & F.col(column).isNotNull())
        return rows.select(F.lit(name).alias("kind"), F.col(column).alias("label"), *VEHICLE)

    both = kind(endorsements, "endorsement", "DRVR_LIC_ENDORS_ID").unionByName(
        kind(restrictions, "restriction", "DRVR_LIC_RESTRIC_ID")
    )
    return both.distinct().groupBy("kind", "label").agg(F.count(F.lit(1)).alias("drivers"))


LICENCE_PROFILE_SQL = """
SELECT 'endorsement' AS kind, DRVR_LIC_ENDORS_ID AS label, count(DISTINCT (CRASH_ID, UNIT_NBR)) AS drivers
FROM endorsements WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND DRVR_LIC_ENDORS_ID IS NOT NULL
GROUP BY DRVR_LIC_ENDORS_ID
UNION ALL
SELECT 'restriction', DRVR_LIC_RESTRIC_ID, count(DISTINCT (CRASH_ID, UNIT_NBR))
FROM restrictions WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND DRVR_LIC_RESTRIC_ID IS NOT NULL
GROUP BY DRVR_LIC_RESTRIC_ID
"""


def hazmat_drivers_in_fatal_crashes(persons: DataFrame, endorsements: DataFrame, units: DataFrame) -> DataFrame:
    """Commercial drivers (crash, unit) with a hazardous-materials or tank endorsement in a crash with a death,
    with their qualifying endorsements in ascending order."""
    fatal = _crash_flags(units, persons, ignore_null_unit=True).where(F.col("fatal")).select(CRASH)
    commercial = persons.where(
        F.col(CRASH).isNotNull() & F.col("UNIT_NBR").isNotNull()
        & (F.col("DRVR_LIC_TYPE_ID") == "COMMERCIAL DRIVER LIC.")
    ).select(*VEHICLE).distinct()
    hazmat = endorsements.where(
        F.col(CRASH).isNotNull() & F.col("UNIT_NBR").isNotNull()
        & F.col("DRVR_LIC_ENDORS_ID").isin(*schema.HAZMAT_ENDORSEMENTS)
    ).select(*VEHICLE, "DRVR_LIC_ENDORS_ID").distinct()
    qualifying = hazmat.join(commercial, on=VEHICLE, how="left_semi").join(fatal, on=CRASH, how="left_semi")
    # At most three labels per driver, so the collected list is bounded.
    return qualifying.groupBy(*VEHICLE).agg(F.array_sort(F.collect_list("DRVR_LIC_ENDORS_ID")).alias("endorsements"))


HAZMAT_DRIVERS_IN_FATAL_CRASHES_SQL = """
WITH r AS (SELECT CRASH_ID, DEATH_CNT FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
           UNION ALL SELECT CRASH_ID, DEATH_CNT FROM primary_persons WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL),
fatal AS (SELECT DISTINCT CRASH_ID FROM r WHERE DEATH_CNT > 0),
com AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM primary_persons WHERE DRVR_LIC_TYPE_ID = 'COMMERCIAL DRIVER LIC.'
        AND CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL),
e AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_ENDORS_ID FROM endorsements
      WHERE DRVR_LIC_ENDORS_ID IN ('H - HAZARDOUS MATERIALS', 'N - TANK VEHICLE', 'X - TANK/HAZMAT')
        AND CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL)
SELECT e.CRASH_ID, e.UNIT_NBR, list_sort(list(e.DRVR_LIC_ENDORS_ID)) AS endorsements
FROM e JOIN com ON e.CRASH_ID = com.CRASH_ID AND e.UNIT_NBR = com.UNIT_NBR
WHERE e.CRASH_ID IN (SELECT CRASH_ID FROM fatal)
GROUP BY e.CRASH_ID, e.UNIT_NBR
"""


def alcohol_positive_fatal_drivers_by_age(persons: DataFrame) -> DataFrame:
    """Drivers aged 1 to 120 per ten-year band: all, killed, and killed with a 'POSITIVE' alcohol result."""
    drivers = distinct_rows(
        persons, where=F.col("PRSN_TYPE_ID").isin(*schema.DRIVER_TYPES) & F.col("PRSN_AGE").between(1, 120),
        columns=["PRSN_AGE", "DEATH_CNT", "PRSN_ALC_RSLT_ID"],
    )
    killed = F.coalesce(F.col("DEATH_CNT") > 0, F.lit(False))
    band = (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("bigint")
    return drivers.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("drivers"),
        _count_if(killed).alias("killed"),
        _count_if(killed & (F.col("PRSN_ALC_RSLT_ID") == "POSITIVE")).alias("killed_alcohol"),
    )


ALCOHOL_POSITIVE_FATAL_DRIVERS_BY_AGE_SQL = """
SELECT CAST(10 * floor(PRSN_AGE / 10) AS BIGINT) AS age_band, count(*) AS drivers,
  count(*) FILTER (WHERE DEATH_CNT > 0) AS killed,
  count(*) FILTER (WHERE DEATH_CNT > 0 AND PRSN_ALC_RSLT_ID = 'POSITIVE') AS killed_alcohol
FROM (SELECT DISTINCT * FROM primary_persons WHERE CRASH_ID IS NOT NULL
      AND PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE') AND PRSN_AGE BETWEEN 1 AND 120) t
GROUP BY 1
"""


# --- safety equipment ---------------------------------------------------------------------------------


def restraint_death_rates(persons: DataFrame) -> DataFrame:
    """Per restraint label (null a value of its own): distinct persons, those killed and the death rate."""
    p = distinct_rows(persons, columns=["PRSN_REST_ID", "DEATH_CNT"])
    per_label = p.groupBy("PRSN_REST_ID").agg(
        F.count(F.lit(1)).alias("persons"), _count_if(F.col("DEATH_CNT") > 0).alias("killed")
    )
    return per_label.withColumn("death_rate", F.col("killed").cast("double") / F.col("persons"))


RESTRAINT_DEATH_RATES_SQL = """
SELECT PRSN_REST_ID, count(*) AS persons, count(*) FILTER (WHERE DEATH_CNT > 0) AS killed,
  CAST(count(*) FILTER (WHERE DEATH_CNT > 0) AS DOUBLE) / count(*) AS death_rate
FROM (SELECT DISTINCT * FROM primary_persons WHERE CRASH_ID IS NOT NULL) t GROUP BY PRSN_REST_ID
"""


def motorcycle_helmet_outcomes(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per helmet label (null a value of its own), over distinct persons whose own vehicle is a motorcycle
    style (any case): riders, those killed and the death rate."""
    motorcycles = units.where(
        F.col(CRASH).isNotNull() & F.col("UNIT_NBR").isNotNull() & F.lower("VEH_BODY_STYL_ID").contains("motorcycle")
    ).select(*VEHICLE).distinct()
    riders = distinct_rows(persons, VEHICLE, columns=[*VEHICLE, "PRSN_HELMET_ID", "DEATH_CNT"]).join(
        motorcycles, on=VEHICLE, how="left_semi"
    )
    per_label = riders.groupBy("PRSN_HELMET_ID").agg(
        F.count(F.lit(1)).alias("riders"), _count_if(F.col("DEATH_CNT") > 0).alias("killed")
    )
    return per_label.withColumn("death_rate", F.col("killed").cast("double") / F.col("riders"))


MOTORCYCLE_HELMET_OUTCOMES_SQL = """
WITH p AS (SELECT DISTINCT * FROM primary_persons WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL),
m AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE lower(VEH_BODY_STYL_ID) LIKE '%motorcycle%')
SELECT PRSN_HELMET_ID, count(*) AS riders, count(*) FILTER (WHERE DEATH_CNT > 0) AS killed,
  CAST(count(*) FILTER (WHERE DEATH_CNT > 0) AS DOUBLE) / count(*) AS death_rate
FROM p WHERE EXISTS (SELECT 1 FROM m WHERE m.CRASH_ID = p.CRASH_ID AND m.UNIT_NBR = p.UNIT_NBR)
GROUP BY PRSN_HELMET_ID
"""

"""Comparisons that allow for what makes groups differ: mix, impact, chance and coincidence.

Repeated rows count once and rows with a null CRASH_ID are ignored. Rows are reduced to counts per combination of labels
before anything else happens to them, so the later steps work on tables that grow with the labels and not with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema
from crashlens.operators.dedup import distinct_rows

VEHICLE = ["CRASH_ID", "UNIT_NBR"]


def adjusted_casualties_by_make(units: DataFrame) -> DataFrame:
    """Each make's injuries and deaths beside those that its mix of body styles and model decades would lead one to expect.

    ``expected`` applies the rate of casualties per vehicle of each class of style and decade, over all makes, to the make's
    own vehicles. ``ratio`` is above 1 for makes with more casualties than their mix explains, and null if none are expected.
    """
    u = distinct_rows(units, columns=["VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_MOD_YEAR", "TOT_INJRY_CNT", "DEATH_CNT"])
    casualties = F.coalesce("TOT_INJRY_CNT", F.lit(0)) + F.coalesce("DEATH_CNT", F.lit(0))
    cells = u.groupBy("VEH_MAKE_ID", "VEH_BODY_STYL_ID", F.floor(F.col("VEH_MOD_YEAR") / 10).alias("decade")).agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum(casualties).alias("casualties"))
    rates = cells.groupBy(F.col("VEH_BODY_STYL_ID").alias("style"), F.col("decade").alias("years")).agg(
        (F.sum("casualties") / F.sum("vehicles")).alias("rate"))
    same_class = cells["VEH_BODY_STYL_ID"].eqNullSafe(rates["style"]) & cells["decade"].eqNullSafe(rates["years"])
    makes = cells.where(F.col("VEH_MAKE_ID").isNotNull()).join(rates, same_class).groupBy("VEH_MAKE_ID").agg(
        F.sum("vehicles").alias("vehicles"), F.sum("casualties").alias("casualties"),
        F.sum(F.col("vehicles") * F.col("rate")).alias("expected"))
    return makes.withColumn("ratio", F.when(F.col("expected") != 0, F.col("casualties") / F.col("expected")))


ADJUSTED_CASUALTIES_BY_MAKE_SQL = """
WITH u AS (SELECT VEH_MAKE_ID, VEH_BODY_STYL_ID, floor(VEH_MOD_YEAR / 10.0) AS decade,
    coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0) AS casualties
  FROM (SELECT DISTINCT * FROM units WHERE CRASH_ID IS NOT NULL) t),
r AS (SELECT *, avg(casualties) OVER (PARTITION BY VEH_BODY_STYL_ID, decade) AS rate FROM u)
SELECT VEH_MAKE_ID, count(*) AS vehicles, CAST(sum(casualties) AS BIGINT) AS casualties, sum(rate) AS expected,
  CASE WHEN sum(rate) <> 0 THEN sum(casualties) / sum(rate) END AS ratio
FROM r WHERE VEH_MAKE_ID IS NOT NULL GROUP BY VEH_MAKE_ID
"""

FULL_BELT = "SHOULDER & LAP BELT"


def restraint_effect_same_vehicle(persons: DataFrame) -> DataFrame:
    """How much likelier death is with another restraint than with a full belt, among persons who shared a vehicle.

    Sharing the vehicle means sharing the impact. ``risk_ratio`` is the Mantel-Haenszel risk ratio over the vehicles that hold
    both a person with the label and a belted one; null if no belted person's death enters it. Rows without a vehicle, a
    restraint label or a death count are ignored.
    """
    known = distinct_rows(persons, [*VEHICLE, "PRSN_REST_ID", "DEATH_CNT"], columns=[*VEHICLE, "PRSN_REST_ID", "DEATH_CNT"])
    seats = known.groupBy(*VEHICLE, "PRSN_REST_ID").agg(
        F.count(F.lit(1)).alias("persons"), F.count(F.when(F.col("DEATH_CNT") > 0, 1)).alias("deaths"))
    full = F.col("PRSN_REST_ID") == FULL_BELT
    belted = seats.where(full).select(*VEHICLE, F.col("persons").alias("belted"), F.col("deaths").alias("belted_deaths"))
    both = F.col("persons") + F.col("belted")
    totals = seats.where(~full).join(belted, VEHICLE).groupBy("PRSN_REST_ID").agg(
        F.count(F.lit(1)).alias("vehicles"),
        *[F.sum(c).alias(c) for c in ("persons", "deaths", "belted", "belted_deaths")],
        F.sum(F.col("deaths") * F.col("belted") / both).alias("here"),
        F.sum(F.col("belted_deaths") * F.col("persons") / both).alias("there"))
    return totals.withColumn("risk_ratio", F.when(F.col("there") != 0, F.col("here") / F.col("there"))).drop("here", "there")


RESTRAINT_EFFECT_SAME_VEHICLE_SQL = f"""
WITH s AS (SELECT CRASH_ID, UNIT_NBR, PRSN_REST_ID, count(*) AS p, count(*) FILTER (WHERE DEATH_CNT > 0) AS d
  FROM (SELECT DISTINCT * FROM reviewed_persons) t WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
    AND PRSN_REST_ID IS NOT NULL AND DEATH_CNT IS NOT NULL GROUP BY ALL)
SELECT o.PRSN_REST_ID, count(*) AS vehicles, CAST(sum(o.p) AS BIGINT) AS persons, CAST(sum(o.d) AS BIGINT) AS deaths,
  CAST(sum(b.p) AS BIGINT) AS belted, CAST(sum(b.d) AS BIGINT) AS belted_deaths,
  sum(o.d * b.p / (o.p + b.p)) / nullif(sum(b.d * o.p / (o.p + b.p)), 0) AS risk_ratio
FROM s o JOIN s b USING (CRASH_ID, UNIT_NBR)
WHERE o.PRSN_REST_ID <> '{FULL_BELT}' AND b.PRSN_REST_ID = '{FULL_BELT}' GROUP BY o.PRSN_REST_ID
"""

DRAWS = 4000


def death_rate_intervals_by_make(units: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Share of each make's vehicles with a death, and the 95% interval that chance alone allows.

    Crashes are the unit of chance: the interval comes from drawing as many crashes as there are, with replacement, each
    bringing all its vehicles. Crashes that bring a make equally many vehicles and deaths are interchangeable, so a draw
    needs only how many crashes of each kind it holds. That makes the work per make the same however many crashes there
    are. Rows without a make or a death count are ignored. The same input always gives the same intervals.
    """
    keys = ["CRASH_ID", "VEH_MAKE_ID", "DEATH_CNT"]
    u = distinct_rows(units, keys, columns=keys)
    crashes = u.groupBy("CRASH_ID", "VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count(F.when(F.col("DEATH_CNT") > 0, 1)).alias("deaths"))
    kinds = crashes.groupBy("VEH_MAKE_ID", "vehicles", "deaths").agg(F.count(F.lit(1)).alias("crashes"))
    every = u.agg(F.count_distinct("CRASH_ID").alias("n"))
    kinds = kinds.withColumn("every", every.scalar())

    def drawn(make: pd.DataFrame) -> pd.DataFrame:
        make = make.sort_values(["vehicles", "deaths"])
        n, own = int(make["every"].iloc[0]), make["crashes"].to_numpy()
        rng = np.random.default_rng([n, *own.tolist()])
        chances = np.append(own, n - own.sum()) / n
        picked = rng.multinomial(n, chances / chances.sum(), draws)[:, :-1]
        vehicles, deaths = picked @ make["vehicles"].to_numpy(), picked @ make["deaths"].to_numpy()
        low, high = np.quantile(deaths[vehicles > 0] / vehicles[vehicles > 0], [0.025, 0.975]) if vehicles.any() else (0, 1)
        total, dead = int(own @ make["vehicles"]), int(own @ make["deaths"])
        return pd.DataFrame({"VEH_MAKE_ID": make["VEH_MAKE_ID"].iloc[:1], "vehicles": total, "deaths": dead,
                             "death_rate": dead / total, "low": low, "high": high})

    return kinds.groupBy("VEH_MAKE_ID").applyInPandas(
        drawn, "VEH_MAKE_ID string, vehicles bigint, deaths bigint, death_rate double, low double, high double")


def fatal_factor_combinations(units: DataFrame, one_in: int = 1000) -> DataFrame:
    """Sets of two or more contributing factors that at least one in ``one_in`` vehicles have, most of them by chance or not.

    ``lift`` says how much more often than any vehicle those with the whole set are in a crash with a death; null if there is
    no such crash. Vehicles of the placeholder crash are ignored. Which column names a factor doesn't matter.

    Vehicles are first counted by their full set of factors; subsets are then formed once for each different full set.
    """
    u = distinct_rows(units, columns=["CRASH_ID", "DEATH_CNT", *schema.FACTOR_COLUMNS],
                      where=F.col("CRASH_ID") != schema.PLACEHOLDER_CRASH_ID)
    named = F.filter(F.array(*schema.FACTOR_COLUMNS), lambda x: x.isNotNull() & ~x.isin("", "NA"))
    vehicles = u.select("CRASH_ID", F.sort_array(F.array_distinct(named)).alias("all_factors"))
    fatal = u.where(F.col("DEATH_CNT") > 0).select("CRASH_ID").distinct().withColumn("fatal", F.lit(1))
    full = vehicles.join(fatal, "CRASH_ID", "left").groupBy("all_factors").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count("fatal").alias("fatal_vehicles"))
    picks = F.sequence(F.lit(0), F.call_function("shiftleft", F.lit(1), F.size("all_factors")) - 1)
    subset = lambda pick: F.filter("all_factors", lambda x, i: F.call_function("shiftright", pick, i).bitwiseAND(1) == 1)
    sets = full.withColumn("factors", F.explode(F.transform(F.filter(picks, lambda p: F.bit_count(p) >= 2), subset)))
    sums = [F.sum(c).alias(c) for c in ("vehicles", "fatal_vehicles")]
    every = full.agg(F.sum("vehicles").alias("n"), F.sum("fatal_vehicles").alias("fatal"))
    usual = every.select(F.when(F.col("fatal") > 0, F.col("fatal") / F.col("n")))
    frequent = sets.groupBy("factors").agg(*sums).where(F.col("vehicles") * one_in >= every.select("n").scalar())
    return frequent.withColumn("lift", F.col("fatal_vehicles") / F.col("vehicles") / usual.scalar())


FATAL_FACTOR_COMBINATIONS_SQL = f"""
WITH v AS (SELECT row_number() OVER () AS id, *, coalesce(max(DEATH_CNT) OVER (PARTITION BY CRASH_ID), 0) > 0 AS fatal
  FROM (SELECT DISTINCT * FROM units) t WHERE CRASH_ID IS NOT NULL AND CRASH_ID <> {schema.PLACEHOLDER_CRASH_ID}),
f AS (SELECT id, fatal, list_sort(list_distinct(list_filter([{", ".join(schema.FACTOR_COLUMNS)}],
    lambda x: x IS NOT NULL AND x <> '' AND x <> 'NA'))) AS every FROM v),
s AS (SELECT fatal, list_filter(every, lambda x, i: (pick >> (i - 1)) & 1 = 1) AS factors
  FROM f, range(1, 32) picks(pick) WHERE pick < (1 << len(every)) AND bit_count(pick) >= 2)
SELECT factors, count(*) AS vehicles, count(*) FILTER (WHERE fatal) AS fatal_vehicles,
  count(*) FILTER (WHERE fatal) / count(*) / nullif((SELECT avg(fatal::int) FROM v), 0) AS lift
FROM s GROUP BY factors HAVING count(*) * 1000 >= (SELECT count(*) FROM v)
"""

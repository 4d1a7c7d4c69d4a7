"""Sorting free-text charges into offence categories.

Officers type charges freely: upper and lower case, full-width letters, Spanish text, typos, and run-on
narratives of several hundred characters. The text is first folded (full-width forms to plain ASCII, accents
removed, upper case, white space collapsed) and then matched against an ordered list of tolerant patterns;
the first category that matches wins. Everything is a built-in string expression, so the work stays in
generated code on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.dedup import distinct_rows

# Full-width ASCII forms U+FF01..U+FF5E map to U+0021..U+007E; the ideographic space maps to a space.
_FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
_HALF_WIDTH = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)) + " "
# Accented capitals of Spanish and other Latin text and their plain letters; en and em dashes become '-'.
_ACCENTED = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇ–—"
_PLAIN = "AAAAAEEEEIIIIOOOOOUUUUNC--"

# Offence categories in priority order, each with a pattern over the folded text. Two numbers tell a speed only as
# "driven/limit": from 20 up over a limit from 15 to 85 in steps of five, which no day and month can be.
CATEGORIES: list[tuple[str, str]] = [
    ("alcohol", r"\b(DWI|DUI|BAC)\b|INTOXICA|ALCOHOL|DRUNK|OPEN CONTAINER|EBRI|BORRACH|UNDER THE INFLUENCE"),
    ("drugs", r"MARI[JH]UANA|DRUG|CONTROLLED SUBSTANCE|NARCOTIC|DROGA"),
    ("speed", r"SPE+DI?N?G?|SPEDING|VELOCIDAD|\bMPH\b|\b([2-9][0-9]|1[0-9]{2}) ?/ ?(15|[2-8][05])\b"),
    ("licence", r"LI[CS]EN[CS]|LISENCE|\bDL\b|\bLIC\b|LICENCIA|PERMIT"),
    ("insurance", r"INSUR|INSURANSE|FINANCIAL RESP|FIN RESP|SEGURO|PROOF OF (LIABILITY|INS)"),
    ("right_of_way", r"YIELD|YEILD|RIGHT ?OF ?WAY|\bROW\b|RED LIGHT|STOP SIGN|DISREGARD|\bFTY(ROW)?\b|CED(ER|IO)|SEMAFORO|DE PASO\b"),
    ("seat_belt", r"SEAT ?BELT|CINTURON|CHILD (SAFETY|RESTRAINT)"),
    ("leaving_scene", r"LEAV(E|ING) (THE )?SCENE|HIT AND RUN|FAIL(ED)? TO STOP AND (RENDER|GIVE)"),
    ("lane_or_following", r"FOLLOWING TOO CLOSE|CHANGED? LANE|UNSAFE LANE|WRONG WAY|WRONG SIDE|IMPROPER TURN"),
    ("no_charge", r"^NO CHARGES?$|^NONE$"),
]


def folded_text(c: str | Column) -> Column:
    """Charge text folded for matching: plain ASCII forms, no accents, upper case, single spaces."""
    col = F.col(c) if isinstance(c, str) else c
    upper = F.upper(F.translate(col, _FULL_WIDTH, _HALF_WIDTH))
    return F.trim(F.regexp_replace(F.translate(upper, _ACCENTED, _PLAIN), r"\s+", " "))


def category_of(c: str | Column) -> Column:
    """The first matching category of a charge text, 'other' when none matches, null for a null text."""
    text = folded_text(c)
    chosen = reduce(lambda acc, cat: acc.when(text.rlike(cat[1]), F.lit(cat[0])),
                    CATEGORIES[1:], F.when(text.rlike(CATEGORIES[0][1]), F.lit(CATEGORIES[0][0])))
    return F.when(text.isNotNull(), chosen.otherwise(F.lit("other")))


def charge_text_categories(charges: DataFrame) -> DataFrame:
    """Every charge row with its offence category."""
    return charges.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", category_of("CHARGE").alias("category"))


def category_counts(charges: DataFrame) -> DataFrame:
    """Charge rows per category."""
    return charge_text_categories(charges).groupBy("category").agg(F.count(F.lit(1)).alias("charges"))


# A speed and a limit as 'a/b' or 'a MPH IN b', two or three digits each. The look-ahead finds overlapping statements too.
_STATED = r"(?<![0-9])(?=([0-9]{2,3})(?:/| MPH IN )([0-9]{2,3})(?![0-9]))"


def speeding_excess_outcomes(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Charges, crashes and fatal crashes per band of ten above the limit, for speeding charges that state both numbers.

    The first statement whose speed is above the limit holds. A crash with charges in several bands counts in each. Repeated
    rows count once; rows without a crash id are ignored.
    """
    stated = distinct_rows(charges, where=F.col("CHARGE").contains("SPEED"), columns=["CRASH_ID", "CHARGE"])
    numbers = [F.regexp_extract_all("CHARGE", F.lit(_STATED), F.lit(i)).cast("array<int>") for i in (1, 2)]
    excess = F.get(F.filter(F.zip_with(*numbers, lambda speed, limit: speed - limit), lambda x: x > 0), F.lit(0))
    bands = stated.select("CRASH_ID", (F.floor(excess / 10) * 10).cast("bigint").alias("excess_band")).where("excess_band is not null")
    crashes = bands.groupBy("excess_band", "CRASH_ID").agg(F.count(F.lit(1)).alias("charges"))
    fatal = units.where("DEATH_CNT > 0 AND CRASH_ID IS NOT NULL").select("CRASH_ID").distinct().withColumn("fatal", F.lit(1))
    return crashes.join(fatal, "CRASH_ID", "left").groupBy("excess_band").agg(
        F.sum("charges").alias("charges"), F.count(F.lit(1)).alias("crashes"), F.count("fatal").alias("fatal_crashes"),
        (F.count("fatal") / F.count(F.lit(1))).alias("fatal_share"))


SPEEDING_EXCESS_OUTCOMES_SQL = """
WITH c AS (SELECT row_number() OVER () AS id, CRASH_ID, CHARGE FROM (SELECT DISTINCT * FROM charges) t
  WHERE CRASH_ID IS NOT NULL AND contains(CHARGE, 'SPEED')),
s AS (SELECT id, CRASH_ID, i, regexp_extract(substr(CHARGE, i), '^([0-9]{2,3})(/| MPH IN )([0-9]{2,3})([^0-9]|$)', ['a', 'x', 'b']) AS m
  FROM c, range(1, 1 + (SELECT max(length(CHARGE)) FROM c)) p(i)
  WHERE i <= length(CHARGE) AND (i = 1 OR NOT regexp_matches(substr(CHARGE, i - 1, 1), '[0-9]'))),
b AS (SELECT id, any_value(CRASH_ID) AS CRASH_ID, arg_min(m.a::INT - m.b::INT, i) // 10 * 10 AS excess_band
  FROM s WHERE m.a <> '' AND try_cast(m.a AS INT) > try_cast(m.b AS INT) GROUP BY id)
SELECT excess_band, count(*) AS charges, count(DISTINCT b.CRASH_ID) AS crashes, count(DISTINCT f.CRASH_ID) AS fatal_crashes,
  count(DISTINCT f.CRASH_ID) / count(DISTINCT b.CRASH_ID) AS fatal_share
FROM b LEFT JOIN (SELECT DISTINCT CRASH_ID FROM units WHERE DEATH_CNT > 0) f ON b.CRASH_ID = f.CRASH_ID GROUP BY excess_band
"""

"""Rare labels that look like misspellings of a common one.

Two labels that lie at most two edits apart give the same text once at most two characters are deleted from each. So
labels meet through an index of their shortened forms, and only labels that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.dedup import distinct_rows

MOST_EDITS = 2
TIMES_AS_COMMON = 50


def _shortened(label: str) -> Column:
    """The label and all that is left of it after deleting up to two characters."""
    def one_less(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
            F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    once = F.array_distinct(one_less(F.col(label)))
    return F.array_distinct(F.concat(F.array(label), once, F.flatten(F.transform(once, one_less))))


def make_typo_clusters(units: DataFrame, shortest: int = 4) -> DataFrame:
    """Make labels that are probably misspelt: (VEH_MAKE_ID, rows, likely_make).

    A label is suspect if another one is at most two edits away and at least 50 times as common. The nearest such label is
    meant, then the most common, then the first in binary order; if that one is suspect too, what it means holds. Labels
    compare exactly and have at least ``shortest`` characters. Repeated rows count once.
    """
    rows = distinct_rows(units, ["VEH_MAKE_ID"], F.length("VEH_MAKE_ID") >= shortest, ["VEH_MAKE_ID"])
    labels = rows.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("rows"))
    common = labels.where(F.col("rows") >= TIMES_AS_COMMON).toDF("common", "common_rows")
    met = labels.withColumn("form", F.explode(_shortened("VEH_MAKE_ID"))).join(
        common.withColumn("form", F.explode(_shortened("common"))), "form"
    ).where(F.col("common_rows") >= TIMES_AS_COMMON * F.col("rows")).drop("form").distinct()
    edits = F.levenshtein("VEH_MAKE_ID", "common")
    meant = met.where(edits <= MOST_EDITS).groupBy("VEH_MAKE_ID", "rows").agg(
        F.min(F.struct(edits, -F.col("common_rows"), "common")).alias("best")
    ).select("VEH_MAKE_ID", "rows", F.col("best.common").alias("likely_make"))
    # Along a chain each label is 50 times as common as the one before, so ten steps pass any count; four doublings do.
    for _ in range(4):
        onward = meant.select(F.col("VEH_MAKE_ID").alias("likely_make"), F.col("likely_make").alias("onward"))
        meant = meant.join(onward, "likely_make", "left").select(
            "VEH_MAKE_ID", "rows", F.coalesce("onward", "likely_make").alias("likely_make"))
    return meant


MAKE_TYPO_CLUSTERS_SQL = """
WITH RECURSIVE l AS (SELECT VEH_MAKE_ID AS label, count(*) AS n FROM (SELECT DISTINCT * FROM units) t
  WHERE length(VEH_MAKE_ID) >= 4 GROUP BY 1),
meant AS (SELECT a.label, a.n, b.label AS other FROM l a JOIN l b ON b.n >= 50 * a.n AND levenshtein(a.label, b.label) <= 2
  QUALIFY row_number() OVER (PARTITION BY a.label ORDER BY levenshtein(a.label, b.label), b.n DESC, b.label) = 1),
chain AS (SELECT label, n, other FROM meant
  UNION ALL SELECT chain.label, chain.n, meant.other FROM chain JOIN meant ON chain.other = meant.label)
SELECT label AS VEH_MAKE_ID, n AS rows, other AS likely_make FROM chain WHERE other NOT IN (SELECT label FROM meant)
"""

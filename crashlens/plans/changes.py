"""What changed between two extracts, crash by crash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.dedup import row_digest


def crash_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """One row per crash whose set of vehicle rows differs between the extracts in any column.

    ``change`` is 'added', 'removed' or 'changed'. Repeated rows count once and rows without a crash id are ignored. The
    order of rows doesn't matter. Extracts must have the same columns, in any order.

    Equal rows of both extracts meet by a digest before rows are counted per crash, so no crash is ever held in one place
    and the shuffle moves digests instead of rows.
    """
    def side(df: DataFrame, before: int) -> DataFrame:
        kept = df.select(*older.columns).where(F.col("CRASH_ID").isNotNull())
        return kept.select("CRASH_ID", F.coalesce("DEATH_CNT", F.lit(0)).alias("deaths"), row_digest(kept).alias("row"),
                           F.lit(before).alias("before"), F.lit(1 - before).alias("after"))

    rows = side(older, 1).unionByName(side(newer, 0)).groupBy("CRASH_ID", "deaths", "row").agg(
        F.max("before").alias("before"), F.max("after").alias("after"))
    crashes = rows.groupBy("CRASH_ID").agg(
        F.sum("before").alias("units_before"), F.sum("after").alias("units_after"),
        F.sum(F.col("deaths") * F.col("before")).alias("deaths_before"),
        F.sum(F.col("deaths") * F.col("after")).alias("deaths_after"),
        F.max(F.col("before") != F.col("after")).alias("differs"))
    change = F.when(F.col("units_before") == 0, "added").when(F.col("units_after") == 0, "removed").otherwise("changed")
    return crashes.where("differs").select(
        "CRASH_ID", change.alias("change"), "units_before", "units_after", "deaths_before", "deaths_after")

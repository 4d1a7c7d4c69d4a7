"""Merging a newer extract into a stored table, crash by crash.

A newer extract re-sends whole crashes: every crash it contains replaces that crash in the stored table, and
the stored rows of all other crashes stay as they are (rows with a null crash id included, since they belong
to no crash the extract can name). The merge is idempotent: merging the same extract again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.sinks import finish_replacement, write_folder


MANY_ROWS = 100_000  # of one crash id; such rows would pile up in one task if they were dealt out by crash


def replace_crashes(stored: DataFrame, extract: DataFrame, key: str = "CRASH_ID") -> DataFrame:
    """Stored rows of crashes absent from the extract, plus every extract row.

    Rows without a crash id, and those of the few ids with very many rows, are judged where they lie.
    """
    crashes = extract.where(F.col(key).isNotNull()).select(key).distinct()
    keyed = stored.where(F.col(key).isNotNull())
    frequent = keyed.groupBy(key).count().where(F.col("count") > MANY_ROWS).select(key)
    replaced = crashes.join(F.broadcast(frequent), key, "left_semi")
    staying = frequent.join(F.broadcast(replaced), key, "left_anti")
    return (
        stored.where(F.col(key).isNull())
        .unionByName(keyed.join(F.broadcast(staying), key, "left_semi"))
        .unionByName(keyed.join(F.broadcast(frequent), key, "left_anti").join(crashes, key, "left_anti"))
        .unionByName(extract.select(*stored.columns))
    )


def upsert_crashes(spark: SparkSession, path: str, extract: DataFrame, key: str = "CRASH_ID") -> None:
    """Merge ``extract`` into the Parquet table at ``path``, which then holds the merged rows only.

    The merged table is written completely before it takes the stored one's place. If a merge is stopped at any point,
    merging the same extract again gives the table that an undisturbed run would have given.
    """
    finish_replacement(spark, path)
    write_folder(replace_crashes(spark.read.parquet(path), extract, key), path)

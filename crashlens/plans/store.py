"""A store of the six tables that later jobs can join safely: unique vehicles and persons, and no row without its parent."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.dedup import keys_present
from crashlens.sources import versioned

VEHICLE = ["CRASH_ID", "UNIT_NBR"]
PERSON = [*VEHICLE, "PRSN_NBR"]
# Per table, parents first: the columns no row may lack, whether they must be unique, and the parent's table and key.
RULES = {
    "units": (VEHICLE, True, None, None),
    "primary_persons": (PERSON, True, "units", VEHICLE),
    "charges": (PERSON, False, "primary_persons", PERSON),
    "damages": (["CRASH_ID"], False, "units", ["CRASH_ID"]),
    "endorsements": (VEHICLE, False, "units", VEHICLE),
    "restrictions": (VEHICLE, False, "units", VEHICLE),
}
OUTCOMES = ["repeats", "no_key", "conflicts", "orphans", "stored"]


def _judged(rows: DataFrame, key: list[str], unique: bool, parents: DataFrame | None) -> DataFrame:
    """The distinct rows with ``_copies``, how often each came, and ``_outcome``, what becomes of the first copy.

    Rows are dealt out once, by the key that leads to their parent. Equal rows, rows of one key and the parent then meet in the
    same place. Rows without a key need none of that and are only counted, so that they don't gather there.
    """
    copies = F.count(F.lit(1)).alias("_copies")
    no_key = rows.where(~keys_present(key)).groupBy(*rows.columns).agg(copies).withColumn("_outcome", F.lit("no_key"))
    together = parents.columns if parents is not None else key
    judged = rows.where(keys_present(key)).repartition(*together).groupBy(*rows.columns).agg(copies)
    outcome: Column = F.when(F.lit(False), "")
    if unique:
        judged = judged.withColumn("_same_key", F.count(F.lit(1)).over(Window.partitionBy(*key)))
        outcome = outcome.when(F.col("_same_key") > 1, "conflicts")
    if parents is not None:
        judged = judged.join(parents.withColumn("_parent", F.lit(True)), parents.columns, "left")
        outcome = outcome.when(F.col("_parent").isNull(), "orphans")
    return judged.select(*rows.columns, "_copies", outcome.otherwise("stored").alias("_outcome")).unionByName(no_key)


def build_keyed_store(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write the rows of each table that can be joined safely under ``<root>/<table>``, and why others can't.

    A row is stored once, however often it came. Vehicles and persons whose key belongs to several different rows are all
    left out, and so is every row without a stored parent. ``<root>/rejects`` holds (table, reason, row as JSON). Storing
    the store's own tables again rejects nothing. Returns the number of rows per table and outcome; copies of a row beyond
    the first are ``repeats``.
    """
    run = versioned.run_name()
    stored: dict[str, DataFrame] = {}
    counts = []
    for name, (key, unique, parent, parent_key) in RULES.items():
        parents = stored[parent].select(*parent_key).distinct() if parent else None
        judged = _judged(tables[name], key, unique, parents)
        # One job judges and writes; the outcomes are partitions, of which later steps read the one they need.
        path = versioned.write_version(judged, f"{root}/_judged/{name}", run=run, partition_by=["_outcome"])
        judged = spark.read.schema(judged.schema).parquet(path)
        good = judged.where("_outcome = 'stored'").select(*tables[name].columns)
        stored[name] = spark.read.schema(good.schema).parquet(versioned.write_version(good, f"{root}/{name}", run=run))
        bad = judged.where("_outcome != 'stored'").select(
            F.lit(name).alias("table"), F.col("_outcome").alias("reason"), F.to_json(F.struct(*tables[name].columns)).alias("row"))
        bad.write.parquet(f"{root}/rejects/{run}/source={name}")
        one = [F.count(F.when(F.col("_outcome") == o, 1)).alias(o) for o in OUTCOMES[1:]]
        counts.append(judged.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_read"),
            F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeats"), *one).select(F.lit(name).alias("table"), "*"))
    every = counts[0]
    for table in counts[1:]:
        every = every.unionByName(table)
    return every


def _store_sql() -> str:
    views, counts = [], []
    for name, (key, unique, parent, parent_key) in RULES.items():
        missing = " OR ".join(f"{k} IS NULL" for k in key)
        conflict = f"count(*) OVER (PARTITION BY {', '.join(key)}) > 1" if unique else "false"
        orphan = f"({', '.join(parent_key)}) NOT IN (SELECT ({', '.join(parent_key)}) FROM stored_{parent})" if parent else "false"
        views.append(f"""judged_{name} AS (SELECT *, CASE WHEN {missing} THEN 'no_key' WHEN {conflict} THEN 'conflicts'
  WHEN {orphan} THEN 'orphans' ELSE 'stored' END AS outcome FROM (SELECT DISTINCT * FROM {name}) t),
stored_{name} AS (SELECT * FROM judged_{name} WHERE outcome = 'stored')""")
        each = ", ".join(f"count(*) FILTER (WHERE outcome = '{o}') AS {o}" for o in OUTCOMES[1:])
        counts.append(f"""SELECT '{name}' AS "table", (SELECT count(*) FROM {name}) AS rows_read,
  (SELECT count(*) FROM {name}) - count(*) AS repeats, {each} FROM judged_{name}""")
    return "WITH " + ",\n".join(views) + "\n" + "\nUNION ALL ".join(counts)


KEYED_CRASH_STORE_SQL = _store_sql()

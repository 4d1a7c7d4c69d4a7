"""Distinct rows and key filters for the analyses that count each distinct row once.

Two rows are the same when they are equal in every column, nulls equal to nulls, which is how Spark's
``distinct`` groups. Filters on single rows are applied first so that they reach the scan.

A plain DISTINCT shuffles whole rows. When the caller needs only a few columns afterwards, the rows are instead
deduplicated on those columns plus a 32-byte digest of the other columns, so the shuffle carries the needed
columns and the digest rather than every column. The digest is SHA-256 of a canonical serialisation of
those columns (named fields, nulls left out, -0.0 written as 0.0 as Spark's own grouping does), so two
different rows share it only by a SHA-256 collision.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keys_present(keys: Iterable[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A 32-byte digest of ``columns`` (all by default) of a row: equal values (nulls equal) give equal digests."""
    chosen = set(df.columns if columns is None else columns)
    fields = []
    for field in (f for f in df.schema.fields if f.name in chosen):
        col = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            col = F.when(col == 0, F.lit(0).cast(field.dataType)).otherwise(col)
        fields.append(col.alias(field.name))
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def distinct_rows(df: DataFrame, keys: Iterable[str] = ("CRASH_ID",), where: Column | None = None,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows whose ``keys`` are all non-null, optionally restricted by a row filter first.

    With ``columns``, one row per distinct whole row is returned holding just those columns, and the shuffle
    moves only them and the row digest.
    """
    kept = df.where(keys_present(keys))
    if where is not None:
        kept = kept.where(where)
    if columns is None:
        return kept.distinct()
    rest = [c for c in kept.columns if c not in set(columns)]
    if not rest:
        return kept.select(*columns).distinct()
    # The kept columns are part of the key already, so the digest covers only the others.
    return kept.select(*columns, row_digest(kept, rest).alias("_row")).distinct().drop("_row")


MOST_COPIES_AT_ONCE = 10_000


def repeated(df: DataFrame, copies: str, number: str | None = None) -> DataFrame:
    """Each row as often as its column ``copies`` says; ``number``, if named, counts the copies of a row from 0.

    Many copies are written out in steps, so that no array holds them all.
    """
    size = F.lit(MOST_COPIES_AT_ONCE)
    steps = df.withColumn("_step", F.explode(F.sequence(F.lit(0), F.floor((F.col(copies) - 1) / size))))
    last = F.least(copies, (F.col("_step") + 1) * size) - 1
    return steps.withColumn(number or "_copy", F.explode(F.sequence(F.col("_step") * size, last))).drop("_step", "_copy")

"""Counting rows of a many-to-many join without forming the joined rows.

Several analyses count every combination of rows from two or three tables that share a ``CRASH_ID``: a
person pairs with every vehicle of the crash, a charge with every person and vehicle. Forming those pairs
costs the product of the per-crash row counts, and one placeholder crash holds a large share of all vehicle
rows, so the literal join would put a quadratic amount of work into one task.

Instead each side is first reduced to one row per (key, the columns the caller needs) with its multiplicity
(eager aggregation, also known as group-by before join). The reduced sides are joined on the key and the
product of the multiplicities is summed per output group. The partial aggregation happens map-side, so a hot
key is combined before the shuffle, and after reduction a key has at most one row per distinct column value
on each side. The result equals counting the literal joined rows, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Side:
    """One input of a pair count: its rows, the columns kept for later filters or grouping, and an optional
    column holding each row's multiplicity (rows count once when it is absent)."""

    df: DataFrame
    columns: Sequence[str] = field(default_factory=list)
    weight: str | None = None


def reduce_side(side: Side, key: Sequence[str], name: str) -> DataFrame:
    """One row per distinct (key, columns) with the number of rows (or summed weight) as ``name``."""
    measure = F.count(F.lit(1)) if side.weight is None else F.sum(side.weight)
    return side.df.groupBy(*key, *side.columns).agg(measure.alias(name))


def pair_counts(sides: Sequence[Side], key: str | Sequence[str] = "CRASH_ID", by: Sequence[str] = (),
                where: Column | None = None, name: str = "count") -> DataFrame:
    """Number of row combinations, one row from each side and all sharing ``key``, per group of ``by``.

    ``where`` may test any column kept by any side (it is applied to the reduced rows, whose columns are the
    same as the joined rows'). With an empty ``by`` the result is one row, 0 when nothing pairs.
    """
    keys = [key] if isinstance(key, str) else list(key)
    reduced = [reduce_side(s, keys, f"_n{i}") for i, s in enumerate(sides)]
    joined = reduce(lambda a, b: a.join(b, on=keys, how="inner"), reduced)
    if where is not None:
        joined = joined.where(where)
    product = reduce(lambda a, b: a * b, [F.col(f"_n{i}") for i in range(len(sides))])
    if by:
        return joined.groupBy(*by).agg(F.sum(product).alias(name))
    return joined.agg(F.coalesce(F.sum(product), F.lit(0)).cast("bigint").alias(name))

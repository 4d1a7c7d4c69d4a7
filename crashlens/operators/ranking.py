"""Top-k, rank slices and top rows per group, with a deterministic tie-break.

Every ranking breaks ties by a label in ascending binary order, so results do not depend on partitioning.
A global top-k is planned as one ``TakeOrderedAndProject`` (each task keeps k rows, no global sort); a top-n
per group as a window with ``row_number`` that Spark limits per group before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, tie: str | Iterable[str]) -> list[Column]:
    ties = [tie] if isinstance(tie, str) else list(tie)
    return [F.col(measure).desc()] + [F.col(t).asc() for t in ties]


def top_k(df: DataFrame, measure: str, k: int, tie: str | Iterable[str]) -> DataFrame:
    """The k rows with the largest ``measure``, ties by ``tie`` ascending, in that order."""
    return df.orderBy(*_order(measure, tie)).limit(k)


def rank_slice(df: DataFrame, measure: str, first: int, last: int, tie: str | Iterable[str]) -> DataFrame:
    """Rows ranked ``first`` to ``last`` (1-based, inclusive) by ``measure`` descending, ties by ``tie``."""
    return df.orderBy(*_order(measure, tie)).offset(first - 1).limit(last - first + 1)


def most_frequent(df: DataFrame, column: str) -> DataFrame:
    """The most frequent value of ``column`` (ties by the smallest value), without its count; no row if empty."""
    counts = df.groupBy(column).count()
    return top_k(counts, "count", 1, column).select(column)


def numbered(df: DataFrame, measure: str, tie: str | Iterable[str], name: str = "position",
             partition: str | Iterable[str] | None = None) -> DataFrame:
    """Add a 1-based, gap-free position by ``measure`` descending and ``tie`` ascending.

    Without ``partition`` the numbering is global and runs in one task, so use it on small, already
    aggregated inputs (one row per label).
    """
    window = Window.orderBy(*_order(measure, tie))
    if partition is not None:
        parts = [partition] if isinstance(partition, str) else list(partition)
        window = Window.partitionBy(*parts).orderBy(*_order(measure, tie))
    return df.withColumn(name, F.row_number().over(window))


def top_per_group(df: DataFrame, group: str | Iterable[str], measure: str, tie: str | Iterable[str],
                  n: int = 1, position: str | None = None) -> DataFrame:
    """The ``n`` top rows of each group by ``measure`` descending, ties by ``tie``; exactly n on a tie.

    With ``position`` the place within the group is kept under that name.
    """
    name = position or "_place"
    ranked = numbered(df, measure, tie, name=name, partition=group).where(F.col(name) <= n)
    return ranked if position else ranked.drop(name)


def top_values(df: DataFrame, column: str, n: int, exclude: Iterable[str] = ()) -> DataFrame:
    """The ``n`` most frequent values of ``column`` with their row counts and 1-based positions.

    Values in ``exclude`` are left out of the ranking. The result has at most ``n`` rows, which makes it
    safe to broadcast.
    """
    rows = df.select(column)
    excluded = list(exclude)
    if excluded:
        rows = rows.where(~F.col(column).isin(excluded))
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    top = top_k(counts, "rows", n, column)
    return top.withColumn("position", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(column))))


def keep_top_values(df: DataFrame, column: str, top: DataFrame) -> DataFrame:
    """Keep rows of ``df`` whose ``column`` is among the values of ``top``.

    ``top`` must hold each value once and be bounded by construction (for instance by :func:`top_values`),
    so it is broadcast. The filter is an inner join with it, which equals a semi join for unique values; unlike
    a semi join, Catalyst does not push it below an aggregate of ``df``, so an aggregate that several rankings
    share stays one shuffle that they all reuse.
    """
    return df.join(F.broadcast(top.select(column)), on=column, how="inner")

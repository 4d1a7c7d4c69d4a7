"""Weights that make a sample in which severe crashes are over-represented stand for a whole extract."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.dedup import distinct_rows

TRAITS = ["VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_DMAG_SCL_1_ID"]
REST = "REST"
LEAST_ROWS = 50
CLOSE_ENOUGH = 1e-6


def _common_labels(reviewed: DataFrame, units: DataFrame, trait: str, least: int) -> DataFrame:
    """Labels that at least ``least`` rows of both tables have."""
    often = [t.where(F.col(trait).isNotNull()).groupBy(trait).agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(trait)
             for t in (reviewed, units)]
    return often[0].join(often[1], trait)


def _in_classes(table: DataFrame, common: dict[str, DataFrame]) -> DataFrame:
    """``table`` with each trait's label replaced by its class: itself if it is common, else 'REST'."""
    for trait, labels in common.items():
        known = labels.select(F.col(trait).alias("_label"))
        table = table.join(known, table[trait] == known["_label"], "left").withColumn(
            trait, F.coalesce("_label", F.lit(REST))).drop("_label")
    return table


def fitted_weights(cells: pd.DataFrame, targets: dict[str, pd.Series], most_rounds: int = 10_000) -> np.ndarray:
    """A weight per row of ``cells`` so that, in each column of ``targets``, weights times ``n`` add up to the targets.

    Each weight is a product of one factor per column, which iterative proportional fitting finds: it scales the weights to
    one column's targets after the other until all hold.
    """
    weight = np.ones(len(cells))
    codes = {c: pd.Categorical(cells[c], categories=t.index).codes for c, t in targets.items()}
    for _ in range(most_rounds):
        off = 0.0
        for column, target in targets.items():
            now = np.bincount(codes[column], weight * cells["n"], len(target))
            scale = target.to_numpy(float) / np.where(now > 0, now, 1)
            off = max(off, np.abs(scale[now > 0] - 1).max(initial=0))
            weight *= scale[codes[column]]
        if off < CLOSE_ENOUGH:
            return weight
    raise ValueError("no weights fit all columns at once")


def reviewed_vehicle_weights(reviewed: DataFrame, units: DataFrame, least: int = LEAST_ROWS) -> DataFrame:
    """One row (CRASH_ID, UNIT_NBR, weight) per reviewed vehicle, so that reviewed vehicles stand for all of ``units``.

    In body style, make and damage scale the weights of each class add up to the class's rows in ``units``. A class is a
    label, or 'REST' for missing labels and those that fewer than ``least`` rows of either table have. A column in which only
    one table has a rest is left out. Repeated rows count once; rows without a crash id are ignored.

    Only counts per combination of classes reach the driver. A class has at least ``least`` rows, so their number depends on
    the labels in use and not on the rows.
    """
    sample = distinct_rows(reviewed, columns=["CRASH_ID", "UNIT_NBR", *TRAITS])
    counts = [t.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")).persist() for t in (sample, distinct_rows(units, columns=TRAITS))]
    common = {trait: _common_labels(*counts, trait, least) for trait in TRAITS}
    cells, every = (_in_classes(t, common).groupBy(*TRAITS).agg(F.sum("n").alias("n")).toPandas() for t in counts)
    for table in counts:
        table.unpersist()
    targets = {trait: every.groupby(trait)["n"].sum() for trait in TRAITS}
    targets = {trait: t for trait, t in targets.items() if set(t.index) == set(cells[trait])}
    cells["weight"] = fitted_weights(cells, targets)
    weights = sample.sparkSession.createDataFrame(
        cells[[*TRAITS, "weight"]].values.tolist(), ", ".join(f"{t} string" for t in TRAITS) + ", weight double")
    return _in_classes(sample, common).join(weights, TRAITS).select("CRASH_ID", "UNIT_NBR", "weight")

"""Mining hard negatives: other-label vectors that score close behind an anchor's best matches, but not as high.

Every vector is rotated at random and written as a few one-bit codes: the signs of its coordinates, then those of what the
signs leave over, each stored with its alignment, the length of its share. Two vectors' codes give an estimate of their inner
product by counting equal bits. What the codes leave over on either side has a known length, so the Cauchy-Schwarz inequality
bounds the error of the estimate for certain. Pairs whose interval can't matter are passed over, the rest get their exact
integer score. So results are those of comparing each anchor with all rows.

Rows are dealt into blocks, and every block sees all anchors, as a stream. Its size and the number of blocks both grow with
the square root of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import copy
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import stored

CODES = 6
CELLS = 100_000  # pairs estimated at a time
PAIRS = 50_000  # pairs scored at a time
SEEDS = 24
WORD = 64


@lru_cache(maxsize=2)
def _rotation(dim: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(17).normal(size=(dim, dim)))[0]


class Coded:
    """Vectors with their one-bit codes; ``rest`` is the length of what the codes leave over."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codes: int = CODES):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        n, dim = vectors.shape
        self.dim = max(1, -(-dim // WORD)) * WORD
        turned = np.zeros((n, self.dim))
        turned[:, :dim] = vectors
        turned = turned @ _rotation(self.dim)
        left = turned.copy()
        self.bits, self.lengths = [], []
        for _ in range(codes):
            up = left >= 0
            share = np.abs(left).mean(1)
            left -= np.where(up, share[:, None], -share[:, None])
            self.bits.append(np.packbits(up, 1).view(np.uint64))
            self.lengths.append(share)
        self.rest = np.linalg.norm(left, axis=1)
        self.norm = np.linalg.norm(turned, axis=1)
        self.coded = np.linalg.norm(turned - left, axis=1)

    def of_label(self, label: int) -> Coded:
        """Only the vectors with that label."""
        part, own = copy(self), self.labels == label
        for name in ("ids", "labels", "vectors", "rest", "norm", "coded"):
            setattr(part, name, getattr(self, name)[own])
        part.bits, part.lengths = [x[own] for x in self.bits], [x[own] for x in self.lengths]
        return part

    def bounds(self, anchors: Coded, some: slice) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product of each of ``some`` anchors with each vector."""
        shape = len(anchors.ids[some]), len(self.ids)
        estimate = np.full(shape, self.dim, np.float32) * (sum(anchors.lengths)[some, None] * sum(self.lengths)).astype(np.float32)
        for theirs, far in zip(anchors.bits, anchors.lengths):
            apart = np.zeros(shape, np.float32)
            for ours, near in zip(self.bits, self.lengths):
                for word in range(self.dim // WORD):
                    apart += np.bitwise_count(theirs[some, None, word] ^ ours[:, word]) * near.astype(np.float32)
            estimate -= apart * (2 * far[some, None]).astype(np.float32)
        error = anchors.coded[some, None] * self.rest + anchors.rest[some, None] * self.norm
        error += 1e-5 * anchors.norm[some, None] * self.norm + 1e-6  # rounding
        error = error.astype(np.float32)
        return estimate - error, estimate + error

    def scores(self, anchors: Coded, which: np.ndarray, own: np.ndarray) -> np.ndarray:
        parts = [np.einsum("ij,ij->i", anchors.vectors[which[a:a + PAIRS]], self.vectors[own[a:a + PAIRS]])
                 for a in range(0, len(which), PAIRS)]
        return np.concatenate([np.zeros(0, np.int64), *parts])


def _nth(values: np.ndarray, n: int) -> np.ndarray:
    """The n-th greatest value of each row, or minus infinity if it has fewer."""
    return -np.partition(-values, n - 1, axis=1)[:, n - 1] if values.shape[1] >= n else np.full(len(values), -np.inf)


def _bar(block: Coded, anchors: Coded, some: slice, middle: np.ndarray, low: np.ndarray, high: np.ndarray, n: int) -> np.ndarray:
    """A score from ``low`` to ``high`` that at least ``n`` pairs of each anchor reach, from the most promising ones; else ``low``."""
    most = min(SEEDS, middle.shape[1])
    seeds = np.argpartition(-middle, most - 1, axis=1)[:, :most]
    score = np.einsum("ij,ikj->ik", anchors.vectors[some], block.vectors[seeds])
    fits = (score >= low) & (score <= high) & np.isfinite(np.take_along_axis(middle, seeds, 1))
    return np.maximum(_nth(np.where(fits, score, -np.inf), n)[:, None], low)


def _scored(block: Coded, anchors: Coded, first: int, possible: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``possible`` pairs, best first for each anchor: anchors' places, vectors' places and scores."""
    which, own = np.nonzero(possible)
    score = block.scores(anchors, which + first, own)
    order = np.lexsort((block.ids[own], -score, which))
    return which[order], own[order], score[order]


def _leading(which: np.ndarray, n: int) -> np.ndarray:
    """Which entries are among the first ``n`` of their anchor."""
    return np.arange(len(which)) - np.searchsorted(which, which) < n


def positives_in(block: Coded, anchors: Coded, n: int, _: list) -> pa.Table:
    """For each anchor the ``n`` best other vectors of its label within the block."""
    out = [pa.table({c: np.zeros(0, np.int64) for c in ("anchor_id", "positive_id", "positive_score")})]
    for label in np.intersect1d(anchors.labels, block.labels):
        own_block, own = block.of_label(label), anchors.of_label(label)
        step = max(1, CELLS // len(own_block.ids))
        for a in range(0, len(own.ids), step):
            some = slice(a, a + step)
            least, most = own_block.bounds(own, some)
            others = own.ids[some, None] != own_block.ids
            bar = _bar(own_block, own, some, np.where(others, least + most, -np.inf), -np.inf, np.inf, n)
            which, found, score = _scored(own_block, own, a, others & (most >= bar))
            first = _leading(which, n)
            out.append(pa.table({
                "anchor_id": own.ids[which + a][first], "positive_id": own_block.ids[found][first], "positive_score": score[first]}))
    return pa.concat_tables(out)


def negatives_in(block: Coded, anchors: Coded, n: int, positives: list) -> pa.Table:
    """For each anchor and positive the ``n`` best vectors of other labels that score half to 0.95 times as high."""
    out = []
    most_positives = max(map(len, positives))
    step = max(1, CELLS // len(block.ids))
    for a in range(0, len(anchors.ids), step):
        some = slice(a, a + step)
        least, most = block.bounds(anchors, some)
        mine = positives[some]
        scores = np.array([[p["score"] for p in own] + [-1] * (most_positives - len(own)) for own in mine], np.int64)
        ids = np.array([[p["id"] for p in own] + [0] * (most_positives - len(own)) for own in mine], np.int64)
        low, high = -(-scores // 2), scores * 19 // 20
        # The positive with the lowest limits has the lowest bar, so pairs below that matter to none.
        lowest = np.where(scores > 0, high, np.iinfo(np.int64).max).argmin(1)[:, None]
        floor, top = np.take_along_axis(low, lowest, 1), np.take_along_axis(high, lowest, 1)
        other = anchors.labels[some, None] != block.labels
        middle = least + most
        bar = _bar(block, anchors, some, np.where(other & (middle <= 2 * top), middle, -np.inf), floor, top, n)
        which, own, score = _scored(block, anchors, a, other & (most >= bar) & (least <= high.max(1, keepdims=True)))
        for slot in range(most_positives):
            fits = np.flatnonzero((score >= low[which, slot]) & (score <= high[which, slot]))
            fits = fits[_leading(which[fits], n)]
            out.append(pa.table({
                "anchor_id": anchors.ids[which[fits] + a], "positive_id": ids[which[fits], slot],
                "positive_score": scores[which[fits], slot], "negative_id": block.ids[own[fits]], "negative_score": score[fits]}))
    return pa.concat_tables(out)


def _coded(parts: list[pa.RecordBatch]) -> Coded:
    table = pa.Table.from_batches(parts)
    vectors = table.column("vector").combine_chunks()
    return Coded(table.column("vec_id").to_numpy(), table.column("label").to_numpy(),
                 vectors.flatten().to_numpy().reshape(len(table), -1))


def _searched(rows: DataFrame, asking: DataFrame, blocks: int, search: Callable, n: int, kind: str) -> DataFrame:
    """What ``search`` finds in each block of ``rows`` for all of ``asking`` (vec_id, label, vector, positives)."""
    held = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"),
                       "vec_id", "label", "vector", F.lit(None).cast(asking.schema["positives"].dataType).alias("positives"))
    sent = asking.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"),
                         "vec_id", "label", "vector", "positives")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, block = None, [], None
        for batch in batches:
            numbers, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)]):
                if a == b:
                    continue
                if numbers[a] != number:
                    number, parts, block = numbers[a], [], None
                if not asks[a]:
                    parts.append(batch.slice(a, b - a))
                elif parts:
                    block = block or _coded(parts)
                    part = batch.slice(a, b - a)
                    yield from search(block, _coded([part]), n, part.column("positives").to_pylist()).to_batches()

    dealt = held.unionByName(sent).repartition(blocks, "block").sortWithinPartitions("block", "asks")
    return dealt.mapInArrow(searched, kind)


def _first(found: DataFrame, n: int, group: list[str], of: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(f"{of}_score"), f"{of}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, anchors: str = "vec_id % 50 = 0", positives: int = 5, negatives: int = 3,
                   scale: int = 256) -> DataFrame:
    """One row (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) per hard negative.

    ``vectors`` are (vec_id, label, embedding); ``anchors`` tells which rows to mine for. Components are multiplied by ``scale``
    and rounded down, and a score is the integer inner product with the anchor. An anchor's positives are its best other rows
    of the same label. Per positive, the best rows of other labels are returned that score at least half and at most 0.95 times
    as high. Smaller ids win ties. Rows with a null id or label, or with a null, infinite or NaN component, take no part;
    shorter vectors are filled up with zeros. Ids should be unique. Other columns are ignored.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    rows = stored(rows, "hard-negatives")
    total, dim = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.greatest(F.lit(dim), F.lit(1)) - F.size("vector")))
    rows = rows.withColumn("vector", filled)
    blocks = int((total / 50) ** 0.5) + 1
    asking = rows.where(anchors)

    alone = asking.withColumn("positives", F.lit(None).cast("array<struct<score:long,id:long>>"))
    found = _searched(rows, alone, blocks, positives_in, positives, "anchor_id long, positive_id long, positive_score long")
    best = _first(found, positives, ["anchor_id"], "positive").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_score").alias("score"), F.col("positive_id").alias("id"))).alias("positives"))
    best = stored(asking.join(best, "vec_id"), "hard-negatives")
    kind = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _searched(rows, best, blocks, negatives_in, negatives, kind)
    return _first(found, negatives, ["anchor_id", "positive_id"], "negative").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

"""Near-duplicate texts by improved consistent weighted sampling over TF-IDF shingles.

A text is its five-word shingles, each with a weight: how often it occurs times how rare it is. Sampling picks shingles so
that two texts agree on a pick with a probability equal to their weighted Jaccard similarity. A few picks together form a
band, and texts that agree on a whole band are compared exactly. Rarity is counted over texts that are no copies of each
other, so that a text copied often doesn't make its own shingles common and its copies' edits weigh more than what they share.

Texts that agree on a band are not all compared with each other. The most central ones are compared with the rest first;
links that verify merge texts into classes, and only texts still in different classes go on. A text can have no more in
common with another than the shingles that any other text still open has too. Their weights are summed in buckets, and two
texts share at most the smaller sum of each bucket. That bounds the similarity of a pair, and only pairs whose bound reaches
the threshold are compared, block by block. So texts that were each edited in their own way part without being compared,
and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.chunks import KEY_ROWS, in_chunks, key_rows, member, repeated_within, shared_keys, unpack
from crashlens.llm.common import SpanHasher, free_name, handing_back, in_parts, mix, part_hashes, slices, stored
from crashlens.llm.exact import filter_of, mark_possible, without
from crashlens.operators.components import min_label_components

SHINGLE = 5
SLOTS, PARTS = 1 << 18, 16  # rarity is counted by hashed shingle, so the table never grows
PICKS, BANDS, PICKS_A_BAND = 36, 32, 6  # texts of similarity 0.8 agree on a band in 99 of 100 cases, of 0.5 in 1 of 3
HUBS = (1, 2)
BUCKETS = 64
BAND_TEXTS = 4000
BLOCK_TEXTS = 500
ROUNDING = 1e-6  # of sums of weights, relative
SLICE = 250_000  # characters of text handled at once, few enough for a processor's cache

_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_rng = np.random.default_rng(11)
_STEP = _rng.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_C = np.log(_rng.gamma(2, 1, 1 << 16)).astype(np.float32)
_SHIFT = _rng.random(1 << 16).astype(np.float32)
_LEAST = _LOG_C - _STEP
_OF_BAND = np.argsort(_rng.random((BANDS, PICKS)), axis=1)[:, :PICKS_A_BAND]  # bands share picks, which saves drawing more


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of the texts in order, the n-th occurrence of one in a text as a shingle of its own; their slots; and their number per text.

    Words are runs of letters and digits in lower case. A text of fewer than five words is one shingle; one without words has none.
    """
    parts = [_shingles(texts[a:b]) for a, b in slices(texts, SLICE)] or [_shingles([])]
    return tuple(map(np.concatenate, zip(*parts))) if len(parts) > 1 else parts[0]


def _shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = [x.lower().encode() + b"\n" for x in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    edges = np.flatnonzero(np.diff(_IS_WORD[data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    n_words = np.diff(np.searchsorted(starts, np.cumsum([len(x) for x in parts])), prepend=0)
    counts = np.where(n_words > 0, np.maximum(n_words - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), counts)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(np.cumsum(n_words) - n_words, counts)
    hashes = SpanHasher(part_hashes(data, starts, ends))(begin, begin + np.minimum(n_words, SHINGLE)[text])
    slots = (hashes % np.uint64(SLOTS)).astype(np.int64)
    own = mix(hashes + mix(text.astype(np.uint64)))
    again = np.flatnonzero(member(own, repeated_within(own)))
    again = again[np.argsort(own[again], kind="stable")]
    place = np.arange(len(again))
    nth = place - np.maximum.accumulate(np.where(np.diff(own[again], prepend=~own[again[:1]]) != 0, place, 0))
    again, nth = again[nth > 0], nth[nth > 0]
    hashes[again] = mix(hashes[again] + nth.astype(np.uint64))
    slots[again] += SLOTS
    return hashes, slots, counts


def _sign(texts: DataFrame, weights: Broadcast) -> DataFrame:
    """``texts`` with the digest ``content`` and the ``bands`` of each text in place of the text."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            keys = pa.array(bands(batch.column("text").to_pylist(), weights.value), pa.list_(pa.int64()))
            others = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), keys], names=[*others, "bands"])

    kinds = "".join(f"{name} {kind}, " for name, kind in texts.dtypes if name != "text")
    return texts.withColumn("content", _content()).mapInArrow(handing_back(signed), f"{kinds}content binary, bands array<long>")


def _content() -> Column:
    return F.unhex(F.md5("text"))


def _one_a_group(texts: DataFrame) -> DataFrame:
    """Texts of ``texts`` that stand for all: each once, and none that shares an unweighted band with one of smaller digest."""
    even = texts.sparkSession.sparkContext.broadcast(np.ones(SLOTS, np.float32))
    signs = stored(_sign(texts.select("text"), even), "near-copies")
    members = signs.select("content", F.explode("bands").alias("band"))
    first = members.groupBy("band").agg(F.min("content").alias("first"), F.max("content").alias("last")).where("first < last")
    behind = stored(members.join(first, "band").where("content > first").select("content").distinct(), "near-copies")
    repeated = signs.groupBy("content").count().where("count > 1").select("content")
    wanted = stored(filter_of(behind.unionByName(repeated).toDF("digest")), "near-copies")
    rows = mark_possible(texts.select(_content().alias("content"), "text"), "content", wanted, "possible")
    # Only texts that may have copies are shuffled.
    once = rows.where("possible").groupBy("content").agg(F.first("text").alias("text")).join(behind, "content", "left_anti")
    return rows.where("not possible").select("text").unionByName(once.select("text"))


def rarity(docs: DataFrame) -> np.ndarray:
    """The weight of each shingle slot: one plus the logarithm of the share of texts that have it, inverted.

    Near copies count as one text. A shingle that only their edits have weighs as much as one that a single text has.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(SLOTS, np.int64), 0
        for batch in in_parts(batches):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            rows += len(texts)
            for a, b in slices(texts, SLICE):
                slots = shingles(texts[a:b])[1]
                total += np.bincount(slots[slots < SLOTS], minlength=SLOTS)
        parts = [x.tobytes() for x in total.reshape(PARTS, -1)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary()), pa.array([rows] * PARTS, pa.int64())],
            names=["part", "counts", "n"])

    def added(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(SLOTS // PARTS, np.int64), 0
        for batch in batches:
            rows += sum(batch.column("n").to_pylist())
            for x in batch.column("counts").to_pylist():
                total += np.frombuffer(x, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary()), pa.array([rows], pa.int64())],
            names=["part", "counts", "n"])

    kind = "part int, counts binary, n long"
    texts = _one_a_group(docs.select(F.coalesce("text", F.lit("")).alias("text")))
    parts = texts.mapInArrow(handing_back(counted), kind).groupBy("part").applyInArrow(added, kind).collect()
    weights = np.ones(SLOTS, np.float32)
    for part, counts, n in parts:
        size = SLOTS // PARTS
        weights[part * size:(part + 1) * size] += np.log((n + 1) / (np.clip(np.frombuffer(counts, np.int64), min(n, 1), n) + 1))
    return weights


def _drawn(at: np.ndarray, log_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that shingles draw by the random numbers at ``at``, and their levels. The least value of a text is picked."""
    step, shift = _STEP[at], _SHIFT[at]
    level = np.floor(log_weight / step + shift)
    return _LOG_C[at] - step * (level - shift + 1), level


def bands(texts: list[str], weights: np.ndarray) -> list[np.ndarray]:
    """For each text the keys of its bands; none for a text without words."""
    out = [np.zeros(0, np.int64)] * len(texts)
    log_weights = np.log(weights)
    for a, b in slices(texts, SLICE):
        keys, slots, counts = shingles(texts[a:b])
        if not len(keys):
            continue
        log_weight, sizes = log_weights[slots % SLOTS], counts[counts > 0]
        first = np.cumsum(sizes) - sizes
        picks = np.zeros((len(first), PICKS), np.uint64)
        for k in range(PICKS):
            at = (keys * np.uint64(2 * (k * 0x5851F42D4C957F2D % (1 << 62)) + 1) >> np.uint64(48)).view(np.int64)
            # What a shingle draws is never below this bound. Only those whose bound lies below a value already drawn need to draw.
            bound = _LEAST[at] - log_weight
            some = np.flatnonzero(bound == np.repeat(np.minimum.reduceat(bound, first), sizes))
            enough = np.minimum.reduceat(_drawn(at[some], log_weight[some])[0], np.searchsorted(some, first))
            some = np.flatnonzero(bound <= np.repeat(enough + np.float32(1e-3), sizes))
            value, level = _drawn(at[some], log_weight[some])
            # The float's bits, ordered like the number, above a name for the pick: the minimum gives both at once.
            bits = value.view(np.int32).astype(np.int64)
            bits ^= (bits >> 63) & 0x7FFFFFFF
            name = (keys[some] + level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF)
            picks[:, k] = np.minimum.reduceat((bits << 32) | name.astype(np.int64), np.searchsorted(some, first)) & 0xFFFFFFFF
        band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(first), 1))
        for k in range(PICKS_A_BAND):
            band = mix(band + mix(picks[:, _OF_BAND[:, k]] + np.uint64(k)))
        for i, row in zip(np.flatnonzero(counts).tolist(), band.view(np.int64)):
            out[a + i] = row
    return out


def similarities(left: list[str], right: list[str], weights: np.ndarray) -> np.ndarray:
    """The weighted Jaccard similarity of each pair of texts; 0 where a text has no words."""
    out = np.zeros(len(left))
    for a, b in slices([range(len(x) + len(y)) for x, y in zip(left, right)], SLICE):  # ranges as long as both texts
        keys, weight, pair = [], [], []
        for texts in (left[a:b], right[a:b]):
            own, slots, counts = shingles(texts)
            pair.append(np.repeat(np.arange(b - a), counts))
            keys.append(mix(own + mix(pair[-1].astype(np.uint64))))
            weight.append(weights[slots % SLOTS])
        keys, weight, pair = map(np.concatenate, (keys, weight, pair))
        order = np.argsort(keys)
        both = order[1:][keys[order[1:]] == keys[order[:-1]]]
        common = np.bincount(pair[both], weight[both], b - a)
        every = np.bincount(pair, weight, b - a)
        out[a:b] = common / np.maximum(every - common, 1e-9)
    return out


def near_copies(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, class_id, class_size, kept) per row of ``docs``.

    Texts are linked if their similarity is at least ``similarity``, and a class is all that links connect. ``class_id`` is
    its smallest id, and the row with that id is kept. Null and wordless texts are copies only of equal texts. Null ids
    come last. Of rows equal in id and text, all are marked alike. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    shared = spark.sparkContext.broadcast(rarity(texts))
    signs = stored(_sign(texts, shared), "near-copies")
    # Equal texts count once from here on.
    members = signs.select("content", F.explode("bands").alias("band")).distinct()
    full = members.groupBy("band").count().where("count > 1").select("band")
    members = members.join(full, "band")
    # Texts that share many bands lie in the middle of their group and come first.
    weight = members.join(members.groupBy("band").count(), "band").groupBy("content").agg(F.sum("count").alias("weight"))
    members = stored(members.join(weight, "content"), "near-copies")
    wanted = stored(filter_of(members.select(F.col("content").alias("digest")).distinct()), "near-copies")
    compared = mark_possible(texts.select(_content().alias("content"), "text"), "content", wanted, "possible")
    compared = stored(compared.where("possible").groupBy("content").agg(F.first("text").alias("text")), "near-copies")

    classes = links = tested = None
    for hubs in (*HUBS, None):
        open_ = _open(members, classes)
        pairs = _with_hubs(open_, hubs) if hubs else _within_reach(open_, compared, shared, similarity)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stored(pairs, "near-copies")
        if pairs.isEmpty():
            continue
        tested = pairs if tested is None else tested.unionByName(pairs)
        found = stored(_linked(pairs, compared, shared, similarity, in_blocks=hubs is None), "near-copies")
        links = found if links is None else links.unionByName(found)
        both = links.select(F.explode(F.array("a", "b")).alias("content"), F.col("a").alias("through"))
        classes = min_label_components(both, "content", "through")
    if classes is None:
        classes = members.select("content", F.col("content").alias("component")).limit(0)
    # Rows are counted per text first, and a class is told to its texts before it is told to its rows.
    texts = signs.groupBy("content").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows"))
    texts = texts.join(classes, "content", "left").withColumn("class", F.coalesce("component", "content"))
    sizes = texts.groupBy("class").agg(F.min("first").alias("class_id"), F.sum("rows").alias("class_size"))
    told = texts.join(sizes, "class").select("content", "class_id", "class_size")
    return signs.select("id", "content").join(told, "content").select(
        F.col("id").alias(id_col), "class_id", "class_size", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))


def _linked(pairs: DataFrame, texts: DataFrame, weights: Broadcast, least: float, in_blocks: bool) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough.

    In blocks, a text travels once to each block of pairs that needs it instead of once a pair.
    """
    if not in_blocks:
        @F.pandas_udf("double")
        def alike(a: pd.Series, b: pd.Series) -> pd.Series:
            return pd.Series(similarities(a.tolist(), b.tolist(), weights.value))

        both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return both.where(alike("text_a", "text_b") >= least).select("a", "b")

    def compared(table: pa.Table, own: pa.Table) -> pa.Table:
        text = dict(zip(own.column("content").to_pylist(), own.column("text").to_pylist()))
        a, b = ([text[x] for x in table.column(c).to_pylist()] for c in "ab")
        return table.select(["a", "b"]).filter(pa.array(similarities(a, b, weights.value) >= least))

    n = max(1, pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct().count() // BLOCK_TEXTS)
    block = lambda c: F.pmod(F.xxhash64(c), F.lit(n))
    pairs = pairs.select(block("a").alias("i"), block("b").alias("j"), "a", "b")
    needed = pairs.select("i", "j", F.explode(F.array("a", "b")).alias("content")).distinct().join(texts, "content")
    needed = needed.toDF("content", "own_i", "own_j", "text")
    return pairs.groupBy("i", "j").cogroup(needed.groupBy("own_i", "own_j")).applyInArrow(compared, "a binary, b binary")


def _open(members: DataFrame, classes: DataFrame | None) -> DataFrame:
    """``members`` with their classes, without bands that lie within one class."""
    if classes is None:
        members = members.withColumn("class", F.col("content"))
    else:
        members = members.join(classes, "content", "left").select("band", "content", "weight", F.coalesce("component", "content").alias("class"))
    span = members.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return members.join(span.select("band"), "band")


def _with_hubs(members: DataFrame, hubs: int) -> DataFrame:
    """Pairs (a, b) of a band's first ``hubs`` texts and its other texts of another class."""
    order = Window.partitionBy("band").orderBy(F.desc("weight"), "content")
    first = members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= hubs)
    first = first.select("band", F.col("content").alias("hub"), F.col("class").alias("hub_class"))
    pairs = members.join(first, "band").where("class != hub_class")
    return pairs.select(F.least("content", "hub").alias("a"), F.greatest("content", "hub").alias("b")).distinct()


def _within_reach(members: DataFrame, texts: DataFrame, weights: Broadcast, least: float) -> DataFrame:
    """Pairs (a, b) of texts that share a band but no class, and whose similarity may reach ``least``."""
    own = stored(texts.join(members.select("content").distinct(), "content"), "near-copies")
    common = stored(_common_weights(own, weights), "near-copies").where(F.col("common") >= (least - ROUNDING) * F.col("total"))
    rows = members.join(common, "content")
    # Large bands are cut into parts, and every two parts meet in a group of their own.
    span = rows.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(span.where("low < high").select("band", F.ceil(F.col("n") / BAND_TEXTS).alias("parts")), "band")
    rows = stored(rows, "near-copies")
    rows = rows.join(rows.groupBy("content").agg(F.collect_set("band").alias("bands")), "content")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("content"), "parts")).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))

    def reached(key: tuple, table: pa.Table) -> pa.Table:
        kind = table.column("class").combine_chunks().dictionary_encode().indices.to_numpy()
        # Texts of the largest class come last: they need no comparison with each other.
        largest = kind == np.bincount(kind).argmax()
        table = table.take(np.argsort(largest, kind="stable"))
        kind = kind[np.argsort(largest, kind="stable")]
        part, total = (table.column(c).to_numpy() for c in ("part", "total"))
        buckets = table.column("buckets").combine_chunks().flatten().to_numpy().reshape(-1, BUCKETS)
        content, bands = table.column("content").to_pylist(), [set(x) for x in table.column("bands").to_pylist()]
        band, within, found = key[0].as_py(), key[1] == key[2], []
        for a in range(int((~largest).sum())):
            common = np.minimum(buckets[a], buckets[a + 1:]).sum(axis=1)
            reach = common >= (least - ROUNDING) * (total[a] + total[a + 1:] - common)
            reach &= (kind[a + 1:] != kind[a]) & (within | (part[a + 1:] != part[a]))
            # A pair that shares several bands is named in the first of them only.
            found += [sorted((content[a], content[b])) for b in np.flatnonzero(reach) + a + 1 if min(bands[a] & bands[b]) == band]
        return pa.table({"a": pa.array([x for x, _ in found], pa.binary()), "b": pa.array([x for _, x in found], pa.binary())})

    groups = rows.groupBy("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return groups.applyInArrow(reached, "a binary, b binary")


def _common_weights(texts: DataFrame, weights: Broadcast) -> DataFrame:
    """For each text the total weight of its shingles, and the weight of those that another of the texts has too, also by bucket."""
    chunked, n = in_chunks(texts, "content", "text")

    def keyed(key: tuple, table: pa.Table) -> pa.Table:
        return key_rows(key[0].as_py(), np.unique(shingles(table.column("text").to_pylist())[0]), n)

    def weighed(key: tuple, table: pa.Table, elsewhere: pa.Table) -> pa.Table:
        keys, slots, counts = shingles(table.column("text").to_pylist())
        weight, text = weights.value[slots % SLOTS], np.repeat(np.arange(len(counts)), counts)
        recurs = member(keys, unpack(elsewhere)) | member(keys, repeated_within(keys))
        bucket = text * BUCKETS + (mix(keys) % np.uint64(BUCKETS)).astype(np.int64)
        common = np.bincount(bucket, weight * recurs, len(counts) * BUCKETS)
        return pa.table({
            "content": table.column("id"), "total": np.bincount(text, weight, len(counts)),
            "common": common.reshape(-1, BUCKETS).sum(axis=1),
            "buckets": pa.FixedSizeListArray.from_arrays(common, BUCKETS).cast(pa.list_(pa.float64()))})

    groups = chunked.groupBy("chunk")
    shared = shared_keys(groups.applyInArrow(keyed, KEY_ROWS)).groupBy("chunk")
    return groups.cogroup(shared).applyInArrow(weighed, "content binary, total double, common double, buckets array<double>")


def drop_near_copies(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near copies, all columns unchanged.

    Rows go by id and text together, so rows that share an id, or have none, stay unless their own text is a copy. Rows equal
    in both go or stay together.
    """
    own = free_name(docs, "own")
    keyed = docs.withColumn(own, F.struct(F.col(id_col).isNull(), F.col(id_col), F.md5(F.coalesce(text_col, F.lit("")))))
    marked = stored(near_copies(keyed, similarity, own, text_col), "near-copies")
    return without(keyed, F.col(own), marked.where("not kept").select(own)).select(*docs.columns)

"""A trie of conversation prefixes: who shares which opening turns, and what storing shared turns once would save.

Conversations are sorted by their path, the digests of their prefixes, and cut into shards of any size. So even a first turn
that a third of all conversations share is spread over many tasks. A shard writes its part of the trie as balanced
parentheses, one pair a node. Findclose gives the end of a node's subtree, the rank of ``()`` pairs its leaves, and running
sums its savings.

Only nodes on the first and the last path of a shard, its spines, can go on in other shards. Their parts are merged by
digest and summed up along the spines. Everything else is complete within its shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import stored

DIGEST = 16
BLOCK = 64
SHARD_TURNS = 200_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

Batches = Iterator[pa.RecordBatch]


class Parentheses:
    """A balanced sequence of opening (1) and closing (0) parentheses, with the least excess of each block."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.excess = np.cumsum(bits.astype(np.int64) * 2 - 1)
        self.least = [self.excess]
        while len(self.least[-1]) > 1:
            below = self.least[-1]
            self.least.append(np.minimum.reduceat(below, np.arange(0, len(below), BLOCK)))

    def findclose(self, opens: np.ndarray) -> np.ndarray:
        """Where the parentheses opened at ``opens`` close: the next place with less excess, passing whole blocks without one."""
        at, wanted = opens + 1, self.excess[opens] - 1
        going = np.arange(len(opens))
        while len(going):
            place, step = at[going], np.zeros(len(going), np.int64)
            for level, least in enumerate(self.least):
                size = BLOCK ** level
                step[(place % size == 0) & (least[place // size] > wanted[going])] = size
            at[going] += step
            going = going[step > 0]
        return at

    def leaves_before(self) -> np.ndarray:
        """How many ``()`` pairs open before each place."""
        return np.append(0, np.cumsum((self.bits[:-1] == 1) & (self.bits[1:] == 0)))


def _paths(batches: Batches) -> Batches:
    for batch in batches:
        paths, lengths = [], []
        for turns in batch.column("turns").to_pylist():
            digest, path = b"", []
            for turn in turns or []:
                role, text = ((turn[k] or "").encode() for k in ("role", "text"))
                digest = hashlib.blake2b(digest + len(role).to_bytes(8, "big") + role + text, digest_size=DIGEST).digest()
                path.append(digest)
            paths.append(b"".join(path))
            lengths.append([len(turn["text"] or "") for turn in turns or []])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(lengths, pa.list_(pa.int64()))],
            names=["conv_id", "path", "lengths"])


class _Shard:
    """The nodes of a run of sorted conversations in preorder."""

    def __init__(self) -> None:
        self.paths: list[bytes] = []
        self.depth: list[int] = []
        self.parent: list[int] = []
        self.length: list[int] = []
        self.conv: list[int] = []
        self.count: list[int] = []
        self.ends: list[list[int]] = []
        self.spine: list[int] = []  # the nodes on the way to the latest conversation
        self.first: set[int] = set()

    def add(self, conv: int, path: bytes, lengths: list[int]) -> None:
        shared = 0
        while shared < len(self.spine) and self.paths[self.spine[shared]] == path[:shared * DIGEST] and shared <= len(lengths):
            shared += 1
        del self.spine[shared:]
        for depth in range(shared, len(lengths) + 1):
            self.parent.append(self.spine[-1] if depth else -1)
            self.spine.append(len(self.paths))
            self.paths.append(path[:depth * DIGEST])
            self.depth.append(depth)
            self.length.append(lengths[depth - 1] if depth else 0)
            self.conv.append(conv)
            self.count.append(0)
            self.ends.append([])
        for node in self.spine:
            self.count[node] += 1
            self.conv[node] = min(self.conv[node], conv)
        self.ends[self.spine[-1]].append(conv)
        self.first = self.first or set(self.spine)

    def table(self) -> pa.Table:
        depth, parent, conv, count = (np.array(x, np.int64) for x in (self.depth, self.parent, self.conv, self.count))
        n = len(depth)
        opens = 2 * np.arange(n) - depth
        bits = np.zeros(2 * n, np.uint8)
        bits[opens] = 1
        tree = Parentheses(bits)
        closes = tree.findclose(opens)
        leaves = tree.leaves_before()
        n_leaves = leaves[closes] - leaves[opens]
        saved = np.append(0, np.cumsum((count - 1) * np.array(self.length, np.int64)))
        saved = saved[np.arange(n) + (closes - opens + 1) // 2] - saved[:n]

        edge = np.zeros(n, bool)
        edge[[*self.first, *self.spine]] = True
        whole = ~edge
        # A node on a spine counts only what lies in complete subtrees right below it; the rest is added when spines merge.
        below = np.flatnonzero(whole)
        n_children = np.bincount(parent[below], minlength=n)
        hanging = below[edge[parent[below]]]
        for values in (n_leaves, saved):
            values[edge] = np.bincount(parent[hanging], values[hanging], n).astype(np.int64)[edge]
        joined = [",".join(map(str, ids)).encode() for ids in self.ends]
        upper = np.where(whole & whole[parent], conv[parent], 0)
        digest = [path[-DIGEST:] for path in self.paths]
        return pa.table({
            "whole": whole, "digest": pa.array(digest, pa.binary()),
            "path": pa.array([None if w else path for w, path in zip(whole, self.paths)], pa.binary()),
            "parent": pa.array([None if p < 0 or whole[p] else digest[p] for p in parent.tolist()], pa.binary()),
            "conv_id": conv, "depth": depth, "parent_conv_id": pa.array(upper, mask=~(whole & whole[parent])), "n_convs": count,
            "length": np.array(self.length, np.int64), "n_children": n_children, "n_leaves": n_leaves, "saved_tokens": saved,
            "ends_sha256": [hashlib.sha256(x).hexdigest() for x in joined],
            "ends": pa.array([None if w or not x else x for w, x in zip(whole, joined)], pa.binary()),
            "first_end": pa.array([x[0] if x else None for x in self.ends], pa.int64())})


NODES = """whole boolean, digest binary, path binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long,
    length long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends binary, first_end long"""
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _nodes(batches: Batches) -> Batches:
    shard = _Shard()
    for batch in batches:
        for row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "path", "lengths")]):
            shard.add(*row)
    if shard.paths:
        yield from shard.table().to_batches()


def _joined_ends(batches: Batches) -> Batches:
    """One digest per node over the pieces of its list of ids, which arrive in order and are never held together."""
    node, running, out = None, None, []
    for batch in batches:
        for digest, ends in zip(batch.column("digest").to_pylist(), batch.column("ends").to_pylist()):
            if digest == node:
                running.update(b"," + ends)
                continue
            if node is not None:
                out.append((node, running.hexdigest()))
            node, running = digest, hashlib.sha256(ends)
    if node is not None:
        out.append((node, running.hexdigest()))
    digests, ends = zip(*out) if out else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(ends, pa.string())], names=["digest", "joined"])


def _merged_spines(parts: DataFrame) -> DataFrame:
    """The nodes that several shards may share, each once and complete."""
    nodes = parts.groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"), *[F.first(c).alias(c) for c in ("depth", "path", "parent", "length")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    nodes = stored(nodes, "conversation-trie")
    inner = nodes.where("parent is not null").groupBy(F.col("parent").alias("digest")).agg(F.count(F.lit(1)).alias("inner"))
    nodes = nodes.join(inner, "digest", "left").withColumn("n_children", F.col("n_children") + F.coalesce("inner", F.lit(0)))
    # Every node adds its own part to all nodes above it on its path, and to itself.
    above = F.transform(F.sequence(F.lit(0), F.col("depth").cast("int")), lambda d: F.when(d == 0, F.lit(b"")).otherwise(
        F.substring(F.col("path"), (d - 1) * DIGEST + 1, F.lit(DIGEST))))
    own = nodes.select(
        F.explode(above).alias("digest"), (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("length")).alias("saved_tokens"))
    sums = own.groupBy("digest").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    pieces = parts.where("ends is not null").select("digest", "first_end", "ends")
    ends = pieces.repartition("digest").sortWithinPartitions("digest", "first_end").select("digest", "ends").mapInArrow(
        _joined_ends, "digest binary, joined string")
    return nodes.drop("n_leaves", "saved_tokens").join(sums, "digest").join(ends, "digest", "left").withColumn(
        "ends_sha256", F.coalesce("joined", F.lit(NO_ENDS)))


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening sequence of turns, from the empty one on, over ``conversations`` (conv_id, turns).

    ``turns`` is an array of (role, text); null arrays, roles and texts count as empty. A conversation is a member of each of
    its openings. Of each node the row tells: conv_id, its smallest member; depth, its number of turns; parent_conv_id;
    n_convs, its members; n_children; n_leaves, the childless nodes of its subtree; saved_tokens, the characters that storing
    each turn of the subtree once would save; and ends_sha256, the digest of the ids that end here, ascending and joined by
    commas. Repeated rows are members as often as they occur. Rows without an id are ignored. An empty table has no nodes.
    """
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turns")
    paths = stored(rows.mapInArrow(_paths, "conv_id long, path binary, lengths array<long>"), "conversation-trie")
    turns = paths.agg(F.sum(F.size("lengths") + 1)).first()[0] or 0
    shards = paths.repartitionByRange(turns // shard_turns + 1, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = stored(shards.mapInArrow(_nodes, NODES), "conversation-trie")
    spines = stored(_merged_spines(nodes.where("not whole")), "conversation-trie")
    every = nodes.where("whole").select(*RESULT, "parent").unionByName(
        spines.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*RESULT, "parent"))
    upper = spines.select(F.col("digest").alias("parent"), F.col("conv_id").alias("upper"))
    return every.join(upper, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper")).select(*RESULT)

"""Texts in chunks of bounded size, and finding out which of their keys other chunks hold too.

Operators that look for repeats anywhere in a corpus work on chunks: a chunk's texts lie in one array, keys are told
apart within the chunk first, and each different key travels once a chunk. However common a key is, no task gets more
copies of it than there are chunks. A chunk depends only on ids and texts, so work that is done again after the loss of
an executor gives the same chunks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4_000_000


def in_chunks(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int = CHUNK_BYTES, **others: str) -> tuple[DataFrame, int]:
    """``docs`` as (id, text, chunk), null texts empty, and the number of chunks, which grows with the total size.

    ``others`` are columns to keep, by their new names.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = max(1, math.ceil(total / chunk_bytes))
    chunk = F.pmod(F.xxhash64(id_col, text_col), F.lit(n)).cast("int")
    kept = [F.col(old).alias(new) for new, old in others.items()]
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), chunk.alias("chunk"), *kept), n


def by_bucket(keys: np.ndarray, buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``keys`` of each bucket, in their order."""
    order = np.argsort(buckets, kind="stable")
    numbers, starts = np.unique(buckets[order], return_index=True)
    for number, part in zip(numbers.tolist(), np.split(order, starts[1:]) if len(starts) else []):
        yield number, keys[part]


def key_rows(chunk: int, keys: np.ndarray, n_buckets: int) -> pa.Table:
    """A chunk's different keys, packed by bucket, as (chunk, bucket, keys)."""
    rows = list(by_bucket(keys, (keys >> np.uint64(32)) % np.uint64(n_buckets)))
    return pa.table({
        "chunk": pa.array([chunk] * len(rows), pa.int32()), "bucket": pa.array([b for b, _ in rows], pa.int32()),
        "keys": pa.array([k.tobytes() for _, k in rows], pa.binary())})


KEY_ROWS = "chunk int, bucket int, keys binary"


def shared_keys(rows: DataFrame) -> DataFrame:
    """Of packed keys, those that more than one chunk holds, in rows of the same form."""

    def shared(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
        every = np.sort(np.concatenate(parts))
        twice = every[1:][every[1:] == every[:-1]]
        keys = [p[member(p, twice)].tobytes() for p in parts]
        return table.set_column(table.column_names.index("keys"), "keys", pa.array(keys, pa.binary()))

    return rows.groupBy("bucket").applyInArrow(shared, KEY_ROWS)


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def unpack(table: pa.Table) -> np.ndarray:
    """All keys of packed rows, sorted."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist())]))


def repeated_within(values: np.ndarray) -> np.ndarray:
    """The values that occur more than once, sorted."""
    ordered = np.sort(values)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


class Texts:
    """The texts of a chunk in one byte array, each followed by a separator, in an order that depends only on them."""

    def __init__(self, table: pa.Table, separator: bytes):
        texts = [x.encode() for x in table.column("text").to_pylist()]
        order = sorted(range(len(texts)), key=texts.__getitem__)
        self.ids = table.column("id").take(pa.array(order, pa.int64())).combine_chunks()
        self.data = np.frombuffer(b"".join([texts[i] + separator for i in order]), np.uint8)
        self.ends = np.cumsum([len(texts[i]) + 1 for i in order], dtype=np.int64)
        self.starts = np.append(0, self.ends[:-1])

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which bytes at least one span covers."""
        return covered(len(self.data), starts, ends)

    def pick(self, keep: np.ndarray, data: np.ndarray | None = None) -> tuple[bytes, np.ndarray]:
        """The bytes to keep and, for each text, where its part of them ends."""
        kept = (self.data if data is None else data)[keep]
        total = np.append(0, np.cumsum(keep))
        return kept.tobytes(), total[self.ends]


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` places at least one span covers."""
    depth = np.bincount(starts, minlength=n + 1).astype(np.int64) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0

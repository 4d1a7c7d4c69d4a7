"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crashlens.session import new_run_id, work_dir


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that a lost executor costs no rework."""
    path = f"{work_dir(df.sparkSession, job)}/{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, so that few texts at once are held as Python strings."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def handing_back(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, after which the memory of its batches goes back to the system.

    Arrow keeps freed memory for later batches. Python workers outlive a task, so it would be missing elsewhere on the executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits (the finalizer of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SpanHasher:
    """64-bit hashes of any spans of one array of 64-bit numbers: equal spans have equal hashes.

    Spans of one, two, four and more numbers get theirs from two halves. Any other is told by the two longest of these that
    cover it. Each step mixes all bits, so unlike sums of powers there are no texts that are known to collide.
    """

    def __init__(self, values: np.ndarray):
        self._values = values

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = ends - starts
        out, longest = np.zeros(len(starts), np.uint64), lengths.max(initial=0)
        level, span = mix(self._values), 1
        while span <= longest:
            here = slice(None) if (lengths // span == 1).all() else np.flatnonzero(lengths // span == 1)
            out[here] = mix(mix(level[starts[here]]) + level[ends[here] - span] + lengths[here].astype(np.uint64))
            if 2 * span <= longest:
                level = mix(mix(level[:-span]) + level[span:])
            span *= 2
        return out


def part_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of parts of a byte array that don't overlap; equal parts have equal hashes.

    Each byte counts with a random number for its value and its place in the part, so no texts are known to collide.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    codes = mix((place.astype(np.uint64) << np.uint64(8) | data[place + np.repeat(starts, lengths)]) * _STEP + _STEP)
    sums = np.zeros(len(starts), np.uint64)
    filled = lengths > 0
    if filled.any():
        sums[filled] = np.add.reduceat(codes, first[filled])
    return mix(sums + lengths.astype(np.uint64))


_STEP = np.uint64(0xD1342543DE82EF95)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in UTF-8 bytes: runs free of the ASCII white-space characters."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def slices(texts: list[bytes], most: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts that together hold about ``most`` bytes; a longer text stands alone."""
    at = 0
    while at < len(texts):
        end, size = at + 1, len(texts[at])
        while end < len(texts) and size + len(texts[end]) <= most:
            size += len(texts[end])
            end += 1
        yield at, end
        at = end

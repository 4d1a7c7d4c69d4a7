"""Removing byte strings that repeat anywhere in a corpus, found by sorting suffixes.

Sorting all suffixes of a large corpus in one place is out of reach, and needless: two equal strings of the wanted
length also agree on which short piece inside them has the smallest hash. That piece, the string's anchor, tells where
the string goes to be sorted. Anchors that occur once in the corpus are dropped before any text travels.

Where suffixes meet they are sorted deep-shallow. Multikey quicksort orders them by their first bytes, eight at a time.
Groups that still agree after that share long prefixes, so each is ordered by a blind trie: suffixes are compared with
one leader only, and part by where they leave it and the byte they leave it with, until each group is told apart.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.chunks import (
    CHUNK_BYTES, KEY_ROWS, Texts, by_bucket, in_chunks, key_rows, member, repeated_within, shared_keys, unpack)
from crashlens.llm.common import mix

SHALLOW = 16
SEPARATOR = b"\xff"  # never part of UTF-8
_LOW = np.uint64(0xFFFFFFFF)
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


def _piece_codes(data: np.ndarray, piece: int) -> np.ndarray:
    """A code for the ``piece`` bytes from each place on. Pieces that share one by chance only get sorted together."""
    sums = np.append(np.uint64(0), np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data))))
    n = max(0, len(data) - piece + 1)
    return mix((sums[piece:piece + n] - sums[:n]) * _powers(pow(_BASE, -1, 1 << 64), n))


def _digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit digests that tell whole runs of bytes apart."""
    view = memoryview(np.ascontiguousarray(data))
    return np.frombuffer(b"".join([blake2b(view[a:b], digest_size=8).digest() for a, b in zip(starts.tolist(), ends.tolist())]), np.uint64)


def _eight_bytes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers that order like the bytes; ``data`` must go on that far."""
    return np.lib.stride_tricks.sliding_window_view(data, 8)[at].view(">u8").ravel().astype(np.uint64)


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, depth: int, shallow: int = SHALLOW) -> np.ndarray:
    """Whether the ``depth`` bytes from each start on also follow another start."""
    data = np.append(data, np.zeros(8, np.uint8))
    found = np.zeros(len(starts), bool)
    rows, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    at = 0
    while at + 8 <= min(shallow, depth) and len(rows):
        rows, group = _split(rows, group, _eight_bytes(data, starts[rows] + at))
        at += 8
    while len(rows):
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        leader = np.repeat(rows[heads], np.diff(np.append(heads, len(rows))))
        others = rows != leader
        common = _common_prefix(data, starts[leader[others]], starts[rows[others]], at, depth)
        rows, group, leader = rows[others], group[others], leader[others]
        same = common >= depth
        found[rows[same]] = found[leader[same]] = True
        rows, group, common = rows[~same], group[~same], common[~same]
        leaves = common * 256 + data[starts[rows] + common]
        rows, group = _split(rows, group, leaves.astype(np.uint64))
    return found


def _split(rows: np.ndarray, group: np.ndarray, digit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts each group by ``digit`` and parts it where that differs; groups of one are done and left out."""
    order = np.lexsort((digit, group)) if len(group) and group[0] != group[-1] else np.argsort(digit, kind="stable")
    rows, group, digit = rows[order], group[order], digit[order]
    new = np.append(True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1]))[:len(rows)]
    alone = new & np.append(new[1:], True)[:len(rows)]
    return rows[~alone], np.cumsum(new)[~alone]


def _common_prefix(data: np.ndarray, a: np.ndarray, b: np.ndarray, at: int, depth: int) -> np.ndarray:
    """How many bytes, at most ``depth``, the suffixes at ``a`` and ``b`` share, given that they share ``at``."""
    common = np.full(len(a), depth, np.int64)
    open_ = np.arange(len(a))
    while at < depth and len(open_):
        step = min(8, depth - at)
        differ = _eight_bytes(data, a[open_] + at) ^ _eight_bytes(data, b[open_] + at)
        differ >>= np.uint64(64 - 8 * step)
        part = differ > 0
        bits = np.frexp(differ[part].astype(np.float64))[1]
        # Rounding to a float may carry into the next bit; only a carry over a byte's edge matters.
        bits -= (differ[part] >> (bits - 1).astype(np.uint64)) == 0
        common[open_[part]] = at + step - (bits + 7) // 8
        open_ = open_[~part]
        at += step
    return common


class _Strings:
    """All strings of ``size`` bytes within a chunk's texts, by anchor: one row per run of strings that share it."""

    def __init__(self, table: pa.Table, size: int, n_buckets: int):
        self.texts, self.size = Texts(table, SEPARATOR), size
        data, piece = self.texts.data, max(1, size // 3)
        codes = _piece_codes(data, piece)
        places = np.arange(len(codes))
        least = _sliding_minimum((codes & ~_LOW) | places.astype(np.uint64), size - piece + 1)
        inside = ~self.texts.covered(np.maximum(self.texts.ends - size, 0), self.texts.ends)[:len(least)]
        first = np.flatnonzero(inside)
        anchor = (least[first] & _LOW).astype(np.int64)
        heads = np.flatnonzero(np.diff(anchor, prepend=-1))
        self.begins = first[heads]
        self.counts = np.diff(np.append(heads, len(first)))
        codes = codes[anchor[heads]]
        self.anchors = ((codes >> np.uint64(32)) % np.uint64(n_buckets) << np.uint64(32)) | (codes & _LOW)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[:-(width - span)], values[width - span:]) if width > span else values


RUN_ROWS = "chunk int, bucket int, begins binary, counts binary, data binary"
_NOT_ASKED = -1


def _run_rows(rows: list[tuple]) -> pa.Table:
    chunk, bucket, begins, counts, data = zip(*rows) if rows else ((),) * 5
    return pa.table({
        "chunk": pa.array(chunk, pa.int32()), "bucket": pa.array(bucket, pa.int32()),
        "begins": pa.array([x.tobytes() for x in begins], pa.binary()),
        "counts": pa.array([x.tobytes() for x in counts], pa.binary()), "data": pa.array(data, pa.binary())})


def _numbers(table: pa.Table, column: str) -> list[np.ndarray]:
    return [np.frombuffer(x, np.int64) for x in table.column(column).to_pylist()]


def drop_repeated_bytes(docs: DataFrame, size: int = 200, id_col: str = "doc_id", text_col: str = "text",
                        chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row (id, n_bytes, n_removed, n_spans, kept) per row of ``docs``; ``kept`` holds the bytes that are left.

    A byte of the UTF-8 text goes if it lies in a string of ``size`` bytes that also starts anywhere else in the corpus,
    the same text included. ``n_spans`` counts the removed stretches. Texts are judged as they come, so of repeated rows
    none stays. Null texts count as empty. Other columns are ignored.
    """
    chunked, n = in_chunks(docs, id_col, text_col, chunk_bytes)

    def anchored(key: tuple, table: pa.Table) -> pa.Table:
        return key_rows(key[0].as_py(), np.unique(_Strings(table, size, n).anchors), n)

    def likely(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        """Runs of strings whose anchors recur, with their text; runs that recur within the chunk are settled and travel once."""
        chunk = key[0].as_py()
        strings = _Strings(table, size, n)
        recur = member(strings.anchors, unpack(shared)) | member(strings.anchors, repeated_within(strings.anchors))
        begins, counts, anchors = strings.begins[recur], strings.counts[recur], strings.anchors[recur]
        ends = begins + counts + size - 1
        _, one, which, times = np.unique(_digests(strings.texts.data, begins, ends), return_index=True, return_inverse=True, return_counts=True)
        settled = times[which] > 1
        rows = [(chunk, chunk % n, begins[settled], counts[settled], b"")]
        asked = np.where(settled, _NOT_ASKED, begins)
        data = strings.texts.data
        for bucket, runs in by_bucket(one, (anchors[one] >> np.uint64(32)).astype(np.int64)):
            text = b"".join([data[a:b].tobytes() for a, b in zip(begins[runs].tolist(), ends[runs].tolist())])
            rows.append((chunk, bucket, asked[runs], counts[runs], text))
        return _run_rows(rows)

    def sorted_out(table: pa.Table) -> pa.Table:
        """For each chunk, the places where repeated strings start."""
        texts = table.column("data").to_pylist()
        chunks, begins, counts = table.column("chunk").to_pylist(), _numbers(table, "begins"), _numbers(table, "counts")
        rows = [(c, 0, b, k, b"") for c, b, k, text in zip(chunks, begins, counts, texts) if not text and len(b)]
        owner = np.repeat(np.arange(len(texts)), [len(k) if text else 0 for k, text in zip(counts, texts)])
        if len(owner):
            begin, count = (np.concatenate([x for x, text in zip(xs, texts) if text]) for xs in (begins, counts))
            data = np.frombuffer(b"".join(texts), np.uint8)
            ends = np.cumsum(count + size - 1)
            starts = ends - count - size + 1
            # Equal runs from different chunks repeat in whole; one of them is sorted among the others.
            _, one, which, times = np.unique(_digests(data, starts, ends), return_index=True, return_inverse=True, return_counts=True)
            offset = np.arange(count[one].sum()) - np.repeat(np.cumsum(count[one]) - count[one], count[one])
            found = repeated_suffixes(data, np.repeat(starts[one], count[one]) + offset, size)
            first = np.cumsum(count[one]) - count[one]
            asked = np.flatnonzero(begin != _NOT_ASKED)
            k = count[asked]
            inner = np.arange(k.sum()) - np.repeat(np.cumsum(k) - k, k)
            hit = found[np.repeat(first[which[asked]], k) + inner] | np.repeat(times[which[asked]] > 1, k)
            place, whose = (np.repeat(begin[asked], k) + inner)[hit], np.repeat(owner[asked], k)[hit]
            new = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(whose) != 0))[:len(place)])
            length = np.diff(np.append(new, len(place)))
            for i, runs in by_bucket(np.arange(len(new)), whose[new]):
                rows.append((chunks[i], 0, place[new][runs], length[runs], b""))
        return _run_rows(rows)

    def cleaned(key: tuple, table: pa.Table, runs: pa.Table) -> pa.Table:
        texts = Texts(table, SEPARATOR)
        none = np.zeros(0, np.int64)
        begins, counts = (np.concatenate([none, *_numbers(runs, c)]) for c in ("begins", "counts"))
        gone = texts.covered(begins, begins + counts + size - 1)
        keep = ~gone
        keep[texts.ends - 1] = False
        data, ends = texts.pick(keep)
        edges = np.flatnonzero(np.diff(gone, prepend=False) & gone)
        per_text = lambda x: np.bincount(np.searchsorted(texts.ends, x, side="right"), minlength=len(texts.ids))
        kept = [data[a:b] for a, b in zip(np.append(0, ends[:-1]).tolist(), ends.tolist())]
        return pa.table({
            "id": texts.ids, "n_bytes": pa.array(texts.ends - texts.starts - 1, pa.int64()),
            "n_removed": pa.array(per_text(np.flatnonzero(gone)), pa.int64()), "n_spans": pa.array(per_text(edges), pa.int64()),
            "kept": pa.array(kept, pa.binary())})

    groups = chunked.groupBy("chunk")
    anchors = shared_keys(groups.applyInArrow(anchored, KEY_ROWS)).groupBy("chunk")
    runs = groups.cogroup(anchors).applyInArrow(likely, RUN_ROWS).groupBy("bucket").applyInArrow(sorted_out, RUN_ROWS)
    kind = dict(chunked.dtypes)["id"]
    out = groups.cogroup(runs.groupBy("chunk")).applyInArrow(
        cleaned, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id_col)

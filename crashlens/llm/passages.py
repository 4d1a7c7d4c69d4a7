"""Removing passages that repeat anywhere in a corpus, found by recompression.

Recompression shortens all texts at once: runs of a word get a name, then pairs of neighbours do, again and again. Names
are hashes of what they stand for, so every task gives the same name to the same thing and a round needs no shuffle.
Which neighbours pair up depends only on the two of them, so equal passages get the same names everywhere but near their
ends. A passage can only repeat if all its inner high-level names do: those few names are what the tasks exchange first.
Windows that pass are then compared exactly by one 64-bit hash of all their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.chunks import (
    CHUNK_BYTES, KEY_ROWS, Texts, covered, in_chunks, key_rows, member, repeated_within, shared_keys, unpack)
from crashlens.llm.common import SpanHasher, mix, part_hashes, words_of

ROUNDS = 5
_TOP = np.uint64(63)


class Names:
    """The high-level names of word sequences, and which of them any window surely holds.

    ``first[i]`` is the first name that is the same wherever a passage starting at word i stands; ``last[j]`` ends the
    names of which this holds for a passage that ends before word j.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray, rounds: int = ROUNDS):
        self.names, self.first, self.last = words, np.arange(len(words)), np.arange(len(words) + 1)
        # A run may go on outside the passage, so the runs at its two ends say nothing.
        together = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
        head, group = self._grouped(together)
        length = np.diff(np.append(head, len(words))).astype(np.uint64)
        self.names = np.where(length > 1, mix(words[head] + length), words[head])
        self._narrow(group, np.ones(len(words), np.int64), np.zeros(len(words), np.int64))
        text = text[head]
        for k in range(rounds):
            # A name is a left or a right one by its hash; a left one pairs up with a right one behind it.
            right = (mix(self.names + np.uint64(k + 1)) >> _TOP).astype(bool)
            together = ~right[:-1] & right[1:] & (text[1:] == text[:-1])
            head, group = self._grouped(together)
            paired = np.append(together, False)[head]
            after = self.names[np.minimum(head + 1, len(self.names) - 1)]
            self.names = np.where(paired, mix(mix(self.names[head]) + after), self.names[head])
            # A right name at the start may pair up with what stands before the passage, a left one at the end with what follows.
            self._narrow(group, right.astype(np.int64), right.astype(np.int64))
            text = text[head]

    @staticmethod
    def _grouped(together: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.append(True, ~together)
        return np.flatnonzero(starts), np.cumsum(starts) - 1

    def _narrow(self, group: np.ndarray, skip: np.ndarray, whole: np.ndarray) -> None:
        n = len(group)
        at = np.minimum(self.first, n - 1)
        self.first = np.where(self.first < n, group[at] + skip[at], group[-1] + 1)
        at = np.maximum(self.last - 1, 0)
        self.last = np.where(self.last > 0, group[at] + whole[at], 0)


class _Windows:
    """All windows of ``size`` words within the texts of a chunk."""

    def __init__(self, table: pa.Table, size: int):
        self.texts = Texts(table, b"\n")
        self.begins, self.ends = words_of(self.texts.data)
        self.words = part_hashes(self.texts.data, self.begins, self.ends)
        self.text = np.searchsorted(self.texts.ends, self.begins, side="right")
        start = np.arange(max(0, len(self.words) - size + 1))
        self.starts = start[self.text[start] == self.text[start + size - 1]]
        self.size = size

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        return SpanHasher(self.words)(starts, starts + self.size)


def _code(names: np.ndarray, n: int) -> np.ndarray:
    """Names cut to their bucket and 32 more bits: rare confusions only let a window through to the exact comparison."""
    return ((names >> np.uint64(32)) % np.uint64(n) << np.uint64(32)) | (names & np.uint64(0xFFFFFFFF))


def drop_repeated_passages(docs: DataFrame, size: int = 35, id_col: str = "doc_id", text_col: str = "text",
                           chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row (id, n_words, n_removed, kept) per row of ``docs``; ``kept`` is the text that is left.

    Words are runs free of ASCII white space. A word goes if it lies in a window of ``size`` words whose sequence also
    starts anywhere else in the corpus, the same text included. What is left is joined by single spaces. Texts are judged
    as they come, so of repeated rows none stays. Null texts count as empty. Other columns are ignored.
    """
    chunked, n = in_chunks(docs, id_col, text_col, chunk_bytes)

    def named(key: tuple, table: pa.Table) -> pa.Table:
        all_windows = _Windows(table, size)
        if not len(all_windows.starts):
            return key_rows(key[0].as_py(), np.zeros(0, np.uint64), n)
        return key_rows(key[0].as_py(), np.unique(_code(Names(all_windows.words, all_windows.text).names, n)), n)

    def likely(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        windows = _Windows(table, size)
        hashes = np.zeros(0, np.uint64)
        if len(windows.starts):
            names = Names(windows.words, windows.text)
            codes = _code(names.names, n)
            alone = ~(member(codes, unpack(shared)) | member(codes, repeated_within(codes)))
            before = np.append(0, np.cumsum(alone))
            first, last = names.first[windows.starts], names.last[windows.starts + size]
            hashes = windows.hashes(windows.starts[(last <= first) | (before[np.maximum(first, last)] == before[first])])
        return key_rows(key[0].as_py(), np.unique(hashes), n)

    def cleaned(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        windows = _Windows(table, size)
        texts, n_words = windows.texts, len(windows.words)
        hashes = windows.hashes(windows.starts)
        found = windows.starts[member(hashes, unpack(shared)) | member(hashes, repeated_within(hashes))]
        gone = covered(n_words, found, found + size)
        # A kept word takes the white space behind it along, which becomes the one space that joins it to the next.
        keep = texts.covered(windows.begins[~gone], windows.ends[~gone] + 1)
        spaced = texts.data.copy()
        spaced[windows.ends] = 0x20
        data, ends = texts.pick(keep, spaced)
        starts = np.append(0, ends[:-1])
        kept = [data[a:max(a, b - 1)] for a, b in zip(starts.tolist(), ends.tolist())]
        count = lambda x: pa.array(np.bincount(x, minlength=len(texts.ids)), pa.int64())
        return pa.table({"id": texts.ids, "n_words": count(windows.text), "n_removed": count(windows.text[gone]),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    groups = chunked.groupBy("chunk")
    names = shared_keys(groups.applyInArrow(named, KEY_ROWS)).groupBy("chunk")
    windows = shared_keys(groups.cogroup(names).applyInArrow(likely, KEY_ROWS)).groupBy("chunk")
    kind = dict(chunked.dtypes)["id"]
    out = groups.cogroup(windows).applyInArrow(cleaned, f"id {kind}, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("id", id_col)

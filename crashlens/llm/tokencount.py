"""Counting the tokens of whole texts with a compiled word tokenizer.

Each new stretch between spaces is cut into pieces and counted once; after that only its count is kept. No stretch affects
another, so a chunk is described by three things: the open text before its first space, the tokens between its first and
last space, and the open text after. Two such maps compose into one of the same kind, in any grouping. Very long texts are
counted chunk by chunk.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
import unicodedata
from pyspark.sql import DataFrame

from crashlens.llm.bpe import PieceAutomaton

CHUNK = 1 << 16


class ChunkMap(NamedTuple):
    """``count`` is None where the chunk holds no space: all of it is then the open text ``head``."""

    head: str
    count: int | None = None
    tail: str = ""


def _byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class TokenCounter(dict):
    """Token counts by stretch of text between spaces, filled as they come up.

    Reads tokenizer files that lower-case, drop white space and mark word ends.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self._suffix = model["end_of_word_suffix"]
        ranks = {tuple(self._marked(x) for x in (m if isinstance(m, list) else m.split(" "))): i
                 for i, m in enumerate(model["merges"])}
        self._automaton = PieceAutomaton(map(self._marked, model["vocab"]), lambda a, b: ranks.get((a, b)))
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(split).findall
        self._special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self._letters = _byte_letters()
        self._last_letters = [chr(0x10000 + ord(x)) for x in self._letters]

    def _marked(self, piece: str) -> str:
        """Writes a last letter and its word-end mark as one character."""
        if not piece.endswith(self._suffix):
            return piece
        stem = piece[:-len(self._suffix)]
        return stem[:-1] + chr(0x10000 + ord(stem[-1])) if stem else piece

    def _word(self, word: str) -> int:
        data = word.encode()
        return len(self._automaton.encode("".join([self._letters[b] for b in data[:-1]]) + self._last_letters[data[-1]]))

    def __missing__(self, stretch: str) -> int:
        parts = self._special.split(stretch)
        n = len(parts) - 1
        for part in parts:
            # Lower-casing letter by letter leaves out the rule for a final sigma.
            plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
            n += sum(map(self._word, self._words(plain.lower())))
        if len(stretch) < 40:
            self[stretch] = n
        return n

    def run(self, text: str) -> int:
        """Tokens of a text read from the start state."""
        return sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first, last = chunk.find(" "), chunk.rfind(" ")
        return ChunkMap(chunk) if first < 0 else ChunkMap(chunk[:first], self.run(chunk[first:last]), chunk[last:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.count is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.count is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self.run(a.tail + b.head) + b.count, b.tail)

    def count(self, text: str, chunk: int = CHUNK) -> int:
        maps = [self.chunk_map(text[i:i + chunk]) for i in range(0, len(text), chunk)] or [ChunkMap("")]
        while len(maps) > 1:  # neighbours pair up, so open text is joined a logarithmic number of times
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0]
        return self.run(whole.head) + (whole.count or 0) + self.run(whole.tail)


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """One row (doc_id, n_bytes, n_tokens, over_limit) per row of ``docs`` (doc_id, text).

    Counts are those of the tokenizer file ``tokenizer``, a path that every executor can read, without added begin and
    end tokens. A special token's string inside a text is that one token. Null texts count as empty.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            if len(counter) > 1_000_000:  # words are counted again rather than kept without bound
                counter.clear()
            tokens = [counter.count(x) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x.encode()) for x in texts], pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        counted, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def default_tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

"""SentencePiece encoding and decoding with an automaton over pieces.

The pieces and their merge order come from a model file. Spaces are written as the model's own sign, with a leading one
added. The automaton lets a piece follow another only where the model's merges would have left both whole, so exactly one
path leads through a text, and no costs are needed to choose it. Characters that no piece covers are written as their bytes.
Texts are encoded stretch by stretch: no piece spans the start of a word or a character outside the vocabulary, so the
paths of stretches join end to end, and repeated stretches are kept.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.bpe import PieceAutomaton
from crashlens.llm.common import handing_back, in_parts

SPACE = "▁"
MOST_WORDS = 75_000  # since words last aged, whose pieces are kept; with as many older ones some 30 MB
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protocol-buffer message."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = number(at)
        if key & 7 == 0:
            value, at = number(at)
        else:
            size, at = (8, at) if key & 7 == 1 else (4, at) if key & 7 == 5 else number(at)
            value, at = data[at:at + size], at + size
        yield key >> 3, value


class _Codes(dict):
    """The id of each piece as the bytes of a 32-bit number; a character that is no piece has those of its own bytes."""

    def __init__(self, ids: dict[str, int], of_byte: dict[int, int]):
        super().__init__({piece: _code(i) for piece, i in ids.items()})
        self._of_byte = {byte: _code(i) for byte, i in of_byte.items()}

    def __missing__(self, character: str) -> bytes:
        return b"".join([self._of_byte[byte] for byte in character.encode()])


def _code(number: int) -> bytes:
    return np.int32(number).tobytes()


class Model(dict):
    """Piece ids by word, as the bytes of 32-bit numbers, filled as words come up. Reads BPE models with byte fallback.

    A word is what stands between two spaces and is encoded with the space before it. One that starts a line is kept
    with the line break instead. Words that don't come up again for long are forgotten, so rare ones don't drive out common ones.
    """

    def __init__(self, path: str):
        super().__init__()
        self._older: dict[str, bytes] = {}
        self.pieces: list[str] = []
        scores, kinds, normaliser = [], [], {}
        with open(path, "rb") as f:
            for field, value in _fields(f.read()):
                if field == 1:
                    piece = dict(_fields(value))
                    self.pieces.append(piece[1].decode())
                    scores.append(struct.unpack("<f", piece[2])[0])
                    kinds.append(piece.get(3, NORMAL))
                elif field == 2 and (kind := dict(_fields(value)).get(3, 1)) != 2:
                    raise ValueError(f"{path} holds a model of type {kind}; only BPE models (type 2) are read")
                elif field == 3:
                    normaliser = dict(_fields(value))
        if normaliser.get(2) or normaliser.get(4, 1) or USER_DEFINED in kinds:
            raise ValueError(f"{path} rewrites characters, trims spaces or adds own symbols; such models are not read")
        self._prefix = SPACE if normaliser.get(3, 1) else ""
        ids = {p: i for i, (p, kind) in enumerate(zip(self.pieces, kinds)) if kind == NORMAL}
        of_byte = {int(p[3:-1], 16): i for i, (p, kind) in enumerate(zip(self.pieces, kinds)) if kind == BYTE}
        order = {p: -scores[i] for p, i in ids.items()}
        self._automaton = PieceAutomaton(ids, lambda a, b: order.get(a + b))
        # What decoding writes for each id; control pieces stand for no text.
        self._written = [p.replace(SPACE, " ").encode() if kind != CONTROL else b"" for p, kind in zip(self.pieces, kinds)]
        for byte, i in of_byte.items():
            self._written[i] = bytes([byte])
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError(f"{path} has pieces that span words")
        if any("\n" in p for p in ids):
            raise ValueError(f"{path} has pieces that span lines")
        self._codes = _Codes(ids, of_byte)
        self._stretches = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall

    def _shortest_path(self, stretch: str) -> bytes:
        return b"".join(map(self._codes.__getitem__, self._automaton.encode(stretch)))

    def _by_stretch(self, normalised: str) -> bytes:
        return b"".join(map(self._shortest_path, self._stretches(normalised)))

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            # A word within a line is one stretch.
            ids = self._by_stretch(word) if word[0] == "\n" else self._shortest_path(SPACE + word)
        if len(word) < 40:
            self[word] = ids
        return ids

    def age(self) -> None:
        """Forgets the words that have not come up since the last call."""
        self._older = dict(self)
        self.clear()

    def encode(self, text: str) -> np.ndarray:
        words = text.replace("\n", " \n").split(" ")
        if "" in words or words[0][0] == "\n" or " \n" in text or SPACE in text or not self._prefix:
            # Literal space signs, runs of spaces, and spaces at an end or before a line break, don't part words one by one.
            return np.frombuffer(self._by_stretch(self._prefix + text.replace(" ", SPACE)) if text else b"", np.int32)
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the leading space that encoding adds; bytes that form no character become U+FFFD."""
        text = b"".join(map(self._written.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self._prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def model(path: str) -> Model:
    return Model(path)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """One row (doc_id, n_tokens, ids, round_trip) per row of ``docs`` (doc_id, text).

    ``path`` is a model file that every executor can read. ``round_trip`` tells whether decoding the ids gives the text
    back; it fails only where a text holds the character that stands for a space. Null texts count as empty.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(path)
        for part in in_parts(batches):
            if len(pieces) > MOST_WORDS:
                pieces.age()
            texts = [x or "" for x in part.column("text").to_pylist()]
            ids = [pieces.encode(x) for x in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            same = [pieces.decode(i) == x for i, x in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(ends), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else [], pa.int32())),
                 pa.array(same, pa.bool_())],
                names=["doc_id", "n_tokens", "ids", "round_trip"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(handing_back(encoded), f"doc_id {kind}, n_tokens long, ids array<int>, round_trip boolean")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """One row (doc_id, text) per row of ``encoded`` (doc_id, ids); null ids give null texts."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(path)
        for batch in batches:
            texts = [None if x is None else pieces.decode(np.array(x, np.int32)) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, text string")

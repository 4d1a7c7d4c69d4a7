"""A text-quality classifier: random-indexing word vectors, pooled per document, under a small neural network.

Every word and every word shape gets a fixed sparse random index vector. Its meaning is the sum of the index vectors
that stand next to it in the training texts. A document is the mean over its words, and a network with one hidden layer
turns that into a score, whose temperature is set on texts kept out of training so that scores are probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import handing_back, in_parts, mix, part_hashes, slices, stored

WORDS, SHAPES = 1 << 15, 1 << 8  # words share hashed rows, so the vectors' size never grows
DIM, NONZERO, HIDDEN = 32, 4, 16
SLICE = 500_000  # bytes of text worked on at a time; the vectors of their words take some fifty times as much

_KIND = np.full(256, 1, np.uint8)  # 0 white space, 1 lower case and letters beyond ASCII, 2 upper case, 3 digits, 4 signs
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 4
_KIND[0x30:0x3A] = 3
_KIND[0x41:0x5B] = 2


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word and shape rows of each word, as an array of pairs, and the number of words per text.

    A word is a run of letters, digits or signs. Its shape tells kind, capitals, length and whether it repeats the one before.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    kind = _KIND[data]
    group = np.where(kind == 2, 1, kind)
    starts = np.flatnonzero(np.diff(group, prepend=np.uint8(9)))
    ends = np.append(starts[1:], len(data))
    real = group[starts] > 0
    starts, ends = starts[real], ends[real]
    words = part_hashes(data, starts, ends)
    limits = np.cumsum([len(x) + 1 for x in texts])
    counts = np.diff(np.searchsorted(starts, limits), prepend=0)
    again = np.zeros(len(words), np.uint8)
    again[1:] = words[1:] == words[:-1]
    length = np.minimum(ends - starts, 15).astype(np.uint8)
    second = np.where(ends - starts > 1, kind[np.minimum(starts + 1, len(data) - 1)] == 2, False)
    shape = (again << 7) | (length >> 2 << 5) | (second.astype(np.uint8) << 3) | kind[starts]
    return np.stack([(words % np.uint64(WORDS)).astype(np.int64), WORDS + shape.astype(np.int64)], 1), counts


def context_vectors(texts: list[bytes]) -> np.ndarray:
    """Sums of the index vectors of left and right neighbours, one row for each word and shape row."""
    total = np.zeros((WORDS + SHAPES) * DIM)
    for a, b in slices(texts, SLICE):
        rows, counts = features(texts[a:b])
        text = np.repeat(np.arange(b - a), counts)
        inside = text[1:] == text[:-1]
        for own, near in ((rows[1:][inside], rows[:-1][inside]), (rows[:-1][inside], rows[1:][inside])):
            for k in range(NONZERO):
                index = mix(near.astype(np.uint64) * np.uint64(NONZERO) + np.uint64(k))
                sign = np.where(index >> np.uint64(63), 1.0, -1.0)
                place = own * DIM + (index % np.uint64(DIM)).astype(np.int64)
                total += np.bincount(place.ravel(), sign.ravel(), len(total))
    return total.reshape(-1, DIM).astype(np.float32)


def pooled(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """The mean over each text's words of the two vectors of a word; zero for a text without words."""
    out = np.zeros((len(texts), vectors.shape[1]), np.float32)
    for a, b in slices(texts, SLICE):
        rows, counts = features(texts[a:b])
        if len(rows):
            seen = np.flatnonzero(counts) + a
            first = (np.cumsum(counts) - counts)[counts > 0]
            each = vectors[rows[:, 0]] + vectors[rows[:, 1]]
            out[seen] = np.add.reduceat(each, first, 0) / counts[counts > 0, None]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(x: np.ndarray, y: np.ndarray, steps: int = 600, seed: int = 7) -> dict[str, np.ndarray]:
    """Fits the network by Adam on four fifths of the rows and its temperature on the rest."""
    rng = np.random.default_rng(seed)
    kept_out = rng.random(len(y)) < 0.2
    if len({*y[~kept_out]}) < 2 or not kept_out.any():
        kept_out[:] = False
    mean, scale = x.mean(0), x.std(0) + 1e-6
    z = (x - mean) / scale
    net = [rng.normal(0, DIM**-0.5, (DIM, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]

    def logits(rows: np.ndarray) -> np.ndarray:
        return np.maximum(rows @ net[0] + net[1], 0) @ net[2] + net[3]

    own, truth = z[~kept_out], y[~kept_out]
    for t in range(1, steps + 1):
        hidden = np.maximum(own @ net[0] + net[1], 0)
        error = (_sigmoid(hidden @ net[2] + net[3]) - truth) / len(truth)
        back = np.outer(error, net[2]) * (hidden > 0)
        for p, g, m, v in zip(net, (own.T @ back + 1e-4 * net[0], back.sum(0), hidden.T @ error, error.sum(keepdims=True)), first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.02 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    temperature = 1.0
    if kept_out.any():
        out, truth = logits(z[kept_out]), y[kept_out]
        loss = lambda t: -np.log(np.abs(1 - truth - _sigmoid(out / t)) + 1e-9).mean()
        temperature = min(np.geomspace(0.25, 8, 60), key=loss)
    # The scaling of inputs and the temperature become part of the weights.
    return {"w1": net[0] / scale[:, None], "b1": net[1] - (mean / scale) @ net[0], "w2": net[2] / temperature, "b2": net[3] / temperature}


def _bytes(texts) -> list[bytes]:
    return [(x or "").encode() for x in texts]


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> dict[str, np.ndarray]:
    """A model learnt from ``docs`` (doc_id, text) and ``labels`` (doc_id, good: 0 or 1).

    At most ``max_rows`` labelled rows are used, picked by a hash of the id. Null labels and ids are left out. Where only
    one label occurs, or none, the model scores every text with the smoothed share of good ones.
    """
    picked = labels.where("good is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(max_rows)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "good"), "quality").repartition(8)

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((context_vectors(_bytes(batch["text"])) for batch in batches), np.zeros((1, 1), np.float32))
        yield pd.DataFrame({"part": [total.tobytes()]})

    vectors = np.zeros((WORDS + SHAPES, DIM), np.float32)
    for row in sample.mapInPandas(contexts, "part binary").toLocalIterator():
        part = np.frombuffer(row["part"], np.float32)
        if len(part) > 1:
            vectors += part.reshape(vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1.0

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": list(pooled(_bytes(batch["text"]), vectors)), "y": batch["good"].astype(float)})

    rows = sample.mapInPandas(pool, "x array<float>, y double").toPandas()
    y = rows["y"].to_numpy(float)
    if len({*y}) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        zero = np.zeros(HIDDEN)
        return {"words": np.zeros((WORDS + SHAPES, HIDDEN), np.float32), "b1": zero, "w2": zero, "b2": np.log([share / (1 - share)])}
    net = train(np.stack(rows["x"].to_numpy()).astype(float), y)
    # Pooling is linear, so the first layer is applied to the word vectors once and not to every document.
    return {"words": (vectors @ net["w1"]).astype(np.float32), "b1": net["b1"], "w2": net["w2"], "b2": net["b2"]}


def score_texts(texts: list[bytes], model: dict[str, np.ndarray]) -> np.ndarray:
    return _sigmoid(np.maximum(pooled(texts, model["words"]) + model["b1"], 0) @ model["w2"] + model["b2"])


def score(docs: DataFrame, model: dict[str, np.ndarray], column: str = "score") -> DataFrame:
    """``docs`` with the probability that each ``text`` is good; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            scores = score_texts(_bytes(batch.column("text").to_pylist()), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, column])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(handing_back(scored), f"{kinds}, `{column}` double")

"""Quality rules for whole texts: plain counts first, then a band of perplexity for each language.

The language model counts the four-byte strings of all texts and smooths them by modified Kneser-Ney: a string's chance
falls back on shorter ones, which weigh by how many different bytes come before them. Strings count once a text, and the
text itself is left out of its own counts. So text that only repeats itself doesn't look familiar.

The model grows with the corpus and is never held in one place. Spark counts and smooths it as a table, which is then kept
in shards of sorted arrays. Texts are scored in chunks: a chunk asks each shard once for each different string it holds.
A text is rejected if its perplexity lies far outside the middle half of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.chunks import CHUNK_BYTES, by_bucket, covered, in_chunks, repeated_within, member
from crashlens.llm.common import mix, part_hashes, slices, stored, words_of

ORDER = 4
SHARD = 250_000  # strings
SIDE_BY_SIDE = 8  # chunks, at least, that ask one copy of a shard
FENCE = 6.0
SLICE = 250_000  # bytes of text handled at once, few enough for a processor's cache
PENDING = 1_000_000  # counted strings, at least, before counts are added up
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True
ASKED = pa.schema({"chunk": pa.int32(), "shard": pa.int64(), "grams": pa.binary()})


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All strings of ``ORDER`` bytes within the texts, as numbers, and the text that each is in."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(x) for x in texts], np.int64)
    count = np.maximum(lengths - ORDER + 1, 0)
    text = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(np.cumsum(lengths) - lengths, count)
    gram = np.zeros(len(text), np.uint32)
    for k in range(ORDER):
        gram = gram << np.uint32(8) | data[start + k]
    return gram, text


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Which values of a sorted array differ from the one before them."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return new


def _different(values: np.ndarray) -> np.ndarray:
    """Each value once, sorted. Plain sorting is several times faster than sorting places, which ``np.unique`` may do."""
    ordered = np.sort(values)
    return ordered[_starts(ordered)]


def _numbered(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different strings, sorted, and the place of each given one among them."""
    both = np.sort(gram.astype(np.uint64) << np.uint64(32) | np.arange(len(gram), dtype=np.uint64))
    ordered = (both >> np.uint64(32)).astype(np.uint32)
    new = _starts(ordered)
    which = np.empty(len(gram), np.int64)
    which[both.astype(np.uint32)] = np.cumsum(new) - 1
    return ordered[new], which


def _text_counts(docs: DataFrame) -> DataFrame:
    """In how many texts each string occurs: (gram, texts)."""

    def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        gram, which = _numbered(np.concatenate([np.zeros(0, np.uint32), *(g for g, _ in parts)]))
        return gram, np.bincount(which, np.concatenate([np.zeros(0), *(n for _, n in parts)]), len(gram)).astype(np.int64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, pending = [], 0
        for batch in batches:
            texts = [x.encode() for x in batch.column("text").to_pylist()]
            for a, b in slices(texts, SLICE):
                gram, text = _grams(texts[a:b])
                once = np.sort(_different(text.astype(np.uint64) << np.uint64(32) | gram).astype(np.uint32))
                first = np.flatnonzero(_starts(once))
                parts.append((once[first], np.diff(first, append=len(once))))
                pending += len(first)
                if pending > max(PENDING, len(parts[0][0])):
                    parts, pending = [added(parts)], 0
        gram, n = added(parts)
        yield pa.RecordBatch.from_arrays([pa.array(gram.astype(np.int64)), pa.array(n)], names=["gram", "n"])

    return docs.mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("texts"))


def _discounts(level: DataFrame) -> list[float]:
    """What modified Kneser-Ney takes from counts of one, two, and three or more."""
    n = [x or 0 for x in level.agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).first()]
    if not all(n):
        return [0.5, 0.5, 0.5]  # too few strings to estimate from
    share = n[0] / (n[0] + 2 * n[1])
    return [min(max(i - (i + 1) * share * n[i] / n[i - 1], 0.0), float(i)) for i in (1, 2, 3)]


def smoothed(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """The chance (gram, chance) of each string's last byte after the others, by interpolated modified Kneser-Ney.

    ``counts`` are (gram, n); strings with n = 0 get the chance that shorter strings give them.
    """
    levels = [counts.select("gram", "n")]
    for k in range(order - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << 8 * k) - 1)
        levels.append(levels[-1].groupBy(shorter.alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")))
    chances = None
    for k, level in enumerate(reversed(levels)):
        d = _discounts(level)
        taken = F.when(F.col("n") >= 3, d[2]).when(F.col("n") == 2, d[1]).when(F.col("n") == 1, d[0]).otherwise(0.0)
        level = level.withColumns({"taken": taken, "context": F.shiftright("gram", 8), "shorter": F.col("gram").bitwiseAND((1 << 8 * k) - 1)})
        contexts = level.groupBy("context").agg(F.sum("n").alias("total"), F.sum("taken").alias("spare"))
        level = level.join(contexts, "context")
        if chances is None:
            level = level.withColumn("below", F.lit(1 / 256))
        else:
            level = level.join(chances.toDF("shorter", "below"), "shorter")
        chance = (F.col("n") - F.col("taken") + F.col("spare") * F.col("below")) / F.col("total")
        chances = level.select("gram", F.when(F.col("total") > 0, chance).otherwise(F.col("below")).alias("chance"))
    return chances


def _shard(gram: np.ndarray, n: int) -> np.ndarray:
    return (mix(gram.astype(np.uint64)) % np.uint64(n)).astype(np.int64)


def fit(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, int, int]:
    """The model of all texts: shards (shard, grams, logs) of sorted arrays, how many there are, and the number of strings."""
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
    counts = stored(_text_counts(texts).select("gram", (F.col("texts") - 1).alias("n")), "perplexity")
    size = counts.count()
    n = -(-size // SHARD) or 1

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("shard", pa.array(_shard(batch.column("gram").to_numpy(), n)))

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        gram = table.column("gram").to_numpy().astype(np.uint32)
        order = np.argsort(gram)
        logs = -np.log(table.column("chance").to_numpy()[order]).astype(np.float32)
        return pa.table({"shard": [key[0].as_py()], "grams": [gram[order].tobytes()], "logs": [logs.tobytes()]})

    rows = smoothed(counts).mapInArrow(dealt, "gram long, chance double, shard long")
    return stored(rows.groupBy("shard").applyInArrow(packed, "shard long, grams binary, logs binary"), "perplexity"), n, size


def base_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Per text: words, their characters, symbols, repeated lines, and words in three-word windows that recur."""
    parts = [_base_counts(texts[a:b]) for a, b in slices(texts, SLICE)]
    return {c: np.concatenate([np.zeros(0, np.int64), *(x[c] for x in parts)]) for c in COUNTS}


def _base_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    data = np.frombuffer(b"".join([x + b"\n" for x in texts]), np.uint8)
    limits = np.cumsum([len(x) + 1 for x in texts])
    per_text = lambda at, weight=None: np.bincount(np.searchsorted(limits, at, side="right"), weight, len(texts)).astype(np.int64)
    starts, ends = words_of(data)
    letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # bytes that begin a character
    text = np.searchsorted(limits, starts, side="right")

    breaks = np.flatnonzero(data == 0x0A)
    begins = np.append(0, breaks[:-1] + 1)
    real = np.searchsorted(starts, breaks) > np.searchsorted(starts, begins)
    begins, breaks = begins[real], breaks[real]
    line = mix(part_hashes(data, begins, breaks) + mix(np.searchsorted(limits, begins, side="right").astype(np.uint64)))
    later = np.ones(len(line), bool)
    later[np.unique(line, return_index=True)[1]] = False

    word = part_hashes(data, starts, ends)
    at = np.flatnonzero(text[2:] == text[:-2]) if len(text) > 2 else np.zeros(0, np.int64)
    window = text[at].astype(np.uint64)
    for k in range(3):
        window = mix(mix(window) + word[at + k])
    again = at[member(window, repeated_within(window))]
    repeated = covered(len(word), again, again + 3)
    return {
        "n_words": per_text(starts), "word_chars": per_text(starts, letters[ends] - letters[starts]),
        "n_symbols": per_text(np.flatnonzero(_IS_SYMBOL[data])),
        "n_dup_lines": per_text(begins[later]), "n_repeat_words": per_text(starts[repeated])}


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
            chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per row of ``docs``: (id, lang), the :func:`base_counts` of its text, and ``surprise``, its log perplexity.

    Texts of fewer than four bytes have no surprise.
    """
    model, shards, size = fit(docs, text_col)
    chunked, n = in_chunks(docs, id_col, text_col, chunk_bytes, lang=lang_col)
    # Copies of the shards let many tasks answer; chunks that share a copy outweigh it.
    copies = -(-n // max(SIDE_BY_SIDE, size // 20_000))
    groups = chunked.groupBy("chunk")

    def different(table: pa.Table) -> tuple[list[bytes], np.ndarray]:
        texts = [x.encode() for x in table.column("text").to_pylist()]
        parts = [_different(_grams(texts[a:b])[0]) for a, b in slices(texts, SLICE)]
        return texts, _different(np.concatenate([np.zeros(0, np.uint32), *parts]))

    def asked(key: tuple, table: pa.Table) -> pa.Table:
        chunk, own = key[0].as_py(), different(table)[1]
        rows = [(chunk, shard, part.tobytes()) for shard, part in by_bucket(own, _shard(own, shards))]
        return pa.Table.from_pylist([dict(zip(ASKED.names, row)) for row in rows], ASKED)

    def answered(questions: pa.Table, shard: pa.Table) -> pa.Table:
        grams, logs = (np.frombuffer(b"".join(shard.column(c).to_pylist()), t) for c, t in (("grams", np.uint32), ("logs", np.float32)))
        found = [logs[np.searchsorted(grams, np.frombuffer(x, np.uint32))].tobytes() for x in questions.column("grams").to_pylist()]
        return pa.table({"chunk": questions.column("chunk"), "shard": questions.column("shard"), "logs": pa.array(found, pa.binary())})

    def scored(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        texts, own = different(table)
        logs, at = np.zeros(len(own), np.float32), _shard(own, shards)
        for shard, values in zip(answers.column("shard").to_pylist(), answers.column("logs").to_pylist()):
            logs[at == shard] = np.frombuffer(values, np.float32)
        count, surprise = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for a, b in slices(texts, SLICE):
            gram, text = _grams(texts[a:b])
            some, which = _numbered(gram)
            count[a:b] = np.bincount(text, minlength=b - a)
            surprise[a:b] = np.bincount(text, logs[np.searchsorted(own, some)][which], b - a)
        surprise /= np.maximum(count, 1)
        out = {"id": table.column("id"), "lang": table.column("lang"), **{k: pa.array(v) for k, v in base_counts(texts).items()}}
        return pa.table({**out, "surprise": pa.array(surprise, mask=count == 0)})

    questions = groups.applyInArrow(asked, "chunk int, shard long, grams binary")
    questions = questions.withColumn("copy", F.pmod("chunk", F.lit(copies)))
    model = model.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    answers = questions.groupBy("shard", "copy").cogroup(model.groupBy("shard", "copy")).applyInArrow(
        answered, "chunk int, shard long, logs binary")
    kinds = dict(chunked.dtypes)
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return groups.cogroup(answers.groupBy("chunk")).applyInArrow(
        scored, f"id {kinds['id']}, lang {kinds['lang']}, {counts}, surprise double")


def quality_rules(docs: DataFrame, fewest_words: int = 50, most_repeated: float = 0.5, fence: float = FENCE, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per row of ``docs``: (id, counts, perplexity, base_failed, kept).

    A text fails the base rules if it has fewer than ``fewest_words`` words or if more than the share ``most_repeated`` of
    them lie in three-word windows that recur in it. The others are kept if the logarithm of their perplexity is no further
    from the middle half of their language's texts than ``fence`` times that half's width. Null texts count as empty, null
    languages as one of their own. Repeated rows are judged alike. Other columns are ignored.
    """
    rows = stored(measure(docs, id_col, text_col, lang_col, chunk_bytes), "perplexity")
    failed = (F.col("n_words") < fewest_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = rows.withColumns({"base_failed": failed, "lang": F.coalesce(F.col("lang").cast("string"), F.lit(""))})
    middle = rows.where("not base_failed").groupBy("lang").agg(F.percentile_approx("surprise", [0.25, 0.75], 10_000).alias("middle"))
    low, high = F.col("middle")[0], F.col("middle")[1]
    usual = F.col("surprise").between(low - fence * (high - low), high + fence * (high - low))
    return rows.join(middle, "lang", "left").select(
        F.col("id").alias(id_col), *COUNTS, F.exp("surprise").alias("perplexity"), "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"))

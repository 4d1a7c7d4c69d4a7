"""Finding benchmark items inside a corpus, with Spark's own functions only.

Each item is held against windows of its own length in words. A window that holds it can start at a shingle of the item:
moving the start there loses nothing that both have. It must also hold enough such shingles for the wanted similarity, so
the places of the shingles tell all windows worth a look. Those and the items get a SimHash fingerprint of their shingles.
Fingerprints are cut into blocks, one more than the bits that may differ, so two that are close enough agree on at least
one whole block: looking items up by block finds every item within the radius. The radius is wide enough for any two of
similarity 0.8, whatever their words. Those found are compared exactly by their shingles, each counted as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import stored
from crashlens.llm.exact import filter_of, mark_possible, without

SHINGLE = 5
BLOCKS, BLOCK_BITS = 42, 3  # fingerprints that differ in up to 41 of 126 bits always share a block
HALF = BLOCKS * BLOCK_BITS // 2  # bits that one hash gives
ROUNDING = 1e-9
MOST_BROADCAST = 1_000_000  # item shingles, some 30 MB; more are joined by a shuffle


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often the lambdas in ``use`` refer to it."""
    return F.get(F.transform(F.array(value), use), 0)


def words(text: Column) -> Column:
    """Hashes of the words: runs of letters and digits in lower case."""
    runs = F.split(F.lower(text), r"[\x00-/:-`{-\x7f]+")
    return F.transform(F.filter(runs, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingles(tokens: Column) -> Column:
    """Hashes of all five-word shingles in order; none for fewer than five words."""
    return _with(tokens, lambda t: F.transform(
        F.when(F.size(t) >= SHINGLE, F.sequence(F.lit(0), F.size(t) - SHINGLE)),
        lambda i: F.xxhash64(*[F.get(t, i + k) for k in range(SHINGLE)])))


def numbered(values: Column) -> Column:
    """The values with the n-th occurrence of one as a value of its own."""
    return _with(values, lambda v: F.transform(v, lambda x, i: F.xxhash64(x, F.size(F.filter(F.slice(v, 1, i), lambda y: y == x)))))


def fingerprint(values: Column) -> Column:
    """The SimHash of hashes, as text of binary digits: each tells which value the hashes mostly have there."""
    mostly = lambda v: F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(HALF - 1)),
        lambda bit: F.when(F.aggregate(v, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int") * 2 - 1) > 0, "1").otherwise("0")), "")
    again = lambda v: F.transform(v, lambda h: F.xxhash64(h))
    return F.concat(_with(values, mostly), _with(again(values), mostly))


def blocks(print_: Column) -> Column:
    """The numbered blocks of a fingerprint."""
    return F.array(*[F.concat(F.lit(f"{k}:"), F.substring(print_, k * BLOCK_BITS + 1, BLOCK_BITS)) for k in range(BLOCKS)])


def distance(a: Column, b: Column) -> Column:
    number = lambda x, start: F.conv(F.substring(x, start, HALF), 2, 10).cast("long")
    return sum((F.bit_count(number(a, start).bitwiseXOR(number(b, start))) for start in (1, HALF + 1)), F.lit(0))


def similarity(a: Column, b: Column) -> Column:
    """The Jaccard similarity of two arrays of numbered values."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def window_starts(places: Column, length: Column, total: Column, least: float) -> Column:
    """Where windows of ``length`` words start that may be similar enough to an item of that length.

    ``places`` are the sorted places of its shingles among the ``total`` shingles of a text.
    """
    full = length - SHINGLE + 1
    # Two of a and b shingles have a similarity of c / (a + b - c) if they share c.
    needed = lambda at: F.ceil((F.least(full, total - at) + full) * (least / (1 + least)) - ROUNDING).cast("int")
    return _with(places, lambda p: F.filter(p, lambda at, i: F.get(p, i + F.greatest(needed(at), F.lit(1)) - 1) < at + full))


def _content(text: Column) -> Column:
    return F.unhex(F.md5(text))


def leaked_texts(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """The distinct texts of ``docs`` (text) that hold an item of ``items`` (item_id, text): (content, item_id, similarity)."""
    items = items.where("text is not null").select("item_id", words(F.col("text")).alias("item_words"))
    items = items.where(F.size("item_words") >= SHINGLE).select(
        "item_id", F.size("item_words").alias("length"), shingles(F.col("item_words")).alias("plain"))
    items = items.withColumn("item_shingles", numbered(F.col("plain")))
    items = stored(items.withColumn("item_print", fingerprint(F.col("item_shingles"))), "leaks")
    known = stored(items.select("length", F.explode("plain").alias("shingle")).distinct(), "leaks")
    items = items.drop("plain")
    lookup = F.broadcast(known) if known.count() <= MOST_BROADCAST else known

    texts = docs.where("text is not null").select(_content(F.col("text")).alias("content"), "text")
    cut = texts.select("content", shingles(words(F.col("text"))).alias("shingles"))
    found = cut.select("content", F.size("shingles").alias("total"), F.posexplode("shingles").alias("at", "shingle")).join(lookup, "shingle")
    places = found.groupBy("content", "length", "total").agg(F.sort_array(F.collect_set("at")).alias("places"))
    starts = stored(places.select("content", "length", F.explode(
        window_starts(F.col("places"), F.col("length"), F.col("total"), least)).alias("start")), "leaks")

    wanted = stored(filter_of(starts.select(F.col("content").alias("digest")).distinct()), "leaks")
    held = mark_possible(texts, "content", wanted, "possible").where("possible")
    held = held.groupBy("content").agg(F.first("text").alias("text")).select("content", words(F.col("text")).alias("words"))
    windows = starts.join(held, "content").select(
        "content", "length", F.slice("words", F.col("start") + 1, F.col("length")).alias("window")).distinct()
    windows = windows.select("content", "length", numbered(shingles(F.col("window"))).alias("shingles"))
    windows = stored(windows.withColumn("print", fingerprint(F.col("shingles"))), "leaks")

    by_block = lambda rows, mark: rows.withColumn("block", F.explode(blocks(F.col(mark))))
    pairs = by_block(windows, "print").join(by_block(items, "item_print"), ["length", "block"])
    near = pairs.where(distance(F.col("print"), F.col("item_print")) < BLOCKS).drop("block").distinct()
    scored = near.select("content", "item_id", similarity(F.col("shingles"), F.col("item_shingles")).alias("similarity"))
    return scored.where(F.col("similarity") >= least).groupBy("content", "item_id").agg(F.max("similarity").alias("similarity"))


def benchmark_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, item_id, similarity) for each row of ``docs`` and each item of ``items`` (item_id, text) that it holds.

    A text holds an item if a window of the item's length, or less at the end of the text, has a similarity of at least
    ``least``. Null texts hold nothing.
    Items of fewer than five words are too short to tell from ordinary phrases and are not looked for. Repeated rows give
    repeated results. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    leaked = stored(leaked_texts(texts.select("text"), items, least), "leaks")
    wanted = stored(filter_of(leaked.select(F.col("content").alias("digest")).distinct()), "leaks")
    rows = mark_possible(texts.select("id", _content(F.col("text")).alias("content")), "content", wanted, "possible")
    return rows.where("possible").join(leaked, "content").select(F.col("id").alias(id_col), "item_id", "similarity")


def drop_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold an item of ``items``, all columns unchanged."""
    leaked = stored(leaked_texts(docs.select(F.col(text_col).alias("text")), items, least).select("content"), "leaks")
    return without(docs, F.coalesce(_content(F.col(text_col)), F.lit(b"")), leaked)

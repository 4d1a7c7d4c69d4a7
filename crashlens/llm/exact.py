"""Exact deduplication with two passes over a Bloom filter.

The first pass hashes every text into a fixed number of bits and finds the bits that two or more rows share. The
second pass tests every row against them. A row with an unshared bit has no copy and passes straight through; only
the others are grouped by their digest. The filter never grows, so it can always be broadcast: a fuller one lets more
rows through to the grouping and changes no result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import free_name, stored

FILTER_BITS = 1 << 26  # 8 MB, the most that is broadcast
HASHES = 2


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _slot(digest: str, k: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(F.col(digest), F.lit(k)), F.lit(bits))


def filter_of(digests: DataFrame, bits: int = FILTER_BITS, times: int = 1) -> DataFrame:
    """The Bloom bits that at least ``times`` rows of the column ``digest`` set, as bitmaps (slice, bitmap)."""
    slots = digests.select(F.explode(F.array(*[_slot("digest", k, bits) for k in range(HASHES)])).alias("slot"))
    often = slots.groupBy("slot").count().where(F.col("count") >= times)
    return often.groupBy(F.bitmap_bucket_number("slot").alias("slice")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap"))


def mark_possible(rows: DataFrame, digest: str, known: DataFrame, flag: str, bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` with the boolean ``flag``: false only where ``digest`` is surely not in the filter ``known``."""
    hit = F.lit(True)
    added = []
    for k in range(HASHES):
        key, bitmap = free_name(rows, f"slice_{k}"), free_name(rows, f"bitmap_{k}")
        slot = _slot(digest, k, bits)
        rows = rows.join(F.broadcast(known.toDF(key, bitmap)), F.bitmap_bucket_number(slot) == F.col(key), "left")
        place = F.bitmap_bit_position(slot)
        byte = F.conv(F.hex(F.substring(F.col(bitmap), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        hit = hit & F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
        added += [key, bitmap]
    return rows.withColumn(flag, hit).drop(*added)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = FILTER_BITS) -> DataFrame:
    """One row per row of ``docs``: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when identical after lower-casing A-Z. The row with the largest id stays. Null texts count as
    empty. Null ids lose to any other id. Of rows equal in id and text, one stays. Other columns are ignored.
    """
    digests = stored(
        docs.select(F.col(id_col).alias("id"), F.sha2(normalised(F.col(text_col)), 256).alias("digest")), "exact-copies")
    rows = mark_possible(digests, "digest", filter_of(digests, bits, 2), "possible", bits)
    alone = rows.where(~F.col("possible")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    # Counting equal (id, digest) rows first tells repeated rows apart without numbering a whole group in one task.
    held = rows.where("possible").groupBy("digest", "id").agg(F.count(F.lit(1)).alias("n"))
    groups = held.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
    grouped = held.join(groups, "digest").withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select(
        "id", "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("turn") == 1)).alias("kept"),
        "digest")
    return alone.unionByName(grouped).withColumnsRenamed({"id": id_col, "digest": "text_sha256"})


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one that :func:`exact_copies` keeps, all columns unchanged.

    Only rows that may have a copy are shuffled.
    """
    digest, possible = free_name(docs, "digest"), free_name(docs, "possible")
    keyed = docs.withColumn(digest, F.sha2(normalised(F.col(text_col)), 256))
    shared = stored(filter_of(keyed.select(F.col(digest).alias("digest")), bits, 2), "exact-copies")
    rows = mark_possible(keyed, digest, shared, possible, bits)
    held = rows.where(F.col(possible))
    best = held.groupBy(F.col(digest).alias("best_digest")).agg(F.max(id_col).alias("best_id"))
    kept = held.join(
        best, (held[digest] == best["best_digest"]) & held[id_col].eqNullSafe(best["best_id"]), "left_semi")
    return rows.where(~F.col(possible)).unionByName(kept.dropDuplicates([digest])).select(*docs.columns)


def without(docs: DataFrame, key: Column, dropped: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in the one column of ``dropped``; only rows that may be are shuffled."""
    name, possible = free_name(docs, "key"), free_name(docs, "possible")
    dropped = dropped.toDF("digest").distinct()
    rows = mark_possible(docs.withColumn(name, key), name, stored(filter_of(dropped, bits), "dropped"), possible, bits)
    checked = rows.where(F.col(possible)).join(dropped, rows[name] == dropped["digest"], "left_anti")
    return rows.where(~F.col(possible)).unionByName(checked).select(*docs.columns)

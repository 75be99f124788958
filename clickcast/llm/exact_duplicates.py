"""Exact de-duplication through an extendible-hash index on shared files.

Every text is normalised (white space removed) and reduced to its SHA-256 digest; the digest's
64-bit hash is its key. A directory maps key prefixes to buckets. It doubles while a bucket holds
more distinct texts than its capacity, and only overfull buckets split. The index, one entry for
each distinct text, is written in key ranges; entries whose keys collide are chained in one bucket
and told apart by comparing all bytes of their digests. Documents then look their entry up: the
directory leads from the slot of their key to a bucket, and the bucket holds the entry.

Copies are combined inside map tasks before anything is exchanged, so a text that fills a third of
the table costs one row per task; on the way back its entry goes to all tasks instead of its rows to
one. Only DataFrame operations are used.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Distinct texts in a bucket before it splits.
BUCKET_CAPACITY = 500_000
#: A text with this share of all rows is frequent, so there are at most as many frequent texts as its inverse.
FREQUENT_SHARE = 1e-4
#: The directory never doubles beyond 2 to this power slots.
MAX_DEPTH = 20


def without_white_space(text: Column) -> Column:
    """``text`` without any ASCII white space; null gives the empty text."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def slot_of(key: str, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def bucket_directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[DataFrame, int]:
    """The directory over distinct 64-bit ``keys`` and its depth.

    It has one row for each key prefix of ``depth`` bits in use (``slot``) and the slot's
    ``bucket``. Buckets that need no split serve several slots.
    """
    least = min(MAX_DEPTH, max(0, ceil(log2(max(1, keys.count()) / capacity))))
    depth = least
    while True:
        slots = keys.groupBy(slot_of("key", depth).alias("slot")).count()
        if depth == MAX_DEPTH or (slots.agg(F.max("count")).first()[0] or 0) <= capacity:
            break
        depth += 1
    # a bucket is named by the first of its slots, in MAX_DEPTH bits
    bucket = F.shiftleft("slot", MAX_DEPTH - depth)
    for bits in range(depth - 1, least - 1, -1):
        prefix = F.shiftright("slot", depth - bits)
        together = F.sum("count").over(Window.partitionBy(prefix))
        bucket = F.when(together <= capacity, F.shiftleft(prefix, MAX_DEPTH - bits)).otherwise(bucket)
    return slots.select("slot", bucket.alias("bucket")), depth


def look_up(routed: DataFrame, index: DataFrame) -> DataFrame:
    """Each row of ``routed`` (``bucket, key, digest``) with its entry in the ``index``."""
    entry, total = ["bucket", "key", "digest"], index.agg(F.sum("group_size")).first()[0] or 0
    frequent = F.col("group_size") >= FREQUENT_SHARE * total
    at_hand = F.broadcast(index.where(frequent))
    others = routed.join(at_hand.select(*entry), entry, "left_anti")
    return routed.join(at_hand, entry).unionByName(others.join(index.where(~frequent), entry))


def _grouped_rows(docs: DataFrame, capacity: int) -> DataFrame:
    """The result of :func:`exact_duplicates`, with the number of each input row as ``row``."""
    digest = F.unhex(F.sha2(without_white_space(F.col("text")), 256))
    entries = stored(docs.select(
        F.col("doc_id").cast("long"), F.char_length(F.coalesce("text", F.lit(""))).alias("chars"),
        digest.alias("digest"), F.monotonically_increasing_id().alias("row"),
    ).withColumn("key", F.xxhash64("digest")), "text-entries")

    directory, depth = bucket_directory(entries.select("key").distinct(), capacity)
    routed = entries.withColumn("slot", slot_of("key", depth)).join(directory, "slot").drop("slot")

    best = F.max(F.struct("chars", (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row")))
    index = routed.groupBy("bucket", "key", "digest").agg(F.count("*").alias("group_size"), best.alias("best"))
    index = stored(index.select(
        "key", "digest", "group_size", (-F.col("best.id")).alias("keep_id"), (-F.col("best.row")).alias("keep_row"), "bucket",
    ).repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "text-index")
    return look_up(routed, index).select(
        "row", "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Each row of ``docs`` with its group of equal texts: the row's columns ``doc_id`` and ``text``
    are read, and ``doc_id, keep_id, group_size, kept, text_sha256`` returned, one row per input row.

    Of equal texts the one with the most code points stays, then the smallest ``doc_id`` (null
    last); of rows that repeat both, one stays. Null texts count as empty, and empty texts are equal.
    """
    return _grouped_rows(docs, capacity).drop("row")


def without_exact_duplicates(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`exact_duplicates` keeps.

    ``docs`` is read twice and must give its rows in the same order, as a written table does.
    """
    dropped = _grouped_rows(docs, capacity).where("not kept").select("row")
    rows = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    return rows.join(dropped, "row", "left_anti").select("document.*")

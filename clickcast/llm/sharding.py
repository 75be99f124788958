"""Sharding by histogram sort: exact byte counts below probe keys find the shard boundaries.

Rows are ordered by a 64-bit key. For each boundary an interval of keys is known that holds it;
every round counts, in one distributed aggregation, the bytes between probes spread over all open
intervals, and keeps the part that holds the boundary. When all boundaries are close enough to
their targets, rows go to their shards in one exchange. Only DataFrame operations are used.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.llm.tables import stored

PROBES = 31
#: Rows of a shard that one task numbers.
NUMBERED_TOGETHER = 200_000


def text_order_key(text: Column, *ids: Column) -> Column:
    """A sort key that puts equal texts next to each other and still orders the rows among them:
    40 bits of the text's hash, then 24 bits of the hash of ``ids``."""
    low = (1 << 24) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(*ids).bitwiseAND(F.lit(low)))


def byte_splitters(rows: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """Keys at which shards 1, 2, ... begin, so that each holds an equal part of the sum of ``size``.

    A boundary misses its target by at most ``tolerance`` of a shard, or by half a row's size where
    single rows are larger than that. ``rows`` needs the columns ``key`` and ``size``.
    """
    low, high, total = rows.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    if not total:
        return []
    targets = [total * j / shards for j in range(1, shards)]
    near = total / shards * tolerance
    # per boundary: the open interval, the bytes below either end
    spans = [(low, high + 1, 0, total)] * len(targets)
    best = [min((abs(t), low), (abs(total - t), min(high + 1, (1 << 63) - 1))) for t in targets]
    while True:
        probes = sorted({
            a + (b - a) * k // (PROBES + 1)
            for (a, b, _, _), (miss, _) in zip(spans, best) if miss > near and b - a > 1
            for k in range(1, PROBES + 1)} - {a for a, _, _, _ in spans})
        if not probes:
            return [key for _, key in best]
        cell = F.size(F.filter(F.array(*map(F.lit, probes)), lambda p: p <= F.col("key")))
        cells = {r["cell"]: r for r in rows.groupBy(cell.alias("cell")).agg(
            F.sum("size").alias("size"), F.min("key").alias("least"), F.max("key").alias("most")).collect()}
        below, counted = 0, []
        for k, probe in enumerate(probes):
            below += cells[k]["size"] if k in cells else 0
            counted.append((probe, below))
        for j, target in enumerate(targets):
            a, b, under_a, under_b = spans[j]
            for probe, under in counted:
                if a < probe < b:
                    best[j] = min(best[j], (abs(under - target), probe))
                    if under <= target and probe > a:
                        a, under_a = probe, under
                    elif under > target and probe < b:
                        b, under_b = probe, under
            inside = [r for r in cells.values() if r["least"] >= a and r["most"] < b]
            if len(inside) == 1 and inside[0]["least"] == inside[0]["most"]:
                b = a + 1  # one key is left between the probes: nothing to refine
            spans[j] = (a, b, under_a, under_b)


def shard_by_bytes(rows: DataFrame, shards: int, tolerance: float = 0.001) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``, equal sums of ``size``) and ``slot`` (gapless from 0 in a
    shard) to ``rows``, which need a 64-bit ``key`` and a ``size``; all their other columns are kept,
    whatever their names, but for earlier ones called ``shard`` or ``slot``.

    Rows of equal ``key`` share a shard. An empty table gives no rows.
    """
    rows = stored(rows.drop("shard", "slot"), "rows-to-shard")
    splitters = byte_splitters(rows, shards, tolerance)
    shard = sum((F.col("key") >= F.lit(s)).cast("int") for s in splitters) if splitters else F.lit(0)
    parts = max(1, ceil(rows.count() / shards / NUMBERED_TOGETHER))
    placed = rows.select(F.struct("*").alias("row"), "key", shard.alias("shard"), F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key")) - 1
    return (placed.withColumn("place", place).join(F.broadcast(bases), ["shard", "part"])
            .select("row.*", "shard", (F.col("base") + F.col("place")).alias("slot")))

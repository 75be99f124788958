"""Collapse logged-twice and re-delivered requests to their first arrival.

One aggregation per request id keeps the row with the earliest ``received_at``
(ties broken by the remaining columns, so the choice is deterministic). It is
a partial aggregation: copies are combined inside each task before the
shuffle, and no sort or window is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrivals(df: DataFrame, key: str = "impression_id", arrival: str = "received_at") -> DataFrame:
    """One row per ``key``: the copy with the earliest ``arrival``, all columns kept in order."""
    others = [c for c in df.columns if c not in (key, arrival)]
    # A minimum over structs compares field by field: arrival first, then the rest.
    packed = F.struct(F.col(f"`{arrival}`").alias(arrival), *[F.col(f"`{c}`").alias(c) for c in others])
    best = df.groupBy(key).agg(F.min(packed).alias("_first"))
    return best.select(key, "_first.*").select(*[F.col(f"`{c}`") for c in df.columns])


def latest_versions(df: DataFrame, key: str = "impression_id", arrival: str = "received_at") -> DataFrame:
    """One row per ``key``: the copy with the latest ``arrival`` (ties broken by the other columns)."""
    others = [c for c in df.columns if c not in (key, arrival)]
    packed = F.struct(F.col(f"`{arrival}`").alias(arrival), *[F.col(f"`{c}`").alias(c) for c in others])
    best = df.groupBy(key).agg(F.max(packed).alias("_last"))
    return best.select(key, "_last.*").select(*[F.col(f"`{c}`") for c in df.columns])

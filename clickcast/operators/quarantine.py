"""Separate usable training requests from those whose fields cleaning cannot use.

A row's reasons are: 'label' when the label is null, 'size' when a size is
given but gives no 'WxH' token, 'timestamp' when the event time is unusable.
The two sides together hold every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions import rules


def with_reasons(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``reasons``: the distinct reasons, in alphabetical order (empty when usable)."""
    checks = [
        ("label", F.col("label").isNull()),
        ("size", F.col("size").isNotNull() & (rules.size_token(F.col("size")) == F.lit(rules.UNKNOWN))),
        ("timestamp", rules.hour_of_day(F.col("timestamp"), zone).isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in sorted(checks)]), lambda x: x.isNotNull())
    return df.withColumn("reasons", reasons)


def split_quarantine(df: DataFrame, zone: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with their reasons)."""
    tagged = with_reasons(df, zone)
    usable = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.where(F.size("reasons") > 0)
    return usable, quarantined

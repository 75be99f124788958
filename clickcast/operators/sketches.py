"""Approximate counting with mergeable sketches.

* Distinct devices per publisher: an HLL sketch per group (``hll_sketch_agg``),
  merged across tasks by Spark's partial aggregation. It is exact while a
  group is small (the sketch holds the hashed values themselves) and keeps a
  relative standard error of about 0.8 % at ``lg_k=14``.
* Frequent devices: Spark's own frequent-items sketch (``approx_top_k``). It
  tracks a bounded number of items and is off by at most a few rows in as many
  as it tracks, so with the defaults by less than 0.01 % of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRACKED_ITEMS = 100_000


def approx_distinct_by(df: DataFrame, group: str, value: str, lg_k: int = 14) -> DataFrame:
    """Per ``group`` (null is a group): exact row count and approximate distinct non-null ``value``s.

    The sketch skips empty text, so values enter it with a mark in front.
    """
    return df.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), value), lg_k)).cast("bigint").alias("users"),
    ).select(F.col(group), "rows", "users")


def frequent_values(df: DataFrame, column: str, min_share: float = 0.001, max_share: float = 0.0005,
                    tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Values of ``column`` holding at least about ``min_share`` of all rows, with estimated counts.

    Every value with at least ``min_share`` of the rows is reported and none
    with less than ``max_share``. Null values are ignored, but count in the
    total. One pass, with a sketch per task.
    """
    share = (min_share + max_share) / 2
    most = int(1 / share) + 1  # so many values can hold that share at most
    sketch = F.expr(f"approx_top_k(`{column}`, {most}, {max(tracked, most)}) FILTER (WHERE `{column}` IS NOT NULL)")
    found = df.agg(F.count(F.lit(1)).alias("_total"), sketch.alias("_items"))
    items = found.select("_total", F.explode("_items").alias("_item"))
    return items.select(F.col("_item.item").alias(column), F.col("_item.count").alias("rows"), "_total").where(
        F.col("rows") >= F.col("_total") * share).drop("_total")

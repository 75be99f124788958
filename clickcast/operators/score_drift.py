"""How far the click probabilities of new requests have moved from those the model was checked on.

Each day's probabilities are kept as a quantile sketch of a few kilobytes. Sketches merge, so any span of
days is compared without reading its requests again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Size of a sketch; shares read from it are off by about 0.2 %.
SKETCH_SIZE = 1600
#: Where two distributions are compared: the percentiles of the reference.
PERCENTILES = [p / 100 for p in range(1, 100)]


def daily_sketches(scored: DataFrame, day: Column) -> DataFrame:
    """``day, rows, sketch`` of the ``probability`` of each day's rows; rows without a day are a group of their own."""
    return scored.where(F.col("probability").isNotNull()).groupBy(day.alias("day")).agg(
        F.count("*").alias("rows"), F.kll_sketch_agg_double("probability", SKETCH_SIZE).alias("sketch"))


def _quantile(sketch: str, share: float) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit(share))


def _shift(sketch: str, reference: Column, points: list[float]) -> Column:
    """The largest difference between the shares of rows at or below ``points``, here and in the ``reference`` sketch."""
    shares = lambda of: F.kll_sketch_get_rank_double(of, F.array(*[F.lit(x) for x in points]))
    return F.array_max(F.zip_with(shares(sketch), shares(reference), lambda a, b: F.abs(a - b)))


def probability_shift(sketches: DataFrame, reference: DataFrame, days: int = 7) -> DataFrame:
    """``day, rows, low, median, high, shift, shift_<days>d``: each day's probabilities beside those of ``reference``.

    ``low`` and ``high`` are the 10th and 90th percentile. ``shift`` is the largest difference between the two
    cumulative distributions, from 0 (alike) to 1 (apart); ``shift_<days>d`` is that of the days up to this
    one together, null for rows without a day. Both are null if ``reference`` (``probability``) has no rows.
    """
    n, found = reference.agg(F.count("probability"), F.kll_sketch_agg_double("probability", SKETCH_SIZE)).first()
    known = F.lit(bytes(found or b""))  # a few kilobytes
    points = reference.sparkSession.range(1).select(
        F.kll_sketch_get_quantile_double(known, F.array(*map(F.lit, PERCENTILES)))).first()[0] if n else []
    shift = lambda column: _shift(column, known, points) if n else F.lit(None).cast("double")
    number = F.datediff("day", F.lit("1970-01-01"))
    # one small row a day
    recent = F.collect_list("sketch").over(Window.orderBy(number).rangeBetween(1 - days, 0))
    merged = F.aggregate(F.slice(recent, 2, days), recent[0], F.kll_sketch_merge_double)
    return sketches.withColumn("_recent", F.when(F.col("day").isNotNull(), merged)).select(
        "day", "rows", _quantile("sketch", 0.1).alias("low"), _quantile("sketch", 0.5).alias("median"),
        _quantile("sketch", 0.9).alias("high"), shift("sketch").alias("shift"), shift("_recent").alias(f"shift_{days}d"))

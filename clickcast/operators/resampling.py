"""How far chance alone could have moved a click rate: intervals by resampling devices.

Requests of one device resemble each other, so devices are drawn, not requests. They are dealt into a fixed
number of blocks, and a resample takes each block as often as a Poisson draw with mean 1 says. The log is
read once and reduced to one row per group and block; the work of resampling does not grow with it.
"""

from __future__ import annotations

from math import exp, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators.split import split_bucket
from clickcast.session import checkpoint_root

BLOCKS, RESAMPLES = 1000, 200
#: A draw is the number of these shares (chance of 0, of at most 1, ...) that a uniform number reaches.
POISSON_SHARES = [sum(exp(-1) / factorial(j) for j in range(k + 1)) for k in range(8)]


def device_block(user: Column, request: Column, blocks: int = BLOCKS) -> Column:
    """The block of a request's device; a request without a user counts as a device of its own."""
    return split_bucket(F.coalesce(F.concat(F.lit("u"), user), F.concat(F.lit("r"), request.cast("string"))), buckets=blocks)


def block_draws(spark: SparkSession, blocks: int = BLOCKS, resamples: int = RESAMPLES) -> DataFrame:
    """``block, draws``: how often each resample takes the block, the same on every run."""
    chance = lambda i: split_bucket(F.concat_ws(":", F.col("id"), i), buckets=1_000_000) / 1_000_000
    draw = lambda u: sum((F.when(u >= share, 1).otherwise(0) for share in POISSON_SHARES), F.lit(0))
    return spark.range(blocks).select(
        F.col("id").alias("block"),
        F.transform(F.transform(F.sequence(F.lit(1), F.lit(resamples)), chance), draw).alias("draws"))


def ctr_intervals(log: DataFrame, group: str, least_clicks: int = 5, percent: float = 95.0) -> DataFrame:
    """``group, labelled, clicks, ctr, low, high``: the click rate of each value of ``group`` and its interval.

    Over the rows of ``log`` with a label; null is a value like others. Groups with fewer than ``least_clicks``
    clicks have no interval: resampling cannot tell how rare a click is that hardly occurred.
    """
    checkpoint_root(log.sparkSession)
    cells = log.where(F.col("label").isNotNull()).groupBy(
        F.col(f"`{group}`").alias("_group"), device_block(F.col("user"), F.col("impression_id")).alias("block")
    ).agg(F.count("*").alias("n"), F.count_if("label").alias("c")).checkpoint()
    totals = cells.groupBy("_group").agg(F.sum("n").alias("labelled"), F.sum("c").alias("clicks"))
    enough = totals.where(F.col("clicks") >= least_clicks).select(F.col("_group").alias("_enough"))
    drawn = cells.join(enough, F.col("_group").eqNullSafe(F.col("_enough")), "left_semi").join(
        F.broadcast(block_draws(log.sparkSession)), "block").select("_group", "n", "c", F.posexplode("draws").alias("resample", "times"))
    rates = drawn.where("times > 0").groupBy("_group", "resample").agg(
        (F.sum(F.col("c") * F.col("times")) / F.sum(F.col("n") * F.col("times"))).alias("rate"))
    tail = (100 - percent) / 200
    bounds = rates.groupBy(F.col("_group").alias("_of")).agg(
        F.percentile("rate", F.lit(tail)).alias("low"), F.percentile("rate", F.lit(1 - tail)).alias("high"))
    return totals.join(bounds, F.col("_group").eqNullSafe(F.col("_of")), "left").select(
        F.col("_group").alias(group), "labelled", "clicks", (F.col("clicks") / F.col("labelled")).alias("ctr"), "low", "high")

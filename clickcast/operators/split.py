"""Repeatable hold-out split on a request id.

The side of a row depends only on its id: the first eight hexadecimal digits
of MD5('<seed>:<id>'), read as an unsigned number, modulo 100, below the train
percentage. All copies of an id fall on the same side and the split is the
same on every run, partitioning and order notwithstanding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, VALIDATION = "train", "validation"


def split_bucket(key: Column | str, seed: int = 42, buckets: int = 100) -> Column:
    """The bucket (0 to 99 by default) of a key: MD5 of '<seed>:<key>', first 8 hex digits, mod ``buckets``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def holdout_side(key: Column | str, train_percent: int = 80, seed: int = 42) -> Column:
    """'train' when the key's bucket is below ``train_percent``, else 'validation'."""
    return F.when(split_bucket(key, seed) < F.lit(train_percent), F.lit(TRAIN)).otherwise(F.lit(VALIDATION))


def with_holdout_side(df: DataFrame, key: str = "impression_id", train_percent: int = 80,
                      seed: int = 42, out: str = "side") -> DataFrame:
    return df.withColumn(out, holdout_side(key, train_percent, seed))

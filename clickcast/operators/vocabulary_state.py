"""Vocabularies that are kept up to date day by day, without reading old days again.

The state is the row count of every feature value over all days counted so far, saved as versions under a
path::

    version=<number>-<run>/counts   parquet (feature, value, n), all days together
    version=<number>-<run>/days     parquet (day), the days counted; written last

A new version merges the counts of the new days into those of the version before. Ranking the counts gives
the same vocabulary as fitting it on the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions import rules
from clickcast.operators.cleaning import DEFAULT_OPTIONS, CleaningOptions
from clickcast.operators.vocabulary import feature_value_pairs, rank_values, value_counts
from clickcast.session import new_version, versions
from clickcast.sources.schema import FEATURE_FIELDS

COUNTS_SCHEMA, DAYS_SCHEMA = "feature string, value string, n bigint", "day date"


def counted_values(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The latest complete state under ``path``: the counts and the days that they cover."""
    saved = versions(spark, path, "days/_SUCCESS")
    if not saved:
        return spark.createDataFrame([], COUNTS_SCHEMA), spark.createDataFrame([], DAYS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{saved[-1]}/counts"), spark.read.schema(DAYS_SCHEMA).parquet(f"{saved[-1]}/days")


def update_vocabulary(log: DataFrame, path: str, features=FEATURE_FIELDS, options: CleaningOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Count the days of ``log`` that the state under ``path`` lacks, and return the vocabulary of all days.

    Days are UTC days of ``received_at`` and count once: hand in whole days. Rows without an arrival time
    form a day of their own. The result is that of ``fit_vocabulary``: ``feature, value, n, idx``. A run
    that stops early leaves the state before it; running again counts nothing twice.
    """
    spark = log.sparkSession
    counts, days = counted_values(spark, path)
    log = log.withColumn("_day", rules.event_day(F.unix_seconds("received_at")))
    known = [r.day for r in days.collect()]
    new = [r["_day"] for r in log.select("_day").distinct().collect() if r["_day"] not in known]
    if new:
        dated = F.col("_day").isin([day for day in new if day is not None])
        fresh = log.where(F.coalesce(dated, F.lit(None in new)))
        merged = counts.union(value_counts(feature_value_pairs(fresh, features, options)))
        target = new_version(spark, path)
        merged.groupBy("feature", "value").agg(F.sum("n").alias("n")).write.parquet(f"{target}/counts")
        spark.createDataFrame([(day,) for day in (*known, *new)], DAYS_SCHEMA).write.parquet(f"{target}/days")
        counts, _ = counted_values(spark, path)
    return rank_values(counts)

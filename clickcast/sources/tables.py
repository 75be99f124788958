"""Reading the request tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AD_REQUESTS = "ad_requests"
SCORE_REQUESTS = "score_requests"
REQUEST_LINES = "request_lines"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


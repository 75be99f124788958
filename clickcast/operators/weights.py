"""Class balance: the share of negatives and per-row class weights.

With r = negatives / rows, positives weigh r and negatives 1 - r, so both
classes carry the same total weight and no row is resampled. The ratio is one
global aggregate (partial counts per partition, one tiny final merge) that the
rows read as a scalar subquery, so weighting adds no shuffle and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: negatives, positives, null_labels, rows and ratio = negatives / rows.

    ``label`` may be boolean or the numeric 1.0 / 0.0 label. Null labels count
    in the denominator; no rows give a null ratio.
    """
    y = F.col(f"`{label}`").cast("double")
    return df.agg(
        F.count_if(y == 0.0).cast("bigint").alias("negatives"),
        F.count_if(y == 1.0).cast("bigint").alias("positives"),
        F.count_if(y.isNull()).cast("bigint").alias("null_labels"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    ).withColumn("ratio", F.try_divide(F.col("negatives").cast("double"), F.col("rows")))


def with_class_weights(df: DataFrame, label: str = "label", out: str = "weight",
                       ratio: float | None = None) -> DataFrame:
    """Add ``out``: r for positive rows, 1 - r for negatives, null for null labels.

    ``ratio`` may be given when the counts are already known; otherwise it is
    computed from ``df`` itself.
    """
    ratio = class_counts(df, label).select("ratio").scalar() if ratio is None else F.lit(float(ratio))
    y = F.col(f"`{label}`").cast("double")
    weight = (
        F.when(y.isNull(), F.lit(None).cast("double"))
        .when(y == 1.0, ratio)
        .otherwise(F.lit(1.0) - ratio)
    )
    return df.withColumn(out, weight)

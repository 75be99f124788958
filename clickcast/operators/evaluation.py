"""Quality measures: ROC AUC, confusion counts and the per-class report.

The exact AUC aggregates rows into one (positives, negatives) pair per distinct
score, then walks the scores in order: AUC = sum over scores of
p * (negatives below + n / 2) / (P * N), a tie counting one half. Rows are
combined map-side into that per-score table first; the table is then walked
in score order by range partitions, so even model scores that are distinct
on every row are never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcast.operators.cleaning import DEFAULT_OPTIONS, CleaningOptions, cleaned_feature
from clickcast.operators.vocabulary import number_within
from clickcast.session import checkpoint_root
from clickcast.sources.schema import FEATURE_FIELDS


def score_counts(df: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Per group and distinct score: positives ``p`` and negatives ``n`` (null labels ignored)."""
    y = F.col(label).cast("double")
    return df.where(y.isNotNull()).groupBy(group, score).agg(
        F.count_if(y == 1.0).cast("double").alias("p"),
        F.count_if(y == 0.0).cast("double").alias("n"),
    )


def sum_before(df: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``group`` that come earlier by ``order``."""
    return sums_before(df, group, order, {out: value})


def sums_before(df: DataFrame, group: str, order: str, values: dict[str, str]) -> DataFrame:
    """Add each ``out: value``, the sum of ``value`` over rows of the same ``group`` that come earlier by ``order``.

    ``order`` must be unique within a group, but for rows whose values are all
    0. The rows are range-partitioned on (group, order) and checkpointed; each
    partition takes running sums of its own rows. Only the first group of a
    partition can have begun in an earlier one, so the sums carried over are at
    most one row a partition. No group is gathered into one task, however many
    distinct values it has.
    """
    checkpoint_root(df.sparkSession)
    parted = (
        df.repartitionByRange(F.col(group), F.col(order))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    carried = {out: f"_{out}_carried" for out in values}
    totals = parted.groupBy("_part", group).agg(*[F.sum(value).alias(carried[out]) for out, value in values.items()])
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(
        totals.withColumns({c: F.sum(c).over(earlier) for c in carried.values()})
        .where(" or ".join(f"{c} != 0" for c in carried.values()))
    )
    inside = Window.partitionBy("_part", group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parted.withColumns({out: F.coalesce(F.sum(value).over(inside), F.lit(0.0)) for out, value in values.items()})
        .join(offsets, ["_part", group], "left")
        .withColumns({out: F.coalesce(c, F.lit(0.0)) + F.col(out) for out, c in carried.items()})
        .drop("_part", *carried.values())
    )


def auc_from_counts(counts: DataFrame, group: str, score: str) -> DataFrame:
    """Exact ROC AUC per group from per-score counts; null when a class is absent."""
    walked = sum_before(counts, group, score, "n", "n_below")
    return walked.groupBy(group).agg(
        F.sum(F.col("p") * (F.col("n_below") + F.col("n") / 2.0)).alias("_area"),
        F.sum("p").alias("_p"),
        F.sum("n").alias("_n"),
    ).select(
        group,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_area") / (F.col("_p") * F.col("_n"))).alias("auc"),
    )


def probability_auc(scored: DataFrame, group: str) -> DataFrame:
    """Exact, unweighted ROC AUC per ``group`` of ``probability`` against ``label``; null when a class is absent.

    Rows without a probability or a label do not count.
    """
    counts = score_counts(scored.where(F.col("probability").isNotNull()), group, "probability", "label")
    return auc_from_counts(counts, group, "probability")


def feature_rate_scores(df: DataFrame, features=FEATURE_FIELDS,
                        options: CleaningOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Per feature and distinct score: positives and negatives, where each row scores
    the click share of its cleaned value (null values form one group).

    Rows with null label are left out. The table has one row per feature and
    distinct value, so it is small next to the requests.
    """
    labelled = df.where(F.col("label").isNotNull())
    wide = labelled.select(
        *[cleaned_feature(f, options).alias(f) for f in features], F.col("label").cast("double").alias("_y")
    ).unpivot(["_y"], list(features), "feature", "value")
    per_value = wide.groupBy("feature", "value").agg(
        F.count_if(F.col("_y") == 1.0).cast("double").alias("p"),
        F.count_if(F.col("_y") == 0.0).cast("double").alias("n"),
    ).withColumn("score", F.col("p") / (F.col("p") + F.col("n")))
    return per_value.groupBy("feature", "score").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))


def field_auc(df: DataFrame, features=FEATURE_FIELDS, options: CleaningOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Exact, unweighted ROC AUC of each feature's per-value click rate."""
    return auc_from_counts(feature_rate_scores(df, features, options), "feature", "score")


def binned_auc_from_counts(counts: DataFrame, group: str, score: str, bins: int = 1000) -> DataFrame:
    """ROC AUC per group through at most ``bins`` thresholds taken from the score distribution.

    As MLlib's evaluator does by default: distinct scores are walked from high
    to low and, when there are more than ``bins`` of them, runs of
    ``distinct // bins`` consecutive scores are merged into one point; the
    curve through the points from (0, 0) to (1, 1) is integrated by trapezoids.
    """
    # Ranks come from the distributed numbering; after binning a group has at
    # most about ``bins`` points, so the curve itself is small.
    ranked = number_within(counts, group, [F.desc(score)], "_rank")
    distinct = F.broadcast(counts.groupBy(group).agg(F.count(F.lit(1)).alias("_distinct")))
    walked = ranked.join(distinct, group)
    grouping = F.floor(F.col("_distinct") / F.lit(bins))
    walked = walked.withColumn(
        "_bin", F.when(grouping < 2, F.col("_rank")).otherwise(F.floor(F.col("_rank") / grouping))
    )
    binned = walked.groupBy(group, "_bin").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
    curve = Window.partitionBy(group).orderBy("_bin")
    upto = curve.rowsBetween(Window.unboundedPreceding, 0)
    pts = (
        binned.withColumn("tp", F.sum("p").over(upto))
        .withColumn("fp", F.sum("n").over(upto))
    )
    pts = pts.withColumn("tp0", F.coalesce(F.lag("tp").over(curve), F.lit(0.0))).withColumn(
        "fp0", F.coalesce(F.lag("fp").over(curve), F.lit(0.0))
    )
    area = (F.col("fp") - F.col("fp0")) * (F.col("tp") + F.col("tp0")) / 2.0
    return pts.groupBy(group).agg(
        F.sum(area).alias("_area"), F.sum("p").alias("_P"), F.sum("n").alias("_N")
    ).select(
        group,
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_area") / (F.col("_P") * F.col("_N"))).alias("auc"),
    )


def binned_field_auc(df: DataFrame, features=FEATURE_FIELDS, options: CleaningOptions = DEFAULT_OPTIONS,
                     bins: int = 1000) -> DataFrame:
    """ROC AUC of each feature's per-value click rate through at most ``bins`` thresholds."""
    return binned_auc_from_counts(feature_rate_scores(df, features, options), "feature", "score", bins)


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: positives, negatives and tp, fp, tn, fn of (label, prediction) pairs.

    ``label`` may be boolean or 1.0 / 0.0; ``prediction`` is 1.0 / 0.0 or a
    boolean flag. Rows with null label are not counted.
    """
    y = F.col(label).cast("double")
    yhat = F.col(prediction).cast("double")
    return df.agg(
        F.count_if(y == 1.0).cast("bigint").alias("positives"),
        F.count_if(y == 0.0).cast("bigint").alias("negatives"),
        F.count_if((y == 1.0) & (yhat == 1.0)).cast("bigint").alias("tp"),
        F.count_if((y == 0.0) & (yhat == 1.0)).cast("bigint").alias("fp"),
        F.count_if((y == 0.0) & (yhat != 1.0)).cast("bigint").alias("tn"),
        F.count_if((y == 1.0) & (yhat != 1.0)).cast("bigint").alias("fn"),
    )


def quality_report(counts: DataFrame) -> DataFrame:
    """Add accuracy and per-class precision and recall to tp / fp / tn / fn counts.

    A zero denominator gives null rather than an error.
    """
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    return counts.withColumns({
        "accuracy": F.try_divide(tp + tn, tp + fp + tn + fn),
        "precision_true": F.try_divide(tp, tp + fp),
        "precision_false": F.try_divide(tn, tn + fn),
        "recall_true": F.try_divide(tp, tp + fn),
        "recall_false": F.try_divide(tn, tn + fp),
    })

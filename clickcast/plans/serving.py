"""From click probabilities to decisions: probabilities that can be read as click rates, and cut-offs for serving."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators.evaluation import sums_before
from clickcast.operators.split import TRAIN, VALIDATION, holdout_side
from clickcast.plans.model import quick_bundle
from clickcast.sources.tables import AD_REQUESTS, SCORE_REQUESTS, read_table

CUTOFF_SCHEMA = "percent int, cutoff double, requests bigint, clicks bigint, ctr double, click_share double"


def calibrate(scored: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``calibrated`` to ``scored``: its ``probability`` as the click rate seen in ``labelled``.

    Class weights raise a model's probabilities far above click rates. The correction is the function that
    never falls and fits the labels of ``labelled`` (``probability, label``) best by squared error: constant
    over runs of probabilities, a straight line between them, and constant beyond the ends. Rows enter the
    fit combined by probability, and each task reduces its range to runs before the driver joins them.
    Without labelled rows ``calibrated`` is null.
    """
    points = labelled.where(F.col("label").isNotNull()).groupBy("probability").agg(
        F.count("*").cast("double").alias("weight"), F.avg(F.col("label").cast("double")).alias("rate")).persist()
    try:
        if points.isEmpty():
            return scored.withColumn("calibrated", F.lit(None).cast("double"))
        model = IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="weight", predictionCol="calibrated").fit(points)
    finally:
        points.unpersist()
    return model.transform(scored.drop("calibrated"))


def calibrated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Click probability of each scoring request, as the model gives it and corrected on requests it has not seen."""
    log = read_table(spark, folder, AD_REQUESTS).where(F.col("label").isNotNull()).withColumn("_side", holdout_side("impression_id"))
    bundle = quick_bundle(log.where(F.col("_side") == TRAIN))
    held_out = bundle.with_probability(log.where(F.col("_side") == VALIDATION)).select("probability", "label")
    scored = bundle.with_probability(read_table(spark, folder, SCORE_REQUESTS)).select("impression_id", "probability")
    return calibrate(scored, held_out)


def cutoff_table(scored: DataFrame) -> DataFrame:
    """For each percent of requests served, likeliest clicks first: the cut-off, and the clicks that are kept.

    ``scored`` has ``probability`` and ``label``. Ties with the cut-off are served too, so ``requests`` can
    exceed the percentage. Rows are combined by probability and walked in its order by range, never sorted
    in one task. No rows give no percents.
    """
    counts = scored.groupBy("probability").agg(
        F.count("*").cast("double").alias("n"), F.count_if("label").cast("double").alias("c")).withColumns(
        {"_all": F.lit(0), "_order": -F.col("probability")})
    walked = sums_before(counts, "_all", "_order", {"n_before": "n", "c_before": "c"})
    total = walked.agg(F.sum("n").alias("n"), F.sum("c").alias("c")).first()
    if not total.n:
        return scored.sparkSession.createDataFrame([], CUTOFF_SCHEMA)
    upto = F.col("n_before") + F.col("n")
    # the percents whose place, ceil(percent * n / 100), falls among the rows with this probability
    first, last = (F.floor(100 * place / F.lit(total.n)).cast("int") for place in (F.col("n_before"), upto))
    served = walked.withColumns({"first": first + 1, "last": last}).where("first <= last").withColumn(
        "percent", F.explode(F.sequence("first", "last")))
    clicks = F.col("c_before") + F.col("c")
    return served.select("percent", F.col("probability").alias("cutoff"), upto.cast("bigint").alias("requests"), clicks.cast("bigint").alias("clicks"),
                         (clicks / upto).alias("ctr"), F.try_divide(clicks, F.lit(total.c)).alias("click_share"))


def choose_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The clicks kept by serving only the likeliest percents of the scoring requests with a known outcome."""
    bundle = quick_bundle(read_table(spark, folder, AD_REQUESTS))
    known = read_table(spark, folder, SCORE_REQUESTS).where(F.col("label").isNotNull())
    return cutoff_table(bundle.with_probability(known))

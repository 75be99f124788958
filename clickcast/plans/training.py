"""Training jobs: single fits, the closed-form single-field fit, tuning, the full
training job with its saved bundle, and quality on held-out or labelled data.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions import rules
from clickcast.operators.encoding import Encoder
from clickcast.operators.evaluation import auc_from_counts, confusion_counts, quality_report, score_counts
from clickcast.operators.split import TRAIN, VALIDATION, holdout_side
from clickcast.operators.weights import with_class_weights
from clickcast.plans.model import (
    LABEL_VALUE, WEIGHT, ClickBundle, fit_bundle, is_complete, l1_penalty, logistic_regression,
    quick_bundle, training_set, tuning_table,
)
from clickcast.plans.tuning import FULL_GRID, tune_holdout, tune_random_split
from clickcast.session import checkpoint_root, work_folder
from clickcast.sources.schema import REQUEST_FIELDS, require_columns
from clickcast.sources.tables import AD_REQUESTS, SCORE_REQUESTS, read_table

TUNE_GRID = {"regParam": [0.01, 0.2], "elasticNetParam": [0.0, 0.5]}


def _ads(spark, folder):
    return read_table(spark, folder, AD_REQUESTS)


def _labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("label").isNotNull())


# Single fits ---------------------------------------------------------------------

def coefficient_table(bundle: ClickBundle) -> DataFrame:
    """One row per vector position (slot, feature, value, coefficient) plus the intercept (slot -1).

    The extra slot of each feature has a null value.
    """
    encoder = bundle.encoder
    offsets = F.broadcast(encoder.layout_frame().select("feature", "offset"))
    values = bundle.coefficients.join(offsets, "feature").select(
        (F.col("offset") + F.col("idx")).alias("slot"), "feature", "value", "coefficient")
    others = [(int(r["offset"] + r["k"]), r["feature"], None, bundle.extra[r["feature"]]) for r in encoder.layout]
    others.append((-1, "intercept", None, bundle.intercept))
    return values.unionByName(encoder.vocabulary.sparkSession.createDataFrame(
        others, "slot int, feature string, value string, coefficient double"))


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """One weighted elastic-net fit with the default settings, reported per feature value.

    Vocabularies and class ratio come from all rows, so that slots are those
    of the encoding jobs.
    """
    train = training_set(_ads(spark, folder), learn_from_unlabelled=True, l1=l1_penalty())
    try:
        bundle = fit_bundle(train)
    finally:
        train.rows.unpersist()
    return coefficient_table(bundle)


def single_field_logistic(spark: SparkSession, folder: str, field: str = "publisher") -> DataFrame:
    """Unregularized weighted fit on one field; fitted click probability per value with both classes.

    At the optimum each value's probability equals its weighted click rate,
    which makes the fit checkable in SQL.
    """
    ads = _ads(spark, folder)
    weighted = with_class_weights(
        ads.select(F.col(f"`{field}`"), rules.label_to_double("label").alias(LABEL_VALUE)), LABEL_VALUE, WEIGHT
    )
    labelled = weighted.where(F.col(LABEL_VALUE).isNotNull())
    encoder = Encoder.fit(labelled, features=(field,), cleaned=True)
    rows = encoder.vectors(labelled, cleaned=True).select("features", LABEL_VALUE, WEIGHT).persist()
    try:
        model = logistic_regression(regParam=0.0, elasticNetParam=0.0, maxIter=200, tol=1e-9).fit(rows)
    finally:
        rows.unpersist()
    per_value = labelled.groupBy(field).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col(LABEL_VALUE) == 1.0).cast("bigint").alias("positives"),
    ).where((F.col("positives") > 0) & (F.col("positives") < F.col("rows")))
    scored = model.transform(encoder.vectors(per_value, cleaned=True))
    return scored.select(
        F.col(field), "rows", "positives", vector_to_array("probability")[1].alias("probability")
    )


SINGLE_FIELD_LOGISTIC_SQL = """
    WITH r AS (SELECT CAST(count(*) FILTER (WHERE label = false) AS DOUBLE) / count(*) AS ratio FROM ad_requests),
    w AS (SELECT publisher, CAST(label AS DOUBLE) AS y,
                 CASE WHEN label THEN r.ratio ELSE 1 - r.ratio END AS w
          FROM ad_requests, r WHERE label IS NOT NULL)
    SELECT publisher, count(*) AS rows, CAST(sum(y) AS BIGINT) AS positives, sum(w * y) / sum(w) AS probability
    FROM w GROUP BY publisher HAVING sum(y) > 0 AND sum(y) < count(*)"""


def quick_click_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One default fit, no tuning, applied back to the labelled training requests."""
    labelled = _labelled(_ads(spark, folder))
    bundle = quick_bundle(labelled)
    return bundle.predict(labelled).select(
        "impression_id", (F.col("probability") > 0.5).alias("Label"), "probability"
    )


def predict_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Click probability and class prediction of each scoring request under a default fit."""
    bundle = quick_bundle(_ads(spark, folder))
    return bundle.predict(read_table(spark, folder, SCORE_REQUESTS)).select(
        "impression_id", "probability", "prediction"
    )


# Tuning ----------------------------------------------------------------------------

def tune_model(spark: SparkSession, folder: str, grid: dict | None = None, parallelism: int = 4) -> DataFrame:
    """Grid search scored on the id-based validation side; the winner is refitted on all rows."""
    train = training_set(_ads(spark, folder), keep=("impression_id",), learn_from_unlabelled=True)
    try:
        bundle = tune_holdout(train, holdout_side("impression_id") == VALIDATION, grid or TUNE_GRID, parallelism)
    finally:
        train.rows.unpersist()
    return bundle.tuning.select("reg_param", "elastic_net_param", "validation_auc", "is_best")


def train_bundle(raw: DataFrame, path: str, grid: dict = FULL_GRID, train_ratio: float = 0.8, seed: int = 42,
                 parallelism: int = 8, min_count: int | None = None,
                 max_categories: int | None = None) -> ClickBundle:
    """The full training job: clean, encode, weight, tune on a random split, save the bundle.

    Rows with a null label are excluded (and counted in ``training_set``); the
    vocabularies and weights use all kept rows, before the split.
    ``min_count`` and ``max_categories`` bound each vocabulary (and so the
    model's width) for very wide fields; rarer values share the extra slot.
    """
    require_columns(raw, REQUEST_FIELDS)
    train = training_set(raw, min_count=min_count, max_categories=max_categories)
    try:
        bundle = tune_random_split(train, grid, train_ratio, seed, parallelism)
        bundle.save(path)
    finally:
        train.rows.unpersist()
    return bundle


def train_click_model(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Train and save a bundle from the labelled log; return one row per tuning candidate.

    Without ``path`` the bundle goes to the folder that scoring jobs over the
    same table look in (see :func:`trained_bundle`); a new training run
    replaces its completion marker only once the new bundle is complete.
    """
    target = path or shared_bundle_path(spark, folder)
    train_bundle(_ads(spark, folder), target)
    return tuning_table(spark, target)


def table_signature(spark: SparkSession, path: str) -> str:
    """A short digest of the files under ``path`` (names, sizes, modification times)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    found = files.agg(F.count(F.lit(1)).alias("files"),
                      F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("digest")).first()
    return f"{found.files}-{(found.digest or 0) % 2**64:016x}"


def shared_bundle_path(spark: SparkSession, folder: str, table: str = AD_REQUESTS) -> str:
    """Where training keeps the bundle made from ``folder``'s ``table``: under the checkpoint
    root, keyed by the table's file signature, so a changed table gets a new bundle."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    return f"{checkpoint_root(spark)}/clickcast-bundles/{table}-{table_signature(spark, path)}"


def trained_bundle(spark: SparkSession, folder: str, path: str | None = None) -> ClickBundle:
    """The bundle the training job makes from ``folder``'s labelled log, trained once.

    Without ``path`` the bundle lives under the checkpoint root, keyed by the
    input table's file signature; a complete bundle there is reused, an
    incomplete one is replaced.
    """
    target = path or shared_bundle_path(spark, folder)
    if not is_complete(spark, target):
        train_bundle(read_table(spark, folder, AD_REQUESTS), target)
    return ClickBundle.load(spark, target)


# Quality -----------------------------------------------------------------------------

def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Validation-side requests predicted by a default fit on the train side only."""
    labelled = _labelled(_ads(spark, folder)).withColumn("_side", holdout_side("impression_id"))
    bundle = quick_bundle(labelled.where(F.col("_side") == TRAIN))
    return bundle.predict(labelled.where(F.col("_side") == VALIDATION))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of a default fit on an outer hold-out that training never sees."""
    return confusion_counts(holdout_predictions(spark, folder), "label", "prediction")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy and per-class precision and recall."""
    counts = confusion_counts(holdout_predictions(spark, folder), "label", "prediction")
    return quality_report(counts.drop("positives", "negatives"))


def score_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and quality of a default fit on scoring requests with a known outcome."""
    bundle = quick_bundle(_ads(spark, folder))
    known = _labelled(read_table(spark, folder, SCORE_REQUESTS))
    counts = confusion_counts(bundle.predict(known), "label", "prediction")
    counts = counts.withColumn("n", F.col("positives") + F.col("negatives")).select(
        "n", "tp", "fp", "tn", "fn"
    )
    return quality_report(counts)


def save_and_reload_model(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Probabilities of scoring requests from a default bundle before saving and after reloading it
    in a separate session, side by side per row."""
    target = path or work_folder(spark, "model")
    bundle = quick_bundle(_ads(spark, folder))
    bundle.save(target)
    other = spark.newSession()
    reloaded = ClickBundle.load(other, target)
    score = read_table(other, folder, SCORE_REQUESTS)
    before = bundle.predict(score).withColumnRenamed("probability", "_before").drop("prediction")
    both = reloaded.predict(before).withColumnRenamed("probability", "probability_reloaded")
    return both.select(
        "impression_id", F.col("_before").alias("probability"), "probability_reloaded",
        (F.col("_before") == F.col("probability_reloaded")).alias("same"),
    )


def calibration_report(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Observed click rate against mean predicted probability per 1/``bins`` of the probability range.

    Uses the id-based hold-out: a default fit on the train side scores the
    validation side. Bins have fixed widths, so rows are grouped with a
    partial aggregation and no sort.
    """
    predicted = holdout_predictions(spark, folder)
    bucket = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    per_bin = predicted.groupBy(bucket.alias("_bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("click_rate"),
    )
    return per_bin.select(
        (F.col("_bin") / F.lit(bins)).alias("low"), ((F.col("_bin") + 1) / F.lit(bins)).alias("high"),
        "rows", "mean_probability", "click_rate",
    )


def holdout_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact, unweighted ROC AUC of a default fit's click probabilities on the id-based hold-out.

    One row: validation rows, positives, negatives and auc (null when a class
    is absent). The probabilities are combined per distinct value before the
    curve is walked, so ties count one half.
    """
    predicted = holdout_predictions(spark, folder).select(
        F.lit("holdout").alias("_g"), "probability", F.col("label").cast("double").alias("_y")
    )
    counts = score_counts(predicted, "_g", "probability", "_y")
    auc = auc_from_counts(counts, "_g", "probability")
    totals = counts.groupBy("_g").agg(
        F.sum(F.col("p") + F.col("n")).cast("bigint").alias("rows"),
        F.sum("p").cast("bigint").alias("positives"),
        F.sum("n").cast("bigint").alias("negatives"),
    )
    return totals.join(auc, "_g").select("rows", "positives", "negatives", "auc")

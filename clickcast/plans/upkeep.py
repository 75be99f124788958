"""Jobs that keep a deployed model honest: what drives its scores, how they drift, how well it
predicts the week to come, what each feature is worth, and whether a retrained model is better.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions import rules
from clickcast.operators.encoding import Encoder
from clickcast.operators.evaluation import probability_auc
from clickcast.operators.score_drift import daily_sketches, probability_shift
from clickcast.operators.screening import PLACE, Places
from clickcast.operators.split import TRAIN, VALIDATION, holdout_side
from clickcast.operators.weights import class_counts, with_class_weights
from clickcast.plans.model import (
    LABEL_VALUE, PARTS, PROBABILITY, WEIGHT, ClickBundle, l1_penalty, latest_run, logistic_regression,
    quick_bundle, require_both_classes, total_weight,
)
from clickcast.session import work_folder
from clickcast.sources.schema import FEATURE_FIELDS, REQUEST_FIELDS
from clickcast.sources.tables import AD_REQUESTS, SCORE_REQUESTS, read_table

NO_FEATURE = "none"


def _labelled(spark: SparkSession, folder: str, table: str = AD_REQUESTS) -> DataFrame:
    return read_table(spark, folder, table).where(F.col("label").isNotNull())


def explain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each scoring request's click probability with the coefficient of every feature's value.

    The probability is the logistic function of the intercept plus the nine
    coefficients. ``main_feature`` has the largest one, the first on a tie.
    """
    bundle = quick_bundle(_labelled(spark, folder))
    explained = bundle.explain(read_table(spark, folder, SCORE_REQUESTS))
    parts = {f: F.col(PARTS + f) for f in bundle.encoder.features}
    largest = F.greatest(*parts.values())
    main = F.coalesce(*[F.when(part == largest, F.lit(f)) for f, part in parts.items()])
    return explained.select(
        "impression_id", F.col(PROBABILITY).alias("probability"), F.lit(bundle.intercept).alias("intercept"),
        *[part.alias(f) for f, part in parts.items()], main.alias("main_feature"))


def score_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC event day of the scoring requests: predicted clicks and mean click probability.

    ``training_ctr`` is the click rate of the training log. Class weights
    raise the probabilities, so only their change from day to day tells.
    """
    ads = read_table(spark, folder, AD_REQUESTS)
    scored = quick_bundle(_labelled(spark, folder)).with_probability(read_table(spark, folder, SCORE_REQUESTS))
    training_ctr = ads.agg(F.avg(rules.label_to_double("label")).alias("ctr")).scalar()
    per_day = scored.groupBy(rules.event_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("probability") > 0.5).alias("predicted_clicks"),
        F.avg("probability").alias("mean_probability"))
    return per_day.select("day", "rows", "predicted_clicks", (F.col("predicted_clicks") / F.col("rows")).alias(
        "predicted_share"), "mean_probability", training_ctr.alias("training_ctr"))


def backtest_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of a model trained on all earlier weeks, for each week of arrivals but the first.

    Requests that an earlier week already holds are not scored. The model is
    trained anew for each week; ``auc`` is null when a class is missing.
    """
    arrival_day = rules.event_day(F.unix_seconds("received_at"))
    log = _labelled(spark, folder).withColumn("_week", F.trunc(arrival_day, "week"))
    weeks = log.groupBy("_week").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("label").alias("clicks")).orderBy("_week").collect()
    base, runs = work_folder(spark, "backtest"), []
    rows = clicks = 0
    for earlier, week in zip(weeks, weeks[1:]):
        rows, clicks = rows + earlier.rows, clicks + earlier.clicks
        past = log.where(F.col("_week") < F.lit(week["_week"]))
        new = log.where(F.col("_week") == F.lit(week["_week"])).join(
            past.select("impression_id").distinct(), "impression_id", "left_anti")
        if 0 < clicks < rows:
            scored = quick_bundle(past).with_probability(new)
        else:
            scored = new.withColumn("probability", F.lit(None).cast("double"))
        scored.select("label", "probability").write.parquet(f"{base}/week_start={week['_week']}")
        runs.append((week["_week"], rows))
    trained = spark.createDataFrame(runs, "week_start date, training_rows bigint")
    if not runs:
        return trained.selectExpr("*", "0L AS rows", "0L AS clicks", "0D AS auc")
    scored = spark.read.schema("label boolean, probability double, week_start date").parquet(base)
    totals = scored.groupBy("week_start").agg(F.count(F.lit(1)).alias("rows"), F.count_if("label").alias("clicks"))
    return trained.join(totals, "week_start", "left").join(probability_auc(scored, "week_start"), "week_start", "left").select(
        "week_start", "training_rows", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("clicks", F.lit(0)).alias("clicks"), "auc")


def feature_ablation(spark: SparkSession, folder: str, parallelism: int = 4) -> DataFrame:
    """ROC AUC on the hold-out of a model with all features, and of one without each of them.

    Requests are cleaned and looked up once; every model takes its vectors
    from the same table of places, without values that the penalty holds at zero.
    """
    log = _labelled(spark, folder).withColumn("_side", holdout_side("impression_id"))
    train = log.where(F.col("_side") == TRAIN)
    counts = class_counts(train).first().asDict()
    require_both_classes(counts)
    encoder = Encoder.fit(train, label="label")
    places = Places.under_penalty(encoder, l1_penalty(), counts["ratio"], total_weight(counts, counts["ratio"]))
    weighted = with_class_weights(
        log.withColumn(LABEL_VALUE, rules.label_to_double("label")), LABEL_VALUE, WEIGHT, counts["ratio"])
    base = work_folder(spark, "ablation")
    columns = ("label", LABEL_VALUE, WEIGHT, *[PLACE + f for f in FEATURE_FIELDS])
    for side, found in ((TRAIN, places), (VALIDATION, replace(places, every_value=False))):
        found.look_up(weighted.where(F.col("_side") == side)).select(*columns).write.parquet(f"{base}/places/side={side}")
    placed = spark.read.parquet(f"{base}/places")

    def fit_without(left_out: str) -> tuple[str, int]:
        rows = places.vectors(placed, f"{base}/vectors/{left_out}", None if left_out == NO_FEATURE else left_out)
        model = logistic_regression().fit(rows.where(F.col("side") == TRAIN))
        scored = model.transform(rows.where(F.col("side") == VALIDATION))
        scored.select("label", vector_to_array("probability")[1].alias("probability")).write.parquet(
            f"{base}/scores/left_out={left_out}")
        return left_out, encoder.width - (0 if left_out == NO_FEATURE else int(encoder.layout_of(left_out)["width"]))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        widths = list(pool.map(fit_without, (NO_FEATURE, *FEATURE_FIELDS)))
    encoder.vocabulary.unpersist()
    scored = spark.read.schema("label boolean, probability double, left_out string").parquet(f"{base}/scores")
    aucs = spark.createDataFrame(widths, "left_out string, width bigint").join(
        probability_auc(scored, "left_out"), "left_out", "left").checkpoint()
    whole = aucs.where(F.col("left_out") == NO_FEATURE).select("auc").scalar()
    return aucs.select("left_out", "width", "auc", (whole - F.col("auc")).alias("auc_loss"))


def as_log_rows(requests: DataFrame) -> DataFrame:
    """Request id and fields with the types of the training log, in which numbers are text."""
    return requests.select("impression_id", *REQUEST_FIELDS).withColumns(
        {"timestamp": F.col("timestamp").cast("string"), "size": F.col("size").cast("array<string>")})


def compare_bundles(bundles: dict[str, ClickBundle], requests: DataFrame) -> dict[str, float | None]:
    """The ROC AUC of each named bundle on the same labelled requests (null when a class is absent)."""
    scored = reduce(DataFrame.unionByName, [
        bundle.with_probability(requests).select(F.lit(name).alias("model"), "label", "probability")
        for name, bundle in bundles.items()])
    found = {r.model: r.auc for r in probability_auc(scored, "model").collect()}
    return {name: found.get(name) for name in bundles}


def retrain_and_promote(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Retrain with newly labelled requests; the new model replaces the saved one only if it ranks clicks better.

    Both are compared on new requests that neither has seen. A save adds a
    complete bundle beside the earlier one, so a stop at any point leaves one.
    """
    target = path or work_folder(spark, "promoted")
    log = as_log_rows(_labelled(spark, folder))
    new = as_log_rows(_labelled(spark, folder, SCORE_REQUESTS)).withColumn("_side", holdout_side("impression_id"))
    extended = log.unionByName(new.where(F.col("_side") == TRAIN).drop("_side"))
    validation = new.where(F.col("_side") == VALIDATION).drop("_side")

    models = {"current": quick_bundle(log)}
    saved = {models["current"].save(target): "current"}
    models["retrained"] = quick_bundle(extended)
    aucs = compare_bundles(models, validation)
    if None not in aucs.values() and aucs["retrained"] > aucs["current"]:
        saved[models["retrained"].save(target)] = "retrained"
    in_place = saved[latest_run(spark, target)]
    rows = {"current": log.count(), "retrained": extended.count()}
    n = validation.count()
    return spark.createDataFrame(
        [(name, rows[name], n, aucs[name], name == in_place) for name in models],
        "model string, training_rows bigint, validation_rows bigint, auc double, saved boolean")


def probability_shift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """How far each day's click probabilities have moved from those of held-out requests of the training log.

    The model is trained on one side of the log and the other gives the reference, so a shift comes from new
    requests, not from rows the model has seen. No outcome is needed, which arrives late.
    """
    log = _labelled(spark, folder).withColumn("_side", holdout_side("impression_id"))
    bundle = quick_bundle(log.where(F.col("_side") == TRAIN))
    held_out = bundle.with_probability(log.where(F.col("_side") == VALIDATION)).select("probability")
    scored = bundle.with_probability(read_table(spark, folder, SCORE_REQUESTS))
    return probability_shift(daily_sketches(scored, rules.event_day("timestamp")), held_out)

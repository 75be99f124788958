"""Model laws: fits learn, predictions are per row and survive save and reload,
bundles are complete only with their marker, and bad training input fails clearly."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from clickcast.operators.encoding import Encoder
from clickcast.plans import training
from clickcast.plans.model import (
    BundleNotFoundError, ClickBundle, TrainingDataError, fit_bundle, is_complete, quick_bundle, score_requests, training_set,
)
from clickcast.session import work_folder
from clickcast.sources.schema import MissingColumnError
from clickcast.sources.tables import read_table
from tests.conftest import folder


@pytest.fixture(scope="module")
def ads(spark):
    return read_table(spark, folder("sf0.01"), "ad_requests")


@pytest.fixture(scope="module")
def bundle(ads):
    return quick_bundle(ads)


def test_quick_scores_learn_in_sample(spark):
    scored = training.quick_click_scores(spark, folder("sf0.01"))
    ads = read_table(spark, folder("sf0.01"), "ad_requests").where(F.col("label").isNotNull())
    assert scored.count() == ads.count()
    joined = scored.select("impression_id", "probability").join(
        ads.groupBy("impression_id").agg(F.max(F.col("label").cast("double")).alias("label")), "impression_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0).evaluate(joined)
    assert auc > 0.6


def test_identical_feature_rows_get_identical_probabilities(spark, bundle, ads):
    predicted = bundle.predict(ads)
    spread = predicted.groupBy("network", "appOrSite", "timestamp", "size", "os", "publisher", "user",
                               "interests", "type").agg(F.countDistinct("probability").alias("n"))
    assert spread.where(F.col("n") > 1).count() == 0


def test_scoring_keeps_rows_and_ignores_partitioning(spark, bundle):
    score = read_table(spark, folder("odd"), "score_requests")
    a = score_requests(bundle, score)
    b = score_requests(bundle, score.repartition(5, "user").sortWithinPartitions("received_at"))
    assert a.count() == score.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.columns[0] == "Label" and "label" not in a.columns and "id" in a.columns
    assert dict(a.dtypes)["size"] == "string" and dict(a.dtypes)["geo"] == "string"


def test_scoring_plan_has_no_exchange_for_small_vocabularies(spark, bundle):
    path = work_folder(spark, "plan-bundle")
    bundle.save(path)
    loaded = ClickBundle.load(spark, path)
    score = read_table(spark, folder("sf0.01"), "score_requests")
    plan = score_requests(loaded, score)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("ridge", [False, True])
def test_wide_vocabularies_are_shuffled_for_only_if_many_values_tell(spark, ads, ridge):
    """With 800 as broadcast limit, users and publishers are wide; an elastic net leaves few coefficients."""
    train = training_set(ads.where(F.col("user").isNotNull()), broadcast_limit=800)
    fitted = fit_bundle(train, elasticNetParam=0.0) if ridge else fit_bundle(train)
    train.release()
    assert fitted.encoder.layout_of("user")["k"] > 800 and (fitted.telling["user"] > 800) == ridge
    path = work_folder(spark, "wide-bundle")
    fitted.save(path)
    score = read_table(spark, folder("sf0.01"), "score_requests")
    slots = fitted.encoder.slots(score).select("impression_id", "received_at", "slots")
    values, key = fitted.classifier.coefficients.toArray(), ("impression_id", "received_at")
    expected = {(r[0], r[1]): 1 / (1 + math.exp(-fitted.intercept - values[r.slots].sum())) for r in slots.collect()}
    loaded = ClickBundle.load(spark, path)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # only what the library broadcasts itself
    try:
        plan = loaded.with_probability(score)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert ("hashpartitioning" in plan) == ridge
    for bundle in (fitted, loaded):
        found = bundle.with_probability(score).select(*key, "probability").collect()
        assert len(found) == score.count()
        assert all(r.probability == pytest.approx(expected[r[0], r[1]], abs=1e-9) for r in found)


def test_bundle_round_trip(spark, bundle):
    path = work_folder(spark, "test-bundle")
    assert not is_complete(spark, path)
    with pytest.raises(BundleNotFoundError):
        ClickBundle.load(spark, path)
    bundle.save(path)
    assert is_complete(spark, path)
    reloaded = ClickBundle.load(spark.newSession(), path)
    score = read_table(spark, folder("sf0.01"), "score_requests")
    a = bundle.predict(score).select("impression_id", "probability")
    b = reloaded.predict(score).select("impression_id", "probability")
    assert a.exceptAll(b).count() == 0


def test_training_rejects_missing_field_and_single_class(spark, ads):
    with pytest.raises(MissingColumnError, match="user"):
        training_set(ads.drop("user"))
    with pytest.raises(TrainingDataError):
        training_set(ads.where(F.col("label") == F.lit(False)))
    with pytest.raises(TrainingDataError):
        training_set(ads.limit(0))


def test_single_field_probability_equals_weighted_rate(spark):
    got = {r.publisher: r.probability for r in training.single_field_logistic(spark, folder("sf0.01")).collect()}
    assert len(got) > 10
    ads = read_table(spark, folder("sf0.01"), "ad_requests")
    total = ads.count()
    negatives = ads.where(F.col("label") == F.lit(False)).count()
    r = negatives / total
    rates = ads.where(F.col("label").isNotNull()).withColumn(
        "w", F.when(F.col("label"), r).otherwise(1 - r)).groupBy("publisher").agg(
        (F.sum(F.when(F.col("label"), F.col("w")).otherwise(0.0)) / F.sum("w")).alias("rate")).collect()
    for row in rates:
        if row.publisher in got:
            assert got[row.publisher] == pytest.approx(row.rate, abs=1e-3)


def test_holdout_confusion_laws(spark):
    counts = training.confusion_matrix(spark, folder("sf0.01")).first()
    assert counts.tp + counts.fn == counts.positives
    assert counts.fp + counts.tn == counts.negatives


def test_calibration_bins_cover_the_holdout(spark):
    report = training.calibration_report(spark, folder("sf0.01")).collect()
    ads = read_table(spark, folder("sf0.01"), "ad_requests").where(F.col("label").isNotNull())
    from clickcast.operators.split import holdout_side

    validation = ads.where(holdout_side("impression_id") == "validation").count()
    assert sum(r.rows for r in report) == validation
    assert all(r.low <= r.mean_probability <= r.high for r in report)


def test_holdout_auc_agrees_with_mllib_evaluator(spark):
    row = training.holdout_auc(spark, folder("sf0.01")).first()
    predicted = training.holdout_predictions(spark, folder("sf0.01")).select(
        "probability", F.col("label").cast("double").alias("label"))
    mllib = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0).evaluate(
        predicted)
    assert row.auc == pytest.approx(mllib, abs=1e-9)
    assert row.rows == row.positives + row.negatives == predicted.count()


def test_bundle_saves_are_append_only_and_interrupted_saves_are_ignored(spark, bundle):
    from clickcast.plans.model import latest_run

    path = work_folder(spark, "versioned-bundle")
    bundle.save(path)
    first = latest_run(spark, path)
    bundle.save(path)
    second = latest_run(spark, path)
    assert second > first
    # An interrupted later save: parts written, completion marker never committed.
    bundle.encoder.vocabulary.write.parquet(f"{path}/parts-99999999999999-dead/vocabulary")
    bundle.tuning.limit(0).write.parquet(f"{path}/tuning-99999999999999-dead/_temporary/0")
    assert latest_run(spark, path) == second
    assert ClickBundle.load(spark, path).predict(
        read_table(spark, folder("sf0.001"), "score_requests")).count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fit_logistic_reports_every_slot_once(spark, scale):
    data = folder(scale)
    rows = training.fit_logistic(spark, data).collect()
    # The slots are those of the encoding jobs, whose vocabularies count rows without a label too.
    width = Encoder.fit(read_table(spark, data, "ad_requests")).width
    slots = sorted(r.slot for r in rows)
    assert slots == [-1] + list(range(width))
    extras = [r for r in rows if r.value is None and r.slot >= 0]
    assert len(extras) == 9
    assert all(r.coefficient == r.coefficient for r in rows)


def test_predict_probability_laws(spark):
    data = folder("sf0.01")
    scored = training.predict_probability(spark, data)
    score = read_table(spark, data, "score_requests")
    assert scored.count() == score.count()
    bad = scored.where((F.col("probability") <= 0) | (F.col("probability") >= 1)
                       | (F.col("prediction") != F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)))
    assert bad.count() == 0


def test_tune_model_marks_first_maximum(spark):
    rows = training.tune_model(spark, folder("sf0.01")).collect()
    assert [(r.reg_param, r.elastic_net_param) for r in rows] == [(0.01, 0.0), (0.01, 0.5), (0.2, 0.0), (0.2, 0.5)]
    best = max(r.validation_auc for r in rows)
    first = next(r for r in rows if r.validation_auc == best)
    assert [r.is_best for r in rows] == [r is first for r in rows]


def test_score_and_evaluate_laws(spark):
    data = folder("sf0.01")
    r = training.score_and_evaluate(spark, data).first()
    score = read_table(spark, data, "score_requests")
    assert r.tp + r.fn == score.where(F.col("label")).count()
    assert r.fp + r.tn == score.where(~F.col("label")).count()
    assert r.n == r.tp + r.fp + r.tn + r.fn
    assert r.accuracy == pytest.approx((r.tp + r.tn) / r.n)


def test_looked_up_coefficients_give_the_probabilities_of_mllib(spark, bundle):
    score = read_table(spark, folder("odd"), "score_requests").select("impression_id", *bundle.encoder.features)
    vectors = bundle.encoder.vectors(bundle.with_probability(score, "ours"))
    theirs = bundle.classifier.transform(vectors).withColumn("theirs", vector_to_array("probability")[1])
    assert theirs.count() == score.count()
    assert theirs.where(F.abs(F.col("ours") - F.col("theirs")) > 1e-9).count() == 0


def test_scoring_passes_columns_named_like_model_output(spark, bundle):
    # Made-up columns that a scoring table may well bring along.
    score = read_table(spark, folder("sf0.001"), "score_requests").withColumns(
        {"features": F.lit("f"), "probability": F.lit("p"), "prediction": F.lit("q")})
    out = score_requests(bundle, score)
    assert out.where("features = 'f' AND probability = 'p' AND prediction = 'q'").count() == score.count()


def test_plans_do_not_grow_with_the_vocabulary(spark):
    def plan_size(users):
        rows = spark.range(users).select(F.col("id").cast("string").alias("user"))
        encoder = Encoder.fit(rows, features=("user",), cleaned=True)
        fields = encoder.vectors(rows, cleaned=True).schema["features"]
        return len(fields.json())

    assert plan_size(20) == plan_size(2000)

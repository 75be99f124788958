"""Click model: weighted logistic regression over the encoded requests, and its bundle.

A bundle is everything scoring needs: the vocabulary table with the model's
coefficient of every value, and a few settings. It is saved as a folder::

    <path>/parts-<run>/vocabulary   parquet (feature, value, n, idx, coefficient)
    <path>/parts-<run>/settings     json, one row (options, features, intercept, coefficients of extra slots)
    <path>/tuning-<run>             parquet, one row per candidate, written last

Scoring looks up nine coefficients a row and adds them, so it needs neither
vectors nor the coefficients of all values in every task. A value with the same
coefficient as its feature's extra slot (after an elastic-net fit mostly 0)
scores as an unseen one and is not looked up. While the others are few, no
request is shuffled, however wide the vocabularies are.

Runs are named by their start time, so they sort in time order. A run's
committed ``tuning-<run>`` table is its completion marker; loading takes the
latest complete run. Saving never removes or rewrites anything, so an
interrupted save leaves earlier bundles usable and is simply ignored.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcast.functions import rules
from clickcast.operators.cleaning import DEFAULT_OPTIONS, CleaningOptions
from clickcast.operators.encoding import BROADCAST_LIMIT, Encoder
from clickcast.operators.screening import PLACE, Places
from clickcast.operators.weights import class_counts, with_class_weights
from clickcast.operators.wide_ridge import RidgeModel, WideRows
from clickcast.session import child_names, path_exists, work_folder
from clickcast.sources.csv_export import flatten_nested
from clickcast.sources.schema import FEATURE_FIELDS, REQUEST_FIELDS, drop_label, require_columns

LABEL_VALUE = "label_value"
WEIGHT = "weight"

# Settings of an untuned fit: the best candidate of the full tuning grid on earlier data.
DEFAULT_FIT = {
    "regParam": 0.01,
    "elasticNetParam": 0.5,
    "maxIter": 10,
    "fitIntercept": True,
    "aggregationDepth": 2,
    "standardization": True,
    "tol": 1e-6,
}

TUNING_SCHEMA = T.StructType([
    T.StructField("aggregation_depth", T.IntegerType()),
    T.StructField("elastic_net_param", T.DoubleType()),
    T.StructField("fit_intercept", T.BooleanType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("validation_auc", T.DoubleType()),
    T.StructField("is_best", T.BooleanType()),
])


class TrainingDataError(ValueError):
    """The labelled input cannot train a model (no rows, or a single class)."""


class BundleNotFoundError(FileNotFoundError):
    """No complete bundle at the given path."""


def logistic_regression(**params) -> LogisticRegression:
    settings = {**DEFAULT_FIT, **params}
    return LogisticRegression(
        featuresCol="features", labelCol=LABEL_VALUE, weightCol=WEIGHT, **settings
    )


def l1_penalty(**params) -> float:
    """The L1 part of the penalty of a fit with ``params``."""
    settings = {**DEFAULT_FIT, **params}
    return settings["regParam"] * settings["elasticNetParam"] if settings["standardization"] else 0.0


@dataclass
class TrainingSet:
    """Encoded, weighted labelled rows, stored for the iterative solver.

    The vectors hold ``places`` alone, which serve fits with an L1 penalty of at least ``l1``.
    They lie under ``path``; positive rows weigh ``positive_weight`` each.
    """

    encoder: Encoder
    rows: DataFrame
    counts: dict
    places: Places
    path: str
    positive_weight: float
    l1: float = 0.0

    def slots(self) -> DataFrame:
        """The rows with the array of their ``slots`` instead of the vector; only if every slot has a place."""
        stored = self.rows.sparkSession.read.parquet(self.path)
        return stored.withColumn("slots", F.col("features.indices")).drop("features")

    def release(self) -> None:
        self.rows.unpersist()
        self.encoder.vocabulary.unpersist()


def require_both_classes(counts: dict) -> None:
    """Fail clearly when the counted labels (see ``class_counts``) cannot train a model."""
    if counts["positives"] == 0 or counts["negatives"] == 0:
        raise TrainingDataError(
            "training needs labelled rows of both classes; found "
            f"{counts['positives']} positive and {counts['negatives']} negative rows "
            f"({counts['null_labels']} rows with null label excluded)"
        )


def training_set(raw: DataFrame, features=FEATURE_FIELDS, options: CleaningOptions = DEFAULT_OPTIONS,
                 broadcast_limit: int = BROADCAST_LIMIT, min_count: int | None = None,
                 max_categories: int | None = None, keep: tuple[str, ...] = (),
                 learn_from_unlabelled: bool = False, l1: float = 0.0) -> TrainingSet:
    """Fit vocabularies on rows with a label, encode them and weight the classes.

    Fails clearly when a request field is missing, or when the labelled rows
    are empty or hold a single class. Null labels are excluded and counted.
    ``keep`` names extra input columns (such as a request id) to carry along.
    With ``learn_from_unlabelled`` rows without a label still count for the
    vocabularies and the class ratio. If every fit has an L1 penalty of at
    least ``l1``, values that it holds at zero take no room in the vectors.
    """
    require_columns(raw, REQUEST_FIELDS)
    counts = class_counts(raw).first().asDict()
    require_both_classes(counts)
    labelled = raw.where(F.col("label").isNotNull()).select(
        *[F.col(f"`{c}`") for c in (*keep, *REQUEST_FIELDS)]
    )
    encoder = Encoder.fit(raw if learn_from_unlabelled else labelled, features, options, min_count=min_count,
                          max_categories=max_categories, broadcast_limit=broadcast_limit, label="label")
    # The share of negatives, from the counts already taken.
    ratio = counts["ratio"] if learn_from_unlabelled else (
        counts["negatives"] / (counts["negatives"] + counts["positives"]))
    weighted = with_class_weights(
        labelled.withColumn(LABEL_VALUE, rules.label_to_double(F.col("label"))), LABEL_VALUE, WEIGHT, ratio
    )
    places = Places.under_penalty(encoder, l1, ratio, total_weight(counts, ratio), min_count is None and max_categories is None)
    found = places.look_up(weighted).select(*keep, LABEL_VALUE, WEIGHT, *[PLACE + f for f in encoder.features])
    path = work_folder(raw.sparkSession, "training-rows")
    return TrainingSet(encoder, places.vectors(found, path), counts, places, path, ratio, l1)


def total_weight(counts: dict, ratio: float) -> float:
    """The class weight of all counted rows, of which positives weigh ``ratio`` each."""
    return counts["positives"] * ratio + counts["negatives"] * (1 - ratio)


def _with_coefficients(encoder: Encoder, weights: DataFrame) -> DataFrame:
    """The vocabulary with the ``coefficient`` of each value's slot, 0 where ``weights`` has none."""
    offsets = F.broadcast(encoder.layout_frame().select("feature", "offset"))
    table = encoder.vocabulary.join(offsets, "feature").withColumn("slot", F.col("offset") + F.col("idx"))
    return table.join(weights, "slot", "left").select(
        "feature", "value", "n", "idx", F.coalesce("coefficient", F.lit(0.0)).alias("coefficient")).persist()


PARTS = "_part_"
PROBABILITY = "_probability"


@dataclass
class ClickBundle:
    """Encoder, the coefficient of each vocabulary value and extra slot, and the intercept.

    ``telling`` counts, per feature, the values whose coefficient differs from the extra slot's.
    ``classifier`` is the MLlib model they come from, whose vectors hold the places of the fit; a loaded bundle and
    one of a wide ridge fit have none.
    """

    encoder: Encoder
    coefficients: DataFrame
    extra: dict[str, float]
    telling: dict[str, int]
    intercept: float
    classifier: LogisticRegressionModel | None = None
    tuning: DataFrame | None = None

    @classmethod
    def of_fit(cls, places: Places, model: LogisticRegressionModel, tuning: DataFrame | None = None) -> "ClickBundle":
        """The bundle of a fitted model; only coefficients other than zero leave the driver."""
        encoder = places.encoder
        spark = encoder.vocabulary.sparkSession
        values = model.coefficients.toArray()
        found = np.flatnonzero(values)
        weights = spark.createDataFrame(
            pd.DataFrame({"slot": places.slots[found].astype("int32"), "coefficient": values[found]}), "slot int, coefficient double")
        if len(found) <= encoder.broadcast_limit:
            weights = F.broadcast(weights)
        extra, telling = {}, {}
        for r in encoder.layout:
            f, (first, last) = r["feature"], places.span(r["feature"])
            extra[f] = float(values[last])
            at_zero = r["k"] - (last - first)  # values without a place
            telling[f] = int(np.count_nonzero(values[first:last] != extra[f])) + (at_zero if extra[f] else 0)
        return cls(encoder, _with_coefficients(encoder, weights), extra, telling, float(model.intercept), model, tuning)

    @classmethod
    def of_wide_fit(cls, rows: WideRows, model: RidgeModel, tuning: DataFrame | None = None) -> "ClickBundle":
        """The bundle of a ridge fit; the coefficients that stay with their rows never pass through the driver."""
        encoder, slots = rows.encoder, rows.shared_slots()
        spark = encoder.vocabulary.sparkSession
        path = work_folder(spark, "coefficients")
        rows.coefficients(model).write.parquet(path)
        shared = spark.createDataFrame(pd.DataFrame({"slot": slots, "coefficient": model.shared}), "slot int, coefficient double")
        extra = {r["feature"]: float(model.shared[np.searchsorted(slots, r["offset"] + r["k"])]) for r in encoder.layout}
        return cls(encoder, _with_coefficients(encoder, shared.unionByName(spark.read.parquet(path))), extra,
                   {r["feature"]: int(r["k"]) for r in encoder.layout}, float(model.intercept), None, tuning)

    def explain(self, df: DataFrame, out: str = PROBABILITY) -> DataFrame:
        """Add ``PARTS + feature``, the coefficient of each feature's value, and ``out``, the click probability.

        The probability is the logistic function of the intercept plus these
        numbers. Rows keep their multiplicity.
        """
        names = {f: PARTS + f for f in self.encoder.features}
        explained = self.encoder.look_up(df, self.coefficients, "coefficient", self.extra, names,
                                         entries_of=self.telling)
        score = F.lit(self.intercept)
        for name in names.values():
            score = score + F.col(name)
        return explained.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(-score)))

    def with_probability(self, df: DataFrame, out: str = "probability") -> DataFrame:
        """Add ``out``, the probability of a click; every other input column is kept."""
        return self.explain(df, out).drop(*[PARTS + f for f in self.encoder.features])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (of a click) and ``prediction`` (1.0 / 0.0)."""
        return self.with_probability(df).withColumn("prediction", (F.col("probability") > 0.5).cast("double"))

    # Persistence --------------------------------------------------------------
    def save(self, path: str, tuning: DataFrame | None = None) -> str:
        """Save under ``path`` and return the run's name; the tuning table comes last, as completion marker."""
        spark = self.encoder.vocabulary.sparkSession
        run = f"{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"
        parts = f"{path}/parts-{run}"
        self.coefficients.write.parquet(f"{parts}/vocabulary")
        settings = {
            "run": run,
            "features": list(self.encoder.features),
            "options": self.encoder.options.as_dict(),
            "broadcast_limit": self.encoder.broadcast_limit,
            "intercept": self.intercept,
            "extra": self.extra,
        }
        spark.createDataFrame([(json.dumps(settings),)], "settings string").write.text(f"{parts}/settings")
        table = tuning if tuning is not None else self.tuning
        if table is None:
            table = spark.createDataFrame([], TUNING_SCHEMA)
        table.withColumn("run", F.lit(run)).write.parquet(f"{path}/tuning-{run}")
        return run

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClickBundle":
        """The latest complete bundle under ``path``."""
        run = latest_run(spark, path)
        if run is None:
            raise BundleNotFoundError(f"no complete click-model bundle at {path}")
        parts = f"{path}/parts-{run}"
        settings = json.loads(spark.read.text(f"{parts}/settings").first().value)
        table = spark.read.parquet(f"{parts}/vocabulary")
        encoder = Encoder.from_vocabulary(table.drop("coefficient"), tuple(settings["features"]),
                                          CleaningOptions(**settings["options"]), settings["broadcast_limit"])
        extra = settings["extra"]
        telling = table.agg(*[F.count_if((F.col("feature") == F.lit(f)) & (F.col("coefficient") != F.lit(extra[f]))).alias(f)
                              for f in encoder.features]).first().asDict()
        return cls(encoder, table, extra, telling, settings["intercept"], tuning=tuning_table(spark, path))


def latest_run(spark: SparkSession, path: str) -> str | None:
    """The latest run under ``path`` whose tuning table (the completion marker) was committed."""
    runs = sorted(
        (name[len("tuning-"):] for name in child_names(spark, path) if name.startswith("tuning-")), reverse=True
    )
    for run in runs:
        if path_exists(spark, f"{path}/tuning-{run}/_SUCCESS") and path_exists(spark, f"{path}/parts-{run}"):
            return run
    return None


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one bundle whose completion marker was committed."""
    return latest_run(spark, path) is not None


def tuning_table(spark: SparkSession, path: str) -> DataFrame:
    """The tuning table of the latest complete bundle under ``path``."""
    run = latest_run(spark, path)
    if run is None:
        raise BundleNotFoundError(f"no complete click-model bundle at {path}")
    return spark.read.parquet(f"{path}/tuning-{run}").drop("run")


def fit_bundle(train: TrainingSet, **params) -> ClickBundle:
    """One weighted logistic-regression fit (defaults: ``DEFAULT_FIT``)."""
    if l1_penalty(**params) < train.l1:
        raise ValueError(f"the vectors serve an L1 penalty of at least {train.l1}, not {l1_penalty(**params)}")
    model = logistic_regression(**params).fit(train.rows)
    return ClickBundle.of_fit(train.places, model)


def quick_bundle(raw: DataFrame, features=FEATURE_FIELDS, options: CleaningOptions = DEFAULT_OPTIONS,
                 **params) -> ClickBundle:
    """Encode, weight and fit once with the default settings, no tuning."""
    train = training_set(raw, features, options, l1=l1_penalty(**params))
    try:
        bundle = fit_bundle(train, **params)
    finally:
        train.rows.unpersist()
    spark = raw.sparkSession
    settings = {**DEFAULT_FIT, **params}
    bundle.tuning = spark.createDataFrame(
        [(int(settings["aggregationDepth"]), float(settings["elasticNetParam"]), bool(settings["fitIntercept"]),
          int(settings["maxIter"]), float(settings["regParam"]), None, True)],
        TUNING_SCHEMA,
    )
    return bundle


def score_requests(bundle: ClickBundle, raw: DataFrame) -> DataFrame:
    """Label (true when the click probability exceeds 0.5), then the raw columns without label.

    The raw row travels with its own prediction, so no join or positional
    matching is needed and the result does not depend on partitioning.
    """
    scoring = drop_label(raw)
    require_columns(scoring, bundle.encoder.features)
    predicted = bundle.with_probability(scoring, PROBABILITY)
    flagged = predicted.select(
        (F.col(PROBABILITY) > 0.5).alias("Label"), *[F.col(f"`{c}`") for c in scoring.columns]
    )
    return flatten_nested(flagged)

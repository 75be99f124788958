"""A click model of fixed width that learns one day of requests at a time.

Every feature value has a slot and a sign by its hash, so values never seen before need no vocabulary and
the model never grows; two values that share a slot with opposite signs disturb each other little. Each
weight carries a certainty, the information that earlier days gave about it. A new day moves uncertain
weights freely and settled ones hardly, which takes the place of reading old days again.

A saved model is a version under its path::

    version=<number>-<run>/weights   parquet (slot, weight, certainty) of the slots in use
    version=<number>-<run>/report    json, one row: the day learned, and how well it was predicted before; written last
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions import rules
from clickcast.operators.cleaning import cleaned_feature
from clickcast.operators.evaluation import probability_auc
from clickcast.session import new_version, versions, work_folder
from clickcast.sources.schema import FEATURE_FIELDS
from clickcast.sources.tables import AD_REQUESTS, read_table

#: Slots of the model; one more holds the intercept.
WIDTH = 1 << 18
#: Certainty of a weight before any row was seen, and steps towards the best fit of a day.
PRIOR, STEPS = 10.0, 3
REPORT_SCHEMA = "day date, rows bigint, clicks bigint, auc double"


@dataclass(frozen=True)
class HashedModel:
    weights: np.ndarray
    certainty: np.ndarray | None  # not needed for scores

    @classmethod
    def blank(cls) -> "HashedModel":
        return cls(np.zeros(WIDTH + 1), np.full(WIDTH + 1, PRIOR))

    def scores(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slots, signs and click probability of each row."""
        places = batch.column("places").flatten().to_numpy().reshape(batch.num_rows, -1)
        slots, signs = places >> 1, 1.0 - 2 * (places & 1)
        return slots, signs, 1 / (1 + np.exp(-(self.weights[slots] * signs).sum(axis=1)))


def hashed_rows(log: DataFrame, features=FEATURE_FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``places`` (twice the slot, plus 1 for a negative sign) and ``label`` of each row; null is a value like others.

    ``keep`` names other columns to carry along.
    """
    hashes = [F.xxhash64(F.lit(f), cleaned_feature(f)) for f in features]
    places = [F.pmod(h, F.lit(2 * WIDTH)).cast("int") for h in hashes]
    return log.select(F.array(*places, F.lit(2 * WIDTH)).alias("places"), F.col("label").cast("double").alias("label"), *keep)


def rows_by_day(log: DataFrame, day: str, path: str) -> DataFrame:
    """Hashed rows with their ``day``, stored under ``path`` by it: the log is read once, and each day's rows alone."""
    hashed_rows(log, keep=(day,)).write.partitionBy(day).parquet(path)
    return log.sparkSession.read.schema(f"places array<int>, label double, {day} date").parquet(path)


def predict_rows(rows: DataFrame, model: HashedModel) -> DataFrame:
    """``label`` and ``probability`` of hashed rows."""
    shared = rows.sparkSession.sparkContext.broadcast(replace(model, certainty=None))  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(shared.value.scores(batch)[2])], names=["label", "probability"])

    return rows.mapInArrow(score, "label double, probability double")


def _slopes(rows: DataFrame, model: HashedModel) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the rows' log-likelihood by each weight; at most one row per slot reaches the driver."""
    shared = rows.sparkSession.sparkContext.broadcast(replace(model, certainty=None))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = np.zeros(WIDTH + 1), np.zeros(WIDTH + 1)
        for batch in batches:
            slots, signs, chance = shared.value.scores(batch)
            missing = batch.column("label").to_numpy() - chance
            first += np.bincount(slots.ravel(), (signs * missing[:, None]).ravel(), WIDTH + 1)
            second += np.bincount(slots.ravel(), np.repeat(chance * (1 - chance), slots.shape[1]), WIDTH + 1)
        used = np.flatnonzero(second)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(first[used]), pa.array(second[used])], names=["slot", "first", "second"])

    sums = rows.mapInArrow(add_up, "slot long, first double, second double").groupBy("slot").agg(
        F.sum("first").alias("first"), F.sum("second").alias("second")).toArrow()
    shared.destroy()
    out = np.zeros((2, WIDTH + 1))
    out[:, sums["slot"].to_numpy()] = sums["first"].to_numpy(), sums["second"].to_numpy()
    return out[0], out[1]


def learn_rows(model: HashedModel, rows: DataFrame) -> HashedModel:
    """``model`` after it has learned hashed rows with a label."""
    active, now = len(FEATURE_FIELDS) + 1, model
    for _ in range(STEPS):
        first, second = _slopes(rows, now)
        # all slots of a row move at once, so each takes its share of the step
        step = (first - model.certainty * (now.weights - model.weights)) / (model.certainty + active * second)
        now = replace(now, weights=now.weights + step)
    return replace(now, certainty=model.certainty + _slopes(rows, now)[1])


def save_day(spark: SparkSession, path: str, model: HashedModel, report: dict) -> None:
    target = new_version(spark, path)
    used = np.flatnonzero((model.weights != 0) | (model.certainty != PRIOR))
    table = pa.table({"slot": used, "weight": model.weights[used], "certainty": model.certainty[used]})
    spark.createDataFrame(table).write.parquet(f"{target}/weights")
    spark.createDataFrame([(json.dumps(report),)], "report string").write.text(f"{target}/report")


def load_days(spark: SparkSession, path: str) -> tuple[HashedModel, list[dict]]:
    """The latest saved model and the report of every day that it has learned."""
    saved, model = versions(spark, path, "report/_SUCCESS"), HashedModel.blank()
    if not saved:
        return model, []
    table = spark.read.parquet(f"{saved[-1]}/weights").toArrow()
    model.weights[table["slot"].to_numpy()] = table["weight"].to_numpy()
    model.certainty[table["slot"].to_numpy()] = table["certainty"].to_numpy()
    reports = spark.read.text([f"{version}/report" for version in saved]).collect()
    return model, [json.loads(r.value) for r in reports]


def learn_daily(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Learn the labelled requests day by day of arrival; how well was each day predicted before it was learned?

    One row per day but the first: ``day, rows, clicks, auc`` (null when a class is absent). The model is
    saved under ``path`` after each day. A later run goes on from there: it reads only the days that are
    not learned yet and reports the others as they were.
    """
    path = path or work_folder(spark, "daily-model")
    arrival_day = rules.event_day(F.unix_seconds("received_at"))
    log = read_table(spark, folder, AD_REQUESTS).where(F.col("label").isNotNull()).withColumn("_day", arrival_day)
    model, reports = load_days(spark, path)
    learned = [date.fromisoformat(report["day"]) for report in reports]
    new = rows_by_day(log.where(~F.col("_day").isin(learned)) if learned else log, "_day", work_folder(spark, "daily-rows"))
    for (day,) in new.select("_day").distinct().orderBy("_day").collect():
        rows = new.where(F.col("_day") == F.lit(day)).drop("_day").persist()
        try:
            count, clicks = rows.agg(F.count("*"), F.sum("label").cast("long")).first()
            auc = None
            if reports:
                auc = probability_auc(predict_rows(rows, model).withColumn("_day", F.lit(0)), "_day").first().auc
            else:
                model.weights[WIDTH] = np.log((clicks + 0.5) / (count - clicks + 0.5))
            model = learn_rows(model, rows)
        finally:
            rows.unpersist()
        reports.append({"day": str(day), "rows": count, "clicks": clicks, "auc": auc})
        save_day(spark, path, model, reports[-1])
    return spark.createDataFrame(
        [(date.fromisoformat(r["day"]), r["rows"], r["clicks"], r["auc"]) for r in sorted(reports, key=lambda r: r["day"])[1:]], REPORT_SCHEMA)

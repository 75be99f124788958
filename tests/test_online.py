"""The daily model: it predicts days before learning them, and goes on where it stopped."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.plans import online
from clickcast.session import new_version, versions, work_folder
from clickcast.sources.schema import FEATURE_FIELDS
from clickcast.sources.tables import read_table
from tests.conftest import counting_reads, folder


def made_up_log(spark, days, path):
    """Requests made up for the test: publisher p0 is clicked often, and each day has a publisher of its own."""
    rng = np.random.default_rng(4)
    rows = []
    for day in days:
        for i in range(600):
            publisher = f"p{rng.integers(3)}" if i % 6 else f"day{day}"
            rows.append((datetime(2026, 2, 2) + timedelta(days=day, minutes=i), publisher, bool(rng.random() < (0.4 if publisher == "p0" else 0.05))))
    log = spark.createDataFrame(rows, "received_at timestamp, publisher string, label boolean")
    other = [f for f in FEATURE_FIELDS if f not in ("publisher", "size")]
    log.withColumns({f: F.lit("x") for f in other} | {"size": F.array(F.lit("1"), F.lit("2"))}).write.parquet(f"{path}/ad_requests.parquet")


def test_days_are_learned_once_and_in_order(spark, tmp_path):
    made_up_log(spark, range(3), tmp_path / "short")
    made_up_log(spark, range(5), tmp_path / "long")
    path = work_folder(spark, "daily")
    first = online.learn_daily(spark, str(tmp_path / "short"), path).collect()
    assert [(r.day, r.rows) for r in first] == [(date(2026, 2, 3), 600), (date(2026, 2, 4), 600)]
    spark.range(1).write.parquet(f"{new_version(spark, path)}/weights")  # a save that did not end
    resumed = online.learn_daily(spark, str(tmp_path / "long"), path).collect()
    assert resumed[:2] == first and len(versions(spark, path, "report/_SUCCESS")) == 5
    at_once = online.learn_daily(spark, str(tmp_path / "long")).collect()
    assert [tuple(r)[:3] for r in resumed] == [tuple(r)[:3] for r in at_once]
    assert [r.auc for r in resumed] == pytest.approx([r.auc for r in at_once], abs=1e-9)
    assert all(r.auc > 0.6 for r in resumed)


def test_the_log_is_read_once_however_many_days_it_has(spark, tmp_path, monkeypatch):
    made_up_log(spark, range(4), tmp_path)
    log, seen = counting_reads(read_table(spark, str(tmp_path), "ad_requests"))
    monkeypatch.setattr(online, "read_table", lambda *_: log)
    assert [r.rows for r in online.learn_daily(spark, str(tmp_path)).collect()] == [600] * 3
    assert seen.value == 4 * 600


def test_learning_comes_close_to_the_best_fit_of_a_day(spark, tmp_path):
    made_up_log(spark, [0], tmp_path)
    rows = online.hashed_rows(read_table(spark, str(tmp_path), "ad_requests")).persist()
    model = online.HashedModel.blank()
    for _ in range(12):
        model = online.HashedModel(online.learn_rows(model, rows).weights, model.certainty)
    scored = online.predict_rows(rows, model).toPandas()
    assert scored.probability.mean() == pytest.approx(scored.label.mean(), abs=0.02)
    assert scored.probability.max() > 0.3 and scored.probability.min() < 0.1
    rows.unpersist()


def test_days_without_clicks_are_learned_all_the_same(spark, tmp_path):
    log = read_table(spark, folder("sf0.001"), "ad_requests").where("label is not null")
    days = log.withColumn("label", F.col("label") & (F.col("received_at") < "2026-02-09"))
    days.write.parquet(f"{tmp_path}/ad_requests.parquet")
    found = online.learn_daily(spark, str(tmp_path)).collect()
    assert len(found) == days.select(F.to_date("received_at")).distinct().count() - 1
    assert all((r.auc is None) == (r.clicks == 0) for r in found) and any(r.clicks == 0 for r in found)
    days.limit(0).write.parquet(f"{tmp_path}/none/ad_requests.parquet")
    assert online.learn_daily(spark, f"{tmp_path}/none").count() == 0

"""Jobs over a deployed model, checked by their laws and against plain counts."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clickcast.functions import rules
from clickcast.plans import  upkeep
from clickcast.plans.model import ClickBundle
from clickcast.session import work_folder
from clickcast.sources.tables import read_table
from tests.conftest import folder


def test_explained_scores_add_up(spark):
    data = folder("odd")
    rows = upkeep.explain_scores(spark, data).collect()
    assert len(rows) == read_table(spark, data, "score_requests").count()
    assert len({r.intercept for r in rows}) == 1
    for r in rows:
        parts = {f: r[f] for f in upkeep.FEATURE_FIELDS}
        assert r.probability == pytest.approx(1 / (1 + math.exp(-r.intercept - sum(parts.values()))), abs=1e-9)
        assert r.main_feature == max(parts, key=parts.get)


def test_drift_covers_every_scoring_row(spark):
    data = folder("odd")
    rows = upkeep.score_drift_by_day(spark, data).collect()
    score = read_table(spark, data, "score_requests")
    assert sum(r.rows for r in rows) == score.count()
    assert {r.day for r in rows} == {r.day for r in score.select(rules.event_day("timestamp").alias("day")).collect()}
    assert all(0 < r.mean_probability < 1 and r.predicted_share == r.predicted_clicks / r.rows for r in rows)
    assert len({r.training_ctr for r in rows}) == 1


def write_log(spark, rows) -> str:
    """A data folder whose request log holds ``rows`` of (id, arrival, label), all else equal."""
    base = work_folder(spark, "made-up-log")
    log = spark.createDataFrame(rows, "impression_id long, received_at timestamp, label boolean")
    log.withColumns({f: F.lit("x") for f in upkeep.FEATURE_FIELDS if f != "size"}).withColumn(
        "size", F.array(F.lit("1"), F.lit("2"))).write.parquet(f"{base}/ad_requests.parquet")
    return base


def test_backtest_skips_known_requests_and_weeks_without_a_model(spark):
    # A made-up log: week 1 has no click, week 2 repeats request 1, week 3 repeats requests only.
    monday = datetime(2026, 2, 2)
    week = [monday + timedelta(days=7 * i) for i in range(3)]
    base = write_log(spark, [(1, week[0], False), (2, week[0], None), (1, week[1], False), (3, week[1], True),
                             (4, week[1], False), (3, week[2], True)])
    got = {str(r.week_start): tuple(r)[1:] for r in upkeep.backtest_by_week(spark, base).collect()}
    assert got == {"2026-02-09": (1, 2, 1, None), "2026-02-16": (4, 0, 0, None)}
    assert upkeep.backtest_by_week(spark, write_log(spark, [(1, monday, True)])).count() == 0


def test_ablation_compares_every_feature_with_the_whole(spark):
    rows = {r.left_out: r for r in upkeep.feature_ablation(spark, folder("sf0.001")).collect()}
    assert set(rows) == {"none", *upkeep.FEATURE_FIELDS} and rows["none"].auc_loss == 0
    dropped = sum(rows["none"].width - rows[f].width for f in upkeep.FEATURE_FIELDS)
    assert dropped == rows["none"].width
    assert all(r.auc_loss == pytest.approx(rows["none"].auc - r.auc) for r in rows.values())


def test_promotion_keeps_the_better_model(spark):
    data, path = folder("sf0.01"), work_folder(spark, "promotion")
    rows = {r.model: r for r in upkeep.retrain_and_promote(spark, data, path).collect()}
    better = "retrained" if rows["retrained"].auc > rows["current"].auc else "current"
    assert [name for name, r in rows.items() if r.saved] == [better]
    validation = upkeep.as_log_rows(read_table(spark, data, "score_requests").where("label IS NOT NULL")).where(
        upkeep.holdout_side("impression_id") == upkeep.VALIDATION)
    found = upkeep.compare_bundles({"saved": ClickBundle.load(spark, path)}, validation)
    assert found["saved"] == pytest.approx(rows[better].auc, abs=1e-9)
    assert rows["current"].validation_rows == validation.count()

"""Device history, click notices, cut-offs and calibration against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clickcast.operators.combinations import combination_ctr
from clickcast.operators.history import label_from_notices, logged_requests, recent_activity, with_session_place
from clickcast.operators.rates import cross_fitted_rates
from clickcast.plans import serving
from clickcast.sources.schema import FEATURE_FIELDS
from clickcast.sources.tables import read_table
from tests.conftest import folder

START = datetime(2026, 3, 1)
LOG = "user string, impression_id long, received_at timestamp, label boolean"


def test_activity_counts_a_full_day_but_not_the_same_moment(spark):
    at = lambda hours: START + timedelta(hours=hours)
    rows = [("u", 1, at(0), True), ("u", 2, at(1), False), ("u", 3, at(25), None), ("u", 4, at(25), False), (None, 1, at(0), True),
            ("u", 2, at(2), True), ("U", 1, at(3), False)]  # request 2 comes again, clicked only then
    found = recent_activity(logged_requests(spark.createDataFrame(rows, LOG))).collect()
    assert Counter(tuple(r) for r in found) == Counter([
        ("u", 1, at(0), 0, 0), ("u", 2, at(1), 1, 1), ("u", 3, at(25), 1, 0), ("u", 4, at(25), 1, 0), (None, 1, at(0), None, None),
        ("U", 1, at(3), 0, 0)])


def test_sessions_end_after_a_gap(spark):
    minutes = [0, 30, 30, 61, 200, 229, 260]  # the second gap is longer than half an hour, and so are the fourth and the last
    rows = [("u", i, START + timedelta(minutes=m), False) for i, m in enumerate(minutes)] + [("v", 9, START, True), (None, 1, START, True)]
    found = with_session_place(logged_requests(spark.createDataFrame(rows, LOG))).collect()
    assert {(r.user, r.impression_id): (r.session, r.place) for r in found} == {
        ("u", 0): (1, 1), ("u", 1): (1, 2), ("u", 2): (1, 3), ("u", 3): (2, 1), ("u", 4): (3, 1), ("u", 5): (3, 2), ("u", 6): (4, 1), ("v", 9): (1, 1)}


def test_a_busy_device_is_counted_in_parts(spark):
    rng = random.Random(3)
    rows = [("busy" if i % 3 else f"u{i % 50}", i, START + timedelta(minutes=rng.randrange(6000)), rng.random() < 0.3) for i in range(3000)]
    found = {r.impression_id: (r.requests_24h, r.clicks_24h) for r in
             recent_activity(logged_requests(spark.createDataFrame(rows, LOG).repartition(6))).collect()}
    for user, i, time, _ in rows[::37]:
        before = [c for u, _, t, c in rows if u == user and time - timedelta(days=1) <= t < time]
        assert found[i] == (len(before), sum(before))


def test_notices_belong_to_the_latest_request_before_them(spark):
    rng = random.Random(5)
    users = ["a", "A", "a ", "busy", "busy", "busy", None]
    requests = [(rng.choice(users), i, START + timedelta(seconds=60 * rng.randrange(900)), "kept") for i in range(1500)]
    notices = [(rng.choice(users), START + timedelta(seconds=rng.randrange(56000))) for _ in range(400)]
    clicked = set()
    for user, time in notices:
        earlier = [at for u, _, at, _ in requests if u == user and at <= time]
        if user is not None and earlier and time - max(earlier) <= timedelta(minutes=30):
            clicked.add((user, max(earlier)))
    table = spark.createDataFrame(requests, "user string, impression_id long, received_at timestamp, clicked string")
    found = label_from_notices(table, spark.createDataFrame(notices, "user string, clicked_at timestamp")).collect()
    assert {r.impression_id: r.clicked for r in found} == {i: (user, at) in clicked for user, i, at, _ in requests}
    assert len(found) == 1500 and clicked
    last = [("a", 0, START, None)]
    for seconds, expected in ((1800, True), (1801, False), (-1, False)):
        notice = spark.createDataFrame([("a", START + timedelta(seconds=seconds))], "user string, clicked_at timestamp")
        assert label_from_notices(spark.createDataFrame(last, table.schema), notice).first().clicked is expected


def test_cutoffs_serve_the_likeliest_requests(spark):
    rng = random.Random(8)
    rows = [(round(rng.random(), 2), rng.random() < 0.2) for _ in range(437)]
    found = {r.percent: tuple(r)[1:] for r in serving.cutoff_table(spark.createDataFrame(rows, "probability double, label boolean")).collect()}
    falling, all_clicks = sorted((p for p, _ in rows), reverse=True), sum(c for _, c in rows)
    assert set(found) == set(range(1, 101))
    for percent, (cutoff, requests, clicks, ctr, share) in found.items():
        assert cutoff == falling[-(-percent * len(rows) // 100) - 1]
        served = [c for p, c in rows if p >= cutoff]
        assert (requests, clicks, ctr, share) == (len(served), sum(served), pytest.approx(sum(served) / len(served)), pytest.approx(sum(served) / all_clicks))
    nothing = spark.createDataFrame([], "probability double, label boolean")
    assert serving.cutoff_table(nothing).count() == 0
    unclicked = serving.cutoff_table(spark.createDataFrame([(0.5, False)], nothing.schema)).collect()
    assert len(unclicked) == 100 and {r.click_share for r in unclicked} == {None}


def pooled(points):
    """Runs (weight, mean) of a non-decreasing least-squares fit, pooling neighbours that fall."""
    runs = []
    for x, weight, mean in points:
        runs.append([weight, mean, [x]])
        while len(runs) > 1 and runs[-2][1] >= runs[-1][1]:
            weight, mean, places = runs.pop()
            before = runs[-1]
            before[1] = (before[0] * before[1] + weight * mean) / (before[0] + weight)
            before[0], before[2] = before[0] + weight, before[2] + places
    return {x: mean for _, mean, places in runs for x in places}


def test_calibration_is_the_best_rising_fit(spark):
    rng = random.Random(11)
    rows = [(round(rng.random(), 2), None) for _ in range(900)]
    rows = [(p, rng.random() < p / 3) for p, _ in rows]
    by_place = {}
    for p, label in rows:
        by_place.setdefault(p, []).append(label)
    fit = pooled([(p, len(own), sum(own) / len(own)) for p, own in sorted(by_place.items())])
    asked = sorted({0.0, 1.0, *fit, *(p + 0.005 for p in fit)})
    scored = spark.createDataFrame([(i, p) for i, p in enumerate(asked)], "impression_id long, probability double")
    labelled = spark.createDataFrame(rows, "probability double, label boolean")
    found = {r.probability: r.calibrated for r in serving.calibrate(scored, labelled).collect()}
    places = sorted(fit)
    for p, value in found.items():
        below, above = max((x for x in places if x <= p), default=places[0]), min((x for x in places if x >= p), default=places[-1])
        part = (p - below) / (above - below) if above > below else 0
        assert value == pytest.approx(fit[below] + part * (fit[above] - fit[below]), abs=1e-9)
    assert {r.calibrated for r in serving.calibrate(scored, labelled.limit(0)).collect()} == {None}


def test_calibrated_scores_follow_the_models_order(spark):
    data = folder("sf0.01")
    rows = serving.calibrated_scores(spark, data).collect()
    assert len(rows) == read_table(spark, data, "score_requests").count()
    ordered = [r.calibrated for r in sorted(rows, key=lambda r: (r.probability, r.calibrated))]
    assert ordered == sorted(ordered) and 0 <= ordered[0] and ordered[-1] <= 1
    assert len({(r.probability, r.calibrated) for r in rows}) == len({r.probability for r in rows})
    assert sum(ordered) / len(ordered) < 0.1 < sum(r.probability for r in rows) / len(rows)


def test_choose_cutoff_covers_every_percent(spark):
    rows = sorted(serving.choose_cutoff(spark, folder("odd")).collect())
    n = read_table(spark, folder("odd"), "score_requests").where("label is not null").count()
    assert [r.percent for r in rows] == list(range(1, 101)) and rows[-1].requests == n and rows[-1].click_share == 1
    assert all(a.cutoff >= b.cutoff and a.requests <= b.requests and a.clicks <= b.clicks for a, b in zip(rows, rows[1:]))
    assert all(r.requests >= r.percent * n / 100 for r in rows)


def test_rates_without_labels_and_combinations_of_nothing(spark):
    log = read_table(spark, folder("sf0.001"), "ad_requests")
    unlabelled = log.limit(20).withColumn("label", F.lit(None).cast("boolean"))
    rows = cross_fitted_rates(unlabelled).collect()
    assert len(rows) == 20 and all(r[f] is None for r in rows for f in FEATURE_FIELDS)
    assert cross_fitted_rates(log.limit(0)).count() == 0
    assert combination_ctr(log.limit(0)).count() == 0

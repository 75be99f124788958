"""Intervals of click rates and drift of click probabilities, against plain computations on small tables."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.operators.resampling import block_draws, ctr_intervals
from clickcast.operators.score_drift import daily_sketches, probability_shift
from clickcast.plans import upkeep
from clickcast.sources.tables import read_table
from tests.conftest import folder

LOG = "publisher string, user string, impression_id long, label boolean"


def test_draws_are_poisson_with_mean_one(spark):
    draws = np.array([r.draws for r in block_draws(spark).collect()])
    assert draws.shape == (1000, 200)
    assert draws.mean() == pytest.approx(1, abs=0.01) and draws.var() == pytest.approx(1, abs=0.02)


def test_intervals_fit_independent_devices_and_widen_for_like_minded_ones(spark):
    # Made-up requests, a tenth clicked: 'one' has a request per device, 'ten' devices that click on all of theirs or none.
    rows = [("one", f"u{i}", i, i % 10 == 0) for i in range(8000)]
    rows += [("ten", f"v{i // 10}", i, i // 10 % 10 == 0) for i in range(8000)]
    rows += [("rare", "w", 1, True), ("rare", None, 2, None), (None, None, 3, False)]
    got = {r.publisher: r for r in ctr_intervals(spark.createDataFrame(rows, LOG), "publisher").collect()}
    width = 2 * 1.96 * (0.1 * 0.9 / 8000) ** 0.5
    for name, factor in (("one", 1), ("ten", 10 ** 0.5)):
        r = got[name]
        assert (r.labelled, r.clicks) == (8000, 800) and r.low < r.ctr < r.high
        assert r.high - r.low == pytest.approx(width * factor, rel=0.25)
    assert tuple(got["rare"])[1:] == (1, 1, 1.0, None, None) and tuple(got[None])[1:] == (1, 0, 0.0, None, None)


def largest_difference(a, b):
    points = np.concatenate([a, b])
    below = lambda x: np.searchsorted(np.sort(x), points, side="right") / len(x)
    return np.abs(below(a) - below(b)).max()


def test_shift_is_the_largest_difference_of_the_distributions(spark):
    rng = np.random.default_rng(5)
    known = np.round(rng.beta(2, 5, 20_000), 2)  # many ties
    first = date(2026, 3, 1)
    days = {first + timedelta(days=i): np.round(rng.beta(2 + i / 4, 5, 5000), 2) for i in (0, 1, 2, 9)} | {None: rng.random(50)}
    frame = lambda day, values: [(day, float(x)) for x in values]
    scored = spark.createDataFrame([r for day, x in days.items() for r in frame(day, x)] + [(first, None)], "at date, probability double")
    reference = spark.createDataFrame(frame(None, known), "at date, probability double")
    got = {r.day: r for r in probability_shift(daily_sketches(scored, F.col("at")), reference).collect()}
    assert got.keys() == days.keys() and got[None].shift_7d is None
    for day, values in days.items():
        assert got[day].rows == len(values)
        assert got[day]["median"] == pytest.approx(np.median(values), abs=0.011 if day else 0.1)
        assert got[day].shift == pytest.approx(largest_difference(known, values), abs=0.02)
        if day:
            recent = np.concatenate([x for d, x in days.items() if d and timedelta(0) <= day - d < timedelta(days=7)])
            assert got[day].shift_7d == pytest.approx(largest_difference(known, recent), abs=0.02)


def test_shift_without_reference_or_requests(spark):
    scored = spark.createDataFrame([(date(2026, 3, 1), 0.5)], "at date, probability double")
    row = probability_shift(daily_sketches(scored, F.col("at")), scored.limit(0)).first()
    assert (row.rows, row["median"], row.shift, row.shift_7d) == (1, 0.5, None, None)
    assert probability_shift(daily_sketches(scored.limit(0), F.col("at")), scored).count() == 0


def test_shift_of_the_scoring_requests(spark):
    data = folder("odd")
    rows = upkeep.probability_shift_by_day(spark, data).collect()
    assert sum(r.rows for r in rows) == read_table(spark, data, "score_requests").count()
    assert all(0 < r.low <= r["median"] <= r.high < 1 and 0 <= r.shift <= 1 for r in rows)

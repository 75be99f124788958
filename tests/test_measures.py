"""Class weights, AUCs, the quality report, approximate counts and the hold-out split,
checked on small rows built here and against brute-force versions on the tables."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickcast.operators import evaluation, sketches
from clickcast.operators.split import holdout_side
from clickcast.operators.weights import class_counts, with_class_weights
from clickcast.plans import reports
from clickcast.sources.tables import read_table
from tests.conftest import folder


def weights_of(spark, labels):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], "i int, label double")
    return [r.weight for r in with_class_weights(df).orderBy("i").collect()]


def test_class_weights_examples(spark):
    assert weights_of(spark, [1.0, 0.0, 0.0, 0.0]) == [0.75, 0.25, 0.25, 0.25]
    assert weights_of(spark, [1.0, 0.0, 0.0, None]) == [0.5, 0.5, 0.5, None]
    assert weights_of(spark, [0.0, 0.0]) == [0.0, 0.0]


def test_class_weights_balance_on_table(spark):
    ads = read_table(spark, folder("sf0.01"), "ad_requests").where(F.col("label").isNotNull())
    w = with_class_weights(ads.select(F.col("label").cast("double").alias("label")))
    sums = {r.label: r.s for r in w.groupBy("label").agg(F.sum("weight").alias("s")).collect()}
    assert sums[1.0] == pytest.approx(sums[0.0], rel=1e-9)


def test_class_counts_of_no_rows(spark):
    empty = spark.createDataFrame([], "label boolean")
    row = class_counts(empty).first()
    assert (row.negatives, row.positives, row.null_labels, row.rows, row.ratio) == (0, 0, 0, 0, None)


def test_exact_auc_example_with_tie(spark):
    counts = spark.createDataFrame(
        [("f", 0.1, 0.0, 1.0), ("f", 0.4, 1.0, 1.0), ("f", 0.8, 1.0, 0.0)], "g string, score double, p double, n double"
    )
    assert evaluation.auc_from_counts(counts, "g", "score").first().auc == pytest.approx(0.875)
    assert evaluation.binned_auc_from_counts(counts, "g", "score").first().auc == pytest.approx(0.875)


def test_auc_is_null_with_one_class(spark):
    counts = spark.createDataFrame([("f", 0.1, 0.0, 3.0)], "g string, score double, p double, n double")
    assert evaluation.auc_from_counts(counts, "g", "score").first().auc is None


def _brute_force_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    total = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_field_auc_matches_pairwise_definition(spark):
    rows = [("a", 1.0), ("a", 0.0), ("b", 0.0), ("b", 0.0), ("c", 1.0), (None, 1.0), (None, 0.0), ("c", 0.0),
            ("c", 1.0)]
    df = spark.createDataFrame(rows, "publisher string, label double").withColumn("label", F.col("label").cast("boolean"))
    got = evaluation.field_auc(df, features=("publisher",)).first().auc
    by_value = {}
    for v, y in rows:
        by_value.setdefault(v, []).append(y)
    rate = {v: sum(ys) / len(ys) for v, ys in by_value.items()}
    assert got == pytest.approx(_brute_force_auc([(rate[v], y) for v, y in rows]))


def test_binned_auc_close_to_exact_on_table(spark):
    data = folder("sf0.01")
    exact = {r.feature: r.auc for r in reports.field_auc(spark, data).collect()}
    binned = {r.feature: r.auc for r in reports.roc_auc_binned(spark, data).collect()}
    assert exact.keys() == binned.keys()
    for f in exact:
        assert binned[f] == pytest.approx(exact[f], abs=0.005)


def test_quality_report_published_arithmetic(spark):
    counts = spark.createDataFrame([(12066, 2112, 971760, 13903)], "tp long, fp long, tn long, fn long")
    r = evaluation.quality_report(counts).first()
    assert round(r.accuracy, 6) == 0.983982
    assert round(r.precision_true, 6) == 0.851037
    assert round(r.precision_false, 6) == 0.985895
    assert round(r.recall_true, 6) == 0.464631
    assert round(r.recall_false, 6) == 0.997831


def test_quality_report_zero_denominators(spark):
    counts = spark.createDataFrame([(0, 0, 5, 2)], "tp long, fp long, tn long, fn long")
    r = evaluation.quality_report(counts).first()
    assert r.precision_true is None and r.recall_true == 0.0


def test_holdout_split_matches_md5_rule(spark):
    ids = [1126504498683285, 0, 7, 2251799813685248]
    df = spark.createDataFrame([(i,) for i in ids], "impression_id long")
    got = {r.impression_id: r.side for r in df.select("impression_id", holdout_side("impression_id").alias("side")).collect()}
    for i in ids:
        h = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16)
        assert got[i] == ("train" if h % 100 < 80 else "validation")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_users_within_bounds(spark, scale):
    ads = read_table(spark, folder(scale), "ad_requests")
    exact = {(r.publisher): (r.rows, r.users) for r in ads.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("user").alias("users")).collect()}
    got = {r.publisher: (r.rows, r.users) for r in sketches.approx_distinct_by(ads, "publisher", "user").collect()}
    assert got.keys() == exact.keys()
    for p, (rows, users) in exact.items():
        assert got[p][0] == rows
        if users < 100:
            assert got[p][1] == users
        else:
            assert abs(got[p][1] - users) <= 0.05 * users


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_users_within_bounds(spark, scale):
    ads = read_table(spark, folder(scale), "ad_requests").repartition(7)
    total = ads.count()
    exact = Counter({r.user: r.n for r in ads.where(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("n")).collect()})
    got = {r.user: r.rows for r in sketches.frequent_values(ads, "user").collect()}
    for user, n in exact.items():
        if n >= 0.001 * total:
            assert user in got
        if n < 0.0005 * total:
            assert user not in got
    for user, estimate in got.items():
        assert abs(estimate - exact[user]) <= 0.0005 * total


def test_frequent_values_of_a_column_wider_than_the_sketch(spark):
    # Made-up column: a few values hold 0.2 % of the rows each, 300,000 others one row each.
    df = spark.range(400_000).repartition(7).select(
        F.when(F.col("id") % 4 == 0, F.concat(F.lit("hot"), (F.col("id") % 97).cast("string"))).otherwise(F.col("id").cast("string")).alias("user"))
    total, got = 400_000, {r.user: r.rows for r in sketches.frequent_values(df, "user", tracked=20_000).collect()}
    assert set(got) == {f"hot{i}" for i in range(97)}
    assert all(abs(n - total / 4 / 97) <= 0.0005 * total for n in got.values())


def test_an_empty_user_counts_as_one(spark):
    df = spark.createDataFrame([("p", u) for u in ("", "a", "b", None, "a")], "publisher string, user string")
    assert [tuple(r) for r in sketches.approx_distinct_by(df, "publisher", "user").collect()] == [("p", 5, 3)]


def test_sum_before_matches_running_sum(spark):
    import random

    rng = random.Random(11)
    rows = [(f"g{rng.randrange(3)}", float(i), float(rng.randrange(5))) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, score double, n double").repartition(9)
    got = {(r.g, r.score): r.before for r in evaluation.sum_before(df, "g", "score", "n", "before").collect()}
    running = {}
    for g, score, n in sorted(rows, key=lambda r: (r[0], r[1])):
        assert got[(g, score)] == running.get(g, 0.0)
        running[g] = running.get(g, 0.0) + n

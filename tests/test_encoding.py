"""Vocabulary ranking, index lookup and vectors on small rows and against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickcast.operators.encoding import Encoder, index_column
from clickcast.operators.vocabulary import number_within, rank_values, vocabulary_layout
from clickcast.sources.tables import read_table
from tests.conftest import folder


def test_fixture_vocabulary_and_unseen_values(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "publisher string")
    encoder = Encoder.fit(train, features=("publisher",), cleaned=True)
    vocab = {r.value: r.idx for r in encoder.vocabulary.collect()}
    assert vocab == {"c": 0, "a": 1, "b": 2}
    assert encoder.width == 4
    new = spark.createDataFrame([(0, "c"), (1, "zz"), (2, None)], "i int, publisher string")
    got = [r[index_column("publisher")] for r in encoder.index(new, cleaned=True).orderBy("i").collect()]
    assert got == [0, 3, 3]


def test_empty_string_is_a_category(spark):
    train = spark.createDataFrame([("",), ("",), ("x",)], "interests string")
    encoder = Encoder.fit(train, features=("interests",), cleaned=True)
    assert {r.value: r.idx for r in encoder.vocabulary.collect()} == {"": 0, "x": 1}
    vec = encoder.vectors(train, cleaned=True).select(F.unwrap_udt("features").alias("v")).collect()
    assert all(sum(row.v.values or []) == 1.0 for row in vec)


def test_distributed_numbering_matches_sort(spark):
    rng = random.Random(7)
    rows = [(f"g{rng.randrange(3)}", rng.randrange(50), f"v{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, n long, value string").repartition(11)
    got = {(r.g, r.value): r.pos for r in number_within(df, "g", [F.desc("n"), F.asc("value")], "pos").collect()}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for i, r in enumerate(ordered):
            assert got[(g, r[2])] == i


def test_ranking_uses_code_point_order(spark):
    counts = spark.createDataFrame([("f", "b", 1), ("f", "B", 1), ("f", "é", 1), ("f", "a", 1), ("f", "z", 2)],
                                   "feature string, value string, n long")
    got = [r.value for r in rank_values(counts).orderBy("idx").collect()]
    assert got == ["z", "B", "a", "b", "é"]


def test_layout_keeps_features_without_values(spark):
    vocab = spark.createDataFrame([("network", "Orange", 3, 0)], "feature string, value string, n long, idx int")
    layout = {r.feature: r for r in vocabulary_layout(vocab, ("network", "type")).collect()}
    assert (layout["network"].k, layout["network"].width, layout["network"].offset) == (1, 2, 0)
    assert (layout["type"].k, layout["type"].width, layout["type"].offset) == (0, 1, 2)


def test_every_vector_has_nine_ones_and_rows_are_kept(spark):
    ads = read_table(spark, folder("odd"), "ad_requests")
    encoder = Encoder.fit(ads)
    vectors = encoder.vectors(ads).select(F.unwrap_udt("features").alias("v"))
    assert vectors.count() == ads.count()
    bad = vectors.where((F.size(F.col("v.indices")) != 9) | (F.col("v.size") != encoder.width)).count()
    assert bad == 0


def test_wide_vocabulary_uses_shuffle_join_and_same_indexes(spark):
    ads = read_table(spark, folder("sf0.01"), "ad_requests")
    narrow = Encoder.fit(ads)
    wide = Encoder.from_vocabulary(narrow.vocabulary, broadcast_limit=100)
    a = narrow.slots(ads).select("impression_id", "slots")
    b = wide.slots(ads).select("impression_id", "slots")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_encoding_plan_keeps_request_side_unshuffled(spark):
    ads = read_table(spark, folder("sf0.01"), "ad_requests")
    encoder = Encoder.fit(ads)
    plan = encoder.slots(ads)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_wide_lookup_spreads_nulls_and_keeps_indexes_on_odd_rows(spark):
    ads = read_table(spark, folder("odd"), "ad_requests")
    score = read_table(spark, folder("odd"), "score_requests")
    narrow = Encoder.fit(ads)
    wide = Encoder.from_vocabulary(narrow.vocabulary, broadcast_limit=10)
    a = narrow.slots(score).select("impression_id", "slots")
    b = wide.slots(score).select("impression_id", "slots")
    assert b.count() == score.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

"""The kept vocabulary equals one fitted on the whole log, however the days come in."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from clickcast.operators.vocabulary import fit_vocabulary
from clickcast.operators.vocabulary_state import counted_values, update_vocabulary
from clickcast.session import new_version, work_folder
from clickcast.sources.tables import read_table
from tests.conftest import folder


def same(a, b):
    return a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


def test_days_in_any_order_give_the_vocabulary_of_the_whole_log(spark):
    log = read_table(spark, folder("odd"), "ad_requests")
    undated = log.limit(7).withColumn("received_at", F.lit(None).cast("timestamp"))
    log, path = log.union(undated), work_folder(spark, "kept-vocabulary")
    late, early = log.where("received_at >= '2026-02-12'"), log.where("received_at < '2026-02-12' or received_at is null")
    assert same(update_vocabulary(late, path), fit_vocabulary(late))
    early.limit(3).write.parquet(f"{new_version(spark, path)}/counts")  # an update that did not end
    assert same(update_vocabulary(early, path), fit_vocabulary(log))
    assert same(update_vocabulary(log, path), fit_vocabulary(log))  # nothing new, nothing counted twice
    counts, days = counted_values(spark, path)
    assert days.count() == log.select(F.to_date("received_at")).distinct().count()
    assert update_vocabulary(log.limit(0), work_folder(spark, "nothing")).count() == 0


def test_only_new_days_are_read(spark):
    log = read_table(spark, folder("sf0.001"), "ad_requests")
    path = work_folder(spark, "kept-vocabulary")
    before = {(r.feature, r.value): r.n for r in update_vocabulary(log, path).collect()}
    other = log.limit(1).withColumns({"publisher": F.lit("new.example"), "received_at": F.lit(datetime(2027, 1, 1))})
    changed = log.withColumn("publisher", F.lit("rewritten.example")).union(other)  # old days are taken as counted
    after = {(r.feature, r.value): r.n for r in update_vocabulary(changed, path).collect()}
    assert after["publisher", "new.example"] == 1 and ("publisher", "rewritten.example") not in after
    assert sum(after.values()) == sum(before.values()) + 9 - sum(other.first()[f] is None for f in ("appOrSite", "user"))

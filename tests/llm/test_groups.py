"""Exact and near duplicates against brute force, shards by their laws."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.llm import near_duplicates as near
from clickcast.llm.components import connected_components
from clickcast.llm.exact_duplicates import FREQUENT_SHARE, bucket_directory, exact_duplicates, look_up, without_exact_duplicates
from clickcast.llm.near_duplicates import fast_similarity_sketch, near_duplicates, spanning_links, without_near_duplicates
from clickcast.llm.sharding import byte_splitters, shard_by_bytes, text_order_key
from tests.llm.conftest import edited, prose


def shingle_set(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_exact_duplicates_match_brute_force(documents):
    rows = [(r["doc_id"], r["text"] or "") for r in documents.collect()]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text)].append((-len(text), doc is None, doc or 0, doc))
    expected = Counter()
    for text, members in groups.items():
        for member in members:
            expected[member[3], min(members)[3], len(members), hashlib.sha256(text.encode()).hexdigest()] += 1
    found = exact_duplicates(documents, capacity=3).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])


def test_buckets_split_until_none_is_overfull(spark):
    keys = spark.range(4000).select(F.xxhash64("id").alias("key"))
    directory, depth = bucket_directory(keys, capacity=130)
    filled = keys.join(directory, F.shiftrightunsigned("key", 64 - depth) == F.col("slot")).groupBy("bucket").count()
    sizes = [r["count"] for r in filled.collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 130
    assert len(sizes) < 2 ** depth  # only overfull buckets were split


def test_entries_are_found_in_their_bucket_only(spark):
    index = spark.createDataFrame([(0, 5, "a", 90_000), (1, 9, "b", 2), (1, 9, "c", 1)], "bucket long, key long, digest string, group_size long")
    assert 2 < FREQUENT_SHARE * 90_003  # one entry is frequent and two are not
    rows = [(0, 5, "a"), (0, 5, "a"), (1, 9, "b"), (1, 9, "c"), (0, 9, "b"), (1, 5, "a")]  # the last two were led to wrong buckets
    found = look_up(spark.createDataFrame(rows, "bucket long, key long, digest string"), index).collect()
    assert Counter((r["bucket"], r["digest"], r["group_size"]) for r in found) == {(0, "a", 90_000): 2, (1, "b", 2): 1, (1, "c", 1): 1}


@pytest.mark.parametrize("block", [near.BLOCK_SHINGLES, 900])
def test_near_duplicates_match_brute_force(documents, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block)
    rows = documents.where("doc_id is not null and doc_id != 1").collect()
    sets = {r["doc_id"]: shingle_set(r["text"]) for r in rows}
    component = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {doc: new if c == old else c for doc, c in component.items()}
    found = {r["doc_id"]: r for r in near_duplicates(documents.where("doc_id is null or doc_id != 1")).collect() if r["doc_id"] is not None}
    assert {doc: (r["n_shingles"], r["component_id"], r["kept"]) for doc, r in found.items()} == {
        doc: (len(sets[doc]), component[doc], component[doc] == doc) for doc in sets}


def test_large_clusters_send_only_what_differs_from_the_hub_to_all_blocks(spark):
    members = spark.createDataFrame([(0, doc, 10, 5) for doc in range(500)], "hub long, doc long, n_shingles long, blocks long")
    links = spark.createDataFrame([(0, doc, 0) for doc in range(1, 490)], "hub long, a long, b long")
    first = Counter(r.doc for r in near.tasks_with_hub(members).collect())
    assert first == {**dict.fromkeys(range(1, 500), 1), 0: 5}
    tasks = near.tasks_without_hub(members, links).collect()
    assert len(tasks) == 499 + 10 * 5 + 5  # all once, the ten that differ in every block, and the hub there
    groups = defaultdict(set)
    for r in tasks:
        groups[r.part, r.other].add(r.doc)
    assert all(any({a, b} <= group for group in groups.values()) for a in range(490, 500) for b in range(500))


def test_rows_without_id_or_with_a_repeated_id_are_answered(documents):
    found = near_duplicates(documents).where("doc_id is null or doc_id = 1").collect()
    assert len(found) == 5
    assert all(r["kept"] for r in found if r["doc_id"] is None)


def test_rows_are_linked_by_text_where_ids_repeat_or_are_missing(spark, tmp_path):
    first, second, third = (prose(seed, 80) for seed in (501, 502, 503))
    rows = [(1, first), (2, edited(first, 1, 1)), (2, second), (None, edited(second, 2, 1)), (None, third), (None, edited(third, 3, 1)),
            (3, prose(504, 80)), (3, prose(504, 80))]
    path = str(tmp_path / "rows")
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(path)
    found = near_duplicates(spark.read.parquet(path)).collect()
    assert Counter((r["doc_id"], r["component_id"], r["kept"]) for r in found) == Counter([
        (1, 1, True), (2, 1, False), (2, 2, True), (None, 2, False), (None, None, True), (None, None, False), (3, 3, True), (3, 3, False)])
    assert {r["text"] for r in without_near_duplicates(spark.read.parquet(path)).collect()} == {first, second, third, rows[6][1]}


def test_every_coordinate_is_filled_and_estimates_similarity():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 63, 1500, dtype=np.uint64)
    for size in (1, 2, 50, 1000):
        assert (fast_similarity_sketch(values[:size]) != np.iinfo(np.uint64).max).all()
    equal = fast_similarity_sketch(values[:1200]) == fast_similarity_sketch(values[300:])
    assert abs(equal.mean() - 0.6) < 0.2


def test_spanning_links_join_what_is_similar():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 100, dtype=np.uint64)
    sets = [base[:90], base[10:], base[70:], rng.integers(0, 1 << 63, 40, dtype=np.uint64), base[5:95]]
    roots = spanning_links([np.unique(s) for s in sets], 75)
    assert roots[0] == roots[1] == roots[4] and len({roots[0], roots[2], roots[3]}) == 3


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(201, 202), (202, 203), (203, 201), (300, 300)]
    rng.shuffle(links)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{100 + i: 100 for i in range(40)}, 201: 201, 202: 201, 203: 201}


@pytest.mark.parametrize("shards", [1, 4])
def test_shards_have_equal_bytes_and_gapless_slots(documents, shards):
    text = F.coalesce("text", F.lit(""))
    rows = documents.where(F.char_length(text) < 3000).select(
        "doc_id", F.octet_length(text).alias("size"), text_order_key(text, F.col("doc_id")).alias("key"))
    placed = shard_by_bytes(rows, shards).collect()
    assert len(placed) == rows.count()
    sizes, slots = Counter(), defaultdict(list)
    for r in placed:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(shards))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in placed)


@pytest.mark.parametrize("shards", [2, 5, 8])
def test_boundaries_are_as_close_to_equal_bytes_as_exact_sums_allow(spark, shards):
    rng = random.Random(shards)
    rows = [(rng.randrange(-(1 << 63), 1 << 63) if i % 3 else 77, rng.choice((1, 5, 40, 900))) for i in range(3000)]  # a third has one key
    ordered, below, sums = sorted(rows), 0, {}
    for key, size in ordered:
        sums.setdefault(key, below)
        below += size
    for j, splitter in enumerate(byte_splitters(spark.createDataFrame(rows, "key long, size long"), shards), 1):
        target = below * j / shards
        closest = min(abs(before - target) for before in (*sums.values(), below))
        found = sum(size for key, size in rows if key < splitter)
        assert abs(found - target) <= max(closest, 0.001 * below / shards)


def test_shards_keep_columns_of_any_name(spark):
    names = ("part", "place", "base", "row", "count", "shard")
    rows = spark.range(50).select(F.xxhash64("id").alias("key"), F.lit(3).alias("size"), *[F.col("id").alias(name) for name in names])
    placed = shard_by_bytes(rows, 4)
    assert placed.columns == ["key", "size", *names[:-1], "shard", "slot"]
    assert all(r["part"] == r["place"] == r["base"] == r["row"] and r["shard"] < 4 for r in placed.collect())


def test_one_text_for_all_rows_is_spread_over_shards(spark):
    rows = spark.range(4000).select("id", F.lit(10).alias("size"), text_order_key(F.lit("same"), F.col("id")).alias("key"))
    counts = [r["count"] for r in shard_by_bytes(rows, 8).groupBy("shard").count().collect()]
    assert len(counts) == 8 and max(counts) - min(counts) <= 2


def test_kept_rows_keep_their_columns(documents):
    distinct = without_exact_duplicates(documents)
    assert distinct.columns == documents.columns
    assert distinct.count() == exact_duplicates(documents).where("kept").count()
    assert without_near_duplicates(documents).count() == near_duplicates(documents).where("kept").count()


def test_empty_tables_give_no_rows(no_documents):
    assert exact_duplicates(no_documents).count() == 0
    assert near_duplicates(no_documents).count() == 0
    rows = no_documents.select("doc_id", F.lit(1).alias("size"), F.xxhash64("text").alias("key"))
    assert shard_by_bytes(rows, 8).count() == 0

"""Nearest vectors and ranked search against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.llm import jobs, ranked_search
from clickcast.llm.nearest_vectors import HashTables, nearest_vectors
from clickcast.llm.ranked_search import search_documents
from tests.conftest import folder
from tests.llm.conftest import prose

VECTORS = "vec_id long, embedding array<float>, score string"


def nearest_by_hand(rows, queries, k):
    """Every comparison; rows are (id, vector), usable and with distinct ids."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for query in queries:
        own = vectors[ids == query][0]
        far = np.sqrt(((vectors - own) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, far)) if ids[i] != query][:k]
        out[query] = [(int(ids[i]), float(far[i])) for i in order]
    return out


def test_neighbours_of_the_vectors_table(spark):
    data = folder("sf0.01")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data}/embeddings.parquet").collect()
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    expected = nearest_by_hand(rows, [i for i, _ in rows if i % 100 == 0], 10)
    found = {(r.query_id, r.rank): (r.vec_id, pytest.approx(r.score, abs=1e-12)) for r in jobs.vector_neighbours(spark, data).collect()}
    assert set(found) == {(query, rank) for query in expected for rank in range(1, 11)}
    right = sum(found[query, rank] in near for query, near in expected.items() for rank in range(1, 11))
    assert right >= 0.9 * len(found)


def test_close_neighbours_are_found_with_few_visits(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 24))
    rows = [(i, (centres[i % 60] + 0.05 * rng.normal(size=24)).tolist()) for i in range(3000)]
    vectors = spark.createDataFrame([(*row, None) for row in rows], VECTORS).repartition(4)
    expected = nearest_by_hand(rows, range(0, 3000, 50), 10)
    found = nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()
    right = sum(r.vec_id == expected[r.query_id][r.rank - 1][0] for r in found)
    assert len(found) == 600 and right >= 0.9 * 600


def test_visits_follow_the_chance_to_meet_a_neighbour():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(400, 16))
    near = rng.normal(size=(400, 16))
    near = rows + near / np.linalg.norm(near, axis=1, keepdims=True)  # neighbours at distance 1
    tables = HashTables(16, 1.0)
    visits = tables.visits_needed(rows[:50])
    query, table, bucket = tables.probes(rows, visits)
    visited = set(zip(query.tolist(), table.tolist(), bucket.tolist()))
    held = tables.buckets(tables.cells(near)[0]).tolist()
    met = np.mean([any((i, t, b) in visited for t, b in enumerate(own)) for i, own in enumerate(held)])
    assert 0.9 <= met <= 1 and visits < 8 * 3**6 / 2


def test_odd_vectors_ties_and_copies(spark):
    same = [1.0, 0.0]
    rows = [(i, same) for i in range(30)] + [(0, same), (40, [2.0, 0.0]), (41, None), (42, [0.0, 0.0]), (43, [1.0, None]),
            (44, [float("nan"), 1.0]), (45, [float("inf"), 1.0]), (46, []), (47, [1.0, 2.0, 3.0]), (None, same), (48, [9.0, 9.0])]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], VECTORS).repartition(3)
    found = {}
    for r in nearest_vectors(vectors, vectors, k=4).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == {*range(30), 40, 48}
    assert found[0] == [(1, 1, 0.0), (2, 2, 0.0), (3, 3, 0.0), (4, 4, 0.0)]
    assert found[2] == [(1, 0, 0.0), (2, 1, 0.0), (3, 3, 0.0), (4, 4, 0.0)]
    assert found[40] == [(i + 1, i, 1.0) for i in range(4)]
    few = vectors.where("vec_id >= 28")
    assert [r.vec_id for r in nearest_vectors(few, few.where("vec_id = 48")).orderBy("rank").collect()] == [40, 28, 29]
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0
    assert nearest_vectors(vectors, vectors.limit(0)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked_by_hand(docs, items, k=10):
    """Scores every document for every item, in whole numbers."""
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    counts = [(doc, own) for doc, own in counts if own]
    n, words = len(counts), sum(sum(own.values()) for _, own in counts)
    held = Counter(term for _, own in counts for term in own)
    out = Counter()
    for item, text in set(items):
        scores = []
        for doc, own in counts:
            length = 100 - 75 + 75 * sum(own.values()) * n // words
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * length))
                                for t in terms(text) if own[t]), doc is None, doc or 0, doc))
        for rank, (score, *_, doc) in enumerate(sorted(scores, key=lambda s: s[:3])[:k], 1):
            if score < 0:
                out[item, rank, doc, -score] += 1
    return out


@pytest.mark.parametrize("block, window", [(1 << 20, 1 << 12), (500, 8)])
def test_ranked_search_scores_like_a_full_comparison(spark, documents, monkeypatch, block, window):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(ranked_search, "WINDOW", window)
    docs = [(r.doc_id, r.text) for r in documents.collect()]
    items = [(1, prose(3, 40)), (2, prose(9, 200, "es")), (3, None), (4, ""), (5, "the the THE, one; 12"), (6, "中文 é́"), (7, "nowhere 9x9"),
             (8, docs[20][1]), (8, docs[20][1]), (None, "a b"), (9, "x" * 30000)]
    table = spark.createDataFrame([(*item, 1) for item in items], "item_id long, text string, doc_id int")
    found = Counter(tuple(r) for r in search_documents(documents, table).select("item_id", "rank", "doc_id", "score").collect())
    assert found == ranked_by_hand(docs, items)


def test_blocks_skip_documents_that_cannot_get_far_enough():
    texts = [prose(i, 60) for i in range(300)]
    queries = ranked_search.QueryTerms([1], [prose(1000, 30)])
    import pyarrow as pa

    words = ranked_search.split_words(pa.array(texts), plain=True)
    term, doc, times = queries.postings(words)
    sizes = np.diff(words.bounds)
    known = ranked_search.Statistics(
        {-1: 300, -2: int(sizes.sum()), **dict(enumerate(np.bincount(term, minlength=len(queries.keys)).tolist()))}, len(queries.keys))
    block = ranked_search.Block(pa.array(range(300)), sizes, term, doc, times, known)
    own, often = queries.of[0]
    places, scores = block.search(own, known.weights[own] * often, 300, np.zeros(0, np.int64))
    best = np.sort(scores)[::-1]
    again, few = block.search(own, known.weights[own] * often, 5, best[:5])
    assert sorted(few.tolist(), reverse=True) == best[:5].tolist() and set(again) <= set(places)


def test_search_of_empty_tables(spark, documents, no_documents):
    items = spark.createDataFrame([(1, "the ing")], "item_id long, text string")
    assert search_documents(no_documents, items).count() == 0
    assert search_documents(documents, items.limit(0)).count() == 0
    assert search_documents(documents.where(F.col("text").isNull()), items).count() == 0

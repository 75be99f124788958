"""Nearest vectors by multiprobe p-stable hashing.

A hash function projects a vector on a random direction and cuts the line into cells; several of them
name a bucket of a table. For a neighbour at a given distance the chance to lie in a cell follows from
the normal distribution, so the buckets around a query's own, in all tables, can be visited in order of
their chance to hold a neighbour. What the visited buckets of all tables hold is measured exactly.

Two numbers are fitted on a bounded sample of queries, by comparing them with every vector: the distance
at which neighbours lie, which sets the width of the cells, and the number of buckets to visit. Queries go
to the workers in blocks of bounded size and every block meets all vectors where they lie; only the best
of each task are exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcast.llm.tables import stored
from clickcast.llm.words import mix

TABLES, FUNCTIONS = 8, 6
#: Width of a cell, in distances at which neighbours lie.
CELL = 1.8
#: Sampled queries that are compared with all vectors, and the share of neighbours that visits should reach.
SAMPLE, REACH = 64, 0.96
#: Queries that go to the workers at once, and those that are measured against a batch at once.
QUERY_BLOCK, QUERY_STEP = 1 << 14, 1 << 9
FOUND_SCHEMA = "query long, query_id long, vec_id long, score double"

_STEPS = np.array(list(product((-1, 0, 1), repeat=FUNCTIONS)))


def usable_vectors(ids: pa.Array, vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows that take part: ``size`` finite components, not all of them zero."""
    whole = pc.and_(pc.is_valid(ids), pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False))
    ids, vectors = ids.filter(whole), vectors.filter(whole)
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    sound = np.isfinite(rows).all(axis=1) & (rows != 0).any(axis=1)
    return ids.to_numpy(zero_copy_only=False).astype(np.int64)[sound], rows[sound]


def _normal_below(x: np.ndarray) -> np.ndarray:
    """The standard normal distribution function, to four digits, which is enough to order buckets."""
    t = 1 / (1 + 0.33267 * np.abs(x))
    tail = np.exp(-x * x / 2) / np.sqrt(2 * np.pi) * t * (0.4361836 + t * (-0.1201676 + t * 0.9372980))
    return np.where(x > 0, 1 - tail, tail)


class HashTables:
    """The hash functions of all tables, for neighbours at ``distance``."""

    def __init__(self, size: int, distance: float):
        rng = np.random.default_rng(12)
        self.distance, self.width = distance, CELL * distance
        self.directions = rng.normal(size=(size, TABLES * FUNCTIONS))
        self.shifts = rng.uniform(0, self.width, TABLES * FUNCTIONS)
        self.weights = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)

    def cells(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell of each row in each table and function, and the place within it."""
        places = (rows @ self.directions + self.shifts).reshape(-1, TABLES, FUNCTIONS)
        cells = np.floor(places / self.width)
        return cells.astype(np.int64), places - cells * self.width

    def buckets(self, cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.uint64) * self.weights).sum(axis=-1, dtype=np.uint64)

    def chances(self, places: np.ndarray) -> np.ndarray:
        """For each query, table and step to a bucket around its own: the chance that a neighbour lies there."""
        edges = np.stack([(step * self.width - places) / self.distance for step in (-1, 0, 1, 2)], axis=-1)
        cell = np.log(np.maximum(np.diff(_normal_below(edges), axis=-1), 1e-12))
        return np.exp(sum(cell[:, :, k, _STEPS[:, k] + 1] for k in range(FUNCTIONS)))

    def visits_needed(self, rows: np.ndarray) -> int:
        """How many buckets to visit so that a neighbour of ``rows`` is met with a chance of REACH on average."""
        reached = np.zeros(TABLES * len(_STEPS))
        for _, places in (self.cells(row[None]) for row in rows):
            chances = self.chances(places)[0]
            order = np.argsort(-chances, axis=None)
            missed = np.ones(len(order))
            for table in range(TABLES):
                missed *= np.maximum(0, 1 - np.cumsum(np.where(order // len(_STEPS) == table, chances.ravel()[order], 0)))
            reached += (1 - missed) / len(rows)
        return int(min(np.searchsorted(reached, REACH) + 1, len(reached)))

    def probes(self, rows: np.ndarray, visits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, table and bucket of the ``visits`` likeliest buckets of each query."""
        cells, places = self.cells(rows)
        chances = self.chances(places).reshape(len(rows), -1)
        likely = np.argpartition(-chances, visits - 1, axis=1)[:, :visits]
        query = np.repeat(np.arange(len(rows)), visits)
        table, step = np.divmod(likely.ravel(), len(_STEPS))
        return query, table, self.buckets(cells[query, table] + _STEPS[step])


class Queries:
    """A block of queries with the buckets they visit; without ``tables`` they meet every vector."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, first: int, tables: HashTables | None = None, visits: int = 0):
        self.ids, self.rows, self.first, self.tables = ids, rows, first, tables
        self.norms, self.steps = (rows * rows).sum(axis=1), []
        for at in range(0, len(rows), QUERY_STEP) if tables else ():
            query, table, bucket = tables.probes(rows[at:at + QUERY_STEP], visits)
            order = np.lexsort((query, bucket, table))
            bounds = np.searchsorted(table[order], np.arange(TABLES + 1))
            self.steps.append([(bucket[order][a:b], query[order][a:b]) for a, b in zip(bounds, bounds[1:])])

    def candidates(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each step of queries, its start and the squared distances to those ``rows`` that it meets (else infinite)."""
        norms = (rows * rows).sum(axis=1)
        members = []
        if self.tables:
            for own in self.tables.buckets(self.tables.cells(rows)[0]).T:
                order = np.argsort(own)
                starts = np.flatnonzero(np.concatenate([[True], np.diff(own[order]) != 0]))
                members.append((own[order][starts], np.split(order, starts[1:])))
        for at in range(0, len(self.rows), QUERY_STEP):
            queries, sizes = self.rows[at:at + QUERY_STEP], self.norms[at:at + QUERY_STEP]
            if not self.tables:
                yield at, sizes[:, None] + norms - 2 * queries @ rows.T
                continue
            near = np.full((len(queries), len(rows)), np.inf)
            for (buckets, held), (visited, query) in zip(members, self.steps[at // QUERY_STEP]):
                low, high = np.searchsorted(visited, buckets), np.searchsorted(visited, buckets, side="right")
                for i in np.flatnonzero(high > low):
                    who, what = query[low[i]:high[i]], held[i]
                    near[who[:, None], what] = sizes[who, None] + norms[what] - 2 * queries[who] @ rows[what].T
            yield at, near


def _first_of_equals(ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The rows that can be among ``k`` nearest: of equal vectors those with the ``k + 1`` smallest ids."""
    weights = mix(np.arange(1, rows.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
    keys = (mix((rows + 0.0).view(np.uint64)) * weights).sum(axis=1, dtype=np.uint64)
    order = np.lexsort((ids, keys))
    order = order[np.concatenate([[True], (np.diff(keys[order]) != 0) | (np.diff(ids[order]) != 0)])] if len(order) else order
    place = np.arange(len(order))
    start = np.maximum.accumulate(np.where(np.concatenate([[True], np.diff(keys[order]) != 0]), place, 0)) if len(order) else place
    return order[place - start <= k]


class Best:
    """The ``k`` nearest vectors of every query so far; an id counts once, with its nearest vector."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.query, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        some = _first_of_equals(ids, rows, self.k)
        ids, rows = ids[some], rows[some]
        found = [(self.query, self.ids, self.scores)]
        for at, near in self.queries.candidates(rows) if len(ids) else ():
            near[self.queries.ids[at:at + len(near), None] == ids] = np.inf
            limit = np.partition(near, min(self.k, len(ids)) - 1, axis=1)[:, min(self.k, len(ids)) - 1]
            scale = self.queries.norms[at:at + len(near)] + np.where(np.isfinite(limit), limit, 0)
            query, row = np.nonzero((near <= (limit + 1e-12 * scale)[:, None]) & np.isfinite(near))
            for a in range(0, len(query), 1 << 16):
                q, r = query[a:a + (1 << 16)] + at, row[a:a + (1 << 16)]
                found.append((q, ids[r], np.sqrt(((rows[r] - self.queries.rows[q]) ** 2).sum(axis=1))))
        query, ids, scores = map(np.concatenate, zip(*found))
        order = np.lexsort((scores, ids, query))
        order = order[np.concatenate([[True], (np.diff(query[order]) != 0) | (np.diff(ids[order]) != 0)])] if len(order) else order
        order = order[np.lexsort((ids[order], scores[order], query[order]))]
        query = query[order]
        order = order[np.arange(len(order)) - np.searchsorted(query, query) < self.k]
        self.query, self.ids, self.scores = np.concatenate([q for q, *_ in found])[order], ids[order], scores[order]


def _meet(vectors: DataFrame, queries: Queries, size: int, k: int) -> DataFrame:
    """The best of each task for every query of the block."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(shared.value, k)
        for batch in batches:
            best.add(*usable_vectors(batch.column(0), batch.column(1), size))
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.query + shared.value.first), pa.array(shared.value.ids[best.query]), pa.array(best.ids), pa.array(best.scores)],
            names=["query", "query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, FOUND_SCHEMA)


def _nearest(found: DataFrame, k: int) -> DataFrame:
    found = found.groupBy("query", "query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _blocks(queries: DataFrame, size: int, step: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All usable queries, about ``step`` at a time, with the number of the first."""
    parts, first = max(1, -(-queries.count() // step)), 0
    for part in range(parts):
        table = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow()
        ids, rows = usable_vectors(table.column(0).combine_chunks(), table.column(1).combine_chunks(), size)
        if len(ids):
            yield first, ids, rows
        first += len(ids)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` nearest of ``vectors`` found, nearest first.

    Both tables have ``vec_id`` and ``embedding``. ``score`` is the Euclidean distance; equal ones are in
    order of ``vec_id``. Rows with the query's id are its own and no candidates; an id counts once, with
    its nearest vector, and of repeated queries one is answered. Rows without an id and vectors that are
    null, zero, of another length than most, or that hold null, NaN or infinite components take no part.
    A query gets fewer than ``k`` rows only if there are no more candidates.
    """
    spark = vectors.sparkSession
    vectors, queries = (df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
                        for df in (vectors, queries))
    queries = queries.distinct()
    lengths = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), "size").first()
    columns = "query_id", F.col("rank").cast("int"), "vec_id", "score"
    nothing = spark.createDataFrame([], FOUND_SCHEMA + ", rank int").select(*columns)
    if usual is None:
        return nothing
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    ids, rows = usable_vectors(sample.column(0).combine_chunks(), sample.column(1).combine_chunks(), usual["size"])
    far = [r["far"] for r in _nearest(_meet(vectors, Queries(ids, rows, 0), usual["size"], k), k).groupBy("query").agg(
        F.max("score").alias("far")).collect()] if len(ids) else []
    tables = HashTables(usual["size"], float(np.median(far)) or 1.0) if far else None
    visits = tables.visits_needed(rows) if tables else 0
    found = [_meet(vectors, Queries(ids, rows, first, tables, visits), usual["size"], k)
             for first, ids, rows in _blocks(queries, usual["size"], QUERY_BLOCK)]
    if not found:
        return nothing
    answers = stored(_nearest(reduce(DataFrame.union, found), k), "nearest")
    return _with_short_answers(vectors, queries, answers, usual["size"], k).select(*columns)


def _with_short_answers(vectors: DataFrame, queries: DataFrame, answers: DataFrame, size: int, k: int) -> DataFrame:
    """``answers``, with those of fewer than ``k`` rows replaced by a comparison with every vector."""
    full = answers.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti")
    again = [_meet(vectors, Queries(ids, rows, first), size, k) for first, ids, rows in _blocks(short, size, QUERY_BLOCK)]
    if not again:
        return answers
    whole = answers.join(full.distinct(), answers["query_id"] == full["vec_id"], "left_semi")
    return whole.unionByName(_nearest(reduce(DataFrame.union, again), k))

"""Ranked search of documents by words: term-at-a-time for short lists, document-at-a-time over long ones.

Every task searches the documents it reads, a block at a time, with word statistics of the whole table.
A query's short posting lists are summed into accumulators, which then act as one more list with a known
highest score. The lists are walked together in the order of documents. Once enough documents with a good
score are known, lists whose highest scores together stay below it can add no new document: they are only
looked up, with skips, for documents that others found and that can still get far enough.

Queries are the small side. They go to the workers in blocks of bounded size; of the documents only the
best of each task are exchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcast.llm.words import Words, split_words, text_chunks

#: How much the length of a document counts, in percent.
LENGTH_PERCENT = 75
#: Characters of queries that go to the workers at once.
QUERY_CHARS = 4_000_000
#: Postings of documents that are searched together, and documents that are walked together.
BLOCK_POSTINGS, WINDOW = 1 << 20, 1 << 12
#: The shortest lists with together at most this share of the block's documents are summed first.
SHORT_SHARE = 0.5
#: Numbers under which the word statistics carry the number of documents and of words.
DOCUMENTS, WORDS = -1, -2


class QueryTerms:
    """The distinct terms of a block of queries, and which of them each query has how often."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        words = split_words(pa.array(texts, pa.string()), plain=True)
        self.ids = ids
        self.keys, terms = np.unique(words.hashes, return_inverse=True)
        self.of = [np.unique(terms[a:b], return_counts=True) for a, b in zip(words.bounds, words.bounds[1:])]

    def postings(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Term, text and number of occurrences, for the terms in a chunk of texts."""
        term = np.minimum(np.searchsorted(self.keys, words.hashes), len(self.keys) - 1)
        known = np.flatnonzero(self.keys[term] == words.hashes)
        texts = len(words.bounds) - 1
        text = np.searchsorted(words.bounds, known, side="right") - 1
        pairs, times = np.unique(term[known] * texts + text, return_counts=True)
        return *np.divmod(pairs, texts), times


class Statistics:
    """How many documents there are, their words, and the weight of each term."""

    def __init__(self, counts: dict[int, int], terms: int):
        self.documents, self.words = counts.get(DOCUMENTS, 0), counts.get(WORDS, 0)
        self.weights = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * counts.get(t, 0) + 1)))
                                 for t in range(terms)], np.int64)


class Block:
    """Posting lists of some documents in the order of their ids, with the gain of each posting."""

    def __init__(self, ids: pa.Array, sizes: np.ndarray, term: np.ndarray, doc: np.ndarray, times: np.ndarray, known: Statistics):
        order = np.asarray(pc.sort_indices(ids)).astype(np.int64)  # nulls last
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.ids = ids.take(pa.array(order))
        doc = place[doc]
        order = np.lexsort((doc, term))
        term, self.doc, times = term[order], doc[order], times[order]
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes * known.documents // known.words
        spread = np.empty(len(length), np.int64)
        spread[place] = length
        self.gain = 1_000_000_000 * times // (1000 * times + 8 * spread[self.doc])
        self.bounds = np.searchsorted(term, np.arange(len(known.weights) + 1))
        self.highest = np.zeros(len(known.weights), np.int64)
        np.maximum.at(self.highest, term, self.gain)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of documents that may be among the ``k`` best, next to the ``scores`` found before."""
        low, high = self.bounds[terms], self.bounds[terms + 1]
        order = np.argsort(high - low, kind="stable")
        short = order[np.cumsum((high - low)[order]) <= SHORT_SHARE * len(self.ids)]
        lists = [(int(self.highest[terms[i]] * weights[i]), self.doc[low[i]:high[i]], self.gain[low[i]:high[i]], int(weights[i]))
                 for i in order[len(short):] if weights[i]]
        if len(short):
            at = np.concatenate([np.arange(low[i], high[i]) for i in short])
            gains = self.gain[at] * np.repeat(weights[short], (high - low)[short])
            sums = np.bincount(self.doc[at], gains, len(self.ids)).astype(np.int64)  # exact: far below 2**53
            docs = np.flatnonzero(sums)
            if len(docs):
                lists.append((int(sums.max()), docs, sums[docs], 1))
        lists.sort(key=lambda entry: entry[0])
        reach = np.cumsum([0] + [entry[0] for entry in lists])  # of all lists before
        found, best = [], np.sort(scores)[::-1]
        for start in range(0, len(self.ids) if lists else 0, WINDOW):
            least = max(1, int(best[k - 1])) if len(best) >= k else 1
            looked_up = int(np.searchsorted(reach[1:], least))  # lists that cannot reach ``least`` without others
            score, seen = np.zeros(WINDOW, np.int64), np.zeros(WINDOW, bool)
            for _, docs, gain, weight in lists[looked_up:]:
                a, b = np.searchsorted(docs, (start, start + WINDOW))
                score[docs[a:b] - start] += gain[a:b] * weight
                seen[docs[a:b] - start] = True
            some = np.flatnonzero(seen)
            for i in range(looked_up - 1, -1, -1):
                some = some[score[some] + reach[i + 1] >= least]
                if not len(some):
                    break
                _, docs, gain, weight = lists[i]
                at = np.minimum(np.searchsorted(docs, some + start), len(docs) - 1)
                score[some] += np.where(docs[at] == some + start, gain[at] * weight, 0)
            some = some[score[some] >= least]
            some = some[np.argsort(-score[some], kind="stable")[:k]]
            found.append((some + start, score[some]))
            best = np.sort(np.concatenate([best, score[some]]))[::-1][:k]
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 2


def _count(queries: QueryTerms, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task have each term, how many have any word, and how many words there are."""
    holding, documents, total = np.zeros(len(queries.keys), np.int64), 0, 0
    for chunk in text_chunks(batches):
        words = split_words(chunk.column("text"), plain=True)
        holding += np.bincount(queries.postings(words)[0], minlength=len(holding))
        documents, total = documents + int((np.diff(words.bounds) > 0).sum()), total + len(words.hashes)
    terms = np.flatnonzero(holding)
    yield pa.RecordBatch.from_arrays(
        [pa.array([DOCUMENTS, WORDS, *terms.tolist()], pa.int64()), pa.array([documents, total, *holding[terms].tolist()], pa.int64())],
        names=["term", "n"])


def _blocks(queries: QueryTerms, known: Statistics, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    held, documents, postings = [], 0, 0
    for chunk in text_chunks(batches):
        words = split_words(chunk.column("text"), plain=True)
        term, text, times = queries.postings(words)
        held.append((chunk.column("doc_id"), np.diff(words.bounds), term, text + documents, times))
        documents, postings = documents + chunk.num_rows, postings + len(term)
        if postings >= BLOCK_POSTINGS:
            ids, *arrays = zip(*held)
            yield Block(pa.concat_arrays(ids), *map(np.concatenate, arrays), known)
            held, documents, postings = [], 0, 0
    if postings:
        ids, *arrays = zip(*held)
        yield Block(pa.concat_arrays(ids), *map(np.concatenate, arrays), known)


def _search(queries: QueryTerms, known: Statistics, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a task for every query, and more where scores tie."""
    best = [(pa.array([], pa.int64()), np.zeros(0, np.int64)) for _ in queries.ids]
    for block in _blocks(queries, known, batches):
        for i, (terms, times) in enumerate(queries.of):
            ids, scores = best[i]
            places, more = block.search(terms, known.weights[terms] * times, k, scores)
            ids, scores = pa.concat_arrays([ids, block.ids.take(pa.array(places))]), np.concatenate([scores, more])
            order = pc.sort_indices(pa.table({"score": scores, "doc": ids}), [("score", "descending"), ("doc", "ascending")])[:k]
            best[i] = ids.take(order), scores[np.asarray(order).astype(np.int64)]
    for i, (ids, scores) in enumerate(best):
        if len(ids):
            yield pa.RecordBatch.from_arrays(
                [pa.array([i] * len(ids), pa.int64()), pa.array([queries.ids[i]] * len(ids), pa.int64()), ids, pa.array(scores)],
                names=["query", "item_id", "doc_id", "score"])


def _query_blocks(items: DataFrame) -> Iterator[QueryTerms]:
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    blocks = -(-(items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // QUERY_CHARS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().to_pylist()
        queries = QueryTerms([r["item_id"] for r in rows], [r["text"] for r in rows])
        if len(queries.keys):
            yield queries


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that fit the words of each item best.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms are runs of letters
    and digits (every character beyond ASCII counts as a letter), A-Z in lower case. A term weighs more
    the fewer documents have it; its score grows ever slower with its occurrences, and less in long
    documents. Only scores above 0 count. Equal scores are in order of ``doc_id``, documents without one
    last. Null and empty texts have no terms: such items get no rows. A repeated item is answered once;
    if an id has several texts, each of them gets its ranking. Repeated documents rank one by one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def against(queries: QueryTerms) -> DataFrame:
        shared = spark.sparkContext.broadcast(queries)
        counts = docs.mapInArrow(lambda batches: _count(shared.value, batches), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        known = spark.sparkContext.broadcast(Statistics({r["term"]: r["n"] for r in counts.collect()}, len(queries.keys)))
        found = docs.mapInArrow(lambda batches: _search(shared.value, known.value, k, batches),
                                "query long, item_id long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")

    answers = [against(queries) for queries in _query_blocks(items)]
    return reduce(DataFrame.union, answers) if answers else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")

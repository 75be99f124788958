"""Scoring texts by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts: how often each byte followed the up to ORDER bytes before it,
over all training texts. A byte is predicted from its longest known context; if it was never seen
there, the coder escapes to the next shorter one (escape estimate D: half a count for each distinct
byte), leaving out the bytes that the longer context has already ruled out. After the empty context
all bytes left are equally likely. The code length of a text is the sum over its bytes and its end.

Word counts and trie are distributed tables that grow with the corpus. The trie is priced once,
entry by entry. Of the words and of the entries only a bounded number of the most frequent goes to all
workers, which settles most of a text on the spot; the others meet their counts and prices in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.places import Places, Tally, distinct
from clickcast.llm.tables import stored
from clickcast.llm.words import Words, mix, split_words, text_chunks

#: Bytes of context.
ORDER = 5
#: The end of a text, as a word of its own (words have no white space).
END = "\n"
#: The most frequent words that every worker gets, and their greatest length.
FREQUENT_WORDS, FREQUENT_BYTES = 131_072, 64
#: Trie entries that are priced together, and the most whose prices every worker gets.
PRICED_ENTRIES, FREQUENT_ENTRIES = 500_000, 2_000_000


def context_windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text its ORDER bytes of context and itself as one number, and the
    bounds of each text. Words are followed by one space and texts by END; contexts begin with zeros."""
    ends = words.bounds[1:]
    starts = np.insert(words.starts, ends, 0)
    sizes = np.insert(words.ends - words.starts, ends, 0) + 1
    last = np.cumsum(sizes) - 1
    data = np.append(words.data, np.uint8(0))[
        np.minimum(np.repeat(starts - last + sizes - 1, sizes) + np.arange(sizes.sum()), len(words.data))]
    data[last] = ord(" ")
    text_ends = last[ends + np.arange(len(ends))]
    data[text_ends] = ord(END)
    bounds = np.concatenate([[0], text_ends + 1])
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    windows = data.astype(np.uint64)
    for back in range(1, ORDER + 1):
        before = np.zeros(len(data), np.uint64)
        before[back:] = data[:-back]
        windows |= np.where(place >= back, before, np.uint64(0)) << np.uint64(8 * back)
    return windows, bounds


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in the ordered ``keys``, -1 where absent."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def byte_prices(windows: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The log10 probability of each window's last byte after the bytes before it.

    ``levels[o]`` has the training counts of order ``o``: context bytes and byte as one number, in
    order, with counts above 0.
    """
    price, open_ = np.zeros(len(windows)), np.ones(len(windows), bool)
    # bytes that a longer context has ruled out: by window, how many and how often seen in this context
    longer, longer_first, longer_at = np.zeros(0, np.uint64), np.zeros(0, int), np.full(len(windows), -1)
    for order in reversed(range(len(levels))):
        keys, counts = levels[order]
        own = windows & np.uint64((1 << 8 * (order + 1)) - 1)
        contexts, first = np.unique(keys >> np.uint64(8), return_index=True)
        distinct = np.diff(np.append(first, len(keys)))
        total = np.add.reduceat(counts, first) if len(keys) else np.zeros(0, counts.dtype)
        at, seen = _find(contexts, own >> np.uint64(8)), _find(keys, own)
        n = np.where(at >= 0, total[at] if len(total) else 0, 0).astype(float)
        q = np.where(at >= 0, distinct[at] if len(total) else 0, 0).astype(float)
        if len(longer):
            again = counts[_find(keys, longer & np.uint64((1 << 8 * (order + 1)) - 1))]
            excluded = np.add.reduceat(again, longer_first)
            n -= np.where(longer_at >= 0, excluded[longer_at], 0)
            q -= np.where(longer_at >= 0, np.diff(np.append(longer_first, len(longer)))[longer_at], 0)
        hit, escape = open_ & (seen >= 0), open_ & (seen < 0) & (n > 0)
        price[hit] += np.log10((counts[seen[hit]] - 0.5) / n[hit])
        price[escape] += np.log10(q[escape] / 2 / n[escape])
        open_ &= ~hit
        longer, longer_first, longer_at = keys, first, at
    left = 256 - len(levels[0][0])
    return np.where(open_, price - np.log10(max(1, left)), price)


def count_corpus(docs: DataFrame) -> DataFrame:
    """``word, window, n`` for every distinct word and trie entry of ``docs`` (``text``, ``held_out``):
    how often texts that are not held out have it (0 if only others do). One of the two keys is null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, words, names, texts = Tally(), Tally(), [], 0
        for chunk in text_chunks(batches):
            learn = ~np.asarray(chunk.column("held_out").to_numpy(zero_copy_only=False), bool)
            texts += int(learn.sum())
            own = split_words(chunk.column("text"))
            windows, bounds = context_windows(own)
            learned = np.repeat(learn, np.diff(bounds))
            entries.add(*distinct(windows[learned]))
            others, _ = distinct(windows[~learned])
            entries.add(others, np.zeros(len(others), np.int64))
            learned = np.repeat(learn, np.diff(own.bounds))
            at = words.known.find(own.hashes)
            words.counts += np.bincount(at[learned & (at >= 0)], minlength=len(words.counts))
            keys, first, which = np.unique(own.hashes[at < 0], return_index=True, return_inverse=True)
            words.add(keys, np.bincount(which, learned[at < 0], len(keys)).astype(np.int64))
            names.append(own.texts(np.flatnonzero(at < 0)[first]))
        yield pa.RecordBatch.from_arrays([pa.array([END]), pa.nulls(1, pa.int64()), pa.array([texts])], names=columns)
        ends = np.concatenate([[0], np.cumsum([len(x) for x in names], dtype=np.int64)])
        for part, a, b in zip(names, ends, ends[1:]):
            yield pa.RecordBatch.from_arrays([part, pa.nulls(b - a, pa.int64()), pa.array(words.counts[a:b])], names=columns)
        keys = np.concatenate([np.zeros(0, np.uint64), *entries.keys]).astype(np.int64)
        for a in range(0, len(keys), 100_000):
            part = slice(a, a + 100_000)
            none = pa.nulls(len(keys[part]), pa.string())
            yield pa.RecordBatch.from_arrays([none, pa.array(keys[part]), pa.array(entries.counts[part])], names=columns)

    columns = ["word", "window", "n"]
    counted = docs.select("text", "held_out").mapInArrow(count, "word string, window long, n long")
    return counted.groupBy("word", "window").agg(F.sum("n").alias("n"))


def trie_prices(entries: DataFrame) -> DataFrame:
    """``window, n, price``: the log10 probability of each trie entry (``window, n``)."""
    low_bytes = lambda n: F.col("window").bitwiseAND((1 << 8 * n) - 1)
    short = entries.where("n > 0").groupBy(low_bytes(3).alias("window")).agg(F.sum("n").alias("n"))
    table = short.toArrow()  # three bytes in a row: at most 2 ** 24, in text some ten thousand
    triples = summed(table["window"].to_numpy().astype(np.uint64), table["n"].to_numpy())
    lowest = [summed(triples[0] & np.uint64(mask), triples[1]) for mask in (0xFF, 0xFFFF, 0xFFFFFF)]

    def price(rows: pd.DataFrame) -> pd.DataFrame:
        keys, n = rows["window"].to_numpy().astype(np.uint64), rows["n"].to_numpy()
        known = n > 0
        longest = [summed(keys[known] & np.uint64((1 << 8 * (o + 1)) - 1), n[known]) for o in range(3, ORDER + 1)]
        return pd.DataFrame({"window": rows["window"], "n": n, "price": byte_prices(keys, lowest + longest)})

    # entries whose contexts end in the same three bytes stay together: at most 2 ** 24 of them
    parts = max(1, -(-entries.count() // PRICED_ENTRIES))
    part = F.pmod(F.xxhash64(F.shiftright("window", 8).bitwiseAND((1 << 24) - 1)), F.lit(parts))
    return entries.groupBy(part.alias("part")).applyInPandas(price, "window long, n long, price double")


def frequent_prices(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``prices`` (``window, n, price``) in two parts: at most FREQUENT_ENTRIES of the most frequent entries, and the others."""
    level = F.floor(F.log2(F.col("n") + 1))
    sizes = dict(prices.groupBy(level.alias("level")).count().collect())  # a row for each power of two
    least, size = 64, 0
    while least > 0 and size + sizes.get(least - 1, 0) <= FREQUENT_ENTRIES:
        least, size = least - 1, size + sizes.get(least - 1, 0)
    return prices.where(level >= least), prices.where(level < least)


def ppm_scores(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """``row, score`` of each text of ``docs`` (``row, text``), in parts that add up by ``row`` to the
    log10 probability of the text under the trie."""
    frequent, others = frequent_prices(stored(trie_prices(entries), "trie-prices"))
    table = frequent.select("window", "price").toArrow()
    known = Places(table["window"].to_numpy().astype(np.uint64))
    # the place -1 of other windows reads the 0 at the end
    shared = docs.sparkSession.sparkContext.broadcast((known, np.append(table["price"].to_numpy(), 0.0)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, price = shared.value
        for chunk in text_chunks(batches):
            windows, bounds = context_windows(split_words(chunk.column("text")))
            at = known.find(windows)
            score, rows = np.add.reduceat(price[at], bounds[:-1]), chunk.num_rows
            yield pa.RecordBatch.from_arrays(
                [chunk.column("row"), pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.int64()), pa.array(score)], names=columns)
            rare = np.flatnonzero(at < 0)
            text, window = np.searchsorted(bounds, rare, side="right") - 1, windows[rare]
            order = np.lexsort((window, text))
            text, window = text[order], window[order]
            first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | np.concatenate([[True], window[1:] != window[:-1]])[:len(window)])
            yield pa.RecordBatch.from_arrays(
                [chunk.column("row").take(pa.array(text[first])), pa.array(window[first].astype(np.int64)),
                 pa.array(np.diff(np.append(first, len(text)))), pa.nulls(len(first), pa.float64())], names=columns)

    columns = ["row", "window", "times", "score"]
    parts = stored(docs.select("row", "text").mapInArrow(scan, "row long, window long, times long, score double"), "byte-scores")
    rare = parts.where("window is not null").join(others, "window").select("row", (F.col("times") * F.col("price")).alias("score"))
    return parts.where("window is null").select("row", "score").union(rare)


def word_scores(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``row, doc_id, held_out, n_tokens, n_known, base_score`` of each text of ``docs``, in parts that
    add up by ``row``; one part has the id and the flag."""
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    smoothed = total + 0.5 * (kinds + 1)
    usual = (F.octet_length("word") <= FREQUENT_BYTES) & (F.col("word") != END)
    frequent = words.where(usual).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    texts = int((words.where(F.col("word") == END).agg(F.sum("n")).first()[0]) or 0)
    known = Places(split_words(frequent["word"].combine_chunks()).hashes)
    shared = docs.sparkSession.sparkContext.broadcast((known, frequent["n"].to_numpy()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value
        likelihood = np.log10((counts + 0.5) / smoothed)
        for chunk in text_chunks(batches):
            own, rows = split_words(chunk.column("text")), chunk.num_rows
            text, at = np.repeat(np.arange(rows), np.diff(own.bounds)), known.find(own.hashes)
            where, found = text[at >= 0], at[at >= 0]
            yield pa.RecordBatch.from_arrays([
                chunk.column("row"), chunk.column("doc_id"), chunk.column("held_out"), pa.nulls(rows, pa.string()),
                pa.array(np.diff(own.bounds) + 1),
                pa.array((np.bincount(where, counts[found] > 0, rows) + (texts > 0)).astype(np.int64)),
                pa.array(np.bincount(where, likelihood[found], rows) + np.log10((texts + 0.5) / smoothed))], names=columns)
            rare = np.flatnonzero(at < 0)
            each = own.hashes[rare] + mix(text[rare].astype(np.uint64) + np.uint64(1))  # a word of a text
            _, first, n = np.unique(each, return_index=True, return_counts=True)
            first = rare[first]
            yield pa.RecordBatch.from_arrays([
                chunk.column("row").take(pa.array(text[first])), pa.nulls(len(first), pa.int64()),
                pa.nulls(len(first), pa.bool_()), own.texts(first), pa.array(n.astype(np.int64)),
                pa.nulls(len(first), pa.int64()), pa.nulls(len(first), pa.float64())], names=columns)

    columns = ["row", "doc_id", "held_out", "word", "n_tokens", "n_known", "base_score"]
    schema = "row long, doc_id long, held_out boolean, word string, n_tokens long, n_known long, base_score double"
    parts = stored(docs.mapInArrow(scan, schema), "word-scores")
    rare = parts.where("word is not null").select("row", "word", F.col("n_tokens").alias("times")).join(words, "word").select(
        "row", F.lit(None).cast("long"), F.lit(None).cast("boolean"), F.lit(0).cast("long"), F.when(F.col("n") > 0, F.col("times")).otherwise(0),
        F.col("times") * F.log10((F.col("n") + 0.5) / smoothed))
    return parts.where("word is null").drop("word").union(rare)


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs`` that are not ``held_out`` and score all rows.

    Reads ``doc_id``, ``text`` (null counts as empty) and ``held_out`` (null as false); returns one
    row per input row: ``doc_id, held_out, n_tokens`` (words and the end), ``n_known`` (those that
    training texts have), ``train_tokens``, ``base_score`` (log10 likelihood under add-half smoothed
    word frequencies) and ``score`` (log10 probability of the text under PPM). Scores take texts
    with A-Z lower-cased and each run of white space as one space.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       F.col("text").cast("string"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counted = stored(count_corpus(docs), "corpus-counts")
    words = counted.where("word is not null").select("word", "n")
    by_words = word_scores(docs, words).withColumn("score", F.lit(0.0))
    by_bytes = ppm_scores(docs, counted.where("window is not null").select("window", "n")).select(
        "row", F.lit(None).cast("long"), F.lit(None).cast("boolean"), F.lit(0).cast("long"), F.lit(0).cast("long"),
        F.lit(0.0), "score")
    sums = by_words.union(by_bytes).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
        *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    total = words.agg(F.sum("n")).first()[0] or 0
    return sums.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                       "base_score", "score")

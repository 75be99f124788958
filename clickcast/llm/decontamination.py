"""Finding benchmark passages in training texts by spaced-seed hashing.

A seed is a fixed mask over a window of words: the masked words are hashed, the others ignored, so
a hit survives substituted words between them. The masks depend on the length of the passage: wherever
the allowed number of words is substituted, one of them fits between. Hits join benchmark and training
texts; around each hit the two are laid on each other and compared word for word.

The benchmark is the small side. It goes to the workers in blocks of bounded size, and every block
meets all documents; nothing of the documents is exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.words import Words, mix, split_words, text_chunks

#: Items with fewer words are no evidence of a leak and are not searched.
LEAST_WORDS = 5
#: Masks by the least number of words of a passage. However a quarter of its words (of 16, if it has
#: more) is substituted, at least one mask has a place where it meets none of them.
MASKS = {
    LEAST_WORDS: ("1111", "11101", "11011", "10111"),
    8: ("11011", "1111", "1100011"),
    12: ("111011", "110100011", "11001011", "110111"),
    16: ("111011", "1100001011", "111000010001"),
}
#: Words of an overlap that are compared (fewer only if the passage is shorter), and the share to be equal.
OVERLAP_WORDS, OVERLAP_PERCENT = 16, 75
#: Characters of benchmark text that go to the workers at once.
BLOCK_CHARS = 8_000_000
#: Seed hits that are looked at together.
HITS = 1 << 16
LEAK_SCHEMA = "doc_id long, item_id long, matched_words long, compared_words long, first_word long"


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash for every window of ``words`` under ``mask``."""
    n = max(0, len(words) - len(mask) + 1)
    out = np.full(n, len(mask), np.uint64)
    weights = mix(np.arange(1, len(mask) + 1, dtype=np.uint64)) | np.uint64(1)
    for j in (j for j, bit in enumerate(mask) if bit == "1"):
        out += words[j:j + n] * weights[j]
    return mix(out)


class SeedIndex:
    """The seeds of a block of benchmark items."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        self.ids, self.words = ids, split_words(pa.array(texts, pa.string()), plain=True)
        lengths = np.diff(self.words.bounds)
        self.tables = []
        limits = [*MASKS, np.inf]
        for least, above in zip(limits, limits[1:]):
            some = np.flatnonzero((lengths >= least) & (lengths < above))
            for mask in MASKS[least] if len(some) else ():
                own = [seeds(self.of(i), mask) for i in some]
                sizes = [len(x) for x in own]
                keys, items = np.concatenate(own), np.repeat(some, sizes)
                places = np.concatenate([np.arange(n) for n in sizes])
                order = np.argsort(keys, kind="stable")
                maybe = np.zeros(1 << 20, bool)
                maybe[(keys >> np.uint64(44)).astype(np.int64)] = True
                self.tables.append((mask, keys[order], items[order], places[order], maybe))

    def of(self, i: int) -> np.ndarray:
        return self.words.hashes[self.words.bounds[i]:self.words.bounds[i + 1]]

    def hits(self, words: Words) -> np.ndarray:
        """Distinct (item, where its first word would lie in the chunk, text) of the seed hits with enough equal words around."""
        found = []
        for mask, keys, items, places, maybe in self.tables:
            own = seeds(words.hashes, mask)
            at = np.flatnonzero(maybe[(own >> np.uint64(44)).astype(np.int64)])
            low, high = np.searchsorted(keys, own[at]), np.searchsorted(keys, own[at], side="right")
            n = high - low
            ends = np.cumsum(n)
            first = 0
            while first < len(at):  # one place of the texts at least, with all its hits
                last = max(first + 1, int(np.searchsorted(ends, ends[first] - n[first] + HITS, side="right")))
                some = n[first:last]
                entry = np.repeat(low[first:last] - np.cumsum(some) + some, some) + np.arange(some.sum())
                place = np.repeat(at[first:last], some)
                text = np.searchsorted(words.bounds, place, side="right") - 1
                inside = place + len(mask) <= words.bounds[text + 1]
                entry, place, text = entry[inside], place[inside], text[inside]
                alike = self.alike(words, items[entry], places[entry], place, text, len(mask))
                found.append(np.stack([items[entry], place - places[entry], text], axis=1)[alike])
                first = last
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)

    def alike(self, words: Words, item: np.ndarray, offset: np.ndarray, place: np.ndarray, text: np.ndarray, span: int) -> np.ndarray:
        """Whether some OVERLAP_WORDS words around a seed (``offset`` in the item, ``place`` in the chunk) have enough equal ones."""
        first, end = self.words.bounds[item], self.words.bounds[item + 1]
        back = np.minimum(offset, OVERLAP_WORDS - span)
        equal = np.zeros((len(item), 2 * OVERLAP_WORDS - span + 1), np.int8)
        for j in range(equal.shape[1] - 1):
            a, b = first + offset - back + j, place - back + j
            valid = (a < end) & (b >= words.bounds[text]) & (b < words.bounds[text + 1])
            equal[:, j + 1] = valid & (self.words.hashes[np.where(valid, a, 0)] == words.hashes[np.where(valid, b, 0)])
        sums = np.cumsum(equal, axis=1, dtype=np.int8)
        most = (sums[:, OVERLAP_WORDS:] - sums[:, :-OVERLAP_WORDS]).max(axis=1)
        return 100 * most.astype(np.int64) >= OVERLAP_PERCENT * np.minimum(OVERLAP_WORDS, end - first)

    def leaks(self, words: Words) -> list[tuple[int, int, int, int, int]]:
        """(text, item, equal words, compared words, first word) of the best overlap of each text and item."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for item, start, text in self.hits(words).tolist():
            passage, low, high = self.of(item), int(words.bounds[text]), int(words.bounds[text + 1])
            a, b = max(start, low), min(start + len(passage), high)
            window = min(OVERLAP_WORDS, len(passage))
            if b - a < window:
                continue
            equal = np.concatenate([[0], np.cumsum(words.hashes[a:b] == passage[a - start:b - start])])
            inside = equal[window:] - equal[:-window]
            at = int(inside.argmax())
            if 100 * inside[at] >= OVERLAP_PERCENT * window:
                best[text, item] = max(best.get((text, item), (0, 0, 0)), (int(inside[at]), window, low - a - at))
        return [(text, item, equal, window, -place) for (text, item), (equal, window, place) in best.items()]


def benchmark_blocks(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """The benchmark (``item_id``, ``text``) in blocks of about BLOCK_CHARS characters."""
    chars = benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select(
            F.col("item_id").cast("long"), F.col("text").cast("string")).collect()
        yield SeedIndex([r["item_id"] for r in rows], [r["text"] for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item of which it holds a passage.

    A passage is held where 16 consecutive words of the item (all, if it has fewer) lie in the text
    with at least three quarters of them equal; case and ASCII punctuation do not matter. Items with
    fewer than LEAST_WORDS words are not searched: so few words prove nothing. Documents without a
    passage give no row, null texts and texts shorter than the passage neither.
    """
    spark = docs.sparkSession

    def against(index: SeedIndex) -> DataFrame:
        shared = spark.sparkContext.broadcast(index)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                leaks = shared.value.leaks(split_words(chunk.column("text"), plain=True))
                texts, items, *rest = zip(*leaks) if leaks else [()] * 5
                columns = [chunk.column("doc_id").take(pa.array(texts, pa.int64())),
                           pa.array([shared.value.ids[i] for i in items], pa.int64()), *(pa.array(c, pa.int64()) for c in rest)]
                yield pa.RecordBatch.from_arrays(
                    columns, names=["doc_id", "item_id", "matched_words", "compared_words", "first_word"])

        return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, LEAK_SCHEMA)

    found = [against(index) for index in benchmark_blocks(benchmark)]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], LEAK_SCHEMA)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no passage of the benchmark."""
    for index in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                keep = np.ones(chunk.num_rows, bool)
                keep[[text for text, *_ in shared.value.leaks(split_words(chunk.column("text"), plain=True))]] = False
                yield chunk.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs

"""Near-duplicate documents: fast similarity sketches, banding, exact verification.

A document is the set of its distinct word shingles. Its sketch has a fixed number of coordinates
that all get a value: each round throws every shingle into one bin, a bin keeps the smallest value
of the first round that reached it, and after as many rounds as there are bins the bins still empty
take the smallest value of a round of their own. The share of equal coordinates estimates Jaccard
similarity with the concentration of independent samples, at the cost of a few rounds.

Bands of coordinates name buckets, and documents that share one may be similar. Every bucket's
smallest document is its hub; all documents that ever met a hub form a cluster, so any two
documents that share a bucket share a cluster. A cluster's texts are compared on their full sets,
and a task returns a spanning forest of the links it finds, never all pairs. Large clusters are
compared in blocks of bounded size, each with the hub. Only documents that did not link to the hub are
then compared with the other blocks, so many near copies of one text cost no more than a look at each.
Documents with equal sets take part once, and only texts that share a bucket are exchanged.
Rows are told apart by a number of their own, so ids may be missing or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.components import connected_components
from clickcast.llm.tables import stored
from clickcast.llm.words import Shingles, mix, split_words, text_chunks

BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
#: Shingles that one comparing task holds; a document counts as DOCUMENT_WEIGHT at least.
BLOCK_SHINGLES, DOCUMENT_WEIGHT = 1_000_000, 100
#: Rows of 64 bits in the filter of texts to exchange.
FILTER_WORDS = 1 << 18
SKETCH_SCHEMA = "row long, doc_id long, text string, n_shingles long, set_a long, set_b long, bands array<long>"

_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))
_VALUE = np.uint64((1 << 48) - 1)
_BAND = mix(np.arange(1, BINS + 1, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)


def fast_similarity_sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes: a value (round, then hash) for every bin."""
    out = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    step = min(bins, -(-5 * bins // len(shingles)))  # rounds at a time; later rounds never win over earlier ones
    for first in range(0, bins, step):
        rounds = np.arange(first, min(first + step, bins), dtype=np.uint64)
        hashes = mix(shingles ^ _SEEDS[rounds.astype(np.int64), None])
        values = rounds[:, None] << np.uint64(48) | hashes & _VALUE
        np.minimum.at(out, (hashes >> np.uint64(48)).ravel() % np.uint64(bins), values.ravel())
        if out.max() != np.iinfo(np.uint64).max:
            return out
    for k in np.flatnonzero(out == np.iinfo(np.uint64).max):
        out[k] = np.uint64(bins + int(k) << 48) | (mix(shingles ^ _SEEDS[bins + k]) & _VALUE).min()
    return out


def set_identity(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that equal sets share, as two signed longs."""
    first = mix(shingles)
    return tuple(int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (first, mix(first + np.uint64(1))))


def sketch_documents(docs: DataFrame, words: int = 5) -> DataFrame:
    """Number, text, set size, identity of the set, and band keys of each row; no bands for texts without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingles = Shingles(split_words(chunk.column("text")), words)
            sizes, identities, bands = [], [], []
            for i in range(chunk.num_rows):
                own = shingles.of(i)
                sizes.append(len(own))
                identities.append(set_identity(own))
                if len(own):
                    parts = (fast_similarity_sketch(own).reshape(BANDS, ROWS) * _BAND).sum(axis=1, dtype=np.uint64)
                    bands.append(mix(parts).astype(np.int64))
                else:
                    bands.append(np.zeros(0, np.int64))
            a, b = zip(*identities)
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns, pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["row", "doc_id", "text", "n_shingles", "set_a", "set_b", "bands"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(sketch, SKETCH_SCHEMA)


def spanning_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first member of its component, linking sets whose similarity is at least ``percent``.

    Sets connected to the first one need no comparison of their own: whoever is not connected yet
    compares itself with all.
    """
    root, sizes = np.arange(len(sets)), np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.cumsum(sizes) - sizes
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.zeros(codes.max() + 1, bool)
    for i in range(len(sets)):
        if i and root[i] == root[0]:
            continue
        mine = codes[starts[i]:starts[i] + sizes[i]]
        own[mine] = True
        common = np.add.reduceat(own[codes], starts, dtype=np.int64)
        own[mine] = False
        linked = np.unique(root[100 * common >= percent * (sizes + sizes[i] - common)])
        root[np.isin(root, linked)] = linked[0]
    return root


def band_members(classes: DataFrame) -> DataFrame:
    """``hub, doc, n_shingles, blocks``: the members of each cluster, and into how many blocks it is cut.

    Any two documents that share a band are members of one cluster; its hub is the smallest of them.
    """
    bands = classes.select("doc", "n_shingles", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("doc").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(bands.join(hubs, "band").select("hub", "doc", "n_shingles").distinct(), "band-members")
    blocks = members.groupBy("hub").agg(_blocks_of("n_shingles").alias("blocks"))
    blocks = blocks.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    return stored(members.join(blocks, "hub"), "clusters")


def _blocks_of(n_shingles: str) -> Column:
    """Blocks for a group of documents, two of which make a task."""
    return F.ceil(F.sum(F.greatest(n_shingles, F.lit(DOCUMENT_WEIGHT))) * 2 / BLOCK_SHINGLES)


def _in_part(doc: str, parts: str) -> Column:
    return F.pmod(F.xxhash64(doc), F.col(parts))


def _every(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))


def tasks_with_hub(members: DataFrame) -> DataFrame:
    """``hub, part, other, doc``: each document once, in a block of its cluster, next to the hub."""
    own = members.select("hub", _in_part("doc", "blocks").alias("part"), "doc").where("doc != hub")
    hubs = members.where("doc = hub").select("hub", _every("blocks").alias("part"), "doc")
    return own.union(hubs).select("hub", "part", F.lit(-1).cast("long").alias("other"), "doc")


def tasks_without_hub(members: DataFrame, links: DataFrame) -> DataFrame:
    """``hub, part, other, doc`` that lets the documents not linked to the hub meet all blocks of their cluster."""
    large = members.where("blocks > 1")
    linked = links.where("b = hub").select("hub", F.col("a").alias("doc"))
    alone = large.where("doc != hub").join(linked, ["hub", "doc"], "left_anti")
    parts = alone.groupBy("hub").agg(_blocks_of("n_shingles").alias("parts"))
    alone = alone.join(parts, "hub").select("hub", _every("blocks").alias("part"), _in_part("doc", "parts").alias("other"), "doc")
    others = large.join(parts, "hub").withColumn("other", _every("parts"))
    hubs = others.where("doc = hub").select("hub", _every("blocks").alias("part"), "other", "doc")
    return alone.union(others.where("doc != hub").select("hub", _in_part("doc", "blocks").alias("part"), "other", "doc")).union(hubs)


def member(doc_id: str, row: str) -> Column:
    """A row as a node of the graph of links; the order is by id, rows without one last."""
    return F.struct(F.col(doc_id).isNull().alias("unnamed"), F.coalesce(doc_id, F.lit(0)).alias("doc_id"), F.col(row).alias("row"))


def texts_in(sketched: DataFrame, members: DataFrame) -> DataFrame:
    """``doc, doc_id, text`` of all ``members``, and of few other documents.

    A table of bits, of fixed size, holds a bit for every member: texts whose bit is not set stay where
    they are.
    """
    hashed = F.xxhash64("doc")
    place, bit = F.pmod(hashed, F.lit(FILTER_WORDS)).alias("place"), F.shiftrightunsigned(hashed, 58).cast("int").alias("bit")
    bits = members.select(place, bit).groupBy("place").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    texts = sketched.select(F.col("row").alias("doc"), "doc_id", "text").select("*", place, bit)
    return texts.join(F.broadcast(bits), "place").where("shiftrightunsigned(bits, bit) & 1 = 1").select("doc", "doc_id", "text")


def compare_texts(texts: DataFrame, tasks: DataFrame, words: int, percent: int) -> DataFrame:
    """``hub, a, a_id, b, b_id``: links that span the similar documents of each task, checked on their full sets."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc")
        shingles = Shingles(split_words(table.column("text").combine_chunks()), words)
        root = spanning_links([shingles.of(i) for i in range(table.num_rows)], percent)
        linked = np.flatnonzero(root != np.arange(len(root)))
        ends = [table.column(name).take(pa.array(at)) for at in (linked, root[linked]) for name in ("doc", "doc_id")]
        return pa.table([table.column("hub").take(pa.array(linked)), *ends], names=["hub", "a", "a_id", "b", "b_id"])

    return tasks.join(texts, "doc").groupBy("hub", "part", "other").applyInArrow(compare, "hub long, a long, a_id long, b long, b_id long")


def verified_links(sketched: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that span the similar documents of each cluster."""
    links = stored(compare_texts(texts_in(sketched, members), tasks_with_hub(members), words, percent), "hub-links")
    tasks = stored(tasks_without_hub(members, links), "block-tasks")
    if not tasks.isEmpty():
        links = links.union(compare_texts(texts_in(sketched, tasks), tasks, words, percent))
    return links.select(member("a_id", "a").alias("a"), member("b_id", "b").alias("b"))


def _grouped_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The result of :func:`near_duplicates`, with the number of each input row as ``row``."""
    sketched = stored(sketch_documents(docs, words), "sketches")
    classes = stored(sketched.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min(member("doc_id", "row")).alias("first"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands")).withColumn("doc", F.col("first.row")), "classes")
    components = connected_components(verified_links(sketched, band_members(classes), words, percent))
    named = classes.join(components, classes["first"] == components["node"], "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component"))
    alone = F.col("n_shingles") == 0
    named_id = F.when(~F.col("component.unnamed"), F.col("component.doc_id"))
    return (sketched.drop("bands", "text").join(named, ["set_a", "set_b"], "left")
            .select("row", "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(named_id).alias("component_id"),
                    (alone | (F.col("row") == F.col("component.row"))).alias("kept")))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents whose shingle sets have a Jaccard similarity of at least ``percent`` are linked;
    ``component_id`` is the smallest id a document reaches over links, and one row with it is kept.
    Texts without words (null, empty, white space) are linked with nothing and kept. Rows without an
    id are linked like others, but kept only if no row of their group has one; ``component_id`` is
    then null.
    With the 32 bands of 4 coordinates, two documents at the threshold miss each other once in
    200,000 times, more similar ones less often.
    """
    return _grouped_rows(docs, words, percent).drop("row")


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`near_duplicates` keeps: one of each group.

    ``docs`` is read more than once and must give its rows in the same order, as a written table does.
    """
    dropped = _grouped_rows(docs, words, percent).where("not kept").select("row")
    rows = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    return rows.join(dropped, "row", "left_anti").select("document.*")

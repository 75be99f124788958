"""Packing documents into fixed-length training sequences by best-two-fit.

Documents longer than a sequence are cut into full pieces and a rest; nothing else is cut. Pieces
are then packed group by group. A group holds tens of thousands of pieces, so what is lost in its
last, partly filled sequence does not count, and groups are packed by separate tasks.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.tables import stored
from clickcast.llm.tokens import word_encoder
from clickcast.llm.words import text_chunks

#: Pieces that are packed together.
GROUP_PIECES = 40_000
PIECE_SCHEMA = "doc_id long, copy long, piece int, start long, length long, ids_crc32 long"
PLACED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack items of 1 to ``capacity`` into bins; returns each bin's lengths.

    A bin starts with the largest item left and takes the largest that still fits, until none does.
    If a gap remains, its smallest item (never its first) makes room for the two items left that
    fill the widened gap best, when they fill it better than that item did.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    there = sum(1 << int(size) for size in np.flatnonzero(counts))  # bit s: an item of length s is left
    mirrored = sum(1 << capacity - int(size) for size in np.flatnonzero(counts))
    counts = counts.tolist()

    def take(size: int, n: int = 1) -> None:
        nonlocal there, mirrored
        counts[size] -= n
        if bool(counts[size]) != bool(there >> size & 1):
            there ^= 1 << size
            mirrored ^= 1 << capacity - size

    def pair(gap: int, above: int) -> tuple[int, int] | None:
        """Two items left whose sum is the largest up to ``gap``, if it exceeds ``above``."""
        for total in range(gap, max(above, 1), -1):
            # bit s of the shifted mirror: an item of length total - s is left
            both = there & (mirrored >> capacity - total) & ((1 << total // 2 + 1) - 1)
            while both:
                large = both.bit_length() - 1
                if 2 * large != total or counts[large] > 1:
                    return large, total - large
                both ^= 1 << large
        return None

    bins = []
    while there:
        content, gap = [], capacity
        while fitting := there & ((1 << gap + 1) - 1):
            size = fitting.bit_length() - 1
            take(size)
            content.append(size)
            gap -= size
        if gap and len(content) > 1 and (two := pair(gap + content[-1], content[-1])):
            take(content.pop(), -1)
            for size in two:
                take(size)
                content.append(size)
        bins.append(content)
    return bins


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece: place in its document, length, and checksum of its ids (uint32 LE).

    Null texts count as empty: their only id is ``end_id``. ``copy`` tells repeated rows apart.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for chunk in text_chunks(batches):
            ids, bounds = encoder.encode(chunk.column("text"))
            rows = []
            for i, (doc, copy) in enumerate(zip(chunk.column("doc_id").to_pylist(), chunk.column("copy").to_pylist())):
                own = np.append(ids[bounds[i]:bounds[i + 1]], end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    rows.append((doc, copy, piece, start, len(part), zlib.crc32(part.tobytes())))
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["doc_id", "copy", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.monotonically_increasing_id().alias("copy"))
    return rows.mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Every piece of ``docs`` with its sequence and its place there.

    Sequences hold at most ``capacity`` tokens. Needs columns ``doc_id`` and ``text``; others are
    ignored. Null and repeated ids are packed like any other row. An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity), "token-pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["copy", "piece"], ignore_index=True)
        waiting = defaultdict(list)
        for at, length in enumerate(rows["length"]):
            waiting[length].append(at)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, content in enumerate(best_two_fit(rows["length"].to_numpy(), capacity)):
            place = 0
            for length in content:
                at = waiting[length].pop()
                sequence[at], offset[at] = number, place
                place += length
        rows["sequence_id"] = sequence * groups + int(rows["group"].iloc[0])
        return rows.drop(columns="group").assign(offset=offset)

    group = F.pmod(F.xxhash64("copy", "piece"), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInPandas(pack, PLACED_SCHEMA).drop("copy")

"""Vectorised word splitting and hashing of text columns inside Spark tasks.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``). Texts arrive as
Arrow columns and are handled as one flat byte array per chunk, so no Python object is made per
word. Equal words have equal 64-bit hashes in every task, session and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are turned into arrays at once; one longer text makes a chunk of its own.
CHUNK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.isin(np.arange(256), (0x20, *range(0x09, 0x0E)))
_MARKS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK_BYTES)
        _powers["up"] = np.cumprod(np.full(size, _BASE, dtype=np.uint64))
        _powers["down"] = np.cumprod(np.full(size, _INVERSE, dtype=np.uint64))
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """The words of a chunk of texts; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def text(self, k: int) -> str:
        return self.data[self.starts[k]:self.ends[k]].tobytes().decode("utf-8", "replace")

    def texts(self, at: np.ndarray) -> pa.Array:
        """The words at places ``at`` as a string column."""
        sizes = self.ends[at] - self.starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        own = self.data[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        wide = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(own))
        return wide.cast(pa.string())


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices with at most ``limit`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        sums = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(sums, sums[at] + limit, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The flat UTF-8 bytes of a string column and the bounds of each text; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    return flat, bounds - bounds[0]


def split_words(texts: pa.Array, fold: bool = True, plain: bool = False) -> Words:
    """Split and hash the words of all ``texts``; ``fold`` lower-cases A-Z first.

    With ``plain``, ASCII punctuation and control characters part words as white space does.
    """
    data, limits = text_bytes(texts)
    if fold:
        data = _FOLD[data]
    solid = ~(_MARKS if plain else _SPACE)[data]
    inner = limits[(limits > 0) & (limits < len(data))]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    before[inner], after[inner - 1] = False, False
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, np.zeros(len(limits), np.int64), data)
    up, down = _power_table(len(data))
    sums = np.add.reduceat(_VALUES[data] * solid * up[:len(data)], starts)
    return Words(mix(sums * down[starts]), starts, ends, np.searchsorted(starts, limits), data)


class Shingles:
    """Distinct hashed word shingles of each text of a chunk.

    A text with fewer than ``size`` words, but at least one, has its whole word sequence as its
    only shingle; a text without words has none.
    """

    def __init__(self, words: Words, size: int = 5):
        self.words, self.size = words, size
        self.weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
        n = len(words.hashes) - size + 1
        self.windows = np.zeros(max(0, n), np.uint64)
        for j in range(size if n > 0 else 0):
            self.windows += words.hashes[j:j + n] * self.weights[j]
        self.windows = mix(self.windows)

    def of(self, i: int) -> np.ndarray:
        low, high = self.words.bounds[i], self.words.bounds[i + 1]
        if high - low >= self.size:
            return np.unique(self.windows[low:high - self.size + 1])
        if high == low:
            return np.zeros(0, np.uint64)
        short = self.words.hashes[low:high] * self.weights[:high - low]
        return mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(high - low))

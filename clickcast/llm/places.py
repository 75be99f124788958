"""A hash table over NumPy arrays: 64-bit keys to the places 0, 1, 2, ... at which they were added."""

from __future__ import annotations

import numpy as np

_FREE = np.uint64((1 << 64) - 1)


class Places:
    """Finds millions of keys a second without a Python object for each."""

    def __init__(self, keys: np.ndarray | None = None):
        self.size, self.bits = 0, 16
        self._clear()
        if keys is not None:
            self.add(keys)

    def __len__(self) -> int:
        return self.size

    def _clear(self) -> None:
        self.keys = np.full(1 << self.bits, _FREE)
        self.places = np.full(1 << self.bits, -1, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for keys that were not added."""
        last, at = len(self.keys) - 1, self._slots(keys)
        there = self.keys[at]
        open_ = np.flatnonzero((there != keys) & (there != _FREE))
        while len(open_):
            at[open_] = at[open_] + 1 & last
            there = self.keys[at[open_]]
            open_ = open_[(there != keys[open_]) & (there != _FREE)]
        return self.places[at].astype(np.int64)

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that are not there yet."""
        if 2 * (self.size + len(keys)) > len(self.keys):
            used = self.keys != _FREE
            old, places = self.keys[used], self.places[used]
            self.bits = max(16, int(3 * (self.size + len(keys))).bit_length())
            self._clear()
            self._put(old, places)
        self._put(keys, np.arange(self.size, self.size + len(keys), dtype=np.int32))
        self.size += len(keys)

    def _put(self, keys: np.ndarray, places: np.ndarray) -> None:
        last, at = len(self.keys) - 1, self._slots(keys)
        while len(keys):
            free = self.keys[at] == _FREE
            self.keys[at[free]] = keys[free]  # of several keys for one slot the last stays
            done = self.keys[at] == keys
            self.places[at[done]] = places[done]
            keys, places, at = keys[~done], places[~done], at[~done] + 1 & last


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


class Tally:
    """Sums counts by key over many chunks."""

    def __init__(self):
        self.known, self.keys, self.counts = Places(), [], np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Add counts of distinct keys; returns which of them are new."""
        at = self.known.find(keys)
        new = at < 0
        self.counts[at[~new]] += counts[~new]
        self.known.add(keys[new])
        self.keys.append(keys[new])
        self.counts = np.concatenate([self.counts, counts[new]])
        return new

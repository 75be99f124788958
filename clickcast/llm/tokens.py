"""Token ids of whole texts with a public tokenizer file, a distinct word at a time.

For tokenizers that lower-case text and never build a token across white space, the ids of a text
are those of its lower-cased words in a row. Each Python worker keeps the ids of words it has seen, so the tokenizer runs once
for a distinct word of a worker instead of once for every occurrence.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from clickcast.llm.words import split_words

WORD_TOKENIZER = "word_bpe_49k.json"
#: Distinct words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def tokenizer_path(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes text columns; remembers the ids of the words it has met."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        places = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, np.fromiter((x for ids in found for x in ids), np.uint32, lengths.sum())])
        order = np.argsort(known := np.concatenate([self.known, hashes]))
        self.known = known[order]
        self.places = np.concatenate([self.places, places])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the bounds of each text among them; null counts as empty."""
        words = split_words(texts)
        if b"<|" in words.data.tobytes():  # a special token's name counts only in its own case
            words = split_words(texts, fold=False)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self.forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            self.learn(distinct[new], [words.text(k) for k in first[new]])
        at = np.searchsorted(self.known, distinct)[which]
        lengths, places = self.lengths[at], self.places[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(places - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[words.bounds]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for the tokenizer file ``path``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)

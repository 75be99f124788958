"""Language identification by cross-parsing entropy.

For each language a suffix automaton of labelled text knows every substring of that text. A new
text is cut greedily into the longest phrases that an automaton knows; the more alike the
languages, the longer and fewer they are. The language whose automaton needs the fewest phrases
wins, after normalising by the amount of text that each automaton has seen (Ziv and Merhav 1993).

Texts are parsed as letters: lower-cased UTF-8, runs of ASCII characters that are no letters as
one space. Pieces of PIECE bytes are parsed side by side with array operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.tables import with_columns_of
from clickcast.llm.words import text_bytes

UNKNOWN = "und"
#: The sample to learn from: per language about so many distinct texts at most, none longer than
#: LONGEST_SAMPLED characters, taken whole until they have so many bytes.
SAMPLE_TEXTS, SAMPLE_BYTES, LONGEST_SAMPLED = 200, 50_000, 20_000
#: Bytes of a text that one lane parses.
PIECE = 256
#: How fast a language's share of the score falls with each further bit a letter that it needs.
SHARPNESS = 8.0

_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that are parsed, and the bounds of each text among them."""
    data, bounds = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    letter = _LETTER[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    places = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letter, data, 0x20).astype(np.uint8)[keep], places[bounds]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text`` from state 0."""
    moves, link, longest, last = [{}], [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            known = moves[state][symbol]
            if longest[known] == longest[state] + 1:
                link[new] = known
            else:
                twin = len(moves)
                moves.append(dict(moves[known]))
                longest.append(longest[state] + 1)
                link.append(link[known])
                link[known] = link[new] = twin
                while state >= 0 and moves[state].get(symbol) == known:
                    moves[state][symbol] = twin
                    state = link[state]
        last = new
    return moves


@dataclass(frozen=True)
class Parser:
    """A suffix automaton as one table: state x symbol class to 2 * next state + (a phrase ended)."""

    table: np.ndarray
    seen: int

    @staticmethod
    def of(text: bytes, classes: np.ndarray) -> Parser:
        width = int(classes.max()) + 1
        moves = suffix_automaton(text)
        start = np.ones(width, np.int32)  # a symbol the language lacks is a phrase of its own
        for symbol, state in moves[0].items():
            start[classes[symbol]] = 2 * state + 1
        table = np.tile(start, (len(moves), 1))
        for state, own in enumerate(moves):
            for symbol, target in own.items():
                table[state, classes[symbol]] = 2 * target
        return Parser(table.ravel(), len(text))


@dataclass(frozen=True)
class LanguageModel:
    """What the workers need: the labelled sample of each language. Automata are built once a worker."""

    samples: tuple[tuple[str, bytes], ...]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of the evidence (0 to 1)."""
        classes, parsers = _parsers(self.samples)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not parsers:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        data, bounds = letters(texts)
        sizes = np.diff(bounds)
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        lane = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = bounds[:-1][owner] + lane * PIECE
        lengths = np.minimum(PIECE, bounds[1:][owner] - starts)
        order = np.argsort(-lengths, kind="stable")  # lanes end from the back
        starts, lengths, owner = starts[order], lengths[order], owner[order]
        active = np.searchsorted(-lengths, -np.arange(PIECE), side="left") if len(lengths) else np.zeros(PIECE, int)
        symbols = classes[data]
        width = int(classes.max()) + 1
        bits = np.empty((len(parsers), len(sizes)))
        for k, parser in enumerate(parsers):
            state, phrases = np.zeros(len(starts), np.int64), np.ones(len(starts), np.int64)
            for step in range(PIECE):
                n = active[step]
                if not n:
                    break
                move = parser.table[state[:n] * width + symbols[starts[:n] + step]]
                phrases[:n] += move & 1
                state[:n] = move >> 1
            count = np.bincount(owner, phrases, len(sizes))
            bits[k] = count * np.log2(parser.seen + 1) / np.maximum(1, sizes)
        best = bits.argmin(axis=0)
        share = np.exp2(-SHARPNESS * (bits - bits.min(axis=0)))
        names = [name for name, _ in self.samples]
        return ([names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
                np.where(lettered, 1 / share.sum(axis=0), 0.0))


@lru_cache(maxsize=1)
def _parsers(samples: tuple[tuple[str, bytes], ...]) -> tuple[np.ndarray, list[Parser]]:
    used = np.unique(np.frombuffer(b"".join(text for _, text in samples), np.uint8))
    classes = np.zeros(256, np.int64)  # class 0: bytes that no sample has
    classes[used] = np.arange(1, len(used) + 1)
    return classes, [Parser.of(text, classes) for _, text in samples]


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``; rows that lack either are ignored.

    A bounded sample is enough: whole texts in the order of their hashes, SAMPLE_BYTES a language. The
    automata grow with this bound and with the number of languages, not with the table. A language that
    has only texts of more than LONGEST_SAMPLED characters is not learned.
    """
    rows = labelled.where((F.char_length("text") <= LONGEST_SAMPLED) & F.col("lang").isNotNull()).withColumn("hash", F.xxhash64("text"))
    steps = rows.groupBy("lang").agg(F.ceil(F.approx_count_distinct("hash") / SAMPLE_TEXTS).alias("step"))
    chosen = rows.join(F.broadcast(steps), "lang").where(F.pmod("hash", "step") == 0)
    texts: dict[str, list[str]] = {}
    for row in chosen.select("lang", "hash", "text").distinct().orderBy("lang", "hash").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    samples = []
    for lang, own in sorted(texts.items()):
        data, bounds = letters(pa.array(own))
        last = np.searchsorted(bounds, SAMPLE_BYTES)  # the text that reaches the bound is the last one
        sample = b" ".join(data[a:b].tobytes() for a, b in zip(bounds[:last], bounds[1:]))
        if sample.strip():
            samples.append((lang, sample))
    return LanguageModel(tuple(samples))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole ``text`` alone.

    ``und`` with score 0 marks texts that are null or have no letter, and all texts if nothing was
    learned. The score is the winner's share when each language counts half for every 1/SHARPNESS
    bit a letter that it needs more; ties go to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(chunk: pa.RecordBatch) -> list[pa.Array]:
        names, score = shared.value.predict(chunk.column("text"))
        return [pa.array(names, pa.string()), pa.array(score, pa.float64())]

    return with_columns_of(docs, predict, "lang_pred string, score double")

"""Ridge logistic regression on one-hot rows of which one feature has too many values for a single machine.

Given all other coefficients, the best coefficient of a rare value of the wide feature, such as a device, depends on
the rows with that value alone. So these rows lie together, each task finds the coefficients of its own values by
Newton steps, and only the others are sent around: those of the narrow features and of the most frequent values.
The driver minimises over them by L-BFGS. Its memory and the gradients that tasks send do not grow with the wide
feature, and the minimum is that of the whole penalised loss, with features scaled to unit deviation as in MLlib.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.operators.encoding import Encoder

FREQUENT = 2_000  # values of the wide feature, by rank, whose coefficients are sent around
BLOCK_ROWS = 1_000_000

BLOCK = "places binary, own binary, slots binary, label binary, weight binary, held binary"


@dataclass
class Block:
    """Rows of one partition: ``places[feature, row]`` of shared coefficients, ``own[row]`` among the values ``slots``."""

    places: np.ndarray
    own: np.ndarray
    slots: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    held: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, row: int, features: int) -> "Block":
        kinds = {"places": "i4", "own": "i4", "slots": "i4", "label": "f8", "weight": "f8", "held": "?"}
        parts = {c: np.frombuffer(batch.column(c)[row].as_buffer(), kind) for c, kind in kinds.items()}
        return cls(**parts | {"places": parts["places"].reshape(features, -1)})

    def fitted_weight(self, every_row: bool) -> np.ndarray:
        return self.weight if every_row else np.where(self.held, 0.0, self.weight)


@dataclass
class Totals:
    """Class weight of the fitted rows, the sum of its squares, and the share of each shared place."""

    weight: float
    squares: float
    share: np.ndarray

    def deviation(self, share: np.ndarray) -> np.ndarray:
        """Standard deviation of a one-hot column that has this share of the weight."""
        return np.sqrt(np.maximum(share * (1 - share), 0.0) / (1 - self.squares / self.weight ** 2))


@dataclass
class RidgeModel:
    """Coefficients of the shared places and the intercept; those of the other values follow from their rows."""

    shared: np.ndarray
    intercept: float
    penalty: float
    totals: Totals
    every_row: bool

    def solve(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The coefficient and deviation of each own value of ``block``, and the score of each row."""
        score = np.full(len(block.own), self.intercept)
        coefficients = np.append(self.shared, 0.0)
        for places in block.places:
            score += coefficients[places]
        n = len(block.slots)
        rows = np.flatnonzero(block.own < n)
        own, label, base = block.own[rows], block.label[rows], score[rows]
        weight = block.fitted_weight(self.every_row)[rows] / self.totals.weight
        share = np.bincount(own, weight, n)
        deviation = self.totals.deviation(share)
        pull = self.penalty * deviation ** 2
        seen = pull > 0
        found = np.zeros(n)
        high = np.divide(share, pull, out=np.zeros(n), where=seen)  # beyond it the penalty outweighs all rows
        low = -high
        for _ in range(60):
            chance = logistic(base + found[own])
            slope = np.bincount(own, weight * (chance - label), n) + pull * found
            bend = np.bincount(own, weight * chance * (1 - chance), n) + pull
            low, high = np.where(slope < 0, found, low), np.where(slope > 0, found, high)
            step = found - np.divide(slope, bend, out=np.zeros(n), where=seen)
            step = np.where((step < low) | (step > high), (low + high) / 2, step)
            moved = np.abs(step - found).max(initial=0.0)
            found = np.where(seen, step, 0.0)
            if moved < 1e-9:
                break
        score[rows] += found[own]
        return found, deviation, score


def logistic(score: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * score)


@dataclass
class WideRows:
    """Encoded rows in blocks, with all rows of a rare value of the widest feature in one block."""

    blocks: DataFrame
    encoder: Encoder
    first: int  # slots of the values whose coefficients stay with their rows: from first to before last
    last: int

    @classmethod
    def of(cls, rows: DataFrame, encoder: Encoder, label: str, weight: str, frequent: int = FREQUENT) -> "WideRows":
        """From ``rows`` with ``slots`` (see ``Encoder.slots``), a label, a weight and ``held`` (true: left out of fits)."""
        at = max(encoder.layout, key=lambda r: r["k"])
        wide, last = encoder.features.index(at["feature"]), int(at["offset"] + at["k"])
        first = min(int(at["offset"]) + frequent, last)
        features, shared = len(encoder.features), encoder.width - (last - first)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = list(batches)
            if not found:
                return
            table = pa.Table.from_batches(found)
            slots = table["slots"].combine_chunks().flatten().to_numpy().reshape(-1, features)
            value = slots[:, wide]
            rare = (value >= first) & (value < last)
            own_slots, number = np.unique(value[rare], return_inverse=True)
            own = np.full(len(slots), len(own_slots), "i4")
            own[rare] = number
            places = np.where(slots >= last, slots - (last - first), slots).astype("i4")
            places[rare, wide] = shared
            parts = (np.ascontiguousarray(places.T), own, own_slots.astype("i4"), *(
                table[c].to_numpy().astype(kind) for c, kind in ((label, "f8"), (weight, "f8"), ("held", "?"))))
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], BLOCK.replace(" binary", "").split(", "))

        value = F.col("slots")[wide]
        key = F.when((value >= first) & (value < last), value).otherwise(-1 - F.pmod(F.xxhash64("slots"), F.lit(1_000_003)))
        parts = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // BLOCK_ROWS + 1)
        dealt = rows.select("slots", F.col(label), F.col(weight), "held").repartition(parts, key)
        return cls(dealt.mapInArrow(pack, BLOCK).persist(StorageLevel.MEMORY_AND_DISK), encoder, first, last)

    def each(self, work: Callable[[Block], list], schema: str) -> DataFrame:
        """The columns that ``work`` makes of each block."""
        features, names = len(self.encoder.features), [c.split()[0] for c in schema.split(", ")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in work(Block.read(batch, row, features))], names)

        return self.blocks.mapInArrow(run, schema)

    def totals(self, every_row: bool) -> Totals:
        width = self.encoder.width - (self.last - self.first)

        def add(block: Block) -> list:
            weight = block.fitted_weight(every_row)
            by_place = sum(np.bincount(places, weight, width + 1) for places in block.places)
            return [[weight.sum()], [(weight ** 2).sum()], [by_place[:width].tobytes()]]

        found = self.each(add, "weight double, squares double, shares binary").collect()
        weight = sum(r.weight for r in found)
        return Totals(weight, sum(r.squares for r in found), sum(np.frombuffer(r.shares) for r in found) / weight)

    def fit(self, totals: Totals, penalty: float, intercept: bool = True, max_iter: int = 100, tol: float = 1e-6,
            every_row: bool = False) -> RidgeModel:
        """The model after at most ``max_iter`` steps, as in :meth:`fits`."""
        return self.fits(totals, penalty, intercept, {max_iter}, tol, every_row)[max_iter]

    def fits(self, totals: Totals, penalty: float, intercept: bool, limits: set[int], tol: float = 1e-6,
             every_row: bool = False) -> dict[int, RidgeModel]:
        """Minimise once and give the model that each of ``limits`` allows, a number of steps.

        Fits that differ only in that number take the same steps, so each model is that of a fit of its own.
        Each evaluation is one pass over the blocks. ``totals`` are those of the same rows: all, or with
        ``every_row`` false those not held out.
        """
        width, deviation = len(totals.share), totals.deviation(totals.share)
        scale = np.divide(1.0, deviation, out=np.zeros(width), where=deviation > 0)

        def model_at(x: np.ndarray) -> RidgeModel:
            shared = x[:width] * scale
            return RidgeModel(shared, x[width] - totals.share @ shared if intercept else 0.0, penalty, totals, every_row)

        def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
            model = model_at(x)

            def add(block: Block) -> list:
                own, own_deviation, score = model.solve(block)
                weight = block.fitted_weight(every_row) / totals.weight
                rest = weight * (logistic(score) - block.label)
                value = weight @ (np.logaddexp(0.0, score) - block.label * score) + penalty / 2 * ((own * own_deviation) ** 2).sum()
                slope = sum(np.bincount(places, rest, width + 1) for places in block.places)
                slope[width] = rest.sum()
                return [[value], [slope.tobytes()]]

            found = self.each(add, "value double, slope binary").collect()
            slope = sum(np.frombuffer(r.slope) for r in found)
            centred = (slope[:width] - totals.share * slope[width] * intercept) * scale + penalty * x[:width]
            return sum(r.value for r in found) + penalty / 2 * (x[:width] @ x[:width]), np.append(centred, slope[width] * intercept)

        return {n: model_at(x) for n, x in minimise(loss, np.zeros(width + 1), limits, tol).items()}

    def held_out_scores(self, model: RidgeModel, label: str) -> DataFrame:
        """``label`` and ``rawPrediction`` of the rows that were held out."""
        def score(block: Block) -> list:
            return [block.label[block.held], model.solve(block)[2][block.held]]

        return self.each(score, f"{label} double, rawPrediction double")

    def coefficients(self, model: RidgeModel) -> DataFrame:
        """``slot`` and ``coefficient`` of the values whose coefficients stay with their rows."""
        return self.each(lambda block: [block.slots, model.solve(block)[0]], "slot int, coefficient double")

    def shared_slots(self) -> np.ndarray:
        """The slot of each shared coefficient."""
        return np.concatenate([np.arange(self.first), np.arange(self.last, self.encoder.width)]).astype("int32")


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, limits: set[int], tol: float,
             memory: int = 10) -> dict[int, np.ndarray]:
    """L-BFGS: the point after at most each of ``limits`` steps, which bisection fits to the weak Wolfe conditions."""
    value, slope = loss(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    reached = {}
    for done in range(max(limits)):
        if done in limits:
            reached[done] = x
        if np.linalg.norm(slope) <= max(tol * abs(value), 1e-8):
            break
        way, factors = -slope, []
        for s, y in reversed(past):
            factors.append((s @ way) / (s @ y))
            way = way - factors[-1] * y
        if past:
            way = way * (past[-1][0] @ past[-1][1]) / (past[-1][1] @ past[-1][1])
        for (s, y), factor in zip(past, reversed(factors)):
            way = way + (factor - (y @ way) / (s @ y)) * s
        fall, low, high = slope @ way, 0.0, np.inf
        step = 1.0 if past else 1.0 / np.linalg.norm(way)
        for _ in range(20):
            new_value, new_slope = loss(x + step * way)
            if new_value > value + 1e-4 * step * fall:
                high = step
            elif new_slope @ way < 0.9 * fall:
                low = step
            else:
                break
            step = (low + high) / 2 if high < np.inf else 2 * low
        if new_value >= value:
            break
        if (new_slope - slope) @ way > 0:
            past = [*past, (step * way, new_slope - slope)][-memory:]
        x, gain, value, slope = x + step * way, value - new_value, new_value, new_slope
        if gain <= tol * abs(value):
            break
    return {n: reached.get(n, x) for n in limits}

"""Leave values out of a fit whose coefficient an L1 penalty holds at exactly zero.

A coefficient leaves zero only if the loss pulls harder at it than the penalty. With standardised features, a
value that has the share m of all class weight can be pulled by at most 2 * sqrt(m / (1 - m)), whatever the other
coefficients are: its rows add at most m, the centring of the feature at most m again, and both are divided by the
deviation sqrt(m * (1 - m)). A value below that bound has coefficient 0 in every step of the solver and needs no
place in the vectors. At most 4 / penalty^2 values of a feature lie above it, however many rows or values there
are, so neither the solver's memory nor the gradients that tasks send grow with the width of the vocabularies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.operators.encoding import Encoder, stored_vectors

PLACE = "_place_"
NOWHERE = -1


@dataclass
class Places:
    """The slots of an encoder that take part in a fit, ascending; a slot's position here is its place in the vectors.

    Every feature's extra slot takes part. ``every_value`` tells that the vocabulary holds all values of the rows.
    """

    encoder: Encoder
    slots: np.ndarray
    every_value: bool = True

    @classmethod
    def under_penalty(cls, encoder: Encoder, l1: float, positive_weight: float, total_weight: float,
                      every_value: bool = True) -> "Places":
        """The slots that an L1 penalty of ``l1`` lets leave zero; all slots if it is 0.

        The encoder's vocabulary must count rows by class. A positive row weighs ``positive_weight``, a negative
        one the rest to 1, and all rows that a fit sees at least ``total_weight``.
        """
        if l1 <= 0:
            return cls(encoder, np.arange(encoder.width), every_value)
        weight = F.col("positives") * positive_weight + F.col("negatives") * (1 - positive_weight)
        share = F.least(weight / total_weight, F.lit(1.0))
        free = 4 * share > l1 ** 2 * (1 - share)
        offsets = F.broadcast(encoder.layout_frame().select("feature", "offset"))
        found = encoder.vocabulary.where(free).join(offsets, "feature").select((F.col("offset") + F.col("idx")).alias("slot"))
        extra = [r["offset"] + r["k"] for r in encoder.layout]
        return cls(encoder, np.sort(np.concatenate([found.toArrow()["slot"].to_numpy(), extra])).astype("int64"), every_value)

    def span(self, feature: str) -> tuple[int, int]:
        """The first place of ``feature`` and that of its extra slot, which is its last."""
        at = self.encoder.layout_of(feature)
        first, last = np.searchsorted(self.slots, [at["offset"], at["offset"] + at["k"]])
        return int(first), int(last)

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add ``PLACE + feature`` for each feature: the place of its value, ``NOWHERE`` if that takes no part."""
        encoder = self.encoder
        offsets = F.broadcast(encoder.layout_frame().select("feature", "offset"))
        table = encoder.vocabulary.join(offsets, "feature").withColumn("slot", F.col("offset") + F.col("idx"))
        if len(self.slots) == encoder.width:  # every place is its slot: no table as wide as the vocabularies is sent around
            return encoder.look_up(df, table, "slot", {f: self.span(f)[1] for f in encoder.features},
                                   {f: PLACE + f for f in encoder.features})
        places = F.broadcast(df.sparkSession.createDataFrame(
            pa.table({"slot": self.slots.astype("int32"), "place": np.arange(len(self.slots), dtype="int32")})))
        extra = {f: self.span(f)[1] for f in encoder.features}
        names = {f: PLACE + f for f in encoder.features}
        if self.every_value:  # what is not found has no place, so only values with one are looked up
            few = {f: extra[f] - self.span(f)[0] for f in encoder.features}
            return encoder.look_up(df, table.join(places, "slot"), "place", dict.fromkeys(extra, NOWHERE), names,
                                   entries_of=few, missing=extra)
        table = table.join(places, "slot", "left").withColumn("place", F.coalesce("place", F.lit(NOWHERE)))
        return encoder.look_up(df, table, "place", extra, names)

    def vectors(self, found: DataFrame, path: str, without: str | None = None) -> DataFrame:
        """Looked-up rows with their sparse ``features`` vector, on request without one feature; stored under ``path``."""
        places, gone = [], 0
        for f in self.encoder.features:
            if f == without:
                first, last = self.span(f)
                gone = last + 1 - first
            else:
                places.append(F.when(F.col(PLACE + f) != NOWHERE, F.col(PLACE + f) - gone))
        used = F.array_compact(F.array(*places)).alias("_used")
        rows = found.select(*[c for c in found.columns if not c.startswith(PLACE)], used)
        return stored_vectors(rows, "_used", len(self.slots) - gone, path)

    def vectors_of_slots(self, rows: DataFrame, path: str) -> DataFrame:
        """Rows with ``slots`` of all features, with their ``features`` vector instead; stored under ``path``."""
        slots = self.slots.astype("int32")

        @F.arrow_udf("array<int>")
        def places(column: pa.Array) -> pa.Array:
            values = column.flatten().to_numpy()
            place = np.searchsorted(slots, values).clip(max=len(slots) - 1)
            kept = slots[place] == values
            ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])]
            return pa.ListArray.from_arrays(pa.array(ends.astype("int32")), pa.array(place[kept].astype("int32")))

        return stored_vectors(rows.withColumn("slots", places("slots")), "slots", len(slots), path)

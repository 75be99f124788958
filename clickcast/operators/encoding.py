"""Encode cleaned requests as one-hot feature slots and sparse MLlib vectors.

An :class:`Encoder` holds a vocabulary table, its layout (nine rows, kept on
the driver) and the cleaning options. Each feature value is looked up in its
vocabulary with a left join, so no vocabulary is ever collected: a small
vocabulary (checked against ``broadcast_limit`` values) is broadcast and the
lookup is map-side. Of a larger one, such as a wide ``user`` field, only the
most frequent values are broadcast; the other rows are looked up with a
shuffle join, so a value that holds many rows never gathers them in one task.
Values that are null or absent from the vocabulary take the feature's extra
index ``k``.

A request's active slots are ``offset + index`` per feature, ascending. The
MLlib vector is built from them without naming each slot in its metadata, so
plans stay small however wide the vocabularies are.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcast.operators.cleaning import DEFAULT_OPTIONS, CleaningOptions, with_feature_values
from clickcast.operators.vocabulary import fit_vocabulary, vocabulary_layout
from clickcast.session import new_version, versions
from clickcast.sources.schema import FEATURE_FIELDS

BROADCAST_LIMIT = 200_000
VALUE_PREFIX = "_f_"
FOUND = "_found"


def _look_up_wide(rows: DataFrame, entries: DataFrame, key: str, limit: int, row_columns: list[str]) -> DataFrame:
    """Add ``FOUND`` from ``entries`` with more than ``limit`` values, for the rows' ``key``.

    The first ``limit`` values by rank are the frequent ones: they are
    broadcast. The rest needs a shuffle join, in which rows that have their
    answer, and null values, take part under a hash of the whole row, which
    spreads them over all reducers and matches nothing.
    """
    frequent = entries.where(F.col("idx") < limit).drop("idx")
    rare = entries.where(F.col("idx") >= limit).select(
        F.col(key).alias("_jk"), F.lit(False).alias("_done"), F.col(FOUND).alias("_rare"))
    rows = rows.join(F.broadcast(frequent), key, "left")
    kinds = {f.name: f.dataType for f in rows.schema.fields}
    hashable = [c for c in row_columns if c in kinds and not isinstance(kinds[c], T.MapType)] or [key]
    done = F.col(key).isNull() | F.col(FOUND).isNotNull()
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in hashable]).cast("string")
    left = rows.withColumns({"_done": done, "_jk": F.when(done, spread).otherwise(F.col(key))})
    return left.join(rare, ["_jk", "_done"], "left").withColumn(FOUND, F.coalesce(FOUND, "_rare")).drop(
        "_jk", "_done", "_rare")


def slot_vector(slots: Column, width: int) -> Column:
    """The sparse MLlib vector of length ``width`` with a one in each of the ascending ``slots``.

    MLlib offers no function from indexes to a sparse vector; reading the
    vector's fields from JSON does it inside the JVM.
    """
    fields = F.struct(F.lit(0).alias("type"), F.lit(width).alias("size"), slots.alias("indices"),
                      F.transform(slots, lambda _: F.lit(1.0)).alias("values"))
    schema = T.StructType([T.StructField("v", VectorUDT())])
    return F.from_json(F.to_json(F.struct(fields.alias("v"))), schema)["v"]


def stored_vectors(df: DataFrame, slots: str, width: int, path: str) -> DataFrame:
    """Write ``df`` under ``path`` with the sparse vector ``features`` in place of its ascending ``slots``, and read it back.

    A stored vector is a struct, so a struct of the same fields is read back as one. For a solver that goes
    over many rows again this is far cheaper than :func:`slot_vector`, which parses text for each of them.
    """
    vector = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(width).alias("size"), F.col(slots).alias("indices"),
                      F.array_repeat(F.lit(1.0), F.size(slots)).alias("values"))
    others = df.drop(slots)
    df.select(*others.columns, vector.alias("features")).write.parquet(path)
    return df.sparkSession.read.schema(T.StructType([*others.schema, T.StructField("features", VectorUDT())])).parquet(path)


def index_column(feature: str) -> str:
    return f"{feature}_idx"


@dataclass
class Encoder:
    """Fitted vocabularies plus the layout that places each feature in the vector."""

    vocabulary: DataFrame
    layout: list[dict]
    features: tuple[str, ...] = FEATURE_FIELDS
    options: CleaningOptions = DEFAULT_OPTIONS
    broadcast_limit: int = BROADCAST_LIMIT

    @classmethod
    def fit(cls, df: DataFrame, features=FEATURE_FIELDS, options: CleaningOptions = DEFAULT_OPTIONS,
            cleaned: bool = False, min_count: int | None = None, max_categories: int | None = None,
            broadcast_limit: int = BROADCAST_LIMIT, label: str | None = None) -> "Encoder":
        """Fit vocabularies on raw (or, with ``cleaned=True``, cleaned) requests; ``label`` as in ``fit_vocabulary``."""
        vocab = fit_vocabulary(df, features, options, cleaned, min_count, max_categories, label)
        vocab = vocab.persist()
        return cls.from_vocabulary(vocab, features, options, broadcast_limit)

    @classmethod
    def from_vocabulary(cls, vocab: DataFrame, features=FEATURE_FIELDS,
                        options: CleaningOptions = DEFAULT_OPTIONS,
                        broadcast_limit: int = BROADCAST_LIMIT) -> "Encoder":
        layout = [r.asDict() for r in vocabulary_layout(vocab, features).orderBy("position").collect()]
        return cls(vocab, layout, tuple(features), options, broadcast_limit)

    # Layout -----------------------------------------------------------------
    @property
    def width(self) -> int:
        last = self.layout[-1]
        return int(last["offset"] + last["width"])

    def layout_of(self, feature: str) -> dict:
        for row in self.layout:
            if row["feature"] == feature:
                return row
        raise KeyError(feature)

    def layout_frame(self) -> DataFrame:
        spark = self.vocabulary.sparkSession
        rows = [(r["feature"], r["position"], r["k"], r["width"], r["offset"]) for r in self.layout]
        return spark.createDataFrame(rows, "feature string, position int, k int, width int, offset int")

    # Lookup -----------------------------------------------------------------
    def look_up(self, df: DataFrame, table: DataFrame, column: str, absent: dict, names: dict,
                cleaned: bool = False, entries_of: dict[str, int] | None = None,
                missing: dict | None = None) -> DataFrame:
        """Add each feature's ``column`` of ``table`` under ``names[feature]``; every input column is kept.

        ``table`` has a row for each vocabulary value. Null and unseen values
        get ``absent[feature]``, so values that have the same there need no
        entry: ``entries_of`` counts the others (all values by default), and
        they are broadcast if they are few, however wide the vocabulary. With
        ``cleaned=True`` the feature columns already hold cleaned values. With
        ``missing``, nulls get ``missing[feature]`` instead.
        """
        entries_of = entries_of or {f: int(self.layout_of(f)["k"]) for f in self.features}
        if cleaned:
            out = df.withColumns({VALUE_PREFIX + f: F.col(f"`{f}`").cast("string") for f in self.features})
        else:
            out = with_feature_values(df, self.features, self.options, VALUE_PREFIX)
        for f in self.features:
            key = VALUE_PREFIX + f
            entries = table.where((F.col("feature") == F.lit(f)) & (F.col(column) != F.lit(absent[f]))).select(
                F.col("value").alias(key), "idx", F.col(column).alias(FOUND))
            if entries_of[f] <= self.broadcast_limit:
                out = out.join(F.broadcast(entries.drop("idx")), key, "left")
            else:
                out = _look_up_wide(out, entries, key, self.broadcast_limit, df.columns)
            otherwise = F.lit(absent[f])
            if missing:
                otherwise = F.when(F.col(key).isNull(), F.lit(missing[f])).otherwise(otherwise)
            out = out.withColumn(names[f], F.coalesce(F.col(FOUND), otherwise)).drop(FOUND, key)
        return out

    def index(self, df: DataFrame, cleaned: bool = False) -> DataFrame:
        """Add ``<feature>_idx`` (int) for each feature; every input column is kept."""
        sizes = {f: int(self.layout_of(f)["k"]) for f in self.features}
        return self.look_up(df, self.vocabulary, "idx", sizes, {f: index_column(f) for f in self.features}, cleaned)

    def slots_column(self):
        """Active positions of the encoded vector, ascending (offsets grow by feature)."""
        return F.array(*[
            (F.col(index_column(f)) + F.lit(int(self.layout_of(f)["offset"]))).cast("int")
            for f in self.features
        ])

    def slots(self, df: DataFrame, cleaned: bool = False) -> DataFrame:
        """Add ``width`` and ``slots`` (the nine active positions) after indexing."""
        indexed = self.index(df, cleaned)
        return indexed.withColumns({"width": F.lit(self.width).cast("int"), "slots": self.slots_column()}).drop(
            *[index_column(f) for f in self.features]
        )

    def vectors(self, df: DataFrame, cleaned: bool = False) -> DataFrame:
        """Add the sparse ``features`` vector; every input column is kept."""
        return self.index(df, cleaned).withColumn("features", slot_vector(self.slots_column(), self.width)).drop(
            *[index_column(f) for f in self.features])

    # Persistence --------------------------------------------------------------
    def save(self, path: str) -> str:
        """Write vocabulary and settings as a new version under ``path``.

        The settings come last and mark the version as complete.
        """
        spark = self.vocabulary.sparkSession
        target = new_version(spark, path)
        self.vocabulary.write.parquet(f"{target}/vocabulary")
        settings = {"features": list(self.features), "options": self.options.as_dict(),
                    "broadcast_limit": self.broadcast_limit}
        spark.createDataFrame([(json.dumps(settings),)], "settings string").write.text(f"{target}/settings")
        return path

    @classmethod
    def load(cls, spark, path: str) -> "Encoder":
        """The latest complete version under ``path``."""
        saved = versions(spark, path, "settings/_SUCCESS")
        if not saved:
            raise FileNotFoundError(f"no complete encoder at {path}")
        settings = json.loads(spark.read.text(f"{saved[-1]}/settings").first().value)
        return cls.from_vocabulary(
            spark.read.parquet(f"{saved[-1]}/vocabulary"), tuple(settings["features"]),
            CleaningOptions(**settings["options"]), settings["broadcast_limit"],
        )

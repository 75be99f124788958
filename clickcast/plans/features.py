"""Feature-encoding jobs: vocabularies, their layout, indexes, one-hot slots and
assembled vectors, encoding of new requests, and encoder persistence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions import rules
from clickcast.operators.encoding import Encoder, index_column
from clickcast.operators.vocabulary import fit_vocabulary as fit_vocabulary_table
from clickcast.plans import reference_sql as R
from clickcast.session import work_folder
from clickcast.sources.schema import FEATURE_FIELDS
from clickcast.sources.tables import AD_REQUESTS, SCORE_REQUESTS, read_table


def _ads(spark, folder):
    return read_table(spark, folder, AD_REQUESTS)


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's cleaned values ranked by falling frequency."""
    return fit_vocabulary_table(_ads(spark, folder))


FIT_VOCABULARY_SQL = R.vocabulary_sql("ad_requests")


def vocabulary_width(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: vocabulary size, one-hot width and offset in the feature vector."""
    return Encoder.fit(_ads(spark, folder)).layout_frame()


VOCABULARY_WIDTH_SQL = R.layout_sql("ad_requests")


def capped_vocabulary(spark: SparkSession, folder: str, min_count: int = 5,
                      max_categories: int = 1000) -> DataFrame:
    """Vocabularies keeping values seen at least ``min_count`` times, at most ``max_categories`` per feature."""
    return fit_vocabulary_table(_ads(spark, folder), min_count=min_count, max_categories=max_categories)


CAPPED_VOCABULARY_SQL = f"""
    SELECT feature, value, n, idx FROM (
      SELECT feature, value, n,
             CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS INTEGER) AS idx
      FROM (SELECT feature, value, count(*) AS n FROM ({R.feature_values_sql('ad_requests')}) p
            WHERE value IS NOT NULL GROUP BY feature, value HAVING count(*) >= 5) c) ranked
    WHERE idx < 1000"""


def encoded_cte(table: str) -> str:
    """Reference SQL prefix: ``WITH ... encoded AS (...)``, where ``encoded`` is each row of
    ``table`` with its per-feature index ``i_<feature>`` and slot ``s_<feature>`` under the
    ad_requests vocabularies, and ``full_width`` the vector width."""
    joins, derived = [], []
    for i, (f, expr) in enumerate(R.FEATURE_SQL.items()):
        joins.append(f"LEFT JOIN vocab v{i} ON v{i}.feature = '{f}' AND v{i}.value = {expr}")
        k = f"(SELECT k FROM layout WHERE feature = '{f}')"
        offset = f"(SELECT \"offset\" FROM layout WHERE feature = '{f}')"
        derived.append(f"CAST(coalesce(v{i}.idx, {k}) AS INTEGER) AS \"i_{f}\"")
        derived.append(f"CAST({offset} + coalesce(v{i}.idx, {k}) AS INTEGER) AS \"s_{f}\"")
    return f"""
        WITH vocab AS ({R.vocabulary_sql('ad_requests')}), layout AS ({R.layout_sql('ad_requests')}),
        encoded AS (
          SELECT {table}.*, {', '.join(derived)},
                 (SELECT CAST(max("offset" + width) AS INTEGER) FROM layout) AS full_width
          FROM {table} {' '.join(joins)})"""


def encoded_sql(table: str, columns: list[str]) -> str:
    """Reference SQL selecting ``columns`` from the encoded rows of ``table``."""
    return f"{encoded_cte(table)}\n        SELECT {', '.join(columns)} FROM encoded"


_SLOTS = "[" + ", ".join(f'"s_{f}"' for f in R.FEATURE_SQL) + "] AS slots"


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's vocabulary index per feature (k for null or unseen values)."""
    ads = _ads(spark, folder)
    encoder = Encoder.fit(ads)
    indexed = encoder.index(ads)
    return indexed.select("impression_id", *[index_column(f) for f in FEATURE_FIELDS])


INDEX_CATEGORIES_SQL = encoded_sql(
    "ad_requests", ["impression_id"] + [f'"i_{f}" AS "{f}_idx"' for f in R.FEATURE_SQL]
)


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request and feature: the one-hot width and the single hot position."""
    ads = _ads(spark, folder)
    encoder = Encoder.fit(ads)
    indexed = encoder.index(ads)
    per_feature = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(int(encoder.layout_of(f)["width"])).alias("width"),
                 F.col(index_column(f)).alias("hot"))
        for f in FEATURE_FIELDS
    ])
    return indexed.select("impression_id", F.inline(per_feature))


ONE_HOT_SQL = encoded_cte("ad_requests") + " UNION ALL ".join(
    f"""
        SELECT impression_id, '{f}' AS feature,
               CAST((SELECT width FROM layout WHERE feature = '{f}') AS INTEGER) AS width, "i_{f}" AS hot
        FROM encoded""" for f in R.FEATURE_SQL
)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's assembled vector: full width and the nine active slots, ascending."""
    ads = _ads(spark, folder)
    encoder = Encoder.fit(ads)
    return _vector_slots(encoder.vectors(ads)).select("impression_id", "width", "slots")


ASSEMBLE_FEATURES_SQL = encoded_sql("ad_requests", ["impression_id", "full_width AS width", _SLOTS])


def _vector_slots(vectors: DataFrame) -> DataFrame:
    """Width and active positions read from the real MLlib vectors."""
    v = F.unwrap_udt(F.col("features"))
    return vectors.withColumns({"width": v["size"], "slots": v["indices"]})


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned label and sparse feature vector (as width and slots) of every request."""
    ads = _ads(spark, folder)
    encoder = Encoder.fit(ads)
    vectors = encoder.vectors(ads)
    return _vector_slots(vectors).select(
        "impression_id", rules.label_to_double("label").alias("label"), "width", "slots"
    )


ENCODE_FEATURES_SQL = encoded_sql(
    "ad_requests", ["impression_id", "CAST(label AS DOUBLE) AS label", "full_width AS width", _SLOTS]
)


def encode_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring requests encoded with the training vocabularies, nothing refitted."""
    encoder = Encoder.fit(_ads(spark, folder))
    return encoder.slots(read_table(spark, folder, SCORE_REQUESTS)).select("impression_id", "width", "slots")


ENCODE_UNSEEN_SQL = encoded_sql("score_requests", ["impression_id", "full_width AS width", _SLOTS])


def save_and_reload_encoders(spark: SparkSession, folder: str, path: str | None = None,
                             verify: bool = True) -> DataFrame:
    """Save fitted encoders, reload them in a separate session and encode scoring requests.

    The returned slots come from the reloaded encoders. With ``verify`` the
    job also encodes with the encoders before saving and fails if any row
    differs.
    """
    target = path or work_folder(spark, "encoders")
    encoder = Encoder.fit(_ads(spark, folder))
    encoder.save(target)
    other = spark.newSession()
    reloaded = Encoder.load(other, target)
    after = _vector_slots(reloaded.vectors(read_table(other, folder, SCORE_REQUESTS)))
    after = after.select("impression_id", "slots")
    if verify:
        before = encoder.slots(read_table(spark, folder, SCORE_REQUESTS)).select("impression_id", "slots")
        if before.exceptAll(after).limit(1).count() or after.exceptAll(before).limit(1).count():
            raise RuntimeError("reloaded encoders encode scoring requests differently")
    return after


SAVE_AND_RELOAD_ENCODERS_SQL = encoded_sql("score_requests", ["impression_id", _SLOTS])


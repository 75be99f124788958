"""Per-feature vocabularies: each feature's cleaned values ranked by falling frequency.

A vocabulary is a table ``(feature, value, n, idx)``: ``n`` is the value's row
count and ``idx`` its rank from 0, by ``n`` descending and then by value in
binary (code point) order. Nulls are not values; they share the extra index
``k`` (the vocabulary size) with values never seen.

The table stays distributed. Counting is a partial (map-side) aggregation, so
a value holding a third of all rows costs no more than any other. Ranking
does not gather a feature into one task: values are range-partitioned on the
rank order, numbered inside each partition, and shifted by the row counts of
earlier partitions (a table of partitions x features rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.operators.cleaning import DEFAULT_OPTIONS, CleaningOptions, cleaned_feature
from clickcast.session import checkpoint_root
from clickcast.sources.schema import FEATURE_FIELDS

VOCABULARY_SCHEMA = "feature string, value string, n bigint, idx int"
LAYOUT_SCHEMA = "feature string, position int, k int, width int, offset int"


def feature_value_pairs(df: DataFrame, features=FEATURE_FIELDS,
                        options: CleaningOptions = DEFAULT_OPTIONS, cleaned: bool = False,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Long form ``(feature, value)``: one row per input row and feature, nulls included.

    With ``cleaned=False`` the raw fields are cleaned first; with ``cleaned=True``
    the input already holds cleaned fields and they are only cast to text.
    ``keep`` names other columns to repeat on each row.
    """
    if cleaned:
        wide = df.select(*keep, *[F.col(f"`{f}`").cast("string").alias(f) for f in features])
    else:
        wide = df.select(*keep, *[cleaned_feature(f, options).alias(f) for f in features])
    return wide.unpivot(list(keep), list(features), "feature", "value")


def value_counts(pairs: DataFrame, label: str | None = None) -> DataFrame:
    """Row count ``n`` of every non-null (feature, value); with a boolean ``label`` also ``positives`` and ``negatives``."""
    by_class = [F.count_if(F.col(label)).alias("positives"), F.count_if(~F.col(label)).alias("negatives")] if label else []
    return pairs.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count("*").alias("n"), *by_class)


def number_within(df: DataFrame, group: str, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``group`` under ``order``.

    ``order`` must be a total order within a group. Rows are range-partitioned
    and sorted on (group, order); each partition numbers its rows, and a small
    table of per-partition row counts gives every partition its starting
    offset. The numbered rows are checkpointed so both uses see one result.
    """
    checkpoint_root(df.sparkSession)
    # No fixed partition count: adaptive execution may merge neighbouring
    # ranges of a small table, which keeps every range contiguous.
    numbered = (
        df.repartitionByRange(F.col(group), *order)
        .sortWithinPartitions(F.col(group), *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    blocks = numbered.groupBy("_part", group).agg(
        F.count("*").alias("_rows"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    # Bounded by partitions x groups rows, whatever the data size.
    offsets = F.broadcast(blocks.select("_part", group, "_before", "_first"))
    return (
        numbered.join(offsets, ["_part", group])
        .withColumn(out, (F.col("_before") + F.col("_pos") - F.col("_first")).cast("int"))
        .drop("_part", "_pos", "_before", "_first")
    )


def rank_values(counts: DataFrame) -> DataFrame:
    """Give each (feature, value, n) its index: n descending, then value ascending."""
    ranked = number_within(counts, "feature", [F.desc("n"), F.asc("value")], "idx")
    others = [c for c in counts.columns if c not in ("feature", "value", "n")]
    return ranked.select("feature", "value", F.col("n").cast("bigint"), "idx", *others)


def fit_vocabulary(df: DataFrame, features=FEATURE_FIELDS, options: CleaningOptions = DEFAULT_OPTIONS,
                   cleaned: bool = False, min_count: int | None = None,
                   max_categories: int | None = None, label: str | None = None) -> DataFrame:
    """Vocabulary table ``(feature, value, n, idx)`` fitted on ``df``.

    ``min_count`` keeps only values seen at least that often; ``max_categories``
    then keeps the first values in rank order. Dropped values, like nulls and
    unseen values, fall into the extra index ``k`` (the number kept).
    With a boolean ``label`` column, ``positives`` and ``negatives`` count each value's rows by class.
    """
    counts = value_counts(feature_value_pairs(df, features, options, cleaned, (label,) if label else ()), label)
    if min_count is not None:
        counts = counts.where(F.col("n") >= F.lit(int(min_count)))
    vocab = rank_values(counts)
    if max_categories is not None:
        vocab = vocab.where(F.col("idx") < F.lit(int(max_categories)))
    return vocab


def vocabulary_layout(vocab: DataFrame, features=FEATURE_FIELDS) -> DataFrame:
    """Per feature: position (1-based), size k, one-hot width k + 1 and offset in the vector.

    A feature with no values still takes one slot (its extra index).
    """
    spark = vocab.sparkSession
    order = spark.createDataFrame(
        [(f, i + 1) for i, f in enumerate(features)], "feature string, position int"
    )
    sizes = vocab.groupBy("feature").agg(F.count("*").cast("int").alias("k"))
    by_position = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    # Nine rows: ordering them in one partition is free.
    return (
        order.join(F.broadcast(sizes), "feature", "left")
        .withColumn("k", F.coalesce("k", F.lit(0)))
        .withColumn("width", F.col("k") + 1)
        .withColumn("offset", F.coalesce(F.sum("width").over(by_position), F.lit(0)).cast("int"))
        .select("feature", "position", "k", "width", "offset")
    )

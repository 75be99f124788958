"""Descriptive reports over requests: click rates, field quality, drift, top publishers.

All reports are grouped aggregations with map-side partial aggregation, so a
publisher or value holding a large share of rows is combined inside each task
before the shuffle. Per-feature reports unpivot the nine features into
(feature, value) pairs and aggregate them in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcast.functions import rules
from clickcast.operators.cleaning import DEFAULT_OPTIONS, CleaningOptions, cleaned_feature
from clickcast.operators.encoding import index_column
from clickcast.operators.evaluation import sum_before
from clickcast.operators.vocabulary import feature_value_pairs
from clickcast.sources.schema import FEATURE_FIELDS, REQUEST_FIELDS


def _click_measures(label):
    y = F.col(label).cast("boolean")
    return [
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(y).cast("bigint").alias("labelled"),
        F.count_if(y).cast("bigint").alias("clicks"),
    ]


def _with_ctr(df: DataFrame) -> DataFrame:
    return df.withColumn("ctr", F.try_divide(F.col("clicks").cast("double"), F.col("labelled")))


def segment_ctr(df: DataFrame, features=FEATURE_FIELDS, options: CleaningOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Per feature and cleaned value (null is one value): rows, labelled, clicks, ctr."""
    pairs = df.select(
        *[cleaned_feature(f, options).alias(f) for f in features],
        F.col("label").cast("boolean").alias("_y"),
    ).unpivot(["_y"], list(features), "feature", "value")
    return _with_ctr(pairs.groupBy("feature", "value").agg(*_click_measures("_y")))


def hourly_carrier_ctr(df: DataFrame, options: CleaningOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Per UTC hour of day (null is a group) and carrier: rows, labelled, clicks, ctr."""
    keyed = df.select(
        rules.hour_of_day(F.col("timestamp"), options.zone).alias("hour"),
        rules.carrier_name(F.col("network"), options.carrier_match).alias("carrier"),
        F.col("label"),
    )
    return _with_ctr(keyed.groupBy("hour", "carrier").agg(*_click_measures("label")))


def daily_publisher_requests(deduped: DataFrame) -> DataFrame:
    """Per UTC event day (null for unusable times) and publisher: requests, labelled, clicks."""
    keyed = deduped.select(rules.event_day(F.col("timestamp")).alias("day"), "publisher", "label")
    out = keyed.groupBy("day", "publisher").agg(*_click_measures("label"))
    return out.select("day", "publisher", F.col("rows").alias("requests"), "labelled", "clicks")


def daily_class_balance(df: DataFrame) -> DataFrame:
    """Per UTC event day: rows, positives, negatives, null labels and negatives / rows."""
    y = F.col("label").cast("boolean")
    keyed = df.select(rules.event_day(F.col("timestamp")).alias("day"), y.alias("y"))
    return keyed.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("y")).cast("bigint").alias("positives"),
        F.count_if(~F.col("y")).cast("bigint").alias("negatives"),
        F.count_if(F.col("y").isNull()).cast("bigint").alias("null_labels"),
    ).withColumn("ratio", F.try_divide(F.col("negatives").cast("double"), F.col("rows")))


def top_publishers(df: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` publishers by requests, ties by name; share of all rows and ctr.

    Ranking reads only the per-publisher counts; ``top`` is the report size.
    """
    total = df.agg(F.count(F.lit(1)).alias("_all")).scalar()
    per = df.where(F.col("publisher").isNotNull()).groupBy("publisher").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.col("label").cast("boolean")).cast("bigint").alias("clicks"),
        F.count(F.col("label")).cast("bigint").alias("labelled"),
    )
    best = per.orderBy(F.desc("requests"), F.asc("publisher")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("requests"), F.asc("publisher"))))
    return ranked.select(
        F.col("rank").cast("int"),
        "publisher",
        "requests",
        (F.col("requests") / total).alias("share"),
        "clicks",
        F.try_divide(F.col("clicks").cast("double"), F.col("labelled")).alias("ctr"),
    )


def field_quality(df: DataFrame, options: CleaningOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Per request field: rows, raw nulls, unusable cleaned values, raw and cleaned distinct counts.

    Unusable means null or 'Unknown' after cleaning ('Other' too for os).
    Rows are counted once per field and value; all measures come from that
    smaller table.
    """
    # Raw values as text, arrays as JSON so they compare element by element.
    raw_text = {
        f: (F.to_json(F.col(f"`{f}`")) if f == "size" else F.col(f"`{f}`").cast("string"))
        for f in REQUEST_FIELDS
    }
    pairs = df.select(
        F.array(*[
            F.struct(
                F.lit(f).alias("field"),
                raw_text[f].alias("raw"),
                cleaned_value(f, options).alias("clean"),
            )
            for f in REQUEST_FIELDS
        ]).alias("_p")
    ).select(F.inline("_p"))
    values = pairs.groupBy("field", "raw", "clean").agg(F.count(F.lit(1)).alias("n"))
    unusable = F.col("clean").isNull() | (F.col("clean") == F.lit(rules.UNKNOWN)) | (
        (F.col("field") == F.lit("os")) & (F.col("clean") == F.lit(rules.OTHER))
    )
    rows_with = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("bigint")
    return values.groupBy("field").agg(
        F.sum("n").cast("bigint").alias("rows"),
        rows_with(F.col("raw").isNull()).alias("raw_nulls"),
        rows_with(unusable).alias("unusable"),
        F.count_distinct("raw").alias("raw_distinct"),
        F.count_distinct("clean").alias("clean_distinct"),
    )


def cleaned_value(field: str, options: CleaningOptions = DEFAULT_OPTIONS):
    """Cleaned value of any request field as text (the label as 1.0 / 0.0)."""
    c = F.col(f"`{field}`")
    if field == "label":
        return rules.label_to_double(c).cast("string")
    return cleaned_feature(field, options)


def feature_drift(train: DataFrame, score: DataFrame, features=FEATURE_FIELDS,
                  options: CleaningOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Per feature and cleaned value in either table: share of training rows, of scoring rows, and delta."""
    def shares(df, name):
        total = df.agg(F.count(F.lit(1)).alias("_n")).scalar()
        pairs = feature_value_pairs(df, features, options)
        return pairs.groupBy("feature", "value").agg((F.count(F.lit(1)) / total).alias(name))

    train_shares, score_shares = shares(train, "train_share"), shares(score, "score_share")
    # The null value is a group of its own, so keys are compared null-safely.
    on = (train_shares["feature"] == score_shares["feature"]) & train_shares["value"].eqNullSafe(score_shares["value"])
    joined = train_shares.join(score_shares, on, "full_outer")
    return joined.select(
        F.coalesce(train_shares["feature"], score_shares["feature"]).alias("feature"),
        F.coalesce(train_shares["value"], score_shares["value"]).alias("value"),
        F.coalesce("train_share", F.lit(0.0)).alias("train_share"),
        F.coalesce("score_share", F.lit(0.0)).alias("score_share"),
    ).withColumn("delta", F.col("score_share") - F.col("train_share"))


def unseen_rates(encoder, score: DataFrame) -> DataFrame:
    """Per feature: scoring rows, rows with null cleaned value, rows unseen in training, and their rate."""
    indexed = encoder.index(score)
    parts = []
    for f in encoder.features:
        k = int(encoder.layout_of(f)["k"])
        value = cleaned_feature(f, encoder.options)
        parts.append(F.struct(
            F.lit(f).alias("feature"),
            value.isNull().alias("is_null"),
            (value.isNotNull() & (F.col(index_column(f)) == F.lit(k))).alias("is_unseen"),
        ))
    flags = indexed.select(F.inline(F.array(*parts)))
    return flags.groupBy("feature").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if("is_null").cast("bigint").alias("null_rows"),
        F.count_if("is_unseen").cast("bigint").alias("unseen_rows"),
    ).withColumn("rate", (F.col("null_rows") + F.col("unseen_rows")) / F.col("rows"))


def cell_ctr(df: DataFrame, min_rows: int) -> DataFrame:
    """Click rate per publisher and creative size; null where a cell has fewer than ``min_rows`` rows."""
    cells = df.groupBy("publisher", rules.size_token("size").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("label").alias("labelled"), F.count_if("label").alias("clicks"))
    return cells.withColumn("ctr", F.when(F.col("rows") >= min_rows, F.try_divide("clicks", "labelled")))


def exposure_ctr(df: DataFrame) -> DataFrame:
    """Click rate by how many requests of a device came before.

    All rows of one user and request id are one exposure, at their earliest
    arrival; it is clicked if any of them is. Exposures are numbered across
    partitions, so a device that holds a large share of them is no single
    task's work.
    """
    exposures = df.where(F.col("user").isNotNull()).groupBy("user", "impression_id").agg(
        F.min("received_at").alias("at"), F.max("label").alias("clicked"))
    ordered = exposures.select("user", "clicked", F.struct("at", "impression_id").alias("at"), F.lit(1.0).alias("one"))
    numbered = sum_before(ordered, "user", "at", "one", "before")
    return numbered.groupBy((F.col("before") + 1).cast("bigint").alias("exposure")).agg(
        F.count(F.lit(1)).alias("users"), F.count("clicked").alias("labelled"), F.count_if("clicked").alias("clicks"),
    ).withColumn("ctr", F.try_divide("clicks", "labelled"))

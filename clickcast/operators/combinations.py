"""Click rates of frequent combinations of feature values, grown one feature at a time.

A combination can only be frequent if it stays so without any one of its features. Rare values are
therefore left out at once, which leaves few distinct request patterns; then each step extends, within
every pattern, the combinations found frequent so far, and counts the results. Of the combinations of any given features at most 1 / min_share are frequent, so the lists of
frequent ones are small whatever the size of the log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.operators.cleaning import DEFAULT_OPTIONS, CleaningOptions, cleaned_feature
from clickcast.session import checkpoint_root
from clickcast.sources.schema import FEATURE_FIELDS

COUNTS = ("rows", "labelled", "clicks")


def combination_ctr(df: DataFrame, min_share: float = 0.01, features=FEATURE_FIELDS,
                    options: CleaningOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Click rate of every combination of two or more feature values that ``min_share`` of all rows match.

    One row per combination: the cleaned value of each feature it fixes (null where it is free), ``rows``,
    ``labelled``, ``clicks``, ``ctr`` and ``lift``, the rate against that of all labelled rows.
    """
    checkpoint_root(df.sparkSession)
    sums = [F.sum(c).alias(c) for c in COUNTS]
    cleaned = df.select(*[cleaned_feature(f, options).alias(f) for f in features], "label")
    n = cleaned.count()
    values = cleaned.unpivot([], list(features), "feature", "value").where(F.col("value").isNotNull()).groupBy("feature", "value").count()
    usual = {f: [] for f in features}
    for r in values.where(F.col("count") / F.lit(n) >= F.lit(min_share)).collect():  # at most 1 / min_share a feature
        usual[r.feature].append(r.value)
    lists = {f: F.array(*map(F.lit, usual[f])).cast("array<string>") for f in features}
    # each value as its place in the list of its feature, 0 for rare ones and null
    places = F.array(*[F.coalesce(F.array_position(lists[f], F.col(f)), F.lit(0)).cast("int") for f in features])
    patterns = cleaned.groupBy(places.alias("values")).agg(
        F.count("*").alias("rows"), F.count("label").alias("labelled"), F.count_if("label").alias("clicks")).checkpoint()
    total = patterns.agg(*sums).first()
    rate = total.clicks / total.labelled if total.labelled else None
    held = patterns.withColumns({"chosen": F.lit(""), "next": F.lit(0)})
    found = []
    for size in range(1, len(features) + 1):
        # every way to fix one more feature that comes after those fixed so far, written as "feature:value," in order
        grown = held.withColumn("at", F.explode(F.sequence("next", F.lit(len(features) - 1)))).where(
            F.col("values")[F.col("at")] > 0).withColumn("chosen", F.concat("chosen", "at", F.lit(":"), F.col("values")[F.col("at")], F.lit(",")))
        frequent = grown.groupBy("chosen").agg(*sums).where(F.col("rows") / F.lit(n) >= F.lit(min_share)).checkpoint()
        if size > 1:
            found.append(frequent)
        if frequent.isEmpty():
            break
        held = grown.join(F.broadcast(frequent.select("chosen")), "chosen", "left_semi").withColumn("next", F.col("at") + 1).where(
            F.col("next") < len(features)).select("values", *COUNTS, "chosen", "next").checkpoint()
    ctr = F.try_divide(F.col("clicks").cast("double"), F.col("labelled"))
    fixed = F.str_to_map("chosen", F.lit(","), F.lit(":"))
    return reduce(DataFrame.union, found or [frequent.limit(0)]).select(
        *[F.get(lists[f], fixed[F.lit(str(i))].cast("int") - 1).alias(f) for i, f in enumerate(features)], *COUNTS, ctr.alias("ctr"),
        F.try_divide(ctr, F.lit(rate).cast("double")).alias("lift"))

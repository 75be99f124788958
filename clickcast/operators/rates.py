"""Click rates of feature values as features, free of each row's own outcome.

Rows are dealt into folds. A value's rate for the rows of one fold comes from the other folds only, so
no row sees its own label or that of a copy. Rare values are drawn towards the overall rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.functions import rules
from clickcast.operators.cleaning import DEFAULT_OPTIONS, CleaningOptions, cleaned_feature
from clickcast.operators.encoding import Encoder
from clickcast.operators.split import split_bucket
from clickcast.operators.vocabulary import number_within
from clickcast.sources.schema import FEATURE_FIELDS

FOLD, LABEL = "_fold", "_label"


def _rates(clicks: list[Column], labelled: list[Column], overall: list[float | None], prior: float) -> Column:
    """For each fold, the rate in the other folds, as an array."""
    every = range(len(overall))
    others = lambda counts, fold: sum((counts[k] for k in every if k != fold), F.lit(0.0))
    return F.array(*[(others(clicks, k) + prior * F.lit(overall[k]).cast("double")) / (others(labelled, k) + prior) for k in every])


def cross_fitted_rates(log: DataFrame, key: str = "impression_id", features=FEATURE_FIELDS,
                       options: CleaningOptions = DEFAULT_OPTIONS, folds: int = 5, prior: float = 100.0) -> DataFrame:
    """``key``, ``label`` (1.0, 0.0 or null) and the click rate of each feature's cleaned value, one row per input row.

    All copies of a key share a fold. The rate is (clicks + prior * overall) / (labelled + prior), with all
    counts and the overall rate from the other folds; null is a value like others. A value that only this
    fold has gets the overall rate. Without any label in the other folds all rates are null.
    """
    # Null becomes a text of its own; all others begin with '='.
    values = {f: F.coalesce(F.concat(F.lit("="), cleaned_feature(f, options)), F.lit("")).alias(f) for f in features}
    rows = log.select(F.col(f"`{key}`"), rules.label_to_double("label").alias(LABEL), (split_bucket(key) % folds).cast("int").alias(FOLD),
                      *values.values())
    totals = {r[FOLD]: r for r in rows.groupBy(FOLD).agg(F.count(LABEL).alias("n"), F.sum(LABEL).alias("c")).collect()}
    overall = []
    for fold in range(folds):
        others = [r for k, r in totals.items() if k != fold]
        labelled = sum(r.n for r in others)
        overall.append(sum(r.c or 0.0 for r in others) / labelled if labelled else None)
    in_fold = lambda k: F.when(F.col(FOLD) == k, F.col(LABEL))
    counts = rows.unpivot([LABEL, FOLD], list(features), "feature", "value").groupBy("feature", "value").agg(
        F.count("*").alias("n"), *[F.count(in_fold(k)).cast("double").alias(f"_n{k}") for k in range(folds)],
        *[F.coalesce(F.sum(in_fold(k)), F.lit(0.0)).alias(f"_c{k}") for k in range(folds)])
    rates = _rates([F.col(f"_c{k}") for k in range(folds)], [F.col(f"_n{k}") for k in range(folds)], overall, prior)
    table = number_within(counts.select("feature", "value", "n", rates.alias("rates")), "feature", [F.desc("n"), F.asc("value")], "idx")
    encoder = Encoder.from_vocabulary(table, features, options)
    unseen = F.array(*[F.lit(p).cast("double") for p in overall])
    found = encoder.look_up(rows, table, "rates", dict.fromkeys(features, unseen), {f: f"_rate_{f}" for f in features}, cleaned=True)
    return found.select(F.col(f"`{key}`"), F.col(LABEL).alias("label"), *[F.col(f"_rate_{f}")[F.col(FOLD)].alias(f) for f in features])

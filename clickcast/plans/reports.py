"""Analyst reports over the request tables: click rates, traffic, field quality,
drift between training and scoring data, per-feature AUC and approximate counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.operators import profiling, sketches
from clickcast.operators.combinations import combination_ctr
from clickcast.operators.dedupe import first_arrivals
from clickcast.operators.encoding import Encoder
from clickcast.operators.evaluation import binned_field_auc, field_auc as exact_field_auc
from clickcast.operators.resampling import BLOCKS, POISSON_SHARES, RESAMPLES, ctr_intervals
from clickcast.plans import reference_sql as R
from clickcast.plans.rules import DEDUPE_REQUESTS_SQL
from clickcast.sources.tables import AD_REQUESTS, SCORE_REQUESTS, read_table


def _ads(spark, folder):
    return read_table(spark, folder, AD_REQUESTS)


def ctr_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Click-through rate of every cleaned value of every feature."""
    return profiling.segment_ctr(_ads(spark, folder))


CTR_BY_SEGMENT_SQL = f"""
    SELECT feature, value, count(*) AS rows, count(label) AS labelled, count(*) FILTER (WHERE label) AS clicks,
           CAST(count(*) FILTER (WHERE label) AS DOUBLE) / nullif(count(label), 0) AS ctr
    FROM ({R.feature_values_sql('ad_requests')}) pairs GROUP BY feature, value"""


def hourly_ctr_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Click-through rate by UTC hour of day and carrier."""
    return profiling.hourly_carrier_ctr(_ads(spark, folder))


HOURLY_CTR_BY_CARRIER_SQL = f"""
    SELECT hour, carrier, count(*) AS rows, count(label) AS labelled, count(*) FILTER (WHERE label) AS clicks,
           CAST(count(*) FILTER (WHERE label) AS DOUBLE) / nullif(count(label), 0) AS ctr
    FROM (SELECT {R.hour_sql('"timestamp"')} AS hour, {R.carrier_sql('network')} AS carrier, label
          FROM ad_requests) t
    GROUP BY hour, carrier"""


def daily_requests_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requests and clicks per publisher and UTC event day, after de-duplication."""
    return profiling.daily_publisher_requests(first_arrivals(_ads(spark, folder)))


DAILY_REQUESTS_BY_PUBLISHER_SQL = f"""
    WITH first AS ({DEDUPE_REQUESTS_SQL})
    SELECT {R.day_sql('"timestamp"')} AS day, publisher, count(*) AS requests, count(label) AS labelled,
           count(*) FILTER (WHERE label) AS clicks
    FROM first GROUP BY 1, 2"""


def top_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty publishers with the most requests, their traffic share and click-through rate."""
    return profiling.top_publishers(_ads(spark, folder), 20)


TOP_PUBLISHERS_SQL = """
    WITH per AS (
      SELECT publisher, count(*) AS requests, count(*) FILTER (WHERE label) AS clicks, count(label) AS labelled
      FROM ad_requests WHERE publisher IS NOT NULL GROUP BY publisher),
    ranked AS (SELECT *, row_number() OVER (ORDER BY requests DESC, publisher) AS rank FROM per)
    SELECT CAST(rank AS INTEGER) AS rank, publisher, requests,
           CAST(requests AS DOUBLE) / (SELECT count(*) FROM ad_requests) AS share, clicks,
           CAST(clicks AS DOUBLE) / nullif(labelled, 0) AS ctr
    FROM ranked WHERE rank <= 20"""


def field_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per request field: missing raw values, unusable values, distinct raw and cleaned values."""
    return profiling.field_quality(_ads(spark, folder))


def _quality_branch(field: str, raw: str, clean: str) -> str:
    unusable = f"({clean}) IS NULL OR ({clean}) = 'Unknown'"
    if field == "os":
        unusable += f" OR ({clean}) = 'Other'"
    return f"""
      SELECT '{field}' AS field, count(*) AS rows, count(*) FILTER (WHERE {raw} IS NULL) AS raw_nulls,
             count(*) FILTER (WHERE {unusable}) AS unusable,
             count(DISTINCT {raw}) AS raw_distinct, count(DISTINCT {clean}) AS clean_distinct
      FROM ad_requests"""


FIELD_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [_quality_branch(f, f'"{f}"', expr) for f, expr in R.FEATURE_SQL.items()]
    + [_quality_branch("label", '"label"', "CAST(CAST(label AS DOUBLE) AS VARCHAR)")]
)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Share of training rows and of scoring rows of each cleaned feature value."""
    return profiling.feature_drift(_ads(spark, folder), read_table(spark, folder, SCORE_REQUESTS))


FEATURE_DRIFT_SQL = f"""
    WITH tr AS (SELECT feature, value, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM ad_requests) AS s
                FROM ({R.feature_values_sql('ad_requests')}) p GROUP BY feature, value),
         sc AS (SELECT feature, value, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM score_requests) AS s
                FROM ({R.feature_values_sql('score_requests')}) p GROUP BY feature, value)
    SELECT coalesce(tr.feature, sc.feature) AS feature, coalesce(tr.value, sc.value) AS value,
           coalesce(tr.s, 0) AS train_share, coalesce(sc.s, 0) AS score_share,
           coalesce(sc.s, 0) - coalesce(tr.s, 0) AS delta
    FROM tr FULL OUTER JOIN sc ON tr.feature = sc.feature AND tr.value IS NOT DISTINCT FROM sc.value"""


def daily_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Click share and class ratio per UTC event day."""
    return profiling.daily_class_balance(_ads(spark, folder))


DAILY_CLASS_BALANCE_SQL = f"""
    SELECT {R.day_sql('"timestamp"')} AS day, count(*) AS rows, count(*) FILTER (WHERE label) AS positives,
           count(*) FILTER (WHERE NOT label) AS negatives, count(*) FILTER (WHERE label IS NULL) AS null_labels,
           CAST(count(*) FILTER (WHERE NOT label) AS DOUBLE) / count(*) AS ratio
    FROM ad_requests GROUP BY 1"""


def field_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of each feature's per-value click rate."""
    return exact_field_auc(_ads(spark, folder))


FIELD_AUC_SQL = f"""
    WITH pairs AS (SELECT feature, value, CAST(label AS DOUBLE) AS y
                   FROM ({R.feature_values_sql('ad_requests')}) p WHERE label IS NOT NULL),
         per_value AS (SELECT feature, value, sum(y) AS p, sum(1 - y) AS n FROM pairs GROUP BY feature, value),
         per_score AS (SELECT feature, p / (p + n) AS score, sum(p) AS p, sum(n) AS n
                       FROM per_value GROUP BY feature, p / (p + n)),
         walked AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY feature ORDER BY score
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_below
                    FROM per_score)
    SELECT feature, CASE WHEN sum(p) > 0 AND sum(n) > 0
                         THEN sum(p * (n_below + n / 2)) / (sum(p) * sum(n)) END AS auc
    FROM walked GROUP BY feature"""


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of each feature's per-value click rate through at most 1000 thresholds."""
    return binned_field_auc(_ads(spark, folder), bins=1000)


def approx_distinct_users_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per publisher (exact for small publishers)."""
    return sketches.approx_distinct_by(_ads(spark, folder), "publisher", "user")


def approx_frequent_users(spark: SparkSession, folder: str) -> DataFrame:
    """Devices holding at least 0.1 % of all requests, with estimated request counts."""
    return sketches.frequent_values(_ads(spark, folder), "user", min_share=0.001, max_share=0.0005)


def unseen_value_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: scoring rows whose cleaned value is null or unseen in training."""
    encoder = Encoder.fit(_ads(spark, folder))
    return profiling.unseen_rates(encoder, read_table(spark, folder, SCORE_REQUESTS))


UNSEEN_VALUE_RATE_SQL = f"""
    WITH vocab AS ({R.vocabulary_sql('ad_requests')}),
         sc AS ({R.feature_values_sql('score_requests')})
    SELECT sc.feature, count(*) AS rows, count(*) FILTER (WHERE sc.value IS NULL) AS null_rows,
           count(*) FILTER (WHERE sc.value IS NOT NULL AND vocab.value IS NULL) AS unseen_rows,
           CAST(count(*) FILTER (WHERE sc.value IS NULL OR vocab.value IS NULL) AS DOUBLE) / count(*) AS rate
    FROM sc LEFT JOIN vocab ON sc.feature = vocab.feature AND sc.value = vocab.value
    GROUP BY sc.feature"""


def publisher_size_ctr(spark: SparkSession, folder: str, min_rows: int = 100) -> DataFrame:
    """Click rate per publisher and creative size, withheld where there are too few rows to trust it."""
    return profiling.cell_ctr(_ads(spark, folder), min_rows)


PUBLISHER_SIZE_CTR_SQL = f"""
    SELECT publisher, {R.size_sql('size')} AS size, count(*) AS rows, count(label) AS labelled,
           count(*) FILTER (WHERE label) AS clicks,
           CASE WHEN count(*) >= 100
                THEN CAST(count(*) FILTER (WHERE label) AS DOUBLE) / nullif(count(label), 0) END AS ctr
    FROM ad_requests GROUP BY 1, 2"""


def ctr_by_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Click rate by how many ads a device had already been served, to judge a limit on repeats."""
    return profiling.exposure_ctr(_ads(spark, folder))


CTR_BY_EXPOSURE_SQL = """
    WITH exposures AS (
      SELECT "user", impression_id, min(received_at) AS first_at, bool_or(label) AS clicked
      FROM ad_requests WHERE "user" IS NOT NULL GROUP BY ALL),
    numbered AS (
      SELECT row_number() OVER (PARTITION BY "user" ORDER BY first_at, impression_id) AS exposure, clicked FROM exposures)
    SELECT exposure, count(*) AS users, count(clicked) AS labelled, count(*) FILTER (WHERE clicked) AS clicks,
           CAST(count(*) FILTER (WHERE clicked) AS DOUBLE) / nullif(count(clicked), 0) AS ctr
    FROM numbered GROUP BY exposure"""


def ctr_by_combination(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Click rate of every combination of feature values that at least ``min_share`` of all requests match."""
    return combination_ctr(_ads(spark, folder), min_share)


def _combination_sql(min_share: float = 0.01) -> str:
    names = [f'"{f}"' for f in R.FEATURE_SQL]
    cleaned = ", ".join(f'{expr} AS "{f}"' for f, expr in R.FEATURE_SQL.items())
    fixed = " + ".join(f"(1 - grouping({n}))" for n in names)
    whole = " AND ".join(f"(grouping({n}) = 1 OR {n} IS NOT NULL)" for n in names)
    return f"""
    WITH cleaned AS (SELECT {cleaned}, label FROM ad_requests),
    combined AS (
      SELECT {", ".join(names)}, count(*) AS rows, count(label) AS labelled, count(*) FILTER (WHERE label) AS clicks
      FROM cleaned GROUP BY CUBE ({", ".join(names)})
      HAVING {fixed} >= 2 AND {whole} AND count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM ad_requests) >= {min_share})
    SELECT *, CAST(clicks AS DOUBLE) / nullif(labelled, 0) AS ctr, CAST(clicks AS DOUBLE) / nullif(labelled, 0)
           / nullif((SELECT avg(CAST(label AS DOUBLE)) FROM ad_requests), 0) AS lift
    FROM combined"""


CTR_BY_COMBINATION_SQL = _combination_sql()


def ctr_with_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Click rate of each publisher with a 95 % interval, to tell good publishers from lucky ones."""
    return ctr_intervals(_ads(spark, folder), "publisher")


def _interval_sql(least_clicks: int = 5) -> str:
    bucket = lambda key, buckets: f"CAST('0x' || left(md5('42:' || {key}), 8) AS BIGINT) % {buckets}"
    draw = " + ".join(f"(u >= {share!r})::INT" for share in POISSON_SHARES)
    return f"""
    WITH cells AS (
      SELECT publisher, {bucket("""coalesce('u' || "user", 'r' || impression_id)""", BLOCKS)} AS block,
             count(*) AS n, count(*) FILTER (WHERE label) AS c
      FROM ad_requests WHERE label IS NOT NULL GROUP BY ALL),
    chances AS (SELECT block, resample, ({bucket("block || ':' || resample", 1_000_000)}) / 1000000 AS u
                FROM range({BLOCKS}) b(block), range(1, {RESAMPLES + 1}) r(resample)),
    draws AS (SELECT block, resample, {draw} AS times FROM chances),
    rates AS (SELECT publisher, resample, sum(c * times) / sum(n * times) AS rate
              FROM cells JOIN draws USING (block) WHERE times > 0 GROUP BY ALL),
    bounds AS (SELECT publisher, quantile_cont(rate, 0.025) AS low, quantile_cont(rate, 0.975) AS high FROM rates GROUP BY ALL),
    totals AS (SELECT publisher, sum(n) AS labelled, sum(c) AS clicks FROM cells GROUP BY ALL)
    SELECT t.publisher, labelled, clicks, clicks / labelled AS ctr,
           CASE WHEN clicks >= {least_clicks} THEN low END AS low, CASE WHEN clicks >= {least_clicks} THEN high END AS high
    FROM totals t LEFT JOIN bounds b ON t.publisher IS NOT DISTINCT FROM b.publisher"""


CTR_WITH_INTERVALS_SQL = _interval_sql()

"""Features that describe a request by the past: what its device did before, and how its values were clicked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators.history import logged_requests, recent_activity, with_session_place
from clickcast.operators.rates import cross_fitted_rates
from clickcast.plans import reference_sql as R
from clickcast.sources.tables import AD_REQUESTS, SCORE_REQUESTS, read_table


def device_history(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and clicks of the same device in the 24 hours before each request, over both request tables."""
    columns = ("user", "impression_id", "received_at", "label")
    log = read_table(spark, folder, AD_REQUESTS).select(*columns).union(read_table(spark, folder, SCORE_REQUESTS).select(*columns))
    return recent_activity(logged_requests(log), hours=24).select("user", "impression_id", "time", "requests_24h", "clicks_24h")


DEVICE_HISTORY_SQL = """
    WITH log AS (SELECT "user", impression_id, received_at, label FROM ad_requests
                 UNION ALL SELECT "user", impression_id, received_at, label FROM score_requests),
    first AS (SELECT *, min(received_at) OVER (PARTITION BY "user", impression_id) AS time FROM log),
    requests AS (SELECT "user", impression_id, time, count(*) FILTER (WHERE label AND received_at = time) > 0 AS clicked
                 FROM first GROUP BY ALL)
    SELECT "user", impression_id, time, CASE WHEN "user" IS NOT NULL THEN count(*) OVER day END AS requests_24h,
           CASE WHEN "user" IS NOT NULL THEN count(*) FILTER (WHERE clicked) OVER day END AS clicks_24h
    FROM requests
    WINDOW day AS (PARTITION BY "user" ORDER BY time RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""


def ctr_by_session_place(spark: SparkSession, folder: str) -> DataFrame:
    """Click rate by how many requests a device had made in the same session: do people tire of ads within one?

    Over labelled requests, each counted once; a session ends after 30 minutes without a request.
    """
    log = read_table(spark, folder, AD_REQUESTS).where(F.col("label").isNotNull())
    placed = with_session_place(logged_requests(log), gap_minutes=30)
    return placed.groupBy("place").agg(F.count("*").alias("requests"), F.count_if("clicked").alias("clicks")).withColumn(
        "ctr", F.col("clicks") / F.col("requests"))


CTR_BY_SESSION_PLACE_SQL = """
    WITH log AS (SELECT *, min(received_at) OVER (PARTITION BY "user", impression_id) AS time
                 FROM ad_requests WHERE label IS NOT NULL AND "user" IS NOT NULL),
    requests AS (SELECT "user", impression_id, time, bool_or(label AND received_at = time) AS clicked FROM log GROUP BY ALL),
    gaps AS (SELECT *, coalesce(time - lag(time) OVER device > INTERVAL 30 MINUTES, true) AS starts
             FROM requests WINDOW device AS (PARTITION BY "user" ORDER BY time, impression_id)),
    sessions AS (SELECT *, sum(starts::INT) OVER (PARTITION BY "user" ORDER BY time, impression_id) AS session FROM gaps),
    placed AS (SELECT clicked, row_number() OVER (PARTITION BY "user", session ORDER BY time, impression_id) AS place FROM sessions)
    SELECT place, count(*) AS requests, count(*) FILTER (WHERE clicked) AS clicks, count(*) FILTER (WHERE clicked) / count(*) AS ctr
    FROM placed GROUP BY place"""


def click_rate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled or unlabelled request with the click rates of its nine values, free of its own outcome."""
    return cross_fitted_rates(read_table(spark, folder, AD_REQUESTS))


def _click_rate_sql(folds: int = 5, prior: int = 100) -> str:
    cleaned = ", ".join(f'{expr} AS "{f}"' for f, expr in R.FEATURE_SQL.items())
    rate = '''(sum(y) OVER (PARTITION BY "{f}") - coalesce(sum(y) OVER (PARTITION BY "{f}", fold), 0) + {prior} * p)
              / (count(y) OVER (PARTITION BY "{f}") - count(y) OVER (PARTITION BY "{f}", fold) + {prior})'''
    rates = ", ".join(rate.format(f=f, prior=prior).replace(f'sum(y) OVER (PARTITION BY "{f}")', f'coalesce(sum(y) OVER (PARTITION BY "{f}"), 0)')
                      + f' AS "{f}"' for f in R.FEATURE_SQL)
    return f"""
    WITH cleaned AS (SELECT impression_id, {R.label_sql('label')} AS y, {cleaned},
                            CAST('0x' || left(md5('42:' || CAST(impression_id AS VARCHAR)), 8) AS BIGINT) % {folds} AS fold
                     FROM ad_requests),
    overall AS (SELECT *, (sum(y) OVER () - coalesce(sum(y) OVER (PARTITION BY fold), 0))
                          / nullif(count(y) OVER () - count(y) OVER (PARTITION BY fold), 0) AS p FROM cleaned)
    SELECT impression_id, y AS label, {rates} FROM overall"""


CLICK_RATE_FEATURES_SQL = _click_rate_sql()

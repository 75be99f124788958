"""Row-level jobs over the request tables: each cleaning rule, cleaning as a whole,
schema checks, the hold-out split, de-duplication, quarantine and class weights.

Each job takes a session and the folder that holds the request tables, and
returns a DataFrame (lazily; nothing is collected). The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions import rules
from clickcast.functions.sql import register_rule_functions
from clickcast.operators.cleaning import clean_requests
from clickcast.operators.dedupe import first_arrivals
from clickcast.operators.quarantine import split_quarantine
from clickcast.operators.split import holdout_side
from clickcast.operators.weights import class_counts, with_class_weights
from clickcast.plans import reference_sql as R
from clickcast.session import work_folder
from clickcast.sources.schema import drop_label as remove_label
from clickcast.sources.schema import project_training_columns as project_ten
from clickcast.sources.schema import schema_report
from clickcast.sources.tables import AD_REQUESTS, SCORE_REQUESTS, read_table

PARIS = "Europe/Paris"


def _ads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AD_REQUESTS)


def hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """UTC hour of day of each request's raw epoch-seconds text."""
    return _ads(spark, folder).select("impression_id", "timestamp", rules.hour_of_day("timestamp").alias("hour"))


HOUR_OF_DAY_SQL = f'SELECT impression_id, "timestamp", {R.hour_sql(chr(34) + "timestamp" + chr(34))} AS hour FROM ad_requests'


def hour_of_day_zoned(spark: SparkSession, folder: str, zone: str = PARIS) -> DataFrame:
    """Hour of day of each request's event time on a wall clock in ``zone``."""
    return _ads(spark, folder).select(
        "impression_id", "timestamp", rules.hour_of_day("timestamp", zone).alias("hour")
    )


HOUR_OF_DAY_ZONED_SQL = (
    f'SELECT impression_id, "timestamp", {R.zoned_hour_sql(chr(34) + "timestamp" + chr(34), PARIS)} AS hour '
    "FROM ad_requests"
)


def interest_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Interests text cut before its first hyphen."""
    return _ads(spark, folder).select("impression_id", "interests", rules.interest_prefix("interests").alias("interest"))


INTEREST_PREFIX_SQL = f"SELECT impression_id, interests, {R.interest_sql('interests')} AS interest FROM ad_requests"


def carrier_name(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier of each network code by the ordered substring rules."""
    return _ads(spark, folder).select("impression_id", "network", rules.carrier_name("network").alias("carrier"))


CARRIER_NAME_SQL = f"SELECT impression_id, network, {R.carrier_sql('network')} AS carrier FROM ad_requests"


def carrier_name_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier of each network code by whole-code comparison."""
    return _ads(spark, folder).select(
        "impression_id", "network", rules.carrier_name("network", match="exact").alias("carrier")
    )


CARRIER_NAME_EXACT_SQL = f"SELECT impression_id, network, {R.carrier_sql('network', 'exact')} AS carrier FROM ad_requests"


def os_name(spark: SparkSession, folder: str) -> DataFrame:
    """Device OS normalized by exact, case-sensitive names."""
    return _ads(spark, folder).select("impression_id", "os", rules.os_name("os").alias("os_name"))


OS_NAME_SQL = f"SELECT impression_id, os, {R.os_sql('os')} AS os_name FROM ad_requests"


def os_name_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Device OS normalized ignoring letter case, canonical names kept."""
    return _ads(spark, folder).select("impression_id", "os", rules.os_name("os", fold=True).alias("os_name"))


OS_NAME_FOLDED_SQL = f"SELECT impression_id, os, {R.os_sql('os', True)} AS os_name FROM ad_requests"


def size_token(spark: SparkSession, folder: str) -> DataFrame:
    """'WxH' token of every request of both tables, tagged with its table."""
    def tokens(name):
        return read_table(spark, folder, name).select(
            F.lit(name).alias("source"), "impression_id", rules.size_token("size").alias("size_token")
        )

    return tokens(AD_REQUESTS).unionByName(tokens(SCORE_REQUESTS))


SIZE_TOKEN_SQL = (
    f"SELECT 'ad_requests' AS source, impression_id, {R.size_sql('size')} AS size_token FROM ad_requests "
    f"UNION ALL SELECT 'score_requests', impression_id, {R.size_sql('size')} FROM score_requests"
)


def label_to_double(spark: SparkSession, folder: str) -> DataFrame:
    """Boolean click outcome as the numeric label."""
    return _ads(spark, folder).select("impression_id", "label", rules.label_to_double("label").alias("label_value"))


LABEL_TO_DOUBLE_SQL = "SELECT impression_id, label, CAST(label AS DOUBLE) AS label_value FROM ad_requests"


def prediction_to_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric predictions turned into output flags (true only for exactly 1.0).

    The predictions are stand-ins derived from each request: its numeric label,
    plus 0.5 when its UTC hour is odd, so every kind of value occurs.
    """
    ads = _ads(spark, folder)
    hour = rules.hour_of_day("timestamp")
    prediction = rules.label_to_double("label") + F.when(F.pmod(hour, F.lit(2.0)) == 1.0, 0.5).otherwise(0.0)
    return ads.select("impression_id", prediction.alias("prediction")).withColumn(
        "Label", rules.prediction_to_boolean("prediction")
    )


PREDICTION_TO_BOOLEAN_SQL = f"""
    SELECT impression_id, prediction, prediction = 1.0 AS "Label" FROM (
      SELECT impression_id, CAST(label AS DOUBLE)
             + CASE WHEN {R.hour_sql('"timestamp"')} % 2 = 1 THEN 0.5 ELSE 0.0 END AS prediction
      FROM ad_requests) t"""


def fill_type(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ad format replaced by 'Unknown'."""
    return _ads(spark, folder).select("impression_id", "type", rules.fill_type("type").alias("ad_type"))


FILL_TYPE_SQL = f"SELECT impression_id, type, {R.type_sql('type')} AS ad_type FROM ad_requests"


def sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning rules called by name from a SQL statement."""
    session = spark.newSession()
    names = register_rule_functions(session)
    _ads(session, folder).createOrReplaceTempView("requests_for_rules")
    return session.sql(f"""
        SELECT impression_id,
               {names['hour']}(timestamp) AS hour,
               {names['interest']}(interests) AS interest,
               {names['carrier']}(network) AS carrier,
               {names['os_name']}(os) AS os_name,
               {names['size_token']}(size) AS size_token,
               {names['label_value']}(label) AS label_value
        FROM requests_for_rules""")


SQL_FUNCTIONS_SQL = f"""
    SELECT impression_id, {R.hour_sql('"timestamp"')} AS hour, {R.interest_sql('interests')} AS interest,
           {R.carrier_sql('network')} AS carrier, {R.os_sql('os')} AS os_name,
           {R.size_sql('size')} AS size_token, CAST(label AS DOUBLE) AS label_value
    FROM ad_requests"""


def clean_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """All cleaning rules in one pass, every row and column kept."""
    return clean_requests(_ads(spark, folder))


CLEAN_IMPRESSIONS_SQL = f"""
    SELECT impression_id, received_at, {R.carrier_sql('network')} AS network, "appOrSite",
           {R.hour_sql('"timestamp"')} AS "timestamp", {R.size_sql('size')} AS size,
           CAST(label AS DOUBLE) AS label, {R.os_sql('os')} AS os, publisher, "user",
           {R.interest_sql('interests')} AS interests, {R.type_sql('type')} AS type
    FROM ad_requests"""


def project_training_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The ten request fields in feature order; a missing field is an error naming it."""
    return project_ten(_ads(spark, folder))


PROJECT_TRAINING_COLUMNS_SQL = (
    'SELECT network, "appOrSite", "timestamp", size, label, os, publisher, "user", interests, type FROM ad_requests'
)


def drop_label(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring requests without their ground-truth label."""
    return remove_label(read_table(spark, folder, SCORE_REQUESTS))


DROP_LABEL_SQL = (
    'SELECT impression_id, received_at, id, network, "appOrSite", "timestamp", size, os, publisher, "user", '
    "interests, type, city, geo FROM score_requests"
)


def validate_request_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each request table has the ten fields with accepted types."""
    tables = {AD_REQUESTS: _ads(spark, folder), SCORE_REQUESTS: read_table(spark, folder, SCORE_REQUESTS)}
    return schema_report(spark, tables, scoring=(SCORE_REQUESTS,))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's side of the repeatable 80/20 split on its id."""
    return _ads(spark, folder).select("impression_id", holdout_side("impression_id").alias("side"))


HOLDOUT_SPLIT_SQL = """
    SELECT impression_id,
           CASE WHEN ('0x' || substr(md5('42:' || CAST(impression_id AS VARCHAR)), 1, 8))::UBIGINT % 100 < 80
                THEN 'train' ELSE 'validation' END AS side
    FROM ad_requests"""


def dedupe_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request id: its earliest-received copy."""
    return first_arrivals(_ads(spark, folder))


def quarantine_bad_requests(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write usable rows and quarantined rows (with reasons) as two tables; return the quarantine."""
    out = output or work_folder(spark, "quarantine")
    usable, quarantined = split_quarantine(_ads(spark, folder))
    usable.write.parquet(f"{out}/usable")
    quarantined.write.parquet(f"{out}/quarantined")
    return spark.read.parquet(f"{out}/quarantined").select("impression_id", "received_at", "reasons")


QUARANTINE_BAD_REQUESTS_SQL = f"""
    SELECT impression_id, received_at, reasons FROM (
      SELECT impression_id, received_at,
             list_filter([CASE WHEN label IS NULL THEN 'label' END,
                          CASE WHEN size IS NOT NULL AND {R.size_sql('size')} = 'Unknown' THEN 'size' END,
                          CASE WHEN {R.hour_sql('"timestamp"')} IS NULL THEN 'timestamp' END],
                         lambda x: x IS NOT NULL) AS reasons
      FROM ad_requests) t
    WHERE len(reasons) > 0"""


def class_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Negatives, positives, null labels, rows and the share of negatives."""
    return class_counts(_ads(spark, folder))


CLASS_RATIO_SQL = """
    SELECT count(*) FILTER (WHERE label = false) AS negatives, count(*) FILTER (WHERE label) AS positives,
           count(*) FILTER (WHERE label IS NULL) AS null_labels, count(*) AS rows,
           CAST(count(*) FILTER (WHERE label = false) AS DOUBLE) / nullif(count(*), 0) AS ratio
    FROM ad_requests"""


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's class weight: r for clicks, 1 - r otherwise."""
    ads = _ads(spark, folder).select("impression_id", rules.label_to_double("label").alias("label_value"))
    return with_class_weights(ads, "label_value", "weight")


CLASS_WEIGHTS_SQL = """
    WITH r AS (SELECT CAST(count(*) FILTER (WHERE label = false) AS DOUBLE) / count(*) AS ratio FROM ad_requests)
    SELECT impression_id, CAST(label AS DOUBLE) AS label_value,
           CASE WHEN label IS NULL THEN NULL WHEN label THEN r.ratio ELSE 1 - r.ratio END AS weight
    FROM ad_requests, r"""


DEDUPE_REQUESTS_SQL = """
    SELECT impression_id, received_at, network, "appOrSite", "timestamp", size, label, os, publisher, "user",
           interests, type
    FROM ad_requests
    QUALIFY row_number() OVER (
        PARTITION BY impression_id
        ORDER BY received_at NULLS FIRST, network NULLS FIRST, "appOrSite" NULLS FIRST, "timestamp" NULLS FIRST,
                 size NULLS FIRST, label NULLS FIRST, os NULLS FIRST, publisher NULLS FIRST, "user" NULLS FIRST,
                 interests NULLS FIRST, type NULLS FIRST) = 1"""

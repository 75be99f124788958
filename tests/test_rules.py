"""Edge vectors for every cleaning rule, traced by hand from the rule definitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickcast.functions import rules
from clickcast.functions.sql import FUNCTION_NAMES, register_rule_functions


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def apply(spark, values, ddl, rule):
    df = one_column(spark, values, ddl).withColumn("_i", F.monotonically_increasing_id())
    return [r.y for r in df.select("_i", rule(F.col("x")).alias("y")).orderBy("_i").collect()]


def test_hour_of_day_utc(spark):
    values = ["0", "3599", "3600", "86399", "-1", "1500000000", "2147483647", "2147483648",
              None, "abc", "1.5", "NaN", "", " 1770000000", "1771678994000", "+3600", "\t7200 "]
    assert apply(spark, values, "string", rules.hour_of_day) == [
        0.0, 0.0, 1.0, 23.0, 23.0, 2.0, 3.0, 3.0, None, None, None, None, None, 2.0, None, 1.0, 2.0,
    ]


def test_hour_of_day_accepts_integers(spark):
    assert apply(spark, [0, 3600, 86399, None], "bigint", rules.hour_of_day) == [0.0, 1.0, 23.0, None]


def test_hour_of_day_year_bounds(spark):
    values = [str(rules.MIN_EPOCH_SECOND), str(rules.MIN_EPOCH_SECOND - 1),
              str(rules.MAX_EPOCH_SECOND), str(rules.MAX_EPOCH_SECOND + 1)]
    assert apply(spark, values, "string", rules.hour_of_day) == [0.0, None, 23.0, None]


def test_hour_of_day_in_paris_follows_clock_changes(spark):
    values = ["1500000000", "1711846799", "1711846800", None, "abc"]
    assert apply(spark, values, "string", lambda c: rules.hour_of_day(c, "Europe/Paris")) == [
        4.0, 1.0, 3.0, None, None,
    ]


def test_zoned_hour_does_not_depend_on_session_zone(spark):
    values = ["1500000000", "1711846800"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = apply(spark, values, "string", lambda c: rules.hour_of_day(c, "Europe/Paris"))
        utc = apply(spark, values, "string", rules.hour_of_day)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [4.0, 3.0]
    assert utc == [2.0, 1.0]


def test_interest_prefix(spark):
    values = ["IAB1-2", "IAB9", "IAB1,IAB2-3,IAB4", "-5", "", None, " IAB3", "iab1-2"]
    assert apply(spark, values, "string", rules.interest_prefix) == [
        "IAB1", "IAB9", "IAB1,IAB2", "", "", "Unknown", " IAB3", "iab1",
    ]


def test_carrier_substring_rules(spark):
    values = ["208-01", "208-1", "208-02", "208-2", "208-09", "208-9", "208-10", "208-11", "208-13",
              "208-15", "208-16", "208-20", "208-21", "208-26", "1208-1", "208-91", "208-88", "208-03",
              "310-260", "", None, " 208-01", "20801"]
    assert apply(spark, values, "string", rules.carrier_name) == [
        "Orange", "Orange", "Orange", "Orange", "SFR", "SFR", "Orange", "Orange", "Orange",
        "Orange", "Orange", "Orange", "Orange", "Orange", "Orange", "SFR", "Unknown", "Unknown",
        "Unknown", "Unknown", "Unknown", "Orange", "Unknown",
    ]


def test_carrier_exact_rules(spark):
    values = ["208-01", "208-1", "208-02", "208-2", "208-09", "208-9", "208-10", "208-11", "208-13",
              "208-15", "208-16", "208-20", "208-21", "208-26", "1208-1", "208-91", "", None, " 208-01", "20801"]
    assert apply(spark, values, "string", lambda c: rules.carrier_name(c, "exact")) == [
        "Orange", "Orange", "Orange", "Orange", "SFR", "SFR", "SFR", "SFR", "SFR",
        "Free", "Free", "Bouygues Telecom", "Bouygues Telecom", "Unknown", "Unknown", "Unknown",
        "Unknown", "Unknown", "Unknown", "Unknown",
    ]


def test_carrier_match_must_be_known():
    with pytest.raises(ValueError):
        rules.carrier_name("network", "fuzzy")


def test_os_name_exact(spark):
    values = ["android", "ios", "Windows Phone OS", "WindowsPhone", "Android", "iOS", "Windows Phone",
              "blackberry", "", None, " android", "ANDROID"]
    assert apply(spark, values, "string", rules.os_name) == [
        "Android", "iOS", "Windows Phone", "Windows Phone", "Other", "Other", "Other",
        "Other", "Other", "Unknown", "Other", "Other",
    ]


def test_os_name_folded_is_idempotent(spark):
    values = ["android", "ANDROID", "iOS", "IOS", "windowsphone", "Windows Phone OS", "Windows Phone",
              "Android", "blackberry", " android", "", None]
    once = apply(spark, values, "string", lambda c: rules.os_name(c, fold=True))
    assert once == ["Android", "Android", "iOS", "iOS", "Windows Phone", "Windows Phone", "Windows Phone",
                    "Android", "Other", "Other", "Other", "Unknown"]
    canonical = ["Android", "iOS", "Windows Phone"]
    assert apply(spark, canonical, "string", lambda c: rules.os_name(c, fold=True)) == canonical


def test_size_token_text_arrays(spark):
    values = [["320", "480"], ["1", "2", "3"], None, [], ["320"], ["320", None], ["0", "0"], [None, "5"]]
    assert apply(spark, values, "array<string>", rules.size_token) == [
        "320x480", "1x2", "Unknown", "Unknown", "Unknown", "Unknown", "0x0", "Unknown",
    ]


def test_size_token_numeric_arrays(spark):
    values = [[320, 480], [728, 90, 1], None, [320, None]]
    assert apply(spark, values, "array<bigint>", rules.size_token) == ["320x480", "728x90", "Unknown", "Unknown"]


def test_label_and_prediction_conversions(spark):
    assert apply(spark, [True, False, None], "boolean", rules.label_to_double) == [1.0, 0.0, None]
    assert apply(spark, [1.0, 0.0, 0.7, 2.0, 1.5, None], "double", rules.prediction_to_boolean) == [
        True, False, False, False, False, None,
    ]


def test_fill_type(spark):
    assert apply(spark, ["banner", "", None, "Banner"], "string", rules.fill_type) == [
        "banner", "", "Unknown", "Banner",
    ]
    assert apply(spark, [3, None], "int", rules.fill_type) == ["3", "Unknown"]


def test_cleaning_plan_has_no_python_evaluation(spark):
    from clickcast.operators.cleaning import clean_requests

    df = spark.createDataFrame(
        [("208-01", "app", "3600", ["320", "480"], True, "ios", "p", "u", "IAB1-2", None)],
        "network string, appOrSite string, timestamp string, size array<string>, label boolean, os string, "
        "publisher string, user string, interests string, type string",
    )
    plan = clean_requests(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_sql_functions_match_column_rules(spark):
    session = spark.newSession()
    names = register_rule_functions(session)
    assert names == FUNCTION_NAMES
    df = session.createDataFrame(
        [("3600", "IAB1-2", "208-10", "ios", ["320", "480"], True),
         (None, None, None, None, None, None),
         ("abc", "-5", "208-09", "Android", ["1"], False)],
        "t string, i string, n string, o string, s array<string>, l boolean",
    )
    df.createOrReplaceTempView("rule_inputs")
    got = session.sql(
        f"SELECT {names['hour']}(t) h, {names['interest']}(i) i, {names['carrier']}(n) c, "
        f"{names['os_name']}(o) o, {names['size_token']}(s) s, {names['label_value']}(l) l FROM rule_inputs"
    ).collect()
    want = df.select(
        rules.hour_of_day("t").alias("h"), rules.interest_prefix("i").alias("i"), rules.carrier_name("n").alias("c"),
        rules.os_name("o").alias("o"), rules.size_token("s").alias("s"), rules.label_to_double("l").alias("l"),
    ).collect()
    assert got == want

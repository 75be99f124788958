"""The cleaning rules as session SQL functions, callable by name from SQL text.

Each function is a SQL user-defined function whose body is a plain SQL
expression built from the same rule tables as :mod:`clickcast.functions.rules`,
so Catalyst inlines it and it runs as native code like the column rules.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from clickcast.functions import rules

# Session function names, by the result they give.
FUNCTION_NAMES = {
    "hour": "cc_hour_of_day",
    "interest": "cc_interest_prefix",
    "carrier": "cc_carrier_name",
    "os_name": "cc_os_name",
    "size_token": "cc_size_token",
    "label_value": "cc_label_to_double",
}


def _q(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _epoch(x: str) -> str:
    digits = f"regexp_extract({x}, {_q(r'^\s*([+-]?[0-9]+)\s*$')}, 1)"
    t = f"try_cast(nullif({digits}, '') AS BIGINT)"
    return f"(CASE WHEN {t} BETWEEN {rules.MIN_EPOCH_SECOND} AND {rules.MAX_EPOCH_SECOND} THEN {t} END)"


def hour_body(x: str = "t") -> str:
    return f"CAST(floor(pmod({_epoch(x)}, 86400) / 3600) AS DOUBLE)"


def interest_body(x: str = "s") -> str:
    return f"coalesce(substring_index({x}, '-', 1), 'Unknown')"


def carrier_body(x: str = "s") -> str:
    branches = " ".join(
        f"WHEN {' OR '.join(f'contains({x}, {_q(m)})' for m in markers)} THEN {_q(name)}"
        for name, markers in rules.CARRIER_SUBSTRING_RULES
    )
    return (f"CASE WHEN {x} IS NULL OR NOT contains({x}, {_q(rules.FRENCH_NETWORK_PREFIX)}) THEN 'Unknown' "
            f"{branches} ELSE 'Unknown' END")


def os_body(x: str = "s") -> str:
    branches = " ".join(f"WHEN {x} = {_q(t)} THEN {_q(n)}" for t, n in rules.OS_EXACT_NAMES)
    return f"CASE WHEN {x} IS NULL THEN 'Unknown' {branches} ELSE 'Other' END"


def size_body(x: str = "a") -> str:
    return f"coalesce(concat(CAST(get({x}, 0) AS STRING), 'x', CAST(get({x}, 1) AS STRING)), 'Unknown')"


def register_rule_functions(spark: SparkSession, names: dict[str, str] = FUNCTION_NAMES) -> dict[str, str]:
    """Register the six rule functions as temporary functions of ``spark``; return their names."""
    definitions = {
        "hour": f"{names['hour']}(t STRING) RETURNS DOUBLE RETURN {hour_body('t')}",
        "interest": f"{names['interest']}(s STRING) RETURNS STRING RETURN {interest_body('s')}",
        "carrier": f"{names['carrier']}(s STRING) RETURNS STRING RETURN {carrier_body('s')}",
        "os_name": f"{names['os_name']}(s STRING) RETURNS STRING RETURN {os_body('s')}",
        "size_token": f"{names['size_token']}(a ARRAY<STRING>) RETURNS STRING RETURN {size_body('a')}",
        "label_value": f"{names['label_value']}(b BOOLEAN) RETURNS DOUBLE RETURN CAST(b AS DOUBLE)",
    }
    for definition in definitions.values():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    return dict(names)

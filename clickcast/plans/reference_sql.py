"""The cleaning rules written as DuckDB SQL, for checking the Spark jobs.

Each function takes a SQL expression and returns the SQL of the rule applied
to it. The query modules build their reference SQL from these pieces, and
the tests compare every Spark job with its reference result.
"""

from __future__ import annotations

from clickcast.functions import rules


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def epoch_sql(c: str) -> str:
    t = rf"TRY_CAST(NULLIF(regexp_extract(CAST({c} AS VARCHAR), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)"
    return (f"(CASE WHEN {t} BETWEEN {rules.MIN_EPOCH_SECOND} AND {rules.MAX_EPOCH_SECOND} "
            f"THEN {t} END)")


def hour_sql(c: str) -> str:
    t = epoch_sql(c)
    return f"CAST(((({t} % 86400) + 86400) % 86400) // 3600 AS DOUBLE)"


def zoned_hour_sql(c: str, zone: str) -> str:
    return f"CAST(hour(timezone({_q(zone)}, to_timestamp({epoch_sql(c)}))) AS DOUBLE)"


def day_sql(c: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({epoch_sql(c)} / 86400.0) AS INTEGER))"


def interest_sql(c: str) -> str:
    return f"coalesce(split_part(CAST({c} AS VARCHAR), '-', 1), 'Unknown')"


def carrier_sql(c: str, match: str = "substring") -> str:
    c = f"CAST({c} AS VARCHAR)"
    if match == "substring":
        branches = " ".join(
            f"WHEN {' OR '.join(f'contains({c}, {_q(m)})' for m in markers)} THEN {_q(name)}"
            for name, markers in rules.CARRIER_SUBSTRING_RULES
        )
        return (f"(CASE WHEN {c} IS NULL OR NOT contains({c}, {_q(rules.FRENCH_NETWORK_PREFIX)}) "
                f"THEN 'Unknown' {branches} ELSE 'Unknown' END)")
    branches = " ".join(
        f"WHEN {c} IN ({', '.join(_q(rules.FRENCH_NETWORK_PREFIX + n) for n in numbers)}) THEN {_q(name)}"
        for name, numbers in rules.CARRIER_EXACT_RULES
    )
    return f"(CASE {branches} ELSE 'Unknown' END)"


def os_sql(c: str, fold: bool = False) -> str:
    c = f"CAST({c} AS VARCHAR)"
    probe = f"lower({c})" if fold else c
    table = rules.OS_FOLDED_NAMES if fold else rules.OS_EXACT_NAMES
    branches = " ".join(f"WHEN {probe} = {_q(t)} THEN {_q(n)}" for t, n in table)
    return f"(CASE WHEN {c} IS NULL THEN 'Unknown' {branches} ELSE 'Other' END)"


def size_sql(c: str) -> str:
    return f"coalesce(CAST({c}[1] AS VARCHAR) || 'x' || CAST({c}[2] AS VARCHAR), 'Unknown')"


def type_sql(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), 'Unknown')"


def label_sql(c: str) -> str:
    return f"CAST({c} AS DOUBLE)"


FEATURE_SQL = {
    "network": carrier_sql('"network"'),
    "appOrSite": 'CAST("appOrSite" AS VARCHAR)',
    "timestamp": f'CAST({hour_sql(chr(34) + "timestamp" + chr(34))} AS VARCHAR)',
    "size": size_sql('"size"'),
    "os": os_sql('"os"'),
    "publisher": 'CAST("publisher" AS VARCHAR)',
    "user": 'CAST("user" AS VARCHAR)',
    "interests": interest_sql('"interests"'),
    "type": type_sql('"type"'),
}


def feature_values_sql(table: str) -> str:
    """Long form (feature, value, label) of a table's cleaned features, nulls included."""
    parts = [
        f"SELECT {_q(f)} AS feature, {expr} AS value, label FROM {table}"
        for f, expr in FEATURE_SQL.items()
    ]
    return " UNION ALL ".join(parts)


def vocabulary_sql(table: str = "ad_requests") -> str:
    """The vocabulary (feature, value, n, idx) of a table."""
    return f"""
        SELECT feature, value, n,
               CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS INTEGER) AS idx
        FROM (SELECT feature, value, count(*) AS n
              FROM ({feature_values_sql(table)}) pairs
              WHERE value IS NOT NULL GROUP BY feature, value) counted"""


def layout_sql(table: str = "ad_requests") -> str:
    """Per feature: position, k, width and offset in the vector."""
    positions = " UNION ALL ".join(
        f"SELECT {_q(f)} AS feature, {i + 1} AS position" for i, f in enumerate(FEATURE_SQL)
    )
    return f"""
        SELECT p.feature, CAST(p.position AS INTEGER) AS position,
               CAST(coalesce(s.k, 0) AS INTEGER) AS k,
               CAST(coalesce(s.k, 0) + 1 AS INTEGER) AS width,
               CAST(coalesce(sum(coalesce(s.k, 0) + 1) OVER (ORDER BY p.position
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS "offset"
        FROM ({positions}) p
        LEFT JOIN (SELECT feature, count(*) AS k FROM ({vocabulary_sql(table)}) v GROUP BY feature) s
          ON p.feature = s.feature"""

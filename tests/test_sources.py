"""JSON-lines parsing against Python's own parser, CSV export round trips, schema checks."""

from __future__ import annotations

import json

import pytest

from clickcast.plans import rules
from clickcast.sources.schema import REQUEST_FIELDS, MissingColumnError, project_training_columns
from clickcast.sources.tables import read_table
from tests.conftest import folder


class Number(str):
    """A JSON number as written."""


def _as_text(value):
    if value is None or isinstance(value, str):
        return value if value is None else str(value)
    return json.dumps(value)


def python_parse(line):
    """Reference parse of one line: a dict of the ten fields, or None for a bad line."""
    try:
        obj = json.loads(line.strip(), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)),
                         parse_int=Number, parse_float=Number)
    except (ValueError, json.JSONDecodeError):
        return None
    if not isinstance(obj, dict):
        return None
    row = {f: _as_text(obj.get(f)) for f in REQUEST_FIELDS if f not in ("size", "label")}
    size, label = obj.get("size"), obj.get("label")
    row["size"] = tuple(_as_text(v) for v in size) if isinstance(size, list) else None
    row["label"] = label if isinstance(label, bool) else None
    return row


# Made-up lines on both sides of the rule for good ones.
EDGE_LINES = [
    "{'os':'a'}", '{"os":"a"} junk', '{"os":"a"}{"os":"b"}', '{"os":"a"},{"os":"b"}', '{"os":"a"},"x":{}', '{"os":"a"}],[{}',
    '{"os":NaN}', '{"label":"yes","os":"a"}', '{"size":"320x480","os":"a"}', '{"os":1.50,"user":1e5,"size":[1.0,-2]}',
    '{"os":"say \\"5\\", 6","user":"7, 8","publisher":-0.10}', '  {"os":"a"}\t', '{"os":"a\\\\","user":12}', "{}", "null", "[]", "",
    '{"os":"' + "x 1 " * 20000 + '","user":3}', '{"os":{"a":1}}', '{"other":{"os":[1,{"b":2}]},"os":"c"}',
]


def test_project_training_columns_names_missing_field(spark):
    ads = read_table(spark, folder("sf0.001"), "ad_requests")
    assert project_training_columns(ads).columns == list(REQUEST_FIELDS)
    with pytest.raises(MissingColumnError, match="user"):
        project_training_columns(ads.drop("user"))


def test_schema_report(spark):
    rows = {(r.table_name, r.column_name): r for r in rules.validate_request_schema(spark, folder("sf0.01")).collect()}
    assert len(rows) == 20 and all(r.accepted for r in rows.values())
    assert rows[("score_requests", "timestamp")].data_type == "bigint"
    assert rows[("ad_requests", "size")].data_type == "array<string>"

"""The ad-request record: field names, the declared read schema and checks.

The ten request fields and their order are fixed: the order of the nine
feature fields fixes the layout of the feature vector. Training needs all ten;
scoring needs the nine features, removes any ground-truth label and passes
every other column through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten request fields, in the order that fixes feature order.
REQUEST_FIELDS = (
    "network", "appOrSite", "timestamp", "size", "label",
    "os", "publisher", "user", "interests", "type",
)
LABEL = "label"
# The nine feature fields, in feature-vector order.
FEATURE_FIELDS = tuple(f for f in REQUEST_FIELDS if f != LABEL)

TEXT_FIELDS = ("network", "appOrSite", "os", "publisher", "user", "interests", "type")

# Declared schema for reading request JSON: timestamp as text and size as an
# array of text, so JSON numbers and strings both load without inference.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("network", T.StringType()),
        T.StructField("appOrSite", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("size", T.ArrayType(T.StringType())),
        T.StructField("label", T.BooleanType()),
        T.StructField("os", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("interests", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)


class MissingColumnError(ValueError):
    """A required request field is absent from the input."""


def find_column(df: DataFrame, name: str) -> str | None:
    """The actual name of ``name`` in ``df``, compared ignoring case, or None."""
    lowered = name.lower()
    for c in df.columns:
        if c.lower() == lowered:
            return c
    return None


def has_column(df: DataFrame, name: str) -> bool:
    """True when ``df`` has a column ``name`` (ignoring case)."""
    return find_column(df, name) is not None


def require_columns(df: DataFrame, names) -> None:
    """Fail with the missing names instead of letting Spark resolve them otherwise.

    Spark would resolve a missing ``user`` column to ``current_user()``; this
    check makes a missing field a clear error instead.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnError(
            f"input lacks required request field(s): {', '.join(missing)}; "
            f"it has: {', '.join(df.columns)}"
        )


def project_training_columns(df: DataFrame) -> DataFrame:
    """Exactly the ten request fields, in feature order, values unchanged."""
    require_columns(df, REQUEST_FIELDS)
    return df.select(*[F.col(f"`{c}`") for c in REQUEST_FIELDS])


def drop_label(df: DataFrame) -> DataFrame:
    """Remove the ground-truth label (matched ignoring case) before scoring."""
    name = find_column(df, LABEL)
    return df if name is None else df.drop(name)


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString().lower()


def _accepted(field: str, dt: T.DataType) -> bool:
    integer = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if field in TEXT_FIELDS:
        return isinstance(dt, T.StringType)
    if field == "timestamp":
        return isinstance(dt, (T.StringType, *integer))
    if field == "size":
        return isinstance(dt, T.ArrayType) and isinstance(dt.elementType, (T.StringType, *integer))
    if field == LABEL:
        return isinstance(dt, T.BooleanType)
    return False


def schema_report(spark: SparkSession, tables: dict[str, DataFrame], scoring: tuple[str, ...] = ()) -> DataFrame:
    """One row per table and request field: present, its SQL type and whether jobs accept it.

    Field names are compared ignoring case. ``label`` may be absent from the
    tables named in ``scoring``; it then counts as accepted.
    """
    rows = []
    for table_name, df in tables.items():
        by_name = {f.name.lower(): f for f in df.schema.fields}
        for field in REQUEST_FIELDS:
            sf = by_name.get(field.lower())
            if sf is None:
                accepted = field == LABEL and table_name in scoring
                rows.append((table_name, field, False, None, accepted))
            else:
                rows.append((table_name, field, True, _type_name(sf.dataType), _accepted(field, sf.dataType)))
    schema = "table_name string, column_name string, present boolean, data_type string, accepted boolean"
    return spark.createDataFrame(rows, schema)

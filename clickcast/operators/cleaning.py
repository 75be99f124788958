"""Apply every cleaning rule to raw requests in one projection.

Cleaning keeps every row and every column. The cleaning options are a small
value object so that a saved model can record them and scoring cannot drift
from training.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.functions import rules
from clickcast.sources.schema import FEATURE_FIELDS, LABEL, find_column


@dataclass(frozen=True)
class CleaningOptions:
    """How raw fields are cleaned.

    ``carrier_match`` is 'substring' (the established rule) or 'exact';
    ``os_fold`` makes the OS rule ignore case; ``zone`` is the time zone of
    the hour-of-day feature.
    """

    carrier_match: str = "substring"
    os_fold: bool = False
    zone: str = "UTC"

    def as_dict(self) -> dict:
        return asdict(self)


DEFAULT_OPTIONS = CleaningOptions()


def cleaned_expressions(options: CleaningOptions = DEFAULT_OPTIONS) -> dict[str, callable]:
    """Field name -> rule, for the fields that cleaning rewrites."""
    return {
        "network": lambda c: rules.carrier_name(c, options.carrier_match),
        "timestamp": lambda c: rules.hour_of_day(c, options.zone),
        "size": rules.size_token,
        "os": lambda c: rules.os_name(c, options.os_fold),
        "interests": rules.interest_prefix,
        "type": rules.fill_type,
    }


def clean_requests(df: DataFrame, options: CleaningOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Rewrite the cleaned fields in place; the label (if any) becomes 1.0/0.0/null.

    Column order and all other columns are unchanged, and no row is added or
    dropped. Fields absent from the input are left absent.
    """
    exprs = {}
    for field, rule in cleaned_expressions(options).items():
        if field in df.columns:
            exprs[field] = rule(F.col(f"`{field}`"))
    label = find_column(df, LABEL)
    if label is not None:
        exprs[label] = rules.label_to_double(F.col(f"`{label}`"))
    return df.withColumns(exprs)


def cleaned_feature(df_or_field: str, options: CleaningOptions = DEFAULT_OPTIONS) -> Column:
    """Cleaned value of one feature field, as the text the vocabularies hold.

    The hour double is written as text ('13.0'); untouched fields are cast to
    text, so every feature value is compared as a string.
    """
    field = df_or_field
    rule = cleaned_expressions(options).get(field)
    raw = F.col(f"`{field}`")
    value = rule(raw) if rule is not None else raw
    return value.cast("string")


def with_feature_values(df: DataFrame, features=FEATURE_FIELDS,
                        options: CleaningOptions = DEFAULT_OPTIONS, prefix: str = "_f_") -> DataFrame:
    """Add the cleaned text of each feature as ``<prefix><field>``, keeping raw columns."""
    return df.withColumns({prefix + f: cleaned_feature(f, options) for f in features})

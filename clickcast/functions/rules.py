"""Cleaning rules for raw ad-request fields, as native Spark column expressions.

Every rule is a ``Column -> Column`` function, so it runs inside whole-stage
codegen and can be combined freely in ``select`` / ``withColumns``. The rules
keep the established cleaning semantics value for value, including their odd
cases (carrier codes matched by substring, already-canonical OS names mapped
to 'Other', interests cut at the first hyphen of the whole text); the evident
intent is available as an option where the established behaviour looks accidental.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
OTHER = "Other"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: times outside
# years 1 to 9999 (for instance millisecond values) are not usable.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

# Carrier rules on French network codes ('208-' followed by a network number).
# Substring form: tried in this order, the first carrier with a marker found
# anywhere in the code wins.
FRENCH_NETWORK_PREFIX = "208-"
CARRIER_SUBSTRING_RULES = (
    ("Orange", ("-01", "-1", "-02", "-2")),
    ("SFR", ("-09", "-9", "-10", "-11", "-13")),
    ("Free", ("-15", "-16")),
    ("Bouygues Telecom", ("-20", "-21", "-01")),
)
# Whole-code form: the network number that follows '208-'.
CARRIER_EXACT_RULES = (
    ("Orange", ("01", "1", "02", "2")),
    ("SFR", ("09", "9", "10", "11", "13")),
    ("Free", ("15", "16")),
    ("Bouygues Telecom", ("20", "21")),
)

# Device OS names: exact, case-sensitive matches; everything else is 'Other'.
OS_EXACT_NAMES = (
    ("android", "Android"),
    ("ios", "iOS"),
    ("Windows Phone OS", "Windows Phone"),
    ("WindowsPhone", "Windows Phone"),
)
# Case-insensitive form, which also accepts the canonical names themselves.
OS_FOLDED_NAMES = (
    ("android", "Android"),
    ("ios", "iOS"),
    ("windows phone os", "Windows Phone"),
    ("windowsphone", "Windows Phone"),
    ("windows phone", "Windows Phone"),
)

_EPOCH_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(raw: Column | str) -> Column:
    """Raw event time as epoch seconds (bigint), or null when unusable.

    The raw value is read as text; after trimming surrounding white space it
    must be an optional sign followed by decimal digits, and fall in years 1
    to 9999. Anything else (junk, decimals, 'NaN', empty text, milliseconds,
    overflow) gives null instead of an error.
    """
    digits = F.regexp_extract(_col(raw).cast("string"), _EPOCH_TEXT, 1)
    t = F.when(digits != "", digits).try_cast("bigint")
    return F.when(t.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), t)


def hour_of_day(raw: Column | str, zone: str = "UTC") -> Column:
    """Hour of day (0.0 to 23.0, a double used as a category) of a raw epoch time.

    With ``zone="UTC"`` this is plain integer arithmetic; any other IANA zone
    name follows that zone's clock changes and does not depend on the
    session time zone.
    """
    t = epoch_seconds(raw)
    if zone.upper() == "UTC":
        return F.floor(F.pmod(t, F.lit(86400)) / F.lit(3600)).cast("double")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.timestamp_add("SECOND", t, epoch))
    return F.hour(local).cast("double")


def event_day(raw: Column | str) -> Column:
    """UTC calendar date of a raw epoch time, or null when unusable."""
    t = epoch_seconds(raw)
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(t / F.lit(86400)).cast("int"))


def event_time(raw: Column | str) -> Column:
    """Raw epoch time as a timestamp, or null when unusable."""
    return F.timestamp_seconds(epoch_seconds(raw))


def interest_prefix(raw: Column | str) -> Column:
    """Interests text before its first '-', the whole text if it has none; null -> 'Unknown'.

    The whole string is cut once, lists are not split: 'IAB1,IAB2-3,IAB4'
    gives 'IAB1,IAB2', and '-5' gives the empty string.
    """
    return F.coalesce(F.substring_index(_col(raw).cast("string"), "-", 1), F.lit(UNKNOWN))


def carrier_name(raw: Column | str, match: str = "substring") -> Column:
    """Carrier name of a raw 'MCC-MNC' network code, 'Unknown' when none applies.

    ``match="substring"`` applies the established ordered substring tests, under
    which '208-10', '208-15' and '208-20' all read as Orange. ``match="exact"``
    compares the whole, untrimmed code with '208-' plus a network number.
    """
    code = _col(raw).cast("string")
    if match == "substring":
        expr = None
        for carrier, markers in CARRIER_SUBSTRING_RULES:
            test = None
            for marker in markers:
                hit = code.contains(marker)
                test = hit if test is None else (test | hit)
            expr = F.when(test, F.lit(carrier)) if expr is None else expr.when(test, F.lit(carrier))
        french = F.when(code.contains(FRENCH_NETWORK_PREFIX), expr.otherwise(F.lit(UNKNOWN)))
        return F.coalesce(french, F.lit(UNKNOWN))
    if match == "exact":
        expr = None
        for carrier, numbers in CARRIER_EXACT_RULES:
            test = code.isin([FRENCH_NETWORK_PREFIX + n for n in numbers])
            expr = F.when(test, F.lit(carrier)) if expr is None else expr.when(test, F.lit(carrier))
        return F.coalesce(expr, F.lit(UNKNOWN))
    raise ValueError(f"match must be 'substring' or 'exact', not {match!r}")


def os_name(raw: Column | str, fold: bool = False) -> Column:
    """Canonical device OS name; null -> 'Unknown', unmatched text -> 'Other'.

    By default the comparison is exact, so 'Android' or 'iOS' themselves give
    'Other' and the rule must be applied once. ``fold=True`` ignores letter
    case and maps canonical names to themselves, which makes it idempotent.
    """
    name = _col(raw).cast("string")
    table = OS_FOLDED_NAMES if fold else OS_EXACT_NAMES
    probe = F.lower(name) if fold else name
    expr = F.when(name.isNull(), F.lit(UNKNOWN))
    for text, canonical in table:
        expr = expr.when(probe == F.lit(text), F.lit(canonical))
    return expr.otherwise(F.lit(OTHER))


def size_token(raw: Column | str) -> Column:
    """Creative size array as 'WxH' from its first two elements, else 'Unknown'.

    Works on arrays of text or of numbers (numbers are written in decimal).
    Later elements are ignored; a null array, fewer than two elements or a
    null first or second element give 'Unknown'.
    """
    arr = _col(raw)
    first = F.get(arr, 0).cast("string")
    second = F.get(arr, 1).cast("string")
    return F.coalesce(F.concat(first, F.lit("x"), second), F.lit(UNKNOWN))


def fill_type(raw: Column | str) -> Column:
    """Ad format as text, with a missing value replaced by 'Unknown'."""
    return F.coalesce(_col(raw).cast("string"), F.lit(UNKNOWN))


def label_to_double(raw: Column | str) -> Column:
    """Boolean click outcome as the numeric training label: 1.0, 0.0 or null."""
    return _col(raw).cast("boolean").cast("double")


def prediction_to_boolean(prediction: Column | str) -> Column:
    """Numeric class prediction as the output flag: true only for exactly 1.0."""
    return _col(prediction) == F.lit(1.0)

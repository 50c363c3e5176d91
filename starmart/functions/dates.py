"""Extended-JSON dates, calendar keys and ages.

Timestamps are UTC and typed ``timestamp_ntz``. Nothing here depends on the session time zone, so
results are the same on every machine.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    floor,
    format_string,
    lit,
    month,
    pmod,
    regexp_extract,
    substring_index,
    timestamp_add,
    try_variant_get,
    when,
    year,
)

from starmart.functions.json_values import parse_value

# Default as-of date for reporting ages, holdings and idle times.
REPORT_DATE = date(2025, 5, 16)

_ISO_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?\.\d{1,6}Z"
_MILLIS_PATTERN = r"[+-]?\d++"
_COMPACT_DATE_PATTERN = (
    r'^\{"\$date":(?:"'
    + _ISO_PATTERN
    + r'"|\{"\$numberLong":"'
    + _MILLIS_PATTERN
    + r'"\})\}\z'
)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def extract_date_token(json_text: Column) -> Column:
    """Extract the raw timestamp string from ``{"$date": "<ISO>"}`` or ``{"$date": {"$numberLong": <millis>}}``.

    Return null or an empty string for any other shape. Nearly all dates are compact and take the regex
    fast path; only the rest (whitespace, escapes, extra fields) need a JSON parse.
    """
    last_quoted = substring_index(substring_index(json_text, '"', -2), '"', 1)
    parsed = parse_value(json_text)
    millis = try_variant_get(parsed, "$['$date']['$numberLong']", "string")
    iso = try_variant_get(parsed, "$['$date']", "string")
    return when(json_text.rlike(_COMPACT_DATE_PATTERN), last_quoted).otherwise(
        coalesce(
            regexp_extract(millis, rf"^{_MILLIS_PATTERN}\z", 0),
            regexp_extract(iso, rf"^{_ISO_PATTERN}\z", 0),
        )
    )


def is_iso(token: Column) -> Column:
    return token.endswith("Z")


def token_to_timestamp(token: Column) -> Column:
    """Parse an :func:`extract_date_token` result as a timestamp; null if invalid or outside the years 1 to 9999."""
    millis = token.try_cast("bigint")
    from_millis = when(
        millis.between(*_MILLIS_RANGE), timestamp_add("MILLISECOND", millis, _epoch())
    )
    return when(is_iso(token), token.try_cast("timestamp_ntz")).when(
        token != "", from_millis
    )


def date_key(day: Column) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return ((timestamp - _epoch()).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def floor_timestamp(timestamp: Column, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds`` since the Unix epoch."""
    return timestamp_add(
        "MICROSECOND",
        -pmod(epoch_micros(timestamp), lit(seconds * 1_000_000)),
        timestamp,
    )


def age_in_years(birthdate: Column, as_of: date) -> Column:
    """Return the age in whole years, counting a birthday that falls on ``as_of``."""
    return floor((date_key(lit(as_of)) - date_key(birthdate)) / 10000)


def age_band(birthdate: Column, as_of: date) -> Column:
    """Bucket ages into ``[10-19]`` to ``[70-79]`` and ``[80+]``; ``UNKNOWN`` for a null birthdate or age under 10."""
    decade = floor(age_in_years(birthdate, as_of) / 10)
    return (
        when(decade >= 8, "[80+]")
        .when(decade >= 1, format_string("[%1$d0-%1$d9]", decade))
        .otherwise("UNKNOWN")
    )


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")

"""Strict parsers for numeric and timestamp strings. Malformed input returns null.

Results are independent of ANSI mode and the session time zone: timestamps are `timestamp_ntz`
values, so 02:30 is valid even on the day of a daylight saving transition.
"""

import math
import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    lit,
    substring,
    try_make_timestamp_ntz,
    when,
)

from pinmap.functions.columns import ColumnOrName, column

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
BOOLEAN_PATTERN = r"(?i)true|false"
# Fixed-width formats: MM/dd/yyyy, MM/dd/yyyy hh:mm:ss a, and yyyy-MM-dd HH:mm:ss.
DATE_PATTERN = r"[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"
INCIDENT_TIME_PATTERN = (
    DATE_PATTERN + r" (?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]"
)
POST_TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-2][0-9]:[0-5][0-9]:[0-5][0-9]"
)


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def is_finite(*values: ColumnOrName) -> Column:
    """Check that no value is NaN or infinite; nulls yield null. Supports Parquet pushdown."""
    first, *others = map(column, values)
    finite = (first > -math.inf) & (first < math.inf)
    return finite & is_finite(*others) if others else finite


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer."""
    return when(is_full_match(text, INTEGER_PATTERN), column(text).try_cast("long"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a double with optional exponent and padding. Unlike a cast, reject `1d` and `NaN`."""
    return when(is_full_match(text, DECIMAL_PATTERN), column(text).try_cast("double"))


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse `true` or `false`, ignoring case."""
    return when(is_full_match(text, BOOLEAN_PATTERN), column(text).try_cast("boolean"))


def inferred_type(text: ColumnOrName) -> Column:
    """Aggregate to the narrowest type that fits all non-empty values, defaulting to `string`."""
    type_checks = {
        "integer": parse_integer(text).isNotNull(),
        "double": is_full_match(text, f"{DECIMAL_PATTERN}|NaN"),
        "boolean": is_full_match(text, BOOLEAN_PATTERN),
    }
    non_empty = column(text) != ""
    candidates = (
        when(bool_and(when(non_empty, check)), dtype)
        for dtype, check in type_checks.items()
    )
    return coalesce(*candidates, lit("string"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse an `MM/dd/yyyy` date as a timestamp at the start of that day."""
    month, day, year = _extract_ints(text, (1, 2), (4, 2), (7, 4))
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(is_full_match(text, DATE_PATTERN), midnight)


def parse_incident_time(text: ColumnOrName) -> Column:
    """Parse an `MM/dd/yyyy hh:mm:ss AM` timestamp, where 12 AM is midnight."""
    month, day, year, hour, minute, second = _extract_ints(
        text, (1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2)
    )
    pm_offset = when(_ascii_substring(text, 21, 1).isin("P", "p"), 12).otherwise(0)
    timestamp = try_make_timestamp_ntz(
        year, month, day, hour % 12 + pm_offset, minute, second
    )
    return when(is_full_match(text, INCIDENT_TIME_PATTERN), timestamp)


def parse_post_time(text: ColumnOrName) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` timestamp."""
    fields = _extract_ints(text, (1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))
    return when(is_full_match(text, POST_TIME_PATTERN), try_make_timestamp_ntz(*fields))


def date_argument(text: str) -> datetime:
    """Parse an `MM/dd/yyyy` argument. Unlike the column parsers, raise on invalid input."""
    if not isinstance(text, str) or not re.fullmatch(DATE_PATTERN, text):
        raise ValueError(f"expected a date as MM/dd/yyyy, got {text!r}")
    return datetime.strptime(text, "%m/%d/%Y")


def number_argument(value: float | str) -> float:
    """Parse an argument that must be a finite number."""
    if not re.fullmatch(DECIMAL_PATTERN, str(value)) or not math.isfinite(float(value)):
        raise ValueError(f"expected a finite number, got {value!r}")
    return float(value)


def _extract_ints(text: ColumnOrName, *spans: tuple[int, int]) -> list[Column]:
    return [
        _ascii_substring(text, start, length).try_cast("int") for start, length in spans
    ]


def _ascii_substring(text: ColumnOrName, start: int, length: int) -> Column:
    """Slice by byte offset so Spark does not have to scan the characters before `start`."""
    return substring(column(text).cast("binary"), start, length).cast("string")

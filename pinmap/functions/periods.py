"""Calendar arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, dayofmonth, lit, split, substring, trunc, year

from pinmap.functions.columns import ColumnOrName, column

UNITS = ("year", "month", "day")
SECONDS_PER_HOUR = 3600
EPOCH = datetime(1970, 1, 1)


def period_unit(unit: str) -> str:
    """Validate that `unit` is `year`, `month` or `day`, ignoring case, and lowercase it."""
    if not isinstance(unit, str) or unit.lower() not in UNITS:
        raise ValueError(f"unknown time unit {unit!r}; use one of {', '.join(UNITS)}")
    return unit.lower()


def period_start(timestamp: ColumnOrName, unit: str) -> Column:
    """Truncate `timestamp` to the start date of its year, month, week (Monday) or day."""
    day = column(timestamp).cast("date")
    return day if unit == "day" else trunc(day, unit)


def period_label(start: ColumnOrName, unit: str) -> Column:
    """Return the year as an integer, or an unpadded label such as `2015-1` or `2015-1-5`."""
    if unit == "year":
        return year(start)
    month = concat(year(start), lit("-"), F.month(start))
    return month if unit == "month" else concat(month, lit("-"), dayofmonth(start))


def parse_period_label(label: ColumnOrName) -> Column:
    """Parse a period label into an integer array that sorts chronologically."""
    return split(column(label).cast("string"), "-").cast("array<int>")


def month_label(day: ColumnOrName) -> Column:
    """Format a date as zero-padded `yyyy-MM`."""
    return substring(column(day).cast("string"), 1, 7)


def time_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` alone would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole epoch seconds, ignoring time zones and daylight saving."""
    return (column(timestamp) - time_literal(EPOCH)).cast("long")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of `to_epoch_seconds`."""
    return time_literal(EPOCH) + column(seconds).cast("interval second")

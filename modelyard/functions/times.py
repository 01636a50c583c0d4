"""Expressions for timezone-naive timestamps. Results do not depend on the session time zone or its DST gaps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    datediff,
    dayofyear,
    hour,
    last_day,
    lit,
    minute,
    raise_error,
    size,
    split,
    substring,
    timestamp_add,
    trunc,
    weekday,
    when,
)

from modelyard.functions import ColumnLike, as_column
from modelyard.functions.strings import strip

_TIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_PERIOD_FORMATS = {
    "year": "yyyy",
    "month": "yyyy-MM",
    "day": "yyyy-MM-dd",
    "hour": "yyyy-MM-dd HH",
    "second": "yyyy-MM-dd HH:mm:ss",
}


def parse_timestamp(column: ColumnLike, strict: bool = False) -> Column:
    """Strip whitespace and parse ``yyyy-MM-dd HH:mm:ss``. Malformed input returns null, or raises if ``strict``."""
    text = strip(column)
    parsed = when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("not a time: "), text))
    return when(text.isNotNull(), coalesce(parsed, parse_error))


def date_text(column: ColumnLike) -> Column:
    """Extract the date part of a ``"<date> <time>"`` string without validating it.

    Return null unless the stripped string has exactly two parts separated by a single space.
    """
    parts = split(strip(column), " ")
    return when(size(parts) == 2, parts[0])


def time_parts(column: ColumnLike) -> dict[str, Column]:
    """Extract the weekday (Monday is 0), hour and minute."""
    return {"weekday": weekday(column), "hour": hour(column), "minute": minute(column)}


def calendar_parts(column: ColumnLike) -> dict[str, Column]:
    """Extract the day of week (Monday is 0), day of year, days to month end and hour of day."""
    date = as_column(column).cast("date")
    return {
        "dow": weekday(date),
        "doy": dayofyear(date),
        "days_to_month_end": datediff(last_day(date), date),
        "hod": hour(column),
    }


def to_period(column: ColumnLike, unit: str) -> Column:
    """Format a date or timestamp as a year, month, day, hour or second label, such as ``2024-02``."""
    return substring(
        as_column(column).cast("timestamp_ntz").cast("string"),
        1,
        len(_PERIOD_FORMATS[unit]),
    )


def period_start(column: ColumnLike, unit: str) -> Column:
    """Truncate a timestamp to the start of its year, month, day or hour."""
    date = as_column(column).cast("date")
    if unit in ("year", "month"):
        return trunc(date, unit).cast("timestamp_ntz")
    if unit == "day":
        return date.cast("timestamp_ntz")
    if unit == "hour":
        return timestamp_add("HOUR", hour(column), date.cast("timestamp_ntz"))
    raise ValueError(f"unknown unit of time: {unit!r}")

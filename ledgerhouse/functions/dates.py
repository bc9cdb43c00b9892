"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    expr,
    lit,
    month,
    trim,
    trunc,
    weekday,
    when,
    year,
)

_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_SATURDAY = 5


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(day) * 12 + month(day)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of month boundaries between two dates."""
    return month_index(end) - month_index(start)


def last_reported_month(as_of: date) -> date:
    """Return the first day of the month containing the day before ``as_of``."""
    return (as_of - timedelta(days=1)).replace(day=1)


def days_between(start: Column | str, end: Column | str | date) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(lit(end) if isinstance(end, date) else end, start).cast("bigint")


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday. Null dates return false."""
    return coalesce(weekday(day) >= _SATURDAY, lit(False))


def clock_time(text: Column | str) -> Column:
    """Return the trimmed text if it is a valid HH:MM:SS time, otherwise null."""
    trimmed = trim(text)
    return when(trimmed.rlike(_TIME_PATTERN), trimmed)


def combine_date_time(day: str, time: str) -> Column:
    """Combine a date column and a valid HH:MM:SS column into a TIMESTAMP_NTZ."""
    return expr(f"CAST(concat(CAST({day} AS STRING), ' ', {time}) AS TIMESTAMP_NTZ)")


def epoch_seconds(timestamp: str) -> Column:
    """Return wall-clock seconds since 1970. Avoids ``timestampdiff``, which shifts times that fall in a DST gap."""
    return expr(f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS BIGINT)")

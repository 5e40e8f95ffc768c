"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    month,
    sequence,
    trunc,
    unix_seconds,
    when,
    year,
)

_SECONDS_PER_DAY = 86_400


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January of year 1, for computing calendar month differences."""
    return year(date_col) * 12 + month(date_col) - 13


def month_starts(start: Column, end: Column) -> Column:
    """Return the first day of each month from ``start``'s month through ``end``, or null if there are none."""
    first_month = trunc(start, "month")
    return when(
        first_month <= end, sequence(first_month, end, expr("INTERVAL 1 MONTH"))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )

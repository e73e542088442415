"""Date expressions. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    rpad,
    sequence,
    to_date,
    trunc,
    when,
    year,
)

MAX_MONTH_NAME_LENGTH = len("September")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal for use in scan filters."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def month_start(time: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(time), "month")


def month_key(time: Column | str) -> Column:
    """Return the month as a YYYYMM integer."""
    return year(time) * 100 + month(time)


def date_key(time: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer key, which stays stable as other dates are added."""
    return month_key(time) * 100 + dayofmonth(time)


def date_from_key(key: Column) -> Column:
    """Convert a YYYYMMDD integer key to a date."""
    return make_date(floor(key / 10_000), floor(key / 100) % 100, key % 100)


def month_index(time: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(time) * 12 + month(time)


def padded_month_name(day: Column | str) -> Column:
    """Return the English month name, right-padded with spaces to the length of the longest one."""
    return rpad(date_format(day, "MMMM"), MAX_MONTH_NAME_LENGTH, " ")


def short_month_name(day: Column | str) -> Column:
    """Return the three-letter English month abbreviation."""
    return date_format(day, "MMM")


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if the bounds are reversed."""
    return when(start <= end, sequence(start, end))

"""Date keys and calendar arithmetic, all independent of the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName


def month_key(date_col: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer, the partition key for large tables."""
    return F.year(date_col) * 100 + F.month(date_col)


def month_keys_between(first_day: date | None, last_day: date | None) -> range:
    """Return a range covering each ``month_key`` between two dates, inclusive. None is unbounded."""
    start = first_day or date.min
    end = last_day or date.max
    return range(start.year * 100 + start.month, end.year * 100 + end.month + 1)


def date_key(date_col: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def date_key_to_month_key(key: Column) -> Column:
    """Convert a ``date_key`` to its ``month_key``."""
    return (key / 100).cast("int")


def date_key_to_date(key: Column) -> Column:
    """Convert a ``date_key`` to a date."""
    return F.make_date(
        (key / 10000).cast("int"), date_key_to_month_key(key) % 100, key % 100
    )


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_name(date_col: ColumnOrName) -> Column:
    """Return the full English month name."""
    return F.date_format(date_col, "MMMM")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal.

    Passing the value directly to ``lit`` would apply the local time zone.
    """
    return F.lit(value.isoformat()).cast("timestamp_ntz")

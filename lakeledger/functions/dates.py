"""Date parsing and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date shapes on the untrimmed text, each with its field order.
DATE_SHAPES = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{8}\z", "yyyyMMdd"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z", "MM-dd-yyyy"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "dd/MM/yyyy"),
]


def parse_date(c: Column) -> Column:
    """Pick the format by the text's shape; other shapes and impossible dates give NULL."""
    out = None
    for shape, fmt in DATE_SHAPES:
        branch = F.try_to_date(c, fmt)
        out = F.when(c.rlike(shape), branch) if out is None else out.when(c.rlike(shape), branch)
    return out


def whole_years(start: Column, as_of: dt.date) -> Column:
    """Completed years from ``start`` to ``as_of``, truncated toward zero (negative for later dates)."""
    return F.timestamp_diff("YEAR", start, F.lit(as_of)).cast("int")


def date_key(d: Column) -> Column:
    """Date -> integer yyyymmdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: Column) -> Column:
    """Monday 1 .. Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def padded_day_name(d: Column) -> Column:
    """English day name right-padded with spaces to 9 characters."""
    return F.rpad(day_name(d), 9, " ")


def sunday_zero_weekday(d: Column) -> Column:
    """Sunday 0 .. Saturday 6."""
    return (F.dayofweek(d) - 1).cast("int")

"""Calendar helpers over zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(ts: Column | str) -> Column:
    """``YYYY-MM`` of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down.

    ``datediff`` counts calendar-day boundaries instead, which differs for
    times of day (19:00 on day 1 to 08:00 on day 3 is one period, not two).
    """
    return F.timestamp_diff("DAY", start, end).cast("int")


def month_index(month: Column) -> Column:
    """``YYYY-MM`` as a month count, so differences are calendar-month gaps."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def month_offset(from_month: Column, to_month: Column) -> Column:
    """12 times the year gap plus the month gap between two ``YYYY-MM``."""
    return (month_index(to_month) - month_index(from_month)).cast("int")

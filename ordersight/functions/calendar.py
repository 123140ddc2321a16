"""Dates: day-first parsing, calendar attributes and week starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-month-year separated by hyphens, one or two digits for day and month.
DAY_FIRST_DATE = r"^([0-9]{1,2}-[0-9]{1,2}-[0-9]{4})\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_date(c: Column | str) -> Column:
    """Read `dd-mm-yyyy` text (also `9-1-2023`) as a date; anything else is null.

    Impossible dates such as 30-02-2023, ISO text and other separators give
    null rather than an error.
    """
    # A failed match extracts empty text, which parses to null.
    return F.try_to_date(F.regexp_extract(_c(c), DAY_FIRST_DATE, 1), "d-M-yyyy")


def day_name(d: Column | str) -> Column:
    """Full English day name: Monday ... Sunday."""
    return F.date_format(_c(d), "EEEE")


def month_name(d: Column | str) -> Column:
    """Full English month name: January ... December."""
    return F.date_format(_c(d), "MMMM")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday; false otherwise, also for a null date."""
    return F.coalesce(F.dayofweek(_c(d)).isin(1, 7), F.lit(False))


def week_start(d: Column | str) -> Column:
    """Monday on or before the date, as a date; null for a null date."""
    return F.trunc(_c(d), "week")

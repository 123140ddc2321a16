"""Time-of-day text: validation, hour, seconds since midnight, elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# hour:minute:second, each part one or two digits, hour 0-23, minute and
# second 0-59, nothing before or after.
CLOCK_TIME = r"^([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clock_time(c: Column | str) -> Column:
    """True for a valid clock time, false for anything else including null."""
    return F.coalesce(_c(c).rlike(CLOCK_TIME), F.lit(False))


def _part(c: Column, index: int) -> Column:
    # A failed match extracts empty text, which casts to null.
    return F.regexp_extract(c, CLOCK_TIME, index).try_cast("int")


def clock_hour(c: Column | str) -> Column:
    """Hour 0-23 of a clock time; null when the text is not a clock time."""
    return _part(_c(c), 1)


def clock_seconds(c: Column | str) -> Column:
    """hour * 3600 + minute * 60 + second of a clock time, else null."""
    col = _c(c)
    return _part(col, 1) * 3600 + _part(col, 2) * 60 + _part(col, 3)


def elapsed_seconds(start: Column | str, end: Column | str, wrap_midnight: bool = False) -> Column:
    """Seconds from one clock time to another.

    By default the clock difference is not wrapped, so 23:55:00 to 00:05:00 is
    -85800. With `wrap_midnight` the result is taken modulo one day (600).
    """
    diff = clock_seconds(end) - clock_seconds(start)
    return F.pmod(diff, F.lit(86400)) if wrap_midnight else diff


def seconds_at(date: Column | str, time: Column | str) -> Column:
    """Seconds from 1970-01-01 to a clock time on a date, without time zones; null if either is missing or invalid."""
    return F.unix_date(_c(date)).cast("long") * 86400 + clock_seconds(time)


def moment(seconds: Column | str) -> Column:
    """The date and time that lie so many seconds after 1970-01-01."""
    none = F.lit(0)
    return F.lit("1970-01-01").cast("date").cast("timestamp_ntz") + F.make_dt_interval(none, none, none, _c(seconds).cast("decimal(18,6)"))

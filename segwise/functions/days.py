"""Day counts between a purchase time and an as-of point."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return F.to_date(value)
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value)


def ntz_constant(value) -> Column:
    """A ``timestamp_ntz`` constant from a date, datetime or ISO string.

    Built from text, so neither the Python process's nor the session's time
    zone can shift the wall-clock value.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _as_timestamp(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return ntz_constant(value)


def calendar_days(as_of, ts: Column) -> Column:
    """Calendar days from the date part of ``ts`` to the as-of date (bigint).

    Later purchases give negative values; a null ``ts`` gives null.
    """
    return F.datediff(_as_date(as_of), F.to_date(ts)).cast("bigint")


def elapsed_days(as_of, ts: Column) -> Column:
    """Whole days elapsed from ``ts`` to the as-of time, rounded towards minus infinity.

    Uses an exact microsecond difference and integer floor division, so
    negative spans floor rather than truncate.
    """
    micros = F.timestamp_diff("MICROSECOND", ts.cast("timestamp_ntz"), _as_timestamp(as_of))
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("bigint")

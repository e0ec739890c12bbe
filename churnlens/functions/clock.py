"""The reporting clock and time literals.

Reports that ask "how many in the last N days" take an explicit ``as_of``
instead of reading the wall clock, so a rerun gives the same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default reporting instant: 2025-07-01 00:00 UTC.
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def as_instant(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Normalise ``value`` to an aware UTC datetime (dates are midnight UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)
    return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """Timestamp literal for the UTC instant ``value``, independent of the session zone."""
    v = as_instant(value)
    return F.lit(v.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def date_lit(value: dt.date | dt.datetime | str) -> Column:
    v = as_instant(value)
    return F.lit(v.date().isoformat()).cast("date")


def minus_months(value: dt.datetime, months: int) -> dt.datetime:
    """Calendar subtraction of whole months, clamping the day to the month's length."""
    y, m = divmod(value.year * 12 + (value.month - 1) - months, 12)
    m += 1
    last = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28, 31, 30, 31, 30,
            31, 31, 30, 31, 30, 31][m - 1]
    return value.replace(year=y, month=m, day=min(value.day, last))


def week_number(c: Column) -> Column:
    """Whole weeks between 1970-01-01 and a timestamp's UTC day; tables of events are partitioned by it."""
    return F.floor(F.unix_date(F.to_date(c)) / 7).cast("int")


def month_text(c: Column) -> Column:
    """``yyyy-MM`` text of a date or timestamp column."""
    return F.date_format(c, "yyyy-MM")

"""Calendar expressions over UTC instants.

A row's *load day* is the UTC calendar date of its ``load_timestamp``. All helpers here are
independent of the session time zone: they work on microseconds since the epoch, so a job gives
the same days whatever ``spark.sql.session.timeZone`` the cluster uses. Single-day and range
filters are written as plain timestamp comparisons against literals so that Parquet receives them
as pushed-down range predicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400
NOON_SECONDS = 43_200


def as_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_midnight(day) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def utc_noon(day) -> dt.datetime:
    return utc_midnight(day) + dt.timedelta(hours=12)


def day_range(first, last) -> list[dt.date]:
    """Every calendar day from ``first`` to ``last`` inclusive."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def load_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def on_day(ts: Column | str, day) -> Column:
    """``ts`` falls on UTC day ``day``; pushed down as a timestamp range."""
    return in_days(ts, day, day)


def in_days(ts: Column | str, first, last) -> Column:
    """``ts`` falls on a UTC day from ``first`` to ``last`` inclusive."""
    c = F.col(ts) if isinstance(ts, str) else ts
    lo = utc_midnight(first)
    hi = utc_midnight(as_date(last) + dt.timedelta(days=1))
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def noon_of(day_col: Column) -> Column:
    """12:00:00 UTC on a date column's day, as an instant."""
    return F.timestamp_seconds(
        F.unix_date(day_col).cast("long") * F.lit(SECONDS_PER_DAY) + F.lit(NOON_SECONDS)
    )


def audit_columns(day_col: Column) -> list[Column]:
    """The four audit columns that stamp an output row with its run day."""
    return [
        noon_of(day_col).alias("load_timestamp"),
        F.year(day_col).alias("year"),
        F.month(day_col).alias("month"),
        F.dayofmonth(day_col).alias("day"),
    ]


def audit_date(year="year", month="month", day="day") -> Column:
    """The run day written in an output row's year/month/day columns."""
    return F.make_date(F.col(year), F.col(month), F.col(day))


def day_index(day_col: Column, first_day) -> Column:
    """Calendar days since the first day of change capture (not the number of runs)."""
    return F.datediff(day_col, F.lit(as_date(first_day)))

"""Date and time helpers (native expressions, session time zone UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


_EPOCH_NTZ = "1970-01-01 00:00:00"


def _epoch() -> Column:
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz")


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock time of a ``timestamp`` as ``timestamp_ntz``.

    Built from the instant's exact epoch microseconds, so it never passes
    through the session's local time (which is ambiguous in a repeated DST
    hour); calendar fields, differences and formats taken from the result do
    not depend on the session time zone.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())


def _micros_of_day(ts_ntz: Column) -> Column:
    seconds = (F.date_part(F.lit("SECOND"), ts_ntz) * F.lit(1_000_000)).cast("long")
    return (F.hour(ts_ntz).cast("long") * 3_600_000_000 + F.minute(ts_ntz).cast("long") * 60_000_000
            + seconds)


def from_utc_wall(ts_ntz: Column) -> Column:
    """Inverse of :func:`utc_wall`: a UTC wall-clock time back to the
    ``timestamp`` instant, from its date and time-of-day fields (no session
    time zone is involved, so wall times inside a DST gap stay exact)."""
    days = F.unix_date(F.to_date(ts_ntz)).cast("long")
    return F.timestamp_micros(days * 86_400_000_000 + _micros_of_day(ts_ntz))


def whole_years(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end`` (UTC wall clocks, as
    ``timestamp_ntz``), truncated toward zero: an anniversary (month, day and
    time of day) not yet reached does not count, so a 29 February start
    completes its year on 1 March of a common year. Computed from calendar
    fields only."""
    anniversary_s = F.month(start) * 32 + F.dayofmonth(start)
    anniversary_e = F.month(end) * 32 + F.dayofmonth(end)
    tod_s, tod_e = _micros_of_day(start), _micros_of_day(end)
    before = (anniversary_e < anniversary_s) | (
        (anniversary_e == anniversary_s) & (tod_e < tod_s))
    after = (anniversary_e > anniversary_s) | (
        (anniversary_e == anniversary_s) & (tod_e > tod_s))
    raw = F.year(end) - F.year(start)
    return (raw - F.when((end >= start) & before, 1).otherwise(0)
            + F.when((end < start) & after, 1).otherwise(0)).cast("int")


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from instant ``start`` to instant ``end``, truncated
    toward zero."""
    diff = (F.unix_micros(end) - F.unix_micros(start)).cast("decimal(20,0)")
    return (diff / F.lit(1_000_000)).cast("long")


def days_between(a: Column, b: Column) -> Column:
    """Calendar date of ``a`` minus calendar date of ``b`` (wall clocks), in
    days, signed."""
    return F.datediff(F.to_date(a), F.to_date(b))


def wall_format(ts_ntz: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a wall-clock time, built from its fields."""
    return F.format_string("%04d-%02d-%02d %02d:%02d:%02d", F.year(ts_ntz), F.month(ts_ntz),
                           F.dayofmonth(ts_ntz), F.hour(ts_ntz), F.minute(ts_ntz),
                           F.second(ts_ntz))


def add_days(ts: Column, n: int) -> Column:
    """``timestamp`` plus ``n`` days of 24 hours (UTC days have no DST), exact
    in microseconds and independent of the session time zone."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(n * 86_400_000_000))


def add_months(ts: Column, n: int) -> Column:
    """``timestamp`` plus ``n`` calendar months in UTC, time of day kept,
    clamped to the last day of a shorter month (31 January gives 29 February
    in a leap year)."""
    return from_utc_wall(F.timestamp_add("MONTH", F.lit(n), utc_wall(ts)))


def iso_date(ts_ntz: Column) -> Column:
    """``yyyy-MM-dd`` of a wall-clock time."""
    return F.to_date(ts_ntz).cast("string")


def ordinal_date(ts: Column) -> Column:
    """Day-ordinal style such as ``3rd-Feb-2020``: unpadded day with an English
    suffix (11 to 13 take ``th``), month abbreviation and four-digit year."""
    day = F.dayofmonth(ts)
    suffix = (F.when(day.isin(11, 12, 13), "th")
              .when(day % 10 == 1, "st")
              .when(day % 10 == 2, "nd")
              .when(day % 10 == 3, "rd")
              .otherwise("th"))
    return F.concat(day.cast("string"), suffix, F.lit("-"),
                    F.date_format(F.to_date(ts), "MMM"), F.lit("-"),
                    F.lpad(F.year(ts).cast("string"), 4, "0"))


def year_in(ts: Column, first: int, last: int) -> Column:
    """Year of ``ts`` in [first, last], written as a timestamp range so the
    comparison reaches the Parquet reader as a pushed filter."""
    lo = dt.datetime(first, 1, 1, tzinfo=dt.timezone.utc)
    hi = dt.datetime(last + 1, 1, 1, tzinfo=dt.timezone.utc)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def year_after(ts: Column, year: int) -> Column:
    """Year of ``ts`` greater than ``year``, as a pushable range."""
    return ts >= F.lit(dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc))


def year_before(ts: Column, year: int) -> Column:
    """Year of ``ts`` (UTC) below ``year``, as a pushable range."""
    return ts < F.lit(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc))

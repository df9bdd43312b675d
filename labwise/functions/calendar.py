"""Calendar column functions: Solar Hijri (Jalali) dates, date keys, weekdays, local days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years of the 33-year cycle (year modulo 33) that have a 366th day.
_LEAP_YEARS = (1, 5, 9, 13, 17, 22, 26, 30)
# Months 1-6 have 31 days, 7-11 have 30; the last one takes the rest of the year.
_MONTH_DAYS = (31,) * 6 + (30,) * 5
# The day from which dates are counted: 1403/01/01 was 20 March 2024.
_START_YEAR, _START_DATE = 1403, "2024-03-20"


def _leap_days_before(year: Column) -> Column:
    """Leap days of all years before ``year``, up to a constant."""
    in_cycle = F.pmod(year, F.lit(33))
    passed = sum((F.when(in_cycle > leap, 1).otherwise(0) for leap in _LEAP_YEARS), F.lit(0))
    return F.floor(year / 33).cast("int") * len(_LEAP_YEARS) + passed


def jalali_to_date(text: Column | str) -> Column:
    """Convert Jalali ``yyyy/mm/dd`` text to a date, or NULL when the text is not a valid date.

    Valid text is exactly four digits, slash, two digits, slash, two digits, with
    month 1-12 and day 1-31 (at most 30 in months 7-12). Day 30 of month 12 is
    accepted in every year; in a common year it lands on 1/1 of the next year.
    The conversion is the arithmetic Solar Hijri calendar with its 33-year cycle,
    written as integer column arithmetic so it stays inside generated code.
    """
    t = F.col(text) if isinstance(text, str) else text
    ok_shape = t.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$")
    y = F.substring(t, 1, 4).try_cast("int")
    m = F.substring(t, 6, 2).try_cast("int")
    d = F.substring(t, 9, 2).try_cast("int")
    valid = (
        ok_shape
        & m.between(1, 12)
        & d.between(1, 31)
        & ((m <= 6) | (d <= 30))
    )
    start = F.lit(_START_YEAR)
    new_year = (y - start) * 365 + _leap_days_before(y) - _leap_days_before(start)
    months = F.array(*[F.lit(sum(_MONTH_DAYS[:k])) for k in range(12)])
    converted = F.date_add(F.lit(_START_DATE).cast("date"), (new_year + F.get(months, m - 1) + d - 1).cast("int"))
    return F.when(valid, converted)


def iso_weekday(d: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(d) + 1).cast("short")


def date_key(d: Column) -> Column:
    """yyyymmdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def shift_date(d: Column, days: int) -> Column:
    """Move a date by the secret offset; every difference between dates is kept."""
    return F.date_add(d, F.lit(int(days))) if days else d


def local_date(ts: Column, tz: str = "America/Toronto") -> Column:
    """Calendar date of a UTC instant in the named time zone."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def utc_instant(at: dt.datetime) -> Column:
    """A fixed instant; a time without a zone is in UTC, whatever the zone of this machine."""
    return F.lit(at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.to_date(F.from_utc_timestamp(ts, "UTC"))

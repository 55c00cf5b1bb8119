"""Calendar checks on the integer date parts of a reading.

Readings carry their time as four integers, and impossible values (month 13, day 32,
hour 24) are stored as delivered. These expressions decide validity arithmetically,
so they never raise under ANSI mode and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_in_month(year: Column | str, month: Column | str) -> Column:
    """Length of the month in the proleptic Gregorian calendar (null for a month outside 1-12)."""
    y, m = _col(year), _col(month)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .when(m.between(1, 12), F.lit(31))
    )


def is_real_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """True when (year, month, day) names a real calendar date; false otherwise, never null."""
    y, m, d = _col(year), _col(month), _col(day)
    valid = (
        y.between(1, 9999)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= days_in_month(y, m))
    )
    return F.coalesce(valid, F.lit(False))


def has_real_parts(
    year: Column | str, month: Column | str, day: Column | str, hour: Column | str
) -> Column:
    """True when month, day and hour exist in the calendar, whatever the year."""
    m, d, h = _col(month), _col(day), _col(hour)
    valid = m.between(1, 12) & (d >= 1) & (d <= days_in_month(year, m)) & h.between(0, 23)
    return F.coalesce(valid, F.lit(False))


def is_real_hour(
    year: Column | str, month: Column | str, day: Column | str, hour: Column | str
) -> Column:
    """True when the four parts name a real UTC hour."""
    h = _col(hour)
    return is_real_date(year, month, day) & F.coalesce(h.between(0, 23), F.lit(False))


def real_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date of the parts, or null when they name no real date."""
    return F.when(is_real_date(year, month, day), F.make_date(_col(year), _col(month), _col(day)))


def hour_start(
    year: Column | str, month: Column | str, day: Column | str, hour: Column | str
) -> Column:
    """The UTC timestamp at which the reading hour starts, or null for an impossible hour."""
    epoch_hours = F.unix_date(F.make_date(_col(year), _col(month), _col(day))) * F.lit(24) + _col(hour)
    return F.when(
        is_real_hour(year, month, day, hour),
        F.timestamp_seconds(epoch_hours.cast("long") * F.lit(3600)),
    )


def long_date_label(date: Column | str) -> Column:
    """English long form of a date, for example 'Wednesday, January 01, 2020'."""
    return F.date_format(_col(date), "EEEE, MMMM dd, yyyy")


def day_of_year_date(year: Column | str, day_of_year: Column | str) -> Column:
    """The date of the ``day_of_year``-th day (1-based) of ``year``."""
    return F.date_add(F.make_date(_col(year), F.lit(1), F.lit(1)), _col(day_of_year) - 1)


def month_date(year: Column | str, month: Column | str, day_of_month: Column | str) -> Column:
    """A date in the given month keeping ``day_of_month``, clamped to the month's last day
    (the 31st asked of February gives the 28th or 29th)."""
    first = F.make_date(_col(year), _col(month), F.lit(1))
    return F.date_add(first, F.least(_col(day_of_month), F.dayofmonth(F.last_day(first))) - 1)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """A timestamp truncated to the start of its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600))

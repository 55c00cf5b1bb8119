"""Calendar jobs: station calendars, long date labels and closed periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import calendar
from stratus.operators import precipitation as precip
from stratus.plans.catalog import DATA_END_SQL, REAL_DATE_SQL, moment, readings
from stratus.plans.precipitation import DAILY_PRECIPITATION_SQL


def station_calendar(spark: SparkSession, folder: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Each station's days from its first reporting day to year end, before ``as_of``."""
    r = readings(spark, folder)
    return calendar.station_calendar(r, moment(r, as_of))


STATION_CALENDAR_SQL = f"""
with t as (select cast({DATA_END_SQL} as date) as today),
s as (select wsid, min(make_date(year, month, day)) as start from hourly_readings
      where {REAL_DATE_SQL} group by wsid)
select wsid, cast(unnest(generate_series(start, least(make_date(year(start), 12, 31), today - 1),
                                         interval 1 day)) as date) as date
from s, t where start < today
"""


def period_calendar_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each station-day of precipitation with its date and long English label."""
    return calendar.calendar_labels(precip.daily_precipitation(readings(spark, folder)))


PERIOD_CALENDAR_LABELS_SQL = f"""
select wsid, year, month, day, make_date(year, month, day) as date,
  strftime(make_date(year, month, day), '%A, %B %d, %Y') as label
from ({DAILY_PRECIPITATION_SQL}) where {REAL_DATE_SQL}
"""


def closed_periods(spark: SparkSession, folder: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Each stored station-month with whether its month and year are closed at ``as_of``."""
    r = readings(spark, folder)
    return calendar.closed_periods(r, moment(r, as_of))


CLOSED_PERIODS_SQL = f"""
with t as (select {DATA_END_SQL} as ts)
select distinct wsid, year, month,
  year < year(t.ts) or (year = year(t.ts) and month < month(t.ts)) as month_closed,
  year < year(t.ts) as year_closed
from hourly_readings, t
"""

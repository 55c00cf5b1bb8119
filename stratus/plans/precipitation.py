"""Precipitation jobs: daily, monthly and annual totals, means, top days, rankings and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import precipitation as precip
from stratus.plans.catalog import CURRENT_READINGS_SQL, REAL_DATE_SQL, REAL_HOUR_SQL, TENTHS_SQL, readings

TOP_DAYS = 3
ROLLING_DAYS = 7


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return precip.daily_precipitation(readings(spark, folder))


def precip_tenths_per_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored row's one-hour precipitation in whole tenths of a millimetre."""
    return precip.tenths_per_reading(readings(spark, folder))


PRECIP_TENTHS_PER_READING_SQL = f"""
select seq, one_hour_precip, {TENTHS_SQL} as precip_tenths from hourly_readings
"""


def daily_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Total precipitation of every station-day, in tenths and millimetres."""
    return _daily(spark, folder)


DAILY_PRECIPITATION_SQL = f"""
select wsid, year, month, day, sum({TENTHS_SQL})::bigint as precip_tenths,
  sum({TENTHS_SQL}) / 10.0 as precipitation
from ({CURRENT_READINGS_SQL}) group by wsid, year, month, day
"""


def daily_precipitation_all_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Daily precipitation counting every stored delivery, as a per-delivery counter does."""
    return precip.daily_precipitation_all_deliveries(readings(spark, folder))


DAILY_PRECIPITATION_ALL_DELIVERIES_SQL = f"""
select wsid, year, month, day, sum({TENTHS_SQL})::bigint as precip_tenths,
  sum({TENTHS_SQL}) / 10.0 as precipitation
from hourly_readings group by wsid, year, month, day
"""


def annual_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-year: daily tenths summed, then converted to millimetres."""
    return precip.precipitation_totals(readings(spark, folder), "year")


ANNUAL_PRECIPITATION_SQL = f"""
select wsid, year, sum(precip_tenths) / 10.0 as precipitation
from ({DAILY_PRECIPITATION_SQL}) where precip_tenths is not null group by wsid, year
"""


def monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-month: daily tenths summed, in tenths and millimetres."""
    return precip.precipitation_totals(readings(spark, folder), "month")


MONTHLY_PRECIPITATION_SQL = f"""
select wsid, year, month, sum(precip_tenths)::bigint as precip_tenths,
  sum(precip_tenths) / 10.0 as precipitation
from ({DAILY_PRECIPITATION_SQL}) where precip_tenths is not null group by wsid, year, month
"""


def monthly_mean_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean millimetres per day with readings, per station-month."""
    return precip.mean_precipitation(_daily(spark, folder), "month")


MONTHLY_MEAN_PRECIPITATION_SQL = f"""
select wsid, year, month, count(*) as days, sum(precip_tenths) / (10.0 * count(*)) as mean_precipitation
from ({DAILY_PRECIPITATION_SQL}) group by wsid, year, month
"""


def annual_mean_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean millimetres per day with readings, per station-year."""
    return precip.mean_precipitation(_daily(spark, folder), "year")


ANNUAL_MEAN_PRECIPITATION_SQL = f"""
select wsid, year, count(*) as days, sum(precip_tenths) / (10.0 * count(*)) as mean_precipitation
from ({DAILY_PRECIPITATION_SQL}) group by wsid, year
"""


def wettest_days_top_k(spark: SparkSession, folder: str, k: int = TOP_DAYS) -> DataFrame:
    """The ``k`` largest daily totals in mm of each station-year, largest first."""
    return precip.top_precipitation(_daily(spark, folder), k)


WETTEST_DAYS_TOP_K_SQL = f"""
select wsid, year, list(precipitation order by precipitation desc)[1:{TOP_DAYS}] as top
from ({DAILY_PRECIPITATION_SQL}) where precipitation is not null group by wsid, year
"""


def annual_precipitation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Stations ranked by annual precipitation within each year, wettest first."""
    return precip.annual_ranking(precip.precipitation_totals(readings(spark, folder), "year"))


ANNUAL_PRECIPITATION_RANKING_SQL = f"""
select year, wsid, precipitation,
  cast(rank() over (partition by year order by precipitation desc) as integer) as rank
from ({ANNUAL_PRECIPITATION_SQL})
"""


def wettest_day_per_station_year(spark: SparkSession, folder: str) -> DataFrame:
    """Date and amount of each station's wettest day in each year (earliest on a tie)."""
    return precip.wettest_day(_daily(spark, folder))


WETTEST_DAY_PER_STATION_YEAR_SQL = f"""
select wsid, year, month, day, precip_tenths / 10.0 as precipitation from (
  select *, row_number() over (partition by wsid, year order by precip_tenths desc, month, day) as rk
  from ({DAILY_PRECIPITATION_SQL}) where precip_tenths is not null) where rk = 1
"""


def rolling_7day_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation over each station's trailing seven calendar days, per day with readings."""
    return precip.rolling_precipitation(_daily(spark, folder), ROLLING_DAYS)


ROLLING_7DAY_PRECIPITATION_SQL = f"""
with d as (select wsid, make_date(year, month, day) as date, precip_tenths
           from ({DAILY_PRECIPITATION_SQL}) where {REAL_DATE_SQL})
select a.wsid, a.date, cast(count(b.precip_tenths) as integer) as days_with_data,
  case when count(b.precip_tenths) > 0 then sum(b.precip_tenths) / 10.0 end as precip_7day
from d a join d b on a.wsid = b.wsid and b.date between a.date - 6 and a.date
group by a.wsid, a.date
"""


def dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's longest run of consecutive dry days."""
    return precip.dry_spells(_daily(spark, folder))


DRY_SPELLS_SQL = f"""
with d as (select wsid, make_date(year, month, day) as date
           from ({DAILY_PRECIPITATION_SQL}) where {REAL_DATE_SQL} and precip_tenths = 0),
r as (select wsid, date, date - cast(row_number() over (partition by wsid order by date) as integer) as grp from d),
s as (select wsid, count(*) as n, min(date) as start_date, max(date) as end_date from r group by wsid, grp)
select wsid, cast(n as integer) as longest_days, start_date, end_date from (
  select *, row_number() over (partition by wsid order by n desc, start_date) as rk from s) where rk = 1
"""


def rain_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's maximal runs of consecutive wet hours, with duration and total."""
    return precip.rain_events(readings(spark, folder))


RAIN_EVENTS_SQL = f"""
with w as (select wsid, make_timestamp(year, month, day, hour, 0, 0) as ts, {TENTHS_SQL} as t
           from ({CURRENT_READINGS_SQL}) where {REAL_HOUR_SQL} and one_hour_precip > 0),
r as (select *, epoch(ts) / 3600 - row_number() over (partition by wsid order by ts) as grp from w)
select wsid, min(ts) as start, max(ts) as "end", cast(count(*) as integer) as hours,
  sum(t)::bigint as precip_tenths
from r group by wsid, grp
"""


def monthly_precipitation_normals(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's normal precipitation per calendar month across years of data."""
    return precip.monthly_normals(_daily(spark, folder))


MONTHLY_PRECIPITATION_NORMALS_SQL = f"""
select wsid, month, avg(precipitation) as normal, count(*) as years
from ({MONTHLY_PRECIPITATION_SQL}) group by wsid, month
"""


def heaviest_rainfall_by_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's heaviest rainfall of each year within 1, 3, 6 and 24 consecutive hours."""
    return precip.heaviest_by_duration(readings(spark, folder))


HEAVIEST_RAINFALL_BY_DURATION_SQL = f"""
with r as (select wsid, year, make_timestamp(year, month, day, hour, 0, 0) as ts, {TENTHS_SQL} as t
           from ({CURRENT_READINGS_SQL}) where {REAL_HOUR_SQL} and one_hour_precip is not null),
w as (select a.wsid, a.year, a.ts, d.duration, sum(b.t)::bigint as total
      from r a cross join (select unnest([1, 3, 6, 24]) as duration) d
      join r b on a.wsid = b.wsid and b.ts <= a.ts and b.ts > a.ts - to_hours(d.duration)
      group by all)
select wsid, year, duration, total as precip_tenths, total / 10.0 as precipitation, ts as last_hour
from (select *, row_number() over (partition by wsid, year, duration order by total desc, ts) as rk from w) where rk = 1
"""

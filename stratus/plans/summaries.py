"""Summary jobs combining temperature, precipitation and station attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import summaries
from stratus.plans.catalog import CURRENT_READINGS_SQL, TENTHS_SQL, readings, table
from stratus.plans.stations import STATION_TABLE_SQL


def station_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-day: temperature statistics, precipitation, station name and country."""
    return summaries.station_daily_summary(readings(spark, folder), table(spark, folder, "weather_stations"))


STATION_DAILY_SUMMARY_SQL = f"""
with d as (select wsid, year, month, day, max(temperature) as high, min(temperature) as low,
             avg(temperature) as mean, sum({TENTHS_SQL}) / 10.0 as precipitation
           from ({CURRENT_READINGS_SQL}) group by all)
select d.*, s.name, s.country_code from d left join ({STATION_TABLE_SQL}) s on d.wsid = s.id
"""


def monthly_climate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-month: temperature extremes and mean, precipitation, days, wet days."""
    return summaries.monthly_climate_summary(readings(spark, folder))


MONTHLY_CLIMATE_SUMMARY_SQL = f"""
with d as (select wsid, year, month, day, max(temperature) as high, min(temperature) as low,
             sum(temperature) as s, count(temperature) as n, sum({TENTHS_SQL}) as t
           from ({CURRENT_READINGS_SQL}) group by all)
select wsid, year, month, max(high) as high, min(low) as low, sum(s) / sum(n) as mean,
  sum(t) / 10.0 as precipitation, count(*) as days, count(*) filter (where t > 0) as wet_days
from d group by all
"""


def country_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and month: reporting stations, mean temperature, mean precipitation."""
    return summaries.country_monthly_summary(readings(spark, folder), table(spark, folder, "weather_stations"))


COUNTRY_MONTHLY_SUMMARY_SQL = f"""
with m as (select wsid, year, month, sum(temperature) as s, count(temperature) as n,
             sum({TENTHS_SQL}) as t
           from ({CURRENT_READINGS_SQL}) group by all)
select st.country_code, m.year, m.month, count(*) as stations, sum(s) / sum(n) as mean_temperature,
  avg(t / 10.0) as mean_precipitation
from m join ({STATION_TABLE_SQL}) st on m.wsid = st.id
where st.country_code is not null group by all
"""


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how strongly the wind blows from each of eight directions, per station."""
    return summaries.wind_rose(readings(spark, folder))


WIND_ROSE_SQL = f"""
with r as (
  select wsid, wind_speed, case when wind_speed = 0 then 'calm' when wind_direction >= 338 or wind_direction <= 22 then 'N'
    when wind_direction <= 67 then 'NE' when wind_direction <= 112 then 'E' when wind_direction <= 157 then 'SE'
    when wind_direction <= 202 then 'S' when wind_direction <= 247 then 'SW' when wind_direction <= 292 then 'W'
    else 'NW' end as sector
  from ({CURRENT_READINGS_SQL}) where wind_direction between 0 and 359 and wind_speed >= 0),
n as (select wsid, count(*) as total from r group by wsid)
select wsid, sector, count(*) as readings, count(*) / any_value(total) as share,
  avg(wind_speed) as mean_speed, max(wind_speed) as max_speed
from r join n using (wsid) group by wsid, sector
"""

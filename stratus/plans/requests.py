"""Request jobs: every logged request of a kind answered at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import requests as rq
from stratus.plans.catalog import CURRENT_READINGS_SQL, readings, table
from stratus.plans.precipitation import DAILY_PRECIPITATION_SQL
from stratus.plans.rollups import (
    ANNUAL_PRECIPITATION_SERVED_SQL,
    DAILY_TEMPERATURE_SERVED_SQL,
    MONTHLY_TEMPERATURE_SERVED_SQL,
)
from stratus.plans.stations import STATION_DETAILS_SQL


def answer_temperature_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily and monthly temperature request, answered from served rollups."""
    return rq.answer_temperature(
        table(spark, folder, "query_requests"),
        readings(spark, folder),
        table(spark, folder, "daily_temp_rollups"),
        table(spark, folder, "monthly_temp_rollups"),
    )


ANSWER_TEMPERATURE_REQUESTS_SQL = f"""
select r.request_id, r.kind, d.wsid is not null as found, d.high, d.low, d.mean, d.variance, d.stdev
from query_requests r left join ({DAILY_TEMPERATURE_SERVED_SQL}) d
  on r.wsid = d.wsid and r.year = d.year and r.month = d.month and r.day = d.day
where r.kind = 'daily_temperature'
union all
select r.request_id, r.kind, m.wsid is not null, m.high, m.low, null::double, null::double, null::double
from query_requests r left join ({MONTHLY_TEMPERATURE_SERVED_SQL}) m
  on r.wsid = m.wsid and r.year = m.year and r.month = m.month
where r.kind = 'monthly_temperature'
"""


def answer_precipitation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every annual and top-k precipitation request, answered at once."""
    return rq.answer_precipitation(
        table(spark, folder, "query_requests"), readings(spark, folder), table(spark, folder, "annual_precip_rollups")
    )


ANSWER_PRECIPITATION_REQUESTS_SQL = f"""
with s as (select wsid, year, list(precipitation order by precipitation desc) as top
           from ({DAILY_PRECIPITATION_SQL}) where precipitation is not null group by all)
select r.request_id, r.kind, a.wsid is not null as found, a.precipitation, null::double[] as top
from query_requests r left join ({ANNUAL_PRECIPITATION_SERVED_SQL}) a on r.wsid = a.wsid and r.year = a.year
where r.kind = 'annual_precipitation'
union all
select r.request_id, r.kind, coalesce(s.wsid is not null and r.k >= 0, false), null::double,
  case when s.wsid is not null and r.k >= 0 then s.top[1:r.k] end
from query_requests r left join s on r.wsid = s.wsid and r.year = s.year
where r.kind = 'top_k_precipitation'
"""


def answer_station_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every station-details request, unknown stations marked."""
    return rq.answer_station(table(spark, folder, "query_requests"), table(spark, folder, "weather_stations"))


ANSWER_STATION_REQUESTS_SQL = f"""
select r.request_id, s.id is not null as found, s.name, s.country_code, s.call_sign, s.lat, s.long, s.elevation
from query_requests r left join ({STATION_DETAILS_SQL}) s on r.wsid = s.id
where r.kind = 'station'
"""


def answer_current_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every current-weather request, answered for the UTC date it was received."""
    return rq.answer_current(table(spark, folder, "query_requests"), readings(spark, folder))


ANSWER_CURRENT_REQUESTS_SQL = f"""
with c as (select * from (select *, row_number() over (partition by wsid, year, month, day order by hour desc) as rk
                          from ({CURRENT_READINGS_SQL})) where rk = 1)
select r.request_id, c.wsid is not null as found, c.hour, c.temperature, c.dewpoint, c.pressure,
  c.wind_direction, c.wind_speed, c.sky_condition, c.sky_condition_text, c.one_hour_precip, c.six_hour_precip
from query_requests r left join c on r.wsid = c.wsid and year(r.received_at) = c.year
  and month(r.received_at) = c.month and day(r.received_at) = c.day
where r.kind = 'current'
"""

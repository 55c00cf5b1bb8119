"""Temperature jobs: daily and monthly statistics, means, extremes, normals and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import temperature as temp
from stratus.plans.catalog import CURRENT_READINGS_SQL, REAL_HOUR_SQL, readings

HOTTEST_DAYS = 10


def daily_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """High, low, mean, population variance and stdev for every station and day."""
    return temp.daily_temperature(readings(spark, folder))


DAILY_TEMPERATURE_SQL = f"""
select wsid, year, month, day, max(temperature) as high, min(temperature) as low,
  avg(temperature) as mean, var_pop(temperature) as variance, stddev_pop(temperature) as stdev
from ({CURRENT_READINGS_SQL}) where temperature is not null
group by wsid, year, month, day
"""


def monthly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly high and low for every station, from the hourly readings."""
    return temp.monthly_temperature(readings(spark, folder))


MONTHLY_TEMPERATURE_SQL = f"""
select wsid, year, month, max(temperature) as high, min(temperature) as low
from ({CURRENT_READINGS_SQL}) where temperature is not null
group by wsid, year, month
"""


def monthly_mean_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the hourly temperatures of every station and month."""
    return temp.mean_temperature(readings(spark, folder), "month")


MONTHLY_MEAN_TEMPERATURE_SQL = f"""
select wsid, year, month, avg(temperature) as mean, count(temperature) as readings
from ({CURRENT_READINGS_SQL}) where temperature is not null
group by wsid, year, month
"""


def annual_mean_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the hourly temperatures of every station and year."""
    return temp.mean_temperature(readings(spark, folder), "year")


ANNUAL_MEAN_TEMPERATURE_SQL = f"""
select wsid, year, avg(temperature) as mean, count(temperature) as readings
from ({CURRENT_READINGS_SQL}) where temperature is not null
group by wsid, year
"""


def temperature_extremes_per_station_year(spark: SparkSession, folder: str) -> DataFrame:
    """Highest and lowest temperature of each station-year, with the earliest hour of each."""
    return temp.temperature_extremes(readings(spark, folder))


TEMPERATURE_EXTREMES_PER_STATION_YEAR_SQL = f"""
with t as (select * from ({CURRENT_READINGS_SQL}) where temperature is not null),
hi as (select wsid, year, temperature as max_temperature, month as max_month, day as max_day,
         hour as max_hour from (select *, row_number() over (partition by wsid, year
         order by temperature desc, month, day, hour) as rk from t) where rk = 1),
lo as (select wsid, year, temperature as min_temperature, month as min_month, day as min_day,
         hour as min_hour from (select *, row_number() over (partition by wsid, year
         order by temperature, month, day, hour) as rk from t) where rk = 1)
select hi.*, lo.min_temperature, lo.min_month, lo.min_day, lo.min_hour
from hi join lo using (wsid, year)
"""


def hottest_station_days_top_n(spark: SparkSession, folder: str, n: int = HOTTEST_DAYS) -> DataFrame:
    """For each year, the ``n`` station-days with the highest daily high, ties at the cut kept."""
    return temp.hottest_days(readings(spark, folder), n)


HOTTEST_STATION_DAYS_TOP_N_SQL = f"""
select year, cast(rk as integer) as rank, wsid, month, day, high from (
  select *, rank() over (partition by year order by high desc) as rk from ({DAILY_TEMPERATURE_SQL}))
where rk <= {HOTTEST_DAYS}
"""


def monthly_temperature_normals(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's mean temperature per calendar month over all years of data."""
    return temp.monthly_normals(readings(spark, folder))


MONTHLY_TEMPERATURE_NORMALS_SQL = f"""
select wsid, month, avg(temperature) as normal, count(distinct year) as years,
  count(*) as readings
from ({CURRENT_READINGS_SQL}) where temperature is not null group by wsid, month
"""


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Each station-day's mean temperature minus the station's normal for that month."""
    return temp.temperature_anomalies(readings(spark, folder))


TEMPERATURE_ANOMALIES_SQL = f"""
with d as ({DAILY_TEMPERATURE_SQL}), n as ({MONTHLY_TEMPERATURE_NORMALS_SQL})
select d.wsid, d.year, d.month, d.day, d.mean, n.normal, d.mean - n.normal as anomaly
from d join n on d.wsid = n.wsid and d.month = n.month
"""


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of hourly temperature per station-month."""
    return temp.temperature_quantiles(readings(spark, folder))


def gap_filled_hourly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperatures of every station with gaps of up to six hours filled on a straight line."""
    return temp.gap_filled(readings(spark, folder))


GAP_FILLED_HOURLY_TEMPERATURE_SQL = f"""
with t as (select wsid, make_timestamp(year, month, day, hour, 0, 0) as ts, temperature
           from ({CURRENT_READINGS_SQL}) where {REAL_HOUR_SQL} and temperature >= -273.15),
n as (select *, lead(ts) over w as next_ts, lead(temperature) over w as next_temperature
      from t window w as (partition by wsid order by ts))
select wsid, ts as time, temperature, false as filled from t
union all
select wsid, ts + to_hours(k), temperature + (next_temperature - temperature) * k / date_diff('hour', ts, next_ts), true
from n join (select unnest([1, 2, 3, 4, 5, 6]) as k) on k < date_diff('hour', ts, next_ts)
where date_diff('hour', ts, next_ts) <= 7
"""

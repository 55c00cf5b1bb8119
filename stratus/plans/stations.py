"""Station jobs: details, joins with readings and cloud codes, and station-list audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators import stations as st
from stratus.operators.series import latest_values
from stratus.plans.catalog import CURRENT_READINGS_SQL, REAL_DATE_SQL, readings, table

STATION_TABLE_SQL = """
select * exclude (rk, line_no) from (
  select *, row_number() over (partition by id order by line_no desc) as rk from weather_stations)
where rk = 1
"""


def station_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every station as the station query returns it: name, country, call sign, position."""
    return st.station_details(table(spark, folder, "weather_stations"))


STATION_DETAILS_SQL = f"""
select id, name, country_code, call_sign, lat, long, elevation from ({STATION_TABLE_SQL})
"""


def readings_with_station(spark: SparkSession, folder: str) -> DataFrame:
    """Every current reading with its station's name, country and position."""
    cur = latest_values(readings(spark, folder), ["temperature", "one_hour_precip"])
    out = st.with_station(cur, table(spark, folder, "weather_stations"))
    return out.select(
        "wsid", "year", "month", "day", "hour", "temperature", "one_hour_precip", "listed",
        "name", "country_code", "state_code", "call_sign", "lat", "long", "elevation",
    )


READINGS_WITH_STATION_SQL = f"""
select c.wsid, c.year, c.month, c.day, c.hour, c.temperature, c.one_hour_precip,
  s.id is not null as listed, s.name, s.country_code, s.state_code, s.call_sign, s.lat, s.long,
  s.elevation
from ({CURRENT_READINGS_SQL}) c left join ({STATION_TABLE_SQL}) s on c.wsid = s.id
"""


def readings_with_sky_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row's cloud-cover code with its condition label."""
    r = readings(spark, folder).select("seq", "sky_condition")
    return st.with_sky_condition(r, table(spark, folder, "sky_codes")).select("seq", "sky_condition", "condition")


READINGS_WITH_SKY_CONDITION_SQL = """
select h.seq, h.sky_condition, s.condition
from hourly_readings h left join sky_codes s on h.sky_condition = s.code
"""


def sky_condition_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each cloud-cover code occurs per station-month, with its share and label."""
    cur = latest_values(readings(spark, folder), ["sky_condition"]).where(F.col("sky_condition").isNotNull())
    counts = cur.groupBy("wsid", "year", "month", "sky_condition").agg(F.count("*").alias("readings"))
    w = Window.partitionBy("wsid", "year", "month")
    shares = counts.withColumn("share", F.col("readings") / F.sum("readings").over(w))
    return st.with_sky_condition(shares, table(spark, folder, "sky_codes"))


SKY_CONDITION_FREQUENCY_SQL = f"""
with c as (select wsid, year, month, sky_condition, count(*) as readings
           from ({CURRENT_READINGS_SQL}) where sky_condition is not null group by all)
select c.wsid, c.year, c.month, c.sky_condition, c.readings,
  c.readings / sum(c.readings) over (partition by c.wsid, c.year, c.month) as share, s.condition
from c left join sky_codes s on c.sky_condition = s.code
"""


def station_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every listed or reporting id: listed or not, readings, days and date range."""
    return st.activity_report(readings(spark, folder), table(spark, folder, "weather_stations"))


STATION_ACTIVITY_REPORT_SQL = f"""
with c as (select wsid, count(*) as readings, count(distinct (year, month, day)) as days,
             min(case when {REAL_DATE_SQL} then make_date(year, month, day) end) as first_date,
             max(case when {REAL_DATE_SQL} then make_date(year, month, day) end) as last_date
           from ({CURRENT_READINGS_SQL}) group by wsid),
l as (select distinct id from weather_stations)
select coalesce(l.id, c.wsid) as wsid, l.id is not null as listed, coalesce(c.readings, 0) as readings,
  coalesce(c.days, 0) as days, c.first_date, c.last_date
from l full join c on l.id = c.wsid
"""


def orphan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Reading station ids missing from the list, with a likely listed id when cosmetic."""
    return st.orphan_readings(readings(spark, folder), table(spark, folder, "weather_stations"))


ORPHAN_READINGS_SQL = f"""
with c as (select wsid, count(*) as readings from ({CURRENT_READINGS_SQL}) group by wsid),
l as (select distinct id from weather_stations),
o as (select c.*, regexp_replace(c.wsid, '^\\s+|\\s+$', '', 'g') as t from c
      where c.wsid not in (select id from l)),
k as (select *, case when strpos(t, ':') > 0 then split_part(t, ':', 1) else t end as head,
        case when strpos(t, ':') > 0 then substr(t, strpos(t, ':')) else '' end as tail from o),
z as (select *, (case when length(head) < 6 then lpad(head, 6, '0') else head end) || tail as clean from k)
select z.wsid, z.readings, case when z.clean <> z.wsid then l.id end as candidate_id
from z left join l on z.clean = l.id
"""


def station_list_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids listed on two or more lines, the number of distinct versions and the lines."""
    return st.list_conflicts(table(spark, folder, "weather_stations"))


STATION_LIST_CONFLICTS_SQL = """
select id, count(*) as lines,
  count(distinct (id, name, country_code, state_code, call_sign, lat, long, elevation)) as versions,
  list(cast(line_no as integer) order by line_no) as line_nos
from weather_stations group by id having count(*) >= 2
"""


def colocated_station_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Listed stations within 10 km of each other, directly or through a chain."""
    return st.colocated_groups(table(spark, folder, "weather_stations"), 10.0)


def nearest_reporting_station(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest station with readings for every listed station without any."""
    return st.nearest_reporting(readings(spark, folder), table(spark, folder, "weather_stations")).select(
        "id", "nearest_id", "distance_km"
    )


NEAREST_REPORTING_STATION_SQL = f"""
with s as (select id, radians(lat) as p, radians(long) as l, id in (select wsid from hourly_readings) as reports
           from ({STATION_TABLE_SQL}) where lat is not null and long is not null),
d as (select a.id, b.id as nearest_id, 2 * 6371.0 * asin(least(1.0, sqrt(
        pow(sin((b.p - a.p) / 2), 2) + cos(a.p) * cos(b.p) * pow(sin((b.l - a.l) / 2), 2)))) as distance_km
      from s a join s b on not a.reports and b.reports)
select id, nearest_id, distance_km from (
  select *, row_number() over (partition by id order by distance_km, nearest_id) as rk from d) where rk = 1
"""

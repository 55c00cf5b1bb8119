"""Jobs over the hourly series: current readings, current conditions, newest-first, periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import series
from stratus.plans.catalog import CURRENT_READINGS_SQL, DATA_END_SQL, moment, readings
from stratus.schemas import READING_COLUMNS

NEWEST_READINGS = 24


def latest_reading_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading key, the latest delivery winning; all columns, ``seq`` included."""
    return series.current_readings(readings(spark, folder))


LATEST_READING_PER_KEY_SQL = CURRENT_READINGS_SQL


def current_conditions(spark: SparkSession, folder: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Each station's latest reading on the UTC date of ``as_of`` (default: end of data)."""
    r = readings(spark, folder)
    return series.current_conditions(r, moment(r, as_of))


CURRENT_CONDITIONS_SQL = f"""
with cur as ({CURRENT_READINGS_SQL}), t as (select {DATA_END_SQL} as ts)
select {", ".join(READING_COLUMNS)} from (
  select cur.*, row_number() over (partition by wsid order by hour desc) as rk
  from cur, t
  where year = year(t.ts) and month = month(t.ts) and day = day(t.ts)) where rk = 1
"""


def newest_readings_per_station(spark: SparkSession, folder: str, n: int = NEWEST_READINGS) -> DataFrame:
    """Each station's ``n`` most recent current readings, rank 1 the newest."""
    return series.newest_first(readings(spark, folder), n)


NEWEST_READINGS_PER_STATION_SQL = f"""
with cur as ({CURRENT_READINGS_SQL})
select wsid, cast(rk as integer) as rank, {", ".join(READING_COLUMNS[1:])} from (
  select cur.*, row_number() over (
    partition by wsid order by year desc, month desc, day desc, hour desc) as rk
  from cur) where rk <= {NEWEST_READINGS}
"""


def select_period(
    spark: SparkSession,
    folder: str,
    wsid: str | None = None,
    year: int | None = None,
    month: int | None = None,
    day: int | None = None,
) -> DataFrame:
    """All stored deliveries of one station for a year, month or day.

    Without ``wsid`` the busiest station (most deliveries) and its latest year are
    chosen, which exercises the heaviest key of the table.
    """
    r = readings(spark, folder)
    if wsid is None or year is None:
        busiest = (
            r.groupBy("wsid")
            .agg(F.count("*").alias("n"), F.max("year").alias("year"))
            .orderBy(F.desc("n"), "wsid")
            .first()
        )
        if busiest is None:
            return r.limit(0)
        wsid = busiest["wsid"] if wsid is None else wsid
        year = busiest["year"] if year is None else year
    return series.select_period(r, wsid, year, month, day)


SELECT_PERIOD_SQL = """
with busiest as (
  select wsid, max(year) as year from hourly_readings group by wsid
  order by count(*) desc, wsid limit 1)
select h.* from hourly_readings h join busiest b on h.wsid = b.wsid and h.year = b.year
"""

"""Stored rollup jobs: served answers, storing closed periods, stale and refresh audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import precipitation as precip
from stratus.operators import rollups
from stratus.operators import temperature as temp
from stratus.plans.catalog import DATA_END_SQL, moment, readings, table
from stratus.plans.ingest import DECODE_FEED_MESSAGES_SQL, UPSERT_FEED_INTO_READINGS_SQL, merged_readings
from stratus.plans.precipitation import ANNUAL_PRECIPITATION_SQL
from stratus.plans.temperature import DAILY_TEMPERATURE_SQL, MONTHLY_TEMPERATURE_SQL
from stratus.schemas import DAY_KEY, MONTH_KEY, YEAR_KEY
from stratus.operators.calendar import month_is_closed, year_is_closed
from stratus.session import scratch_path
from stratus.sources import feed, tables

TEMPERATURE_FIELDS = rollups.TEMPERATURE_FIELDS


def daily_temperature_served(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperature as served: the stored rollup where one exists, else computed."""
    stored = table(spark, folder, "daily_temp_rollups")
    computed = temp.daily_temperature(rollups.unstored(readings(spark, folder), stored, DAY_KEY))
    return rollups.served(stored, computed, DAY_KEY, TEMPERATURE_FIELDS)


DAILY_TEMPERATURE_SERVED_SQL = f"""
select *, 'stored' as source from daily_temp_rollups
union all
select c.*, 'computed' as source from ({DAILY_TEMPERATURE_SQL}) c
where not exists (select 1 from daily_temp_rollups s where s.wsid = c.wsid and s.year = c.year
                  and s.month = c.month and s.day = c.day)
"""


def monthly_temperature_served(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly high and low as served: stored where one exists, else computed."""
    stored = table(spark, folder, "monthly_temp_rollups")
    computed = temp.monthly_temperature(rollups.unstored(readings(spark, folder), stored, MONTH_KEY))
    return rollups.served(stored, computed, MONTH_KEY, ["high", "low"])


MONTHLY_TEMPERATURE_SERVED_SQL = f"""
select *, 'stored' as source from monthly_temp_rollups
union all
select c.*, 'computed' as source from ({MONTHLY_TEMPERATURE_SQL}) c
where not exists (select 1 from monthly_temp_rollups s where s.wsid = c.wsid and s.year = c.year
                  and s.month = c.month)
"""


def annual_precipitation_served(spark: SparkSession, folder: str) -> DataFrame:
    """Annual precipitation as served: the stored total where one exists, else computed."""
    stored = table(spark, folder, "annual_precip_rollups")
    computed = precip.precipitation_totals(rollups.unstored(readings(spark, folder), stored, YEAR_KEY), "year")
    return rollups.served(stored, computed, YEAR_KEY, ["precipitation"])


ANNUAL_PRECIPITATION_SERVED_SQL = f"""
select *, 'stored' as source from annual_precip_rollups
union all
select c.*, 'computed' as source from ({ANNUAL_PRECIPITATION_SQL}) c
where not exists (select 1 from annual_precip_rollups s where s.wsid = c.wsid and s.year = c.year)
"""


def materialize_daily_temperature(spark: SparkSession, folder: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Stored daily rollups after upserting daily temperature of closed months."""
    r = readings(spark, folder)
    return rollups.materialize_daily(r, table(spark, folder, "daily_temp_rollups"), moment(r, as_of))


_CLOSED_MONTH = "(c.year < year(t.ts) or (c.year = year(t.ts) and c.month < month(t.ts)))"

MATERIALIZE_DAILY_TEMPERATURE_SQL = f"""
with t as (select {DATA_END_SQL} as ts),
c as (select c.* from ({DAILY_TEMPERATURE_SQL}) c, t where {_CLOSED_MONTH})
select * from c
union all
select s.* from daily_temp_rollups s
where not exists (select 1 from c where s.wsid = c.wsid and s.year = c.year and s.month = c.month and s.day = c.day)
"""


def materialize_monthly_temperature(spark: SparkSession, folder: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Stored monthly rollups after upserting monthly high and low of closed months."""
    r = readings(spark, folder)
    return rollups.materialize_monthly(r, table(spark, folder, "monthly_temp_rollups"), moment(r, as_of))


MATERIALIZE_MONTHLY_TEMPERATURE_SQL = f"""
with t as (select {DATA_END_SQL} as ts),
c as (select c.* from ({MONTHLY_TEMPERATURE_SQL}) c, t where {_CLOSED_MONTH})
select * from c
union all
select s.* from monthly_temp_rollups s
where not exists (select 1 from c where s.wsid = c.wsid and s.year = c.year and s.month = c.month)
"""


def materialize_annual_precipitation(spark: SparkSession, folder: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Stored annual totals after upserting annual precipitation of closed years."""
    r = readings(spark, folder)
    return rollups.materialize_annual(r, table(spark, folder, "annual_precip_rollups"), moment(r, as_of))


MATERIALIZE_ANNUAL_PRECIPITATION_SQL = f"""
with t as (select {DATA_END_SQL} as ts),
c as (select c.* from ({ANNUAL_PRECIPITATION_SQL}) c, t where c.year < year(t.ts))
select * from c
union all
select s.* from annual_precip_rollups s
where not exists (select 1 from c where s.wsid = c.wsid and s.year = c.year)
"""


def stale_rollup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rollup values that no longer match a recomputation from current readings."""
    return rollups.stale_rollups(
        readings(spark, folder),
        table(spark, folder, "daily_temp_rollups"),
        table(spark, folder, "monthly_temp_rollups"),
        table(spark, folder, "annual_precip_rollups"),
    )


def _stale_sql(grain: str, stored: str, computed_sql: str, keys: list[str], fields: list[str]) -> str:
    on = " and ".join(f"s.{k} = c.{k}" for k in keys)
    month = "s.month" if "month" in keys else "null::integer"
    day = "s.day" if "day" in keys else "null::integer"
    parts = []
    for f in fields:
        parts.append(
            f"""select '{grain}' as grain, s.wsid, s.year, {month} as month, {day} as day, '{f}' as field,
  s.{f} as stored, c.{f} as computed
from {stored} s left join ({computed_sql}) c on {on}
where c.wsid is null or (s.{f} is null) <> (c.{f} is null)
  or abs(s.{f} - c.{f}) > 1e-6 * greatest(abs(s.{f}), abs(c.{f}))"""
        )
    return "\nunion all\n".join(parts)


STALE_ROLLUP_AUDIT_SQL = "\nunion all\n".join(
    [
        _stale_sql("daily", "daily_temp_rollups", DAILY_TEMPERATURE_SQL, DAY_KEY, TEMPERATURE_FIELDS),
        _stale_sql("monthly", "monthly_temp_rollups", MONTHLY_TEMPERATURE_SQL, MONTH_KEY, ["high", "low"]),
        _stale_sql("annual", "annual_precip_rollups", ANNUAL_PRECIPITATION_SQL, YEAR_KEY, ["precipitation"]),
    ]
)


def rollup_refresh_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rollups whose period received admitted feed messages since they were stored."""
    return rollups.refresh_candidates(
        feed.admitted(table(spark, folder, "feed_messages")),
        table(spark, folder, "daily_temp_rollups"),
        table(spark, folder, "monthly_temp_rollups"),
        table(spark, folder, "annual_precip_rollups"),
    )


ROLLUP_REFRESH_CANDIDATES_SQL = f"""
with f as ({DECODE_FEED_MESSAGES_SQL})
select 'daily' as grain, s.wsid, s.year, s.month, s.day, count(*) as messages, max(f."timestamp") as latest
from (select distinct wsid, year, month, day from daily_temp_rollups) s
join f on s.wsid = f.wsid and s.year = f.year and s.month = f.month and s.day = f.day group by all
union all
select 'monthly', s.wsid, s.year, s.month, null::integer, count(*), max(f."timestamp")
from (select distinct wsid, year, month from monthly_temp_rollups) s
join f on s.wsid = f.wsid and s.year = f.year and s.month = f.month group by all
union all
select 'annual', s.wsid, s.year, null::integer, null::integer, count(*), max(f."timestamp")
from (select distinct wsid, year from annual_precip_rollups) s
join f on s.wsid = f.wsid and s.year = f.year group by all
"""


def refresh_rollups_after_ingest(spark: SparkSession, folder: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Stored daily rollups after merging the feed, touched closed days recomputed."""
    r = readings(spark, folder)
    messages = table(spark, folder, "feed_messages")
    merged = merged_readings(r, messages)
    touched = feed.admitted(messages).select(*DAY_KEY)
    return rollups.refresh_daily(merged, touched, table(spark, folder, "daily_temp_rollups"), moment(r, as_of))


REFRESH_ROLLUPS_AFTER_INGEST_SQL = f"""
with t as (select {DATA_END_SQL} as ts),
m as ({UPSERT_FEED_INTO_READINGS_SQL}),
k as (select distinct s.wsid, s.year, s.month, s.day from daily_temp_rollups s, t
      where exists (select 1 from ({DECODE_FEED_MESSAGES_SQL}) f where f.wsid = s.wsid and f.year = s.year
                    and f.month = s.month and f.day = s.day)
        and (s.year < year(t.ts) or (s.year = year(t.ts) and s.month < month(t.ts)))),
c as (select m.wsid, m.year, m.month, m.day, max(temperature) as high, min(temperature) as low,
        avg(temperature) as mean, var_pop(temperature) as variance, stddev_pop(temperature) as stdev
      from m join k on m.wsid = k.wsid and m.year = k.year and m.month = k.month and m.day = k.day
      where temperature is not null group by all)
select * from c
union all
select s.* from daily_temp_rollups s
where not exists (select 1 from c where s.wsid = c.wsid and s.year = c.year and s.month = c.month and s.day = c.day)
"""



def store_closed_rollups(
    spark: SparkSession, readings_df: DataFrame, location: str, as_of: dt.datetime | str
) -> None:
    """Upsert daily and monthly temperature of closed months and annual precipitation of
    closed years into the rollup tables under ``location``, for all stations in one job
    per table. Open periods are never written and stored rows are never deleted, so a
    rerun leaves the tables unchanged."""
    daily = temp.daily_temperature(readings_df).where(month_is_closed(as_of))
    monthly = temp.monthly_temperature(readings_df).where(month_is_closed(as_of))
    annual = precip.precipitation_totals(readings_df, "year").where(year_is_closed(as_of))
    tables.upsert(spark, daily, f"{location}/daily_temp_rollups", DAY_KEY, partition_by=["year", "month"])
    tables.upsert(spark, monthly, f"{location}/monthly_temp_rollups", MONTH_KEY, partition_by=["year"])
    tables.upsert(spark, annual, f"{location}/annual_precip_rollups", YEAR_KEY, partition_by=["year"])


def answer_and_store(spark: SparkSession, requests: DataFrame, readings_df: DataFrame, location: str) -> DataFrame:
    """Answer rollup requests from the stored tables under ``location``, and store what they had computed.

    Rollups that are already stored never change. Returns what ``requested_rollups`` does.
    """
    places = {
        "daily": (f"{location}/daily_temp_rollups", DAY_KEY, TEMPERATURE_FIELDS, ["year", "month"]),
        "monthly": (f"{location}/monthly_temp_rollups", MONTH_KEY, ["high", "low"], ["year"]),
        "annual": (f"{location}/annual_precip_rollups", YEAR_KEY, ["precipitation"], ["year"]),
    }
    stored = [spark.read.parquet(path) for path, *_ in places.values()]
    answers = scratch_path(spark, "answers")
    rollups.requested_rollups(requests, readings_df, *stored).write.parquet(answers)
    answered = spark.read.parquet(answers)
    new = answered.where("written").select("*", "period.*")
    for grain, (path, key, values, parts) in places.items():
        tables.upsert(spark, new.where(F.col("grain") == grain).select(*key, *values), path, key, partition_by=parts)
    return answered


def copy_rollups(spark: SparkSession, folder: str, location: str) -> None:
    """Copy the stored rollup tables of a folder, partitioned as ``upsert`` keeps them."""
    for name in ("daily_temp_rollups", "monthly_temp_rollups", "annual_precip_rollups"):
        parts = ["year", "month"] if name == "daily_temp_rollups" else ["year"]
        table(spark, folder, name).write.partitionBy(*parts).parquet(f"{location}/{name}")


def store_requested_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the logged rollup requests over copies of a folder's rollup tables, storing what was computed."""
    root = scratch_path(spark, "requested")
    copy_rollups(spark, folder, root)
    answered = answer_and_store(spark, table(spark, folder, "query_requests"), readings(spark, folder), root)
    return answered.select("request_id", "kind", "source", "written")


STORE_REQUESTED_ROLLUPS_SQL = f"""
with k as (
  select request_id, received_at, kind, wsid, year,
    case when kind <> 'annual_precipitation' then month end as month, case when kind = 'daily_temperature' then day end as day,
    wsid is not null and year is not null and (kind = 'annual_precipitation' or month is not null)
      and (kind <> 'daily_temperature' or day is not null) as complete,
    year < year(received_at) or (kind <> 'annual_precipitation' and year = year(received_at) and month < month(received_at)) as over
  from query_requests where kind in ('daily_temperature', 'monthly_temperature', 'annual_precipitation')),
s as (select 'daily_temperature' as kind, wsid, year, month, day from daily_temp_rollups
      union select 'monthly_temperature', wsid, year, month, null from monthly_temp_rollups
      union select 'annual_precipitation', wsid, year, null, null from annual_precip_rollups),
c as (select 'daily_temperature' as kind, wsid, year, month, day from ({DAILY_TEMPERATURE_SQL})
      union select 'monthly_temperature', wsid, year, month, null from ({MONTHLY_TEMPERATURE_SQL})
      union select 'annual_precipitation', wsid, year, null, null from ({ANNUAL_PRECIPITATION_SQL})),
j as (select k.*, complete and s.kind is not null as was_stored, complete and c.kind is not null as computable
      from k left join s on k.kind = s.kind and k.wsid = s.wsid and k.year = s.year
          and k.month is not distinct from s.month and k.day is not distinct from s.day
      left join c on k.kind = c.kind and k.wsid = c.wsid and k.year = c.year
          and k.month is not distinct from c.month and k.day is not distinct from c.day),
w as (select request_id from (select *, row_number() over (partition by kind, wsid, year, month, day order by received_at, request_id) as n
      from j where over and computable and not was_stored) where n = 1)
select request_id, kind,
  case when was_stored or exists (select 1 from j e join w using (request_id) where e.kind = j.kind and e.wsid = j.wsid and e.year = j.year
         and e.month is not distinct from j.month and e.day is not distinct from j.day
         and (e.received_at, e.request_id) < (j.received_at, j.request_id)) then 'stored'
    when computable then 'computed' else 'none' end as source,
  exists (select 1 from w where w.request_id = j.request_id) as written
from j
"""

"""Data-quality jobs over the stored deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import quality
from stratus.plans.catalog import CURRENT_READINGS_SQL, REAL_HOUR_SQL, TENTHS_SQL, readings, table
from stratus.plans.ingest import LOAD_ARCHIVE_READINGS_SQL
from stratus.schemas import READING_KEY
from stratus.session import remove_own_folder, scratch_path
from stratus.sources.archive import archive_readings

GAP_HOURS = 6


def data_completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-day: hours reported, hours missing and deliveries received."""
    return quality.completeness(readings(spark, folder))


DATA_COMPLETENESS_REPORT_SQL = """
select wsid, year, month, day,
  cast(count(distinct case when hour between 0 and 23 then hour end) as integer) as hours_reported,
  cast(24 - count(distinct case when hour between 0 and 23 then hour end) as integer) as missing_hours,
  count(*) as deliveries
from hourly_readings group by wsid, year, month, day
"""


def missing_hour_gaps(spark: SparkSession, folder: str, g: int = GAP_HOURS) -> DataFrame:
    """Gaps of at least ``g`` hours in each station's hourly series."""
    return quality.missing_hour_gaps(readings(spark, folder), g)


MISSING_HOUR_GAPS_SQL = f"""
with h as (select distinct wsid, make_timestamp(year, month, day, hour, 0, 0) as ts
           from hourly_readings where {REAL_HOUR_SQL}),
n as (select wsid, ts, lead(ts) over (partition by wsid order by ts) as nxt from h)
select wsid, ts + interval 1 hour as gap_start, nxt - interval 1 hour as gap_end,
  cast(epoch(nxt - ts) / 3600 - 1 as integer) as missing_hours
from n where nxt is not null and epoch(nxt - ts) / 3600 - 1 >= {GAP_HOURS}
"""


def invalid_reading_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored deliveries whose date parts do not form a real calendar hour."""
    return quality.invalid_dates(readings(spark, folder))


INVALID_READING_DATES_SQL = f"""
select seq, wsid, year, month, day, hour from hourly_readings where not {REAL_HOUR_SQL.replace("year between 1 and 9999 and ", "")}
"""


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-day: deliveries, hours, repeated rows, redelivered and corrected hours."""
    return quality.delivery_audit(readings(spark, folder))


DELIVERY_AUDIT_SQL = """
with h as (
  select wsid, year, month, day, hour, count(*) as n_rows, count(distinct seq) as seqs,
    count(distinct (temperature, dewpoint, pressure, wind_direction, wind_speed, sky_condition,
                    sky_condition_text, one_hour_precip, six_hour_precip)) as versions
  from hourly_readings group by wsid, year, month, day, hour)
select wsid, year, month, day, sum(n_rows)::bigint as deliveries, count(*) as keys,
  sum(n_rows - seqs)::bigint as repeated_rows, count(*) filter (where seqs >= 2) as redelivered_keys,
  count(*) filter (where versions >= 2) as corrected_keys
from h group by wsid, year, month, day
"""


def precipitation_double_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days where counting every delivery gives a different total than the latest."""
    return quality.precipitation_double_count(readings(spark, folder))


PRECIPITATION_DOUBLE_COUNT_AUDIT_SQL = f"""
with a as (select wsid, year, month, day, sum({TENTHS_SQL})::bigint as t
           from hourly_readings group by all),
c as (select wsid, year, month, day, sum({TENTHS_SQL})::bigint as t from (
        select * from (select *, row_number() over (partition by wsid, year, month, day, hour
                                                    order by seq desc) as rk from hourly_readings)
        where rk = 1) group by all)
select a.wsid, a.year, a.month, a.day, a.t as all_deliveries_tenths, c.t as current_tenths,
  coalesce(a.t, 0) - coalesce(c.t, 0) as excess_tenths
from a join c on a.wsid = c.wsid and a.year = c.year and a.month = c.month and a.day = c.day
where coalesce(a.t, 0) <> coalesce(c.t, 0)
"""


def approx_reporting_stations_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct stations delivering on each day (HyperLogLog++).

    The sketch is built per task and merged, so a day's stations are never gathered
    in one place; a 1% relative standard deviation keeps every day well within 5%.
    """
    r = readings(spark, folder)
    return r.groupBy("year", "month", "day").agg(
        F.approx_count_distinct("wsid", rsd=0.01).cast("double").alias("stations_estimate")
    )


def quality_control_readings(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Every impossible value among the current readings: the reading's key and the fault.

    Splits the current readings into two tables under ``location``, a new folder (by default
    one under the checkpoint root): ``clean_readings``, and ``quarantined_readings`` with the
    ``faults`` of each.
    """
    location = (location or scratch_path(spark, "quality-control")).rstrip("/")
    staged = scratch_path(spark, "checked-readings")
    quality.with_faults(
        readings(spark, folder), table(spark, folder, "weather_stations"), table(spark, folder, "sky_codes")
    ).write.parquet(staged)
    checked, clean = spark.read.parquet(staged), F.size("faults") == 0
    checked.where(clean).drop("faults").write.parquet(f"{location}/clean_readings")
    checked.where(~clean).write.parquet(f"{location}/quarantined_readings")
    remove_own_folder(spark, staged)
    quarantined = spark.read.parquet(f"{location}/quarantined_readings")
    return quarantined.select(*READING_KEY, F.explode("faults").alias("fault"))


QUALITY_CONTROL_READINGS_SQL = f"""
with r as ({CURRENT_READINGS_SQL}), k as (select wsid, year, month, day, hour, unnest([
    case when not {REAL_HOUR_SQL} then 'date' end,
    case when temperature < -273.15 or dewpoint < -273.15 then 'temperature' end,
    case when dewpoint > temperature and dewpoint >= -273.15 and temperature >= -273.15 then 'dewpoint' end,
    case when wind_direction < 0 or wind_direction > 359 or wind_speed < 0 then 'wind' end,
    case when sky_condition is not null and sky_condition not in (select code from sky_codes) then 'sky' end,
    case when one_hour_precip < 0 or six_hour_precip < 0 then 'precipitation' end,
    case when wsid not in (select id from weather_stations) then 'station' end]) as fault from r)
select * from k where fault is not null
"""


def reconcile_archive_with_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month: archived hours that the hourly table lacks, holds, or holds with other values."""
    return quality.archive_agreement(archive_readings(table(spark, folder, "archive_lines")), readings(spark, folder))


_SAME_VALUES_SQL = " and ".join(f"a.{name} = c.{name}" for name in quality.ARCHIVED_VALUES)

RECONCILE_ARCHIVE_WITH_READINGS_SQL = f"""
select a.wsid, a.year, a.month, count(*) as archived, count(*) filter (where c.wsid is null) as missing,
  count(*) filter (where c.wsid is not null and coalesce({_SAME_VALUES_SQL}, false)) as equal,
  count(*) filter (where c.wsid is not null and not coalesce({_SAME_VALUES_SQL}, false)) as different
from ({LOAD_ARCHIVE_READINGS_SQL}) a left join ({CURRENT_READINGS_SQL}) c
  on a.wsid = c.wsid and a.year = c.year and a.month = c.month and a.day = c.day and a.hour = c.hour
group by a.wsid, a.year, a.month
"""

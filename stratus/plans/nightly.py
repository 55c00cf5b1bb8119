"""The nightly run: merge the feed, then refresh every rollup that it touched, all at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import utc_date
from stratus.operators import precipitation as precip
from stratus.operators import temperature as temp
from stratus.operators.calendar import month_is_closed, year_is_closed
from stratus.operators.rollups import restrict
from stratus.plans.catalog import TENTHS_SQL, table
from stratus.plans.ingest import DECODE_FEED_MESSAGES_SQL, UPSERT_FEED_INTO_READINGS_SQL, stored_arrival
from stratus.schemas import DAY_KEY, MONTH_KEY, READING_COLUMNS, READING_KEY, YEAR_KEY
from stratus.session import scratch_path
from stratus.sources import feed
from stratus.sources.releases import Release

MONTHS, YEARS = ["year", "month"], ["year"]
VALUES = ["high", "low", "mean", "variance", "stdev", "precipitation"]

# Grain, stored table, its key and partitions, and how it follows from the stored readings, one per key.
GRAINS = (
    ("daily", "daily_temp_rollups", DAY_KEY, MONTHS, temp.daily_of_current),
    ("monthly", "monthly_temp_rollups", MONTH_KEY, YEARS, temp.monthly_of_current),
    ("annual", "annual_precip_rollups", YEAR_KEY, YEARS, precip.totals_of_current),
)


def first_release(spark: SparkSession, folder: str, root: str) -> None:
    """Take the hourly and rollup tables of a folder over into a new set of tables under ``root``."""
    release = Release(spark, root)
    readings = table(spark, folder, "hourly_readings").select(*READING_COLUMNS, stored_arrival().alias("arrival"))
    release.upsert("hourly_readings", readings, READING_KEY, ["arrival"], MONTHS, in_files=True)
    for _, name, key, parts, _ in GRAINS:
        release.upsert(name, table(spark, folder, name), key, partition_by=parts, in_files=True)
    release.commit()


def run_nightly(spark: SparkSession, root: str, messages: DataFrame) -> DataFrame:
    """Merge feed messages into the tables under ``root`` and refresh the rollups of closed periods they touched.

    A period is closed if it ended before the month (or year) of the newest message. All
    tables change together at the end, so a run that stops half-way changes nothing, and a
    rerun stores the same values again. Rejected messages are kept with their reason.
    Returns the stored rollups: ``grain``, key, whether one was ``replaced``, and values.
    """
    scratch = scratch_path(spark, "nightly")
    feed.decode(messages).write.parquet(f"{scratch}/decoded")
    decoded = spark.read.parquet(f"{scratch}/decoded")
    newest = decoded.agg(F.date_format(F.max(utc_date("timestamp")), "yyyy-MM-dd")).first()[0]
    moment = dt.datetime.fromisoformat(newest or "0001-01-01")

    release = Release(spark, root)
    rejected = decoded.where("reason is not null").select(
        "topic", "partition", "offset", "timestamp", "value", "reason", utc_date("timestamp").alias("arrival_date")
    )
    release.upsert("feed_rejects", rejected, ["topic", "partition", "offset"], partition_by=["arrival_date"], in_files=True)
    good = decoded.where("reason is null").select(*READING_COLUMNS, feed.feed_arrival().alias("arrival"))
    release.upsert("hourly_readings", good, READING_KEY, ["arrival"], MONTHS, in_files=True)

    readings = release.read("hourly_readings")
    done = []
    for grain, name, key, parts, rollup in GRAINS:
        closed = year_is_closed(moment) if grain == "annual" else month_is_closed(moment)
        touched = good.select(*key).where(closed).distinct()
        if readings is None:
            continue
        fresh = rollup(restrict(readings.where(closed), touched, key))
        fresh.write.parquet(f"{scratch}/{grain}")
        fresh = spark.read.parquet(f"{scratch}/{grain}")
        stored = release.read(name)
        known = (fresh.limit(0) if stored is None else stored).select(*key, F.lit(True).alias("replaced"))
        rows = fresh.join(known, key, "left").select(
            F.lit(grain).alias("grain"),
            *[(F.col(c) if c in key else F.lit(None).cast("int")).alias(c) for c in DAY_KEY],
            F.coalesce("replaced", F.lit(False)).alias("replaced"),
            *[(F.col(c) if c in fresh.columns else F.lit(None).cast("double")).alias(c) for c in VALUES],
        )
        rows.write.mode("append").parquet(f"{scratch}/report")
        release.upsert(name, fresh, key, partition_by=parts, in_files=True)
    release.commit()
    release.name_tables("nightly_")
    return spark.read.parquet(f"{scratch}/report")


def nightly_rollup_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the night's work over copies of a folder's tables, with its feed as the day's messages."""
    root = scratch_path(spark, "weather-releases")
    first_release(spark, folder, root)
    return run_nightly(spark, root, table(spark, folder, "feed_messages"))


NIGHTLY_ROLLUP_RUN_SQL = f"""
with m as ({UPSERT_FEED_INTO_READINGS_SQL}),
f as (select distinct wsid, year, month, day from ({DECODE_FEED_MESSAGES_SQL})),
t as (select max("timestamp") as ts from feed_messages),
d as (select f.* from f, t where f.year < year(ts) or (f.year = year(ts) and f.month < month(ts))),
y as (select distinct wsid, year from f, t where f.year < year(ts))
select 'daily' as grain, wsid, year, month, day,
  exists (select 1 from daily_temp_rollups s where s.wsid = m.wsid and s.year = m.year and s.month = m.month and s.day = m.day) as replaced,
  max(temperature) as high, min(temperature) as low, avg(temperature) as mean,
  var_pop(temperature) as variance, stddev_pop(temperature) as stdev, null::double as precipitation
from m semi join d using (wsid, year, month, day) where temperature is not null group by all
union all
select 'monthly', wsid, year, month, null,
  exists (select 1 from monthly_temp_rollups s where s.wsid = m.wsid and s.year = m.year and s.month = m.month),
  max(temperature), min(temperature), null, null, null, null
from m semi join d using (wsid, year, month) where temperature is not null group by all
union all
select 'annual', wsid, year, null, null,
  exists (select 1 from annual_precip_rollups s where s.wsid = m.wsid and s.year = m.year),
  null, null, null, null, null, sum({TENTHS_SQL}) / 10.0
from m semi join y using (wsid, year) where one_hour_precip is not null group by all
"""

"""Jobs that keep the stored tables in order: repairs, compaction and statistics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import utc_date
from stratus.operators.rollups import restrict
from stratus.operators.statistics import combined, daily_statistics, with_variance
from stratus.operators.versions import VALUES, replaced_versions, with_versions
from stratus.plans.catalog import table
from stratus.plans.ingest import UPSERT_FEED_INTO_READINGS_SQL, stored_arrival
from stratus.schemas import DAY_KEY, MONTH_KEY, READING_COLUMNS, READING_KEY, YEAR_KEY
from stratus.session import scratch_path
from stratus.sources import feed, tables
from stratus.sources.releases import Release
from stratus.sources.repair import repair

MONTHS = ("year", "month")

# --- rejected messages ---------------------------------------------------------------


def merge_repaired(
    spark: SparkSession, messages: DataFrame, table_path: str, quarantine_path: str, partition_by: tuple[str, ...] = MONTHS
) -> DataFrame:
    """Merge what can be recovered of the rejected messages into the hourly table.

    A recovered reading keeps its message's place in the order of arrival, so it never
    replaces a later delivery of its hour. What cannot be repaired goes to the quarantine
    as it was sent, with its reason. Running it again changes neither table.
    Returns the recovered messages with their readings.
    """
    staged = f"{scratch_path(spark, 'repair')}/messages"
    repair(messages).write.parquet(staged)
    repaired = spark.read.parquet(staged)
    good = repaired.where("reason is null")
    readings = good.select(*READING_COLUMNS, feed.feed_arrival().alias("arrival"))
    tables.upsert(spark, readings, table_path, READING_KEY, ["arrival"], partition_by, in_files=True)
    place = ["topic", "partition", "offset"]
    bad = repaired.where("reason is not null").select(
        *place, "timestamp", F.col("sent").alias("value"), F.col("fault").alias("reason"), utc_date("timestamp").alias("arrival_date")
    )
    tables.upsert(spark, bad, quarantine_path, place, partition_by=["arrival_date"], in_files=True)
    return good.select(*place, "timestamp", *READING_COLUMNS)


def repair_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Recover a folder's rejected messages into its hourly table, which already has the admitted ones."""
    root, messages = scratch_path(spark, "repaired-readings"), table(spark, folder, "feed_messages")
    feed.admitted(messages).write.parquet(f"{root}/admitted")
    live = spark.read.parquet(f"{root}/admitted").select(*READING_COLUMNS, feed.feed_arrival().alias("arrival"))
    stored = table(spark, folder, "hourly_readings").select(*READING_COLUMNS, stored_arrival().alias("arrival"))
    tables.upsert(spark, stored.unionByName(live), f"{root}/hourly", READING_KEY, ["arrival"], MONTHS, in_files=True)
    return merge_repaired(spark, messages, f"{root}/hourly", f"{root}/rejects")


# --- compaction ----------------------------------------------------------------------


def compact(spark: SparkSession, deliveries: DataFrame, name: str, root: str, buckets: int | None = None) -> None:
    """Merge deliveries into the compact hourly table ``name``, and replaced versions into its history.

    The table has one row per reading, its latest delivery, and ``since``, the ``seq`` from
    which its values hold. It is bucketed by station and sorted newest first, so jobs that go
    through each station's readings neither shuffle nor regroup them. Every run writes a new
    table below ``root`` and then moves the name, a view, to it: readers never see half of
    one. The history lies at ``{root}/history``. Running it again changes nothing.
    """
    if spark.catalog.tableExists(name):
        columns = [*READING_COLUMNS, "seq", "since"]
        deliveries = spark.table(name).select(*columns).unionByName(deliveries.withColumn("since", F.col("seq")).select(*columns))
    staged = f"{scratch_path(spark, 'compact')}/versions"
    with_versions(deliveries).write.parquet(staged)
    versions = spark.read.parquet(staged)
    tables.upsert(spark, replaced_versions(versions), f"{root}/history", ["seq"], in_files=True)
    # Bucketed files are sorted upwards only, so the hour counts backwards.
    hours_down = F.expr("-(((year * 100L + month) * 100 + day) * 100 + hour)")
    latest = versions.where("latest").select(*READING_COLUMNS, "seq", "since", hours_down.alias("newest_first"))
    buckets, version = buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), uuid.uuid4().hex
    out = latest.repartition(buckets, "wsid").write.format("parquet").option("path", f"{root}/readings-{version}")
    out.bucketBy(buckets, "wsid").sortBy("wsid", "newest_first").saveAsTable(f"{name}_{version}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {name}_{version}")


def compact_hourly_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a folder's hourly readings, and return the history of replaced versions."""
    root = scratch_path(spark, "compact-readings")
    compact(spark, table(spark, folder, "hourly_readings"), f"compact_readings_{uuid.uuid4().hex}", root)
    return spark.read.parquet(f"{root}/history")


COMPACT_HOURLY_TABLE_SQL = f"""
with d as (
  select distinct * from hourly_readings),
s as (
  select *, lag(row({", ".join(VALUES)})) over w is distinct from row({", ".join(VALUES)}) as starts
  from d window w as (partition by wsid, year, month, day, hour order by seq)),
v as (
  select * exclude (starts), lead(seq) over (partition by wsid, year, month, day, hour order by seq) as replaced_by
  from s where starts)
select {", ".join(READING_COLUMNS)}, seq, replaced_by from v where replaced_by is not null
"""

# --- temperature statistics ----------------------------------------------------------


def refresh_statistics(spark: SparkSession, root: str, messages: DataFrame) -> DataFrame:
    """Merge feed messages into the hourly table under ``root`` and refresh the days they touched.

    Both tables change together. Months and years are derived from the stored days. Returns
    all statistics: ``grain`` (daily, monthly or annual), key, ``readings`` and values.
    """
    staged = f"{scratch_path(spark, 'statistics')}/messages"
    feed.admitted(messages).write.parquet(staged)
    good = spark.read.parquet(staged)
    release = Release(spark, root)
    readings = good.select(*READING_COLUMNS, feed.feed_arrival().alias("arrival"))
    release.upsert("hourly_readings", readings, READING_KEY, ["arrival"], MONTHS, in_files=True)
    touched, stored = good, release.read("hourly_readings")
    if stored is not None:
        touched = restrict(stored.where(tables.touched_filter(good, MONTHS)), good, DAY_KEY)
    release.upsert("daily_statistics", daily_statistics(touched), DAY_KEY, partition_by=MONTHS)
    release.commit()
    days = release.read("daily_statistics")
    days = daily_statistics(good) if days is None else days
    months = combined(days, MONTH_KEY)
    grains = (("daily", DAY_KEY, days), ("monthly", MONTH_KEY, months), ("annual", YEAR_KEY, combined(months, YEAR_KEY)))
    parts = [
        with_variance(rows).select(
            F.lit(grain).alias("grain"),
            *[(F.col(c) if c in key else F.lit(None).cast("int")).alias(c) for c in DAY_KEY],
            *["readings", "high", "low", "mean", "variance", "stdev"],
        )
        for grain, key, rows in grains
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def refresh_temperature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily statistics of a folder's readings, then refresh them with its feed."""
    root = scratch_path(spark, "temperature-statistics")
    release = Release(spark, root)
    readings = table(spark, folder, "hourly_readings").select(*READING_COLUMNS, stored_arrival().alias("arrival"))
    release.upsert("hourly_readings", readings, READING_KEY, ["arrival"], MONTHS, in_files=True)
    if (stored := release.read("hourly_readings")) is not None:
        release.upsert("daily_statistics", daily_statistics(stored), DAY_KEY, partition_by=MONTHS)
    release.commit()
    return refresh_statistics(spark, root, table(spark, folder, "feed_messages"))


REFRESH_TEMPERATURE_STATISTICS_SQL = f"""
select case when grouping(day) = 0 then 'daily' when grouping(month) = 0 then 'monthly' else 'annual' end as grain,
  wsid, year, month, day, count(*) as readings, max(temperature) as high, min(temperature) as low,
  avg(temperature) as mean, var_pop(temperature) as variance, stddev_pop(temperature) as stdev
from ({UPSERT_FEED_INTO_READINGS_SQL}) where temperature is not null
group by grouping sets ((wsid, year, month, day), (wsid, year, month), (wsid, year))
"""

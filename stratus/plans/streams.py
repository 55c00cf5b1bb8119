"""Streaming jobs run to completion over a folder's feed table.

Each job streams ``feed_messages`` of the folder through its streaming query with an
available-now trigger (every message, in as many micro-batches as the source
yields), writes to a fresh folder under the checkpoint root, and returns the
resulting table. In service the same queries run on the Kafka topics with a
processing-time trigger.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from stratus.operators.partitioning import together
from stratus.plans.catalog import REAL_HOUR_SQL, TENTHS_SQL, table
from stratus.plans.ingest import ARCHIVE_ACCEPTED_SQL, DECODE_FEED_MESSAGES_SQL, FEED_ADMISSION_SQL
from stratus.schemas import (
    ARCHIVE_LINE_SCHEMA,
    DAILY_PRECIPITATION_SCHEMA,
    DAILY_TEMPERATURE_SCHEMA,
    DAY_KEY,
    READING_COLUMNS,
    READING_KEY,
    READING_SCHEMA,
)
from stratus.session import scratch_path
from stratus.sources import archive, feed, sinks, tables
from stratus.streaming import archive_jobs, feed_jobs, outages

AVAILABLE_NOW = {"availableNow": True}

# A folder's feed spans few messages a day, so its tables are kept by month.
MONTHS = ("year", "month")


def _only(spark: SparkSession, folder: str, name: str) -> str:
    """A pattern for a stream to read one table of a folder by; a missing table raises."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    spark.read.parquet(path)
    # A file stream takes a folder or a pattern; this pattern matches the one name only.
    return f"{path[:-1]}[{path[-1]}]"


def feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's feed table as a file stream (each file is one or more micro-batches).

    A file is read by one task, so the messages are spread round-robin before the
    JSON decoding; a Kafka source gets the same effect from its ``minPartitions``
    option. The table may be one file or a folder of part files; a missing table raises.
    """
    stream = feed.read_feed_stream(spark, "parquet", path=_only(spark, folder, "feed_messages"))
    return stream.repartition(spark.sparkContext.defaultParallelism)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def stream_ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly table built by the ingest stream: latest admitted delivery per key."""
    root = scratch_path(spark, "stream-ingest")
    q = feed_jobs.ingest_stream(
        feed_stream(spark, folder), f"{root}/hourly", f"{root}/checkpoint", f"{root}/rejects", AVAILABLE_NOW, MONTHS
    )
    q.awaitTermination()
    return _read(spark, f"{root}/hourly", READING_SCHEMA)


_FEED_CTE = f"with f as ({DECODE_FEED_MESSAGES_SQL})"

STREAM_INGEST_READINGS_SQL = f"""{_FEED_CTE}
select {", ".join(READING_COLUMNS)} from (
  select *, row_number() over (partition by wsid, year, month, day, hour
                               order by "timestamp" desc, "partition" desc, "offset" desc) as rk from f)
where rk = 1
"""


def stream_daily_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Running daily precipitation from the feed, every admitted delivery counting."""
    root = scratch_path(spark, "stream-precip")
    q = feed_jobs.running_precipitation(
        feed_stream(spark, folder), f"{root}/daily", f"{root}/checkpoint", AVAILABLE_NOW, MONTHS
    )
    q.awaitTermination()
    return _read(spark, f"{root}/daily", DAILY_PRECIPITATION_SCHEMA)


STREAM_DAILY_PRECIPITATION_SQL = f"""{_FEED_CTE}
select wsid, year, month, day, sum({TENTHS_SQL})::bigint as precip_tenths, sum({TENTHS_SQL}) / 10.0 as precipitation
from f group by all
"""


def stream_current_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent admitted reading of every station, maintained from the feed."""
    root = scratch_path(spark, "stream-current")
    q = feed_jobs.current_conditions_stream(
        feed_stream(spark, folder), f"{root}/current", f"{root}/checkpoint", AVAILABLE_NOW
    )
    q.awaitTermination()
    return _read(spark, f"{root}/current", READING_SCHEMA)


STREAM_CURRENT_CONDITIONS_SQL = f"""{_FEED_CTE}
select {", ".join(READING_COLUMNS)} from (
  select *, row_number() over (partition by wsid order by year desc, month desc, day desc, hour desc,
                               "timestamp" desc, "partition" desc, "offset" desc) as rk from f)
where rk = 1
"""


def stream_daily_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperature statistics from the feed, corrections replacing their hour."""
    root = scratch_path(spark, "stream-daily-temp")
    q = feed_jobs.daily_temperature_stream(
        feed_stream(spark, folder), f"{root}/daily", f"{root}/readings", f"{root}/checkpoint", AVAILABLE_NOW, MONTHS
    )
    q.awaitTermination()
    return _read(spark, f"{root}/daily", DAILY_TEMPERATURE_SCHEMA)


STREAM_DAILY_TEMPERATURE_SQL = f"""
with r as ({STREAM_INGEST_READINGS_SQL})
select wsid, year, month, day, max(temperature) as high, min(temperature) as low, avg(temperature) as mean,
  var_pop(temperature) as variance, stddev_pop(temperature) as stdev
from r where temperature is not null group by all
"""

LATE_COUNTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c == "wsid" else T.IntegerType()) for c in ["wsid", "year", "month", "day"]]
    + [T.StructField("late_messages", T.LongType()), T.StructField("max_delay_hours", T.DoubleType())]
)


def stream_late_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-day, feed messages arriving more than a day after their reading hour."""
    root = scratch_path(spark, "stream-late")
    q = feed_jobs.late_message_stream(
        feed_stream(spark, folder), f"{root}/late", f"{root}/checkpoint", AVAILABLE_NOW, MONTHS
    )
    q.awaitTermination()
    return _read(spark, f"{root}/late", LATE_COUNTS_SCHEMA)


STREAM_LATE_MESSAGE_COUNTS_SQL = f"""{_FEED_CTE},
d as (select wsid, year, month, day,
        (epoch_us("timestamp") - epoch_us(make_timestamp(year, month, day, hour, 0, 0)::timestamptz)) / 3.6e9 as delay
      from f where {REAL_HOUR_SQL})
select wsid, year, month, day, count(*) as late_messages, max(delay) as max_delay_hours
from d where delay > 24 group by all
"""

HOURLY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("arrival_hour", T.TimestampType()),
        T.StructField("messages", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)


def stream_hourly_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed messages per topic partition and arrival hour, with the number rejected."""
    root = scratch_path(spark, "stream-hourly")
    q = feed_jobs.hourly_count_stream(feed_stream(spark, folder), f"{root}/counts", f"{root}/checkpoint", AVAILABLE_NOW)
    q.awaitTermination()
    return _read(spark, f"{root}/counts", HOURLY_COUNTS_SCHEMA)


STREAM_HOURLY_MESSAGE_COUNTS_SQL = f"""
select topic, "partition", date_trunc('hour', "timestamp") as arrival_hour, count(*) as messages,
  count(*) filter (where not admitted) as rejected
from ({FEED_ADMISSION_SQL}) group by all
"""

PREVIEW_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("timestamp", T.TimestampType()),
     T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    + READING_SCHEMA.fields
)


def stream_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten decoded readings of each micro-batch, as a watcher would see them."""
    root = scratch_path(spark, "stream-preview")
    q = feed_jobs.preview_table_stream(feed_stream(spark, folder), f"{root}/preview", f"{root}/checkpoint", 10, AVAILABLE_NOW)
    q.awaitTermination()
    return _read(spark, f"{root}/preview", PREVIEW_SCHEMA)


def _parsed_archive(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The archive lines of a folder, parsed once and persisted; rejected ones go to a table with their reason.

    Only rejected lines keep their text.
    """
    parsed = archive.parse_lines(archive.data_lines(table(spark, folder, "archive_lines")))
    rejected = F.col("reason").isNotNull()
    parsed = parsed.withColumn("line", F.when(rejected, F.col("line"))).persist(StorageLevel.DISK_ONLY)
    rejects = parsed.where(rejected).select("file_name", "line_no", "line", "reason")
    # Every task has rejects of many archive files. Brought together, those of one are written as one.
    tables.write_rejects(together(rejects, "file_name"), f"{root}/archive_rejects", ["file_name"])
    return parsed


def backfill_archive_and_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly table built end to end: the archive first, then the feed streamed on top."""
    root = scratch_path(spark, "backfill")
    parsed = _parsed_archive(spark, folder, root)
    accepted = parsed.where(F.col("reason").isNull()).select(
        *READING_COLUMNS, archive.archive_arrival(F.col("file_name"), F.col("line_no")).alias("arrival")
    )
    tables.upsert(spark, accepted, f"{root}/hourly", READING_KEY, ["arrival"], ["year", "month"], in_files=True)
    parsed.unpersist()
    q = feed_jobs.ingest_stream(
        feed_stream(spark, folder), f"{root}/hourly", f"{root}/checkpoint", f"{root}/feed_rejects", AVAILABLE_NOW, MONTHS
    )
    q.awaitTermination()
    return _read(spark, f"{root}/hourly", READING_SCHEMA)


BACKFILL_ARCHIVE_AND_FEED_SQL = f"""
with a as (select {", ".join(READING_COLUMNS)}, 0 as tier, file_name, line_no::bigint as pos,
             null::timestamptz as arrived, 0 as part from ({ARCHIVE_ACCEPTED_SQL})),
f as (select {", ".join(READING_COLUMNS)}, 1 as tier, null as file_name, "offset" as pos,
        "timestamp" as arrived, "partition" as part from ({DECODE_FEED_MESSAGES_SQL})),
u as (select * from a union all select * from f)
select {", ".join(READING_COLUMNS)} from (
  select *, row_number() over (partition by wsid, year, month, day, hour
                               order by tier desc, arrived desc nulls last, part desc, file_name desc nulls last,
                                        pos desc) as rk from u) where rk = 1
"""

DAY_TOTALS_SCHEMA = T.StructType(
    DAILY_PRECIPITATION_SCHEMA.fields[:4] + [T.StructField("messages", T.LongType())] + DAILY_PRECIPITATION_SCHEMA.fields[4:]
)


def archive_through_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The archive sent through a topic of its own, and what the consumer made of it day by day.

    Accepted lines are sent as messages, and failed sends logged. One stream reads the topic
    into the hourly table and the daily precipitation totals.
    """
    root = scratch_path(spark, "archive-feed")
    parsed = _parsed_archive(spark, folder, root)
    accepted = parsed.where(F.col("reason").isNull())
    messages = accepted.select(F.col("wsid").alias("key"), sinks.reading_message().alias("value"))
    sinks.send_each(messages, sinks.FileTopic(f"{root}/topic", "archive-readings"), f"{root}/failed_sends")
    parsed.unpersist()
    if tables.exists(spark, f"{root}/topic"):
        q = feed_jobs.ingest_with_totals_stream(
            feed.read_feed_stream(spark, "parquet", path=f"{root}/topic"),
            f"{root}/hourly", f"{root}/daily", f"{root}/checkpoint", f"{root}/feed_rejects", AVAILABLE_NOW, MONTHS,
        )
        q.awaitTermination()
    hours = _read(spark, f"{root}/hourly", READING_SCHEMA).groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("hours"))
    daily = _read(spark, f"{root}/daily", DAY_TOTALS_SCHEMA)
    return daily.join(hours, DAY_KEY).select(*DAY_KEY, "messages", "hours", "precip_tenths", "precipitation")


ARCHIVE_THROUGH_FEED_SQL = f"""
select wsid, year, month, day, count(*) as messages, count(distinct hour) as hours,
  sum({TENTHS_SQL})::bigint as precip_tenths, sum({TENTHS_SQL}) / 10.0 as precipitation
from ({ARCHIVE_ACCEPTED_SQL}) group by all
"""

SILENCES_SCHEMA = T.StructType(
    [
        T.StructField("wsid", T.StringType()),
        T.StructField(
            "silences",
            T.ArrayType(T.StructType([T.StructField("last_seen", T.TimestampType()), T.StructField("back_at", T.TimestampType())])),
        ),
    ]
)


def stream_station_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of more than 24 hours without a message from a station, from the outage watch."""
    root = scratch_path(spark, "stream-outages")
    # One batch over all messages: timers would keep a run "until all is done" going for ever.
    q = outages.outage_stream(feed_stream(spark, folder), f"{root}/silences", f"{root}/alerts", f"{root}/checkpoint", {"once": True})
    q.awaitTermination()
    gaps = _read(spark, f"{root}/silences", SILENCES_SCHEMA).select("wsid", F.inline("silences"))
    hours = (F.unix_micros("back_at") - F.unix_micros("last_seen")) / F.lit(3.6e9)
    return gaps.withColumn("silent_hours", hours)


STREAM_STATION_OUTAGES_SQL = f"""{_FEED_CTE}
select wsid, last_seen, back_at, (epoch_us(back_at) - epoch_us(last_seen)) / 3.6e9 as silent_hours
from (select wsid, "timestamp" as back_at, lag("timestamp") over (partition by wsid order by "timestamp") as last_seen from f)
where epoch_us(back_at) - epoch_us(last_seen) > 86400000000
"""


LOG_SCHEMA = "file_name string, lines long, accepted long, rejected long, hours long, kept long"


def stream_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder's archive lines as a stream, and return what every file brought."""
    root = scratch_path(spark, "archive-files")
    arriving = spark.readStream.schema(ARCHIVE_LINE_SCHEMA).parquet(_only(spark, folder, "archive_lines"))
    archive_jobs.archive_stream(arriving, root, f"{root}/checkpoint", lambda lines: lines, AVAILABLE_NOW).awaitTermination()
    if not tables.exists(spark, f"{root}/log"):
        return spark.createDataFrame([], LOG_SCHEMA)
    return archive_jobs.file_log(spark, root)


STREAM_ARCHIVE_FILES_SQL = f"""
with a as ({ARCHIVE_ACCEPTED_SQL}),
r as (select *, row_number() over (partition by wsid, year, month, day, hour order by file_name desc, line_no desc) as rk from a),
f as (select file_name, count(*) as accepted, count(distinct row(wsid, year, month, day, hour)) as hours,
        count(*) filter (where rk = 1) as kept from r group by all),
l as (select file_name, count(*) as lines from archive_lines where ends_with(file_name, '.csv.gz') group by all)
select file_name, lines, coalesce(accepted, 0) as accepted, lines - coalesce(accepted, 0) as rejected,
  coalesce(hours, 0) as hours, coalesce(kept, 0) as kept
from l left join f using (file_name)
"""

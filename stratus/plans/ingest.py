"""Ingest jobs: archive files and feed messages into readings, stations, tables, exports.

The registered jobs return their result as a DataFrame. The ``load_*``, ``merge_*``
and ``export_*`` functions below them do the same work and write it to tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import utc_date
from stratus.operators import temperature as temp
from stratus.operators.series import latest_per_key
from stratus.plans.catalog import table
from stratus.schemas import READING_COLUMNS, READING_KEY
from stratus.session import remove_own_folder, scratch_path
from stratus.sources import archive, feed, sinks, stations, tables


# --- archive -------------------------------------------------------------------------


def load_archive_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines parsed and filtered, the last accepted line per reading key winning."""
    return archive.archive_readings(table(spark, folder, "archive_lines"))


# Accepted archive lines as typed readings, before collapsing repeated keys.
ARCHIVE_ACCEPTED_SQL = """
with l as (
  select file_name, line_no, line,
    string_split(case when line_no = 1 and starts_with(c, chr(65279)) then substr(c, 2) else c end, ',') as f
  from (select *, case when ends_with(line, chr(13)) then left(line, length(line) - 1) else line end as c
        from archive_lines where ends_with(file_name, '.csv.gz'))),
t as (
  select file_name, line_no, line, len(f) >= 13
    and regexp_full_match(f[2], ' *[+-]?[0-9]+ *') and regexp_full_match(f[3], ' *[+-]?[0-9]+ *')
    and regexp_full_match(f[4], ' *[+-]?[0-9]+ *') and regexp_full_match(f[5], ' *[+-]?[0-9]+ *')
    and regexp_full_match(f[9], ' *[+-]?[0-9]+ *') and regexp_full_match(f[11], ' *[+-]?[0-9]+ *')
    and regexp_full_match(f[6], ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *')
    and regexp_full_match(f[7], ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *')
    and regexp_full_match(f[8], ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *')
    and regexp_full_match(f[10], ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *')
    and regexp_full_match(f[12], ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *')
    and regexp_full_match(f[13], ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *') as ok, f
  from l)
select file_name, line_no, f[1] as wsid,
  cast(trim(f[2]) as integer) as year, cast(trim(f[3]) as integer) as month,
  cast(trim(f[4]) as integer) as day, cast(trim(f[5]) as integer) as hour,
  cast(trim(f[6]) as double) as temperature, cast(trim(f[7]) as double) as dewpoint,
  cast(trim(f[8]) as double) as pressure, cast(trim(f[9]) as integer) as wind_direction,
  cast(trim(f[10]) as double) as wind_speed, cast(trim(f[11]) as integer) as sky_condition,
  '' as sky_condition_text, cast(trim(f[12]) as double) as one_hour_precip,
  cast(trim(f[13]) as double) as six_hour_precip
from t where ok
"""

LOAD_ARCHIVE_READINGS_SQL = f"""
select {", ".join(READING_COLUMNS)} from (
  select *, row_number() over (partition by wsid, year, month, day, hour
                               order by file_name desc, line_no desc) as rk
  from ({ARCHIVE_ACCEPTED_SQL})) where rk = 1
"""


def archive_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected line of the archive data files, with a reason."""
    return archive.archive_rejects(table(spark, folder, "archive_lines"))


def replay_archive_to_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted archive lines as station-keyed camelCase JSON messages, one per line."""
    acc = archive.accepted_lines(table(spark, folder, "archive_lines"))
    return acc.select("file_name", "line_no", F.col("wsid").alias("key"), sinks.reading_message().alias("value"))


def load_archive(
    spark: SparkSession,
    archive_folder: str,
    table_path: str,
    rejects_path: str,
    partition_by: tuple[str, ...] = ("year", "month"),
) -> None:
    """Load the ``.csv.gz`` files of one folder into the hourly table at ``table_path``.

    Rejected lines go to ``rejects_path`` with file, line number and reason (replacing
    earlier rejects of the same files); accepted readings are upserted on the reading
    key, later (file name, line) winning. A rerun over the same files changes nothing.
    """
    lines = archive.scan_archive(spark, archive_folder)
    parsed = archive.parse_lines(archive.data_lines(lines))
    staged = scratch_path(spark, "archive-parse")
    parsed.write.parquet(staged)
    parsed = spark.read.parquet(staged)
    tables.write_rejects(
        parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
        rejects_path,
        ["file_name"],
    )
    accepted = parsed.where(F.col("reason").isNull()).select(
        *READING_COLUMNS, archive.archive_arrival(F.col("file_name"), F.col("line_no")).alias("arrival")
    )
    tables.upsert(spark, accepted, table_path, READING_KEY, ["arrival"], partition_by)
    remove_own_folder(spark, staged)


# --- feed ----------------------------------------------------------------------------


def decode_feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted feed messages as typed readings, one row per message."""
    return feed.admitted(table(spark, folder, "feed_messages"))


def _json_checks() -> str:
    ints = ["year", "month", "day", "hour", "windDirection", "skyCondition"]
    strings = ["wsid", "skyConditionText"]
    nums = ["temperature", "dewpoint", "pressure", "windSpeed", "oneHourPrecip", "sixHourPrecip"]
    parts = []
    for n in ints:
        parts.append(
            f"json_type(value, '$.{n}') in ('BIGINT', 'UBIGINT') "
            f"and try_cast(json_extract_string(value, '$.{n}') as integer) is not null"
        )
    for n in strings:
        parts.append(f"json_type(value, '$.{n}') = 'VARCHAR'")
    for n in nums:
        parts.append(
            f"json_type(value, '$.{n}') in ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"and isfinite(try_cast(json_extract_string(value, '$.{n}') as double))"
        )
    return " and ".join(parts)


# Feed messages with the admission decision of the decoder.
FEED_ADMISSION_SQL = f"""
select *, case when value is null or trim(value) = '' then false
  when not json_valid(value) then false
  when json_type(value) <> 'OBJECT' then false
  else coalesce({_json_checks()}, false) end as admitted
from feed_messages
"""

DECODE_FEED_MESSAGES_SQL = f"""
select topic, "partition", "offset", "timestamp",
  json_extract_string(v, '$.wsid') as wsid,
  cast(json_extract_string(v, '$.year') as integer) as year,
  cast(json_extract_string(v, '$.month') as integer) as month,
  cast(json_extract_string(v, '$.day') as integer) as day,
  cast(json_extract_string(v, '$.hour') as integer) as hour,
  cast(json_extract_string(v, '$.temperature') as double) as temperature,
  cast(json_extract_string(v, '$.dewpoint') as double) as dewpoint,
  cast(json_extract_string(v, '$.pressure') as double) as pressure,
  cast(json_extract_string(v, '$.windDirection') as integer) as wind_direction,
  cast(json_extract_string(v, '$.windSpeed') as double) as wind_speed,
  cast(json_extract_string(v, '$.skyCondition') as integer) as sky_condition,
  json_extract_string(v, '$.skyConditionText') as sky_condition_text,
  cast(json_extract_string(v, '$.oneHourPrecip') as double) as one_hour_precip,
  cast(json_extract_string(v, '$.sixHourPrecip') as double) as six_hour_precip
from (select *, case when admitted then value end as v from ({FEED_ADMISSION_SQL})) where admitted
"""


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed messages that fail decoding, with the value as stored and a reason."""
    return feed.rejects(table(spark, folder, "feed_messages"))


def stored_arrival() -> Column:
    """Arrival order of a stored delivery in the hourly table: before all messages, by ``seq``."""
    return F.struct(
        F.lit(0).alias("tier"),
        F.lit(None).cast("timestamp").alias("at"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("int").alias("part"),
        F.col("seq").cast("long").alias("pos"),
    )


def merged_readings(readings: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored deliveries and admitted messages reduced to the latest delivery per key.

    Every admitted message arrives after every stored row; among stored rows the
    larger ``seq`` is later, among messages the greater (timestamp, partition, offset).
    """
    stored = readings.select(*READING_COLUMNS, stored_arrival().alias("arrival"))
    live = feed.admitted(messages).select(*READING_COLUMNS, feed.feed_arrival().alias("arrival"))
    return latest_per_key(stored.unionByName(live), READING_KEY, ["arrival"])


def upsert_feed_into_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly table after merging the admitted feed, newest delivery per key winning."""
    merged = merged_readings(table(spark, folder, "hourly_readings"), table(spark, folder, "feed_messages"))
    return merged.select(*READING_COLUMNS)


UPSERT_FEED_INTO_READINGS_SQL = f"""
with s as (select {", ".join(READING_COLUMNS)}, 0 as tier, null::timestamptz as arrived, 0 as part, seq as pos
           from hourly_readings),
f as (select {", ".join(READING_COLUMNS)}, 1 as tier, "timestamp" as arrived, "partition" as part, "offset" as pos
      from ({DECODE_FEED_MESSAGES_SQL})),
u as (select * from s union all select * from f)
select {", ".join(READING_COLUMNS)} from (
  select *, row_number() over (partition by wsid, year, month, day, hour
                               order by tier desc, arrived desc nulls last, part desc, pos desc) as rk
  from u) where rk = 1
"""


def merge_feed(
    spark: SparkSession,
    messages: DataFrame,
    table_path: str,
    rejects_path: str | None = None,
    partition_by: tuple[str, ...] = ("year", "month"),
) -> None:
    """Upsert the admitted messages into the hourly table; quarantine the rejects.

    Only the partitions the messages touch are rewritten, and merging the same
    messages again changes nothing (arrival order decides, not write order). For a
    large table pass day partitions, so late messages rewrite days, not months.
    """
    decoded = feed.decode(messages)
    staged = scratch_path(spark, "feed-decode")
    decoded.write.parquet(staged)
    decoded = spark.read.parquet(staged)
    if rejects_path:
        bad = decoded.where(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "timestamp", "value", "reason"
        )
        tables.upsert(
            spark,
            bad.withColumn("arrival_date", utc_date("timestamp")),
            rejects_path,
            ["topic", "partition", "offset"],
            partition_by=["arrival_date"],
        )
    good = decoded.where(F.col("reason").isNull()).select(*READING_COLUMNS, feed.feed_arrival().alias("arrival"))
    tables.upsert(spark, good, table_path, READING_KEY, ["arrival"], partition_by)
    remove_own_folder(spark, staged)


def publish_readings_as_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings without nulls as station-keyed camelCase JSON messages."""
    return sinks.readings_to_messages(table(spark, folder, "hourly_readings"))


# --- stations and tables -------------------------------------------------------------


def load_station_list(spark: SparkSession, folder: str) -> DataFrame:
    """The station table keyed on id, a later line for an id replacing an earlier one."""
    return stations.load_station_list(table(spark, folder, "weather_stations"))


LOAD_STATION_LIST_SQL = """
select id, name, country_code, state_code, call_sign, lat, long, elevation from (
  select *, row_number() over (partition by id order by line_no desc) as rk from weather_stations)
where rk = 1
"""


def create_weather_tables(
    spark: SparkSession, folder: str, location: str | None = None, database: str = "weather"
) -> DataFrame:
    """Create the weather tables (if missing) and fill the dimensions from ``folder``.

    Tables live under ``location``. Without one, a new folder under the checkpoint root and
    a database of its own are used.
    The station table and sky codes are loaded; existing data is never dropped.
    Returns the list of tables with their keys, partitioning and row counts.
    """
    if location is None:
        location = scratch_path(spark, "weather-tables")
        database = f"{database}_{location.rpartition('-')[2]}"
    created = tables.create_tables(spark, database, location)
    station_rows = stations.load_station_list(table(spark, folder, "weather_stations"))
    tables.upsert(spark, station_rows, f"{location}/weather_stations", ["id"])
    tables.upsert(spark, table(spark, folder, "sky_codes"), f"{location}/sky_codes", ["code"])
    spark.catalog.refreshTable(f"{database}.weather_stations")
    spark.catalog.refreshTable(f"{database}.sky_codes")
    counts = {
        "weather_stations": spark.table(f"{database}.weather_stations").count(),
        "sky_codes": spark.table(f"{database}.sky_codes").count(),
    }
    count_rows = spark.createDataFrame(list(counts.items()), "table string, rows bigint")
    return created.join(count_rows, "table", "left").select(
        "table", "key", "partitioned_by", F.coalesce("rows", F.lit(0).cast("long")).alias("rows")
    )


# --- exports -------------------------------------------------------------------------


def export_daily_temperature_json(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperature answers as JSON lines with the query service's field names."""
    return sinks.daily_temperature_json(temp.daily_temperature(table(spark, folder, "hourly_readings")))


def export_daily_temperature(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the daily temperature JSON lines to ``out_path``."""
    sinks.export_json(export_daily_temperature_json(spark, folder), out_path)



def feed_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of feed message delay per station-month."""
    from stratus.streaming.feed_jobs import delay_percentiles

    return delay_percentiles(feed.admitted(table(spark, folder, "feed_messages")))

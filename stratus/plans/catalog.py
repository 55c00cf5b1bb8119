"""Reading the weather tables of a folder, and SQL fragments shared by the checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stratus.operators.series import data_end

TABLES = (
    "hourly_readings",
    "feed_messages",
    "archive_lines",
    "weather_stations",
    "sky_codes",
    "query_requests",
    "daily_temp_rollups",
    "monthly_temp_rollups",
    "annual_precip_rollups",
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as Parquet at ``{folder}/{name}.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "hourly_readings")


def moment(readings_df: DataFrame, as_of: dt.datetime | str | None) -> dt.datetime | str:
    """``as_of`` itself, or the start of the latest real reading hour when it is None."""
    if as_of is not None:
        return as_of
    end = data_end(readings_df)
    return end if end is not None else dt.datetime.now(dt.timezone.utc)


# --- SQL fragments for the DuckDB checks -------------------------------------------

# The hourly table reduced to the latest delivery per reading key.
CURRENT_READINGS_SQL = """
select * exclude (rn) from (
  select *, row_number() over (
    partition by wsid, year, month, day, hour order by seq desc) as rn
  from hourly_readings) where rn = 1
"""

# Whether year, month and day form a real Gregorian date.
REAL_DATE_SQL = """(year between 1 and 9999 and month between 1 and 12 and day >= 1 and day <=
  case when month = 2 then case when (year % 4 = 0 and year % 100 <> 0) or year % 400 = 0
       then 29 else 28 end when month in (4, 6, 9, 11) then 30 else 31 end)"""

REAL_HOUR_SQL = f"({REAL_DATE_SQL} and hour between 0 and 23)"

# Whole tenths of a millimetre of one reading.
TENTHS_SQL = """(case when one_hour_precip is null then null when one_hour_precip < 0 then 0
  else cast(floor(one_hour_precip * 10.0) as bigint) end)"""

# Start of the latest real reading hour: the default moment of the time-dependent jobs.
DATA_END_SQL = f"""(select max(make_timestamp(year, month, day, hour, 0, 0))
  from hourly_readings where {REAL_HOUR_SQL})"""

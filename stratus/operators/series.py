"""Hourly series operators: deduplication, current conditions, newest-first and periods.

The stored hourly table receives redeliveries and corrections of the same reading key
(wsid, year, month, day, hour). The latest delivery, the one with the greatest arrival
order, is the current reading.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import hour_start, is_real_hour
from stratus.schemas import READING_COLUMNS, READING_KEY


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = ("seq",)
) -> DataFrame:
    """Keep, for each key, the row that is greatest in ``order`` (last write wins).

    Rows tied in ``order`` must be identical. The filter ``row_number() = 1`` lets the
    optimizer insert a map-side group limit before the shuffle, so a key delivered
    millions of times is reduced in each input task and never lands whole in one task.
    Unused columns are pruned through the window.
    """
    by = [F.col(c).desc() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*by)
    return df.withColumn("_latest", F.row_number().over(w)).where("_latest = 1").drop("_latest")


def latest_values(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = READING_KEY,
    order: str = "seq",
) -> DataFrame:
    """Key columns plus the latest delivery's value of each column in ``columns``.

    A hash aggregate with ``max_by`` (partial aggregation before the shuffle, no
    sort). Use it when only numeric values are needed; a null in the latest delivery
    stays null.
    """
    return df.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in columns])


def current_readings(readings: DataFrame) -> DataFrame:
    """The hourly table reduced to one row per reading key, the largest ``seq`` winning."""
    return latest_per_key(readings, READING_KEY, ["seq"])


def data_end(readings: DataFrame) -> dt.datetime | None:
    """Start of the latest real reading hour in the table (UTC), or None for no data.

    Jobs use it as the default moment ``as_of`` so that reports over a historical
    table are taken at the end of its data. It reads only the date columns, and the
    parts are taken from the row itself, so the Python process's time zone plays no
    part.
    """
    real = readings.where(is_real_hour("year", "month", "day", "hour"))
    row = real.select(
        F.max(F.struct("year", "month", "day", "hour")).alias("end")
    ).first()
    if row is None or row["end"] is None:
        return None
    e = row["end"]
    return dt.datetime(e["year"], e["month"], e["day"], e["hour"], tzinfo=dt.timezone.utc)


def as_of_parts(as_of: dt.datetime | dt.date | str) -> tuple[int, int, int]:
    """UTC (year, month, day) of a moment given as datetime, date or ISO text."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if isinstance(as_of, dt.datetime) and as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc)
    return as_of.year, as_of.month, as_of.day


def current_conditions(readings: DataFrame, as_of: dt.datetime | dt.date | str) -> DataFrame:
    """Each station's reading with the highest hour on the UTC date of ``as_of``.

    There is no fallback to earlier days and no comparison with the time of day. The
    date filter is on key columns, so it is applied before deduplication and reaches
    the Parquet scan as pushed filters.
    """
    y, m, d = as_of_parts(as_of)
    day = readings.where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))
    current = current_readings(day)
    w = Window.partitionBy("wsid").orderBy(F.col("hour").desc())
    return (
        current.withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .select(*READING_COLUMNS)
    )


def newest_first(readings: DataFrame, n: int) -> DataFrame:
    """Each station's ``n`` most recent current readings, with rank 1 for the newest.

    The rank filter is pushed below the shuffle as a per-task group limit, so a
    station with a long series sends at most ``n`` rows per input task.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    current = current_readings(readings)
    w = Window.partitionBy("wsid").orderBy(
        F.col("year").desc(), F.col("month").desc(), F.col("day").desc(), F.col("hour").desc()
    )
    return (
        current.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("wsid", "rank", *READING_COLUMNS[1:])
    )


def select_period(
    readings: DataFrame,
    wsid: str,
    year: int,
    month: int | None = None,
    day: int | None = None,
) -> DataFrame:
    """All stored deliveries of one station for a year, month or day (a key-prefix filter)."""
    if day is not None and month is None:
        raise ValueError("day needs month")
    cond = (F.col("wsid") == F.lit(wsid)) & (F.col("year") == year)
    if month is not None:
        cond &= F.col("month") == month
    if day is not None:
        cond &= F.col("day") == day
    return readings.where(cond)


def real_hours(readings: DataFrame) -> DataFrame:
    """Readings whose four date parts form a real UTC hour, with its start as ``ts``."""
    return readings.where(is_real_hour("year", "month", "day", "hour")).withColumn(
        "ts", hour_start("year", "month", "day", "hour")
    )

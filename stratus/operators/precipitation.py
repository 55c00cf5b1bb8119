"""Precipitation totals, rankings and runs.

The daily counter stores whole tenths of a millimetre: each reading's one-hour
precipitation is truncated to tenths before it is added (negative values count 0).
Totals are summed in tenths and converted to millimetres last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import hour_start, is_real_hour, precip_tenths, total_tenths, real_date
from stratus.operators.partitioning import by_station
from stratus.operators.series import latest_values, real_hours
from stratus.schemas import DAY_KEY, MONTH_KEY


def tenths_per_reading(readings: DataFrame) -> DataFrame:
    """seq, one_hour_precip as stored and its whole tenths of a millimetre, per row."""
    return readings.select("seq", "one_hour_precip", precip_tenths("one_hour_precip").alias("precip_tenths"))


def _daily(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*DAY_KEY)
        .agg(total_tenths(precip_tenths("one_hour_precip")).alias("precip_tenths"))
        .withColumn("precipitation", F.col("precip_tenths") / F.lit(10.0))
    )


def daily_precipitation(readings: DataFrame) -> DataFrame:
    """Daily total per station-day from current readings, in tenths and millimetres.

    A dry day totals 0; a day whose readings all lack a value has null totals.
    """
    return _daily(latest_values(readings, ["one_hour_precip"]))


def daily_precipitation_all_deliveries(readings: DataFrame) -> DataFrame:
    """Daily totals as a per-delivery counter adds them: every stored row counts."""
    return _daily(readings)


def precipitation_totals(readings: DataFrame, grain: str = "year") -> DataFrame:
    """Annual (``grain="year"``) or monthly totals straight from current readings.

    Daily totals are sums of whole tenths, so summing the readings' tenths per month or
    year gives exactly the sum of the daily totals, and one shuffle less: the period
    total is aggregated directly after deduplication. Periods whose readings all lack
    a value have no row.
    """
    return totals_of_current(latest_values(readings, ["one_hour_precip"]), grain)


def totals_of_current(current: DataFrame, grain: str = "year") -> DataFrame:
    """``precipitation_totals`` of rows that hold one reading per key already."""
    keys = {"year": ["wsid", "year"], "month": MONTH_KEY}[grain]
    tenths = current.select(*keys, precip_tenths("one_hour_precip").alias("t"))
    totals = tenths.where(F.col("t").isNotNull()).groupBy(*keys).agg(total_tenths("t").alias("precip_tenths"))
    out = totals.withColumn("precipitation", F.col("precip_tenths") / F.lit(10.0))
    return out if grain == "month" else out.drop("precip_tenths")


def annual_precipitation(daily: DataFrame) -> DataFrame:
    """Per station-year: sum of daily tenths (null days skipped), then divided by 10."""
    return (
        daily.where(F.col("precip_tenths").isNotNull())
        .groupBy("wsid", "year")
        .agg((total_tenths("precip_tenths") / F.lit(10.0)).alias("precipitation"))
    )


def monthly_precipitation(daily: DataFrame) -> DataFrame:
    """Per station-month: summed tenths and millimetres, over days with a value."""
    return (
        daily.where(F.col("precip_tenths").isNotNull())
        .groupBy(*MONTH_KEY)
        .agg(total_tenths("precip_tenths").alias("precip_tenths"))
        .withColumn("precipitation", F.col("precip_tenths") / F.lit(10.0))
    )


def mean_precipitation(daily: DataFrame, grain: str = "month") -> DataFrame:
    """Mean millimetres per day that has readings, per station-month or station-year."""
    keys = {"month": MONTH_KEY, "year": ["wsid", "year"]}[grain]
    return (
        daily.groupBy(*keys)
        .agg(F.count("*").alias("days"), total_tenths("precip_tenths").alias("_tenths"))
        .select(
            *keys,
            "days",
            (F.col("_tenths") / (F.lit(10.0) * F.col("days"))).alias("mean_precipitation"),
        )
    )


def top_precipitation(daily: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest daily totals in mm of each station-year, largest first.

    Values only; ties and zeros are kept; fewer days give a shorter array and ``k = 0``
    an empty one. A station-year has at most one row per stored day (a few hundred),
    so the sorted list is bounded by the calendar, not by the data volume.
    """
    if k < 0:
        raise ValueError("k must be at least 0")
    return (
        daily.where(F.col("precipitation").isNotNull())
        .groupBy("wsid", "year")
        .agg(F.slice(F.sort_array(F.collect_list("precipitation"), asc=False), 1, k).alias("top"))
    )


def sorted_daily_totals(daily: DataFrame) -> DataFrame:
    """All daily totals in mm of each station-year, largest first (``top`` for any k)."""
    return (
        daily.where(F.col("precipitation").isNotNull())
        .groupBy("wsid", "year")
        .agg(F.sort_array(F.collect_list("precipitation"), asc=False).alias("top"))
    )


def annual_ranking(annual: DataFrame) -> DataFrame:
    """Rank of each station within its year by annual precipitation, wettest first.

    Equal totals share a rank and the next rank is skipped. One window group holds the
    stations of one year: bounded by the station list, not by the number of readings.
    """
    w = Window.partitionBy("year").orderBy(F.col("precipitation").desc())
    return annual.select(
        "year", "wsid", "precipitation", F.rank().over(w).cast("int").alias("rank")
    )


def wettest_day(daily: DataFrame) -> DataFrame:
    """Each station-year's day with the largest total; ties go to the earliest date."""
    best = (
        daily.where(F.col("precip_tenths").isNotNull())
        .groupBy("wsid", "year")
        .agg(
            F.max(
                F.struct(
                    F.col("precip_tenths").alias("t"),
                    (-F.col("month")).alias("m"),
                    (-F.col("day")).alias("d"),
                )
            ).alias("best")
        )
    )
    return best.select(
        "wsid",
        "year",
        (-F.col("best.m")).alias("month"),
        (-F.col("best.d")).alias("day"),
        (F.col("best.t") / F.lit(10.0)).alias("precipitation"),
    )


def _dated(daily: DataFrame) -> DataFrame:
    return daily.withColumn("date", real_date("year", "month", "day")).where(F.col("date").isNotNull())


def rolling_precipitation(daily: DataFrame, days: int = 7) -> DataFrame:
    """Precipitation over each station's trailing ``days`` calendar days, per day row.

    A range frame over the day number spans month and year ends; missing days add
    nothing. One window group is one station's day rows, bounded by the calendar.
    """
    dated = _dated(daily).withColumn("_d", F.unix_date("date"))
    w = Window.partitionBy("wsid").orderBy("_d").rangeBetween(-(days - 1), 0)
    out = dated.select(
        "wsid",
        "date",
        F.count("precip_tenths").over(w).cast("int").alias("days_with_data"),
        F.coalesce(F.try_sum("precip_tenths").over(w), F.lit(2**63 - 1)).alias("_sum"),
    )
    return out.select(
        "wsid",
        "date",
        "days_with_data",
        F.when(F.col("days_with_data") > 0, F.col("_sum") / F.lit(10.0)).alias(f"precip_{days}day"),
    )


def dry_spells(daily: DataFrame) -> DataFrame:
    """Each station's longest run of consecutive dry days (total 0), earliest on a tie.

    Gaps and islands: among dry days, date number minus row number is constant within
    a run of consecutive dates, so runs are groups of that difference.
    """
    dry = _dated(daily).where(F.col("precip_tenths") == 0).withColumn("_d", F.unix_date("date"))
    w = Window.partitionBy("wsid").orderBy("_d")
    runs = (
        dry.withColumn("_run", F.col("_d") - F.row_number().over(w))
        .groupBy("wsid", "_run")
        .agg(F.count("*").alias("n"), F.min("date").alias("start_date"), F.max("date").alias("end_date"))
    )
    best = runs.groupBy("wsid").agg(
        F.max(F.struct(F.col("n"), F.negative(F.unix_date("start_date")).alias("s"), "start_date", "end_date")).alias("b")
    )
    return best.select(
        "wsid",
        F.col("b.n").cast("int").alias("longest_days"),
        F.col("b.start_date").alias("start_date"),
        F.col("b.end_date").alias("end_date"),
    )


def rain_events(readings: DataFrame) -> DataFrame:
    """Maximal runs of consecutive wet hours (one_hour_precip > 0) of each station.

    Any missing hour, null or dry reading ends an event. Hours are numbered from the
    epoch; hour number minus row number among wet hours identifies each run.
    """
    cur = latest_values(readings, ["one_hour_precip"])
    wet = (
        cur.where(is_real_hour("year", "month", "day", "hour") & (F.col("one_hour_precip") > 0))
        .withColumn("ts", hour_start("year", "month", "day", "hour"))
        .withColumn("_h", (F.unix_seconds("ts") / 3600).cast("long"))
    )
    w = Window.partitionBy("wsid").orderBy("_h")
    return (
        by_station(wet).withColumn("_run", F.col("_h") - F.row_number().over(w))
        .groupBy("wsid", "_run")
        .agg(
            F.min("ts").alias("start"),
            F.max("ts").alias("end"),
            F.count("*").cast("int").alias("hours"),
            total_tenths(precip_tenths("one_hour_precip")).alias("precip_tenths"),
        )
        .drop("_run")
    )


def monthly_normals(daily: DataFrame) -> DataFrame:
    """Each station's normal precipitation per calendar month: the mean over years of its
    monthly totals (mm), with the number of years that have a total."""
    return (
        monthly_precipitation(daily)
        .groupBy("wsid", "month")
        .agg(F.avg("precipitation").alias("normal"), F.count("*").alias("years"))
    )


def heaviest_by_duration(readings: DataFrame, durations: Sequence[int] = (1, 3, 6, 24)) -> DataFrame:
    """Each station's heaviest rainfall of each year within so many consecutive clock hours.

    Every reading closes a window of each duration, which belongs to the reading's year and may
    begin in the year before; missing hours add nothing. Of equal totals the earliest counts.
    """
    hours = real_hours(latest_values(readings, ["one_hour_precip"])).where(F.col("one_hour_precip").isNotNull()).select(
        "wsid", "year", (F.unix_seconds("ts") / 3600).cast("long").alias("_h"), precip_tenths("one_hour_precip").alias("_t")
    )
    series = Window.partitionBy("wsid").orderBy("_h")
    totals = by_station(hours).select(
        "wsid",
        "year",
        "_h",
        *[F.coalesce(F.try_sum("_t").over(series.rangeBetween(1 - d, 0)), F.lit(2**63 - 1)).alias(f"_{d}") for d in durations],
    )
    greatest = totals.groupBy("wsid", "year").agg(
        *[F.max(F.struct(F.col(f"_{d}").alias("tenths"), (-F.col("_h")).alias("before"))).alias(f"_{d}") for d in durations]
    )
    rows = F.array(*[F.struct(F.lit(d).alias("duration"), F.col(f"_{d}").alias("best")) for d in durations])
    return greatest.select("wsid", "year", F.inline(rows)).select(
        "wsid",
        "year",
        "duration",
        F.col("best.tenths").alias("precip_tenths"),
        (F.col("best.tenths") / F.lit(10.0)).alias("precipitation"),
        F.timestamp_seconds(-F.col("best.before") * 3600).alias("last_hour"),
    )

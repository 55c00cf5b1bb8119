"""Combined daily, monthly and per-country summaries.

Each summary reads the current temperature and precipitation of every reading key
once and aggregates level by level (hour -> day -> month), so temperature and
precipitation come out of the same pass without a join between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import precip_tenths, total_tenths
from stratus.operators.joins import small_side
from stratus.operators.series import latest_values
from stratus.operators.stations import station_table
from stratus.schemas import DAY_KEY, MONTH_KEY


def _current(readings: DataFrame) -> DataFrame:
    return latest_values(readings, ["temperature", "one_hour_precip"]).withColumn(
        "tenths", precip_tenths("one_hour_precip")
    )


def _days(readings: DataFrame) -> DataFrame:
    return _current(readings).groupBy(*DAY_KEY).agg(
        F.max("temperature").alias("high"),
        F.min("temperature").alias("low"),
        F.avg("temperature").alias("mean"),
        F.sum("temperature").alias("t_sum"),
        F.count("temperature").alias("t_n"),
        total_tenths("tenths").alias("tenths"),
    )


def station_daily_summary(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station-day: high, low, mean, precipitation (mm), station name and country."""
    days = _days(readings)
    names = station_table(stations).select(F.col("id").alias("_id"), "name", "country_code")
    joined = days.join(small_side(names), days["wsid"] == F.col("_id"), "left")
    return joined.select(
        *DAY_KEY, "high", "low", "mean", (F.col("tenths") / F.lit(10.0)).alias("precipitation"), "name", "country_code"
    )


def monthly_climate_summary(readings: DataFrame) -> DataFrame:
    """Per station-month: temperature extremes and mean, precipitation, days and wet days."""
    return (
        _days(readings)
        .groupBy(*MONTH_KEY)
        .agg(
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            (F.sum("t_sum") / F.sum("t_n")).alias("mean"),
            (total_tenths("tenths") / F.lit(10.0)).alias("precipitation"),
            F.count("*").alias("days"),
            F.count(F.when(F.col("tenths") > 0, True)).alias("wet_days"),
        )
    )


def country_monthly_summary(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per country and month: reporting stations, mean temperature, mean station precipitation.

    Readings are first reduced to station-months, and only then joined to the
    (broadcast, size-checked) station table, so the join sees one row per
    station-month rather than one per reading.
    """
    per_station = (
        _current(readings)
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum("temperature").alias("t_sum"),
            F.count("temperature").alias("t_n"),
            total_tenths("tenths").alias("tenths"),
        )
    )
    countries = station_table(stations).where(F.col("country_code").isNotNull()).select(
        F.col("id").alias("wsid"), "country_code"
    )
    joined = per_station.join(small_side(countries), "wsid")
    return joined.groupBy("country_code", "year", "month").agg(
        F.count("*").alias("stations"),
        (F.sum("t_sum") / F.sum("t_n")).alias("mean_temperature"),
        F.avg(F.col("tenths") / F.lit(10.0)).alias("mean_precipitation"),
    )


SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def wind_rose(readings: DataFrame) -> DataFrame:
    """How often and how strongly the wind blows from each of eight directions, per station.

    Hours without wind are the sector ``calm``, whatever their direction. Readings without a
    direction from 0 to 359 or a speed do not count. A station's shares add up to 1.
    """
    wind = latest_values(readings, ["wind_direction", "wind_speed"]).where(
        F.col("wind_direction").between(0, 359) & (F.col("wind_speed") >= 0)
    )
    nearest = F.floor((F.col("wind_direction") + 22.5) / 45).cast("int") % len(SECTORS)
    sector = F.when(F.col("wind_speed") == 0, "calm").otherwise(F.array(*map(F.lit, SECTORS))[nearest])
    per_sector = wind.groupBy("wsid", sector.alias("sector")).agg(
        F.count("*").alias("readings"), F.avg("wind_speed").alias("mean_speed"), F.max("wind_speed").alias("max_speed")
    )
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy("wsid"))
    return per_sector.select("wsid", "sector", "readings", share.alias("share"), "mean_speed", "max_speed")

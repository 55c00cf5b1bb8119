"""Answering the logged requests of the query service in bulk.

Each request kind becomes one join between the requests and the answer table. The
readings are first restricted to the periods some request asks about, so the answer
is computed only where it is needed; requests that lack a needed field or match
nothing are kept with ``found = false`` and null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import utc_date
from stratus.operators import precipitation as precip
from stratus.operators import temperature as temp
from stratus.operators.rollups import TEMPERATURE_FIELDS, deliveries_of, served, unstored
from stratus.operators.series import current_readings
from stratus.operators.stations import station_details
from stratus.schemas import DAY_KEY, MONTH_KEY, READING_COLUMNS, YEAR_KEY


def _of_kind(requests: DataFrame, kind: str, keys: list[str]) -> DataFrame:
    r = requests.where(F.col("kind") == kind)
    return r.select("request_id", "kind", *[F.col(k) for k in keys])


def _answer(reqs: DataFrame, answers: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Left join on ``keys`` (null keys never match) with ``found`` and the values."""
    a = answers.select(*keys, *values).withColumn("_found", F.lit(True))
    return reqs.join(a, keys, "left").withColumn("found", F.coalesce("_found", F.lit(False))).drop("_found")


def answer_temperature(
    requests: DataFrame, readings: DataFrame, daily_stored: DataFrame, monthly_stored: DataFrame
) -> DataFrame:
    """Daily and monthly temperature requests answered from stored-or-computed rollups."""
    days = _of_kind(requests, "daily_temperature", DAY_KEY)
    months = _of_kind(requests, "monthly_temperature", MONTH_KEY)
    d_served = served(
        daily_stored.join(days.select(*DAY_KEY).distinct(), DAY_KEY, "left_semi"),
        temp.daily_temperature(deliveries_of(unstored(days, daily_stored, DAY_KEY), readings, DAY_KEY)),
        DAY_KEY,
        TEMPERATURE_FIELDS,
    )
    m_served = served(
        monthly_stored.join(months.select(*MONTH_KEY).distinct(), MONTH_KEY, "left_semi"),
        temp.monthly_temperature(deliveries_of(unstored(months, monthly_stored, MONTH_KEY), readings, MONTH_KEY)),
        MONTH_KEY,
        ["high", "low"],
    )
    d = _answer(days, d_served, DAY_KEY, TEMPERATURE_FIELDS)
    m = _answer(months, m_served, MONTH_KEY, ["high", "low"])
    for f in ["mean", "variance", "stdev"]:
        m = m.withColumn(f, F.lit(None).cast("double"))
    out = ["request_id", "kind", "found", *TEMPERATURE_FIELDS]
    return d.select(*out).unionByName(m.select(*out))


def answer_precipitation(requests: DataFrame, readings: DataFrame, annual_stored: DataFrame) -> DataFrame:
    """Annual (stored-or-computed) and top-k (always computed) precipitation requests."""
    annual_r = _of_kind(requests, "annual_precipitation", YEAR_KEY)
    top_r = _of_kind(requests, "top_k_precipitation", YEAR_KEY + ["k"])
    a_served = served(
        annual_stored.join(annual_r.select(*YEAR_KEY).distinct(), YEAR_KEY, "left_semi"),
        precip.precipitation_totals(deliveries_of(unstored(annual_r, annual_stored, YEAR_KEY), readings, YEAR_KEY), "year"),
        YEAR_KEY,
        ["precipitation"],
    )
    a = _answer(annual_r, a_served, YEAR_KEY, ["precipitation"]).select(
        "request_id", "kind", "found", "precipitation", F.lit(None).cast("array<double>").alias("top")
    )
    valid_k = F.col("k").isNotNull() & (F.col("k") >= 0)
    totals = precip.sorted_daily_totals(precip.daily_precipitation(deliveries_of(top_r.where(valid_k), readings, YEAR_KEY)))
    t = _answer(top_r, totals, YEAR_KEY, ["top"])
    t = t.select(
        "request_id",
        "kind",
        (F.col("found") & valid_k).alias("found"),
        F.lit(None).cast("double").alias("precipitation"),
        F.when(F.col("found") & valid_k, F.slice("top", 1, F.col("k"))).alias("top"),
    )
    return a.unionByName(t)


def answer_station(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Station-details requests: the listed station's details, or ``found = false``."""
    values = ["name", "country_code", "call_sign", "lat", "long", "elevation"]
    reqs = requests.where(F.col("kind") == "station").select("request_id", "wsid")
    details = station_details(stations).withColumnRenamed("id", "wsid")
    return _answer(reqs, details, ["wsid"], values).select("request_id", "found", *values)


def answer_current(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Current-weather requests: the station's highest-hour reading on the UTC date the
    request was received; no fallback to an earlier day."""
    received = utc_date("received_at")
    reqs = requests.where(F.col("kind") == "current").select(
        "request_id",
        "wsid",
        F.year(received).alias("year"),
        F.month(received).alias("month"),
        F.dayofmonth(received).alias("day"),
    )
    cur = current_readings(deliveries_of(reqs, readings, DAY_KEY))
    w = Window.partitionBy(*DAY_KEY).orderBy(F.col("hour").desc())
    latest = cur.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk")
    values = [c for c in READING_COLUMNS if c not in ("wsid", "year", "month", "day")]
    return _answer(reqs, latest, DAY_KEY, values).select("request_id", "found", *values)

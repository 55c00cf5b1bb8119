"""Small hand-checked cases: the four-row sample archive and precipitation edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators import calendar, precipitation, quality, series, temperature
from stratus.operators.stations import with_sky_condition
from stratus.schemas import HOURLY_SCHEMA
from stratus.sources import archive

# A made-up station-day of four hourly archive lines.
SAMPLE = [
    "451230:00017,2020,06,15,00,18.4,9.3,1008.6,230,3.4,5,0.0,0.0",
    "451230:00017,2020,06,15,01,17.1,9.9,1008.2,215,2.6,8,0.7,0.0",
    "451230:00017,2020,06,15,02,16.9,10.4,1007.9,205,5.0,8,1.2,0.0",
    "451230:00017,2020,06,15,03,15.2,10.1,1008.3,240,1.8,3,0.0,2.1",
]


@pytest.fixture()
def sample(spark):
    lines = spark.createDataFrame(
        [("june.csv.gz", i + 1, line) for i, line in enumerate(SAMPLE)], "file_name string, line_no int, line string"
    )
    readings = archive.archive_readings(lines)
    return readings.withColumn("seq", F.monotonically_increasing_id())


def test_sample_daily_and_monthly(sample):
    d = temperature.daily_temperature(sample).collect()
    assert len(d) == 1
    row = d[0]
    assert (row["high"], row["low"]) == (18.4, 15.2)
    assert row["mean"] == pytest.approx(16.9)
    assert row["variance"] == pytest.approx(1.295)
    assert row["stdev"] == pytest.approx(1.137981, abs=1e-6)
    m = temperature.monthly_temperature(sample).collect()
    assert [(r["high"], r["low"]) for r in m] == [(18.4, 15.2)]


def test_sample_precipitation_and_top_k(sample):
    daily = precipitation.daily_precipitation(sample)
    assert [r["precipitation"] for r in daily.collect()] == [1.9]
    assert [r["precipitation"] for r in precipitation.annual_precipitation(daily).collect()] == [1.9]
    assert [r["top"] for r in precipitation.top_precipitation(daily, 3).collect()] == [[1.9]]


def test_sample_current_conditions(sample):
    got = series.current_conditions(sample, dt.datetime(2020, 6, 15, 12, tzinfo=dt.timezone.utc)).collect()
    assert [r["hour"] for r in got] == [3]
    assert series.current_conditions(sample, "2020-06-16T00:00:00Z").count() == 0


def _precip_rows(spark):
    # Made-up deliveries of one station: seq, month, day, hour, one_hour_precip.
    rows = [
        (1, 1, 1, 0, 0.29),
        (2, 1, 1, 1, 0.29),
        (3, 1, 1, 2, -0.1),
        (4, 1, 2, 0, 1.5),
        (5, 1, 2, 0, 2.5),
        (6, 2, 29, 0, 2.5),
        (7, 3, 1, 0, 0.05),
    ]
    data = [
        ("s", 2008, m, d, h, None, None, None, None, None, None, "", p, None, seq) for seq, m, d, h, p in rows
    ]
    return spark.createDataFrame(data, HOURLY_SCHEMA)


def test_precipitation_edge_cases(spark):
    readings = _precip_rows(spark)
    daily = precipitation.daily_precipitation(readings)
    by_day = {(r["month"], r["day"]): r["precipitation"] for r in daily.collect()}
    assert by_day == {(1, 1): 0.4, (1, 2): 2.5, (2, 29): 2.5, (3, 1): 0.0}
    assert precipitation.annual_precipitation(daily).first()["precipitation"] == pytest.approx(5.4)
    assert precipitation.top_precipitation(daily, 3).first()["top"] == [2.5, 2.5, 0.4]
    assert precipitation.top_precipitation(daily, 0).first()["top"] == []
    with pytest.raises(ValueError):
        precipitation.top_precipitation(daily, -1)

    every = precipitation.daily_precipitation_all_deliveries(readings)
    by_day = {(r["month"], r["day"]): r["precipitation"] for r in every.collect()}
    assert by_day == {(1, 1): 0.4, (1, 2): 4.0, (2, 29): 2.5, (3, 1): 0.0}
    assert precipitation.top_precipitation(every, 3).first()["top"] == [4.0, 2.5, 0.4]


def test_single_reading_has_zero_variance(spark):
    data = [("s", 2020, 1, 1, 0, 5.0, None, None, None, None, None, "", None, None, 1)]
    row = temperature.daily_temperature(spark.createDataFrame(data, HOURLY_SCHEMA)).first()
    assert (row["variance"], row["stdev"]) == (0.0, 0.0)


def test_closed_periods_compare_year_and_month_as_a_pair(spark):
    data = [("s", y, m, 1, 0, 1.0, None, None, None, None, None, "", None, None, i)
            for i, (y, m) in enumerate([(2007, 12), (2008, 5), (2008, 6), (2009, 1), (2007, 13)])]
    out = calendar.closed_periods(spark.createDataFrame(data, HOURLY_SCHEMA), "2008-06-15T00:00:00Z")
    got = {(r["year"], r["month"]): (r["month_closed"], r["year_closed"]) for r in out.collect()}
    assert got == {
        (2007, 12): (True, True),
        (2008, 5): (True, False),
        (2008, 6): (False, False),
        (2009, 1): (False, False),
        (2007, 13): (True, True),
    }


def test_sky_codes_unknown_and_null_get_no_label(spark):
    codes = spark.createDataFrame([(11, "thin cloud"), (0, "clear")], "code int, condition string")
    rows = spark.createDataFrame([(1, 11), (2, 20), (3, None)], "seq long, sky_condition int")
    got = {r["seq"]: r["condition"] for r in with_sky_condition(rows, codes).collect()}
    assert got == {1: "thin cloud", 2: None, 3: None}


def test_latest_delivery_wins_and_copies_collapse(spark):
    base = ["s", 2020, 1, 1, 0, None, None, None, None, None, None, "", None, None]
    data = [
        (*base[:5], 1.0, *base[6:], 1),
        (*base[:5], 2.0, *base[6:], 3),
        (*base[:5], 2.0, *base[6:], 3),
        (*base[:5], 9.0, *base[6:], 2),
        ("s ", *base[1:5], 7.0, *base[6:], 4),
    ]
    cur = series.current_readings(spark.createDataFrame(data, HOURLY_SCHEMA))
    got = {r["wsid"]: (r["temperature"], r["seq"]) for r in cur.collect()}
    assert got == {"s": (2.0, 3), "s ": (7.0, 4)}


def test_calendar_helpers(spark):
    from stratus.functions import day_of_year_date, month_date

    row = spark.sql("select 1").select(
        day_of_year_date(F.lit(2020), F.lit(60)).alias("leap"),
        day_of_year_date(F.lit(2021), F.lit(60)).alias("plain"),
        month_date(F.lit(2020), F.lit(2), F.lit(31)).alias("feb"),
        month_date(F.lit(2021), F.lit(4), F.lit(15)).alias("apr"),
    ).first()
    assert (row["leap"], row["plain"]) == (dt.date(2020, 2, 29), dt.date(2021, 3, 1))
    assert (row["feb"], row["apr"]) == (dt.date(2020, 2, 29), dt.date(2021, 4, 15))


def test_single_station_lookup(spark, sf001):
    from stratus.operators.stations import station

    stations = spark.read.parquet(f"{sf001}/weather_stations.parquet")
    some_id = stations.orderBy("line_no").first()["id"]
    assert station(stations, some_id).count() == 1
    assert station(stations, some_id + " ").count() == 0


def test_utc_parts_do_not_follow_the_session_time_zone(spark):
    from stratus.functions import utc_date, utc_hour_start

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = spark.sql("select timestamp'2021-12-31 23:45:00 UTC' as ts").select(
            utc_date("ts").alias("d"), F.unix_seconds(utc_hour_start("ts")).alias("h")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["d"] == dt.date(2021, 12, 31)
    assert row["h"] == int(dt.datetime(2021, 12, 31, 23, tzinfo=dt.timezone.utc).timestamp())


def test_absurd_precipitation_does_not_fail_the_job(spark):
    # Made-up readings: two absurd values on one day would overflow a 64-bit total.
    data = [("s", 2020, 1, 1, h, None, None, None, None, None, None, "", p, None, h)
            for h, p in [(0, 1e300), (1, 1e300), (2, 0.5)]]
    data.append(("s", 2020, 1, 2, 0, None, None, None, None, None, None, "", 0.5, None, 9))
    daily = {r["day"]: r["precip_tenths"] for r in precipitation.daily_precipitation(spark.createDataFrame(data, HOURLY_SCHEMA)).collect()}
    assert daily == {1: 2**63 - 1, 2: 5}


def test_overflowing_day_never_lowers_a_total(spark):
    rows = [(1, 1, 1e19), (2, 1, 1e19), (3, 2, 0.5)]
    data = [("s", 2020, 1, d, i, None, None, None, None, None, None, "", p, None, i) for i, d, p in rows]
    readings = spark.createDataFrame(data, HOURLY_SCHEMA)
    daily = precipitation.daily_precipitation(readings)
    totals = [precipitation.annual_precipitation(daily), precipitation.precipitation_totals(readings, "year")]
    assert all(t.first()["precipitation"] > 1e17 for t in totals)


def test_only_month_day_and_hour_make_a_date_invalid(spark):
    parts = [(0, 1, 1, 0), (10000, 12, 31, 23), (2021, 2, 29, 0), (2020, 2, 29, 24), (2020, 13, 1, 0)]
    data = [("s", *p, None, None, None, None, None, None, "", None, None, i) for i, p in enumerate(parts)]
    found = quality.invalid_dates(spark.createDataFrame(data, HOURLY_SCHEMA)).collect()
    assert sorted(r["seq"] for r in found) == [2, 3, 4]

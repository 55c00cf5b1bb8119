"""Held-out quality of the classifier, bounds of the approximate aggregates, and the
station grouping against a brute-force check."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stratus.operators import learning
from stratus.operators.stations import colocated_groups, station_table
from stratus.plans import models as M
from stratus.plans import quality as Q
from stratus.plans import stations as ST
from stratus.plans import temperature as T
from stratus.plans.catalog import REAL_HOUR_SQL
from tests.compare import duckdb_result


def test_rain_classifier_auc(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/hourly_readings.parquet")
    scored = M.rain_occurrence_classifier(spark, sf001)
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    labels = learning.wet_labels(readings).where(F.col("year") == 2021)
    assert scored.count() == labels.count()
    assert learning.area_under_roc(scored, labels) >= 0.70


def test_climate_clusters_cover_reporting_stations(spark, sf001):
    clusters = M.station_climate_clusters(spark, sf001)
    assert clusters.select("wsid").distinct().count() == clusters.count() > 0
    assert clusters.where(~F.col("cluster").between(0, 3)).count() == 0


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_approx_quantiles_within_rank_error(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {(r["wsid"], r["year"], r["month"]): r for r in T.approx_temperature_quantiles(spark, folder).collect()}
    exact = duckdb_result(
        folder,
        """select wsid, year, month, list(temperature order by temperature) as t from (
             select * from (select *, row_number() over (partition by wsid, year, month, day, hour order by seq desc) rk
                            from hourly_readings) where rk = 1) where temperature is not null group by all""",
    )
    assert len(got) == len(exact)
    for row in exact.itertuples(index=False):
        temps = list(row.t)
        n = len(temps)
        g = got[(row.wsid, row.year, row.month)]
        assert g["readings"] == n
        for q, value in ((0.5, g["median"]), (0.9, g["p90"])):
            ranks = [i + 1 for i, t in enumerate(temps) if t == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_approx_distinct_stations_within_five_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {(r["year"], r["month"], r["day"]): r["stations_estimate"] for r in Q.approx_reporting_stations_per_day(spark, folder).collect()}
    exact = duckdb_result(folder, "select year, month, day, count(distinct wsid) as n from hourly_readings group by all")
    assert len(got) == len(exact)
    for row in exact.itertuples(index=False):
        assert abs(got[(row.year, row.month, row.day)] - row.n) <= 0.05 * row.n


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _brute_groups(points):
    ids = sorted(points)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if _haversine(points[a], points[b]) <= 10.0:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_colocated_groups_match_brute_force(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    stations = spark.read.parquet(f"{folder}/weather_stations.parquet")
    pts = {
        r["id"]: (r["lat"], r["long"])
        for r in station_table(stations).where(F.col("lat").isNotNull() & F.col("long").isNotNull()).collect()
    }
    expected = _brute_groups(pts)
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in ST.colocated_station_groups(spark, folder).collect()}
    assert got == expected


def test_colocated_groups_chain_and_poles(spark):
    # Made-up positions: a chain of three 8 km steps, a pair near the pole, a loner.
    rows = [
        ("c", "x", None, None, None, 0.0, 0.0, 0.0, 1),
        ("b", "x", None, None, None, 0.0, 0.0719, 0.0, 2),
        ("a", "x", None, None, None, 0.0, 0.1438, 0.0, 3),
        ("p1", "x", None, None, None, 89.99, 10.0, 0.0, 4),
        ("p2", "x", None, None, None, 89.99, 170.0, 0.0, 5),
        ("z", "x", None, None, None, 45.0, 45.0, 0.0, 6),
    ]
    df = spark.createDataFrame(
        rows,
        "id string, name string, country_code string, state_code string, call_sign string, lat double, long double, elevation double, line_no bigint",
    )
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in colocated_groups(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "p1": ("p1", 2), "p2": ("p1", 2)}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_feed_delay_percentiles_within_rank_error(spark, request, folder_name):
    from stratus.plans import ingest as I

    folder = request.getfixturevalue(folder_name)
    got = {(r["wsid"], r["year"], r["month"]): r for r in I.feed_delay_percentiles(spark, folder).collect()}
    exact = duckdb_result(
        folder,
        f"""select wsid, year, month, list(d order by d) as d from (
              select wsid, year, month,
                (epoch_us("timestamp") - epoch_us(make_timestamp(year, month, day, hour, 0, 0)::timestamptz)) / 3.6e9 as d
              from ({I.DECODE_FEED_MESSAGES_SQL}) where {REAL_HOUR_SQL}) group by all""",
    )
    assert len(got) == len(exact)
    for row in exact.itertuples(index=False):
        delays = list(row.d)
        n = len(delays)
        g = got[(row.wsid, row.year, row.month)]
        assert g["messages"] == n and g["max_delay_hours"] == pytest.approx(delays[-1])
        for q, value in ((0.5, g["median_delay_hours"]), (0.95, g["p95_delay_hours"])):
            ranks = [i + 1 for i, t in enumerate(delays) if abs(t - value) < 1e-9]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_colocated_groups_collapse_shared_positions(spark):
    # Made-up stations: five share a placeholder position, one sits 5 km away, one far off.
    rows = [(f"s{i}", "x", None, None, None, 0.0, 0.0, 0.0, i) for i in range(5)]
    rows += [("t", "x", None, None, None, 0.0, 0.045, 0.0, 10), ("u", "x", None, None, None, 50.0, 50.0, 0.0, 11)]
    df = spark.createDataFrame(
        rows,
        "id string, name string, country_code string, state_code string, call_sign string, lat double, long double, elevation double, line_no bigint",
    )
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in colocated_groups(df).collect()}
    assert got == {**{f"s{i}": ("s0", 6) for i in range(5)}, "t": ("s0", 6)}


def test_climate_cluster_profiles_match_sql(spark, sf001):
    clusters = {r["wsid"]: r for r in M.station_climate_clusters(spark, sf001).collect()}
    exact = duckdb_result(
        sf001,
        """select wsid, avg(temperature) filter (where temperature <> -999.9) as t from (
             select * from (select *, row_number() over (partition by wsid, year, month, day, hour order by seq desc) rk
                            from hourly_readings) where rk = 1) where month between 1 and 12 group by wsid""",
    )
    expected = {r.wsid: r.t for r in exact.itertuples(index=False) if r.t is not None and r.t == r.t}
    assert set(clusters) <= set(expected)
    for wsid, row in clusters.items():
        assert row["mean_temperature"] == pytest.approx(expected[wsid], rel=1e-9, abs=1e-9)


def test_forecasts_beat_no_change(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/hourly_readings.parquet")
    series = learning.temperature_series(readings)
    found = M.temperature_forecast(spark, sf001).persist()
    wanted = series.where("year = 2021")
    assert found.count() == wanted.count() == found.select("wsid", "time").distinct().count()
    assert found.where("forecast is null or isnan(forecast)").isEmpty()
    later = series.selectExpr("wsid", "time - interval 24 hours as time", "temperature as later")
    known = found.join(wanted, ["wsid", "time"]).join(later, ["wsid", "time"])
    error, no_change = known.selectExpr("avg(abs(forecast - later))", "avg(abs(temperature - later))").first()
    assert error <= 0.9 * no_change


def test_forecast_without_anything_to_learn_from(spark):
    # Made-up readings of 2021 alone.
    rows = [("s", 2021, 1, 1, hour, float(hour), hour) for hour in range(3)]
    readings = spark.createDataFrame(rows, "wsid string, year int, month int, day int, hour int, temperature double, seq long")
    assert sorted(row.forecast for row in learning.forecast_temperature(readings).collect()) == [0.0, 1.0, 2.0]

"""Rollup and request jobs compared with their SQL on DuckDB, plus rollup invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratus.operators import rollups
from stratus.operators import temperature as temp
from stratus.plans import requests as RQ
from stratus.plans import rollups as R
from tests.compare import assert_same

CASES = [
    (R.daily_temperature_served, R.DAILY_TEMPERATURE_SERVED_SQL),
    (R.monthly_temperature_served, R.MONTHLY_TEMPERATURE_SERVED_SQL),
    (R.annual_precipitation_served, R.ANNUAL_PRECIPITATION_SERVED_SQL),
    (R.materialize_daily_temperature, R.MATERIALIZE_DAILY_TEMPERATURE_SQL),
    (R.materialize_monthly_temperature, R.MATERIALIZE_MONTHLY_TEMPERATURE_SQL),
    (R.materialize_annual_precipitation, R.MATERIALIZE_ANNUAL_PRECIPITATION_SQL),
    (R.stale_rollup_audit, R.STALE_ROLLUP_AUDIT_SQL),
    (R.rollup_refresh_candidates, R.ROLLUP_REFRESH_CANDIDATES_SQL),
    (R.refresh_rollups_after_ingest, R.REFRESH_ROLLUPS_AFTER_INGEST_SQL),
    (RQ.answer_temperature_requests, RQ.ANSWER_TEMPERATURE_REQUESTS_SQL),
    (RQ.answer_precipitation_requests, RQ.ANSWER_PRECIPITATION_REQUESTS_SQL),
    (RQ.answer_station_requests, RQ.ANSWER_STATION_REQUESTS_SQL),
    (RQ.answer_current_requests, RQ.ANSWER_CURRENT_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), folder, sql)


def test_materialize_is_idempotent_and_never_writes_open_months(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/hourly_readings.parquet")
    stored = spark.read.parquet(f"{sf001}/daily_temp_rollups.parquet")
    as_of = "2020-06-15T00:00:00+00:00"
    once = rollups.materialize_daily(readings, stored, as_of).persist()
    twice = rollups.materialize_daily(readings, once, as_of)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    open_rows = once.join(stored, ["wsid", "year", "month", "day"], "left_anti").where(
        (F.col("year") > 2020) | ((F.col("year") == 2020) & (F.col("month") >= 6))
    )
    assert open_rows.count() == 0


def test_served_equals_recomputation_when_nothing_is_stale(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/hourly_readings.parquet")
    daily = temp.daily_temperature(readings)
    fresh = daily.limit(50)
    served = rollups.served(fresh, daily, ["wsid", "year", "month", "day"], rollups.TEMPERATURE_FIELDS).drop("source")
    assert served.exceptAll(daily).count() == 0 and daily.exceptAll(served).count() == 0


def test_store_closed_rollups_writes_closed_periods_once(spark, sf001, scratch):
    from stratus.plans.rollups import store_closed_rollups

    readings = spark.read.parquet(f"{sf001}/hourly_readings.parquet")
    as_of = "2021-07-01T00:00:00Z"
    store_closed_rollups(spark, readings, scratch, as_of)
    first = {t: sorted(map(tuple, spark.read.parquet(f"{scratch}/{t}").collect()), key=repr)
             for t in ["daily_temp_rollups", "monthly_temp_rollups", "annual_precip_rollups"]}
    store_closed_rollups(spark, readings, scratch, as_of)
    for t, rows in first.items():
        assert sorted(map(tuple, spark.read.parquet(f"{scratch}/{t}").collect()), key=repr) == rows
    daily = spark.read.parquet(f"{scratch}/daily_temp_rollups")
    assert daily.where((F.col("year") == 2021) & (F.col("month") >= 7)).count() == 0
    assert daily.count() == temp.daily_temperature(readings).where(
        (F.col("year") < 2021) | ((F.col("year") == 2021) & (F.col("month") < 7))).count()
    assert spark.read.parquet(f"{scratch}/annual_precip_rollups").where(F.col("year") >= 2021).count() == 0


def test_station_file_loader_keeps_last_line_per_id(spark, scratch):
    import os

    from stratus.sources.stations import load_station_list, read_station_file

    path = os.path.join(scratch, "stations.csv")
    # Made-up station lines; the second entry for 000001:00001 replaces the first.
    with open(path, "w", encoding="utf-8") as f:
        f.write('000001:00001,OLD NAME,US,CA,KAAA,1.0,2.0,3.0\n')
        f.write('000002:00002,"QUOTED, NAME",FR,,,45.5,-1.25,-999.9\r\n')
        f.write('000001:00001,NEW NAME ,US,CA,KAAA,1.5,2.5,3.5\n')
    rows = read_station_file(spark, path)
    assert [r["line_no"] for r in rows.orderBy("line_no").collect()] == [1, 2, 3]
    table = {r["id"]: r for r in load_station_list(rows).collect()}
    assert table["000001:00001"]["name"] == "NEW NAME " and table["000001:00001"]["lat"] == 1.5
    assert table["000002:00002"]["name"] == "QUOTED, NAME" and table["000002:00002"]["elevation"] == -999.9

"""Jobs over current readings compared with their SQL statements on DuckDB."""

from __future__ import annotations

import pytest

from stratus.plans import precipitation as P
from stratus.plans import series as S
from stratus.plans import temperature as T
from tests.compare import assert_same

CASES = [
    (S.latest_reading_per_key, S.LATEST_READING_PER_KEY_SQL),
    (S.current_conditions, S.CURRENT_CONDITIONS_SQL),
    (S.newest_readings_per_station, S.NEWEST_READINGS_PER_STATION_SQL),
    (S.select_period, S.SELECT_PERIOD_SQL),
    (T.daily_temperature, T.DAILY_TEMPERATURE_SQL),
    (T.monthly_temperature, T.MONTHLY_TEMPERATURE_SQL),
    (T.monthly_mean_temperature, T.MONTHLY_MEAN_TEMPERATURE_SQL),
    (T.annual_mean_temperature, T.ANNUAL_MEAN_TEMPERATURE_SQL),
    (T.temperature_extremes_per_station_year, T.TEMPERATURE_EXTREMES_PER_STATION_YEAR_SQL),
    (T.hottest_station_days_top_n, T.HOTTEST_STATION_DAYS_TOP_N_SQL),
    (T.monthly_temperature_normals, T.MONTHLY_TEMPERATURE_NORMALS_SQL),
    (T.temperature_anomalies, T.TEMPERATURE_ANOMALIES_SQL),
    (P.precip_tenths_per_reading, P.PRECIP_TENTHS_PER_READING_SQL),
    (P.daily_precipitation, P.DAILY_PRECIPITATION_SQL),
    (P.daily_precipitation_all_deliveries, P.DAILY_PRECIPITATION_ALL_DELIVERIES_SQL),
    (P.annual_precipitation, P.ANNUAL_PRECIPITATION_SQL),
    (P.monthly_precipitation, P.MONTHLY_PRECIPITATION_SQL),
    (P.monthly_mean_precipitation, P.MONTHLY_MEAN_PRECIPITATION_SQL),
    (P.annual_mean_precipitation, P.ANNUAL_MEAN_PRECIPITATION_SQL),
    (P.wettest_days_top_k, P.WETTEST_DAYS_TOP_K_SQL),
    (P.annual_precipitation_ranking, P.ANNUAL_PRECIPITATION_RANKING_SQL),
    (P.wettest_day_per_station_year, P.WETTEST_DAY_PER_STATION_YEAR_SQL),
    (P.rolling_7day_precipitation, P.ROLLING_7DAY_PRECIPITATION_SQL),
    (P.dry_spells, P.DRY_SPELLS_SQL),
    (P.rain_events, P.RAIN_EVENTS_SQL),
    (P.monthly_precipitation_normals, P.MONTHLY_PRECIPITATION_NORMALS_SQL),
    (P.heaviest_rainfall_by_duration, P.HEAVIEST_RAINFALL_BY_DURATION_SQL),
    (T.gap_filled_hourly_temperature, T.GAP_FILLED_HOURLY_TEMPERATURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), folder, sql)


def test_hottest_days_beyond_the_group_limit_threshold(spark, sf001):
    from stratus.operators.temperature import hottest_days

    readings = spark.read.parquet(f"{sf001}/hourly_readings.parquet")
    n = 1500
    sql = T.HOTTEST_STATION_DAYS_TOP_N_SQL.replace(f"rk <= {T.HOTTEST_DAYS}", f"rk <= {n}")
    assert_same(hottest_days(readings, n, buckets=8), sf001, sql)

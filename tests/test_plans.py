"""Physical plan checks: pushed filters, pruned columns, map-side limits, broadcast
dimensions and no Python evaluation in the relational jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from stratus.plans import precipitation as P
from stratus.plans import quality as Q
from stratus.plans import series as S
from stratus.plans import stations as ST
from stratus.plans import summaries as SU
from stratus.plans import temperature as T
from stratus.plans import ingest as I


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_current_conditions_pushes_the_date_to_the_scan(spark, sf001):
    text = plan(S.current_conditions(spark, sf001, as_of="2021-12-31T10:00:00Z"))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(month), IsNotNull(day), EqualTo(year,2021), EqualTo(month,12), EqualTo(day,31)]" in text


def test_dedup_reduces_before_the_shuffle(spark, sf001):
    text = plan(S.latest_reading_per_key(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_n_per_year_is_limited_before_the_shuffle(spark, sf001):
    text = plan(T.hottest_station_days_top_n(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


def test_daily_temperature_reads_only_needed_columns(spark, sf001):
    text = plan(T.daily_temperature(spark, sf001))
    assert "ReadSchema: struct<wsid:string,year:int,month:int,day:int,hour:int,temperature:double,seq:bigint>" in text
    assert "partial_max_by" in text


def test_station_dimension_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(ST.readings_with_station(spark, sf001))
    assert "BroadcastHashJoin" in plan(SU.country_monthly_summary(spark, sf001))


@pytest.mark.parametrize(
    "job",
    [
        S.latest_reading_per_key, T.daily_temperature, T.temperature_anomalies, P.rain_events, P.dry_spells,
        P.rolling_7day_precipitation, Q.delivery_audit, ST.sky_condition_frequency, SU.monthly_climate_summary,
        I.decode_feed_messages, I.load_archive_readings, I.upsert_feed_into_readings,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_storing_rollups_reads_the_readings_once(spark, sf0001):
    from stratus.plans import rollups

    plan = rollups.materialize_daily_temperature(spark, sf0001, "2021-06-01T00:00:00Z")._jdf.queryExecution()
    assert plan.sparkPlan().toString().count("hourly_readings.parquet") == 1


def test_served_rollups_drop_stored_periods_before_deduplication(spark, sf0001):
    from stratus.plans import rollups

    plan = rollups.daily_temperature_served(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    # The plan is printed from its result down: the last anti-join comes below the aggregates.
    assert plan.rindex("LeftAnti") > plan.rindex("Aggregate")

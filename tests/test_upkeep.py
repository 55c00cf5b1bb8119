"""Jobs that keep the stored tables in order."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratus.plans import upkeep
from stratus.plans.catalog import table
from stratus.schemas import FEED_SCHEMA, READING_COLUMNS
from stratus.sources import feed
from stratus.sources.releases import Release
from stratus.sources.repair import repaired_value
from tests.compare import assert_same

# A made-up reading as a message holds it.
READING = {
    "wsid": "000001:00001", "year": 2021, "month": 12, "day": 1, "hour": 5, "temperature": 1.5, "dewpoint": 0.5,
    "pressure": 1000.1, "windDirection": 90, "windSpeed": 2.5, "skyCondition": 3, "skyConditionText": 'few "é" \\ clouds',
    "oneHourPrecip": 0.1, "sixHourPrecip": 0.7,
}
SNAKE = {"windDirection": "wind_direction", "skyConditionText": "sky_condition_text", "oneHourPrecip": "one_hour_precip"}


def _value(**changes) -> str:
    return json.dumps({k: v for k, v in (READING | changes).items() if v is not ...}, ensure_ascii=False)


def test_only_names_and_quotes_are_repaired(spark):
    snake = json.dumps({SNAKE.get(name, name): value for name, value in READING.items()})
    cases = {
        snake: True,
        _value(temperature="-1.25e1", hour="7"): True,
        _value(wind_speed="calm"): None,  # sound as it is: not looked at
        _value(temperature="1.5", wind_speed="calm"): True,  # the camelCase field is there, so the other stays unread
        _value(windSpeed="calm", wind_speed=3): False,
        _value(hour="7.0"): False,
        _value(hour=" 7"): False,
        _value(hour="07"): False,
        _value(temperature="NaN"): False,
        _value(temperature="1e999"): False,
        _value(temperature=None, hour="7"): False,
        _value(temperature=..., hour="7"): False,
        _value(wsid=1, hour="7"): False,
        _value(hour="7")[:-1]: False,
        _value(hour="7")[:-1] + ', "hour": 8}': False,
        "[" * 5000: False,
        "": False,
        None: False,
    }
    at = dt.datetime(2021, 12, 2)
    rows = [("t", 0, i, at, None, value) for i, value in enumerate(cases)]
    found = {row.offset: row for row in upkeep.repair(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert [None if i not in found else found[i].reason is None for i in range(len(cases))] == list(cases.values())
    assert found[0].sky_condition_text == READING["skyConditionText"] and found[0].wind_direction == 90
    assert (found[1].temperature, found[1].hour) == (-12.5, 7)
    assert all(found[i].sent == value and found[i].fault for i, value in enumerate(cases) if i in found)


def test_numbers_keep_their_digits():
    value = _value(temperature="12345678901234567890.10", hour="7")
    assert '"temperature":12345678901234567890.10,' in repaired_value(value)


def test_repaired_readings_never_replace_later_ones(spark, scratch):
    at = dt.datetime(2021, 12, 2)
    rows = [
        ("t", 0, 1, at, None, _value(temperature="1.0")),
        ("t", 0, 2, at + dt.timedelta(hours=1), None, _value(temperature=2.0)),
        ("t", 0, 3, at, None, _value(temperature="3.0", hour=6)),
        ("t", 0, 4, at, None, "broken"),
    ]
    messages = spark.createDataFrame(rows, FEED_SCHEMA)
    stored = feed.admitted(messages).select(*READING_COLUMNS, feed.feed_arrival().alias("arrival"))
    upkeep.tables.upsert(spark, stored, f"{scratch}/hourly", upkeep.READING_KEY, ["arrival"], upkeep.MONTHS)
    for _ in range(2):
        found = upkeep.merge_repaired(spark, messages, f"{scratch}/hourly", f"{scratch}/rejects")
        assert sorted(row.offset for row in found.collect()) == [1, 3]
        hourly = spark.read.parquet(f"{scratch}/hourly").select("hour", "temperature").collect()
        assert sorted(map(tuple, hourly)) == [(5, 2.0), (6, 3.0)]
        assert [row.value for row in spark.read.parquet(f"{scratch}/rejects").collect()] == ["broken"]


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_compaction_and_statistics_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(upkeep.compact_hourly_table(spark, folder), folder, upkeep.COMPACT_HOURLY_TABLE_SQL)
    assert_same(upkeep.refresh_temperature_statistics(spark, folder), folder, upkeep.REFRESH_TEMPERATURE_STATISTICS_SQL)
    rejects = table(spark, folder, "feed_messages").count() - feed.admitted(table(spark, folder, "feed_messages")).count()
    assert 0 < upkeep.repair_rejected_messages(spark, folder).count() < rejects


def test_compaction_in_steps_equals_one_and_serves_stations_without_a_shuffle(spark, sf0001, scratch):
    deliveries, name = table(spark, sf0001, "hourly_readings"), f"steps_{uuid.uuid4().hex}"
    middle = deliveries.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    for part in (deliveries.where(F.col("seq") <= middle), deliveries.where(F.col("seq") > middle), deliveries):
        upkeep.compact(spark, part, name, scratch)
    assert_same(spark.read.parquet(f"{scratch}/history"), sf0001, upkeep.COMPACT_HOURLY_TABLE_SQL)
    latest = f"select {', '.join(READING_COLUMNS)}, max(seq) as seq from hourly_readings group by all"
    latest = f"select * from ({latest}) qualify row_number() over (partition by wsid, year, month, day, hour order by seq desc) = 1"
    assert_same(spark.table(name).select(*READING_COLUMNS, "seq"), sf0001, latest)

    by_station = Window.partitionBy("wsid").orderBy("newest_first")
    ranked = spark.table(name).withColumn("place", F.row_number().over(by_station))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange" not in plan


def test_refreshed_statistics_stay_as_they_are(spark, sf0001, scratch):
    messages, results = table(spark, sf0001, "feed_messages"), []
    for _ in range(2):
        upkeep.refresh_statistics(spark, scratch, messages)
        days = Release(spark, scratch).read("daily_statistics")
        results.append(days.agg(F.count("*"), F.bit_xor(F.xxhash64(*sorted(days.columns)))).first())
    assert results[0] == results[1] and results[0][0] > 0

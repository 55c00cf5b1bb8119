"""Jobs over large tables move each row as seldom as they can, and share rows out evenly."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stratus.operators import learning, precipitation
from stratus.operators.rollups import deliveries_of
from stratus.operators.temperature import current_temperatures
from stratus.operators.versions import replaced_versions, with_versions
from stratus.plans.catalog import readings
from stratus.plans.requests import answer_current_requests, answer_precipitation_requests, answer_temperature_requests
from stratus.schemas import DAY_KEY, READING_KEY
from stratus.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_partitioned_table_is_written_after_one_move(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(tables, "FILE_ROWS", 100)
    rows = readings(spark, sf0001)
    latest = tables.latest_in_files(rows, READING_KEY, ["seq"], ["year", "month"])
    assert _plan(latest).count("Exchange hashpartitioning") == 1
    latest.write.partitionBy("year", "month").parquet(f"{scratch}/latest")
    stored = spark.read.parquet(f"{scratch}/latest").select(*READING_KEY, "seq")
    wanted = rows.groupBy(*READING_KEY).agg(F.max("seq").alias("seq"))
    assert stored.exceptAll(wanted).isEmpty() and wanted.exceptAll(stored).isEmpty()


def test_replaced_versions_are_found_in_one_move(spark, sf0001):
    assert _plan(replaced_versions(with_versions(readings(spark, sf0001)))).count("Exchange hashpartitioning") == 1


def test_clusters_are_made_from_stored_profiles(spark, sf0001):
    files = learning.climate_clusters(readings(spark, sf0001)).inputFiles()
    assert files and not any("hourly_readings" in file for file in files)


def test_station_series_are_not_merged_into_few_tasks(spark, sf0001):
    assert "REPARTITION_BY_NUM" in _plan(precipitation.heaviest_by_duration(readings(spark, sf0001)))


def test_running_totals_give_the_means_of_the_past(spark):
    # A made-up station with a gap of ten days.
    hours = [h for h in range(24 * 60) if not 24 * 20 <= h < 24 * 30]
    rows = [("a", 2020, 1 + h // 24 // 28, 1 + h // 24 % 28, h % 24, float(h * 7 % 31), h) for h in hours]
    made_up = spark.createDataFrame(rows, "wsid string, year int, month int, day int, hour int, temperature double, seq long")
    inputs, names = learning._forecast_inputs(made_up, [2020])
    assert "-719" not in _plan(inputs)
    found = [(int(row["time"].timestamp()) // 3600, row) for row in inputs.orderBy("time").collect()]
    for at, row in found[::50]:
        for name, span in zip(names[1:4], (24, 168, 720)):
            past = [other["temperature"] for hour, other in found if at - span < hour <= at]
            assert abs(row[name] - sum(past) / len(past)) < 1e-9


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are between large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("max_broadcast", [0, 1_000_000])
def test_readings_of_requested_periods_move_once_and_are_not_merged_into_few_tasks(spark, sf0001, max_broadcast, no_broadcast):
    rows, asked = readings(spark, sf0001), readings(spark, sf0001).where("day = 3")
    current = current_temperatures(deliveries_of(asked, rows, DAY_KEY, max_broadcast))
    assert _plan(current).count("REPARTITION_BY_NUM") == 1
    assert not re.search(r"Exchange hashpartitioning\([^)]*hour", _plan(current))
    wanted = current_temperatures(rows.where("day = 3"))
    assert current.exceptAll(wanted).isEmpty() and wanted.exceptAll(current).isEmpty()


def test_requests_share_readings_out_evenly(spark, sf0001):
    for job in (answer_temperature_requests, answer_precipitation_requests):
        plan = _plan(job(spark, sf0001))
        assert plan.count("REPARTITION_BY_NUM") == 2 and not re.search(r"Exchange hashpartitioning\([^)]*hour", plan)
    assert _plan(answer_current_requests(spark, sf0001)).count("REPARTITION_BY_NUM") == 1


@pytest.mark.parametrize("partition_by", [(), ("year",)])
def test_first_rows_of_a_table_are_written_once(spark, scratch, monkeypatch, partition_by):
    copies = []
    monkeypatch.setattr(tables, "_replace", lambda *args: copies.append(args))
    # Made-up rows with a key that comes twice, a row that comes twice, and nulls in every column.
    rows = [("a", 2020, 1), ("a", 2020, 3), ("a", 2020, 2), ("b", None, 1), ("b", None, 1), (None, 2021, None), ("", 2021, 5)]
    made_up = spark.createDataFrame(rows, "wsid string, year int, v int")
    tables.upsert(spark, made_up.where("false"), f"{scratch}/table", ["wsid", "year"], ["v"], partition_by)
    assert partition_by == () or not tables.exists(spark, f"{scratch}/table")
    tables.upsert(spark, made_up, f"{scratch}/other", ["wsid", "year"], ["v"], partition_by)
    found = spark.read.parquet(f"{scratch}/other").select("wsid", "year", "v").collect()
    assert not copies and set(map(tuple, found)) == {("a", 2020, 3), ("b", None, 1), (None, 2021, None), ("", 2021, 5)}
    assert len(found) == 4


def test_merged_rows_are_copied_by_tasks_of_a_set_size(spark, scratch, monkeypatch):
    setting = "spark.sql.files.maxPartitionBytes"
    monkeypatch.setattr(tables, "COPY_BYTES", "1k")
    spark.range(1000).repartition(12).write.parquet(f"{scratch}/staged")
    before = spark.conf.get(setting)
    copied = tables._in_small_splits(spark, f"{scratch}/staged")
    assert copied.rdd.getNumPartitions() == 12 and copied.count() == 1000
    assert spark.conf.get(setting) == before

"""Requests for rollups, answered in order of arrival and stored once."""

from __future__ import annotations

import pytest

from stratus.plans import rollups
from stratus.plans.catalog import table
from tests.compare import assert_same

NAMES = {"daily": "daily_temp_rollups", "monthly": "monthly_temp_rollups", "annual": "annual_precip_rollups"}


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_requested_rollups_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(rollups.store_requested_rollups(spark, folder), folder, rollups.STORE_REQUESTED_ROLLUPS_SQL)


def test_a_second_run_finds_everything_stored(spark, sf0001, scratch):
    rollups.copy_rollups(spark, sf0001, scratch)
    before = {name: table(spark, sf0001, name).count() for name in NAMES.values()}
    requests, readings = table(spark, sf0001, "query_requests"), table(spark, sf0001, "hourly_readings")
    first = rollups.answer_and_store(spark, requests, readings, scratch)
    written = {row["grain"]: row["count"] for row in first.where("written").groupBy("grain").count().collect()}
    for grain, name in NAMES.items():
        stored = spark.read.parquet(f"{scratch}/{name}")
        assert stored.count() == before[name] + written.get(grain, 0)
        old = table(spark, sf0001, name)
        assert old.exceptAll(stored.select(*old.columns)).count() == 0
    again = rollups.answer_and_store(spark, requests, readings, scratch)
    assert written and again.where("written").count() == 0

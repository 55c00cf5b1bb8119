"""Stored tables are found by name, right after each write."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from stratus.operators.precipitation import rolling_precipitation
from stratus.schemas import DAY_KEY
from stratus.sources import tables
from stratus.streaming.feed_jobs import feed_daily_precipitation

FIELDS = {"wsid": "string", "year": "int", "month": "int", "day": "int"}


def _rows(spark, name: str, values: list[tuple]):
    """Rows of a weather table with the given station, year, month and day; other columns null."""
    columns, _, _ = tables.WEATHER_TABLES[name]
    given = spark.createDataFrame(values, ", ".join(f"{n} {t}" for n, t in FIELDS.items()))
    empty = spark.createDataFrame([], columns)
    return given.select(
        *[(F.col(f.name) if f.name in FIELDS else F.lit(None)).cast(f.dataType).alias(f.name) for f in empty.schema]
    )


@pytest.mark.parametrize("name", [name for name, (_, _, parts) in tables.WEATHER_TABLES.items() if parts])
def test_every_stored_row_is_read_by_name(spark, scratch, name):
    database = f"named_{uuid.uuid4().hex[:8]}"
    tables.create_tables(spark, database, scratch)
    _, key, parts = tables.WEATHER_TABLES[name]
    assert tables.read_table(spark, f"{database}.{name}").count() == 0
    first = [("a", 2020, 1, 1), ("b", 2020, 1, 1), ("a", 2021, 12, 31), ("a", None, None, 1)]
    tables.upsert(spark, _rows(spark, name, first), f"{scratch}/{name}", key, partition_by=parts)
    assert tables.read_table(spark, f"{database}.{name}").count() == 4
    later = [("a", 2020, 1, 1), ("c", 1999, 13, 5)]
    tables.upsert(spark, _rows(spark, name, later), f"{scratch}/{name}", key, partition_by=parts)
    found = tables.read_table(spark, f"{database}.{name}").select("wsid", "year").collect()
    assert sorted(map(str, found)) == sorted(f"Row(wsid='{w}', year={y})" for w, y, *_ in [*first, later[1]])
    with pytest.raises(ValueError, match="partitioned by"):
        tables.upsert(spark, _rows(spark, name, first), f"{scratch}/{name}", key, partition_by=["wsid"])


def test_tables_get_a_second_name_with_all_their_rows(spark, scratch):
    one, two = (f"named_{uuid.uuid4().hex[:8]}" for _ in range(2))
    tables.create_tables(spark, one, scratch)
    path, (_, key, parts) = f"{scratch}/annual_precip_rollups", tables.WEATHER_TABLES["annual_precip_rollups"]
    tables.upsert(spark, _rows(spark, "annual_precip_rollups", [("a", 2020, 1, 1)]), path, key, partition_by=parts)
    tables.create_tables(spark, two, scratch)
    assert spark.table(f"{two}.annual_precip_rollups").count() == 1
    tables.upsert(spark, _rows(spark, "annual_precip_rollups", [("a", 2021, 1, 1)]), path, key, partition_by=parts)
    assert spark.table(f"{one}.annual_precip_rollups").count() == 2 == spark.table(f"{two}.annual_precip_rollups").count()


def test_an_absurd_reading_does_not_stop_rolling_totals(spark):
    rows = [("a", 2020, 1, day, value) for day, value in ((1, 1e30), (2, 1e30), (3, 1.0))] + [("b", 2020, 1, 1, None)]
    daily = feed_daily_precipitation(spark.createDataFrame(rows, "wsid string, year int, month int, day int, one_hour_precip double"))
    rolled = {(r["wsid"], r["date"].day): r["precip_7day"] for r in rolling_precipitation(daily.select(*DAY_KEY, "precip_tenths")).collect()}
    assert rolled[("a", 3)] == rolled[("a", 1)] > 1e17 and rolled[("b", 1)] is None

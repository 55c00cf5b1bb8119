"""Archive and feed ingest: SQL checks, partition of input into accepted and rejected,
round trips through the message format, and idempotent table writes."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from stratus.plans import ingest as I
from stratus.schemas import FEED_SCHEMA, READING_COLUMNS
from stratus.sources import archive, feed, sinks, tables
from tests.compare import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (I.load_archive_readings, I.LOAD_ARCHIVE_READINGS_SQL),
        (I.decode_feed_messages, I.DECODE_FEED_MESSAGES_SQL),
        (I.upsert_feed_into_readings, I.UPSERT_FEED_INTO_READINGS_SQL),
        (I.load_station_list, I.LOAD_STATION_LIST_SQL),
    ],
    ids=["load_archive_readings", "decode_feed_messages", "upsert_feed_into_readings", "load_station_list"],
)
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_ingest_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), folder, sql)


def test_every_archive_data_line_is_accepted_or_rejected(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/archive_lines.parquet")
    data = archive.data_lines(lines)
    acc = archive.accepted_lines(lines).select("file_name", "line_no")
    rej = archive.archive_rejects(lines)
    assert rej.where(F.length("reason") == 0).count() == 0
    assert acc.join(rej, ["file_name", "line_no"]).count() == 0
    assert acc.count() + rej.count() == data.count()
    assert rej.where(~F.col("file_name").endswith(".csv.gz")).count() == 0


def test_every_message_is_admitted_or_rejected(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    ok = feed.admitted(msgs).select("topic", "partition", "offset")
    bad = feed.rejects(msgs)
    assert ok.join(bad, ["topic", "partition", "offset"]).count() == 0
    assert ok.count() + bad.count() == msgs.count()


# Made-up archive lines for the test: (line, accepted).
ARCHIVE_CASES = [
    ("451230:00017,2020,06,15,00,18.4,9.3,1008.6,230,3.4,5,0.0,0.0", True),
    ("451230:00017,2020,06,15,00,18.4,9.3,1008.6,230,3.4,5,0.0,0.0,extra", True),
    ("451230:00017,2020,13,15,00,18.4,9.3,1008.6,230,3.4,5,0.0,0.0", True),
    ("451230:00017,2020,06,15,00,-999.9,9.3,1008.6,230,3.4,5,0.0,0.0", True),
    ("451230:00017,2020,06,15, 07,18.4,9.3,1008.6,230,3.4,5,0.0,0.0", True),
    ("451230:00017,2020,06,15,00,18.4,9.3,1008.6,230,3.4,5,0.0,0.0\r", True),
    ("451230:00017,2020,06,15,00,18.4,9.3,1008.6,230,3.4,5,0.0,0.0\r\r", False),
    ("451230:00017,2020,06,15,01\r,18.4,9.3,1008.6,230,3.4,5,0.0,0.0", False),
    ("451230:00017,2020,06,15,00,18.4,9.3,1008.6,230,3.4,5,0.0", False),
    ("wsid,year,month,day,hour,temperature,dewpoint,pressure,wind_direction,wind_speed,sky_condition,one_hour_precip,six_hour_precip", False),
    ("", False),
    ("451230:00017,2020,06,15,1.0,18.4,9.3,1008.6,230,3.4,5,0.0,0.0", False),
    ("451230:00017,2020,06,15,00,NaN,9.3,1008.6,230,3.4,5,0.0,0.0", False),
    ("451230:00017,2020,06,15,00,,9.3,1008.6,230,3.4,5,0.0,0.0", False),
    ("451230:00017,2020,06,15,00,1d,9.3,1008.6,230,3.4,5,0.0,0.0", False),
    ("451230:00017,2020,06,15,00,Infinity,9.3,1008.6,230,3.4,5,0.0,0.0", False),
]


def test_archive_line_rules(spark):
    rows = [("a.csv.gz", i + 2, line) for i, (line, _) in enumerate(ARCHIVE_CASES)]
    rows.append(("a.csv.gz", 1, "﻿451230:00017,2020,06,15,05,12.9,8.8,1009.1,215,2.6,8,0.0,0.0"))
    rows.append(("b.txt", 1, ARCHIVE_CASES[0][0]))
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in archive.parse_lines(archive.data_lines(lines)).collect()}
    for i, (line, ok) in enumerate(ARCHIVE_CASES):
        assert (got[i + 2]["reason"] is None) == ok, (line, got[i + 2]["reason"])
    assert got[1]["reason"] is None and got[1]["wsid"] == "451230:00017" and got[1]["hour"] == 5
    assert got[2]["sky_condition_text"] == "" and got[2]["temperature"] == 18.4
    assert got[6]["hour"] == 7
    assert len(got) == len(ARCHIVE_CASES) + 1


def _msg(value, offset=0):
    return ("t", 0, offset, None, None, value)


# A made-up, well-formed message; the cases below corrupt it on purpose.
GOOD = (
    '{"wsid":"451230:00017","year":2020,"month":6,"day":15,"hour":0,"temperature":18.4,'
    '"dewpoint":9.3,"pressure":1008.6,"windDirection":230,"windSpeed":3.4,"skyCondition":5,'
    '"skyConditionText":"","oneHourPrecip":0.0,"sixHourPrecip":0.0}'
)

FEED_CASES = [
    (GOOD, True),
    (GOOD.replace('"temperature":18.4', '"temperature":18'), True),
    (GOOD.replace("}", ',"extra":1}'), True),
    (GOOD.replace('"year":2020', '"year":"2020"'), False),
    (GOOD.replace('"hour":0', '"hour":0.0'), False),
    (GOOD.replace('"hour":0', '"hour":2.5'), False),
    (GOOD.replace('"temperature":18.4', '"temperature":NaN'), False),
    (GOOD.replace('"temperature":18.4', '"temperature":Infinity'), False),
    (GOOD.replace('"temperature":18.4', '"temperature":null'), False),
    (GOOD.replace('"wsid":"451230:00017"', '"wsid":451230'), False),
    (GOOD.replace('"windDirection"', '"wind_direction"'), False),
    (GOOD.replace('"year":2020,', ""), False),
    (GOOD[:60], False),
    ("", False),
    ("<html><body>502 Bad Gateway</body></html>", False),
    (None, False),
    ("[1,2]", False),
    ("\n\t" + GOOD + " \r\n", True),
    (GOOD + " xyz", False),
    (GOOD + GOOD, False),
    (GOOD + "}", False),
    (GOOD + "]", False),
    (GOOD + "," + GOOD, False),
    (GOOD + ',"w":1', False),
    (GOOD + "] x", False),
]


def test_feed_message_rules(spark):
    msgs = spark.createDataFrame([_msg(v, i) for i, (v, _) in enumerate(FEED_CASES)], FEED_SCHEMA)
    got = {r["offset"]: r for r in feed.decode(msgs).collect()}
    for i, (value, ok) in enumerate(FEED_CASES):
        assert (got[i]["reason"] is None) == ok, (value, got[i]["reason"])
        if not ok:
            assert got[i]["reason"]
    assert got[1]["temperature"] == 18.0 and got[0]["sky_condition_text"] == ""


def test_replayed_archive_decodes_to_parsed_values(spark, sf001):
    replay = I.replay_archive_to_feed(spark, sf001)
    msgs = replay.select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), "key", "value", "file_name", "line_no",
    )
    decoded = feed.decode(msgs)
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    acc = archive.accepted_lines(spark.read.parquet(f"{sf001}/archive_lines.parquet"))
    diff = decoded.select("file_name", "line_no", *READING_COLUMNS).exceptAll(acc)
    assert diff.count() == 0
    assert decoded.count() == acc.count()


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_published_readings_decode_unchanged(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    readings = spark.read.parquet(f"{folder}/hourly_readings.parquet")
    out = sinks.readings_to_messages(readings)
    msgs = out.select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), "seq",
        F.col("seq").alias("offset"), F.current_timestamp().alias("timestamp"), "key", "value",
    )
    decoded = feed.decode(msgs)
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    back = decoded.select(*READING_COLUMNS, "seq")
    complete = readings.dropna(how="any")
    assert back.exceptAll(complete).count() == 0 and complete.exceptAll(back).count() == 0


def test_scan_archive_reads_only_data_files(spark, scratch):
    folder = os.path.join(scratch, "archive")
    os.makedirs(os.path.join(folder, "nested"))
    with gzip.open(os.path.join(folder, "a.csv.gz"), "wt") as f:
        f.write(ARCHIVE_CASES[0][0] + "\n\n" + ARCHIVE_CASES[2][0] + "\n")
    with gzip.open(os.path.join(folder, "nested", "c.csv.gz"), "wt") as f:
        f.write(ARCHIVE_CASES[0][0] + "\n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write(ARCHIVE_CASES[0][0])
    lines = archive.scan_archive(spark, folder).orderBy("line_no").collect()
    assert [(r["file_name"], r["line_no"], r["line"]) for r in lines] == [
        ("a.csv.gz", 1, ARCHIVE_CASES[0][0]),
        ("a.csv.gz", 2, ""),
        ("a.csv.gz", 3, ARCHIVE_CASES[2][0]),
    ]


def test_load_archive_and_merge_feed_are_idempotent(spark, scratch, sf0001):
    folder = os.path.join(scratch, "archive")
    os.makedirs(folder)
    src = spark.read.parquet(f"{sf0001}/archive_lines.parquet").where(F.col("file_name").endswith(".csv.gz"))
    for name in [r["file_name"] for r in src.select("file_name").distinct().collect()][:3]:
        text = [r["line"] for r in src.where(F.col("file_name") == name).orderBy("line_no").collect()]
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8", newline="") as f:
            f.write("\n".join(text) + "\n")
    table_path, rejects_path = os.path.join(scratch, "hourly"), os.path.join(scratch, "rejects")
    I.load_archive(spark, folder, table_path, rejects_path)
    first = spark.read.parquet(table_path).select(*READING_COLUMNS)
    snapshot = first.collect()
    expected = archive.archive_readings(archive.scan_archive(spark, folder))
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    I.load_archive(spark, folder, table_path, rejects_path)
    again = spark.read.parquet(table_path).select(*READING_COLUMNS)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, snapshot), key=repr)
    assert spark.read.parquet(rejects_path).count() == archive.archive_rejects(archive.scan_archive(spark, folder)).count()

    msgs = spark.read.parquet(f"{sf0001}/feed_messages.parquet")
    I.merge_feed(spark, msgs, table_path, os.path.join(scratch, "feed_rejects"))
    merged = spark.read.parquet(table_path).select(*READING_COLUMNS).collect()
    I.merge_feed(spark, msgs, table_path, os.path.join(scratch, "feed_rejects"))
    twice = spark.read.parquet(table_path).select(*READING_COLUMNS).collect()
    assert sorted(map(tuple, merged), key=repr) == sorted(map(tuple, twice), key=repr)
    assert spark.read.parquet(os.path.join(scratch, "feed_rejects")).count() == feed.rejects(msgs).count()


def test_kafka_records_become_feed_messages(spark):
    records = spark.createDataFrame(
        [(bytearray(b"451230:00017"), bytearray(GOOD.encode()), "weather-raw", 2, 7, None, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    msgs = feed.kafka_messages(records)
    assert msgs.schema == FEED_SCHEMA
    row = feed.admitted(msgs).first()
    assert (row["wsid"], row["offset"], row["temperature"]) == ("451230:00017", 7, 18.4)


def test_stored_hourly_table_feeds_the_reports(spark, sf0001, scratch):
    from stratus.operators import temperature
    from stratus.sources import tables

    msgs = spark.read.parquet(f"{sf0001}/feed_messages.parquet")
    path = os.path.join(scratch, "hourly")
    I.merge_feed(spark, msgs, path)
    stored = tables.hourly_as_deliveries(spark.read.parquet(path))
    from stratus.streaming import feed_jobs

    expected = temperature.daily_temperature(feed_jobs.feed_readings(msgs).withColumn("seq", F.lit(0).cast("long")))
    got = temperature.daily_temperature(stored)
    assert got.count() == expected.count() > 0
    assert got.select("wsid", "year", "month", "day", "high", "low").exceptAll(
        expected.select("wsid", "year", "month", "day", "high", "low")).count() == 0


def test_daily_temperature_json_export_round_trip(spark, sf001, scratch):
    from stratus.operators import temperature

    out = os.path.join(scratch, "export")
    I.export_daily_temperature(spark, sf001, out)
    back = spark.read.json(out, schema="wsid string, year int, month int, day int, high double, low double, "
                                       "mean double, variance double, stdev double")
    daily = temperature.daily_temperature(spark.read.parquet(f"{sf001}/hourly_readings.parquet"))
    assert back.count() == daily.count()
    assert back.select("wsid", "year", "month", "day").distinct().count() == back.count()
    assert back.exceptAll(daily).count() == 0


def test_command_line_runs_a_job(spark, sf0001, scratch):
    from stratus.__main__ import available_jobs, main

    assert "daily_temperature" in available_jobs() and "feed_stream" not in available_jobs()
    out = os.path.join(scratch, "cli")
    main(["run", "wettest_days_top_k", sf0001, out, "--param", "k=2"])
    rows = spark.read.parquet(out).collect()
    assert rows and all(len(r["top"]) <= 2 for r in rows)


def test_create_tables_never_drops_data(spark, sf0001, scratch):
    from stratus.sources import tables

    location = os.path.join(scratch, "tables")
    first = I.create_weather_tables(spark, sf0001, location)
    listed = {r["table"]: r for r in first.collect()}
    assert set(listed) >= {"hourly_readings", "weather_stations", "sky_codes", "daily_temp_rollups",
                           "monthly_temp_rollups", "annual_precip_rollups"}
    assert listed["sky_codes"]["rows"] == 20 and listed["weather_stations"]["rows"] > 0
    spark.sql(f"insert into weather.daily_temp_rollups values ('x', 2020, 1, 1, 1.0, 0.0, 0.5, 0.25, 0.5)")
    tables.create_tables(spark, "weather", location)
    assert spark.table("weather.daily_temp_rollups").where("wsid = 'x'").count() == 1
    again = {r["table"]: r["rows"] for r in I.create_weather_tables(spark, sf0001, location).collect()}
    assert again["weather_stations"] == listed["weather_stations"]["rows"]


def test_scan_archive_numbers_lines_across_blocks(spark, scratch):
    # Made-up plain archive file large enough to be split into several blocks.
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    lines = [f"{i:06d}:00001,2020,01,01,00,{i % 50}.5,1.0,1000.0,10,1.0,1,0.0,0.0" for i in range(60000)]
    lines[5] = "header\r"
    lines[7] = ""
    with open(os.path.join(folder, "plain.csv"), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        got = archive.scan_archive(spark, folder, ".csv")
        assert got.rdd.getNumPartitions() > 3
        rows = got.orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["line_no"] for r in rows] == list(range(1, 60001))
    assert [r["line"] for r in rows] == lines


def test_publish_to_files_round_trip(spark, sf0001, scratch):
    readings = spark.read.parquet(f"{sf0001}/hourly_readings.parquet")
    out = os.path.join(scratch, "published")
    sinks.publish(sinks.readings_to_messages(readings), "weather-raw", sink_format="json", path=out)
    back = spark.read.json(out, schema="key string, value string, topic string")
    assert back.where(F.col("topic") != "weather-raw").count() == 0
    msgs = back.select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), "key", "value",
    )
    decoded = feed.decode(msgs)
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    assert decoded.where(F.col("key") != F.col("wsid")).count() == 0
    complete = readings.dropna(how="any").select(*READING_COLUMNS)
    got = decoded.select(*READING_COLUMNS)
    assert got.exceptAll(complete).count() == 0 and complete.exceptAll(got).count() == 0


@pytest.mark.parametrize("partition_by", [(), ("year",)])
def test_interrupted_write_is_finished_by_the_next(spark, scratch, monkeypatch, partition_by):
    path = f"{scratch}/readings"
    old = spark.createDataFrame([("a", 2020, 1), ("b", 2021, 1)], "wsid string, year int, v int")
    tables.upsert(spark, old, path, ["wsid"], partition_by=partition_by)

    def stopped(spark, path, staged, partition_by, columns):
        # The old files are gone and the new ones not yet there.
        spark.createDataFrame([], spark.read.parquet(path).schema).write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(path)
        raise RuntimeError("stopped")

    new = spark.createDataFrame([("a", 2020, 2), ("c", 2021, 2)], "wsid string, year int, v int")
    if partition_by:
        new = new.union(old.where("wsid = 'b'"))
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_replace", stopped)
        with pytest.raises(RuntimeError):
            tables.upsert(spark, new, path, ["wsid"], partition_by=partition_by)
    assert spark.read.parquet(path).count() == 0
    tables.upsert(spark, new.where("wsid = 'c'"), path, ["wsid"], partition_by=partition_by)
    got = {(r["wsid"], r["v"]) for r in spark.read.parquet(path).collect()}
    assert got == {("a", 2), ("b", 1), ("c", 2)}
    assert tables.finish_interrupted_writes(spark, path) == 0


def test_tables_refuse_a_second_location(spark, scratch):
    tables.create_tables(spark, "placed_once", f"{scratch}/one")
    tables.create_tables(spark, "placed_once", f"{scratch}/one")
    with pytest.raises(ValueError, match="already exists"):
        tables.create_tables(spark, "placed_once", f"{scratch}/two")

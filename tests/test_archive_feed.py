"""Sending readings through the feed, and the stream that keeps two tables in step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratus.plans import streams as SM
from stratus.schemas import FEED_SCHEMA, READING_COLUMNS
from stratus.sources import archive, sinks, tables
from stratus.streaming import feed_jobs
from tests.compare import assert_same


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_archive_sent_through_the_feed_matches_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(SM.archive_through_feed(spark, folder), folder, SM.ARCHIVE_THROUGH_FEED_SQL)


def test_failed_sends_are_logged_and_passed_over(spark, scratch):
    messages = [("a", "one"), ("b", "x" * 50), (None, "two"), ("c", None), ("a", "one")]
    df = spark.createDataFrame(messages, "key string, value string").repartition(2)
    sinks.send_each(df, sinks.FileTopic(f"{scratch}/topic", "t", max_bytes=20), f"{scratch}/failed")
    sent = spark.read.schema(FEED_SCHEMA).parquet(f"{scratch}/topic")
    assert sorted(str(r["key"]) + r["value"] for r in sent.collect()) == ["Nonetwo", "aone", "aone"]
    assert sent.select("partition", "offset").distinct().count() == 3
    failed = {r["key"]: r["error"] for r in spark.read.parquet(f"{scratch}/failed").collect()}
    assert set(failed) == {"b", "c"} and "longer than 20" in failed["b"] and "needs a value" in failed["c"]


@pytest.mark.parametrize("stopped_in", ["upsert", "_replace"])
def test_no_message_counts_twice_after_a_crash(spark, scratch, monkeypatch, stopped_in):
    # Made-up readings of two days, 0.5 mm each, in three files with hours that repeat.
    reading = {name: 1 for name in READING_COLUMNS} | {"wsid": "s", "sky_condition_text": "", "year": 2020, "one_hour_precip": 0.5}
    for piece in range(3):
        rows = [reading | {"day": 1 + hour % 2, "hour": hour, "temperature": float(piece)} for hour in range(6)]
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SM.READING_SCHEMA)
        rows = [tuple(float(r[n]) if t == "double" else r[n] for n, t in spark.createDataFrame([], schema).dtypes) for r in rows]
        readings = spark.createDataFrame(rows, schema).select("wsid", sinks.reading_message().alias("value"))
        readings.coalesce(1).select(
            F.lit("t").alias("topic"), F.lit(piece).alias("partition"), F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("timestamp"), F.col("wsid").alias("key"), "value",
        ).write.mode("append").parquet(f"{scratch}/topic")

    def run():
        source = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/topic")
        feed_jobs.ingest_with_totals_stream(
            source, f"{scratch}/hourly", f"{scratch}/daily", f"{scratch}/ck", trigger={"availableNow": True},
            partition_by=("year", "month"),
        ).awaitTermination()

    real, calls = getattr(tables, stopped_in), []

    def stop_once(*args, **kwargs):
        # The second write of the daily totals is done, but the job dies before it can say so.
        result = real(*args, **kwargs)
        path = args[2] if stopped_in == "upsert" else args[1]
        calls.append(path)
        if path.endswith("daily") and calls.count(path) == 2:
            raise RuntimeError("stopped")
        return result

    with monkeypatch.context() as patch:
        patch.setattr(tables, stopped_in, stop_once)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    daily = spark.read.parquet(f"{scratch}/daily").select("day", "messages", "precip_tenths", "precipitation").collect()
    assert sorted(map(tuple, daily)) == [(1, 9, 45, 4.5), (2, 9, 45, 4.5)]
    hourly = spark.read.parquet(f"{scratch}/hourly")
    assert hourly.count() == 6


def test_archive_lines_are_parsed_once_and_rejects_make_one_file_each(spark, scratch):
    # Made-up lines: sound, repeated, too short, without text, and of a file that holds no data.
    sound = "a,2020,01,01,05,1.5,0.5,1000.1,90,2.5,3,0.1,0.7"
    texts = [sound, sound, "short", "short", "", None, sound.replace("2020", "x")]
    rows = [(name, i, text) for name in ("a.csv.gz", "b.csv.gz", "notes.txt", None) for i, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    lines.write.parquet(f"{scratch}/archive_lines.parquet")
    parsed = SM._parsed_archive(spark, scratch, scratch)
    assert parsed.storageLevel.useDisk and not parsed.storageLevel.useMemory
    stored = spark.read.parquet(f"{scratch}/archive_rejects").select("file_name", "line_no", "line", "reason")
    assert len(stored.inputFiles()) == 2
    assert sorted(map(str, stored.collect())) == sorted(map(str, archive.archive_rejects(lines).collect()))
    accepted = parsed.where("reason is null").select("file_name", "line_no", *READING_COLUMNS)
    assert sorted(map(str, accepted.collect())) == sorted(map(str, archive.accepted_lines(lines).collect()))
    parsed.unpersist()


@pytest.mark.parametrize("job", [SM.backfill_archive_and_feed, SM.archive_through_feed])
def test_parsed_rows_are_not_copied_again_for_a_table(spark, sf0001, monkeypatch, job):
    copied, upsert = {}, tables.upsert

    def noted(spark, rows, path, *args, **options):
        copied[path.rpartition("/")[2]] = not options.get("in_files")
        upsert(spark, rows, path, *args, **options)

    monkeypatch.setattr(tables, "upsert", noted)
    job(spark, sf0001)
    assert not copied["hourly"] and not copied["feed_rejects"]

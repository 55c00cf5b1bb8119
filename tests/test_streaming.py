"""Streaming jobs: final tables equal their batch forms and SQL, across micro-batches,
stops and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stratus.plans import streams as SM
from stratus.schemas import FEED_SCHEMA, READING_COLUMNS
from stratus.sources import feed
from stratus.streaming import feed_jobs
from tests.compare import assert_same

CASES = [
    (SM.stream_ingest_readings, SM.STREAM_INGEST_READINGS_SQL),
    (SM.stream_daily_precipitation, SM.STREAM_DAILY_PRECIPITATION_SQL),
    (SM.stream_current_conditions, SM.STREAM_CURRENT_CONDITIONS_SQL),
    (SM.stream_daily_temperature, SM.STREAM_DAILY_TEMPERATURE_SQL),
    (SM.stream_late_message_counts, SM.STREAM_LATE_MESSAGE_COUNTS_SQL),
    (SM.stream_hourly_message_counts, SM.STREAM_HOURLY_MESSAGE_COUNTS_SQL),
    (SM.backfill_archive_and_feed, SM.BACKFILL_ARCHIVE_AND_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_stream_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), folder, sql)


def _split_feed(spark, folder, target, pieces):
    """Write the feed as ``pieces`` files in arrival order, to be streamed one by one."""
    msgs = spark.read.parquet(f"{folder}/feed_messages.parquet")
    ordered = msgs.withColumn("_piece", F.ntile(pieces).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("timestamp", "partition", "offset")))
    paths = []
    for i in range(1, pieces + 1):
        p = os.path.join(target, f"piece-{i:02d}")
        ordered.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(p)
        paths.append(p)
    return msgs, paths


def _source(spark, path):
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)


def test_streams_survive_restarts_and_equal_batch(spark, sf001, scratch):
    msgs, pieces = _split_feed(spark, sf001, os.path.join(scratch, "pieces"), 4)
    src = os.path.join(scratch, "source")
    os.makedirs(src)
    out = {k: os.path.join(scratch, k) for k in ["hourly", "precip", "current", "temp", "temp_state", "late", "counts"]}
    ck = {k: os.path.join(scratch, "ck-" + k) for k in out}

    def run_all():
        now = {"availableNow": True}
        qs = [
            feed_jobs.ingest_stream(_source(spark, src), out["hourly"], ck["hourly"], os.path.join(scratch, "rej"), now),
            feed_jobs.running_precipitation(_source(spark, src), out["precip"], ck["precip"], now),
            feed_jobs.current_conditions_stream(_source(spark, src), out["current"], ck["current"], now),
            feed_jobs.daily_temperature_stream(_source(spark, src), out["temp"], out["temp_state"], ck["temp"], now),
            feed_jobs.late_message_stream(_source(spark, src), out["late"], ck["late"], now),
            feed_jobs.hourly_count_stream(_source(spark, src), out["counts"], ck["counts"], now),
        ]
        for q in qs:
            q.awaitTermination()

    # Two pieces, stop, then the other two (which hold late messages for old hours).
    for i, piece in enumerate(pieces):
        for name in os.listdir(piece):
            if name.endswith(".parquet"):
                os.link(os.path.join(piece, name), os.path.join(src, f"{i:02d}-{name}"))
        if i in (1, 3):
            run_all()
    run_all()  # a restart with nothing new changes nothing

    adm = feed.admitted(msgs)

    def same(path, expected, cols):
        got = spark.read.parquet(path).select(*cols)
        exp = expected.select(*cols)
        assert got.count() == exp.count()
        assert got.exceptAll(exp).count() == 0, got.exceptAll(exp).limit(3).collect()

    same(out["hourly"], feed_jobs.feed_readings(msgs), READING_COLUMNS)
    precip = feed_jobs.feed_daily_precipitation(adm)
    same(out["precip"], precip, ["wsid", "year", "month", "day", "precip_tenths"])
    same(out["current"], feed_jobs.feed_current_conditions(adm), READING_COLUMNS)
    same(out["late"], feed_jobs.late_counts(feed_jobs.late_messages(adm)), ["wsid", "year", "month", "day", "late_messages"])
    same(out["counts"], feed_jobs.hourly_message_counts(msgs), ["topic", "partition", "arrival_hour", "messages", "rejected"])
    temp = spark.read.parquet(out["temp"])
    exp = feed_jobs.daily_stats(feed_jobs.feed_readings(msgs))
    joined = temp.join(exp.select("wsid", "year", "month", "day", F.col("mean").alias("m2"), F.col("variance").alias("v2")),
                       ["wsid", "year", "month", "day"], "full")
    assert joined.where(F.col("m2").isNull() | F.col("mean").isNull()).count() == 0
    assert joined.where(F.abs(F.col("mean") - F.col("m2")) > 1e-9).count() == 0
    assert joined.where(F.abs(F.col("variance") - F.col("v2")) > 1e-6).count() == 0
    assert spark.read.parquet(os.path.join(scratch, "rej")).count() == feed.rejects(msgs).count()


def test_preview_keeps_ten_rows_per_batch(spark, sf0001):
    rows = SM.stream_preview(spark, sf0001)
    per_batch = rows.groupBy("batch_id").count().collect()
    assert per_batch and all(r["count"] <= 10 for r in per_batch)


def test_console_preview_runs_to_completion(spark, sf0001):
    q = feed_jobs.preview_stream(SM.feed_stream(spark, sf0001), n=10, trigger={"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None
    assert sum(p["numInputRows"] for p in q.recentProgress) > 0


def test_feed_is_read_alike_from_a_file_and_a_folder(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/feed_messages.parquet").repartition(3).write.parquet(f"{scratch}/feed_messages.parquet")
    for job in (SM.stream_hourly_message_counts, SM.stream_daily_precipitation):
        one, other = (sorted(map(str, job(spark, folder).collect())) for folder in (sf0001, scratch))
        assert one and one == other
    with pytest.raises(AnalysisException):
        SM.stream_ingest_readings(spark, f"{scratch}/nothing")

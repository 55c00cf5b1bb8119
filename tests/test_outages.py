"""The watch for silent stations: any order of messages, restarts, and alerts."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.plans import streams as SM
from stratus.plans.catalog import table
from stratus.schemas import FEED_SCHEMA
from stratus.sources import feed
from stratus.streaming import outages
from tests.compare import assert_same


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_outages_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(SM.stream_station_outages(spark, folder), folder, SM.STREAM_STATION_OUTAGES_SQL)


def test_runs_do_not_depend_on_the_order_of_messages():
    rng = random.Random(3)
    for _ in range(200):
        times = [rng.randrange(200) for _ in range(rng.randrange(1, 30))]
        runs = np.zeros((0, 2), np.int64)
        for at in range(0, len(times), 4):
            runs = outages.joined_runs(runs, np.array(times[at : at + 4]), 10)
        ordered = sorted(times)
        gaps = [(a, b) for a, b in zip(ordered, ordered[1:]) if b - a > 10]
        assert list(zip(runs[:-1, 1].tolist(), runs[1:, 0].tolist())) == gaps
        assert runs[0, 0] == ordered[0] and runs[-1, 1] == ordered[-1]


def test_the_watch_restarts_without_loss_and_warns_of_silent_stations(spark, sf0001, scratch):
    messages = table(spark, sf0001, "feed_messages").withColumn("piece", F.pmod(F.xxhash64("offset", "partition"), F.lit(3)))

    def start(trigger):
        source = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        return outages.outage_stream(source, f"{scratch}/out", f"{scratch}/alerts", f"{scratch}/ck", trigger)

    for piece in range(3):
        messages.where(F.col("piece") == piece).drop("piece").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if piece < 2:
            start({"once": True}).awaitTermination()
    # Once the last messages are in, the timers go off: every station has been silent for years.
    watch = start({"processingTime": "1 second"})
    for _ in range(90):
        time.sleep(1)
        if watch.lastProgress and watch.lastProgress["batchId"] >= 3:
            break
    watch.stop()
    found = spark.read.parquet(f"{scratch}/out").select("wsid", F.inline("silences"))
    expected = SM.stream_station_outages(spark, sf0001).select("wsid", "last_seen", "back_at")
    assert found.exceptAll(expected).count() == 0 == expected.exceptAll(found).count()
    stations = spark.read.parquet(f"{scratch}/out").count()
    alerts = spark.read.parquet(f"{scratch}/alerts").groupBy("wsid").agg(F.max("last_seen").alias("last_seen"))
    newest = feed.admitted(messages).groupBy("wsid").agg(F.max("timestamp").alias("last_seen"))
    assert alerts.count() == stations and alerts.exceptAll(newest).count() == 0

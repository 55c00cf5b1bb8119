"""Partitioning and broadcast helpers."""

from __future__ import annotations

from stratus.operators.joins import has_at_most, small_side
from stratus.operators.partitioning import spread
from stratus.schemas import FEED_SCHEMA


def test_spread_widens_single_split_batches_only(spark, sf0001):
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(wide).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism * 2
    stream = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", "feed_messages*").parquet(sf0001)
    assert spread(stream) is stream


def test_small_side_broadcasts_only_within_the_bound(spark):
    small = spark.range(10)
    assert has_at_most(small, 10) and not has_at_most(small, 9)
    big = spark.range(1000).withColumnRenamed("id", "k")
    probe = spark.range(100000).withColumnRenamed("id", "k")
    plan_small = probe.join(small_side(big, max_rows=5000), "k")._jdf.queryExecution().optimizedPlan().toString()
    plan_big = probe.join(small_side(big, max_rows=10), "k")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan_small.lower()
    assert "broadcast" not in plan_big.lower()

"""Temperature statistics that combine: months and years follow from days, without the readings.

Besides count, extremes and mean, a period keeps ``spread``, the sum of squared distances from
its mean. Unlike a variance it can be carried over to the mean of a longer period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.schemas import DAY_KEY


def daily_statistics(readings: DataFrame) -> DataFrame:
    """The statistics of every station and day with a temperature; one row per reading comes in."""
    return (
        readings.where("temperature is not null")
        .groupBy(*DAY_KEY)
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.max("temperature").alias("high"),
            F.min("temperature").alias("low"),
            F.avg("temperature").alias("mean"),
            (F.var_pop("temperature") * F.count(F.lit(1))).alias("spread"),
        )
    )


def combined(periods: DataFrame, key: Sequence[str]) -> DataFrame:
    """The statistics of longer periods (``key``) from those of the shorter ones that make them up."""
    whole = Window.partitionBy(*key)
    mean = F.sum(F.col("mean") * F.col("readings")).over(whole) / F.sum("readings").over(whole)
    moved = F.col("spread") + F.col("readings") * F.pow(F.col("mean") - F.col("_mean"), 2)
    return (
        periods.withColumn("_mean", mean)
        .groupBy(*key)
        .agg(
            F.sum("readings").alias("readings"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.first("_mean").alias("mean"),
            F.sum(moved).alias("spread"),
        )
    )


def with_variance(periods: DataFrame) -> DataFrame:
    """Turn ``spread`` into population ``variance`` and ``stdev``, exactly 0 where all values are equal."""
    variance = F.when(F.col("high") == F.col("low"), 0.0).otherwise(F.col("spread") / F.col("readings"))
    return periods.withColumn("variance", variance).withColumn("stdev", F.sqrt("variance")).drop("spread")

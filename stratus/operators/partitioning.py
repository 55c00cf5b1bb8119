"""Spreading rows over the tasks of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer input partitions.

    Parsing JSON or CSV text costs far more per row than moving the row, so a batch
    input read as a few large splits (a single Parquet row group, one compressed
    file) is spread before parsing. Inputs that already have enough splits, and
    streaming inputs, are returned unchanged.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def together(df: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of each key together, in as many tasks as ``spark.sql.shuffle.partitions`` says.

    Adaptive execution merges tasks by compressed size. Hourly rows of few columns compress so
    well that it would give one task far more of them than its share of the memory holds.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def by_station(df: DataFrame) -> DataFrame:
    """Bring each station's rows together."""
    return together(df, "wsid")

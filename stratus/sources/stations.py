"""The station list: a headerless eight-column CSV, one station per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.stations import station_table
from stratus.schemas import STATION_COLUMNS, STATION_SCHEMA
from stratus.sources.text import numbered_lines

STATION_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STATION_SCHEMA.fields)


def read_station_file(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the station list file with their 1-based ``line_no`` (blank lines skipped),
    so that a later line can replace an earlier one for the same id."""
    lines = numbered_lines(spark, path).where(F.length(F.trim("line")) > 0)
    parsed = lines.select(
        F.col("line_no").cast("long").alias("line_no"),
        F.from_csv(F.regexp_replace("line", "\r$", ""), STATION_DDL).alias("s"),
    )
    return parsed.select(*[F.col(f"s.{c}").alias(c) for c in STATION_COLUMNS], "line_no")


def load_station_list(stations: DataFrame) -> DataFrame:
    """The station table keyed on id: the line with the largest ``line_no`` wins."""
    return station_table(stations)


def write_station_table(stations: DataFrame, path: str) -> None:
    """Write the keyed station table (a full snapshot; the list is fixed-size)."""
    load_station_list(stations).repartition(1).write.mode("overwrite").parquet(path)

"""Loading archive files as they arrive, each file once.

The stream's checkpoint remembers which files were taken. Results don't depend on the order of
arrival: the hourly table keeps the reading from the greatest file name, and the log holds one
row per file and micro-batch, which a batch that is run again replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.schemas import READING_COLUMNS, READING_KEY
from stratus.session import scratch_path
from stratus.sources import tables
from stratus.sources.archive import DATA_SUFFIX, archive_arrival, data_lines, parse_lines
from stratus.sources.text import numbered_lines
from stratus.streaming.feed_jobs import start_batches

MONTHS = ("year", "month")


def new_archive_files(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """The data files of an archive folder as a stream of their paths; contents are not read here."""
    columns = "path string, modificationTime timestamp, length long, content binary"
    files = spark.readStream.format("binaryFile").schema(columns).option("pathGlobFilter", f"*{DATA_SUFFIX}")
    return files.option("maxFilesPerTrigger", files_per_batch).load(folder).select("path")


def lines_of(files: DataFrame) -> DataFrame:
    """The numbered lines of the files that a micro-batch of ``new_archive_files`` names."""
    return numbered_lines(files.sparkSession, [row.path for row in files.collect()])


def load_lines(lines: DataFrame, batch: int, root: str) -> None:
    """Load archive lines into the tables under ``root``, as one micro-batch.

    ``hourly`` has one reading per key and remembers the file it came from, ``rejects`` the
    lines that were not accepted, ``hours`` which hours each file has, and ``log`` how many of
    its lines came with this batch.
    """
    spark = lines.sparkSession
    staged = f"{scratch_path(spark, 'archive-batch')}/lines"
    parse_lines(data_lines(lines)).write.parquet(staged)
    parsed = spark.read.parquet(staged)
    bad = parsed.where("reason is not null").select("file_name", "line_no", "line", "reason")
    tables.upsert(spark, bad, f"{root}/rejects", ["file_name", "line_no"], partition_by=["file_name"])
    good = parsed.where("reason is null")
    readings = good.select(*READING_COLUMNS, archive_arrival(F.col("file_name"), F.col("line_no")).alias("arrival"))
    tables.upsert(spark, readings, f"{root}/hourly", READING_KEY, ["arrival"], MONTHS)
    tables.upsert(spark, good.select("file_name", *READING_KEY), f"{root}/hours", ["file_name", *READING_KEY], partition_by=MONTHS)
    log = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNull()).alias("accepted")
    )
    tables.upsert(spark, log.withColumn("batch", F.lit(batch).cast("long")), f"{root}/log", ["file_name", "batch"], partition_by=["batch"])


def archive_stream(
    arriving: DataFrame,
    root: str,
    checkpoint: str,
    read: Callable[[DataFrame], DataFrame] = lines_of,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Load everything that arrives; ``read`` turns a micro-batch into ``file_name, line_no, line``."""
    return start_batches(arriving, lambda batch, number: load_lines(read(batch), number, root), checkpoint, trigger)


def file_log(spark: SparkSession, root: str) -> DataFrame:
    """What every file brought: lines, accepted and rejected ones, its hours, and the readings still kept from it."""
    log = spark.read.parquet(f"{root}/log").groupBy("file_name").agg(F.sum("lines").alias("lines"), F.sum("accepted").alias("accepted"))
    if tables.exists(spark, f"{root}/hourly"):
        hours = spark.read.parquet(f"{root}/hours").groupBy("file_name").agg(F.count(F.lit(1)).alias("hours"))
        kept = spark.read.parquet(f"{root}/hourly").groupBy(F.col("arrival.source").alias("file_name")).agg(F.count(F.lit(1)).alias("kept"))
        log = log.join(hours, "file_name", "left").join(kept, "file_name", "left")
    else:
        log = log.select("*", F.lit(0).alias("hours"), F.lit(0).alias("kept"))
    none = F.lit(0).cast("long")
    return log.select(
        "file_name", "lines", "accepted", (F.col("lines") - F.col("accepted")).alias("rejected"),
        F.coalesce("hours", none).alias("hours"), F.coalesce("kept", none).alias("kept"),
    )

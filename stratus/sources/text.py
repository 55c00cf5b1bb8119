"""Numbered lines of text files, read line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators.joins import small_side


def numbered_lines(spark: SparkSession, path: str | list[str], glob: str | None = None, recursive: bool = False) -> DataFrame:
    """``file_name, line_no, line`` of every file at ``path``, or at each of several (optionally name-filtered).

    Only ``\\n`` ends a line, so a carriage return stays at the end of its line; a final
    newline makes no extra line. Line numbers are exact and 1-based without reading a
    file whole: row ids are consecutive within a file block in read order, and each
    block's offset is the count of lines in the file's earlier blocks (ordered by their
    start offset). Compressed files are one block.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = raw.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = raw.join(small_side(offsets), ["_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )

"""Stored tables: creation, typed reads, keyed upserts and reject quarantine.

Tables are Parquet folders partitioned by date parts. A keyed upsert rewrites only
the partitions its new rows touch: the stored rows of those partitions and the new
rows are reduced to the latest per key, staged under the shared checkpoint folder,
and then written over the touched partitions with dynamic partition overwrite.
Rerunning an upsert with the same rows leaves the table unchanged.

A table made by ``create_tables`` notes its catalog name beside its folder, so that every
write to the folder also registers the partitions it made, and all rows are found by name.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stratus.operators.series import latest_per_key
from stratus.schemas import READING_FIELDS, STATION_FIELDS
from stratus.session import read_texts, remove_own_folder, scratch_path, write_text

ARRIVAL_DDL = "struct<tier:int,at:timestamp,source:string,part:int,pos:bigint>"

# Name, columns (DDL), key and partition columns of each table the service keeps.
WEATHER_TABLES = {
    "hourly_readings": (
        ", ".join(f"{n} {t.simpleString()}" for n, t in READING_FIELDS) + f", arrival {ARRIVAL_DDL}",
        ["wsid", "year", "month", "day", "hour"],
        ["year", "month"],
    ),
    "weather_stations": (
        ", ".join(f"`{n}` {t.simpleString()}" for n, t in STATION_FIELDS),
        ["id"],
        [],
    ),
    "sky_codes": ("code int, condition string", ["code"], []),
    "daily_temp_rollups": (
        "wsid string, year int, month int, day int, high double, low double, mean double, "
        "variance double, stdev double",
        ["wsid", "year", "month", "day"],
        ["year", "month"],
    ),
    "monthly_temp_rollups": (
        "wsid string, year int, month int, high double, low double",
        ["wsid", "year", "month"],
        ["year"],
    ),
    "annual_precip_rollups": (
        "wsid string, year int, precipitation double",
        ["wsid", "year"],
        ["year"],
    ),
    "daily_precipitation": (
        "wsid string, year int, month int, day int, precip_tenths bigint, precipitation double",
        ["wsid", "year", "month", "day"],
        ["year", "month"],
    ),
}


def _location(spark: SparkSession, table: str) -> str:
    """The folder that the catalog holds for a table."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return details.where("col_name = 'Location'").first()["data_type"]


def _same_folder(one: str, other: str) -> bool:
    return one.removeprefix("file:").replace("//", "/").rstrip("/") == other.removeprefix("file:").replace("//", "/").rstrip("/")


def create_tables(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create the database and the weather tables if they do not exist; never drop data.

    A table that exists at another location raises, because rows written to the new one
    would not be seen under the table's name.
    Returns one row per table: name, key, partition columns and location.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}/{database}.db'")
    rows = []
    for name, (columns, key, partitions) in WEATHER_TABLES.items():
        part = f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        path = f"{location.rstrip('/')}/{name}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet {part} LOCATION '{path}'"
        )
        held = _location(spark, f"`{database}`.`{name}`")
        if not _same_folder(held, path):
            raise ValueError(f"{database}.{name} already exists at {held}, not {path}")
        if f"{database}.{name}" not in read_texts(spark, _names(path)):
            write_text(spark, f"{_names(path)}/{database}.{name}", json.dumps(partitions))
        if partitions and exists(spark, path):
            spark.sql(f"ALTER TABLE `{database}`.`{name}` RECOVER PARTITIONS")
        rows.append((name, key, partitions, path))
    return spark.createDataFrame(
        rows, "table string, key array<string>, partitioned_by array<string>, location string"
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Typed scan of a catalog table (any source; Parquet by default), with every row written so far."""
    return spark.table(name)


def _names(path: str) -> str:
    """The folder that lists the catalog names of the table stored at ``path``."""
    return f"{path.rstrip('/')}__names"


def _partition_sql(row: Row) -> str:
    values = ("null" if value is None else "'" + str(value).replace("'", "\\'") + "'" for value in row)
    return "PARTITION (" + ", ".join(f"`{name}` = {value}" for name, value in zip(row.__fields__, values)) + ")"


def _register(spark: SparkSession, path: str, rows: DataFrame, partition_by: Sequence[str]) -> None:
    """Make the partitions of freshly written ``rows`` known under every catalog name of the table."""
    names = [name for name in read_texts(spark, _names(path)) if spark.catalog.tableExists(name)]
    parts = rows.select(*partition_by).distinct().collect() if names and partition_by else []
    for name in names:
        quoted = ".".join(f"`{part}`" for part in name.split("."))
        for at in range(0, len(parts), 200):
            some = " ".join(map(_partition_sql, parts[at : at + 200]))
            spark.sql(f"ALTER TABLE {quoted} ADD IF NOT EXISTS {some}")
        spark.catalog.refreshTable(quoted)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether rows were ever written to the Parquet table at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def touched_filter(new_rows: DataFrame, partition_by: Sequence[str]) -> Column | None:
    """A literal filter on the partitions the new rows touch (partition values only).

    One ``IN`` over the partition columns, which partition pruning evaluates against
    the folder names, so only touched partitions are listed and read.
    """
    if not partition_by:
        return None
    values = new_rows.select(*partition_by).distinct().collect()
    if not values:
        return F.lit(False)
    if len(partition_by) == 1:
        name = partition_by[0]
        present = [row[name] for row in values if row[name] is not None]
        cond = F.col(name).isin(present) if present else F.lit(False)
        if len(present) < len(values):
            cond = cond | F.col(name).isNull()
        return cond
    target = F.struct(*[F.col(c).alias(c) for c in partition_by])
    literals = [F.struct(*[F.lit(row[c]).alias(c) for c in partition_by]) for row in values]
    return F.coalesce(target.isin(literals), F.lit(False))


# About this many rows of a table partition are sorted and written as one file.
FILE_ROWS = 500_000


def latest_in_files(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()
) -> DataFrame:
    """The greatest row in ``order`` of every key, dealt out and sorted as the files of a partitioned table.

    If the partition columns are part of the key, rows move once: a table partition, or an
    even share of a large one, comes to one task, which reduces it and can write it as one file.
    """
    if partition_by and set(partition_by) <= set(keys):
        largest = rows.groupBy(*partition_by).count().agg(F.max("count")).first()[0] or 0
        share = F.pmod(F.xxhash64(*keys), F.lit(largest // FILE_ROWS + 1))
        place = [*partition_by, "_share"]
        dealt = rows.withColumn("_share", share).repartition(*place)
        # Finding the latest rows also sorts them by partition and key.
        latest = latest_per_key(dealt, [*place, *[key for key in keys if key not in partition_by]], order).drop("_share")
        return latest.sortWithinPartitions(*partition_by, *sort_by) if sort_by else latest
    # Adaptive execution writes a small table partition as one file and splits a large one.
    latest = latest_per_key(rows, keys, order).hint("rebalance", *partition_by)
    return latest.sortWithinPartitions(*partition_by, *(sort_by or keys))


def _markers(path: str) -> str:
    return f"{path.rstrip('/')}__writes"


def _write(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write rows over the partitions they belong to (all of an unpartitioned table)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


# A task copies about this much of a staged table at a time.
COPY_BYTES = "16m"


def _in_small_splits(spark: SparkSession, staged: str) -> DataFrame:
    """Read staged rows for copying, in splits of ``COPY_BYTES``.

    A partitioned write sorts all rows of a task. Hourly rows compress so well that a split of
    the usual size has millions of them. The setting is made in a session of its own, as other
    jobs may be using the given one.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", COPY_BYTES)
    return session.read.parquet(staged)


def _replace(spark: SparkSession, path: str, staged: str, partition_by: Sequence[str], columns: Sequence[str]) -> None:
    """Write the staged rows over the partitions they belong to (all of an unpartitioned table)."""
    if partition_by and not exists(spark, staged):
        # Without rows a partitioned write leaves no file, and there is no partition to replace.
        return
    final = _in_small_splits(spark, staged).select(*columns)
    _write(final, path, partition_by)
    _register(spark, path, final, partition_by)


def finish_interrupted_writes(spark: SparkSession, path: str) -> int:
    """Complete overwrites of the table that an earlier job began and did not end.

    Their staged copies and markers stay where they are; a second marker records that
    each is done. Returns how many were completed.
    """
    texts = read_texts(spark, _markers(path))
    open_writes = [name for name in texts if not name.endswith(".done") and f"{name}.done" not in texts]
    for name in open_writes:
        write = json.loads(texts[name])
        _replace(spark, path, write["staged"], write["partition_by"], write["columns"])
        write_text(spark, f"{_markers(path)}/{name}.done", "")
    return len(open_writes)


def upsert(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    in_files: bool = False,
) -> None:
    """Keyed write: a new row replaces the stored row of its key.

    With ``order``, the greater order wins among stored and new rows alike (so an
    old delivery replayed late does not replace a newer one); without it, new rows
    win over stored rows. Only touched partitions are rewritten. Staging the merged
    partitions in the shared checkpoint folder cuts the lineage from the table being
    overwritten, so a lost executor recomputes from the staged copy.

    The overwrite is announced in a marker beside the table. If the job dies while it
    replaces the table's files, the next upsert (or ``finish_interrupted_writes``) finds
    the marker and completes the overwrite from the staged copy. One writer per table.
    The first rows of a table replace nothing and are written in place, without a staged
    copy; if that is interrupted, the same upsert has to be run again.

    A table with a catalog name must be written with the partition columns it was made with.
    The new rows are read more than once: from a copy on disk, unless they are ``in_files`` already
    or selected from persisted rows, which counts as the same.
    """
    for name, made_with in read_texts(spark, _names(path)).items():
        if json.loads(made_with) != list(partition_by):
            raise ValueError(f"{name} is partitioned by {made_with}, not {list(partition_by)}")
    finish_interrupted_writes(spark, path)
    held = in_files or new_rows.storageLevel.useMemory or new_rows.storageLevel.useDisk
    new_rows = new_rows if held else new_rows.persist(StorageLevel.DISK_ONLY)
    columns, order = new_rows.columns, list(order) if order else ["_new"]
    merged = new_rows.withColumn("_new", F.lit(1))
    if exists(spark, path):
        stored = spark.read.parquet(path)
        touched = touched_filter(new_rows, partition_by)
        if touched is not None:
            stored = stored.where(touched)
        merged = stored.select(*columns).withColumn("_new", F.lit(0)).unionByName(merged)
        staged = scratch_path(spark, "upsert")
        _write(latest_in_files(merged, keys, order, partition_by, sort_by).drop("_new"), staged, partition_by)
        marker = f"{_markers(path)}/{uuid.uuid4().hex}"
        write_text(spark, marker, json.dumps({"staged": staged, "partition_by": list(partition_by), "columns": columns}))
        _replace(spark, path, staged, partition_by, columns)
        remove_own_folder(spark, marker)
        remove_own_folder(spark, staged)
    else:
        _write(latest_in_files(merged, keys, order, partition_by, sort_by).drop("_new"), path, partition_by)
        if exists(spark, path):
            _register(spark, path, spark.read.parquet(path), partition_by)
    if not held:
        new_rows.unpersist()


def write_rejects(rejects: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Quarantine rejected input, replacing earlier rejects of the same partitions."""
    (
        rejects.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def hourly_as_deliveries(table: DataFrame) -> DataFrame:
    """The stored hourly table (one row per reading key, with its ``arrival``) in the
    delivery shape the reports read: reading columns plus ``seq``.

    Keys are already unique in the stored table, so every row is its key's only
    delivery and ``seq`` carries no order.
    """
    from stratus.schemas import READING_COLUMNS

    return table.select(*READING_COLUMNS, F.lit(0).cast("long").alias("seq"))

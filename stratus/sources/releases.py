"""Several stored tables that change together.

Tables lie under one root, each as folders of partitions. A release is a small text file that
names the folder of every partition of every table, and the newest one tells readers what to
read. A job writes the partitions it changes to new folders and ends with a new release: until
then readers see all tables as they were, and from then on all as they are. What a stopped job
left behind is named by no release, so nobody reads it. One job writes at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from stratus.session import newest_text, write_text
from stratus.sources.tables import latest_in_files, touched_filter


class Release:
    """The tables under ``root`` as the newest release has them, and changes on the way to the next."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        name, text = newest_text(spark, f"{self.root}/releases")
        self.number = int(name) if name else 0
        self.tables: dict[str, dict] = json.loads(text) if text else {}
        self._folder = f"release={uuid.uuid4().hex}"

    def read(self, name: str) -> DataFrame | None:
        """A table with all changes so far; None if there is no row of it yet."""
        if name not in self.tables:
            return None
        base = f"{self.root}/{name}"
        folders = [f"{base}/{folder}" for folder in self.tables[name]["folders"].values()]
        rows = self.spark.read.schema(self.tables[name]["schema"]).option("basePath", base).parquet(*folders)
        return rows.drop("release")

    def upsert(
        self,
        name: str,
        new_rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        in_files: bool = False,
    ) -> None:
        """Merge rows into a table by key: the greatest ``order`` wins, without one the new row.

        Only touched partitions are written, to new folders. Rows never move from one
        partition to another, so ``partition_by`` must follow from the keys or be empty.
        The new rows are read more than once: from a copy on disk, unless they are ``in_files`` already.
        """
        new_rows = new_rows if in_files else new_rows.persist(StorageLevel.DISK_ONLY)
        stored, merged = self.read(name), new_rows.selectExpr("*", "1 as _new")
        if stored is not None:
            touched = touched_filter(new_rows, partition_by)
            stored = stored if touched is None else stored.where(touched)
            merged = stored.select(*new_rows.columns).selectExpr("*", "0 as _new").unionByName(merged)
        path = f"{self.root}/{name}/{self._folder}-{uuid.uuid4().hex[:8]}"
        out = latest_in_files(merged, keys, list(order) or ["_new"], partition_by).drop("_new").write
        (out.partitionBy(*partition_by) if partition_by else out).parquet(path)
        if not in_files:
            new_rows.unpersist()
        # The folders of the files, below that of the table; partition values are the rest of the path.
        files = self.spark.read.schema(new_rows.schema).parquet(path).inputFiles()
        below = {file.rpartition("/")[0].partition(f"/{name}/release=")[2] for file in files}
        table = self.tables.setdefault(name, {"schema": "", "folders": {}})
        fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in new_rows.schema]
        table["schema"] = ", ".join([*fields, "release string"])
        table["folders"] |= {folder.partition("/")[2]: f"release={folder}" for folder in below}
        if not table["folders"]:
            del self.tables[name]

    def commit(self) -> None:
        """Let readers see all changes at once."""
        self.number += 1
        write_text(self.spark, f"{self.root}/releases/{self.number:010d}", json.dumps(self.tables))

    def name_tables(self, prefix: str = "") -> None:
        """Make every table readable by name in this session, as it is now."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(f"{prefix}{name}")

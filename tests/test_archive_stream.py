"""Archive files loaded as they arrive."""

from __future__ import annotations

import gzip
import os

import pytest

from stratus.plans import streams
from stratus.streaming import archive_jobs
from tests.compare import assert_same

NOW = {"availableNow": True}


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_file_log_matches_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(streams.stream_archive_files(spark, folder), folder, streams.STREAM_ARCHIVE_FILES_SQL)


def test_each_file_is_loaded_once_in_any_order(spark, scratch):
    def put(name: str, *hours: int, temperature: float) -> None:
        # Made-up lines; the last one is broken.
        lines = [f"000001:00001,2020,01,01,{hour:02},{temperature},0.5,1000.0,90,2.5,3,0.0,0.0" for hour in hours]
        with gzip.open(f"{scratch}/files/{name}", "wt") as file:
            file.write("\n".join([*lines, "broken", ""]))

    def run() -> dict:
        files = archive_jobs.new_archive_files(spark, f"{scratch}/files")
        archive_jobs.archive_stream(files, f"{scratch}/tables", f"{scratch}/checkpoint", trigger=NOW).awaitTermination()
        return {row.file_name: tuple(row)[1:] for row in archive_jobs.file_log(spark, f"{scratch}/tables").collect()}

    os.mkdir(f"{scratch}/files")
    put("b.csv.gz", 1, 2, 2, temperature=5.0)
    assert run() == {"b.csv.gz": (4, 3, 1, 2, 2)}
    put("a.csv.gz", 2, 3, temperature=1.0)
    put("c.csv.gz", 1, temperature=9.0)
    put("d.txt", 1, temperature=9.0)
    after = {"a.csv.gz": (3, 2, 1, 2, 1), "b.csv.gz": (4, 3, 1, 2, 1), "c.csv.gz": (2, 1, 1, 1, 1)}
    assert run() == after
    assert run() == after
    assert spark.read.parquet(f"{scratch}/tables/log").select("batch").distinct().count() == 2
    hourly = spark.read.parquet(f"{scratch}/tables/hourly").select("hour", "temperature").collect()
    assert sorted(map(tuple, hourly)) == [(1, 9.0), (2, 5.0), (3, 1.0)]
    rejects = spark.read.parquet(f"{scratch}/tables/rejects").collect()
    assert sorted((row.file_name, row.line_no) for row in rejects) == [("a.csv.gz", 3), ("b.csv.gz", 4), ("c.csv.gz", 2)]

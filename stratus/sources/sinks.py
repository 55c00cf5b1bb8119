"""Outgoing messages and JSON exports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.schemas import MESSAGE_NAMES, READING_COLUMNS
from stratus.sources.files import finished_file

# Sends one message (key, value), and raises if that fails.
Send = Callable[[str | None, str | None], None]


def reading_message(prefix: str = "") -> F.Column:
    """One reading as a camelCase JSON object (``to_json`` writes doubles so that they
    parse back to the same value)."""
    return F.to_json(F.struct(*[F.col(prefix + c).alias(MESSAGE_NAMES[c]) for c in READING_COLUMNS]))


def readings_to_messages(readings: DataFrame) -> DataFrame:
    """Station-keyed messages of stored readings: ``seq, key, value``.

    A message needs every field, so only rows without a null are published; repeated
    rows are published once per row.
    """
    complete = readings.dropna(how="any", subset=READING_COLUMNS + ["seq"])
    return complete.select("seq", F.col("wsid").alias("key"), reading_message().alias("value"))


def publish(messages: DataFrame, topic: str, sink_format: str = "kafka", path: str | None = None, **options: str) -> None:
    """Send ``key, value`` messages to ``topic`` (Kafka), or write them to ``path``.

    Keying by station id keeps each station's messages in one partition, in order.
    """
    out = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if sink_format == "kafka":
        out.write.format("kafka").option("topic", topic).options(**options).save()
    else:
        if not path:
            raise ValueError("path is required for file sinks")
        out.withColumn("topic", F.lit(topic)).write.mode("append").format(sink_format).options(**options).save(path)


def send_each(messages: DataFrame, connect: Callable[[int], AbstractContextManager[Send]], failures_path: str) -> None:
    """Send ``key, value`` messages one by one; those that fail are logged and passed over.

    Every task opens one connection with ``connect(task number)`` and sends its messages in
    order. A message that raises goes to the Parquet table at ``failures_path`` with its
    error, and can be sent again from there. A task that is lost starts over, so unless the
    connection prevents it, messages can arrive twice, as with any producer that retries.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with connect(TaskContext.get().partitionId()) as send:
            for batch in batches:
                failed = []
                for message in batch.to_pylist():
                    try:
                        send(message["key"], message["value"])
                    except Exception as error:
                        failed.append(message | {"error": f"{type(error).__name__}: {error}"})
                schema = pa.schema([(name, pa.string()) for name in ("key", "value", "error")])
                yield pa.RecordBatch.from_pylist(failed, schema)

    thin = messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    thin.mapInArrow(run, "key string, value string, error string").write.mode("append").parquet(failures_path)


class FileTopic:
    """A topic kept as Parquet files of the feed's columns, for replays and for sites without a broker.

    Every task's messages are one partition, which appears whole or not at all; a task that is
    repeated replaces it. Like a broker it refuses messages that are null or too large.
    """

    def __init__(self, path: str, topic: str, max_bytes: int = 1_000_000):
        self.path, self.topic, self.max_bytes = path, topic, max_bytes

    @contextmanager
    def __call__(self, partition: int) -> Iterator[Send]:
        schema = pa.schema(
            [("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64())]
            + [("timestamp", pa.timestamp("us", "UTC")), ("key", pa.string()), ("value", pa.string())]
        )
        waiting: list[dict] = []
        with finished_file(f"{self.path}/part-{partition:06d}.parquet") as out, pq.ParquetWriter(out, schema) as writer:
            count = 0

            def send(key: str | None, value: str | None) -> None:
                nonlocal count
                if value is None:
                    raise ValueError("a message needs a value")
                if len(value.encode()) > self.max_bytes:
                    raise ValueError(f"the message is longer than {self.max_bytes} bytes")
                now = dt.datetime.now(dt.timezone.utc)
                row = {"topic": self.topic, "partition": partition, "offset": count, "timestamp": now}
                waiting.append(row | {"key": key, "value": value})
                count += 1
                if len(waiting) == 10_000:
                    writer.write_batch(pa.RecordBatch.from_pylist(waiting, schema))
                    waiting.clear()

            yield send
            writer.write_batch(pa.RecordBatch.from_pylist(waiting, schema))


def daily_temperature_json(daily: DataFrame) -> DataFrame:
    """Daily temperature answers as JSON objects with the query service's field names."""
    fields = ["wsid", "year", "month", "day", "high", "low", "mean", "variance", "stdev"]
    return daily.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


def export_json(lines: DataFrame, path: str) -> None:
    """Write one JSON document per line (``value`` column) as text files under ``path``."""
    lines.select("value").write.mode("overwrite").text(path)

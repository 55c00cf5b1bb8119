"""Streaming jobs over the feed, and the batch transformations they share.

Every job reads the feed as a streaming DataFrame (Kafka or files), decodes it with
the strict rules of ``sources.feed`` and keeps its result in a table. Progress and
any aggregation state live in the query's checkpoint, so a restart resumes where the
last committed micro-batch ended. Writes are keyed upserts of absolute values, so a
micro-batch replayed after a failure rewrites the same rows instead of adding them
twice. No watermark is set: late messages count however late they are, which keeps
aggregation state at one row per key (station-day, station, partition-hour).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.functions import hour_start, precip_tenths, total_tenths, utc_date, utc_hour_start
from stratus.operators.rollups import restrict
from stratus.operators.series import latest_per_key
from stratus.schemas import DAY_KEY, FEED_ORDER, READING_COLUMNS, READING_KEY
from stratus.sources import feed, tables

# A micro-batch rewrites the partitions it touches, so batches are minutes apart and
# partitions are days; tables of little data do better with months.
DEFAULT_TRIGGER = {"processingTime": "5 minutes"}
DAY_PARTITIONS = ("year", "month", "day")
LATE_AFTER_HOURS = 24


# --- batch forms (a stream's final result equals these over all messages) -----------


def feed_readings(messages: DataFrame) -> DataFrame:
    """Admitted readings reduced to the latest delivery per key (timestamp, partition, offset)."""
    return latest_per_key(feed.admitted(messages), READING_KEY, FEED_ORDER).select(*READING_COLUMNS)


def feed_daily_precipitation(admitted: DataFrame) -> DataFrame:
    """Per station-day tenths over every admitted delivery, as a per-delivery counter adds them."""
    return admitted.groupBy(*DAY_KEY).agg(total_tenths(precip_tenths("one_hour_precip")).alias("precip_tenths"))


def _with_mm(df: DataFrame) -> DataFrame:
    return df.withColumn("precipitation", F.col("precip_tenths") / F.lit(10.0))


def _latest_reading_struct() -> Column:
    return F.struct(
        "year", "month", "day", "hour", *FEED_ORDER,
        *[c for c in READING_COLUMNS if c not in ("wsid", "year", "month", "day", "hour")],
    )


def feed_current_conditions(admitted: DataFrame) -> DataFrame:
    """Per station the admitted reading of the greatest hour, latest delivery on a tie."""
    latest = admitted.groupBy("wsid").agg(F.max(_latest_reading_struct()).alias("r"))
    return latest.select("wsid", *[F.col(f"r.{c}").alias(c) for c in READING_COLUMNS[1:]])


def daily_stats(readings: DataFrame) -> DataFrame:
    """Daily temperature statistics (population variance) of one-per-key readings."""
    return (
        readings.where(F.col("temperature").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(
            F.max("temperature").alias("high"),
            F.min("temperature").alias("low"),
            F.avg("temperature").alias("mean"),
            F.var_pop("temperature").alias("variance"),
            F.stddev_pop("temperature").alias("stdev"),
        )
    )


def late_messages(admitted: DataFrame) -> DataFrame:
    """Admitted messages arriving more than a day after their reading hour, with the delay."""
    delay = (F.unix_micros("timestamp") - F.unix_micros(hour_start("year", "month", "day", "hour"))) / F.lit(3.6e9)
    return admitted.withColumn("delay_hours", delay).where(F.col("delay_hours") > LATE_AFTER_HOURS)


def late_counts(late: DataFrame) -> DataFrame:
    return late.groupBy(*DAY_KEY).agg(
        F.count("*").alias("late_messages"), F.max("delay_hours").alias("max_delay_hours")
    )


def hourly_message_counts(messages: DataFrame) -> DataFrame:
    """Messages per topic partition and arrival hour, with how many fail decoding."""
    decoded = feed.decode(messages)
    return decoded.groupBy("topic", "partition", utc_hour_start("timestamp").alias("arrival_hour")).agg(
        F.count("*").alias("messages"),
        F.count(F.when(F.col("reason").isNotNull(), True)).alias("rejected"),
    )


# --- streaming jobs -----------------------------------------------------------------


def start_batches(
    df: DataFrame,
    batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``batch``."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def _quarantine(spark: SparkSession, decoded: DataFrame, rejects_path: str | None) -> None:
    """Store the rejected ones of a micro-batch's persisted messages."""
    if not rejects_path:
        return
    bad = decoded.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "value", "reason", utc_date("timestamp").alias("arrival_date")
    )
    tables.upsert(spark, bad, rejects_path, ["topic", "partition", "offset"], partition_by=["arrival_date"], in_files=True)


def ingest_stream(
    messages: DataFrame,
    table_path: str,
    checkpoint: str,
    rejects_path: str | None = None,
    trigger: dict | None = None,
    partition_by: tuple[str, ...] = DAY_PARTITIONS,
) -> StreamingQuery:
    """Decode the feed and upsert each micro-batch into the hourly table.

    Rejected messages are quarantined with a reason and the stream keeps running.
    The table keeps each reading's arrival order, so a late message replaces its hour
    only when it is the latest delivery, whatever the batch boundaries.

    Each micro-batch rewrites the partitions it touches, so size ``partition_by`` and
    the trigger together.
    """
    spark = messages.sparkSession

    def batch(df: DataFrame, batch_id: int) -> None:
        decoded = feed.decode(df).persist()
        _quarantine(spark, decoded, rejects_path)
        good = decoded.where(F.col("reason").isNull()).select(*READING_COLUMNS, feed.feed_arrival().alias("arrival"))
        tables.upsert(spark, good, table_path, READING_KEY, ["arrival"], partition_by, in_files=True)
        decoded.unpersist()

    return start_batches(messages, batch, checkpoint, trigger)


def running_precipitation(
    messages: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: tuple[str, ...] = DAY_PARTITIONS,
) -> StreamingQuery:
    """Running daily precipitation per station-day, every admitted delivery counting.

    The totals are Spark state (checkpointed); each micro-batch upserts the absolute
    totals of the days it changed into the daily precipitation table.
    """
    spark = messages.sparkSession
    totals = feed_daily_precipitation(feed.admitted(messages))

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = _with_mm(df).persist()
        tables.upsert(spark, rows, table_path, DAY_KEY, partition_by=partition_by)
        rows.unpersist()

    return start_batches(totals, batch, checkpoint, trigger, "update")


def _add_to_totals(spark: SparkSession, admitted: DataFrame, path: str, batch: str, partition_by: tuple[str, ...]) -> None:
    """Add the messages of a micro-batch to the stored totals of their days, once only.

    Every row remembers the batch that changed it last and its totals before that, so a
    batch that is replayed after a failure starts from the same totals again.
    """
    tables.finish_interrupted_writes(spark, path)
    new = admitted.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("new_messages"), total_tenths(precip_tenths("one_hour_precip")).alias("new_tenths")
    )
    nothing = F.struct(F.lit(0).cast("long").alias("messages"), F.lit(0).cast("long").alias("precip_tenths"))
    if tables.exists(spark, path):
        stored = spark.read.parquet(path).where(tables.touched_filter(admitted, partition_by))
        so_far = F.when(F.col("batch") == batch, F.col("before")).otherwise(F.struct("messages", "precip_tenths"))
        new = new.join(stored.select(*DAY_KEY, so_far.alias("before")), DAY_KEY, "left")
        new = new.withColumn("before", F.coalesce("before", nothing))
    else:
        new = new.withColumn("before", nothing)
    totals = new.select(
        *DAY_KEY,
        (F.col("before.messages") + F.col("new_messages")).alias("messages"),
        F.coalesce(F.try_add("before.precip_tenths", "new_tenths"), F.lit(2**63 - 1)).alias("precip_tenths"),
        F.lit(batch).alias("batch"),
        "before",
    )
    tables.upsert(spark, _with_mm(totals), path, DAY_KEY, partition_by=partition_by)


def ingest_with_totals_stream(
    messages: DataFrame,
    table_path: str,
    totals_path: str,
    checkpoint: str,
    rejects_path: str | None = None,
    trigger: dict | None = None,
    partition_by: tuple[str, ...] = DAY_PARTITIONS,
) -> StreamingQuery:
    """Keep the hourly table and the daily precipitation totals in step, from one reading of the feed.

    Both tables have taken in the same micro-batches: a batch counts as done only when both
    are written. Every admitted message adds to its day's ``messages`` and ``precip_tenths``,
    repeated hours included, exactly once even if its batch is replayed.
    """
    spark = messages.sparkSession

    def batch(df: DataFrame, batch_id: int) -> None:
        decoded = feed.decode(df).persist()
        _quarantine(spark, decoded, rejects_path)
        good = decoded.where(F.col("reason").isNull()).select(*READING_COLUMNS, feed.feed_arrival().alias("arrival"))
        tables.upsert(spark, good, table_path, READING_KEY, ["arrival"], partition_by, in_files=True)
        _add_to_totals(spark, good, totals_path, f"{checkpoint}#{batch_id}", partition_by)
        decoded.unpersist()

    return start_batches(messages, batch, checkpoint, trigger)


def current_conditions_stream(
    messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """The most recent reading of every station, kept as state and upserted per batch."""
    spark = messages.sparkSession
    latest = feed.admitted(messages).groupBy("wsid").agg(F.max(_latest_reading_struct()).alias("r"))

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.select("wsid", *[F.col(f"r.{c}").alias(c) for c in READING_COLUMNS[1:]]).persist()
        tables.upsert(spark, rows, table_path, ["wsid"])
        rows.unpersist()

    return start_batches(latest, batch, checkpoint, trigger, "update")


def daily_temperature_stream(
    messages: DataFrame,
    table_path: str,
    readings_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: tuple[str, ...] = DAY_PARTITIONS,
) -> StreamingQuery:
    """Daily temperature statistics from the feed, a correction replacing its hour.

    A correction must take back the value it replaces, which a running sum cannot
    do, so each micro-batch upserts its readings into a keyed table at
    ``readings_path`` (latest delivery per reading key) and recomputes the days it
    touched from that table only.
    """
    spark = messages.sparkSession

    def batch(df: DataFrame, batch_id: int) -> None:
        adm = feed.admitted(df).select(*READING_COLUMNS, feed.feed_arrival().alias("arrival")).persist()
        tables.upsert(spark, adm, readings_path, READING_KEY, ["arrival"], partition_by)
        touched = adm.select(*DAY_KEY).distinct()
        stored = spark.read.parquet(readings_path).where(tables.touched_filter(adm, partition_by))
        days = daily_stats(restrict(stored, touched, DAY_KEY))
        tables.upsert(spark, days, table_path, DAY_KEY, partition_by=partition_by)
        adm.unpersist()

    return start_batches(messages, batch, checkpoint, trigger)


def late_message_stream(
    messages: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: tuple[str, ...] = DAY_PARTITIONS,
) -> StreamingQuery:
    """Per station-day count and largest delay of messages arriving over a day late."""
    spark = messages.sparkSession
    counts = late_counts(late_messages(feed.admitted(messages)))

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.persist()
        tables.upsert(spark, rows, table_path, DAY_KEY, partition_by=partition_by)
        rows.unpersist()

    return start_batches(counts, batch, checkpoint, trigger, "update")


def hourly_count_stream(
    messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Messages per topic partition and arrival hour, with the number rejected."""
    spark = messages.sparkSession
    counts = hourly_message_counts(messages)

    def batch(df: DataFrame, batch_id: int) -> None:
        # Partitioned by arrival date, so a batch rewrites only the days it touched.
        rows = df.withColumn("arrival_date", utc_date("arrival_hour")).persist()
        tables.upsert(spark, rows, table_path, ["topic", "partition", "arrival_hour"], partition_by=["arrival_date"])
        rows.unpersist()

    return start_batches(counts, batch, checkpoint, trigger, "update")


def preview_stream(messages: DataFrame, n: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``n`` decoded readings of each micro-batch to the console."""
    readings = feed.admitted(messages).select(*READING_COLUMNS)
    return (
        readings.writeStream.format("console")
        .option("numRows", n)
        .option("truncate", "false")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def preview_table_stream(
    messages: DataFrame, table_path: str, checkpoint: str, n: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the first ``n`` decoded readings (in arrival order) of each micro-batch in a
    table, one partition per batch, for a dashboard that cannot read the console."""

    def batch(df: DataFrame, batch_id: int) -> None:
        adm = feed.admitted(df)
        first = adm.orderBy(*FEED_ORDER).limit(n)
        rows = first.select(F.lit(batch_id).cast("long").alias("batch_id"), *FEED_ORDER, *READING_COLUMNS)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            table_path
        )

    return start_batches(messages, batch, checkpoint, trigger)


def delay_percentiles(admitted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of message delay (arrival minus reading
    hour, in hours) per station and reading month, with the count and the largest delay.

    Sizes how late data arrives, which decides how long stateful jobs must keep a day
    open. Messages whose date parts form no real hour have no delay and are left out.
    """
    delay = (F.unix_micros("timestamp") - F.unix_micros(hour_start("year", "month", "day", "hour"))) / F.lit(3.6e9)
    timed = admitted.withColumn("delay_hours", delay).where(F.col("delay_hours").isNotNull())
    return (
        timed.groupBy("wsid", "year", "month")
        .agg(
            F.count("*").alias("messages"),
            F.percentile_approx("delay_hours", [0.5, 0.95], accuracy).alias("q"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
        .select(
            "wsid", "year", "month", "messages",
            F.col("q")[0].alias("median_delay_hours"),
            F.col("q")[1].alias("p95_delay_hours"),
            "max_delay_hours",
        )
    )

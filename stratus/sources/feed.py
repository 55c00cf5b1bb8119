"""The message feed: strict decoding of JSON readings, rejects and the stream source.

A message is admitted when its value is a JSON object holding all 14 camelCase
reading fields, none null, with the right JSON types: strings for ``wsid`` and
``skyConditionText``, integral numbers for the six integer fields, finite numbers
(integers accepted) for the other six. Extra fields and field order do not matter.

The JSON types are read from the variant form of the value (``try_parse_json``),
which keeps a number written as ``7.0`` apart from ``7`` and a quoted ``"2008"``
apart from a number; invalid JSON, NaN and infinities do not parse at all. The
values themselves come from ``from_json`` with the typed schema, which parses each
decimal straight from its text, so published values decode back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators.partitioning import spread
from stratus.schemas import FEED_SCHEMA, MESSAGE_NAMES, READING_FIELDS

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _kind(name: str) -> str:
    return {T.StringType(): "string", T.IntegerType(): "int", T.DoubleType(): "number"}[
        dict(READING_FIELDS)[name]
    ]


MESSAGE_SCHEMA = T.StructType(
    [T.StructField(MESSAGE_NAMES[name], dtype) for name, dtype in READING_FIELDS]
)


def _field_checks(typed: Column) -> list[Column]:
    checks = []
    for column, _ in READING_FIELDS:
        name = MESSAGE_NAMES[column]
        kind_of = F.col(f"_k_{name}")
        kind = _kind(column)
        if kind == "string":
            ok = kind_of == "STRING"
            want = "a string"
        elif kind == "int":
            ok = kind_of.isin(*INTEGER_KINDS)
            want = "an integral number"
        else:
            ok = kind_of.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | kind_of.startswith("DECIMAL")
            want = "a number"
        value = typed[name]
        bad_value = value.isNull()
        if kind == "number":
            bad_value = bad_value | F.isnan(value) | (F.abs(value) == float("inf"))
        checks.append(
            F.when(kind_of.isNull(), F.lit(f"missing field {name}"))
            .when(kind_of == "VOID", F.lit(f"null field {name}"))
            .when(~ok, F.concat(F.lit(f"field {name} must be {want}, got "), kind_of))
            .when(bad_value, F.lit(f"field {name} is out of range"))
        )
    return checks


def decode(messages: DataFrame) -> DataFrame:
    """Every message with its typed reading columns and ``reason`` (null when admitted).

    Works on batch and streaming DataFrames of the feed schema. Each value is parsed
    once: the JSON type of every field is computed in its own projection, and the
    decoded row is emitted through a one-row generator, so a later filter on
    ``reason`` stays above it instead of being pushed down and re-running the parse
    inside the filter once per reference.
    """
    # Parsing stops at the end of the first value. Only a value that is complete both as an
    # array's element and as an object's field has nothing but white space around it.
    parsed = spread(messages).withColumn(
        "_j",
        F.expr(
            """if(try_parse_json('{"v":' || value || '}') is null, null, try_parse_json('[' || value || ']'))"""
        ),
    ).withColumn(
        "_m", F.from_json("value", MESSAGE_SCHEMA, {"allowNonNumericNumbers": "false"})
    )
    kinds = parsed.select(
        "*",
        *[
            F.expr(f"schema_of_variant(variant_get(_j, '$[0].{MESSAGE_NAMES[c]}'))").alias(f"_k_{MESSAGE_NAMES[c]}")
            for c, _ in READING_FIELDS
        ],
    )
    typed = F.col("_m")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(F.trim(F.col("value")) == "", F.lit("empty value"))
        .when(F.col("_j").isNull(), F.lit("not valid JSON"))
        .when(~F.expr("schema_of_variant(variant_get(_j, '$[0]'))").startswith("OBJECT"), F.lit("not a JSON object"))
        .otherwise(F.coalesce(*_field_checks(typed)))
    )
    readings = [typed[MESSAGE_NAMES[c]].alias(c) for c, _ in READING_FIELDS]
    row = F.struct(*[F.col(c) for c in messages.columns], *readings, reason.alias("reason"))
    return kinds.select(F.inline(F.array(row)))


def admitted(messages: DataFrame) -> DataFrame:
    """Admitted messages: topic, partition, offset, timestamp and the reading columns."""
    return (
        decode(messages)
        .where(F.col("reason").isNull())
        .select("topic", "partition", "offset", "timestamp", *[c for c, _ in READING_FIELDS])
    )


def rejects(messages: DataFrame) -> DataFrame:
    """Rejected messages with the value exactly as stored and a reason."""
    return (
        decode(messages)
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "timestamp", "value", "reason")
    )


def feed_arrival() -> Column:
    """Arrival order of a feed message in the hourly table (live tier, then time,
    partition and offset)."""
    return F.struct(
        F.lit(1).alias("tier"),
        F.col("timestamp").alias("at"),
        F.lit(None).cast("string").alias("source"),
        F.col("partition").alias("part"),
        F.col("offset").cast("long").alias("pos"),
    )


def kafka_messages(records: DataFrame) -> DataFrame:
    """Kafka records (binary key and value) as feed messages with UTF-8 text."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_feed_stream(
    spark: SparkSession,
    source_format: str = "kafka",
    path: str | None = None,
    topics: str | None = None,
    **options: str,
) -> DataFrame:
    """The feed as a streaming DataFrame of ``topic, partition, offset, timestamp, key, value``.

    ``kafka`` subscribes to the comma-separated ``topics`` (pass
    ``kafka.bootstrap.servers`` among the options); other formats read files of the
    feed schema from ``path`` (for replays, backfills and tests). Offsets are tracked
    by the checkpoint of the query that consumes the stream.
    """
    if source_format == "kafka":
        if not topics:
            raise ValueError("topics is required for the kafka source")
        raw = spark.readStream.format("kafka").option("subscribe", topics).options(**options).load()
        return kafka_messages(raw)
    if not path:
        raise ValueError("path is required for file sources")
    return spark.readStream.schema(FEED_SCHEMA).format(source_format).options(**options).load(path)

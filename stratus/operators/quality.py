"""Data-quality reports over the stored deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import has_real_parts, hour_start, is_real_hour, precip_tenths, total_tenths
from stratus.operators.joins import small_side
from stratus.operators.series import current_readings, latest_values
from stratus.operators.temperature import ABSOLUTE_ZERO
from stratus.schemas import DAY_KEY, MONTH_KEY, READING_COLUMNS, READING_KEY


def completeness(readings: DataFrame) -> DataFrame:
    """Per station-day: distinct real hours reported, hours missing of 24, rows delivered."""
    return (
        readings.groupBy(*DAY_KEY)
        .agg(
            F.count_distinct(F.when(F.col("hour").between(0, 23), F.col("hour"))).cast("int").alias("hours_reported"),
            F.count("*").alias("deliveries"),
        )
        .select(*DAY_KEY, "hours_reported", (F.lit(24) - F.col("hours_reported")).alias("missing_hours"), "deliveries")
    )


def missing_hour_gaps(readings: DataFrame, g: int) -> DataFrame:
    """Gaps of at least ``g`` hours between consecutive real reading hours of a station.

    The distinct hours are reduced before the shuffle; one window group is one
    station's distinct hours, at most 24 per calendar day.
    """
    if g < 1:
        raise ValueError("g must be at least 1")
    hours = (
        readings.where(is_real_hour("year", "month", "day", "hour"))
        .select("wsid", hour_start("year", "month", "day", "hour").alias("ts"))
        .distinct()
        .withColumn("_h", (F.unix_seconds("ts") / 3600).cast("long"))
    )
    w = Window.partitionBy("wsid").orderBy("_h")
    gaps = hours.withColumn("_next", F.lead("_h").over(w)).where(F.col("_next") - F.col("_h") - 1 >= g)
    return gaps.select(
        "wsid",
        F.timestamp_seconds((F.col("_h") + 1) * 3600).alias("gap_start"),
        F.timestamp_seconds((F.col("_next") - 1) * 3600).alias("gap_end"),
        (F.col("_next") - F.col("_h") - 1).cast("int").alias("missing_hours"),
    )


def invalid_dates(readings: DataFrame) -> DataFrame:
    """Every stored row whose date parts do not form a real calendar hour."""
    return readings.where(~has_real_parts("year", "month", "day", "hour")).select(
        "seq", "wsid", "year", "month", "day", "hour"
    )


def delivery_audit(readings: DataFrame) -> DataFrame:
    """Per station-day: deliveries, hours, repeated rows, redelivered and corrected hours.

    Rows with equal ``seq`` are copies. An hour is redelivered when it has two or more
    distinct ``seq``, and corrected when those deliveries differ in a value (nulls
    equal to nulls). Copies are counted first, then hours, then days; of a delivery's
    values only a fingerprint is moved.
    """
    values = F.xxhash64(*[F.struct(F.col(c), F.col(c).isNull()) for c in READING_COLUMNS if c not in READING_KEY])
    per_delivery = readings.groupBy(*READING_KEY, "seq").agg(F.count("*").alias("rows"), F.min(values).alias("version"))
    per_hour = per_delivery.groupBy(*READING_KEY).agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("seqs"),
        F.when(F.min("version") != F.max("version"), 2).otherwise(1).alias("versions"),
    )
    return per_hour.groupBy(*DAY_KEY).agg(
        F.sum("rows").alias("deliveries"),
        F.count("*").alias("keys"),
        F.sum(F.col("rows") - F.col("seqs")).alias("repeated_rows"),
        F.count(F.when(F.col("seqs") >= 2, True)).alias("redelivered_keys"),
        F.count(F.when(F.col("versions") >= 2, True)).alias("corrected_keys"),
    )


def precipitation_double_count(readings: DataFrame) -> DataFrame:
    """Station-days where counting every delivery differs from counting the latest per hour.

    Both totals come from one aggregation per reading key (sum over all deliveries and
    the latest delivery's tenths), so no join is needed.
    """
    tenths = precip_tenths("one_hour_precip")
    per_key = readings.groupBy(*READING_KEY).agg(
        total_tenths(tenths).alias("all_t"),
        F.max_by(tenths, "seq").alias("cur_t"),
    )
    per_day = per_key.groupBy(*DAY_KEY).agg(
        total_tenths("all_t").alias("all_deliveries_tenths"),
        total_tenths("cur_t").alias("current_tenths"),
    )
    excess = F.coalesce(F.col("all_deliveries_tenths"), F.lit(0)) - F.coalesce(F.col("current_tenths"), F.lit(0))
    return per_day.withColumn("excess_tenths", excess).where(F.col("excess_tenths") != 0)


def with_faults(readings: DataFrame, stations: DataFrame, sky_codes: DataFrame) -> DataFrame:
    """Current readings with ``faults``, the names of what is impossible in each; empty if clean.

    A null value is no fault. The dewpoint is compared with the temperature only where both
    are above absolute zero, which the missing-value sentinel is not.
    """
    listed = stations.select(F.col("id").alias("_id")).distinct()
    codes = sky_codes.select(F.col("code").alias("_code")).distinct()
    joined = (
        current_readings(readings)
        .join(small_side(listed), F.col("wsid") == F.col("_id"), "left")
        .join(small_side(codes), F.col("sky_condition") == F.col("_code"), "left")
    )
    t, d = F.col("temperature"), F.col("dewpoint")
    too_cold = F.coalesce(t < ABSOLUTE_ZERO, F.lit(False)) | F.coalesce(d < ABSOLUTE_ZERO, F.lit(False))
    checks = {
        "date": ~is_real_hour("year", "month", "day", "hour"),
        "temperature": too_cold,
        "dewpoint": ~too_cold & (d > t),
        "wind": ~F.coalesce(F.col("wind_direction").between(0, 359), F.lit(True)) | F.coalesce(F.col("wind_speed") < 0, F.lit(False)),
        "sky": F.col("sky_condition").isNotNull() & F.col("_code").isNull(),
        "precipitation": F.coalesce(F.col("one_hour_precip") < 0, F.lit(False))
        | F.coalesce(F.col("six_hour_precip") < 0, F.lit(False)),
        "station": F.col("_id").isNull(),
    }
    faults = F.array_compact(F.array(*[F.when(found, name) for name, found in checks.items()]))
    return joined.select(*READING_COLUMNS, faults.alias("faults"))


ARCHIVED_VALUES = [c for c in READING_COLUMNS if c not in READING_KEY and c != "sky_condition_text"]


def archive_agreement(archived: DataFrame, readings: DataFrame) -> DataFrame:
    """Per station and month: archived hours, and how many of them the hourly table lacks,
    holds with equal values or holds with others. Archives carry no sky text to compare."""
    held = latest_values(readings, ARCHIVED_VALUES).select(
        *READING_KEY, F.struct(*ARCHIVED_VALUES).alias("_held")
    )
    same = F.lit(True)
    for name in ARCHIVED_VALUES:
        same = same & F.coalesce(F.col(name) == F.col("_held")[name], F.lit(False))
    return (
        archived.join(held, READING_KEY, "left")
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("*").alias("archived"),
            F.count_if(F.col("_held").isNull()).alias("missing"),
            F.count_if(F.col("_held").isNotNull() & same).alias("equal"),
            F.count_if(F.col("_held").isNotNull() & ~same).alias("different"),
        )
    )

"""Temperature statistics over current readings.

Every statistic starts from the current reading of each key (latest ``seq``), ignores
null temperatures and counts the -999.9 sentinel as a stored value. Date parts are
grouped as stored, impossible ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.partitioning import by_station
from stratus.operators.series import latest_values, real_hours
from stratus.schemas import DAY_KEY, MONTH_KEY


def current_temperatures(readings: DataFrame) -> DataFrame:
    """Reading key and current non-null temperature."""
    return latest_values(readings, ["temperature"]).where(F.col("temperature").isNotNull())


def daily_temperature(readings: DataFrame) -> DataFrame:
    """High, low, mean, population variance and standard deviation per station-day.

    Variance divides by the number of readings n, so a single reading gives 0.
    """
    return daily_of_current(current_temperatures(readings))


def daily_of_current(current: DataFrame) -> DataFrame:
    """``daily_temperature`` of rows that hold one reading per key already."""
    return (
        current.where(F.col("temperature").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(
            F.max("temperature").alias("high"),
            F.min("temperature").alias("low"),
            F.avg("temperature").alias("mean"),
            F.var_pop("temperature").alias("variance"),
            F.stddev_pop("temperature").alias("stdev"),
        )
    )


def monthly_temperature(readings: DataFrame) -> DataFrame:
    """Monthly high and low from the hourly readings themselves (not from daily rollups)."""
    return monthly_of_current(current_temperatures(readings))


def monthly_of_current(current: DataFrame) -> DataFrame:
    """``monthly_temperature`` of rows that hold one reading per key already."""
    return (
        current.where(F.col("temperature").isNotNull())
        .groupBy(*MONTH_KEY)
        .agg(F.max("temperature").alias("high"), F.min("temperature").alias("low"))
    )


def mean_temperature(readings: DataFrame, grain: str = "month") -> DataFrame:
    """Mean of the hourly temperatures per station-month or station-year, and their count."""
    keys = {"month": MONTH_KEY, "year": ["wsid", "year"]}[grain]
    return (
        current_temperatures(readings)
        .groupBy(*keys)
        .agg(F.avg("temperature").alias("mean"), F.count("temperature").alias("readings"))
    )


def temperature_extremes(readings: DataFrame) -> DataFrame:
    """Each station-year's highest and lowest temperature and the earliest hour of each."""
    t = current_temperatures(readings)
    agg = t.groupBy("wsid", "year").agg(
        F.max(
            F.struct(
                F.col("temperature").alias("t"),
                (-F.col("month")).alias("m"),
                (-F.col("day")).alias("d"),
                (-F.col("hour")).alias("h"),
            )
        ).alias("hi"),
        F.min(
            F.struct(
                F.col("temperature").alias("t"),
                F.col("month").alias("m"),
                F.col("day").alias("d"),
                F.col("hour").alias("h"),
            )
        ).alias("lo"),
    )
    return agg.select(
        "wsid",
        "year",
        F.col("hi.t").alias("max_temperature"),
        (-F.col("hi.m")).alias("max_month"),
        (-F.col("hi.d")).alias("max_day"),
        (-F.col("hi.h")).alias("max_hour"),
        F.col("lo.t").alias("min_temperature"),
        F.col("lo.m").alias("min_month"),
        F.col("lo.d").alias("min_day"),
        F.col("lo.h").alias("min_hour"),
    )


def hottest_days(readings: DataFrame, n: int, buckets: int = 64) -> DataFrame:
    """For each year, the station-days whose daily high ranks within the top ``n``.

    rank = 1 + the number of that year's rows with a strictly greater high, so ties at
    the cut are all kept. Up to Spark's window group-limit threshold the rank filter
    becomes a per-task limit before the shuffle. Beyond it, each year is first ranked
    within ``buckets`` hash buckets and only each bucket's top ``n`` (with ties) goes
    on to the yearly ranking: a row in the year's top ``n`` is always in its bucket's
    top ``n``, so the result is exact and no year is ranked whole in one task.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    daily = daily_temperature(readings)
    threshold = int(readings.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if n > threshold:
        bucket = F.pmod(F.xxhash64("wsid", "month", "day"), F.lit(buckets))
        in_bucket = Window.partitionBy("year", "_bucket").orderBy(F.col("high").desc())
        daily = (
            daily.withColumn("_bucket", bucket)
            .withColumn("_r", F.rank().over(in_bucket))
            .where(F.col("_r") <= n)
            .drop("_bucket", "_r")
        )
    w = Window.partitionBy("year").orderBy(F.col("high").desc())
    return (
        daily.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= n)
        .select("year", F.col("rank").cast("int").alias("rank"), "wsid", "month", "day", "high")
    )


def monthly_normals(readings: DataFrame) -> DataFrame:
    """Each station's mean temperature per calendar month across all years of data."""
    per_month = (
        current_temperatures(readings)
        .groupBy("wsid", "year", "month")
        .agg(F.sum("temperature").alias("s"), F.count("temperature").alias("n"))
    )
    return per_month.groupBy("wsid", "month").agg(
        (F.sum("s") / F.sum("n")).alias("normal"),
        F.count("*").alias("years"),
        F.sum("n").alias("readings"),
    )


def temperature_anomalies(readings: DataFrame) -> DataFrame:
    """Each station-day's mean minus the station's normal for that calendar month.

    The normal is summed over the station-month's day rows with a window, so no join
    is needed: a window group holds at most 31 days per year of one station.
    """
    daily = (
        current_temperatures(readings)
        .groupBy(*DAY_KEY)
        .agg(
            F.avg("temperature").alias("mean"),
            F.sum("temperature").alias("s"),
            F.count("temperature").alias("n"),
        )
    )
    w = Window.partitionBy("wsid", "month")
    return daily.select(
        *DAY_KEY,
        "mean",
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("normal"),
    ).withColumn("anomaly", F.col("mean") - F.col("normal"))


def temperature_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per station-month, with the exact count.

    ``percentile_approx`` returns actual values; its rank error is at most n/accuracy.
    It aggregates partially before the shuffle, so a busy station-month is merged from
    small sketches.
    """
    return (
        current_temperatures(readings)
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("temperature").alias("readings"),
            F.percentile_approx("temperature", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(*MONTH_KEY, "readings", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90"))
    )


ABSOLUTE_ZERO = -273.15


def gap_filled(readings: DataFrame, longest: int = 6) -> DataFrame:
    """Each station's hourly temperatures as an even series, short gaps filled on a straight line.

    Gaps of up to ``longest`` hours between two measured temperatures get a row per hour, marked
    ``filled``; longer ones stay open. Temperatures below absolute zero, as the missing-value
    sentinel is, count as missing. A window group is one station's hours, at most 24 a day.
    """
    measured = real_hours(latest_values(readings, ["temperature"])).where(F.col("temperature") >= ABSOLUTE_ZERO)
    series = Window.partitionBy("wsid").orderBy("ts")
    steps = (F.unix_seconds(F.lead("ts").over(series)) - F.unix_seconds("ts")) / 3600
    rows = by_station(measured.select("wsid", "ts", "temperature")).select(
        "wsid", "ts", "temperature", F.lead("temperature").over(series).alias("_next"), steps.cast("int").alias("_steps")
    )
    last = F.when(F.col("_steps") <= longest + 1, F.col("_steps") - 1).otherwise(0)
    step = F.col("_step")
    on_line = F.col("temperature") + (F.col("_next") - F.col("temperature")) * step / F.col("_steps")
    return rows.withColumn("_step", F.explode(F.sequence(F.lit(0), last))).select(
        "wsid",
        F.timestamp_seconds(F.unix_seconds("ts") + step * 3600).alias("time"),
        F.when(step == 0, F.col("temperature")).otherwise(on_line).alias("temperature"),
        (step > 0).alias("filled"),
    )

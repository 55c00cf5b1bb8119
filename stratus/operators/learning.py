"""Models over current readings: rain occurrence, tomorrow's temperature and station climate clusters.

All are Spark ML pipelines: feature preparation is built-in column expressions, and
training runs distributed (histogram aggregation for the trees, distributed k-means),
so no reading leaves the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import hour_start, precip_tenths, utc_date
from stratus.operators.partitioning import by_station
from stratus.operators.series import latest_values
from stratus.schemas import READING_KEY
from stratus.session import scratch_path

WEATHER_FEATURES = ["temperature", "dewpoint", "pressure", "wind_direction", "wind_speed", "sky_condition"]
# Stored value meaning "not measured".
MISSING_SENTINEL = -999.9


def _features(readings: DataFrame) -> DataFrame:
    """Numeric features with nulls (and the missing-value sentinel) filled and flagged."""
    cur = latest_values(readings, WEATHER_FEATURES + ["one_hour_precip"]).where(
        F.col("one_hour_precip").isNotNull()
    )
    cols = []
    for c in ["temperature", "dewpoint", "pressure", "wind_speed"]:
        v = F.when(F.col(c) != MISSING_SENTINEL, F.col(c).cast("double"))
        cols += [F.coalesce(v, F.lit(0.0)).alias(f"f_{c}"), v.isNull().cast("double").alias(f"n_{c}")]
    spread = F.col("temperature") - F.col("dewpoint")
    spread = F.when((F.col("temperature") != MISSING_SENTINEL) & (F.col("dewpoint") != MISSING_SENTINEL), spread)
    cols += [F.coalesce(spread, F.lit(0.0)).alias("f_spread"), spread.isNull().cast("double").alias("n_spread")]
    angle = F.radians(F.col("wind_direction").cast("double"))
    cols += [
        F.coalesce(F.sin(angle), F.lit(0.0)).alias("f_wind_sin"),
        F.coalesce(F.cos(angle), F.lit(0.0)).alias("f_wind_cos"),
    ]
    sky = F.when(F.col("sky_condition").between(0, 20), F.col("sky_condition")).otherwise(F.lit(21))
    return cur.select(
        *READING_KEY,
        *cols,
        F.coalesce(sky, F.lit(21)).cast("double").alias("sky"),
        (F.col("one_hour_precip") > 0).cast("double").alias("label"),
    )


def rain_classifier(
    readings: DataFrame, train_years=(2019, 2020), score_years=(2021,), max_training_rows: int = 2_000_000
) -> DataFrame:
    """Train on ``train_years`` whether an hour is wet; score every reading of ``score_years``.

    Gradient-boosted trees over temperature, dewpoint, their spread, pressure, wind
    and the cloud code, with null flags; precipitation, seq and the date are not
    features. Of more than about ``max_training_rows`` readings an even sample, chosen by key,
    is learned from. Returns the reading key and the probability of rain.
    """
    data = _features(readings)
    known = data.where(F.col("year").isin(*train_years))
    share = max_training_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64(*READING_KEY), F.lit(1_000_000)) < int(share * 1_000_000))
    known = known.persist()
    inputs = [c for c in data.columns if c.startswith(("f_", "n_"))] + ["sky"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, seed=1),
        ]
    )
    model = pipeline.fit(known)
    known.unpersist()
    scored = model.transform(data.where(F.col("year").isin(*score_years)))
    return scored.select(*READING_KEY, vector_to_array("probability")[1].alias("probability"))


def area_under_roc(scored: DataFrame, labels: DataFrame) -> float:
    """AUC of ``probability`` against ``label`` (held-out check of the classifier)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    joined = scored.join(labels, READING_KEY)
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(joined)


def wet_labels(readings: DataFrame) -> DataFrame:
    """Reading key and whether the current reading is wet (one_hour_precip > 0)."""
    cur = latest_values(readings, ["one_hour_precip"]).where(F.col("one_hour_precip").isNotNull())
    return cur.select(*READING_KEY, (F.col("one_hour_precip") > 0).cast("double").alias("label"))


# No temperature is lower; stored values below it are no measurements.
ABSOLUTE_ZERO = -273.15
# Readings beyond these (in °C) are taken as these, so that one absurd value cannot bend the model.
COLDEST, HOTTEST = -90.0, 60.0


def temperature_series(readings: DataFrame) -> DataFrame:
    """Real hours with a possible temperature: ``wsid``, ``year``, ``time`` and ``temperature``."""
    time = hour_start("year", "month", "day", "hour")
    latest = latest_values(readings, ["temperature"]).select("wsid", "year", time.alias("time"), "temperature")
    return latest.where(F.col("time").isNotNull() & (F.col("temperature") >= ABSOLUTE_ZERO))


def _forecast_inputs(readings: DataFrame, years: Sequence[int]) -> tuple[DataFrame, list[str]]:
    """What a forecast is made from at every hour of ``years``, the ``label`` it aims at, and the names of its inputs.

    Means over the past come from running totals, so that their cost doesn't depend on their length.
    """
    # No input reaches back further than a month.
    near = readings.where(F.col("year").between(min(years) - 1, max(years)))
    hour = (F.unix_timestamp("time") / 3600).cast("long")
    series = by_station(temperature_series(near).select("wsid", hour.alias("h"), "temperature"))
    series = series.withColumn("t", F.greatest(F.lit(COLDEST), F.least(F.lit(HOTTEST), "temperature")))
    station = Window.partitionBy("wsid").orderBy("h")
    same_hour = Window.partitionBy("wsid", F.col("h") % 24).orderBy("h").rangeBetween(-6 * 24, 0)
    year_angle, day_angle = F.col("h") * (2 * math.pi / (365.25 * 24)), F.col("h") * (2 * math.pi / 24)
    waves = [wave(n * angle) for angle in (year_angle, day_angle) for n in (1, 2) for wave in (F.sin, F.cos)]

    def until(hours_ago: int) -> tuple[Column, Column]:
        frame = station.rangeBetween(Window.unboundedPreceding, -hours_ago)
        return F.coalesce(F.sum("t").over(frame), F.lit(0.0)), F.count("t").over(frame)

    total, count = until(0)
    past = [(total - before) / (count - n) for before, n in map(until, (24, 7 * 24, 30 * 24))]
    inputs = [F.col("t"), *past, F.avg("t").over(same_hour), *waves]
    names = [f"x{i}" for i in range(len(inputs))]
    data = series.select(
        "wsid",
        F.timestamp_seconds(F.col("h") * 3600).alias("time"),
        "temperature",
        F.max("t").over(station.rangeBetween(24, 24)).alias("label"),
        *[value.alias(name) for value, name in zip(inputs, names)],
    )
    return data.where(F.year(utc_date("time")).isin(*years)), names


def forecast_temperature(readings: DataFrame, train_years=(2019, 2020), score_years=(2021,)) -> DataFrame:
    """Forecast each station's temperature 24 hours after every reading of ``score_years``.

    A linear regression over the temperature now, its means over the past day, week and month,
    the mean of this hour of day over the past week, and the season and time of day. It is
    fitted by least squares to all readings of ``train_years`` that have one 24 hours later.
    Without any, no change is forecast. Returns ``wsid``, ``time`` and ``forecast`` in °C.
    """
    wanted, names = _forecast_inputs(readings, score_years)
    known = _forecast_inputs(readings, train_years)[0].where(F.col("label").isNotNull())
    # A label from a later year is not among what may be learned from.
    known = known.where(F.year(F.col("time") + F.expr("interval 24 hours")).isin(*train_years)).persist()
    if known.isEmpty():
        return wanted.select("wsid", "time", F.col("temperature").alias("forecast"))
    stages = [VectorAssembler(inputCols=names, outputCol="features"), LinearRegression(predictionCol="forecast", regParam=1e-4)]
    model = Pipeline(stages=stages).fit(known)
    known.unpersist()
    return model.transform(wanted).select("wsid", "time", "forecast")


def climate_clusters(readings: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster reporting stations by their calendar-month temperature and precipitation.

    A station's profile is its mean temperature and mean daily precipitation in each
    calendar month (24 values; a month without data takes the station's overall
    value), standardised before k-means. Returns each station's cluster and a short
    profile summary.
    """
    cur = latest_values(readings, ["temperature", "one_hour_precip"]).where(F.col("month").between(1, 12))
    cur = cur.withColumn("t", F.when(F.col("temperature") != MISSING_SENTINEL, F.col("temperature")))
    days = cur.groupBy("wsid", "year", "month", "day").agg(
        F.sum("t").alias("ts"), F.count("t").alias("tn"), F.try_sum(precip_tenths("one_hour_precip")).alias("p")
    )
    months = days.groupBy("wsid", "month").agg(
        (F.sum("ts") / F.sum("tn")).alias("temp"), (F.avg("p") / F.lit(10.0)).alias("precip")
    )
    overall = days.groupBy("wsid").agg(
        (F.sum("ts") / F.sum("tn")).alias("temp_all"), (F.avg("p") / F.lit(10.0)).alias("precip_all")
    )
    wide = months.groupBy("wsid").pivot("month", list(range(1, 13))).agg(
        F.first("temp").alias("t"), F.first("precip").alias("p")
    )
    prof = wide.join(overall, "wsid").where(F.col("temp_all").isNotNull() & F.col("precip_all").isNotNull())
    feats = []
    for m in range(1, 13):
        feats.append(F.coalesce(F.col(f"{m}_t"), F.col("temp_all")).alias(f"t{m}"))
        feats.append(F.coalesce(F.col(f"{m}_p"), F.col("precip_all")).alias(f"p{m}"))
    # Every step of the clustering goes through the profiles: a few numbers per station, worked out once.
    spark, profiles = readings.sparkSession, scratch_path(readings.sparkSession, "station-profiles")
    prof.select("wsid", "temp_all", "precip_all", *feats).write.parquet(profiles)
    prof = spark.read.parquet(profiles)
    names = [f"t{m}" for m in range(1, 13)] + [f"p{m}" for m in range(1, 13)]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=names, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(prof)
    return model.transform(prof).select(
        "wsid",
        "cluster",
        F.col("temp_all").alias("mean_temperature"),
        F.col("precip_all").alias("mean_daily_precipitation"),
        F.least(*[F.col(f"t{m}") for m in range(1, 13)]).alias("coldest_month_mean"),
        F.greatest(*[F.col(f"t{m}") for m in range(1, 13)]).alias("warmest_month_mean"),
    )

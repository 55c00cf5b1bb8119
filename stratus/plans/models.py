"""Model jobs: rain occurrence, tomorrow's temperature and station climate clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import learning
from stratus.plans.catalog import readings


def rain_occurrence_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of rain for every 2021 reading, learned from 2019-2020 readings."""
    return learning.rain_classifier(readings(spark, folder))


def temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The temperature 24 hours after every 2021 reading, learned from 2019-2020 readings."""
    return learning.forecast_temperature(readings(spark, folder))


def station_climate_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Reporting stations clustered by calendar-month temperature and precipitation."""
    return learning.climate_clusters(readings(spark, folder), k=k)

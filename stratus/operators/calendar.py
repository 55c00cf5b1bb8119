"""Calendar expansions and labels, and the closed-period rule for stored rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions import long_date_label, real_date
from stratus.operators.series import as_of_parts


def station_calendar(readings: DataFrame, as_of: dt.datetime | dt.date | str) -> DataFrame:
    """Every calendar day from each station's first real reporting day to the end of
    that year, keeping days strictly before the UTC date of ``as_of``.

    Each station expands to at most 366 rows.
    """
    y, m, d = as_of_parts(as_of)
    today = F.make_date(F.lit(y), F.lit(m), F.lit(d))
    starts = (
        readings.select("wsid", real_date("year", "month", "day").alias("date"))
        .where(F.col("date").isNotNull())
        .groupBy("wsid")
        .agg(F.min("date").alias("start"))
        .where(F.col("start") < today)
    )
    stop = F.least(F.make_date(F.year("start"), F.lit(12), F.lit(31)), F.date_sub(today, 1))
    return starts.select("wsid", F.explode(F.sequence("start", stop)).alias("date"))


def calendar_labels(daily: DataFrame) -> DataFrame:
    """Real date and long English label of each station-day row; impossible dates dropped."""
    dated = daily.select("wsid", "year", "month", "day", real_date("year", "month", "day").alias("date"))
    return dated.where(F.col("date").isNotNull()).withColumn("label", long_date_label("date"))


def month_is_closed(as_of: dt.datetime | dt.date | str) -> F.Column:
    """(year, month) lies before the year and month of ``as_of``, compared as a pair."""
    y, m, _ = as_of_parts(as_of)
    return (F.col("year") < y) | ((F.col("year") == y) & (F.col("month") < m))


def year_is_closed(as_of: dt.datetime | dt.date | str) -> F.Column:
    """The year lies before the year of ``as_of``."""
    y, _, _ = as_of_parts(as_of)
    return F.col("year") < y


def closed_periods(readings: DataFrame, as_of: dt.datetime | dt.date | str) -> DataFrame:
    """Each stored station-month with whether its month and its year are closed."""
    return (
        readings.select("wsid", "year", "month")
        .distinct()
        .select(
            "wsid",
            "year",
            "month",
            month_is_closed(as_of).alias("month_closed"),
            year_is_closed(as_of).alias("year_closed"),
        )
    )

"""Stored rollups: serving stored-or-computed answers, storing closed periods, audits.

A stored rollup is answered as stored, even when stale; keys without one are computed
from the current readings. Storing writes only closed periods (months for daily and
monthly rollups, years for annual totals) and never deletes stored rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import precip_tenths, total_tenths, utc_date
from stratus.operators import precipitation as precip
from stratus.operators import temperature as temp
from stratus.operators.calendar import month_is_closed, year_is_closed
from stratus.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most
from stratus.operators.partitioning import together
from stratus.operators.series import latest_values
from stratus.schemas import DAY_KEY, MONTH_KEY, YEAR_KEY

GRAINS = {"daily": DAY_KEY, "monthly": MONTH_KEY, "annual": YEAR_KEY}
TEMPERATURE_FIELDS = ["high", "low", "mean", "variance", "stdev"]


def restrict(readings: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Readings of the periods named in ``keys`` only (a semi-join on the period key).

    Placed before deduplication and aggregation it prunes the work to the periods
    that are asked for; hash partitioning on the period key also serves the later
    per-key window and aggregation, so it costs no extra shuffle.
    """
    return readings.join(distinct_periods(keys, on), list(on), "left_semi")


def distinct_periods(keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Each period named in ``keys`` once, without those that lack a part."""
    complete = F.lit(True)
    for c in on:
        complete = complete & F.col(c).isNotNull()
    return keys.select(*on).where(complete).distinct()


def deliveries_of(
    keys: DataFrame, readings: DataFrame, on: Sequence[str], max_broadcast: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """``restrict`` for readings that still hold redeliveries, with the rows of each period together.

    Few periods are picked out before the readings move, many afterwards. Either way the
    readings move once, and finding the current ones needs no further move. Afterwards it takes
    an inner join: Spark would put a semi-join before the move, and merge its tasks.
    """
    if has_at_most(keys.select(*on).distinct(), max_broadcast):
        return together(restrict(readings, F.broadcast(keys), on), *on)
    return together(readings, *on).join(distinct_periods(keys, on), list(on))


def unstored(readings: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Readings, or requests, of the periods that have no stored rollup, so that only those are computed."""
    return readings.join(stored.select(*keys), list(keys), "left_anti")


def served(stored: DataFrame, computed: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Stored rows as they are (``source = 'stored'``), plus computed rows of other keys.

    Compute from ``unstored`` readings, or most of the work is dropped here.
    """
    s = stored.select(*keys, *values).withColumn("source", F.lit("stored"))
    c = computed.join(stored.select(*keys), list(keys), "left_anti").select(*keys, *values)
    return s.unionByName(c.withColumn("source", F.lit("computed")))


def store(stored: DataFrame, computed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stored table after upserting ``computed``: computed rows replace stored rows
    of the same key; other stored rows stay as they are. Each side is read once."""
    values = [c for c in stored.columns if c not in keys]
    both = stored.withColumn("_computed", F.lit(0)).unionByName(
        computed.select(*stored.columns).withColumn("_computed", F.lit(1))
    )
    newest = both.groupBy(*keys).agg(F.max(F.struct("_computed", *values)).alias("_row"))
    return newest.select(*keys, "_row.*").select(*stored.columns)


def materialize_daily(readings: DataFrame, stored: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Daily temperature of closed months upserted into the stored daily rollups."""
    return store(stored, temp.daily_temperature(readings).where(month_is_closed(as_of)), DAY_KEY)


def materialize_monthly(readings: DataFrame, stored: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Monthly high and low of closed months upserted into the stored monthly rollups."""
    return store(stored, temp.monthly_temperature(readings).where(month_is_closed(as_of)), MONTH_KEY)


def materialize_annual(readings: DataFrame, stored: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Annual precipitation of closed years upserted into the stored annual totals."""
    computed = precip.precipitation_totals(readings, "year").where(year_is_closed(as_of))
    return store(stored, computed, YEAR_KEY)


def every_grain(readings: DataFrame) -> DataFrame:
    """Rollups of all days, months and years from one pass over the readings.

    ``period`` holds month and day, null where the grain has none. Mean, variance and
    deviation are those of a day and mean nothing in the rows of months and years.
    """
    days = latest_values(readings, ["temperature", "one_hour_precip"]).groupBy(*DAY_KEY).agg(
        F.max("temperature").alias("high"),
        F.min("temperature").alias("low"),
        F.avg("temperature").alias("mean"),
        F.var_pop("temperature").alias("variance"),
        F.stddev_pop("temperature").alias("stdev"),
        total_tenths(precip_tenths("one_hour_precip")).alias("tenths"),
    )
    grains = [F.struct(F.lit(grain).alias("grain"), period(keys).alias("period")) for grain, keys in GRAINS.items()]
    return days.select("*", F.inline(F.array(*grains))).groupBy("grain", "wsid", "year", "period").agg(
        F.min("low").alias("low"),
        *[F.max(name).alias(name) for name in TEMPERATURE_FIELDS if name != "low"],
        (total_tenths("tenths") / F.lit(10.0)).alias("precipitation"),
    )


def period(keys: Sequence[str]) -> Column:
    return F.struct(*[(F.col(c) if c in keys else F.lit(None)).cast("int").alias(c) for c in ("month", "day")])


def stale_rollups(
    readings: DataFrame, daily: DataFrame, monthly: DataFrame, annual: DataFrame
) -> DataFrame:
    """Stored rollup values that differ from a recomputation from current readings.

    A value that is null, or that nothing can be computed for, differs.
    """
    stored = [
        df.select(
            F.lit(grain).alias("grain"),
            "wsid",
            "year",
            period(GRAINS[grain]).alias("period"),
            F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("stored")) for f in fields])),
        )
        for grain, df, fields in (
            ("daily", daily, TEMPERATURE_FIELDS),
            ("monthly", monthly, ["high", "low"]),
            ("annual", annual, ["precipitation"]),
        )
    ]
    rows = reduce(DataFrame.unionByName, stored).join(every_grain(readings), ["grain", "wsid", "year", "period"], "left")
    computed = F.coalesce(*[F.when(F.col("field") == f, F.col(f)) for f in [*TEMPERATURE_FIELDS, "precipitation"]])
    s, c = F.col("stored"), F.col("computed")
    return (
        rows.withColumn("computed", computed)
        .where(s.isNull() | c.isNull() | (F.abs(s - c) > F.lit(1e-6) * F.greatest(F.abs(s), F.abs(c))))
        .select("grain", "wsid", "year", "period.month", "period.day", "field", "stored", "computed")
    )


def refresh_candidates(
    admitted: DataFrame, daily: DataFrame, monthly: DataFrame, annual: DataFrame
) -> DataFrame:
    """Stored rollups whose period received admitted feed messages: count and latest time.

    Messages are counted per station-day first; months and years add those counts up.
    """
    per_day = admitted.groupBy(*DAY_KEY).agg(F.count("*").alias("messages"), F.max("timestamp").alias("latest"))
    per_month = per_day.groupBy(*MONTH_KEY).agg(F.sum("messages").alias("messages"), F.max("latest").alias("latest"))
    per_year = per_month.groupBy(*YEAR_KEY).agg(F.sum("messages").alias("messages"), F.max("latest").alias("latest"))

    def at(grain: str, stored: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        hit = stored.select(*keys).distinct().join(counts, list(keys))
        return hit.select(
            F.lit(grain).alias("grain"),
            "wsid",
            "year",
            (F.col("month") if "month" in keys else F.lit(None).cast("int")).alias("month"),
            (F.col("day") if "day" in keys else F.lit(None).cast("int")).alias("day"),
            F.col("messages").cast("long").alias("messages"),
            "latest",
        )

    return (
        at("daily", daily, per_day, DAY_KEY)
        .unionByName(at("monthly", monthly, per_month, MONTH_KEY))
        .unionByName(at("annual", annual, per_year, YEAR_KEY))
    )


def refresh_daily(
    merged: DataFrame, touched: DataFrame, stored: DataFrame, as_of: dt.datetime | str
) -> DataFrame:
    """Stored daily rollups with touched keys of closed months recomputed from ``merged``.

    ``merged`` holds one current reading per key (the hourly table after an upsert);
    ``touched`` lists the station-days that received messages. A key without any
    non-null temperature after the merge keeps its stored row; no key is added.
    """
    keys = stored.select(*DAY_KEY).join(touched.select(*DAY_KEY).distinct(), DAY_KEY).where(month_is_closed(as_of))
    temps = restrict(merged, keys, DAY_KEY).where(F.col("temperature").isNotNull())
    fresh = temps.groupBy(*DAY_KEY).agg(
        F.max("temperature").alias("high"),
        F.min("temperature").alias("low"),
        F.avg("temperature").alias("mean"),
        F.var_pop("temperature").alias("variance"),
        F.stddev_pop("temperature").alias("stdev"),
    )
    return store(stored, fresh, DAY_KEY)


ROLLUP_REQUESTS = {"daily_temperature": "daily", "monthly_temperature": "monthly", "annual_precipitation": "annual"}


def requested_rollups(
    requests: DataFrame, readings: DataFrame, daily: DataFrame, monthly: DataFrame, annual: DataFrame
) -> DataFrame:
    """Where each rollup request gets its answer from, as if they were handled one after the other.

    A request is answered from storage if its rollup was ``stored`` before, or if an earlier
    request stored it; else it is ``computed``, if there are readings, and stored if its
    period was over when the request came in. The first such request of a key is therefore
    the only one to store it, and all later ones find it stored: no loop is needed.

    Returns one row per request for a rollup: ``request_id``, ``kind``, ``source`` (stored,
    computed or none), ``written``, the key (``grain``, ``wsid``, ``year``, ``period``) and
    the computed values, for storing those with ``written``.
    """
    keys = ["grain", "wsid", "year", "period"]
    grain = F.coalesce(*[F.when(F.col("kind") == kind, grain) for kind, grain in ROLLUP_REQUESTS.items()])
    asked = requests.where(F.col("kind").isin(*ROLLUP_REQUESTS)).withColumn("grain", grain)
    given = {g: reduce(Column.__and__, [F.col(c).isNotNull() for c in key]) for g, key in GRAINS.items()}
    complete = F.coalesce(*[F.when(F.col("grain") == g, all_there) for g, all_there in given.items()])
    own_period = F.coalesce(*[F.when(F.col("grain") == g, period(cs)) for g, cs in GRAINS.items()])
    came = utc_date("received_at")
    over = F.when(F.col("grain") == "annual", F.col("year") < F.year(came)).otherwise(
        (F.col("year") < F.year(came)) | ((F.col("year") == F.year(came)) & (F.col("month") < F.month(came)))
    )
    asked = asked.select(
        "request_id", "kind", "grain", "wsid", "year", own_period.alias("period"), complete.alias("complete"),
        F.struct("received_at", "request_id").alias("turn"), F.coalesce(complete & over, F.lit(False)).alias("over"),
    )
    stored = [
        df.select(F.lit(name).alias("grain"), "wsid", "year", period(GRAINS[name]).alias("period"))
        for name, df in (("daily", daily), ("monthly", monthly), ("annual", annual))
    ]
    known = reduce(DataFrame.unionByName, stored).distinct().withColumn("was_stored", F.lit(True))
    computed = every_grain(deliveries_of(asked.where("complete"), readings, YEAR_KEY))
    computed = computed.where(F.when(F.col("grain") == "annual", F.col("precipitation").isNotNull()).otherwise(F.col("high").isNotNull()))
    # One row per requested key: its first request that may store it.
    first = asked.where("complete").groupBy(*keys).agg(F.min(F.when(F.col("over"), F.col("turn"))).alias("first"))
    facts = first.join(known, keys, "left").join(computed.withColumn("has_rows", F.lit(True)), keys, "left")
    answered = asked.join(facts, keys, "left")
    found = F.col("was_stored").isNotNull()
    source = (
        F.when(found, "stored").when(F.col("has_rows").isNull(), "none").when(F.col("first") < F.col("turn"), "stored").otherwise("computed")
    )
    written = ~found & F.col("has_rows").isNotNull() & (F.col("first") == F.col("turn"))
    return answered.select(
        "request_id", "kind", F.when(F.col("complete"), source).otherwise("none").alias("source"),
        F.coalesce(F.col("complete") & written, F.lit(False)).alias("written"), *keys, *TEMPERATURE_FIELDS, "precipitation",
    )

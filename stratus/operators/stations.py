"""Station list operators: the keyed station table, lookups, joins and list audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import haversine_km, real_date, unit_vector
from stratus.functions.geo import EARTH_RADIUS_KM
from stratus.operators.joins import small_side
from stratus.operators.series import current_readings, latest_per_key
from stratus.schemas import STATION_COLUMNS
from stratus.session import checkpoint_root, scratch_path


def station_table(stations: DataFrame) -> DataFrame:
    """One row per id from the list line with the largest ``line_no`` (a keyed bulk copy)."""
    return latest_per_key(stations, ["id"], ["line_no"]).select(*STATION_COLUMNS)


def station_details(stations: DataFrame) -> DataFrame:
    """What the station query returns: everything but the state code."""
    return station_table(stations).select("id", "name", "country_code", "call_sign", "lat", "long", "elevation")


def station(stations: DataFrame, wsid: str) -> DataFrame:
    """Details of one station (no row for an unknown id): a filter on ``station_details``."""
    return station_details(stations).where(F.col("id") == F.lit(wsid))


def with_station(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach the station's columns to every row; rows of unlisted stations are kept.

    The station table is broadcast once its size is proven small; ``listed`` marks a
    match.
    """
    table = station_table(stations).withColumn("_listed", F.lit(True))
    joined = df.join(small_side(table), df["wsid"] == table["id"], "left")
    return joined.withColumn("listed", F.coalesce(F.col("_listed"), F.lit(False))).drop("_listed", "id")


def with_sky_condition(readings: DataFrame, sky_codes: DataFrame) -> DataFrame:
    """Label each reading's cloud-cover code; unknown or null codes get a null label."""
    codes = sky_codes.select(F.col("code").alias("_code"), "condition")
    return readings.join(small_side(codes), readings["sky_condition"] == F.col("_code"), "left").drop("_code")


def activity_report(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """For every listed or reporting id: listed or not, readings, days and date range."""
    cur = current_readings(readings).select(
        "wsid", "year", "month", "day", real_date("year", "month", "day").alias("date")
    )
    per_station = cur.groupBy("wsid").agg(
        F.count("*").alias("readings"),
        F.count_distinct("year", "month", "day").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    listed = stations.select(F.col("id").alias("wsid")).distinct().withColumn("listed", F.lit(True))
    joined = listed.join(per_station, "wsid", "full")
    return joined.select(
        "wsid",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("readings", F.lit(0).cast("long")).alias("readings"),
        F.coalesce("days", F.lit(0).cast("long")).alias("days"),
        "first_date",
        "last_date",
    )


def canonical_id(wsid: Column) -> Column:
    """Station id with surrounding white space removed and the part before the colon
    left-padded with zeros to six digits (the whole id when it has no colon)."""
    trimmed = F.regexp_replace(wsid, r"^\s+|\s+$", "")
    colon = F.instr(trimmed, ":")
    head = F.when(colon > 0, F.substring_index(trimmed, ":", 1)).otherwise(trimmed)
    tail = F.when(colon > 0, trimmed.substr(colon, F.length(trimmed))).otherwise(F.lit(""))
    padded = F.when(F.length(head) < 6, F.lpad(head, 6, "0")).otherwise(head)
    return F.concat(padded, tail)


def orphan_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids of current readings missing from the list, with a likely listed id.

    The candidate is the listed id equal to the reading id after trimming and zero
    padding, when that cleaned form differs from the id itself.
    """
    ids = stations.select(F.col("id")).distinct()
    counts = current_readings(readings).groupBy("wsid").agg(F.count("*").alias("readings"))
    orphans = counts.join(small_side(ids), counts["wsid"] == ids["id"], "left_anti")
    cand = orphans.withColumn("_clean", canonical_id(F.col("wsid")))
    listed = ids.select(F.col("id").alias("candidate_id"))
    out = cand.join(small_side(listed), cand["_clean"] == listed["candidate_id"], "left")
    return out.select(
        "wsid",
        "readings",
        F.when(F.col("_clean") != F.col("wsid"), F.col("candidate_id")).alias("candidate_id"),
    )


def list_conflicts(stations: DataFrame) -> DataFrame:
    """Ids on two or more lines of the station list, with the number of distinct versions."""
    values = F.struct(*[c for c in STATION_COLUMNS])
    return (
        stations.groupBy("id")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct(values).alias("versions"),
            F.sort_array(F.collect_list(F.col("line_no").cast("int"))).alias("line_nos"),
        )
        .where(F.col("lines") >= 2)
    )


def colocated_groups(stations: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Connected groups of listed stations within ``radius_km`` of each other.

    Stations at the same position (placeholder coordinates are often shared by many)
    are first collapsed to one point whose id is their smallest id, so they join the
    same group without forming pairs. Candidate pairs of distinct points come from an
    equi-join on a 3-D grid over the unit sphere whose cells are as wide as the radius:
    two points within the radius lie in the same or adjacent cells, so each point
    probes 27 cells and no all-pairs product is formed. Exact haversine distance then
    decides a link, and groups are the connected components, found by iterative
    minimum-label propagation with the lineage cut by checkpoints. ``group_id`` is the
    smallest id of the group.
    """
    checkpoint_root(stations.sparkSession)
    table = station_table(stations).where(F.col("lat").isNotNull() & F.col("long").isNotNull())
    members = table.select("id", "lat", "long")
    points = members.groupBy("lat", "long").agg(F.min("id").alias("id"))
    cell = radius_km / EARTH_RADIUS_KM
    x, y, z = unit_vector(F.col("lat"), F.col("long"))
    pts = points.select(
        "id",
        "lat",
        "long",
        F.floor(x / cell).alias("cx"),
        F.floor(y / cell).alias("cy"),
        F.floor(z / cell).alias("cz"),
    )
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    probes = (
        pts.withColumn("dx", F.explode(offsets))
        .withColumn("dy", F.explode(offsets))
        .withColumn("dz", F.explode(offsets))
        .select(
            F.col("id").alias("a"),
            F.col("lat").alias("alat"),
            F.col("long").alias("along"),
            (F.col("cx") + F.col("dx")).alias("cx"),
            (F.col("cy") + F.col("dy")).alias("cy"),
            (F.col("cz") + F.col("dz")).alias("cz"),
        )
    )
    pairs = probes.join(pts, ["cx", "cy", "cz"]).where(F.col("a") < F.col("id"))
    edges = pairs.where(
        haversine_km(F.col("alat"), F.col("along"), F.col("lat"), F.col("long")) <= radius_km
    ).select("a", F.col("id").alias("b"))
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = points.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        proposals = both.join(labels.withColumnRenamed("id", "a"), "a").select(
            F.col("b").alias("id"), F.col("label").alias("proposed")
        )
        updated = (
            labels.join(proposals.groupBy("id").agg(F.min("proposed").alias("proposed")), "id", "left")
            .select("id", F.least("label", F.coalesce("proposed", "label")).alias("label"), F.col("label").alias("_old"))
            .checkpoint()
        )
        changed = updated.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = updated.drop("_old")
        if changed == 0:
            break
    point_labels = points.join(labels, "id").select("lat", "long", "label")
    grouped = members.join(point_labels, ["lat", "long"]).select("id", "label")
    sizes = grouped.groupBy("label").agg(F.count("*").alias("group_size")).where(F.col("group_size") >= 2)
    return grouped.join(sizes, "label").select("id", F.col("label").alias("group_id"), "group_size")


def nearest_reporting(readings: DataFrame, stations: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """For every listed station without readings, the nearest one that has some, and how far it is.

    Stations are looked up in a grid on the unit sphere whose cells are as wide as the search
    radius: whatever lies within it is in the same or a neighbouring cell. Stations that find
    none within the radius search again with four times as much, until a cell spans the globe.
    Of stations at one distance the smallest id counts; stations without a position are left out.
    """
    spark = stations.sparkSession
    placed = station_table(stations).where(F.col("lat").isNotNull() & F.col("long").isNotNull())
    reporting = readings.select(F.col("wsid").alias("id")).distinct().withColumn("_reports", F.lit(True))
    path = scratch_path(spark, "station-positions")
    placed.select("id", "lat", "long").join(reporting, "id", "left").write.parquet(path)
    positions = spark.read.parquet(path)
    known = positions.where("_reports").groupBy("lat", "long").agg(F.min("id").alias("id"))
    silent = positions.where("_reports is null").select("id", "lat", "long")

    def cells(df: DataFrame, width: float) -> DataFrame:
        return df.select("*", *[F.floor(c / width).alias(f"c{i}") for i, c in enumerate(unit_vector(F.col("lat"), F.col("long")))])

    nearest = []
    while True:
        width = radius_km / EARTH_RADIUS_KM
        around = cells(silent, width)
        for i in range(3):
            around = around.withColumn(f"c{i}", F.explode(F.array(*[F.col(f"c{i}") + o for o in (-1, 0, 1)])))
        other = cells(known, width).select("c0", "c1", "c2", F.col("lat").alias("_lat"), F.col("long").alias("_long"), F.col("id").alias("_id"))
        distance = haversine_km(F.col("lat"), F.col("long"), F.col("_lat"), F.col("_long"))
        best = around.join(other, ["c0", "c1", "c2"]).groupBy("id").agg(
            F.min(F.struct(distance.alias("distance_km"), F.col("_id").alias("nearest_id"))).alias("_best")
        )
        path = scratch_path(spark, "nearest-stations")
        best.select("id", "_best.nearest_id", "_best.distance_km").where(
            F.lit(width >= 2) | (F.col("distance_km") <= radius_km)
        ).write.parquet(path)
        found = spark.read.parquet(path)
        nearest.append(found)
        silent = silent.join(found, "id", "left_anti")
        if width >= 2 or silent.isEmpty():
            return reduce(DataFrame.unionByName, nearest)
        radius_km *= 4

"""What corrections replaced: the versions that each hourly reading went through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.schemas import READING_COLUMNS, READING_KEY

VALUES = [name for name in READING_COLUMNS if name not in READING_KEY]


def with_versions(deliveries: DataFrame) -> DataFrame:
    """Reduce deliveries to the first one of every version and the latest one of every reading.

    Neighbouring deliveries of a reading with equal values are one version; null equals null.
    ``since`` is the ``seq`` of the version's first delivery (a column of that name in the input
    is kept for deliveries that stand for earlier ones), ``starts`` marks first deliveries and
    ``latest`` the newest of a reading. ``replaced_by`` is the ``since`` of the version that follows,
    given with the first delivery of a version that has one. Rows stored twice count once.
    """
    by_key = Window.partitionBy(*READING_KEY).orderBy("seq")
    values = F.struct(*VALUES)
    since = F.col("since" if "since" in deliveries.columns else "seq")
    following = F.when(F.col("starts") & F.lead("starts").over(by_key), F.lead("since").over(by_key))
    return (
        # Moved before values are compared, so that they are not sent twice.
        deliveries.repartition(*READING_KEY)
        .select(
            *READING_COLUMNS,
            "seq",
            since.alias("since"),
            (~values.eqNullSafe(F.lag(values).over(by_key))).alias("starts"),
            F.lead(F.lit(True)).over(by_key).isNull().alias("latest"),
        )
        .withColumn("since", F.last(F.when(F.col("starts"), F.col("since")), ignorenulls=True).over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
        .where("starts or latest")
        .withColumn("replaced_by", following)
    )


def replaced_versions(versions: DataFrame) -> DataFrame:
    """Every version that a later one replaced, with the ``seq`` of both versions' first deliveries."""
    return versions.where("replaced_by is not null").select(*READING_COLUMNS, F.col("since").alias("seq"), "replaced_by")

"""Connected components of a graph of links, by passing on the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.corpus import kept_apart


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with the smallest node it is joined to.

    Returns ``node`` and ``root``. Each round takes over the smallest label among a node's
    neighbours and then that label's own label, so chains shorten by half or more; every
    round is stored, so a lost executor costs one round at most.
    """
    both = kept_apart(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = kept_apart(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
    while True:
        near = (
            both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("root").alias("near"))
        )
        lower = labels.join(near, labels.node == near.a).select("node", "root", F.least("root", "near").alias("low"))
        of_root = labels.select(F.col("node").alias("low"), F.col("root").alias("lowest"))
        lower = kept_apart(
            lower.join(of_root, "low").select(
                "node", F.least("low", "lowest").alias("root"), (F.least("low", "lowest") != F.col("root")).alias("moved")
            )
        )
        labels = lower.select("node", "root")
        if lower.where("moved").isEmpty():
            return labels

"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents. A document's virtual finish time is the
number of words its source has sent by then, divided by the source's target; the mix takes
documents of all sources in order of finish time until the total budget is spent. At any
moment each source has therefore sent the same share of its target. A source whose target
exceeds its size queues its documents again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.corpus import documents, kept_apart, text_id
from stratus.operators.joins import small_side

WORD = r"[^\x20\x09-\x0D]+"

# Sources in code-point order take these weights in turn.
WEIGHTS = (5.0, 2.0, 1.0)
# Words of the mix per word of the corpus.
BUDGET_SHARE = 1.5
# A source may be sent at most this many times over.
MOST_COPIES = 2

# Running totals are built from the totals of this many equal parts of a queue (or of the
# virtual time up to the moment at which every target is met), so no task holds a queue.
PARTS = 4096


def _turn() -> Column:
    """A document's place in the shuffled queue of its source; the same in every run."""
    return F.xxhash64("doc_id", text_id(), F.lit(17))


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    most_copies: int = MOST_COPIES,
) -> DataFrame:
    """Share a budget among sources by weight, none getting over ``most_copies`` times its size.

    ``sizes`` has one row per ``source`` with its ``source_size``. What a full source cannot
    take is shared among the others by weight: each target is the smaller of the source's
    cap and ``level * weight``, where ``level`` spends the budget exactly. Null is a source
    of its own, the last in order. One row per source is sorted in a single task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("queue", F.row_number().over(order)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("queue") - 1) % len(weights) + 1)
    )
    capped = weighed.withColumn("cap", F.col("source_size") * F.lit(float(most_copies)))
    fills = Window.orderBy(F.col("cap") / F.col("weight"), "queue")
    everything = Window.partitionBy(F.lit(0))
    # The level if exactly the sources that fill up earlier are full; the true one is the highest.
    full = F.coalesce(F.sum("cap").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(budget_share)
    return (
        capped.withColumn("level", (budget - full) / open_weight)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("queue", "source", "source_size", "target")
    )


def _running_total(rows: DataFrame, group: str | None, part: str, order: list[str], total: str) -> DataFrame:
    """Add ``total``: the sum of ``size`` up to each row, in ``order`` within ``group``.

    ``part`` cuts a group into consecutive parts. Each part is summed on its own and starts
    from the total of the parts before it.
    """
    keys = [group, part] if group else [part]
    earlier = (Window.partitionBy(group) if group else Window.partitionBy(F.lit(0))).orderBy(part)
    sums = rows.groupBy(keys).agg(F.sum("size").alias("part_size"))
    sums = sums.withColumn("before", F.sum("part_size").over(earlier) - F.col("part_size")).drop("part_size")
    inside = Window.partitionBy(keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(sums, keys).withColumn(total, F.col("before") + F.sum("size").over(inside)).drop("before")


def plan_mix(docs: DataFrame, **options) -> tuple[DataFrame, DataFrame]:
    """Decide which documents a mix takes, and how often.

    Returns the documents without their text (``doc_id``, ``source``, ``turn``, ``size`` in
    words) and one row per source with its ``source_size``, ``target`` and ``lines``: a
    document is taken once for every line that its ``turn`` does not exceed.

    A null or empty text has no words and is never taken. Rows that are equal in ``doc_id``
    and text have the same turn, so they are taken equally often. Null ids are ordinary.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    queued = kept_apart(docs.select("doc_id", "source", _turn().alias("turn"), size.alias("size")))
    targets = source_targets(queued.groupBy("source").agg(F.sum("size").alias("source_size")), **options)
    targets = small_side(kept_apart(targets))

    waiting = (
        queued.where("size > 0")
        .join(targets, queued.source.eqNullSafe(targets.source))
        .select("queue", "turn", "size", "source_size", "target")
        .withColumn("part", F.floor((F.col("turn") / F.lit(2.0**64) + 0.5) * PARTS))
    )
    sent = _running_total(waiting, "queue", "part", ["turn"], "sent")
    copies = F.greatest(F.ceil(F.col("target") / F.col("source_size")), F.lit(1))
    finish = (F.col("copy") * F.col("source_size") + F.col("sent")) / F.col("target")
    timed = (
        sent.where("target > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), (copies - 1).cast("int"))))
        .select("queue", "turn", "copy", "size", finish.alias("finish"))
        # By time 1 every target is met, so the budget never reaches the last part.
        .withColumn("part", F.least(F.floor(F.col("finish") * PARTS), F.lit(2 * PARTS)))
    )
    budget = targets.agg(F.sum("target").alias("budget"))
    lines = (
        _running_total(timed, None, "part", ["finish", "queue", "turn"], "spent")
        .join(F.broadcast(budget), F.col("spent") <= F.col("budget"))
        .groupBy("queue", "copy")
        .agg(F.max("turn").alias("line"))
        .groupBy("queue")
        .agg(F.collect_list("line").alias("lines"))
    )
    sources = targets.join(lines, "queue", "left").select(
        "source", "source_size", "target", F.coalesce("lines", F.array().cast("array<long>")).alias("lines")
    )
    return queued, small_side(kept_apart(sources))


def _copies(turn: Column) -> Column:
    return F.size(F.filter("lines", lambda line: turn <= line))


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """What a mix takes of every document, in words: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    One row per row of ``docs``, documents left out included (``taken`` 0).
    """
    queued, sources = plan_mix(docs, **options)
    return queued.join(sources, queued.source.eqNullSafe(sources.source)).select(
        "doc_id", "size", "source_size", "target", (_copies(F.col("turn")) * F.col("size")).alias("taken")
    )


def mix(docs: DataFrame, copy: str = "copy", **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, numbered from 1 in ``copy``."""
    _, sources = plan_mix(docs, **options)
    sources = sources.select(F.col("source").alias("_source"), "lines")
    times = F.when(F.regexp_count("text", F.lit(WORD)) > 0, _copies(_turn())).otherwise(0)
    return (
        docs.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_times", times)
        .where("_times > 0")
        .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_times"))).alias(copy))
    )


def mixed_corpus_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of a corpus folder and report what the mix takes of each."""
    return mixed_sizes(documents(spark, folder))

"""Joining documents whose word five-grams have a Jaccard similarity of 0.8 or more.

Documents with equal five-grams are one text, compared once. Texts meet when a band of their
MinHash values agrees. A pair is dropped when, given how many of its MinHash values agree, the
probability that it reaches the threshold is negligible. Small buckets of a band are taken
apart into pairs for this; in large ones a text is compared with those that nothing has
reached yet. What stays connected is a family, outside of which no text has a similar one.
Within a family the five-grams of all texts are compared with each other, in blocks, so that
a large family is spread over many tasks and makes no row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.components import components
from stratus.llm.corpus import documents, kept_apart, text_id
from stratus.llm.words import Words, mixed, run_hashes, run_starts, signed, slices, split_words
from stratus.operators.joins import small_side

SHINGLE = 5
THRESHOLD = 0.8

# A pair at the threshold agrees in no band with probability (1 - 0.8**4)**30, one in seven million.
BANDS, BAND_ROWS = 30, 4
# Buckets of up to this many texts are taken apart into pairs.
SMALL_BUCKET = 8
# Larger buckets are compared in blocks of about this many signatures at most.
BLOCK_SIGNATURES = 10_000
# A family is compared in blocks of about this many texts and bytes at most.
BLOCK_TEXTS, BLOCK_BYTES = 1000, 8_000_000

# A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-5
_STEP = 30
# So many shingles are compared at once.
_WIDTH = 4096

_HASHES = BANDS * BAND_ROWS
_LAST = 2**63 - 1


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, by text; shorter texts have one, all their words."""
    starts = run_starts(words, SHINGLE)
    hashes, owner = run_hashes(words.hashes, SHINGLE)[starts], words.text_of[starts]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            hashes = np.append(hashes, run_hashes(words.hashes, n)[words.first[short]])
            owner = np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(11)
    factor, shift = (random.integers(1, 1 << 63, _HASHES, dtype=np.uint64) | np.uint64(1) for _ in range(2))
    for batch in batches:
        for part in slices(batch, size=500_000):
            hashes, owner = _shingles(split_words(part.column("text")))
            first = np.searchsorted(owner, np.arange(part.num_rows + 1))
            some = np.flatnonzero(np.diff(first))
            least = np.full((part.num_rows, _HASHES), 0xFFFFFFFF, np.uint32)
            sets = np.zeros(part.num_rows, np.uint64)
            if len(some):
                for j in range(_HASHES):
                    values = ((hashes * factor[j] + shift[j]) >> np.uint64(32)).astype(np.uint32)
                    least[some, j] = np.minimum.reduceat(values, first[some])
                sets[some] = np.add.reduceat(mixed(hashes), first[some])
            yield pa.RecordBatch.from_arrays(
                [part.column("place"), part.column("text_id"), signed(mixed(sets))]
                + [pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * _HASHES), len(least), [None, pa.py_buffer(least)]).cast(pa.binary())],
                names=["place", "text_id", "shingles", "signature"],
            )


def _least_agreement() -> np.ndarray:
    """For every number of compared values, how many must agree for the pair to stay.

    With all similarities equally likely at first, the similarity after m of n agreeing
    values follows a beta distribution; its mass above the threshold is the probability asked for.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    needed = np.zeros(_HASHES + 1, int)
    for n in range(_STEP, _HASHES + 1, _STEP):
        m = np.arange(n + 1)[:, None]
        density = m * np.log(x) + (n - m) * np.log1p(-x)
        density = np.exp(density - density.max(1, keepdims=True))
        reached = density[:, x >= THRESHOLD].sum(1) / density.sum(1)
        needed[n] = np.argmax(reached >= TOLERANCE)
    return needed


def _may_reach(one: np.ndarray, other: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Which rows of two arrays of signatures stay when their values are compared step by step."""
    left, agreeing = np.arange(len(other)), np.zeros(len(other), int)
    for n in range(_STEP, _HASHES + 1, _STEP):
        agreeing = agreeing + (one[left, n - _STEP : n] == other[left, n - _STEP : n]).sum(1)
        stay = agreeing >= needed[n]
        left, agreeing = left[stay], agreeing[stay]
    return left


def _signature_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, _HASHES)


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    needed = _least_agreement()
    for batch in batches:
        one, other = (_signature_rows(batch.column(name)) for name in ("signature_a", "signature_b"))
        yield batch.select(["a", "b"]).take(pa.array(_may_reach(one, other, needed)))


def _reached(signatures: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """For every text the first one that likely pairs lead to, directly or through others.

    A text once reached is not compared again with those that reached it, so a bucket of
    similar texts takes one comparison each, and only unlike texts meet all others.
    """
    first, rest, others = np.arange(len(signatures)), np.arange(len(signatures)), signatures
    while len(rest) > 1:
        root, waiting, rest, others = rest[0], [rest[0]], rest[1:], others[1:]
        while waiting and len(rest):
            one = np.broadcast_to(signatures[waiting.pop()], others.shape)
            near = _may_reach(one, others, needed)
            if len(near):
                first[rest[near]] = root
                waiting.extend(rest[near].tolist())
                rest, others = np.delete(rest, near), np.delete(others, near, 0)
    return first


def _common(hashes: np.ndarray, owner: np.ndarray, n: int, split: int) -> np.ndarray:
    """How many shingles each text before ``split`` shares with each one from there on."""
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, int)
    times = np.diff(np.append(first, len(hashes)))
    shared = np.repeat(times > 1, times)
    owner, number = owner[shared], np.repeat(np.arange((times > 1).sum()), times[times > 1])
    common = np.zeros((split, n - split) if split else (n, n), np.float32)
    for at in range(0, int(number[-1]) + 1 if len(number) else 0, _WIDTH):
        part = slice(*np.searchsorted(number, [at, at + _WIDTH]))
        holds = np.zeros((n, min(_WIDTH, int(number[-1]) + 1 - at)), np.float32)
        holds[owner[part], number[part] - at] = 1
        common += (holds[:split] if split else holds) @ holds[split:].T
    return common


def _first_joined(similar: np.ndarray) -> np.ndarray:
    """For every text the first one that it is joined to, directly or through others."""
    root = np.arange(len(similar))
    while True:
        low = np.minimum(root, np.where(similar, root, len(root)).min(1))
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _links(table: pa.Table) -> pa.Table:
    """Compare all texts of a block with each other, or with all texts of another block.

    Returns a row for every text with a link: ``a``, its number of links, and in ``b`` the
    first text of its group.
    """
    table = table.sort_by("block").combine_chunks()
    batch, block = table.to_batches()[0], table.column("block").to_numpy()
    crossing = table.column("low")[0] != table.column("high")[0]
    n, split = len(block), int((block == block[0]).sum()) if crossing else 0
    if n < 2 or split == n:
        return table.select(["node", "node", "block"]).rename_columns(["a", "b", "n_links"]).slice(0, 0)
    hashes, owner, at = [], [], 0
    for part in slices(batch):
        own, of = _shingles(split_words(part.column("text")))
        hashes.append(own)
        owner.append(of + at)
        at += part.num_rows
    owner = np.concatenate(owner)
    common, sizes = _common(np.concatenate(hashes), owner, n, split), np.bincount(owner, minlength=n)
    union = (sizes[:split] if split else sizes)[:, None] + sizes[split:] - common
    similar = np.zeros((n, n), bool)
    similar[: split or n, split:] = common >= THRESHOLD * union - 1e-9
    similar |= similar.T
    np.fill_diagonal(similar, False)
    links = similar.sum(1)
    some = np.flatnonzero(links)
    nodes = batch.column("node")
    return pa.table(
        {"a": nodes.take(pa.array(some)), "b": nodes.take(pa.array(_first_joined(similar)[some])), "n_links": pa.array(links[some])}
    )


_KEY = "struct<place: long, text_id: long>"


def _pruned(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs that may still reach the threshold after comparing their MinHash values."""
    sides = [
        classes.select(F.col("node").alias(key), F.col("signature").alias(f"signature_{key}")) for key in ("a", "b")
    ]
    whole = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "signature_a", "signature_b")
    return kept_apart(whole.mapInArrow(_likely, f"a {_KEY}, b {_KEY}"))


def _in_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """Deal the rows of every group (``root``, ``node``) to pairs of blocks (``low``, ``high``).

    ``blocks`` is the number of blocks of a group. Any two of its rows meet in some pair,
    though no task has the whole group.
    """
    large = small_side(kept_apart(rows.groupBy("root").agg(blocks.cast("int").alias("blocks")).where("blocks > 1")))
    return (
        rows.join(large, "root", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - F.lit(1).cast("long"))))
        .select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .drop("blocks", "other")
    )


def _joined_in_buckets(met: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect what likely pairs connect within large buckets.

    Buckets with the same first text (``root``) are compared as one.
    """
    needed = _least_agreement()

    def links(table: pa.Table) -> pa.Table:
        first = _reached(_signature_rows(table.column("signature")), needed)
        some = np.flatnonzero(first != np.arange(len(first)))
        nodes = table.column("node").combine_chunks()
        return pa.table({"a": nodes.take(pa.array(first[some])), "b": nodes.take(pa.array(some))})

    dealt = _in_blocks(kept_apart(met.distinct()), F.ceil(F.count(F.lit(1)) / BLOCK_SIGNATURES))
    dealt = dealt.join(classes.select("node", "signature"), "node").select("root", "low", "high", "node", "signature")
    found = dealt.groupBy("root", "low", "high").applyInArrow(links, f"a {_KEY}, b {_KEY}")
    # A text joins the first of those that it was linked with, and the others join that one too:
    # texts of one family have most of them in common, so few links say the same.
    found = found.groupBy("b").agg(F.sort_array(F.collect_set("a")).alias("firsts"))
    joined = F.array_append(F.slice("firsts", 2, F.size("firsts")), F.col("b"))
    return found.select(F.col("firsts")[0].alias("a"), F.explode(joined).alias("b")).distinct()


def _families(classes: DataFrame) -> DataFrame:
    """Label texts with their family (``node``, ``root``); a text without one has no similar text."""
    bands = [F.xxhash64(F.substring("signature", 4 * BAND_ROWS * i + 1, 4 * BAND_ROWS), F.lit(i)) for i in range(BANDS)]
    met = classes.select("node", F.explode(F.array(*bands)).alias("band"))
    buckets = met.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("root")).where("n > 1")
    shared = kept_apart(met.join(buckets, "band"))
    small = shared.where(F.col("n") <= SMALL_BUCKET).groupBy("band").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    pairs = F.transform(
        "nodes",
        lambda a, i: F.transform(F.slice("nodes", i + 2, SMALL_BUCKET), lambda b: F.struct(a.alias("a"), b.alias("b"))),
    )
    pairs = small.select("nodes").distinct().select(F.inline(F.flatten(pairs))).distinct()
    large = shared.where(F.col("n") > SMALL_BUCKET).select("root", "node")
    return components(_pruned(pairs, classes).union(_joined_in_buckets(large, classes)))


def _compared(texts: DataFrame) -> DataFrame:
    """The links within every family of ``texts`` (``root``, ``node``, ``text``), as ``_links`` gives them."""
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum(F.octet_length("text")) / BLOCK_BYTES))
    dealt = _in_blocks(texts, blocks).select("root", "low", "high", "block", "node", "text")
    return kept_apart(dealt.groupBy("root", "low", "high").applyInArrow(_links, f"a {_KEY}, b {_KEY}, n_links long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by similarity, directly or through others.

    Returns one row per row of ``docs``: ``place`` and ``text_id`` (its key), ``class`` (the key
    of the group's first document, by id), ``n_copies`` (documents with exactly its five-grams,
    itself included) and ``n_links`` (how many other texts are similar to its text; exact copies
    of one text count once).

    Texts of fewer than five words are alike when all their words are; null, empty and
    wordless texts are copies of one another. Documents without an id come last in order.
    """
    thin = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("place"), text_id().alias("text_id"), "text")
    signatures = kept_apart(
        thin.mapInArrow(_signatures, "place long, text_id long, shingles long, signature binary")
    )
    classes = kept_apart(
        signatures.groupBy("shingles").agg(
            F.min(F.struct("place", "text_id")).alias("node"),
            F.count(F.lit(1)).alias("n_copies"),
            F.first("signature").alias("signature"),
        )
    )
    families = _families(classes)
    texts = kept_apart(
        thin.select(F.struct("place", "text_id").alias("node"), "text").join(small_side(families), "node").dropDuplicates(["node"])
    )
    links = _compared(texts)
    labels = components(links.where("a != b"))
    degrees = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    known = classes.join(labels, "node", "left").join(degrees, "node", "left")
    return signatures.select("place", "text_id", "shingles").join(
        known.select(
            "shingles", F.coalesce("root", "node").alias("class"), "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links")
        ),
        "shingles",
    ).drop("shingles")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of every group, the one with the smallest id; all columns stay.

    Of rows equal in id and text one stays.
    """
    key = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("place"), text_id().alias("text_id"))
    first = near_duplicates(docs).select(F.col("class").alias("_class")).distinct()
    one = Window.partitionBy("_class").orderBy("_class")
    kept = docs.withColumn("_key", key).join(first, F.col("_key") == F.col("_class"))
    return kept.withColumn("_row", F.row_number().over(one)).where("_row = 1").select(*docs.columns)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of a corpus folder, named by its smallest ``doc_id``."""
    real = F.when(F.col("class.place") != _LAST, F.col("class.place"))
    return near_duplicates(documents(spark, folder)).select(
        F.when(F.col("place") != _LAST, F.col("place")).alias("doc_id"), real.alias("class_id"), "n_copies", "n_links"
    )

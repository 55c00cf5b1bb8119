"""Removing passages that repeat across documents, found by winnowing.

The windows of 13 words of every text are cut into stretches where their least five-gram hash
changes. Copies of a passage are cut alike, so a stretch is compared as one row: most repeated
text is settled by one join of stretches. Only where copies part (at the borders of a copied
passage, around an edited word) are single windows compared. The documents' own text then
gives up the words of each repeated span.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.corpus import documents, kept_apart, text_id
from stratus.llm.words import Words, covered, signed, slices, split_words, stretches

# Words of a window: text is repeated from this many consecutive words on.
WINDOW = 13
# Words of the gram by which stretches are formed and found again.
GRAM = 5

# Documents without an id come after all others.
_LAST = 2**63 - 1


def _distinct_per_text(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the first occurrence of every hash within its text."""
    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (owner[order][1:] != owner[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    return order[new]


def _stretch_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                found = stretches(words, window, GRAM)
                owner = words.text_of[found.starts[found.first[:-1]]]
                chosen = _distinct_per_text(owner, found.content)
                of = pa.array(owner[chosen])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(of), part.column(1).take(of)]
                    + [signed(found.anchor[chosen]), signed(found.content[chosen])],
                    names=["place", "spread", "anchor", "content"],
                )

    return rows


def _listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in a row, and the row that each belongs to; null lists are empty."""
    lengths = np.array(pc.fill_null(pc.list_value_length(column), 0))
    values = np.array(pc.list_flatten(column), np.int64).view(np.uint64)
    return values, np.repeat(np.arange(len(column)), lengths)


def _marked(owner: np.ndarray, hashes: np.ndarray, column: pa.Array) -> np.ndarray:
    """Which (text, hash) pairs the list column of their text contains."""
    values, rows = _listed(column)
    if not len(values):
        return np.zeros(len(hashes), bool)
    candidates = np.flatnonzero(np.isin(hashes, values))
    listed = set(zip(rows.tolist(), values.tolist()))
    marks = np.zeros(len(hashes), bool)
    marks[candidates] = [pair in listed for pair in zip(owner[candidates].tolist(), hashes[candidates].tolist())]
    return marks


def _windows_in(words: Words, window: int, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows (hash, first word) and whether the list column names the stretch around each."""
    found = stretches(words, window, GRAM)
    owner = words.text_of[found.starts[found.first[:-1]]]
    return found.windows, found.starts, np.repeat(_marked(owner, found.content, column), np.diff(found.first))


def _open_windows(window: int):
    """The distinct windows of the stretches that still have to be compared edge by edge."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                hashes, starts, asked = _windows_in(words, window, part.column("branching"))
                owner, hashes = words.text_of[starts[asked]], hashes[asked]
                chosen = _distinct_per_text(owner, hashes)
                of = pa.array(owner[chosen])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(of), part.column(1).take(of), signed(hashes[chosen])],
                    names=["place", "spread", "window"],
                )

    return rows


def _without_passages(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                hashes, starts, repeated = _windows_in(words, window, part.column("repeated"))
                repeated |= _marked(words.text_of[starts], hashes, part.column("windows"))
                removed = covered(starts[repeated], window, len(words.hashes))
                total = np.concatenate([[0], np.cumsum(removed)])[words.first]
                texts = []
                for i, text in enumerate(part.column("text").to_pylist()):
                    own = (text or "").encode().split()
                    if total[i] < total[i + 1]:
                        own = compress(own, ~removed[words.first[i] : words.first[i + 1]])
                    texts.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts), pa.array(np.diff(total))]
                    + [pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    return rows


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from every document the passages that an earlier document also holds.

    A word goes when it lies in ``window`` consecutive words that also occur in a document
    with a smaller ``doc_id``. Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the words that stay, joined by single spaces.

    Null texts are empty. Documents without an id come last and lose nothing to each other,
    nor do rows that share their id. Texts shorter than a window stay whole.
    """
    # Documents without an id share a place; their text's fingerprint spreads them out.
    keys = ["place", "spread"]
    placed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("place"),
        F.when(F.col("doc_id").isNull(), text_id()).otherwise(0).alias("spread"),
        "doc_id",
        "text",
    )
    # One thin row per document and stretch: even a passage that every document holds makes
    # a group of no more rows than there are documents, a small part of all stretches.
    anchor, edge = Window.partitionBy("anchor"), Window.partitionBy("window")
    rows = placed.select(*keys, "text").mapInArrow(
        _stretch_rows(window), "place long, spread long, anchor long, content long"
    )
    shared = rows.select(
        *keys,
        "content",
        F.min("place").over(anchor).alias("first_place"),
        F.max("place").over(anchor).alias("last_place"),
        (F.min("content").over(anchor) != F.max("content").over(anchor)).alias("branches"),
    ).where("first_place < last_place and (branches or place > first_place)")
    # Without a branch all occurrences are equal, and all but the earliest document's go.
    settled = kept_apart(
        shared.groupBy(*keys).agg(
            F.collect_list(F.when(~F.col("branches"), F.col("content"))).alias("repeated"),
            F.collect_list(F.when(F.col("branches"), F.col("content"))).alias("branching"),
        )
    )
    # Both joins below deal out the texts alike, so that they are moved only once.
    edges = (
        placed.join(settled.where(F.size("branching") > 0).select(*keys, "branching"), keys)
        .select(*keys, "doc_id", "text", "branching")
        .mapInArrow(_open_windows(window), "place long, spread long, window long")
    )
    single = (
        edges.withColumn("first_place", F.min("place").over(edge))
        .where("place > first_place")
        .groupBy(*keys)
        .agg(F.collect_list("window").alias("windows"))
    )
    return (
        placed.join(settled.select(*keys, "repeated"), keys, "left")
        .join(single, keys, "left")
        .select("doc_id", "text", "repeated", "windows")
        .mapInArrow(
            _without_passages(window),
            f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, text string",
        )
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages removed from every document of a corpus folder, with a digest of what stays."""
    return without_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )

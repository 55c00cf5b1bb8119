"""Drawing the documents that look most like a target, by importance resampling.

Every document is a bag of features: its words, and runs of words up to a chosen length.
Features are hashed into buckets. A bucket weighs the more, the likelier its features are in
the target than in the corpus. A document's weight is the sum over its features; noise of the
Gumbel distribution turns taking the highest scores into drawing without replacement, with
probabilities in proportion to the exponential of the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.checksums import crc32
from stratus.llm.corpus import document_key, documents, kept_apart
from stratus.llm.words import FOLDED, Words, run_starts, slices, split_words
from stratus.plans.catalog import table

# Features are runs of 1 to this many words, hashed into so many buckets.
LONGEST_RUN = 1
BUCKETS = 10_000
# Weights and scores are whole thousandths.
UNIT = 1000
SEED = 2024
# Only documents with so many words can be drawn, and this percentage of them is.
LEAST_WORDS = 20
DRAWN_PERCENT = 10

_SMALL_LETTERS = np.arange(256, dtype=np.uint8)
_SMALL_LETTERS[65:91] += 32


def _features(words: Words, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every feature, and the text it belongs to."""
    lengths = words.ends - words.starts
    # All words once more, in small letters, with one space after each.
    to = np.cumsum(lengths + 1) - 1
    at = to - lengths
    line = np.full(int(to[-1]) + 1 if len(to) else 0, 32, np.uint8)
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    line[np.repeat(at, lengths) + step] = _SMALL_LETTERS[words.data[np.repeat(words.starts, lengths) + step]]
    found, texts = [], []
    for n in range(1, longest + 1):
        first = run_starts(words, n)
        found.append(crc32(line, at[first], to[first + n - 1]).astype(np.int64) % buckets)
        texts.append(words.text_of[first])
    return np.concatenate(found), np.concatenate(texts)


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task sends one sum per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                found, _ = _features(split_words(part.column("text"), FOLDED), longest, buckets)
                total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": total[some]})

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: the logarithm of how much likelier it is in the target."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = [((t + 1) * all_corpus) / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([floor(UNIT * log(ratio)) for ratio in ratios], np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """Weigh every text: ``doc_id``, ``text_id``, ``n_words``, ``n_features``, ``weight``, a row per row of ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), FOLDED)
                found, texts = _features(words, longest, len(sent.value))
                weight = np.zeros(part.num_rows, np.int64)
                np.add.at(weight, texts, sent.value[found])
                sizes = (words.counts, np.bincount(texts, minlength=part.num_rows), weight)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_id"), *(pa.array(x, pa.int64()) for x in sizes)],
                    names=["doc_id", "text_id", "n_words", "n_features", "weight"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    thin = docs.select(document_key().alias("key"), "text").select("key.*", "text")
    return thin.mapInArrow(weigh, f"doc_id {kind}, text_id long, n_words long, n_features long, weight long")


def _noise(seed: int) -> F.Column:
    """Gumbel noise of a document, from a hash of its id; the same in every run."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0**32)
    return F.floor(F.lit(-float(UNIT)) * F.log(-F.log(even)))


def ranked(rows: DataFrame, order: list[F.Column], rank: str = "rank") -> DataFrame:
    """Number all rows from 1 in ``order``, without bringing them together in one task.

    Rows are sorted by ranges; a row's number is its place in its range after all rows of
    the ranges before.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = kept_apart(sorted_rows.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(F.lit(0)).orderBy("_part")) - F.col("_n")
    # One row for every range.
    starts = F.broadcast(sizes.select("_part", before.alias("_before")))
    number = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(starts, part == F.col("_part")).select(*rows.columns, number.alias(rank))


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    percent: int = DRAWN_PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Weigh and score every document, and rank the drawn ones from 1.

    Returns ``doc_id``, ``text_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (null: not drawn), one row per row of ``docs``. Ties go to the smaller id, null
    first. A null text has no features and weighs 0. Without a target all features of equal
    frequency weigh the same. Rows equal in id and text are ranked one after the other.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = kept_apart(weighed(docs, gains, longest).withColumn("score", F.col("weight") + _noise(seed)))
    large = scored.where(F.col("n_words") >= least_words)
    most = percent * large.count() // 100
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_first(), F.col("text_id").asc()]
    drawn = ranked(large, order).withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    return drawn.unionByName(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))


def resampled(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with all their columns. Rows equal in id and text are kept together."""
    drawn = importance_ranks(docs, target, **options).where(F.col("rank").isNotNull())
    drawn = drawn.select(F.struct("doc_id", "text_id").alias("_drawn")).distinct()
    return docs.join(drawn, document_key() == F.col("_drawn"), "left_semi")


def benchmark_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents of a corpus folder that look most like its benchmark."""
    ranks = importance_ranks(documents(spark, folder), table(spark, folder, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")

"""Finding benchmark text in a corpus by winnowing.

Of every window of words only the gram with the least hash is looked up. Equal windows have
the same least gram, so the join of these fingerprints meets every window that a document
and a benchmark item share; each meeting is then extended to the whole window and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.corpus import document_key, documents, kept_apart, text_id
from stratus.llm.words import FOLDED, Words, mixed, signed, slices, split_words, stretches
from stratus.operators.joins import small_side
from stratus.plans.catalog import table

# Letters and digits; A-Z and a-z are the same word characters here.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A benchmark passage counts from this many words on; shorter items count when whole.
WINDOW = 10
# Words in a looked-up gram (fewer where the window itself is shorter).
GRAM = 5


def _winnower(lengths: Callable[[Words], dict[int, np.ndarray | None]]) -> Callable:
    """A task function giving the stretches of all texts, for the window lengths asked for."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), FOLDED)
                for length, texts in lengths(words).items():
                    found = stretches(words, length, min(GRAM, length))
                    owner = words.text_of[found.starts[found.first[:-1]]]
                    chosen = np.arange(len(owner)) if texts is None else np.flatnonzero(texts[owner])
                    if not len(chosen):
                        continue
                    salt = mixed(np.array([length], np.uint64))
                    windows = pa.ListArray.from_arrays(
                        pa.array(found.first, pa.int32()), signed(found.windows ^ salt)
                    )
                    begin = found.starts[found.first[:-1]] - words.first[owner]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(i).take(pa.array(owner[chosen])) for i in range(part.num_columns - 1)]
                        + [
                            pa.array(np.full(len(chosen), length, np.int32)),
                            signed(found.anchor[chosen] ^ salt),
                            pa.array(begin[chosen]),
                            windows.take(pa.array(chosen)),
                        ],
                        names=part.schema.names[:-1] + ["length", "anchor", "start", "windows"],
                    )

    return rows


def _stretches(df: DataFrame, lengths: Callable) -> DataFrame:
    """Winnowed stretches of ``df``, whose last column is ``text``."""
    keys = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes[:-1])
    return df.mapInArrow(
        _winnower(lengths), f"{keys}, length int, anchor long, start long, windows array<long>"
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Measure how much of every document occurs in benchmark items.

    A window is ``window`` consecutive words of an item; an item with fewer words, but not
    none, is one window. Returns one row per row of ``docs``: ``doc_id``, ``text_id``,
    ``n_words``, ``n_hit`` (words inside an occurrence of any window) and ``items`` (the ids,
    as sorted strings, of the items with a window in the document; an item without an id is
    the empty string). A null text has no words. Rows of the same ``doc_id`` and different
    texts are judged each on its own.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    n_words = F.least(F.regexp_count("text", F.lit(WORD)), F.lit(window))
    # At most ``window`` different lengths reach the driver.
    lengths = sorted(row[0] for row in items.select(n_words.alias("n")).where("n > 0").distinct().collect())

    def of_items(words: Words) -> dict:
        shown = np.minimum(words.counts, window)
        return {length: shown == length for length in np.unique(shown[shown > 0]).tolist()}

    item_windows = kept_apart(
        _stretches(items, of_items)
        .select("item_id", "anchor", F.explode("windows").alias("window"))
        .distinct()
    )
    thin = docs.select("doc_id", text_id().alias("text_id"), "text")
    hits = kept_apart(
        _stretches(thin, lambda words: dict.fromkeys(lengths))
        .join(small_side(item_windows.select("anchor").distinct()), "anchor", "left_semi")
        .select("doc_id", "text_id", "length", "start", F.posexplode("windows").alias("after", "window"))
        .join(small_side(item_windows.select("window").distinct()), "window", "left_semi")
        .select("doc_id", "text_id", "length", (F.col("start") + F.col("after")).alias("start"), "window")
    )
    # A struct key keeps documents without an id apart from the others in joins.
    document = F.struct("doc_id", "text_id").alias("document")
    # A hit adds the words that lie behind the end of all hits before it.
    earlier = Window.partitionBy("doc_id", "text_id").orderBy("start", "length")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    added = end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0)))
    hit_words = (
        hits.select("doc_id", "text_id", F.greatest(added, F.lit(0)).alias("added"))
        .groupBy(document)
        .agg(F.sum("added").alias("n_hit"))
    )
    hit_items = (
        hits.select(document, "window")
        .distinct()
        .join(small_side(item_windows.select("window", "item_id").distinct()), "window")
        .groupBy("document")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    counted = docs.select(
        document_key().alias("document"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
    )
    return counted.join(hit_words.join(hit_items, "document"), "document", "left").select(
        "document.doc_id",
        "document.text_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no window with a benchmark item, with all their columns."""
    hit = contamination(docs, benchmark, window).where("n_hit > 0")
    hit = hit.select(F.struct("doc_id", "text_id").alias("_document"))
    return docs.join(hit, document_key() == F.col("_document"), "left_anti")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document of a corpus folder, with a digest of the items found."""
    found = contamination(documents(spark, folder), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

"""Scoring documents for toxicity with a recurrent network over words and their characters.

A word enters as the sum of a vector of its own and the mean vector of its character
four-grams, so that inflected and newly coined forms of a known insult are recognised. The
network reads overlapping windows that cover the whole text; a document is as toxic as its
worst window. Only whole documents are labelled, so training first takes the most telling
window of each toxic document for its example, and later the one the network itself picks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stratus.llm.corpus import document_key, documents, kept_apart, text_id
from stratus.llm.recurrent import Adam, Parameters, backward, forward, gates_of, new_network
from stratus.llm.words import FOLDED, Words, mixed, slices, split_words
from stratus.plans.catalog import table

WINDOW = 32
STRIDE = 24

# The network is fitted to at most this many labelled documents of either class, with so
# many characters in all, taken in the order of a hash of their id.
TRAINING_DOCS = 1200
TRAINING_CHARS = 3_000_000

# Words and character four-grams that get a vector: those whose share of toxic documents
# differs most clearly from that of others.
VOCABULARY = 2000
GRAMS = 6000
# A feature must occur in so many texts, and its share of toxic ones differ by so many
# standard deviations: what a few texts happen to contain is not learned.
LEAST_TEXTS = 3
LEAST_CLEAR = 2.5
_GRAM = 4

_INPUTS, _HIDDEN, _BATCH, _STEPS = 12, 8, 192, 150


@dataclass
class Lexicon:
    """Sorted fingerprints of the words and grams that have vectors; vector 0 is for all others."""

    words: np.ndarray
    grams: np.ndarray


@dataclass
class Model:
    lexicon: Lexicon
    net: Parameters
    threshold: float


@dataclass
class Vocabulary:
    """The distinct words of some texts: fingerprints, and the grams of each in a row."""

    hashes: np.ndarray
    grams: np.ndarray
    first: np.ndarray


def _distinct(words: Words) -> tuple[Vocabulary, np.ndarray]:
    """The distinct words, and which of them stands at each place."""
    hashes, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    lengths = words.ends[at] - words.starts[at]
    # Every word between two marks: "<word>" has len(word) - 1 four-grams, a letter alone has one.
    first = np.concatenate([[0], np.cumsum(lengths + 3)])
    letters = np.zeros(first[-1] + _GRAM, np.uint64)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters[np.repeat(first[:-1] + 1, lengths) + place] = FOLDED.value[
        words.data[np.repeat(words.starts[at], lengths) + place]
    ]
    letters[first[:-1]] = 11
    letters[first[:-1] + lengths + 1] = 13
    grams = np.zeros(first[-1], np.uint64)
    for j in range(_GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + letters[j : j + first[-1]]
    count = np.maximum(lengths - 1, 1)
    start = np.concatenate([[0], np.cumsum(count)])
    inside = np.repeat(first[:-1], count) + np.arange(start[-1]) - np.repeat(start[:-1], count)
    return Vocabulary(hashes, mixed(grams[inside]), start), which


def _found(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places (from 1) of fingerprints in a sorted list, 0 for those it lacks."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at + 1, 0)


def _vectors(net: Parameters, words: np.ndarray, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.add.reduceat(net["grams"][grams], first[:-1]) if len(grams) else np.zeros((0, _INPUTS), np.float32)
    return net["words"][words] + sums / np.diff(first)[:, None].astype(np.float32)


def _windows(counts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over all texts: places (windows, WINDOW), which are real, and the text."""
    n = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(counts)), n)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
    places = begin[:, None] + np.arange(WINDOW)
    present = places < counts[text][:, None]
    return np.where(present, places + first[text][:, None], 0), present, text


def _gates(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Gate inputs (time, 2, windows, gates) of windows of word ids."""
    return np.stack([table[0][ids.T], table[1][ids.T[::-1]]], axis=1)


def _logits(net: Parameters, gates: np.ndarray, ids: np.ndarray, present: np.ndarray) -> np.ndarray:
    parts = [slice(at, at + 2048) for at in range(0, len(ids), 2048)]
    return np.concatenate(
        [forward(net, _gates(gates, ids[some]), present[some])[0] for some in parts] or [np.zeros(0, np.float32)]
    )


def _worst(text: np.ndarray, logits: np.ndarray, texts: int) -> np.ndarray:
    """The highest logit of each text's windows; a text without words has a very low one."""
    worst = np.full(texts, -30, np.float32)
    np.maximum.at(worst, text, logits)
    return worst


def raw_scores(model: Model, texts: pa.Array) -> np.ndarray:
    """A score from 0 to 1 for every text of a column."""
    words = split_words(texts, FOLDED)
    if not len(words.hashes):
        return np.full(len(texts), 1 / (1 + np.exp(30.0)))
    vocabulary, which = _distinct(words)
    vectors = _vectors(
        model.net,
        _found(model.lexicon.words, vocabulary.hashes),
        _found(model.lexicon.grams, vocabulary.grams),
        vocabulary.first,
    )
    places, present, text = _windows(words.counts, words.first)
    logits = _logits(model.net, gates_of(model.net, vectors), which[places], present)
    return 1 / (1 + np.exp(-(_worst(text, logits, len(texts)).astype(float) - model.threshold)))


def _telling(
    known: np.ndarray, at: np.ndarray, texts: np.ndarray, toxic: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Those of the ``known`` features that tell toxic texts from others, and how strongly each speaks for toxic.

    ``at`` has the place in ``known`` of every feature of the ``texts``.
    """
    pairs = np.unique(at * len(toxic) + texts)
    at, marks = pairs // len(toxic), toxic[pairs % len(toxic)]
    bad, all_ = np.bincount(at, marks, len(known)), np.bincount(at, minlength=len(known))
    share = toxic.mean()
    clear = np.abs(bad - share * all_) / np.sqrt(all_ * share * (1 - share) + 1)
    clear[all_ < LEAST_TEXTS] = 0
    best = np.argsort(-clear, kind="stable")[:most]
    best = np.sort(best[(clear[best] >= LEAST_CLEAR) | (best == best[0])])
    return known[best], (bad - share * all_)[best] / np.sqrt(all_[best] + 1)


def _all_words(texts: pa.Array) -> Words:
    """The words of all texts, cut slice by slice to save memory."""
    parts = [split_words(part.column(0), FOLDED) for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), size=500_000)]
    bytes_before = np.cumsum([0] + [len(part.data) for part in parts])
    words_before = np.cumsum([0] + [len(part.hashes) for part in parts])
    return Words(
        np.concatenate([part.hashes for part in parts]),
        *(np.concatenate([getattr(part, side) + at for part, at in zip(parts, bytes_before)]) for side in ("starts", "ends")),
        np.concatenate([part.first[:-1] + at for part, at in zip(parts, words_before)] + [words_before[-1:]]),
        np.concatenate([part.data for part in parts]),
    )


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Fit the network to whole labelled texts; the same input gives the same model.

    Without examples of both classes there is nothing to learn, and every text scores low.
    """
    rng = np.random.default_rng(5)
    words = _all_words(pa.array([*texts, "a"], pa.string()))
    toxic = np.append(toxic.astype(float), 0.0)
    vocabulary, which = _distinct(words)
    gram_word = np.repeat(np.arange(len(vocabulary.hashes)), np.diff(vocabulary.first))
    known_words, word_weight = _telling(vocabulary.hashes, which, words.text_of, toxic, VOCABULARY)
    # Grams are counted once for each text and word.
    uses = np.unique(which * len(toxic) + words.text_of)
    used_word, used_text = uses // len(toxic), uses % len(toxic)
    per_word = np.diff(vocabulary.first)[used_word]
    start = np.repeat(vocabulary.first[used_word], per_word)
    step = np.arange(per_word.sum()) - np.repeat(np.cumsum(per_word) - per_word, per_word)
    grams, gram_at = np.unique(vocabulary.grams, return_inverse=True)
    known_grams, gram_weight = _telling(grams, gram_at[start + step], np.repeat(used_text, per_word), toxic, GRAMS)
    del uses, used_word, start, step
    lexicon = Lexicon(known_words, known_grams)
    word_ids, gram_ids = _found(known_words, vocabulary.hashes), _found(known_grams, vocabulary.grams)
    net = new_network(_INPUTS, _HIDDEN, rng)
    net["words"] = (0.1 * rng.standard_normal((len(known_words) + 1, _INPUTS))).astype(np.float32)
    net["grams"] = (0.5 * rng.standard_normal((len(known_grams) + 1, _INPUTS))).astype(np.float32)
    net["words"][0] = net["grams"][0] = 0
    if not 0 < toxic.sum() < len(texts):
        return Model(lexicon, net, 30.0)

    places, present, text = _windows(words.counts, words.first)
    windows = which[places]
    hint = np.concatenate([[0.0], word_weight])[word_ids]
    np.maximum.at(hint, gram_word, np.concatenate([[0.0], gram_weight])[gram_ids])
    scores = np.where(present, hint[windows], -np.inf).max(1)
    adam = Adam(0.01)
    lengths = np.diff(vocabulary.first)

    def all_logits() -> np.ndarray:
        table = gates_of(net, _vectors(net, word_ids, gram_ids, vocabulary.first))
        return _logits(net, table, windows, present)

    for _ in range(3):
        # The worst window of every text: examples of toxic text, and the hardest of clean text.
        order = np.lexsort((-scores, text))
        worst = order[np.append(True, text[order][1:] != text[order][:-1])]
        bad, hard = worst[toxic[text[worst]] > 0], worst[toxic[text[worst]] == 0]
        clean = np.flatnonzero(toxic[text] == 0)
        for _ in range(_STEPS):
            some = np.concatenate(
                [rng.choice(bad, _BATCH // 3), rng.choice(hard, _BATCH // 3), rng.choice(clean, _BATCH // 3)]
            )
            ids, real = windows[some], present[some]
            used, local = np.unique(ids, return_inverse=True)
            local = local.reshape(ids.shape)
            count = lengths[used]
            own = np.concatenate([[0], np.cumsum(count)])
            grams = gram_ids[np.repeat(vocabulary.first[used] - own[:-1], count) + np.arange(own[-1])]
            vectors = _vectors(net, word_ids[used], grams, own)
            logits, run = forward(net, _gates(gates_of(net, vectors), local), real)
            slope = (1 / (1 + np.exp(-logits)) - toxic[text[some]]).astype(np.float32) / len(some)
            grads, to_gates = backward(net, run, slope)
            # Back through the look-up: sum what every place asks of its word.
            width = to_gates.shape[-1]
            asked = np.zeros((2, len(used), width), np.float32)
            for side, at in ((0, local.T), (1, local.T[::-1])):
                flat, values = at.ravel(), to_gates[:, side].reshape(-1, width)
                order = np.argsort(flat, kind="stable")
                begin = np.flatnonzero(np.append(True, np.diff(flat[order]) > 0))
                asked[side] = np.add.reduceat(values[order], begin)
            grads["bias"] = asked.sum(1, keepdims=True)
            grads["input"] = vectors.T @ asked
            to_vectors = (asked @ net["input"].transpose(0, 2, 1)).sum(0)
            for name, ids_, values in (
                ("words", word_ids[used], to_vectors),
                ("grams", grams, np.repeat(to_vectors / count[:, None], count, axis=0)),
            ):
                grads[name] = np.stack(
                    [np.bincount(ids_, values[:, j], len(net[name])) for j in range(_INPUTS)], 1
                ).astype(np.float32)
                grads[name][0] = 0
            adam.step(net, grads)
        scores = all_logits()
    return Model(lexicon, net, _best_threshold(_worst(text, scores, len(toxic))[:-1], toxic[:-1]))


def _best_threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap between scores that leaves the fewest texts on the wrong side."""
    order = np.argsort(scores, kind="stable")
    # Below the cut: toxic texts missed; above it: clean texts flagged.
    wrong = np.concatenate([[0], np.cumsum(toxic[order])]) + np.concatenate(
        [np.cumsum((1 - toxic[order])[::-1])[::-1], [0]]
    )
    cuts = np.flatnonzero(wrong == wrong.min())
    edges = np.concatenate([[scores[order[0]] - 1], scores[order], [scores[order[-1]] + 1]])
    return float(edges[cuts[0] : cuts[-1] + 2].mean()) if len(cuts) == 1 else float(edges[cuts + 1].mean())


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def _examples(docs: DataFrame, labels: DataFrame) -> list[Row]:
    """A bounded sample of labelled texts of either class, whole ones, as ``text`` and ``toxic``.

    Ids are chosen before any text moves. Then the texts are taken in turn; one that is longer
    than what is left of the characters is passed over.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic").distinct()
    known = kept_apart(docs.select("doc_id").join(known, "doc_id").distinct())
    turn = F.xxhash64("doc_id", F.lit(3)) / F.lit(2.0**64) + 0.5
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    early = F.lit(False)
    for label, size in sizes.items():
        early |= (F.col("toxic") == label) & (turn < 1.2 * TRAINING_DOCS / size)
    order, key = ["toxic", "turn", "doc_id", "text_id"], ["doc_id", "text_id"]
    texts = docs.where("text != ''").select("doc_id", text_id().alias("text_id"), "text")
    rows = kept_apart(texts.join(F.broadcast(known.where(early)), "doc_id").dropDuplicates(key).withColumn("turn", turn))
    taken, left = [], {label: [TRAINING_DOCS, TRAINING_CHARS] for label in sizes}
    for row in rows.select(*order, F.length("text").alias("size")).orderBy(*order).collect():
        docs_left, chars_left = left[row["toxic"]]
        if docs_left and row["size"] <= chars_left:
            left[row["toxic"]] = [docs_left - 1, chars_left - row["size"]]
            taken.append((row["doc_id"], row["text_id"]))
    wanted = docs.sparkSession.createDataFrame(taken, rows.select(*key).schema)
    return rows.join(F.broadcast(wanted), key).orderBy(*order).select("text", "toxic").collect()


def fit_to_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit to a bounded sample of the labelled documents outside the held-out fifth."""
    rows = _examples(docs, labels)
    return fit([row["text"] for row in rows], np.array([row["toxic"] for row in rows]))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """Score every text: ``doc_id``, ``text_id`` and ``score``, one row per row of ``docs``.

    All of a text is read, however long. A null or empty text scores near 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = pa.array(raw_scores(sent.value, part.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_id"), scores], names=["doc_id", "text_id", "score"]
                )

    kind = dict(docs.dtypes)["doc_id"]
    thin = docs.select(document_key().alias("key"), "text").select("key.*", "text")
    return thin.mapInArrow(rows, f"doc_id {kind}, text_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a corpus folder, learned from its labels table."""
    docs = documents(spark, folder)
    model = fit_to_labels(docs, table(spark, folder, "labels"))
    return scored(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

"""Allowing or blocking urls: by rules where one fits, else by how their characters read.

The urls that rules decide are the examples for the rest. Two Markov models, one of allowed
and one of blocked urls, give every character a probability after those before it. Each goes
by the longest run of characters that it has seen often enough, as longer runs are mixed with
shorter ones by their counts. The mean difference of the two log-likelihoods over a url is its
score, and the cut between the classes is set on examples that the models were not fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.corpus import kept_apart
from stratus.llm.words import mixed, slices, text_bytes
from stratus.plans.catalog import table

# Action, host and path. A rule fits its host and all hosts below it, where the path begins so.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Runs of up to this many characters are counted, by a hash with so many values.
LONGEST_RUN = 5
SLOTS = 1 << 20
# How often a run must be seen to count as much as the shorter run within it.
TRUST = 2.0

# One in so many examples is kept for setting the cut, among cuts so far apart.
CALIBRATION = 5
_STEP = 0.01
_MOST = 2000

_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Model:
    """Counts of character runs in allowed and in blocked urls, and the least score of an allowed one."""

    runs: np.ndarray
    letters: np.ndarray
    cut: float = 0.0


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z in small letters) and path of a url; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host/path``, and its action; both null if none fits.

    Every rule becomes a condition of one expression, so keep to some hundred rules.
    """
    order = sorted(rules, key=lambda rule: (-len(rule[1] + rule[2]), rule))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in order]
    none = F.lit(None).cast("string")
    return (
        F.coalesce(*[F.when(fit, F.lit(h + p)) for fit, (_, h, p) in zip(fits, order)], none),
        F.coalesce(*[F.when(fit, F.lit(action)) for fit, (action, _, _) in zip(fits, order)], none),
    )


def _runs(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every length, the slot of the run that ends at each byte, and whether it lies in one text."""
    depth = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    run = np.zeros(len(data), np.uint64)
    for n in range(LONGEST_RUN):
        before = np.append(np.zeros(1, np.uint64), run)[: len(data)]
        run = before * _BASE + data + np.uint64(1)
        yield (mixed(run) % np.uint64(SLOTS)).astype(np.int64), depth >= n


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs, letters = np.zeros((2, SLOTS), np.int64), np.zeros(2, np.int64)
    for batch in batches:
        for part in slices(batch):
            data, bounds = text_bytes(part.column("text"))
            blocked = np.repeat(part.column("blocked").to_numpy(zero_copy_only=False), np.diff(bounds)).astype(int)
            letters += np.bincount(blocked, minlength=2)
            for slot, whole in _runs(data, bounds):
                for side in (0, 1):
                    runs[side] += np.bincount(slot[whole & (blocked == side)], minlength=SLOTS)
    side, slot = np.nonzero(runs)
    yield pa.RecordBatch.from_pydict(
        {
            "side": np.append(side, [0, 1]),
            "slot": np.append(slot, [-1, -1]),
            "n": np.append(runs[side, slot], letters),
        }
    )


def scores(model: Model, texts: pa.Array) -> np.ndarray:
    """How much likelier each text's characters are in allowed than in blocked urls, on average."""
    data, bounds = text_bytes(texts)
    likely = np.full((2, len(data)), 1 / 256)
    seen = np.repeat(model.letters[:, None].astype(float), len(data), axis=1)
    for slot, whole in _runs(data, bounds):
        own = np.minimum(model.runs[:, slot], seen)
        likely = np.where(whole, (own + TRUST * likely) / (seen + TRUST), likely)
        seen = np.concatenate([np.zeros((2, 1)), own], axis=1)[:, : len(data)]
    total = np.append(0.0, np.cumsum(np.log(likely[0]) - np.log(likely[1])))
    return np.diff(total[bounds]) / np.maximum(np.diff(bounds), 1)


def _scored(model: Model, spark: SparkSession, text: Column) -> Column:
    """The score of a text; 0 where it is null or empty."""
    sent = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], names=["text"]))
        return pa.array(np.concatenate([np.zeros(0), *(scores(sent.value, part.column(0)) for part in parts)]))

    return F.arrow_udf(score, "double")(text)


def fit(examples: DataFrame) -> Model:
    """Fit both models and the cut to all ``examples`` (``text``, ``blocked``).

    A fifth of the examples, by a hash of their text, sets the cut; the models learn from the
    others. Without examples of both classes no text can be told apart, and all are allowed.
    """
    fold = F.pmod(F.xxhash64("text", F.lit(12)), F.lit(CALIBRATION))
    kept = kept_apart(examples.where("text != ''").select("text", "blocked", fold.alias("fold")))
    counts = kept.where("fold != 0").select("text", "blocked").mapInArrow(_count, "side long, slot long, n long")
    # At most one row for every slot and class.
    counts = counts.groupBy("side", "slot").agg(F.sum("n").alias("n")).toArrow()
    side, slot, n = (counts.column(name).to_numpy() for name in ("side", "slot", "n"))
    model = Model(np.zeros((2, SLOTS), np.float32), np.zeros(2))
    model.runs[side[slot >= 0], slot[slot >= 0]] = n[slot >= 0]
    model.letters[side[slot < 0]] = n[slot < 0]
    if not model.letters.all():
        return Model(np.zeros((2, SLOTS), np.float32), np.zeros(2), 0.0)
    step = F.round(_scored(model, examples.sparkSession, F.col("text")) / F.lit(_STEP)).cast("int")
    step = F.greatest(F.least(step, F.lit(_MOST)), F.lit(-_MOST))
    found = np.zeros((2, 2 * _MOST + 1))
    for row in kept.where("fold = 0").groupBy(step.alias("step"), "blocked").count().collect():
        found[int(row["blocked"]), row["step"] + _MOST] = row["count"]
    share = found / np.maximum(found.sum(1, keepdims=True), 1)
    # Cutting below step i blocks the allowed urls before it and lets the blocked ones from it on pass.
    wrong = np.append(0, np.cumsum(share[0])) + np.append(np.cumsum(share[1][::-1])[::-1], 0)
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    model.cut = float((best[np.argmin(np.abs(best - _MOST))] - _MOST - 0.5) * _STEP)
    return model


def judged(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) to every row of ``pages``.

    Columns of these names are replaced. ``score`` is null where a rule decides. A url
    without host and path, null ones included, leads nowhere and is blocked.
    """
    kept = [F.col(f"`{name}`") for name in pages.columns if name not in ("host", "path", "rule", "score", "verdict")]
    host, path = host_and_path(F.col(f"`{url}`"))
    rule, action = deciding_rule(F.col("host"), F.col("path"), rules)
    rows = pages.select(F.struct(*kept).alias("row"), host.alias("host"), path.alias("path"))
    rows = rows.select("*", F.concat("host", "path").alias("text"), rule.alias("rule"), action.alias("action"))
    model = fit(rows.where("rule is not null").select("text", (F.col("action") == "block").alias("blocked")))
    # Only what no rule decides is scored.
    unruled = F.when(F.col("rule").isNull(), F.col("text"))
    rows = rows.withColumn("score", F.when(F.col("rule").isNull(), _scored(model, pages.sparkSession, unruled)))
    likely = F.when((F.col("text") != "") & (F.col("score") >= model.cut), "allow").otherwise("block")
    return rows.select("row.*", "host", "path", "rule", "score", F.coalesce("action", likely).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page of a corpus folder."""
    return judged(table(spark, folder, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "score")

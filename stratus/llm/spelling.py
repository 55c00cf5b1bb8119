"""Grouping spelling variants: words one edit apart, led to the most frequent form.

One inserted, deleted or replaced letter changes a word's letter counts by one or two in all.
Words are therefore points, with a coordinate for every letter, and k-d trees of them (one for
each word length) find the near points: whole boxes are passed over that lie too far off.
What is left is compared letter by letter. A first tree, fitted to a sample, cuts the words of
each length into cells that tasks search on their own; words beside a border visit the cells
across it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.corpus import documents, kept_apart

LETTERS = r"A-Za-zÀ-ÿ"
# Shorter and rarer words are left out.
LEAST_LETTERS = 5
LEAST_COUNT = 3
# A variant's form must be at least so many times as frequent.
LEAD = 2

# One occurrence in so many is read with one letter missing.
SLIP_ONE_IN = 97

# Cells hold about so many words; a sample of about so many in all decides where to cut.
CELL_WORDS = 8_000
SAMPLE_WORDS = 100_000

_LEAF = 8
# Counts beyond this are equal as far as boxes are concerned.
_MOST = 1_000
# So many points or pairs are looked at together.
_TOGETHER = 4_000


@dataclass
class Tree:
    """A k-d tree: ``low`` and ``high`` bound the box of each node, ``child`` is its first child
    (the second follows it) or -1, and ``leaf`` numbers the leaves. The points of leaf ``i``
    are those from ``first[i]`` up to ``first[i + 1]`` in ``points``."""

    low: np.ndarray
    high: np.ndarray
    child: np.ndarray
    leaf: np.ndarray
    points: np.ndarray
    first: np.ndarray


def _ranges(first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from ``first[i]`` up to ``first[i + 1]`` for every ``i`` in ``which``, and where in ``which`` it is."""
    many = first[which + 1] - first[which]
    owner = np.repeat(np.arange(len(which)), many)
    return owner, first[which][owner] + np.arange(len(owner)) - (np.cumsum(many) - many)[owner]


def grown(points: np.ndarray, size: int, tight: bool) -> Tree:
    """Halve the points along the widest-spread letter until no more than ``size`` are together.

    Boxes hold just the given points if ``tight``; otherwise together they fill all space.
    Equal points are never parted.
    """
    everything = (np.zeros(points.shape[1], np.float32), np.full(points.shape[1], _MOST, np.float32))
    boxes, child, leaf, members = [everything], [-1], [-1], []
    waiting = [(0, np.arange(len(points)))]
    while waiting:
        node, own = waiting.pop()
        rows = points[own]
        if tight and len(own):
            boxes[node] = (rows.min(0), rows.max(0))
        letter = int(rows.var(0).argmax()) if len(own) > size else 0
        values = np.sort(rows[:, letter])
        if len(own) <= size or values[0] == values[-1]:
            leaf[node] = len(members)
            members.append(own)
            continue
        cut = values[len(values) // 2]
        cut = cut - 1 if cut > values[0] else cut
        low, high = boxes[node]
        under, over = high.copy(), low.copy()
        under[letter], over[letter] = cut, cut + 1
        child[node] = len(boxes)
        boxes += [(low, under), (over, high)]
        child += [-1, -1]
        leaf += [-1, -1]
        below = rows[:, letter] <= cut
        waiting += [(child[node], own[below]), (child[node] + 1, own[~below])]
    low, high = (np.stack([box[i] for box in boxes]) for i in (0, 1))
    first = np.cumsum([0, *map(len, members)])
    return Tree(low, high, np.array(child), np.array(leaf), np.concatenate(members), first)


def _apart(gaps: np.ndarray, more: int, fewer: int) -> np.ndarray:
    """Which rows of differences add up to ``more`` at most where above zero, and to ``fewer`` where below.

    Both limits are 0 or 1, so a row within them has no other values than -1, 0 and 1.
    """
    squares, sums = np.einsum("ij,ij->i", gaps, gaps), np.einsum("ij->i", gaps)
    return (squares + sums <= 2 * more) & (squares - sums <= 2 * fewer)


def reached(tree: Tree, points: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
    """All leaves whose box holds a point with up to ``more`` letters added and ``fewer`` taken away.

    Returns places in ``points`` and leaf numbers.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, int), np.zeros(0, int))]
    for begin in range(0, len(points), _TOGETHER):
        at = np.arange(begin, min(begin + _TOGETHER, len(points)))
        node = np.zeros(len(at), int)
        while len(at):
            own = points[at]
            near = _apart(np.clip(own, tree.low[node], tree.high[node]) - own, more, fewer)
            at, node = at[near], node[near]
            inner = tree.child[node] >= 0
            found.append((at[~inner], tree.leaf[node[~inner]]))
            at, node = np.tile(at[inner], 2), np.concatenate([tree.child[node[inner]], tree.child[node[inner]] + 1])
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _letters(words: pa.Array, length: int) -> np.ndarray:
    """Words of one length as rows of letter numbers: a-z, then the accented letters."""
    text = "".join(words.to_pylist()).encode("latin-1")
    code = np.frombuffer(text, np.uint8).reshape(len(words), length)
    return np.where(code < 128, code - 97, code - 166).astype(np.uint8)


def _counts(letters: np.ndarray) -> np.ndarray:
    """How often each of the 90 letters occurs in every word."""
    at = (np.arange(len(letters))[:, None] * 90 + letters).ravel()
    return np.minimum(np.bincount(at, minlength=90 * len(letters)), _MOST).astype(np.float32).reshape(-1, 90)


def _cells(words: DataFrame) -> dict[int, Tree]:
    """A tree of cells for every word length, fitted to a sample of the words."""
    sizes = {row["length"]: row["count"] for row in words.groupBy("length").count().collect()}
    share = min(1.0, SAMPLE_WORDS / max(1, sum(sizes.values())))
    some = F.xxhash64("word", F.lit(5)) / F.lit(2.0**64) + 0.5 < share
    # Lengths that fit into one cell need no sample.
    large = [length for length, size in sizes.items() if size > CELL_WORDS]
    sample = words.where(F.col("length").isin(large) & some).select("word", "length").toArrow().combine_chunks()
    lengths = sample.column("length").to_numpy()
    trees = {}
    for length in np.unique(lengths).tolist():
        own = sample.column("word").combine_chunks().take(pa.array(np.flatnonzero(lengths == length)))
        trees[length] = grown(_counts(_letters(own, length)), max(1, int(CELL_WORDS * share)), tight=False)
    return trees


def _dealt(words: DataFrame) -> DataFrame:
    """Send every word to its own cell, and to those across a border that may hold near words."""
    trees = words.sparkSession.sparkContext.broadcast(_cells(words))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                counts = _counts(_letters(own.column("word"), length))
                tree, longer = (trees.value.get(n) for n in (length, length + 1))
                home, everyone = np.zeros(len(counts), int), np.arange(len(counts))
                beside = everyone[:0], everyone[:0]
                if tree:
                    at, cell = reached(tree, counts, 0, 0)
                    home[at] = cell
                    at, cell = reached(tree, counts, 1, 1)
                    # Of two cells the words of the first visit the second.
                    beside = at[cell > home[at]], cell[cell > home[at]]
                above = reached(longer, counts, 1, 0) if longer else (everyone, np.zeros(len(counts), int))
                for (at, cell), to, lives in (((everyone, home), length, True), (beside, length, False), (above, length + 1, False)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), to)), pa.array(cell), pa.array(np.full(len(at), lives))]
                        + [own.column(name).take(pa.array(at)) for name in ("word", "n")],
                        names=["length", "cell", "own", "word", "n"],
                    )

    return words.select("word", "n", "length").mapInArrow(deal, "length long, cell long, own boolean, word string, n long")


def _compared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which rows of two tables of letters differ by exactly one edit; ``other`` is as long or one longer."""
    length = one.shape[1]
    same = np.logical_and.accumulate(one == other[:, :length], axis=1).sum(1)
    same += np.logical_and.accumulate((one == other[:, other.shape[1] - length :])[:, ::-1], axis=1).sum(1)
    return same == length - 1 if other.shape[1] == length else same >= length


def _near_words(table: pa.Table) -> pa.Table:
    """Near pairs of a cell, summed up for every word: how many, and the most frequent one."""
    table = table.sort_by("word").combine_chunks()
    words, n = table.column("word").combine_chunks(), table.column("n").to_numpy()
    length, home = table.column("length")[0].as_py(), table.column("own").to_numpy()
    sizes = pc.utf8_length(words).to_numpy()
    near = [(np.zeros(0, int), np.zeros(0, int))]
    at_home = np.flatnonzero(home)
    letters = _letters(words.take(pa.array(at_home)), length)
    # Words of the same letters are one point.
    points, point_of = np.unique(_counts(letters), axis=0, return_inverse=True)
    order = np.argsort(point_of, kind="stable")
    first = np.append(np.searchsorted(point_of[order], np.arange(len(points))), len(order))
    # Letters that no word at home has are counted together.
    used = points.any(0)
    points = np.column_stack([points[:, used], np.zeros(len(points), np.float32)])
    tree = grown(points, _LEAF, tight=True) if len(points) else None
    for size, fewer in ((length, 1), (length - 1, 0)):
        own = np.flatnonzero(sizes == size)
        if not len(own) or tree is None:
            continue
        asked = _letters(words.take(pa.array(own)), size)
        for begin in range(0, len(own), _TOGETHER):
            part = asked[begin : begin + _TOGETHER]
            counts = _counts(part)
            counts = np.column_stack([counts[:, used], counts[:, ~used].sum(1)])
            asker, leaf = reached(tree, counts, 1, fewer)
            which, place = _ranges(tree.first, leaf)
            asker, point = asker[which], tree.points[place]
            for at in range(0, len(asker), 100 * _TOGETHER):
                who, what = asker[at : at + 100 * _TOGETHER], point[at : at + 100 * _TOGETHER]
                close = _apart(points[what] - counts[who], 1, fewer)
                who, what = who[close], what[close]
                which, place = _ranges(first, what)
                who, what = who[which], order[place]
                for some in range(0, len(who), 100 * _TOGETHER):
                    a, b = who[some : some + 100 * _TOGETHER], what[some : some + 100 * _TOGETHER]
                    good = _compared(part[a], letters[b])
                    near.append((own[begin + a[good]], at_home[b[good]]))
    a, b = (np.concatenate([pair[i] for pair in near]) for i in (0, 1))
    # Two words at home in the cell find each other; a visitor is found only as the one who asks.
    visiting = ~home[a]
    a, b = np.append(a, b[visiting]), np.append(b, a[visiting])
    best = np.lexsort((b, -n[b], a))
    a, b = a[best], b[best]
    begin = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else a
    return pa.table(
        {
            "word": words.take(pa.array(a[begin])),
            "n_near": np.diff(np.append(begin, len(a))),
            "near": words.take(pa.array(b[begin])),
            "near_n": n[b[begin]],
        }
    )


def near_words(words: DataFrame) -> DataFrame:
    """For every word (``word``, ``n``) with near ones: ``n_near``, and the most frequent, ``near`` with ``near_n``.

    Words are near if exactly one inserted, deleted or replaced letter parts them; of equally
    frequent ones the first in code-point order counts. Words must be distinct, without
    capitals A-Z, of Latin-1 letters, and not empty.
    """
    dealt = _dealt(words.select("word", F.col("n").cast("long").alias("n"), F.length("word").cast("long").alias("length")))
    found = dealt.groupBy("length", "cell").applyInArrow(_near_words, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")
    )


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: where a word's ``form``, the form's own form and so on end; the word itself without one.

    Every round doubles the steps taken, so chains of any length end after a few.
    """
    jumps = kept_apart(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = jumps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        jumps = kept_apart(
            jumps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        )
        moved = not jumps.where("moved").isEmpty()
        jumps = jumps.select("word", "root")
        if not moved:
            return forms.join(jumps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def word_counts(docs: DataFrame, slip_one_in: int = SLIP_ONE_IN) -> DataFrame:
    """Count the words of all texts: ``word``, ``n``.

    Words are runs of letters, A-Z read as a-z. One occurrence in ``slip_one_in``, by a hash
    of the document's id and the word, is read with one letter missing, as careless typing
    would leave it. Too short and too rare words are left out. A null text has no words, and a
    null id counts as an empty one.
    """
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(small, F.lit(f"[{LETTERS}]{{{LEAST_LETTERS},}}"), F.lit(0))
    doc = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"))
    met = docs.select(doc.alias("doc"), F.explode(runs).alias("run"))
    met = met.select("run", F.crc32(F.concat("doc", "run").cast("binary")).alias("hash"))
    at = F.col("hash") % F.length("run")
    slip = F.concat(F.substring("run", F.lit(1), at.cast("int")), F.substring("run", at.cast("int") + 2, F.length("run")))
    word = F.when(F.col("hash") % slip_one_in == 0, slip).otherwise(F.col("run"))
    counts = met.groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") >= LEAST_COUNT) & (F.length("word") >= LEAST_LETTERS))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Lead every counted word (``word``, ``n``) to its form.

    Returns ``word``, ``form`` (its most frequent near word, if ``LEAD`` times as frequent;
    else null), ``root``, ``n``, ``n_near`` and ``form_n``, one row per word.
    """
    words = kept_apart(words)
    leads = F.col("near_n") >= LEAD * F.col("n")
    forms = words.join(near_words(words), "word", "left").select(
        "word",
        F.when(leads, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("near_n")).alias("form_n"),
    )
    return with_roots(kept_apart(forms)).select("word", "form", "root", "n", "n_near", "form_n")


def corpus_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants among the words of all documents of a corpus folder."""
    return spelling_variants(word_counts(documents(spark, folder)))

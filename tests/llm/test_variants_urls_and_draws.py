"""Spelling variants, url verdicts and importance draws against brute force on made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stratus.llm import importance, spelling, url_filter
from stratus.llm.checksums import crc32


def test_span_checksums_equal_zlib():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 200_000, dtype=np.uint8)
    starts = rng.integers(0, 150_000, 600)
    ends = starts + rng.choice([0, 1, 4, 63, 64, 65, 128, 129, 1000, 50_000], 600)
    expected = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert crc32(data, starts, ends).tolist() == expected
    assert len(crc32(data, starts[:0], ends[:0])) == 0


# --- spelling variants ---------------------------------------------------------------


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(counts: dict[str, int]) -> set:
    near = {w: [o for o in counts if _one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


@pytest.fixture(scope="module")
def counted():
    rng = random.Random(4)
    words = {"".join(rng.choices("abcé÷", k=rng.choice([5, 5, 6, 7]))) for _ in range(900)}
    words |= {"z" * n for n in range(5, 12)} | {"é" * 3000, "é" * 3001}
    return {word: rng.choice([3, 3, 4, 7, 20, 90]) for word in sorted(words)}


@pytest.mark.parametrize("cell", [8000, 40])
def test_variants_lead_to_their_most_frequent_near_word(spark, monkeypatch, counted, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    words = spark.createDataFrame(list(counted.items()), "word string, n long")
    assert {tuple(row) for row in spelling.spelling_variants(words).collect()} == _variants(counted)


def test_long_chains_of_forms_end_at_their_root(spark):
    forms = [(f"w{i}", f"w{i + 1}" if i < 37 else None) for i in range(38)]
    rows = spelling.with_roots(spark.createDataFrame(forms, "word string, form string")).collect()
    assert len(rows) == 38 and {row["root"] for row in rows} == {"w37"}


def test_words_are_counted_with_their_slips(spark):
    rng = random.Random(8)
    texts = [(i, " ".join(rng.choices(["Thinner", "ÀB-straße", "four", "fives", "x1thinners"], k=60))) for i in range(90)]
    texts += [(None, "thinner"), (None, None), (3, ""), (3, "ab" * 40_000)] + [(4, "twice twice twice")] * 2
    expected: collections.Counter = collections.Counter()
    for doc, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            at = check % len(run)
            expected[run[:at] + run[at + 1 :] if check % 97 == 0 else run] += 1
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {row["word"]: row["n"] for row in spelling.word_counts(docs).collect()}
    assert found == {word: n for word, n in expected.items() if len(word) >= 5 and n >= 3}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0


# --- urls ----------------------------------------------------------------------------


def test_the_longest_rule_decides(spark):
    cases = {
        "HTTP://A.Org/x": ("a.org", "/x", "org/", "allow"),
        "http://example.org/es/1?q#f": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://m.example.org/en/17": ("m.example.org", "/en/17", "example.org/en/1", "block"),
        "http://m.example.org/en/27": ("m.example.org", "/en/27", "org/", "allow"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "x://b.com/de/?http://c.org/": ("b.com", "/de/", "com/de/", "block"),
        "http://b.com\n/fr/é": ("b.com\n", "/fr/é", None, None),
        "b.com/fr/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    # Columns of the same names, one of them with a dot, must not get in the way.
    rows = [(i, url, "old", 1) for i, url in enumerate(cases)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, `text.x` int")
    found = url_filter.judged(pages)
    assert found.columns == ["page_id", "url", "text.x", "host", "path", "rule", "score", "verdict"]
    assert found.count() == len(rows)
    for row in found.collect():
        host, path, rule, verdict = cases[row["url"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict or verdict is None and row["verdict"] in ("allow", "block")
    assert url_filter.judged(pages.limit(0)).count() == 0


def test_urls_without_a_rule_are_told_apart_by_their_characters(spark):
    # Made-up hosts: quiet words are allowed, loud ones blocked; a third of them have no rule.
    rng = random.Random(1)
    quiet, loud = ["garden", "library", "museum", "school"], ["casino", "jackpot", "freebet", "pills"]
    rows = []
    for i in range(1500):
        bad = i % 2
        name = "-".join(rng.choices(loud if bad else quiet, k=2)) + str(rng.randrange(99))
        rows.append((i, bad, f"http://{name}.{['good', 'net', 'evil'][rng.choice([0, 1]) if not bad else rng.choice([1, 2])]}/a{i}"))
    rules = (("allow", "good", "/"), ("block", "evil", "/"))
    pages = spark.createDataFrame(rows, "page_id long, bad int, url string")
    # What follows the last dot gives the labelled ones away, but not those asked about here.
    asked = url_filter.judged(pages, rules=rules).where("rule is null").collect()
    right = sum((row["verdict"] == "block") == bool(row["bad"]) for row in asked)
    assert len(asked) > 500 and right > 0.95 * len(asked)


def test_scores_do_not_depend_on_neighbouring_texts():
    rng = np.random.default_rng(2)
    model = url_filter.Model(rng.integers(0, 9, (2, url_filter.SLOTS)).astype(np.float32), np.array([5000.0, 4000.0]))
    texts = ["a.com/x", "", None, "é/", "b.org/" + "y" * 5000]
    alone = [url_filter.scores(model, pa.array([text], pa.string()))[0] for text in texts]
    assert np.allclose(url_filter.scores(model, pa.array(texts)), alone) and alone[1] == alone[2] == 0


# --- importance ----------------------------------------------------------------------


def _features(text: str | None, longest: int) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % 10_000 for run in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_draws_equal_brute_force(spark, longest):
    rng = random.Random(6)
    words = [f"W{i}é" for i in range(300)] + ["long" * 60]
    rows = [(i, ", ".join(rng.choices(words[i % 3 * 90 :], k=rng.randrange(60)))) for i in range(400)]
    rows += [(900, None), (901, ""), (902, "é" * 70_000), (903, "Same " * 30)]
    target = [(1, " ".join(words[:80] * 3)), (2, None)]
    corpus, wanted = (collections.Counter(f for _, text in own for f in _features(text, longest)) for own in (rows, target))
    all_corpus, all_wanted = (sum(own.values()) + 10_000 for own in (corpus, wanted))
    expected = {}
    for doc, text in rows:
        features = _features(text, longest)
        weight = sum(
            math.floor(1000 * math.log((wanted[f] + 1) * all_corpus / ((corpus[f] + 1) * all_wanted))) for f in features
        )
        even = (int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[doc] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log(even))), None]
    large = [doc for doc, text in rows if len(_features(text, 1)) >= 20]
    large.sort(key=lambda doc: (-expected[doc][2], doc))
    for rank, doc in enumerate(large[: len(large) // 10], 1):
        expected[doc][3] = rank
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, score int").repartition(5)
    likes = spark.createDataFrame(target, "item_id long, text string")
    found = importance.importance_ranks(docs, likes, longest=longest)
    found = {row["doc_id"]: [row["n_features"], row["weight"], row["score"], row["rank"]] for row in found.collect()}
    assert found == expected
    drawn = importance.resampled(docs, likes, longest=longest)
    assert {row["doc_id"] for row in drawn.collect()} == set(large[: len(large) // 10]) and drawn.columns == docs.columns


def test_repeated_documents_are_ranked_one_after_the_other(spark):
    docs = spark.createDataFrame([(7, "a b " * 20)] * 30 + [(None, "c " * 25)] * 10, "doc_id long, text string")
    ranks = importance.importance_ranks(docs, docs.limit(0), percent=50)
    assert sorted(row["rank"] for row in ranks.where("rank is not null").collect()) == list(range(1, 21))
    assert ranks.count() == 40 and importance.importance_ranks(docs.limit(0), docs).count() == 0

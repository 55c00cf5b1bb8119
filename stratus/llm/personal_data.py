"""Finding personal data: fixed patterns, and a boosted model for the forms they miss.

The patterns find well-formed e-mail addresses, IP addresses, payment cards and international
phone numbers. Loose generators then propose everything that resembles one ("jo at mail dot
com", a phone number without its country), overlapping proposals included; boosted trees rate
each proposal by its format and the words before it, and a threshold per kind, set on held-out
examples, selects what to report beside the patterns' own finds.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.corpus import documents
from stratus.llm.trees import Boosted, boost
from stratus.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digit runs are read whole and only from their start, so long ones cost no more than their length.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Generators: spelled-out addresses, digit groups with any usual separator, and unbroken digits.
_SPELLED = re.compile(
    r"(?<![\w.+-])[\w.+-]{1,64}+ ?(?:@|\(at\)|\[at\]|(?<= )at(?= )) ?[\w-]{1,63}+"
    r"(?: ?(?:\.|\(dot\)|\[dot\]|(?<= )dot(?= )) ?[\w-]{2,63}+){1,4}"
)
_GROUPS = re.compile(r"(?<![\w.+/-])\(?[0-9]++(?:[ ()./-]{1,2}[0-9]++){1,7}(?![\w/])")
_UNBROKEN = re.compile(r"(?<!\w)[0-9]{7,19}+(?!\w)")

# Words that announce each kind of data.
_CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|reach)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|from)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit|payment)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telephone|call|mobile|cell|fax|ring|dial)\b", re.I),
}
_OTHER_NUMBER = re.compile(r"\b(?:isbn|order|version|invoice|no|id|page|pages|score|date|on|in|ratio|total)\b", re.I)

# Of the proposals selected on held-out examples, this share must be right.
PRECISION = 0.995


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data: kind, start and end, by kind and then start."""
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def proposals(text: str) -> Iterator[Span]:
    """Everything that resembles personal data, as each kind that it could be."""
    for m in _SPELLED.finditer(text):
        yield "email", *m.span()
    for m in chain(_GROUPS.finditer(text), _UNBROKEN.finditer(text)):
        if 7 <= (n := len(_digits(m[0]))) <= 12:
            yield "phone", *m.span()
        if 13 <= n <= 19:
            yield "card", *m.span()


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposed span."""
    kind, start, end = span
    own, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 1]
    digits = _digits(own)
    groups = [len(g) for g in re.findall(r"[0-9]+", own)] or [0]
    announced = _CONTEXT[kind].search(before)
    return [
        KINDS.index(kind),
        len(own),
        len(digits),
        len(groups),
        groups[0],
        groups[-1],
        max(groups),
        len({c for c in own if c in " ().-/"}),
        own.count("/") + own.count("."),
        own.count("@") + own.lower().count("at") * 0.5,
        len(own.replace("(dot)", "dot").split("dot")) - 1,
        float(bool(digits) and luhn(digits)),
        float(own.startswith("(")),
        float(announced is not None),
        float(bool(_OTHER_NUMBER.search(before[-14:]))),
        float(after.isalnum()),
        len(set(digits)),
    ]


def example_spans(n: int, seed: int) -> list[tuple[str, Span, int]]:
    """Labelled proposals in made-up sentences: personal data, and numbers or phrases that look like it."""
    rng, examples = random.Random(seed), []

    def number(k: int) -> str:
        return "".join(rng.choices("0123456789", k=k))

    def card() -> str:
        start = rng.choice(["34", "37"]) + number(12)
        return next(start + d for d in "0123456789" if luhn(start + d))

    def word() -> str:
        return "".join(rng.choices("abcdeghilmnoprstu", k=rng.randint(2, 9)))

    while len(examples) < n:
        a, b, c, d = number(3), number(3), number(4), card()
        say = rng.choice(["call", "phone", "tel", "mobile", "my cell is", "fax"])
        pay = rng.choice(["card", "amex", "credit card number", "payment with"])
        data, number_of = rng.choice(
            [
                (f"{word()} {say} {{}}", rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"0{a} {b} {c}", f"{a}{b}{c}"])),
                (f"{word()} {pay} {{}}", rng.choice([f"{d[:4]} {d[4:10]} {d[10:]}", f"{d[:4]}-{d[4:10]}-{d[10:]}", d])),
                (f"{rng.choice(['mail', 'contact', 'write'])} {{}}", f"{word()} (at) {word()} (dot) com"),
                (f"{rng.choice(['mail', 'contact', 'write'])} {{}}", f"{word()} {rng.choice(['(at)', '[at]'])} {word()}.com"),
                (f"{rng.choice(['mail', 'contact', 'write'])} {{}}", f"{word()} at {word()} dot {rng.choice(['com', 'org'])}"),
            ]
        )
        lookalike, other = rng.choice(
            [
                (f"{word()} {word()} {{}}", f"{a}-{b}-{c}"),
                ("order {}", f"{a}-{number(5)}-{c}"),
                (f"{rng.choice(['order', 'id', 'invoice', word()])} {{}}", number(rng.choice([7, 8, 10, 12, 15]))),
                ("on {}", f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}"),
                ("isbn {}", f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}"),
                (f"{word()} {{}}", " ".join(number(rng.randint(1, 4)) for _ in range(rng.randint(3, 7)))),
                (f"{word()} {{}}", f"{d[:4]} {d[4:10]} {number(5)}"),
                (f"{word()} {{}}", f"{word()} at {word()} dot {word()}"),
                (f"{word()} {{}}", f"{word()} @ {word()}.{word()}"),
            ]
        )
        for frame, value, label in ((data, number_of, 1), (lookalike, other, 0)):
            text = f"{frame.format(value)} {word()} {word()}"
            examples += [(text, span, label) for span in proposals(text)]
    return examples


@dataclass
class Selector:
    """Boosted trees and the probability from which each kind is selected."""

    trees: Boosted
    thresholds: dict[str, float]

    def added(self, text: str, base: list[Span]) -> list[Span]:
        """The best proposals that overlap neither the pattern finds nor each other."""
        found = list(proposals(text))
        if not found:
            return []
        scores = self.trees.predict(np.array([features(text, span) for span in found]))
        taken = sorted(span[1:] for span in base)
        chosen: list[Span] = []
        for score, span in sorted(zip(scores.tolist(), found), key=lambda x: (-x[0], x[1][1:])):
            if score >= self.thresholds[span[0]] and all(span[2] <= s or e <= span[1] for s, e in taken):
                chosen.append(span)
                taken.append(span[1:])
        return chosen


def fit_selector(n: int = 3000) -> Selector:
    """Fit on made-up examples, and set each threshold for ``PRECISION`` on others."""

    def table(seed: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
        examples = example_spans(n, seed)
        rows = np.array([features(text, span) for text, span, _ in examples])
        return rows, np.array([label for *_, label in examples]), [span[0] for _, span, _ in examples]

    trees = boost(*table(1)[:2])
    rows, labels, kinds = table(2)
    scores, thresholds = trees.predict(rows), {}
    for kind in KINDS:
        own = np.array([k == kind for k in kinds])
        order = np.argsort(-scores[own], kind="stable")
        right = np.cumsum(labels[own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= PRECISION)
        thresholds[kind] = max(0.9, float(scores[own][order][good[-1]])) if len(good) else 2.0
    return Selector(trees, thresholds)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())]))


def personal_data(docs: DataFrame, selector: Selector | None = None) -> DataFrame:
    """Find personal data in every whole text: ``doc_id`` and ``spans``, one row per row of ``docs``.

    A span has a ``kind``, ``start`` and ``end`` in characters and whether a fixed ``pattern``
    found it; spans are ordered by kind (e-mail, IP, card, phone) and start. Null texts have none.
    """
    selector = selector or fit_selector()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = []
                for text in part.column("text").to_pylist():
                    text = text or ""
                    base = pattern_spans(text)
                    spans = [(*s, True) for s in base] + [(*s, False) for s in selector.added(text, base)]
                    spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                    found.append([dict(zip(("kind", "start", "end", "pattern"), s)) for s in spans])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found, _SPANS)], names=["doc_id", "spans"]
                )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long, pattern: boolean>>"
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of a corpus folder: counts, a digest of the pattern finds, all spans."""
    base = F.filter("spans", lambda s: s["pattern"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data(documents(spark, folder)).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )

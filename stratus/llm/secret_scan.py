"""Finding leaked secrets, with a random forest that removes false alarms.

Every long token with mixed characters, and every value assigned to a name like "password",
is a candidate. Most are no secrets: checksums, ids, paths, placeholders, ordinary words. The
forest, trained on labelled findings, tells them apart by length, character transitions,
how much of them dictionary words cover, path-like parts and the neighbouring words.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.corpus import documents
from stratus.llm.trees import Forest, forest
from stratus.llm.words import slices

Finding = tuple[str, int, int, int]

# What takes the place of a secret, and the column that lists where they were.
REDACTED = "[secret]"
SECRETS = "secrets"

_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{8,}+={0,2}")
_DIGIT = re.compile(r"[0-9]")
_ASSIGNED = re.compile(r"[=:]\s?[\"']?$")
_NAMES = r"(?:pass(?:word|wd|phrase)?|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|bearer|auth)"
_SECRET_NAME = re.compile(_NAMES + r"\W*$", re.I)
# The whole value given to such a name: what stands in quotes, or else all up to white space.
_VALUE = re.compile(_NAMES + r"""["']?\s{0,3}(?:=>|:=|[=:])\s{0,3}(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"']\S*+))""", re.I)
_HARMLESS_NAME = re.compile(
    r"(?:sha-?[0-9]*|md5|checksum|digest|commit|revision|hash|etag|uuid|id|version|file|path|href|src|url|class)\W*$", re.I
)
# Prefixes by which providers mark their keys.
_KEY_PREFIX = re.compile(r"AKIA|ASIA|AIza|ghp_|gho_|github_pat_|glpat-|xox[abp]-|sk_live_|rk_live_|sk-")
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$", re.I)

# Common parts of ordinary names and placeholders.
_WORDS = (
    "about account address admin article change changeme code content data default document download example "
    "file first home html image index info install item last library list local main message model name number "
    "object order page part password people picture place photo product report sample search section secret "
    "server service setting source story style system table test time title update user value version video "
    "view website world year your"
).split()
_DICTIONARY = re.compile("|".join(sorted(_WORDS, key=len, reverse=True)), re.I)

_CLASSES = str.maketrans(
    {c: k for k, chars in (("l", "abcdefghijklmnopqrstuvwxyz"), ("u", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("d", "0123456789")) for c in chars}
)


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Spans that could be a secret; a token may lie within an assigned value."""
    for m in _VALUE.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(m[3].rstrip(".,;)]}\"'"))
        if start < end:
            yield start, end
    for m in _TOKEN.finditer(text):
        assigned = _ASSIGNED.search(text, max(0, m.start() - 3), m.start())
        if assigned or _DIGIT.search(m[0]) or _KEY_PREFIX.match(m[0]):
            yield m.span()


def features(text: str, start: int, end: int) -> list[float]:
    """What the forest sees of a candidate."""
    own, before = text[start:end], text[max(0, start - 32) : start]
    n = len(own)
    kinds = own.translate(_CLASSES)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    counts = [own.count(c) for c in set(own)]
    return [
        n,
        changes / n,
        kinds.count("d") / n,
        kinds.count("u") / n,
        sum(not c.isalnum() for c in own) / n,
        -sum(c / n * np.log2(c / n) for c in counts),
        len(set(own)) / min(n, 64),
        sum(len(m[0]) for m in _DICTIONARY.finditer(own)) / n,
        sum(own.count(c) for c in "aeiouAEIOU") / n,
        own.count("/") + own.count("_") + own.count("-"),
        float(text[start - 1 : start] in ("/", ".", "#", "?", "&") or text[end : end + 1] in ("/", ".") and text[end + 1 : end + 2].isalnum()),
        float(text[end : end + 1] == "("),
        float(bool(_UUID.match(own))),
        float(bool(_KEY_PREFIX.match(own))),
        float(bool(_SECRET_NAME.search(before))),
        float(bool(_HARMLESS_NAME.search(before))),
        float(bool(_ASSIGNED.search(before))),
    ]


def example_findings(n: int = 3000, seed: int = 4) -> list[Finding]:
    """Labelled findings in made-up text: keys, tokens and passwords, and what is mistaken for them."""
    rng, found = random.Random(seed), []
    low, up, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"

    def some(chars: str, *sizes: int) -> str:
        return "".join(rng.choices(chars, k=rng.choice(sizes)))

    def words(between: str) -> str:
        return between.join(rng.choices(_WORDS, k=rng.randint(2, 4)))

    def password() -> str:
        parts = [some(low, 3, 4, 6), some(digits, 1, 2, 4), some("!@#$%&*?-.", 1, 2), some(up + low, 2, 3)]
        return "".join(rng.choice([parts[:2], parts[:3], parts[3:] + parts[:2], parts[::-1], [parts[3], parts[2], parts[0], parts[1], "!"]]))

    def camel() -> str:
        name = rng.choice([str.title, str.lower])(some(low, 3, 5, 6)) + some(digits, 1, 2, 3)
        return name + "".join(some(low, 4, 6, 7).title() for _ in range(rng.randint(1, 2)))

    hexes = "0123456789abcdef"
    while len(found) < n:
        name = rng.choice(["password", "passwd", "token", "api_key", "secret", "access_key", "Authorization: Bearer"])
        sign = rng.choice(["=", " = ", ": ", '="', ' = "'])
        secret = rng.choice(
            [
                f"{name}{sign}|{some(hexes, 16, 18, 32, 40, 64)}",
                f"{name}{sign}|{some(low + up + digits, 12, 16, 20, 32, 40)}",
                f"{name}{sign}|{password()}",
                f"{name}{sign}|{password()}",
                f"{some(low, 4, 9)} |AKIA{some(up + digits, 16)}",
                f"{some(low, 4, 9)} |{rng.choice(['ghp_', 'sk_live_', 'glpat-'])}{some(low + up + digits, 24, 36)}",
                f"{some(low, 4, 9)} |{some(low + up + digits + '+/', 40)}",
            ]
        )
        harmless = rng.choice(
            [
                f"{rng.choice(['sha256', 'commit', 'md5', 'checksum', 'etag'])}{sign}|{some(hexes, 32, 40, 64)}",
                f"id{sign}|{some(hexes, 8)}-{some(hexes, 4)}-{some(hexes, 4)}-{some(hexes, 4)}-{some(hexes, 12)}",
                f"see /|{words('/')}/{some(digits, 2, 4)}",
                f"{some(low, 4, 9)} |{words('-')}-{some(digits, 1, 4)}",
                f"{some(low, 4, 9)} |{some(digits, 8, 10, 14, 16)}",
                f"{name}{sign}|{rng.choice(['changeme', 'your_password_1', 'xxxxxxxxxxxx', 'example-token-1', 'password1'])}",
                f"{name}{sign}|{rng.choice([some(low, 2, 3, 5, 8), 'required', 'None', '********', '<password>', '${PASSWORD}', rng.choice(_WORDS)])}",
                f"{rng.choice(['title', 'name', 'note'])}: |{words('')}",
                f"{some(low, 4, 9)} |{some(low, 8, 12, 16)}{some(digits, 1, 2)}",
                # Short links, calls of functions, times and names with numbers in them.
                f"see {some(low, 3, 5)}.|{some(low, 2)}/{some(low + up + digits, 6, 8, 11)}",
                f"{some(low, 4, 7)}{rng.choice([' = ', ' '])}|{camel()}|(",
                f"{some(low, 4, 9)} |{some(digits, 4)}-{some(digits, 2)}-{some(digits, 2)}T{some(digits, 2)}|:{some(digits, 2)}",
                f"{some(low, 4, 9)} |{some(up, 2, 4, 5)}-{some(digits, 1, 2)}-{some(low, 4, 7, 9)}",
            ]
        )
        for made, label in ((secret, 1), (harmless, 0)):
            before, value, after = f"{made}|".split("|")[:3]
            lead = some(low, 5, 8)
            text = f"{lead} {before}{value}{after}{'' if not before.endswith(chr(34)) else chr(34)} {some(low, 3, 7)}"
            start = len(lead) + 1 + len(before)
            found.append((text, start, start + len(value), label))
    return found


def fit_forest(findings: list[Finding] | None = None) -> Forest:
    """Fit the forest to labelled findings: text, start, end, and 1 for a secret or 0 for a false alarm."""
    findings = findings or example_findings()
    return forest(np.array([features(*f[:3]) for f in findings]), np.array([f[3] for f in findings]))


def secret_spans(text: str, model: Forest, least: float = 0.5) -> list[tuple[int, int, float]]:
    """Start, end and score of every secret in a text; those that overlap are one."""
    spans = sorted(set(candidates(text)))
    if not spans:
        return []
    scores = model.predict(np.array([features(text, *span) for span in spans]))
    found: list[tuple[int, int, float]] = []
    for (start, end), score in zip(spans, scores.tolist()):
        if score < least:
            continue
        if found and start < found[-1][1]:
            first, last, best = found.pop()
            start, end, score = first, max(last, end), max(best, score)
        found.append((start, end, score))
    return found


_FOUND = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def scanned(docs: DataFrame, model: Forest | None = None) -> DataFrame:
    """Scan every whole text and blank out its secrets; all columns stay, ``text`` changes.

    Adds ``secrets`` (in place of a column of that name), an array of ``start``, ``end`` (in characters of the given text) and
    ``score``. A null text stays null and has none. Repeated rows are scanned alike.
    """
    model = model or fit_forest()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts, found = part.column("text").to_pylist(), []
                for i, text in enumerate(texts):
                    spans = secret_spans(text, model) if text else []
                    for start, end, _ in reversed(spans):
                        texts[i] = f"{texts[i][:start]}{REDACTED}{texts[i][end:]}"
                    found.append([dict(zip(("start", "end", "score"), span)) for span in spans])
                at = part.schema.get_field_index("text")
                yield part.set_column(at, "text", pa.array(texts, pa.string())).append_column(
                    SECRETS, pa.array(found, _FOUND)
                )

    columns = ", ".join(f"`{name}` {kind}" for name, kind in docs.drop(SECRETS).dtypes)
    return docs.drop(SECRETS).mapInArrow(
        rows, f"{columns}, {SECRETS} array<struct<start: long, end: long, score: double>>"
    )



def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document of a corpus folder: how many, and where."""
    return scanned(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", F.size(SECRETS).cast("long").alias("n_secrets"), SECRETS
    )

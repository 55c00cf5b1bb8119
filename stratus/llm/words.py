"""Words of whole Arrow text columns as 64-bit fingerprints, and runs of them.

Everything here works on a column of texts at once with numpy, inside a Spark task. A word
is a maximal run of bytes of its alphabet; since only ASCII bytes ever separate words,
cutting the UTF-8 bytes cuts exactly where cutting the characters would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked through in slices of about this many bytes, which keeps the numpy
# arrays of a slice (some tens of bytes per text byte) small. One longer text is one slice.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the value each byte adds to a fingerprint."""

    inside: np.ndarray
    value: np.ndarray


def _alphabet(separators: set[int], fold_case: bool) -> Alphabet:
    inside = np.array([b not in separators for b in range(256)])
    value = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        value[65:91] = value[97:123]
    return Alphabet(inside, value)


# Words between ASCII white space, unchanged.
SPACED = _alphabet({0x20, *range(0x09, 0x0E)}, fold_case=False)
# Letters and digits, A-Z read as a-z; every non-ASCII character counts as a letter.
FOLDED = _alphabet(
    {*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)}, fold_case=True
)


@dataclass(frozen=True)
class Words:
    """The words of several texts in a row.

    ``hashes`` has a fingerprint per word, ``starts`` and ``ends`` its byte range in
    ``data``; the words of text ``i`` are those from ``first[i]`` up to ``first[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that near values get unrelated fingerprints."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    table = np.full(max(n, 1), _BASE, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


_POWERS = _powers(4096)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins; a null text is empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch holding about ``size`` bytes of text each."""
    if not batch.num_rows:
        return
    ends = text_bytes(batch.column(batch.schema.get_field_index(text)))[1]
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, alphabet: Alphabet = SPACED) -> Words:
    """Cut every text of a column into words."""
    data, bounds = text_bytes(texts)
    inside = alphabet.inside[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[bounds] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, first, data)
    lengths = ends - starts
    at = np.cumsum(lengths) - lengths
    letters = data[inside]
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    hashes = mixed(np.add.reduceat(alphabet.value[letters] * powers[place], at))
    return Words(hashes, starts, ends, first, data)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of every ``length`` consecutive words, by the place of the first."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(length):
        total = total * np.uint64(_BASE) + hashes[j : j + n]
    return mixed(total)


def run_starts(words: Words, length: int) -> np.ndarray:
    """The places at which ``length`` consecutive words of one text begin."""
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.hashes))
    return np.flatnonzero(left >= length)


@dataclass(frozen=True)
class Stretches:
    """Consecutive windows of a text that share their least gram hash.

    ``anchor`` is that hash and ``content`` a fingerprint of the whole stretch; its windows
    are those from ``first[i]`` up to ``first[i + 1]`` in ``windows`` (hashes) and
    ``starts`` (the place of each window's first word).
    """

    anchor: np.ndarray
    content: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    starts: np.ndarray


def stretches(words: Words, window: int, gram: int) -> Stretches:
    """Winnow the texts: group their windows of ``window`` words by the least hash of a gram.

    Two texts that share a window find the same least gram in it, so a join on ``anchor``
    meets every shared window although it moves one row for several windows.
    """
    starts = run_starts(words, window)
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return Stretches(none, none, np.zeros(1, np.int64), none, starts)
    grams = run_hashes(words.hashes, gram)
    least = grams[starts]
    for j in range(1, window - gram + 1):
        np.minimum(least, grams[starts + j], out=least)
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.append(np.flatnonzero(new), len(starts))
    windows = run_hashes(words.hashes, window)[starts]
    place = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))
    content = np.add.reduceat(mixed(windows + place.astype(np.uint64) * np.uint64(_BASE)), first[:-1])
    return Stretches(least[first[:-1]], content, first, windows, starts)


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in any run of ``length`` places beginning at ``starts``."""
    steps = np.zeros(total + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, total), -1)
    return np.cumsum(steps[:-1]) > 0


def signed(hashes: np.ndarray) -> pa.Array:
    """Fingerprints as the signed 64-bit integers of a Spark column."""
    return pa.array(np.ascontiguousarray(hashes).view(np.int64))

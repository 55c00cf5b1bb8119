"""Line-first cleaning: judge every line, drop the bad ones, then judge what is left.

A page is rarely bad as a whole. Menus, banners and notices sit on lines of their own, so
each line is tested by itself and removed when it fails; a document that loses too much of
its text this way, or fails the plain limits on length and repetition, is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratus.llm.corpus import documents
from stratus.llm.words import Words, covered, run_hashes, run_starts, slices, split_words

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

# Limits on whole documents.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# A document is rejected when its bad lines hold more than this share of its words.
MOST_LOST = 0.5

# A line fails when symbols and doubled marks come more often than once in so many words.
WORDS_PER_SYMBOL = 4
# A line is navigation when it lists at least three entries of at most so many words each.
ENTRY_WORDS = 4

_MARKS = re.compile(r"[#*$%&<>{}\\^~=]+|[!?]{2,}|[.,;:]{4,}")
_BETWEEN_ENTRIES = re.compile(r"\s[|›»·•>]\s")
# Phrases of notices that sites repeat on every page, in lower case. Ordinary sentences have
# some of them too, which mark a notice only where they open the line.
_NOTICES = re.compile(
    r"all rights reserved|©|copyright \(c\)|terms of (?:use|service)|privacy policy|cookie policy|use cookies"
    r"|accept (?:all )?cookies|enable javascript|sign up for our newsletter|skip to (?:main )?content"
    r"|^\W*(?:licensed under|click here|read more|subscribe to our|follow us on|share (?:this|on))"
)
# A line is boilerplate when it has a notice for every so many words; a long text that mentions one is not.
WORDS_PER_NOTICE = 15


def line_fault(line: str, n_words: int) -> str | None:
    """Why a line with words is removed: ``punctuation``, ``navigation`` or ``boilerplate``."""
    if n_words >= 3 and len(_BETWEEN_ENTRIES.findall(line)) * ENTRY_WORDS >= max(n_words // 2, 2 * ENTRY_WORDS):
        return "navigation"
    if len(_MARKS.findall(line)) * WORDS_PER_SYMBOL > max(n_words, WORDS_PER_SYMBOL):
        return "punctuation"
    if len(_NOTICES.findall(line.lower())) * WORDS_PER_NOTICE >= n_words:
        return "boilerplate"
    return None


def clean_lines(text: str) -> tuple[str, int, int]:
    """The good lines of a text, how many words the others had, and how many lines repeat an earlier one."""
    good, lost, repeats, seen = [], 0, 0, set()
    for line in text.split("\n"):
        n_words = len(line.encode().split())
        if not n_words:
            good.append(line)
        elif line in seen:
            repeats += 1
            lost += n_words
        else:
            seen.add(line)
            if line_fault(line, n_words):
                lost += n_words
            else:
                good.append(line)
    return "\n".join(good), lost, repeats


def repeated_words(words: Words, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each text that lie in a run of ``window`` words found twice or more in that text."""
    starts = run_starts(words, window)
    hashes, owner = run_hashes(words.hashes, window)[starts], words.text_of[starts]
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice = np.zeros(len(starts), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    inside = covered(starts[twice], window, len(words.hashes))
    return np.diff(np.concatenate([[0], np.cumsum(inside)])[words.first])


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            repeated, rows = repeated_words(words), []
            for text, n_words, n_repeated in zip(
                part.column("text").to_pylist(), words.counts.tolist(), repeated.tolist()
            ):
                text = text or ""
                cleaned, lost, repeats = clean_lines(text)
                failed = n_words < LEAST_WORDS or 100 * n_repeated > MOST_REPEATED_PERCENT * n_words
                rows.append(
                    (
                        n_words,
                        len(text) - sum(map(text.count, SPACES)),
                        sum(map(text.count, SYMBOLS)),
                        repeats,
                        n_repeated,
                        failed,
                        not failed and lost <= MOST_LOST * n_words,
                        cleaned,
                    )
                )
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, zip(*rows))],
                names=["doc_id", *COUNTS, "base_failed", "kept", "text"],
            )


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """Clean every text line by line and judge the document.

    Returns one row per row of ``docs``: ``doc_id``, the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of the whole text, ``base_failed``
    (too short or too repetitive), ``kept`` and ``text``, the lines that passed. A null text
    is empty, and so too short. Rows are judged one by one, repeated rows alike.
    """
    counts = ", ".join(f"{name} long" for name in COUNTS)
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _judge, f"doc_id {kind}, {counts}, base_failed boolean, kept boolean, text string"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document of a corpus folder."""
    return cleaned_documents(documents(spark, folder)).drop("text")

"""Counting the tokens of whole texts for a given tokenizer file.

Only counts leave the Arrow tasks. Texts are encoded in batches of about equal bytes. For
tokenizers that drop white space, texts are cut there, which changes no token, and every
distinct piece is encoded once; so the longest text costs no more memory than its pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.corpus import documents
from stratus.llm.words import slices

# Texts, or distinct pieces of texts, are handed to the tokenizer in batches of so many bytes.
BATCH_BYTES = 1_000_000
# A task forgets the pieces it has counted when it holds this many.
PIECES_HELD = 1_000_000

# Documents with more tokens than this don't fit a training sequence.
TOKEN_LIMIT = 2048


def _lengths(name: str, content: bytes) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether white space can be cut at."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)], False
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def lengths(texts: list[str]) -> list[int]:
        return [len(found) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    # White space separates and has no tokens of its own: each word then stands for itself.
    alone, together = lengths(["a", " ", "\n\t"]), lengths(["a a", "\ta \n a "])
    return lengths, alone == [1, 0, 0] and together == [2, 2]


def _batches(texts: list[bytes]) -> Iterator[list[str]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text.decode())
        size += len(text)
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _counter(name: str, content: bytes):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, separable = _lengths(name, content)
        held: dict[bytes, int] = {}
        for batch in batches:
            for part in slices(batch):
                texts = [(text or "").encode() for text in part.column("text").to_pylist()]
                if separable:
                    pieces = [text.split() for text in texts]
                    if len(held) > PIECES_HELD:
                        held.clear()
                    new = list(set().union(*pieces).difference(held))
                    counts = [n for some in _batches(new) for n in lengths(some)]
                    held.update(zip(new, counts))
                    tokens = [sum(map(held.__getitem__, own)) for own in pieces]
                else:
                    tokens = [n for some in _batches(texts) for n in lengths(some)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    return rows


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count UTF-8 bytes and tokens of every text: ``doc_id``, ``n_bytes``, ``n_tokens``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file or a ``sentencepiece`` model; it is
    read here and sent to the tasks. No begin or end tokens are added, nothing is truncated
    or padded, and special strings inside texts are handled as the file says. One row per
    row of ``docs``; a null text is empty and has no tokens.
    """
    with open(tokenizer, "rb") as file:
        content = file.read()
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _counter(os.path.basename(tokenizer), content), f"doc_id {kind}, n_bytes long, n_tokens long"
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Tokens of every document of a corpus folder, and whether they exceed a training sequence.

    The default tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(documents(spark, folder), path).withColumn("over_limit", F.col("n_tokens") > limit)

"""Reading the corpus tables, and identifying documents across joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.plans.catalog import table
from stratus.session import scratch_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a corpus folder: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return table(spark, folder, "documents")


def text_id(text: Column | str = "text") -> Column:
    """A 64-bit fingerprint of a text, which tells rows of the same ``doc_id`` apart."""
    return F.xxhash64(text)


def document_key() -> Column:
    """What a document is joined by: its id together with its text's fingerprint.

    As a struct it also matches documents whose id is null.
    """
    return F.struct("doc_id", text_id().alias("text_id"))


def kept_apart(df: DataFrame) -> DataFrame:
    """Store ``df`` as a table in the session's shared checkpoint folder and go on from there.

    What follows neither repeats the work behind ``df`` nor depends on the executors that did it.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

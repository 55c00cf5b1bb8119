"""From raw documents to a training mix, in five stages.

Toxic documents go, one document stays of every group of near duplicates, documents that
hold benchmark text go, secrets are blanked out, and the sources are mixed to their weights.
Each stage reads what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.corpus import document_key, documents, kept_apart
from stratus.llm.decontamination import without_benchmark_text
from stratus.llm.mixing import mix
from stratus.llm.near_duplicates import without_near_duplicates
from stratus.llm.secret_scan import SECRETS, scanned
from stratus.llm.toxicity import fit_to_labels, scored
from stratus.plans.catalog import table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the network, fitted to the folder's labels, calls toxic."""
    toxic = scored(docs, fit_to_labels(docs, table(spark, folder, "labels"))).where("score >= 0.5")
    toxic = toxic.select(F.struct("doc_id", "text_id").alias("_toxic")).distinct()
    return docs.join(toxic, document_key() == F.col("_toxic"), "left_anti")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return without_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that share a passage with the folder's benchmark."""
    return without_benchmark_text(docs, table(spark, folder, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in every text, and count its characters anew."""
    clean = scanned(docs).drop(SECRETS)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return clean


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source to its target; a document taken twice has two rows, numbered in ``copy``."""
    return mix(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("secret scan", blank_out_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder, storing the result of each."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = kept_apart(stage(spark, docs, folder))
    return docs

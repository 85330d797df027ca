"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact, mix.

Each stage is a function of ``(spark, docs, folder)``; ``folder`` holds the tables.  A stage reads
what its predecessor kept, and its result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.llm.decontaminate import drop_leaked
from reelflow.llm.mixing import mixed_documents
from reelflow.llm.quality_rules import drop_low_quality
from reelflow.llm.secrets import redact_secrets
from reelflow.llm.simhash import keep_one_per_group
from reelflow.sources.outputs import staged


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules of their language and source."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return drop_leaked(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def secret_redaction(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts; no document goes."""
    return redact_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draws the documents of the training mix, once or repeatedly, by balanced source weights."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secret_redaction),
    ("mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Splits and bounded samples of labelled documents, shared by the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.common import text_of

FOLDS = 5


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of the ids that no classifier learns from; false for a null id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % FOLDS == 0, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """``text, label, weight`` of about ``rows_per_class`` labelled documents of each class.

    Held-out ids and null ids and labels are left out.  Which rows are taken depends on their ids
    alone.  The weight makes up for the classes' sampling rates.  Only the chosen ids are broadcast,
    as many as ``rows_per_class`` allows; the texts stay where they are.
    """
    usable = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out())
    counts = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    rate = F.when(F.col("label") == 1, min(1.0, rows_per_class / max(counts.get(1, 0), 1))).otherwise(
        min(1.0, rows_per_class / max(counts.get(0, 0), 1)))
    chosen = usable.withColumn("rate", rate).filter(
        F.pmod(F.xxhash64(F.lit(label), "doc_id"), F.lit(1_000_000)) < F.col("rate") * 1_000_000)
    return documents.select("doc_id", text_of().alias("text")).join(F.broadcast(chosen), "doc_id").select(
        "text", "label", (1 / F.col("rate")).alias("weight"))

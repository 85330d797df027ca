"""Ready-made corpus jobs ``(spark, folder) -> DataFrame`` with their standard parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import (decontaminate, extraction, importance, mixing, pii, quality_model, quality_rules, secrets, simhash,
                          tokencounts, toxicity, url_filters, whitening)

#: Site rules as host and beginning of the path, and hosts known for spam.
ALLOWED_SITES = ["org/", "com/fr/"]
BLOCKED_SITES = ["example.org/es/", "example.org/en/1", "com/de/"]
SPAM_HOSTS = ["casino-win.example.com", "cheap-pills.example.com", "free-bets.example.com"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the quality rules keep it."""
    judged = quality_rules.judge_quality(_table(spark, folder, "documents"), ["doc_id"])
    return judged.select("doc_id", *(F.col(f"quality.{c}") for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id among its near duplicates."""
    return simhash.simhash_components(_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of those spans, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"), ["doc_id"])
    base = F.filter("secrets", lambda s: s["rank"] < len(secrets.PATTERNS))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.PATTERNS), F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, word for word or with other values filled in."""
    return decontaminate.leaked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a training mix of balanced sources reads each document."""
    return mixing.mix_weights(_table(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens.

    The tokenizer comes from the folder that the environment variable TOKENIZER_DIR names.
    """
    definition = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokencounts.token_counts(_table(spark, folder, "documents"), definition)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    documents = _table(spark, folder, "documents")
    return toxicity.toxicity_scores(documents, toxicity.fit_on(documents, _table(spark, folder, "labels")))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels that are not held out."""
    documents = _table(spark, folder, "documents")
    return quality_model.quality_scores(documents, quality_model.fit_on(documents, _table(spark, folder, "labels")))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the site rules and the list of spam hosts allow or block each page."""
    return url_filters.judge_urls(_table(spark, folder, "pages"), ALLOWED_SITES, BLOCKED_SITES, SPAM_HOSTS)


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates for personal data, and how many were put in.

    The key comes from the environment variable PSEUDONYM_KEY.  Without one, each run draws its own,
    so nobody can work out later whom a surrogate stands for.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return pii.replace_entities(documents, os.environ.get("PSEUDONYM_KEY") or os.urandom(16).hex())


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draws 5% of the documents, most like the benchmark's texts, by importance weights."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of every embedding on the 32 leading components."""
    return whitening.whitened_components(_table(spark, folder, "embeddings"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extraction.main_texts(_table(spark, folder, "pages"))

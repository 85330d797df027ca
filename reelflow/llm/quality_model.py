"""Quality scores by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from reelflow.llm.common import text_of
from reelflow.llm.labelled import held_out, training_sample

SYMBOLS = b"#*$%&|<>"
STATISTICS = ("words", "chars_per_word", "distinct_words", "repeated_lines", "symbols", "capitals", "marks", "digits")

_UPPER, _DIGITS, _MARKS = bytes(range(65, 91)), b"0123456789", b"!?"


def statistics(text: str) -> list[float]:
    """Transformed statistics of a text: logarithms of counts, square roots of shares."""
    words = text.split()
    n = max(len(words), 1)
    lines = [line for line in text.split("\n") if line.strip()]
    raw = text.encode()

    def share(of: bytes, whole: int) -> float:
        return ((len(raw) - len(raw.translate(None, of))) / max(whole, 1)) ** 0.5

    return [np.log1p(len(words)), np.log1p((len(text) - text.count(" ")) / n), (len(set(words)) / n) ** 0.5,
            (1 - len(set(lines)) / max(len(lines), 1)) ** 0.5, share(SYMBOLS, n), share(_UPPER, len(raw)),
            share(_MARKS, n), share(_DIGITS, len(raw))]


@dataclass(frozen=True)
class Gaussian:
    """A class's mean, the inverse of its covariance's Cholesky factor, and its log weight."""

    mean: np.ndarray
    whitener: np.ndarray
    offset: float

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.offset - 0.5 * (((rows - self.mean) @ self.whitener.T) ** 2).sum(1)


@dataclass(frozen=True)
class QualityModel:
    """Classes 0 and 1; the score is the probability of 1."""

    bad: Gaussian
    good: Gaussian

    def score(self, rows: np.ndarray) -> np.ndarray:
        difference = self.good.log_density(rows) - self.bad.log_density(rows)
        return 1 / (1 + np.exp(-np.clip(difference, -50, 50)))


def fit(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, shrinkage: float = 0.05) -> QualityModel:
    """Each class covariance is shrunk towards the pooled one, and that towards its diagonal.

    ``weights`` count how many documents a row stands for; they set the class shares.  A class
    without rows takes the pooled mean and half a row's weight.
    """
    n, size = len(rows), len(STATISTICS)
    pooled_mean = rows.mean(0) if n else np.zeros(size)
    inner = [rows[labels == k] - rows[labels == k].mean(0) for k in (0, 1) if (labels == k).any()]
    pooled = sum(part.T @ part for part in inner) / n if n else np.eye(size)
    pooled = (1 - shrinkage) * pooled + shrinkage * np.diag(np.diag(pooled)) + 1e-4 * np.eye(size)

    def of_class(k: int) -> Gaussian:
        own = rows[labels == k]
        mean = own.mean(0) if len(own) else pooled_mean
        covariance = (own - mean).T @ (own - mean) / max(len(own), 1)
        trust = (1 - shrinkage) * len(own) / (len(own) + size)
        factor = np.linalg.cholesky(trust * covariance + (1 - trust) * pooled)
        total = max(weights[labels == k].sum(), 0.5)
        return Gaussian(mean, np.linalg.inv(factor), float(np.log(total) - np.log(np.diag(factor)).sum()))

    return QualityModel(of_class(0), of_class(1))


def fit_on(documents: DataFrame, labels: DataFrame, rows_per_class: int = 10_000) -> QualityModel:
    """A model from at most about ``rows_per_class`` documents of either label.

    Executors compute the statistics; only those reach the driver.
    """
    @F.pandas_udf(ArrayType(DoubleType()))
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    sample = training_sample(documents, labels, "quality", rows_per_class).select(
        measured("text").alias("row"), "label", "weight").toPandas()
    rows = np.array(sample["row"].tolist(), float).reshape(-1, len(STATISTICS))
    return fit(rows, sample["label"].to_numpy(int), sample["weight"].to_numpy(float))


def quality_scores(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, over its whole text.

    A null text scores as an empty one, by the statistics of no words.  Repeated rows score alike.
    """
    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([statistics(text) for text in texts], float).reshape(-1, len(STATISTICS))
            yield pd.Series(model.score(rows), dtype="float64")

    return documents.select("doc_id", held_out().alias("held_out"), score(text_of()).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))

"""Toxicity scores from subword embeddings, so that misspelt insults still count.

A word is the mean of its character n-grams' vectors, a passage of a few words the mean of their
vectors, and a linear softmax on top gives the two classes.  Vectors and softmax are trained
together.  A word never seen in training shares most n-grams with the one it garbles.  A text is as
toxic as its worst passage, so an insult counts the same in a short text and in a long one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reelflow.llm.common import let, text_of
from reelflow.llm.labelled import held_out, training_sample

BUCKETS = 1 << 16
SHORTEST, LONGEST = 3, 5

#: Words of a passage, and how many words' gains a task remembers.
PASSAGE = 16
MOST_KNOWN = 500_000
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„‘’…¿¡"


def subwords(word: str) -> list[int]:
    """Buckets of a word's n-grams of UTF-8 bytes, its ends marked, and of the whole word."""
    marked = f"<{word}>".encode()
    grams = [marked[i:i + n] for n in range(SHORTEST, LONGEST + 1) for i in range(len(marked) - n + 1)]
    return [zlib.crc32(gram) % BUCKETS for gram in [*grams, marked]]


def tokens(text: str) -> list[str]:
    return text.lower().split()


def worst_passage(gains: np.ndarray) -> tuple[int, float]:
    """Where the passage with the largest sum of word gains begins, and its mean gain."""
    if not len(gains):
        return 0, 0.0
    sums = np.add.reduceat(gains, np.arange(0, len(gains), PASSAGE))
    return int(sums.argmax()) * PASSAGE, float(sums.max()) / PASSAGE


@dataclass(frozen=True)
class ToxicityModel:
    """What each bucket adds to the log-odds of the toxic class, and the log-odds of no words."""

    gains: np.ndarray
    bias: float

    def score(self, batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """The probability that each text is toxic; gains of words are remembered between batches."""
        gains, known = self.gains.tolist(), {}

        def gain(token: str) -> float:
            if len(known) >= MOST_KNOWN:
                known.clear()
            found = subwords(token.strip(PUNCTUATION))
            value = known[token] = sum([gains[bucket] for bucket in found]) / len(found)
            return value

        for texts in batches:
            odds = [self.bias + worst_passage(np.array([known[t] if t in known else gain(t) for t in tokens(text)]))[1]
                    for text in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -50, 50))), dtype="float64")


def fit(texts: list[str], labels: np.ndarray, weights: np.ndarray, dimensions: int = 8, epochs: int = 16,
        rate: float = 0.7, damping: float = 1e-4, seed: int = 5) -> ToxicityModel:
    """Trains vectors and softmax by AdaGrad on one passage a text and epoch.

    The first epochs take passages at random, the later ones each text's worst passage so far: the
    insult of a toxic text, and what a clean one is most easily mistaken for.  Without texts, the
    model has no opinion.
    """
    random = np.random.default_rng(seed)
    numbers: dict[str, int] = {}
    coded = [np.array([numbers.setdefault(t, len(numbers)) for t in tokens(text)], np.int64) for text in texts]
    buckets = [np.array(subwords(token.strip(PUNCTUATION)), np.int32) for token in numbers]
    flat = np.concatenate(buckets) if buckets else np.zeros(0, np.int32)
    sizes = np.array([len(b) for b in buckets], np.int64)
    vectors = random.normal(0, 0.1, (BUCKETS, dimensions))
    softmax, bias = random.normal(0, 0.5, (2, dimensions)), np.zeros(2)
    seen, softmax_seen, bias_seen = np.full(BUCKETS, damping), np.full((2, dimensions), 1e-4), np.full(2, 1e-4)
    scale = weights / weights.mean() if len(weights) else weights
    for epoch in range(epochs):
        gains = vectors @ (softmax[1] - softmax[0])
        of_words = np.add.reduceat(gains[flat], np.cumsum(sizes) - sizes) / sizes if len(flat) else gains[:0]
        for i in random.permutation(len(coded)):
            words = coded[i]
            start = (random.integers(0, len(words) // PASSAGE + 1) * PASSAGE if epoch < epochs // 4
                     else worst_passage(of_words[words])[0])
            chosen = words[start:start + PASSAGE]
            if not len(chosen):
                continue
            places = np.concatenate([buckets[w] for w in chosen])
            parts = np.repeat(1 / (sizes[chosen] * PASSAGE), sizes[chosen])
            mean = parts @ vectors[places]
            logits = softmax @ mean + bias
            shares = np.exp(logits - logits.max())
            error = shares / shares.sum()
            error[labels[i]] -= 1
            error *= scale[i]
            step = np.outer(parts, error @ softmax)
            np.add.at(seen, places, (step ** 2).mean(1))
            np.subtract.at(vectors, places, rate * step / np.sqrt(seen[places])[:, None])
            change = np.outer(error, mean)
            softmax_seen += change ** 2
            softmax -= 0.1 * rate * change / np.sqrt(softmax_seen)
            bias_seen += error ** 2
            bias -= 0.1 * rate * error / np.sqrt(bias_seen)
    return ToxicityModel(vectors @ (softmax[1] - softmax[0]), float(bias[1] - bias[0]))


def spread_passages(text: Column, most: int = 2000) -> Column:
    """The text; one of over ``most`` passages is cut down to that many, evenly spread over it."""
    return let(F.split(text, r"\s+"), lambda words: let(F.ceil(F.size(words) / PASSAGE).cast("int"), lambda n: F.when(
        n <= most, text).otherwise(F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda i: F.slice(
            words, (F.floor(i.cast("long") * n / most) * PASSAGE + 1).cast("int"), F.lit(PASSAGE)))), " "))))


def fit_on(documents: DataFrame, labels: DataFrame, rows_per_class: int = 2000) -> ToxicityModel:
    """A model from at most about ``rows_per_class`` documents of either label.

    They are fitted on the driver, so a very long text takes part by passages spread over it.
    """
    sample = training_sample(documents, labels, "toxic", rows_per_class).withColumn(
        "text", spread_passages(F.col("text"))).toPandas()
    return fit(sample["text"].tolist(), sample["label"].to_numpy(int), sample["weight"].to_numpy(float))


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, over its whole text.

    A null or empty text gets the score of a text without words.  Repeated rows score alike.
    """
    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return model.score(batches)

    return documents.select("doc_id", held_out().alias("held_out"), score(text_of()).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))

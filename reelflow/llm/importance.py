"""Draws the documents most like a target collection, by importance resampling of hashed word runs.

Features are all runs of one to three words.  A feature's bucket is the CRC-32 of its bytes, and a
document weighs as much as its buckets are commoner in the target than in the corpus.  No run is ever
put together as a string: an Aho-Corasick automaton over the distinct words of a block of texts emits
each word's checksum and length, and the checksum of a run follows from those of its words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.common import text_of
from reelflow.operators.ordering import global_rank
from reelflow.sources.outputs import staged

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20

#: Bytes of text that share one automaton.
BLOCK_BYTES = 4_000_000

#: A to Z in lower case; ASCII characters that belong to no word as spaces.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def _advances() -> np.ndarray:
    """``[p, d, k, b]``: what byte ``k`` = ``b`` of a checksum becomes after ``d * 32**p`` zero bytes."""
    one = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32)
    table = one ^ one[0]

    def apply(step: np.ndarray, values: np.ndarray) -> np.ndarray:
        return step[0][values & 255] ^ step[1][values >> 8 & 255] ^ step[2][values >> 16 & 255] ^ step[3][values >> 24]

    places = np.arange(256, dtype=np.uint32)
    none = np.stack([places << np.uint32(8 * k) for k in range(4)])
    step = np.stack([table, *(places << np.uint32(8 * k) for k in range(3))])  # one zero byte
    powers = []
    for _ in range(6):
        digits = [none]
        for _ in range(32):
            digits.append(apply(step, digits[-1]))
        powers.append(np.stack(digits[:32]))
        step = digits[32]
    return np.stack(powers)


ADVANCES = _advances()


def advance(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The part that checksums ``sums`` play in those of strings continued by ``lengths`` bytes."""
    for power in ADVANCES:
        digit = lengths & 31
        sums = (power[digit, 0, sums & 255] ^ power[digit, 1, sums >> 8 & 255]
                ^ power[digit, 2, sums >> 16 & 255] ^ power[digit, 3, sums >> 24])
        lengths = lengths >> 5
        if not lengths.any():
            return sums
    raise ValueError("a word of over 1 GB")


def _scanned(block: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Checksums and lengths of each text's words, from an automaton over the block's distinct words."""
    automaton = ahocorasick.Automaton()
    for word in set(b" ".join(block).split()):
        automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    if len(automaton):
        automaton.make_automaton()
    for text in block:
        # one character a byte; each word is bounded by a space on either side
        found = automaton.iter(f" {text.decode('latin-1')} ") if len(automaton) else ()
        payloads = np.fromiter((payload for _, payload in found), np.int64)
        yield (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32


def runs(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Buckets of all runs of one to three words, given the words of a text."""
    continued = advance(np.full(len(sums), zlib.crc32(b" "), np.uint32), lengths) ^ sums
    found, run = [sums], sums
    for n in range(1, LONGEST_RUN):
        run = advance(run[:-1], lengths[n:] + 1) ^ continued[n:]
        found.append(run)
    return np.concatenate(found) % BUCKETS


def features(texts: pd.Series) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the buckets of every text, in order."""
    block, size = [], 0
    for text in texts:
        block.append(text.encode().translate(_WORD_BYTES))
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield from ((len(s), runs(s, n)) for s, n in _scanned(block))
            block, size = [], 0
    yield from ((len(s), runs(s, n)) for s, n in _scanned(block))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets in features(batch["text"]):
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})[total > 0]

    found = texts.select(text_of().alias("text")).mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.collect():  # one row a bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log of how much commoner each bucket is in the target, smoothed by one."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigher(gains: np.ndarray) -> Callable:
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([(n, len(b), int(gains[b].sum())) for n, b in features(texts)],
                               columns=["n_words", "n_features", "weight"], dtype="int64")
    return weigh


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null if not drawn.

    ``target`` has a column ``text``.  The score adds Gumbel noise from a hash of the id to the weight,
    so the highest scores are a draw without replacement.  ``percent`` of the documents with at least
    20 words are drawn, ties to the smaller id.  Null and empty texts have no features and weigh 0;
    rows with a null id draw alike and go last among ties; repeated rows take part one by one.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                                 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    weighed = staged(documents.select("doc_id", _weigher(gains)(text_of()).alias("w")).select(
        "doc_id", "w.*", (F.col("w.weight") + F.floor(-1000 * F.log(-F.log(chance)))).alias("score")), "importance")
    long_enough = weighed.filter(F.col("n_words") >= LEAST_WORDS)
    wanted = long_enough.count() * percent // 100
    # scores are whole numbers: only those that can be drawn are put in order
    least = long_enough.approxQuantile("score", [max(0.0, 1 - percent / 100 - 0.01)], 0.005) if wanted else []
    columns = ("doc_id", "n_features", "weight", "score")
    if not least:
        return weighed.select(*columns, F.lit(None).cast("long").alias("rank"))
    likely = F.coalesce((F.col("n_words") >= LEAST_WORDS) & (F.col("score") >= least[0]), F.lit(False))
    ranked = global_rank(weighed.filter(likely).select(*columns), [F.desc("score"), F.asc_nulls_last("doc_id")])
    drawn = F.when(F.col("rank") <= wanted, F.col("rank")).cast("long").alias("rank")
    return ranked.select(*columns, drawn).union(weighed.filter(~likely).select(*columns, F.lit(None).cast("long")))

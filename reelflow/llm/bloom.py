"""Bloom filters whose bits Spark joins and whose size is bounded, however many keys they hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 16 MB.  A fuller filter lets more keys through; it never loses one.
MOST_BITS = 1 << 27
SHIFTS = (3, 35)


def build(hashes: DataFrame, bits_per_key: int) -> np.ndarray:
    """A filter of the 64-bit column ``hash``; two bits stand for each key."""
    bits = min(MOST_BITS, 1 << max(10, (bits_per_key * hashes.count()).bit_length()))
    places = [F.shiftrightunsigned("hash", shift).bitwiseAND(F.lit(bits - 1)) for shift in SHIFTS]
    joined = hashes.select(F.explode(F.array(*places)).alias("place")).groupBy(
        F.shiftright("place", 3).alias("byte")).agg(
        F.bit_or(F.pow(F.lit(2), F.col("place").bitwiseAND(F.lit(7))).cast("int")).alias("bits")).toPandas()
    member = np.zeros(bits // 8, np.uint8)
    member[joined["byte"].to_numpy(np.int64)] = joined["bits"].to_numpy(np.uint8)
    return member


def maybe(member: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where a hash (unsigned) is certainly not in the filter."""
    found = np.ones(len(hashes), bool)
    for shift in SHIFTS:
        place = (hashes >> np.uint64(shift)) & np.uint64(8 * len(member) - 1)
        found &= member[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
    return found

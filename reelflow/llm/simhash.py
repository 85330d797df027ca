"""Near-duplicate groups by SimHash fingerprints and the generalised pigeonhole principle.

Split the 64 bits into m partitions and give partition i a threshold t_i, with the thresholds
summing to D - m + 1.  Two fingerprints within D bits then differ in at most t_i bits on some
partition i, so it is enough to compare fingerprints that nearly agree there (t_i = -1 leaves a
partition out).  Bits that tend to agree go into one partition, which keeps the others selective,
and a dynamic program picks the thresholds with the least estimated work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelflow.llm.common import free_name, text_of
from reelflow.operators.components import connected_components
from reelflow.sources.outputs import staged

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

#: Buckets of more fingerprints are linked through shared one-bit neighbours, not pair by pair.
CROWDED = 64


def fingerprint_of(text: bytes, size: int = SHINGLE_WORDS, block: int = 1 << 16) -> int:
    """SimHash of a UTF-8 text: a bit is 1 if over half of the shingle hashes have it set."""
    words = text.lower().split()  # of bytes: folds A-Z only, splits at ASCII white space only
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(size, len(words)) - 1:].tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(stops), block):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                           for a, b in zip(starts[at:], stops[at:at + block])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(stops), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """SimHash fingerprints, as signed 64-bit integers, of a column of UTF-8 bytes."""
    return pd.Series([fingerprint_of(text) for text in texts], dtype="int64")


@dataclass(frozen=True)
class Partition:
    """Bits that are compared together, and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int

    def flips(self) -> list[int]:
        """Masks that change up to ``threshold`` of the bits; the first changes none."""
        return [_signed(chosen) for n in range(self.threshold + 1) for chosen in combinations(self.bits, n)]

    @property
    def mask(self) -> int:
        return _signed(self.bits)


def _signed(bits: tuple[int, ...]) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of fingerprints, each bit's mean as -1 or 1, and each two bits' mean product."""
    side = BITS + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((side, side))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            signs = np.hstack([np.ones((len(bits), 1)), bits * 2.0 - 1])
            products += signs.T @ signs
        yield pa.RecordBatch.from_pydict({"cell": np.arange(side * side, dtype=np.int32), "sum": products.ravel()})

    sums = fingerprints.select("fp").mapInArrow(partial, "cell int, sum double").groupBy("cell").agg(
        F.sum("sum").alias("sum")).orderBy("cell").toPandas()["sum"].to_numpy()
    products = sums.reshape(side, side) if len(sums) else np.zeros((side, side))
    means = products / max(products[0, 0], 1)
    return int(products[0, 0]), means[0, 1:], means[1:, 1:]


def group_bits(correlation: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Groups of about equal size; each grows by the bit most correlated with those it has."""
    left, groups = set(range(BITS)), []
    for part in range(parts):
        group = [max(sorted(left), key=lambda b: correlation[b, sorted(left)].sum())]
        left.remove(group[0])
        while len(group) < (BITS + part) // parts and left:
            group.append(max(sorted(left), key=lambda b: correlation[b, group].sum()))
            left.remove(group[-1])
        groups.append(tuple(sorted(group)))
    groups[-1] = tuple(sorted({*groups[-1], *left}))
    return groups


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds summing to ``distance - parts + 1`` with the least total cost.

    ``costs[i][t + 1]`` is the cost of threshold t on partition i, from -1 up.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for threshold in range(-1, distance + 1):
                option = (cost + row[threshold + 1], [*chosen, threshold])
                step[total + threshold] = min(step.get(total + threshold, option), option)
        best = step
    return best[distance - len(costs) + 1]


def plan_partitions(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> list[Partition]:
    """Partitions and thresholds for a self-join of distinct fingerprints (column ``fp``).

    The candidates of a partition are estimated from all fingerprints: the share of pairs that
    agree on each bit, taken as independent within the partition.  A probe row costs as much as a
    candidate pair.  More data makes candidates dearer, so fewer and wider partitions win.
    """
    n, means, products = _bit_statistics(fingerprints)
    agree = (1 + means ** 2) / 2
    correlation = np.abs(products - np.outer(means, means))
    options = []
    for parts in range(1, distance + 2):
        groups, costs = group_bits(correlation, parts), []
        for group in groups:
            odds = [(1 - agree[b]) / max(agree[b], 1e-9) for b in group]
            same = float(np.prod([agree[b] for b in group])) * n * n / 2
            ways = [1.0] + [0.0] * distance  # elementary symmetric sums: exactly k bits differ
            for odd in odds:
                for k in range(distance, 0, -1):
                    ways[k] += odd * ways[k - 1]
            costs.append([0.0] + [same * sum(ways[:t + 1]) + n * (1 + sum(comb(len(group), k) for k in range(t + 1)))
                                  for t in range(distance + 1)])
        cost, thresholds = allocate(costs, distance)
        options.append((cost, [Partition(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(options, key=lambda option: option[0])[1]


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Edges (``u``, ``v``) that connect all distinct fingerprints within ``distance`` bits.

    Every pair within the distance is connected, directly or through edges between such pairs.
    Buckets of up to ``crowded`` probes are compared pair by pair.  In a larger one, each
    fingerprint names all values within half the distance: those that share such a value are
    within the distance of each other, so one edge each to the smallest of them says it all.
    """
    probes = [F.struct(F.lit(i).alias("part"), F.lit(flip).alias("flip"), F.lit(part.mask).alias("mask"))
              for i, part in enumerate(plan_partitions(fingerprints, distance)) for flip in part.flips()]
    keyed = fingerprints.select("fp", F.explode(F.array(*probes)).alias("p")).select(
        "fp", F.col("p.part").alias("part"), (F.col("p.flip") == 0).alias("plain"),
        F.col("fp").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip")).alias("value"))
    sizes = keyed.groupBy("part", "value").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    sized = staged(keyed.join(sizes, ["part", "value"]), "simhash-buckets")

    few = sized.filter(F.col("size") <= crowded)
    left = few.filter("plain").select("part", "value", F.col("fp").alias("u"))
    right = few.select("part", "value", F.col("fp").alias("v"), F.col("plain").alias("v_plain"))
    pairs = left.join(right, ["part", "value"]).filter(
        (F.col("u") < F.col("v")) | ((F.col("u") > F.col("v")) & ~F.col("v_plain"))).filter(
        F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= distance).select("u", "v")

    many = sized.filter(F.col("size") > crowded).select("fp").distinct()
    flips = Partition(tuple(range(BITS)), distance // 2).flips()
    around = many.select("fp", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
    centres = around.groupBy("value").agg(F.min("fp").alias("low"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    stars = around.join(centres, "value").filter("fp <> low").select(F.col("fp").alias("u"), F.col("low").alias("v"))
    return pairs.union(stars)


def near_duplicate_groups(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``fp, group`` for every distinct value of ``fp``: equal groups reach each other in steps of
    at most ``distance`` bits (an even number).  Copies are merged before anything is compared."""
    distinct = staged(fingerprints.select("fp").dropna().distinct(), "simhash-distinct")
    linked = connected_components(near_links(distinct, distance))
    return distinct.join(linked, F.col("fp") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "fp").alias("group"))


def simhash_components(documents: DataFrame) -> DataFrame:
    """``doc_id, fp, component_id``: each row's fingerprint and the smallest doc_id it reaches.

    Null and empty texts have fingerprint zero and are linked like any other.  Repeated ids are
    rows of their own.  A null id stays null and is never the smallest, unless its group has no
    other; then ``component_id`` is null.
    """
    marked = staged(documents.select("doc_id", fingerprint(text_of().cast("binary")).alias("fp")), "simhash")
    lowest = marked.groupBy("fp").agg(F.min("doc_id").alias("low"))
    groups = staged(near_duplicate_groups(marked).join(lowest, "fp"), "simhash-groups")
    ids = groups.groupBy("group").agg(F.min("low").alias("component_id"))
    named = groups.join(ids, "group").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with its columns unchanged.

    The one with the smallest ``doc_id`` stays; among repeated ids, any one row does.
    """
    fp, row = free_name(documents, "fp"), free_name(documents, "row")
    rows = staged(documents.select("*", fingerprint(text_of().cast("binary")).alias(fp),
                                   F.monotonically_increasing_id().alias(row)), "simhash-rows")
    narrow = rows.select(F.col(fp).alias("fp"), F.col(row).alias("row"), "doc_id")
    first = narrow.groupBy("fp").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    kept = near_duplicate_groups(narrow).join(first, "fp").groupBy("group").agg(
        F.min("first")["row"].alias("kept_row"))
    return rows.join(kept, F.col(row) == F.col("kept_row"), "left_semi").drop(fp, row)

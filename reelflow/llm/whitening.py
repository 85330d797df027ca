"""Whitens embeddings: uncorrelated components of equal variance, by the leading eigenvectors.

Spark sums the centred products of all vectors; the matrix of one row and column a dimension is then
taken apart on the driver, whose work does not grow with the number of vectors.  The matrix is made
tridiagonal by reflections, its largest eigenvalues are bracketed by counting sign changes, and each
component comes from inverse iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.sources.outputs import staged

COMPONENTS = 32
EPSILON = float(np.finfo(float).eps)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis ``q`` of a symmetric matrix ``q @ t @ q.T``, by Householder reflections."""
    a, q = matrix.astype(float).copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def counts_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each point, by its Sturm sequence."""
    tiny = EPSILON * max(float(np.abs(diagonal).max()), float(np.abs(off).max(initial=0)), 1e-300)
    squares = np.concatenate([[0.0], off ** 2])
    count, pivot = np.zeros(len(points), int), np.ones(len(points))
    for d, square in zip(diagonal, squares):
        pivot = d - points - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, all bisected at once."""
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low = np.full(k, (diagonal - reach).min())
    high = np.full(k, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(k)  # as many eigenvalues lie at or below the sought one
    for _ in range(110):
        middle = (low + high) / 2
        above = counts_below(diagonal, off, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return (low + high) / 2


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors as columns, by inverse iteration.

    Vectors of a cluster of close eigenvalues are made orthogonal to each other in every step.
    """
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    scale = max(float(np.abs(matrix).sum(1).max()), 1e-300)
    random = np.random.default_rng(3)
    found = np.zeros((len(diagonal), len(values)))
    cluster = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * scale:
            cluster = i
        shifted = matrix - (value + (i - cluster + 1) * 4 * EPSILON * scale) * np.eye(len(matrix))
        v = random.normal(size=len(matrix))
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            v /= np.linalg.norm(v)
            for _ in range(2):
                v -= found[:, cluster:i] @ (found[:, cluster:i].T @ v)
            v /= np.linalg.norm(v)
        found[:, i] = v
    return found


def leading_components(covariance: np.ndarray, k: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    At most ``k``; directions without variance are left out.
    """
    k = min(k, len(covariance))
    if not k or not covariance.any():
        return np.zeros(0), np.zeros((len(covariance), 0))
    diagonal, off, basis = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, k)
    values = values[values > 16 * len(covariance) * EPSILON * values[0]]
    return values, basis @ eigenvectors(diagonal, off, values)


def covariance_of(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance, divisor ``n``, of the array column ``x``, centred before it is multiplied.

    Each task sends one row a dimension with its sums of products; Spark adds them up by row.
    """
    size = len(mean)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            for start in range(0, len(batch), 4096):
                centred = np.stack(batch["x"].iloc[start:start + 4096]).astype(float) - mean
                total += centred.T @ centred
        if total.any():
            yield pd.DataFrame({"i": np.arange(size), "products": list(total)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": rows["i"].iloc[:1], "products": [np.sum(np.stack(rows["products"]), axis=0)]})

    schema = "i int, products array<double>"
    rows = vectors.select("x").mapInPandas(products, schema).groupBy("i").applyInPandas(add, schema).collect()
    covariance = np.zeros((size, size))
    for row in rows:  # one a dimension
        covariance[row["i"]] = row["products"]
    return (covariance + covariance.T) / (2 * max(n, 1))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the scaled whole numbers ``x`` of every vector without null or non-finite entries."""
    entries = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return embeddings.filter(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0)).select("vec_id", F.transform(
        entries, lambda c: F.floor(c * 64).cast("long") + 1_000_000).alias("x"))


def whitened_components(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and leading component, with the whitened coordinate and its quality.

    ``vec_id, component, n, deviation, whitened, explained, identity_error``.  Vectors that are null,
    empty, or hold null or non-finite entries are left out; repeated rows count one by one.  All
    vectors must be of one length.  A direction in which no vectors differ is no component, so equal
    vectors give no rows.
    """
    vectors = staged(usable_vectors(embeddings), "vectors")
    sums = {row["i"]: (row["n"], row["s"]) for row in vectors.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(
        F.count(F.lit(1)).alias("n"), F.sum("c").alias("s")).collect()}
    if len({n for n, _ in sums.values()}) > 1:
        raise ValueError("the vectors are not all of one length")
    n = sums[0][0] if sums else 0
    totals = np.array([sums[i][1] for i in range(len(sums))], np.int64)
    mean = totals / max(n, 1)
    covariance = covariance_of(vectors, mean, n)
    values, axes = leading_components(covariance, components)
    projection = axes / np.sqrt(values)

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(x) - mean) @ projection))

    deviation = F.aggregate(F.zip_with("x", F.lit(totals.tolist()).cast("array<long>"), lambda c, s: c * F.lit(n) - s), F.lit(0).cast("long"),
                            lambda total, d: total + d * d)
    whitened = staged(vectors.select("vec_id", deviation.alias("deviation"), project("x").alias("x")), "whitened")
    k = len(values)
    error = float(np.abs(covariance_of(whitened, np.zeros(k), n) - np.eye(k)).max(initial=0))
    shares = F.lit((values / np.trace(covariance)).tolist() if k else [0.0])
    return whitened.select("vec_id", "deviation", F.posexplode("x").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"))

"""Approximate similar-movie search for catalogues too large for the exact scan.

Item vectors are put into small cells in two steps: a few coarse clusters, and
within each as many cells as it takes to hold about 60 movies apiece.  A movie
looks for its neighbours in the eight cells nearest to it, found among those of
the coarse clusters nearest to it.  So the number of candidates per movie stays
the same however large the catalogue grows.  Candidates are scored exactly
(cosine in double) by the blocked top-N kernel; returned similarities are exact,
only some true neighbours may be missed (recall is measured against
:func:`reelflow.operators.recommend.similar_movies`).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators.factors import top_n
from reelflow.operators.recommend import nonzero_factors
from reelflow.sources.outputs import staged

CELL = 60
PROBES = 8
COARSE_PROBES = 4

#: The coarse clusters are fitted on about this many movies; all are put into cells.
FITTED_ON = 200_000


def unit_vectors(item_factors: DataFrame) -> DataFrame:
    """(movie_id, vec array<double>): non-zero factor vectors scaled to length 1."""
    vecs = nonzero_factors(item_factors).select(
        "movie_id", F.col("features").cast("array<double>").alias("vec"))
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda acc, x: acc + x * x))
    return vecs.select("movie_id", F.transform("vec", lambda x: x / norm).alias("vec"))


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each vector, the centre with the largest dot product."""
    return np.concatenate([(vectors[i:i + 4096] @ centres.T).argmax(1) for i in range(0, len(vectors), 4096)])


def cells_of(vectors: np.ndarray, size: int, rounds: int = 12, seed: int = config.SEED) -> np.ndarray:
    """Cell numbers from 0: spherical k-means for cells of about ``size``, none of over four times that."""
    k = math.ceil(len(vectors) / size)
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        found = nearest_centre(vectors, centres)
        sums = np.stack([np.bincount(found, column, k) for column in vectors.T], axis=1)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    found = nearest_centre(vectors, centres)
    order = np.argsort(found, kind="stable")
    place = np.empty(len(found), np.int64)
    place[order] = np.arange(len(found)) - np.searchsorted(found[order], found[order])
    return np.unique(np.stack([found, place // (4 * size)], axis=1), axis=0, return_inverse=True)[1].ravel()


def _split_cluster(size: int):
    def split(members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("movie_id", ignore_index=True)
        vectors = np.stack(members["vec"])
        cells = cells_of(vectors, size)
        centres = [vectors[cells == c].mean(0) for c in range(cells.max() + 1)]
        first = ~pd.Series(cells).duplicated()
        return pd.DataFrame({"movie_id": members["movie_id"], "_coarse": members["_grp"],
                             "_cell": members["_grp"] * (1 << 32) + cells,
                             "centre": [centres[c] if new else None for c, new in zip(cells, first)]})
    return split


def similar_movies_approx(item_factors: DataFrame, n: int = config.N_SIMILAR, cell: int = CELL,
                          probes: int = PROBES, seed: int = config.SEED, max_iter: int = 20) -> DataFrame:
    """(movie_id, rank, similar_id, similarity): up to n approximate neighbours per movie.

    A movie never lists itself or the same movie twice.
    """
    spark = item_factors.sparkSession
    vecs = staged(unit_vectors(item_factors), "unit-vectors")
    count = vecs.count()
    if count == 0:
        return spark.createDataFrame([], "movie_id bigint, rank int, similar_id bigint, similarity double")
    k = max(1, round(math.sqrt(count / cell)))
    km = KMeans(k=max(k, 2), seed=seed, maxIter=max_iter, featuresCol="v", predictionCol="cluster")
    sample = vecs.sample(min(1.0, FITTED_ON / count), seed) if count > FITTED_ON else vecs
    model = km.fit(sample.select(array_to_vector("vec").alias("v")))
    coarse = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                   "iid bigint, ivec array<double>").where(F.exists("ivec", lambda x: x != 0))
    queries = vecs.select(F.col("movie_id").alias("qid"), F.col("vec").alias("qvec"))
    near = staged(top_n(queries, coarse, COARSE_PROBES, cosine=True).select(
        "qid", F.col("iid").alias("_grp"), "rank"), "coarse-clusters")
    home = near.where("rank = 1").select(F.col("qid").alias("movie_id"), "_grp")
    # a coarse cluster holds about the square root of 60 times the catalogue
    cells = staged(vecs.join(home, "movie_id").groupBy("_grp").applyInPandas(
        _split_cluster(cell), "movie_id bigint, _coarse bigint, _cell bigint, centre array<double>"), "cells")
    centres = cells.where("centre is not null").select(F.col("_cell").alias("iid"), F.col("centre").alias("ivec"), F.col("_coarse").alias("_grp"))
    centres = centres.where(F.exists("ivec", lambda x: x != 0))
    probed = top_n(queries.join(near.select("qid", "_grp"), "qid"), centres, probes, cosine=True, grouped=True)
    searched = queries.join(probed.select("qid", F.col("iid").alias("_grp")), "qid")
    items = vecs.join(cells.select("movie_id", F.col("_cell").alias("_grp")), "movie_id").select(
        F.col("movie_id").alias("iid"), F.col("vec").alias("ivec"), "_grp")
    ranked = top_n(searched, items, n, cosine=True, exclude_self=True, grouped=True)
    return ranked.select(F.col("qid").alias("movie_id"), "rank", F.col("iid").alias("similar_id"),
                         F.col("score").alias("similarity"))

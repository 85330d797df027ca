"""Groups of users with similar taste, and what each group likes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators.factors import nest, top_n
from reelflow.sources.outputs import staged

STARTS = 3


@dataclass
class Segments:
    """(user_id, segment) of every user, and per segment (segment, users, features, recommendations)."""
    users: DataFrame
    profiles: DataFrame


def taste_segments(user_factors: DataFrame, item_factors: DataFrame, k: int = 20, n: int = config.N_KNOWN_USER,
                   seed: int = config.SEED, starts: int = STARTS) -> Segments:
    """At most ``k`` segments of users by their features, the closest of ``starts`` clusterings.

    Every user belongs to the segment whose centre is nearest, so equal features share a segment.
    A profile holds the mean features of its users and the ``n`` movies that suit this mean best.
    """
    vectors = staged(user_factors.select("user_id", array_to_vector(F.col("features").cast("array<double>")).alias("v")), "user-vectors")
    if vectors.isEmpty():
        placed = vectors.select("user_id", F.lit(0).alias("segment"), "v")
    else:
        models = [KMeans(k=k, seed=seed + i, maxIter=100, tol=1e-3, featuresCol="v", predictionCol="segment").fit(vectors)
                  for i in range(starts)]
        placed = min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
    placed = staged(placed.select("user_id", "segment", "v"), "segments")
    means = staged(placed.groupBy("segment").agg(F.count(F.lit(1)).alias("users"), Summarizer.mean(F.col("v")).alias("m")).select(
        "segment", "users", vector_to_array("m").alias("features")), "segment-means")
    best = top_n(means.select(F.col("segment").cast("long").alias("qid"), F.col("features").alias("qvec")),
                 item_factors.select(F.col("movie_id").alias("iid"), F.col("features").cast("array<double>").alias("ivec")), n)
    liked = nest(best.select(F.col("qid").cast("int").alias("segment"), "rank", F.col("iid").alias("movie_id"), "score"),
                 "segment", "movie_id", "double")
    return Segments(placed.select("user_id", "segment"), means.join(liked, "segment", "left"))

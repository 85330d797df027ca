"""Says why a movie is recommended: because the user liked the most similar one of their own.

Each user's recommendations become one row, which meets the user's liked movies in
an equi-join, so the work is likes times the list length, never movies times
movies.  The best reason per recommendation is the maximum of a struct: it merges
map-side, and a user with very many likes may be split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.operators.companions import liked_movies
from reelflow.operators.recommend import nonzero_factors


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def directions(item_factors: DataFrame) -> DataFrame:
    """(movie_id, v): features of length 1, in double; all-zero features have none."""
    rows = nonzero_factors(item_factors).select("movie_id", F.col("features").cast("array<double>").alias("f"))
    return rows.withColumn("size", F.sqrt(_dot(F.col("f"), F.col("f")))).select(
        "movie_id", F.transform("f", lambda x: x / F.col("size")).alias("v"))


def explain_recommendations(recommendations: DataFrame, ratings: DataFrame, item_factors: DataFrame) -> DataFrame:
    """(user_id, rank, movie_id, because_id, similarity) for every row of ``recommendations``.

    ``because_id`` is the user's liked movie with the highest cosine similarity, ties to the smaller
    id; it is null where no liked movie has a similarity to the recommended one.
    """
    vectors = directions(item_factors)
    wanted = recommendations.join(vectors, "movie_id").groupBy("user_id").agg(
        F.collect_list(F.struct("rank", "v")).alias("wanted"))  # as long as a recommendation list
    likes = liked_movies(ratings.join(recommendations.select("user_id").distinct(), "user_id", "left_semi"))
    reasons = likes.join(vectors.withColumnRenamed("v", "liked"), "movie_id").join(wanted, "user_id").select(
        "user_id", F.col("movie_id").alias("because_id"), F.inline(F.transform("wanted", lambda w: F.struct(
            w["rank"].alias("rank"), _dot(F.col("liked"), w["v"]).alias("similarity")))))  # vectors stay behind: these rows are sorted
    best = reasons.groupBy("user_id", "rank").agg(F.max(F.struct(
        "similarity", (-F.col("because_id")).alias("id"))).alias("best"))
    return recommendations.select("user_id", "rank", "movie_id").join(best, ["user_id", "rank"], "left").select(
        "user_id", "rank", "movie_id", (-F.col("best.id")).alias("because_id"), F.col("best.similarity").alias("similarity"))

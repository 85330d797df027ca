"""Ratings in the order in which they were given: sittings, and the rating behind each tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.ratings import is_valid_rating


def rating_sessions(ratings: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """(user_id, started_at, ended_at, ratings, movies, avg_rating): one row a sitting.

    A valid rating more than ``gap`` after the user's previous one starts a new sitting.  Re-deliveries
    count once; re-ratings count separately.  When a row arrived does not matter.
    """
    deliveries = ratings.where(is_valid_rating("rating")).select("user_id", "movie_id", "rated_at", "rating").distinct()
    return (deliveries.groupBy("user_id", F.session_window("rated_at", gap))
            .agg(F.min("rated_at").alias("started_at"), F.max("rated_at").alias("ended_at"),
                 F.count(F.lit(1)).alias("ratings"), F.size(F.collect_set("movie_id")).cast("long").alias("movies"),
                 F.avg("rating").alias("avg_rating"))
            .select("user_id", "started_at", "ended_at", "ratings", "movies", "avg_rating"))


def ratings_behind_tags(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every tag row with the latest valid rating that its user had given the movie by then.

    Tags and ratings of a pair are put in one order of time, and each tag takes the last rating before
    it: a join as of a moment, without comparing times across rows.  A rating at the very moment of
    tagging counts.  Equal times go by latest arrival, then the highest rating.  Tags without an
    earlier rating have nulls.
    """
    pair = ["user_id", "movie_id"]
    given = ratings.where(is_valid_rating("rating")).join(tags.select(*pair).distinct(), pair, "left_semi")
    moments = given.select(*pair, F.lit(None).cast("string").alias("tag"), F.lit(None).cast("timestamp").alias("tagged_at"),
                           F.col("rated_at").alias("at"), F.struct("rating", "rated_at").alias("given"), "ingested_at", "rating",
                           F.lit(False).alias("is_tag"))
    moments = moments.unionByName(tags.select(
        *pair, "tag", "tagged_at", F.col("tagged_at").alias("at"), F.lit(True).alias("is_tag")), allowMissingColumns=True)
    so_far = Window.partitionBy(*pair).orderBy("at", "is_tag", "ingested_at", "rating").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return moments.withColumn("given", F.last("given", ignorenulls=True).over(so_far)).where("is_tag").select(
        *pair, "tag", "tagged_at", F.col("given.rating").alias("rating"), F.col("given.rated_at").alias("rated_at"))

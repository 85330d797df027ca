"""Publishing batches: shape clean profiles and ratings into keyed-table rows.

The keyed tables carry the serving layout: integer counts, float means and
id sets (sorted, distinct arrays).  Genres are not part of the movie table;
they live in their own fixed dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.text import join_ids, parse_id_set
from reelflow.session import dealt

SURROGATE_SHIFT = 4294967296  # 2^32: user id in the high half, movie id in the low half


def genres_batch(genres: DataFrame) -> DataFrame:
    """(id, name) rows of the fixed genre dimension."""
    return genres.select(F.col("genre_id").alias("id"), "name")


def _id_set(ids: str) -> F.Column:
    return F.array_sort(F.array_distinct(F.col(ids)))


def movies_batch(clean: DataFrame) -> DataFrame:
    """Clean movies as keyed rows: id, title, count_rat, tmdb_id, rat_avg, user_ids (set)."""
    return clean.select(F.col("movie_id").alias("id"), "title",
                        F.col("rating_count").cast("int").alias("count_rat"), "tmdb_id",
                        F.col("rating_avg").cast("float").alias("rat_avg"),
                        _id_set("user_ids").alias("user_ids"))


def users_batch(profiles: DataFrame) -> DataFrame:
    """User profiles as keyed rows: id, count_rat, avg_rat, movie_ids (set)."""
    return profiles.select(F.col("user_id").alias("id"),
                           F.col("count_rat").cast("int").alias("count_rat"),
                           F.col("avg_rat").cast("float").alias("avg_rat"),
                           _id_set("movie_ids").alias("movie_ids"))


def rating_facts(pruned: DataFrame) -> DataFrame:
    """One fact per (user, movie) under the surrogate key ``user_id * 2^32 + movie_id``.

    ``pruned`` holds standardized ratings with rated_at and ingested_at.
    Rows with a null z-score are left out; where a pair repeats, the latest
    rated_at wins, then the latest ingested_at, then the highest z.  The key
    needs no global numbering, so it is computed row by row.
    """
    best = F.max(F.struct("rated_at", "ingested_at", "rating")).alias("_w")
    # pairs seldom repeat: picked while reading, they would fill each task's memory with nearly all its rows
    return (dealt(pruned.where(F.col("rating").isNotNull()), "user_id", "movie_id")
            .groupBy("user_id", "movie_id").agg(best)
            .select((F.col("user_id") * F.lit(SURROGATE_SHIFT) + F.col("movie_id")).alias("id"),
                    F.col("user_id").alias("id_user"), F.col("movie_id").alias("id_movie"),
                    F.col("_w.rating").cast("float").alias("rating")))


def rater_sets(ratings: DataFrame) -> DataFrame:
    """Per movie: raters as exchange text (ascending, repeats kept), parsed back into a set."""
    from reelflow.operators.prepare import movie_rating_stats
    text = movie_rating_stats(ratings.select("user_id", "movie_id", "rating")).select(
        "movie_id", join_ids("user_ids").alias("raters_text"))
    return text.select("movie_id", parse_id_set("raters_text").alias("user_ids"))

"""Content-based recommendations from genre affinities.

A user's affinity for a genre is the mean of their valid ratings on movies
of that genre.  An unseen movie scores the mean of the user's affinities
over the movie's genres that have one.  With genres as a fixed, small
dimension this is a weighted mean: with ``a`` the user's affinity vector,
``h`` its has-affinity indicator and ``g`` the movie's genre indicator,
``score = (a . g) / (h . g)``.  Users and movies become short vectors and the
blocked top-N kernel ranks every unseen catalogue movie per user without
materializing user x movie rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.ratings import is_valid_rating
from reelflow.operators.explore import user_genre_affinity
from reelflow.operators.factors import top_n


def genre_index(genres: DataFrame) -> DataFrame:
    """(genre_id, gidx): a dense 0-based position per genre.

    The numbering is one ordered window over the dimension, a list of names.
    """
    return genres.select("genre_id", (F.dense_rank().over(Window.orderBy("genre_id")) - 1).alias("gidx"))


def _dense(entries: Column, size: int) -> Column:
    """Array of length ``size`` from (gidx, value) entries; missing positions are 0."""
    as_map = F.map_from_entries(entries)
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.coalesce(F.try_element_at(as_map, i), F.lit(0.0)))


def recommend_by_content(genres: DataFrame, movies: DataFrame, movie_genres: DataFrame,
                         ratings: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, rank, movie_id, score): top-n unseen catalogue movies per user by genre affinity.

    ``users`` names the requesting users; users without valid ratings get no
    rows, as do candidates none of whose genres has an affinity.
    """
    size = genres.count()
    index = genre_index(genres)
    wanted = users.select("user_id").distinct()
    user_ratings = ratings.join(wanted, "user_id", "left_semi")
    aff = user_genre_affinity(movie_genres, user_ratings).join(index, "genre_id")
    queries = (aff.groupBy("user_id")
               .agg(_dense(F.collect_list(F.struct("gidx", F.col("avg_rating").cast("double"))), size)
                    .alias("qvec"),
                    _dense(F.collect_list(F.struct("gidx", F.lit(1.0))), size).alias("qden"))
               .select(F.col("user_id").alias("qid"), "qvec", "qden"))
    catalogue = movies.select("movie_id").distinct()
    items = (movie_genres.join(catalogue, "movie_id", "left_semi").join(index, "genre_id")
             .groupBy("movie_id")
             .agg(_dense(F.collect_list(F.struct("gidx", F.lit(1.0))), size).alias("ivec"))
             .select(F.col("movie_id").alias("iid"), "ivec"))
    seen = (user_ratings.select(F.col("user_id").alias("qid"), F.col("movie_id").alias("iid"))
            .distinct())
    # the requesting users bound the number of queries without computing affinities
    ranked = top_n(queries, items, n, exclude=seen, ratio=True, n_queries=wanted.count())
    return ranked.select(F.col("qid").alias("user_id"), "rank", F.col("iid").alias("movie_id"), "score")


def requesting_users_with_ratings(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct non-null request user ids that have at least one valid rating."""
    asking = requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    rated = ratings.where(is_valid_rating("rating")).select("user_id").distinct()
    return asking.join(rated, "user_id", "left_semi")

"""Serving from a factor model: top-N for users, audiences for movies, similar movies,
pair scoring and error measures.

Scores are dot products of the stored float vectors.  Ranked lists break
ties by the smaller id, so results are deterministic even when scores tie
exactly (as they do for factors on a coarse binary grid).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.ratings import is_number, is_valid_rating
from reelflow.operators.factors import dot, flatten, nest, top_n
from reelflow.operators.ordering import global_rank


def _users(factors: DataFrame) -> DataFrame:
    return factors.select(F.col("user_id").alias("qid"), F.col("features").alias("qvec"))


def _items(factors: DataFrame) -> DataFrame:
    return factors.select(F.col("movie_id").alias("iid"), F.col("features").alias("ivec"))


def recommend_ranked(user_factors: DataFrame, item_factors: DataFrame, n: int,
                     users: DataFrame | None = None, exclude: DataFrame | None = None) -> DataFrame:
    """(user_id, rank, movie_id, score float): the n best movies per user.

    ``users`` restricts the queries to the given user_id values (unknown ids
    give no rows); ``exclude`` holds (user_id, movie_id) pairs not to return.
    """
    queries = user_factors
    if users is not None:
        queries = queries.join(users.select("user_id").distinct(), "user_id", "left_semi")
    ex = None
    if exclude is not None:
        ex = exclude.select(F.col("user_id").alias("qid"), F.col("movie_id").alias("iid"))
    ranked = top_n(_users(queries), _items(item_factors), n, exclude=ex)
    return ranked.select(F.col("qid").alias("user_id"), "rank", F.col("iid").alias("movie_id"),
                         F.col("score").cast("float").alias("score"))


def recommend_all_users(user_factors: DataFrame, item_factors: DataFrame, n: int) -> DataFrame:
    """(user_id, recommendations array<struct<movie_id, score>>) for every user with factors."""
    return nest(recommend_ranked(user_factors, item_factors, n), "user_id", "movie_id")


def recommend_for_users(user_factors: DataFrame, item_factors: DataFrame, users: DataFrame,
                        n: int) -> DataFrame:
    """Nested top-n lists for the requested users that have factors."""
    return nest(recommend_ranked(user_factors, item_factors, n, users), "user_id", "movie_id")


def flatten_recommendations(nested: DataFrame) -> DataFrame:
    """(user_id, rank, movie_id, score): one row per list element, rank from 1."""
    return flatten(nested, "user_id", "movie_id")


def recommend_exclude_seen(user_factors: DataFrame, item_factors: DataFrame, users: DataFrame,
                           ratings: DataFrame, n: int) -> DataFrame:
    """Top-n unseen movies per requested user; every rated movie counts as seen.

    Seen pairs are masked inside the scoring kernel, so a user who rated
    thousands of movies still gets n results whenever n unseen movies exist.
    """
    wanted = user_factors.join(users.select("user_id").distinct(), "user_id", "left_semi")
    seen = (ratings.select("user_id", "movie_id")
            .join(wanted.select("user_id"), "user_id", "left_semi").distinct())
    return recommend_ranked(wanted, item_factors, n, exclude=seen)


def audience_for_movies(user_factors: DataFrame, item_factors: DataFrame, movies: DataFrame,
                        n: int) -> DataFrame:
    """(movie_id, recommendations array<struct<user_id, score>>): the n users scoring each movie highest."""
    queries = (item_factors.join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
               .select(F.col("movie_id").alias("qid"), F.col("features").alias("qvec")))
    items = user_factors.select(F.col("user_id").alias("iid"), F.col("features").alias("ivec"))
    ranked = top_n(queries, items, n).select(
        F.col("qid").alias("movie_id"), "rank", F.col("iid").alias("user_id"), "score")
    return nest(ranked, "movie_id", "user_id")


def nonzero_factors(item_factors: DataFrame) -> DataFrame:
    """Item factors whose vector is not all zeros (those have no direction)."""
    return item_factors.where(F.exists("features", lambda x: x != 0))


def similar_movies(item_factors: DataFrame, n: int) -> DataFrame:
    """(movie_id, rank, similar_id, similarity): the n most cosine-similar other movies.

    Cosines are computed in double from the stored floats; all-zero vectors
    take no part on either side.
    """
    vecs = nonzero_factors(item_factors)
    queries = vecs.select(F.col("movie_id").alias("qid"), F.col("features").alias("qvec"))
    ranked = top_n(queries, _items(vecs), n, cosine=True, exclude_self=True)
    return ranked.select(F.col("qid").alias("movie_id"), "rank", F.col("iid").alias("similar_id"),
                         F.col("score").alias("similarity"))


def score_pairs(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Ratings rows whose user and movie both have factors, with the predicted rating.

    Two equi-joins (AQE broadcasts the factor side that is small and splits a
    hot movie's partition otherwise) and a JVM dot-product expression.
    """
    uf = user_factors.select("user_id", F.col("features").alias("_u"))
    itf = item_factors.select("movie_id", F.col("features").alias("_i"))
    return (ratings.join(uf, "user_id", "inner").join(itf, "movie_id", "inner")
            .select("user_id", "movie_id", "rating", dot("_u", "_i").alias("prediction")))


def rmse_with_counts(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """One row: rmse over scorable non-null ratings, scored rows and dropped rows."""
    rows = ratings.where(is_number("rating")).select("user_id", "movie_id", "rating")
    uf = user_factors.select("user_id", F.col("features").alias("_u"))
    itf = item_factors.select("movie_id", F.col("features").alias("_i"))
    joined = rows.join(uf, "user_id", "left").join(itf, "movie_id", "left")
    scored = F.col("_u").isNotNull() & F.col("_i").isNotNull()
    err = F.when(scored, F.pow(F.col("rating") - dot("_u", "_i").cast("double"), 2))
    return joined.agg(F.sqrt(F.avg(err)).alias("rmse"), F.count_if(scored).alias("scored"),
                      F.count_if(~scored).alias("dropped"))


def rank_holdout(rows: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Held-out rating rows scored and ranked: prediction desc, movie_id asc, rating desc.

    Rows without factors on either side drop out.  Ranking uses a
    range-partitioned global order, so one very active user's rows are
    never gathered into a single task.
    """
    scored = score_pairs(rows, user_factors, item_factors)
    ranked = global_rank(scored, [F.desc("prediction"), F.asc("movie_id"), F.desc("rating")])
    return ranked.select("rank", "movie_id", "rating", "prediction")


def movie_details(movies: DataFrame, ratings: DataFrame, links: DataFrame,
                  movie_ids: DataFrame) -> DataFrame:
    """title, genres, rating_count, rating_avg (valid stars) and tmdb_id for the given movies.

    The feed is semi-joined to the wanted ids before the per-movie
    aggregation, so only the movies asked about are counted.
    """
    wanted = movie_ids.select("movie_id").distinct()
    stats = (ratings.join(wanted, "movie_id", "left_semi").groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("rating_count"),
                  F.avg(F.when(is_valid_rating("rating"), F.col("rating"))).alias("rating_avg")))
    return (wanted.join(movies.select("movie_id", "title", "genres"), "movie_id", "left")
            .join(stats, "movie_id", "left")
            .join(links.select("movie_id", "tmdb_id"), "movie_id", "left")
            .select("movie_id", "title", "genres",
                    F.coalesce("rating_count", F.lit(0)).alias("rating_count"),
                    "rating_avg", "tmdb_id"))


def recommendation_details(flat: DataFrame, movies: DataFrame, ratings: DataFrame,
                           links: DataFrame) -> DataFrame:
    """Flat recommendations with each movie's details; no recommendation is dropped."""
    details = movie_details(movies, ratings, links, flat)
    return (flat.join(details, "movie_id", "left")
            .select("user_id", "rank", "movie_id", "score", "title", "genres", "rating_count",
                    "rating_avg", "tmdb_id"))


def similar_users(user_factors: DataFrame, n: int) -> DataFrame:
    """(user_id, rank, similar_id, similarity): the n users with the most cosine-similar vectors.

    The "people like you" list of a factor model; all-zero vectors take no
    part, a user is never similar to itself, ties go to the smaller id.
    """
    vecs = user_factors.where(F.exists("features", lambda x: x != 0))
    queries = vecs.select(F.col("user_id").alias("qid"), F.col("features").alias("qvec"))
    items = vecs.select(F.col("user_id").alias("iid"), F.col("features").alias("ivec"))
    ranked = top_n(queries, items, n, cosine=True, exclude_self=True)
    return ranked.select(F.col("qid").alias("user_id"), "rank", F.col("iid").alias("similar_id"),
                         F.col("score").alias("similarity"))


def catalogue_coverage(recommendations: DataFrame, movie_counts: DataFrame, bands) -> DataFrame:
    """Per popularity band and overall: catalogue movies, how many are ever recommended, and the share.

    ``recommendations`` holds (user_id, rank, movie_id) rows; ``movie_counts``
    (movie_id, rating_count) for every catalogue movie (0 when unrated).  A
    recommender that only ever suggests the most popular movies shows low
    coverage in the lower bands.
    """
    from reelflow.operators.explore import band_of
    shown = recommendations.select("movie_id").distinct().withColumn("_shown", F.lit(True))
    banded = (movie_counts.join(shown, "movie_id", "left")
              .select(band_of("rating_count", bands).alias("band"),
                      F.coalesce("_shown", F.lit(False)).alias("_shown")))
    agg = (banded.rollup("band")
           .agg(F.count(F.lit(1)).alias("movies"), F.count_if("_shown").alias("recommended"),
                F.grouping("band").alias("_total")))
    return agg.select(F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("band")).alias("band"),
                      "movies", "recommended",
                      (F.col("recommended") / F.col("movies")).alias("coverage"))


def _ideal_dcg(m: str) -> Column:
    """Discounted gain of m hits in the first m places: sum of 1 / log2(i + 1), i = 1..m."""
    return F.aggregate(F.sequence(F.lit(1), F.col(m)), F.lit(0.0),
                       lambda acc, i: acc + 1.0 / F.log2(i + 1))


def ranking_metrics(split: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                    k: int = 10, relevant_at: float = 4.0) -> DataFrame:
    """Precision, recall and NDCG at k of the model's lists on the held-out test part.

    ``split`` is the tagged feed of :func:`reelflow.operators.training.split_ratings`.
    A test pair is relevant when its rating is a valid star value of at least
    ``relevant_at`` and the movie has factors.  Every user with factors and a
    relevant test movie is evaluated: the model's top-k movies, leaving out
    the movies the user rated in the training or validation part, are compared
    with the relevant ones.  Per user: precision = hits / k, recall = hits /
    relevant, NDCG = sum over hits of 1 / log2(rank + 1) divided by its best
    possible value.  One row: k, users evaluated and the three means.

    The lists come from the blocked exact top-N kernel with the seen movies
    masked inside it; hits are an equi-join, and every per-user figure is a
    partial aggregation, so nothing about one user is gathered in one place.
    """
    known_items = item_factors.select("movie_id")
    relevant = (split.where((F.col("split") == "test") & is_valid_rating("rating")
                            & (F.col("rating") >= relevant_at))
                .select("user_id", "movie_id").distinct()
                .join(known_items, "movie_id", "left_semi"))
    per_user = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rel"))
    evaluated = user_factors.join(per_user.select("user_id"), "user_id", "left_semi")
    seen = (split.where(F.col("split") != "test").select("user_id", "movie_id")
            .join(per_user.select("user_id"), "user_id", "left_semi").distinct())
    recs = recommend_ranked(evaluated, item_factors, k, exclude=seen)
    hits = (recs.join(relevant, ["user_id", "movie_id"], "inner")
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("_hits"),
                                    F.sum(1.0 / F.log2(F.col("rank") + 1)).alias("_dcg")))
    scored = (per_user.join(evaluated.select("user_id"), "user_id", "left_semi")
              .join(hits, "user_id", "left")
              .select(F.coalesce("_hits", F.lit(0)).alias("_hits"),
                      F.coalesce("_dcg", F.lit(0.0)).alias("_dcg"), "_rel",
                      F.least(F.col("_rel"), F.lit(k)).alias("_best")))
    return scored.agg(
        F.lit(k).alias("k"),
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("_hits") / F.lit(k)).alias("precision"),
        F.avg(F.col("_hits") / F.col("_rel")).alias("recall"),
        F.avg(F.col("_dcg") / _ideal_dcg("_best")).alias("ndcg"))

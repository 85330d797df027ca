"""Everything that a movie's page shows, in one record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators.companions import also_liked_movies
from reelflow.operators.explore import top_tags_per_movie
from reelflow.operators.genres import encode_genres
from reelflow.operators.quality import dedupe_ratings

STARS = [i / 2 for i in range(int(2 * config.MIN_STARS), int(2 * config.MAX_STARS) + 1)]


def _list_of(rows: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """(movie_id, name): a movie's few values in their order."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return rows.groupBy("movie_id").agg(entries.alias("_l")).select("movie_id", F.transform("_l", lambda e: e["v"]).alias(name))


def movie_pages(movies: DataFrame, links: DataFrame, genres: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """One record per catalogue movie: ids, genres, ratings by star value, top tags and companions.

    Each user counts with their latest valid rating.  A movie without ratings has counts of 0 and no
    mean; lists without members are empty.
    """
    named = encode_genres(movies, genres).pairs.join(genres.select("genre_id", "name"), "genre_id")
    stats = dedupe_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"),
        F.array(*(F.count_if(F.col("rating") == stars) for stars in STARS)).alias("stars"))
    lists = {"genres": _list_of(named, "genre_id", "name", "genres"),
             "tags": _list_of(top_tags_per_movie(tags), "rank", "tag", "tags"),
             "also_liked": _list_of(also_liked_movies(ratings, movies), "rank", "also_id", "also_liked")}
    page = movies.select("movie_id", "title").join(links.select("movie_id", "imdb_id", "tmdb_id"), "movie_id", "left").join(
        stats, "movie_id", "left")
    for rows in lists.values():
        page = page.join(rows, "movie_id", "left")
    none = {name: F.coalesce(name, F.array().cast(page.schema[name].dataType)).alias(name) for name in lists}
    return page.select("movie_id", "title", "imdb_id", "tmdb_id", none["genres"], F.coalesce("ratings", F.lit(0)).alias("ratings"),
                       "avg_rating", F.coalesce("stars", F.array_repeat(F.lit(0).cast("long"), len(STARS))).alias("stars"),
                       none["tags"], none["also_liked"])

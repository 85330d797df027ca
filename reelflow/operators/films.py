"""Finds catalogue entries that are the same film and brings them under one id.

Entries match by title and year or by an external id they share.  Each entry is
linked to the smallest one with the same key, so a key that very many entries
share gives one link an entry, never all pairs; connected components then carry
matches over chains of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.text import clean_external_id, normalize_tag
from reelflow.operators.components import connected_components
from reelflow.sources.outputs import staged


@dataclass
class MergedFilms:
    """``films``: movie_id, canonical_id, film_ratings; the catalogue with one row a film; all ratings."""
    films: DataFrame
    catalogue: DataFrame
    ratings: DataFrame


def match_keys(movies: DataFrame, links: DataFrame) -> DataFrame:
    """(kind, key, movie_id): what each catalogue movie can be matched by.

    The title counts without regard to case and spacing, and only if it ends in a year in
    parentheses.  Empty ids and link rows of movies outside the catalogue give no keys.
    """
    title = normalize_tag("title")
    titles = movies.select(F.lit("title").alias("kind"), title.alias("key"), "movie_id").where(title.rlike(r"\([0-9]{4}\)$"))
    known = links.join(movies.select("movie_id"), "movie_id", "left_semi")
    ids = [known.select(F.lit(c).alias("kind"), clean_external_id(c).alias("key"), "movie_id") for c in ("imdb_id", "tmdb_id")]
    return titles.unionByName(ids[0]).unionByName(ids[1]).where(F.col("key").isNotNull())


def canonical_ids(movies: DataFrame, links: DataFrame) -> DataFrame:
    """(movie_id, canonical_id) for every catalogue movie: the smallest id of its film."""
    keys = staged(match_keys(movies, links), "film-keys")
    # the smallest movie of each key that several movies share
    first = keys.groupBy("kind", "key").agg(F.min("movie_id").alias("u"), F.max("movie_id").alias("_last")).where("u < _last")
    edges = keys.join(first.drop("_last"), ["kind", "key"]).select("u", F.col("movie_id").alias("v"))
    found = connected_components(edges).withColumnsRenamed({"node": "movie_id", "component": "canonical_id"})
    return staged(movies.select("movie_id").join(found, "movie_id", "left").select(
        "movie_id", F.coalesce("canonical_id", "movie_id").alias("canonical_id")), "canonical-ids")


def merge_duplicate_movies(movies: DataFrame, links: DataFrame, ratings: DataFrame) -> MergedFilms:
    """Every movie's film, the films' rating counts, and both tables under canonical ids.

    A film keeps the catalogue row of its smallest id; where that has no genres, the next one that has
    some lends them.  Ratings of movies outside the catalogue keep their ids.  All rating rows count.
    """
    ids = canonical_ids(movies, links)
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    per_film = ids.join(counts, "movie_id", "left").groupBy("canonical_id").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("film_ratings"))
    films = ids.join(per_film, "canonical_id").select("movie_id", "canonical_id", "film_ratings")
    rows = movies.join(ids, "movie_id")
    catalogue = rows.groupBy("canonical_id").agg(
        F.min_by("title", "movie_id").alias("title"),
        F.min_by("genres", F.when(F.col("genres").isNotNull(), F.col("movie_id"))).alias("genres")).select(
        F.col("canonical_id").alias("movie_id"), "title", "genres")
    # only the movies that change their id are looked up
    moved = ids.where("movie_id <> canonical_id")
    renamed = ratings.join(moved, "movie_id", "left").withColumn("movie_id", F.coalesce("canonical_id", "movie_id"))
    return MergedFilms(films, catalogue, renamed.select(*ratings.columns))

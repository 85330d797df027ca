"""Genre dimension: encode the catalogue's pipe-separated genre names as genre ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.text import trim_ws


@dataclass
class EncodedGenres:
    """(movie_id, genre_id) pairs and the names that matched no genre."""
    pairs: DataFrame
    unmatched: DataFrame


def encode_genres(movies: DataFrame, genres: DataFrame) -> EncodedGenres:
    """Split genres on '|', trim each name, match it to the genre dimension ignoring case.

    A null genres value gives no rows.  Unmatched names are
    reported with their movie_id.
    """
    names = (movies.where(F.col("genres").isNotNull())
             .select("movie_id", F.explode(F.split("genres", r"\|", -1)).alias("_raw"))
             .select("movie_id", trim_ws("_raw").alias("name")))
    dim = genres.select("genre_id", F.lower("name").alias("_key"))
    matched = names.join(dim, F.lower(names["name"]) == dim["_key"], "left")
    pairs = matched.where(F.col("genre_id").isNotNull()).select("movie_id", "genre_id").distinct()
    unmatched = matched.where(F.col("genre_id").isNull()).select("movie_id", "name")
    return EncodedGenres(pairs, unmatched)

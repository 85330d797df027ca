"""Factors for movies that the model has never seen, derived from their genres."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.operators.genres import encode_genres
from reelflow.sources.outputs import staged


def genre_vectors(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """(movie_id, places): where a movie's vector is 1: place 0, and one place for each of its genres.

    Genres take places 1, 2, 3 and so on by ascending genre_id.
    """
    ids = [r[0] for r in genres.select("genre_id").distinct().orderBy("genre_id").collect()]  # a small, fixed dimension
    place = F.array_position(F.lit(ids).cast("array<bigint>"), F.col("genre_id")).cast("int")
    found = encode_genres(movies, genres).pairs.groupBy("movie_id").agg(F.collect_set(place).alias("_g"))
    return movies.select("movie_id").join(found, "movie_id", "left").select(
        "movie_id", F.sort_array(F.concat(F.array(F.lit(0)), F.coalesce("_g", F.array().cast("array<int>")))).alias("places"))


def new_movie_factors(movies: DataFrame, genres: DataFrame, item_factors: DataFrame, reg: float) -> DataFrame:
    """(movie_id, features array<double>) of every catalogue movie without factors.

    With G the known movies' genre vectors, F their features and k their number, the weights W solve
    ``(G'G + reg * k * I) W = G'F``; a new movie's features are its genre vector times W.  Spark adds
    up both products cell by cell; only those, of a few hundred cells, reach the driver.  Without
    known movies there are no rows.
    """
    vectors = staged(genre_vectors(movies, genres), "genre-vectors")
    size = genres.select("genre_id").distinct().count() + 1
    known = vectors.join(item_factors.select("movie_id", "features"), "movie_id")
    pairs = known.select(F.explode("places").alias("i"), "places").select("i", F.explode("places").alias("j")).groupBy(
        "i", "j").agg(F.count(F.lit(1)).alias("n")).collect()
    sums = known.select(F.explode("places").alias("i"), "features").select("i", F.posexplode("features").alias("j", "x")).groupBy(
        "i", "j").agg(F.sum(F.col("x").cast("double")).alias("x")).collect()
    if not pairs:
        return vectors.sparkSession.createDataFrame([], "movie_id bigint, features array<double>")
    squares, products = np.zeros((size, size)), np.zeros((size, max(r["j"] for r in sums) + 1))
    for r in pairs:
        squares[r["i"], r["j"]] = r["n"]
    for r in sums:
        products[r["i"], r["j"]] = r["x"]
    weights = np.linalg.solve(squares + reg * squares[0, 0] * np.eye(size), products)

    def feature(column: np.ndarray) -> Column:
        return F.aggregate("places", F.lit(0.0), lambda total, i: total + F.get(F.lit(column.tolist()), i))

    return vectors.join(item_factors.select("movie_id"), "movie_id", "left_anti").select(
        "movie_id", F.array(*map(feature, weights.T)).alias("features"))

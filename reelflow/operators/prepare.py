"""Batch preparation: standardize ratings, profile movies and users, prune sparse movies.

The preparation job turns the raw catalogue, rating feed and link table into

* clean movies: rated, linked movies with more than ``T`` rating rows, with
  their rating count, mean z-score, external id and the ids of their raters;
* clean ratings: every rating as a global z-score, minus the ratings of
  banned movies (linked, rated movies with fewer than ``T`` rows);
* user profiles built from the clean ratings.

Counting rules: a movie's ``rating_count`` counts all of its rating rows
(repeats and null ratings included) while means skip null z-scores.  A movie
with exactly ``T`` rows is neither kept nor banned, so its ratings survive
pruning, as do ratings of unlinked movies and of ids missing from the
catalogue.

Scale notes.  Standardization needs two global moments, computed with one
partial-aggregated pass and applied as literals.  Per-movie statistics are a
two-level aggregation -- first per (movie, user) pair, then per movie -- so a
movie holding a large share of all rows is spread over many tasks before its
single final row is built; counts and sums merge map-side.  The rater lists
are inherent to the output and are the only part that grows with a movie's
popularity; callers that do not need them pass ``with_lists=False``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.ratings import rating_moments, zscore
from reelflow.session import dealt


# --------------------------------------------------------------------------
# Standardization
# --------------------------------------------------------------------------

@dataclass
class Standardized:
    """Ratings with ``rating`` replaced by its z-score, and the moments used."""
    ratings: DataFrame
    mu: float | None
    sigma: float | None


def standardize_ratings(ratings: DataFrame, keep: tuple[str, ...] = ()) -> Standardized:
    """Replace every rating by its global z-score, keeping all rows.

    mu and sigma are the mean and population deviation of all non-null,
    non-NaN ratings (repeats and out-of-range values included).  Null and NaN
    ratings become null; a zero deviation gives 0.  ``keep`` names extra
    columns to carry along (for example ``rated_at``).
    """
    mu, sigma = rating_moments(ratings)
    out = ratings.select("user_id", "movie_id", zscore("rating", mu, sigma).alias("rating"),
                         *keep)
    return Standardized(out, mu, sigma)


# --------------------------------------------------------------------------
# Per-key statistics
# --------------------------------------------------------------------------

def _keyed_stats(ratings: DataFrame, key: str, member: str, count_col: str, avg_col: str,
                 list_col: str | None, dealt_by: tuple[str, ...]) -> DataFrame:
    """Row count, mean of non-null ratings and (optionally) the sorted member list per key.

    With a list, rows are first reduced to (key, member) pairs with counts,
    so repeated rows and hot keys shrink before the per-key shuffle; the list
    is then rebuilt in ascending member order with repeats restored.  Pairs seldom
    repeat, so they are counted only after they were dealt out: counted while
    reading, they would fill each task's memory with nearly all rows of its file.
    """
    if list_col is None:
        return ratings.groupBy(key).agg(F.count(F.lit(1)).alias(count_col),
                                        F.avg("rating").alias(avg_col))
    pairs = (dealt(ratings, *dealt_by).groupBy(key, member)
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"),
                  F.count("rating").alias("_c")))
    per_key = pairs.groupBy(key).agg(
        F.sum("_n").alias(count_col),
        F.try_divide(F.sum("_s"), F.sum("_c")).alias(avg_col),
        F.array_sort(F.collect_list(F.struct(F.col(member).alias("m"), F.col("_n").alias("n"))))
        .alias("_pairs"))
    expanded = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["m"], p["n"].cast("int"))))
    return per_key.select(key, count_col, avg_col, expanded.alias(list_col))


def movie_rating_stats(ratings: DataFrame, with_lists: bool = True) -> DataFrame:
    """Per movie_id of the feed: rating_count, rating_avg and (optionally) user_ids."""
    return _keyed_stats(ratings, "movie_id", "user_id", "rating_count", "rating_avg",
                        "user_ids" if with_lists else None, ("movie_id", "user_id"))


def movie_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per movie_id of the feed: rating_count (all rows, null ratings included)."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))


# --------------------------------------------------------------------------
# Catalogue membership
# --------------------------------------------------------------------------

def rated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies that at least one rating row mentions (any rating value)."""
    return movies.join(ratings.select("movie_id").distinct(), "movie_id", "left_semi")


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies that no rating row mentions."""
    return movies.join(ratings.select("movie_id").distinct(), "movie_id", "left_anti")


def attach_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """movie_id, title and tmdb_id as stored; movies without a link row drop out."""
    return (movies.select("movie_id", "title")
            .join(links.select("movie_id", "tmdb_id"), "movie_id", "inner"))


def movie_profiles(movies: DataFrame, ratings_z: DataFrame, with_lists: bool = True) -> DataFrame:
    """Every rated catalogue movie with rating_count, mean z-score and its raters."""
    stats = movie_rating_stats(ratings_z, with_lists)
    cols = ["movie_id", "title", "genres", "rating_count", "rating_avg"]
    if with_lists:
        cols.append("user_ids")
    return movies.select("movie_id", "title", "genres").join(stats, "movie_id", "inner").select(cols)


# --------------------------------------------------------------------------
# Threshold filters and pruning
# --------------------------------------------------------------------------

def linked_counts(movies: DataFrame, ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Rated, linked catalogue movies with title and rating_count."""
    counts = movie_rating_counts(ratings)
    return (movies.select("movie_id", "title")
            .join(links.select("movie_id"), "movie_id", "left_semi")
            .join(counts, "movie_id", "inner"))


def popular_movies(movies: DataFrame, ratings: DataFrame, links: DataFrame,
                   threshold: int = config.PRUNE_THRESHOLD) -> DataFrame:
    """Linked, rated movies with more than ``threshold`` rating rows."""
    return (linked_counts(movies, ratings, links)
            .where(F.col("rating_count") > threshold)
            .select("movie_id", "title", "rating_count"))


def sparse_movies(movies: DataFrame, ratings: DataFrame, links: DataFrame,
                  threshold: int = config.PRUNE_THRESHOLD) -> DataFrame:
    """The ban list: linked, rated movies with fewer than ``threshold`` rating rows."""
    return (linked_counts(movies, ratings, links)
            .where(F.col("rating_count") < threshold)
            .select("movie_id", "rating_count"))


def prune_ratings(ratings_z: DataFrame, banned: DataFrame) -> DataFrame:
    """Drop the ratings of banned movies; everything else (orphans too) stays."""
    return ratings_z.join(banned.select("movie_id"), "movie_id", "left_anti")


def user_profiles(pruned: DataFrame, with_lists: bool = True) -> DataFrame:
    """Per user: count_rat (all rows), avg_rat (non-null z) and sorted movie_ids."""
    return _keyed_stats(pruned, "user_id", "movie_id", "count_rat", "avg_rat",
                        "movie_ids" if with_lists else None, ("user_id",))


# --------------------------------------------------------------------------
# The preparation job
# --------------------------------------------------------------------------

REPORT_STAGES = ("movies_raw", "ratings_raw", "movies_unrated", "movies_rated", "movies_linked",
                 "movies_kept", "movies_banned", "ratings_pruned", "users_profiled")


@dataclass
class Prepared:
    """Outputs of :func:`prepare_dataset`, read back from the written tables."""
    movies: DataFrame
    ratings: DataFrame
    users: DataFrame
    report: DataFrame
    mu: float | None
    sigma: float | None
    out_dir: str


def prepare_dataset(spark: SparkSession, movies: DataFrame, ratings: DataFrame,
                    links: DataFrame, out_dir: str,
                    threshold: int = config.PRUNE_THRESHOLD,
                    drop_orphans: bool = False) -> Prepared:
    """Run the whole preparation and write its tables under ``out_dir``.

    Writes ``profiles`` (every rated catalogue movie with its statistics and
    link), ``movies`` (clean movies), ``ratings`` (clean ratings), ``users``
    (user profiles), ``report`` (row counts per stage) and ``moments`` (the
    mu and sigma that map z-scores back to stars), each overwritten whole so
    a rerun gives the same tables.  With ``drop_orphans`` the clean
    ratings keep only movies that are clean movies.

    Ratings are scanned three times: once for the two moments, once for the
    movie statistics and once for pruning; everything else is derived from
    the written, catalogue-sized profile table.
    """
    out = out_dir.rstrip("/")
    std = standardize_ratings(ratings.select("user_id", "movie_id", "rating"))

    stats = movie_rating_stats(std.ratings)
    link_ids = links.select("movie_id", "tmdb_id", F.lit(True).alias("linked"))
    profiles = (movies.select("movie_id", "title", "genres")
                .join(stats, "movie_id", "inner")
                .join(link_ids, "movie_id", "left")
                .withColumn("linked", F.coalesce("linked", F.lit(False))))
    profiles.write.mode("overwrite").parquet(f"{out}/profiles")
    profiles = spark.read.parquet(f"{out}/profiles")

    clean_cols = ["movie_id", "title", "genres", "rating_count", "rating_avg", "tmdb_id", "user_ids"]
    clean = profiles.where(F.col("linked") & (F.col("rating_count") > threshold)).select(clean_cols)
    clean.write.mode("overwrite").parquet(f"{out}/movies")

    banned = profiles.where(F.col("linked") & (F.col("rating_count") < threshold)).select("movie_id")
    pruned = prune_ratings(std.ratings, banned)
    if drop_orphans:
        pruned = pruned.join(clean.select("movie_id"), "movie_id", "left_semi")
    pruned.select("user_id", "movie_id", "rating").write.mode("overwrite").parquet(f"{out}/ratings")
    clean_ratings = spark.read.parquet(f"{out}/ratings")

    user_profiles(clean_ratings).write.mode("overwrite").parquet(f"{out}/users")
    users = spark.read.parquet(f"{out}/users")

    report = _report_from(spark, movies, ratings, profiles, clean_ratings, users, threshold)
    report.write.mode("overwrite").parquet(f"{out}/report")
    (spark.createDataFrame([(std.mu, std.sigma)], "mu double, sigma double")
     .write.mode("overwrite").parquet(f"{out}/moments"))
    return Prepared(spark.read.parquet(f"{out}/movies"), clean_ratings, users,
                    spark.read.parquet(f"{out}/report"), std.mu, std.sigma, out)


def _report_from(spark: SparkSession, movies: DataFrame, ratings: DataFrame, profiles: DataFrame,
                 pruned: DataFrame, users: DataFrame, threshold: int) -> DataFrame:
    """Stage row counts as (stage, rows), from the written tables where possible."""
    movie_counts = profiles.agg(
        F.count(F.lit(1)).alias("movies_rated"),
        F.count_if("linked").alias("movies_linked"),
        F.count_if(F.col("linked") & (F.col("rating_count") > threshold)).alias("movies_kept"),
        F.count_if(F.col("linked") & (F.col("rating_count") < threshold)).alias("movies_banned"),
    ).first()
    n_movies = movies.count()
    counts = {
        "movies_raw": n_movies,
        "ratings_raw": ratings.count(),
        "movies_unrated": n_movies - movie_counts["movies_rated"],
        "movies_rated": movie_counts["movies_rated"],
        "movies_linked": movie_counts["movies_linked"],
        "movies_kept": movie_counts["movies_kept"],
        "movies_banned": movie_counts["movies_banned"],
        "ratings_pruned": pruned.count(),
        "users_profiled": users.count(),
    }
    return spark.createDataFrame([(s, int(counts[s])) for s in REPORT_STAGES],
                                 "stage string, rows bigint")


def cleaning_report(spark: SparkSession, movies: DataFrame, ratings: DataFrame,
                    links: DataFrame, threshold: int = config.PRUNE_THRESHOLD) -> DataFrame:
    """Row counts at each preparation stage, without writing any table.

    Every count is a distributed aggregate; the nine numbers are assembled
    into a small table on the driver.
    """
    counts = movie_rating_counts(ratings.select("movie_id")).cache()
    link_ids = links.select("movie_id", F.lit(True).alias("linked"))
    profiles = (movies.select("movie_id").join(counts, "movie_id", "inner")
                .join(link_ids, "movie_id", "left")
                .withColumn("linked", F.coalesce("linked", F.lit(False))))
    banned = profiles.where(F.col("linked") & (F.col("rating_count") < threshold)).select("movie_id")
    kept_rows = counts.join(banned, "movie_id", "left_anti").agg(F.sum("rating_count")).first()[0]
    pruned = ratings.select("user_id", "movie_id").join(banned, "movie_id", "left_anti")
    users = dealt(pruned.select("user_id"), "user_id").distinct()
    movie_counts = profiles.agg(
        F.count(F.lit(1)).alias("movies_rated"),
        F.count_if("linked").alias("movies_linked"),
        F.count_if(F.col("linked") & (F.col("rating_count") > threshold)).alias("movies_kept"),
        F.count_if(F.col("linked") & (F.col("rating_count") < threshold)).alias("movies_banned"),
    ).first()
    n_movies = movies.count()
    result = {
        "movies_raw": n_movies,
        "ratings_raw": ratings.count(),
        "movies_unrated": n_movies - movie_counts["movies_rated"],
        "movies_rated": movie_counts["movies_rated"],
        "movies_linked": movie_counts["movies_linked"],
        "movies_kept": movie_counts["movies_kept"],
        "movies_banned": movie_counts["movies_banned"],
        "ratings_pruned": int(kept_rows or 0),
        "users_profiled": users.count(),
    }
    counts.unpersist()
    return spark.createDataFrame([(s, int(result[s])) for s in REPORT_STAGES],
                                 "stage string, rows bigint")


def clean_movies(movies: DataFrame, ratings: DataFrame, links: DataFrame,
                 threshold: int = config.PRUNE_THRESHOLD) -> DataFrame:
    """The clean movies of the preparation job, computed lazily (nothing is written).

    Rated, linked catalogue movies with more than ``threshold`` rating rows:
    movie_id, title, genres, rating_count, rating_avg (mean z-score), tmdb_id
    and the sorted user_ids of their rating rows.
    """
    profiles = movie_profiles(movies, standardize_ratings(ratings).ratings)
    return (profiles.where(F.col("rating_count") > threshold)
            .join(links.select("movie_id", "tmdb_id"), "movie_id", "inner")
            .select("movie_id", "title", "genres", "rating_count", "rating_avg", "tmdb_id", "user_ids"))

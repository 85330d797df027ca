"""Preparation jobs over a folder of tables, and SQL statements of what they return.

Each job takes ``(spark, root)`` -- ``root`` is the folder holding the
``*.parquet`` tables -- and returns a lazy DataFrame (jobs that must write
tables do so under the session's shared work folder first).  The ``*_SQL``
constants state the same results in plain SQL over views named after the
tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow import config
from reelflow.operators import prepare as P
from reelflow.session import fresh_path
from reelflow.sources.outputs import write_outputs
from reelflow.sources.tables import Tables

T = config.PRUNE_THRESHOLD

# z-score of every rating; shared by the SQL statements below.
_Z_CTE = """
moments AS (
  SELECT avg(rating) AS mu, stddev_pop(rating) AS sigma
  FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
z AS (
  SELECT r.user_id, r.movie_id,
         CASE WHEN r.rating IS NULL OR isnan(r.rating) THEN NULL
              WHEN m.sigma = 0 THEN 0.0
              ELSE (r.rating - m.mu) / m.sigma END AS rating
  FROM ratings r CROSS JOIN moments m)
"""

_COUNTS_CTE = """
counts AS (SELECT movie_id, count(*) AS rating_count FROM ratings GROUP BY movie_id),
linked AS (
  SELECT m.movie_id, m.title, c.rating_count
  FROM movies m JOIN counts c USING (movie_id)
  WHERE m.movie_id IN (SELECT movie_id FROM links))
"""


def standardize_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every rating replaced by its global z-score, all rows kept.

    Writes ``ratings`` and the ``moments`` used (``mu``, ``sigma``) under ``out``.
    """
    done = P.standardize_ratings(Tables(spark, root).ratings)
    moments = spark.createDataFrame([(done.mu, done.sigma)], "mu double, sigma double")
    return write_outputs(spark, "standardize-ratings", out, ratings=done.ratings, moments=moments)


STANDARDIZE_RATINGS_SQL = f"WITH {_Z_CTE} SELECT user_id, movie_id, rating FROM z"


def unrated_movies(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue movies no rating row mentions."""
    t = Tables(spark, root)
    return P.unrated_movies(t.movies, t.ratings)


UNRATED_MOVIES_SQL = """
SELECT movie_id, title, genres FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings)
"""


def rated_movies(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue movies at least one rating row mentions."""
    t = Tables(spark, root)
    return P.rated_movies(t.movies, t.ratings)


RATED_MOVIES_SQL = """
SELECT movie_id, title, genres FROM movies
WHERE movie_id IN (SELECT movie_id FROM ratings)
"""


def movie_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Rated catalogue movies with count, mean z-score and sorted raters."""
    t = Tables(spark, root)
    return P.movie_profiles(t.movies, P.standardize_ratings(t.ratings).ratings)


MOVIE_PROFILES_SQL = f"""
WITH {_Z_CTE},
st AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS rating_avg,
              list(user_id ORDER BY user_id) AS user_ids
       FROM z GROUP BY movie_id)
SELECT m.movie_id, m.title, m.genres, st.rating_count, st.rating_avg, st.user_ids
FROM movies m JOIN st USING (movie_id)
"""


def attach_links(spark: SparkSession, root: str) -> DataFrame:
    """Movies with their external id; movies without a link row drop out."""
    t = Tables(spark, root)
    return P.attach_links(t.movies, t.links)


ATTACH_LINKS_SQL = """
SELECT m.movie_id, m.title, l.tmdb_id FROM movies m JOIN links l USING (movie_id)
"""


def popular_movies(spark: SparkSession, root: str, threshold: int = T) -> DataFrame:
    """Linked, rated movies with more than ``threshold`` rating rows."""
    t = Tables(spark, root)
    return P.popular_movies(t.movies, t.ratings, t.links, threshold)


POPULAR_MOVIES_SQL = f"""
WITH {_COUNTS_CTE}
SELECT movie_id, title, rating_count FROM linked WHERE rating_count > {T}
"""


def sparse_movies(spark: SparkSession, root: str, threshold: int = T) -> DataFrame:
    """The ban list: linked, rated movies with fewer than ``threshold`` rating rows."""
    t = Tables(spark, root)
    return P.sparse_movies(t.movies, t.ratings, t.links, threshold)


SPARSE_MOVIES_SQL = f"""
WITH {_COUNTS_CTE}
SELECT movie_id, rating_count FROM linked WHERE rating_count < {T}
"""


def _pruned(t: Tables) -> DataFrame:
    ratings = t.ratings
    banned = P.sparse_movies(t.movies, ratings, t.links, T)
    return P.prune_ratings(P.standardize_ratings(ratings).ratings, banned)


def prune_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Standardized ratings minus those of banned movies; orphans stay."""
    return _pruned(Tables(spark, root)).select("user_id", "movie_id", "rating")


_PRUNED_CTE = f"""
{_Z_CTE}, {_COUNTS_CTE},
pruned AS (
  SELECT user_id, movie_id, rating FROM z
  WHERE movie_id NOT IN (SELECT movie_id FROM linked WHERE rating_count < {T}))
"""

PRUNE_RATINGS_SQL = f"WITH {_PRUNED_CTE} SELECT user_id, movie_id, rating FROM pruned"


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per user of the pruned ratings: count, mean z-score, sorted movie ids."""
    return P.user_profiles(_pruned(Tables(spark, root)))


USER_PROFILES_SQL = f"""
WITH {_PRUNED_CTE}
SELECT user_id, count(*) AS count_rat, avg(rating) AS avg_rat,
       list(movie_id ORDER BY movie_id) AS movie_ids
FROM pruned GROUP BY user_id
"""


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at each preparation stage."""
    t = Tables(spark, root)
    return P.cleaning_report(spark, t.movies, t.ratings, t.links, T)


CLEANING_REPORT_SQL = f"""
WITH {_PRUNED_CTE},
rated AS (SELECT * FROM movies WHERE movie_id IN (SELECT movie_id FROM ratings))
SELECT * FROM (VALUES
  ('movies_raw', (SELECT count(*) FROM movies)),
  ('ratings_raw', (SELECT count(*) FROM ratings)),
  ('movies_unrated', (SELECT count(*) FROM movies) - (SELECT count(*) FROM rated)),
  ('movies_rated', (SELECT count(*) FROM rated)),
  ('movies_linked', (SELECT count(*) FROM linked)),
  ('movies_kept', (SELECT count(*) FROM linked WHERE rating_count > {T})),
  ('movies_banned', (SELECT count(*) FROM linked WHERE rating_count < {T})),
  ('ratings_pruned', (SELECT count(*) FROM pruned)),
  ('users_profiled', (SELECT count(DISTINCT user_id) FROM pruned))
) AS t(stage, rows)
"""


def prepare_dataset(spark: SparkSession, root: str, threshold: int = T, out: str = "") -> DataFrame:
    """Run the preparation job into ``out`` (default: a new folder); return the clean movies.

    Movies with more than ``threshold`` ratings are kept.
    """
    t = Tables(spark, root)
    prepared = P.prepare_dataset(spark, t.movies, t.ratings, t.links,
                                 out or fresh_path(spark, "prepared"), threshold)
    return prepared.movies


_CLEAN_CTE = f"""{_Z_CTE},
st AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS rating_avg,
              list(user_id ORDER BY user_id) AS user_ids
       FROM z GROUP BY movie_id),
clean AS (
  SELECT m.movie_id, m.title, m.genres, st.rating_count, st.rating_avg, l.tmdb_id, st.user_ids
  FROM movies m JOIN st USING (movie_id) JOIN links l USING (movie_id)
  WHERE st.rating_count > {T})
"""

PREPARE_DATASET_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"

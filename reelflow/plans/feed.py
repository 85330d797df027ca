"""Feed jobs: validation, deduplication, histograms, CSV lines, search, incremental stats.

Jobs take ``(spark, root)`` and return a DataFrame; ``*_SQL`` constants
state the same results in SQL over views named after the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import incremental as I
from reelflow.operators import quality as Q
from reelflow.operators import search as S
from reelflow.session import fresh_path
from reelflow.sources.outputs import write_outputs
from reelflow.sources.tables import Tables

SEARCH_TERM = "lantern"
SEARCH_TERMS = ("Lantern", "Harbor", "50%")
HISTORY_USER = 1
BATCH_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

_VALID = ("rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0 "
          "AND rating * 2 = floor(rating * 2)")


def validate_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows with a valid star rating on a catalogue movie.

    Writes ``passed``, ``quarantined`` (with a reason) and ``counts`` (by reason) under ``out``.
    """
    t = Tables(spark, root)
    checked = Q.validate_ratings(t.ratings, t.movies)
    out = out or fresh_path(spark, "validate-ratings")
    passed = write_outputs(spark, "validate-ratings", out, passed=checked.passed, quarantined=checked.quarantined)
    # counted from what was written, so the feed is not checked again
    counts = spark.read.parquet(f"{out}/quarantined").groupBy("reason").count().union(
        passed.agg(F.lit("passed"), F.count(F.lit(1))))
    write_outputs(spark, "validate-ratings", out, counts=counts)
    return passed


VALIDATE_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, ingested_at FROM ratings
WHERE {_VALID} AND movie_id IN (SELECT movie_id FROM movies)
"""


def dedupe_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each user's latest valid rating per movie."""
    return Q.dedupe_ratings(Tables(spark, root).ratings)


DEDUPE_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn
  FROM ratings WHERE {_VALID}) WHERE rn = 1
"""


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per star value, plus invalid and missing ratings."""
    return Q.rating_histogram(spark, Tables(spark, root).ratings)


RATING_HISTOGRAM_SQL = f"""
WITH b AS (
  SELECT CASE WHEN rating IS NULL OR isnan(rating) THEN 'missing'
              WHEN {_VALID} THEN printf('%.1f', rating)
              ELSE 'invalid' END AS bucket
  FROM ratings),
labels AS (SELECT printf('%.1f', i / 2.0) AS bucket FROM range(1, 11) t(i)
           UNION ALL SELECT 'invalid' UNION ALL SELECT 'missing')
SELECT l.bucket, count(b.bucket) AS rows FROM labels l LEFT JOIN b USING (bucket) GROUP BY l.bucket
"""


def parse_rating_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed rating rows parsed from raw CSV export lines.

    Writes ``rows``, ``quarantined`` and ``counts`` (by file) under ``out``.
    """
    parsed = Q.parse_rating_lines(Tables(spark, root).rating_lines)
    return write_outputs(spark, "parse-rating-lines", out, rows=parsed.rows,
                         quarantined=parsed.quarantined, counts=parsed.counts)


PARSE_RATING_LINES_SQL = r"""
WITH h AS (SELECT source_file, line AS header FROM rating_lines WHERE line_no = 1),
b AS (
  SELECT l.source_file, l.line_no, l.line, h.header,
         string_split(regexp_replace(l.line, '\r$', ''), ',') AS f
  FROM rating_lines l LEFT JOIN h USING (source_file))
SELECT source_file, line_no, CAST(trim(f[1]) AS BIGINT) AS user_id,
       CAST(trim(f[2]) AS BIGINT) AS movie_id, CAST(trim(f[3]) AS DOUBLE) AS rating
FROM b
WHERE line IS DISTINCT FROM header AND len(f) >= 3
  AND regexp_full_match(f[1], '\s*[+-]?[0-9]+\s*')
  AND regexp_full_match(f[2], '\s*[+-]?[0-9]+\s*')
  AND regexp_full_match(f[3], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
"""


def title_search(spark: SparkSession, root: str, term: str = SEARCH_TERM) -> DataFrame:
    """Movies whose title contains ``term``, ignoring case."""
    return S.title_search(Tables(spark, root).movies, term)


TITLE_SEARCH_SQL = f"SELECT movie_id, title FROM movies WHERE lower(title) LIKE '%{SEARCH_TERM}%'"


def title_search_many(spark: SparkSession, root: str) -> DataFrame:
    """Movies matching any of 'Lantern', 'Harbor', '50%', case-sensitively."""
    return S.title_search_many(Tables(spark, root).movies, SEARCH_TERMS)


TITLE_SEARCH_MANY_SQL = ("SELECT movie_id, title FROM movies WHERE "
                         + " OR ".join(f"title LIKE '%{t}%'" for t in SEARCH_TERMS))


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """All rating rows of user 1."""
    return S.user_history(Tables(spark, root).ratings, HISTORY_USER)


USER_HISTORY_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, ingested_at FROM ratings WHERE user_id = {HISTORY_USER}
"""


def append_new_user(spark: SparkSession, root: str) -> DataFrame:
    """The feed plus a new user who rates every 'lantern' title 5.0."""
    t = Tables(spark, root)
    ratings, movies = t.ratings, t.movies
    return S.append_new_user(ratings, S.title_search(movies, SEARCH_TERM),
                             S.next_user_id(ratings), 5.0)


APPEND_NEW_USER_SQL = f"""
SELECT user_id, movie_id, rating FROM ratings
UNION ALL
SELECT (SELECT max(user_id) + 1 FROM ratings), movie_id, 5.0
FROM movies WHERE lower(title) LIKE '%{SEARCH_TERM}%'
"""


def candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The new user paired with every catalogue movie except the 'lantern' favourites."""
    t = Tables(spark, root)
    ratings, movies = t.ratings, t.movies
    return S.candidate_pairs(movies, S.title_search(movies, SEARCH_TERM), S.next_user_id(ratings))


CANDIDATE_PAIRS_SQL = f"""
SELECT (SELECT max(user_id) + 1 FROM ratings) AS user_id, movie_id
FROM (SELECT DISTINCT movie_id FROM movies)
WHERE movie_id NOT IN (SELECT movie_id FROM movies WHERE lower(title) LIKE '%{SEARCH_TERM}%')
"""


def incremental_movie_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie stats built from the feed in two batches merged into stored state."""
    ratings = Tables(spark, root).ratings
    store = I.MovieStatsStore(spark, fresh_path(spark, "movie-stats"))
    cut = F.lit(BATCH_CUTOFF)
    store.apply("before-2024-07-01", ratings.where(F.col("ingested_at") < cut))
    store.apply("from-2024-07-01", ratings.where(F.col("ingested_at") >= cut))
    return store.result()


INCREMENTAL_MOVIE_STATS_SQL = f"""
SELECT movie_id, count(*) AS ratings, avg(rating) AS avg_rating, max(rated_at) AS last_rated_at
FROM ratings WHERE {_VALID} GROUP BY movie_id
"""

"""Publishing and exchange jobs: keyed tables, lookups, CSV round trips, id cleaning.

Published tables are written under the session's shared work folder (a
fresh folder per run, so each job publishes into an empty table).  The
``*_SQL`` constants state the returned rows in SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow import config
from reelflow.functions.text import clean_external_id
from reelflow.operators import erasure, imports
from reelflow.operators import prepare as P
from reelflow.operators import publish as PB
from reelflow.session import fresh_path
from reelflow.sources import exchange as X
from reelflow.sources.keyed import KeyedTable
from reelflow.sources.outputs import write_outputs
from reelflow.sources.tables import Tables
from reelflow.plans.feed import PARSE_RATING_LINES_SQL, _VALID
from reelflow.plans.preparation import _CLEAN_CTE, _PRUNED_CTE

T = config.PRUNE_THRESHOLD
LOOKUP_IDS = (1, 2, 3, 999999999)
PREVIEW_ROWS = 6


def publish_profiles(movies: DataFrame, ratings: DataFrame, links: DataFrame, folder: str) -> dict[str, KeyedTable]:
    """Clean movies, users and rating facts published as keyed tables under ``folder``."""
    banned = P.sparse_movies(movies, ratings, links, T)
    pruned = P.prune_ratings(P.standardize_ratings(ratings, keep=("rated_at", "ingested_at")).ratings, banned)
    batches = {"movies": PB.movies_batch(P.clean_movies(movies, ratings, links, T)),
               "users": PB.users_batch(P.user_profiles(pruned)), "ratings": PB.rating_facts(pruned)}
    tables = {name: KeyedTable(ratings.sparkSession, f"{folder}/{name}", "id") for name in batches}
    for name, batch in batches.items():
        tables[name].upsert(batch)
    return tables


def _published_movies(spark: SparkSession, t: Tables) -> KeyedTable:
    table = KeyedTable(spark, fresh_path(spark, "published-movies"), "id")
    table.upsert(PB.movies_batch(P.clean_movies(t.movies, t.ratings, t.links, T)))
    return table


def publish_genres(spark: SparkSession, root: str) -> DataFrame:
    """The genre dimension published as a keyed table (twice: the second publish changes nothing)."""
    t = Tables(spark, root)
    table = KeyedTable(spark, fresh_path(spark, "published-genres"), "id")
    table.upsert(PB.genres_batch(t.genres))
    return table.upsert(PB.genres_batch(t.genres))


PUBLISH_GENRES_SQL = "SELECT genre_id AS id, name FROM genres"


def publish_movies(spark: SparkSession, root: str) -> DataFrame:
    """Clean movie profiles published into an empty keyed table."""
    return _published_movies(spark, Tables(spark, root)).read()


_CLEAN_MOVIES_CTE = f"WITH {_CLEAN_CTE}"

PUBLISH_MOVIES_SQL = f"""
{_CLEAN_MOVIES_CTE}
SELECT movie_id AS id, title, CAST(rating_count AS INTEGER) AS count_rat, tmdb_id,
       CAST(rating_avg AS FLOAT) AS rat_avg, list_sort(list_distinct(user_ids)) AS user_ids
FROM clean
"""


def publish_users(spark: SparkSession, root: str) -> DataFrame:
    """User profiles published into an empty keyed table."""
    t = Tables(spark, root)
    ratings = t.ratings
    banned = P.sparse_movies(t.movies, ratings, t.links, T)
    pruned = P.prune_ratings(P.standardize_ratings(ratings).ratings, banned)
    table = KeyedTable(spark, fresh_path(spark, "published-users"), "id")
    return table.upsert(PB.users_batch(P.user_profiles(pruned)))


PUBLISH_USERS_SQL = f"""
WITH {_PRUNED_CTE}
SELECT user_id AS id, CAST(count(*) AS INTEGER) AS count_rat, CAST(avg(rating) AS FLOAT) AS avg_rat,
       list_sort(list_distinct(list(movie_id))) AS movie_ids
FROM pruned GROUP BY user_id
"""


def publish_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Clean rating facts published under the (user, movie) surrogate key."""
    t = Tables(spark, root)
    ratings = t.ratings
    banned = P.sparse_movies(t.movies, ratings, t.links, T)
    std = P.standardize_ratings(ratings, keep=("rated_at", "ingested_at"))
    pruned = P.prune_ratings(std.ratings, banned)
    table = KeyedTable(spark, fresh_path(spark, "published-ratings"), "id")
    return table.upsert(PB.rating_facts(pruned))


PUBLISH_RATINGS_SQL = f"""
WITH moments AS (
  SELECT avg(rating) AS mu, stddev_pop(rating) AS sigma
  FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
z AS (
  SELECT r.user_id, r.movie_id, r.rated_at, r.ingested_at,
         CASE WHEN r.rating IS NULL OR isnan(r.rating) THEN NULL
              WHEN m.sigma = 0 THEN 0.0 ELSE (r.rating - m.mu) / m.sigma END AS rating
  FROM ratings r CROSS JOIN moments m),
counts AS (SELECT movie_id, count(*) AS rating_count FROM ratings GROUP BY movie_id),
banned AS (SELECT m.movie_id FROM movies m JOIN counts c USING (movie_id)
           WHERE m.movie_id IN (SELECT movie_id FROM links) AND c.rating_count < {T}),
w AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                   ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn
      FROM z WHERE rating IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM banned))
SELECT user_id * 4294967296 + movie_id AS id, user_id AS id_user, movie_id AS id_movie,
       CAST(rating AS FLOAT) AS rating
FROM w WHERE rn = 1
"""


def movie_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Published movie profiles for ids 1, 2, 3 and 999999999."""
    return _published_movies(spark, Tables(spark, root)).lookup(list(LOOKUP_IDS))


MOVIE_LOOKUP_SQL = (PUBLISH_MOVIES_SQL.rstrip()
                    + f" WHERE movie_id IN ({', '.join(str(i) for i in LOOKUP_IDS)})")


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The six published movies with the smallest ids."""
    table = _published_movies(spark, Tables(spark, root))
    return table.preview(PREVIEW_ROWS, ["id", "title", "count_rat"])


PREVIEW_SQL = f"""
{_CLEAN_MOVIES_CTE}
SELECT movie_id AS id, title, CAST(rating_count AS INTEGER) AS count_rat
FROM clean ORDER BY movie_id LIMIT {PREVIEW_ROWS}
"""


def export_clean_csv(spark: SparkSession, root: str) -> DataFrame:
    """Clean movies written as a CSV exchange file and read back with declared types."""
    t = Tables(spark, root)
    clean = P.clean_movies(t.movies, t.ratings, t.links, T)
    path = X.write_csv(X.with_text_ids(clean, ["user_ids"]), fresh_path(spark, "clean-movies-csv"))
    return X.read_csv_typed(spark, path, "movie_id bigint, title string, genres string, "
                            "rating_count bigint, rating_avg double, tmdb_id string, user_ids string")


EXPORT_CLEAN_CSV_SQL = f"""
{_CLEAN_MOVIES_CTE}
SELECT movie_id, title, genres, rating_count, rating_avg, tmdb_id,
       array_to_string(user_ids, ' ') AS user_ids
FROM clean
"""


def external_id_text(spark: SparkSession, root: str) -> DataFrame:
    """Every link row with its external id as clean text."""
    links = Tables(spark, root).links
    return links.select("movie_id", clean_external_id("tmdb_id").alias("tmdb_id"))


EXTERNAL_ID_TEXT_SQL = r"""
SELECT movie_id, nullif(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g'), '') AS tmdb_id FROM links
"""


def movie_rater_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per rated movie id, the set of raters parsed back from its exchange text."""
    return PB.rater_sets(Tables(spark, root).ratings)


MOVIE_RATER_SETS_SQL = """
SELECT movie_id, list_sort(list_distinct(list(user_id))) AS user_ids FROM ratings GROUP BY movie_id
"""


ERASED_USERS = "1,2,3,999999999"


def erase_users(spark: SparkSession, root: str, users: str = ERASED_USERS, out: str | None = None) -> DataFrame:
    """Removed and kept rows of each table after erasing the ``users`` (ids, separated by commas).

    Writes the five tables without them as ``out/<table>.parquet``, and publishes movies, users and
    ratings anew under ``out/published``.  ``out`` is complete enough to be erased from again.
    """
    t, out = Tables(spark, root), out or fresh_path(spark, "erased")
    wanted = spark.createDataFrame([(int(u),) for u in users.split(",") if u.strip()], "user_id bigint")
    done = erasure.erase_users({name: getattr(t, name) for name in erasure.TABLES}, wanted)
    written = write_outputs(spark, "erased", out, counts=done.counts,
                            **{f"{name}.parquet": rows for name, rows in done.kept.items()})
    publish_profiles(t.movies, Tables(spark, out).ratings, t.links, f"{out}/published")
    return written


ERASE_USERS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, count(*) FILTER (WHERE coalesce({owner} IN ({ERASED_USERS}), false)) AS removed,
       count(*) FILTER (WHERE NOT coalesce({owner} IN ({ERASED_USERS}), false)) AS kept FROM {name}"""
    for name, owner in {**dict.fromkeys(("ratings", "tags", "rec_requests", "user_factors"), "user_id"),
                        "rating_lines": r"TRY_CAST(regexp_extract(line, '^\s*([0-9]+)\s*(,|$)', 1) AS HUGEINT)"}.items())


def import_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The rating feed with the exports merged in, one current rating a user and movie.

    Writes the merged ``ratings``, the ``quarantined`` lines with a reason, and ``counts`` by file.
    """
    t = Tables(spark, root)
    done = imports.import_exports(t.rating_lines, t.ratings, t.movies)
    return write_outputs(spark, "imported", out, ratings=done.ratings, quarantined=done.quarantined, counts=done.counts)


IMPORT_EXPORTS_SQL = rf"""
WITH p AS ({PARSE_RATING_LINES_SQL}),
x AS (SELECT p.*, TRY_CAST(regexp_extract(string_split(regexp_replace(line, '\r$', ''), ',')[4], '^\s*([0-9]+)\s*$', 1) AS BIGINT) AS s
      FROM p JOIN rating_lines USING (source_file, line_no)),
a AS (SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE {_VALID}
      UNION ALL SELECT user_id, movie_id, rating, to_timestamp(s) FROM x WHERE {_VALID} AND s BETWEEN 0 AND 253402300799),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
      FROM a WHERE movie_id IN (SELECT movie_id FROM movies))
SELECT user_id, movie_id, rating, rated_at FROM r WHERE rn = 1
"""

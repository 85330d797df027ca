"""Exploratory, genre and sketch jobs over a folder of tables, with SQL statements.

Jobs take ``(spark, root)`` and return a DataFrame; ``*_SQL`` constants
state the same results in SQL over views named after the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators import explore as E
from reelflow.operators import genres as G
from reelflow.operators import sketches as K
from reelflow.sources.outputs import write_outputs
from reelflow.sources.tables import Tables

TRENDING_WEEK_END = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

_VALID = ("rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0 "
          "AND rating * 2 = floor(rating * 2)")

_RATED_CTE = """
rated AS (
  SELECT movie_id, count(*) AS rating_count,
         avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS rating_avg
  FROM ratings WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY movie_id)
"""

_POP_BAND = ("CASE WHEN rating_count < 50 THEN '0-50' WHEN rating_count < 100 THEN '50-100' "
             "WHEN rating_count < 200 THEN '100-200' ELSE '200+' END")
_TAG_BAND = ("CASE WHEN tag_count < 1 THEN '0' WHEN tag_count < 10 THEN '1-9' "
             "WHEN tag_count < 50 THEN '10-49' WHEN tag_count < 200 THEN '50-199' ELSE '200+' END")

_GENRE_PAIRS_CTE = r"""
names AS (
  SELECT movie_id, regexp_replace(unnest(string_split(genres, '|')), '^\s+|\s+$', '', 'g') AS name
  FROM movies WHERE genres IS NOT NULL),
mg AS (
  SELECT DISTINCT n.movie_id, g.genre_id
  FROM names n JOIN genres g ON lower(n.name) = lower(g.name))
"""


def _relation_sql(source: str, measure: str, band_expr: str, labels: list[str]) -> str:
    values = ", ".join(f"('{label}', {i})" for i, label in enumerate(labels + ["all"]))
    stats = f"""
      count(*) AS movies, avg(rating_avg) AS mean_rating_avg,
      CASE WHEN count(rating_avg) >= 2
                AND stddev_pop(CASE WHEN rating_avg IS NOT NULL THEN {measure} END) > 0
                AND stddev_pop(rating_avg) > 0
           THEN covar_pop(CASE WHEN rating_avg IS NOT NULL THEN {measure} END, rating_avg)
                / (stddev_pop(CASE WHEN rating_avg IS NOT NULL THEN {measure} END)
                   * stddev_pop(rating_avg)) END AS correlation"""
    return f"""
    banded AS (SELECT *, {band_expr} AS band FROM {source}),
    agg AS (SELECT band, {stats} FROM banded GROUP BY band
            UNION ALL SELECT 'all', {stats} FROM banded)
    SELECT l.band, coalesce(a.movies, 0) AS movies, a.mean_rating_avg, a.correlation
    FROM (VALUES {values}) l(band, o) LEFT JOIN agg a USING (band)
    """


def popularity_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Rated movies per rating-count band."""
    t = Tables(spark, root)
    return E.popularity_buckets(spark, E.rated_movie_stats(t.movies, t.ratings))


POPULARITY_BUCKETS_SQL = f"""
WITH {_RATED_CTE}, b AS (SELECT {_POP_BAND} AS band FROM rated)
SELECT l.band, count(b.band) AS movies
FROM (VALUES ('0-50'), ('50-100'), ('100-200'), ('200+')) l(band) LEFT JOIN b USING (band)
GROUP BY l.band
"""


def popularity_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Five-number summary of ratings per movie and the count of high outliers."""
    t = Tables(spark, root)
    return E.popularity_distribution(E.rated_movie_stats(t.movies, t.ratings))


POPULARITY_DISTRIBUTION_SQL = f"""
WITH {_RATED_CTE},
s AS (SELECT count(*) AS movies, min(rating_count) AS min,
             quantile_cont(rating_count, 0.25) AS q1, quantile_cont(rating_count, 0.5) AS median,
             quantile_cont(rating_count, 0.75) AS q3, max(rating_count) AS max FROM rated)
SELECT movies, min, q1, median, q3, max, q3 + 1.5 * (q3 - q1) AS cutoff,
       (SELECT count(*) FROM rated WHERE rating_count > q3 + 1.5 * (q3 - q1)) AS outliers
FROM s
"""


def rating_vs_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating against rating count, per popularity band and overall."""
    t = Tables(spark, root)
    return E.rating_vs_popularity(spark, E.rated_movie_stats(t.movies, t.ratings))


RATING_VS_POPULARITY_SQL = f"WITH {_RATED_CTE}," + _relation_sql(
    "rated", "rating_count", _POP_BAND, ["0-50", "50-100", "100-200", "200+"])


def user_activity_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Users by rating-count band and half-star bin of their mean rating."""
    return E.user_activity_distribution(Tables(spark, root).ratings)


USER_ACTIVITY_DISTRIBUTION_SQL = """
WITH u AS (SELECT user_id, count(*) AS c, avg(rating) AS a FROM ratings
           WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY user_id)
SELECT CASE WHEN c < 10 THEN '1-9' WHEN c < 50 THEN '10-49' WHEN c < 200 THEN '50-199'
            WHEN c < 1000 THEN '200-999' ELSE '1000+' END AS count_band,
       floor(a * 2) / 2 AS avg_bin, count(*) AS users
FROM u GROUP BY 1, 2
"""


def tags_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank tags per movie, flagging movies with 200 or more."""
    return E.tags_per_movie(Tables(spark, root).tags)


_TAG_COUNT_CTE = r"""
tc AS (SELECT movie_id,
              count(*) FILTER (WHERE tag IS NOT NULL
                               AND regexp_replace(tag, '^\s+|\s+$', '', 'g') <> '') AS tag_count
       FROM tags GROUP BY movie_id)
"""

TAGS_PER_MOVIE_SQL = f"WITH {_TAG_COUNT_CTE} SELECT movie_id, tag_count, tag_count >= 200 AS outlier FROM tc"


def rating_vs_tags(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating against tag count, per tag band and overall."""
    t = Tables(spark, root)
    return E.rating_vs_tags(spark, E.rated_movie_stats(t.movies, t.ratings), E.tags_per_movie(t.tags))


RATING_VS_TAGS_SQL = f"""WITH {_RATED_CTE}, {_TAG_COUNT_CTE},
rt AS (SELECT r.*, coalesce(tc.tag_count, 0) AS tag_count FROM rated r LEFT JOIN tc USING (movie_id)),
""" + _relation_sql("rt", "tag_count", _TAG_BAND, ["0", "1-9", "10-49", "50-199", "200+"])


def encode_genres(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """(movie_id, genre_id) for every genre name of a movie that matches the dimension.

    Writes ``pairs`` and the ``unmatched`` names with their movies under ``out``.
    """
    t = Tables(spark, root)
    encoded = G.encode_genres(t.movies, t.genres)
    return write_outputs(spark, "encode-genres", out, pairs=encoded.pairs, unmatched=encoded.unmatched)


ENCODE_GENRES_SQL = f"WITH {_GENRE_PAIRS_CTE} SELECT movie_id, genre_id FROM mg"


def genre_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: catalogue movies, valid ratings and mean rating."""
    t = Tables(spark, root)
    pairs = G.encode_genres(t.movies, t.genres).pairs
    return E.genre_stats(t.genres, pairs, t.ratings)


GENRE_STATS_SQL = f"""
WITH {_GENRE_PAIRS_CTE},
gm AS (SELECT genre_id, count(*) AS movies FROM mg GROUP BY genre_id),
gr AS (SELECT mg.genre_id, count(*) AS ratings, avg(r.rating) AS avg_rating
       FROM mg JOIN ratings r USING (movie_id) WHERE {_VALID.replace('rating', 'r.rating')}
       GROUP BY mg.genre_id)
SELECT g.genre_id, g.name, coalesce(gm.movies, 0) AS movies, coalesce(gr.ratings, 0) AS ratings,
       gr.avg_rating
FROM genres g LEFT JOIN gm USING (genre_id) LEFT JOIN gr USING (genre_id)
"""


def genre_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per year and genre: valid ratings, mean rating and share of the year's valid ratings."""
    t = Tables(spark, root)
    pairs = G.encode_genres(t.movies, t.genres).pairs
    return E.genre_trends(t.genres, pairs, t.ratings)


GENRE_TRENDS_SQL = f"""
WITH {_GENRE_PAIRS_CTE},
v AS (SELECT movie_id, year(timezone('UTC', rated_at)) AS year, rating FROM ratings
      WHERE {_VALID} AND rated_at IS NOT NULL),
yt AS (SELECT year, count(*) AS total FROM v GROUP BY year),
gy AS (SELECT v.year, mg.genre_id, count(*) AS ratings, avg(v.rating) AS avg_rating
       FROM v JOIN mg USING (movie_id) GROUP BY v.year, mg.genre_id)
SELECT gy.year, gy.genre_id, g.name, gy.ratings, gy.avg_rating, gy.ratings / yt.total AS share
FROM gy JOIN yt USING (year) JOIN genres g USING (genre_id)
"""


def user_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, genre): valid ratings on the genre's movies and their mean."""
    t = Tables(spark, root)
    pairs = G.encode_genres(t.movies, t.genres).pairs
    return E.user_genre_affinity(pairs, t.ratings)


USER_GENRE_AFFINITY_SQL = f"""
WITH {_GENRE_PAIRS_CTE}
SELECT r.user_id, mg.genre_id, count(*) AS ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN mg USING (movie_id) WHERE {_VALID.replace('rating', 'r.rating')}
GROUP BY r.user_id, mg.genre_id
"""


def user_genre_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per user: genres rated, genre entropy in bits and the most rated genre's share."""
    t = Tables(spark, root)
    pairs = G.encode_genres(t.movies, t.genres).pairs
    return E.user_genre_breadth(pairs, t.ratings)


USER_GENRE_BREADTH_SQL = f"""
WITH {_GENRE_PAIRS_CTE},
c AS (SELECT r.user_id, mg.genre_id, count(*) AS c
      FROM ratings r JOIN mg USING (movie_id) WHERE {_VALID.replace('rating', 'r.rating')}
      GROUP BY r.user_id, mg.genre_id),
t AS (SELECT user_id, sum(c) AS total FROM c GROUP BY user_id),
top AS (SELECT user_id, genre_id, c,
               row_number() OVER (PARTITION BY user_id ORDER BY c DESC, genre_id) AS k FROM c)
SELECT t.user_id, (SELECT count(*) FROM c WHERE c.user_id = t.user_id) AS genres, t.total AS genre_ratings,
       greatest(-(SELECT sum((c.c / t.total) * log2(c.c / t.total)) FROM c WHERE c.user_id = t.user_id), 0.0)
         AS entropy,
       top.genre_id AS top_genre_id, top.c / t.total AS top_share
FROM t JOIN top ON top.user_id = t.user_id AND top.k = 1
"""


def top_tags_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """The three normalized tags most users gave each movie."""
    return E.top_tags_per_movie(Tables(spark, root).tags)


TOP_TAGS_PER_MOVIE_SQL = r"""
WITH n AS (
  SELECT movie_id, user_id,
         lower(regexp_replace(regexp_replace(tag, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS tag
  FROM tags),
c AS (SELECT movie_id, tag, count(DISTINCT user_id) AS users FROM n
      WHERE tag IS NOT NULL AND tag <> '' GROUP BY movie_id, tag),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY users DESC, tag ASC) AS rank FROM c)
SELECT movie_id, rank, tag, users FROM r WHERE rank <= 3
"""


def tag_relevance(spark: SparkSession, root: str) -> DataFrame:
    """Per (movie, normalized tag): share of the movie's distinct taggers who used the tag."""
    return E.tag_relevance(Tables(spark, root).tags)


TAG_RELEVANCE_SQL = r"""
WITH n AS (
  SELECT DISTINCT movie_id, user_id,
         lower(regexp_replace(regexp_replace(tag, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS tag
  FROM tags),
t AS (SELECT * FROM n WHERE tag IS NOT NULL AND tag <> '' AND movie_id IS NOT NULL
      AND user_id IS NOT NULL),
pt AS (SELECT movie_id, tag, count(*) AS taggers FROM t GROUP BY movie_id, tag),
pm AS (SELECT movie_id, count(DISTINCT user_id) AS movie_taggers FROM t GROUP BY movie_id)
SELECT movie_id, tag, taggers, movie_taggers, taggers / movie_taggers AS relevance
FROM pt JOIN pm USING (movie_id)
"""


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: rating rows, distinct users and movies, mean valid rating."""
    return E.daily_activity(Tables(spark, root).ratings)


DAILY_ACTIVITY_SQL = f"""
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS ratings,
       count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       avg(CASE WHEN {_VALID} THEN rating END) AS avg_rating
FROM ratings GROUP BY 1
"""


def trending_movies(spark: SparkSession, root: str) -> DataFrame:
    """The 20 movies with most valid ratings in the last week of 2024, with the week before."""
    return E.trending_movies(Tables(spark, root).ratings, TRENDING_WEEK_END)


TRENDING_MOVIES_SQL = f"""
WITH c AS (
  SELECT movie_id,
         count(*) FILTER (WHERE rated_at >= TIMESTAMPTZ '2024-12-25 00:00:00+00') AS recent,
         count(*) FILTER (WHERE rated_at < TIMESTAMPTZ '2024-12-25 00:00:00+00') AS previous
  FROM ratings
  WHERE rated_at >= TIMESTAMPTZ '2024-12-18 00:00:00+00'
    AND rated_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND {_VALID}
  GROUP BY movie_id HAVING recent >= 1)
SELECT CAST(row_number() OVER (ORDER BY recent DESC, movie_id) AS INTEGER) AS rank,
       movie_id, recent, previous
FROM c ORDER BY recent DESC, movie_id LIMIT 20
"""


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first valid rating: share of the cohort rating again in each later month."""
    return E.user_retention(Tables(spark, root).ratings)


USER_RETENTION_SQL = f"""
WITH um AS (
  SELECT DISTINCT user_id,
         year(timezone('UTC', rated_at)) * 12 + month(timezone('UTC', rated_at)) - 1 AS m
  FROM ratings WHERE {_VALID} AND rated_at IS NOT NULL AND user_id IS NOT NULL),
f AS (SELECT user_id, min(m) AS first FROM um GROUP BY user_id),
a AS (SELECT f.first, um.m - f.first AS k, count(*) AS users
      FROM um JOIN f USING (user_id) GROUP BY 1, 2),
c AS (SELECT first, users AS cohort_users FROM a WHERE k = 0),
grid AS (SELECT first, cohort_users,
                unnest(range(0, (SELECT max(m) FROM um) - first + 1)) AS k FROM c)
SELECT make_date(CAST(first // 12 AS INTEGER), CAST(first % 12 + 1 AS INTEGER), 1) AS cohort_month,
       CAST(k AS INTEGER) AS months_after, coalesce(a.users, 0) AS users, cohort_users,
       coalesce(a.users, 0) / cohort_users AS share
FROM grid LEFT JOIN a USING (first, k)
"""


def approx_distinct_raters(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct raters per movie (within a few percent)."""
    return K.approx_distinct_raters(Tables(spark, root).ratings)


def approx_popularity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of ratings per movie."""
    return K.approx_popularity_quantiles(spark, Tables(spark, root).ratings)


def heavy_hitter_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movies holding at least 1% of all rating rows."""
    return K.heavy_hitter_movies(Tables(spark, root).ratings, 0.01)


HEAVY_HITTER_MOVIES_SQL = """
SELECT movie_id, count(*) AS est_rows FROM ratings GROUP BY movie_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ratings)
"""


def recommend_by_content(spark: SparkSession, root: str) -> DataFrame:
    """Ten unseen movies per requesting user, scored by the user's genre affinities."""
    from reelflow.operators import content as C
    t = Tables(spark, root)
    ratings = t.ratings
    pairs = G.encode_genres(t.movies, t.genres).pairs
    users = C.requesting_users_with_ratings(t.rec_requests, ratings)
    return C.recommend_by_content(t.genres, t.movies, pairs, ratings, users, 10)


RECOMMEND_BY_CONTENT_SQL = f"""
WITH {_GENRE_PAIRS_CTE},
u AS (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL),
vr AS (SELECT r.user_id, r.movie_id, r.rating FROM ratings r JOIN u USING (user_id)
       WHERE {_VALID.replace('rating', 'r.rating')}),
aff AS (SELECT vr.user_id, mg.genre_id, avg(vr.rating) AS a FROM vr JOIN mg USING (movie_id)
        GROUP BY vr.user_id, mg.genre_id),
cand AS (SELECT u.user_id, m.movie_id FROM u CROSS JOIN (SELECT DISTINCT movie_id FROM movies) m
         WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id)),
sc AS (SELECT c.user_id, c.movie_id, avg(aff.a) AS score
       FROM cand c JOIN mg USING (movie_id)
       JOIN aff ON aff.user_id = c.user_id AND aff.genre_id = mg.genre_id
       GROUP BY c.user_id, c.movie_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER)
          AS rank FROM sc)
SELECT user_id, rank, movie_id, score FROM r WHERE rank <= 10
"""

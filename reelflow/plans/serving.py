"""Serving jobs over a stored factor model, with SQL statements of their results.

The stored model is the ``user_factors`` / ``item_factors`` pair of tables.
Jobs that serve "from a saved model" first write the pair in MLlib's ALS
model format under the session's shared work folder and load it back, so
the same code serves models trained here or elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.ratings import split_bucket, split_name
from reelflow.operators import diversity as D
from reelflow.operators import genres as G
from reelflow.operators import recommend as R
from reelflow.session import fresh_path
from reelflow.sources import models as M
from reelflow.sources.tables import Tables

N_KNOWN = config.N_KNOWN_USER
REQUESTED_MOVIES = (1, 2, 3, 999999999)
HOLDOUT_USER = 1


def saved_model_factors(spark: SparkSession, t: Tables, path: str = "") -> tuple[DataFrame, DataFrame]:
    """The factors of the model saved at ``path``; by default the stored factors, saved first."""
    path = path or M.save_factor_model(spark, t.user_factors, t.item_factors, fresh_path(spark, "model"))
    model = M.load_factor_model(path)
    return M.user_factors_of(model), M.item_factors_of(model)


def requested_users(t: Tables, users: str = "") -> DataFrame:
    """The ``users`` (ids, separated by commas), by default all known ones of the request table."""
    if users:
        return t.spark.createDataFrame([(int(u),) for u in users.split(",")], "user_id bigint").distinct()
    return t.rec_requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def model_save_load(spark: SparkSession, root: str) -> DataFrame:
    """The stored factors after a save to a fresh path and a load."""
    t = Tables(spark, root)
    path = M.save_factor_model(spark, t.user_factors, t.item_factors, fresh_path(spark, "model"))
    return M.model_factors(M.load_factor_model(path))


MODEL_SAVE_LOAD_SQL = """
SELECT 'user' AS kind, user_id AS id, features FROM user_factors
UNION ALL SELECT 'item', movie_id, features FROM item_factors
"""


def recommend_all_users(spark: SparkSession, root: str) -> DataFrame:
    """Top-15 lists for every user of the saved model, written as a serving table."""
    t = Tables(spark, root)
    uf, itf = saved_model_factors(spark, t)
    out = fresh_path(spark, "recommendations")
    R.recommend_all_users(uf, itf, N_KNOWN).write.parquet(out)
    return spark.read.parquet(out)


_SCORES = "CAST(list_dot_product(u.features, i.features) AS FLOAT)"


def _nested_sql(users: str) -> str:
    return f"""
    WITH s AS (SELECT u.user_id, i.movie_id, {_SCORES} AS score
               FROM {users} u CROSS JOIN item_factors i),
    r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rk FROM s)
    SELECT user_id, list({{'movie_id': movie_id, 'score': score}} ORDER BY rk) AS recommendations
    FROM r WHERE rk <= {N_KNOWN} GROUP BY user_id
    """


RECOMMEND_ALL_USERS_SQL = _nested_sql("user_factors")

_REQUESTED = ("(SELECT * FROM user_factors WHERE user_id IN "
              "(SELECT user_id FROM rec_requests WHERE user_id IS NOT NULL))")


def recommend_for_users(spark: SparkSession, root: str, n: int = N_KNOWN, model: str = "", users: str = "") -> DataFrame:
    """Top-``n`` lists from a saved ``model`` for ``users``, by default those of the request table."""
    t = Tables(spark, root)
    uf, itf = saved_model_factors(spark, t, model)
    return R.recommend_for_users(uf, itf, requested_users(t, users), n)


RECOMMEND_FOR_USERS_SQL = _nested_sql(_REQUESTED)


def flatten_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The requested users' top-15 lists, one row per recommended movie."""
    t = Tables(spark, root)
    nested = R.recommend_for_users(t.user_factors, t.item_factors, requested_users(t), N_KNOWN)
    return R.flatten_recommendations(nested)


_FLAT_SQL = f"""
WITH s AS (SELECT u.user_id, i.movie_id, {_SCORES} AS score
           FROM {_REQUESTED} u CROSS JOIN item_factors i),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER)
          AS rank FROM s)
"""

FLATTEN_RECOMMENDATIONS_SQL = f"{_FLAT_SQL} SELECT user_id, rank, movie_id, score FROM r WHERE rank <= {N_KNOWN}"


def recommend_exclude_seen(spark: SparkSession, root: str) -> DataFrame:
    """Top-15 unseen movies for the requested known users."""
    t = Tables(spark, root)
    return R.recommend_exclude_seen(t.user_factors, t.item_factors, requested_users(t), t.ratings,
                                    N_KNOWN)


RECOMMEND_EXCLUDE_SEEN_SQL = f"""
WITH s AS (SELECT u.user_id, i.movie_id, {_SCORES} AS score
           FROM {_REQUESTED} u CROSS JOIN item_factors i
           WHERE NOT EXISTS (SELECT 1 FROM ratings r
                             WHERE r.user_id = u.user_id AND r.movie_id = i.movie_id)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER)
          AS rank FROM s)
SELECT user_id, rank, movie_id, score FROM r WHERE rank <= {N_KNOWN}
"""


def recommend_diverse(spark: SparkSession, root: str) -> DataFrame:
    """Top-15 per requested known user with no genre holding more than half of the list."""
    t = Tables(spark, root)
    pairs = G.encode_genres(t.movies, t.genres).pairs
    return D.recommend_diverse(t.user_factors, t.item_factors, pairs, requested_users(t), N_KNOWN,
                               max_share=0.5)


def audience_for_movies(spark: SparkSession, root: str) -> DataFrame:
    """The 15 users predicted to rate each of movies 1, 2, 3 and 999999999 highest."""
    t = Tables(spark, root)
    wanted = spark.createDataFrame([(m,) for m in REQUESTED_MOVIES], "movie_id bigint")
    return R.audience_for_movies(t.user_factors, t.item_factors, wanted, N_KNOWN)


AUDIENCE_FOR_MOVIES_SQL = f"""
WITH s AS (SELECT i.movie_id, u.user_id, {_SCORES} AS score
           FROM item_factors i CROSS JOIN user_factors u
           WHERE i.movie_id IN ({", ".join(str(m) for m in REQUESTED_MOVIES)})),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id) AS rk FROM s)
SELECT movie_id, list({{'user_id': user_id, 'score': score}} ORDER BY rk) AS recommendations
FROM r WHERE rk <= {N_KNOWN} GROUP BY movie_id
"""


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """The 10 most cosine-similar other movies of every movie with factors."""
    return R.similar_movies(Tables(spark, root).item_factors, config.N_SIMILAR)


SIMILAR_MOVIES_SQL = f"""
WITH v AS (SELECT movie_id, features FROM item_factors
           WHERE list_dot_product(features, features) > 0),
s AS (SELECT a.movie_id, b.movie_id AS similar_id,
             list_cosine_similarity(CAST(a.features AS DOUBLE[]), CAST(b.features AS DOUBLE[]))
               AS similarity
      FROM v a JOIN v b ON a.movie_id <> b.movie_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id)
                     AS INTEGER) AS rank FROM s)
SELECT movie_id, rank, similar_id, similarity FROM r WHERE rank <= {config.N_SIMILAR}
"""


def similar_movies_approx(spark: SparkSession, root: str) -> DataFrame:
    """Ten approximately most similar movies per movie (clustered, multi-probe search)."""
    from reelflow.operators.neighbours import similar_movies_approx as search
    return search(Tables(spark, root).item_factors, config.N_SIMILAR)


def score_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Predicted rating of every rating row whose user and movie have factors."""
    t = Tables(spark, root)
    return R.score_pairs(t.ratings, t.user_factors, t.item_factors)


SCORE_PAIRS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, CAST(list_dot_product(u.features, i.features) AS FLOAT) AS prediction
FROM ratings r JOIN user_factors u USING (user_id) JOIN item_factors i USING (movie_id)
"""


def rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the stored model on the feed, with scored and dropped row counts."""
    t = Tables(spark, root)
    return R.rmse_with_counts(t.ratings, t.user_factors, t.item_factors)


RMSE_SQL = """
WITH r AS (SELECT r.rating, u.features AS uf, i.features AS itf
           FROM ratings r LEFT JOIN user_factors u USING (user_id)
           LEFT JOIN item_factors i USING (movie_id)
           WHERE r.rating IS NOT NULL AND NOT isnan(r.rating))
SELECT sqrt(avg(CASE WHEN uf IS NOT NULL AND itf IS NOT NULL
                     THEN pow(rating - CAST(list_dot_product(uf, itf) AS FLOAT), 2) END)) AS rmse,
       count(*) FILTER (WHERE uf IS NOT NULL AND itf IS NOT NULL) AS scored,
       count(*) FILTER (WHERE uf IS NULL OR itf IS NULL) AS dropped
FROM r
"""


def rank_user_holdout(spark: SparkSession, root: str) -> DataFrame:
    """User 1's test-split ratings scored by the stored model, best first."""
    t = Tables(spark, root)
    rows = (t.ratings.where((F.col("user_id") == HOLDOUT_USER) & F.col("rating").isNotNull()
                            & ~F.isnan("rating"))
            .where(split_name(split_bucket()) == "test"))
    return R.rank_holdout(rows, t.user_factors, t.item_factors)


_MD5_BUCKET = ("CAST(('0x' || substr(md5(concat_ws(':', user_id, movie_id, 99)), 1, 8)) AS UBIGINT) % 10")

RANK_USER_HOLDOUT_SQL = f"""
WITH t AS (SELECT * FROM ratings
           WHERE user_id = {HOLDOUT_USER} AND rating IS NOT NULL AND NOT isnan(rating)
             AND {_MD5_BUCKET} >= 8),
s AS (SELECT t.movie_id, t.rating, CAST(list_dot_product(u.features, i.features) AS FLOAT) AS prediction
      FROM t JOIN user_factors u USING (user_id) JOIN item_factors i USING (movie_id))
SELECT CAST(row_number() OVER (ORDER BY prediction DESC, movie_id, rating DESC) AS INTEGER) AS rank,
       movie_id, rating, prediction FROM s
"""


def recommendation_details(spark: SparkSession, root: str) -> DataFrame:
    """Requested users' top-15 lists with each movie's title, genres, popularity and link."""
    t = Tables(spark, root)
    flat = flatten_recommendations(spark, root)
    return R.recommendation_details(flat, t.movies, t.ratings, t.links)


RECOMMENDATION_DETAILS_SQL = f"""
{_FLAT_SQL},
f AS (SELECT user_id, rank, movie_id, score FROM r WHERE rank <= {N_KNOWN}),
st AS (SELECT movie_id, count(*) AS rating_count,
              avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
                        AND rating * 2 = floor(rating * 2) THEN rating END) AS rating_avg
       FROM ratings GROUP BY movie_id)
SELECT f.user_id, f.rank, f.movie_id, f.score, m.title, m.genres,
       coalesce(st.rating_count, 0) AS rating_count, st.rating_avg, l.tmdb_id
FROM f LEFT JOIN movies m USING (movie_id) LEFT JOIN st USING (movie_id) LEFT JOIN links l USING (movie_id)
"""


def similar_users(spark: SparkSession, root: str) -> DataFrame:
    """The ten most cosine-similar other users of every user with factors."""
    return R.similar_users(Tables(spark, root).user_factors, config.N_SIMILAR)


SIMILAR_USERS_SQL = f"""
WITH v AS (SELECT user_id, features FROM user_factors WHERE list_dot_product(features, features) > 0),
s AS (SELECT a.user_id, b.user_id AS similar_id,
             list_cosine_similarity(CAST(a.features AS DOUBLE[]), CAST(b.features AS DOUBLE[])) AS similarity
      FROM v a JOIN v b ON a.user_id <> b.user_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, similar_id)
                     AS INTEGER) AS rank FROM s)
SELECT user_id, rank, similar_id, similarity FROM r WHERE rank <= {config.N_SIMILAR}
"""


COVERAGE_BANDS = (("0", 0, 1), ("1-49", 1, 50), ("50-199", 50, 200), ("200+", 200, None))


def catalogue_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of catalogue movies that appear in some user's top-15, per popularity band."""
    t = Tables(spark, root)
    recs = R.recommend_ranked(t.user_factors, t.item_factors, N_KNOWN)
    counts = t.ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    catalogue = (t.movies.select("movie_id").distinct().join(counts, "movie_id", "left")
                 .select("movie_id", F.coalesce("rating_count", F.lit(0)).alias("rating_count")))
    return R.catalogue_coverage(recs, catalogue, COVERAGE_BANDS)


CATALOGUE_COVERAGE_SQL = f"""
WITH s AS (SELECT u.user_id, i.movie_id, {_SCORES} AS score
           FROM user_factors u CROSS JOIN item_factors i),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rk FROM s),
shown AS (SELECT DISTINCT movie_id FROM r WHERE rk <= {N_KNOWN}),
c AS (SELECT m.movie_id, coalesce(x.n, 0) AS rating_count, m.movie_id IN (SELECT movie_id FROM shown) AS sh
      FROM (SELECT DISTINCT movie_id FROM movies) m
      LEFT JOIN (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id) x USING (movie_id)),
b AS (SELECT CASE WHEN rating_count < 1 THEN '0' WHEN rating_count < 50 THEN '1-49'
                  WHEN rating_count < 200 THEN '50-199' ELSE '200+' END AS band, sh FROM c),
g AS (SELECT band, count(*) AS movies, count(*) FILTER (WHERE sh) AS recommended FROM b GROUP BY band
      UNION ALL SELECT 'all', count(*), count(*) FILTER (WHERE sh) FROM b)
SELECT band, movies, recommended, recommended / movies AS coverage FROM g
"""

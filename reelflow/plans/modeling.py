"""Model jobs: split, train, tune, test, save, and recommend for new users.

Jobs take ``(spark, root)`` and return a DataFrame.  Only deterministic
results have a ``*_SQL`` statement; fitted models are checked by their
properties (error bars against the mean predictor, laws of the rankings).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reelflow import config
from reelflow.operators import foldin as FI
from reelflow.operators import newuser as NU
from reelflow.operators import prepare as P
from reelflow.operators import recommend as R
from reelflow.operators import training as TR
from reelflow.plans.serving import requested_users, saved_model_factors
from reelflow.session import fresh_path
from reelflow.sources.outputs import write_outputs
from reelflow.sources.tables import Tables

NEW_USER_TERM = "lantern"
FAVOURITE_TERMS = "Lantern,Harbor"

_SPLIT_CTE = """
b AS (SELECT user_id, movie_id, rating,
             CAST(('0x' || substr(md5(concat_ws(':', user_id, movie_id, 99)), 1, 8)) AS UBIGINT) % 10
               AS bucket
      FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
s AS (SELECT user_id, movie_id, rating,
             CASE WHEN bucket < 6 THEN 'train' WHEN bucket < 8 THEN 'validation' ELSE 'test' END AS split
      FROM b)
"""


def split_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Usable ratings tagged train / validation / test by a hash of the pair."""
    return TR.split_ratings(Tables(spark, root).ratings)


SPLIT_RATINGS_SQL = f"WITH {_SPLIT_CTE} SELECT user_id, movie_id, rating, split FROM s"


def baseline_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of predicting the training mean on the validation part."""
    split = TR.split_ratings(Tables(spark, root).ratings)
    mean, err, rows = TR.mean_baseline(TR.part(split, "train"), TR.part(split, "validation"))
    return spark.createDataFrame([(mean, err, rows)], "train_mean double, rmse double, rows bigint")


BASELINE_RMSE_SQL = f"""
WITH {_SPLIT_CTE}, m AS (SELECT avg(rating) AS mu FROM s WHERE split = 'train')
SELECT (SELECT mu FROM m) AS train_mean,
       sqrt(avg(pow(rating - (SELECT mu FROM m), 2))) AS rmse, count(*) AS rows
FROM s WHERE split = 'validation'
"""


def bias_baseline_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Error on the validation part of mean + movie bias + user bias fitted on the training part."""
    split = TR.split_ratings(Tables(spark, root).ratings)
    mean, err, rows = TR.bias_baseline(TR.part(split, "train"), TR.part(split, "validation"))
    return spark.createDataFrame([(mean, err, rows)], "train_mean double, rmse double, rows bigint")


BIAS_BASELINE_RMSE_SQL = f"""
WITH {_SPLIT_CTE},
tr AS (SELECT * FROM s WHERE split = 'train'),
m AS (SELECT avg(rating) AS mu FROM tr),
bi AS (SELECT movie_id, sum(rating - (SELECT mu FROM m)) / (count(*) + 25.0) AS bi
       FROM tr GROUP BY movie_id),
bu AS (SELECT user_id, sum(rating - (SELECT mu FROM m) - bi) / (count(*) + 10.0) AS bu
       FROM tr JOIN bi USING (movie_id) GROUP BY user_id),
e AS (SELECT v.rating - (SELECT mu FROM m) - coalesce(bu.bu, 0) - coalesce(bi.bi, 0) AS e
      FROM s v LEFT JOIN bu USING (user_id) LEFT JOIN bi USING (movie_id)
      WHERE v.split = 'validation')
SELECT (SELECT mu FROM m) AS train_mean, sqrt(avg(e * e)) AS rmse, count(*) AS rows FROM e
"""


def ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and NDCG at 10 of the stored factors' lists on the test part."""
    t = Tables(spark, root)
    return R.ranking_metrics(TR.split_ratings(t.ratings), t.user_factors, t.item_factors, k=10,
                             relevant_at=4.0)


RANKING_METRICS_SQL = f"""
WITH {_SPLIT_CTE},
rel AS (SELECT DISTINCT user_id, movie_id FROM s
        WHERE split = 'test' AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
          AND rating >= 4.0 AND movie_id IN (SELECT movie_id FROM item_factors)),
pu AS (SELECT user_id, count(*) AS rel FROM rel
       WHERE user_id IN (SELECT user_id FROM user_factors) GROUP BY user_id),
seen AS (SELECT DISTINCT user_id, movie_id FROM s WHERE split <> 'test'),
sc AS (SELECT u.user_id, i.movie_id, CAST(list_dot_product(u.features, i.features) AS FLOAT) AS score
       FROM user_factors u JOIN pu USING (user_id) CROSS JOIN item_factors i
       WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.user_id = u.user_id AND x.movie_id = i.movie_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM sc),
h AS (SELECT user_id, count(*) AS hits, sum(1 / log2(rank + 1)) AS dcg
      FROM r JOIN rel USING (user_id, movie_id) WHERE rank <= 10 GROUP BY user_id),
per AS (SELECT coalesce(h.hits, 0) AS hits, coalesce(h.dcg, 0) AS dcg, pu.rel,
               list_sum(list_transform(range(1, least(pu.rel, 10) + 1), lambda i: 1 / log2(i + 1))) AS idcg
        FROM pu LEFT JOIN h USING (user_id))
SELECT 10 AS k, count(*) AS users, avg(hits / 10) AS precision, avg(hits / rel) AS recall,
       avg(dcg / idcg) AS ndcg
FROM per
"""


def als_train(spark: SparkSession, root: str) -> DataFrame:
    """Factors of the rank-20 ALS model fitted on the training part."""
    train = TR.part(TR.split_ratings(Tables(spark, root).ratings), "train")
    model = TR.fit(TR.make_als(), train)
    return TR.factor_rows(model)


def _splits(t: Tables):
    split = TR.split_ratings(t.ratings).persist(StorageLevel.MEMORY_AND_DISK)
    return split, TR.part(split, "train"), TR.part(split, "validation"), TR.part(split, "test")


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Validation RMSE of each grid point; the winner is saved under the work folder."""
    split, train, validation, _ = _splits(Tables(spark, root))
    result = TR.grid_search(spark, train, validation)
    result.best_model.write().save(fresh_path(spark, "grid-winner"))
    split.unpersist()
    return result.table


def tune_and_test(spark: SparkSession, root: str) -> DataFrame:
    """The grid winner's validation RMSE and its error on the untouched test part."""
    split, train, validation, test = _splits(Tables(spark, root))
    result = TR.grid_search(spark, train, validation)
    test_rmse, scored = TR.rmse_of(result.best_model, test)
    total = test.count()
    split.unpersist()
    return spark.createDataFrame(
        [(result.best_rank, result.best_reg, result.best_rmse, test_rmse, scored, total - scored)],
        "rank int, reg_param double, validation_rmse double, test_rmse double, "
        "test_scored bigint, test_dropped bigint")


def train_and_save(spark: SparkSession, root: str, rank: int = config.ALS_RANK, max_iter: int = config.ALS_MAX_ITER,
                   reg_param: float = config.ALS_REG, model: str = "") -> DataFrame:
    """Fit on the training part; save the model at ``model`` (default: a new path), its settings beside it."""
    path = model or fresh_path(spark, "als-model")
    return TR.train_and_save(spark, Tables(spark, root).ratings, path, path + "-settings", rank, max_iter, reg_param)


def backtest_model(spark: SparkSession, root: str, first: int = 2022, last: int = 2024) -> DataFrame:
    """For each year, the error of a model that was fitted on what was known when the year began."""
    return TR.backtest(Tables(spark, root).ratings, range(first, last + 1))


def refresh_recommendations(spark: SparkSession, root: str, threshold: int = config.PRUNE_THRESHOLD,
                            n: int = config.N_KNOWN_USER, model: str = "", out: str = "") -> DataFrame:
    """From the raw tables to the requesting users' ``n`` best movies: prepare, train, save, load and serve.

    Writes the clean ratings under ``out`` and the model at ``model`` (default: new paths).  To serve
    that model again later without training, give its path to ``recommend_for_users``.
    """
    t = Tables(spark, root)
    banned = P.sparse_movies(t.movies, t.ratings, t.links, threshold)
    clean = P.prune_ratings(P.standardize_ratings(t.ratings).ratings, banned).where("rating is not null")
    clean = write_outputs(spark, "refreshed", out, clean_ratings=clean)
    path = model or fresh_path(spark, "refreshed-model")
    TR.fit(TR.make_als(), TR.part(TR.split_ratings(clean), "train")).write().save(path)
    return R.recommend_ranked(*saved_model_factors(spark, t, path), n, requested_users(t))


def recommend_from_title(spark: SparkSession, root: str, term: str = NEW_USER_TERM, n: int = 10) -> DataFrame:
    """``n`` movies for a new user who likes every title with ``term`` (model refitted)."""
    t = Tables(spark, root)
    return NU.recommend_from_title(t.ratings, t.movies, term, n)


def recommend_from_favourites(spark: SparkSession, root: str, terms: str = FAVOURITE_TERMS, n: int = 10) -> DataFrame:
    """``n`` movies for a new user who likes titles with any of the ``terms``, separated by commas."""
    t = Tables(spark, root)
    return NU.recommend_from_favourites(t.ratings, t.movies, terms.split(","), n)


def fold_in_users(spark: SparkSession, root: str) -> DataFrame:
    """Top-n for every term-only request, folded in against the stored item factors."""
    t = Tables(spark, root)
    return FI.fold_in_users(t.rec_requests, t.movies, t.item_factors)


def answer_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answers to every request: known users from factors, new users by fold-in.

    Writes ``answers`` and the ``quarantined`` requests, each with its reason, under ``out``.
    """
    t = Tables(spark, root)
    done = FI.answer_requests(t.rec_requests, t.movies, t.user_factors, t.item_factors)
    written = write_outputs(spark, "answer-requests", out, answers=done.answers, quarantined=done.quarantined)
    done.release()
    return written

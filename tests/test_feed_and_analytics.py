"""Feed, search, exploratory and sketch jobs against SQL statements and brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelflow.operators import incremental as I
from reelflow.plans import analytics as A
from reelflow.plans import feed as FD
from reelflow.sources.tables import Tables

from .conftest import assert_same_rows, data_root, duckdb_rows

CASES = [
    (FD.validate_ratings, FD.VALIDATE_RATINGS_SQL),
    (FD.dedupe_ratings, FD.DEDUPE_RATINGS_SQL),
    (FD.rating_histogram, FD.RATING_HISTOGRAM_SQL),
    (FD.parse_rating_lines, FD.PARSE_RATING_LINES_SQL),
    (FD.title_search, FD.TITLE_SEARCH_SQL),
    (FD.title_search_many, FD.TITLE_SEARCH_MANY_SQL),
    (FD.user_history, FD.USER_HISTORY_SQL),
    (FD.append_new_user, FD.APPEND_NEW_USER_SQL),
    (FD.candidate_pairs, FD.CANDIDATE_PAIRS_SQL),
    (FD.incremental_movie_stats, FD.INCREMENTAL_MOVIE_STATS_SQL),
    (A.popularity_buckets, A.POPULARITY_BUCKETS_SQL),
    (A.popularity_distribution, A.POPULARITY_DISTRIBUTION_SQL),
    (A.rating_vs_popularity, A.RATING_VS_POPULARITY_SQL),
    (A.user_activity_distribution, A.USER_ACTIVITY_DISTRIBUTION_SQL),
    (A.tags_per_movie, A.TAGS_PER_MOVIE_SQL),
    (A.rating_vs_tags, A.RATING_VS_TAGS_SQL),
    (A.encode_genres, A.ENCODE_GENRES_SQL),
    (A.genre_stats, A.GENRE_STATS_SQL),
    (A.user_genre_affinity, A.USER_GENRE_AFFINITY_SQL),
    (A.genre_trends, A.GENRE_TRENDS_SQL),
    (A.user_genre_breadth, A.USER_GENRE_BREADTH_SQL),
    (A.top_tags_per_movie, A.TOP_TAGS_PER_MOVIE_SQL),
    (A.tag_relevance, A.TAG_RELEVANCE_SQL),
    (A.daily_activity, A.DAILY_ACTIVITY_SQL),
    (A.user_retention, A.USER_RETENTION_SQL),
    (A.trending_movies, A.TRENDING_MOVIES_SQL),
    (A.heavy_hitter_movies, A.HEAVY_HITTER_MOVIES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), root, sql)


def test_incremental_batch_applied_twice_changes_nothing(spark, tmp_path):
    ratings = Tables(spark, data_root("sf0.001")).ratings
    store = I.MovieStatsStore(spark, str(tmp_path / "state"))
    first = ratings.where(F.col("movie_id") % 2 == 0)
    rest = ratings.where(F.col("movie_id") % 2 == 1)
    assert store.apply("a", first)
    assert store.apply("b", rest)
    before = sorted(store.result().collect())
    assert not store.apply("b", rest)
    assert sorted(store.result().collect()) == before


def test_approx_distinct_raters_within_five_percent(spark):
    root = data_root("sf0.01")
    got = {r[0]: r[1] for r in A.approx_distinct_raters(spark, root).collect()}
    exact = dict(duckdb_rows(root, "SELECT movie_id, count(DISTINCT user_id) FROM ratings GROUP BY 1"))
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_rank_error(spark):
    root = data_root("sf0.01")
    counts = [r[0] for r in duckdb_rows(root, "SELECT count(*) FROM ratings GROUP BY movie_id")]
    n = len(counts)
    for p, value in A.approx_popularity_quantiles(spark, root).collect():
        below = sum(c < value for c in counts)
        at_most = sum(c <= value for c in counts)
        assert below <= (p + 0.01) * n and at_most >= (p - 0.01) * n


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_recommend_by_content_matches_sql(spark, dataset):
    root = data_root(dataset)
    assert_same_rows(A.recommend_by_content(spark, root), root, A.RECOMMEND_BY_CONTENT_SQL)

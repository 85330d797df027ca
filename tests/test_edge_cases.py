"""Hand-built tables with awkward rows: the preparation rules, search semantics and exchange text.

The twelve ratings below are made up for the test: mean 3 and population
deviation 1, so every z-score is +1 or -1; movie 3 has exactly T = 2 rows,
movie 6 has no link row and movie 99 is missing from the catalogue.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from reelflow.operators import explore as E
from reelflow.operators import prepare as P
from reelflow.sources import exchange as X

MOVIES = [(1, "Steel Hawk (2008)", "Action|Sci-Fi"),
          (2, 'Steel Hawk "Two", The (2010)', "Action"),
          (3, "A steel hawk Story (1999)", "Drama"),
          (4, "100% Wool (2001)", "Comedy"),
          (5, "100 Doors (1995)", "(unlisted)"),
          (6, "Quiet Lake (1987)", "Drama")]
RATINGS = [(1, 1, 4.0), (1, 2, 4.0), (1, 3, 2.0), (2, 1, 4.0), (2, 2, 2.0), (2, 6, 4.0),
           (3, 1, 2.0), (3, 2, 2.0), (3, 3, 4.0), (4, 1, 4.0), (4, 99, 2.0), (5, 4, 2.0)]
LINKS = [(1, "0101"), (2, None), (3, "103"), (4, "104"), (5, "105")]


@pytest.fixture(scope="module")
def tables(spark):
    movies = spark.createDataFrame(MOVIES, "movie_id bigint, title string, genres string")
    ratings = spark.createDataFrame(RATINGS, "user_id bigint, movie_id bigint, rating double")
    links = spark.createDataFrame(LINKS, "movie_id bigint, tmdb_id string")
    return movies, ratings, links


def test_standardization_gives_unit_scores(tables):
    _, ratings, _ = tables
    std = P.standardize_ratings(ratings)
    assert (std.mu, std.sigma) == (3.0, 1.0)
    assert sorted({r.rating for r in std.ratings.collect()}) == [-1.0, 1.0]


def test_constant_and_missing_ratings(spark):
    rows = spark.createDataFrame([(1, 1, 3.0), (1, 2, 3.0), (2, 1, None), (2, 2, float("nan"))],
                                 "user_id bigint, movie_id bigint, rating double")
    std = P.standardize_ratings(rows)
    assert std.sigma == 0.0
    assert sorted((r.movie_id, r.rating) for r in std.ratings.collect() if r.user_id == 1) == [(1, 0.0), (2, 0.0)]
    assert all(r.rating is None for r in std.ratings.collect() if r.user_id == 2)
    empty = spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double")
    assert P.standardize_ratings(empty).ratings.count() == 0


def test_membership_and_ban_list(tables):
    movies, ratings, links = tables
    assert [r.movie_id for r in P.unrated_movies(movies, ratings).collect()] == [5]
    assert [r.movie_id for r in P.sparse_movies(movies, ratings, links, 2).collect()] == [4]
    assert sorted(r.movie_id for r in P.popular_movies(movies, ratings, links, 2).collect()) == [1, 2]


def test_clean_movies_and_orphans(tables):
    movies, ratings, links = tables
    clean = {r.movie_id: r for r in P.clean_movies(movies, ratings, links, 2).collect()}
    assert sorted(clean) == [1, 2]
    one, two = clean[1], clean[2]
    assert (one.rating_count, one.rating_avg, one.tmdb_id, one.user_ids) == (4, 0.5, "0101", [1, 2, 3, 4])
    assert (two.rating_count, two.tmdb_id, two.user_ids) == (3, None, [1, 2, 3])
    assert two.rating_avg == pytest.approx(-1 / 3)
    std = P.standardize_ratings(ratings).ratings
    pruned = P.prune_ratings(std, P.sparse_movies(movies, ratings, links, 2))
    assert pruned.count() == 11
    assert {3, 6, 99} <= {r.movie_id for r in pruned.collect()}
    profiles = {r.user_id: r for r in P.user_profiles(pruned).collect()}
    assert sorted(profiles) == [1, 2, 3, 4]
    assert (profiles[4].count_rat, profiles[4].avg_rat, profiles[4].movie_ids) == (2, 0.0, [1, 99])
    assert profiles[1].avg_rat == pytest.approx(1 / 3)


def test_prepare_job_drops_orphans_on_request(spark, tables, tmp_path):
    movies, ratings, links = tables
    kept = P.prepare_dataset(spark, movies, ratings, links, str(tmp_path / "out"), 2, drop_orphans=True)
    assert kept.ratings.count() == 7
    report = dict((r.stage, r.rows) for r in kept.report.collect())
    assert report["movies_banned"] == 1 and report["movies_kept"] == 2


def test_quoted_title_survives_csv(spark, tables, tmp_path):
    movies, _, _ = tables
    path = X.write_csv(movies, str(tmp_path / "movies"))
    back = X.read_csv_typed(spark, path, "movie_id bigint, title string, genres string")
    assert {r.movie_id: r.title for r in back.collect()}[2] == 'Steel Hawk "Two", The (2010)'


def test_tag_relevance_counts_distinct_taggers(spark):
    rows = [(1, 10, "Funny"), (1, 10, " funny "), (2, 10, "FUNNY"), (2, 10, "dark"),
            (3, 10, "   "), (3, 10, None), (4, 10, "Dark"), (1, 20, "slow  burn"), (1, 20, "slow burn")]
    tags = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, tag string")
    got = sorted(tuple(r) for r in E.tag_relevance(tags).collect())
    # movie 10 has three taggers (user 3 gave only blank tags); spacing and case variants are one tag
    assert got == [(10, "dark", 2, 3, 2 / 3), (10, "funny", 2, 3, 2 / 3), (20, "slow burn", 1, 1, 1.0)]


def _at(y: int, m: int, d: int = 15) -> dt.datetime:
    return dt.datetime(y, m, d, 12, tzinfo=dt.timezone.utc)


def test_user_retention_fills_empty_months(spark):
    rows = [(1, 1, 4.0, _at(2024, 1)), (1, 2, 4.0, _at(2024, 1)), (1, 3, 3.0, _at(2024, 3)),
            (2, 1, 5.0, _at(2024, 1)), (2, 1, 5.0, _at(2024, 1)),
            (3, 1, None, _at(2023, 12)), (3, 1, 7.0, _at(2023, 12)), (3, 2, 2.5, _at(2024, 2)),
            (3, 2, 2.5, _at(2024, 3)), (4, 1, float("nan"), _at(2024, 3))]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at timestamp")
    got = sorted((str(r.cohort_month), r.months_after, r.users, r.cohort_users, r.share)
                 for r in E.user_retention(ratings).collect())
    # user 3's December rows are invalid, so their cohort is February; user 4 has no valid rating
    assert got == [("2024-01-01", 0, 2, 2, 1.0), ("2024-01-01", 1, 0, 2, 0.0), ("2024-01-01", 2, 1, 2, 0.5),
                   ("2024-02-01", 0, 1, 1, 1.0), ("2024-02-01", 1, 1, 1, 1.0)]
    empty = ratings.where("user_id = 4")
    assert E.user_retention(empty).count() == 0


def test_user_genre_breadth_by_hand(spark):
    pairs = spark.createDataFrame([(1, 10), (1, 20), (2, 10), (3, 30)], "movie_id bigint, genre_id int")
    rows = [(1, 1, 4.0), (1, 2, 3.0), (1, 3, 5.0), (1, 3, 5.0), (2, 2, 4.0), (2, 9, 4.0), (3, 1, None)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    got = {r.user_id: tuple(r)[1:] for r in E.user_genre_breadth(pairs, ratings).collect()}
    # user 1: genre 10 twice, 20 once, 30 twice -> ties between 10 and 30 go to 10
    p = [2 / 5, 1 / 5, 2 / 5]
    assert got[1][:2] == (3, 5) and got[1][3:] == (10, 2 / 5)
    assert got[1][2] == pytest.approx(-sum(x * np.log2(x) for x in p))
    # user 2 rated one genre (movie 9 has none): zero entropy; user 3 has no valid rating
    assert got[2] == (1, 1, 0.0, 10, 1.0)
    assert 3 not in got

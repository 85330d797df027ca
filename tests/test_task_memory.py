"""Rows that seldom repeat are dealt out before they are grouped, so a task's memory does not follow its file's size."""

from __future__ import annotations

import re

from reelflow.operators import explain, explore, prepare, publish

RATINGS = "user_id long, movie_id long, rating double, rated_at timestamp, ingested_at timestamp"


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _while_reading(frame) -> str:
    """The steps of a plan without joins that run before the first shuffle."""
    return _plan(frame).split("Exchange")[-1]


def test_profiles_count_pairs_after_dealing(spark):
    ratings = spark.createDataFrame([], RATINGS)
    for profiles in (prepare.user_profiles(ratings), prepare.movie_rating_stats(ratings)):
        assert "Aggregate" not in _while_reading(profiles)
    assert _plan(prepare.user_profiles(ratings)).count("Exchange") == 1


def test_facts_are_picked_after_dealing(spark):
    assert "Aggregate" not in _while_reading(publish.rating_facts(spark.createDataFrame([], RATINGS)))


def test_report_counts_users_after_dealing(spark, monkeypatch):
    dealt_by = []

    def noted(frame, *columns):
        dealt_by.append(columns)
        return frame.repartition(2, *columns)

    monkeypatch.setattr(prepare, "dealt", noted)
    ratings = spark.createDataFrame([(1, 1, 4.0, None, None), (1, 2, 4.0, None, None), (2, 1, 3.0, None, None)], RATINGS)
    movies, links = spark.createDataFrame([(1,), (2,)], "movie_id long"), spark.createDataFrame([], "movie_id long")
    report = dict(prepare.cleaning_report(spark, movies, ratings, links).collect())
    assert report["users_profiled"] == 2 and dealt_by == [("user_id",)]


def test_a_movie_meets_its_genres_in_several_tasks(spark):
    ratings = spark.createDataFrame([(u, 1, 1.0 + u % 2, None, None) for u in range(40)] + [(3, 1, 5.0, None, None)], RATINGS)
    affinity = explore.user_genre_affinity(spark.createDataFrame([(1, 7), (1, 8)], "movie_id long, genre_id long"), ratings)
    assert re.search(r"hashpartitioning\(movie_id#\d+L?, _part#", _plan(affinity))
    assert {tuple(r) for r in affinity.where("user_id = 3").collect()} == {(3, 7, 2, 3.5), (3, 8, 2, 3.5)}
    assert affinity.count() == 80


def test_reasons_are_compared_without_their_vectors(spark):
    reasons = explain.explain_recommendations(
        spark.createDataFrame([], "user_id long, rank int, movie_id long"), spark.createDataFrame([], RATINGS),
        spark.createDataFrame([], "movie_id long, features array<float>"))
    compared, generated, _ = _plan(reasons).partition("Generate")
    assert generated and "similarity#" in compared and "liked#" not in compared

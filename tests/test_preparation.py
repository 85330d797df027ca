"""Preparation jobs against their SQL statements, on the regular and the odd data set."""

from __future__ import annotations

import pytest

from reelflow.plans import preparation as J

from .conftest import assert_same_rows, data_root

CASES = [
    (J.standardize_ratings, J.STANDARDIZE_RATINGS_SQL),
    (J.unrated_movies, J.UNRATED_MOVIES_SQL),
    (J.rated_movies, J.RATED_MOVIES_SQL),
    (J.movie_profiles, J.MOVIE_PROFILES_SQL),
    (J.attach_links, J.ATTACH_LINKS_SQL),
    (J.popular_movies, J.POPULAR_MOVIES_SQL),
    (J.sparse_movies, J.SPARSE_MOVIES_SQL),
    (J.prune_ratings, J.PRUNE_RATINGS_SQL),
    (J.user_profiles, J.USER_PROFILES_SQL),
    (J.cleaning_report, J.CLEANING_REPORT_SQL),
    (J.prepare_dataset, J.PREPARE_DATASET_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), root, sql)

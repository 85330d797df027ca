"""Films, companions, refreshed factors, reasons, sittings and tags against SQL and plain versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from reelflow.operators import companions, films, timelines


def test_chains_of_matches_are_one_film(spark):
    # made-up movies: each shares its title with one neighbour and its external id with the other
    n = 41
    movies = spark.createDataFrame([(i + 5, f" Film  {i // 2} (1999)" if i % 2 else f"FILM {i // 2} (1999) ", None if i < 2 else f"g{i}")
                                    for i in range(n)] + [(1, "Other", None), (2, "other", None)], "movie_id long, title string, genres string")
    links = spark.createDataFrame([(i + 5, f"tt{(i + 1) // 2}", "") for i in range(n)] + [(999, "tt0", "")],
                                  "movie_id long, imdb_id string, tmdb_id string")
    ratings = spark.createDataFrame([(1, 5, 4.0), (1, 45, 4.0), (2, 777, 1.0), (2, 2, None)], "user_id long, movie_id long, rating double")
    done = films.merge_duplicate_movies(movies, links, ratings)
    assert {tuple(r) for r in done.films.collect()} == {(i + 5, 5, 2) for i in range(n)} | {(1, 1, 0), (2, 2, 1)}
    assert {tuple(r) for r in done.catalogue.collect()} == {(5, "FILM 0 (1999) ", "g2"), (1, "Other", None), (2, "other", None)}
    assert sorted(r["movie_id"] for r in done.ratings.collect()) == [2, 5, 5, 777]


def test_only_the_best_companions_leave_a_task():
    # made-up likes: 40 users who like the same 30 movies
    lists = [list(range(1, 31))] * 40
    rows = pa.record_batch({"g": pa.array([0] * 40, pa.int32()), "shared": [False] * 40, "own": pa.array(lists, pa.list_(pa.int32())),
                            "ids": pa.array(lists, pa.list_(pa.int32())), "totals": pa.array([[40] * 30] * 40, pa.list_(pa.int32()))})
    found = [row for batch in companions._group_counter(2, 1000)(iter([rows.slice(0, 25), rows.slice(25)])) for row in batch.to_pylist()]
    assert found == [{"n1": i, "n2": j, "likers": 40, "both": 80} for i in range(1, 31) for j in [j for j in (1, 2, 3) if j != i][:2]]


def test_a_pause_of_exactly_half_an_hour_goes_on(spark):
    start = dt.datetime(2024, 5, 1, 23, 50)
    minutes = [0, 30, 60.00000002, 90.1, 90.1]  # the third is 1.2 microseconds late, the last a re-delivery
    rows = [(1, i % 2, 4.0, start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes[:4])] + [(1, 1, 4.0, start + dt.timedelta(minutes=90.1))]
    frame = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp")
    assert sorted(r["ratings"] for r in timelines.rating_sessions(frame).collect()) == [1, 1, 2]

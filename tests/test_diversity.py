"""Genre-capped recommendations: hand-built widening cases and a brute-force check on the tables."""

from __future__ import annotations

import numpy as np
import pytest

from reelflow.operators import genres as G
from reelflow.operators.diversity import genre_cap, recommend_diverse
from reelflow.plans import serving as S
from reelflow.sources.tables import Tables

from .conftest import data_root


def _lists(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.user_id, r.rank)):
        out.setdefault(r.user_id, []).append(r.movie_id)
    return out


def test_short_prefix_is_widened_until_the_list_fills(spark):
    # 30 drama movies outscore 10 comedies and 2 movies without a genre; one-dimensional factors
    items = [(m, [float(100 - m)]) for m in range(1, 43)]
    genres = [(m, 1) for m in range(1, 31)] + [(m, 2) for m in range(31, 41)]
    users = [(7, [1.0]), (8, [-1.0])]
    uf = spark.createDataFrame(users, "user_id bigint, features array<float>")
    itf = spark.createDataFrame(items, "movie_id bigint, features array<float>")
    mg = spark.createDataFrame(genres, "movie_id bigint, genre_id int")
    got = _lists(recommend_diverse(uf, itf, mg, n=6, first_depth=6, growth=2))
    # user 7 likes low ids: three dramas, then the comedies 31-33 far down the ranking
    assert got[7] == [1, 2, 3, 31, 32, 33]
    # user 8 likes high ids: the two genre-less movies, three comedies, then one drama
    assert got[8] == [42, 41, 40, 39, 38, 30]


def test_list_is_short_only_when_the_catalogue_runs_out(spark):
    items = [(m, [float(m)]) for m in range(1, 9)]
    uf = spark.createDataFrame([(1, [1.0])], "user_id bigint, features array<float>")
    itf = spark.createDataFrame(items, "movie_id bigint, features array<float>")
    mg = spark.createDataFrame([(m, 5) for m in range(1, 9)], "movie_id bigint, genre_id int")
    assert genre_cap(10, 0.5) == 5
    assert _lists(recommend_diverse(uf, itf, mg, n=10, first_depth=2)) == {1: [8, 7, 6, 5, 4]}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_matches_brute_force_greedy(spark, dataset):
    root = data_root(dataset)
    t = Tables(spark, root)
    got = _lists(S.recommend_diverse(spark, root))
    genre_of = {}
    for m, g in G.encode_genres(t.movies, t.genres).pairs.collect():
        genre_of.setdefault(m, set()).add(g)
    items = t.item_factors.collect()
    ids = np.array([r.movie_id for r in items])
    vecs = np.array([r.features for r in items], dtype=np.float64)
    wanted = {r.user_id for r in t.rec_requests.collect() if r.user_id is not None}
    cap = genre_cap(S.N_KNOWN, 0.5)
    want = {}
    for r in t.user_factors.collect():
        if r.user_id not in wanted:
            continue
        scores = vecs @ np.array(r.features, dtype=np.float64)
        picks, held = [], {}
        for i in sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i])):
            gs = genre_of.get(int(ids[i]), set())
            if len(picks) < S.N_KNOWN and all(held.get(g, 0) < cap for g in gs):
                picks.append(int(ids[i]))
                for g in gs:
                    held[g] = held.get(g, 0) + 1
        want[r.user_id] = picks
    assert got == want

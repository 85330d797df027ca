"""Factor-model serving jobs against SQL over the stored factors, plus kernel properties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.operators.factors import top_n, top_n_block
from reelflow.operators.neighbours import cells_of
from reelflow.plans import serving as S

from .conftest import assert_same_rows, data_root

CASES = [
    (S.model_save_load, S.MODEL_SAVE_LOAD_SQL),
    (S.recommend_all_users, S.RECOMMEND_ALL_USERS_SQL),
    (S.recommend_for_users, S.RECOMMEND_FOR_USERS_SQL),
    (S.flatten_recommendations, S.FLATTEN_RECOMMENDATIONS_SQL),
    (S.recommend_exclude_seen, S.RECOMMEND_EXCLUDE_SEEN_SQL),
    (S.audience_for_movies, S.AUDIENCE_FOR_MOVIES_SQL),
    (S.similar_movies, S.SIMILAR_MOVIES_SQL),
    (S.score_pairs, S.SCORE_PAIRS_SQL),
    (S.rmse, S.RMSE_SQL),
    (S.rank_user_holdout, S.RANK_USER_HOLDOUT_SQL),
    (S.recommendation_details, S.RECOMMENDATION_DETAILS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), root, sql)


def brute_force(qids, q, ns, iids, v, excluded=None, exclude_self=False):
    out = []
    for row, qid in enumerate(qids):
        cands = []
        for col, iid in enumerate(iids):
            if exclude_self and iid == qid:
                continue
            if excluded is not None and excluded[row] is not None and iid in excluded[row]:
                continue
            cands.append((-float(q[row] @ v[col]), int(iid)))
        cands.sort()
        out += [(int(qid), r + 1, iid, -s) for r, (s, iid) in enumerate(cands[: ns[row]])]
    return sorted(out)


def test_kernel_matches_brute_force_with_ties():
    rng = np.random.default_rng(7)
    # coarse grid values so that many scores tie exactly
    q = rng.integers(-2, 3, size=(300, 4)).astype(float)
    v = rng.integers(-2, 3, size=(120, 4)).astype(float)
    qids = np.arange(300, dtype=np.int64) * 3
    iids = rng.permutation(np.arange(1000, 1120, dtype=np.int64))
    ns = rng.integers(0, 140, size=300)
    excluded = [list(rng.choice(iids, 5)) if i % 3 == 0 else None for i in range(300)]
    got = top_n_block(qids, q, ns, iids, v, excluded)
    got_rows = sorted(zip(got.qid.tolist(), got["rank"].tolist(), got.iid.tolist(), got.score.tolist()))
    assert got_rows == brute_force(qids, q, ns, iids, v, excluded)


def test_blocked_top_n_equals_single_block(spark):
    from pyspark.sql import functions as F

    from reelflow.operators.factors import top_n
    from reelflow.sources.tables import Tables
    t = Tables(spark, data_root("sf0.001"))
    q = t.user_factors.select(F.col("user_id").alias("qid"), F.col("features").alias("qvec"))
    it = t.item_factors.select(F.col("movie_id").alias("iid"), F.col("features").alias("ivec"))
    one = sorted(top_n(q, it, 7).collect())
    many = sorted(top_n(q, it, 7, items_per_block=16, queries_per_block=100).collect())
    assert one == many and len(one) == 7 * t.user_factors.count()


def test_cells_are_bounded_and_hold_every_vector():
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(3000, 5))
    vectors[:1000] = vectors[0]  # equal vectors share a cell only up to its bound
    cells = cells_of(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 20)
    assert len(cells) == 3000 and np.bincount(cells).max() <= 80 and np.bincount(cells).min() > 0


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_similar_movies_approx_recall(spark, dataset):
    from reelflow.plans.serving import similar_movies, similar_movies_approx
    root = data_root(dataset)
    exact, approx = {}, {}
    for r in similar_movies(spark, root).collect():
        exact.setdefault(r.movie_id, set()).add(r.similar_id)
    sims = {}
    for r in similar_movies_approx(spark, root).collect():
        approx.setdefault(r.movie_id, []).append(r.similar_id)
        sims[(r.movie_id, r.similar_id)] = r.similarity
    recall = sum(len(exact[m] & set(approx.get(m, []))) / len(exact[m]) for m in exact) / len(exact)
    assert recall >= 0.9
    assert all(m not in v and len(v) == len(set(v)) and len(v) <= 10 for m, v in approx.items())
    exact_sims = {(r.movie_id, r.similar_id): r.similarity for r in similar_movies(spark, root).collect()}
    shared = set(sims) & set(exact_sims)
    assert shared and all(abs(sims[k] - exact_sims[k]) < 1e-9 for k in shared)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(S.similar_users, S.SIMILAR_USERS_SQL),
                                     (S.catalogue_coverage, S.CATALOGUE_COVERAGE_SQL)],
                         ids=["similar_users", "catalogue_coverage"])
def test_added_jobs_match_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), root, sql)


def test_many_blocks_give_the_result_of_one(spark):
    rng = np.random.default_rng(3)
    queries = spark.createDataFrame([(i, [float(x) for x in rng.integers(-8, 9, 3) + 0.5], i % 7, f"q{i}") for i in range(60)],
                                    "qid long, qvec array<double>, want int, tag string")
    items = spark.createDataFrame([(i, [float(x) for x in rng.integers(-8, 9, 3) + 0.5]) for i in range(90)],
                                  "iid long, ivec array<double>")
    banned = spark.createDataFrame([(q, i) for q in range(60) for i in range(q % 5, 90, 4)], "qid long, iid long")
    for options in ({"exclude": banned}, {"cosine": True, "exclude_self": True}, {}):
        one, many = ([tuple(r) for r in top_n(queries, items, "want", carry="tag", **options, **blocks)
                      .withColumn("score", F.round("score", 9)).orderBy("qid", "rank").collect()]
                     for blocks in ({}, {"items_per_block": 13, "queries_per_block": 9}))
        assert one == many and len(one) == sum(i % 7 for i in range(60))
        assert all(row[4] == f"q{row[0]}" for row in one)


@pytest.mark.parametrize("kind", [{}, {"cosine": True, "exclude_self": True}, {"qden": True}, {"excluded": True}])
def test_many_items_are_scored_in_tiles(monkeypatch, kind):
    rng, widths, partition = np.random.default_rng(3), [], np.partition
    monkeypatch.setattr(np, "partition", lambda s, *a, **k: widths.append(s.shape[1]) or partition(s, *a, **k))
    q, v = rng.integers(1, 9, (40, 4)) / 8, rng.integers(1, 9, (20_000, 4)) / 8 * rng.choice([-1, 1], (20_000, 1))
    v = np.abs(v) if "qden" in kind else v
    qids, iids, ns = np.arange(40), rng.permutation(20_000), np.array([0, 1, 7, 30] * 10)
    kind = dict(kind)
    if "qden" in kind:
        kind["qden"] = np.ones((40, 4))
    if "excluded" in kind:
        kind["excluded"] = [rng.permutation(20_000)[:i * 400] for i in range(40)]
    got = top_n_block(qids, q, ns, iids, v, **kind)
    assert widths and max(widths) <= 4096
    s = q @ v.T
    if kind.get("cosine"):
        s = s / np.linalg.norm(q, axis=1)[:, None] / np.linalg.norm(v, axis=1)
    if "qden" in kind:
        s = s / (kind["qden"] @ v.T)
    for row in range(40):
        barred = np.isin(iids, kind["excluded"][row]) if "excluded" in kind else (iids == row) & bool(kind.get("exclude_self"))
        best = np.sort(s[row][~barred])[::-1][:ns[row]]
        mine = got[got["qid"] == row].sort_values("rank")
        assert np.allclose(mine["score"], best) and not np.isin(mine["iid"], iids[barred]).any()
        assert list(mine["rank"]) == list(range(1, ns[row] + 1))


def test_shared_labels_exclude_like_lists_of_items():
    # made-up vectors and labels: label k is on every item whose number k divides
    r = np.random.default_rng(5)
    items, queries = 9000, 40
    q, v = r.integers(-8, 9, (queries, 4)) / 8, r.integers(-8, 9, (items, 4)) / 8
    marks = [[k for k in (2, 3, 7, 50) if i % k == 0] or None for i in range(items)]
    wanted = [None if i % 5 == 0 else sorted({(2, 3, 7, 50, 99)[i % 5], (3, 50)[i % 2]}) for i in range(queries)]
    ids, ns = r.permutation(items) + 1, np.where(np.arange(queries) == 7, items, 12)
    lists = [[int(ids[j]) for j in range(items) if set(marks[j] or ()) & set(labels or ())] for labels in wanted]
    got = top_n_block(np.arange(queries), q, ns, ids, v, labels=(wanted, marks))
    assert got.equals(top_n_block(np.arange(queries), q, ns, ids, v, lists))

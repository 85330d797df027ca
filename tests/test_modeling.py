"""Training, evaluation and new-user recommenders: SQL where exact, properties and brute force elsewhere."""

from __future__ import annotations

import re
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelflow.operators import recommend as R
from reelflow.operators.ordering import global_rank
from reelflow.plans import modeling as MD

from .conftest import assert_same_rows, data_root


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(MD.split_ratings, MD.SPLIT_RATINGS_SQL),
                                     (MD.baseline_rmse, MD.BASELINE_RMSE_SQL),
                                     (MD.bias_baseline_rmse, MD.BIAS_BASELINE_RMSE_SQL),
                                     (MD.ranking_metrics, MD.RANKING_METRICS_SQL)],
                         ids=["split_ratings", "baseline_rmse", "bias_baseline_rmse", "ranking_metrics"])
def test_job_matches_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), root, sql)


def like_regex(term: str) -> re.Pattern:
    """Python regex equivalent to LIKE '%term%' (test helper)."""
    body = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in term)
    return re.compile(".*" + body + ".*", re.DOTALL)


def test_global_rank_is_a_total_numbering(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b"))
    ranked = global_rank(df, [F.desc("a"), F.asc("b")], partitions=7).collect()
    expected = sorted(((r.a, r.b) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    assert [(r.a, r.b) for r in sorted(ranked, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))


def _bar(train_rows: int) -> float:
    return 0.95 if train_rows < 20000 else 0.8


def brute_fold_in(requests, titles, factors, reg=0.05, default_n=10):
    """Per request the folded-in ranking, straight from the definition (test helper)."""
    out = []
    ids = sorted(factors)
    for rid, terms, n in requests:
        pats = [like_regex(t.lower()) for t in terms if t]
        favs = sorted(m for m in ids if any(p.fullmatch(titles[m].lower()) for p in pats))
        if not favs:
            continue
        y = np.array([factors[m] for m in favs], dtype=float)
        x = np.linalg.solve(y.T @ y + reg * len(favs) * np.eye(y.shape[1]), y.T @ np.full(len(favs), 5.0))
        cands = sorted(((-(float(np.dot(x, factors[m]))), m) for m in ids if m not in favs))
        k = default_n if n is None else max(n, 0)
        out += [(rid, i + 1, m, -s) for i, (s, m) in enumerate(cands[:k])]
    return out


def _close(got, want):
    assert len(got) == len(want)
    g = {(r[0], r[1]): (r[2], r[3]) for r in got}
    for rid, rank, movie, score in want:
        gm, gs = g[(rid, rank)]
        assert abs(gs - score) < 1e-6
        if gm != movie:  # only near-equal scores may swap places
            assert abs(gs - score) < 1e-9


def test_ranking_metrics_by_hand(spark):
    # one-dimensional factors: user 1 ranks movies 3, 1, 4, 2; movie 3 was seen in training
    uf = spark.createDataFrame([(1, [1.0]), (2, [1.0])], "user_id bigint, features array<float>")
    itf = spark.createDataFrame([(1, [3.0]), (2, [1.0]), (3, [4.0]), (4, [2.0])],
                                "movie_id bigint, features array<float>")
    split = spark.createDataFrame(
        [(1, 3, 5.0, "train"), (1, 1, 4.5, "test"), (1, 2, 4.0, "test"), (1, 4, 3.5, "test"),
         (2, 1, 2.0, "test"), (3, 1, 5.0, "test"), (1, 9, 5.0, "test")],
        "user_id bigint, movie_id bigint, rating double, split string")
    row = R.ranking_metrics(split, uf, itf, k=2).first()
    # user 2 has no relevant test movie, user 3 no factors, movie 9 no factors: only user 1 counts
    assert (row.k, row.users) == (2, 1)
    assert row.precision == pytest.approx(0.5) and row.recall == pytest.approx(0.5)
    assert row.ndcg == pytest.approx(1.0 / (1.0 + 1.0 / np.log2(3)))

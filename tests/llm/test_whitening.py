"""Whitening against numpy's own eigensolver, with repeated eigenvalues and missing directions."""

import numpy as np
import pytest

from reelflow.llm import whitening

RANDOM = np.random.default_rng(1)


def rotated(values):
    q, _ = np.linalg.qr(RANDOM.normal(size=(len(values), len(values))))
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("matrix", [
    rotated(np.arange(1.0, 41)), rotated([5.0] * 6 + [5 - 1e-9] * 4 + [1.0] * 30), np.diag([3.0, 2, 1]), np.eye(7),
    rotated([1e9, 1e3, 1.0, 0, 0]), np.array([[4.0]])], ids=["spread", "clusters", "diagonal", "identity", "low rank", "one"])
def test_components_are_eigenvectors(matrix):
    values, axes = whitening.leading_components(matrix, 12)
    wanted = np.sort(np.linalg.eigvalsh(matrix))[::-1][:12]
    wanted = wanted[wanted > 1e-10 * wanted[0]]
    assert np.allclose(values, wanted, rtol=1e-9, atol=1e-13 * wanted[0])
    assert np.abs(matrix @ axes - axes * values).max() < 1e-12 * wanted[0] * len(matrix)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-12


def test_whitened_rows_match_numpy(spark):
    plain = (RANDOM.normal(size=(500, 40)) @ RANDOM.normal(size=(40, 40)) / 20).astype(np.float32)
    # 0.1 and the like are odd entries, the last rows are left out
    rows = [(i, v.tolist()) for i, v in enumerate(plain)] + [(0, plain[0].tolist()), (900, None), (901, []), (902, [float("nan")] * 40),
                                                             (903, [None] * 40), (904, [float("inf")] * 40)]
    got = whitening.whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).toPandas()
    x = np.floor(64 * np.vstack([plain, plain[:1]]).astype(float)).astype(np.int64) + 1_000_000
    n, s = len(x), x.sum(0)
    assert len(got) == 32 * n and set(got["n"]) == {n}
    covariance = np.cov(x.T.astype(float), bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    by_row = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    centred = x[:500] - s / n
    _, axes = np.linalg.eigh(covariance)
    for k in range(32):
        wanted = centred @ axes[:, -1 - k] / np.sqrt(values[k])
        assert min(np.abs(by_row[:, k] - wanted).max(), np.abs(by_row[:, k] + wanted).max()) < 1e-7
    first = got[got["component"] == 1].drop_duplicates("vec_id").sort_values("vec_id")
    assert first["deviation"].tolist() == ((n * x - s) ** 2).sum(1)[:500].tolist()
    assert abs(first["explained"].iloc[0] - values[0] / values.sum()) < 1e-12 and got["identity_error"].max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 1.5]), (2, [0.5, 1.5])]], ids=["empty", "null", "equal"])
def test_without_variance_there_are_no_components(spark, rows):
    assert whitening.whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).isEmpty()

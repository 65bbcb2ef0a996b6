import numpy as np
import pytest

from carepulse.llm import whitening

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 24), np.r_[np.full(8, 2.0), np.full(8, 5.0), 1, 3, 7, 9], np.r_[1 + 1e-9 * np.arange(10), np.geomspace(2, 1e6, 20)], np.zeros(5), np.r_[np.zeros(6), 1, 4]])
def test_eigenvectors_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    a = turn * values @ turn.T
    a = (a + a.T) / 2
    found, vectors = whitening.eigenvectors(a)
    size = max(1.0, values.max())
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-13
    assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * size


def expected(x):
    """Mean, eigenvalues and eigenvectors of different rows, in double precision throughout."""
    fit = np.unique(x, axis=0)
    away = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / len(fit))
    return fit, values[::-1], vectors[:, ::-1]


def test_equal_to_one_matrix_of_all_vectors(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.2] + 40).astype(np.float32)
    data[200:] = data[0]  # a third of all rows are copies
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)] + [(900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 1)]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    x = np.floor(data.astype(np.float64) * 256)
    fit, values, vectors = expected(x)
    assert len(got) == 4 * len(data)
    whole, sums, n = x.astype(int), fit.sum(axis=0).astype(int), len(fit)
    signs = {}
    for r in got:
        c = r.component - 1
        want = (x[r.vec_id] - fit.mean(axis=0)) @ vectors[:, c] / np.sqrt(values[c])
        if abs(want) > 1e-6:
            assert signs.setdefault(c, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(abs(want) - abs(r.whitened)) < 1e-9
        assert r.n == n and int(r.deviation) == ((n * whole[r.vec_id] - sums) ** 2).sum()
        assert abs(r.explained - values[c] / values.sum()) < 1e-12 and r.identity_error < 1e-10


def test_odd_tables(spark):
    make = lambda rows: spark.createDataFrame(rows, VECTORS + ", x int, id int, component int")
    assert whitening.whiten(make([])).count() == 0
    one = whitening.whiten(make([(1, [0.5, 0.5], None, 1, 1, 1)] * 3)).collect()
    assert [(r.component, r.n, int(r.deviation), r.whitened, r.explained) for r in one] == [(c, 1, 0, None, None) for _ in range(3) for c in (1, 2)]
    mixed = make([(None, [0.0, 1.0], 1, 1, 1, 1), (2, [1.0, 0.0], 1, 1, 1, 1), (3, [5.0], 1, 1, 1, 1), (4, [7.0], 1, 1, 1, 1), (5, [], 1, 1, 1, 1), (6, [3e38, -3e38], 1, 1, 1, 1)])
    got = {(r.vec_id, r.component): r for r in whitening.whiten(mixed).collect()}
    assert sorted(got, key=str) == sorted([(None, 1), (None, 2), (2, 1), (2, 2), (3, 1), (4, 1), (6, 1), (6, 2)], key=str)
    assert abs(got[3, 1].whitened) == abs(got[4, 1].whitened) == 1 and got[3, 1].n == 2

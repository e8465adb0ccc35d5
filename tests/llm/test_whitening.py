import numpy as np
import pytest

from lossdev.llm import whitening as w

COLUMNS = "vec_id long, embedding array<float>, x int, component string"


def rounded(values):
    return np.floor(np.asarray(values, np.float32).astype(float) * 256).astype(np.int64)


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "y") for i, v in enumerate(vectors)], COLUMNS)


def test_components_match_a_dense_decomposition(spark):
    """Also with copies, repeated rows and vectors that can't be used."""
    random = np.random.default_rng(1)
    good = (random.standard_normal((300, 9)) @ random.standard_normal((9, 9))).tolist()
    good += good[:40] * 3
    odd = [None, [], [float("nan")] * 9, [None] + [1.0] * 8, [float("inf")] * 9, [1.0] * 4]
    found = w.whiten(table(spark, good + odd)).collect()
    assert len(found) == 4 * len(good)
    x = rounded(good)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    wanted = (x - fit.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.zeros_like(wanted)
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == len(fit) and r["identity_error"] < 1e-12
        assert abs(r["explained"] / (values[-r["component"]] / values.sum()) - 1) < 1e-9
        assert int(r["deviation"]) == ((len(fit) * x[r["vec_id"]] - fit.sum(axis=0)) ** 2).sum()
    assert np.allclose(got * np.sign(got[0]), wanted * np.sign(wanted[0]), atol=1e-9)


def test_equal_variances_and_few_dimensions(spark):
    cube = [[a, b, c, 0.0] for a in (0.0, 1.0) for b in (0.0, 1.0) for c in (0.0, 1.0)]
    found = w.whiten(table(spark, cube)).collect()
    assert len(found) == 24 and {r["component"] for r in found} == {1, 2, 3}
    assert max(r["identity_error"] for r in found) < 1e-12 and all(abs(r["explained"] - 1 / 3) < 1e-12 for r in found)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_tables_without_variance_have_no_rows(spark, vectors):
    assert w.whiten(table(spark, vectors)).collect() == []


def test_large_entries_add_up_exactly(spark):
    found = w.whiten(table(spark, [[2.0**40, 1.0], [-(2.0**40), 0.0], [0.0, 2.0]]), scale=1).collect()
    assert {int(r["deviation"]) for r in found} == {9 * 2**80, 9 * 2**80 + 9, 9}


def test_polynomials_and_roots(spark):
    half = np.random.default_rng(3).integers(-50, 50, (7, 7)).astype(object)
    matrix = half @ half.T
    exact = w.characteristic(spark, matrix)
    assert np.allclose(np.array(exact[::-1], float), np.poly(matrix.astype(float)), rtol=1e-6)
    assert exact[-1] == 1 and exact[-2] == -np.trace(matrix)
    double = [8, -20, 18, -7, 1]  # (x - 1)(x - 2)^3
    assert [w.roots_beyond(double, t) for t in (0, 1, 2)] == [4, 3, 0]
    assert [round(float(r), 12) for r in w.largest_roots(double, 4, 7)] == [2, 2, 2, 1]

"""Whitening against numpy's eigendecomposition and exact integer sums."""

import numpy as np
import pytest

from shiftbook.llm import whitening


@pytest.mark.parametrize("matrix", [
    np.cov(np.random.default_rng(1).normal(size=(30, 200))), np.diag([3.0, 3, 3, 1, 1, 0]), np.eye(4), np.zeros((3, 3)), np.ones((6, 6)),
    np.diag([1.0, -1, 0]), np.array([[2.0]]), np.diag(10.0 ** -np.arange(12))])
def test_spectrum_equals_numpy(matrix):
    values, vectors = whitening.spectrum(matrix)
    scale = max(np.linalg.norm(matrix, 2), 1e-300)
    assert np.allclose(values / scale, np.linalg.eigvalsh(matrix)[::-1] / scale, atol=1e-14)
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-14 * scale
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-14)


def write(spark, folder, rows):
    # "id" and "vector" clash with names that the operator uses itself.
    spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, embedding array<float>, id string, vector int").write.parquet(
        str(folder / "embeddings.parquet"))
    return whitening.whitened_embeddings(spark, str(folder))


def test_whitened_vectors_of_a_table_with_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(5)
    good = [(i if i else None, [float(x) for x in np.float32(v)]) for i, v in enumerate(rng.normal(size=(90, 5)) * [5, 3, 2, 1, 0])]
    good += [good[3]] * 2
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (904, []), (905, [1.0])]
    got = write(spark, tmp_path, good + odd).toPandas()
    x = np.floor(64 * np.array([v for _, v in good])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert len(got) == 5 * n and (got.n == n).all() and got.vec_id.isna().sum() == 5
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert sorted(got[got.component == 1].deviation) == sorted(deviation)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(1, 5):
        mine = got[got.component == k]
        want = np.abs((x - sums / n) @ vectors[:, -k] / np.sqrt(values[-k]))
        assert np.allclose(np.sort(mine.whitened.abs()), np.sort(want), atol=1e-9)
        assert np.allclose(mine.explained, values[-k] / values.sum())
    assert got[got.component == 5].whitened.isna().all()  # The last dimension never varies.
    assert got.identity_error.max() < 1e-9


def test_tables_with_one_vector_and_none(spark, tmp_path):
    one = write(spark, tmp_path / "one", [(1, [0.5, 0.25])]).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in one] == [(1, 1, 0, None, None), (2, 1, 0, None, None)]
    assert write(spark, tmp_path / "none", []).count() == 0


def test_deviations_beyond_64_bits_are_exact_or_null():
    x, sums = np.array([[3, 5], [2**31, 0]]), np.array([2**31 + 3, 5])
    small = whitening.squared_deviation(x[:1], 2, np.array([4, 9])).to_pylist()
    assert small == [(6 - 4) ** 2 + (10 - 9) ** 2]
    assert whitening.squared_deviation(x, 2**10, sums).to_pylist() == [
        v if v < 2**63 else None for v in (sum((2**10 * int(a) - int(b)) ** 2 for a, b in zip(r, sums)) for r in x)]

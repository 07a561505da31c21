"""Whitening against numpy's own eigenvectors, on small tables the tests build."""

import math

import numpy as np
import pytest

from dropwatch.llm.spectrum import count_above, leading
from dropwatch.llm.whitening import fit, whiten, whitened_components


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_counts_and_eigenvalues_agree_with_numpy(size):
    random = np.random.default_rng(size)
    for spread in (0, 1, 1e6):
        matrix = random.normal(size=(size, size))
        matrix = matrix @ matrix.T * np.geomspace(1, 1 + spread, size)
        matrix = (matrix + matrix.T) / 2
        want = np.linalg.eigvalsh(matrix)[::-1]
        for shift in (want[0] + 1, want.mean(), want[-1] - 1):
            assert count_above(matrix, shift) == (want > shift).sum()
        values, vectors = leading(matrix, 4)
        assert values == pytest.approx(want[:4], rel=1e-10, abs=1e-10 * abs(want[0]))
        assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-9 * np.abs(want).max()
        assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-9)


def test_equal_eigenvalues_get_orthogonal_vectors():
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    matrix = turn @ np.diag([3.0, 3, 3, 2, 2, 0]) @ turn.T
    values, vectors = leading((matrix + matrix.T) / 2, 5)
    assert values == pytest.approx([3, 3, 3, 2, 2])
    assert vectors @ vectors.T == pytest.approx(np.eye(5), abs=1e-9)
    assert leading(np.zeros((3, 3)), 2)[0] == pytest.approx([0, 0])


def _table(spark, vectors):
    rows = [(i, v, "kept") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(3)


def test_whitened_vectors_have_unit_covariance_over_distinct_vectors(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.1]).astype(np.float32)
    rows = [v.tolist() for v in vectors] + [vectors[0].tolist()] * 200
    odd = [None, [1.0] * 5 + [None], [math.nan] * 6, [1.0] * 5 + [math.inf]]
    table = _table(spark, rows + odd)
    model = fit(table)
    numbers = np.floor(256 * vectors.astype(float)).astype(int)
    assert model.n == 300 and model.sums.tolist() == numbers.sum(axis=0).tolist()
    got = whiten(table, model).collect()
    assert len(got) == 500 and got[0]["whitened"] == "kept"
    white = {r["vec_id"]: r["_whitened"] for r in got}
    assert np.cov(np.array([white[i] for i in range(300)]).T, bias=True) == pytest.approx(np.eye(4), abs=1e-9)
    assert all(white[i] == white[0] for i in range(300, 500))
    centred = 300 * numbers.astype(object) - numbers.sum(axis=0)
    assert {r["vec_id"]: r["deviation"] for r in got if r["vec_id"] < 300} == dict(enumerate((centred**2).sum(axis=1)))
    assert model.identity_error < 1e-9


def test_tables_without_variance_or_rows(spark):
    assert fit(_table(spark, [])) is None and whiten(_table(spark, []), None).count() == 0
    same = _table(spark, [[1.0, 2.0]] * 3)
    assert [r["_whitened"] for r in whiten(same, fit(same)).collect()] == [[]] * 3
    line = _table(spark, [[float(i), 2.0 * i] for i in range(9)] + [[]])
    assert {len(r["_whitened"]) for r in whiten(line, fit(line)).collect()} == {1}
    empty = _table(spark, [[], []])
    assert [r["_whitened"] for r in whiten(empty, fit(empty)).collect()] == [[], []]
    huge = _table(spark, [[3e38, 0.0], [-3e38, 1.0], [0.0, 2.0]])
    assert whiten(huge, fit(huge)).count() == 3


def test_components_of_the_stored_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = whitened_components(spark, folder).collect()
    stored = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    x = np.unique(np.floor(256 * np.array(list(stored.values()), float)), axis=0)
    centred = x - x.mean(axis=0)
    want = np.linalg.eigvalsh(centred.T @ centred / len(x))[::-1]
    assert len(rows) == 4 * len(stored)
    for r in rows:
        assert r["explained"] == pytest.approx(want[r["component"] - 1] / want.sum(), rel=1e-9)
        assert r["n"] == len(x) and r["identity_error"] < 1e-9

from __future__ import annotations

import numpy as np
import pytest

from punchcard.llm import pivot_vectors
from tests.llm.test_simhash import groups

VECTORS = "vec_id long, embedding array<float>, label int, rep long, vector string"


def made_up(n=600, dims=16, noise=0.08, seed=5):
    r = np.random.default_rng(seed)
    centres = r.normal(size=(60, dims))
    x = (centres[r.integers(0, 60, n)] + noise * r.normal(size=(n, dims)) * r.choice([0, 1, 3], (n, 1))).astype(np.float32)
    x[40:60] = x[40]  # copies
    x[60] = 3 * x[61]
    return x


def brute(x, cosine=0.9):
    y = x.astype(float)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    near = y @ y.T >= cosine
    np.fill_diagonal(near, False)
    return near


@pytest.mark.parametrize("tile", [2048, 9])
def test_links_against_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(pivot_vectors, "TILE", tile)
    x = made_up()
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.0]]
    rows = [(i + 10, v.tolist(), 1, None, None) for i, v in enumerate(x)] + [(5000 + i, v, None, None, None) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in pivot_vectors.near_vectors(spark.createDataFrame(rows, VECTORS).repartition(4)).collect()}
    assert len(got) == len(rows)
    near = brute(x)
    found = np.array([got[i + 10].n_links for i in range(len(x))])
    assert (found <= near.sum(1)).all() and found.sum() >= 0.95 * near.sum()
    want = groups([i + 10 for i in range(len(x))], [(a + 10, b + 10) for a, b in zip(*np.nonzero(near)) if a < b])
    assert np.mean([got[i].component_id == c for i, c in want.items()]) >= 0.95
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert [got[5000 + i].n_links for i in range(8)] == [0] * 6 + [1, 1] and got[5007].component_id == 5006


def test_links_within_a_dense_group(spark):
    r = np.random.default_rng(7)
    x = r.normal(size=(4000, 64))
    x[::3] = x[0] + 0.27 * r.normal(size=x[::3].shape)  # a third of the vectors, at cosines of about 0.93
    near = brute(x)
    got = {v.vec_id: v for v in pivot_vectors.near_vectors(spark.createDataFrame([(i, v.tolist(), 1, None, None) for i, v in enumerate(x)], VECTORS)).collect()}
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= near.sum(1)).all() and found.sum() >= 0.95 * near.sum()


def test_odd_tables(spark):
    assert pivot_vectors.near_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    rows = [(None, [1.0, 0.0], None, None, None), (1, None, None, None, None), (2, [1.0, 0.0], None, None, None), (2, [1.0, 0.0], None, None, None),
            (2, None, None, None, None)]
    got = pivot_vectors.near_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r.vec_id or 0, r.n_links) for r in got) == [(0, 0), (1, 0), (2, 0), (2, 1), (2, 1)]

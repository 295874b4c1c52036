from __future__ import annotations

import numpy as np
import pytest

from gridlock.llm import queries, whitening


def brute(points: np.ndarray, components: int = 8):
    """Eigenvalues and whitened points by a general eigensolver."""
    centred = points - points.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(points))
    best = np.argsort(-values)[:components]
    return values[best], centred @ directions[:, best] / np.sqrt(values[best])


def test_whitening_equals_a_general_eigensolver(spark):
    rnd = np.random.default_rng(3)
    points = rnd.standard_normal((900, 12)) @ rnd.standard_normal((12, 12)) + 1e6
    points[1] = points[0]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(None, points[0].tolist(), "x"), (2000, None, "x"), (2001, [], "x"), (2002, [float("nan")] * 12, "x"), (2003, [None] + [1.0] * 11, "x"), (2004, [1.0, 2.0], "x"), (0, points[0].tolist(), "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string").repartition(40)
    model = whitening.fit(table)
    values, expected = brute(np.vstack([points, points[:1]]))
    assert model.count == 901 and model.error < 1e-8
    assert model.variances == pytest.approx(values, rel=1e-9)
    found = whitening.apply(table, model).collect()
    assert sorted(r.id for r in found) == sorted([*range(900), 0])
    signs = np.sign((np.array(next(r.whitened for r in found if r.id == 5)) * expected[5]))
    for r in found:
        assert np.array(r.whitened) * signs == pytest.approx(expected[r.id], abs=1e-6)


def test_vectors_in_a_plane_have_two_components_and_equal_ones_none(spark):
    rnd = np.random.default_rng(4)
    flat = rnd.standard_normal((200, 2)) @ rnd.standard_normal((2, 7))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(flat)], "vec_id long, embedding array<double>")
    model = whitening.fit(table)
    assert model.components.shape == (2, 7) and model.error < 1e-9 and model.variances.sum() == pytest.approx(model.total)
    for rows in ([], [(1, [2.0, 3.0])], [(i, [0.5]) for i in range(9)]):
        same = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        model = whitening.fit(same)
        assert not len(model.variances) and all(r.whitened == [] for r in whitening.apply(same, model).collect())


def test_stored_embeddings_are_whitened_in_steps(spark, tmp_path):
    rnd = np.random.default_rng(5)
    points = (rnd.standard_normal((60, 9)) * np.arange(1, 10)).astype(np.float32)
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)] + [(60, None, 1), (61, [float("inf")] * 9, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    steps = np.floor(points.astype(float) * 1024).astype(int) + 100_000
    values, expected = brute(steps)
    found = queries.whitened_vectors(spark, str(tmp_path)).collect()
    assert len(found) == 60 * 8 and {r.n for r in found} == {60}
    away = 60 * steps - steps.sum(axis=0)
    for r in found:
        assert r.deviation == int((away[r.vec_id] ** 2).sum())
        assert abs(r.whitened) == pytest.approx(abs(expected[r.vec_id, r.component - 1]), abs=1e-8)
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(np.cov(steps.T, bias=True))) and r.identity_error < 1e-9
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert queries.whitened_vectors(spark, f"{tmp_path}/none").count() == 0

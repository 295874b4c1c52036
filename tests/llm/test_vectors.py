from __future__ import annotations

import numpy as np
import pytest

from gridlock.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, vector string"


def corpus():
    """Random vectors made up for the test: clusters, copies, scaled copies and unusable rows."""
    rnd = np.random.default_rng(1)
    rows = []
    for _ in range(25):
        centre = rnd.standard_normal(16)
        rows += [centre + rnd.standard_normal(16) * rnd.choice([0.1, 0.3, 0.45]) for _ in range(rnd.integers(1, 25))]
    rows += [rows[3]] * 9 + [rows[8] * 4.0]
    out = [(int(i) * 5, np.float32(v).tolist()) for i, v in zip(rnd.permutation(len(rows)), rows)]
    return out + [(9001, None), (9002, [0.0] * 16), (9003, [1.0, None] * 8), (9004, [float("nan")] * 16), (9005, [float("inf")] * 16), (9006, []), (9007, [1.0, 2.0])]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(5)


def brute_links(rows):
    good = [(i, np.array(v, float)) for i, v in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all() and np.any(v)]
    ids = np.array([i for i, _ in good])
    units = np.stack([v / np.linalg.norm(v) for _, v in good])
    near = units @ units.T >= 0.9
    label = ids.copy()
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return {i: (int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids.tolist(), near.sum(axis=1), label)}
        label = new


def check(spark, rows):
    got = {r.id: (r.n_links, r.component_id, r.kept) for r in vectors.duplicate_vector_groups(frame(spark, rows)).collect()}
    assert got == {i: (0, i, True) for i, _ in rows} | brute_links(rows)


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "MISS", 1e-7)
    check(spark, corpus())
    monkeypatch.setattr(vectors, "CELL_CHUNK", 6)
    check(spark, corpus())


def test_nearest_equals_brute_force(spark):
    rows = [(i, [float(round(10 * x)) for x in v]) if v and len(v) == 16 and None not in v and np.isfinite(v).all() else (i, v) for i, v in corpus()]
    docs = frame(spark, rows)
    got = {}
    for r in vectors.nearest(docs.where("vec_id % 3 = 0"), docs, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    good = [(i, np.array(v, float)) for i, v in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all()]
    for i, v in good:
        if i % 3 == 0:
            best = sorted((-float(v @ w), j) for j, w in good if j != i)[:5]
            assert got.pop(i) == [(n + 1, j, -s) for n, (s, j) in enumerate(best)]
    assert not got


@pytest.mark.parametrize("leaf", [16, 5000])
def test_search_prunes_and_stays_exact(monkeypatch, leaf):
    monkeypatch.setattr(vectors, "LEAF", leaf)
    rnd = np.random.default_rng(2)
    points = np.repeat(rnd.standard_normal((20, 8)) * 50, 60, axis=0) + rnd.standard_normal((1200, 8))
    points = np.floor(points)
    scores, found = vectors.top_scores(points[:100], np.arange(100), points, np.arange(1200), 7)
    every = points[:100] @ points.T
    every[np.arange(100), np.arange(100)] = -np.inf
    order = np.lexsort((np.broadcast_to(np.arange(1200), every.shape), -every), axis=1)[:, :7]
    assert (found == order).all() and (scores == np.take_along_axis(every, order, 1)).all()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vectors.duplicate_vector_groups(empty).count() == 0
    assert vectors.nearest(empty, empty).count() == 0

from __future__ import annotations

import numpy as np
import pytest

from gridlock.operators import proximity

RADII = {"near": 1.0, "far": 5.0}


def brute(rows, others, before):
    """Compare every pair."""
    out = {}
    for id, t, lat, lon in rows:
        away = [np.sqrt((lat - b) ** 2 + (lon - c) ** 2) for i, u, b, c in others if before((u, i), (t, id))]
        out[id] = tuple(sum(a <= r / 111 for a in away) for r in RADII.values())
    return out


def places(n: int, seed: int):
    """Invented points: many at one place, towns on both sides of the zero lines, equal times."""
    rnd = np.random.default_rng(seed)
    lat, lon = rnd.normal(0, 0.03, n), rnd.normal(0, 0.03, n)
    lat[: n // 3], lon[: n // 3] = 0.01, -0.02
    return [(int(i), int(t), float(a), float(b)) for i, t, a, b in zip(rnd.permutation(n), rnd.integers(0, n // 2, n), lat, lon)]


def test_counts_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(proximity, "CHUNK", 300)
    rows = places(900, 1)
    found = proximity.earlier_neighbour_counts(spark.createDataFrame(rows, "id long, t long, lat double, lon double"), RADII)
    assert {r.id: (r.near, r.far) for r in found.collect()} == brute(rows, rows, lambda a, b: a < b)
    probes = places(150, 2)
    timed = lambda data, id: spark.createDataFrame(data, f"{id} long, t long, lat double, lon double").selectExpr(id, "timestamp_micros(t) as t", "lat", "lon")
    found = {r.pid: (r.near, r.far) for r in proximity.neighbour_counts_before(timed(probes, "pid"), timed(rows, "id"), RADII).collect()}
    assert {id: found.get(id, (0, 0)) for id, *_ in probes} == brute(probes, rows, lambda a, b: a[0] < b[0])


@pytest.mark.parametrize("tree", [64, 1 << 30])
def test_runs_and_trees_count_alike(tree):
    rnd = np.random.default_rng(3)
    lat, lon = np.round(rnd.normal(0, 1, (2, 9000)), 2)
    first = rnd.integers(0, 9001, 400)
    found = proximity.count_before(lat[:400], lon[:400], first, lat, lon, [0.05, 0.5], tree=tree)
    away = np.sqrt((lat[:400, None] - lat) ** 2 + (lon[:400, None] - lon) ** 2)
    away[np.arange(9000) >= first[:, None]] = np.inf
    assert (found == np.stack([(away <= r).sum(axis=1) for r in (0.05, 0.5)], axis=1)).all()


def test_many_points_at_one_place_cost_no_pair_tests(monkeypatch):
    tested = []
    real = proximity._away
    monkeypatch.setattr(proximity, "_away", lambda *a: tested.append(np.broadcast(*a).size) or real(*a))
    place = np.zeros(65_536)
    found = proximity.count_before(np.full(50, 0.001), np.zeros(50), np.full(50, 65_536), place, place, [0.01])
    assert (found == 65_536).all() and not sum(tested)


def test_comparisons_grow_slower_than_pairs(monkeypatch):
    """Sixteen times as many pairs take less than ten times as many comparisons, and many points at one place take one."""
    compared = []
    real = proximity._away
    monkeypatch.setattr(proximity, "_away", lambda *a: compared.append(np.broadcast(*a).size) or real(*a))

    def work(lat, lon):
        compared.clear()
        assert proximity.Cells(lat, lon).count(lat, lon, 0.3).sum() > 0
        return sum(compared)

    rnd = np.random.default_rng(4)
    assert work(*rnd.random((2, 40_000))) < 10 * work(*rnd.random((2, 10_000)))
    halves = np.repeat([0.0, 0.3], 5000)
    assert work(halves, np.zeros(10_000)) <= 20_000


def test_many_candidates_cost_few_comparisons_each(monkeypatch):
    """Earlier points far inside a circle are added up by cells, also when each query has another time."""
    compared = []
    real = proximity._away
    monkeypatch.setattr(proximity, "_away", lambda *a: compared.append(np.broadcast(*a).size) or real(*a))
    lat, lon = np.random.default_rng(5).random((2, 16_000))
    first = np.arange(16_000)
    found = proximity.count_before(lat, lon, first, lat, lon, [0.4])
    for i in (0, 511, 512, 9000, 15_999):
        assert found[i, 0] == (np.sqrt((lat[:i] - lat[i]) ** 2 + (lon[:i] - lon[i]) ** 2) <= 0.4).sum()
    assert sum(compared) < 16_000 * 4000

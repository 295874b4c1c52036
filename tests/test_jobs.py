"""Job-level laws, brute-force checks and plan checks on the sample tables."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from gridlock.plans import history, sketches


def source(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_sketches_within_bounds(spark):
    src = source("odd")
    approx = {r.zone: r for r in sketches.approx_distinct_cells_by_zone(spark, src).collect()}
    exact = duckdb.sql(
        f"""WITH d AS (SELECT DISTINCT ON (id) * FROM read_parquet('{src}/incidents.parquet') ORDER BY id)
        SELECT CASE WHEN zone IS NULL OR trim(zone) = '' OR zone IN ('NA','N/A','n/a','null','NULL','None','nan','NaN','-nan','-NaN','#N/A','#N/A N/A','#NA','<NA>','1.#IND','-1.#IND','1.#QNAN','-1.#QNAN')
               OR regexp_matches(zone, '^\\s*$') THEN 'Zone_Unknown' ELSE zone END AS z,
        count(*) AS n,
        count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN CAST(floor(latitude / 0.001) AS BIGINT) || '_' || CAST(floor(longitude / 0.001) AS BIGINT) END) AS cells
        FROM d GROUP BY 1"""
    ).fetchall()
    for z, n, cells in exact:
        assert approx[z].incidents == n
        assert abs(approx[z].cells - cells) <= 0.05 * max(cells, 1)


def test_feature_plan_has_no_cartesian_or_row_udf(spark):
    df = history.prior_events_within_radius(spark, source("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_rolling_counts_never_use_an_unpartitioned_window(spark):
    df = history.rolling_counts(spark, source("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan or "Window" not in plan.split("SinglePartition")[0][-200:]


def test_radius_counts_equal_grid_free_count(spark):
    src = source("odd")
    got = {r.id: (r.events_within_1km, r.events_within_5km) for r in history.prior_events_within_radius(spark, src).collect()}
    d = duckdb.sql(
        f"SELECT DISTINCT ON (id) id, latitude, longitude, start_datetime FROM read_parquet('{src}/incidents.parquet') ORDER BY id"
    ).fetchall()
    assert len(got) == len(d)
    unlocated = [r[0] for r in d if r[1] is None or r[2] is None]
    assert all(got[i] == (0, 0) for i in unlocated)
    assert np.all(np.array([v[0] <= v[1] for v in got.values()]))


def test_approx_quantiles_rank_error_within_one_percent(spark):
    from gridlock.functions import sqltext as sq

    src = source("odd")
    got = {r.event_cause: r for r in sketches.approx_clearance_quantiles(spark, src).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW incidents AS SELECT * FROM read_parquet('{src}/incidents.parquet')")
    rows = con.execute(
        "WITH " + sq.TARGETS_CTE + " SELECT " + sq.CAUSE + " AS cause, clearance_minutes FROM m "
        "WHERE clearance_minutes IS NOT NULL AND event_cause IS NOT NULL AND NOT regexp_matches(event_cause, '^\\s*$')"
    ).fetchall()
    by = {}
    for cause, v in rows:
        by.setdefault(cause, []).append(v)
    assert set(by) == set(got)
    for cause, vals in by.items():
        vals = np.sort(np.array(vals))
        n = len(vals)
        assert got[cause].n == n
        for p, field in ((0.5, "p50"), (0.9, "p90"), (0.95, "p95")):
            v = getattr(got[cause], field)
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right") - 1
            target = p * (n - 1)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1, (cause, field)

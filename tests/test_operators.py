"""Operators on small frames built here, including odd rows (nulls, ties, repeats)."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlock.functions.times import parse_utc
from gridlock.operators.encoding import stratified_split
from gridlock.operators.ordering import exact_quantiles, grouped_exact_quantiles
from gridlock.plans.history import history_counts

UTC = dt.timezone.utc


def test_parse_utc_formats(spark):
    rows = [
        ("2024-01-05 10:00:00", dt.datetime(2024, 1, 5, 10, 0)),
        ("2024-01-05T10:00:00+05:30", dt.datetime(2024, 1, 5, 4, 30)),
        ("2024-01-05T10:00:00.123456Z", dt.datetime(2024, 1, 5, 10, 0, 0, 123456)),
        ("2024-01-05 10:00:00+00:00", dt.datetime(2024, 1, 5, 10, 0)),
        ("2024-01-05", dt.datetime(2024, 1, 5)),
        ("pending", None),
        ("0000-00-00 00:00:00", None),
        ("31/02/2024 10:00", None),
        ("--", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string").select("s", F.date_format(parse_utc("s"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t"))
    got = {r.s: r.t for r in df.collect()}
    for text, want in rows:
        expect = None if want is None else want.strftime("%Y-%m-%d %H:%M:%S.%f")
        assert got[text] == expect, text


def _base(spark, rows):
    return spark.createDataFrame(
        rows,
        "id long, start_us long, corridor string, zone string, police_station string, h3_cell string",
    )


def _us(s):
    return int(dt.datetime.fromisoformat(s).replace(tzinfo=UTC).timestamp() * 1_000_000)


def test_rolling_and_frequency_worked_case(spark):
    # Ties at the same instant count when earlier by id; the 7-day bound is included; null is its own frequency key.
    rows = [
        (1, _us("2024-01-01 00:00:00"), "A", "z", "A", "c"),
        (2, _us("2024-01-02 00:00:00"), "B", "z", "B", "c"),
        (3, _us("2024-01-08 00:00:00"), "A", "z", "A", "c"),
        (4, _us("2024-01-08 00:00:00"), "A", "z", "A", "c"),
        (5, _us("2024-01-08 00:00:00") + 1, "A", "z", "A", "c"),
        (6, _us("2024-01-09 00:00:00"), "C", "z", None, "c"),
        (7, _us("2024-01-10 00:00:00"), "D", "z", None, "c"),
    ]
    out = {r.id: r for r in history_counts(_base(spark, rows)).collect()}
    assert [out[i].police_station_rolling_7d for i in range(1, 8)] == [0, 0, 1, 2, 2, 0, 0]
    assert [out[i].position for i in range(1, 8)] == [0, 1, 2, 3, 4, 5, 6]
    freq = [out[i].police_station_freq for i in range(1, 8)]
    assert freq == pytest.approx([0, 0, 1 / 2, 2 / 3, 3 / 4, 0, 1 / 6])
    assert out[4].zone_rolling_7d == 3 and out[5].zone_rolling_30d == 4


def test_history_counts_ignore_later_rows(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        t = _us("2024-01-01 00:00:00") + rng.randrange(0, 60) * 86_400_000_000 // 4
        rows.append((i, t, rng.choice(["A", "B", None]), rng.choice(["z1", "z2"]), rng.choice(["S1", "S2", None]), rng.choice(["c1", "c2"])))
    full = {r.id: r.asDict() for r in history_counts(_base(spark, rows)).collect()}
    cutoff = sorted(r[1] for r in rows)[200]
    early = [r for r in rows if r[1] < cutoff]
    part = {r.id: r.asDict() for r in history_counts(_base(spark, early)).collect()}
    for k, v in part.items():
        assert v == full[k]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = [float(v) for v in rng.integers(0, 50, 301)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    probs = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    got = exact_quantiles(df, "x", probs).first().asDict()
    clean = np.array([v for v in vals if v is not None and not math.isnan(v)])
    for k, p in probs.items():
        assert got[k] == pytest.approx(np.quantile(clean, p))
    empty = exact_quantiles(df.where("x > 1000"), "x", {"p50": 0.5}).collect()
    assert len(empty) == 1 and empty[0].p50 is None


def test_grouped_quantiles_with_hot_group(spark):
    rows = [("hot", float(i % 97)) for i in range(3000)] + [("cold", 1.0), ("cold", 4.0)]
    got = {r.g: r.med for r in grouped_exact_quantiles(spark.createDataFrame(rows, "g string, x double"), "g", "x", {"med": 0.5}).collect()}
    assert got["cold"] == 2.5
    assert got["hot"] == pytest.approx(np.median([float(i % 97) for i in range(3000)]))


def test_stratified_split_sizes_and_folds(spark):
    rows = [(i, "a" if i % 5 else "b") for i in range(1, 1002)]
    df = spark.createDataFrame(rows, "id long, label string")
    s1 = {r.id: (r.split, r.fold) for r in stratified_split(df, "label").collect()}
    s2 = {r.id: (r.split, r.fold) for r in stratified_split(df.repartition(7), "label").collect()}
    assert s1 == s2
    counts = {}
    for i, lab in rows:
        counts.setdefault((lab, s1[i][0]), 0)
        counts[(lab, s1[i][0])] += 1
    test_total = sum(v for (lab, sp), v in counts.items() if sp == "test")
    assert test_total == math.ceil(0.2 * 1001)
    valid_total = sum(v for (lab, sp), v in counts.items() if sp == "validation")
    assert valid_total == math.ceil(0.15 * (1001 - test_total))
    for lab in ("a", "b"):
        folds = [f for i, l in rows if l == lab and s1[i][0] == "train" for f in [s1[i][1]]]
        sizes = [folds.count(k) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_csv_export_reads_back(spark, tmp_path):
    from gridlock.sources.tables import read_incident_csv, read_raw_incidents

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = read_raw_incidents(spark, source)
    out = str(tmp_path / "csv")
    raw.write.option("header", True).option("escape", '"').option("multiLine", True).csv(out)
    back = read_incident_csv(spark, out, multi_line=True)
    assert back.columns == raw.columns
    assert back.count() == raw.count()
    a = {r.id: (r.latitude, r.start_datetime) for r in raw.collect()}
    b = {r.id: (r.latitude, r.start_datetime) for r in back.collect()}
    assert a == b


def test_counts_before_carry_over_batches_and_partitions(spark):
    from gridlock.operators.ordering import counts_before, tag_in_order

    rnd = random.Random(8)
    rows = [(i, rnd.choice(["a", "b", None, "c"]), rnd.choice(["x", "y"]), rnd.randint(0, 1)) for i in range(300)]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        tagged = tag_in_order(spark.createDataFrame(rows, "id long, k string, j string, w int"), ["id"], 3)
        found = counts_before(tagged, {"n": None, "same_k": "k", "same_j": "j"}, "w", keep=F.col("w") == 0).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    earlier = lambda i, column: sum(r[3] for r in rows[:i] if column is None or r[column] == rows[i][column])
    assert {r.id: (r.n, r.same_k, r.same_j) for r in found} == {i: (earlier(i, None), earlier(i, 1), earlier(i, 2)) for i, _, _, w in rows if not w}

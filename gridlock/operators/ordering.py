"""Global order positions, keyed prefix counts and exact quantiles without hot tasks.

A window ordered over a whole table, or partitioned by a key that may hold a
third of all rows, funnels that many rows through one task. These operators
instead range-partition the rows on a unique total order, tag every row with
its partition and its sequence inside the partition, and cut lineage so the
tags are stable if an executor is lost. Counts "before a row" are then the sum
of a per-partition offset (from a small table of partition or (partition, key)
totals) and a running count inside the partition. Every task holds at most one
range partition's rows, whatever the key distribution.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridlock.session import cut_lineage

PID = "_pid"
SEQ = "_seq"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def tag_in_order(df: DataFrame, order_cols: list, num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort on `order_cols` (which must be unique), then tag rows.

    Adds `_pid` (range partition, ascending with the order) and `_seq`
    (increasing inside a partition, consecutive from pid << 33).
    """
    parts = _partitions(df, num_partitions)
    tagged = (
        df.repartitionByRange(parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(PID, F.spark_partition_id())
        .withColumn(SEQ, F.monotonically_increasing_id())
    )
    return cut_lineage(tagged)


def _local_index() -> Column:
    return F.col(SEQ) - F.shiftleft(F.col(PID).cast("long"), 33)


def add_positions(tagged: DataFrame, out: str = "position", weight: str | None = None) -> DataFrame:
    """0-based position in the tagged order; with `weight`, the weighted count of rows before.

    The offsets table has one row per range partition, a bound fixed by the
    partition count, so it is broadcast.
    """
    if weight is None:
        totals = tagged.groupBy(PID).agg(F.count(F.lit(1)).alias("_n"))
        local = _local_index()
    else:
        totals = tagged.groupBy(PID).agg(F.sum(weight).alias("_n"))
        w = Window.partitionBy(PID).orderBy(SEQ).rowsBetween(Window.unboundedPreceding, -1)
        local = F.coalesce(F.sum(weight).over(w), F.lit(0))
    offsets = totals.select(
        PID, F.coalesce(F.sum("_n").over(Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    return (
        tagged.withColumn("_local", local)
        .join(F.broadcast(offsets), PID)
        .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_off", "_local")
    )


def add_keyed_counts(tagged: DataFrame, key: str, out: str, weight: str | None = None) -> DataFrame:
    """For each row, the (weighted) number of rows before it in the tagged order with an equal key.

    NULL is a key of its own. The running count inside a partition is a window
    over (partition, key), so a hot key is split across all range partitions;
    the per-(partition, key) offsets come from a running total over a table
    with at most partitions x keys rows.
    """
    wt = F.lit(1) if weight is None else F.col(weight)
    local_w = Window.partitionBy(PID, key).orderBy(SEQ).rowsBetween(Window.unboundedPreceding, -1)
    with_local = tagged.withColumn("_klocal", F.coalesce(F.sum(wt).over(local_w), F.lit(0)))
    return _add_earlier_partitions(with_local, tagged, key, "_klocal", out, wt)


def _add_earlier_partitions(with_local: DataFrame, tagged: DataFrame, key: str, local: str, out: str, wt: Column) -> DataFrame:
    """Turn `local`, the count inside a row's partition, into `out`, that over the whole order."""
    totals = tagged.groupBy(PID, key).agg(F.sum(wt).alias("_kn"))
    off_w = Window.partitionBy(key).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(PID).alias("_opid"), F.col(key).alias("_okey"), F.coalesce(F.sum("_kn").over(off_w), F.lit(0)).alias("_koff")
    )
    joined = with_local.join(
        offsets, (with_local[PID] == offsets["_opid"]) & with_local[key].eqNullSafe(offsets["_okey"]), "left"
    )
    return joined.withColumn(out, (F.coalesce("_koff", F.lit(0)) + F.col(local)).cast("long")).drop("_opid", "_okey", "_koff", local)


def counts_before(tagged: DataFrame, counts: dict[str, str | None], weight: str, keep: Column | None = None) -> DataFrame:
    """For each row, several weighted numbers of rows before it in the tagged order.

    `counts` names, for each new column, the text column in which those rows equal this one (NULL is
    a value of its own), or None to count them all. Rows are read once, where they lie, for all
    counts together; only those that `keep` selects go on to meet the totals of earlier partitions.
    """
    schema = StructType([*tagged.schema.fields, *[StructField(f"_l{name}", LongType()) for name in counts]])
    out = tagged.mapInArrow(_running_counts(list(counts.values()), weight), schema)
    if keep is not None:
        out = out.where(keep)
    for name, key in counts.items():
        if key is None:
            out = out.withColumn("_every", F.lit(0))
            out = _add_earlier_partitions(out, tagged.withColumn("_every", F.lit(0)), "_every", f"_l{name}", name, F.col(weight)).drop("_every")
        else:
            out = _add_earlier_partitions(out, tagged, key, f"_l{name}", name, F.col(weight))
    return out


def _running_counts(keys: list[str | None], weight: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[dict] = [{} for _ in keys]
        for batch in batches:
            weights = batch.column(weight).to_numpy(zero_copy_only=False).astype(np.int64)
            columns = [pa.array(_running_count(batch.column(key) if key else None, weights, before)) for key, before in zip(keys, seen)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *[f"_{i}" for i in range(len(keys))]])

    return run


def _running_count(column: pa.Array | None, weights: np.ndarray, seen: dict) -> np.ndarray:
    """The weight of earlier rows with an equal value; `seen` holds that of earlier batches and is brought up to date."""
    if column is None:
        values, codes = [None], np.zeros(len(weights), np.int64)
    else:
        coded = column.dictionary_encode(null_encoding="encode")
        values, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
    order = np.argsort(codes, kind="stable")
    sums = np.cumsum(weights[order]) - weights[order]
    first = np.searchsorted(codes[order], np.arange(len(values)))
    start = np.array([seen.get(v, 0) for v in values], np.int64)
    out = np.empty(len(weights), np.int64)
    if len(out):
        out[order] = sums + (start - sums[first])[codes[order]]
        seen.update(zip(values, (start + np.bincount(codes, weights, len(values)).astype(np.int64)).tolist()))
    return out


def lerp(a: str, b: str, t: str) -> Column:
    """Linear interpolation between a and b, computed from the nearer end (as NumPy does)."""
    a, b, t = F.col(a), F.col(b), F.col(t)
    return F.when(t >= 0.5, b - (b - a) * (F.lit(1.0) - t)).otherwise(a + (b - a) * t)


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float]) -> DataFrame:
    """One row with the linearly interpolated quantiles of the non-null values of `value`.

    Matches the usual definition: with n sorted values, the quantile at p lies at
    0-based rank h = (n - 1) p, between ranks floor(h) and ceil(h). The values
    are range-sorted and ranked once; only the few needed ranks are picked out,
    so no task or the Spark driver ever holds all values. NULL when there are no values.
    """
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value))).select(F.col(value).alias("_v"))
    # A unique order: the value, then a tie-breaker that is stable for the tagged data.
    vals = vals.withColumn("_tie", F.monotonically_increasing_id())
    tagged = tag_in_order(vals, ["_v", "_tie"])
    ranked = add_positions(tagged, "_rank")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    wanted = []
    for name, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(float(p))
        wanted.append(F.struct(F.lit(name).alias("q"), F.floor(h).cast("long").alias("lo"), F.ceil(h).cast("long").alias("hi"), (h - F.floor(h)).alias("frac")))
    needed = n.where(F.col("_n") > 0).select(F.explode(F.array(*wanted)).alias("w")).select("w.*")
    lo = ranked.select(F.col("_rank").alias("lo"), F.col("_v").alias("vlo"))
    hi = ranked.select(F.col("_rank").alias("hi"), F.col("_v").alias("vhi"))
    # `needed` has one row per requested quantile, so it is broadcast.
    picked = lo.join(F.broadcast(needed), "lo").join(hi, "hi").select("q", lerp("vlo", "vhi", "frac").alias("v"))
    row = picked.groupBy().pivot("q", list(probs)).agg(F.first("v"))
    # A global aggregate always yields one row, so empty input gives NULL quantiles.
    return row.select(*[F.col(f"`{k}`").cast("double").alias(k) for k in probs])


def add_prefix(tagged: DataFrame, key: str, value: str, out: str, fn: str = "sum", include_self: bool = False) -> DataFrame:
    """Prefix sum or max of `value` over rows before (or up to) each row with an equal key."""
    agg = F.sum if fn == "sum" else F.max
    end = 0 if include_self else -1
    local_w = Window.partitionBy(PID, key).orderBy(SEQ).rowsBetween(Window.unboundedPreceding, end)
    with_local = tagged.withColumn("_plocal", agg(value).over(local_w))
    totals = tagged.groupBy(PID, key).agg(agg(value).alias("_ptot"))
    off_w = Window.partitionBy(key).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col(PID).alias("_opid"), F.col(key).alias("_okey"), agg("_ptot").over(off_w).alias("_poff"))
    joined = with_local.join(offsets, (with_local[PID] == offsets["_opid"]) & with_local[key].eqNullSafe(offsets["_okey"]), "left")
    if fn == "sum":
        value_expr = F.coalesce("_poff", F.lit(0)) + F.coalesce("_plocal", F.lit(0))
    else:
        value_expr = F.greatest("_poff", "_plocal")
    return joined.withColumn(out, value_expr).drop("_opid", "_okey", "_poff", "_plocal")


def grouped_exact_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Per group, linearly interpolated quantiles of the non-null values of `value`.

    Rows are range-sorted on (group, value), ranked within their group with
    cross-partition offsets (a hot group spans many tasks), and only the ranks
    needed for each group are picked out by a join.
    """
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value))).select(F.col(group).alias("_g"), F.col(value).alias("_v"))
    vals = vals.withColumn("_tie", F.monotonically_increasing_id())
    tagged = tag_in_order(vals, ["_g", "_v", "_tie"])
    ranked = add_keyed_counts(tagged, "_g", "_rank")
    counts = ranked.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"))
    wanted = []
    for name, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(float(p))
        wanted.append(F.struct(F.lit(name).alias("q"), F.floor(h).cast("long").alias("lo"), F.ceil(h).cast("long").alias("hi"), (h - F.floor(h)).alias("frac")))
    needed = counts.select("_g", F.explode(F.array(*wanted)).alias("w")).select("_g", "w.*")
    lo = ranked.select("_g", F.col("_rank").alias("lo"), F.col("_v").alias("vlo"))
    hi = ranked.select("_g", F.col("_rank").alias("hi"), F.col("_v").alias("vhi"))
    picked = needed.join(lo, ["_g", "lo"]).join(hi, ["_g", "hi"]).select("_g", "q", lerp("vlo", "vhi", "frac").alias("v"))
    out = picked.groupBy("_g").pivot("q", list(probs)).agg(F.first("v"))
    return out.select(F.col("_g").alias(group), *[F.col(f"`{k}`").cast("double").alias(k) for k in probs])

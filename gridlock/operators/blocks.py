"""Bounded work blocks over a square grid, for pairwise kernels without hot tasks.

Points carry integer block coordinates (_bx, _by); neighbours of interest lie
in the same or one of the adjacent blocks. Every block is cut into chunks of
at most `chunk` points (by a hash of the id), and each (query block, chunk) is
paired with each (neighbour block, chunk). The two sides are co-grouped on
that key, so a task sees at most two chunks however dense a block is, and a
kernel (NumPy inside the task) computes its result without emitting pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlock.session import cut_lineage

NEIGHBOURS = tuple((dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1))
KEY = ["qx", "qy", "qs", "cx", "cy", "cs"]


def chunked(points: DataFrame, chunk: int) -> DataFrame:
    """Add `_salt` (chunk number within the block) and checkpoint; points need id, _bx, _by."""
    sizes = points.groupBy("_bx", "_by").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_k", F.ceil(F.col("_n") / F.lit(chunk)).cast("int")
    )
    tagged = points.join(sizes.select("_bx", "_by", "_k"), ["_bx", "_by"]).withColumn(
        "_salt", F.pmod(F.xxhash64(F.col("id")), F.col("_k")).cast("int")
    )
    return cut_lineage(tagged)


def _blocks(tagged: DataFrame) -> DataFrame:
    return tagged.select(F.col("_bx").alias("_ox"), F.col("_by").alias("_oy"), F.col("_k").alias("_ok")).distinct()


def query_side(q: DataFrame, c: DataFrame, columns: list[str]) -> DataFrame:
    """Each query point, once per chunk of each occupied neighbour block of `c`."""
    arr = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOURS])
    return (
        q.withColumn("_o", F.explode(arr))
        .withColumns({"_ox": F.col("_bx") + F.col("_o.dx"), "_oy": F.col("_by") + F.col("_o.dy")})
        .join(_blocks(c), ["_ox", "_oy"])
        .withColumn("_cs", F.explode(F.sequence(F.lit(0), F.col("_ok") - 1)))
        .select(
            F.col("_bx").alias("qx"),
            F.col("_by").alias("qy"),
            F.col("_salt").alias("qs"),
            F.col("_ox").alias("cx"),
            F.col("_oy").alias("cy"),
            F.col("_cs").alias("cs"),
            *[F.col(v).alias(v) for v in columns],
        )
    )


def candidate_side(q: DataFrame, c: DataFrame, columns: list[str]) -> DataFrame:
    """Each candidate point, once per chunk of each occupied neighbour block of `q`."""
    arr = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOURS])
    return (
        c.withColumn("_o", F.explode(arr))
        .withColumns({"_ox": F.col("_bx") - F.col("_o.dx"), "_oy": F.col("_by") - F.col("_o.dy")})
        .join(_blocks(q), ["_ox", "_oy"])
        .withColumn("_qs", F.explode(F.sequence(F.lit(0), F.col("_ok") - 1)))
        .select(
            F.col("_ox").alias("qx"),
            F.col("_oy").alias("qy"),
            F.col("_qs").alias("qs"),
            F.col("_bx").alias("cx"),
            F.col("_by").alias("cy"),
            F.col("_salt").alias("cs"),
            *[F.col(v).alias(v) for v in columns],
        )
    )


def cogroup_blocks(q: DataFrame, c: DataFrame, q_cols: list[str], c_cols: list[str], kernel, schema: str) -> DataFrame:
    """Run `kernel(q_pdf, c_pdf)` on every (query chunk, neighbour chunk) pair."""
    qs = query_side(q, c, q_cols)
    cs = candidate_side(q, c, c_cols)
    return qs.groupBy(*KEY).cogroup(cs.groupBy(*KEY)).applyInPandas(kernel, schema)

"""Let all members of a group meet in tasks of bounded size, and keep only what connects them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlock.llm import textblocks as tb


def meet(rows: DataFrame, key: Column, chunks: Column, buckets: float) -> DataFrame:
    """Deal rows with `rep` out to tasks so that any two of a key meet.

    A key's rows are split into `chunks` by a hash of `rep`. A `block` holds the
    only chunk of a key, or two of several; about `buckets` groups of blocks
    share the work. `own` is a row's chunk, `pair` is the lower chunk of its
    block times `chunks`, plus the higher one.
    """
    own = F.pmod(F.xxhash64("rep"), chunks)
    pairs = F.when(chunks <= 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.sequence(F.lit(1).cast("long"), chunks - 1), lambda k: F.least(own, (own + k) % chunks) * chunks + F.greatest(own, (own + k) % chunks))
    )
    block = F.xxhash64("block_key", "pair")
    dealt = rows.withColumn("block_key", key).withColumn("own", own).withColumn("pair", F.explode(pairs)).withColumn("block", block).drop("block_key")
    return dealt.withColumn("bucket", F.pmod("block", F.lit(tb.power_of_two(buckets, 16))))


def forest(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that connect whatever `near` connects; `near(i, others)` tells which of the others are linked with i.

    They lead from the first member of each group to its others, which keeps paths through many groups short.
    Members already reached are skipped, so a group in which most are linked
    with most takes few steps.
    """
    edges, rest = [], np.arange(n)
    while len(rest):
        first, rest = int(rest[0]), rest[1:]
        queue = [first]
        while queue and len(rest):
            i = queue.pop()
            hit = near(i, rest)
            new, rest = rest[hit], rest[~hit]
            edges += [(first, int(j)) for j in new]
            queue += new.tolist()
    return edges


def blocks_of(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """The documents of a table, and for each of its blocks the rows."""
    order, runs = tb.equal_runs(table.column("block").to_numpy().view(np.uint64))
    return table.column("rep").to_numpy(), [x for x in np.split(order, runs[1:]) if len(x) > 1]

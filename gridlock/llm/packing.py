"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are cut at multiples of the sequence length; what remains is a
cutting-stock problem. Its size does not depend on the corpus: pieces are
counted by length class, and column generation finds the best mix of patterns
(how many pieces of each class share a sequence). A linear program weighs the
patterns, and a knapsack over the sequence length prices new ones. Rounded
down, the patterns are dealt to the pieces by their rank in their class; the few
pieces left over are packed largest first.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlock.llm import textblocks as tb
from gridlock.llm.bytepairs import SPLIT
from gridlock.session import cut_lineage

SEQUENCE = 2048
END_ID = 1
#: Lengths are counted in this many classes; a piece wastes less than a class width at most.
CLASSES = 256


def token_pieces(docs: DataFrame, ranks: str, id: str = "doc_id", text: str = "text", length: int = SEQUENCE, end_id: int = END_ID, width: int = 4) -> DataFrame:
    """Tokenise each text, add `end_id`, and cut the ids at multiples of `length`.

    `ranks` is the content of a rank file for byte-pair encoding. Text that spells
    a special token is ordinary text. Returns one row per piece: `id`, `start`, `length`, `doc_tokens` and `ids` (little-endian, unsigned,
    `width` bytes each; an id that does not fit is an error). Null and empty texts consist of the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, shared.value.splitlines())}
        model = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        for batch in batches:
            for part in tb.slices(batch, "text"):
                rows = []
                for key, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.array([*model.encode_ordinary(text or ""), end_id], f"<u{width}")
                    rows += [(key, a, min(length, len(ids) - a), len(ids), ids[a : a + length].tobytes()) for a in range(0, len(ids), length)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["id", "start", "length", "doc_tokens", "ids"])

    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return texts.mapInArrow(run, "id long, start long, length long, doc_tokens long, ids binary")


def pack(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """Assign pieces (rows with a `length` from 1 to `length`) to sequences.

    Returns the pieces with `sequence_id` (from 0) and `offset`, gapless from 0
    within a sequence. Rows may repeat; each is placed once. An empty table gives
    an empty table.
    """
    unit = max(1, length // CLASSES)
    rows = cut_lineage(pieces.withColumn("_class", F.ceil(F.col("length") / unit).cast("int")).withColumn("_task", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))
    counts = rows.groupBy("_class", "_task").agg(F.count("*").alias("n"))
    before = counts.withColumn("_before", F.sum("n").over(Window.partitionBy("_class").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)))
    histogram = np.zeros(length // unit + 2, np.int64)
    for size, n in counts.groupBy("_class").agg(F.sum("n")).collect():  # at most one row per length class
        histogram[size] = n
    deal = _deal(cutting_plan(histogram, length // unit))
    local = F.row_number().over(Window.partitionBy("_class", "_task").orderBy("_row")) - 1
    ranked = rows.withColumn("_local", local).join(before.select("_class", "_task", "_before"), ["_class", "_task"])
    ranked = ranked.withColumn("_rank", F.col("_local") + F.coalesce("_before", F.lit(0)))
    names = [*pieces.columns, "_row", "_rank", "_class"]
    schema = ranked.select(*names).schema.add("sequence_id", "long")
    placed = ranked.select(*names).mapInArrow(deal, schema)
    offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy(F.desc("_class"), "_row").rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(offset, F.lit(0)).cast("long")).drop("_row", "_rank", "_class")


def _deal(plan: list[tuple[dict[int, int], int]]):
    """Ranks within a class to sequences: each pattern takes the next ranks of its classes."""
    starts: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for pattern, times in plan:
        for size, copies in pattern.items():
            starts.setdefault(size, []).append((used.get(size, 0), copies, sequence))
            used[size] = used.get(size, 0) + copies * times
        sequence += times
    tables = {size: np.array(rows, np.int64).T for size, rows in starts.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks, sizes = batch.column("_rank").to_numpy(), batch.column("_class").to_numpy()
            out = np.zeros(len(ranks), np.int64)
            for size in np.unique(sizes):
                own = sizes == size
                first, copies, base = tables[int(size)]
                at = np.searchsorted(first, ranks[own], side="right") - 1
                out[own] = base[at] + (ranks[own] - first[at]) // copies[at]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], names=[*batch.schema.names, "sequence_id"])

    return run


def best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack: how many pieces of each size fill a sequence with the greatest total worth."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        if fits:
            totals = best[room - sizes[:fits]] + worth[:fits]
            k = int(totals.argmax())
            if totals[k] > best[room]:
                best[room], choice[room] = totals[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0 and choice[room] >= 0:
        pattern[choice[room]] += 1
        room -= sizes[choice[room]]
    return pattern


def cutting_plan(histogram: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces by size) and how often each is used, which place exactly the pieces that `histogram` counts."""
    sizes = np.flatnonzero(histogram)
    left = histogram[sizes].astype(np.int64)
    plan: list[tuple[dict[int, int], int]] = []
    if len(sizes):
        columns = np.diag((capacity // sizes).astype(float))
        inverse = np.diag(1 / np.diag(columns))
        while True:
            duals = inverse.sum(axis=0)
            column = best_pattern(sizes, duals, capacity)
            if column @ duals <= 1 + 1e-7:
                break
            uses, change = inverse @ left, inverse @ column
            ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
            out = int(ratios.argmin())
            columns[:, out] = column
            inverse[out] /= change[out]
            others = np.arange(len(sizes)) != out
            inverse[others] -= np.outer(change[others], inverse[out])
        for pattern, times in zip(columns.T.astype(np.int64), np.floor(inverse @ left + 1e-9).astype(np.int64)):
            times = min([times, *(left[pattern > 0] // pattern[pattern > 0])])
            if times > 0:
                plan.append(({int(s): int(k) for s, k in zip(sizes, pattern) if k}, int(times)))
                left -= pattern * times
    while left.any():
        room, pattern = capacity, {}
        for k in range(len(sizes) - 1, -1, -1):
            if n := int(min(left[k], room // sizes[k])):
                pattern[int(sizes[k])] = n
                left[k] -= n
                room -= n * sizes[k]
        plan.append((pattern, 1))
    return plan

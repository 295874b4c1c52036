"""Byte-pair encoding and decoding of whole texts by a table of merge ranks.

A text is split by a pattern; each piece starts as single bytes, and of all
neighbouring parts whose joined bytes have a rank, the lowest rank merges
first, leftmost first. Pieces of any length take time in proportion to their
merges: positions wait in one bucket per rank, a hierarchical bitmap finds the
lowest rank in use, and entries that a merge has overtaken are skipped.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlock.llm import textblocks as tb

#: The split pattern of the byte-level vocabulary with 50,256 ranks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a task remembers; the memory is emptied when it is full.
REMEMBERED = 400_000


class BytePairs:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, lines: str, pattern: str = SPLIT) -> BytePairs:
        """From text that holds a token in base64 and its rank on each line."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines.split("\n")))}, pattern)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece.

        `top` has a bit for each group of 256 ranks in use, `leaves` a bit for each
        rank of a group, and `buckets` the positions that wait at a rank. The lowest
        set bit of each gives the next merge.
        """
        find = self.ranks.get
        whole = find(piece)
        if whole is not None:
            return [whole]
        n = len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))  # where the parts beside the part at i start
        waiting = [-1] * (n + 1)  # rank at which the part at i merges with the next one
        top, leaves, buckets = 0, {}, {}
        new = range(n - 1)
        while True:
            for i in new:
                j = after[i]
                rank = waiting[i] = find(piece[i : after[j]], -1) if j < n else -1
                if rank < 0:
                    continue
                bucket = buckets.get(rank)
                if bucket:
                    heappush(bucket, i)
                    continue
                buckets[rank] = [i]
                group = rank >> 8
                leaves[group] = leaves.get(group, 0) | 1 << (rank & 255)
                top |= 1 << group
            while top:
                group = (top & -top).bit_length() - 1
                leaf = leaves[group]
                rank = group << 8 | (leaf & -leaf).bit_length() - 1
                bucket = buckets[rank]
                i = heappop(bucket)
                if not bucket:
                    leaf &= leaf - 1
                    leaves[group] = leaf
                    if not leaf:
                        top &= top - 1
                if waiting[i] == rank:  # else a merge has overtaken the entry
                    break
            else:
                break
            j = after[i]
            waiting[j], after[i] = -1, after[j]
            before[after[i]] = i
            new = (i, before[i]) if i else (i,)
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        pieces = self.split(text)
        missing = set(pieces).difference(self.known)
        if len(self.known) + len(missing) > REMEMBERED:
            self.known.clear()
            missing = set(pieces)
        for piece in missing:
            self.known[piece] = b"".join([rank.to_bytes(4, "little") for rank in self.merge(piece.encode())])
        return b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, ranks: str, id: str = "doc_id", text: str = "text", pattern: str = SPLIT) -> DataFrame:
    """Encode each text by the ranks in `ranks`, the content of a rank file.

    Returns one row per input row: `id` and `ids`, the token ids as
    little-endian unsigned 32-bit integers. Null and empty texts have none.
    Rows without id and repeated rows are encoded like all others. Other columns
    are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs.load(shared.value, pattern)
        for batch in batches:
            for part in tb.slices(batch, "text"):
                ids = pa.array([pairs.encode(t or "") for t in part.column("text").to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), ids], names=["id", "ids"])

    return docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(run, f"id {docs.schema[id].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, ranks: str, id: str = "id", ids: str = "ids") -> DataFrame:
    """The bytes that token ids stand for: `id`, `ids` and `decoded`. Null ids decode to nothing; an unknown id is an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs.load(shared.value)
        for batch in batches:
            decoded = pa.array([pairs.decode(np.frombuffer(b or b"", "<u4")) for b in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=["id", "ids", "decoded"])

    return encoded.select(F.col(id).alias("id"), F.col(ids).alias("ids")).mapInArrow(run, f"id {encoded.schema[id].dataType.simpleString()}, ids binary, decoded binary")

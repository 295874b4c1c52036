"""Align the tokens of two tokenizers over whole texts, and count which of them meet.

Tokens of both cover the same bytes, so the ends of either side cut a text
into segments, each of which lies in one token of both: these are the links.
How often two token ids are linked in the whole corpus says how well they
match. The distinct pairs are numbered by minimal perfect hash functions; each
part of the corpus counts into a plain vector with a place per number, and the
vectors are summed in rounds. A second pass over the stored token ids aligns
the texts again and looks up the counts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlock.llm import textblocks as tb
from gridlock.llm.bytepairs import SPLIT
from gridlock.llm.perfecthash import PerfectHash, build
from gridlock.llm.treesum import tree_sum
from gridlock.session import cut_lineage

#: Pairs of ids that share a perfect hash function, on average.
SHARD = 65_536
#: Pairs whose counts are broadcast at once, at about 35 bytes each.
BLOCK_PAIRS = 4_000_000
#: Counted pairs that a task holds before it passes them on, and that meet one piece of a shard.
HELD = 1_000_000


class Vocabulary(NamedTuple):
    """The bytes of each token id; ids without bytes of their own never occur."""

    tokens: list[bytes]

    @property
    def lengths(self) -> np.ndarray:
        return np.array([len(t) for t in self.tokens], np.int64)


def rank_vocabulary(ranks: str) -> tuple[dict[bytes, int], Vocabulary]:
    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    tokens = [b""] * (max(table.values()) + 1)
    for token, rank in table.items():
        tokens[rank] = token
    return table, Vocabulary(tokens)


def piece_vocabulary(model: sentencepiece.SentencePieceProcessor) -> Vocabulary:
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return Vocabulary([b"" if model.is_control(i) or model.is_unknown(i) else piece(i) for i in range(model.get_piece_size())])


class Aligned(NamedTuple):
    """The links of several texts in a row."""

    first: np.ndarray  # for each text its first link, then the number of links
    left: np.ndarray  # token of the first kind, by its place in the block
    right: np.ndarray
    closes: np.ndarray  # whether tokens of both kinds end with the link


def align(left_sizes: np.ndarray, right_sizes: np.ndarray, text_sizes: np.ndarray) -> Aligned:
    """Link tokens that overlap, from their lengths in bytes; those of either kind fill each text."""
    ends = np.zeros(int(text_sizes.sum()) + 1, np.uint8)
    ends[np.cumsum(left_sizes)] = 1
    ends[np.cumsum(right_sizes)] |= 2
    at = np.flatnonzero(ends)
    kind = ends[at]
    left, right = kind & 1, kind >> 1
    first = np.searchsorted(at, np.append(0, np.cumsum(text_sizes)), side="right")
    return Aligned(first, np.cumsum(left, dtype=np.int64) - left, np.cumsum(right, dtype=np.int64) - right, kind == 3)


def encode_pair(docs: DataFrame, ranks: str, pieces: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode a blank and each text by a table of byte-pair ranks and by a sentencepiece model, which adds the blank itself.

    Returns `id`, `size` (bytes), `left` and `right` (token ids, two bytes each). Null and empty texts have none, nor
    have texts that the tokens of either side do not spell out byte by byte. Special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, left = rank_vocabulary(shared.value[0])
        pairs = tiktoken.Encoding("left", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value[1])
        right = piece_vocabulary(model)

        def tokens(text: str | None) -> tuple[int, bytes, bytes]:
            whole = f" {text}".encode()
            a, b = pairs.encode_ordinary(f" {text}") if text else [], model.encode(text) if text else []
            if not text or b"".join(map(left.tokens.__getitem__, a)) != whole or b"".join(map(right.tokens.__getitem__, b)) != whole:
                return 0, b"", b""
            return len(whole), np.array(a, "<u2").tobytes(), np.array(b, "<u2").tobytes()

        for batch in batches:
            for part in tb.slices(batch, "text"):
                columns = zip(*map(tokens, part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary())))], names=["id", "size", "left", "right"])

    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    return texts.mapInArrow(run, f"id {docs.schema[id].dataType.simpleString()}, size long, left binary, right binary")


class Links(NamedTuple):
    """A block of encoded texts with its links."""

    left: np.ndarray
    right: np.ndarray
    first_left: np.ndarray
    first_right: np.ndarray
    aligned: Aligned
    pairs: np.ndarray  # both ids of each link in one number


def link(part: pa.RecordBatch, left_lengths: np.ndarray, right_lengths: np.ndarray) -> Links:
    def ids(name: str) -> tuple[np.ndarray, np.ndarray]:
        values = part.column(name).to_pylist()
        return np.frombuffer(b"".join(values), "<u2").astype(np.int64), np.cumsum([0, *(len(v) // 2 for v in values)])

    (left, first_left), (right, first_right) = ids("left"), ids("right")
    aligned = align(left_lengths[left], right_lengths[right], part.column("size").to_numpy())
    return Links(left, right, first_left, first_right, aligned, left[aligned.left] << 16 | right[aligned.right])


def groups_of(links: Links) -> list[str]:
    """For each text the ids of both sides between common ends: `1,2|3;4|5,6`."""
    closes = np.flatnonzero(links.aligned.closes)
    left, right = links.aligned.left[closes] + 1, links.aligned.right[closes] + 1  # tokens up to the end of each group
    new_left, new_right = np.diff(left, prepend=0), np.diff(right, prepend=0)
    written = np.empty(len(links.left) + len(links.right), np.int64)  # tokens in the order in which they are written
    written[np.arange(len(links.left)) + np.repeat(right - new_right, new_left)] = links.left
    written[np.arange(len(links.right)) + np.repeat(left, new_right)] = links.right
    written[left - new_left + right - new_right] += 1 << 16
    written[left + right - new_right] += 2 << 16
    words = list(map(_WORDS.__getitem__, written.tolist()))
    cuts = (links.first_left + links.first_right).tolist()
    return ["".join(words[a:b])[1:] for a, b in zip(cuts, cuts[1:])]


_WORDS = [f"{mark}{id}" for mark in ",;|" for id in range(1 << 16)]


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, place, np.concatenate([n for _, n in parts]))
    return keys, counts


def align_tokens(
    docs: DataFrame, ranks: str, pieces: bytes, id: str = "doc_id", text: str = "text", shard_pairs: int = SHARD, block_pairs: int = BLOCK_PAIRS
) -> DataFrame:
    """Align the tokens of each text under two tokenizers, and rate the links by how common they are in all texts.

    `ranks` is the content of a byte-pair rank file (the left tokens), `pieces` that of a sentencepiece model (the
    right ones); neither has more than 65,536 ids. Returns one row per input row: `id`, `n_left`, `n_right` (tokens),
    `n_groups` (stretches between places where tokens of both sides end), `n_links` (pairs of tokens that overlap),
    `n_best` (links whose pair of ids is the most common one of its right id, ties included), `count_sum`
    (how often the pairs of its links are linked in all texts) and `groups` (ids in order: `1,2|3;4|5,6`).

    Null and empty texts have no tokens, as have texts that the tokens of either side do not spell out. Rows
    without id and repeated rows count like all others. Other columns are not read. Counts are broadcast in
    blocks of about `block_pairs` pairs; each further block costs one more pass over the token ids.
    """
    spark = docs.sparkSession
    encoded = cut_lineage(encode_pair(docs, ranks, pieces, id, text))
    lengths = spark.sparkContext.broadcast((rank_vocabulary(ranks)[1].lengths, piece_vocabulary(sentencepiece.SentencePieceProcessor(model_proto=pieces)).lengths))
    counted = cut_lineage(encoded.drop("id").mapInArrow(_count(lengths), "pair long, n long, task long"))
    distinct = cut_lineage(counted.select("pair").distinct())
    shards = -(-distinct.count() // shard_pairs) | 1  # odd, so that both ids of a pair matter
    table = _sum_counts(counted, distinct, shards)

    best = np.zeros(1 << 16, np.int64)
    for right, n in table.mapInArrow(_best, "id long, n long").groupBy("id").agg(F.max("n")).toLocalIterator():  # at most one row per right id
        best[right] = n
    at_once = max(1, block_pairs // shard_pairs)
    rows = encoded.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    key = docs.schema[id].dataType.simpleString()
    for start in range(0, shards, at_once):
        counts = Counts.load(table.where(F.col("shard").between(start, start + at_once - 1)).toArrow(), start, shards)
        last = start + at_once >= shards
        names = "n_left long, n_right long, n_groups long, n_links long, n_best long, count_sum long, groups string" if last else "size long, left binary, right binary, n_best long, count_sum long"
        rows = rows.mapInArrow(_look_up(lengths, spark.sparkContext.broadcast((counts, best)), last), f"id {key}, {names}")
        if not last:
            rows = cut_lineage(rows)  # else a task would hold the counts of several blocks
    return rows


def _count(lengths):
    """Count the pairs of each task; what a task holds is passed on when it grows too large."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        as_rows = lambda pairs, n: pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n), pa.array(np.full(len(n), task))], names=["pair", "n", "task"])
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in tb.slices(batch, "left"):
                held.append(np.unique(link(part, *lengths.value).pairs, return_counts=True))
                if sum(len(pairs) for pairs, _ in held) > 2 * HELD:
                    held = [merge_counts(held)]
                    if len(held[0][0]) > HELD:
                        yield as_rows(*held.pop())
        if held:
            yield as_rows(*merge_counts(held))

    return run


def _sum_counts(counted: DataFrame, distinct: DataFrame, shards: int) -> DataFrame:
    """For each shard its perfect hash function, and in the order of its numbers the pairs and their counts."""
    shard = (F.col("pair") % shards).alias("shard")

    def number(rows: pa.Table) -> pa.Table:
        pairs = rows.column("pair").to_numpy()
        sizes, bits = build(pairs)
        ordered = np.empty_like(pairs)
        ordered[PerfectHash([sizes], [bits]).number(pairs, np.zeros(len(pairs), int))] = pairs
        return pa.table({"shard": [int(pairs[0]) % shards], "sizes": [sizes], "bits": [np.packbits(bits).tobytes()], "pairs": [ordered.astype("<u4").tobytes()]})

    functions = cut_lineage(distinct.groupBy(shard).applyInArrow(number, "shard long, sizes array<long>, bits binary, pairs binary"))

    def fill(key: tuple, rows: pa.Table, function: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({"key": pa.array([], pa.int64()), "part": pa.array([], pa.int64()), "vector": pa.array([], pa.binary())})
        table = Counts.load(function.append_column("vector", pa.array([b""])), key[0].as_py(), shards)
        vector = np.zeros(len(table.pairs), np.int64)
        np.add.at(vector, table.places(rows.column("pair").to_numpy()), rows.column("n").to_numpy())
        return pa.table({"key": [key[0].as_py()], "part": [key[1].as_py()], "vector": [vector.tobytes()]})

    parts = -(-counted.count() // (shards * HELD)) or 1
    each = functions.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    dealt = counted.groupBy(shard, (F.col("task") % parts).alias("part")).cogroup(each.groupBy("shard", "part"))
    sums = tree_sum(dealt.applyInArrow(fill, "key long, part long, vector binary"), "i8")
    return cut_lineage(functions.join(sums, F.col("shard") == F.col("key")).drop("key"))


class Counts(NamedTuple):
    """The counts of all pairs whose number modulo `shards` lies in a range."""

    start: int
    shards: int
    function: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray

    @classmethod
    def load(cls, table: pa.Table, start: int, shards: int) -> Counts:
        rows = {row["shard"] - start: row for row in table.to_pylist()}
        empty = {"sizes": [], "bits": b"", "pairs": b"", "vector": b""}
        rows = [rows.get(k, empty) for k in range(max(rows, default=0) + 1)]
        bits = [np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=sum(r["sizes"])).astype(bool) for r in rows]
        joined = lambda name, dtype: np.frombuffer(b"".join(r[name] for r in rows), dtype)
        return cls(start, shards, PerfectHash([r["sizes"] for r in rows], bits), joined("pairs", "<u4"), joined("vector", "<i8"))

    def places(self, pairs: np.ndarray) -> np.ndarray:
        """Where each pair is counted, or -1 for pairs that are not counted here."""
        shard = pairs % self.shards - self.start
        mine = np.flatnonzero((shard >= 0) & (shard < len(self.function.sizes)))
        number = self.function.number(pairs[mine], shard[mine])
        mine, number = mine[number >= 0], number[number >= 0]
        same = self.pairs[number] == pairs[mine]
        out = np.full(len(pairs), -1)
        out[mine[same]] = number[same]
        return out


def _best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pairs, counts in zip(batch.column("pairs").to_pylist(), batch.column("vector").to_pylist()):
            most = np.zeros(1 << 16, np.int64)
            np.maximum.at(most, np.frombuffer(pairs, "<u4") & 0xFFFF, np.frombuffer(counts, "<i8"))
            found = np.flatnonzero(most)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(most[found])], names=["id", "n"])


def _look_up(lengths, shared, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            for part in tb.slices(batch, "left"):
                links = link(part, *lengths.value)
                place = counts.places(links.pairs)
                n = np.where(place >= 0, np.append(counts.counts, 0)[place], 0)
                each = lambda values: np.diff(np.append(0, np.cumsum(values))[links.aligned.first])
                n_best = each((n > 0) & (n == best[links.pairs & 0xFFFF])) + part.column("n_best").to_numpy()
                count_sum = each(n) + part.column("count_sum").to_numpy()
                if last:
                    own = {"n_left": np.diff(links.first_left), "n_right": np.diff(links.first_right), "n_groups": each(links.aligned.closes), "n_links": np.diff(links.aligned.first)}
                    more = {"groups": pa.array(groups_of(links), pa.string())}
                else:
                    own, more = {name: part.column(name) for name in ("size", "left", "right")}, {}
                yield pa.RecordBatch.from_pydict({"id": part.column("id")} | own | {"n_best": n_best, "count_sum": count_sum} | more)

    return run

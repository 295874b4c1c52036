"""Remove passages that an earlier document already holds.

Every window of `window` consecutive words of every text is hashed
(Rabin-Karp) and counted across the corpus; a window that also starts in a
document with a smaller id is repeated. Repeated windows of a document merge
into maximal intervals of words, which are cut out.

How the work is spread: tasks send hashes in packed blocks, one block for each
range of hashes, after keeping only the smallest document id per hash. So a
passage that a third of all documents share arrives once per task, not once
per document. What comes back is grouped by document and meets the texts there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlock.llm import textblocks as tb

BLOCK_BYTES = 12 << 20
WINDOWS_PER_BUCKET = 1 << 20
TEXT_BYTES_PER_GROUP = 4 << 20

BLOCKS = "bucket int, repeated boolean, docs binary, hashes binary"
FOUND = "part int, docs binary, hashes binary"
KEPT = "id long, kept_text string, n_words long, n_removed long, removed array<struct<first_word:long,n_words:long>>"


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """Cut each word covered by a window whose words also start in a document with a smaller id.

    Windows are judged on the input, not on what is left. Returns one row per
    input row: `id`, `kept_text` (kept words joined by one space), `n_words`,
    `n_removed`, and the `removed` intervals of words.

    A null text has no words. A row without id keeps all its words and removes
    nothing elsewhere. Rows that repeat an id count as one document. Texts of
    fewer than `window` words stay as they are. Other columns are not read.
    """
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = tb.power_of_two(size / 6 / WINDOWS_PER_BUCKET, 16)
    parts = tb.power_of_two(size / TEXT_BYTES_PER_GROUP, 16)

    blocks = texts.mapInArrow(_hash_windows(window, buckets), BLOCKS)
    found = blocks.groupBy("bucket").applyInArrow(_find_repeats(buckets, parts), FOUND)
    keyed = texts.withColumn("part", F.pmod(F.coalesce("id", F.lit(0)), F.lit(parts)).cast("int"))
    return keyed.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(_cut(window), KEPT)


def _hash_windows(window: int, buckets: int):
    shift = np.uint64(64 - (buckets - 1).bit_length())
    rest = (np.uint64(1) << shift) - np.uint64(1)

    def blocks(hashes: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        order, runs = tb.equal_runs(hashes)
        sorted_ids = ids[order]
        least = np.repeat(np.minimum.reduceat(sorted_ids, runs), np.diff(np.append(runs, len(ids))))
        later = np.zeros(len(ids), bool)
        later[order] = sorted_ids > least
        rows = []
        for repeated in (False, True):
            at = np.flatnonzero(later == repeated)
            for bucket, inside in tb.by_group(hashes[at] >> shift):
                own = at[inside]
                rows.append((bucket, repeated, tb.pack_ids(ids[own]), tb.pack_ints(hashes[own] & rest)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.bool_(), pa.binary(), pa.binary()))], names=["bucket", "repeated", "docs", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            batch = batch.filter(batch.column("id").is_valid())
            for part in tb.slices(batch, "text"):
                words = tb.words_of(part.column("text"))
                hashes, at = tb.windows_of(words, window)
                if len(hashes):
                    held.append((hashes, part.column("id").to_numpy()[tb.owners(words.first)[at]]))
                    size += len(words.data)
                if size >= BLOCK_BYTES:
                    yield from blocks(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if held:
            yield from blocks(*map(np.concatenate, zip(*held)))

    return run


def _find_repeats(buckets: int, parts: int):
    shift = np.uint64(64 - (buckets - 1).bit_length())

    def run(table: pa.Table) -> pa.Table:
        top = np.uint64(table.column("bucket")[0].as_py()) << shift
        first, known = [], []
        for repeated, docs, hashes in zip(*(table.column(c).to_pylist() for c in ("repeated", "docs", "hashes"))):
            (known if repeated else first).append((tb.unpack_ids(docs), tb.unpack_ints(hashes) | top))
        ids, hashes = map(np.concatenate, zip(*first))
        order, runs = tb.equal_runs(hashes)
        ids, hashes = ids[order], hashes[order]
        later = ids > np.repeat(np.minimum.reduceat(ids, runs), np.diff(np.append(runs, len(ids))))
        ids, hashes = (np.concatenate([x[later], *y]) for x, y in ((ids, [k[0] for k in known]), (hashes, [k[1] for k in known])))
        by_doc = np.argsort(ids, kind="stable")
        ids, hashes = ids[by_doc], hashes[by_doc]
        rows = [(part, tb.pack_ids(ids[at]), tb.pack_ints(hashes[at])) for part, at in tb.by_group(ids % parts)]
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], names=["part", "docs", "hashes"])

    return run


def _cut(window: int):
    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        packed = list(zip(found.column("docs").to_pylist(), found.column("hashes").to_pylist()))
        repeated = np.sort(np.concatenate([np.empty(0, np.uint64), *(_keys(tb.unpack_ids(d), tb.unpack_ints(h)) for d, h in packed)]))
        out = [cut_words(part, repeated, window) for batch in texts.to_batches() for part in tb.slices(batch, "text")]
        return pa.Table.from_batches(out)

    return run


def _keys(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One value for a window in a document."""
    return hashes ^ tb.mix(ids.view(np.uint64))


def cut_words(batch: pa.RecordBatch, repeated: np.ndarray, window: int) -> pa.RecordBatch:
    """Texts without the words covered by the windows in `repeated` (sorted keys)."""
    words = tb.words_of(batch.column("text"))
    n, owner = len(words.hashes), tb.owners(words.first)
    hashes, at = tb.windows_of(words, window)
    ids = batch.column("id").fill_null(0).to_numpy(zero_copy_only=False)
    cover = np.zeros(n + 1, np.int64)
    if len(repeated) and len(at):
        keys = _keys(ids[owner[at]], hashes)
        hit = repeated[np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)] == keys
        hit &= batch.column("id").is_valid().to_numpy(zero_copy_only=False)[owner[at]]
        cover[at[hit]] += 1
        cover[at[hit] + window] -= 1
    gone = np.cumsum(cover)[:n] > 0
    begins = gone & np.append(True, ~gone[:-1] | (owner[1:] != owner[:-1]))[:n]
    first = np.flatnonzero(begins)
    lengths = np.add.reduceat(gone, first, dtype=np.int64) if len(first) else first
    removed = np.add.reduceat(np.append(gone, False), words.first[:-1], dtype=np.int64) * (np.diff(words.first) > 0)
    spans = pa.StructArray.from_arrays([pa.array(first - words.first[owner[first]]), pa.array(lengths)], names=["first_word", "n_words"])
    arrays = [batch.column("id"), tb.join_words(words, ~gone), pa.array(np.diff(words.first)), pa.array(removed), pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.first), pa.int32()), spans)]
    return pa.RecordBatch.from_arrays(arrays, names=["id", "kept_text", "n_words", "n_removed", "removed"])

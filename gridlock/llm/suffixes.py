"""Find repeated passages by the word windows around shared minimisers.

A passage of `least` words is repeated if a document with a smaller id holds the
same words. Hashing every such window of the corpus would tell, but most
windows are unique. So each window is first represented by its minimiser: among
the runs of `GRAM` words in it, the one with the least hash. The choice depends on
the window's words alone, so two copies of a window have the same minimiser, and
neighbouring windows mostly share one. Only windows whose minimiser occurs in
several documents are hashed as a whole, and each is compared with the least id
that has its hash. No documents are paired, so the result is exact however many
of them share a run of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlock.llm import textblocks as tb

GRAM = 8
WINDOWS_PER_BUCKET = 1 << 20

POSTS = "id long, gram long, start long, n long"
WINDOWS = "id long, start long, window long"
SPANS = "id long, n_repeated long, repeated array<struct<start:long,stop:long>>"


def repeated_spans(docs: DataFrame, id: str = "doc_id", text: str = "text", least: int = 50) -> DataFrame:
    """Find the passages of `least` or more words that a document with a smaller id holds as well.

    Returns one row per id: `id`, `n_words`, `n_repeated` and `repeated`, the
    maximal intervals of words covered by such passages. Null and empty texts
    have none. Rows that repeat an id count as one document, by the longest; rows
    without id are left out of the search and summed up in one row without
    repeats. Other columns are not read.
    """
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    posts = texts.where("id is not null").mapInArrow(_minimisers(least), POSTS)
    shared = posts.groupBy("gram").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("gram")
    windows = texts.join(posts.join(shared, "gram").groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("posts")), "id").mapInArrow(_windows(least), WINDOWS)
    repeats = windows.repartition("window").sortWithinPartitions("window", "id").mapInArrow(_later, "id long, start long")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = tb.power_of_two(size / 6 / WINDOWS_PER_BUCKET, 16)
    spans = repeats.groupBy(F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket")).applyInArrow(_merge(least), SPANS)
    counted = texts.mapInArrow(_count, "id long, n_words long").groupBy("id").agg(F.max("n_words").alias("n_words"))
    none = F.array().cast("array<struct<start:long,stop:long>>")
    return counted.join(spans, "id", "left").select("id", "n_words", F.coalesce("n_repeated", F.lit(0).cast("long")).alias("n_repeated"), F.coalesce("repeated", none).alias("repeated"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tb.slices(batch, "text"):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(tb.words_of(part.column("text")).first))], names=["id", "n_words"])


def minimisers(grams: np.ndarray, span: int) -> np.ndarray:
    """For each `span` neighbouring values the position of the least one (the first of equals)."""
    if len(grams) < span:
        return np.empty(0, np.int64)
    return np.concatenate([np.argmin(np.lib.stride_tricks.sliding_window_view(grams[a : a + 65536 + span - 1], span), axis=1) + np.arange(a, min(a + 65536, len(grams) - span + 1)) for a in range(0, len(grams) - span + 1, 65536)])


def _minimisers(least: int):
    """Each minimiser of a text, with the first of the neighbouring windows that it represents and their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        for batch in batches:
            for part in tb.slices(batch, "text"):
                words = tb.words_of(part.column("text"))
                grams, at = tb.windows_of(words, GRAM)
                cuts, ids = np.searchsorted(at, words.first), part.column("id").to_numpy()
                found = [minimisers(grams[a:b], least - GRAM + 1) + a for a, b in zip(cuts, cuts[1:])]
                chosen = np.concatenate([none, *found])
                window = np.concatenate([none, *(np.arange(len(f)) + a for f, a in zip(found, cuts))])
                runs = np.flatnonzero(np.diff(chosen, prepend=-1))
                start = at[window[runs]]
                owner = tb.owners(words.first)[start]
                columns = ids[owner], grams[chosen[runs]].view(np.int64), start - words.first[owner], np.diff(np.append(runs, len(chosen)))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "gram", "start", "n"])

    return run


def _windows(least: int):
    """Hash the windows of `least` words that the posts of a text name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tb.slices(batch, "text"):
                words, posts = tb.words_of(part.column("text")), part.column("posts")
                hashes, at = tb.windows_of(words, least)
                owner = np.repeat(np.arange(part.num_rows), pc.list_value_length(posts).to_numpy())
                start, n = (posts.flatten().field(k).to_numpy() for k in range(2))
                end = words.first[owner + 1]  # another row of the same id may be longer
                begins, ends = np.minimum(words.first[owner] + start, end), np.minimum(words.first[owner] + start + n, end)
                size = len(words.hashes) + 1
                wanted = np.cumsum(np.bincount(begins, minlength=size) - np.bincount(ends, minlength=size)) > 0
                keep = wanted[at]
                hashes, at = hashes[keep], at[keep]
                text = tb.owners(words.first)[at]
                columns = part.column("id").to_numpy()[text], at - words.first[text], hashes.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "start", "window"])

    return run


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of windows in order of hash and id, those that a smaller id has as well."""
    last = least = None
    for batch in batches:
        if batch.num_rows:
            ids, windows = batch.column("id").to_numpy(), batch.column("window").to_numpy()
            begins = np.append(0, np.flatnonzero(windows[1:] != windows[:-1]) + 1)
            first = ids[begins]
            if windows[0] == last:  # the window began in an earlier batch
                first[0] = least
            later = ids > np.repeat(first, np.diff(np.append(begins, len(ids))))
            last, least = windows[-1], first[-1]
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(later)) for c in ("id", "start")], names=["id", "start"])


def _merge(least: int):
    """Join windows of `least` words that overlap or touch to intervals, for each document."""

    def run(table: pa.Table) -> pa.Table:
        ids, start = table.column("id").to_numpy(), table.column("start").to_numpy()
        order = np.lexsort((start, ids))
        ids, start = ids[order], start[order]
        other = np.diff(ids, prepend=ids[0] - 1) != 0
        first = np.flatnonzero(other | (np.diff(start, prepend=start[0]) > least))
        begins, ends = start[first], start[np.append(first[1:], len(start)) - 1] + least
        docs = np.flatnonzero(other[first])
        spans = pa.StructArray.from_arrays([pa.array(begins), pa.array(ends)], names=["start", "stop"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(docs, len(first)), pa.int32()), spans)
        return pa.table([pa.array(ids[first[docs]]), pa.array(np.add.reduceat(ends - begins, docs)), lists], names=["id", "n_repeated", "repeated"])

    return run

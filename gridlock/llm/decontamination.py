"""Find and remove passages of test sets in training documents.

Texts are compared as words: runs of letters, digits and non-ASCII
characters, with A-Z read as a-z. The windows of all test items form a table
of hashes small enough to broadcast; documents are scanned against it where
they lie, without a shuffle. Each hit is confirmed word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlock.llm import textblocks as tb
from gridlock.session import cut_lineage

WINDOW = 10
#: Text of test items that is broadcast at once; its table takes about five times as much memory in each Python process.
BLOCK_BYTES = 32 << 20

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[ord("A") : ord("Z") + 1] += 32
_LETTERS[[c for c in range(128) if not chr(c).isalnum()]] = ord(" ")


class Windows(NamedTuple):
    """The distinct windows of one length, in order of their hashes."""

    size: int
    hashes: np.ndarray
    words: np.ndarray  # where each window starts among the words of all items
    sets: np.ndarray  # which set of items holds it


class Items(NamedTuple):
    text: tb.Words
    windows: list[Windows]
    sets: list[np.ndarray]  # sets of items, as positions in `names`
    names: np.ndarray


def plain(column: pa.Array) -> pa.Array:
    """The texts with A-Z as a-z and a blank for every byte outside words; all bytes keep their places."""
    data, offsets = tb.text_bytes(column)
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets), pa.py_buffer(_LETTERS[data]))


def words_at(words: tb.Words, at: int, size: int) -> list[bytes]:
    end = words.starts[at + size] if at + size < len(words.starts) else len(words.data)
    return words.data[words.starts[at] : end].tobytes().split()


def index_items(names: pa.Array, texts: pa.Array, window: int = WINDOW) -> Items:
    """Windows of `window` words of all items; a shorter item is one window by itself."""
    words = tb.words_of(plain(texts))
    lengths, owner = np.diff(words.first), tb.owners(words.first)
    number, names = pd.factorize(names.to_pandas(), sort=True)
    tables, sets, known = [], [], {}
    for size in np.unique(np.minimum(lengths[lengths > 0], window)).tolist():
        hashes, at = tb.windows_of(words, size)
        fits = (lengths[owner[at]] == size) | (size == window)
        held = pd.DataFrame({"hash": hashes[fits], "at": at[fits], "item": number[owner[at[fits]]]}).drop_duplicates(["hash", "item"]).sort_values(["hash", "item"])
        value, item = held["hash"].to_numpy(), held["item"].to_numpy()
        starts = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
        own = []
        for a, b in zip(starts, [*starts[1:], len(value)]):
            key = item[a:b].tobytes()
            if key not in known:
                known[key] = len(sets)
                sets.append(item[a:b][item[a:b] >= 0])
            own.append(known[key])
        tables.append(Windows(size, value[starts], held["at"].to_numpy()[starts], np.array(own)))
    return Items(words, tables, sets, np.asarray(names, object))


def find(words: tb.Words, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in a window of an item, and the sets of items found: rows of a text and a set."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    owner, found = tb.owners(words.first), [np.empty((0, 2), np.int64)]
    for table in items.windows:
        hashes, at = tb.windows_of(words, table.size)
        place = np.searchsorted(table.hashes, hashes)
        place[place == len(table.hashes)] = 0
        likely = np.flatnonzero(table.hashes[place] == hashes)
        at, place = at[likely], place[likely]
        same = [words_at(words, i, table.size) == words_at(items.text, k, table.size) for i, k in zip(at.tolist(), table.words[place].tolist())]
        at, place = at[same], place[same]
        np.add.at(change, at, 1)
        np.add.at(change, at + table.size, -1)
        found.append(np.column_stack([owner[at], table.sets[place]]))
    return np.cumsum(change[:-1]) > 0, np.unique(np.concatenate(found), axis=0)


def without(column: pa.Array, words: tb.Words, gone: np.ndarray) -> pa.Array:
    """The texts less some of their words, each with the blanks and signs up to the next word."""
    data, offsets = tb.text_bytes(column)
    at = np.flatnonzero(gone)
    ends = np.minimum(np.append(words.starts, len(data))[at + 1], offsets[tb.owners(words.first)[at] + 1])
    change = np.zeros(len(data) + 1, np.int8)
    change[words.starts[at]] += 1
    change[ends] -= 1
    stays = np.cumsum(change[:-1], dtype=np.int8) == 0
    cuts = np.append(0, np.cumsum(stays, dtype=np.int64))[offsets]
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(cuts), pa.py_buffer(data[stays])).cast(pa.string())


def remove_test_items(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the words of each document that lie in `window` words in a row of a test item, and cut them.

    An item of fewer words counts as a whole. Returns one row per input row:
    `id`, `n_words`, `n_hit` (words found), `items` (ids of the items found, as sorted strings)
    and `kept_text`, the text without the words found. Take rows with `n_hit = 0`
    to drop whole documents instead.

    The items are broadcast in blocks of about `block_bytes` of text; each block costs one more pass over the
    documents. Null, empty and wordless texts have no words and stay as they
    are (null becomes empty); rows without id and repeated rows are scanned like all others. Items without
    id are found but not named, and items that share an id count as one. Other columns are not read.
    """
    tests = items.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).cast("string").alias("text")).where("text is not null").distinct()
    total = tests.agg(F.sum(F.octet_length("text")).cast("long")).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    key = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.lit(b"").alias("hits"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = tests.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).toArrow()
        table = docs.sparkSession.sparkContext.broadcast(index_items(part["name"].combine_chunks(), part["text"].combine_chunks(), window))
        last = block == blocks - 1
        rows = rows.mapInArrow(_scan(table, last), f"id {key}, n_words long, n_hit long, items array<string>, kept_text string" if last else f"id {key}, text string, hits binary, items array<string>")
        if not last:
            rows = cut_lineage(rows)  # else a task would hold the tables of several blocks
    return rows


def _scan(table, last: bool):
    """Add the finds of one block of items to those of earlier blocks, held as a bit per word; the last one cuts the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = table.value
        for batch in batches:
            for part in tb.slices(batch, "text"):
                words = tb.words_of(plain(part.column("text")))
                hit, found = find(words, items)
                sizes, names = np.diff(words.first), part.column("items").to_pylist()
                for row, bits in enumerate(part.column("hits").to_pylist()):
                    if bits:
                        hit[words.first[row] : words.first[row + 1]] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=sizes[row]).astype(bool)
                for same in np.split(found, np.flatnonzero(np.diff(found[:, 0])) + 1) if len(found) else []:
                    row, own = int(same[0, 0]), np.unique(np.concatenate([items.sets[k] for k in same[:, 1]]))
                    names[row] = sorted({*names[row], *items.names[own]})
                listed = pa.array(names, pa.list_(pa.string()))
                n_hit = np.diff(np.append(0, np.cumsum(hit))[words.first])
                if last:
                    columns = {"n_words": sizes, "n_hit": n_hit, "items": listed, "kept_text": without(part.column("text"), words, hit)}
                else:
                    bits = [np.packbits(hit[a : a + n]).tobytes() if some else b"" for a, n, some in zip(words.first, sizes, n_hit)]
                    columns = {"text": part.column("text"), "hits": pa.array(bits, pa.binary()), "items": listed}
                yield pa.RecordBatch.from_pydict({"id": part.column("id")} | columns)

    return run

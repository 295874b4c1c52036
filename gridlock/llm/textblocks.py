"""Vectorised word and window hashing over Arrow string columns.

Words are maximal runs of bytes other than the ASCII blanks 0x20 and
0x09-0x0D. A word's hash is a polynomial of its bytes modulo 2**64; a window's
hash is a polynomial of its words' hashes (Rabin-Karp). Both are computed for
a whole block of texts at once from running sums, without a loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 3
_WORD_BASE = 0xD1342543DE82EF95


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    out = values + np.uint64(0x9E3779B97F4A7C15)
    out = (out ^ (out >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    out = (out ^ (out >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(BLANKS)] = 0
    return codes


CODES = {lower: _byte_codes(lower) for lower in (False, True)}
IS_BLANK = np.isin(np.arange(256), list(BLANKS))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


class Words(NamedTuple):
    hashes: np.ndarray  # one per word, all texts in a row
    first: np.ndarray  # for each text the index of its first word, then the number of words
    starts: np.ndarray  # byte at which each word starts
    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # byte at which each text starts, then the number of bytes


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: none) and the offsets at which they start."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def words_of(column: pa.Array, lower: bool = False) -> Words:
    """Hash every word of a string column; `lower` treats A-Z as a-z."""
    data, offsets = text_bytes(column)
    filled = ~IS_BLANK[data]
    begins = filled.copy()
    begins[1:] &= ~filled[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = filled[edges]
    starts = np.flatnonzero(begins)
    if len(starts):
        sums = np.add.reduceat(CODES[lower][data] * powers(_BASE, len(data)), starts)
        hashes = mix(sums * powers(pow(_BASE, -1, 1 << 64), len(data))[starts])
    else:
        hashes = np.empty(0, np.uint64)
    return Words(hashes, np.searchsorted(starts, offsets), starts, data, offsets)


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words within one text, and the index of its first word."""
    n = len(words.hashes)
    if n < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * powers(_WORD_BASE, n), out=sums[1:])
    hashes = (sums[size:] - sums[: n + 1 - size]) * powers(pow(_WORD_BASE, -1, 1 << 64), n + 1 - size)
    inside = np.ones(n + 1 - size, bool)
    for back in np.unique(words.first[1:-1]):  # windows that would run over the end of a text
        inside[max(0, back - size + 1) : back] = False
    at = np.flatnonzero(inside)
    return mix(hashes[at]), at


def owners(first: np.ndarray) -> np.ndarray:
    """For each word the index of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `max_bytes` of text each, so that memory stays bounded."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal 64-bit values side by side, and where each run of equals starts.

    The position is packed into the low bits, which sorts several times faster
    than an argsort; should two different values agree in the high bits, a
    plain argsort takes over.
    """
    n = len(values)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    low = np.uint64((1 << max(1, (n - 1).bit_length())) - 1)
    keys = (values & ~low) | np.arange(n, dtype=np.uint64)
    keys.sort()
    order = (keys & low).astype(np.int64)
    sorted_values = values[order]
    new = sorted_values[1:] != sorted_values[:-1]
    if np.any(new & ((keys[1:] & ~low) == (keys[:-1] & ~low))):
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        new = sorted_values[1:] != sorted_values[:-1]
    return order, np.concatenate([[0], np.flatnonzero(new) + 1])


def pack_ints(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes each as the largest needs, that width first."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return bytes([width]) + np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def unpack_ints(packed: bytes) -> np.ndarray:
    """The values that `pack_ints` stored, as uint64."""
    width = packed[0]
    raw = np.frombuffer(packed, np.uint8, offset=1).reshape(-1, width)
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, :width] = raw
    return out.view("<u8").ravel()


def pack_ids(ids: np.ndarray) -> bytes:
    """Signed 64-bit ids in a given order; neighbours that are close take a byte each."""
    steps = np.diff(ids)
    return int(ids[0]).to_bytes(8, "little", signed=True) + pack_ints(((steps << 1) ^ (steps >> 63)).view(np.uint64))


def unpack_ids(packed: bytes) -> np.ndarray:
    """The ids that `pack_ids` stored."""
    steps = unpack_ints(packed[8:]).view(np.int64)
    out = np.empty(len(steps) + 1, np.int64)
    out[0] = int.from_bytes(packed[:8], "little", signed=True)
    np.cumsum((steps >> 1) ^ -(steps & 1), out=out[1:])
    out[1:] += out[0]
    return out


def by_group(groups: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Positions of each value of `groups` (small whole numbers), in order."""
    if not len(groups):
        return []
    keys = (groups.astype(np.uint64) << np.uint64(32)) | np.arange(len(groups), dtype=np.uint64)
    keys.sort()
    order = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sorted_groups = keys >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(sorted_groups)) + 1
    return [(int(sorted_groups[a]), order[a:b]) for a, b in zip([0, *cuts], [*cuts, len(groups)])]


def power_of_two(wanted: float, least: int = 1) -> int:
    """The smallest power of two that is at least `wanted` and `least`."""
    out = least
    while out < wanted:
        out *= 2
    return out


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    data, starts = words.data, words.starts
    filled = ~IS_BLANK[data]
    if not len(starts):
        return pa.array([""] * (len(words.offsets) - 1), pa.string())
    stays = filled & np.repeat(np.append(False, keep), np.diff(np.concatenate([[0], starts, [len(data)]])))
    kept, owner = np.flatnonzero(keep), owners(words.first)
    joined = kept[:-1][owner[kept[1:]] == owner[kept[:-1]]]  # kept words that another of the same text follows
    blank = np.add.reduceat(filled, starts, dtype=np.int64)[joined] + starts[joined]
    stays[blank] = True
    out = data.copy()
    out[blank] = ord(" ")
    ends = np.concatenate([[0], np.cumsum(stays, dtype=np.int64)])[words.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(out[stays]))

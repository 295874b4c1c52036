"""Minimal perfect hashing: number n distinct keys from 0 to n - 1 with a few bits per key.

A level has a bit for each of its places. A key stays at a place that no other
key hashes to; the rest go on to the next, smaller level. A key's number is the count of set bits before its own.
"""

from __future__ import annotations

import numpy as np

from gridlock.llm import textblocks as tb

#: Places per key on each level.
ROOM = 2


def _place(keys: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    salted = tb.mix(keys.view(np.uint64) ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    return (salted % np.asarray(size, np.uint64)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The size of each level and the bits of all levels in a row, for distinct 64-bit keys."""
    sizes, bits = [], [np.empty(0, bool)]
    while len(keys):
        size = ROOM * len(keys)
        place = _place(keys, len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        keys = keys[~alone[place]]
    return sizes, np.concatenate(bits)


class PerfectHash:
    """Several functions side by side, each for the keys of one shard; numbers run on from shard to shard."""

    def __init__(self, sizes: list[list[int]], bits: list[np.ndarray]):
        self.levels = max(map(len, sizes), default=0)
        self.sizes = np.array([[*s, *[0] * (self.levels - len(s))] for s in sizes], np.int64).reshape(len(sizes), self.levels)
        self.starts = np.cumsum(np.append(0, self.sizes.ravel()))[:-1].reshape(self.sizes.shape)
        self.bits = np.concatenate([np.empty(0, bool), *bits])
        self.numbers = np.cumsum(self.bits, dtype=np.int32) - 1

    def number(self, keys: np.ndarray, shard: np.ndarray) -> np.ndarray:
        """The number of each key; keys that were not there at building may get any number, or -1."""
        out = np.full(len(keys), -1)
        left = np.arange(len(keys)) if self.levels else np.empty(0, np.int64)
        for level in range(self.levels):
            left = left[self.sizes[shard[left], level] > 0]
            place = self.starts[shard[left], level] + _place(keys[left], level, self.sizes[shard[left], level])
            hit = self.bits[place]
            out[left[hit]] = self.numbers[place[hit]]
            left = left[~hit]
        return out

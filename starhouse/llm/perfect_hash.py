"""Minimal perfect hashing: n distinct keys go to the places 0 to n-1, with about three bits a key.

Each level is a row of bits.  Keys that are alone at their place set its bit; the
others try again on the next level, which is smaller.  A key's place is the number
of set bits before its own.  Other keys get some place too or none, so callers
store the keys by place and compare.
"""

from __future__ import annotations

import numpy as np

BITS_PER_KEY = 2
ODD = np.uint64(0x9E3779B97F4A7C15)


def as_rows(keys: np.ndarray) -> np.ndarray:
    return keys[:, None] if keys.ndim == 1 else keys


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit value for each row of ``keys``, different on every level."""
    found = np.full(len(keys), level + 1, np.uint64) * ODD
    for word in keys.T:
        found = (found ^ word) * ODD
        found ^= found >> np.uint64(32)
    found *= ODD
    return found ^ (found >> np.uint64(29))


class PerfectHash:
    """``sizes``: 64-bit words of each level; ``bits``: the words of all levels."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """For distinct keys, one or more unsigned 64-bit numbers a row."""
        keys, sizes, bits = as_rows(keys), [], []
        while len(keys):
            words = len(keys) * BITS_PER_KEY // 64 + 1
            place = mixed(keys, len(sizes)) % np.uint64(64 * words)
            alone = np.bincount(place.astype(np.int64), minlength=64 * words) == 1
            bits.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(words)
            keys = keys[~alone[place.astype(np.int64)]]
        return cls(np.array(sizes, np.int64), np.concatenate(bits or [np.zeros(0, np.uint64)]))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1 for some keys that were not there at the start."""
        keys = as_rows(keys)
        found, left, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, words in enumerate(self.sizes.tolist()):
            at = mixed(keys[left], level) % np.uint64(64 * words)
            word, bit = first + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (self.bits[word] >> bit & np.uint64(1)).astype(bool)
            lower = self.bits[word[hit]] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[left[hit]] = self.before[word[hit]] + np.bitwise_count(lower)
            left, first = left[~hit], first + words
        return found

    def to_bytes(self) -> bytes:
        return np.concatenate(([len(self.sizes)], self.sizes)).astype("<i8").tobytes() + self.bits.astype("<u8").tobytes()

    @classmethod
    def from_bytes(cls, stored: bytes) -> PerfectHash:
        levels = int(np.frombuffer(stored, "<i8", 1)[0])
        return cls(np.frombuffer(stored, "<i8", levels, 8), np.frombuffer(stored, "<u8", offset=8 * (levels + 1)))

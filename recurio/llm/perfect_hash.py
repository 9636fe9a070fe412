"""Minimal perfect hashing: n distinct 64-bit keys get the numbers 0 to n - 1, in about three bits a key.

Keys are dealt into buckets, each with a function of its own, so that many tasks can build them.
Within a bucket, each level has as many slots as keys are left.  Keys alone in their slot are
settled there; the others go on to the next level.  A key's number is the count of settled slots
before its own, in the order of buckets and levels.
"""

from __future__ import annotations

import numpy as np

WORD = 64


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hashes of unsigned 64-bit keys that differ with the seed."""
    keys = (keys ^ np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(31)
    keys *= np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(29)


def build(keys: np.ndarray) -> list[bytes]:
    """The levels of one bucket's function for distinct ``keys``: their bits, in whole words."""
    levels = []
    while len(keys):
        slots = -(-len(keys) // WORD) * WORD
        at = (mixed(keys, len(levels)) % np.uint64(slots)).astype(np.int64)
        alone = np.bincount(at, minlength=slots) == 1
        levels.append(np.packbits(alone, bitorder="little").tobytes())
        keys = keys[~alone[at]]
    return levels


class PerfectHash:
    """Numbers for the keys that the levels of ``buckets`` were built from; other keys get any number, or -1."""

    def __init__(self, buckets: list[list[bytes]]):
        self.slots = np.zeros((len(buckets), max(map(len, buckets), default=0)), np.int64)
        for bucket, levels in enumerate(buckets):
            self.slots[bucket, :len(levels)] = [8 * len(level) for level in levels]
        self.first = np.concatenate([[0], np.cumsum(self.slots)])
        self.words = np.frombuffer(b"".join(level for levels in buckets for level in levels), np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        #: The number of each bucket's first key, and the number of all keys.
        self.starts = self.before[self.first[::max(1, self.slots.shape[1])] // WORD]

    def __call__(self, keys: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level in range(self.slots.shape[1]):
            slots = self.slots[bucket[left], level]
            left, slots = left[slots > 0], slots[slots > 0]
            at = (mixed(keys[left], level) % slots.astype(np.uint64)).astype(np.int64)
            at += self.first[bucket[left] * self.slots.shape[1] + level]
            word, bit = at // WORD, (at % WORD).astype(np.uint64)
            rest = self.words[word] >> bit
            settled = rest & np.uint64(1) == 1
            # Settled slots up to the end of the word, less those from this one on.
            found[left[settled]] = (self.before[word + 1] - np.bitwise_count(rest))[settled]
            left = left[~settled]
        return found

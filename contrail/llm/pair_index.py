"""A minimal perfect hash: n distinct keys to the places 0 to n - 1, in a few bits a key."""

from __future__ import annotations

import numpy as np


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well spread 64-bit values, different ones on every level."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(level + 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PairIndex:
    """Each level marks the bits that exactly one of the remaining keys falls on.

    A key's place is the number of marked bits before its own. ``keys`` holds the key of
    every place, so that a key which isn't in the index is told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.keys = np.empty(len(keys), np.int64)
        placed, left = 0, keys
        while len(left):
            words = len(left) // 32 + 1
            bit = _mixed(left, len(self.levels)) % np.uint64(64 * words)
            alone = np.bincount(bit.astype(np.int64), minlength=64 * words) == 1
            marked = np.packbits(alone, bitorder="little").view(np.uint64)
            self.levels.append((marked, placed + np.cumsum(np.bitwise_count(marked), dtype=np.int64) - np.bitwise_count(marked)))
            placed += int(alone.sum())
            left = left[~alone[bit.astype(np.int64)]]
        for key in (keys[i:i + 1_000_000] for i in range(0, len(keys), 1_000_000)):
            self.keys[self._places(key)] = key

    def __len__(self) -> int:
        return len(self.keys)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (marked, before) in enumerate(self.levels):
            bit = _mixed(keys[left], level) % np.uint64(64 * len(marked))
            word, own = (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63))
            hit = (marked[word] & own) != 0
            out[left[hit]] = before[word[hit]] + np.bitwise_count(marked[word[hit]] & (own[hit] - np.uint64(1)))
            left = left[~hit]
        return out

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for keys that aren't in the index."""
        place = self._places(keys)
        known = place >= 0
        known[known] = self.keys[place[known]] == keys[known]
        return np.where(known, place, -1)

"""A cuckoo filter: a compact set of hashed keys that, unlike a Bloom filter, can forget them again."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MOST_MOVES = 500
MIX = np.uint64(0xC6A4A7935BD1E995)


class CuckooFilter:
    """Fingerprints of 64-bit keys in buckets of four.

    A key may lie in either of two buckets, each of which follows from the other and
    the fingerprint.  A full pair of buckets moves an older fingerprint to its other
    bucket.  One that finds no place after many moves goes to ``spill``, so no key is
    ever lost.  ``holds`` is true for all keys added, and for about one in 8,000
    others.  Only keys that were added may be removed.
    """

    def __init__(self, buckets: int = 1 << 16, slots: bytes | None = None, spill: list[int] | None = None):
        self.mask = (len(slots) // (2 * SLOTS) if slots else buckets) - 1
        self.slots = np.frombuffer(slots, np.uint16).copy() if slots else np.zeros(buckets * SLOTS, np.uint16)
        self.slots = self.slots.reshape(-1, SLOTS)
        self.spill = list(spill or [])

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint (never 0) and the two buckets of each key."""
        keys = np.asarray(keys).astype(np.uint64)
        prints = (keys >> np.uint64(32)).astype(np.uint16) | np.uint16(1)
        first = (keys & np.uint64(self.mask)).astype(np.int64)
        return prints, first, first ^ self._jump(prints)

    def _jump(self, prints: np.ndarray) -> np.ndarray:
        return ((np.asarray(prints, np.uint64) * MIX >> np.uint64(20)) & np.uint64(self.mask)).astype(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        found = ((self.slots[first] == prints[:, None]) | (self.slots[second] == prints[:, None])).any(axis=1)
        return found | np.isin(self._spilled(prints, first, second), self.spill)

    @staticmethod
    def _spilled(prints: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.minimum(first, second) << 16 | prints

    def add(self, keys: np.ndarray) -> None:
        for value, a, b in zip(*(p.tolist() for p in self._places(keys))):
            bucket = a if 0 in self.slots[a] else b
            for move in range(MOST_MOVES):
                free = np.flatnonzero(self.slots[bucket] == 0)
                at = free[0] if len(free) else move % SLOTS
                value, self.slots[bucket, at] = int(self.slots[bucket, at]), value
                if not value:
                    break
                bucket ^= int(self._jump(value))
            else:
                self.spill.append(min(bucket, bucket ^ int(self._jump(value))) << 16 | value)

    def remove(self, keys: np.ndarray) -> None:
        for value, a, b in zip(*(p.tolist() for p in self._places(keys))):
            spilled = min(a, b) << 16 | value
            for bucket in (a, b):
                at = np.flatnonzero(self.slots[bucket] == value)
                if len(at):
                    self.slots[bucket, at[0]] = 0
                    break
            else:
                if spilled in self.spill:
                    self.spill.remove(spilled)

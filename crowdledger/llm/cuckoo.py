"""A cuckoo filter over 64-bit hashes, filled and emptied by whole arrays.

Each hash has a 16-bit fingerprint and two buckets of four slots that may hold it. The
second bucket follows from the first and the fingerprint, so a stored fingerprint can
move without its hash. A hash that was added is always found; another one is found by
chance about once in 8,000 times. Hashes that were added can be taken out again.
"""

from __future__ import annotations

import numpy as np

from crowdledger.llm.text_arrays import mix

SLOTS = 4
# Share of the slots that can be filled without long searches for a place.
LOAD = 0.85
# Moves before a fingerprint without a place goes to the overflow list.
MOVES = 200


class CuckooFilter:
    """``slots`` has one row per bucket, a power of two of them, with 0 for a free slot.
    ``overflow`` lists what found no slot, as bucket and fingerprint in one number."""

    def __init__(self, slots: np.ndarray, overflow: np.ndarray):
        self.slots, self.overflow = slots, overflow
        self._mask = np.uint64(len(slots) - 1)

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for ``keys`` hashes."""
        buckets = 1 << int(keys / (SLOTS * LOAD)).bit_length()
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16), np.empty(0, dtype=np.uint64))

    @classmethod
    def from_bytes(cls, slots: bytes, overflow: bytes) -> CuckooFilter:
        return cls(np.frombuffer(slots, dtype=np.uint16).reshape(-1, SLOTS).copy(), np.frombuffer(overflow, dtype=np.uint64))

    @property
    def capacity(self) -> int:
        return int(self.slots.size * LOAD)

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints, never 0, and first buckets."""
        scrambled = mix(hashes)
        return np.maximum(scrambled >> np.uint64(48), np.uint64(1)).astype(np.uint16), (scrambled & self._mask).astype(np.int64)

    def _other(self, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(prints.astype(np.uint64)) & self._mask).astype(np.int64)

    def _numbers(self, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """The same number for a fingerprint in either of its buckets."""
        return (np.minimum(buckets, self._other(prints, buckets)).astype(np.uint64) << np.uint64(16)) | prints.astype(np.uint64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, first = self._place(hashes)
        found = (self.slots[first] == prints[:, None]).any(axis=1) | (self.slots[self._other(prints, first)] == prints[:, None]).any(axis=1)
        return found | np.isin(self._numbers(prints, first), self.overflow)

    def add(self, hashes: np.ndarray) -> None:
        """Stores distinct hashes that are not stored yet."""
        prints, buckets = self._place(hashes)
        rng = np.random.default_rng(len(hashes))
        for move in range(MOVES):
            if not len(prints):
                return
            order = np.argsort(buckets, kind="stable")
            prints, buckets = prints[order], buckets[order]
            rank = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
            free = self.slots[buckets] == 0
            fits = rank < free.sum(axis=1)
            slot = np.argsort(~free, axis=1, kind="stable")[np.arange(len(rank)), np.minimum(rank, SLOTS - 1)]
            self.slots[buckets[fits], slot[fits]] = prints[fits]
            prints, buckets = prints[~fits], buckets[~fits]
            if move:
                # One newcomer to each full bucket takes a slot, and what lay there moves on.
                pushes = np.unique(buckets, return_index=True)[1]
                at = rng.integers(0, SLOTS, len(pushes))
                moved = self.slots[buckets[pushes], at]
                self.slots[buckets[pushes], at] = prints[pushes]
                prints[pushes] = moved
            buckets = self._other(prints, buckets)
        self.overflow = np.concatenate([self.overflow, self._numbers(prints, buckets)])

    def remove(self, hashes: np.ndarray) -> None:
        """Takes out distinct hashes that are stored."""
        prints, buckets = self._place(hashes)
        while len(prints):
            here = self.slots[buckets] == prints[:, None]
            buckets = np.where(here.any(axis=1), buckets, self._other(prints, buckets))
            here = self.slots[buckets] == prints[:, None]
            found = np.flatnonzero(here.any(axis=1))
            if not len(found):
                break
            # Hashes with the same fingerprint and buckets take out one copy each.
            spots, first = np.unique(buckets[found] * SLOTS + here[found].argmax(axis=1), return_index=True)
            self.slots.reshape(-1)[spots] = 0
            left = np.ones(len(prints), dtype=bool)
            left[found[first]] = False
            prints, buckets = prints[left], buckets[left]
        for number in self._numbers(prints, buckets):
            self.overflow = np.delete(self.overflow, np.flatnonzero(self.overflow == number)[:1])

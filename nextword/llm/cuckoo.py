"""A cuckoo filter: a compact set of 64-bit keys that answers "maybe" or "surely not" and can forget keys."""

from __future__ import annotations

import numpy as np

SLOTS = 4
# Moves of displaced fingerprints before a filter counts as full.
MOVES = 500


class CuckooFilter:
    """Each key leaves a 16-bit fingerprint in one of two buckets; either bucket and the fingerprint give the other."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells  # (buckets, SLOTS) of uint16; 0 is an empty slot; buckets are a power of two

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of these distinct keys, doubled until all fit."""
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, len(keys)) / (SLOTS * 0.8)))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if made.insert(keys):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.cells.tobytes()

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and first bucket of each key."""
        keys = keys.astype(np.uint64)
        return (keys >> np.uint64(48)).astype(np.uint16) | np.uint16(1), (keys & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def other(self, bucket: np.ndarray, print_: np.ndarray) -> np.ndarray:
        return bucket ^ (print_.astype(np.int64) * 0x5BD1E995 & (len(self.cells) - 1))

    def insert(self, keys: np.ndarray) -> bool:
        """Adds keys that it does not hold; False if there is no room for all (then rebuild it larger)."""
        prints, bucket = self.places(keys)
        random = np.random.default_rng(len(keys))
        for move in range(MOVES):
            for _ in range(2):
                for slot in range(SLOTS):
                    free = np.flatnonzero(self.cells[bucket, slot] == 0)
                    _, first = np.unique(bucket[free], return_index=True)
                    placed = free[first]
                    self.cells[bucket[placed], slot] = prints[placed]
                    left = np.ones(len(bucket), bool)
                    left[placed] = False
                    prints, bucket = prints[left], bucket[left]
                if not len(bucket):
                    return True
                bucket = self.other(bucket, prints)
            _, movers = np.unique(bucket, return_index=True)  # one displaces a fingerprint of its bucket
            slot = random.integers(0, SLOTS, len(movers))
            at = bucket[movers]
            displaced = self.cells[at, slot].copy()
            self.cells[at, slot] = prints[movers]
            prints[movers] = displaced
            bucket[movers] = self.other(at, displaced)
        return False

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """True for every key it holds, and for few others."""
        prints, bucket = self.places(keys)
        here = (self.cells[bucket] == prints[:, None]).any(1)
        return here | (self.cells[self.other(bucket, prints)] == prints[:, None]).any(1)

    def remove(self, keys: np.ndarray) -> None:
        """Forgets distinct keys that it holds."""
        prints, bucket = self.places(keys)
        for _ in range(2):
            for slot in range(SLOTS):
                hit = np.flatnonzero(self.cells[bucket, slot] == prints)
                _, first = np.unique(bucket[hit], return_index=True)
                gone = hit[first]
                self.cells[bucket[gone], slot] = 0
                left = np.ones(len(bucket), bool)
                left[gone] = False
                prints, bucket = prints[left], bucket[left]
            # A key that shared its slot with an equal fingerprint finds another copy of it on the next pass.
            bucket = self.other(bucket, prints)

"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui et al., 2009)."""

from dataclasses import dataclass
from itertools import count

import numpy as np

from tillsift.llm.arrays import mix64


@dataclass(frozen=True)
class PerfectHash:
    """A collision-free mapping from n distinct 64-bit keys to slots 0 to n - 1.

    Unknown keys map to arbitrary slots. Keys are hashed into buckets, and each bucket has a
    `pilot`: the seed that maps its keys to free slots or, for a singleton bucket, the bitwise
    complement of its slot.
    """

    pilots: np.ndarray
    n_slots: int

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the table: largest buckets first, while most slots are free, and singletons last."""
        if not 0 < len(keys) == len(np.unique(keys)):
            raise ValueError("a perfect hash needs one or more distinct keys")
        table = cls(np.zeros(len(keys) // 2 + 1, np.int32), len(keys))
        buckets = table._buckets(keys)
        bucket_sizes = np.bincount(buckets)[buckets]
        is_occupied = np.zeros(len(keys), bool)
        for size in range(bucket_sizes.max(), 1, -1):
            key_idx = np.flatnonzero(bucket_sizes == size)
            pending = keys[key_idx[np.argsort(buckets[key_idx])]].reshape(-1, size)
            table._place(pending, is_occupied)
        table.pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~is_occupied)
        return table

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key."""
        pilots = self.pilots[self._buckets(keys)]
        return np.where(
            pilots < 0, ~pilots, self._displaced(keys, pilots.astype(np.uint64))
        )

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(len(self.pilots))).astype(np.int64)

    def _displaced(
        self, keys: np.ndarray, pilots: np.ndarray | np.uint64
    ) -> np.ndarray:
        return (mix64(keys + pilots) % np.uint64(self.n_slots)).astype(np.int64)

    def _place(self, pending: np.ndarray, is_occupied: np.ndarray) -> None:
        """Try pilots on all buckets (one per row) at once. The first key wins a slot collision."""
        for pilot in count():
            if not len(pending):
                return
            slots = self._displaced(pending, np.uint64(pilot))
            is_first = np.zeros(slots.shape, bool)
            is_first.flat[np.unique(slots, return_index=True)[1]] = True
            can_place = (is_first & ~is_occupied[slots]).all(axis=1)
            is_occupied[slots[can_place]] = True
            self.pilots[self._buckets(pending[can_place, 0])] = pilot
            pending = pending[~can_place]

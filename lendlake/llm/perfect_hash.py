"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlake.llm.arrays import (
    GOLDEN_RATIO_64,
    flat_bytes,
    hash_spans,
    mix64,
    positions_by_label,
)

SEEDS_PER_TRY = 16


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions.

    Keys are hashed into n buckets. A multi-key bucket stores the first seed that maps all of its keys to
    free slots. A single-key bucket stores one of the remaining slots, encoded as a negative number.
    """

    def __init__(self, keys: pa.Array):
        self._size = np.uint64(len(keys))
        self._seeds = np.zeros(len(keys), np.int64)
        hashes = _hash_items(keys)
        buckets = (hashes % self._size).astype(np.int64)
        multi_key_buckets = [
            (bucket, members)
            for bucket, members in positions_by_label(buckets)
            if len(members) > 1
        ]
        occupied = np.zeros(len(keys), bool)
        for bucket, members in sorted(
            multi_key_buckets, key=lambda entry: -len(entry[1])
        ):
            self._seeds[bucket] = self._place(hashes[members], occupied)
        self._seeds[np.flatnonzero(np.bincount(buckets) == 1)] = ~np.flatnonzero(
            ~occupied
        )

        self._positions = np.argsort(self.slots(keys))
        self._keys = keys.take(self._positions)

    def _place(self, hashes: np.ndarray, occupied: np.ndarray) -> int:
        if len(set(hashes.tolist())) < len(hashes):
            raise ValueError("the keys of a perfect hash must be distinct")
        for base_seed in count(0, SEEDS_PER_TRY):
            slots = np.sort(
                self._displace(
                    hashes, np.arange(base_seed, base_seed + SEEDS_PER_TRY)[:, None]
                )
            )
            has_collision = occupied[slots].any(axis=1) | (
                slots[:, 1:] == slots[:, :-1]
            ).any(axis=1)
            if not has_collision[seed_offset := int(has_collision.argmin())]:
                occupied[slots[seed_offset]] = True
                return base_seed + seed_offset

    def _displace(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (
            mix64(hashes + seeds.astype(np.uint64) * GOLDEN_RATIO_64) % self._size
        ).astype(np.int64)

    def slots(self, items: pa.Array) -> np.ndarray:
        """Return each item's slot. An item that is not a key maps to an arbitrary key's slot."""
        hashes = _hash_items(items)
        seeds = self._seeds[hashes % self._size]
        return np.where(seeds < 0, ~seeds, self._displace(hashes, seeds))

    def find(self, items: pa.Array) -> np.ndarray:
        """Return each item's index in the original `keys` array, or -1 if it is not found."""
        slots = self.slots(items)
        is_key = pc.equal(self._keys.take(slots), items).to_numpy(zero_copy_only=False)
        return np.where(is_key, self._positions[slots], -1)


def _hash_items(items: pa.Array) -> np.ndarray:
    data, offsets = flat_bytes(items)
    return hash_spans(data, offsets[:-1], np.diff(offsets))

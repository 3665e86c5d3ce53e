"""Suffix sorting by merge sort, where each comparison is a binary search over prefix hashes.

Suffixes are identified by their start offset in a byte array and ordered by their first `depth` bytes.
Each must be at least `depth` bytes long. Every step is vectorized over all suffixes.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lendlake.llm.arrays import GOLDEN_RATIO_64, concat_ranges, run_starts

# Maps two arrays of start offsets to each pair's longest common extension (LCE), in bytes.
Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]

BUCKET_BYTES = 5
COMPARISON_BATCH_SIZE = 1 << 19


class PrefixHashes:
    """Polynomial hashes modulo 2^64 of all prefixes of a byte array, which give any substring's hash in O(1)."""

    def __init__(self, base: int = int(GOLDEN_RATIO_64)):
        self._base = base
        self._powers = self._inverse_powers = self._prefixes = np.empty(0, np.uint64)

    def load(self, data: np.ndarray) -> "PrefixHashes":
        """Compute the prefix hashes of `data`, replacing those of any previously loaded array."""
        if len(data) > len(self._powers):
            self._powers = np.full(
                len(data), self._base, np.uint64
            ).cumprod() * np.uint64(self._base)
            self._inverse_powers = np.full(
                len(data), pow(self._base, -1, 1 << 64), np.uint64
            ).cumprod()
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=self._prefixes[1:])
        return self

    def of_windows(self, length: int) -> np.ndarray:
        """Return the hash of every substring of the given length."""
        unscaled_hashes = self._prefixes[length:] - self._prefixes[:-length]
        return unscaled_hashes * self._inverse_powers[: len(unscaled_hashes)]

    def extension(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return each pair's longest common extension, up to `depth`. Hash collisions can cause overestimates."""
        starts = np.stack([left, right])
        start_hashes = self._prefixes[starts]
        scale = self._inverse_powers[starts]
        lce = np.zeros(len(left), np.int64)
        for bit in reversed(range(depth.bit_length())):
            candidate_lce = np.minimum(lce + (1 << bit), depth)
            hashes = (self._prefixes[starts + candidate_lce] - start_hashes) * scale
            lce = np.where(hashes[0] == hashes[1], candidate_lce, lce)
        return lce


def exact_extension(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return each pair's longest common extension, up to `depth`, by comparing bytes directly."""
    windows = sliding_window_view(data, depth)
    lce = np.empty(len(left), np.int64)
    batch_size = COMPARISON_BATCH_SIZE // depth + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        mismatches = windows[left[batch]] != windows[right[batch]]
        first_mismatch = mismatches.argmax(axis=1)
        lce[batch] = np.where(
            (first_mismatch > 0) | mismatches[:, 0], first_mismatch, depth
        )
    return lce


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    group_ids: np.ndarray,
    depth: int,
    hashes: PrefixHashes,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-group suffix arrays (up to 2^23 groups) and a mask of suffixes equal to the next in their group.

    Suffixes are bucketed by their leading bytes, and each bucket is merge-sorted with hash-based
    comparisons. The order is then verified by comparing adjacent suffixes byte by byte. If a hash
    collision corrupted it, the sort is repeated with exact comparisons.
    """
    bucket_keys = group_ids.astype(np.int64)
    for offset in range(min(BUCKET_BYTES, depth)):
        bucket_keys = bucket_keys << 8 | data[starts + offset]
    order = np.argsort(bucket_keys)
    bucket_positions = concat_ranges(
        0, np.diff(run_starts(bucket_keys[order]), append=len(bucket_keys))
    )
    successor_indices = np.flatnonzero(bucket_positions)

    exact_lce = partial(exact_extension, data, depth=depth)
    for extension in (partial(hashes.load(data).extension, depth=depth), exact_lce):
        suffixes = _merge_sort(
            starts[order],
            bucket_positions,
            partial(_is_greater, data, extension, depth),
        )
        left = suffixes[successor_indices - 1]
        right = suffixes[successor_indices]
        lce = exact_lce(left, right)
        if not _is_greater(data, lambda *_: lce, depth, left, right).any():
            break
    equals_next = np.zeros(len(suffixes), bool)
    equals_next[successor_indices - 1] = lce == depth
    return suffixes, equals_next


def _is_greater(
    data: np.ndarray,
    extension: Extension,
    depth: int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    compare_offsets = np.minimum(extension(left, right), depth - 1)
    return data[left + compare_offsets] > data[right + compare_offsets]


def _merge_sort(
    suffixes: np.ndarray,
    bucket_positions: np.ndarray,
    is_greater: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Merge-sort all buckets bottom up, given each suffix's zero-based position within its bucket.

    To merge two runs, each suffix of the right run is ranked in the left run by binary search. The
    left run's suffixes fill the remaining positions.
    """
    for level in range(int(bucket_positions.max(initial=0)).bit_length()):
        run_length = 1 << level
        in_right_run = bucket_positions & run_length > 0
        right_indices = np.flatnonzero(in_right_run)
        run_positions = bucket_positions[right_indices] & (run_length - 1)
        high = right_indices - run_positions
        low = high - run_length
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            precedes_mid = is_greater(suffixes[mid], suffixes[right_indices[active]])
            high[active[precedes_mid]] = mid[precedes_mid]
            low[active[~precedes_mid]] = mid[~precedes_mid] + 1

        # Ranks are monotonic unless hashes collide. The running maximum enforces this, so no suffix is lost.
        from_right_run = np.zeros(len(suffixes), bool)
        from_right_run[np.maximum.accumulate(low) + run_positions] = True
        merged = np.empty_like(suffixes)
        merged[from_right_run], merged[~from_right_run] = (
            suffixes[right_indices],
            suffixes[~in_right_run],
        )
        suffixes = merged
    return suffixes

"""Vectorized word tokenization. A word is a run of characters other than space and U+0009 to U+000D."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlake.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    flat_bytes,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from lendlake.llm.batches import MEGABYTE

SPACE = ord(" ")
MAX_CACHE_BYTES = 48 * MEGABYTE


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | (data - np.uint8(9) < 5)


def is_uppercase(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("A")) < 26


def is_letter(data: np.ndarray) -> np.ndarray:
    return is_uppercase(data & np.uint8(0xDF))


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data >> 6 == 2


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | (is_uppercase(data).view(np.uint8) << 5)


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each word, and the per-text word offsets."""
    in_word = np.concatenate([[False], ~is_space(data), [False]])
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = ~(prev_in_word & next_in_word)
    is_boundary[offsets] = True
    starts = np.flatnonzero(next_in_word & is_boundary)
    return (
        starts,
        np.flatnonzero(prev_in_word & is_boundary) - starts,
        np.searchsorted(starts, offsets),
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the per-text word offsets."""
    data, offsets = flat_bytes(texts)
    starts, lengths, word_offsets = word_spans(data, offsets)
    return hash_spans(lower_ascii(data), starts, lengths), word_offsets


def shingle_sets(
    word_hashes: np.ndarray, word_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, and their per-text offsets.

    A text with fewer than `width` words yields a single shingle, and a text without words yields none.
    """
    word_counts = np.diff(word_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    starts = concat_ranges(word_offsets[:-1], shingle_counts)
    available_words = np.repeat(word_counts, shingle_counts)
    shingles = np.full(len(starts), GOLDEN_RATIO_64)
    for i in range(width):
        shingles = mix64(
            shingles + word_hashes.take(starts + i, mode="clip") * (i < available_words)
        )

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_indices = run_starts(shingles, np.repeat(offsets[:-1], shingle_counts))
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def split_before(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each byte flagged in `split_mask`. Return the non-empty chunks and per-text offsets."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class MemoizedFunction:
    """Applies an expensive function to arrays of byte strings, evaluating each distinct value once.

    Results are cached across calls. The whole cache is cleared when it exceeds `max_bytes`.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._keys = pa.array([], pa.binary())
        self._results = self._compute(self._keys)

    def __call__(self, items: pa.Array) -> pa.Array:
        if self._keys.nbytes + self._results.nbytes > self._max_bytes:
            self._forget()
        encoded = items.dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._keys, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_hits = np.flatnonzero(dictionary_indices >= 0)
        cache_indices[dictionary_indices[cache_hits]] = cache_hits

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._keys) + np.arange(len(cache_misses))
        new_keys = encoded.dictionary.take(cache_misses)
        self._results = pa.concat_arrays([self._results, self._compute(new_keys)])
        self._keys = pa.concat_arrays([self._keys, new_keys])
        return self._results.take(cache_indices).take(encoded.indices)

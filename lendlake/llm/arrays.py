"""NumPy helpers for ragged arrays: variable-length segments stored as one flat array plus offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + length - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values. Return each value's code and the index of one occurrence of each code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def positions_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group positions by non-negative label. Return (label, positions) pairs, with positions in ascending order."""
    downcast = labels.astype(np.min_scalar_type(labels.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    starts = run_starts(downcast[order])
    return zip(downcast[order[starts]].tolist(), np.split(order, starts[1:]))


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column's bytes, plus offsets. Nulls are treated as empty."""
    _, offset_buffer, data = (
        binary := values.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of `data` between consecutive offsets."""
    offset_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list. Nulls have length 0."""
    return lists.value_lengths().fill_null(0).to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_columns(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Compute a 64-bit hash per row across 64-bit integer columns of length `num_rows`."""
    hashes = np.full(num_rows, GOLDEN_RATIO_64)
    for column in columns:
        hashes = mix64(hashes + column.view(np.uint64))
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    windows = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_chunks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(
            starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets
        ),
    )
    return hashes

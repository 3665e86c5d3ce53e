"""Lookup tables mapping 64-bit hashes to rows of counts, stored as sorted arrays in files that workers memory-map."""

import uuid
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from lendlake.llm.arrays import (
    factorize,
    hash_columns,
    list_array,
    mix64,
    lengths_to_offsets,
    positions_by_label,
)

KEYS_PER_SLOT = 8
MAPPED_SHARDS = 4096
_RARE = np.iinfo(np.uint8).max


class _Shard(NamedTuple):
    """The contents of one shard file, which takes five to six bytes per key.

    A key's high 32 bits select a slot. `keys` stores the low 32 bits, sorted within each slot, and `directory`
    stores each slot's start offset. Most keys share a few rows of counts, so rows are dictionary-encoded:
    `codes` has one byte per key, either an index into `rows` or the sentinel `_RARE`. `rare` lists the positions
    of the keys with that sentinel, whose rows are stored after the common ones.
    """

    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    rare: np.ndarray
    rows: np.ndarray


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return _scale_to_range(mix64(keys), num_shards)


class HashArrays:
    """A sharded lookup table with `width` counts per key. Tasks write the shards, and any worker can look up keys.

    `folder` must be a URI accessible to all workers. On a mounted file system the shards are memory-mapped, so
    workers on the same machine share them through the page cache. Other stores are read one shard at a time.
    """

    def __init__(self, folder: str, width: int):
        self._width = width
        if folder.startswith("file:"):
            self._files = LocalFileSystem(use_mmap=True)
            self._folder = folder.removeprefix("file:")
            self._open = lru_cache(MAPPED_SHARDS)(self._read)
        else:
            self._files, self._folder = FileSystem.from_uri(
                folder.replace("s3a://", "s3://")
            )
            self._open = self._read

    def write(self, shard_id: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard of distinct keys, each with a column of `counts`. The write is atomic, so retries are safe."""
        num_slots = len(keys) // KEYS_PER_SLOT + 1
        slots = _scale_to_range(keys, num_slots)
        low_bits = keys.astype(np.uint32)
        order = np.argsort(slots << 32 | low_bits)
        counts = counts[:, order]

        row_codes, unique_indices = factorize(hash_columns(counts, len(keys)))
        by_frequency = np.argsort(-np.bincount(row_codes), kind="stable")
        codes = np.minimum(np.argsort(by_frequency), _RARE).astype(np.uint8)[row_codes]
        rare_indices = np.flatnonzero(codes == _RARE)
        rows = counts[
            :, np.concatenate([unique_indices[by_frequency[:_RARE]], rare_indices])
        ]
        directory = lengths_to_offsets(np.bincount(slots, minlength=num_slots)).astype(
            np.uint32
        )
        downcast_rows = rows.astype(np.min_scalar_type(rows.max(initial=0))).T.ravel()
        shard = _Shard(
            directory,
            low_bits[order],
            codes,
            rare_indices.astype(np.uint32),
            downcast_rows,
        )

        columns = [list_array(array, np.array([0, len(array)])) for array in shard]
        batch = pa.record_batch(columns, names=_Shard._fields)
        temp_path = f"{self._path(shard_id)}.{uuid.uuid4().hex}.draft"
        self._files.create_dir(self._folder)
        with self._files.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        self._files.move(temp_path, self._path(shard_id))

    def lookup(self, shard_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Look up each key in its given shard and return one column of counts per key, or zeros if it is missing.

        A missing key collides with a stored one with a probability of about 2 in 10^9.
        """
        results = [np.zeros((1, self._width), np.uint8)]
        result_indices = np.zeros(len(keys), np.int32)
        offset = 1
        for shard_id, key_indices in positions_by_label(shard_ids):
            shard = self._open(shard_id)
            if len(shard.keys):
                hits, positions = _search(shard, keys.take(key_indices))
                codes = shard.codes.take(positions).astype(np.int64)
                rare_indices = np.flatnonzero(codes == _RARE)
                codes[rare_indices] += shard.rare.searchsorted(
                    positions[rare_indices].astype(np.uint32)
                )
                results.append(shard.rows.reshape(-1, self._width).take(codes, axis=0))
                result_indices[key_indices.take(hits)] = np.arange(
                    offset, offset := offset + len(hits)
                )
        return (
            np.concatenate(results)
            .take(result_indices, axis=0)
            .T.astype(np.int64, order="C")
        )

    def _path(self, shard_id: int) -> str:
        return f"{self._folder}/{shard_id}.arrow"

    def _read(self, shard_id: int) -> _Shard:
        with self._files.open_input_file(self._path(shard_id)) as source:
            batch = pa.ipc.open_file(source.read_buffer()).get_batch(0)
        return _Shard(*(column.values.to_numpy() for column in batch.columns))


def _scale_to_range(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Scale the high 32 bits of each key to the range 0 .. num_buckets - 1."""
    return ((keys >> 32) * num_buckets >> 32).view(np.int64)


def _search(shard: _Shard, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search each key's slot. Return the indices of the keys found and their positions in the shard."""
    slots = _scale_to_range(keys, len(shard.directory) - 1)
    low_bits = keys.astype(np.uint32)
    positions = shard.directory.take(slots).astype(np.int64)
    last_positions = shard.directory[1:].take(slots) - np.int64(1)
    is_non_empty = positions <= last_positions
    for bit in reversed(
        range(int((last_positions - positions).max(initial=0)).bit_length())
    ):
        probes = np.minimum(positions + (1 << bit), last_positions)
        positions += (probes - positions) * (
            shard.keys.take(probes, mode="clip") <= low_bits
        )
    hits = np.flatnonzero(
        is_non_empty & (shard.keys.take(positions, mode="clip") == low_bits)
    )
    return hits, positions[hits]

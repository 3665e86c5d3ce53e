"""Compressed blocks of integer records, for shuffles where one row per record would cost five times as much."""

import numpy as np
import pyarrow as pa
import zstandard

from lendlake.llm.arrays import factorize, hash_columns, positions_by_label


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum `counts` by key, with one record per matrix column. Return the distinct keys stacked above their sums."""
    codes, unique_indices = factorize(hash_columns(keys, keys.shape[1]))
    return np.vstack(
        [
            keys[:, unique_indices],
            *(np.bincount(codes, row).astype(np.int64) for row in counts),
        ]
    )


def pack(records: np.ndarray, shards: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Compress records (one per matrix column) into one block per non-empty shard. Return the shard ids and blocks.

    Each byte plane of each field is compressed separately, since the high bytes are nearly constant.
    """
    unsigned = records.view(np.uint64)
    downcast = unsigned.astype(np.min_scalar_type(unsigned.max(initial=0)))
    compressor = zstandard.ZstdCompressor(level=1)
    shard_ids = []
    blocks = []
    for shard_id, indices in positions_by_label(shards):
        field_bytes = (
            downcast.take(indices, axis=1)
            .view(np.uint8)
            .reshape(len(records), len(indices), -1)
        )
        planes = np.ascontiguousarray(field_bytes.transpose(0, 2, 1)).reshape(
            -1, len(indices)
        )
        stream = compressor.compressobj(planes.size)
        parts = [
            stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        shard_ids.append(shard_id)
        blocks.append(b"".join([bytes([downcast.itemsize]), *parts, stream.flush()]))
    return pa.array(shard_ids, pa.int64()), pa.array(blocks, pa.binary())


def unpack(blocks: pa.ChunkedArray, num_fields: int) -> np.ndarray:
    """Decompress the blocks into a single matrix with one record per column. Null blocks are skipped."""
    decompressor = zstandard.ZstdDecompressor()
    parts = [np.empty((num_fields, 0), np.uint64)]
    for block in blocks.drop_null().to_pylist():
        planes = np.frombuffer(decompressor.decompress(block[1:]), np.uint8).reshape(
            num_fields, block[0], -1
        )
        parts.append(
            np.ascontiguousarray(planes.transpose(0, 2, 1))
            .view(f"u{block[0]}")
            .reshape(num_fields, -1)
        )
    return np.concatenate(parts, axis=1).view(np.int64)

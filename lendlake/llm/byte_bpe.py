"""Byte-level BPE encoding and decoding, with token ids that match the tiktoken library.

Ids are stored as one binary value of little-endian uint32s per text, the format that training code reads.
"""

import base64
import heapq
from collections.abc import Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lendlake.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    list_lengths,
    lengths_to_offsets,
)
from lendlake.llm.batches import MEGABYTE, derive_columns, cache_per_worker
from lendlake.llm.perfect_hash import PerfectHash
from lendlake.llm.words import MemoizedFunction, split_before, is_letter, is_space

TOKEN_ID = np.dtype("<u4")

# Pre-tokenization regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a Unicode whitespace character in UTF-8.
_MAY_BEGIN_SPACE = np.isin(
    np.arange(256), [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its id per line."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs_df: DataFrame, ranks: Mapping[bytes, int], carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each row's full text as `token_ids`, passing the `carry` columns through. Requires no shuffle.

    Null or empty text produces no ids, and rows are not deduplicated. Special token strings are encoded
    as ordinary text. Ties between merges of equal rank are broken leftmost first.
    """
    get_encoder = cache_per_worker(docs_df.sparkSession, Encoder, dict(ranks))
    return derive_columns(
        docs_df,
        "text",
        lambda texts: {"token_ids": get_encoder()(texts)},
        "token_ids binary",
        carry,
        4 * MEGABYTE,
    )


def decode(
    encoded_df: DataFrame,
    ranks: Mapping[bytes, int],
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's `token_ids` into a binary `decoded` column, passing the `carry` columns through.

    Null decodes to empty bytes. Out-of-vocabulary ids raise an error.
    """
    get_vocabulary = cache_per_worker(
        encoded_df.sparkSession, _tokens_by_id, dict(ranks)
    )

    def decode_batch(token_ids: pa.Array) -> dict[str, pa.Array]:
        id_bytes, offsets = flat_bytes(token_ids)
        tokens = get_vocabulary().take(id_bytes.view(TOKEN_ID))
        if tokens.null_count or (offsets % TOKEN_ID.itemsize).any():
            raise ValueError(
                "token_ids holds something other than ids of this vocabulary"
            )
        data, token_offsets = flat_bytes(tokens)
        return {
            "decoded": binary_array(data, token_offsets[offsets // TOKEN_ID.itemsize])
        }

    return derive_columns(
        encoded_df, "token_ids", decode_batch, "decoded binary", carry
    )


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def concat_ids(
    id_lists: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists between consecutive offsets. Return the flattened ids and their new offsets."""
    return (
        id_lists.flatten().to_numpy(),
        lengths_to_offsets(list_lengths(id_lists))[offsets],
    )


class Encoder:
    """Byte-level BPE encoder for text columns.

    Pre-tokens that exactly match a vocabulary entry are looked up in a minimal perfect hash; the rest fall
    back to BPE merging. Texts are first split into chunks at guaranteed pre-token boundaries, so that the
    regex, lookup and merging run only once per distinct chunk.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._vocabulary = PerfectHash(pa.array(ranks.keys(), pa.binary()))
        self._whole_ids = list_array(
            np.fromiter(ranks.values(), TOKEN_ID), np.arange(len(ranks) + 1)
        )
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._chunk_ids = MemoizedFunction(self._encode_chunks)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(texts)
        chunks, chunk_offsets = split_before(
            data, offsets, _mark_safe_boundaries(data, offsets)
        )
        return binary_array(*concat_ids(self._chunk_ids(chunks), chunk_offsets))

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        matches = [
            self._pattern.findall(chunk)
            for chunk in chunks.cast(pa.string()).to_pylist()
        ]
        pre_tokens = (
            pa.array(chain.from_iterable(matches), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        ids = self._encode_pre_tokens(pre_tokens.dictionary).take(pre_tokens.indices)
        return list_array(
            *concat_ids(
                ids, lengths_to_offsets(np.fromiter(map(len, matches), np.int64))
            )
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        indices = self._vocabulary.find(pre_tokens)
        misses = np.flatnonzero(indices < 0)
        merged_ids = [
            merge_bytes(pre_token, self._ranks)
            for pre_token in pre_tokens.take(misses).to_pylist()
        ]
        indices[misses] = len(self._whole_ids) + np.arange(len(misses))
        return pa.concat_arrays(
            [self._whole_ids, pa.array(merged_ids, self._whole_ids.type)]
        ).take(indices)


def _mark_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark ASCII pre-token boundaries: whitespace just before non-whitespace, and a non-letter just after a letter."""
    is_non_space = np.append(~_MAY_BEGIN_SPACE[data], False)
    is_non_space[offsets] = False
    letter_mask = is_letter(data)
    return (is_space(data) & is_non_space[1:]) | (
        np.roll(letter_mask, 1) & ~letter_mask & (data < 0x80)
    )


def merge_bytes(pre_token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one pre-token and return its token ids, in O(n log n).

    Symbols form a doubly linked list indexed by start offset. Candidate merges of adjacent symbols are kept
    in a min-heap ordered by rank; stale entries, whose symbols have since changed, are skipped when popped.
    """
    size, get_rank = len(pre_token), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pre_token[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_pos[start]
        if middle is None or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, None, start
        if (
            start > 0
            and (rank := get_rank(pre_token[prev_pos[start] : end])) is not None
        ):
            heapq.heappush(heap, (rank, prev_pos[start], end))
        if (
            end < size
            and (rank := get_rank(pre_token[start : next_pos[end]])) is not None
        ):
            heapq.heappush(heap, (rank, start, next_pos[end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[pre_token[start : next_pos[start]]])
        start = next_pos[start]
    return ids

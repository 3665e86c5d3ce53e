"""Bin packing of tokenised documents into as few fixed-capacity training sequences as possible.

Only documents longer than a sequence are split (Ding et al., 2024). The pieces are hash-partitioned into
pools of bounded size, and each pool is packed by an island-model genetic algorithm, with one Spark group
per island. After every epoch, each island's best packing migrates to the next island in a ring. Packing
uses only the lengths; token ids are not shuffled until sequences are assembled.
"""

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlake.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from lendlake.llm.batches import MEGABYTE, map_batches, cache_per_worker, slice_batches
from lendlake.llm.byte_bpe import TOKEN_ID, concat_ids
from lendlake.llm.expressions import column, exclude_columns
from lendlake.llm.grouping_ga import Island
from lendlake.llm.words import MemoizedFunction, split_before, is_letter, is_space
from lendlake.operators.frames import task_count
from lendlake.operators.lookups import join_summary
from lendlake.scratch import materialize_with_count

CAPACITY = 4096
POOL_PIECES = 8192
ISLANDS = 4
EPOCHS = 3
WORD_BATCH_SIZE = 1024

_ISLAND_SCHEMA = "pool long, island int, items array<long>, lengths array<long>, population array<binary>"
_PLACEMENT_SCHEMA = "item long, sequence_id long, offset long"
_PROBE_TEXT = "Each  word,\tand its\nmarks. It's 42!"


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each full text, append `end_id`, and split the result every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (offset within the document), `length` and `token_ids`
    (four little-endian bytes per id). A null or empty text yields one piece containing only `end_id`, and
    duplicate rows each yield their own pieces. `tokenizer_file` is in the `tokenizers` library's format.
    The tokenizer must drop whitespace and split punctuation from letters, since each distinct word is
    tokenised only once.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(docs.sparkSession, WordEncoder, tokenizer_json)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 4 * MEGABYTE):
            ids, offsets = get_encoder()(batch["text"])
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            row_idx = parent_indices(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
            token_ids = binary_array(
                np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
            )
            piece_columns = {
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    **piece_columns,
                    "token_ids": token_ids,
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    keys: Sequence[str] = ("doc_id", "piece"),
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Pack pieces contiguously into sequences, adding `sequence_id` and `offset` to each row.

    Every `length` must be between 1 and `capacity`. Existing `sequence_id` and `offset` columns are
    replaced, and all others are preserved. The result is deterministic if `keys` are unique; rows with
    duplicate or null keys are still packed. No pool uses more sequences than best-fit decreasing would.
    """
    passthrough_columns = exclude_columns(pieces.columns, ["sequence_id", "offset"])
    is_valid_length = F.col("length").between(1, capacity)
    length = F.when(is_valid_length, F.col("length")).otherwise(
        F.raise_error(f"every length must be 1 to {capacity}")
    )
    items, item_count = materialize_with_count(
        pieces.select(
            F.monotonically_increasing_id().alias("item"),
            F.xxhash64(*keys).alias("order"),
            length.cast("long").alias("length"),
            F.struct(*map(column, passthrough_columns)).alias("row"),
        )
    )
    # Salt duplicate keys so that they cannot skew a single pool.
    duplicate_keys = items.groupBy("order").count().filter(F.col("count") > 1)
    salted_key = F.xxhash64("order", F.when(F.col("count") > 1, F.col("item")))
    pools = (
        join_summary(items, duplicate_keys, ["order"])
        .groupBy(
            F.pmod(
                salted_key, F.lit(max(1, math.ceil(item_count / pool_pieces)))
            ).alias("pool")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("order", "length", "item"))).alias(
                "members"
            )
        )
    )
    islands = pools.select(
        "pool",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("members.item").alias("items"),
        F.col("members.length").alias("lengths"),
        F.array().cast("array<binary>").alias("population"),
    )
    for epoch in range(EPOCHS):
        islands = _next_epoch(islands, capacity, epoch)
    placements = islands.groupBy("pool").applyInArrow(
        lambda table: _place(table, capacity), _PLACEMENT_SCHEMA
    )
    return items.join(placements, "item").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `token_ids`, and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", concatenated_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "token_ids", "doc_ids", "offsets")
    )


def _next_epoch(islands: DataFrame, capacity: int, epoch: int) -> DataFrame:
    partitioned = islands.repartition(
        task_count(islands.sparkSession), "pool", "island"
    )
    return partitioned.groupBy("pool", "island").applyInArrow(
        lambda table: _run_epoch(table, capacity, epoch), _ISLAND_SCHEMA
    )


def _flatten_column(table: pa.Table, name: str) -> pa.Array:
    return table[name].combine_chunks().flatten()


def _decode_population(table: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(packing, np.int32)
        for packing in sorted(_flatten_column(table, "population").to_pylist())
    ]


def _run_epoch(table: pa.Table, capacity: int, epoch: int) -> pa.Table:
    """Evolve one island's population, including any incoming migrant.

    Returns the island's updated row, plus a row that migrates its best packing to the next island.
    """
    pool = table["pool"][0].as_py()
    island = table["island"][0].as_py()
    lengths = _flatten_column(table, "lengths").to_numpy()
    evolved = Island(lengths, capacity, seed=(pool, island, epoch)).evolve(
        _decode_population(table)
    )
    population = [packing.tobytes() for packing in evolved]
    list_offsets = np.array([0, len(lengths), len(lengths)])
    return pa.table(
        {
            "pool": [pool, pool],
            "island": pa.array([island, (island + 1) % ISLANDS], pa.int32()),
            "items": list_array(_flatten_column(table, "items"), list_offsets),
            "lengths": list_array(lengths, list_offsets),
            "population": [population, population[:1]],
        }
    )


def _place(table: pa.Table, capacity: int) -> pa.Table:
    """Return each item's sequence id and offset, using the best packing across a pool's islands."""
    island_row = table.filter(pc.list_value_length(pc.field("items")) > 0).slice(0, 1)
    lengths = _flatten_column(island_row, "lengths").to_numpy()
    packing = min(_decode_population(table), key=Island(lengths, capacity).cost)
    sort_idx = np.argsort(packing, kind="stable")
    pool_offsets = lengths_to_offsets(lengths[sort_idx])
    piece_counts = np.bincount(packing)
    sequence_ids = (table["pool"][0].as_py() << 32) + packing[sort_idx].astype(np.int64)
    offsets = pool_offsets[:-1] - np.repeat(
        pool_offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts
    )
    return pa.table(
        {
            "item": _flatten_column(island_row, "items").take(sort_idx),
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )


class WordEncoder:
    """Tokenizer wrapper that caches token ids, so each distinct word is encoded only once."""

    def __init__(self, description: str):
        self._tokenizer = Tokenizer.from_str(description)
        self._word_ids = MemoizedFunction(self._encode_words)
        if (
            self(pa.array([_PROBE_TEXT]))[0].tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "this tokenizer does not encode words independently of each other"
            )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and per-text offsets."""
        data, offsets = flat_bytes(texts)
        space_mask = is_space(data)
        punct_mask = np.roll(is_letter(data), 1) & (
            (data == ord(".")) | (data == ord(",")) | (data == ord("!"))
        )
        words, word_offsets = split_before(
            np.where(space_mask, np.uint8(ord(" ")), data),
            offsets,
            space_mask | punct_mask,
        )
        return concat_ids(self._word_ids(words), word_offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), WORD_BATCH_SIZE):
            batch = words.slice(start, WORD_BATCH_SIZE).cast(pa.string()).to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
        return list_array(np.array(ids, TOKEN_ID), lengths_to_offsets(counts))

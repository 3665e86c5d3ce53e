"""Exact top-k search by inner product, score-at-a-time over an impact-ordered index (Anh and Moffat, 2006).

Each dimension is a term, and each non-zero component a posting. Rows are indexed in shards of bounded
size and queries are partitioned into blocks. Each task searches one shard for one block, and the top rows
from all shards are merged per query. No broadcast is required.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.arrays import (
    list_array,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    segment_sums,
)
from lendlake.llm.batches import map_batches
from lendlake.operators.frames import task_count, top_per_group
from lendlake.scratch import materialize_with_count

SHARD_ROWS = 8192
BLOCK_ROWS = 2048
# Queries per postings traversal, and (row, query) pairs per rescoring batch.
QUERY_BATCH_SIZE = 128
PAIR_BATCH_SIZE = 4096
# Impacts are quantized on a logarithmic scale. Early termination is checked each time they halve.
LEVELS_PER_OCTAVE = 12
# A query terminates early once its top k are guaranteed to be among POSSIBLE_MEMBERS * k candidates.
POSSIBLE_MEMBERS = 16

_PACKED_SCHEMA = "ids array<long>, vectors array<array<long>>"
_SEGMENTS_TYPE = "array<struct<level long, term long, impact double, size long>>"


def search(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top `k` rows by inner product as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. A query never matches
    the row with its own id, and ties go to the smaller id. Rows with a null id, vector or component are
    dropped. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded, and
    scores are clamped to the int64 range. If either input is empty, so is the result.
    """
    rows, shard_count = _assign_hash_buckets(rows, "shard", shard_rows)
    queries, block_count = _assign_hash_buckets(queries, "block", block_rows)
    shards = rows.groupBy("shard").applyInArrow(
        _index_shard,
        f"shard long, {_PACKED_SCHEMA}, postings array<int>, segments {_SEGMENTS_TYPE}",
    )
    blocks = queries.groupBy("block").agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries")
    )

    def replicate(df: DataFrame, bucket_col: str, bucket_count: int) -> DataFrame:
        replicated = df.withColumn(
            bucket_col,
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bucket_count - 1))),
        )
        return replicated.repartition(task_count(df.sparkSession), "shard", "block")

    cells = replicate(shards, "block", block_count).join(
        replicate(blocks, "shard", shard_count), ["shard", "block"]
    )
    candidates = map_batches(
        cells,
        lambda batches: _search_cells(batches, k),
        "query_id long, vec_id long, score long",
    )
    top_matches = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to `floor(scale * x)`. Non-finite components become null."""
    doubles = vector.cast("array<double>")
    return F.transform(
        doubles, lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale))
    )


def _assign_hash_buckets(
    rows: DataFrame, bucket_col: str, bucket_size: int
) -> tuple[DataFrame, int]:
    """Hash valid, deduplicated rows into buckets of about `bucket_size`. Return the rows and the bucket count."""
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    typed_rows = valid_rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    deduplicated, row_count = materialize_with_count(
        typed_rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    bucket_count = max(1, math.ceil(row_count / bucket_size))
    return (
        deduplicated.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(bucket_count))
        ),
        bucket_count,
    )


def _to_padded_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector and to at least `min_width`."""
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _index_shard(rows: pa.Table) -> pa.Table:
    """Build a shard's index as one row. Segments group postings by level, term and sign, highest level first."""
    rows = rows.sort_by("vec_id")
    vectors = rows["vector"].combine_chunks()
    matrix = _to_padded_matrix(vectors)
    postings, terms = np.nonzero(matrix)
    values = matrix[postings, terms].astype(np.float64)
    levels = (LEVELS_PER_OCTAVE * np.log2(np.abs(values))).astype(np.int64)
    order = np.lexsort((values > 0, terms, -levels))
    postings, terms, values, levels = (
        postings[order],
        terms[order],
        values[order],
        levels[order],
    )

    starts = run_starts(levels, terms, values > 0)
    sizes = np.diff(starts, append=len(values))
    fields = [
        levels[starts],
        terms[starts],
        segment_sums(values, lengths_to_offsets(sizes)) / sizes,
        sizes,
    ]
    columns = {
        "ids": rows["vec_id"].combine_chunks(),
        "vectors": vectors,
        "postings": postings.astype(np.int32),
        "segments": pa.StructArray.from_arrays(
            fields, ["level", "term", "impact", "size"]
        ),
    }
    packed = {
        name: list_array(values, np.array([0, len(values)]))
        for name, values in columns.items()
    }
    return pa.table({"shard": rows["shard"][:1], **packed})


def _search_cells(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            shard = Shard(
                *(
                    batch[name][row_index].values
                    for name in ("ids", "vectors", "postings", "segments")
                )
            )
            queries = batch["queries"][row_index].values
            for start in range(0, len(queries), QUERY_BATCH_SIZE):
                ids, vectors = queries.slice(start, QUERY_BATCH_SIZE).flatten()
                yield shard.search(ids.to_numpy(), vectors, k)


class Shard:
    """A searchable shard of the index.

    After each octave of impacts, a row's residual is its vector minus the impacts accumulated so far.
    By the Cauchy-Schwarz inequality, the residual's norm bounds the error between the row's accumulator
    and its true score for a unit-length query.
    """

    def __init__(
        self,
        ids: pa.Array,
        vectors: pa.ListArray,
        postings: pa.Array,
        segments: pa.StructArray,
    ):
        self._ids = ids.to_numpy()
        self._vectors = _to_padded_matrix(vectors)
        levels, terms, impacts, sizes = (
            field.to_numpy() for field in segments.flatten()
        )
        posting_lists = np.split(
            postings.to_numpy().astype(np.intp), np.cumsum(sizes)[:-1]
        )

        residuals = self._vectors.astype(np.float64)
        norms = np.linalg.norm(residuals, axis=1)
        self._longest = norms.max()
        tolerance = norms * 2 * (residuals.shape[1] + 4) * np.finfo(np.float32).eps
        self._octaves = []
        for _, segment_indices in groupby(
            range(len(levels)), lambda i: levels[i] // LEVELS_PER_OCTAVE
        ):
            octave = [
                (terms[i], np.float32(impacts[i]), posting_lists[i])
                for i in segment_indices
            ]
            for term, impact, posting_list in octave:
                residuals[posting_list, term] -= impact
            self._octaves.append(
                (
                    octave,
                    (np.linalg.norm(residuals, axis=1) + tolerance).astype(np.float32)[
                        :, None
                    ],
                )
            )

    def search(
        self, query_ids: np.ndarray, query_vectors: pa.ListArray, k: int
    ) -> pa.RecordBatch:
        """Return the shard's top `k` rows for each query."""
        width = self._vectors.shape[1]
        weights = _to_padded_matrix(query_vectors, width)[:, :width]
        rows, query_indices = np.nonzero(self.possible_members(query_ids, weights, k))
        scores = self._rescore(rows, query_indices, weights)
        order = np.lexsort((rows, ~scores, query_indices))
        top_k = order[concat_ranges(0, np.bincount(query_indices)) < k]
        columns = {
            "query_id": query_ids[query_indices[top_k]],
            "vec_id": self._ids[rows[top_k]],
            "score": scores[top_k],
        }
        return pa.record_batch(columns)

    def possible_members(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a (row, query) mask of the candidates for each query's top `k`.

        A row is pruned only when k others are guaranteed to score higher. Each query stops traversing
        the segments as soon as its candidate set is small enough.
        """
        norms = np.linalg.norm(weights.astype(np.float64), axis=1, keepdims=True)
        unit_queries = np.ascontiguousarray(
            (weights / np.maximum(norms, 1)).T, np.float32
        )
        is_not_self = self._ids[:, None] != query_ids
        is_candidate = is_not_self.copy()
        active_queries = np.arange(len(query_ids))
        accumulators = np.where(is_not_self, np.float32(0), np.float32(-np.inf))
        for segments, error_bound in self._octaves:
            for term, impact, posting_list in segments:
                accumulators[posting_list] += impact * unit_queries[term]

            remaining = accumulators + error_bound >= _kth_largest_lower_bound(
                accumulators - error_bound, k
            )
            is_candidate[:, active_queries] = remaining
            is_active = np.count_nonzero(remaining, axis=0) > POSSIBLE_MEMBERS * k
            if not is_active.any():
                break
            if not is_active.all():
                active_queries = active_queries[is_active]
                accumulators = accumulators.compress(is_active, axis=1)
                unit_queries = unit_queries.compress(is_active, axis=1)
        return is_candidate & is_not_self

    def _rescore(
        self, rows: np.ndarray, query_indices: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        limits = np.iinfo(np.int64)
        fits_int64 = (
            self._longest * np.linalg.norm(weights.astype(np.float64), axis=1).max()
            < limits.max / 2
        )
        scores = np.empty(len(rows), np.int64)
        for start in range(0, len(rows), PAIR_BATCH_SIZE):
            batch = slice(start, start + PAIR_BATCH_SIZE)
            products = np.multiply(
                self._vectors[rows[batch]],
                weights[query_indices[batch]],
                dtype=None if fits_int64 else object,
            )
            scores[batch] = np.clip(products.sum(axis=1), limits.min, limits.max)
        return scores


def _kth_largest_lower_bound(bounds: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each column's k-th largest value: the k-th largest of the maxima of 4k row stripes."""
    stripe_count = min(len(bounds), 4 * k)
    if stripe_count < k:
        return np.full(bounds.shape[1], -np.inf, np.float32)
    maxima = (
        bounds[: len(bounds) - len(bounds) % stripe_count]
        .reshape(-1, stripe_count, bounds.shape[1])
        .max(axis=0)
    )
    return np.partition(maxima, -k, axis=0)[-k]

"""Test top-k search against brute-force scoring of every pair."""

import math

import numpy as np
import pyarrow as pa
import pytest

from lendlake.llm import queries, top_k
from tests.llm.corpora import sample_rows
from tests.support import sample_dir, collect_tuples

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, query_rows, k):
    def score(left, right):
        return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(left, right))))

    results = []
    for query_id, query in sorted(query_rows):
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def test_pruning_leaves_few_candidates_to_rescore():
    vectors = np.floor(np.random.default_rng(0).normal(0, 8, (4000, 64))).astype(
        np.int64
    )
    index = top_k._index_shard(
        pa.table(
            {"shard": [0] * 4000, "vec_id": range(4000), "vector": vectors.tolist()}
        )
    )
    shard = top_k.Shard(*(column[0].values for column in index.columns[1:]))
    assert (
        shard.possible_members(np.arange(50), vectors[:50], 10).sum(axis=0).max()
        <= top_k.POSSIBLE_MEMBERS * 10
    )


def test_query_matches_brute_force(spark):
    rows = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]])
        for row in sample_rows("embeddings")
    ]
    actual = collect_tuples(queries.nearest_vectors(spark, sample_dir("sf0.001")))
    assert sorted(actual) == brute_force_top_k(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )

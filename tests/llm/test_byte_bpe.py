"""Test byte-level BPE against tiktoken, including the encode/decode round trip."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from lendlake.llm import byte_bpe, queries
from lendlake.llm.corpus import vocabulary_file
from lendlake.llm.perfect_hash import PerfectHash
from lendlake.llm.words import MemoizedFunction
from tests.llm.corpora import sample_texts
from tests.support import index_by_key, sample_dir


def load(name):
    ranks = byte_bpe.read_ranks(vocabulary_file(name))
    encoding = tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return (
        ranks,
        lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes(),
    )


def test_query_hashes_token_ids_and_decoded_bytes(spark):
    _, reference_encode = load("byte_bpe_50k.tiktoken")
    actual = index_by_key(
        queries.byte_bpe_round_trip(spark, sample_dir("sf0.001")), "doc_id"
    )
    for doc_id, text in sample_texts().items():
        id_bytes = reference_encode(text)
        expected = (
            doc_id,
            len(id_bytes) // 4,
            sha256(id_bytes).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        assert tuple(actual[doc_id].values()) == expected


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys = pa.array([b"key %d" % i * (i % 5 + 1) for i in range(size)])
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == table.find(keys).tolist() == list(range(size))
    assert table.find(pa.array([b"", b"key", b"key 0\x00"])).tolist() == [-1] * 3


@pytest.mark.parametrize("max_bytes, computed_count", [(1000, 3), (0, 4)])
def test_memoized_function_recomputes_only_after_eviction(max_bytes, computed_count):
    computed = []

    def compute_lengths(items):
        computed.extend(items)
        return pa.array(map(len, items.to_pylist()), pa.int64())

    memoized = MemoizedFunction(compute_lengths, max_bytes)
    assert memoized(pa.array([b"a", b"bb", b"a"])).to_pylist() == [1, 2, 1]
    assert memoized(pa.array([b"ccc", b"bb"])).to_pylist() == [3, 2]
    assert len(computed) == computed_count

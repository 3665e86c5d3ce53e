"""Test repeated-span removal against brute-force window counts, and suffix sorting against `sorted`."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest

from lendlake.llm import queries
from lendlake.llm.suffix_sort import PrefixHashes, sort_suffixes
from tests.llm.corpora import prose, sample_texts
from tests.support import sample_dir, collect_tuples


def brute_force_repeated_spans(texts, length):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\x01" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "length": len(run)} for run in runs]
        yield len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def test_query_matches_brute_force(spark):
    texts = sample_texts()
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, (size, spans, remaining) in zip(
            texts, brute_force_repeated_spans(texts.values(), 200)
        )
    ]
    assert sorted(
        collect_tuples(queries.repeated_passages(spark, sample_dir("sf0.001")))
    ) == sorted(expected)


# With base 1 the hash is just the sum of the bytes, which forces frequent collisions.
@pytest.mark.parametrize("hashes", [PrefixHashes(), PrefixHashes(base=1)])
def test_suffixes_are_sorted_even_if_hashes_collide(hashes):
    text = bytes(random.Random(5).choices(b"aaaab", k=3000))
    depth = 20
    starts = np.arange(len(text) - depth + 1)
    suffixes, equals_next = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % 3, depth, hashes
    )
    sort_keys = [(start % 3, text[start : start + depth]) for start in suffixes]
    assert sorted(suffixes) == list(starts) and sort_keys == sorted(sort_keys)
    assert equals_next.tolist() == [
        key == next_key for key, next_key in zip(sort_keys, [*sort_keys[1:], None])
    ]


def test_prefix_hashes_compute_longest_common_extensions():
    data = np.frombuffer(b"abracadabra abracadabrx abra" + b"." * 12, np.uint8)
    actual = (
        PrefixHashes()
        .load(data)
        .extension(np.array([0, 0, 0, 0, 3]), np.array([12, 24, 1, 0, 5]), 12)
    )
    assert actual.tolist() == [10, 4, 0, 12, 1]

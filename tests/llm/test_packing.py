"""Test document pieces against the tokenizers library, and check that packings are valid and near-optimal."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lendlake.llm import packing, queries
from lendlake.llm.corpus import END_ID, PACKING_TOKENIZER, vocabulary_file
from lendlake.llm.grouping_ga import Island
from tests.llm.corpora import sample_texts
from tests.support import records, sample_dir

LENGTHS_SCHEMA = "doc_id long, piece int, length long"


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(vocabulary_file(PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within `capacity`, and return the number of sequences."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def exact_fit_triples(num_bins):
    """Generate lengths that exactly fill `num_bins` bins of capacity 100, with three items per bin.

    Best-fit decreasing is known to miss this optimal packing.
    """
    rng = random.Random(7)
    pairs = [(rng.randint(38, 49), rng.randint(25, 27)) for _ in range(num_bins)]
    return [
        length
        for first, second in pairs
        for length in (first, second, 100 - first - second)
    ]


def test_query_packs_within_one_sequence_of_lower_bound(spark):
    actual = records(queries.packed_pieces(spark, sample_dir("sf0.01")))
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(sample_texts("sf0.01").items(), 4096)
    ]
    assert sorted(tuple(row.values())[:5] for row in actual) == sorted(expected)
    assert (
        validate_and_count_sequences(actual, 4096)
        <= -(-sum(row["length"] for row in actual) // 4096) + 1
    )


def test_best_packing_migrates_to_next_island():
    lengths = exact_fit_triples(10)
    island = {
        "pool": [0],
        "island": [packing.ISLANDS - 1],
        "items": [list(range(30))],
        "lengths": [lengths],
    }
    table = pa.table({**island, "population": pa.array([[]], pa.list_(pa.binary()))})
    source, migrant = packing._run_epoch(table, 100, 0).to_pylist()
    costs = [
        Island(np.array(lengths), 100).cost(np.frombuffer(genome, np.int32))
        for genome in source["population"]
    ]
    assert migrant["island"] == 0 and migrant["population"] == [
        source["population"][costs.index(min(costs))]
    ]


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="independently"):
        packing.WordEncoder(
            Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json")).to_str()
        )

"""Test near-duplicate grouping against a brute-force pairwise comparison of shingle sets."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lendlake.llm import queries, set_sketch
from lendlake.llm.arrays import mix64, lengths_to_offsets
from lendlake.llm.near_duplicates import Similarity
from tests.llm.corpora import split_lowercase_words, prose, sample_texts
from tests.support import sample_dir, collect_tuples

TRIGRAM_SIMILARITY = Similarity(3, Fraction(85, 100))


def brute_force_near_duplicates(texts, similarity):
    shingles, width = {}, similarity.shingle_words
    for doc_id, text in texts.items():
        words = split_lowercase_words(text)
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= similarity.threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if root == high else root
                for doc_id, root in component_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in component_ids.items()
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def build_sketches(*sets):
    return set_sketch.sketch(
        mix64(np.concatenate(sets).astype(np.uint64)),
        lengths_to_offsets([len(values) for values in sets]),
    )


def test_query_matches_brute_force(spark):
    actual = collect_tuples(queries.near_duplicate_groups(spark, sample_dir("sf0.001")))
    assert sorted(actual) == brute_force_near_duplicates(
        sample_texts(), TRIGRAM_SIMILARITY
    )


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = build_sketches(
        np.arange(3), np.arange(2, 5000), np.arange(5000), np.arange(0)
    )
    assert (set_sketch.merge(left, right) == union).all() and (
        set_sketch.merge(left, empty) == left
    ).all()


@pytest.mark.parametrize("shift", [0, 30, 100, 400, 1000])
def test_joint_estimate_approximates_jaccard_and_rejects_only_dissimilar_pairs(shift):
    registers = build_sketches(np.arange(1000), np.arange(shift, 1000 + shift))
    jaccard = (1000 - shift) / (1000 + shift)
    estimate = set_sketch.JointEstimate(
        registers[0], 1000, registers[1:], np.array([1000])
    )
    assert estimate.similarity[0] == pytest.approx(jaccard, abs=0.1)
    assert estimate.may_reach(0.85, 1e-6)[0] == (jaccard > 0.8)

"""Test the quality classifier's accuracy on held-out labels."""

import random
import zlib

import numpy as np
import pytest

from lendlake.llm import additive_model, queries
from tests.llm.corpora import prose, sample_rows, write_corpus
from tests.support import index_by_key, sample_dir, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_query_is_accurate_on_held_out_labels(spark):
    actual = index_by_key(queries.quality_scores(spark, sample_dir("sf0.1")), "doc_id")
    assert len(actual) == len(sample_rows("documents", "sf0.1"))
    for doc_id, row in actual.items():
        assert 0 <= row["score"] <= 1
        assert (row["predicted"], row["held_out"]) == (
            row["score"] >= 0.7,
            is_held_out(doc_id),
        )
    held_out_labels = [
        label
        for label in sample_rows("labels", "sf0.1")
        if is_held_out(label["doc_id"])
    ]
    for quality in (0, 1):
        predictions = [
            actual[label["doc_id"]]["predicted"]
            for label in held_out_labels
            if label["quality"] == quality
        ]
        assert predictions.count(quality) > 0.95 * len(predictions)


def test_scores_are_independent_of_held_out_labels_language_and_source(spark, tmp_path):
    docs = [
        {**row, "lang": None, "source": "other"} for row in sample_rows("documents")
    ]
    labels = [
        {**row, "quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in sample_rows("labels")
    ]
    scores_df = queries.quality_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    )
    assert sorted(collect_tuples(scores_df)) == sorted(
        collect_tuples(queries.quality_scores(spark, sample_dir("sf0.001")))
    )


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def accuracy(model):
        return ((model.probabilities(features[4000:]) > 0.5) == labels[4000:]).mean()

    pairwise, baseline = (
        additive_model.fit(features[:4000], labels[:4000], num_pairs)
        for num_pairs in (1, 0)
    )
    assert (
        (1, 3) in pairwise.tables
        and accuracy(pairwise) > 0.95
        and accuracy(baseline) < 0.6
    )

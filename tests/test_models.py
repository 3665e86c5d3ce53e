"""Tests for model accuracy on holdout sample data and model invariants on edge cases."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from lendlake.models import queries
from tests.support import records, sample_dir, collect_tuples

EDGE_CASE_START = date(2024, 3, 1)


def test_late_return_model_meets_auc_and_calibration_thresholds(spark):
    result = queries.predict_late_return(spark, sample_dir("sf0.01")).toPandas()
    is_late = result["is_late"]
    auc = (
        result["late_probability"].rank()[is_late].mean() - (is_late.sum() + 1) / 2
    ) / (~is_late).sum()
    assert auc >= 0.65
    assert result["late_probability"].mean() == pytest.approx(is_late.mean(), abs=0.05)


def split_reading_history(dataset, cutoff_date):
    book_ids = {book["book_id"] for book in dataset["books"]}
    member_ids = {member["member_id"] for member in dataset["members"]}
    train = defaultdict(set)
    holdout = defaultdict(set)
    for loan in dataset["borrowings"]:
        if loan["book_id"] in book_ids and loan["member_id"] in member_ids:
            (train if loan["borrow_date"] < cutoff_date else holdout)[
                loan["member_id"]
            ].add(loan["book_id"])
    return train, holdout


def validate_recommendations(result_df, dataset, history):
    candidates = set().union(*history.values())
    recommendations = defaultdict(list)
    for member, rank, book, score in sorted(collect_tuples(result_df)):
        recommendations[member].append((rank, book, score))
    active_ids = {
        member["member_id"] for member in dataset["members"] if member["is_active"]
    }
    assert recommendations.keys() == {
        member for member in active_ids & history.keys() if candidates - history[member]
    }
    for member, entries in recommendations.items():
        ranks, books, scores = zip(*entries)
        assert (
            len(set(books) & (candidates - history[member]))
            == len(books)
            == min(10, len(candidates - history[member]))
        )
        assert list(ranks) == list(range(1, len(books) + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
    return {
        member: {book for _, book, _ in entries}
        for member, entries in recommendations.items()
    }


def test_member_segments_have_low_within_cluster_variance(spark):
    result = queries.segment_members(spark, sample_dir("sf0.01")).toPandas()
    features = np.column_stack(
        [
            np.log1p(result["loan_count"]),
            np.log1p(result["idle_days"]),
            result["late_share"],
        ]
    )
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[result["segment"] == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == result["segment"]).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), result["segment"]].sum()
        <= 0.45 * (features**2).sum()
    )

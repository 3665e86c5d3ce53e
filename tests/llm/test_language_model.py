"""Test the language model against a recursive, dictionary-based modified Kneser-Ney reference."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lendlake.llm import language_model, queries
from lendlake.llm.hash_arrays import HashArrays
from tests.llm.corpora import split_lowercase_words, prose, sample_texts
from tests.support import index_by_key, records, sample_dir

START, END = 0, 1


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.words = Counter(ngram[-1] for ngram in counts.elements())
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for width in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
                if n[1] * n[k] * n[4]
            ]
            self.discounts[width] = (
                [0, *estimates]
                if len(estimates) == 3 and min(estimates) > 0
                else [0, 0.5, 1, 1.5]
            )
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                next_counts.total(),
                sum(
                    self.discounts[len(context) + 1][min(count, 3)]
                    for count in next_counts.values()
                ),
            )
            for context, next_counts in self.followers.items()
        }

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_lowercase_words(text) + [END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        if ngram[:-1] not in self.masses:
            return backoff_prob
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]][ngram[-1]],
            self.masses[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * backoff_prob
        ) / total

    def measures(self, text):
        ngrams = self.grams(text)
        smoothed_total = self.words.total() + len(self.words) + 1
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(ngram[-1] in self.words for ngram in ngrams),
            "base_score": pytest.approx(
                sum(
                    math.log10((self.words[ngram[-1]] + 1) / smoothed_total)
                    for ngram in ngrams
                ),
                1e-9,
            ),
            "score": pytest.approx(
                sum(math.log10(self.probability(ngram)) for ngram in ngrams), 1e-9
            ),
        }


def assert_metrics_match(actual, reference, texts):
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = reference.measures(text)
        assert {name: actual[doc_id][name] for name in expected} == expected


def test_reference_probabilities_sum_to_one():
    reference = ReferenceLanguageModel([prose(random.Random(1), 3000, 15)], 3)
    for context in [(START, START), ("w1", "w2"), ("new", "w2"), ("new", "new")]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "new"]
        ) == pytest.approx(1)


def test_query_fits_only_training_folds_and_beats_unigram_baseline_on_held_out_fold(
    spark,
):
    texts = sample_texts("sf0.01")
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out],
        language_model.ORDER,
    )
    actual = index_by_key(
        queries.language_model_scores(spark, sample_dir("sf0.01")), "doc_id"
    )
    assert_metrics_match(actual, reference, texts)
    assert {doc_id for doc_id, row in actual.items() if row["held_out"]} == held_out
    assert {row["train_tokens"] for row in actual.values()} == {reference.words.total()}
    assert (
        sum(
            actual[doc_id]["score"] - actual[doc_id]["base_score"]
            for doc_id in held_out
        )
        > 0
    )


def test_hash_arrays_return_common_and_rare_rows_and_zeros_for_missing_keys(tmp_path):
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=20_000, dtype=np.uint64)
    counts = rng.zipf(1.5, (2, 10_000))
    table = HashArrays(f"file:{tmp_path}", 2)
    table.write(0, keys[:10_000], counts)
    assert (
        table.lookup(np.zeros(20_000, int), keys) == np.hstack([counts, 0 * counts])
    ).all()
    with pytest.raises(FileNotFoundError):
        table.lookup(np.ones(1, int), keys[:1])

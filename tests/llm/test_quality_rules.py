"""Test the quality rules against reference counts computed in pure Python."""

import random
from collections import Counter

from lendlake.llm import queries
from lendlake.llm.quality_rules import apply_rules
from tests.llm.corpora import prose, sample_rows, sample_texts, split_words
from tests.support import index_by_key, sample_dir

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_query_matches_reference_counts_and_labels(spark):
    actual = index_by_key(queries.quality_rules(spark, sample_dir("sf0.01")), "doc_id")
    for doc_id, text in sample_texts("sf0.01").items():
        row, counts = actual[doc_id], reference_counts(text)
        assert tuple(row[name] for name in BASE_COUNTS) == counts
        assert row["base_failed"] == (
            counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])
    eval_labels = [
        label
        for label in sample_rows("labels", "sf0.01")
        if not actual[label["doc_id"]]["base_failed"]
    ]
    assert sum(
        actual[label["doc_id"]]["kept"] == label["quality"] for label in eval_labels
    ) > 0.95 * len(eval_labels)


def test_plan_has_no_shuffle_or_python_udf(spark):
    docs_df = spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet")
    plan = (
        apply_rules(docs_df)
        .filter("kept")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "UDF")
    )

"""A text quality classifier: an additive model of lookup tables over surface features of the full text."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm import additive_model
from lendlake.llm.additive_model import AdditiveModel
from lendlake.llm.arrays import (
    flat_bytes,
    hash_spans,
    list_array,
    concat_ranges,
    segment_sums,
)
from lendlake.llm.batches import derive_columns
from lendlake.llm.stop_words import STOP_WORDS
from lendlake.llm.words import (
    hash_words,
    is_uppercase,
    is_continuation,
    is_letter,
    is_space,
    lower_ascii,
    shingle_sets,
    word_spans,
)

MAX_TRAINING_ROWS = 50_000
# Minimum score for a document to be classified as high quality.
THRESHOLD = 0.7

_BYTES = np.arange(256, dtype=np.uint8)
# Byte masks for the features measured as a share of non-whitespace characters. Non-ASCII characters count as letters.
_BYTE_CLASSES = {
    "letter_share": is_letter(_BYTES) | (_BYTES >= 0xC0),
    "capital_share": is_uppercase(_BYTES),
    "digit_share": np.isin(_BYTES, list(b"0123456789")),
    "punctuation_share": np.isin(_BYTES, list(b".,;:")),
    "exclamation_share": np.isin(_BYTES, list(b"!?")),
    "symbol_share": np.isin(_BYTES, list(b"#*$%&|<>{}[]~^_=\\")),
}
FEATURES = (
    *_BYTE_CLASSES,
    *(
        "log_words",
        "log_words_per_line",
        "mean_word_length",
        "short_word_share",
        "stop_word_share",
    ),
    *("stutter_share", "distinct_word_share", "distinct_trigram_share"),
)


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit a model to the texts whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    At most `max_rows` texts are sampled, by id hash. Only the sampled ids are broadcast and only their
    features are collected. Other label values are ignored, rows are deduplicated, and conflicting labels
    resolve to the lower value. With no labels, every text scores `additive_model.PRIOR`.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )

    def featurize(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "features": list_array(
                extract_text_features(texts).ravel(),
                np.arange(len(texts) + 1) * len(FEATURES),
            )
        }

    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = derive_columns(
        labelled, "text", featurize, "features array<double>", ["doc_id", "quality"]
    ).distinct()
    sample = examples.orderBy(*sort_keys, "features").limit(max_rows).toArrow()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return additive_model.fit(features, sample["quality"].to_numpy())


def score(
    docs: DataFrame, model: AdditiveModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `carry` columns and `score`, the probability that its text is high quality.

    The score depends only on the text, so identical texts get the same score. A null text is treated as
    empty, with all features 0. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": model.probabilities(extract_text_features(texts))}

    return derive_columns(docs, "text", score_batch, "score double", carry)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURES` order."""
    data, offsets = flat_bytes(texts)
    starts, lengths, word_offsets = word_spans(data, offsets)
    words = hash_spans(lower_ascii(data), starts, lengths)
    word_counts = np.diff(word_offsets)
    bin_idx = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets))
    byte_counts = np.bincount(
        np.add(bin_idx, data, out=bin_idx), minlength=len(texts) * 256
    ).reshape(-1, 256)
    char_counts = byte_counts @ ~(is_space(_BYTES) | is_continuation(_BYTES))

    def mean_per_word(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(word_counts, 1)

    def distinct_ngram_share(width: int) -> np.ndarray:
        return np.diff(shingle_sets(words, word_offsets, width)[1]) / np.maximum(
            word_counts - width + 1, 1
        )

    stop_words, _ = hash_words(pa.array(STOP_WORDS))
    is_consecutive_repeat = (words == np.roll(words, 1)) & (
        concat_ranges(0, word_counts) > 0
    )
    features = {
        **{
            name: byte_counts @ byte_mask / np.maximum(char_counts, 1)
            for name, byte_mask in _BYTE_CLASSES.items()
        },
        "log_words": np.log1p(word_counts),
        "log_words_per_line": np.log1p(word_counts / (byte_counts[:, ord("\n")] + 1)),
        "mean_word_length": mean_per_word(char_counts),
        "short_word_share": mean_per_word(segment_sums(lengths <= 2, word_offsets)),
        "stop_word_share": mean_per_word(
            segment_sums(
                np.asarray(pc.is_in(words, pa.array(stop_words))), word_offsets
            )
        ),
        "stutter_share": mean_per_word(
            segment_sums(is_consecutive_repeat, word_offsets)
        ),
        "distinct_word_share": distinct_ngram_share(1),
        "distinct_trigram_share": distinct_ngram_share(3),
    }
    return np.column_stack([features[name] for name in FEATURES])

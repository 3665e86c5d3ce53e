"""An unpruned n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Each text is tokenised into ASCII-lowercased words plus an end token, and is left-padded with start tokens.

Training counts the words, assigns ids by frequency, and then shuffles once per order, from highest to
lowest. N-grams are sharded by context. Each shard's task writes its n-gram counts and context totals, and
emits a count of 1 for the suffix of each distinct n-gram, which yields the continuation counts of the next
lower order. A context made up only of frequent words could skew a shard, so its n-grams are *spread*
across shards by their own hash, and its totals are aggregated in a final shuffle. N-gram counts are never
collected to the driver.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.files import SharedPath
from lendlake.llm.arrays import (
    factorize,
    hash_columns,
    mix64,
    concat_ranges,
    segment_sums,
)
from lendlake.llm.batches import (
    MEGABYTE,
    derive_columns,
    map_batches,
    cache_per_worker,
    slice_batches,
)
from lendlake.llm.count_blocks import pack, sum_by_key, unpack
from lendlake.llm.hash_arrays import HashArrays, assign_shards
from lendlake.llm.words import hash_words
from lendlake.operators.frames import task_count, union_all
from lendlake.scratch import materialize_with_metrics, scratch_path, scratch_scope

ORDER = 3
TOKENS_PER_SHARD = 1_000_000
TEXT_BYTES = 4 * MEGABYTE

END_HASH = 0
UNKNOWN_ID, START_ID, FIRST_WORD_ID = range(3)
# Discounts for counts of 1, 2 and 3+, used when there is too little training data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BLOCKS_SCHEMA = "shard long, block binary, is_total boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Location and size metadata for a trained model's tables."""

    folder: str
    order: int
    train_tokens: int
    vocabulary_size: int
    word_shards: int
    gram_shards: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        metadata = json.loads(SharedPath(spark, f"{folder}/model.json").read_text())
        return cls(**{**metadata, "folder": SharedPath(spark, folder).absolute()})

    def score(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Score each row's full text without a shuffle, returning the `carry` columns and these metrics.

        - `n_tokens`, `n_known`: the number of tokens, and the number of those seen in training
        - `score`, `perplexity`: the log10 probability, and `10 ** (-score / n_tokens)`
        - `base_score`: the baseline log10 probability under a unigram model with add-one smoothing

        A null or empty text is a single end token. All out-of-vocabulary words share one extra vocabulary
        entry. Duplicate rows are scored separately.
        """
        get_scorer = cache_per_worker(
            docs.sparkSession,
            lambda fields: Scorer(LanguageModel(**fields)),
            asdict(self),
        )
        schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
        return derive_columns(
            docs,
            "text",
            lambda texts: get_scorer().measure(texts),
            schema,
            carry,
            TEXT_BYTES,
        )


def train(
    docs: DataFrame,
    order: int = ORDER,
    folder: str | None = None,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> LanguageModel:
    """Train a model on the `text` column and write it to a new `folder`, by default a session-scoped scratch path.

    Null texts are treated as empty, and rows are not deduplicated. With no input rows, every token has
    probability 1.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").alias("text"))
    model_dir = SharedPath(spark, folder or scratch_path(spark, "language-model"))
    if model_dir.children():
        raise FileExistsError(folder)

    with scratch_scope(spark):
        partial_counts = map_batches(texts, _count_words, "word long, count long")
        word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        vocab, metrics = materialize_with_metrics(
            word_counts, tokens=F.zeroifnull(F.sum("count")), words=F.count("*")
        )
        shard_counts = (
            max(1, math.ceil(metrics[name] / tokens_per_shard))
            for name in ("words", "tokens")
        )
        model = LanguageModel(
            model_dir.absolute(),
            order,
            metrics["tokens"],
            metrics["words"],
            *shard_counts,
        )
        word_blocks = map_batches(
            vocab, partial(_partition_words, model), _BLOCKS_SCHEMA
        )
        _apply_by_shard(
            _with_empty_shard_blocks(word_blocks, model.word_shards),
            partial(_store_words, model),
        ).collect()

    blocks = _with_empty_shard_blocks(
        map_batches(texts, partial(_count_ngrams, model), _BLOCKS_SCHEMA),
        model.gram_shards,
    )
    for width in range(order, 0, -1):
        blocks = _apply_by_shard(blocks, partial(_store_order, model, width))
    _apply_by_shard(blocks, partial(_store_totals, model)).collect()
    SharedPath(spark, f"{model.folder}/model.json").create_text(
        json.dumps(asdict(model))
    )
    return model


class _Route(NamedTuple):
    """Shard routing for each n-gram: context hash, n-gram hash, whether the context is spread, and shard id."""

    contexts: np.ndarray
    grams: np.ndarray
    is_spread: np.ndarray
    shards: np.ndarray


class _Tables:
    """Worker-side access to a model's lookup tables.

    - `words`: the id and count of each word.
    - `grams`: the count of each n-gram. Below the highest order this is the continuation count, the
      number of distinct words that precede it.
    - `contexts`: the sum of each context's n-gram counts, and how many of them are 1, 2 and 3+. Most
      contexts sum to 1 and are omitted, since every context is also an n-gram of the next lower order.
    - `totals`: the same statistics for spread contexts, plus the counts of counts 1 to 4, keyed by order.
    """

    def __init__(self, model: LanguageModel):
        self.model = model
        self.words = HashArrays(f"{model.folder}/words", 2)
        self.totals = HashArrays(f"{model.folder}/totals", 4)
        widths = range(1, model.order + 1)
        self.grams = {
            width: HashArrays(f"{model.folder}/grams-{width}", 1) for width in widths
        }
        self.contexts = {
            width: HashArrays(f"{model.folder}/contexts-{width}", 4) for width in widths
        }

    def tokens(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids and counts of the distinct words, each token's index into them, and per-text offsets."""
        hashes, offsets = _hash_tokens(texts)
        codes, unique_idx = factorize(hashes)
        ids, counts = self.words.lookup(
            assign_shards(hashes[unique_idx], self.model.word_shards),
            hashes[unique_idx],
        )
        return ids, counts, codes, offsets

    def longest_grams(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-order n-gram ending at each token, as one column of ids per token."""
        positions = concat_ranges(0, np.diff(offsets))
        lags = reversed(range(self.model.order))
        return np.stack(
            [np.where(positions < lag, START_ID, np.roll(ids, lag)) for lag in lags]
        )

    def route(self, ngrams: np.ndarray) -> _Route:
        """Assign n-grams to shards by context hash, or by n-gram hash if every context word is frequent.

        The cutoff rank is twice the shard count: from there on, a word has too few tokens to fill half a shard.
        """
        contexts = hash_columns(ngrams[:-1], ngrams.shape[1])
        hashes = mix64(contexts + ngrams[-1].view(np.uint64))
        is_spread = (ngrams[:-1] < FIRST_WORD_ID + 2 * self.model.gram_shards).all(
            axis=0
        )
        return _Route(
            contexts,
            hashes,
            is_spread,
            assign_shards(
                np.where(is_spread, hashes, contexts), self.model.gram_shards
            ),
        )

    def deal(self, ngrams: np.ndarray) -> pa.RecordBatch:
        """Count each distinct n-gram and pack the counts by shard. Sorting by first word reduces block size."""
        records = sum_by_key(ngrams, np.ones((1, ngrams.shape[1])))
        records = records.take(
            np.argsort(np.minimum(records[0], 0xFFFF).astype(np.uint16), kind="stable"),
            axis=1,
        )
        return _pack_blocks(records, self.route(records[:-1]).shards, is_total=False)

    def total_of(self, keys: np.ndarray) -> np.ndarray:
        return self.totals.lookup(assign_shards(keys, self.model.gram_shards), keys)


class Scorer(_Tables):
    """Scores texts on a worker."""

    def __init__(self, model: LanguageModel):
        super().__init__(model)
        counts_of_counts = self.total_of(np.arange(1, model.order + 1, dtype=np.uint64))
        self._discounts = {
            width: discounts(*column)
            for width, column in enumerate(counts_of_counts.T, 1)
        }

    def measure(self, texts: pa.Array) -> dict[str, np.ndarray]:
        ids, counts, codes, offsets = self.tokens(texts)
        n_outcomes = self.model.vocabulary_size + 1
        unigram_results = self._interpolate(
            ids[None], np.full(len(ids), 1 / n_outcomes), np.ones(len(ids), bool)
        )
        probabilities, is_seen = (values[codes] for values in unigram_results)
        ngrams = self.longest_grams(ids[codes], offsets)
        for width in range(2, self.model.order + 1):
            probabilities, is_seen = self._interpolate(
                ngrams[-width:], probabilities, np.roll(is_seen, 1)
            )

        lengths = np.diff(offsets)
        scores = segment_sums(np.log10(probabilities), offsets)
        return {
            "n_tokens": lengths,
            "n_known": segment_sums((counts > 0)[codes], offsets),
            "base_score": segment_sums(
                np.log10((counts + 1) / (self.model.train_tokens + n_outcomes))[codes],
                offsets,
            ),
            "score": scores,
            "perplexity": 10 ** (-scores / lengths),
        }

    def _interpolate(
        self,
        ngrams: np.ndarray,
        lower_order_probs: np.ndarray,
        is_context_seen: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the interpolated probability of each n-gram's last word, and whether the n-gram was seen."""
        width, route = len(ngrams), self.route(ngrams)
        codes, unique_idx = factorize(route.contexts)
        is_spread = route.is_spread[unique_idx]
        spread_idx = unique_idx[is_spread]
        local_idx = unique_idx[~is_spread]
        spread_stats = self.total_of(route.contexts[spread_idx])
        local_stats = self.contexts[width].lookup(
            route.shards[local_idx], route.contexts[local_idx]
        )
        local_stats[:2] += is_context_seen[local_idx] & (local_stats[0] == 0)

        discount = self._discounts[width]
        totals = np.empty(len(unique_idx))
        backoff_mass = np.empty(len(unique_idx))
        for mask, (total, n1, n2, n3_plus) in (
            (is_spread, spread_stats),
            (~is_spread, local_stats),
        ):
            # An unseen context backs off entirely to the next lower order.
            totals[mask] = total + (total == 0)
            backoff_mass[mask] = (
                discount[1] * n1
                + discount[2] * n2
                + discount[3] * n3_plus
                + (total == 0)
            )

        (counts,) = self.grams[width].lookup(route.shards, route.grams)
        smoothed = (
            counts
            - discount.take(counts, mode="clip")
            + backoff_mass.take(codes) * lower_order_probs
        )
        return smoothed / totals.take(codes), counts > 0


def discounts(*counts_of_counts: int) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    freqs = np.array(counts_of_counts)
    counts = np.arange(1, 4)
    if freqs.all():
        estimates = (
            counts
            - (counts + 1)
            * freqs[0]
            / (freqs[0] + 2 * freqs[1])
            * freqs[1:]
            / freqs[:-1]
        )
        if (estimates > 0).all():
            return np.array([0, *estimates])
    return np.array([0, *FALLBACK_DISCOUNTS])


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, offsets = hash_words(texts)
    return np.insert(word_hashes, offsets[1:], END_HASH), offsets + np.arange(
        len(offsets)
    )


def _pack_blocks(
    records: np.ndarray, shards: np.ndarray, is_total: bool
) -> pa.RecordBatch:
    shard_ids, blocks = pack(records, shards)
    return pa.record_batch(
        {
            "shard": shard_ids,
            "block": blocks,
            "is_total": np.full(len(shard_ids), is_total),
        }
    )


def _with_empty_shard_blocks(blocks: DataFrame, shard_count: int) -> DataFrame:
    """Add an empty block per shard, so that every shard file is written and a missing file is always an error."""
    shards = blocks.sparkSession.range(shard_count, numPartitions=1).toDF("shard")
    return union_all([blocks, shards.withColumn("is_total", F.lit(True))])


def _apply_by_shard(blocks: DataFrame, func: partial) -> DataFrame:
    partitioned = blocks.repartition(task_count(blocks.sparkSession), "shard")
    return partitioned.groupBy("shard").applyInArrow(
        lambda key, table: func(key[0].as_py(), table), _BLOCKS_SCHEMA
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", 2 * TEXT_BYTES):
        words, counts = pc.value_counts(
            _hash_tokens(batch["text"])[0].view(np.int64)
        ).flatten()
        yield pa.record_batch({"word": words, "count": counts})


def _partition_words(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = np.stack([column.to_numpy() for column in batch.columns])
        yield _pack_blocks(
            records,
            assign_shards(records[0].view(np.uint64), model.word_shards),
            is_total=False,
        )


def _store_words(model: LanguageModel, shard: int, blocks: pa.Table) -> pa.Table:
    """Write one vocabulary shard. Ids are interleaved across shards to approximate a global frequency ranking."""
    words, counts = unpack(blocks["block"], 2)
    sort_idx = np.lexsort((words, -counts))
    ids = FIRST_WORD_ID + shard + model.word_shards * np.arange(len(words))
    _Tables(model).words.write(
        shard, words[sort_idx].view(np.uint64), np.stack([ids, counts[sort_idx]])
    )
    return blocks.slice(0, 0)


def _count_ngrams(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tables = _Tables(model)
    for batch in slice_batches(batches, "text", TEXT_BYTES):
        ids, _, codes, offsets = tables.tokens(batch["text"])
        yield tables.deal(tables.longest_grams(ids[codes], offsets))


def _store_order(
    model: LanguageModel, width: int, shard: int, blocks: pa.Table
) -> pa.Table:
    """Write one shard of one n-gram order. Return the next lower order's blocks and all accumulated totals blocks."""
    tables = _Tables(model)
    partial_counts = unpack(blocks.filter(~pc.field("is_total"))["block"], width + 1)
    records = sum_by_key(partial_counts[:-1], partial_counts[-1:])
    ngrams, counts = records[:-1], records[-1]
    route = tables.route(ngrams)
    tables.grams[width].write(shard, route.grams, counts[None])

    def aggregate_by_context(mask: np.ndarray) -> np.ndarray:
        freqs = counts[mask]
        return sum_by_key(
            route.contexts[mask].view(np.int64)[None],
            [freqs, freqs == 1, freqs == 2, freqs > 2],
        )

    local_stats = aggregate_by_context(~route.is_spread)
    local_stats = local_stats[:, local_stats[1] > 1]
    tables.contexts[width].write(shard, local_stats[0].view(np.uint64), local_stats[1:])
    counts_of_counts = [
        width,
        *(np.count_nonzero(counts == count) for count in (1, 2, 3, 4)),
    ]
    totals = np.column_stack([aggregate_by_context(route.is_spread), counts_of_counts])
    output_batches = [
        _pack_blocks(
            totals,
            assign_shards(totals[0].view(np.uint64), model.gram_shards),
            is_total=True,
        )
    ]
    if width > 1:
        output_batches.append(tables.deal(ngrams[1:]))
    new_blocks = pa.Table.from_batches(output_batches)
    return pa.concat_tables(
        [new_blocks, blocks.filter(pc.field("is_total")).cast(new_blocks.schema)]
    )


def _store_totals(model: LanguageModel, shard: int, blocks: pa.Table) -> pa.Table:
    partial_totals = unpack(blocks["block"], 5)
    totals = sum_by_key(partial_totals[:1], partial_totals[1:])
    _Tables(model).totals.write(shard, totals[0].view(np.uint64), totals[1:])
    return blocks.slice(0, 0)

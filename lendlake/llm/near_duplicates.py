"""Near-duplicate detection using SetSketch locality-sensitive hashing (LSH), verified on full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match on a band of registers form a bucket, whose smallest id is its pivot. Buckets
   with the same pivot form a candidate group, so there is at most one row per document and band.
3. Candidate groups are split into blocks of bounded size. Within a task, pairs that are not yet connected
   are filtered by a likelihood estimate and then verified. The task emits only a spanning forest's edges.
4. If a multi-block group still has several connected components, the members outside the largest are
   compared with all other members, block by block, so no edge is lost however large the group is.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm import set_sketch
from lendlake.llm.arrays import (
    binary_array,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    segment_sums,
)
from lendlake.llm.batches import (
    MEGABYTE,
    derive_columns,
    map_batches,
    slice_batches,
    align_batches_to_groups,
)
from lendlake.llm.set_sketch import REGISTER, REGISTERS, JointEstimate
from lendlake.llm.words import hash_words, shingle_sets
from lendlake.operators.components import connected_components
from lendlake.operators.frames import broadcast_if_small, task_count
from lendlake.operators.lookups import join_summary
from lendlake.scratch import (
    materialize,
    materialize_and_clean_up,
    materialize_with_count,
    materialize_with_metrics,
)

# False negative rate of each filter (banding and estimation) for a pair exactly at the threshold.
# It drops steeply at higher similarities.
MISS_RATE = 1e-6
# A document's weight is its size in bytes plus `DOCUMENT_WEIGHT`, which bounds both bytes and pairs per block.
BLOCK_WEIGHT = 2 * MEGABYTE
DOCUMENT_WEIGHT = 2048

_TILE_KEYS = ["pivot", "left_block", "right_block"]


@dataclass(frozen=True)
class Similarity:
    """Match criteria: two documents match if their word shingle sets have Jaccard similarity >= `threshold`."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    @property
    def band_width(self) -> int:
        return set_sketch.band_width(float(self.threshold), MISS_RATE)


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` (whether
    the row has that id).

    Words are ASCII-lowercased, and shingles are compared by 64-bit hash. A text shorter than one shingle
    becomes a single shingle. A null, empty or blank text has no shingles and matches nothing. Rows with the
    same id remain separate rows, but are a single node in the graph. A row with a null id joins the
    component of an identical shingle set if one exists; otherwise its component is null and it is kept.
    """
    sketches = materialize(sketch_documents(docs, similarity.shingle_words))
    valid_sketches = sketches.filter(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    distinct_sets = valid_sketches.groupBy("digest", "n_shingles", "registers").agg(
        F.min("doc_id").alias("doc_id")
    )
    components = _find_components(
        docs,
        _find_candidate_groups(distinct_sets, similarity),
        similarity,
        block_weight,
    )

    representatives = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id")
    )
    component_by_digest = _with_component(representatives, components).select(
        "digest", "component"
    )
    component_id = F.coalesce("component", "doc_id")
    return sketches.join(component_by_digest, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows whose id is null or the smallest in their component, preserving all columns."""
    drop_ids = materialize_and_clean_up(
        docs.sparkSession,
        lambda: find_near_duplicates(docs, similarity)
        .filter(~F.col("kept"))
        .select("doc_id"),
    )
    return docs.join(
        broadcast_if_small(drop_ids, drop_ids.count()),
        docs["doc_id"] == drop_ids["doc_id"],
        "left_anti",
    )


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's `doc_id` with its shingle set's size (`n_shingles`), 128-bit `digest` and `registers`."""

    def sketch_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        shingles, offsets = shingle_sets(*hash_words(texts), shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        registers = binary_array(
            set_sketch.sketch(shingles, offsets), np.arange(len(offsets)) * REGISTERS
        )
        return {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "registers": registers,
        }

    inputs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return derive_columns(
        inputs,
        "text",
        sketch_batch,
        "n_shingles long, digest binary, registers binary",
        ["doc_id"],
        MEGABYTE // 2,
    )


def _find_candidate_groups(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the distinct (`pivot`, `doc_id`) pairs from all LSH buckets with at least two members."""
    band_bytes = similarity.band_width * REGISTER.itemsize
    bands = range(REGISTERS // similarity.band_width)
    band_keys = [
        F.xxhash64(
            F.lit(band), F.substring("registers", 1 + band * band_bytes, band_bytes)
        )
        for band in bands
    ]
    doc_buckets = sketches.select(
        "doc_id", F.explode(F.array(*band_keys)).alias("bucket")
    )
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    candidate_buckets = buckets.filter(F.col("size") > 1).drop("size")
    return (
        join_summary(doc_buckets, candidate_buckets, ["bucket"], "inner")
        .select("pivot", "doc_id")
        .distinct()
    )


def _find_components(
    docs: DataFrame, members: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Return the `component`, labelled by its smallest id, of each `node` with a verified match."""
    members, row_count = materialize_with_count(members)
    candidate_ids = broadcast_if_small(members.select("doc_id"), row_count)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    texts = texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    texts = materialize(
        texts.withColumn(
            "weight", F.octet_length("text").cast("long") + DOCUMENT_WEIGHT
        )
    )
    members = members.join(
        texts.groupBy("doc_id").agg(F.sum("weight").alias("weight")), "doc_id"
    )
    sizes = members.groupBy("pivot").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    members, metrics = materialize_with_metrics(
        join_summary(members, sizes, ["pivot"]), is_split=F.max("blocks") > 1
    )
    edges = materialize(
        _compare_tiles(_tiles_within_blocks(members), texts, similarity)
    )
    components = connected_components(edges)
    if not metrics["is_split"]:
        return components

    split_members = _with_component(members.filter(F.col("blocks") > 1), components)
    weights = split_members.groupBy("pivot", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = weights.groupBy("pivot").agg(
        F.max(F.struct("weight", "component")).alias("largest"), F.sum("weight")
    )
    other_weight = F.col("sum(weight)") - F.col("largest.weight")
    disconnected_groups = largest.filter(other_weight > 0).select(
        "pivot",
        F.col("largest.component").alias("main"),
        F.ceil(F.col("largest.weight") / block_weight).alias("main_blocks"),
        F.ceil(other_weight / block_weight).alias("other_blocks"),
    )
    tiles = _tiles_across_blocks(
        join_summary(split_members, disconnected_groups, ["pivot"], "inner")
    )
    cross_block_edges, row_count = materialize_with_count(
        _compare_tiles(tiles, texts, similarity)
    )
    return (
        connected_components(components.union(cross_block_edges))
        if row_count
        else components
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _hashed_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id"), F.col(block_count_col))


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Pair each block with itself. The pivot is replicated to every block to connect highly similar groups."""
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    doc_blocks = F.when(F.col("doc_id") == F.col("pivot"), all_blocks).otherwise(
        F.array(_hashed_block("blocks"))
    )
    exploded = members.withColumn("block", F.explode(doc_blocks))
    return exploded.withColumns(
        {
            "left_block": exploded.block,
            "right_block": exploded.block,
            "component": exploded.doc_id,
        }
    )


def _tiles_across_blocks(members: DataFrame) -> DataFrame:
    """Pair each block outside the main component with every block. The main component's blocks are numbered last."""
    is_main = F.col("component") == F.col("main")
    n_other = F.col("other_blocks")
    block = F.when(is_main, n_other + _hashed_block("main_blocks")).otherwise(
        _hashed_block("other_blocks")
    )
    partners = F.sequence(
        F.lit(0).cast("long"),
        F.when(is_main, n_other).otherwise(n_other + F.col("main_blocks")) - 1,
    )
    exploded = members.withColumn("block", block).withColumn(
        "partner", F.explode(partners)
    )
    tile_columns = {
        "left_block": F.least("block", "partner"),
        "right_block": F.greatest("block", "partner"),
    }
    return exploded.withColumns(tile_columns)


def _compare_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare the documents in each tile (a block or pair of blocks) and return edges between matching components."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(
            slice_batches(batches, "text", MEGABYTE // 2), _TILE_KEYS
        ):
            sets = _ShingleSets(batch["text"], similarity)
            old_labels = batch["component"].to_numpy()
            blocks = batch["block"].to_numpy()
            tile_keys = _, left_blocks, right_blocks = [
                batch[name].to_numpy() for name in _TILE_KEYS
            ]
            labels = old_labels.copy()
            for start, end in pairwise([*run_starts(*tile_keys), batch.num_rows]):
                rows = np.arange(start, end)
                left = rows[blocks[rows] == left_blocks[start]]
                right = rows[blocks[rows] == right_blocks[start]]
                for row in left:
                    if len(
                        matches := sets.linked(
                            row, right[(right > row) & (labels[right] != labels[row])]
                        )
                    ):
                        labels_to_merge = np.append(labels[matches], labels[row])
                        labels[rows[np.isin(labels[rows], labels_to_merge)]] = (
                            labels_to_merge.min()
                        )
            yield pa.record_batch(
                {
                    "node": old_labels[old_labels != labels],
                    "component": labels[old_labels != labels],
                }
            )

    with_texts = tiles.select(*_TILE_KEYS, "block", "doc_id", "component").join(
        texts.select("doc_id", "text"), "doc_id"
    )
    partitioned = with_texts.repartition(task_count(tiles.sparkSession), *_TILE_KEYS)
    sorted_tiles = partitioned.sortWithinPartitions(*_TILE_KEYS, "block", "doc_id")
    return map_batches(sorted_tiles, find_edges, "node long, component long")


class _ShingleSets:
    """Shingle sets and sketch registers for a batch of texts."""

    def __init__(self, texts: pa.Array, similarity: Similarity):
        shingles, self._offsets = shingle_sets(
            *hash_words(texts), similarity.shingle_words
        )
        self._sizes = np.diff(self._offsets)
        self._threshold = similarity.threshold
        self._registers = set_sketch.sketch(shingles, self._offsets)
        self._shingles, unique_idx = factorize(shingles)
        self._marks = np.zeros(len(unique_idx), bool)

    def linked(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` whose similarity to `row` meets the threshold. The cheapest filters run first."""
        size = self._sizes[row]
        sizes = self._sizes[candidates]
        candidates = candidates[
            self._reaches(np.minimum(size, sizes), np.maximum(size, sizes))
        ]
        if not len(candidates):
            return candidates
        estimate = JointEstimate(
            self._registers[row],
            size,
            self._registers[candidates],
            self._sizes[candidates],
        )
        candidates = candidates[estimate.may_reach(float(self._threshold), MISS_RATE)]

        row_shingles = self._shingles[self._offsets[row] : self._offsets[row + 1]]
        sizes = self._sizes[candidates]
        self._marks[row_shingles] = True
        intersection = segment_sums(
            self._marks[
                self._shingles[concat_ranges(self._offsets[candidates], sizes)]
            ],
            lengths_to_offsets(sizes),
        )
        self._marks[row_shingles] = False
        return candidates[self._reaches(intersection, size + sizes - intersection)]

    def _reaches(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (intersection > 0) & (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )

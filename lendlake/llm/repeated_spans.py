"""Exact removal of repeated passages (Lee et al., 2022), with many small suffix arrays in place of one huge one.

A *window* is a string of the minimum length. Its *anchor* is the smallest hash among its shorter
substrings of a fixed length, so equal windows have equal anchors. A *piece* is a run of consecutive
windows with one anchor.

1. Anchors are counted without moving any text. A piece whose anchor occurs only once holds no repeat.
2. The other pieces go to their anchor's task, which sorts their suffixes. It reports the *lone* windows,
   those that equal neither neighbour in the suffix array.
3. The windows of those pieces that are not lone are the repeated ones, and are cut from their documents.

Only a piece that occurs once can hold a lone window, so equal pieces are folded into one and never traced
back. The pieces of a crowded anchor are folded before they are shuffled, and cut again under longer
anchors, in the end one window each. That bounds every suffix array, however common a passage is.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.llm.arrays import (
    binary_array,
    factorize,
    flat_bytes,
    list_array,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from lendlake.llm.batches import (
    MEGABYTE,
    map_batches,
    slice_batches,
    align_batches_to_groups,
)
from lendlake.llm.expressions import column, exclude_columns
from lendlake.llm.suffix_sort import PrefixHashes, sort_suffixes
from lendlake.llm.words import is_continuation
from lendlake.operators.frames import task_count
from lendlake.operators.lookups import join_summary
from lendlake.scratch import materialize_with_metrics

MIN_LENGTH = 200
# An anchor is crowded if its pieces have more bytes than this.
SKEW_THRESHOLD_BYTES = MEGABYTE // 4
WINDOWS_PER_BLOCK = 1 << 16
WINDOWS_PER_PIECE = 1024

# A row is known by its id and a hash of its text, so that rows which share an id do not mix.
_ROW_KEYS = ["row_id", "row_hash"]
_RANGE_SCHEMA = "row_id long, row_hash int, first int, windows int"
_PIECE_SCHEMA = (
    "row_id long, row_hash int, first int, anchor long, copies long, data binary"
)
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start long, length long>>, remaining binary"
)

Batches = Iterator[pa.RecordBatch]


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    carry: Sequence[str] = ("doc_id",),
    crowded_bytes: int = SKEW_THRESHOLD_BYTES,
) -> DataFrame:
    """Remove every byte that lies in a string of `min_length` UTF-8 bytes which also starts somewhere else.

    Gives for each row the `carry` columns, `n_bytes`, the maximal removed `spans` and the `remaining` bytes.
    All occurrences go, also overlapping ones within a text, and no match crosses from one text into the next.
    With `whole_characters`, a character that is only partly covered stays, so what remains is valid UTF-8.

    A null text is empty. Every row is an occurrence, whatever its id: two equal rows remove each other.
    """
    result = StructType.fromDDL(_RESULT_SCHEMA)
    carried = exclude_columns(carry, result.names)
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("row_id"),
        F.hash("text").alias("row_hash"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
        *[column(name).alias(f"_{number}") for number, name in enumerate(carried)],
    )
    marks = map_batches(
        texts.select(*_ROW_KEYS, "data"),
        partial(_emit_piece_metadata, length=min_length),
        f"{_RANGE_SCHEMA}, anchor long, occurrences int",
    )
    anchors = marks.groupBy("anchor").agg(
        F.sum("occurrences").alias("total"),
        (F.sum(F.col("windows") + min_length - 1) > crowded_bytes).alias("is_crowded"),
    )
    shared = join_summary(
        marks, anchors.filter(F.col("total") > 1).drop("total"), ["anchor"], "inner"
    )
    piece = F.struct("first", "windows", "anchor", "is_crowded")
    lists = shared.groupBy(*_ROW_KEYS).agg(F.collect_set(piece).alias("pieces"))
    suspects, found = materialize_with_metrics(
        lists, is_crowded=F.bool_or(F.array_contains("pieces.is_crowded", True))
    )

    # Each use of this join reads all of its columns, so that they share one shuffle of the texts.
    joined = texts.join(suspects, _ROW_KEYS, "left")
    pieces = map_batches(
        joined,
        partial(_extract_pieces, length=min_length, crowded=False),
        _PIECE_SCHEMA,
    )
    if found["is_crowded"]:
        crowded = map_batches(
            joined,
            partial(_extract_pieces, length=min_length, crowded=True),
            _PIECE_SCHEMA,
        )
        pieces = pieces.unionByName(
            _split_skewed_anchors(crowded, min_length, crowded_bytes)
        )

    by_anchor = pieces.repartition(
        task_count(docs.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    lone = map_batches(
        by_anchor, partial(_find_unique_windows, length=min_length), _RANGE_SCHEMA
    )
    lone = lone.groupBy(*_ROW_KEYS).agg(
        F.collect_list(F.struct("first", "windows")).alias("lone")
    )
    schema = StructType(
        docs.select(*map(column, carried)).schema.fields + result.fields
    )
    cut = partial(
        _remove_spans,
        length=min_length,
        whole_characters=whole_characters,
        names=schema.names,
    )
    return map_batches(joined.join(lone, _ROW_KEYS, "left"), cut, schema)


def _split_skewed_anchors(
    pieces: DataFrame, length: int, crowded_bytes: int
) -> DataFrame:
    """The same windows in pieces whose anchors are not crowded."""

    def fold(rows: DataFrame) -> DataFrame:
        places = [F.min(name).alias(name) for name in (*_ROW_KEYS, "first")]
        return rows.groupBy("anchor", "data").agg(
            *places, F.sum("copies").alias("copies")
        )

    def cut_finer(rows: DataFrame, anchor_length: int) -> DataFrame:
        return fold(
            map_batches(
                rows,
                partial(_resplit_pieces, length=length, anchor_length=anchor_length),
                _PIECE_SCHEMA,
            )
        )

    finer = cut_finer(fold(pieces), length - length // 12)
    sizes = finer.groupBy("anchor").agg(
        (F.sum(F.length("data")) > crowded_bytes).alias("is_crowded")
    )
    crowded = sizes.filter("is_crowded").select("anchor")
    single_windows = cut_finer(
        join_summary(finer, crowded, ["anchor"], "left_semi"), length
    )
    return join_summary(finer, crowded, ["anchor"], "left_anti").unionByName(
        single_windows
    )


class _Pieces(NamedTuple):
    """Pieces: the row, first window, window count and anchor of each, and whether the anchor recurs inside."""

    rows: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def _split_into_pieces(
    strings: pa.Array, length: int, anchor_length: int, hashes: PrefixHashes
) -> Iterator[_Pieces]:
    """Divide all windows of the strings into pieces, a block of bytes at a time."""
    data, offsets = flat_bytes(strings)
    for begin in range(0, len(data) - length + 1, WINDOWS_PER_BLOCK):
        candidates = hashes.load(
            data[begin : begin + WINDOWS_PER_BLOCK + length - 1]
        ).of_windows(anchor_length)
        places = _leftmost_minima(candidates, length - anchor_length + 1)
        moves = run_starts(places)
        anchor_changes = moves[run_starts(candidates[places[moves]])]
        edges = np.concatenate(
            [anchor_changes, offsets - begin, offsets - begin - length + 1]
        )
        edges = np.unique(edges[(edges >= 0) & (edges < len(places))])
        parts = -(-np.diff(edges, append=len(places)) // WINDOWS_PER_PIECE)
        first = np.repeat(edges, parts) + WINDOWS_PER_PIECE * concat_ranges(0, parts)
        windows = np.diff(first, append=len(places))

        rows = np.searchsorted(offsets, begin + first, "right") - 1
        inside = begin + first + length <= offsets[rows + 1]
        rows = rows[inside]
        first = first[inside]
        windows = windows[inside]
        anchors = candidates[places[first]].view(np.int64)
        recurs = places[first] != places[first + windows - 1]
        yield _Pieces(rows, begin + first - offsets[rows], windows, anchors, recurs)


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every `width` consecutive hashes, the position of the first whose high half is smallest."""
    ranked = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        covered = covered + step
    return ranked.astype(np.uint32)


def _position_columns(
    batch: pa.RecordBatch, rows: np.ndarray, first: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    return {
        **{name: batch[name].take(rows) for name in _ROW_KEYS},
        "first": first.astype(np.int32),
    }


def _substrings(
    strings: pa.Array, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    data, offsets = flat_bytes(strings)
    view = memoryview(data)
    begins = offsets[rows] + starts
    joined = b"".join(
        [
            view[begin:end]
            for begin, end in zip(begins.tolist(), (begins + lengths).tolist())
        ]
    )
    return binary_array(np.frombuffer(joined, np.uint8), lengths_to_offsets(lengths))


def _emit_piece_metadata(batches: Batches, length: int) -> Batches:
    """Every piece without its bytes. `occurrences` is 2 if the anchor occurs twice or more in it, else 1."""
    hashes = PrefixHashes()
    for batch in slice_batches(batches, "data", MEGABYTE):
        for cuts in _split_into_pieces(batch["data"], length, length // 3 + 1, hashes):
            measures = {
                "windows": cuts.windows.astype(np.int32),
                "anchor": cuts.anchors,
            }
            occurrences = cuts.recurs + np.int32(1)
            yield pa.record_batch(
                {
                    **_position_columns(batch, cuts.rows, cuts.first),
                    **measures,
                    "occurrences": occurrences,
                }
            )


def _extract_pieces(batches: Batches, length: int, crowded: bool) -> Batches:
    """The listed pieces with their bytes: those of crowded anchors, or the others."""
    for batch in slice_batches(batches, "data", MEGABYTE):
        first, windows, anchors, is_crowded = (
            np.asarray(field) for field in batch["pieces"].flatten().flatten()
        )
        chosen = is_crowded == crowded
        rows = parent_indices(list_lengths(batch["pieces"]))[chosen]
        first = first[chosen]
        data = _substrings(batch["data"], rows, first, windows[chosen] + length - 1)
        contents = {
            "anchor": anchors[chosen],
            "copies": np.ones(len(rows), np.int64),
            "data": data,
        }
        yield pa.record_batch({**_position_columns(batch, rows, first), **contents})


def _resplit_pieces(batches: Batches, length: int, anchor_length: int) -> Batches:
    hashes = PrefixHashes()
    for batch in slice_batches(batches, "data", MEGABYTE):
        for cuts in _split_into_pieces(batch["data"], length, anchor_length, hashes):
            data = _substrings(
                batch["data"], cuts.rows, cuts.first, cuts.windows + length - 1
            )
            places = _position_columns(
                batch, cuts.rows, batch["first"].to_numpy()[cuts.rows] + cuts.first
            )
            contents = {
                "anchor": cuts.anchors,
                "copies": batch["copies"].take(cuts.rows),
                "data": data,
            }
            yield pa.record_batch({**places, **contents})


def _find_unique_windows(batches: Batches, length: int) -> Batches:
    """The runs of lone windows, from the suffix array of each anchor's distinct pieces."""
    hashes = PrefixHashes()
    for batch in align_batches_to_groups(
        slice_batches(batches, "data", MEGABYTE), ["anchor"]
    ):
        codes, examples = factorize(batch["data"])
        pieces = batch.take(examples)
        is_single = np.bincount(codes, batch["copies"].to_numpy()) == 1
        data, offsets = flat_bytes(pieces["data"])
        groups, _ = factorize(pieces["anchor"])
        windows = np.diff(offsets) - length + 1
        suffixes, equals_next = sort_suffixes(
            data,
            concat_ranges(offsets[:-1], windows),
            np.repeat(groups, windows),
            length,
            hashes,
        )

        unmatched = np.sort(suffixes[~(equals_next | np.roll(equals_next, 1))])
        rows = np.searchsorted(offsets, unmatched, "right") - 1
        lone = unmatched[is_single[rows]]
        rows = rows[is_single[rows]]
        runs = run_starts(rows, lone - np.arange(len(lone)))
        first = (
            pieces["first"].to_numpy()[rows[runs]] + lone[runs] - offsets[rows[runs]]
        )
        sizes = np.diff(runs, append=len(lone)).astype(np.int32)
        yield pa.record_batch(
            {**_position_columns(pieces, rows[runs], first), "windows": sizes}
        )


def _remove_spans(
    batches: Batches, length: int, whole_characters: bool, names: list[str]
) -> Batches:
    for batch in slice_batches(batches, "data", MEGABYTE):
        data, offsets = flat_bytes(batch["data"])
        starts, ends = _find_repeated_spans(batch, offsets, length)
        if whole_characters:
            starts, ends = _shrink_to_characters(data, starts, ends)

        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        stays = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        span_offsets = np.searchsorted(starts, offsets)
        remaining = binary_array(
            data[stays], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        )
        local_starts = starts - np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = list_array(
            pa.StructArray.from_arrays(
                [local_starts, ends - starts], ["start", "length"]
            ),
            span_offsets,
        )
        carried = [batch[name] for name in batch.schema.names if name.startswith("_")]
        yield pa.record_batch(
            [*carried, np.diff(offsets), spans, remaining], names=names
        )


def _find_repeated_spans(
    batch: pa.RecordBatch, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """The maximal spans of each text under windows that are in a listed piece and not lone, as flat positions."""
    positions, steps = [], []
    for name, step in (("pieces", 1), ("lone", -1)):
        first, windows = (
            field.to_numpy() for field in batch[name].flatten().flatten()[:2]
        )
        begins = np.repeat(offsets[:-1], list_lengths(batch[name])) + first
        positions += [begins, begins + windows]
        steps += [np.full(len(begins), step), np.full(len(begins), -step)]
    positions, slots = np.unique(np.concatenate(positions), return_inverse=True)
    repeated = np.flatnonzero(np.bincount(slots, np.concatenate(steps)).cumsum() > 0)
    starts = positions[repeated]
    ends = positions[repeated + 1] + length - 1

    is_first = np.ones(len(starts), bool)
    is_first[1:] = (starts[1:] > ends[:-1]) | np.isin(starts[1:], offsets)
    return starts[is_first], ends[np.roll(is_first, -1)]


def _shrink_to_characters(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_inside = np.append(is_continuation(data), False)
    for _ in range(3):
        starts = starts + is_inside[starts]
        ends = ends - is_inside[ends]
    return starts[starts < ends], ends[starts < ends]

"""Helpers for running vectorised code over DataFrames in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.llm.arrays import lengths_to_offsets, run_starts
from lendlake.llm.expressions import column, exclude_columns

Tool = TypeVar("Tool")

MEGABYTE = 1 << 20
# Estimated per-row overhead, so that slices of very short texts are also bounded.
ROW_BYTES = 256
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 * MEGABYTE


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` on large rows, setting the session's batch size limit to `ARROW_BATCH_BYTES` if unset."""
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, str(ARROW_BATCH_BYTES))
    return df.mapInArrow(func, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], data_col: str | int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that `data_col` stays under `max_bytes` per slice, excluding the slice's last row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[data_col]).fill_null(0).to_numpy() + ROW_BYTES
        )
        slice_starts = run_starts(lengths_to_offsets(row_sizes)[:-1] // max_bytes)
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no group spans two batches. Input must be sorted by the numeric `keys`."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        if last_group_start := run_starts(*(buffered[key].to_numpy() for key in keys))[
            -1
        ]:
            yield buffered.slice(0, last_group_start)
            buffered = buffered.slice(last_group_start)
    if buffered is not None:
        yield buffered


def derive_columns(
    df: DataFrame,
    source_col: str,
    func: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    carry: Sequence[str],
    max_bytes: int = MEGABYTE,
) -> DataFrame:
    """Compute the `schema` columns by applying `func` to slices of `source_col`, passing `carry` columns through."""
    derived_schema = StructType.fromDDL(schema)
    carry_cols = exclude_columns(carry, derived_schema.names)
    input_cols = [*carry_cols, *exclude_columns([source_col], carry_cols)]
    input_df = df.select(*map(column, input_cols))
    source_idx = [name.lower() for name in input_cols].index(source_col)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, source_idx, max_bytes):
            results = func(batch[source_idx])
            arrays = batch.columns[: len(carry_cols)] + [
                pa.array(results[name]) for name in derived_schema.names
            ]
            yield pa.record_batch(arrays, names=carry_cols + derived_schema.names)

    renamed_df = input_df.toDF(*[f"_{i}" for i in range(len(input_cols))])
    return map_batches(
        renamed_df,
        process_batches,
        StructType(input_df.schema.fields[: len(carry_cols)] + derived_schema.fields),
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Tool], source: Any
) -> Callable[[], Tool]:
    """Return a getter that lazily builds `factory(source)` once per Python worker, so its caches persist across tasks.

    `source` is broadcast. It must be plain data whose size does not depend on the corpus, such as a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_resource() -> Tool:
        state = broadcast_state.value
        if "tool" not in state:
            state["tool"] = factory(state["source"])
        return state["tool"]

    return get_resource

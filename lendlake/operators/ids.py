"""Deterministic sequential id generation without shuffling to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.scratch import materialize


def assign_sequential_ids(
    df: DataFrame,
    sequence_key: Column,
    order_by: Sequence[str],
    last_ids: Mapping[str, int],
    id_col: str = "new_id",
) -> tuple[DataFrame, dict[str, int]]:
    """Add sequential ids that continue from `last_ids`, and return the DataFrame and each sequence's new last id.

    `sequence_key` evaluates to a key of `last_ids`, or to null for a row that needs no id. Rows are sorted
    and materialized with their position in the partition, which keeps the ids stable across task retries.
    Only summary statistics per sequence and partition are collected, to compute the position-to-id offsets.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialize(
        df.withColumn("_sequence", sequence_key)
        .orderBy("_sequence", *order_by)
        .withColumns(position_cols)
    )
    partition_stats = (
        indexed.dropna(subset="_sequence")
        .groupBy("_sequence", "_slice")
        .agg(F.min("_place"), F.count("*"))
    )

    new_last_ids, offsets = dict(last_ids), {}
    for key, partition_id, first_position, row_count in sorted(
        partition_stats.collect()
    ):
        offsets.setdefault(key, {})[partition_id] = (
            new_last_ids[key] + 1 - first_position
        )
        new_last_ids[key] += row_count

    offset = F.lit(None).cast("long")
    for key, partition_offsets in offsets.items():
        offsets_sql = ", ".join(
            f"{partition_offsets.get(partition_id, 0)}L"
            for partition_id in range(max(partition_offsets) + 1)
        )
        offset = F.when(
            F.col("_sequence") == key, F.expr(f"array({offsets_sql})[_slice]")
        ).otherwise(offset)
    return (
        indexed.select(*df.columns, (F.col("_place") + offset).alias(id_col)),
        new_last_ids,
    )

"""Many-to-one joins that handle skew by splitting hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.frames import repartition_by_key, tasks_for
from lendlake.scratch import materialize

SALT_BUCKETS_PER_TASK = 8


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a `summary` that was aggregated or joined on the same keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, but
    such a summary reuses its existing partitioning. Wrapping the keys in a one-element array hides that
    partitioning from the planner and forces the summary, which has one row per key, to shuffle again.
    """
    reshuffled_summary = summary.select(
        F.inline(F.array(F.struct(*keys))),
        *[name for name in summary.columns if name not in keys]
    )
    return df.join(reshuffled_summary, list(keys), how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, id_col: str, row_count: int
) -> DataFrame:
    """Inner join `df` to `lookup_df`, salting hot keys and scaling the partition count with the estimated `row_count`.

    Rows with a hot key are salted by a hash of `id_col`. Only the lookup rows for hot keys are replicated.
    """
    bucket_size = max(row_count, 1) / (
        SALT_BUCKETS_PER_TASK * tasks_for(df.sparkSession, row_count)
    )
    bucket_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / bucket_size).cast("int").alias("_shares")
    )
    hot_keys = materialize(bucket_counts.filter(F.col("_shares") > 1))
    num_buckets = F.coalesce("_shares", F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "_share", F.pmod(F.hash(id_col), num_buckets)
    )
    replicated = lookup_df.join(hot_keys, key, "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted, replicated = (
        repartition_by_key(side.drop("_shares"), row_count, key, "_share")
        for side in (salted, replicated)
    )
    return salted.join(replicated, [key, "_share"]).drop("_share")


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose `key` exists in `lookup_df`, which must be unique on `key`."""
    flagged_keys = lookup_df.select(key, F.lit(True).alias(flag_col))
    return df.join(flagged_keys, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def flag_first(
    df: DataFrame,
    key: str,
    order_col: str,
    flag_col: str,
    condition: Column | None = None,
    excluded_keys: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean `flag_col` marking the first row for each key, ordered by `order_col`.

    Only rows that satisfy `condition` are considered, and keys in `excluded_keys` are never flagged. `order_col`
    must be unique. The first rows are joined back on it, so a hot key only goes through a partial aggregation.
    """
    first_rows = (
        (df if condition is None else df.filter(condition))
        .groupBy(key)
        .agg(F.min(order_col).alias(order_col))
    )
    if excluded_keys is not None:
        first_rows = first_rows.join(
            excluded_keys.select(key).distinct(), key, "left_anti"
        )
    return flag_matches(df, first_rows, order_col, flag_col)


def exclude_logged_keys(df: DataFrame, log_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in `log_df`.

    Keys increase over time, so pushing the incoming key range down to the scan skips most of a large log.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return df.join(
        log_df.filter(F.col(key).between(F.lit(min_key), F.lit(max_key))),
        key,
        "left_anti",
    )

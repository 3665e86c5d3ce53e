"""Utilities for creating, combining and partitioning DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BROADCAST_IDS = 1_000_000
ROWS_PER_TASK = 1_000_000


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def date_range(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Return one row per day from `start_date` to `end_date`, inclusive."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(date_col)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, for work that is much larger than its input and must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(
    spark: SparkSession, row_count: int, rows_per_task: int | None = None
) -> int:
    """Return the number of tasks needed to use every core and average at most `rows_per_task` rows per task."""
    return max(
        spark.sparkContext.defaultParallelism,
        -(-row_count // (rows_per_task or ROWS_PER_TASK)),
    )


def repartition_by_key(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated `row_count`. Keys must not be skewed.

    An aggregation or join on these keys then needs no further shuffle. By default, Spark sizes tasks by
    compressed bytes and partially aggregates each whole input split, which can use gigabytes of memory.
    """
    return df.repartition(tasks_for(df.sparkSession, row_count), *keys)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def broadcast_if_small(ids: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to `ids` if `row_count` is at most BROADCAST_IDS. Larger inputs use a shuffle join."""
    return F.broadcast(ids) if row_count <= BROADCAST_IDS else ids


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `top_n` rows of each group, with a 1-based row number in `rank_col`.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most `top_n` rows of a
    skewed group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= top_n)

"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

import pytest
from pyspark.sql import functions as F
from lendlake.operators.lookups import join_summary
from lendlake.registry import QUERIES
from lendlake.sources.parquet import write_snapshot

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("reports", "quality")
]

# Lower Spark's size thresholds so that it treats the test data as large.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_executed_plan(df, run=False):
    if run:
        df.toArrow()
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_summary_allows_skew_join_optimization_for_hot_key(spark, configure):
    configure(LARGE_DATA_SETTINGS)
    skewed_df = spark.range(30_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    summary_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    assert "skew=true" not in get_executed_plan(
        skewed_df.join(summary_df, "key", "left"), run=True
    )
    assert "skew=true" in get_executed_plan(
        join_summary(skewed_df, summary_df, ["key"]), run=True
    )

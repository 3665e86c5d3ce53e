"""Intermediate tables, kept under `spark.checkpoint.dir` so that they outlive any executor."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lendlake.files import OwnedFolder

_application_folders: dict[tuple[str, str], OwnedFolder] = {}
_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to the system temp directory only in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> OwnedFolder:
    root = get_shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = OwnedFolder(spark, root, "lendlake")
        _application_folders[key].remove_at_exit()
    return _application_folders[key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing `scratch_scope` (or otherwise the application) exits."""
    folder = _scope.get() or _get_application_folder(spark)
    return f"{folder.location}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit."""
    folder = OwnedFolder(spark, _get_application_folder(spark).location, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to Parquet.

    A Parquet table, unlike an RDD checkpoint, lets downstream steps prune columns and plan joins
    from its actual size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute whole-table aggregate metrics in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *aggregates)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass."""
    materialized, metrics = materialize_with_metrics(df, count=F.count("*"))
    return materialized, metrics["count"]

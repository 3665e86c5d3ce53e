"""Helpers for collecting per-stage task counts and shuffle metrics from Spark jobs."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_received: int
    rows_sent: int
    bytes_sent: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run `action` and return metrics for its completed stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job).stageIds
    }
    attempts = [
        store.lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id)
    ]
    return [
        StageMetrics(
            stage.numTasks(),
            stage.shuffleReadRecords(),
            stage.shuffleWriteRecords(),
            stage.shuffleWriteBytes(),
        )
        for stage in attempts
        if stage.numCompleteTasks()
    ]

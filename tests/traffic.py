"""Helpers for collecting shuffle and input metrics from Spark stages."""

from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    result: Any
    n_bytes: int
    n_rows: int


def measure_shuffle(spark: SparkSession, action: Callable[[], Any]) -> ShuffleMetrics:
    """Run `action` and return its result with the shuffle bytes and rows written by its stages."""
    result, stages = _run_with_stage_metrics(spark, action)
    n_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    return ShuffleMetrics(
        result, n_bytes, sum(stage.shuffleWriteRecords() for stage in stages)
    )


def count_rows_read(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run `action` and return the number of input rows its stages read. A cached batch counts as one row."""
    _, stages = _run_with_stage_metrics(spark, action)
    return sum(stage.inputRecords() for stage in stages)


def _run_with_stage_metrics(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, list]:
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    result = action()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {
        stage_id
        for job in jobs
        if job
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return result, [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]

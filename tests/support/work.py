"""Collect Spark shuffle and input metrics for a block of code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    shuffled_bytes: int = 0
    rows_read: int = 0


def _get_shuffle_write_bytes(spark: SparkSession) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def _count_rows_read(spark: SparkSession, job_tag: str) -> int:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    job_ids = context.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield job metrics that are populated when the block exits. Requires a local Spark session."""
    metrics = JobMetrics()
    initial_shuffle_bytes = _get_shuffle_write_bytes(spark)
    job_tag = uuid.uuid4().hex
    spark.sparkContext.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        spark.sparkContext.removeJobTag(job_tag)
    metrics.shuffled_bytes = _get_shuffle_write_bytes(spark) - initial_shuffle_bytes
    metrics.rows_read = _count_rows_read(spark, job_tag)

"""Runs streaming analytics jobs by name against a lake's topics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickermere.datasets import Dataset
from tickermere.lake import Lake
from tickermere.sources.topics import to_rejects
from tickermere.streaming.job import ChunkedStreamJob, default_step_bytes
from tickermere.streaming.monitoring import (
    HotKeyTracker,
    RejectRecovery,
    TopicHealthMonitor,
)
from tickermere.streaming.quotes import (
    ArrivalStates,
    Deduplication,
    HourlyBars,
    PriceAlerts,
    ScrapeSessions,
)

_DAILY_JOBS = {"deduplicate": Deduplication, "bars": HourlyBars}
_KEYED_JOBS = {
    "alerts": PriceAlerts,
    "sessions": ScrapeSessions,
    "arrivals": ArrivalStates,
}
_CONTRACT_JOBS = {"health": TopicHealthMonitor, "recovery": RejectRecovery}
JOB_NAMES = (*_DAILY_JOBS, *_KEYED_JOBS, *_CONTRACT_JOBS, "hot-keys")


def watch(
    lake: Lake, dataset: Dataset, job_name: str, every: str | None = None
) -> DataFrame:
    """Run a job from its checkpoint and return its result. If ``every`` sets a trigger interval, run indefinitely."""
    spark = lake.spark
    folder = lake.job_folder(job_name, dataset)
    if job_name == "hot-keys":
        job = HotKeyTracker(spark, folder, dataset.key)
    elif job_name in _CONTRACT_JOBS:
        job = _CONTRACT_JOBS[job_name](spark, folder, dataset)
    elif job_name in _KEYED_JOBS:
        job = _KEYED_JOBS[job_name](spark, folder, lake.buckets)
    else:
        job = _DAILY_JOBS[job_name](spark, folder)
    max_bytes = None if isinstance(job, ChunkedStreamJob) else default_step_bytes(spark)
    messages = lake.topic(dataset.name).read_stream(max_bytes)
    if job_name == "arrivals":
        job.start_from(lake.raw(dataset).read())
    if job_name == "recovery":
        messages = job.both(
            to_rejects(lake.topic(dataset.fallback_topic).read_stream(max_bytes)),
            messages,
        )
    job.start(messages, every).awaitTermination()
    return job.result()

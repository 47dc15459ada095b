"""Simulate executor loss in a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

POLL_INTERVAL_SECONDS = 0.005


@contextmanager
def losing_shuffles(spark: SparkSession, pause_seconds: float = 0.3) -> Iterator[None]:
    """Repeatedly unregister all shuffle output while jobs run, and assert that at least one stage was retried.

    Each job is disrupted at most once to stay within Spark's stage attempt limit.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def inject_shuffle_loss() -> set[int]:
        affected_jobs: set[int] = set()
        while not stop_event.wait(POLL_INTERVAL_SECONDS):
            if (
                active_jobs := set(status_tracker.getActiveJobsIds())
            ) and not active_jobs & affected_jobs:
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_jobs |= active_jobs
                stop_event.wait(pause_seconds)
        return affected_jobs

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    jobs = filter(
        None,
        map(
            status_tracker.getJobInfo,
            range(min(future.result()), max(future.result()) + 1),
        ),
    )
    stages = filter(
        None,
        (status_tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds),
    )
    assert any(
        stage.currentAttemptId for stage in stages
    ), "no stage had to be run again"

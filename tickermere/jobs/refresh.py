"""Refresh job that builds processed tables from the raw zone."""

from __future__ import annotations

import json
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickermere.datasets import Dataset
from tickermere.functions.sql_text import literal, quoted
from tickermere.functions.stored_text import serialize_value
from tickermere.lake import Lake
from tickermere.operators.latest import latest_per_key

REFRESH_INTERVAL_SECONDS = 300
JOB_CONFIG = "refresh"

# A job takes the raw rows, the key, the time field and any job-specific arguments, and returns the rows to publish.
Job = Callable[..., DataFrame]


def configure_job(lake: Lake, dataset: Dataset, job: Job, **arguments: object) -> None:
    """Save an importable job and its arguments to ``config/refresh/<table>.json`` for all subsequent refreshes."""
    config = {"job": f"{job.__module__}:{job.__qualname__}", "arguments": arguments}
    lake.config(JOB_CONFIG).write_text(
        f"{dataset.table_name}.json", json.dumps(config, indent=2)
    )


def load_job_config(lake: Lake, dataset: Dataset) -> tuple[Job, dict[str, object]]:
    """Load a dataset's configured job and arguments. The default job keeps the latest rows per key."""
    folder = lake.config(JOB_CONFIG)
    filename = f"{dataset.table_name}.json"
    if filename not in folder.glob("*.json"):
        return latest_per_key, {}
    config = json.loads(folder.read_text(filename))
    return pkgutil.resolve_name(config["job"]), config.get("arguments", {})


def rows_with_value(
    rows: DataFrame, key: str, time: str, *, field: str, value: object
) -> DataFrame:
    """Refresh job that keeps all rows where ``field`` equals ``value``, regardless of timestamp."""
    return rows.where(F.col(quoted(field)) == value)


def _build_processed_table(
    lake: Lake,
    dataset: Dataset,
    job: Job | None = None,
    lineage: Sequence[str] = (),
    **arguments: object,
) -> DataFrame:
    job, configured_args = (job, {}) if job else load_job_config(lake, dataset)
    return job(
        lake.raw(dataset).read(lineage),
        dataset.key,
        dataset.time_field,
        **configured_args | arguments,
    )


def publish_processed(
    lake: Lake,
    dataset: Dataset,
    job: Job | None = None,
    *,
    lineage: Sequence[str] = (),
    **arguments: object,
) -> DataFrame:
    """Overwrite the processed table with the output of ``job`` (default: :func:`load_job_config`) and read it back.

    ``lineage`` lists the lineage columns to retain, such as ``message_id``.
    """
    return lake.processed(dataset).replace(
        _build_processed_table(lake, dataset, job, lineage, **arguments)
    )


def refresh(
    lake: Lake,
    source: str,
    dataset: str,
    key: str | None = None,
    job: Job | None = None,
    **arguments: object,
) -> DataFrame:
    """Refresh the table ``source.dataset`` using its stored contract."""
    return publish_processed(lake, lake.dataset(source, dataset, key), job, **arguments)


def refresh_all(
    lake: Lake, jobs: Mapping[str, Job] | None = None
) -> list[tuple[Dataset, DataFrame]]:
    """Refresh the table of every dataset with an active contract. ``jobs`` overrides configured jobs by table name."""
    return [
        (
            dataset,
            publish_processed(lake, dataset, (jobs or {}).get(dataset.table_name)),
        )
        for dataset in lake.datasets_in_force()
    ]


def summarize_retained_rows(tables: Iterable[tuple[Dataset, DataFrame]]) -> DataFrame:
    """Count the rows retained by :func:`refresh_all`, grouped by table, key and timestamp."""
    key_dfs = [
        df.selectExpr(
            f"{literal(dataset.table_name)} AS table_name",
            f"{serialize_value(quoted(dataset.key), dataset.schema[dataset.key].dataType)} AS key_value",
            f"{quoted(dataset.time_field)} AS process_date",
        )
        for dataset, df in tables
    ]
    retained_df = reduce(DataFrame.unionByName, key_dfs)
    return retained_df.groupBy(*retained_df.columns).agg(
        F.expr("count(*) AS kept_rows")
    )


def refresh_while(
    ingestion: StreamingQuery,
    lake: Lake,
    dataset: Dataset,
    every_seconds: float = REFRESH_INTERVAL_SECONDS,
) -> DataFrame:
    """Refresh the table periodically while the ingestion query is running, and once more after it terminates.

    Refreshes only see complete micro-batches, and queries only see complete refreshes.
    """
    table = lake.processed(dataset)
    while True:
        terminated = ingestion.awaitTermination(every_seconds)
        published_df = table.replace(_build_processed_table(lake, dataset))
        if terminated:
            return published_df

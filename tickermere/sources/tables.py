"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

import posixpath
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickermere.sources.files import escape_glob

REPARTITION_ROWS = 2000


def table_path(folder: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. If a schema is given, columns are matched by name and missing ones are null."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read a table in place as a stream. By default, each micro-batch processes all new files.

    ``max_bytes`` splits a backlog across micro-batches. Files are unordered, so use it only for order-independent jobs.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    # A streaming source must be a directory or a glob pattern, and this pattern also matches a single file.
    pattern = posixpath.join(escape_glob(parent), f"{{{escape_glob(name)}}}")
    options = {
        "recursiveFileLookup": True,
        **({"maxBytesPerTrigger": max_bytes} if max_bytes else {}),
    }
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def spread(df: DataFrame) -> DataFrame:
    """Repartition evenly, to at least the shuffle partition count, before work that costs far more than the shuffle.

    Pages compress well and vary widely in length, so parse times for equal file splits can differ by minutes. Each task
    gets at most about ``REPARTITION_ROWS`` rows, which also bounds Python worker batches regardless of session config.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, ceil(df.count() / REPARTITION_ROWS)))

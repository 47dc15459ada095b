"""Execution helpers for the corpus operators: Arrow batching, broadcasts, joins and shuffles."""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickermere.functions.sql_text import quoted
from tickermere.llm.arrays import to_binary_array, run_starts
from tickermere.llm.sieve import CAPACITY, split_by_bloom_filter
from tickermere.operators.joins import null_safe_join
from tickermere.session import materialize

SLICE_BYTES = 2 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch includes the row that exceeds this size, so it usually still fits in a 4 MiB buffer.
BATCH_BYTES = 4_000_000
BROADCAST_BYTES = 32 << 20
_RESULT_COL = "_computed_result"


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(quoted(column)).cast("string"), F.lit("")).cast("binary")


def split_batch(
    batch: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Recursively halve a batch until each slice is one row or fits in ``max_bytes``, to bound memory usage."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from split_batch(batch[: len(batch) // 2], max_bytes)
        yield from split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless the session already configures a size.

    By default a batch can reach 64 MiB, and a task holds several copies of it off-heap. Spark reads the setting at
    execution time, so it must remain set on the session.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_task_slices(
    batches: Iterator[pa.Array | pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield slices of a task's batches using ``split_batch``.

    Unused memory from earlier tasks' models is released at the start, and this task's own at the end.
    """
    release_memory()
    for batch in batches:
        yield from split_batch(batch, max_bytes)
    release_memory()


def with_arrow_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    compute: Callable,
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` with one Arrow array per input.

    Only the inputs are serialized to Python, so the other columns may have any type and Catalyst can still prune them.
    """
    limit_arrow_batch_size(rows.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_task_slices(batches, max_bytes):
            columns = [
                pa.array(column, field.type)
                for column, field in zip(compute(*batch.flatten()), arrow_type)
            ]
            yield pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each filter on its result.
    udf = F.arrow_udf(process_batches, result_schema).asNondeterministic()
    arguments = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    computed = rows.withColumn(_RESULT_COL, udf(arguments))
    return computed.withColumns(
        {name: F.col(_RESULT_COL)[name] for name in result_schema.names}
    ).drop(_RESULT_COL)


class _PickleByValue:
    """Pickles an object with its code and unpickles as that object. A plain broadcast needs the package on executors."""

    def __init__(self, content: object) -> None:
        self.content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.content),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def join_document_attributes(
    documents: DataFrame,
    attributes: DataFrame,
    keys: Sequence[str],
    how: str,
    row_bytes: str = "64",
) -> DataFrame:
    """Join ``documents`` to ``attributes``, which has one row per key, choosing the join strategy by size.

    The attributes are materialized and sized with the SQL expression ``row_bytes``. Up to ``BROADCAST_BYTES``, they are
    broadcast to avoid shuffling the texts. Above that, only texts that pass a Bloom filter on the join keys are
    shuffled, or all texts if the keys would saturate the filter. Every strategy returns the same rows.
    """
    attributes = materialize(attributes)
    row_count, total_bytes = attributes.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes}), 0)"
    ).first()
    if total_bytes <= BROADCAST_BYTES:
        return null_safe_join(documents, F.broadcast(attributes), keys, how)
    if row_count > CAPACITY:
        return null_safe_join(documents, attributes, keys, how)
    candidates, unmatched = split_by_bloom_filter(
        documents, attributes, keys, row_count
    )
    joined = null_safe_join(candidates, attributes, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_hash_groups(spark: SparkSession, total: int | None, per_group: int) -> int:
    """Return how many hash groups of about ``per_group`` cover ``total``, with at least one per shuffle partition."""
    return max(get_shuffle_partitions(spark), -(-(total or 0) // per_group))


def pack_shuffle_records(
    addresses: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack small records for a shuffle: one row per ``address``, with each column's values in one binary field."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    addresses = addresses[order]
    starts = run_starts(addresses)
    offsets = np.append(starts, len(order))
    packed = {
        name: to_binary_array(values[order], offsets).cast(pa.binary())
        for name, values in columns.items()
    }
    return {"address": pa.array(addresses[starts].astype(np.int64)), **packed}

"""Sizes partitions by data volume, since adaptive query execution only sees compressed bytes and adds no partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.functions.sql_text import quote_identifiers

# A numeric value takes 8 bytes in a sort or hash table, so this is about 128 MB for rows without long strings.
VALUES_PER_TASK = 16_000_000
# Only add a partition for an idle core if it would get about this fraction of VALUES_PER_TASK or more.
MIN_MEMORY_FRACTION = 1 / 16


def estimate_num_partitions(df: DataFrame, row_count: int | None = None) -> int:
    """Estimate a partition count at which each partition fits in memory. Pass ``row_count`` to skip counting rows."""
    full_partitions = (
        (df.count() if row_count is None else row_count)
        * len(df.columns)
        / VALUES_PER_TASK
    )
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(full_partitions / MIN_MEMORY_FRACTION),
    )
    return max(1, parallelism, ceil(full_partitions))


def repartition_evenly(
    df: DataFrame,
    group_expr: str,
    group_sizes: Mapping[int, int],
    hash_cols: Sequence[str],
) -> DataFrame:
    """Repartition into equal-sized ranges ordered by the group ID ``group_expr``, using known ``group_sizes``.

    Unlike ``repartitionByRange``, this does not evaluate the full input an extra time for sampling. A group that spans
    a partition boundary is split by a hash of ``hash_cols``. The sizes are broadcast, so the number of groups must be
    bounded. They only affect balance: rows of a group with no known size are hashed across all partitions.
    """
    group_ids = sorted(group_sizes)
    row_counts = [group_sizes[group_id] for group_id in group_ids]
    *offsets, total_rows = accumulate(row_counts, initial=0)
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_group": group_ids, "_start": offsets, "_size": row_counts}),
        "_group bigint, _start bigint, _size bigint",
    )
    num_partitions = estimate_num_partitions(df, total_rows)
    hash_expr = f"xxhash64({quote_identifiers(hash_cols)})"
    partition_expr = f"coalesce((_start + pmod({hash_expr}, _size)) div {max(1, ceil(total_rows / num_partitions))}, pmod({hash_expr}, {num_partitions}))"
    return (
        df.join(F.broadcast(offsets_df), F.expr(f"{group_expr} = _group"), "left")
        .selectExpr(
            "* EXCEPT (_group, _start, _size)", f"int({partition_expr}) AS _task"
        )
        .repartitionById(num_partitions, "_task")
        .drop("_task")
    )

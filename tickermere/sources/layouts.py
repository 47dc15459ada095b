"""Bucketing expressions and partition pruning. A bucket is a partition directory within each load."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.functions.sql_text import literal
from tickermere.functions.times import DAY, period_index

BUCKET_COLUMN = "key_bucket"
DEFAULT_BUCKETS = 8


def key_bucket(key_expr: str, num_buckets: int | str) -> str:
    """Return SQL for a key's hash bucket name, which includes the bucket count, such as ``3of8``."""
    return f"concat(pmod(xxhash64({key_expr}), {num_buckets}), 'of', {num_buckets})"


def day_bucket(time: str) -> str:
    """Return SQL for a timestamp's epoch-day bucket name, such as ``day18631``."""
    return f"concat_ws('', 'day', {period_index(time, DAY)})"


def prune_to_matching_buckets(
    df: DataFrame, lookup_df: DataFrame, bucket_expr: str, stored: str = BUCKET_COLUMN
) -> DataFrame:
    """Prune ``df`` to the buckets of ``lookup_df``, collected as literals. Unbucketed seed rows are always kept."""
    bucket_names = [
        name for (name,) in lookup_df.selectExpr(bucket_expr).distinct().collect()
    ]
    return df.where(F.col(BUCKET_COLUMN).isNull() | F.expr(stored).isin(bucket_names))


def prune_to_days(df: DataFrame, epoch_days: Iterable[int]) -> DataFrame:
    """Prune ``df`` to the buckets for ``epoch_days``, which must not be empty."""
    bucket_literals = ", ".join(literal(f"day{day}") for day in sorted(epoch_days))
    return df.where(f"{BUCKET_COLUMN} IN ({bucket_literals})")

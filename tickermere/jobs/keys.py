"""Lookup and archival jobs by key. Each takes a DataFrame of any size containing the dataset's key column."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickermere.datasets import Dataset
from tickermere.functions.sql_text import quoted
from tickermere.lake import Lake
from tickermere.operators.joins import with_hash_join_hint, null_safe_join
from tickermere.session import materialize


def _distinct_keys(df: DataFrame, dataset: Dataset) -> DataFrame:
    key = quoted(dataset.key)
    key_type = dataset.schema[dataset.key].dataType.simpleString()
    return (
        df.selectExpr(f"CAST({key} AS {key_type}) AS {key}")
        .where(f"{key} IS NOT NULL")
        .distinct()
    )


def key_history(lake: Lake, source: str, name: str, keys: DataFrame) -> DataFrame:
    """Return all raw rows for the given keys. If the zone is partitioned by key, only matching buckets are scanned."""
    dataset = lake.dataset(source, name)
    raw_zone = lake.raw(dataset)
    keys_df = _distinct_keys(keys, dataset)
    if dataset.partition_field == dataset.key:
        return raw_zone.lookup(keys_df)
    return null_safe_join(
        raw_zone.read(), with_hash_join_hint(keys_df), [dataset.key], "left_semi"
    )


def key_entries(lake: Lake, source: str, name: str, keys: DataFrame) -> DataFrame:
    """Look up each key in the serving store, returning a ``found`` flag and its ``fields`` (null if not found)."""
    dataset = lake.dataset(source, name)
    return lake.serving(dataset).fetch(_distinct_keys(keys, dataset), dataset)


def archive_unlisted_keys(
    lake: Lake, dataset: Dataset, listed_keys_df: DataFrame
) -> None:
    """Archive the raw rows of unlisted keys and delete those keys from the processed table and serving store.

    Rows with a null key are retained. Unlisted keys are computed separately per zone, so a failed run is safe to retry.
    """
    join_keys = [dataset.key]
    retained_keys_df = materialize(_distinct_keys(listed_keys_df, dataset))

    def find_unlisted_keys(df: DataFrame) -> DataFrame:
        return materialize(
            null_safe_join(
                _distinct_keys(df, dataset), retained_keys_df, join_keys, "left_anti"
            )
        )

    raw_zone = lake.raw(dataset)
    table = lake.processed(dataset)
    key_counts_df = raw_zone.key_counts()
    raw_zone.move_keys(
        find_unlisted_keys(key_counts_df), lake.archive(dataset), key_counts_df
    )
    if (
        table.register()
        and not (unlisted_keys_df := find_unlisted_keys(table.read())).isEmpty()
    ):
        table.replace(
            null_safe_join(table.read(), unlisted_keys_df, join_keys, "left_anti")
        )
    lake.serving(dataset).keep_only(retained_keys_df, dataset)

"""Idempotent backfill, replay and rebuild jobs that restore one part of a lake from another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tickermere.datasets import Dataset
from tickermere.functions.sql_text import quoted
from tickermere.lake import Lake
from tickermere.operators.joins import anti_join, null_safe_join
from tickermere.operators.latest import first_per_key, last_per_key, latest_per_key
from tickermere.operators.messages import ARRIVAL_ORDER, conform_to_schema
from tickermere.operators.validation import (
    ERROR_FIELD,
    STRICT,
    WHOLE_BATCH,
    ValidationPolicy,
    filter_accepted_messages,
    judge,
    route,
)
from tickermere.session import cached, materialize
from tickermere.sources.layouts import BUCKET_COLUMN
from tickermere.sources.loads import AppendOnlyTable
from tickermere.sources.topics import REJECT_SCHEMA


def _append_missing(
    lake: Lake, dataset: Dataset, messages_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append the first message for each (key, time) missing from the raw zone, and read back the appended rows."""
    raw_zone = lake.raw(dataset)
    dedup_keys = [dataset.key, dataset.time_field]
    with cached(
        conform_to_schema(messages_df, dataset.schema, order_by, judged=True)
    ) as candidates_df:
        appended_df = raw_zone.append(
            first_per_key(
                anti_join(candidates_df, raw_zone.read(), dedup_keys),
                dedup_keys,
                order_by,
            )
        )
    return candidates_df.limit(0) if appended_df is None else appended_df


def backfill_raw(lake: Lake, dataset: Dataset) -> DataFrame:
    """Backfill missing raw snapshots from the topic's retained messages, and return them with their message IDs."""
    valid_df = filter_accepted_messages(
        lake.topic(dataset.name).read(), dataset.schema, STRICT
    )
    return _append_missing(lake, dataset, valid_df, ARRIVAL_ORDER).drop("batch_id")


def read_quarantine(lake: Lake, dataset: Dataset) -> DataFrame:
    """Read the fallback messages that a replay could not recover, with their rejection reasons."""
    schema = StructType.fromDDL(f"{REJECT_SCHEMA}, reasons array<string>")
    return _quarantine_store(lake, dataset).read(schema).drop(BUCKET_COLUMN)


def _quarantine_store(lake: Lake, dataset: Dataset) -> AppendOnlyTable:
    return AppendOnlyTable(
        lake.spark, f"{lake.job_folder('replay', dataset)}/quarantine"
    )


def replay_fallback(lake: Lake, dataset: Dataset, rejected_df: DataFrame) -> DataFrame:
    """Revalidate fallback messages, usually against a widened contract, and append those that are now valid.

    Returns one row per ``fallback_id``. Its ``outcome`` is recovered, duplicate (the snapshot already exists) or
    rejected (the payload was quarantined). Recovered rows include their fields as read back from the raw zone.
    """
    optional_fields = (
        []
        if ERROR_FIELD in dataset.schema.names
        else [StructField(ERROR_FIELD, StringType())]
    )
    with cached(
        judge(rejected_df, StructType([*dataset.schema, *optional_fields]), STRICT)
    ) as validated_df:
        valid_df, invalid_df = route(validated_df, STRICT)
        recovered_df = _append_missing(
            lake, dataset, valid_df, ["fallback_id"]
        ).selectExpr("*", "true AS _stored")
        _quarantine_store(lake, dataset).append(
            anti_join(invalid_df, read_quarantine(lake, dataset), ["fallback_id"])
        )
        validation_status_df = materialize(
            validated_df.selectExpr("fallback_id", "size(reasons) = 0 AS _valid")
        )
    return null_safe_join(
        validation_status_df, recovered_df, ["fallback_id"], "left"
    ).selectExpr(
        "fallback_id",
        "CASE WHEN _stored THEN 'recovered' WHEN _valid THEN 'duplicate' ELSE 'rejected' END AS outcome",
        "* EXCEPT (fallback_id, _valid, _stored)",
    )


def load_serving(
    lake: Lake, dataset: Dataset, policy: ValidationPolicy = WHOLE_BATCH
) -> None:
    """Upsert the topic's retained messages that pass validation into the serving store, then compact it."""
    accepted_df = filter_accepted_messages(
        lake.topic(dataset.name).read(), dataset.schema, policy
    )
    serving_store = lake.serving(dataset)
    serving_store.upsert(
        conform_to_schema(accepted_df, dataset.schema, ARRIVAL_ORDER, judged=True),
        dataset,
    )
    serving_store.compact()


def _get_latest_raw_rows(lake: Lake, dataset: Dataset) -> DataFrame:
    tiebreaker_cols = sorted(
        set(dataset.schema.names) - {dataset.key, dataset.time_field}
    )
    latest_df = latest_per_key(
        lake.raw(dataset).read(), dataset.key, dataset.time_field
    )
    return last_per_key(
        latest_df, [dataset.key], [dataset.time_field, *tiebreaker_cols]
    )


def rebuild_serving(lake: Lake, dataset: Dataset) -> None:
    """Rebuild a dataset's serving entries from the latest raw row per key, deleting entries with no raw rows.

    Ties are broken by the remaining fields, in order of field name.
    """
    serving_store = lake.serving(dataset)
    serving_store.keep_only(
        lake.raw(dataset).read().select(quoted(dataset.key)).distinct(), dataset
    )
    serving_store.replace(_get_latest_raw_rows(lake, dataset), dataset)


def preview_rebuild(lake: Lake, dataset: Dataset) -> DataFrame:
    """Dry-run :func:`rebuild_serving`, counting per field the values it would keep, change, add and remove."""
    return lake.serving(dataset).compare(_get_latest_raw_rows(lake, dataset), dataset)

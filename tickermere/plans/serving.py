"""Reading, updating and rebuilding the serving store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermere.jobs.keys import key_entries
from tickermere.jobs.repair import load_serving, preview_rebuild, rebuild_serving
from tickermere.jobs.views import register_serving_view
from tickermere.operators.joins import null_safe_join
from tickermere.plans import inputs
from tickermere.plans import sql_parts as sql
from tickermere.plans.packing import pack_fields
from tickermere.sources.serving import filter_entries_by_prefix
from tickermere.stocks import DATASET, KEY_COLUMN, SOURCE
from tickermere.streaming.ingest import LatestSnapshotUpsert


def serving_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expose the stock entries of the serving store as a typed SQL view, and return its rows."""
    lake = inputs.create_lake(spark, sf_dir, "serving_entries")
    dataset = inputs.get_stock_dataset(lake)
    return pack_fields(
        spark.table(register_serving_view(lake, dataset)),
        before=["entry_key"],
        schema=dataset.schema,
    )


SERVING_VIEW_SQL = (
    f"""WITH {sql.ENTRIES_CTE} SELECT entry_key, {sql.PACKED_COLUMNS} FROM served"""
)


def serving_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert accepted batches into the serving store (last-write-wins per field) and return its contents."""
    lake = inputs.create_lake(spark, sf_dir, "serving_entries", "stock_messages")
    dataset = inputs.get_stock_dataset(lake)
    load_serving(lake, dataset)
    return lake.serving(dataset).fields()


SERVING_UPSERT_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.ENTRIES_CTE},
writes AS (
    SELECT * FROM entry_fields
    UNION ALL BY NAME
    SELECT 'bolsa:stock:' || papel AS entry_key, batch_id, message_id, unnest({sql.HASH_FIELDS_EXPR}, recursive := true)
    FROM judged WHERE accepted)
SELECT entry_key, field_name, last(field_value ORDER BY batch_id NULLS FIRST, message_id) AS field_value
FROM writes WHERE field_value IS NOT NULL GROUP BY entry_key, field_name
"""


def serving_upsert_newest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the topic into the serving store, keeping the latest snapshot per key, and return each entry's outcome."""
    lake = inputs.create_lake(spark, sf_dir, "serving_entries", "stock_messages")
    job = LatestSnapshotUpsert(lake, inputs.get_stock_dataset(lake))
    job.catch_up()
    before_df = inputs.table(spark, sf_dir, "serving_entries").selectExpr(
        "entry_key", "true AS existed"
    )
    after_df = filter_entries_by_prefix(
        job.serving.entries(), job.dataset.serving_prefix, KEY_COLUMN
    )
    return null_safe_join(after_df, before_df, ["entry_key"], "left").selectExpr(
        KEY_COLUMN,
        "CASE WHEN message_id IS NULL THEN 'kept' WHEN existed THEN 'replaced' ELSE 'inserted' END AS outcome",
        "message_id",
        "fields['process_date'] AS process_date",
        "fields['cotacao'] AS cotacao",
        "size(fields) AS field_count",
    )


SERVING_UPSERT_NEWEST_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.ENTRIES_CTE},
rivals AS (
    SELECT papel, {sql.parse_timestamp("process_date")} AS version, NULL AS batch_id, NULL AS message_id,
           process_date, texts['cotacao'] AS cotacao, coalesce(cardinality(texts), 0) AS field_count
    FROM served
    UNION ALL
    SELECT papel, process_date, batch_id, message_id, {sql.serialize_field("process_date")}, {sql.serialize_field("cotacao")},
           len(list_filter({sql.HASH_FIELDS_EXPR}, lambda item: item.field_value IS NOT NULL))
    FROM judged WHERE sound)
SELECT papel,
       CASE WHEN message_id IS NULL THEN 'kept' WHEN papel IN (SELECT papel FROM served) THEN 'replaced'
            ELSE 'inserted' END AS outcome,
       message_id, process_date, cotacao, field_count::INT AS field_count
FROM rivals
QUALIFY row_number() OVER (
    PARTITION BY papel ORDER BY version DESC NULLS LAST, batch_id DESC NULLS LAST, message_id DESC) = 1
"""


def serving_rebuild_from_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild a lost serving store from each ticker's latest raw row and return its contents."""
    lake = inputs.create_history_lake(spark, sf_dir)
    dataset = inputs.get_stock_dataset(lake)
    rebuild_serving(lake, dataset)
    return lake.serving(dataset).fields()


SERVING_REBUILD_FROM_RAW_SQL = f"""
SELECT * FROM (
    SELECT 'bolsa:stock:' || papel AS entry_key, unnest({sql.HASH_FIELDS_EXPR}, recursive := true)
    FROM (SELECT * FROM stock_history WHERE papel IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY papel ORDER BY process_date DESC NULLS LAST,
              {", ".join(f"{name} DESC NULLS LAST" for name in sql.VALUE_FIELDS)}) = 1))
WHERE field_value IS NOT NULL
"""


def serving_rebuild_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run a rebuild, reporting per-field drift between the serving store and the raw zone."""
    lake = inputs.create_lake(spark, sf_dir, "serving_entries", "stock_history")
    return preview_rebuild(lake, inputs.get_stock_dataset(lake))


SERVING_REBUILD_PREVIEW_SQL = f"""
WITH {sql.ENTRIES_CTE}, rebuilt AS ({SERVING_REBUILD_FROM_RAW_SQL})
SELECT field_name, count(*) FILTER (held.field_value = rebuilt.field_value) AS kept_values,
       count(*) FILTER (held.field_value != rebuilt.field_value) AS changed_values,
       count(*) - count(held.field_value) AS added_values, count(*) - count(rebuilt.field_value) AS removed_values
FROM entry_fields AS held FULL JOIN rebuilt USING (entry_key, field_name)
WHERE starts_with(entry_key, 'bolsa:stock:') GROUP BY field_name
"""


def serving_key_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the dump into a store bucketed by key, then look up the watchlist tickers and flag hits and misses."""
    lake = inputs.create_lake(spark, sf_dir)
    lake.serving(inputs.get_stock_dataset(lake)).load(
        inputs.table(spark, sf_dir, "serving_entries")
    )
    results_df = key_entries(
        lake, SOURCE, DATASET, inputs.table(spark, sf_dir, "watchlists")
    )
    return results_df.selectExpr(
        "*", "sort_array(map_entries(coalesce(fields, map()))) AS items"
    ).selectExpr(
        KEY_COLUMN, "found", "items.key AS field_names", "items.value AS field_values"
    )


SERVING_KEY_LOOKUP_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT papel, entry_key IS NOT NULL AS found, coalesce(list_sort(map_keys(texts)), []) AS field_names,
       [texts[name] FOR name IN field_names] AS field_values
FROM (SELECT DISTINCT papel FROM watchlists WHERE papel IS NOT NULL) LEFT JOIN served USING (papel)
"""

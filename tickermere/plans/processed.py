"""Publish the processed table and reconcile it with the other zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermere.functions.times import parse_time
from tickermere.jobs.end_to_end import run_page_pipeline
from tickermere.jobs.refresh import refresh
from tickermere.jobs.views import query_zones
from tickermere.operators.latest import newest_versions
from tickermere.plans import inputs
from tickermere.plans import sql_parts as sql
from tickermere.plans.packing import pack_fields
from tickermere.stocks import DATASET, KEY_COLUMN, SOURCE, TIME_COLUMN
from tickermere.streaming.ingest import IncrementalRefresh

RETAINED_VERSIONS = 3

ZONE_RECONCILIATION = f"""
SELECT papel,
       count_if(zone = 'topic') AS topic_messages,
       count_if(zone = 'processed') AS processed_rows,
       any(zone = 'serving') AS in_serving,
       max(process_date) FILTER (WHERE zone = 'topic') AS topic_time,
       max(process_date) FILTER (WHERE zone = 'serving') AS serving_time,
       max(process_date) FILTER (WHERE zone = 'processed') AS processed_time,
       CASE WHEN NOT in_serving THEN 'absent'
            WHEN processed_rows = 0 THEN 'orphan'
            WHEN serving_time < processed_time THEN 'behind'
            WHEN serving_time = processed_time THEN 'current'
            WHEN serving_time > processed_time THEN 'ahead'
            ELSE 'unknown' END AS serving_state
FROM (SELECT 'topic' AS zone, papel, process_date FROM bolsa_stock_topic
      UNION ALL SELECT 'serving', papel, {parse_time(TIME_COLUMN)} FROM bolsa_stock_serving
      UNION ALL SELECT 'processed', papel, process_date FROM bolsa.stock)
WHERE papel IS NOT NULL
GROUP BY papel
"""


def refresh_processed_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each ticker's latest snapshots to ``bolsa.stock`` and return the table."""
    return pack_fields(
        refresh(
            inputs.create_lake(spark, sf_dir, "stock_history"),
            SOURCE,
            DATASET,
            KEY_COLUMN,
        )
    )


REFRESH_PROCESSED_TABLE_SQL = f"""SELECT {sql.PACKED_COLUMNS} FROM ({sql.select_latest_snapshots("stock_history")})"""


def refresh_processed_custom(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the processed table with a custom job that keeps the three latest versions per ticker."""
    lake = inputs.create_lake(spark, sf_dir, "stock_history")
    processed_df = refresh(
        lake,
        SOURCE,
        DATASET,
        KEY_COLUMN,
        job=newest_versions,
        versions=RETAINED_VERSIONS,
    )
    return pack_fields(processed_df, after=["version_rank"])


REFRESH_PROCESSED_CUSTOM_SQL = f"""
SELECT {sql.PACKED_COLUMNS}, dense_rank() OVER (PARTITION BY papel ORDER BY process_date DESC NULLS LAST)::INT AS version_rank
FROM stock_history QUALIFY version_rank <= 3
"""


def processed_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the processed table once, then merge topic messages incrementally without rescanning the history."""
    lake = inputs.create_lake(spark, sf_dir, "stock_history", "stock_messages")
    job = IncrementalRefresh(lake, inputs.get_stock_dataset(lake))
    job.catch_up()
    return pack_fields(job.table.read(), after=["message_id"])


PROCESSED_INCREMENTAL_MERGE_SQL = f"""
WITH {sql.MESSAGES_CTE},
raw AS (SELECT * FROM stock_history UNION ALL BY NAME SELECT {sql.COLUMNS}, message_id FROM judged WHERE accepted)
SELECT {sql.PACKED_COLUMNS}, message_id FROM ({sql.select_latest_snapshots("raw")})
"""


def lake_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process the fetched pages through the topic, validation and raw zone, and return the refreshed table."""
    lake = inputs.create_lake(spark, sf_dir, "stock_history")
    pages_df = inputs.pages(spark, sf_dir)
    tickers_df = inputs.table(spark, sf_dir, "watchlists")
    processed_df = run_page_pipeline(
        lake, inputs.get_stock_dataset(lake), pages_df, tickers_df
    )
    return pack_fields(
        processed_df.withColumnRenamed("message_id", "page_id"), after=["page_id"]
    )


def sql_across_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the topic, serving store and processed table per ticker in a single SQL query."""
    lake = inputs.create_lake(
        spark, sf_dir, "stock_messages", "serving_entries", "stock_history"
    )
    refresh(lake, SOURCE, DATASET)
    return query_zones(lake, [inputs.get_stock_dataset(lake)], ZONE_RECONCILIATION)


SQL_ACROSS_ZONES_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.ENTRIES_CTE},
topic AS (SELECT papel, count(*) AS sent, max(process_date) AS topic_time FROM decoded GROUP BY papel),
serving AS (SELECT papel, entry_key, {sql.parse_timestamp("process_date")} AS serving_time FROM served),
processed AS (
    SELECT papel, count(*) AS kept, max(process_date) AS processed_time
    FROM ({sql.select_latest_snapshots("stock_history")}) GROUP BY papel)
SELECT papel, coalesce(sent, 0) AS topic_messages, coalesce(kept, 0) AS processed_rows,
       entry_key IS NOT NULL AS in_serving, topic_time, serving_time, processed_time,
       CASE WHEN entry_key IS NULL THEN 'absent' WHEN kept IS NULL THEN 'orphan'
            WHEN serving_time IS NULL OR processed_time IS NULL THEN 'unknown'
            WHEN serving_time < processed_time THEN 'behind' WHEN serving_time = processed_time THEN 'current'
            ELSE 'ahead' END AS serving_state
FROM topic FULL JOIN serving USING (papel) FULL JOIN processed USING (papel)
WHERE papel IS NOT NULL
"""

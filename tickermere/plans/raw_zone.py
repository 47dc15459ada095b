"""Raw zone lookups and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermere.jobs.keys import key_history, archive_unlisted_keys
from tickermere.jobs.refresh import publish_processed
from tickermere.jobs.repair import backfill_raw, replay_fallback
from tickermere.plans import inputs
from tickermere.plans import sql_parts as sql
from tickermere.plans.packing import pack_fields
from tickermere.sources.raw_zone import COPIES_COLUMN
from tickermere.stocks import DATASET, PROPOSED_VERSION, SOURCE, TIME_COLUMN


def raw_compact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the raw zone, removing exact duplicates left by replays, and return its rows."""
    lake = inputs.create_history_lake(spark, sf_dir)
    raw_zone = lake.raw(inputs.get_stock_dataset(lake))
    raw_zone.compact()
    return pack_fields(raw_zone.read([COPIES_COLUMN]), after=[COPIES_COLUMN])


RAW_COMPACT_SQL = f"""SELECT {sql.PACKED_COLUMNS}, count(*) AS copies FROM stock_history GROUP BY {sql.COLUMNS}"""


def raw_backfill_from_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing raw zone snapshots from the retained messages and return the inserted rows."""
    lake = inputs.create_lake(spark, sf_dir, "stock_history", "stock_messages")
    return pack_fields(
        backfill_raw(lake, inputs.get_stock_dataset(lake)), before=["message_id"]
    )


RAW_BACKFILL_FROM_TOPIC_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT message_id, {sql.PACKED_COLUMNS}
FROM judged ANTI JOIN (SELECT papel, process_date FROM stock_history) USING (papel, process_date)
WHERE sound
QUALIFY row_number() OVER (PARTITION BY papel, process_date ORDER BY batch_id, message_id) = 1
"""


def fallback_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the fallback topic under the proposed contract and return each message's outcome."""
    lake = inputs.create_lake(spark, sf_dir, "stock_history")
    rejected_df = inputs.table(spark, sf_dir, "fallback_messages")
    outcomes_df = replay_fallback(
        lake, inputs.get_stock_dataset(lake, PROPOSED_VERSION), rejected_df
    )
    return pack_fields(outcomes_df, before=["fallback_id", "outcome"])


FALLBACK_REPLAY_SQL = f"""
WITH {sql.PROPOSED_SCHEMA_REJECTS_CTE},
usable AS (
    SELECT fallback_id, {sql.COLUMNS}, oscilacoes_2021, indicadores_fundamentalistas_div_liq_ebitda
    FROM decoded
    WHERE list_has_all(['error'], unknown_names) AND papel IS NOT NULL AND empresa IS NOT NULL
      AND cotacao IS NOT NULL AND process_date IS NOT NULL AND tipo IS NOT NULL),
recovered AS (
    SELECT * FROM usable ANTI JOIN (SELECT papel, process_date FROM stock_history) USING (papel, process_date)
    QUALIFY row_number() OVER (PARTITION BY papel, process_date ORDER BY fallback_id) = 1)
SELECT fallback_id,
       CASE WHEN papel IS NOT NULL THEN 'recovered' WHEN fallback_id IN (SELECT fallback_id FROM usable)
            THEN 'duplicate' ELSE 'rejected' END AS outcome,
       {sql.PROPOSED_PACKED_COLUMNS}
FROM fallback_messages LEFT JOIN recovered USING (fallback_id)
"""


def raw_key_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the history to a raw zone organized by ticker, then look up the rows for the watchlist tickers."""
    lake = inputs.create_lake(spark, sf_dir)
    lake.raw(inputs.get_stock_dataset(lake)).append(inputs.history(spark, sf_dir))
    return pack_fields(
        key_history(lake, SOURCE, DATASET, inputs.table(spark, sf_dir, "watchlists"))
    )


RAW_KEY_LOOKUP_SQL = f"""SELECT {sql.PACKED_COLUMNS} FROM stock_history SEMI JOIN watchlists USING (papel)"""


def retire_unlisted_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive tickers that are not on any watchlist and return the resulting row counts per zone and key."""
    lake = inputs.create_lake(spark, sf_dir, "stock_history", "serving_entries")
    dataset = inputs.get_stock_dataset(lake)
    publish_processed(lake, dataset)
    archive_unlisted_keys(lake, dataset, inputs.table(spark, sf_dir, "watchlists"))
    all_zones_df = (
        lake.serving(dataset)
        .entries()
        .selectExpr(
            "'serving' AS zone", "entry_key AS key_value", f"NULL AS {TIME_COLUMN}"
        )
    )
    for zone_name, get_zone in {
        "raw": lake.raw,
        "archive": lake.archive,
        "processed": lake.processed,
    }.items():
        all_zones_df = all_zones_df.union(
            get_zone(dataset).read().select(F.lit(zone_name), dataset.key, TIME_COLUMN)
        )
    return all_zones_df.groupBy("zone", "key_value").agg(
        F.count("*").alias("row_count"), F.max(TIME_COLUMN).alias("newest_date")
    )


RETIRE_UNLISTED_TICKERS_SQL = f"""
WITH history AS (
    SELECT papel, process_date, papel IS NULL OR coalesce(papel IN (SELECT papel FROM watchlists), false) AS stays
    FROM stock_history)
SELECT zone, key_value, count(*) AS row_count, max(process_date) AS newest_date
FROM (SELECT IF(stays, 'raw', 'archive') AS zone, papel AS key_value, process_date FROM history
      UNION ALL SELECT 'processed', papel, process_date FROM ({sql.select_latest_snapshots("history")}) WHERE stays
      UNION ALL SELECT 'serving', entry_key, NULL FROM serving_entries
      WHERE NOT starts_with(entry_key, 'bolsa:stock:') OR substr(entry_key, 13) IN (SELECT papel FROM watchlists))
GROUP BY ALL
"""

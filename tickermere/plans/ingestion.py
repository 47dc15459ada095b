"""Streaming ingestion plans, one for each validation policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermere.lake import Lake
from tickermere.operators.validation import (
    PRESENCE,
    STRICT,
    WHOLE_BATCH,
    ValidationPolicy,
)
from tickermere.plans import inputs
from tickermere.plans import sql_parts as sql
from tickermere.plans.packing import pack_fields
from tickermere.stocks import DATASET, KEY_COLUMN, SNAPSHOT_KEY_COLUMNS, SOURCE
from tickermere.streaming.ingest import start_ingestion


def read_both_sinks(lake: Lake) -> DataFrame:
    """Union the raw zone and the fallback topic, with a ``sink`` column identifying each row's origin."""
    dataset = inputs.get_stock_dataset(lake)
    raw_df = lake.raw(dataset).read(["message_id"]).selectExpr("*", "'raw' AS sink")
    rejected_df = (
        lake.topic(dataset.fallback_topic)
        .read()
        .select("message_id", "payload", "reasons")
    )
    return raw_df.unionByName(
        rejected_df.selectExpr("*", "'fallback' AS sink"), allowMissingColumns=True
    )


def _run_ingestion(
    spark: SparkSession, sf_dir: str, policy: ValidationPolicy
) -> DataFrame:
    lake = inputs.create_lake(spark, sf_dir, "stock_messages")
    start_ingestion(lake, SOURCE, DATASET, KEY_COLUMN, policy).awaitTermination()
    return read_both_sinks(lake)


def ingest_stock_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the topic with all-or-nothing batch validation and return each message with its sink."""
    return pack_fields(
        _run_ingestion(spark, sf_dir, WHOLE_BATCH).drop("reasons"),
        before=["message_id", "sink", "payload"],
    )


INGEST_STOCK_STREAM_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT message_id, sink, payload, {sql.PACKED_COLUMNS}
FROM (SELECT message_id, 'raw' AS sink, {sql.COLUMNS} FROM judged WHERE accepted
      UNION ALL BY NAME SELECT message_id, 'fallback' AS sink, payload FROM judged WHERE NOT accepted)
"""


def ingest_stock_stream_per_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the topic, accepting each message that contains every field, and return both sinks with any errors."""
    sinks_df = _run_ingestion(spark, sf_dir, PRESENCE).selectExpr(
        "* EXCEPT (reasons)", "get(reasons, 0) AS error"
    )
    return pack_fields(sinks_df, before=["message_id", "sink", "payload", "error"])


INGEST_STOCK_STREAM_PER_RECORD_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT message_id, sink, payload, error, {sql.PACKED_COLUMNS}
FROM (SELECT message_id, 'raw' AS sink, {sql.COLUMNS} FROM decoded WHERE len(absent_names) = 0
      UNION ALL BY NAME
      SELECT message_id, 'fallback' AS sink, payload,
             IF(well_formed, 'missing:' || array_to_string(absent_names, ','), 'malformed') AS error
      FROM decoded WHERE len(absent_names) > 0)
"""


def route_messages_by_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the topic with per-message validation and cast checks, and return both sinks with all rejection reasons."""
    return _run_ingestion(spark, sf_dir, STRICT).selectExpr(
        "message_id",
        "sink",
        "coalesce(reasons, array()) AS reasons",
        "payload",
        *SNAPSHOT_KEY_COLUMNS,
        "cotacao",
    )


ROUTE_MESSAGES_BY_ROW_SQL = f"""
WITH {sql.MESSAGES_CTE},
faults AS (
    SELECT message_id, 'malformed' AS reason FROM decoded WHERE NOT well_formed
    UNION SELECT message_id, 'required:' || unnest(lacking) FROM decoded WHERE well_formed
    UNION SELECT message_id, 'unexpected:' || unnest(unknown_names) FROM decoded
    UNION SELECT message_id, 'unreadable:cotacao' FROM decoded WHERE texts['cotacao'] IS NOT NULL AND cotacao IS NULL
    UNION SELECT message_id, 'unreadable:process_date' FROM decoded
          WHERE texts['process_date'] IS NOT NULL AND process_date IS NULL)
SELECT message_id, 'raw' AS sink, []::VARCHAR[] AS reasons, NULL AS payload, papel, process_date, cotacao
FROM decoded ANTI JOIN faults USING (message_id)
UNION ALL
SELECT message_id, 'fallback', list(reason ORDER BY reason), payload, NULL, NULL, NULL
FROM decoded JOIN faults USING (message_id) GROUP BY message_id, payload
"""

"""Type casting, validation and data quality reports for the retained messages."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tickermere.analytics import message_quality
from tickermere.jobs.descriptors import VIEW_CONFIG
from tickermere.jobs.views import query_zones, register_topic_view
from tickermere.operators.messages import conform_to_schema, encode_json, infer_schema
from tickermere.plans import inputs
from tickermere.plans import sql_parts as sql
from tickermere.plans.packing import pack_fields
from tickermere.stocks import DATASET, PROPOSED_VERSION, SOURCE

DESCRIBED_FIELDS = [
    {"name": "ticker", "mapping": "papel", "type": "VARCHAR"},
    {"name": "price", "mapping": "cotacao", "type": "DOUBLE"},
    {"name": "change_2021", "mapping": "oscilacoes_2021", "type": "DOUBLE"},
    {"name": "shares", "mapping": "nro_acoes", "type": "BIGINT"},
    {"name": "attempt", "mapping": "coleta/tentativa", "type": "BIGINT"},
    {"name": "lot_size", "mapping": "lote.minimo", "type": "BIGINT"},
    {
        "name": "scraped_at",
        "mapping": "process_date",
        "type": "TIMESTAMP",
        "formatHint": "YYYY-MM-dd HH:mm:ss",
    },
    {
        "name": "scraped_day_first",
        "mapping": "process_date",
        "type": "TIMESTAMP",
        "formatHint": "dd/MM/YYYY HH:mm:ss",
    },
]


def publish_records_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the full history to a topic as JSON to bootstrap a new consumer, and return the decoded messages."""
    history_df = inputs.table(spark, sf_dir, "stock_history")
    topic = inputs.create_lake(spark, sf_dir, contracts=[]).topic(DATASET)
    topic.publish(encode_json(history_df))
    messages_df = topic.read().selectExpr(
        "payload", "size(json_object_keys(payload)) AS name_count"
    )
    return pack_fields(
        conform_to_schema(messages_df, history_df.schema, messages_df.columns),
        before=messages_df.columns,
    )


def conform_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every message and cast it to the contract schema. No rows are rejected; invalid values become null."""
    schema = inputs.read_stock_contract(spark, sf_dir).schema
    return pack_fields(
        conform_to_schema(inputs.messages(spark, sf_dir), schema, ["message_id"]),
        before=["message_id"],
    )


CONFORM_MESSAGES_SQL = (
    f"""WITH {sql.MESSAGES_CTE} SELECT message_id, {sql.PACKED_COLUMNS} FROM decoded"""
)


def topic_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the retained messages, including invalid ones, as a typed SQL view and return its rows."""
    lake = inputs.create_lake(spark, sf_dir, "stock_messages")
    view_df = spark.table(register_topic_view(lake, inputs.get_stock_dataset(lake)))
    return pack_fields(view_df, before=["message_id", "partition_no", "received_at"])


TOPIC_VIEW_SQL = f"""
WITH {sql.UNROUNDED_MESSAGES_CTE} SELECT message_id, partition_no, received_at, {sql.PACKED_COLUMNS} FROM decoded
"""


def infer_message_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer a merged schema across all messages, for use as a draft contract."""
    return infer_schema(inputs.messages(spark, sf_dir))


def required_null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the messages and batches in which each required field is missing or null."""
    schema = inputs.read_stock_contract(spark, sf_dir).schema
    return message_quality.count_required_field_violations(
        inputs.messages(spark, sf_dir), schema
    )


REQUIRED_NULL_COUNTS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT name AS field_name, count(message_id) AS null_messages, count(DISTINCT batch_id) AS failed_batches,
       count(message_id) = 0 AS passed
FROM contract LEFT JOIN decoded ON list_contains(lacking, name)
WHERE required GROUP BY name
"""


def unexpected_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the message fields that are not defined in the contract."""
    schema = inputs.read_stock_contract(spark, sf_dir).schema
    return message_quality.find_unknown_fields(inputs.messages(spark, sf_dir), schema)


UNEXPECTED_FIELDS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT name AS field_name, count(*) AS messages, count(DISTINCT batch_id) AS batches,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members JOIN stock_messages USING (message_id)
WHERE name NOT IN (SELECT name FROM contract) GROUP BY name
"""


def batch_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all-or-nothing validation to each batch and count the valid messages rejected as a result."""
    schema = inputs.read_stock_contract(spark, sf_dir).schema
    return message_quality.validate_batches(inputs.messages(spark, sf_dir), schema)


BATCH_VERDICTS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT batch_id,
       CASE WHEN max(len(lacking)) > 0 THEN 'required' WHEN max(len(unknown_names)) > 0 THEN 'unexpected'
            ELSE 'accepted' END AS verdict,
       count(*) AS messages, count(*) FILTER (NOT valid) AS invalid_messages,
       count(*) FILTER (valid AND NOT accepted) AS valid_lost
FROM judged GROUP BY batch_id
"""


def cast_loss_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values in each field that casting silently converts to null."""
    schema = inputs.read_stock_contract(spark, sf_dir).schema
    return message_quality.count_cast_outcomes(inputs.messages(spark, sf_dir), schema)


CAST_LOSS_REPORT_SQL = f"""
WITH {sql.MESSAGES_CTE},
filled AS (
    SELECT message_id, texts,
           {sql.field_names_where("{0} IS NOT NULL")} || [IF(papel IS NULL, '', 'papel'),
               IF(process_date IS NULL, '', 'process_date')] AS typed_names
    FROM decoded WHERE well_formed),
outcomes AS (
    SELECT name, message_id,
           CASE WHEN list_contains(typed_names, name) THEN 'typed' WHEN texts[name] IS NOT NULL THEN 'lost'
                WHEN map_contains(texts, name) THEN 'null' WHEN message_id IS NOT NULL THEN 'absent' END AS outcome
    FROM contract LEFT JOIN filled ON true)
SELECT name AS field_name, count(*) FILTER (outcome = 'absent') AS absent_values,
       count(*) FILTER (outcome = 'null') AS null_values, count(*) FILTER (outcome = 'lost') AS lost_values,
       count(*) FILTER (outcome = 'typed') AS typed_values,
       min(message_id) FILTER (outcome = 'lost') AS first_lost_message
FROM outcomes GROUP BY name
"""


def contract_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare validation outcomes for the retained messages under the current and proposed stock contracts."""
    lake = inputs.create_lake(spark, sf_dir)
    current = inputs.get_stock_dataset(lake)
    proposed = inputs.get_stock_dataset(lake, PROPOSED_VERSION)
    return message_quality.compare_contracts(
        inputs.messages(spark, sf_dir), current.schema, proposed.schema
    )


CONTRACT_CHANGE_IMPACT_SQL = f"""
WITH {sql.MESSAGES_CTE},
proposal AS (
    SELECT list(field ->> 'name') AS allowed, list(field ->> 'name') FILTER ((field ->> 'nullable') = 'false') AS needed
    FROM dataset_contracts, unnest(json_extract(schema_json, '$.fields[*]')) AS listed(field)
    WHERE contract_name = 'bolsa/stock/2'),
verdicts AS (
    SELECT batch_id, valid AS valid_current, accepted AS stored_current,
           len(list_filter(needed, lambda name: texts[name] IS NULL)) = 0 AND list_has_all(allowed, map_keys(texts))
               AS valid_proposed
    FROM judged, proposal)
SELECT valid_current, valid_proposed, stored_current, stored_proposed,
       count(*) AS messages, count(DISTINCT batch_id) AS batches
FROM (SELECT *, bool_and(valid_proposed) OVER (PARTITION BY batch_id) AS stored_proposed FROM verdicts)
GROUP BY ALL
"""


def fallback_triage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer rejection causes for a fallback topic that recorded none, and count them per day."""
    rejected_df = inputs.table(spark, sf_dir, "fallback_messages")
    return message_quality.triage_rejects(
        rejected_df, inputs.read_stock_contract(spark, sf_dir)
    )


FALLBACK_TRIAGE_SQL = f"""
WITH {sql.REJECTS_CTE}
SELECT {sql.utc_date_expr("rejected_at")} AS rejected_day,
       CASE WHEN NOT well_formed THEN 'malformed' WHEN map_contains(texts, 'error') THEN 'older_job'
            WHEN len(lacking) > 0 THEN 'required' WHEN NOT valid THEN 'unexpected' ELSE 'neighbour' END AS cause,
       count(*) AS messages, count(DISTINCT payload) AS distinct_payloads, count(DISTINCT papel) AS tickers
FROM decoded GROUP BY ALL
"""


def descriptor_topic_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the main and fallback topics as SQL views from descriptor files alone, and return their union."""
    lake = inputs.create_lake(spark, sf_dir, "stock_messages")
    dataset = inputs.get_stock_dataset(lake)
    rejected_df = inputs.table(spark, sf_dir, "fallback_messages")
    lake.topic(dataset.fallback_topic).publish(
        rejected_df.toDF("message_id", "received_at", "payload")
    )
    columns = ", ".join(field["name"] for field in DESCRIBED_FIELDS)
    queries = []
    for topic in (dataset.name, dataset.fallback_topic):
        descriptor = {
            "schemaName": SOURCE,
            "tableName": topic,
            "topicName": topic,
            "message": {"fields": DESCRIBED_FIELDS},
        }
        lake.config(VIEW_CONFIG).write_text(f"{topic}.json", json.dumps(descriptor))
        queries.append(
            f"SELECT '{topic}' AS topic_name, message_id, {columns} FROM {SOURCE}_{topic}_topic"
        )
    return query_zones(lake, [dataset], " UNION ALL ".join(queries))


_YEAR_FIRST = r"""CASE WHEN contains(texts['process_date'], '/')
    THEN regexp_replace(texts['process_date'], '^(\d\d)/(\d\d)/(\d{4})', '\3-\2-\1') END"""
_DESCRIBED_COLUMNS = f"""
    papel AS ticker, {sql.parse_fractional("texts['cotacao']")} AS price,
    {sql.parse_fractional("texts['oscilacoes_2021']")} AS change_2021, nro_acoes AS shares,
    {sql.parse_long("try(payload ->> '$.coleta.tentativa')")} AS attempt,
    {sql.parse_long("texts['lote.minimo']")} AS lot_size,
    process_date AS scraped_at, {sql.parse_timestamp(_YEAR_FIRST)} AS scraped_day_first"""
DESCRIPTOR_TOPIC_VIEWS_SQL = f"""
(WITH {sql.MESSAGES_CTE} SELECT 'stock' AS topic_name, message_id, {_DESCRIBED_COLUMNS} FROM decoded)
UNION ALL (WITH {sql.REJECTS_CTE} SELECT 'stockFallback', fallback_id, {_DESCRIBED_COLUMNS} FROM decoded)
"""

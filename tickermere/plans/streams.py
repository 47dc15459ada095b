"""Streaming jobs that run until all retained messages are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermere.plans import inputs
from tickermere.plans import sql_parts as sql
from tickermere.session import new_scratch_path
from tickermere.stocks import KEY_COLUMN
from tickermere.streaming.monitoring import (
    HotKeyTracker,
    RejectRecovery,
    TopicHealthMonitor,
)
from tickermere.streaming.quotes import (
    ArrivalStates,
    Deduplication,
    HourlyBars,
    PriceAlerts,
    ScrapeSessions,
)


def stream_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate snapshots resent by producers, keeping the first arrival."""
    job = Deduplication(spark, new_scratch_path(spark, "deduplication"))
    job.run(inputs.read_ordered_stream(spark, sf_dir))
    return job.result()


STREAM_DEDUPLICATE_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT papel, process_date, message_id, received_at, cotacao FROM snapshots
QUALIFY row_number() OVER (PARTITION BY papel, process_date ORDER BY batch_id, message_id) = 1
"""


def stream_price_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate hourly OHLC bars per ticker, excluding messages that arrive more than a day late."""
    job = HourlyBars(spark, new_scratch_path(spark, "hourly-bars"))
    job.run(inputs.read_micro_batch_stream(spark, sf_dir))
    return job.result()


STREAM_PRICE_BARS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT papel, {sql.truncate_to_hour("process_date")} AS hour_start,
       first(cotacao ORDER BY process_date, cotacao DESC) AS open_price, max(cotacao) AS high_price,
       min(cotacao) AS low_price, last(cotacao ORDER BY process_date, cotacao) AS close_price, count(*) AS messages
FROM snapshots WHERE cotacao > 0 AND received_at <= process_date + INTERVAL 24 HOURS GROUP BY ALL
"""


def stream_price_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert when a ticker moves 5% or more from its last known price."""
    job = PriceAlerts(spark, new_scratch_path(spark, "price-alerts"))
    job.run(inputs.read_ordered_stream(spark, sf_dir))
    return job.result()


STREAM_PRICE_ALERTS_SQL = f"""
WITH {sql.MESSAGES_CTE},
known AS (
    SELECT * FROM snapshots WHERE cotacao > 0
    QUALIFY coalesce(process_date > max(process_date) OVER (
        PARTITION BY papel ORDER BY batch_id, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT message_id, papel, process_date, cotacao,
       lag(cotacao) OVER (PARTITION BY papel ORDER BY process_date) AS previous_cotacao,
       cotacao / previous_cotacao - 1 AS move_ratio
FROM known QUALIFY abs(cotacao - previous_cotacao) * 20 >= previous_cotacao
"""


def stream_scrape_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each ticker's snapshots into scrape sessions using a 30-minute inactivity gap."""
    job = ScrapeSessions(spark, new_scratch_path(spark, "scrape-sessions"))
    job.run(inputs.read_micro_batch_stream(spark, sf_dir))
    return job.result()


STREAM_SCRAPE_SESSIONS_SQL = f"""
WITH {sql.MESSAGES_CTE},
breaks AS (
    SELECT papel, process_date,
           process_date - INTERVAL 30 MINUTES
               >= lag(process_date) OVER (PARTITION BY papel ORDER BY process_date) AS opens
    FROM snapshots)
SELECT papel, min(process_date) AS first_time, max(process_date) AS last_time, count(*) AS messages
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY papel ORDER BY process_date) AS session_no FROM breaks)
GROUP BY papel, session_no
"""


def stream_arrival_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each message as new, fresh, repeat or stale, based on the stored history and earlier messages."""
    job = ArrivalStates(spark, new_scratch_path(spark, "arrival-states"))
    job.start_from(inputs.history(spark, sf_dir))
    job.run(inputs.read_ordered_stream(spark, sf_dir))
    return job.result()


STREAM_ARRIVAL_STATES_SQL = f"""
WITH {sql.MESSAGES_CTE},
known AS (
    SELECT message_id, papel, process_date,
           greatest(stored_date, max(process_date) OVER (
               PARTITION BY papel ORDER BY batch_id, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
               AS known_date
    FROM snapshots
    LEFT JOIN (SELECT papel, max(process_date) AS stored_date FROM stock_history GROUP BY papel) USING (papel))
SELECT *, CASE WHEN process_date > known_date THEN 'fresh' WHEN process_date = known_date THEN 'repeat'
               WHEN process_date < known_date THEN 'stale' ELSE 'new' END AS arrival_state
FROM known
"""


def stream_topic_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor volume, invalid messages and latency per hour and topic partition."""
    contract = inputs.read_stock_contract(spark, sf_dir)
    job = TopicHealthMonitor(
        spark, new_scratch_path(spark, "topic-health"), contract, state_stores=4
    )
    job.run(inputs.read_micro_batch_stream(spark, sf_dir))
    return job.result()


STREAM_TOPIC_HEALTH_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT partition_no, {sql.truncate_to_hour("received_at")} AS hour_start, count(*) AS messages,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, count(*) FILTER (NOT well_formed) AS malformed,
       count(*) FILTER (well_formed AND NOT valid) AS invalid,
       max(floor(epoch(received_at)) - epoch(process_date))::BIGINT AS max_delay_seconds
FROM decoded GROUP BY ALL
"""


def stream_reject_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the fallback and main streams to find which rejected tickers received a valid message within a day."""
    job = RejectRecovery(
        spark,
        new_scratch_path(spark, "reject-recovery"),
        inputs.read_stock_contract(spark, sf_dir),
    )
    rejected_df = inputs.read_micro_batch_stream(spark, sf_dir, "fallback_messages")
    job.run(job.both(rejected_df, inputs.read_micro_batch_stream(spark, sf_dir)))
    return job.result()


STREAM_REJECT_RECOVERY_SQL = f"""
SELECT fallback_id, rejects.papel, rejected_at, message_id, received_at
FROM (WITH {sql.REJECTS_CTE} SELECT fallback_id, papel, rejected_at FROM decoded WHERE papel IS NOT NULL) AS rejects
LEFT JOIN (WITH {sql.MESSAGES_CTE} SELECT papel, message_id, received_at FROM judged WHERE sound) AS arrivals
  ON arrivals.papel = rejects.papel AND received_at > rejected_at AND received_at <= rejected_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY fallback_id ORDER BY received_at, message_id) = 1
"""


def approx_hot_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the topic's most frequent tickers, using bounded memory regardless of ticker cardinality."""
    job = HotKeyTracker(spark, new_scratch_path(spark, "hot-tickers"), KEY_COLUMN)
    job.run(inputs.read_micro_batch_stream(spark, sf_dir))
    return job.result()

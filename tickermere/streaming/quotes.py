"""Streaming jobs over the ticker, timestamp and price of stock messages.

These jobs accept arbitrarily late data, so a watermark could not evict their state, and the stream may be heavily
skewed toward one ticker. They therefore keep state in tables and reduce each micro-batch with batch aggregations,
instead of routing all of a ticker's messages through a single state store task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickermere.functions.times import (
    HOUR,
    MINUTE,
    period_index,
    seconds_between,
    utc_hour,
)
from tickermere.operators.joins import anti_join, null_safe_join
from tickermere.operators.latest import first_per_key, latest_times
from tickermere.operators.messages import ARRIVAL_ORDER
from tickermere.operators.ordered import PrecedingAggregate, with_running_aggregates
from tickermere.sources.layouts import BUCKET_COLUMN, DEFAULT_BUCKETS
from tickermere.sources.loads import AppendOnlyTable
from tickermere.sources.state import DailyStore, KeyedStore
from tickermere.stocks import (
    KEY_COLUMN,
    SNAPSHOT_KEY_COLUMNS,
    TIME_COLUMN,
    extract_quotes,
    extract_snapshot_keys,
    price_ratio,
)
from tickermere.streaming.job import ChunkedStreamJob, StreamJob

LATE_AFTER_SECONDS = 24 * HOUR
ALERT_PERCENT = 5
SESSION_GAP_SECONDS = 30 * MINUTE

_SNAPSHOT_KEY_SCHEMA = "papel string, process_date timestamp"


class AppendOnlyJob(ChunkedStreamJob):
    """Base class for jobs that write their result to an append-only table."""

    result_schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sink = AppendOnlyTable(spark, f"{folder}/result")

    def result(self) -> DataFrame:
        return self.sink.read(StructType.fromDDL(self.result_schema)).drop(
            BUCKET_COLUMN
        )


class Deduplication(ChunkedStreamJob):
    """Deduplicates snapshots, keeping the first arrival. The day-partitioned sink also serves as the job's state."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{_SNAPSHOT_KEY_SCHEMA}, message_id bigint, received_at timestamp, cotacao decimal(10,2)"
        self.sink = DailyStore(spark, f"{folder}/result", schema, TIME_COLUMN)
        self.stores = [self.sink]

    def prepare(self, messages: DataFrame) -> DataFrame:
        return extract_quotes(messages, [*ARRIVAL_ORDER, "received_at"])

    def process(self, batch: DataFrame, batch_label: str) -> None:
        new_records = anti_join(
            batch, self.sink.around(batch, TIME_COLUMN), SNAPSHOT_KEY_COLUMNS
        )
        self.sink.add(
            first_per_key(new_records, SNAPSHOT_KEY_COLUMNS, ARRIVAL_ORDER), batch_label
        )

    def result(self) -> DataFrame:
        return self.sink.read()


def _with_preceding_max(batch: DataFrame, value_col: str) -> DataFrame:
    """Add ``earlier``: the maximum of ``value_col`` over the ticker's earlier arrivals within the batch."""
    return with_running_aggregates(
        batch, [KEY_COLUMN], ARRIVAL_ORDER, earlier=PrecedingAggregate("max", value_col)
    )


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy(KEY_COLUMN).agg(F.expr("max(quote) AS quote"))


class PriceAlerts(AppendOnlyJob):
    """Emits an alert when a newer quote differs from the ticker's last known quote by at least ``ALERT_PERCENT``."""

    result_schema = (
        f"message_id bigint, {_SNAPSHOT_KEY_SCHEMA}, "
        "cotacao decimal(10,2), previous_cotacao decimal(10,2), move_ratio double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder)
        schema = "papel string, quote struct<time: timestamp, batch: bigint, message: bigint, price: decimal(10,2)>"
        self.known = KeyedStore(
            spark,
            f"{folder}/known",
            schema,
            _get_latest_quotes,
            KEY_COLUMN,
            buckets=buckets,
        )
        self.stores = [self.known]

    def prepare(self, messages: DataFrame) -> DataFrame:
        return extract_quotes(messages, ARRIVAL_ORDER).where("cotacao > 0")

    def process(self, batch: DataFrame, batch_label: str) -> None:
        # The known quote has the latest timestamp; ``~`` reverses the id order so ties go to the first arrival.
        quotes = batch.selectExpr(
            "*",
            "struct(process_date AS time, ~batch_id AS batch, ~message_id AS message, cotacao AS price) AS quote",
        )
        stored = self.known.lookup(batch).withColumnRenamed("quote", "stored")
        alerts = (
            null_safe_join(
                _with_preceding_max(quotes, "quote"), stored, [KEY_COLUMN], "left"
            )
            .selectExpr("*", "greatest(stored, earlier) AS known")
            .where(
                f"process_date > known.time AND abs(cotacao - known.price) * 100 >= known.price * {ALERT_PERCENT}"
            )
            .selectExpr(
                "message_id",
                *SNAPSHOT_KEY_COLUMNS,
                "cotacao",
                "known.price AS previous_cotacao",
                f"{price_ratio('cotacao', 'known.price')} - 1 AS move_ratio",
            )
        )
        # Write alerts before updating state, so a batch retried between the two writes sees the same known quotes.
        self.sink.append(alerts, batch_label)
        self.known.add(_get_latest_quotes(quotes), batch_label)


class ArrivalStates(AppendOnlyJob):
    """Classifies each message as new, fresh, repeat or stale relative to its ticker's latest known timestamp."""

    result_schema = f"message_id bigint, {_SNAPSHOT_KEY_SCHEMA}, known_date timestamp, arrival_state string"

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder)
        merge_fn = partial(latest_times, key=KEY_COLUMN, time=TIME_COLUMN)
        self.known = KeyedStore(
            spark,
            f"{folder}/known",
            _SNAPSHOT_KEY_SCHEMA,
            merge_fn,
            KEY_COLUMN,
            buckets=buckets,
        )
        self.stores = [self.known]

    def start_from(self, history: DataFrame) -> None:
        """Initialize each ticker's latest timestamp from historical snapshots, unless resuming from a checkpoint."""
        if not self.is_resuming():
            self.known.add(latest_times(history, KEY_COLUMN, TIME_COLUMN), "history")

    def prepare(self, messages: DataFrame) -> DataFrame:
        return extract_snapshot_keys(messages, ARRIVAL_ORDER)

    def process(self, batch: DataFrame, batch_label: str) -> None:
        stored = self.known.lookup(batch).withColumnRenamed(TIME_COLUMN, "stored")
        classified = null_safe_join(
            _with_preceding_max(batch, TIME_COLUMN), stored, [KEY_COLUMN], "left"
        ).selectExpr(
            "message_id",
            *SNAPSHOT_KEY_COLUMNS,
            "greatest(stored, earlier) AS known_date",
            """CASE WHEN known_date IS NULL THEN 'new' WHEN process_date > known_date THEN 'fresh'
                    WHEN process_date = known_date THEN 'repeat' ELSE 'stale' END AS arrival_state""",
        )
        # Write results before updating state, so a batch retried between the two writes sees the same known timestamps.
        self.sink.append(classified, batch_label)
        self.known.add(latest_times(batch, KEY_COLUMN, TIME_COLUMN), batch_label)


def _merge_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy(KEY_COLUMN, "hour_start").agg(
        F.expr("min_by(open_price, struct(open_time, -open_price)) AS open_price"),
        F.expr("max(high_price) AS high_price"),
        F.expr("min(low_price) AS low_price"),
        F.expr("max_by(close_price, struct(close_time, close_price)) AS close_price"),
        F.expr("sum(messages) AS messages"),
        F.expr("min(open_time) AS open_time"),
        F.expr("max(close_time) AS close_time"),
    )


class HourlyBars(StreamJob):
    """Maintains an OHLC bar per ticker and scrape hour. Messages past the lateness threshold go to ``late`` instead."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        price_ddl = ", ".join(
            f"{name}_price decimal(10,2)" for name in ("open", "high", "low", "close")
        )
        time_ddl = ", ".join(
            f"{name} timestamp" for name in ("open_time", "close_time")
        )
        schema = f"papel string, hour_start timestamp, {price_ddl}, messages bigint, {time_ddl}"
        self.bars = DailyStore(
            spark, f"{folder}/bars", schema, "hour_start", _merge_bars
        )
        self.stores = [self.bars]
        self.late = AppendOnlyTable(spark, f"{folder}/late")

    def prepare(self, messages: DataFrame) -> DataFrame:
        return extract_quotes(messages, ["message_id", "received_at"]).where(
            "cotacao > 0"
        )

    def process(self, batch: DataFrame, batch_label: str) -> None:
        is_late = (
            f"{seconds_between(TIME_COLUMN, 'received_at')} > {LATE_AFTER_SECONDS}"
        )
        ticks = batch.where(f"NOT {is_late}").selectExpr(
            KEY_COLUMN,
            f"{utc_hour(TIME_COLUMN)} AS hour_start",
            *(f"cotacao AS {name}_price" for name in ("open", "high", "low", "close")),
            "1 AS messages",
            "process_date AS open_time",
            "process_date AS close_time",
        )
        self.bars.add(_merge_bars(ticks), batch_label)
        self.late.append(batch.where(is_late), batch_label)

    def result(self) -> DataFrame:
        return self.bars.read().drop("open_time", "close_time")


def _merge_sessions(runs: DataFrame) -> DataFrame:
    """Merge each ticker's sessions that overlap or are less than ``SESSION_GAP_SECONDS`` apart.

    Sessions that start in the same gap-sized time bucket always merge. Pre-aggregating them limits the window function
    to at most one row per bucket, regardless of the ticker's message count.
    """
    session_aggs = [
        F.expr("min(first_time) AS first_time"),
        F.expr("max(last_time) AS last_time"),
        F.expr("sum(messages) AS messages"),
    ]
    window_spec = "PARTITION BY papel ORDER BY first_time"
    preceding_max_end = f"max(last_time) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_session = (
        f"{seconds_between('reach', 'first_time')} >= {SESSION_GAP_SECONDS}"
    )
    return (
        runs.groupBy(
            KEY_COLUMN,
            F.expr(f"{period_index('first_time', SESSION_GAP_SECONDS)} AS period"),
        )
        .agg(*session_aggs)
        .selectExpr("*", f"{preceding_max_end} AS reach")
        .selectExpr(
            "*", f"count_if({is_new_session}) OVER ({window_spec}) AS session_no"
        )
        .groupBy(KEY_COLUMN, "session_no")
        .agg(*session_aggs)
    )


class ScrapeSessions(StreamJob):
    """Groups each ticker's scrapes into sessions. A late message may extend a session or merge two."""

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder)
        schema = (
            "papel string, first_time timestamp, last_time timestamp, messages bigint"
        )
        self.sessions = KeyedStore(
            spark,
            f"{folder}/sessions",
            schema,
            _merge_sessions,
            KEY_COLUMN,
            buckets=buckets,
        )
        self.stores = [self.sessions]

    def prepare(self, messages: DataFrame) -> DataFrame:
        return extract_snapshot_keys(messages)

    def process(self, batch: DataFrame, batch_label: str) -> None:
        intervals = batch.selectExpr(
            KEY_COLUMN,
            "process_date AS first_time",
            "process_date AS last_time",
            "1 AS messages",
        )
        self.sessions.add(_merge_sessions(intervals), batch_label)

    def result(self) -> DataFrame:
        return self.sessions.read()

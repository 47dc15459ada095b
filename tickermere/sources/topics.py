"""Topics: logs of unkeyed text messages, backed by a directory or by Kafka."""

from __future__ import annotations

import json
import uuid
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickermere.sources.layouts import BUCKET_COLUMN
from tickermere.sources.loads import AppendOnlyTable
from tickermere.sources.tables import read_table, stream_table

# ``batch_id`` identifies the batch a message was delivered in. ``reasons`` is set only on fallback topics, and
# ``page_id`` only on messages scraped from a page.
MESSAGE_SCHEMA = (
    "message_id bigint, batch_id bigint, partition_no int, received_at timestamp, payload string, "
    "reasons array<string>, page_id bigint"
)
REJECT_SCHEMA = "fallback_id bigint, rejected_at timestamp, payload string"
_LAST_IDS = "_last_ids"


class Topic(Protocol):
    """The topic interface used by jobs. Messages follow ``MESSAGE_SCHEMA``."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def read_stream(self, max_bytes: int | None = None) -> DataFrame:
        """Stream from the earliest message. ``max_bytes`` caps file bytes per micro-batch, at the cost of ordering."""

    def live_sql(self) -> str:
        """Build a SQL query that returns the currently retained messages on every run."""

    def publish(self, messages_df: DataFrame, label: str | None = None) -> None:
        """Append messages. Only ``payload`` is required; ``label`` identifies retries of the same write."""


def to_rejects(messages_df: DataFrame) -> DataFrame:
    """Convert messages from a fallback topic to ``REJECT_SCHEMA``."""
    return messages_df.selectExpr(
        "message_id AS fallback_id", "received_at AS rejected_at", "payload"
    )


class FolderTopic:
    """A directory-backed topic that supports one publisher at a time. ``retained`` is a table of initial messages.

    Publishing is atomic and each micro-batch reads all new files, so a published batch is never split. JSON compresses
    well and is slow to parse, so row groups are kept small to let consumers split a file without a shuffle.
    """

    ROW_GROUP_BYTES = 4 << 20

    def __init__(self, spark: SparkSession, path: str, retained: str | None = None):
        self.spark = spark
        self.loads = AppendOnlyTable(spark, path, retained)
        self.schema = StructType.fromDDL(MESSAGE_SCHEMA)

    def read(self) -> DataFrame:
        return self.loads.read(self.schema).drop(BUCKET_COLUMN)

    def read_stream(self, max_bytes: int | None = None) -> DataFrame:
        self.loads.folder.create()
        paths = filter(None, [self.loads.seed, self.loads.folder.path])
        return reduce(
            DataFrame.unionByName,
            (stream_table(self.spark, path, self.schema, max_bytes) for path in paths),
        )

    def live_sql(self) -> str:
        return self.loads.live_sql(self.schema)

    def publish(self, messages_df: DataFrame, label: str | None = None) -> None:
        if label and self.loads.find(label):
            return
        defaults = {
            "partition_no": "0",
            "received_at": "current_timestamp()",
            "reasons": "NULL",
            "page_id": "NULL",
        }
        needs_ids = not {"batch_id", "message_id"} <= set(messages_df.columns)
        if needs_ids:
            last_ids = json.loads(
                self.loads.folder.read_text(_LAST_IDS) or "null"
            ) or _get_max_ids(self.read())
            defaults |= {
                "batch_id": f"{last_ids[0] + 1}",
                "message_id": f"{last_ids[1] + 1} + monotonically_increasing_id()",
            }
        column_exprs = defaults | {name: name for name in messages_df.columns}
        cast_exprs = (
            f"CAST({column_exprs[f.name]} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        # Invalidate the cached last IDs while they may be stale. Only a cache miss requires a full topic scan.
        self.loads.folder.write_text(_LAST_IDS, "")
        write_options = {"parquet.block.size": self.ROW_GROUP_BYTES}
        load_path = self.loads.append(
            messages_df.selectExpr(*cast_exprs), label, **write_options
        )
        if needs_ids:
            load_max_ids = (
                _get_max_ids(read_table(self.spark, load_path, self.schema))
                if load_path
                else last_ids
            )
            self.loads.folder.write_text(
                _LAST_IDS, json.dumps(list(map(max, last_ids, load_max_ids)))
            )


def _get_max_ids(messages_df: DataFrame) -> list[int]:
    return list(
        messages_df.selectExpr(
            "coalesce(max(batch_id), -1)", "coalesce(max(message_id), -1)"
        ).first()
    )


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Kafka does not record delivery batches, so ``batch_id`` is null and streaming jobs fill in their micro-batch ID.
    Publishing is at-least-once: a retry sends the messages again. Partitions are split into offset ranges, so that
    a topic with few partitions or a hot partition is not bottlenecked on a single task.
    """

    MAX_PARTITIONS = 1 << 16
    MESSAGES_PER_CORE = 50_000

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self.spark = spark
        self.name = name
        self.connection = {"kafka.bootstrap.servers": bootstrap_servers}

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def read_stream(self, max_bytes: int | None = None) -> DataFrame:
        max_offsets = (
            self.MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return self._load(
            self.spark.readStream.option("maxOffsetsPerTrigger", max_offsets)
        )

    def live_sql(self) -> str:
        view = f"kafka_{uuid.uuid4().hex}"
        self.read().createTempView(view)
        return f"SELECT * FROM {view}"

    def publish(self, messages_df: DataFrame, label: str | None = None) -> None:
        self.to_records(messages_df).write.format("kafka").options(
            topic=self.name, **self.connection
        ).save()

    @classmethod
    def from_records(cls, records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. Message IDs preserve offset order within each partition."""
        header_expr = "CAST(get(filter(headers, header -> header.key = '{}'), 0).value AS STRING)".format
        return records_df.selectExpr(
            f"`offset` * {cls.MAX_PARTITIONS} + `partition` AS message_id",
            "CAST(NULL AS BIGINT) AS batch_id",
            "`partition` AS partition_no",
            "`timestamp` AS received_at",
            "CAST(value AS STRING) AS payload",
            f"from_json({header_expr('reasons')}, 'ARRAY<STRING>') AS reasons",
            f"try_cast({header_expr('page_id')} AS BIGINT) AS page_id",
        )

    @staticmethod
    def to_records(messages_df: DataFrame) -> DataFrame:
        """Convert messages to unkeyed Kafka records, storing reasons and lineage in the record headers."""
        value_exprs = {"reasons": "to_json(reasons)", "page_id": "string(page_id)"}
        header_names = (name for name in value_exprs if name in messages_df.columns)
        headers = ", ".join(
            f"named_struct('key', '{name}', 'value', binary({value_exprs[name]}))"
            for name in header_names
        )
        return messages_df.selectExpr(
            "binary(payload) AS value",
            *([f"array({headers}) AS headers"] if headers else []),
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": True,
            **self.connection,
        }
        kafka_reader = reader.format("kafka").option(
            "maxRecordsPerPartition", self.MESSAGES_PER_CORE
        )
        return self.from_records(kafka_reader.options(**options).load())

"""Base classes for streaming jobs: checkpointing, triggers, and batch labels for idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from concurrent.futures import ThreadPoolExecutor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickermere.operators.joins import with_hash_join_hint, null_safe_join
from tickermere.operators.ordered import PrecedingAggregate, with_running_aggregates
from tickermere.session import cached
from tickermere.sources.files import StagingFolder, Folder
from tickermere.sources.state import MergeOnReadStore
from tickermere.sources.tables import read_table

STEP_BYTES_PER_CORE = 128 * 1024 * 1024
# When a producer batch may span chunks, it is split only between blocks of this many message ids.
IDS_PER_BLOCK = 256
# Small row groups let all cores read a chunk's files in parallel without a shuffle.
_STEP_PARQUET_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.enable.dictionary#payload": False,
}
_MESSAGE_BYTES = "coalesce(octet_length(payload), 0) + 64"


def default_step_bytes(spark: SparkSession) -> int:
    """Return the default backlog chunk size in bytes, scaled to the cluster's parallelism."""
    return STEP_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and any state in ``folder``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.stores: list[MergeOnReadStore] = []

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Transform messages into the input rows for :meth:`process`."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_label: str) -> None:
        """Write a cached batch to the sinks. ``batch_label`` is stable across retries."""

    def is_resuming(self) -> bool:
        """Return whether a previous run has started a micro-batch."""
        return bool(Folder(self.spark, self.folder).glob("checkpoint/offsets/[0-9]*"))

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, triggering indefinitely at interval ``every``. By default, process available data and stop.

        With an interval trigger, ``stores`` are compacted in the background to avoid blocking micro-batches.
        """
        for store in self.stores:
            store.upkeep = ThreadPoolExecutor(1) if every else None
        return (
            self._streaming_plan(messages)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._process_epoch)
            .start()
        )

    def run(self, messages: DataFrame) -> None:
        """Process the messages received since the last run, blocking until the query finishes."""
        self.start(messages).awaitTermination()

    def _streaming_plan(self, messages: DataFrame) -> DataFrame:
        return self.prepare(messages)

    def _process_epoch(self, batch: DataFrame, epoch_id: int) -> None:
        with cached(batch):
            self.process(batch, _build_batch_label(batch, epoch_id))


class ChunkedStreamJob(StreamJob):
    """Processes a backlog in arrival order, in separately committed chunks of about ``step_bytes``.

    A source rate limit cannot do this, because topic files are unordered and a producer batch may span several. A
    micro-batch larger than one chunk is staged once, with a ``step`` partition per chunk; a restart resumes from there.
    """

    # Whether all messages with the same ``batch_id`` must stay in one chunk, regardless of size.
    whole_deliveries = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.step_bytes = default_step_bytes(spark)

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        # A retried micro-batch must split into the same chunks, even if the cluster size has changed.
        checkpoint = Folder(self.spark, f"{self.folder}/checkpoint")
        if saved_step_bytes := checkpoint.read_text("step_bytes"):
            self.step_bytes = int(saved_step_bytes)
        else:
            checkpoint.write_text("step_bytes", str(self.step_bytes))
        return super().start(messages, every)

    def _streaming_plan(self, messages: DataFrame) -> DataFrame:
        return messages

    def _process_epoch(self, batch: DataFrame, epoch_id: int) -> None:
        messages = batch.fillna({"batch_id": epoch_id})
        batch_label = _build_batch_label(batch, epoch_id)
        backlog = Folder(self.spark, f"{self.folder}/backlogs/{batch_label}")
        if backlog.glob("done"):
            return
        if not backlog.glob("steps") and _size(messages) <= self.step_bytes:
            # Repartition because a single chunk spans only a few topic files or partitions, and decoding is expensive.
            self._process_step(
                messages.repartition(self.spark.sparkContext.defaultParallelism),
                batch_label,
            )
            return
        with StagingFolder(backlog) as staging:
            if not backlog.glob("steps"):
                chunked = self._with_steps(messages).hint("rebalance", "step")
                chunked.write.options(**_STEP_PARQUET_OPTIONS).partitionBy(
                    "step"
                ).parquet(staging.path)
                staging.publish("steps")
            for chunk_id in sorted(
                int(name.partition("=")[2]) for name in backlog.glob("steps/step=*")
            ):
                if not backlog.glob(f"done-{chunk_id}"):
                    chunk = read_table(
                        self.spark, backlog / f"steps/step={chunk_id}", messages.schema
                    )
                    self._process_step(chunk, f"{batch_label}-{chunk_id}")
                    backlog.create(f"done-{chunk_id}")
            backlog.create("done")
            staging.discard()

    def _with_steps(self, messages: DataFrame) -> DataFrame:
        block_expr = (
            "0" if self.whole_deliveries else f"floor(message_id / {IDS_PER_BLOCK})"
        )
        blocks = messages.withColumn("_block", F.expr(block_expr))
        block_key_cols = ["batch_id", "_block"]
        block_sizes = blocks.groupBy(*block_key_cols).agg(
            F.expr(f"sum({_MESSAGE_BYTES}) AS bytes")
        )
        offsets = with_running_aggregates(
            block_sizes, [], block_key_cols, earlier=PrecedingAggregate("sum", "bytes")
        )
        chunk_ids = offsets.selectExpr(
            *block_key_cols, f"coalesce(earlier, 0) div {self.step_bytes} AS step"
        )
        return null_safe_join(
            blocks, with_hash_join_hint(chunk_ids), block_key_cols
        ).drop("_block")

    def _process_step(self, messages: DataFrame, batch_label: str) -> None:
        with cached(self.prepare(messages)) as batch:
            self.process(batch, batch_label)


def _size(messages: DataFrame) -> int:
    return messages.selectExpr(f"coalesce(sum({_MESSAGE_BYTES}), 0)").first()[0]


def _build_batch_label(batch: DataFrame, epoch_id: int) -> str:
    """Combine the per-checkpoint query id and the epoch id, so labels stay unique when a new checkpoint starts at 0."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{epoch_id}"

"""Streaming jobs that validate a dataset's topic and store the accepted messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickermere.datasets import Dataset
from tickermere.functions.sql_text import quoted
from tickermere.lake import Lake
from tickermere.operators.joins import anti_join, with_hash_join_hint, null_safe_join
from tickermere.operators.latest import latest_per_key
from tickermere.operators.messages import ARRIVAL_ORDER, conform_to_schema
from tickermere.operators.validation import (
    PRESENCE,
    STRICT,
    WHOLE_BATCH,
    ValidationPolicy,
    judge,
    route,
)
from tickermere.session import cached
from tickermere.streaming.job import ChunkedStreamJob

LIVE_INTERVAL = "2 seconds"


class ValidatingJob(ChunkedStreamJob):
    """Base class for jobs that validate each message against the dataset's contract."""

    def __init__(
        self, lake: Lake, dataset: Dataset, name: str, policy: ValidationPolicy
    ):
        super().__init__(lake.spark, lake.job_folder(name, dataset))
        self.dataset = dataset
        self.policy = policy
        self.whole_deliveries = policy.whole_batch
        self.topic = lake.topic(dataset.name)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return judge(messages, self.dataset.schema, self.policy)

    def catch_up(self) -> None:
        """Process the messages published to the dataset's topic since the last run."""
        self.run(self.topic.read_stream())

    def split(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a batch into accepted messages, cast to the dataset schema, and unmodified rejected messages."""
        accepted, rejected = route(batch, self.policy)
        return (
            conform_to_schema(
                accepted, self.dataset.schema, [*ARRIVAL_ORDER, "page_id"], judged=True
            ),
            rejected,
        )


class Ingestion(ValidatingJob):
    """Writes accepted messages to the raw zone and the serving store, and routes rejects to the fallback topic.

    Each sink is idempotent per micro-batch, so a retry after a crash between sinks performs only the missing writes.
    """

    def __init__(
        self,
        lake: Lake,
        dataset: Dataset,
        policy: ValidationPolicy = WHOLE_BATCH,
        serving_prefix: str | None = None,
    ):
        super().__init__(lake, dataset, "ingest", policy)
        self.raw = lake.raw(dataset)
        self.raw.bounded_loads = True
        self.serving = lake.serving(dataset)
        self.stores = [self.serving.store]
        self.serving_prefix = serving_prefix or dataset.serving_prefix
        self.fallback = lake.topic(dataset.fallback_topic)

    def process(self, batch: DataFrame, batch_label: str) -> None:
        accepted, rejected = self.split(batch)
        stored = self.raw.append(accepted, batch_label)
        if stored is not None:
            self.serving.upsert(stored, self.dataset, batch_label, self.serving_prefix)
        self.fallback.publish(rejected, batch_label)


class LatestSnapshotUpsert(ValidatingJob):
    """Upserts the latest snapshot per key into the serving store, so late messages never overwrite newer data."""

    def __init__(self, lake: Lake, dataset: Dataset, policy: ValidationPolicy = STRICT):
        super().__init__(lake, dataset, "serve-newest", policy)
        self.serving = lake.serving(dataset)
        self.stores = [self.serving.store]

    def process(self, batch: DataFrame, batch_label: str) -> None:
        with cached(self.split(batch)[0]) as accepted:
            self.serving.upsert_newest(accepted, self.dataset, batch_label)


class IncrementalRefresh(ValidatingJob):
    """Incrementally merges the topic into the processed table, reading the raw zone only for the initial load.

    The table has an extra ``message_id`` column, and no other job may publish it while this job maintains it. It has
    as many hash buckets as the raw zone. Each batch ranks only its own keys, and reads and rewrites only their buckets.
    """

    def __init__(
        self, lake: Lake, dataset: Dataset, policy: ValidationPolicy = WHOLE_BATCH
    ):
        super().__init__(lake, dataset, "merge", policy)
        self.raw = lake.raw(dataset)
        self.table = lake.processed(dataset)

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        if self.is_resuming():
            self.table.register()
        else:
            latest_records = self._latest(self.raw.read(["message_id"]))
            self.table.replace_in_buckets(
                latest_records, self.dataset.key, self.raw.layout.buckets
            )
        return super().start(messages, every)

    def process(self, batch: DataFrame, batch_label: str) -> None:
        with cached(self.split(batch)[0].drop("batch_id", "page_id")) as accepted:
            if not accepted.isEmpty():
                self.table.update(
                    accepted, lambda target: self._merged(target, accepted), batch_label
                )

    def _merged(self, target: DataFrame, accepted: DataFrame) -> DataFrame:
        key_cols = [self.dataset.key]
        keys = with_hash_join_hint(accepted.select(quoted(self.dataset.key)).distinct())
        matched = null_safe_join(target, keys, key_cols, "left_semi")
        unmatched = null_safe_join(target, keys, key_cols, "left_anti")
        # The initial load from the raw zone may already include some of these messages.
        new_records = anti_join(
            accepted, matched, [*key_cols, self.dataset.time_field, "message_id"]
        )
        return unmatched.unionByName(self._latest(matched.unionByName(new_records)))

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.dataset.key, self.dataset.time_field)


def start_ingestion(
    lake: Lake,
    source: str,
    topic: str,
    key: str | None = None,
    policy: ValidationPolicy = WHOLE_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Start ingesting a topic using the stored contract for ``source``/``topic``, resuming from the checkpoint.

    Pass ``every=LIVE_INTERVAL`` to run indefinitely. Consumers expect the serving key prefix ``source.topic:`` with
    the presence policy, and ``source:topic:`` with any other policy.
    """
    dataset = lake.dataset(source, topic, key)
    job = Ingestion(
        lake, dataset, policy, f"{dataset.table_name}:" if policy == PRESENCE else None
    )
    return job.start(job.topic.read_stream(), every)

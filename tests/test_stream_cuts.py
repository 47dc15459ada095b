"""Streaming jobs produce the same result across micro-batch splits, restarts and batch replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_matches_sql, assert_rows, collect_tuples
from tickermere.plans import ingestion, inputs, processed, serving, streams
from tickermere.plans.packing import pack_fields
from tickermere.sources import state
from tickermere.sources.topics import FolderTopic, to_rejects
from tickermere.streaming.ingest import (
    IncrementalRefresh,
    Ingestion,
    LatestSnapshotUpsert,
)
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


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(state, "LOADS_PER_GENERATION", 2)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def in_order(spark, awkward):
    predicates = ["batch_id < 50", "batch_id BETWEEN 50 AND 99", "batch_id > 99"]
    return [
        inputs.messages(spark, awkward).where(predicate) for predicate in predicates
    ]


@pytest.fixture
def shuffled(spark, awkward):
    return [
        inputs.messages(spark, awkward).where(f"pmod(hash(message_id), 3) = {bucket}")
        for bucket in range(3)
    ]


def run_and_replay_batch(create_job, read_stream):
    """Run a micro-batch, delete its checkpoint commit file, and restart the job to replay it."""
    job = create_job()
    job.run(read_stream())
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    create_job().run(read_stream())
    return job


def run_micro_batches(topic, batches, create_job):
    for messages in batches:
        topic.publish(messages)
        job = run_and_replay_batch(create_job, topic.read_stream)
    return job


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (Deduplication, streams.STREAM_DEDUPLICATE_SQL),
        (PriceAlerts, streams.STREAM_PRICE_ALERTS_SQL),
    ],
    ids=["deduplication", "alerts"],
)
def test_order_dependent_jobs_match_sql(
    spark, awkward, topic, folder, in_order, job_type, statement
):
    assert_matches_sql(
        run_micro_batches(topic, in_order, lambda: job_type(spark, folder)).result(),
        awkward,
        statement,
    )


def test_arrival_states_match_sql(spark, awkward, topic, folder, in_order):
    def create_job():
        job = ArrivalStates(spark, folder)
        job.start_from(inputs.history(spark, awkward))
        return job

    assert_matches_sql(
        run_micro_batches(topic, in_order, create_job).result(),
        awkward,
        streams.STREAM_ARRIVAL_STATES_SQL,
    )


def test_sessions_handle_out_of_order_messages(spark, awkward, topic, folder, shuffled):
    job = run_micro_batches(topic, shuffled, lambda: ScrapeSessions(spark, folder))
    assert_matches_sql(job.result(), awkward, streams.STREAM_SCRAPE_SESSIONS_SQL)


def test_hourly_bars_handle_out_of_order_messages_and_separate_late_data(
    spark, awkward, topic, folder, shuffled
):
    job = run_micro_batches(topic, shuffled, lambda: HourlyBars(spark, folder))
    assert_matches_sql(job.result(), awkward, streams.STREAM_PRICE_BARS_SQL)
    late_count = job.late.read().count()
    aggregated_count = job.result().selectExpr("sum(messages)").first()[0]
    assert (
        late_count > 0
        and late_count + aggregated_count == job.prepare(topic.read()).count()
    )


def test_topic_health_handles_out_of_order_messages(
    spark, awkward, topic, folder, shuffled
):
    job = run_micro_batches(
        topic,
        shuffled,
        lambda: TopicHealthMonitor(
            spark, folder, inputs.read_stock_contract(spark, awkward)
        ),
    )
    assert_matches_sql(job.result(), awkward, streams.STREAM_TOPIC_HEALTH_SQL)


def test_reject_recovery_handles_lag_in_either_stream(
    spark, awkward, topic, folder, shuffled, tmp_path
):
    fallback_topic = FolderTopic(spark, str(tmp_path / "fallback"))
    rejects = inputs.table(spark, awkward, "fallback_messages").toDF(
        "message_id", "received_at", "payload"
    )
    interleaved_batches = [
        (fallback_topic, rejects.where("message_id % 2 = 0")),
        (topic, shuffled[0]),
        (topic, shuffled[1]),
        (fallback_topic, rejects.where("message_id % 2 = 1")),
        (topic, shuffled[2]),
    ]
    for target_topic, messages in interleaved_batches:
        target_topic.publish(messages)
        job = run_and_replay_batch(
            lambda: RejectRecovery(
                spark, folder, inputs.read_stock_contract(spark, awkward)
            ),
            lambda: RejectRecovery.both(
                to_rejects(fallback_topic.read_stream()), topic.read_stream()
            ),
        )
    assert_matches_sql(job.result(), awkward, streams.STREAM_REJECT_RECOVERY_SQL)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(
    spark, topic, folder
):
    ticker_expr = """CASE WHEN id % 90 = 0 THEN 'warm' WHEN id % 3 = 1 THEN 'hot' WHEN id % 210 = 2 THEN 'cool'
        ELSE string(id) END"""
    id_ranges = [spark.range(start, start + 30_000) for start in (0, 30_000, 60_000)]
    batches = [
        ids.selectExpr(f"to_json(struct({ticker_expr} AS papel)) AS payload")
        for ids in id_ranges
    ]
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(
            run_micro_batches(
                topic, batches, lambda: HotKeyTracker(spark, folder, "papel")
            ).result()
        )
    }
    assert actual == {
        "warm": (pytest.approx(1000, abs=450), 90_000),
        "hot": (pytest.approx(30_000, abs=450), 90_000),
    }


def test_streaming_upserts_match_batch_merge(spark, awkward, in_order):
    lake = inputs.create_lake(spark, awkward, "serving_entries")
    job = run_micro_batches(
        lake.topic("stock"),
        in_order,
        lambda: Ingestion(lake, inputs.get_stock_dataset(lake)),
    )
    assert_matches_sql(job.serving.fields(), awkward, serving.SERVING_UPSERT_SQL)


def test_unordered_backlog_commits_in_steps_and_recovers_from_crash(spark, awkward):
    lake = inputs.create_lake(spark, awkward, "serving_entries")
    attempts = []
    messages = inputs.messages(spark, awkward)
    lake.topic("stock").publish(messages.repartition(5, "message_id"))

    class FailOnceIngestion(Ingestion):
        def process(self, batch, label):
            attempts.append(label)
            if len(attempts) == 2:
                self.raw.append(self.split(batch)[0], label)
                raise OSError("power cut")
            super().process(batch, label)

    job = FailOnceIngestion(lake, inputs.get_stock_dataset(lake))
    job.step_bytes = messages.selectExpr("sum(length(payload)) * 2 div 5").first()[0]
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up()
    FailOnceIngestion(lake, inputs.get_stock_dataset(lake)).catch_up()
    assert [label[-1] for label in attempts] == ["0", "1", "1", "2"]
    sink_rows = pack_fields(
        ingestion.read_both_sinks(lake).drop("reasons"),
        before=["message_id", "sink", "payload"],
    )
    assert_matches_sql(sink_rows, awkward, ingestion.INGEST_STOCK_STREAM_SQL)
    assert_matches_sql(job.serving.fields(), awkward, serving.SERVING_UPSERT_SQL)


def test_alerts_preserve_arrival_order_across_backlog_steps(
    spark, awkward, topic, folder, shuffled
):
    for messages in shuffled:
        topic.publish(messages)
    job = PriceAlerts(spark, folder)
    job.step_bytes = topic.read().selectExpr("sum(length(payload)) div 2").first()[0]
    assert_matches_sql(
        run_and_replay_batch(lambda: job, topic.read_stream).result(),
        awkward,
        streams.STREAM_PRICE_ALERTS_SQL,
    )
    assert len(list(Path(folder).glob("backlogs/*/done-*"))) == 3 and not list(
        Path(folder).glob("backlogs/*/steps")
    )


def test_latest_snapshot_upsert_matches_single_run(spark, awkward, in_order):
    baseline_lake = inputs.create_lake(
        spark, awkward, "serving_entries", "stock_messages"
    )
    baseline_job = LatestSnapshotUpsert(
        baseline_lake, inputs.get_stock_dataset(baseline_lake)
    )
    baseline_job.catch_up()
    lake = inputs.create_lake(spark, awkward, "serving_entries")
    job = run_micro_batches(
        lake.topic("stock"),
        in_order,
        lambda: LatestSnapshotUpsert(lake, inputs.get_stock_dataset(lake)),
    )
    assert_rows(job.serving.fields(), collect_tuples(baseline_job.serving.fields()))
    assert_rows(
        job.serving.entries().drop("fields"),
        collect_tuples(baseline_job.serving.entries().drop("fields")),
    )


def test_incremental_refresh_in_reverse_order(spark, awkward, in_order):
    lake = inputs.create_lake(spark, awkward, "stock_history")
    job = run_micro_batches(
        lake.topic("stock"),
        in_order[::-1],
        lambda: IncrementalRefresh(lake, inputs.get_stock_dataset(lake)),
    )
    actual = pack_fields(job.table.read(), after=["message_id"])
    assert_matches_sql(actual, awkward, processed.PROCESSED_INCREMENTAL_MERGE_SQL)

"""Tests for the raw zone, serving store, topics and published tables."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from threading import Event, current_thread, main_thread

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tests.support.compare import assert_rows, at, collect_dicts, collect_tuples
from tests.support.lakes import (
    QUOTE_SCHEMA,
    QUOTES,
    list_data_files,
    create_payload_batch,
    create_df,
    quote,
    quotes,
    tickers,
)
from tickermere.lake import Lake
from tickermere.sources import files, state
from tickermere.sources.loads import AppendOnlyTable
from tickermere.sources.state import DailyStore, KeyedStore, MergeOnReadStore
from tickermere.sources.topics import FolderTopic, KafkaTopic

ID_SCHEMA = StructType().add("id", LongType())


def ids(store):
    return sorted(row["id"] for row in collect_dicts(store.read(ID_SCHEMA)))


def failing(rows):
    return rows.where("raise_error('disk full') IS NULL")


@pytest.fixture
def store(spark, tmp_path):
    return AppendOnlyTable(spark, str(tmp_path / "store"))


def test_append_is_idempotent_per_label(spark, store):
    assert store.append(spark.range(2), "a-1") == store.append(spark.range(5), "a-1")
    store.append(spark.range(1), "1")
    assert ids(store) == [0, 0, 1]


def test_empty_and_failed_appends_leave_no_data_files(spark, store):
    assert store.append(spark.range(0)) is None
    with pytest.raises(PySparkException):
        store.append(failing(spark.range(3)), "a")
    assert ids(store) == [] and not list_data_files(store.folder.path)


def test_append_rejects_path_traversal_in_labels(spark, store):
    with pytest.raises(ValueError):
        store.append(spark.range(1), "../up")


def test_compaction_allows_concurrent_reads_and_writes(spark, store):
    store.append(spark.range(2), "early")

    def rewrite(rows):
        AppendOnlyTable(spark, store.folder.path).append(spark.range(5, 6))
        assert ids(store) == [0, 1, 5]
        return rows.selectExpr("id + 10 AS id")

    store.compact(rewrite)
    store.append(spark.range(2), "early")
    assert ids(store) == [5, 10, 11]
    assert [Path(folder).name for folder in store.superseded()] == [
        "lake_generation=00000000"
    ]


def test_failed_compaction_causes_no_data_loss(spark, store):
    store.append(spark.range(2))
    with pytest.raises(PySparkException):
        store.compact(failing)
    store.append(spark.range(2, 3))
    assert ids(store) == [0, 1, 2] and store.superseded() == []
    store.compact(lambda rows: rows)
    assert ids(store) == [0, 1, 2]


def test_merge_on_read_store_compacts_and_removes_only_its_own_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "LOADS_PER_GENERATION", 3)
    monkeypatch.setattr(files, "READER_GRACE_SECONDS", 0)

    def open_store():
        return MergeOnReadStore(
            spark,
            str(tmp_path),
            "id bigint",
            lambda rows: rows.selectExpr("sum(id) AS id"),
        )

    open_store().add(spark.range(100, 101), "earlier-run")
    store = open_store()
    for i in range(7):
        store.add(spark.range(i, i + 1), f"batch{i}")
    assert collect_tuples(store.read()) == [(121,)]
    assert len(store.loads.new_loads()) <= 3
    assert store.loads.find("earlier-run") and not store.loads.find("batch2")


def test_writes_continue_in_order_during_background_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "LOADS_PER_GENERATION", 3)
    compaction_started = Event()
    resume_compaction = Event()

    def keep_last_write(rows):
        if current_thread() is not main_thread():
            compaction_started.set()
            assert resume_compaction.wait(60)
        return rows.selectExpr(f"max_by(id, {state.WRITE_NO_COLUMN}) AS id")

    store = MergeOnReadStore(spark, str(tmp_path), "id bigint", keep_last_write)
    with ThreadPoolExecutor(1) as store.upkeep:
        for i in range(5):
            store.add(spark.range(i, i + 1))
            assert i < 3 or compaction_started.wait(60)
        assert (
            collect_tuples(store.read()) == [(4,)] and not store.loads.last_compaction()
        )
        resume_compaction.set()
    store.add(spark.range(5, 6))
    assert collect_tuples(store.read()) == [(5,)] and len(store.loads.new_loads()) == 2


def test_read_racing_with_compaction_returns_each_row_once(spark, store, monkeypatch):
    store.append(spark.range(2))
    stale_bases = store._bases()
    store.compact(lambda rows: rows)
    monkeypatch.setattr(store, "_bases", lambda: stale_bases)
    assert ids(store) == [0, 1]


def corrupt_files(paths):
    for path in paths:
        path.write_text("made unreadable for this test")


def test_single_key_batches_do_not_read_or_rewrite_other_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "LOADS_PER_GENERATION", 4)

    def open_store(num_buckets):
        def merge(rows):
            return rows.groupBy("id").agg(F.sum("n").alias("n"))

        return KeyedStore(
            spark,
            str(tmp_path),
            "id bigint, n bigint",
            merge,
            "id",
            buckets=num_buckets,
        )

    open_store(8).add(spark.range(100).selectExpr("id", "1 AS n"))
    store = open_store(3)
    single_key_df = spark.range(7, 8).selectExpr("id", "1 AS n")
    store.compact()
    other_bucket_files = {
        path: path.read_bytes()
        for path in list_data_files(tmp_path)
        if 7 not in pq.read_table(path)[0].to_pylist()
    }
    corrupt_files(other_bucket_files)
    for _ in range(9):
        store.add(single_key_df)
    assert (
        collect_tuples(store.lookup(single_key_df)) == [(7, 10)]
        and store.loads.generation() == 3
    )
    for path, content in other_bucket_files.items():
        path.write_bytes(content)
    assert collect_tuples(store.read().selectExpr("count(*)", "sum(n)")) == [(100, 109)]


def test_daily_store_prunes_partitions_by_day(spark, tmp_path):
    store = DailyStore(spark, str(tmp_path), "seen timestamp", "seen")
    daily_rows = [(at(f"2021-01-0{day} 12:00"),) for day in range(1, 8)]
    store.add(create_df(spark, "seen timestamp", [*daily_rows, (None,)]))
    corrupt_files(
        path
        for path in list_data_files(tmp_path)
        if not path.parent.name.endswith(("18630", "18631"))
    )
    assert_rows(
        store.around(create_df(spark, "asked timestamp", daily_rows[2:4]), "asked"),
        daily_rows[2:4],
    )


def test_outlier_timestamp_does_not_scan_intermediate_partitions(spark, tmp_path):
    store = DailyStore(spark, str(tmp_path), "seen timestamp", "seen")
    outlier_row = (at("1969-12-31 23:00"),)
    daily_rows = [(at(f"2021-01-0{day} 12:00"),) for day in range(1, 8)]
    store.add(create_df(spark, "seen timestamp", [outlier_row, *daily_rows]))
    corrupt_files(
        path
        for path in list_data_files(tmp_path)
        if not path.parent.name.endswith(("day-1", "18633", "18634"))
    )
    lookup_df = create_df(
        spark, "asked timestamp", [outlier_row, daily_rows[-1], (None,)]
    )
    assert_rows(store.around(lookup_df, "asked"), [outlier_row, daily_rows[-1]])
    assert_rows(
        store.around(lookup_df, "asked", margin_seconds=24 * 3600),
        [outlier_row, *daily_rows[-2:]],
    )
    assert_rows(store.around(lookup_df.where("asked IS NULL"), "asked"), [])


def test_single_task_publish_writes_multiple_row_groups_for_parallel_reads(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path))
    topic.publish(
        spark.range(0, 200_000, 1, 1).selectExpr("sha2(string(id), 512) AS payload")
    )
    (file,) = list_data_files(tmp_path)
    assert (
        pq.read_metadata(file).num_row_groups >= 5 and topic.read().count() == 200_000
    )


def test_compaction_after_small_append_rewrites_only_the_affected_partition(
    spark, lake
):
    raw = lake.raw(QUOTES)
    rows = [quote(f"T{i}", 1) for i in range(50)]
    raw.append(quotes(spark, *rows))
    raw.compact()
    files_before = set(raw.read().inputFiles())
    raw.append(quotes(spark, rows[7]))
    raw.compact()
    files_after = set(raw.read().inputFiles())
    assert (
        len(files_before) == 8
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )
    corrupt_files(
        path for folder in raw.superseded() for path in list_data_files(folder)
    )
    assert len(raw.superseded()) == 3
    assert_rows(raw.read(["copies"]), [(*row, 1 + (row == rows[7])) for row in rows])


def test_edge_case_keys_round_trip_and_support_lookup(spark, lake):
    rows = [
        quote(ticker, 1)
        for ticker in (None, "", " a", "A", "a", "a/b=%", "007", "x" * 500)
    ]
    lake.raw(QUOTES).append(quotes(spark, *rows))
    replace(lake, buckets=3).raw(QUOTES).append(quotes(spark, *rows))
    assert_rows(lake.raw(QUOTES).read(), rows * 2)
    for row in rows:
        assert_rows(lake.raw(QUOTES).lookup(tickers(spark, row[1])), [row] * 2)


def test_lookup_reads_only_the_matching_bucket(spark, lake):
    raw = lake.raw(QUOTES)
    raw.append(quotes(spark, *(quote(f"T{i}", 1) for i in range(50))))
    matching_file = (
        raw.read().where("papel = 'T7'").selectExpr("input_file_name()").first()[0]
    )
    corrupt_files(
        path
        for path in list_data_files(lake.root)
        if path.parent.name not in matching_file
    )
    assert_rows(raw.lookup(tickers(spark, "T7")), [quote("T7", 1)])


def test_compaction_counts_duplicates_and_preserves_columns_outside_the_contract(
    spark, tmp_path
):
    seed_dir = tmp_path / "seed"
    quotes(spark, quote("A", 1), quote("A", 1)).write.parquet(str(seed_dir))
    seed_files = list_data_files(seed_dir)
    lake = Lake(
        spark, str(tmp_path / "lake"), [QUOTES], {"raw/mesa/quotes": str(seed_dir)}
    )
    raw = lake.raw(QUOTES)
    raw.append(quotes(spark, quote("B", 1)).selectExpr("*", "'kept' AS nota"))
    raw.compact()
    raw.append(quotes(spark, quote("A", 1)).selectExpr("*", "4L AS message_id"))
    raw.compact()
    extended_dataset = replace(
        QUOTES, schema=StructType([*QUOTE_SCHEMA, StructField("nota", StringType())])
    )
    assert_rows(
        lake.raw(extended_dataset).read(["copies"]),
        [(*quote("A", 1), None, 3), (*quote("B", 1), "kept", 1)],
    )
    assert list_data_files(seed_dir) == seed_files


def test_serving_upserts_apply_in_order_across_compaction(spark, lake):
    def create_batch(*rows):
        ordered_df = quotes(spark, *rows).coalesce(1)
        return ordered_df.selectExpr(
            "*", "0 AS batch_id", "monotonically_increasing_id() AS message_id"
        )

    def read_entry():
        return {
            row["entry_key"]: dict(row["fields"])
            for row in collect_dicts(serving.entries())
        }.pop("mesa:quotes:A")

    serving = lake.serving(QUOTES)
    serving.upsert(
        create_batch(
            quote("A", 9, sector="Bancos"), quote("A", 8, "-0.5"), quote(None, 1)
        ),
        QUOTES,
    )
    assert read_entry() == {
        "cotacao": "-0.50",
        "process_date": "2021-01-04 08:00:00",
        "setor": "Bancos",
    }
    serving.compact()
    serving.upsert(create_batch(quote("A", 7, "2")), QUOTES)
    serving.upsert_newest(create_batch(quote("A", 6, "3")), QUOTES)
    assert read_entry() == {
        "cotacao": "2.00",
        "process_date": "2021-01-04 07:00:00",
        "setor": "Bancos",
    }
    serving.upsert_newest(create_batch(quote("A", 7, "4")), QUOTES)
    assert read_entry() == {"cotacao": "4.00", "process_date": "2021-01-04 07:00:00"}
    assert serving.entries().count() == 1


def test_publish_assigns_increasing_ids(spark, lake):
    topic = lake.topic("notes")
    topic.publish(create_payload_batch(spark, "a", None))
    topic.publish(create_payload_batch(spark, "two\nlines"))
    expected = [(0, 0, "a"), (0, 1, None), (1, 2, "two\nlines")]
    assert_rows(topic.read().select("batch_id", "message_id", "payload"), expected)


def test_publish_continues_from_explicit_ids_without_rereading_earlier_batches(
    spark, lake
):
    topic = lake.topic("notes")
    topic.publish(create_payload_batch(spark, "a"))
    topic.publish(
        create_payload_batch(spark, "b").selectExpr(
            "*", "5 AS batch_id", "40 AS message_id"
        )
    )
    topic.publish(create_payload_batch(spark, "c"))
    corrupt_files(list_data_files(lake.root))
    topic.publish(create_payload_batch(spark, "d"), "last")
    assert collect_tuples(
        spark.read.parquet(topic.loads.find("last")).select("batch_id", "message_id")
    ) == [(7, 42)]


def test_messages_round_trip_through_kafka_records(spark):
    messages = create_df(
        spark,
        "payload string, reasons array<string>, page_id long",
        [("ação", ["malformed"], 7)],
    )
    consumed = KafkaTopic.to_records(messages).selectExpr(
        "*",
        "2 AS partition",
        "5L AS offset",
        "TIMESTAMP '2021-01-04 00:00:00Z' AS timestamp",
    )
    expected = (
        5 * KafkaTopic.MAX_PARTITIONS + 2,
        None,
        2,
        at("2021-01-04"),
        "ação",
        ["malformed"],
        7,
    )
    assert collect_tuples(KafkaTopic.from_records(consumed)) == [expected]


def test_table_replace_provides_snapshot_isolation(spark, lake):
    table = lake.processed(QUOTES)
    first_version_df = table.replace(spark.range(1))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(failing(spark.range(9)))
    assert (
        first_version_df.count(),
        spark.sql("SELECT * FROM mesa.quotes").count(),
    ) == (1, 2)
    assert table.replace(spark.range(3).selectExpr("id", "'x' AS more")).columns == [
        "id",
        "more",
    ]
    assert first_version_df.count() == 1 and len(table.superseded()) == 2


def test_long_running_publisher_removes_only_its_own_old_versions(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(files, "READER_GRACE_SECONDS", 0)
    lake.processed(QUOTES).replace(spark.range(1), "earlier")
    table = lake.processed(QUOTES)
    for label in "abc":
        table.replace(spark.range(1), label)
    assert [folder.rpartition("-")[2] for folder in table.superseded()] == [
        "earlier",
        "b",
    ]


def test_register_restores_table_dropped_from_catalog(spark, lake):
    assert not lake.processed(QUOTES).register()
    lake.processed(QUOTES).replace(spark.range(4))
    spark.sql("DROP TABLE mesa.quotes")
    assert lake.processed(QUOTES).register() and spark.table("mesa.quotes").count() == 4


def test_table_with_missing_files_can_be_republished(spark, lake, tmp_path):
    lake.processed(QUOTES).replace(spark.range(1))
    spark.sql(f"ALTER TABLE mesa.quotes SET LOCATION '{tmp_path}/gone'")
    assert lake.processed(QUOTES).replace(spark.range(2).toDF("other")).count() == 2


def test_replace_does_not_overwrite_managed_table(spark, lake):
    spark.range(2).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="not an external table"):
        lake.processed(replace(QUOTES, source="default", name="precious")).replace(
            spark.range(1)
        )
    assert spark.table("default.precious").count() == 2

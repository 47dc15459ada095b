"""Check that task sizes and shuffle volume stay small as tables grow. All rows and pages are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.support.compare import assert_rows, collect_tuples
from tests.support.lakes import (
    QUOTES,
    list_data_files,
    create_payload_batch,
    executed_plan,
    payload,
    quote,
    quotes,
    tickers,
)
from tests.support.work import measured
from tickermere.analytics.history import (
    build_change_feed,
    find_snapshot_conflicts,
    month_ends,
)
from tickermere.analytics.page_quality import label_drift
from tickermere.jobs.keys import key_history, archive_unlisted_keys
from tickermere.jobs.views import register_zone_views, decode_serving_entries
from tickermere.operators.latest import latest_per_key
from tickermere.operators.messages import conform_to_schema, decode_json, cast_members
from tickermere.operators.pages import PageLayout, Section
from tickermere.operators.sizing import repartition_evenly
from tickermere.operators.validation import WHOLE_BATCH, route
from tickermere.session import settings
from tickermere.sources.tables import spread
from tickermere.streaming.ingest import IncrementalRefresh, Ingestion


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so Spark plans as it would for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target task size to about 200 quote rows."""
    monkeypatch.setattr("tickermere.operators.sizing.VALUES_PER_TASK", 1000)


@pytest.fixture
def history(spark):
    """Return 4,000 quotes from one month with 4 MB of text that resists shuffle compression. Half have ticker HOT."""
    return spark.range(0, 4000, 1, 2).selectExpr(
        "CAST(id AS DECIMAL(10, 2)) AS cotacao",
        "IF(id % 2 = 0, 'HOT', 'T' || id % 20) AS papel",
        "timestamp_seconds(1609761600 + id) AS process_date",
        "array_join(transform(sequence(1, 8), part -> sha2(id || '-' || part, 512)), '') AS setor",
    )


def rows_per_file(zone):
    return [
        pq.read_metadata(path.removeprefix("file://")).num_rows
        for path in zone.read().inputFiles()
    ]


def test_append_scans_input_twice_and_sorts_in_small_tasks(
    spark, lake, history, small_tasks
):
    raw = lake.raw(QUOTES)
    with measured(spark) as metrics:
        raw.append(history)
    assert metrics.rows_read == 2 * 4000 and max(rows_per_file(raw)) < 260
    assert_rows(raw.read(), collect_tuples(history))
    files = [
        pq.ParquetFile(path.removeprefix("file://")).read().to_pydict()
        for path in raw.read().inputFiles()
    ]
    sort_keys_per_file = [
        list(zip(file["papel"], file["process_date"])) for file in files
    ]
    assert len(files) < 20 + lake.buckets and all(
        sort_keys == sorted(sort_keys) for sort_keys in sort_keys_per_file
    )


def test_append_colocates_rows_of_non_skewed_keys(lake, history, small_tasks):
    raw = lake.raw(QUOTES)
    raw.append(history.withColumn("papel", (history.cotacao % 400).cast("string")))
    assert raw.read().selectExpr("papel", "input_file_name()").distinct().count() < 440


def test_append_preserves_null_keys_null_timestamps_and_duplicates(spark, lake):
    raw = lake.raw(QUOTES)
    rows = [
        quote(None, 1),
        quote("", 1),
        quote("A", 1),
        (None, "A", None, ""),
        (None,) * 4,
    ] * 2
    assert raw.append(quotes(spark)) is None
    assert_rows(raw.append(quotes(spark, *rows)), rows)


@pytest.mark.parametrize("sizes", [{}, {0: 1, 7: 5000}])
def test_repartition_preserves_rows_with_incorrect_group_sizes(
    spark, small_tasks, sizes
):
    assert_rows(
        repartition_evenly(spark.range(30), "id % 3", sizes, ["id"]),
        [(i,) for i in range(30)],
    )


def test_archiving_shuffles_each_row_once_in_small_tasks(
    spark, lake, history, no_broadcasts, small_tasks
):
    lake.raw(QUOTES).append(history)
    with measured(spark) as metrics:
        archive_unlisted_keys(lake, QUOTES, tickers(spark, "HOT"))
    retained_counts = rows_per_file(lake.raw(QUOTES))
    archived_counts = rows_per_file(lake.archive(QUOTES))
    assert (
        sum(retained_counts) == sum(archived_counts) == 2000
        and max(retained_counts + archived_counts) < 400
    )
    assert 2e6 < metrics.shuffled_bytes < 5e6


def test_archiving_counts_raw_rows_once(spark, lake, history):
    lake.raw(QUOTES).append(history)
    with measured(spark) as metrics:
        archive_unlisted_keys(lake, QUOTES, tickers(spark, "HOT"))
    assert 4 * 4000 <= metrics.rows_read < 4 * 4000 + 200


def test_move_keys_handles_nulls_duplicates_and_stale_key_counts(spark, lake):
    raw = lake.raw(QUOTES)
    archive = lake.archive(QUOTES)
    retained_rows = [quote(None, 1), (None,) * 4] * 2
    moved_rows = [quote("B", 1), (None, "B", None, "")] * 2
    raw.append(quotes(spark, *retained_rows, *moved_rows))
    key_counts = raw.key_counts()
    raw.append(quotes(spark, quote("b", 2), quote("", 2)))
    raw.move_keys(tickers(spark, "B", ""), archive, key_counts)
    assert_rows(raw.read(), [*retained_rows, quote("b", 2)])
    assert_rows(archive.read(), [*moved_rows, quote("", 2)])


def test_compaction_scales_task_count_with_row_count(lake, history, small_tasks):
    raw = lake.raw(QUOTES)
    raw.append(history.union(history))
    raw.compact()
    assert max(rows_per_file(raw)) < 200
    assert collect_tuples(raw.read(["copies"]).groupBy("copies").count()) == [(2, 4000)]


@pytest.mark.parametrize("join", ["BroadcastHashJoin", "ShuffledHashJoin"])
def test_lookup_uses_hash_join_without_sorting(
    spark, lake, history, no_broadcasts, monkeypatch, join
):
    if join == "ShuffledHashJoin":
        monkeypatch.setattr("tickermere.operators.joins.BROADCAST_BYTES", 0)
    lake.raw(QUOTES).append(history)
    result_df = key_history(
        lake, "mesa", "quotes", tickers(spark, "HOT", "HOT", "T1", "absent", None)
    )
    plan = executed_plan(result_df)
    assert join in plan and "Sort" not in plan and result_df.count() == 2200


def test_conflict_detection_avoids_shuffling_unique_snapshots(
    spark, history, no_broadcasts
):
    conflicting_df = history.where("cotacao = 3999").selectExpr(
        "cotacao", "papel", "process_date", "'other' AS setor"
    )
    null_key_df = history.where("cotacao < 2").selectExpr(
        "cotacao", "NULL", "NULL", "NULL"
    )
    with measured(spark) as metrics:
        result_df = find_snapshot_conflicts(
            history.union(conflicting_df).union(null_key_df), "papel", "process_date"
        ).drop("process_date")
        assert_rows(
            result_df, [("T19", 2, 2, ["setor"], True), (None, 2, 2, ["cotacao"], True)]
        )
    assert 0 < metrics.shuffled_bytes < 1e6


def test_direct_decimal_parsing_matches_cast_rules(spark):
    literals = [
        "1.005",
        "-1.005",
        "0.00" + "4" + "9" * 50,
        "99999999.995",
        "7",
        "1e2",
        "1e-999999999",
        "true",
        "[1]",
    ]
    strings = [
        "1.5",
        "1,5",
        "+1",
        "007",
        ".5",
        "1e2",
        "\N{ARABIC-INDIC DIGIT ONE}",
        r"1\u002c5",
        "",
        " 1",
    ]
    messages_df = create_payload_batch(
        spark,
        *(
            f'{{"price" :\t{value}}}'
            for value in [*literals, *map('"{}"'.format, strings)]
        ),
    )
    schema = StructType.fromDDL("price decimal(10, 2)")
    assert collect_tuples(conform_to_schema(messages_df, schema)) == collect_tuples(
        cast_members(decode_json(messages_df, schema), schema)
    )
    assert "StructField(price,DoubleType" not in executed_plan(
        conform_to_schema(messages_df, schema)
    )


def test_month_ends_shuffles_only_month_end_rows(spark, history, no_broadcasts):
    with measured(spark) as metrics:
        result_df = month_ends(history, "papel", "process_date").drop("month_start")
        assert_rows(
            result_df,
            collect_tuples(
                history.where("cotacao = 3998 OR cotacao > 3980 AND papel != 'HOT'")
            ),
        )
    assert 0 < metrics.shuffled_bytes < 1e6


def test_latest_per_key_drops_old_rows_of_non_skewed_keys_before_shuffle(
    spark, history, tmp_path
):
    history.repartition(50).selectExpr("*", "cotacao % 40 AS key").write.parquet(
        str(tmp_path / "rows")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1mb"}), measured(
        spark
    ) as metrics:
        latest_df = latest_per_key(
            spark.read.parquet(str(tmp_path / "rows")), "key", heavy_keys=1
        ).drop("key")
        assert_rows(latest_df, collect_tuples(history.where("cotacao >= 3960")))
    assert 0 < metrics.shuffled_bytes < 5e5


def test_latest_per_key_scans_input_twice(spark, history):
    with measured(spark) as metrics:
        latest_rows = collect_tuples(latest_per_key(history, "papel"))
    assert_rows(
        history.where("cotacao = 3998 OR cotacao > 3980 AND papel != 'HOT'"),
        latest_rows,
    )
    assert 2 * 4000 <= metrics.rows_read < 2 * 4000 + 100


@pytest.mark.parametrize("heavy_keys", [1, 1000])
def test_latest_per_key_preserves_null_keys_null_timestamps_and_duplicates(
    spark, heavy_keys
):
    latest_rows = [
        quote(None, 2),
        quote("", 1),
        quote("A", 2),
        quote("A", 2),
        (None, "B", None, "x"),
        (None, "B", None, "y"),
    ]
    older_rows = [quote(None, 1), (None,) * 4, quote("A", 1), (None, "A", None, None)]
    assert_rows(
        latest_per_key(
            quotes(spark, *older_rows, *latest_rows), "papel", heavy_keys=heavy_keys
        ),
        latest_rows,
    )
    assert_rows(latest_per_key(quotes(spark), "papel", heavy_keys=heavy_keys), [])


def test_live_view_query_lists_files_once(spark, lake):
    register_zone_views(lake, [QUOTES])
    lake.topic("quotes").publish(
        create_payload_batch(
            spark, payload("A", 1), payload("A", 1), payload(None, 1), "", None
        )
    )
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = files_discovered.getCount()
    assert_rows(
        spark.sql("SELECT papel FROM mesa_quotes_topic"), [("A",)] * 2 + [(None,)] * 3
    )
    assert files_discovered.getCount() - count_before == len(
        list_data_files(lake.topic("quotes").loads.folder.path)
    )


def test_serving_view_casts_numeric_columns_only_when_selected(spark):
    entries_df = spark.range(1).selectExpr(
        "'mesa:quotes:' || id AS entry_key", "map('cotacao', id || '.5') AS fields"
    )
    view_df = decode_serving_entries(entries_df, QUOTES)
    assert "RLIKE" not in executed_plan(view_df.select("papel", "process_date"))
    assert collect_tuples(view_df.select("papel", "cotacao")) == [("0", 0.5)]


def test_more_pages_increase_partition_count_not_size(spark):
    partition_sizes_df = (
        spread(spark.range(0, 50_000, 1, 1))
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert collect_tuples(
        partition_sizes_df.selectExpr("sum(count)", "max(count)")
    ) == [(50_000, 2000)]


def test_label_drift_parses_and_aggregates_pages_in_one_python_worker_per_task(spark):
    html_expr = "'<table class=d><tr><td><span>Ação N.</span></td><td><span>São ' || id || '</span></td></tr></table>'"
    pages_df = spark.range(0, 600, 1, 1).selectExpr(
        "id AS page_id",
        "'A' AS papel",
        "timestamp_seconds(id) AS fetched_at",
        f"IF(id < 300, NULL, {html_expr}) AS html",
    )
    drift_df = label_drift(pages_df, PageLayout("d", (Section(),)), ["papel"]).drop(
        "first_seen", "last_seen"
    )
    assert (
        executed_plan(drift_df).partition("Initial Plan")[0].count("ArrowEvalPython")
        == 1
    )
    assert collect_tuples(drift_df) == [("acao_n", 300, 1, "Sao 599")]


def test_backlog_is_shuffled_once_when_routed_to_fallback_topic(
    spark, lake, history, no_broadcasts
):
    lake.topic("quotes").publish(
        history.selectExpr("cotacao div 10 AS batch_id", "setor AS payload")
    )
    job = Ingestion(lake, QUOTES)
    job.step_bytes = 3_000_000
    with measured(spark) as metrics:
        job.catch_up()
    assert job.fallback.read().count() == 4000 and 2e6 < metrics.shuffled_bytes < 5e6


def test_routing_is_unchanged_when_invalid_batches_exceed_broadcast_threshold(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("tickermere.operators.joins.BROADCAST_BYTES", 0)
    validated_df = spark.range(4).selectExpr(
        "id AS message_id",
        "id div 2 AS batch_id",
        "IF(id = 3, array('malformed'), array()) AS reasons",
    )
    accepted_df, rejected_df = route(validated_df, WHOLE_BATCH)
    assert_rows(accepted_df, [(0, 0, []), (1, 0, [])])
    assert_rows(rejected_df, [(2, 1, []), (3, 1, ["malformed"])])


def test_change_feed_shuffles_non_skewed_keys_once_into_enough_partitions(
    spark, history, small_tasks
):
    with measured(spark) as metrics:
        changes_df = build_change_feed(history, "papel", "process_date")
        assert len(changes_df.collect()) == 4000
    assert (
        2e6 < metrics.shuffled_bytes < 5e6 and changes_df.rdd.getNumPartitions() == 16
    )


def test_chunked_change_feed_matches_unchunked(history):
    df = history.selectExpr("cotacao div 50 AS cotacao", "papel", "process_date")
    df = df.union(df.where("cotacao % 7 = 0"))
    unchunked_rows = collect_tuples(build_change_feed(df, "papel", "process_date"))
    assert len(unchunked_rows) == 11 * 80
    assert_rows(
        build_change_feed(df, "papel", "process_date", rows_per_chunk=300),
        unchunked_rows,
    )


def test_merge_shuffles_unchanged_rows_only_on_write(
    spark, lake, history, no_broadcasts
):
    lake.raw(QUOTES).append(history.withColumn("papel", history.cotacao.cast("string")))
    job = IncrementalRefresh(lake, QUOTES)
    job.topic.publish(create_payload_batch(spark, payload("first", 1)))
    job.catch_up()
    job.topic.publish(
        create_payload_batch(spark, *(payload(f"N{i}", 1) for i in range(50)))
    )
    with measured(spark) as metrics:
        job.catch_up()
    assert job.table.read().count() == 4051 and 2e6 < metrics.shuffled_bytes < 6e6

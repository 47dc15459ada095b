"""End-to-end job tests on a small data lake, covering restarts, reruns and concurrent access."""

import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tests.support.compare import assert_rows, at, collect_dicts, collect_tuples
from tests.support.lakes import (
    QUOTE_SCHEMA,
    QUOTES,
    list_data_files,
    create_payload_batch,
    create_df,
    payload,
    quote,
    quotes,
    tickers,
)
from tickermere.jobs import keys, repair
from tickermere.jobs.descriptors import VIEW_CONFIG, TopicViewField
from tickermere.jobs.refresh import (
    configure_job,
    refresh,
    refresh_all,
    refresh_while,
    rows_with_value,
)
from tickermere.jobs.scrape import scrape
from tickermere.jobs.views import register_zone_views, query_zones, register_topic_view
from tickermere.operators.cleaning import cleaned_schema
from tickermere.operators.validation import PER_MESSAGE, PRESENCE
from tickermere.session import get_shared_dir
from tickermere.sources.raw_zone import RawZone
from tickermere.sources.topics import to_rejects
from tickermere.stocks import CLEANING_RULES, TEMPLATE_FIELDS
from tickermere.streaming.ingest import IncrementalRefresh, Ingestion, start_ingestion


def publish(lake, *payloads):
    lake.topic("quotes").publish(create_payload_batch(lake.spark, *payloads))


def rejected(lake):
    return lake.topic("quotesFallback").read().select("payload", "reasons")


def test_invalid_message_rejects_entire_batch(spark, lake):
    publish(lake, payload("A", 1), payload("B", 1, None))
    publish(lake, payload("C", 1))
    start_ingestion(lake, "mesa", "quotes").awaitTermination()
    assert_rows(lake.raw(QUOTES).read(), [quote("C", 1)])
    assert_rows(
        rejected(lake),
        [(payload("A", 1), []), (payload("B", 1, None), ["required:cotacao"])],
    )
    assert_rows(
        query_zones(lake, [QUOTES], "SELECT papel, cotacao FROM mesa_quotes_serving"),
        [("C", 1.0)],
    )


def test_validates_per_micro_batch_when_batch_id_is_null(lake):
    job = Ingestion(lake, QUOTES)
    for payloads in ([payload("A", 1)], [payload("B", 1), "cut"]):
        publish(lake, *payloads)
        job.run(
            job.topic.read_stream().selectExpr(
                "* EXCEPT (batch_id)", "bigint(NULL) AS batch_id"
            )
        )
    assert_rows(lake.raw(QUOTES).read(["batch_id"]), [(*quote("A", 1), 0)])


def test_empty_topic_writes_no_files(lake):
    Ingestion(lake, QUOTES).catch_up()
    assert not list_data_files(lake.root)


@pytest.mark.parametrize(
    ("sink", "method"),
    [("raw", "append"), ("serving", "upsert"), ("fallback", "publish")],
)
def test_ingestion_is_exactly_once_despite_crash_after_any_sink_write(
    lake, monkeypatch, sink, method
):
    publish(lake, payload("A", 1), payload("A", 1), "cut")
    failing_job = Ingestion(lake, QUOTES, PER_MESSAGE)
    original_write = getattr(getattr(failing_job, sink), method)

    def write_then_crash(*args):
        original_write(*args)
        raise OSError("power cut")

    monkeypatch.setattr(getattr(failing_job, sink), method, write_then_crash)
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_job.catch_up()
    Ingestion(lake, QUOTES, PER_MESSAGE).catch_up()
    assert_rows(lake.raw(QUOTES).read(), [quote("A", 1)] * 2)
    assert_rows(lake.serving(QUOTES).entries().drop("fields"), [("mesa:quotes:A", 1)])
    assert_rows(rejected(lake), [("cut", ["malformed"])])
    files_before = list_data_files(lake.root)
    Ingestion(lake, QUOTES, PER_MESSAGE).catch_up()
    assert list_data_files(lake.root) == files_before


def test_presence_policy_serves_non_null_keys_with_dotted_prefix(lake):
    publish(lake, payload("A", 1, setor=None), payload(None, 1, setor=None))
    start_ingestion(lake, "mesa", "quotes", policy=PRESENCE).awaitTermination()
    assert lake.raw(QUOTES).read().count() == 2
    assert collect_tuples(lake.serving(QUOTES).entries().select("entry_key")) == [
        ("mesa.quotes:A",)
    ]


def test_lake_root_supports_relative_path_with_spaces(lake, tmp_path):
    relative_path_lake = replace(lake, root=os.path.relpath(tmp_path / "my lake"))
    publish(relative_path_lake, payload("A", 1))
    start_ingestion(relative_path_lake, "mesa", "quotes").awaitTermination()
    for _ in range(2):
        assert_rows(refresh(relative_path_lake, "mesa", "quotes"), [quote("A", 1)])


def test_refresh_accepts_key_override(spark, lake):
    lake.raw(QUOTES).append(
        quotes(spark, quote("A", 1, sector="x"), quote("B", 2, sector="x"))
    )
    assert_rows(
        refresh(lake, "mesa", "quotes", key="setor"), [quote("B", 2, sector="x")]
    )


def test_refresh_all_supports_custom_job_per_dataset(spark, lake):
    multi_dataset_lake = replace(
        lake,
        contracts=[QUOTES, replace(QUOTES, name="counts"), replace(QUOTES, version=2)],
    )
    for dataset in multi_dataset_lake.datasets_in_force():
        multi_dataset_lake.raw(dataset).append(
            quotes(spark, quote("A", 1), quote("A", 2))
        )
    assert (
        len(
            refresh_all(
                multi_dataset_lake,
                {"mesa.counts": lambda df, key, time: df.groupBy(key).count()},
            )
        )
        == 2
    )
    assert_rows(spark.table("mesa.quotes"), [quote("A", 2)])
    assert_rows(spark.table("mesa.counts"), [("A", 2)])


def test_queries_see_only_complete_batches_during_concurrent_writes(spark, lake):
    refresh(lake, "mesa", "quotes")
    ingestion = start_ingestion(lake, "mesa", "quotes", every="100 milliseconds")
    row_counts = [0]
    with ThreadPoolExecutor(1) as pool:
        refresh_future = pool.submit(refresh_while, ingestion, lake, QUOTES, 0.05)
        try:
            for batch_number in range(1, 5):
                publish(
                    lake, *(payload(f"{letter}{batch_number}", 1) for letter in "ABC")
                )
                while (
                    row_counts[-1] < 3 * batch_number
                    and not refresh_future.done()
                    and len(row_counts) < 2000
                ):
                    row_counts.append(spark.sql("SELECT * FROM mesa.quotes").count())
        finally:
            ingestion.stop()
        assert refresh_future.result().count() == 12
    assert row_counts == sorted(row_counts) and set(row_counts) == {0, 3, 6, 9, 12}


def test_incremental_refresh_can_start_after_ingestion(lake):
    publish(lake, payload("A", 1))
    Ingestion(lake, QUOTES).catch_up()
    publish(lake, payload("A", 1), payload("B", 2))
    job = IncrementalRefresh(lake, QUOTES)
    job.catch_up()
    assert_rows(
        job.table.read(),
        [(*quote("A", 1), 0), (*quote("A", 1), 1), (*quote("B", 2), 2)],
    )


def test_restart_preserves_incremental_updates_after_initial_version_is_deleted(
    lake, monkeypatch
):
    monkeypatch.setattr("tickermere.sources.files.READER_GRACE_SECONDS", 0)
    job = IncrementalRefresh(lake, QUOTES)
    for ticker in "AB":
        publish(lake, payload(ticker, 1))
        job.catch_up()
    assert len(job.table.superseded()) == 1
    IncrementalRefresh(lake, QUOTES).catch_up()
    assert job.table.read().count() == 2


def test_incremental_refresh_rewrites_only_affected_bucket(spark, lake):
    unchanged_rows = [quote(f"T{i}", 1) for i in range(60)]
    lake.raw(QUOTES).append(quotes(spark, quote("A", 1), *unchanged_rows))
    publish(lake, payload("A", 2))
    job = IncrementalRefresh(lake, QUOTES)
    job.catch_up()
    files_before = set(job.table.read().inputFiles())
    publish(lake, payload("A", 3))
    job.catch_up()
    assert (
        len(files_before) == 8
        and len(files_before ^ set(job.table.read().inputFiles())) == 2
    )
    assert [
        len(list_data_files(directory)) for directory in job.table.superseded()
    ] == [1]
    spark.sql("DROP TABLE mesa.quotes")
    assert lake.processed(QUOTES).register()
    assert_rows(job.table.read().drop("message_id"), [quote("A", 3), *unchanged_rows])
    assert_rows(refresh(lake, "mesa", "quotes"), [quote("A", 1), *unchanged_rows])
    assert len(job.table.superseded()) == 3


def test_backfill_is_idempotent(spark, lake):
    lake.raw(QUOTES).append(quotes(spark, quote("A", 1), quote("A", 1)))
    publish(lake, payload("A", 1, 9), payload("B", 1, 2), payload("B", 1, 3))
    assert repair.backfill_raw(lake, QUOTES).count() == 1
    files_before = list_data_files(lake.root)
    assert repair.backfill_raw(lake, QUOTES).count() == 0
    assert list_data_files(lake.root) == files_before
    assert_rows(
        lake.raw(QUOTES).read(), [quote("A", 1), quote("A", 1), quote("B", 1, "2")]
    )


def test_replay_is_idempotent(lake):
    evolved_dataset = replace(
        QUOTES, schema=StructType([*QUOTE_SCHEMA, StructField("nota", StringType())])
    )
    publish(lake, payload("A", 1, nota="new"), payload("A", 1, error="old"), "cut")
    Ingestion(lake, QUOTES).catch_up()
    rejected_df = to_rejects(lake.topic("quotesFallback").read())
    outcomes_df = repair.replay_fallback(lake, evolved_dataset, rejected_df).select(
        "fallback_id", "outcome", "nota"
    )
    assert_rows(
        outcomes_df,
        [(0, "recovered", "new"), (1, "duplicate", None), (2, "rejected", None)],
    )
    files_before = list_data_files(lake.root)
    repair.replay_fallback(lake, evolved_dataset, rejected_df)
    assert list_data_files(lake.root) == files_before
    assert_rows(
        repair.read_quarantine(lake, evolved_dataset).select("payload", "reasons"),
        [("cut", ["malformed"])],
    )


def test_rebuilt_serving_store_is_queryable(spark, lake):
    lake.raw(QUOTES).append(
        quotes(spark, quote("A", 2, "1"), quote("A", 2, "3"), quote("A", 1, "9", "old"))
    )
    repair.rebuild_serving(lake, QUOTES)
    view_df = query_zones(
        lake,
        [QUOTES],
        "SELECT papel, cotacao, process_date, setor FROM mesa_quotes_serving",
    )
    assert collect_tuples(view_df) == [("A", 3.0, "2021-01-04 02:00:00", None)]


def test_topic_view_supports_aliases_nested_fields_and_custom_date_formats(spark, lake):
    publish(
        lake,
        '{"p": "A", "n": "1.5", "day": "04/11/2018", "meta": {"try": {"no": 2}}}',
        '{"day": "x", "meta": 1}',
    )
    fields = [
        TopicViewField("ticker", StringType(), ("p",)),
        TopicViewField("whole", LongType(), ("n",)),
        TopicViewField("fraction", DoubleType(), ("n",)),
        TopicViewField("day", TimestampType(), ("day",), "dd/MM/yyyy"),
        TopicViewField("attempt", IntegerType(), ("meta", "try", "no")),
    ]
    view_df = spark.table(register_topic_view(lake, QUOTES, fields)).select(
        *(field.name for field in fields)
    )
    assert_rows(view_df, [("A", 1, 1.5, at("2018-11-04"), 2), (None,) * 5])


def test_scrape_cleans_unknown_fields_and_reports_skipped_pages(spark, lake):
    page_fields = {"Papel": "A", "Process date": "x"}
    page_fields |= {
        "Valor novo": "1.000",
        "Cotação alvo": "2,5%",
        "Nota": "-",
        "Aviso": "é",
    }
    cells = "".join(
        f"<td><span>{label}</span></td><td><span>{text}</span></td>"
        for label, text in page_fields.items()
    )
    html = f"<table class=w728><tr>{cells}"
    responses = [
        ("A", 200, html),
        ("A", 500, html),
        ("A", 200, "<p>"),
        ("B", 200, "<p>"),
    ]
    pages_df = create_df(
        spark,
        "page_id long, fetched_at timestamp, papel string, http_status int, html string",
        [
            (page_id, at("2021-01-04"), *response)
            for page_id, response in enumerate(responses)
        ],
    )
    skipped_df = scrape(
        lake, QUOTES, pages_df, create_df(spark, "papel string", [("A",)])
    )
    assert_rows(skipped_df, [(1, "A", "fetch_failed"), (2, "A", "no_data_table")])
    (message,) = [
        json.loads(row["payload"]) for row in collect_dicts(lake.topic("quotes").read())
    ]
    extra_fields = {"valor_novo": 1000, "cotacao_alvo": 2.5, "nota": None, "aviso": "e"}
    assert len(message) == 68 + len(extra_fields)
    assert (
        message.items()
        >= {
            **extra_fields,
            "papel": "A",
            "cotacao": None,
            "process_date": "2021-01-04 00:00:00",
        }.items()
    )


def test_scrape_is_idempotent_and_handles_reused_page_ids(spark, lake):
    dataset = replace(QUOTES, schema=cleaned_schema(TEMPLATE_FIELDS, CLEANING_RULES))
    html = "<table class=w728><tr><td><span>Papel</span></td><td><span>A</span></td>"
    for day in ("2021-01-04", "2021-01-04", "2021-01-05"):
        responses = [
            (0, at(day), "A", 200, html),
            (1, at(day), "A", 200, html + "<td><span>Novo</span></td><td><span>1"),
        ]
        pages_df = create_df(
            spark,
            "page_id long, fetched_at timestamp, papel string, http_status int, html string",
            responses,
        )
        scrape(lake, dataset, pages_df, tickers(spark, "A"))
    assert_rows(
        lake.topic("quotes")
        .read()
        .selectExpr("count(*)", "count(DISTINCT message_id)"),
        [(4, 4)],
    )
    refresh_job = IncrementalRefresh(lake, dataset, PER_MESSAGE)
    refresh_job.step_bytes = 1
    refresh_job.catch_up()
    assert_rows(
        refresh_job.table.read().select("papel", "process_date"),
        [("A", at("2021-01-05"))],
    )
    Ingestion(lake, dataset, PER_MESSAGE).catch_up()
    outcomes_df = repair.replay_fallback(
        lake, dataset, to_rejects(lake.topic("quotesFallback").read())
    )
    assert (
        outcomes_df.count()
        == repair.read_quarantine(lake, dataset)
        .select("fallback_id")
        .distinct()
        .count()
        == 2
    )


def test_nested_fields_are_ingested_once_contract_is_activated(lake):
    schema = StructType([*QUOTE_SCHEMA, *StructType.fromDDL("lot struct<n: int>")])
    nested_dataset = replace(QUOTES, version=2, schema=schema)
    multi_version_lake = replace(lake, contracts=[QUOTES, nested_dataset])
    for hour in (1, 2):
        publish(multi_version_lake, payload("A", hour, lot={"n": "7"}))
        start_ingestion(multi_version_lake, "mesa", "quotes").awaitTermination()
        multi_version_lake.put_in_force(nested_dataset)
    assert_rows(
        refresh(multi_version_lake, "mesa", "quotes"), [(*quote("A", 2), {"n": 7})]
    )
    assert (
        multi_version_lake.datasets_in_force() == [nested_dataset]
        and rejected(lake).count() == 1
    )


def test_configured_job_takes_precedence_over_default(spark, lake):
    lake.raw(QUOTES).append(quotes(spark, quote("A", 1, sector="x"), quote("A", 2)))
    configure_job(lake, QUOTES, rows_with_value, field="setor", value="x")
    for result_df in (refresh_all(lake)[0][1], refresh(lake, "mesa", "quotes")):
        assert_rows(result_df, [quote("A", 1, sector="x")])


def seed_serving_store(lake, *entry_keys):
    entries_df = create_df(
        lake.spark, "entry_key string", [(key,) for key in entry_keys]
    )
    lake.serving(QUOTES).load(
        entries_df.selectExpr("*", "array(struct('setor', 'old')) AS hash_fields")
    )


def get_serving_keys(lake):
    return sorted(
        row["entry_key"] for row in collect_dicts(lake.serving(QUOTES).entries())
    )


def test_rebuild_removes_orphaned_entries_as_previewed(spark, lake):
    seed_serving_store(lake, "mesa:quotes:A", "mesa:quotes:GONE", "other:A")
    lake.raw(QUOTES).append(quotes(spark, quote("A", 1, sector="new")))
    expected = [
        ("setor", 0, 1, 0, 1),
        ("cotacao", 0, 0, 1, 0),
        ("process_date", 0, 0, 1, 0),
    ]
    assert_rows(repair.preview_rebuild(lake, QUOTES), expected)
    repair.rebuild_serving(lake, QUOTES)
    assert get_serving_keys(lake) == ["mesa:quotes:A", "other:A"]
    result_df = keys.key_entries(
        lake, "mesa", "quotes", tickers(spark, "A", "A", "GONE", None)
    )
    assert_rows(result_df.drop("fields"), [("A", True), ("GONE", False)])


def test_archiving_is_exactly_once_across_crash_and_rerun(spark, lake, monkeypatch):
    rows = [quote("A", 1), quote(None, 1), quote("B", 1), quote("B", 1)]
    lake.raw(QUOTES).append(quotes(spark, *rows))
    lake.raw(QUOTES).compact()
    refresh(lake, "mesa", "quotes")
    seed_serving_store(lake, "mesa:quotes:A", "mesa:quotes:C", "other:B")
    original_append = RawZone.append

    def append_then_crash(*args):
        original_append(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(RawZone, "append", append_then_crash)
        keys.archive_unlisted_keys(lake, QUOTES, tickers(spark, "A", None))
    keys.archive_unlisted_keys(lake, QUOTES, tickers(spark, "A", None))
    files_before = list_data_files(lake.root)
    keys.archive_unlisted_keys(lake, QUOTES, tickers(spark, "A"))
    assert list_data_files(lake.root) == files_before and get_serving_keys(lake) == [
        "mesa:quotes:A",
        "other:B",
    ]
    assert_rows(lake.archive(QUOTES).read(["copies"]), [(*rows[2], 2)])
    for zone in (lake.raw(QUOTES), lake.processed(QUOTES)):
        assert_rows(zone.read(), rows[:2])


def test_registered_views_reflect_writes_compactions_and_deletes(spark, lake):
    def get_view_totals():
        query = "SELECT (SELECT count(*) FROM mesa_quotes_topic), count(*), sum(cotacao) FROM mesa_quotes_serving"
        return tuple(spark.sql(query).first())

    register_zone_views(lake, [QUOTES])
    assert get_view_totals() == (0, 0, None)
    for payloads in ([payload(ticker, 1) for ticker in "ABCDEF"], [payload("A", 2, 5)]):
        publish(lake, *payloads)
        Ingestion(lake, QUOTES).catch_up()
        lake.serving(QUOTES).compact()
    assert get_view_totals() == (7, 6, 10.0)
    lake.serving(QUOTES).keep_only(tickers(spark, "A"), QUOTES)
    assert get_view_totals() == (7, 1, 5.0)
    lake.serving(QUOTES).compact()
    assert get_view_totals() == (7, 1, 5.0)


def test_view_descriptor_takes_precedence_and_parses_strictly(spark, lake):
    fields = [
        {"name": "n", "mapping": "a.b/c", "type": "BIGINT"},
        {
            "name": "day",
            "mapping": "d",
            "type": "TIMESTAMP",
            "formatHint": "dd/MM/YYYY",
        },
    ]
    descriptor = {
        "schemaName": "mesa",
        "tableName": "quotes",
        "topicName": "quotes",
        "message": {"fields": fields},
    }
    lake.config(VIEW_CONFIG).write_text("quotes.json", json.dumps(descriptor))
    invalid_payloads = [
        json.dumps({"a.b": '{"c": 1}', "d": day})
        for day in ("1/1/2021", "31/02/2021", "01/01/2021 x")
    ]
    publish(
        lake,
        '{"a.b": {"c": 1, "c": 2.99999999999999999999}, "d": "31/12/2020"}',
        *invalid_payloads,
    )
    result_df = query_zones(lake, [QUOTES], "SELECT n, day FROM mesa_quotes_topic")
    assert_rows(result_df, [(2, at("2020-12-31")), *[(None, None)] * 3])


def test_invalid_contracts_raise_errors(lake):
    with pytest.raises(LookupError):
        lake.dataset("mesa", "quotes", version=2)
    with pytest.raises(ValueError, match="no field Papel"):
        lake.dataset("mesa", "quotes", key="Papel")
    with pytest.raises(ValueError, match="reserved name message_id"):
        replace(
            QUOTES,
            schema=StructType([*QUOTE_SCHEMA, StructField("message_id", LongType())]),
        )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

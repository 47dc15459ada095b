"""Integration tests for CLI commands that operate on the same data lake."""

import pyarrow.parquet as pq
import pytest

from tests.support.lakes import QUOTE_SCHEMA, create_payload_batch, payload
from tickermere.cli import build_parser, main, session_settings
from tickermere.streaming.watch import JOB_NAMES


def test_ingest_repair_and_query_end_to_end(spark, awkward, tmp_path, capsys):
    lake_args = [
        "--lake",
        f"{tmp_path}/lake",
        "--contracts",
        f"{awkward}/dataset_contracts.parquet",
    ]
    pages_args = ["--pages", f"{awkward}/stock_pages.parquet"]
    custom_job_args = [
        "--job",
        "tickermere.operators.latest:newest_versions",
        "--arguments",
        '{"versions": 2}',
    ]
    query = """SELECT (SELECT max(version_rank) FROM bolsa.stock) AS versions,
        (SELECT count(DISTINCT papel) FROM bolsa.stock) = (SELECT count(*) FROM bolsa_stock_serving) AS all_served"""
    for command in (
        ["scrape", *pages_args, "--tickers", "HOT3,HOT4"],
        ["ingest", "--once", "--policy", "strict", "--refresh"],
        ["carry", *pages_args, "--watchlists", f"{awkward}/watchlists.parquet"],
        ["backfill"],
        ["replay", "--version", "2"],
        ["compact"],
        ["rebuild-serving"],
        ["refresh", *custom_job_args, "--remember"],
        ["put-in-force", "2"],
        ["refresh-all"],
        ["retire", "--watchlists", f"{awkward}/watchlists.parquet"],
        ["lookup", "raw", "--keys", "HOT3"],
        ["lookup", "serving", "--keys", "HOT3"],
        ["superseded"],
        ["sql", query, "--output", f"{tmp_path}/answer"],
    ):
        main([*command, *lake_args])
    assert pq.read_table(tmp_path / "answer").to_pylist() == [
        {"versions": 2, "all_served": True}
    ]
    assert "raw/bolsa/stock/lake_generation=00000000" in capsys.readouterr().out


def test_accepts_schema_file_as_contract(spark, lake, tmp_path):
    (tmp_path / "mesa").mkdir()
    (tmp_path / "mesa" / "quotes.json").write_text(QUOTE_SCHEMA.json())
    lake.topic("quotes").publish(
        create_payload_batch(spark, payload("A", 1), payload("A", 2))
    )
    options = [
        "--lake",
        lake.root,
        "--schemas",
        str(tmp_path),
        "--source",
        "mesa",
        "--topic",
        "quotes",
    ]
    with pytest.raises(SystemExit, match="needs --key"):
        main(["refresh", *options])
    main(["ingest", "--once", *options, "--key", "papel"])
    main(["refresh", *options, "--key", "papel"])
    assert spark.table("mesa.quotes").count() == 1


@pytest.mark.parametrize("name", JOB_NAMES)
def test_each_streaming_job_produces_output(spark, awkward, lake, tmp_path, name):
    lake.topic("stockFallback").publish(create_payload_batch(spark, payload("HOT3", 1)))
    options = [
        "--lake",
        lake.root,
        "--contracts",
        f"{awkward}/dataset_contracts.parquet",
    ]
    seed_args = ["--seed", f"topics/stock={awkward}/stock_messages.parquet"]
    main(
        [
            "watch",
            name,
            "--once",
            *options,
            *seed_args,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows > 0


def test_metastore_option_sets_session_config():
    command = ["refresh", "--lake", "lake", "--contracts", "contracts"]
    assert session_settings(build_parser().parse_args(command)) == {}
    # The metastore URI is a placeholder; no connection is made.
    settings = session_settings(
        build_parser().parse_args(
            [*command, "--metastore", "thrift://catalog.invalid:9083"]
        )
    )
    assert sorted(settings.values()) == ["hive", "thrift://catalog.invalid:9083"]


def test_runs_query_by_name(spark, awkward, capsys):
    main(["query", "prices.max_drawdown", "--tables", awkward])
    assert "trough_day" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "prices.unheard_of", "--tables", awkward])

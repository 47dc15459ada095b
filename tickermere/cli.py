"""Command-line interface. Run ``python -m tickermere``, or pass ``__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickermere import stocks
from tickermere.datasets import Dataset, read_contract_file, read_contracts
from tickermere.jobs import keys, repair
from tickermere.jobs.end_to_end import run_page_pipeline
from tickermere.jobs.refresh import (
    REFRESH_INTERVAL_SECONDS,
    configure_job,
    summarize_retained_rows,
    publish_processed,
    refresh_all,
    refresh_while,
)
from tickermere.jobs.scrape import scrape
from tickermere.jobs.views import query_zones
from tickermere.lake import Lake
from tickermere.operators import validation
from tickermere.session import build_session
from tickermere.sources.raw_zone import PERIODS, RawLayout
from tickermere.sources.tables import read_table, spread
from tickermere.sources.topics import to_rejects
from tickermere.streaming.ingest import LIVE_INTERVAL, start_ingestion
from tickermere.streaming.watch import JOB_NAMES, watch

POLICIES = {
    "batch": validation.WHOLE_BATCH,
    "message": validation.PER_MESSAGE,
    "strict": validation.STRICT,
    "presence": validation.PRESENCE,
}
LOOKUPS = {"raw": keys.key_history, "serving": keys.key_entries}

Options = argparse.Namespace


def _build_lake(spark: SparkSession, options: Options) -> Lake:
    if options.contracts:
        contracts = read_contracts(spark, options.contracts)
    elif options.key:
        contracts = [
            read_contract_file(
                spark, options.schemas, options.source, options.dataset, options.key
            )
        ]
    else:
        raise SystemExit("A schema file names no key, so --schemas needs --key")
    return Lake(
        spark,
        options.lake,
        contracts,
        dict(options.seed),
        options.kafka,
        options.buckets,
        options.period,
    )


def _load_lake_and_dataset(
    spark: SparkSession, options: Options
) -> tuple[Lake, Dataset]:
    lake = _build_lake(spark, options)
    return lake, lake.dataset(
        options.source, options.dataset, options.key, options.version
    )


def _load_pages_and_tickers(
    spark: SparkSession, options: Options
) -> tuple[DataFrame, DataFrame]:
    return spread(read_table(spark, options.pages)), _create_tickers_df(
        spark, options, stocks.KEY_COLUMN
    )


def _create_tickers_df(spark: SparkSession, options: Options, key: str) -> DataFrame:
    if options.watchlists:
        return read_table(spark, options.watchlists)
    return spark.createDataFrame(
        [(ticker,) for ticker in options.tickers.split(",")], [key]
    )


def _scrape(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the wanted tickers' pages as messages, and list the pages that gave none."""
    return scrape(
        *_load_lake_and_dataset(spark, options),
        *_load_pages_and_tickers(spark, options),
    )


def _ingest(spark: SparkSession, options: Options) -> None:
    """Validate the dataset's topic into the raw zone, the serving store and the fallback topic."""
    lake, dataset = _load_lake_and_dataset(spark, options)
    policy = POLICIES[options.policy]
    ingestion = start_ingestion(
        lake, dataset.source, dataset.name, dataset.key, policy, options.every
    )
    if options.refresh:
        refresh_while(ingestion, lake, dataset, options.refresh)
    ingestion.awaitTermination()


def _watch(spark: SparkSession, options: Options) -> DataFrame:
    """Run an analytic stream job on the dataset's topic."""
    return watch(*_load_lake_and_dataset(spark, options), options.name, options.every)


def _refresh(spark: SparkSession, options: Options) -> None:
    """Replace the dataset's processed table."""
    lake, dataset = _load_lake_and_dataset(spark, options)
    publish_processed(lake, dataset, options.job, **options.arguments)
    if options.remember and options.job:
        configure_job(lake, dataset, options.job, **options.arguments)


def _refresh_all(spark: SparkSession, options: Options) -> DataFrame:
    """Replace the processed table of every dataset, and list what each key kept."""
    return summarize_retained_rows(refresh_all(_build_lake(spark, options)))


def _run_end_to_end(spark: SparkSession, options: Options) -> None:
    """Scrape, ingest and refresh in turn."""
    run_page_pipeline(
        *_load_lake_and_dataset(spark, options),
        *_load_pages_and_tickers(spark, options),
    )


def _compact(spark: SparkSession, options: Options) -> None:
    """Rewrite the parts of the raw zone that have new rows into few files, without identical rows."""
    lake, dataset = _load_lake_and_dataset(spark, options)
    lake.raw(dataset).compact()


def _backfill(spark: SparkSession, options: Options) -> None:
    """Insert the snapshots of the retained topic that the raw zone lacks."""
    repair.backfill_raw(*_load_lake_and_dataset(spark, options))


def _replay(spark: SparkSession, options: Options) -> DataFrame:
    """Recover from the fallback topic what a contract now accepts, and count the outcomes."""
    lake, dataset = _load_lake_and_dataset(spark, options)
    rejects = to_rejects(lake.topic(dataset.fallback_topic).read())
    return repair.replay_fallback(lake, dataset, rejects).groupBy("outcome").count()


def _rebuild_serving(spark: SparkSession, options: Options) -> None:
    """Rebuild the serving store from the raw zone."""
    repair.rebuild_serving(*_load_lake_and_dataset(spark, options))


def _lookup(spark: SparkSession, options: Options) -> DataFrame:
    """Read some keys from the raw zone or the serving store."""
    lake, dataset = _load_lake_and_dataset(spark, options)
    lookup_keys = _create_tickers_df(spark, options, dataset.key)
    return LOOKUPS[options.zone](
        replace(lake, contracts=[dataset]), dataset.source, dataset.name, lookup_keys
    )


def _retire(spark: SparkSession, options: Options) -> None:
    """Archive all keys but the listed ones, and take them out of the table and the serving store."""
    lake, dataset = _load_lake_and_dataset(spark, options)
    keys.archive_unlisted_keys(
        lake, dataset, _create_tickers_df(spark, options, dataset.key)
    )


def _activate_contract(spark: SparkSession, options: Options) -> None:
    """Make a version of the contract the one that jobs load from now on."""
    lake, dataset = _load_lake_and_dataset(spark, options)
    lake.put_in_force(dataset)


def _list_superseded(spark: SparkSession, options: Options) -> None:
    """List the folders that compactions and refreshes have made redundant."""
    lake, dataset = _load_lake_and_dataset(spark, options)
    for zone in (lake.raw(dataset), lake.serving(dataset), lake.processed(dataset)):
        for folder in zone.superseded():
            print(folder)


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Answer SQL over <source>_<dataset>_topic, <source>_<dataset>_serving and <source>.<dataset>."""
    lake = _build_lake(spark, options)
    return query_zones(lake, lake.datasets_in_force(), options.statement)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made query over a folder of tables."""
    return options.name(spark, options.tables)


def _resolve_function(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _resolve_plan(name: str) -> Callable:
    return _resolve_function(f"tickermere.plans.{name}")


def _parse_seed(text: str) -> tuple[str, str]:
    location, separator, path = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected PLACE=PATH")
    return location, path


def _build_option_groups() -> tuple[argparse.ArgumentParser, ...]:
    lake, pages, key_filter, trigger, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    contract_group = lake.add_mutually_exclusive_group(required=True)
    contract_group.add_argument("--contracts", help="Parquet table of contracts")
    contract_group.add_argument(
        "--schemas", help="folder of contracts kept as <source>/<dataset>.json"
    )
    lake.add_argument("--source", default=stocks.SOURCE)
    lake.add_argument("--dataset", "--topic", default=stocks.DATASET)
    lake.add_argument(
        "--key", help="field that identifies an entity, by default the contract's"
    )
    lake.add_argument(
        "--kafka", metavar="HOST:PORT", help="keep topics in Kafka instead of folders"
    )
    lake.add_argument(
        "--buckets",
        type=int,
        default=RawLayout.buckets,
        help="key buckets of raw zone and stores",
    )
    lake.add_argument(
        "--period",
        choices=PERIODS,
        default=RawLayout.period,
        help="time span of a raw folder",
    )
    lake.add_argument(
        "--metastore",
        metavar="URI",
        help="keep tables in this Hive metastore, not just the session",
    )
    lake.add_argument(
        "--seed",
        type=_parse_seed,
        action="append",
        default=[],
        help="such as raw/bolsa/stock=PATH",
    )
    lake.set_defaults(version=None)
    pages.add_argument("--pages", required=True, help="Parquet table of fetched pages")
    ticker_group = key_filter.add_mutually_exclusive_group(required=True)
    ticker_group.add_argument("--tickers", "--keys", help="keys, separated by commas")
    ticker_group.add_argument(
        "--watchlists", help="Parquet table with the key as a column"
    )
    trigger.add_argument(
        "--every", default=LIVE_INTERVAL, help="interval between micro-batches"
    )
    trigger.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="stop after what has arrived",
    )
    output.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    return lake, pages, key_filter, trigger, output


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands. Each handler's docstring is used as its help text."""
    lake, pages, key_filter, trigger, output = _build_option_groups()
    parser = argparse.ArgumentParser(
        prog="tickermere",
        description="A contract-driven data lake for company figures.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("scrape", _scrape, lake, pages, key_filter, output)
    ingest = add_command("ingest", _ingest, lake, trigger)
    ingest.add_argument("--policy", choices=POLICIES, default="batch")
    ingest.add_argument(
        "--refresh",
        type=float,
        nargs="?",
        const=REFRESH_INTERVAL_SECONDS,
        metavar="SECONDS",
        help="also refresh the table",
    )
    add_command("watch", _watch, lake, trigger, output).add_argument(
        "name", choices=JOB_NAMES
    )
    refresh = add_command("refresh", _refresh, lake)
    refresh.add_argument(
        "--job",
        type=_resolve_function,
        metavar="MODULE:FUNCTION",
        help="replaces the default processing",
    )
    refresh.add_argument(
        "--arguments",
        type=json.loads,
        default={},
        metavar="JSON",
        help="keywords for the job",
    )
    refresh.add_argument(
        "--remember",
        action="store_true",
        help="use this job in all later refreshes too",
    )
    add_command("refresh-all", _refresh_all, lake, output)
    add_command("carry", _run_end_to_end, lake, pages, key_filter)
    add_command("compact", _compact, lake)
    add_command("backfill", _backfill, lake)
    add_command("replay", _replay, lake, output).add_argument("--version", type=int)
    add_command("rebuild-serving", _rebuild_serving, lake)
    add_command("lookup", _lookup, lake, key_filter, output).add_argument(
        "zone", choices=LOOKUPS
    )
    add_command("retire", _retire, lake, key_filter)
    add_command("put-in-force", _activate_contract, lake).add_argument(
        "version", type=int
    )
    add_command("superseded", _list_superseded, lake)
    add_command("sql", _sql, lake, output).add_argument("statement")
    query = add_command("query", _query, output)
    query.add_argument(
        "name",
        type=_resolve_plan,
        help="module and function, such as prices.market_beta",
    )
    query.add_argument("--tables", required=True, help="folder of Parquet tables")
    return parser


def session_settings(options: Options) -> dict[str, str]:
    """Return the Spark config for a new session based on the command-line options."""
    if not getattr(options, "metastore", None):
        return {}
    return {
        "spark.sql.catalogImplementation": "hive",
        "spark.hadoop.hive.metastore.uris": options.metastore,
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    result = options.run(
        SparkSession.getActiveSession()
        or build_session(settings=session_settings(options)),
        options,
    )
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()

"""Read a directory of input tables as DataFrames, or use them to seed a lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickermere import stocks
from tickermere.datasets import Dataset, read_contracts
from tickermere.lake import Lake
from tickermere.session import new_scratch_path
from tickermere.sources.tables import read_table, spread, stream_table, table_path
from tickermere.sources.topics import MESSAGE_SCHEMA, REJECT_SCHEMA
from tickermere.streaming.job import default_step_bytes

# Path of each seed table, relative to the lake root.
_TABLE_PATHS = {
    "stock_messages": f"topics/{stocks.DATASET}",
    "stock_history": f"raw/{stocks.SOURCE}/{stocks.DATASET}",
    "serving_entries": f"serving/{stocks.SOURCE}/{stocks.DATASET}",
}
_SCHEMAS = {
    "stock_messages": MESSAGE_SCHEMA,
    "fallback_messages": REJECT_SCHEMA,
    "stock_pages": "page_id bigint, papel string, fetched_at timestamp, http_status int, html string",
    "watchlists": "papel string, list_name string",
}


def table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read an input table by name."""
    return read_table(spark, table_path(sf_dir, table_name), _SCHEMAS.get(table_name))


def read_ordered_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the stock messages as a stream, for jobs that restore arrival order and do their own batching."""
    return stream_table(spark, table_path(sf_dir, "stock_messages"), MESSAGE_SCHEMA)


def read_micro_batch_stream(
    spark: SparkSession, sf_dir: str, table_name: str = "stock_messages"
) -> DataFrame:
    """Read messages as a stream of size-limited micro-batches, for order-independent jobs."""
    return stream_table(
        spark,
        table_path(sf_dir, table_name),
        _SCHEMAS[table_name],
        default_step_bytes(spark),
    )


def history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the stored stock snapshots."""
    return table(spark, sf_dir, "stock_history")


def messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the retained stock messages."""
    return table(spark, sf_dir, "stock_messages")


def pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the fetched stock pages."""
    return spread(table(spark, sf_dir, "stock_pages"))


def create_lake(
    spark: SparkSession,
    sf_dir: str,
    *seed_tables: str,
    contracts: Sequence[Dataset] | None = None,
) -> Lake:
    """Create a lake from ``seed_tables`` without copying them, using the stored contracts by default."""
    return Lake(
        spark,
        new_scratch_path(spark, "lake"),
        (
            read_contracts(spark, table_path(sf_dir, "dataset_contracts"))
            if contracts is None
            else contracts
        ),
        {
            _TABLE_PATHS[table_name]: table_path(sf_dir, table_name)
            for table_name in seed_tables
        },
    )


def create_history_lake(spark: SparkSession, sf_dir: str) -> Lake:
    """Create a lake seeded with the stock history, using that table's schema as its contract."""
    contract = Dataset(
        stocks.SOURCE,
        stocks.DATASET,
        history(spark, sf_dir).schema,
        stocks.KEY_COLUMN,
        stocks.KEY_COLUMN,
    )
    return create_lake(spark, sf_dir, "stock_history", contracts=[contract])


def get_stock_dataset(lake: Lake, version: int | None = None) -> Dataset:
    """Return the lake's stock contract."""
    return lake.dataset(stocks.SOURCE, stocks.DATASET, version=version)


def read_stock_contract(spark: SparkSession, sf_dir: str) -> Dataset:
    """Read the active stock contract."""
    return get_stock_dataset(create_lake(spark, sf_dir))

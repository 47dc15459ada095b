"""A small dataset of synthetic tickers and messages for sink and job tests."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.compare import at
from tickermere.datasets import Dataset

QUOTE_SCHEMA = StructType(
    [
        StructField("cotacao", DecimalType(10, 2), nullable=False),
        StructField("papel", StringType(), nullable=False),
        StructField("process_date", TimestampType(), nullable=False),
        StructField("setor", StringType()),
    ]
)
QUOTES = Dataset("mesa", "quotes", QUOTE_SCHEMA, key="papel", partition_field="papel")


def create_df(
    spark: SparkSession, schema: str | StructType, rows: list[tuple]
) -> DataFrame:
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def quote(
    ticker: str | None, hour: int, price: str = "1.00", sector: str | None = None
) -> tuple:
    return Decimal(price), ticker, at(f"2021-01-04 {hour:02}:00"), sector


def quotes(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, QUOTE_SCHEMA, list(rows))


def tickers(spark: SparkSession, *symbols: str | None) -> DataFrame:
    return create_df(spark, "papel string", [(symbol,) for symbol in symbols])


def payload(
    ticker: str | None, hour: int, price: object = 1, **extra_fields: object
) -> str:
    return json.dumps(
        {
            "papel": ticker,
            "process_date": f"2021-01-04 {hour:02}:00:00",
            "cotacao": price,
            **extra_fields,
        }
    )


def create_payload_batch(spark: SparkSession, *payloads: str | None) -> DataFrame:
    return create_df(spark, "payload string", [(text,) for text in payloads]).coalesce(
        1
    )


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(str(directory).removeprefix("file:")).rglob("*.parquet"))


def executed_plan(rows: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()

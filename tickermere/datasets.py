"""Dataset contracts: the single source of truth for a dataset's schema, key and partitioning."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

CONTRACT_TABLE_SCHEMA = (
    "source_name string, dataset_name string, contract_version int, "
    "key_field string, partition_field string, schema_json string"
)
DEFAULT_ACTIVE_VERSION = 1
# Metadata columns that the lake stores alongside a dataset's own columns.
RESERVED_NAMES = frozenset(
    "batch_id copies fallback_id key_bucket lake_generation lake_load message_id page_id".split()
)


@dataclass(frozen=True)
class Dataset:
    """One version of a dataset's contract.

    Non-nullable fields in ``schema`` are required. ``key`` identifies an entity, ``time_field`` orders its
    snapshots and ``partition_field`` partitions the raw zone.
    """

    source: str
    name: str
    schema: StructType
    key: str
    partition_field: str
    version: int = DEFAULT_ACTIVE_VERSION
    time_field: str = "process_date"

    def __post_init__(self) -> None:
        missing = {self.key, self.partition_field, self.time_field} - set(
            self.schema.names
        )
        if missing:
            raise ValueError(
                f"The contract of {self.table_name} has no field {', '.join(sorted(missing))}"
            )
        reserved = RESERVED_NAMES.intersection(
            name.lower() for name in self.schema.names
        )
        if reserved:
            raise ValueError(
                f"The contract of {self.table_name} uses the reserved name {', '.join(sorted(reserved))}"
            )

    @property
    def table_name(self) -> str:
        return f"{self.source}.{self.name}"

    @property
    def serving_prefix(self) -> str:
        return f"{self.source}:{self.name}:"

    @property
    def fallback_topic(self) -> str:
        return f"{self.name}Fallback"


def required_fields(schema: StructType, *extra_names: str) -> StructType:
    """Return the non-nullable fields, plus any listed in ``extra_names``."""
    return StructType(
        [field for field in schema if not field.nullable or field.name in extra_names]
    )


def read_contracts(spark: SparkSession, path: str) -> list[Dataset]:
    """Read contracts from a Parquet config table with one row per dataset and version."""
    return [
        Dataset(
            source=row.source_name,
            name=row.dataset_name,
            schema=StructType.fromJson(json.loads(row.schema_json)),
            key=row.key_field,
            partition_field=row.partition_field,
            version=row.contract_version,
        )
        for row in sorted(
            spark.read.schema(CONTRACT_TABLE_SCHEMA).parquet(path).collect()
        )
    ]


def read_contract_file(
    spark: SparkSession, schema_dir: str, source: str, name: str, key: str
) -> Dataset:
    """Read a contract from the serialized ``StructType`` at ``<schema_dir>/<source>/<name>.json``."""
    schema_json = (
        spark.read.text(f"{schema_dir}/{source}/{name}.json", wholetext=True)
        .first()
        .value
    )
    return Dataset(
        source,
        name,
        StructType.fromJson(json.loads(schema_json)),
        key,
        partition_field=key,
    )

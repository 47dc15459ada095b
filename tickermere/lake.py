"""A data lake holding the topics, zones and checkpoints of all datasets under one root folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from tickermere.datasets import DEFAULT_ACTIVE_VERSION, Dataset
from tickermere.sources.catalog import PublishedTable
from tickermere.sources.files import Folder
from tickermere.sources.layouts import DEFAULT_BUCKETS
from tickermere.sources.raw_zone import RawLayout, RawZone
from tickermere.sources.serving import ServingStore
from tickermere.sources.topics import FolderTopic, KafkaTopic, Topic


@dataclass(frozen=True)
class Lake:
    """Defines the storage layout of the lake::

        <root>/topics/<topic>                 unless ``kafka_servers`` is set
        <root>/raw/<source>/<dataset>
        <root>/archive/<source>/<dataset>     raw rows of archived keys
        <root>/serving/<source>/<dataset>
        <root>/processed/<source>/<dataset>
        <root>/jobs/<job>/<source>/<dataset>  checkpoints, state and reports
        <root>/config                         active contract versions, refresh jobs and topic view descriptors

    ``seeds`` maps a topic, raw zone or serving store, such as ``raw/bolsa/stock``, to existing Parquet data used as
    its initial contents. Seed data is read in place and never modified.
    """

    spark: SparkSession
    root: str
    contracts: Sequence[Dataset] = ()
    seeds: Mapping[str, str] = field(default_factory=dict)
    kafka_servers: str | None = None
    buckets: int = DEFAULT_BUCKETS
    period: str = RawLayout.period

    def dataset(
        self, source: str, name: str, key: str | None = None, version: int | None = None
    ) -> Dataset:
        """Look up a contract, defaulting to the active version. ``key`` overrides the contract's key column."""
        version = version or self._version_in_force(source, name)
        for contract in self.contracts:
            if (contract.source, contract.name, contract.version) == (
                source,
                name,
                version,
            ):
                return replace(contract, key=key or contract.key)
        raise LookupError(f"There is no contract {source}/{name}/{version}")

    def datasets_in_force(self) -> list[Dataset]:
        return [
            contract
            for contract in self.contracts
            if contract.version
            == self._version_in_force(contract.source, contract.name)
        ]

    def put_in_force(self, dataset: Dataset) -> None:
        """Activate this contract version. Jobs pick it up on their next start; existing rows need no rewrite."""
        self.config("in-force").write_text(dataset.table_name, str(dataset.version))

    def topic(self, name: str) -> Topic:
        if self.kafka_servers:
            return KafkaTopic(self.spark, self.kafka_servers, name)
        return FolderTopic(self.spark, *self._place(f"topics/{name}"))

    def raw(self, dataset: Dataset) -> RawZone:
        path, seed_path = self._place(f"raw/{dataset.source}/{dataset.name}")
        return RawZone(
            self.spark, path, dataset, seed_path, RawLayout(self.buckets, self.period)
        )

    def archive(self, dataset: Dataset) -> RawZone:
        path = f"{self.root}/archive/{dataset.source}/{dataset.name}"
        return RawZone(
            self.spark, path, dataset, layout=RawLayout(self.buckets, self.period)
        )

    def serving(self, dataset: Dataset) -> ServingStore:
        return ServingStore(
            self.spark,
            *self._place(f"serving/{dataset.source}/{dataset.name}"),
            self.buckets,
        )

    def processed(self, dataset: Dataset) -> PublishedTable:
        return PublishedTable(
            self.spark,
            f"{self.root}/processed/{dataset.source}",
            dataset.source,
            dataset.name,
        )

    def config(self, section: str) -> Folder:
        return Folder(self.spark, f"{self.root}/config/{section}")

    def job_folder(self, job_name: str, dataset: Dataset) -> str:
        return f"{self.root}/jobs/{job_name}/{dataset.source}/{dataset.name}"

    def _version_in_force(self, source: str, name: str) -> int:
        return int(
            self.config("in-force").read_text(f"{source}.{name}")
            or DEFAULT_ACTIVE_VERSION
        )

    def _place(self, relative_path: str) -> tuple[str, str | None]:
        return f"{self.root}/{relative_path}", self.seeds.get(relative_path)

"""The processed zone: catalog tables that can be replaced while they are being queried."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickermere.functions.sql_text import literal, quoted
from tickermere.sources.files import StagingFolder, Folder, RetentionCleaner
from tickermere.sources.layouts import BUCKET_COLUMN, key_bucket

_BUCKETING = "_bucketing"


@dataclass(frozen=True)
class _BucketManifest:
    """Metadata for a bucketed table: hash key, bucket count, schema DDL and bucket-to-version mapping."""

    key: str
    buckets: int
    columns: str
    versions: Mapping[str, str]

    @property
    def bucket(self) -> str:
        return f"{key_bucket(quoted(self.key), self.buckets)} AS {BUCKET_COLUMN}"

    def write(
        self,
        df: DataFrame,
        staging: StagingFolder,
        version: str,
        replaced_buckets: Iterable[str] = (),
    ) -> None:
        """Write a version's buckets and manifest. Each of ``replaced_buckets`` gets a directory even if it is now empty."""
        df.selectExpr("*", self.bucket).hint(
            "rebalance", BUCKET_COLUMN
        ).write.partitionBy(BUCKET_COLUMN).parquet(staging.path)
        for bucket in replaced_buckets:
            staging.create(f"{BUCKET_COLUMN}={bucket}")
        new_versions = {
            name.partition("=")[2]: version
            for name in staging.glob(f"{BUCKET_COLUMN}=*")
        }
        staging.write_text(
            _BUCKETING,
            json.dumps(asdict(self) | {"versions": {**self.versions, **new_versions}}),
        )


class PublishedTable:
    """A versioned external Parquet table. Each version has its own directory, and publishing updates the table location.

    An in-place overwrite would delete files that running queries still need. With versioning, queries finish on the
    version they started with, and a failed refresh leaves the table unchanged. A bucketed table has an additional
    ``key_bucket`` partition column, and its partition locations are updated one at a time.
    """

    def __init__(
        self, spark: SparkSession, database_path: str, database: str, table: str
    ):
        self.spark = spark
        self.database = quoted(database)
        self.name = f"{self.database}.{quoted(table)}"
        self.folder = Folder(spark, f"{database_path}/{table}")
        self.janitor = RetentionCleaner()
        self._pointed: Mapping[str, str] = {}

    def read(self) -> DataFrame:
        """Read the table by its name in the catalog."""
        return self.spark.table(self.name).drop(BUCKET_COLUMN)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Publish ``df`` as a new version and return the table. Skip the write if a version already has this label."""
        return self._publish(
            lambda staging, _: df.hint("rebalance").write.parquet(staging.path), label
        )

    def replace_in_buckets(
        self, df: DataFrame, key: str, num_buckets: int
    ) -> DataFrame:
        """Like :meth:`replace`, but partition by hash bucket of ``key`` so :meth:`update` can rewrite individual buckets."""
        manifest = _BucketManifest(key, num_buckets, df.schema.toNullable().toDDL(), {})
        return self._publish(
            lambda staging, version: manifest.write(df, staging, version)
        )

    def update(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> DataFrame:
        """Rewrite the buckets containing the keys in ``keys_df`` using ``transform``, which must not add other keys.

        An unbucketed table is rewritten in full.
        """
        manifest = self._bucketing()
        if manifest is None:
            return self.replace(transform(self.read()), label)
        affected_buckets = [
            bucket
            for (bucket,) in keys_df.selectExpr(manifest.bucket).distinct().collect()
        ]
        df = (
            self.spark.table(self.name)
            .where(F.col(BUCKET_COLUMN).isin(affected_buckets))
            .drop(BUCKET_COLUMN)
        )
        return self._publish(
            lambda staging, version: manifest.write(
                transform(df), staging, version, affected_buckets
            ),
            label,
        )

    def register(self) -> bool:
        """Register the latest version in the catalog. Return False if none has been published."""
        versions = self._versions()
        if not versions:
            return False
        database_path = posixpath.dirname(self.folder.path)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {literal(database_path)}"
        )
        if manifest := self._bucketing(versions[-1]):
            self._register_buckets(manifest)
        else:
            path = self.folder / versions[-1]
            schema = self.spark.read.parquet(path).schema
            if not self._repoint(path, schema):
                self.spark.catalog.createTable(self.name, path, "parquet", schema)
        return True

    def superseded(self) -> list[str]:
        """List version directories the table no longer references. They can be deleted once no query uses them."""
        versions = self._versions()
        active_versions = self._in_use(versions[-1]) if versions else ()
        return [
            self.folder / version
            for version in versions
            if version not in active_versions
        ]

    def _publish(
        self, write_fn: Callable[[StagingFolder, str], None], label: str | None = None
    ) -> DataFrame:
        label = label or uuid.uuid4().hex
        if not self.folder.glob(f"version-????????-{label}"):
            previous_version = max(self._versions(), default="version-0")
            version = f"version-{int(previous_version.split('-')[1]) + 1:08d}-{label}"
            with StagingFolder(self.folder, self.janitor) as staging:
                write_fn(staging, version)
                staging.publish(version)
            for superseded_version in self._in_use(previous_version) - self._in_use(
                version
            ):
                self.janitor.retire(self.folder / superseded_version)
        self.register()
        return self.read()

    def _repoint(self, path: str, schema: StructType) -> bool:
        """Set the table location to ``path``. Return False if the table is missing or is dropped due to a schema mismatch."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.name} is not an external table, so replacing it would destroy its data"
            )
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {literal(path)}")
        self.spark.catalog.refreshTable(self.name)
        if self.spark.table(self.name).schema.simpleString() == schema.simpleString():
            return True
        self.spark.sql(f"DROP TABLE {self.name}")
        return False

    def _register_buckets(self, manifest: _BucketManifest) -> None:
        schema_ddl = f"{manifest.columns}, {BUCKET_COLUMN} STRING"
        if not self._repoint(self.folder.path, StructType.fromDDL(schema_ddl)):
            table_clauses = (
                f"PARTITIONED BY ({BUCKET_COLUMN}) LOCATION {literal(self.folder.path)}"
            )
            self.spark.sql(
                f"CREATE TABLE {self.name} ({schema_ddl}) USING parquet {table_clauses}"
            )
        registered_buckets = {
            spec.partition("=")[2]
            for (spec,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        for name in registered_buckets - manifest.versions.keys():
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP PARTITION ({BUCKET_COLUMN} = {literal(name)})"
            )
        for name, version in manifest.versions.items():
            partition = f"PARTITION ({BUCKET_COLUMN} = {literal(name)})"
            path = self.folder / f"{version}/{BUCKET_COLUMN}={name}"
            if name not in registered_buckets:
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD {partition} LOCATION {literal(path)}"
                )
            elif self._pointed.get(name) != version:
                self.spark.sql(
                    f"ALTER TABLE {self.name} {partition} SET LOCATION {literal(path)}"
                )
        self._pointed = manifest.versions

    def _bucketing(self, version: str | None = None) -> _BucketManifest | None:
        manifest_json = self.folder.read_text(
            f"{version or self._versions()[-1]}/{_BUCKETING}"
        )
        return _BucketManifest(**json.loads(manifest_json)) if manifest_json else None

    def _in_use(self, version: str) -> set[str]:
        manifest = self._bucketing(version)
        return {version, *(manifest.versions.values() if manifest else ())}

    def _versions(self) -> list[str]:
        return self.folder.glob("version-*")

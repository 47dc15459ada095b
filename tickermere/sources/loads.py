"""Append-only Parquet tables with exactly-once streaming writes.

Each append creates a *load*: a directory that is staged and then renamed into place under a label. A retried
micro-batch finds its label and skips the write. Compaction starts a new *generation*, whose base merges the earlier
loads. The base holds only the buckets those loads affected; every other bucket stays in the latest base that has it::

    <path>/lake_generation=00000001/lake_load=compacted.base/key_bucket=.../*.parquet
    <path>/lake_generation=00000001/lake_load=<label>/key_bucket=.../*.parquet
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickermere.functions.sql_text import quote_identifiers, quoted
from tickermere.sources.files import (
    StagingFolder,
    Folder,
    RetentionCleaner,
    escape_glob,
)
from tickermere.sources.layouts import BUCKET_COLUMN

GENERATION_COLUMN = "lake_generation"
LOAD_COLUMN = "lake_load"

_BASE_LABEL = "compacted.base"
_BASE_PARTITION = f"{LOAD_COLUMN}={_BASE_LABEL}"
_SCHEMA_PARTITION = f"{LOAD_COLUMN}=empty.schema"


class AppendOnlyTable:
    """An append-only table. ``seed`` is the path of the table's initial Parquet data, which is read in place."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: str | None = None,
        janitor: RetentionCleaner | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.seed = seed
        self.janitor = janitor

    def find(self, label: str) -> str | None:
        """Return the path of the load with this label, or None if it does not exist."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label has only letters, digits, '_' and '-': {label!r}"
            )
        matches = self.folder.glob(f"{GENERATION_COLUMN}=*/{LOAD_COLUMN}={label}")
        return self.folder / matches[0] if matches else None

    def append(
        self, rows: DataFrame, label: str | None = None, **options: object
    ) -> str | None:
        """Append the rows unless the label already exists. Return the load's path, or None if there were no rows.

        Earlier loads are not listed, so the cost does not grow with their number. ``options`` go to the Parquet writer.
        """
        label = label or str(uuid.uuid4())
        if existing_path := self.find(label):
            return existing_path
        with StagingFolder(self.folder, self.janitor) as staging:
            _write(rows, staging, **options)
            if not staging.glob(f"{BUCKET_COLUMN}=*"):
                return None
            staging.publish(
                f"{_generation_partition_name(self.generation())}/{LOAD_COLUMN}={label}"
            )
        return staging.path

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all rows, including ``BUCKET_COLUMN``. If no schema is given, the file schemas are merged."""
        bases, last_compaction = self._bases()
        active_generations = [
            name for name in self._generations() if name >= last_compaction
        ]
        older_base_buckets = [name for name in bases.values() if name < last_compaction]
        return self._read(
            [*older_base_buckets, *active_generations], last_compaction, schema
        )

    def generation(self) -> int:
        """Return the number of the current generation, which receives new loads."""
        return int(
            max(self._generations(), default=_generation_partition_name(0)).partition(
                "="
            )[2]
        )

    def count_loads(self, generation: int) -> int:
        """Count the loads in a generation, including its base."""
        return len(self._loads([_generation_partition_name(generation)]))

    def last_compaction(self) -> str:
        """Return the name of the latest generation that has a base, or an empty string if there is none."""
        return max(
            self.folder.glob(f"{GENERATION_COLUMN}=*/{_BASE_PARTITION}"), default=""
        ).partition("/")[0]

    def new_loads(self) -> list[str]:
        """List the loads that have not been compacted yet."""
        last_compaction = self.last_compaction()
        loads = self._loads(
            name for name in self._generations() if name >= last_compaction
        )
        return [
            name
            for name in loads
            if not name.endswith((_BASE_PARTITION, _SCHEMA_PARTITION))
        ]

    def new_buckets(self) -> set[str]:
        """Return the bucket names of the uncompacted loads. The next compaction rewrites all of these buckets."""
        return {
            name.rpartition("=")[2]
            for load in self.new_loads()
            for name in self.folder.glob(f"{load}/{BUCKET_COLUMN}=*")
        }

    def superseded(self) -> list[str]:
        """List the directories superseded by compaction. They can be deleted once no reader is using them."""
        bases, last_compaction = self._bases()
        in_use = {
            "/".join(name.split("/")[:depth])
            for name in bases.values()
            for depth in (1, 2, 3)
        }
        folders = [name for name in self._generations() if name < last_compaction]
        for pattern in (f"{LOAD_COLUMN}=*", f"{_BASE_PARTITION}/{BUCKET_COLUMN}=*"):
            referenced_generations = [
                name for name in folders if name in in_use and "/" not in name
            ]
            folders += [
                subfolder
                for name in referenced_generations
                for subfolder in self.folder.glob(f"{name}/{pattern}")
            ]
        return [self.folder / name for name in sorted(folders) if name not in in_use]

    def compact(
        self,
        rewrite: Callable[[DataFrame], DataFrame],
        schema: StructType | None = None,
        also: Iterable[str] = (),
        targets: Callable[[DataFrame], Iterable[str]] | None = None,
    ) -> None:
        """Replace the rows of buckets that have uncompacted loads or are listed in ``also`` with ``rewrite(rows)``.

        The rows include ``BUCKET_COLUMN``, which is null for seed rows. If rows can move to other buckets, ``targets``
        must return those buckets so that they are rewritten too. Concurrent reads and appends are not blocked.
        """
        bases, last_compaction = self._bases()
        affected_buckets = {f"{BUCKET_COLUMN}={name}" for name in also}
        if not (
            affected_buckets or self.new_loads() or (self.seed and not last_compaction)
        ):
            return
        generation = _generation_partition_name(self.generation() + 1)
        with StagingFolder(self.folder, self.janitor) as staged_generation:
            staged_generation.create()
            staged_generation.publish(generation)
        loads = [name for name in self.new_loads() if name < generation]
        affected_buckets |= {
            name.rpartition("/")[2]
            for load in loads
            for name in self.folder.glob(f"{load}/{BUCKET_COLUMN}=*")
        }

        def read_affected_rows() -> DataFrame:
            return self._read(
                [*(bases[name] for name in affected_buckets & bases.keys()), *loads],
                last_compaction,
                schema,
            )

        if targets and bases:
            affected_buckets |= {
                f"{BUCKET_COLUMN}={name}" for name in targets(read_affected_rows())
            }
        with StagingFolder(self.folder, self.janitor) as staged_base:
            _write(rewrite(read_affected_rows()), staged_base)
            if [name for name in self.new_loads() if name < generation] != loads:
                raise RuntimeError(
                    f"A load reached {self.folder.path} just as compaction began; compact again"
                )
            if (bases.keys() - affected_buckets).intersection(
                staged_base.glob(f"{BUCKET_COLUMN}=*")
            ):
                raise RuntimeError(
                    f"Compaction moved rows of {self.folder.path} into a bucket that it had not read"
                )
            # A bucket that is now empty still needs a directory to supersede its previous version.
            for name in affected_buckets & bases.keys():
                staged_base.create(name)
            staged_base.publish(f"{generation}/{_BASE_PARTITION}")
        for path in self.superseded() if self.janitor else ():
            nested_loads = self._loads([path.removeprefix(self.folder / "")])
            self.janitor.retire(path, [self.folder / load for load in nested_loads])

    def live_sql(self, schema: StructType) -> str:
        """Build a SQL query that reads the current rows on every run, unlike a DataFrame, which caches its file list.

        Spark infers the query's schema from a file, so an empty schema file is written if one does not exist. The query
        cannot detect that compaction has emptied a bucket.
        """
        if not self.folder.glob(f"{GENERATION_COLUMN}=*/{_SCHEMA_PARTITION}"):
            with StagingFolder(self.folder) as staging:
                self.spark.createDataFrame([], schema).limit(0).write.parquet(
                    staging / f"{BUCKET_COLUMN}=none"
                )
                staging.publish(
                    f"{_generation_partition_name(self.generation())}/{_SCHEMA_PARTITION}"
                )
        # Reference the path only once, since Spark lists files and infers a schema for each reference.
        source_sql = f"parquet.{quoted(escape_glob(self.folder.path))} WITH ('ignoreMissingFiles' = true)"
        columns = quote_identifiers(schema.names)
        bases_sql = f"_loads WHERE {LOAD_COLUMN} = '{_BASE_LABEL}'"
        last_compaction_sql = (
            f"(SELECT coalesce(max({GENERATION_COLUMN}), 0) FROM {bases_sql})"
        )
        latest_per_bucket_sql = f"SELECT {BUCKET_COLUMN}, max({GENERATION_COLUMN}) FROM {bases_sql} GROUP BY {BUCKET_COLUMN}"
        queries = [
            f"SELECT {columns} FROM _loads WHERE {LOAD_COLUMN} != '{_BASE_LABEL}' AND {GENERATION_COLUMN} >= {last_compaction_sql}",
            f"SELECT {columns} FROM {bases_sql} AND ({BUCKET_COLUMN}, {GENERATION_COLUMN}) IN ({latest_per_bucket_sql})",
        ]
        if self.seed:
            view = f"seed_{uuid.uuid5(uuid.NAMESPACE_URL, self.seed).hex}"
            self.spark.read.load(self.seed, "parquet", schema).createOrReplaceTempView(
                view
            )
            queries.append(
                f"SELECT {columns} FROM {view} WHERE {last_compaction_sql} = 0"
            )
        return (
            f"WITH _loads AS (SELECT * FROM {source_sql}) {' UNION ALL '.join(queries)}"
        )

    def _read(
        self, folders: Sequence[str], compaction: str, schema: StructType | None
    ) -> DataFrame:
        """Read ``folders`` as of a compaction, excluding later bases. Include the seed if ``compaction`` is empty."""
        if schema is not None:
            schema = StructType(
                [*schema.toNullable(), StructField(BUCKET_COLUMN, StringType())]
            )
        dfs = []
        if self.seed and not compaction:
            seed_df = self.spark.read.load(
                self.seed, "parquet", schema, mergeSchema=True
            )
            dfs.append(seed_df.withColumn(BUCKET_COLUMN, F.lit(None).cast("string")))
        if folders:
            paths = [escape_glob(self.folder / name) for name in folders]
            loads_df = self.spark.read.load(
                paths, "parquet", schema, mergeSchema=True, basePath=self.folder.path
            )
            if LOAD_COLUMN in loads_df.columns:
                is_later_generation = F.col(GENERATION_COLUMN) > int(
                    compaction.partition("=")[2] or 0
                )
                loads_df = loads_df.where(
                    ~(
                        is_later_generation
                        & (F.col(LOAD_COLUMN).cast("string") == _BASE_LABEL)
                    )
                )
            dfs.append(loads_df.drop(GENERATION_COLUMN, LOAD_COLUMN))
        if not dfs:
            return self.spark.createDataFrame([], schema or StructType()).limit(0)
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def _generations(self) -> list[str]:
        return self.folder.glob(f"{GENERATION_COLUMN}=*")

    def _bases(self) -> tuple[dict[str, str], str]:
        """Return a mapping of each bucket to its latest base directory, and the generation of the latest base."""
        last_compaction = self.last_compaction()
        folders = (
            self.folder.glob(
                f"{GENERATION_COLUMN}=*/{_BASE_PARTITION}/{BUCKET_COLUMN}=*"
            )
            if last_compaction
            else []
        )
        return {
            name.rpartition("/")[2]: name
            for name in folders
            if name.partition("/")[0] <= last_compaction
        }, last_compaction

    def _loads(self, generations: Iterable[str]) -> list[str]:
        return [
            load
            for generation in generations
            for load in self.folder.glob(f"{generation}/{LOAD_COLUMN}=*")
        ]


def compute_content_label(rows: DataFrame) -> str:
    """Build a label from the row count and a content hash, so that rerunning a job on the same rows is idempotent."""
    checksum_expr = f"pmod(coalesce(sum(CAST(xxhash64({quote_identifiers(rows.columns)}) AS DECIMAL(20))), 0), {2**64})"
    return "{}-{}".format(*rows.selectExpr("count(*)", checksum_expr).first())


def _generation_partition_name(generation: int) -> str:
    return f"{GENERATION_COLUMN}={generation:08d}"


def _write(rows: DataFrame, staging: StagingFolder, **options: object) -> None:
    bucketed_df = (
        rows
        if BUCKET_COLUMN in rows.columns
        else rows.withColumn(BUCKET_COLUMN, F.lit("0of1"))
    )
    bucketed_df.write.options(**options).partitionBy(BUCKET_COLUMN).parquet(
        staging.path
    )

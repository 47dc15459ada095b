"""The raw zone: the append-only history of a dataset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickermere.datasets import Dataset
from tickermere.functions.sql_text import quote_identifiers, quoted
from tickermere.functions.times import utc_day, utc_month
from tickermere.operators.joins import with_hash_join_hint, null_safe_join
from tickermere.operators.sizing import repartition_evenly, estimate_num_partitions
from tickermere.session import materialize
from tickermere.sources.layouts import (
    BUCKET_COLUMN,
    DEFAULT_BUCKETS,
    prune_to_matching_buckets,
    key_bucket,
)
from tickermere.sources.loads import AppendOnlyTable, compute_content_label
from tickermere.sources.tables import read_table

# Optional bigint columns outside the data contract: a row's lineage, and the number of identical rows it represents.
LINEAGE_COLUMNS = ("batch_id", "message_id", "fallback_id", "page_id")
COPIES_COLUMN = "copies"

PERIODS = {"day": utc_day, "month": utc_month}
# Approximate number of key groups used to count a load's rows, regardless of row count or key cardinality.
KEY_GROUPS = 4096


@dataclass(frozen=True)
class RawLayout:
    """The layout of a load: one directory per hash bucket of the partition field (e.g. ``3of8``), sorted by that field.

    Partitioning by value would create one file per ticker per micro-batch. Compaction further splits the buckets by
    ``period`` of the time field, as in ``2020-12-01_3of8``. Both settings can be changed for an existing zone.
    """

    buckets: int = DEFAULT_BUCKETS
    period: Literal["day", "month"] = "month"


class RawZone:
    """Append-only storage for a dataset's raw rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dataset: Dataset,
        seed: str | None = None,
        layout: RawLayout = RawLayout(),
    ):
        self.spark = spark
        self.dataset = dataset
        self.layout = layout
        self.loads = AppendOnlyTable(spark, path, seed)
        # Whether the writer already bounds the size of each load, as a rate-limited stream does.
        self.bounded_loads = False
        self._order = list(
            dict.fromkeys(
                [
                    BUCKET_COLUMN,
                    dataset.partition_field,
                    dataset.key,
                    dataset.time_field,
                ]
            )
        )

    def append(
        self, rows: DataFrame, label: str | None = None, counts: DataFrame | None = None
    ) -> DataFrame | None:
        """Append rows idempotently by label. Return the written load as a DataFrame, or None if there were no rows.

        An extra pass over the key columns counts the rows first. It is skipped if ``bounded_loads`` is set or if
        ``counts`` is provided in the format returned by :meth:`key_counts`.
        """
        apply_layout = (
            self._in_shards
            if self.bounded_loads
            else partial(self._laid_out, counts=counts)
        )
        path = (label and self.loads.find(label)) or self.loads.append(
            apply_layout(rows), label
        )
        return path and read_table(self.spark, path, rows.schema).drop(BUCKET_COLUMN)

    def read(self, extra: Sequence[str] = ()) -> DataFrame:
        """Read the contract columns plus ``extra`` ones (``LINEAGE_COLUMNS`` or ``COPIES_COLUMN``), null if missing."""
        return self._read(extra).drop(BUCKET_COLUMN)

    def lookup(self, values_df: DataFrame) -> DataFrame:
        """Read the rows whose partition field matches the single column of ``values_df``, using null-safe equality.

        The scan is pruned to the matching buckets for every bucket count the zone has used.
        """
        field = self.dataset.schema[self.dataset.partition_field]
        lookup_df = values_df.select(
            values_df[0].cast(field.dataType).alias(field.name)
        )
        bucket_counts = {
            self.layout.buckets,
            *(
                int(name.partition("-")[2])
                for name in self.loads.folder.glob("_buckets-*")
            ),
        }
        buckets_expr = f"explode(array({', '.join(key_bucket(quoted(field.name), count) for count in bucket_counts)}))"
        pruned_df = prune_to_matching_buckets(
            self._read(),
            lookup_df,
            buckets_expr,
            stored=f"substring_index({BUCKET_COLUMN}, '_', -1)",
        )
        return null_safe_join(
            pruned_df,
            with_hash_join_hint(lookup_df.distinct()),
            [field.name],
            "left_semi",
        ).drop(BUCKET_COLUMN)

    def compact(self) -> None:
        """Compact buckets with new rows into a few sorted files, deduplicating rows and counting them in ``copies``.

        Columns outside the contract are preserved. Readers use the old files until the new ones are complete.
        """
        self.loads.compact(
            self._folded,
            targets=lambda rows: _collect_bucket_names(self._with_period(rows)),
        )

    def key_counts(self) -> DataFrame:
        """Count rows as ``_rows`` per bucket, partition field and key in one scan. Seed rows have a null bucket."""
        group_columns = dict.fromkeys(
            [BUCKET_COLUMN, self.dataset.partition_field, self.dataset.key]
        )
        return materialize(
            self._read()
            .groupBy(*map(quoted, group_columns))
            .agg(F.expr("count(*) AS _rows"))
        )

    def move_keys(
        self, keys_df: DataFrame, archive: RawZone, counts: DataFrame | None = None
    ) -> None:
        """Move all rows for the given distinct keys to ``archive``, writing them exactly once before deleting them.

        Pass a fresh :meth:`key_counts` result as ``counts`` to avoid a scan. Rows appended since then are also moved.
        """
        join_keys, keys_df = [self.dataset.key], with_hash_join_hint(keys_df)
        counts = self.key_counts() if counts is None else counts
        moved_counts_df = null_safe_join(counts, keys_df, join_keys, "left_semi")
        buckets = _collect_bucket_names(moved_counts_df)
        base_generation = self.loads.last_compaction().partition("=")[2]

        def archive_and_remove(rows: DataFrame) -> DataFrame:
            moved_df = null_safe_join(rows, keys_df, join_keys, "left_semi").drop(
                BUCKET_COLUMN
            )
            archive.append(
                moved_df,
                f"moved{base_generation}-{compute_content_label(moved_df)}",
                moved_counts_df.drop(BUCKET_COLUMN),
            )
            affected_buckets = {*filter(None, buckets), *self.loads.new_buckets()}
            affected_counts_df = counts.where(
                F.col(BUCKET_COLUMN).isNull()
                | F.col(BUCKET_COLUMN).isin(affected_buckets)
            )
            retained_counts_df = null_safe_join(
                affected_counts_df, keys_df, join_keys, "left_anti"
            )
            return self._laid_out(
                null_safe_join(rows, keys_df, join_keys, "left_anti"),
                retained_counts_df,
                len(affected_buckets),
            )

        if buckets:
            self.loads.compact(archive_and_remove, also=filter(None, buckets))

    def superseded(self) -> list[str]:
        """List the directories superseded by compaction."""
        return self.loads.superseded()

    def _read(self, extra: Sequence[str] = ()) -> DataFrame:
        schema = StructType(
            [*self.dataset.schema, *(StructField(name, LongType()) for name in extra)]
        )
        return self.loads.read(schema)

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        """Assign a hash bucket to rows that do not have one."""
        self.loads.folder.create(f"_buckets-{self.layout.buckets}")
        bucket_expr = key_bucket(
            quoted(self.dataset.partition_field), self.layout.buckets
        )
        return rows.withColumn(
            BUCKET_COLUMN,
            F.expr(
                f"coalesce({BUCKET_COLUMN}, {bucket_expr})"
                if BUCKET_COLUMN in rows.columns
                else bucket_expr
            ),
        )

    def _with_period(self, rows: DataFrame) -> DataFrame:
        """Add the period prefix to bucket names that lack one. Rows with a null timestamp keep their bucket."""
        period_expr = PERIODS[self.layout.period](quoted(self.dataset.time_field))
        bucket_expr = f"IF(contains({BUCKET_COLUMN}, '_'), {BUCKET_COLUMN}, concat_ws('_', {period_expr}, {BUCKET_COLUMN}))"
        return self._with_bucket(rows).withColumn(BUCKET_COLUMN, F.expr(bucket_expr))

    def _folded(self, rows: DataFrame) -> DataFrame:
        """Deduplicate in a single shuffle. Range partitioning splits hot keys by time and co-locates identical rows."""
        sort_columns = list(map(quoted, self._order))
        value_columns = [
            name
            for name in rows.columns
            if name not in (*self._order, *LINEAGE_COLUMNS, COPIES_COLUMN)
        ]
        copies_expr = (
            f"coalesce({COPIES_COLUMN}, 1)" if COPIES_COLUMN in rows.columns else "1"
        )
        lineage_aggs = [
            F.min(name).alias(name) for name in LINEAGE_COLUMNS if name in rows.columns
        ]
        return (
            self._in_ranges(self._with_period(rows))
            .groupBy(
                *sort_columns,
                F.expr(f"struct({quote_identifiers(value_columns)}) AS _row"),
            )
            .agg(F.expr(f"sum({copies_expr}) AS {COPIES_COLUMN}"), *lineage_aggs)
            .selectExpr("_row.*", "* EXCEPT (_row)")
            .sortWithinPartitions(*sort_columns)
        )

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition by the sort columns, using enough partitions for each to fit in a task."""
        return rows.repartitionByRange(
            estimate_num_partitions(rows), *map(quoted, self._order)
        )

    def _laid_out(
        self, rows: DataFrame, counts: DataFrame | None = None, num_folders: int = 0
    ) -> DataFrame:
        """Evenly repartition and sort input of any size for writing. Hot keys are split across tasks by time.

        Key groups in a bucket have consecutive IDs, so each task writes to few directories. If rows are already split
        by period, ``num_folders`` can exceed the layout's bucket count, and each directory then gets fewer groups.
        """
        rows = self._with_bucket(rows)
        groups_per_folder = max(1, KEY_GROUPS // max(num_folders, self.layout.buckets))
        group_expr = f"hash({BUCKET_COLUMN}) * {groups_per_folder}L + pmod(hash({quoted(self.dataset.key)}), {groups_per_folder})"
        counts = (
            rows.withColumn("_rows", F.lit(1))
            if counts is None
            else self._with_bucket(counts)
        )
        group_sizes = dict(counts.groupBy(F.expr(group_expr)).sum("_rows").collect())
        return repartition_evenly(
            rows, group_expr, group_sizes, self._order
        ).sortWithinPartitions(*map(quoted, self._order))

    def _in_shards(self, rows: DataFrame) -> DataFrame:
        """Shard rows by key. The rebalance hint coalesces small shards and splits skewed ones."""
        shards_per_bucket = max(
            1,
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            // self.layout.buckets,
        )
        return (
            self._with_bucket(rows)
            .withColumn(
                "_shard",
                F.expr(f"pmod(hash({quoted(self.dataset.key)}), {shards_per_bucket})"),
            )
            .hint("rebalance", BUCKET_COLUMN, "_shard")
            .drop("_shard")
            .sortWithinPartitions(*map(quoted, self._order))
        )


def _collect_bucket_names(rows: DataFrame) -> list[str | None]:
    return [name for (name,) in rows.select(BUCKET_COLUMN).distinct().collect()]

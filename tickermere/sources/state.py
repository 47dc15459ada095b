"""Merge-on-read state stores. Each micro-batch appends its updates, and reads and compacts only the affected buckets."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Executor, Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tickermere.functions.sql_text import quoted
from tickermere.functions.times import DAY
from tickermere.operators.joins import semi_join
from tickermere.sources.files import RetentionCleaner
from tickermere.sources.layouts import (
    BUCKET_COLUMN,
    DEFAULT_BUCKETS,
    day_bucket,
    prune_to_matching_buckets,
    prune_to_days,
    key_bucket,
)
from tickermere.sources.loads import AppendOnlyTable

# Sequence number that ``merge`` uses to order writes. It is null for seed rows.
WRITE_NO_COLUMN = "write_no"
LOADS_PER_GENERATION = 32

MergeFunction = Callable[[DataFrame], DataFrame]


class MergeOnReadStore:
    """A state store in which each batch appends a pre-merged delta, and ``merge`` combines multiple deltas into one.

    Deltas are merged on read, and the affected buckets are compacted every ``LOADS_PER_GENERATION`` batches. If an
    ``upkeep`` executor is set, compaction runs in the background. Only one writer at a time is supported. This base
    class uses a single bucket, which suits fixed-size state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction,
        seed: str | None = None,
    ):
        self.loads = AppendOnlyTable(spark, path, seed, RetentionCleaner())
        self.merge = merge
        self.schema = StructType.fromDDL(schema)
        self.stored_schema = StructType(
            [*self.schema, StructField(WRITE_NO_COLUMN, LongType())]
        )
        self.upkeep: Executor | None = None
        self._compaction: Future | None = None

    def add(self, rows: DataFrame, label: str | None = None) -> None:
        """Append a delta unless one with this label already exists."""
        if label and self.loads.find(label):
            return
        generation = self.loads.generation()
        num_uncompacted = len(self.loads.new_loads())
        should_compact = (
            num_uncompacted + bool(self.loads.last_compaction()) >= LOADS_PER_GENERATION
        )
        if should_compact and not self.upkeep:
            self.compact()
        # The sequence number increases within a generation, even if earlier loads are compacted concurrently.
        self.loads.append(
            self._laid_out(
                rows, generation << 32 | self.loads.count_loads(generation) + 1
            ),
            label,
        )
        if should_compact and self.upkeep:
            self._compact_aside()

    def read(self) -> DataFrame:
        """Read the merged rows."""
        return self._merged(lambda rows: rows)

    def compact(self) -> None:
        """Merge and rewrite the buckets that have new deltas, to reduce the merge cost of later reads."""
        self.loads.compact(
            lambda rows: self._laid_out(self.merge(rows), 0), self.stored_schema
        )

    def _compact_aside(self) -> None:
        """Start a background compaction if none is tracked. Clear a finished one, re-raising its error if it failed."""
        if self._compaction is None:
            self._compaction = self.upkeep.submit(self.compact)
        elif self._compaction.done():
            future, self._compaction = self._compaction, None
            future.result()

    def _bucket(self) -> str:
        return "'0of1'"

    def _merged(self, filter_fn: MergeFunction) -> DataFrame:
        """Read and filter rows, merging if there are multiple deltas. Count twice to catch concurrent table changes."""
        num_deltas_before = self._contributions()
        df = filter_fn(self.loads.read(self.stored_schema))
        return self._conformed(
            self.merge(df) if num_deltas_before > 1 or self._contributions() > 1 else df
        )

    def _contributions(self) -> int:
        return len(self.loads.new_loads()) + bool(
            self.loads.seed or self.loads.last_compaction()
        )

    def _laid_out(self, rows: DataFrame, write_no: int) -> DataFrame:
        sequenced_df = self._conformed(rows).selectExpr(
            "*",
            f"{write_no}L AS {WRITE_NO_COLUMN}",
            f"{self._bucket()} AS {BUCKET_COLUMN}",
        )
        return sequenced_df.hint("rebalance", BUCKET_COLUMN)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*map(_cast_field_expr, self.schema))


class KeyedStore(MergeOnReadStore):
    """A state store hash-partitioned by ``key``. The number of ``buckets`` is fixed by the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction,
        key: str,
        seed: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, path, schema, merge, seed)
        self.key = key
        self._buckets = buckets

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Read the merged rows whose key occurs in ``keys``."""
        keys = keys.selectExpr(_cast_field_expr(self.schema[self.key]))
        return self._merged(
            lambda rows: semi_join(
                prune_to_matching_buckets(rows, keys, self._bucket()), keys, [self.key]
            )
        )

    def _bucket_count(self) -> int:
        markers = self.loads.folder.glob("_buckets-*")
        return int(markers[0].partition("-")[2]) if markers else self._buckets

    def _bucket(self) -> str:
        return key_bucket(quoted(self.key), self._bucket_count())

    def _laid_out(self, rows: DataFrame, write_no: int) -> DataFrame:
        self.loads.folder.create(f"_buckets-{self._bucket_count()}")
        return (
            super()
            ._laid_out(rows, write_no)
            .sortWithinPartitions(BUCKET_COLUMN, quoted(self.key))
        )


class DailyStore(MergeOnReadStore):
    """A state store partitioned by day on the ``time`` column, which ``merge`` must not modify."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str,
        merge: MergeFunction = lambda rows: rows,
    ):
        super().__init__(spark, path, schema, merge)
        self.time = quoted(time)

    def around(self, rows: DataFrame, time: str, margin_seconds: int = 0) -> DataFrame:
        """Read an unmerged superset of the stored rows within ``margin_seconds`` of any ``time`` value in ``rows``.

        Only the matching day partitions are scanned, so one very late row does not force a scan of every day since.
        """
        seconds_expr = f"unix_seconds({quoted(time)})"
        intervals_df = rows.selectExpr(
            f"{seconds_expr} - {margin_seconds} AS since",
            f"{seconds_expr} + {margin_seconds + 1} AS until",
        )
        day_ranges_expr = (
            f"collect_set(struct(floor(since / {DAY}), floor(until / {DAY})))"
        )
        min_time, max_time, day_ranges = (
            intervals_df.dropna()
            .selectExpr("min(since)", "max(until)", day_ranges_expr)
            .first()
        )
        stored_df = self.loads.read(self.schema)
        if not day_ranges:
            return self._conformed(stored_df.limit(0))
        days = {
            day
            for first_day, last_day in day_ranges
            for day in range(first_day, last_day + 1)
        }
        time_filter = f"{self.time} BETWEEN timestamp_seconds({min_time}) AND timestamp_seconds({max_time})"
        return self._conformed(prune_to_days(stored_df, days).where(time_filter))

    def _bucket(self) -> str:
        return day_bucket(self.time)


def _cast_field_expr(field: StructField) -> str:
    return f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"

"""The serving store: one hash of string fields per entity, stored under a key such as ``source:dataset:<key>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tickermere.datasets import Dataset
from tickermere.functions.sql_text import (
    literal,
    quote_identifiers,
    quoted,
    struct_sql,
    string_array_sql,
)
from tickermere.functions.stored_text import hash_fields_to_map, serialize_value
from tickermere.functions.times import parse_time
from tickermere.operators.columns import compute_once
from tickermere.operators.joins import null_safe_join
from tickermere.operators.latest import last_per_key
from tickermere.operators.messages import ARRIVAL_ORDER
from tickermere.sources.layouts import DEFAULT_BUCKETS
from tickermere.sources.state import WRITE_NO_COLUMN, KeyedStore

_HASH_FIELDS_TYPE = "array<struct<field_name: string, field_value: string>>"
# ``message_id`` is the last message that updated the entry. A write with ``replaces`` set overwrites all earlier
# writes; if its ``hash_fields`` is also null, it is a tombstone that deletes the entry.
STORE_SCHEMA = f"entry_key string, hash_fields {_HASH_FIELDS_TYPE}, message_id bigint, replaces boolean"

# Merging replays each entry's writes in order. An entry has at most one per load, and compaction bounds the load count.
_WRITE_HISTORY_EXPR = f"sort_array(collect_list(struct({WRITE_NO_COLUMN}, replaces, message_id, hash_fields))) AS history"
_REPLAY_WRITES_EXPR = f"""aggregate(history, CAST(NULL AS {_HASH_FIELDS_TYPE}), (held, write) ->
    IF(write.replaces OR held IS NULL, write.hash_fields, concat(held, write.hash_fields)))"""
_MERGED_ENTRY_EXPRS = (
    "entry_key",
    f"CAST(map_entries({hash_fields_to_map(_REPLAY_WRITES_EXPR)}) AS {_HASH_FIELDS_TYPE}) AS hash_fields",
    "element_at(history, -1).message_id AS message_id",
    "true AS replaces",
)


class ServingStore:
    """A key-value store shared by datasets. ``seed`` is an initial snapshot of ``entry_key`` and ``hash_fields``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.store = KeyedStore(
            spark, path, STORE_SCHEMA, _merge_writes, "entry_key", seed, buckets
        )

    def entries(self, only: DataFrame | None = None) -> DataFrame:
        """Read ``entry_key``, ``message_id`` and the ``fields`` map for all entries, or for the keys in ``only``."""
        return to_entries(
            self.store.read() if only is None else self.store.lookup(only)
        )

    def fetch(self, keys_df: DataFrame, dataset: Dataset) -> DataFrame:
        """Look up distinct dataset keys, scanning only their buckets. Return each key with ``found`` and ``fields``."""
        lookup_df = keys_df.selectExpr(
            "*", f"{_entry_key(dataset, dataset.serving_prefix)} AS entry_key"
        )
        joined_df = null_safe_join(
            lookup_df, self.entries(only=lookup_df), ["entry_key"], "left"
        )
        return joined_df.selectExpr(
            quoted(dataset.key), "fields IS NOT NULL AS found", "fields"
        )

    def live_sql(self) -> str:
        """Build a SQL query that returns the current merged writes on every run. See :func:`to_entries`."""
        writes_sql = self.store.loads.live_sql(self.store.stored_schema)
        return f"SELECT {', '.join(_MERGED_ENTRY_EXPRS)} FROM (SELECT entry_key, {_WRITE_HISTORY_EXPR} FROM ({writes_sql}) GROUP BY entry_key)"

    def load(self, entries_df: DataFrame) -> None:
        """Insert or overwrite complete entries, given as ``entry_key`` and ``hash_fields``."""
        self.store.add(
            entries_df.selectExpr(
                "entry_key", "hash_fields", "NULL AS message_id", "true AS replaces"
            )
        )

    def keep_only(self, df: DataFrame, dataset: Dataset) -> None:
        """Delete the dataset's entries whose key is not in ``df``. Entries under other prefixes are unaffected."""
        retained_keys_df = df.selectExpr(
            f"{_entry_key(dataset, dataset.serving_prefix)} AS entry_key"
        )
        stale_df = null_safe_join(
            self._entries_of(dataset), retained_keys_df, ["entry_key"], "left_anti"
        )
        self.load(stale_df.selectExpr("entry_key", "NULL AS hash_fields"))

    def fields(self) -> DataFrame:
        """Read all entries, exploded to one row per field."""
        return self.entries().selectExpr(
            "entry_key", "explode(fields) AS (field_name, field_value)"
        )

    def upsert(
        self,
        df: DataFrame,
        dataset: Dataset,
        label: str | None = None,
        prefix: str | None = None,
    ) -> None:
        """Upsert typed messages in arrival order. Each message updates only its non-null fields."""
        arrival_expr = f"struct({quote_identifiers(ARRIVAL_ORDER)})"
        last_non_null_exprs = {
            name: f"max_by({quoted(name)}, IF({quoted(name)} IS NULL, NULL, _arrival))"
            for name in [
                *(field.name for field in _stored_fields(dataset)),
                "message_id",
            ]
        }
        updates_df = (
            df.selectExpr("*", f"{arrival_expr} AS _arrival")
            .groupBy(quoted(dataset.key))
            .agg(F.expr(f"{struct_sql(last_non_null_exprs)} AS _last"))
            .selectExpr(quoted(dataset.key), "_last.*")
        )
        self.store.add(
            _to_writes(
                updates_df, dataset, prefix or dataset.serving_prefix, replaces=False
            ),
            label,
        )

    def replace(
        self, df: DataFrame, dataset: Dataset, label: str | None = None
    ) -> None:
        """Overwrite the entire entry for each key in ``df``, which must have one row per key."""
        self.store.add(
            _to_writes(df, dataset, dataset.serving_prefix, replaces=True), label
        )

    def compare(self, df: DataFrame, dataset: Dataset) -> DataFrame:
        """Dry-run :meth:`replace` and :meth:`keep_only`, counting kept, changed, added and removed values per field."""
        writes_df = _to_writes(df, dataset, dataset.serving_prefix, replaces=True)
        proposed_df = writes_df.selectExpr(
            "entry_key", "map_from_entries(hash_fields) AS proposed"
        )
        value_pairs_expr = """map_zip_with(coalesce(fields, map()), coalesce(proposed, map()),
            (name, old, new) -> struct(old AS old, new AS new))"""
        return (
            proposed_df.join(self._entries_of(dataset), "entry_key", "full")
            .selectExpr(f"explode({value_pairs_expr}) AS (field_name, texts)")
            .groupBy("field_name")
            .agg(
                F.expr("count_if(texts.old = texts.new) AS kept_values"),
                F.expr("count_if(texts.old != texts.new) AS changed_values"),
                F.expr("count_if(texts.old IS NULL) AS added_values"),
                F.expr("count_if(texts.new IS NULL) AS removed_values"),
            )
        )

    def upsert_newest(
        self, df: DataFrame, dataset: Dataset, label: str | None = None
    ) -> None:
        """Replace each entry with its latest typed message unless the entry is newer. Ties go to the later arrival."""
        latest_df = last_per_key(
            df, [dataset.key], [dataset.time_field, *ARRIVAL_ORDER]
        )
        entry_key_expr = f"{_entry_key(dataset, dataset.serving_prefix)} AS entry_key"
        stored_times_df = self.entries(only=df.selectExpr(entry_key_expr)).selectExpr(
            "entry_key", f"fields[{literal(dataset.time_field)}] AS _stored_time"
        )
        updates_df = null_safe_join(
            latest_df.selectExpr("*", entry_key_expr),
            stored_times_df,
            ["entry_key"],
            "left",
        ).where(
            f"coalesce({quoted(dataset.time_field)} >= {parse_time('_stored_time')}, true)"
        )
        self.replace(updates_df, dataset, label)

    def compact(self) -> None:
        """Compact the store so that every entry is stored in merged form."""
        self.store.compact()

    def superseded(self) -> list[str]:
        """List the directories superseded by compaction."""
        return self.store.loads.superseded()

    def _entries_of(self, dataset: Dataset) -> DataFrame:
        return filter_entries_by_prefix(
            self.entries(), dataset.serving_prefix, dataset.key
        )


def to_entries(merged_df: DataFrame) -> DataFrame:
    """Convert merged writes to ``entry_key``, ``message_id`` and a ``fields`` map, dropping deleted entries."""
    active_df = compute_once(merged_df, fields=hash_fields_to_map("hash_fields")).where(
        "fields IS NOT NULL"
    )
    return active_df.selectExpr("entry_key", "message_id", "fields")


def filter_entries_by_prefix(entries_df: DataFrame, prefix: str, key: str) -> DataFrame:
    """Filter to entries whose key starts with ``prefix``, and add the remaining suffix as the column ``key``."""
    return entries_df.where(f"startswith(entry_key, {literal(prefix)})").selectExpr(
        "*", f"substr(entry_key, {len(prefix) + 1}) AS {quoted(key)}"
    )


def _stored_fields(dataset: Dataset) -> list[StructField]:
    return [field for field in dataset.schema if field.name != dataset.key]


def _entry_key(dataset: Dataset, prefix: str) -> str:
    return f"concat({literal(prefix)}, {serialize_value(quoted(dataset.key), dataset.schema[dataset.key].dataType)})"


def _to_writes(
    df: DataFrame, dataset: Dataset, prefix: str, replaces: bool
) -> DataFrame:
    fields = _stored_fields(dataset)
    values_sql = ", ".join(
        serialize_value(quoted(field.name), field.dataType) for field in fields
    )
    hash_fields_expr = f"CAST(arrays_zip({string_array_sql(field.name for field in fields)}, array({values_sql})) AS {_HASH_FIELDS_TYPE})"
    return df.where(f"{quoted(dataset.key)} IS NOT NULL").selectExpr(
        f"{_entry_key(dataset, prefix)} AS entry_key",
        f"filter({hash_fields_expr}, _item -> _item.field_value IS NOT NULL) AS hash_fields",
        "message_id" if "message_id" in df.columns else "NULL AS message_id",
        f"{replaces} AS replaces",
    )


def _merge_writes(writes: DataFrame) -> DataFrame:
    return (
        writes.groupBy("entry_key")
        .agg(F.expr(_WRITE_HISTORY_EXPR))
        .selectExpr(*_MERGED_ENTRY_EXPRS)
    )

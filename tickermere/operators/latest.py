"""Selects rows per key by sort order. Every operator reduces data before shuffling, so skewed keys cost no extra."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.functions.sql_text import quote_identifiers, quoted, struct_sql
from tickermere.operators.joins import find_skewed_keys, null_safe_join, bloom_prefilter
from tickermere.session import materialize

# Maximum number of skewed keys to broadcast.
MAX_SKEWED_KEYS = 100_000


def latest_times(rows: DataFrame, key: str, time: str, *aggregates: str) -> DataFrame:
    """Return each key's latest timestamp (null if it has none) and any additional ``aggregates``."""
    return rows.groupBy(quoted(key)).agg(
        F.max(quoted(time)).alias(time), *map(F.expr, aggregates)
    )


def latest_per_key(
    rows: DataFrame,
    key: str,
    time: str = "process_date",
    heavy_keys: int = MAX_SKEWED_KEYS,
) -> DataFrame:
    """Return the latest rows for each key, including ties. Null timestamps rank last, and null is a valid key.

    Keys and timestamps are read eagerly and materialized as one row per key in the shared directory. Evaluating the
    result scans the input once.
    """
    latest_times_df = materialize(latest_times(rows, key, time, "count(*) AS _rows"))
    skewed_times_df = find_skewed_keys(
        latest_times_df, key, heavy_keys, counted=True
    ).selectExpr(quoted(key), f"array(struct({quoted(time)} AS time)) AS _times")
    candidates_df = bloom_prefilter(rows, latest_times_df, [key, time])
    return _keep_latest_versions(candidates_df, key, time, 1, skewed_times_df).drop(
        "version_rank"
    )


def newest_versions(
    rows: DataFrame,
    key: str,
    time: str = "process_date",
    heavy_keys: int = MAX_SKEWED_KEYS,
    *,
    versions: int,
) -> DataFrame:
    """Return the rows for each key's latest ``versions`` distinct timestamps, adding ``version_rank`` (1 is latest)."""
    skewed_times_df = (
        null_safe_join(
            rows,
            F.broadcast(find_skewed_keys(rows, key, heavy_keys)),
            [key],
            "left_semi",
        )
        .selectExpr(quoted(key), f"{quoted(time)} AS _time")
        .distinct()
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {quoted(key)} ORDER BY _time DESC) AS _rank",
        )
        .where(f"_rank <= {int(versions)}")
        .groupBy(quoted(key))
        .agg(F.expr("sort_array(collect_list(struct(_time AS time)), false) AS _times"))
    )
    return _keep_latest_versions(rows, key, time, int(versions), skewed_times_df)


def _keep_latest_versions(
    rows: DataFrame, key: str, time: str, versions: int, skewed_times_df: DataFrame
) -> DataFrame:
    """Keep the latest versions of each key, shuffling only candidate rows.

    The ``_times`` to retain for skewed keys are broadcast, so their other rows are dropped during the scan and their
    tied rows stay distributed by input partition. The remaining keys are small enough for a ranking window, whose
    filter Spark also applies within each task before the shuffle.
    """
    rank_expr = f"dense_rank() OVER (PARTITION BY {quoted(key)}, _lane ORDER BY {quoted(time)} DESC)"
    return (
        null_safe_join(rows, F.broadcast(skewed_times_df), [key], "left")
        .selectExpr(
            "* EXCEPT (_times)",
            f"int(array_position(_times, struct({quoted(time)} AS time))) AS _known_rank",
        )
        .where("NOT _known_rank <=> 0")
        .selectExpr("*", "IF(_known_rank IS NULL, 0, spark_partition_id()) AS _lane")
        .selectExpr("*", f"{rank_expr} AS _rank")
        .where(f"_rank <= {versions}")
        .selectExpr(
            "* EXCEPT (_known_rank, _lane, _rank)",
            "coalesce(_known_rank, _rank) AS version_rank",
        )
    )


def get_latest_values(
    rows: DataFrame, key: str, time: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per key with each field's maximum non-null value among that key's latest rows.

    Rows with a null key or timestamp are ignored. A single pass is enough because nulls sort first within a struct.
    """
    latest_value_exprs = {
        name: f"max({struct_sql({'time': quoted(time), 'value': quoted(name)})}).value"
        for name in fields
    }
    return (
        rows.where(f"{quoted(key)} IS NOT NULL AND {quoted(time)} IS NOT NULL")
        .groupBy(quoted(key))
        .agg(
            *(
                F.expr(f"{expr} AS {quoted(name)}")
                for name, expr in latest_value_exprs.items()
            )
        )
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the smallest ``order_by`` values."""
    return _one_per_key(rows, keys, order_by, "ASC")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the largest ``order_by`` values. Nulls sort lowest."""
    return _one_per_key(rows, keys, order_by, "DESC")


def _one_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], direction: str
) -> DataFrame:
    """Keep the first row per key in the given sort order.

    Spark also applies the ``row_number`` limit before the shuffle, so each task sends one row per key.
    """
    order_clause = ", ".join(f"{quoted(name)} {direction}" for name in order_by)
    row_number_expr = f"row_number() OVER (PARTITION BY {quote_identifiers(keys)} ORDER BY {order_clause}) AS _place"
    return rows.selectExpr("*", row_number_expr).where("_place = 1").drop("_place")

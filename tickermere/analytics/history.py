"""Views over the snapshot history of any dataset with a key column and a timestamp column."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.functions.sql_text import (
    quote_identifiers,
    names_where,
    quoted,
    struct_sql,
    string_array_sql,
)
from tickermere.functions.stored_text import serialize_value
from tickermere.functions.times import utc_day, utc_month
from tickermere.operators.columns import (
    SALT_COL,
    compute_once,
    with_field_placeholders,
    with_salt,
)
from tickermere.operators.joins import (
    with_hash_join_hint,
    null_safe_join,
    bloom_prefilter,
)
from tickermere.operators.latest import latest_times
from tickermere.operators.ordered import (
    CHUNK_COL,
    ROWS_PER_CHUNK,
    FollowingAggregate,
    PrecedingAggregate,
    with_running_aggregates,
    with_chunks,
)
from tickermere.operators.sizing import estimate_num_partitions
from tickermere.session import materialize

# 2^14 registers keep the standard error of a distinct count below one percent.
SKETCH_PRECISION = 14


def _filter_valid_snapshots(history: DataFrame, key: str, time: str) -> DataFrame:
    return history.where(f"{quoted(key)} IS NOT NULL AND {quoted(time)} IS NOT NULL")


def _distinct_key_times(history: DataFrame, key: str, time: str) -> DataFrame:
    return (
        _filter_valid_snapshots(history, key, time)
        .select(quoted(key), quoted(time))
        .distinct()
    )


def month_ends(history: DataFrame, key: str, time: str) -> DataFrame:
    """Return each key's latest rows as of the end of every month present in the history, labelled by ``month_start``."""
    timestamped_rows = history.where(f"{quoted(time)} IS NOT NULL")
    latest_per_month = materialize(
        timestamped_rows.groupBy(
            quoted(key), F.expr(f"{utc_month(quoted(time))} AS _month")
        ).agg(F.max(quoted(time)).alias(time))
    )
    all_months = (
        latest_per_month.select("_month")
        .distinct()
        .agg(F.collect_list("_month"))
        .scalar()
    )
    validity_ranges = latest_per_month.selectExpr(
        "*", f"lead(_month) OVER (PARTITION BY {quoted(key)} ORDER BY _month) AS _next"
    )
    valid_months_expr = "filter(_calendar, month -> month >= _month AND (_next IS NULL OR month < _next))"
    return (
        null_safe_join(
            bloom_prefilter(timestamped_rows, latest_per_month, [key, time]),
            validity_ranges,
            [key, time],
        )
        .withColumn("_calendar", all_months)
        .selectExpr(
            f"explode({valid_months_expr}) AS month_start",
            "* EXCEPT (_month, _next, _calendar)",
        )
    )


def build_scd2_dimension(
    history: DataFrame, key: str, time: str, attributes: Sequence[str]
) -> DataFrame:
    """Build a Type 2 slowly changing dimension with one row per interval in which a key's attributes are unchanged.

    Rows with the same key and timestamp are deduplicated by taking the maximum attribute struct.
    """
    snapshot_cols = [quoted(key), quoted(time)]
    max_state_agg = F.expr(f"max(struct({quote_identifiers(attributes)})) AS _state")
    snapshots = with_chunks(
        _filter_valid_snapshots(history, key, time)
        .groupBy(*snapshot_cols)
        .agg(max_state_agg),
        [key, time],
    )
    previous_snapshot = PrecedingAggregate("max", f"struct({quoted(time)}, _state)")
    # ``_left`` counts this and all later snapshots, so subtracting the next version's gives this version's count.
    version_starts = materialize(
        with_running_aggregates(
            snapshots,
            [key],
            [time],
            CHUNK_COL,
            _previous=previous_snapshot,
            _later=FollowingAggregate("sum", "1"),
        )
        .where("NOT _state <=> _previous._state")
        .selectExpr(
            *snapshot_cols, CHUNK_COL, "_state", "coalesce(_later, 0) + 1 AS _left"
        )
    )
    next_version = FollowingAggregate("min", f"struct({quoted(time)} AS time, _left)")
    return with_running_aggregates(
        version_starts,
        [key],
        [time],
        CHUNK_COL,
        _earlier=PrecedingAggregate("sum", "1"),
        _next=next_version,
    ).selectExpr(
        quoted(key),
        "CAST(coalesce(_earlier, 0) + 1 AS INT) AS version_no",
        "_state.*",
        f"{quoted(time)} AS valid_from",
        "_next.time AS valid_to",
        "_left - coalesce(_next._left, 0) AS snapshots",
    )


def build_change_feed(
    history: DataFrame, key: str, time: str, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """List the fields that changed at each snapshot. Duplicate snapshots are merged by taking each field's maximum.

    A key with few rows forms one chunk. Hot keys are split into chunks by sorting only their timestamps, and each
    chunk's last snapshot is replicated to the next chunk for ``lag``. The partition count scales with the input size.
    """
    snapshot_cols = [quoted(key), quoted(time)]
    fields = [name for name in history.columns if name not in (key, time)]
    max_values_agg = F.expr(
        f"{struct_sql({name: f'max({quoted(name)})' for name in fields})} AS _now"
    )
    valid_rows = _filter_valid_snapshots(history, key, time)
    key_counts = valid_rows.groupBy(quoted(key)).agg(F.expr("count(*) AS _rows"))
    hot_keys = with_hash_join_hint(
        materialize(key_counts.where(f"_rows > {rows_per_chunk}").drop("_rows"))
    )
    hot_key_rows, other_rows = (
        null_safe_join(valid_rows, hot_keys, [key], how)
        for how in ("left_semi", "left_anti")
    )
    chunked_times = with_chunks(
        hot_key_rows.select(*snapshot_cols).distinct(), [key, time], rows_per_chunk
    )
    chunk_assignments = with_running_aggregates(
        chunked_times,
        [key],
        [time],
        CHUNK_COL,
        _next=FollowingAggregate("min", CHUNK_COL),
    )
    target_chunks_expr = f"explode(IF(_next > {CHUNK_COL}, array({CHUNK_COL}, _next), array({CHUNK_COL}))) AS _visited"
    chunked_snapshots = (
        hot_key_rows.groupBy(*snapshot_cols)
        .agg(max_values_agg)
        .join(chunk_assignments.hint("shuffle_hash"), [key, time])
    )
    window_clause = (
        f"OVER (PARTITION BY {quoted(key)}, _visited ORDER BY {quoted(time)})"
    )
    snapshot_pairs = (
        chunked_snapshots.selectExpr(
            *snapshot_cols, "_now.*", CHUNK_COL, target_chunks_expr
        )
        .unionByName(other_rows.selectExpr("*", f"0L AS {CHUNK_COL}", "0L AS _visited"))
        .repartition(estimate_num_partitions(valid_rows), quoted(key), "_visited")
        .groupBy(quoted(key), "_visited", quoted(time), CHUNK_COL)
        .agg(max_values_agg)
        .selectExpr(
            "*",
            f"lag({quoted(time)}) {window_clause} AS previous_date",
            f"lag(_now) {window_clause} AS _then",
        )
        .where(f"_visited = {CHUNK_COL}")
    )
    changed_fields_expr = names_where(
        {name: f"NOT _now.{quoted(name)} <=> _then.{quoted(name)}" for name in fields}
    )
    return (
        compute_once(snapshot_pairs, changed_fields=changed_fields_expr)
        .where("previous_date IS NULL OR size(changed_fields) > 0")
        .select(*snapshot_cols, "previous_date", "changed_fields")
    )


def find_snapshot_conflicts(history: DataFrame, key: str, time: str) -> DataFrame:
    """Report duplicate (key, timestamp) pairs. Only their rows are shuffled and compared field by field."""
    snapshot_cols = [quoted(key), quoted(time)]
    duplicate_keys = materialize(
        history.groupBy(*snapshot_cols).count().where("count > 1").drop("count")
    )
    duplicate_rows = null_safe_join(
        bloom_prefilter(history, duplicate_keys, [key, time]),
        duplicate_keys,
        [key, time],
        "left_semi",
    )
    distinct_rows = duplicate_rows.groupBy(*map(quoted, history.columns)).agg(
        F.expr("count(*) AS _copies")
    )
    differs_template = "(min({0}) != max({0}) OR count({0}) BETWEEN 1 AND count(*) - 1)"
    differing_fields_expr = names_where(
        {
            name: differs_template.format(quoted(name))
            for name in history.columns
            if name not in (key, time)
        }
    )
    conflicts = distinct_rows.groupBy(*snapshot_cols).agg(
        F.expr("sum(_copies) AS row_count"),
        F.expr("count(*) AS distinct_rows"),
        F.expr(f"{differing_fields_expr} AS differing_fields"),
    )
    latest_per_key = latest_times(history, key, time).withColumnRenamed(time, "_newest")
    return null_safe_join(conflicts, latest_per_key, [key]).selectExpr(
        "* EXCEPT (_newest)", f"{quoted(time)} <=> _newest AS is_newest"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and range. Same-type columns share a scan and a shuffle."""
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)
    profiles = [
        df.selectExpr(
            f"posexplode(array({quote_identifiers(names)})) AS (column_no, value)"
        )
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.expr("sum(IF(value IS NULL, count, 0)) AS nulls"),
            F.expr("count(value) AS distinct_values"),
            F.expr(f"{serialize_value('min(value)', data_type)} AS min_text"),
            F.expr(f"{serialize_value('max(value)', data_type)} AS max_text"),
            F.expr(f"{string_array_sql(names)}[column_no] AS field_name"),
        )
        for data_type, names in columns_by_type.items()
    ]
    return (
        with_field_placeholders(reduce(DataFrame.unionByName, profiles), df.columns)
        .groupBy("field_name")
        .agg(
            F.expr("coalesce(max(nulls), 0) AS null_values"),
            F.expr("coalesce(max(distinct_values), 0) AS distinct_values"),
            F.expr("max(min_text) AS min_text"),
            F.expr("max(max_text) AS max_text"),
        )
    )


def find_snapshot_gaps(
    history: DataFrame, key: str, time: str, threshold_seconds: int
) -> DataFrame:
    """Find each key's gaps longer than the threshold. A null ``gap_end`` means open until the history's max timestamp."""
    max_time = (
        _filter_valid_snapshots(history, key, time).agg(F.max(quoted(time))).scalar()
    )
    gap_micros = (
        f"(unix_micros(coalesce(gap_end, _horizon)) - unix_micros({quoted(time)}))"
    )
    return (
        with_running_aggregates(
            _distinct_key_times(history, key, time),
            [key],
            [time],
            gap_end=FollowingAggregate("min", quoted(time)),
        )
        .withColumn("_horizon", max_time)
        .where(f"{gap_micros} > {threshold_seconds * 1_000_000}")
        .selectExpr(
            quoted(key),
            f"{quoted(time)} AS gap_start",
            "gap_end",
            f"{gap_micros} div 1000000 AS gap_seconds",
        )
    )


def daily_sketches(history: DataFrame, key: str, time: str) -> DataFrame:
    """Compute each day's row count and HyperLogLog sketches of its keys and snapshots."""
    return (
        with_salt(_filter_valid_snapshots(history, key, time))
        .groupBy(F.expr(f"{utc_day(quoted(time))} AS day"), SALT_COL)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"hll_sketch_agg(xxhash64({quoted(key)}), {SKETCH_PRECISION}) AS key_sketch"
            ),
            F.expr(
                f"hll_sketch_agg(xxhash64({quote_identifiers([key, time])}), {SKETCH_PRECISION}) AS snapshot_sketch"
            ),
        )
        .groupBy("day")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_union_agg(key_sketch) AS key_sketch"),
            F.expr("hll_union_agg(snapshot_sketch) AS snapshot_sketch"),
        )
    )


def estimate_period_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys and snapshots per day, per month and overall from :func:`daily_sketches` alone."""
    periods_expr = "stack(3, 'day', day, 'month', trunc(day, 'MONTH'), 'all', NULL) AS (period_kind, period_start)"
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("period_kind", "period_start")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(key_sketch)) AS keys"),
            F.expr("hll_sketch_estimate(hll_union_agg(snapshot_sketch)) AS snapshots"),
        )
    )

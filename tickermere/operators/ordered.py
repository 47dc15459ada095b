"""Running aggregates over groups of any size.

A window function processes each group in a single task. To avoid that, groups are split into chunks of consecutive
rows. Each chunk is reduced to a partial aggregate, the partials are accumulated per group, and the result seeds each
chunk's running aggregate. For any group, a task holds at most one chunk's rows or one partial aggregate per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.functions.sql_text import quote_identifiers, quoted
from tickermere.operators.joins import null_safe_join
from tickermere.session import materialize

ROWS_PER_CHUNK = 20_000
CHUNK_COL = "_sorted_chunk"


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate of ``value`` over the strictly preceding rows of the group; null if there are none."""

    function: Literal["min", "max", "sum"]
    value: str
    direction = "ASC"


class FollowingAggregate(PrecedingAggregate):
    """An aggregate of ``value`` over the strictly following rows of the group; null if there are none."""

    direction = "DESC"


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    chunk_expr: str | None = None,
    **aggregates: PrecedingAggregate,
) -> DataFrame:
    """Add one column per running aggregate.

    ``order_cols`` must uniquely identify rows within a group. Rows are chunked by :func:`with_chunks` unless
    ``chunk_expr`` is given. That expression must be non-decreasing in ``order_cols``, and ``rows`` is then scanned
    twice, so it should be cheap to read.
    """
    if chunk_expr is None:
        return with_running_aggregates(
            with_chunks(rows, [*keys, *order_cols]),
            keys,
            order_cols,
            CHUNK_COL,
            **aggregates,
        ).drop(CHUNK_COL)

    def build_window_exprs(
        partition_cols: Sequence[str],
        sort_prefix: Sequence[str],
        sort_cols: Sequence[str],
    ) -> list[str]:
        return [
            f"""{agg.function}({name}) OVER (
                PARTITION BY {quote_identifiers(partition_cols) or 0}
                ORDER BY {', '.join([*sort_prefix, *(f'{quoted(column)} {agg.direction}' for column in sort_cols)])}
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {name}"""
            for name, agg in aggregates.items()
        ]

    chunk_keys = [*keys, "_chunk"]
    value_exprs = [f"{agg.value} AS {name}" for name, agg in aggregates.items()]
    chunked_df = rows.selectExpr(
        "*", f"{chunk_expr} AS _chunk", "false AS _carried", *value_exprs
    )
    seeds_df = (
        chunked_df.groupBy(*map(quoted, chunk_keys))
        .agg(
            *(
                F.expr(f"{agg.function}({name}) AS {name}")
                for name, agg in aggregates.items()
            )
        )
        .selectExpr(
            *map(quoted, chunk_keys),
            "true AS _carried",
            *build_window_exprs(keys, [], ["_chunk"]),
        )
    )
    return (
        chunked_df.unionByName(seeds_df, allowMissingColumns=True)
        .selectExpr(
            *map(quoted, rows.columns),
            "_carried",
            *build_window_exprs(chunk_keys, ["_carried DESC"], order_cols),
        )
        .where("NOT _carried")
        .drop("_carried")
    )


def with_chunks(
    rows: DataFrame, order_cols: Sequence[str], rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Add ``CHUNK_COL``, an ID that is non-decreasing in ``order_cols`` and covers at most ``rows_per_chunk`` rows.

    Rows are range-partitioned, sorted and numbered within each partition, so hot keys are spread across tasks too.
    The result is materialized to keep the IDs stable.
    """
    columns = list(map(quoted, order_cols))
    sorted_df = rows.repartitionByRange(*columns).sortWithinPartitions(*columns)
    return materialize(
        sorted_df.selectExpr(
            "*", f"monotonically_increasing_id() div {rows_per_chunk} AS {CHUNK_COL}"
        )
    )


def as_of_join(
    rows: DataFrame, events_df: DataFrame, key: str, time: str, *, forward: bool = False
) -> DataFrame:
    """Add ``nearest``: the latest event with the same join key strictly before each row, or null if there is none.

    ``nearest`` is a struct of the event's time and its other columns; ties on time resolve to the greatest struct.
    With ``forward``, it is the earliest event strictly after the row, and ties resolve to the smallest. Both sides
    are reduced to one timeline of distinct timestamps, which avoids a many-to-many join of rows and events.
    """
    agg_func, agg_cls = (
        ("min", FollowingAggregate) if forward else ("max", PrecedingAggregate)
    )
    value_cols = [name for name in events_df.columns if name not in (key, time)]
    join_cols = [quoted(key), quoted(time)]
    combined_df = (
        events_df.selectExpr(
            *join_cols,
            f"struct({quote_identifiers([time, *value_cols])}) AS _event",
            "false AS _asked",
        )
        .unionByName(
            rows.selectExpr(*join_cols, "true AS _asked"), allowMissingColumns=True
        )
        .where(f"{quoted(key)} IS NOT NULL AND {quoted(time)} IS NOT NULL")
    )
    timeline_df = combined_df.groupBy(*join_cols).agg(
        F.expr(f"{agg_func}(_event) AS _event"), F.expr("max(_asked) AS _asked")
    )
    matches_df = with_running_aggregates(
        timeline_df, [key], [time], nearest=agg_cls(agg_func, "_event")
    )
    return null_safe_join(
        rows, matches_df.where("_asked").drop("_event", "_asked"), [key, time], "left"
    )

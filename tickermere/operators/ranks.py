"""Exact ranks and medians of numeric values in groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickermere.functions.sql_text import literal, quoted
from tickermere.operators.columns import unpivot_fields
from tickermere.operators.joins import null_safe_join
from tickermere.operators.ordered import (
    FollowingAggregate,
    PrecedingAggregate,
    with_running_aggregates,
)

DISTINCT_VALUES_PER_CHUNK = 100_000


def _value_chunk_expr(df: DataFrame, value_col: str) -> str | None:
    """Build SQL that bins decimals into chunks of bounded cardinality; None for other types, which need a sort."""
    if not isinstance(df.schema[value_col].dataType, DecimalType):
        return None
    return f"floor({quoted(value_col)} * {10 ** df.schema[value_col].dataType.scale} / {DISTINCT_VALUES_PER_CHUNK}D)"


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value.

    Within each group, ``copies`` counts rows with that value, ``below`` rows with a smaller value, ``total`` all rows.
    """
    group_cols = [*map(quoted, keys), quoted(value_col)]
    counts_df = (
        df.where(f"{quoted(value_col)} IS NOT NULL")
        .groupBy(*group_cols)
        .agg(F.expr("count(*) AS copies"))
    )
    chunk_expr = _value_chunk_expr(df, value_col)
    ranked_df = with_running_aggregates(
        counts_df,
        keys,
        [value_col],
        chunk_expr,
        smaller=PrecedingAggregate("sum", "copies"),
        greater=FollowingAggregate("sum", "copies"),
    )
    return ranked_df.selectExpr(
        *group_cols,
        "copies",
        "coalesce(smaller, 0) AS below",
        "coalesce(smaller, 0) + copies + coalesce(greater, 0) AS total",
    )


def medians(ranks_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``median`` from :func:`value_ranks`, averaging the two middle values for even counts."""
    middle_df = ranks_df.where("2 * below <= total AND 2 * (below + copies) >= total")
    return middle_df.groupBy(*map(quoted, keys)).agg(
        F.expr(f"CAST(avg({quoted(value_col)}) AS DOUBLE) AS median")
    )


def count_below(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Add one column per measure that counts all rows with a smaller value. Input rows must be distinct.

    The measures must be decimal expressions of the same type. They are ranked together so that they share shuffles.
    """
    unpivoted_df = unpivot_fields(df, df.columns, measures)
    ranks_df = value_ranks(unpivoted_df, ["field_name"], "field_value").drop(
        "copies", "total"
    )
    count_cols = [
        F.expr(f"max(IF(field_name = {literal(name)}, below, NULL)) AS {quoted(name)}")
        for name in measures
    ]
    return (
        null_safe_join(unpivoted_df, ranks_df, ["field_name", "field_value"])
        .groupBy(*map(quoted, df.columns))
        .agg(*count_cols)
    )

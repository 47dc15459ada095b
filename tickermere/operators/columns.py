"""Projection helpers for wide DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from tickermere.functions.sql_text import literal, quoted, struct_sql, string_array_sql

VALUE_COL = "_value"
SALT_COL = "_lane"
SALT_BUCKETS = 256


def compute_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that uses it. It does not inline generator
    output, so the columns are produced by a single-row generator.
    """
    return rows.selectExpr("*", f"inline(array({struct_sql(columns)}))")


def convert_columns(
    rows: DataFrame,
    conversions: Mapping[str, tuple[str, str]],
    keep: Sequence[str],
    on_demand: bool = False,
) -> DataFrame:
    """Select the ``keep`` columns and one converted column per ``name: (input_expr, conversion_expr)`` entry.

    Each conversion is a SQL expression over ``VALUE_COL``. Columns that share a conversion are transformed together as
    an array. The plan then has one copy of each conversion, and the generated code stays small enough for the JVM to
    compile, however wide the table is. A converted column listed in ``keep`` replaces the original in that position.
    With ``on_demand``, unused conversions are pruned, but a filter on a converted column re-evaluates its conversion.
    """
    inputs_by_conversion: dict[str, list[str]] = {}
    output_exprs = {name: quoted(name) for name in keep}
    for name, (input_expr, conversion_expr) in conversions.items():
        if conversion_expr == VALUE_COL:
            output_exprs[name] = f"{input_expr} AS {quoted(name)}"
            continue
        group = inputs_by_conversion.setdefault(conversion_expr, [])
        output_exprs[name] = (
            f"_converted_{list(inputs_by_conversion).index(conversion_expr)}[{len(group)}] AS {quoted(name)}"
        )
        group.append(input_expr)
    array_exprs = {
        f"_converted_{index}": f"transform(array({', '.join(input_exprs)}), {VALUE_COL} -> {conversion_expr})"
        for index, (conversion_expr, input_exprs) in enumerate(
            inputs_by_conversion.items()
        )
    }
    if on_demand:
        rows = rows.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in array_exprs.items())
        )
    elif array_exprs:
        rows = compute_once(rows, **array_exprs)
    return rows.selectExpr(*output_exprs.values())


def with_salt(rows: DataFrame) -> DataFrame:
    """Add ``SALT_COL``, a salt that is constant within a partition.

    Grouping by the salt first merges sketches in two stages, so no reducer receives a sketch from every task of a
    large scan.
    """
    return rows.selectExpr("*", f"spark_partition_id() % {SALT_BUCKETS} AS {SALT_COL}")


def unpivot_fields(
    rows: DataFrame, keep: Sequence[str], field_exprs: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one ``(*keep, field_name, field_value)`` row per input row and named expression."""
    stack_args = ", ".join(
        f"{literal(name)}, {expr}" for name, expr in field_exprs.items()
    )
    return rows.selectExpr(
        *map(quoted, keep),
        f"stack({len(field_exprs)}, {stack_args}) AS (field_name, field_value)",
    )


def with_field_placeholders(rows: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Append one row per ``field_name`` with all other columns null, so reports also list fields with no data."""
    placeholders_df = rows.sparkSession.sql(
        f"SELECT explode({string_array_sql(field_names)}) AS field_name"
    )
    return rows.unionByName(placeholders_df, allowMissingColumns=True)

"""Conversion between rows and JSON messages stored in a string column named ``payload``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    StructType,
)

from tickermere.functions.json_objects import (
    parse_exact_members,
    infer_member_types,
    parse_members_with_numbers,
    parse_members,
)
from tickermere.functions.json_values import cast_json_value
from tickermere.functions.sql_text import (
    map_from_arrays_keep_last,
    let,
    literal,
    quote_identifiers,
    quoted,
    struct_sql,
)
from tickermere.functions.times import TIME_FORMAT
from tickermere.operators.columns import VALUE_COL, compute_once, convert_columns

# Messages arrive in ascending order of these columns.
ARRIVAL_ORDER = ("batch_id", "message_id")


def to_json_expr(value_expr: str) -> str:
    """Build SQL that serializes a struct or map as single-line JSON, with explicit nulls and UTC timestamps."""
    options = f"map('ignoreNullFields', 'false', 'timeZone', 'UTC', 'timestampFormat', {literal(TIME_FORMAT)})"
    return f"to_json({value_expr}, {options})"


def encode_json(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each row as a JSON message. Columns in ``keep`` pass through and are excluded from the payload."""
    fields = quote_identifiers(name for name in df.columns if name not in keep)
    return df.selectExpr(
        *map(quoted, keep), f"{to_json_expr(f'struct({fields})')} AS payload"
    )


def decode_json(
    messages_df: DataFrame, schema: StructType, exact: bool = True
) -> DataFrame:
    """Add ``members``: the schema's fields as strings, or null if the payload is not exactly one JSON object.

    Callers that only check for field presence can disable ``exact`` to skip preserving numbers exactly as written.
    """
    members_expr = (
        parse_exact_members("payload", schema)
        if exact
        else parse_members("payload", schema.names)
    )
    return compute_once(messages_df, members=members_expr)


def cast_members(
    decoded_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and one typed column per schema field from the output of :func:`decode_json`."""
    conversions = {
        field.name: (_member_expr(field), cast_json_value(VALUE_COL, field.dataType))
        for field in schema
    }
    return convert_columns(decoded_df, conversions, keep)


def conform_to_schema(
    messages_df: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    judged: bool = False,
) -> DataFrame:
    """Parse messages and cast them to the schema without validation. Missing and unparseable values become null.

    Set ``judged`` to skip the well-formedness check for messages that have already passed it.
    """
    decoded_df = compute_once(
        messages_df, members=parse_members_with_numbers("payload", schema, judged)
    )
    conversions = {
        field.name: (_member_expr(field), _final_cast_expr(field.dataType))
        for field in schema
    }
    return convert_columns(decoded_df, conversions, keep)


def typed_record_expr(payload: str, schema: StructType) -> str:
    """Express :func:`conform_to_schema` for a well-formed payload as one expression that Catalyst prunes if unused."""
    fields = {
        field.name: _final_cast_expr(field.dataType, _member_expr(field))
        for field in schema
    }
    return let(
        "members",
        parse_members_with_numbers(payload, schema, well_formed=True),
        struct_sql(fields),
    )


def _member_expr(field: StructField) -> str:
    return f"members.{quoted(field.name)}"


def _final_cast_expr(data_type: DataType, member: str = VALUE_COL) -> str:
    if isinstance(data_type, (DoubleType, FloatType)):
        return f"IF(abs({member}) < double('Infinity'), {member}, NULL)"
    return (
        member
        if isinstance(data_type, NumericType)
        else cast_json_value(member, data_type)
    )


def infer_schema(messages_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each top-level field across the well-formed payloads."""
    member_types_df = (
        decode_json(messages_df, StructType())
        .where("members IS NOT NULL")
        .selectExpr(f"inline({infer_member_types('payload')}) AS (field_name, kind)")
    )
    field_stats_df = (
        member_types_df.groupBy("field_name", "kind")
        .count()
        .groupBy("field_name")
        .agg(
            F.expr("collect_set(kind) AS kinds"),
            F.expr("sum(count) AS messages"),
            F.expr("sum(IF(kind IS NULL, count, 0)) AS null_values"),
        )
    )
    inferred_type = """CASE
        WHEN size(kinds) = 1 THEN kinds[0]
        WHEN size(kinds) = 0 OR exists(kinds, kind -> kind NOT IN ('long', 'decimal', 'double')) THEN 'string'
        WHEN array_contains(kinds, 'double') THEN 'double'
        ELSE 'decimal' END"""
    return field_stats_df.selectExpr(
        "field_name", f"{inferred_type} AS inferred_type", "messages", "null_values"
    )


def decode_schemaless(messages_df: DataFrame) -> DataFrame:
    """Add ``members`` without a schema: a map of top-level keys to string values, or null if malformed."""
    parsed_expr = "from_json(payload, 'MAP<STRING, STRING>')"
    members_expr = let(
        "_all",
        parsed_expr,
        map_from_arrays_keep_last("map_keys(_all)", "map_values(_all)"),
    )
    return compute_once(
        messages_df,
        members=f"IF({parse_members('payload', [])} IS NULL, NULL, {members_expr})",
    )

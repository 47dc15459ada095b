"""SQL expressions to serialize and deserialize the string values in the serving store."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
    TimestampType,
)

from tickermere.functions.json_values import finite_or_null
from tickermere.functions.sql_text import map_from_arrays_keep_last, let, matches
from tickermere.functions.times import format_time


def serialize_value(value: str, data_type: DataType) -> str:
    """Serialize a value to a string. Timestamps are formatted in UTC, nested types become JSON and the rest are cast."""
    match data_type:
        case TimestampType():
            return format_time(value)
        case StructType() | ArrayType() | MapType():
            return f"to_json({value}, map('timeZone', 'UTC'))"
    return f"CAST({value} AS STRING)"


def deserialize_value(text: str, data_type: DataType) -> str:
    """Parse integral types as longs and fractional types as doubles, or null if invalid. Other types remain strings."""
    match data_type:
        case IntegralType():
            is_numeric = matches(text, r"-?\d+")
            return f"IF({is_numeric}, try_cast({text} AS BIGINT), NULL)"
        case FractionalType():
            is_numeric = matches(text, r"-?\d+(?:\.\d+)?")
            return finite_or_null(f"IF({is_numeric}, try_cast({text} AS DOUBLE), NULL)")
    return text


def hash_fields_to_map(hash_fields: str) -> str:
    """Convert hash fields to a map, dropping null names and values. For duplicate names, keep the last value."""
    non_null_fields = f"filter({hash_fields}, _item -> _item.field_name IS NOT NULL AND _item.field_value IS NOT NULL)"
    return let(
        "_items",
        non_null_fields,
        map_from_arrays_keep_last("_items.field_name", "_items.field_value"),
    )

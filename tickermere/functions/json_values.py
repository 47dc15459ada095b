"""Rules for casting JSON values from strings to their contract types."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from tickermere.functions.sql_text import (
    let,
    literal,
    matches,
    quoted,
    struct_sql,
    struct_type_sql,
)
from tickermere.functions.times import DATE_PATTERN, parse_time

_PLAIN_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?"
NUMBER_PATTERN = _PLAIN_NUMBER + r"(?:[eE][+-]?\d++)?"


def cast_json_value(text: str, data_type: DataType) -> str:
    """Cast a JSON value's text to its contract type, returning null if it is invalid for that type.

    Decimals are rounded half away from zero and integers are truncated. Nested values are cast recursively.
    """
    sql_type = data_type.simpleString()
    match data_type:
        case StringType():
            return text
        case TimestampType():
            return parse_time(text)
        case DateType():
            return f"IF({matches(text, DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"
        case BooleanType():
            return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case IntegralType():
            digits = _normalize_number(
                text, f"substring_index({text}, '.', 1)", _integer_part(text)
            )
            return f"try_cast({digits} AS {sql_type})"
        case DecimalType():
            return f"try_cast({_normalize_number(text, text, text)} AS {sql_type})"
        case FractionalType():
            return finite_or_null(
                f"IF({matches(text, NUMBER_PATTERN)}, try_cast({text} AS {sql_type}), NULL)"
            )
        case ArrayType():
            item_expr = cast_json_value("_item", data_type.elementType)
            return (
                f"transform(from_json({text}, 'ARRAY<STRING>'), _item -> {item_expr})"
            )
        case MapType(keyType=StringType()):
            item_expr = cast_json_value("_item", data_type.valueType)
            return f"transform_values(from_json({text}, 'MAP<STRING, STRING>'), (_key, _item) -> {item_expr})"
        case StructType():
            fields = {
                field.name: cast_json_value(
                    f"_object.{quoted(field.name)}", field.dataType
                )
                for field in data_type
            }
            members = f"from_json({text}, {literal(struct_type_sql(dict.fromkeys(data_type.names, 'STRING')))})"
            return f"IF(startswith({text}, '{{'), {let('_object', members, struct_sql(fields))}, NULL)"
    raise TypeError(f"A contract cannot have a field of type {sql_type}")


def finite_or_null(number: str) -> str:
    """Replace infinite and NaN values with null."""
    return (
        f"get(filter(array({number}), _number -> abs(_number) < double('Infinity')), 0)"
    )


def _normalize_number(text: str, plain_expr: str, scientific_expr: str) -> str:
    """Select the numeric string to cast. Handle extreme exponents first, since expanding them takes unbounded time."""
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return f"""CASE WHEN {matches(text, _PLAIN_NUMBER)} THEN {plain_expr}
        WHEN {matches(text, NUMBER_PATTERN)} THEN
            CASE WHEN {magnitude} < 1e-40 THEN '0' WHEN {magnitude} < 1e40 THEN {scientific_expr} END
        END"""


def _integer_part(text: str) -> str:
    """Extract the integer part of a number in scientific notation by shifting its decimal point."""
    digits = f"replace(regexp_extract({text}, '([0-9.]+)'), '.')"
    decimal_position = f"length(regexp_extract({text}, '([0-9]+)')) + int(regexp_extract({text}, '[eE](.+)'))"
    return f"concat(IF(startswith({text}, '-'), '-0', '0'), rpad({digits}, {decimal_position}, '0'))"

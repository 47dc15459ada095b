"""Pack the columns of a wide result into one array per data type."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickermere.functions.sql_text import quote_identifiers
from tickermere.stocks import SNAPSHOT_KEY_COLUMNS

_ARRAY_ELEMENT_TYPES = {
    "string_values": StringType,
    "time_values": TimestampType,
    "long_values": IntegralType,
    "decimal_values": FractionalType,
}


def group_fields_by_array(fields: Iterable[StructField]) -> dict[str, list[str]]:
    """Map each array column to its sorted field names, excluding the snapshot key columns."""
    field_types = sorted(
        (field.name, field.dataType)
        for field in fields
        if field.name not in SNAPSHOT_KEY_COLUMNS
    )
    return {
        array_name: [
            name for name, dtype in field_types if isinstance(dtype, element_type)
        ]
        for array_name, element_type in _ARRAY_ELEMENT_TYPES.items()
    }


def pack_fields(
    df: DataFrame,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
    schema: StructType | None = None,
) -> DataFrame:
    """Select ``before``, the snapshot key columns, the remaining fields as one array per type, and ``after``.

    Fields are sorted by name and grouped by their type in ``schema``, which defaults to ``df.schema``.
    """
    fields = [
        field for field in schema or df.schema if field.name not in (*before, *after)
    ]
    array_exprs = [
        f"array({quote_identifiers(names)}) AS {array_name}"
        for array_name, names in group_fields_by_array(fields).items()
    ]
    return df.selectExpr(*before, *SNAPSHOT_KEY_COLUMNS, *array_exprs, *after)
